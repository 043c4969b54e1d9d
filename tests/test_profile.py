"""Profiles on rows built by the test."""

from pyspark.sql import functions as F

from ratecraft.operators import profile


def _movies_with_counts(spark, counts):
    parts = [spark.range(n).select(F.lit(m).cast("long").alias("movie_id")) for m, n in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_histogram_rounds_half_to_even(spark):
    df = _movies_with_counts(spark, {1: 2500, 2: 2501, 3: 7500, 4: 12500})
    got = {r.bucket: r.n_movies for r in profile.popularity_histogram(df).collect()}
    assert got == {0: 1, 5000: 1, 10000: 2}


def test_genre_stats_threshold_and_single_row_deviation(spark):
    rows = [("A", 4.0)] * 999 + [("B", 3.0), ("B", 5.0)] * 500 + [("C", 2.0)]
    df = spark.createDataFrame(rows, "genres string, rating double")
    kept = {r.genres for r in profile.genre_combination_stats(df, 1000).collect()}
    assert kept == {"B"}
    loose = {r.genres: r for r in profile.genre_combination_stats(df, 1).collect()}
    assert loose["C"].sd_rating is None and loose["C"].lower is None
    # A and B tie on the mean (4.0); the genres text breaks the tie.
    assert [loose[g].mean_rank for g in ("C", "A", "B")] == [1, 2, 3]


def test_tokens_split_at_bars_and_null_is_a_token(spark):
    rows = [("Drama|Comedy",), ("drama",), (" Drama ",), (None,), ("(no genres listed)",), ("Drama",)]
    df = spark.createDataFrame(rows, "genres string")
    got = {r.genre: r.n for r in profile.genre_token_counts(df).collect()}
    assert got == {"Drama": 2, "Comedy": 1, "drama": 1, " Drama ": 1, None: 1, "(no genres listed)": 1}


def test_value_counts_report_zero_for_unseen_values(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (4.5,)], "rating double")
    got = {r.value: r.n for r in profile.rating_value_counts(df, (0.0, 3.0)).collect()}
    assert got == {0.0: 0, 3.0: 2}


def test_most_rated_candidate_breaks_ties_by_list_order(spark):
    df = spark.createDataFrame([("Alpha",), ("Beta",), (None,)], "title string")
    labelled = [("b", "Beta"), ("a", "Alpha"), ("z", "Zeta")]
    best = profile.most_rated_candidate(df, labelled).first()
    assert (best.label, best.n) == ("b", 1)
    none = profile.most_rated_candidate(df, [("x", "Xi"), ("y", "Ypsilon")]).first()
    assert (none.label, none.n) == ("x", 0)


def test_whole_and_half_stars_add_up(spark):
    df = spark.createDataFrame([(4.0,), (4.5,), (4.25,), (0.0,), (10.0,)], "rating double")
    r = profile.whole_vs_half_stars(df).first()
    assert (r.n_whole, r.n_half, r.n_total) == (3, 2, 5)
