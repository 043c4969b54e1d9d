"""Properties of the stratified holdout and the cold-start repair."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratecraft.operators.enrich import enrich_ratings, match_catalog_rows, number_catalog_rows
from ratecraft.operators.split import cold_start_repair, holdout_split, quantile_cuts, three_way_split
from ratecraft.plans.context import unseen_keys
from ratecraft.sources.tables import read_ratings

COLS = ["user_id", "movie_id", "rating", "ts"]


@pytest.fixture(scope="module")
def odd_ratings(spark, data_root):
    return read_ratings(spark, f"{data_root}/odd")


def _multiset(df):
    return Counter(tuple(r) for r in df.select(*COLS).collect())


def test_quota_per_stratum_is_exact(odd_ratings):
    flagged = holdout_split(odd_ratings, 0.1, 1)
    cuts = quantile_cuts(odd_ratings)
    rows = flagged.collect()
    strata = Counter()
    held = Counter()
    for r in rows:
        s = 1 + sum(1 for c in cuts[1:-1] if r.rating > c)
        strata[s] += 1
        held[s] += r.held_out
    for s, n in strata.items():
        assert held[s] == math.ceil(n / 10)


def test_split_is_repeatable_and_independent_of_partitioning(odd_ratings):
    a = holdout_split(odd_ratings, 0.1, 1)
    b = holdout_split(odd_ratings.repartition(7), 0.1, 1)
    assert _multiset(a.where("held_out")) == _multiset(b.where("held_out"))
    c = holdout_split(odd_ratings, 0.1, 3)
    assert _multiset(a.where("held_out")) != _multiset(c.where("held_out"))


def test_all_equal_ratings_form_one_stratum(spark):
    df = spark.createDataFrame([(u, u % 5, 4.0, u) for u in range(30)], "user_id long, movie_id long, rating double, ts long")
    assert quantile_cuts(df) == [4.0]
    # ceil(30 * 0.1) is 3 in exact arithmetic.
    assert holdout_split(df, 0.1, 1).where("held_out").count() == 3


def test_repair_moves_cold_rows_and_keeps_warm_ones(spark):
    schema = "user_id long, movie_id long, rating double, ts long, held_out boolean"
    rows = [
        (1, 1, 5.0, 1, False), (1, 2, 3.0, 2, False), (2, 1, 4.0, 3, False),
        (2, 2, 2.0, 4, False), (3, 1, 3.0, 5, False), (3, 3, 1.0, 6, False),
        (4, 1, 4.0, 7, True),  # user 4 never trains: moves back
        (9, 9, 2.0, 8, True), (9, 9, 2.0, 8, True),  # two identical cold rows: both move
        (2, 3, 1.0, 9, True),  # user and movie both seen in training: stays
    ]
    repaired = cold_start_repair(spark.createDataFrame(rows, schema), columns=COLS)
    sides = Counter((r.user_id, r.movie_id, r.side) for r in repaired.collect())
    assert sides[(4, 1, "train")] == 1
    assert sides[(9, 9, "train")] == 2
    assert sides[(2, 3, "holdout")] == 1
    assert repaired.count() == len(rows)


def test_three_way_split_laws(spark, data_root):
    from ratecraft.plans.context import enriched

    data = enriched(spark, f"{data_root}/odd")
    split = three_way_split(data)
    base = data.where(F.col("rating").isNotNull())
    assert _multiset(split) == _multiset(base)
    train = split.where("split = 'train'")
    dev = split.where("split != 'validation'")
    for part, fit in (("test", train), ("validation", dev)):
        rows = split.where(F.col("split") == part)
        for key in ("user_id", "movie_id"):
            assert rows.join(fit.select(key).distinct(), key, "left_anti").count() == 0


def test_many_copies_of_one_row_are_split_exactly(spark, monkeypatch):
    from ratecraft.operators import split

    # Small chunks exercise the chunked re-emission.
    monkeypatch.setattr(split, "COPY_CHUNK", 7)
    rows = [(1, 1, 4.0, 100)] * 300 + [(u, u % 7, float(1 + u % 5), u) for u in range(2, 200)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    flagged = holdout_split(df, 0.3, 1)
    assert _multiset(flagged) == Counter(rows)
    cuts = quantile_cuts(df)
    strata = Counter()
    held = Counter()
    for r in flagged.collect():
        s = 1 + sum(1 for c in cuts[1:-1] if r.rating > c)
        strata[s] += 1
        held[s] += r.held_out
    for s, n in strata.items():
        assert held[s] == math.ceil(n * 3 / 10)


def test_a_stratum_of_identical_rows_is_cut_inside_the_copy_group(spark, monkeypatch):
    from ratecraft.operators import split

    monkeypatch.setattr(split, "COPY_CHUNK", 7)
    rows = [(1, 1, 4.0, 100)] * 300
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    flagged = holdout_split(df, 0.3, 1).collect()
    assert len(flagged) == 300
    assert sum(r.held_out for r in flagged) == 90


def test_only_repeated_catalog_rows_are_joined_before_the_split(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 5), (1, 2, 3.0, 6), (2, 9, 2.0, 7)], "user_id long, movie_id long, rating double, ts long")
    schema = "movie_id long, title string, genres string"
    once = number_catalog_rows(spark.createDataFrame([(1, "A", "X"), (2, "B", None)], schema))
    matched = match_catalog_rows(ratings, once)
    assert "Join" not in matched._jdf.queryExecution().executedPlan().toString()
    assert matched.count() == 3

    catalog = spark.createDataFrame([(1, "A", "X"), (1, "C", "Y"), (2, "B", None)], schema)
    numbered = number_catalog_rows(catalog)
    found = match_catalog_rows(ratings, numbered).join(numbered, ["movie_id", "catalog_row"], "left")
    columns = ["user_id", "movie_id", "rating", "ts", "title", "genres"]
    assert sorted(map(repr, found.select(*columns).collect())) == sorted(map(repr, enrich_ratings(ratings, catalog).select(*columns).collect()))


def test_unseen_keys_are_found_in_one_pass_for_each_key(spark):
    rows = [(1, 1, "train"), (1, 1, "test"), (2, 1, "test"), (2, 1, "validation"), (3, 1, "validation"), (1, 9, "validation")]
    found = unseen_keys(spark.createDataFrame(rows, "user_id long, movie_id long, split string"))
    assert {tuple(r) for r in found.collect()} == {("user_id", 2), ("user_id", 3), ("movie_id", 9)}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_held_out_rows_meet_only_the_keys_that_training_lacks(spark, monkeypatch):
    from ratecraft.operators import split

    stored, store = [], split.materialize
    monkeypatch.setattr(split, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    schema = "user_id long, movie_id long, held_out boolean"
    rows = [(u, 1, False) for u in range(50)] + [(1, 1, True), (77, 1, True), (2, 9, True), (None, 1, True), (None, 1, False)]
    flags = split.seen_key_flags(spark.createDataFrame(rows, schema)).collect()
    assert {(r.user_id, r.movie_id): (r.seen_user_id, r.seen_movie_id) for r in flags} == {
        (1, 1): (True, True), (77, 1): (False, True), (2, 9): (True, False), (None, 1): (False, True),
    }
    assert sorted(table.count() for table in stored) == [1, 1]


def test_a_three_way_split_stores_the_ratings_once_before_its_result(spark, monkeypatch):
    from ratecraft.operators import split

    stored, store = [], split.materialize
    monkeypatch.setattr(split, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    rows = [(u, m, float(1 + (u * m) % 5), 100 * u + m) for u in range(60) for m in range(40)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    found = three_way_split(ratings)
    assert _multiset(found) == Counter(rows)
    whole = [table for table in stored if "user_id" in table.columns and table.count() > len(rows) / 2]
    assert len(whole) == 1
    # The second stage holds out what a split of the rest on its own does.
    dev = found.where("split != 'validation'").select(*COLS)
    alone = cold_start_repair(holdout_split(dev, 0.2, 2)).where("side = 'holdout'")
    assert _multiset(alone) == _multiset(found.where("split = 'test'"))
