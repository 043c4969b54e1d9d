"""The rating core, places in a distributed order, hit rates and time terms on rows made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratecraft.operators.core import rating_core
from ratecraft.operators.effects import AdditiveModel
from ratecraft.operators.evaluation import recommendation_hits, time_term_gains
from ratecraft.operators.ranking import with_place

RATINGS = "user_id long, movie_id long, rating double, ts long"
ENRICHED = RATINGS + ", genres string"
Y2000, Y2001 = 946_684_800, 978_307_200


def peeled(rows, k):
    while True:
        users, movies = Counter(r[0] for r in rows), Counter(r[1] for r in rows)
        kept = [r for r in rows if users[r[0]] >= k and movies[r[1]] >= k]
        if len(kept) == len(rows):
            return rows
        rows = kept


def test_the_core_is_what_peeling_leaves(spark):
    rng = random.Random(3)
    pairs = {(rng.randrange(60), int(rng.paretovariate(0.7))) for _ in range(500)}
    # A chain: each user and movie falls only after the one before it.
    pairs |= {(100 + i, 1000 + i + j) for i in range(6) for j in range(2)}
    rows = [(u, m, 3.0, u * m) for u, m in sorted(pairs)]
    table = spark.createDataFrame(rows, RATINGS)
    core = rating_core(table, 3)
    expected = peeled(rows, 3)
    assert expected and len(expected) < len(rows)
    assert sorted(map(tuple, core.collect())) == expected
    assert sorted(map(tuple, rating_core(core, 3).collect())) == expected
    assert sorted(map(tuple, rating_core(table, 1).collect())) == rows
    assert rating_core(table, 1000).collect() == []
    assert rating_core(spark.createDataFrame([], RATINGS), 3).collect() == []


def test_places_count_on_over_the_ranges(spark):
    rows = spark.range(5000, numPartitions=7).select("id", F.pmod(F.hash("id"), F.lit(50)).alias("merit"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = with_place(rows, [F.desc("merit"), F.asc("id")]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.place for r in sorted(placed, key=lambda r: (-r.merit, r.id))] == list(range(1, 5001))


def model(spark, merits, genres=()):
    movie = spark.createDataFrame([(m, b, n) for m, (b, n) in merits.items()], "movie_id long, b_i double, n long")
    user = spark.createDataFrame([(u, 0.0, 1) for u in range(1, 5)], "user_id long, b_u double, n long")
    genre = spark.createDataFrame(list(genres), "genres string, g double, n long")
    return AdditiveModel(3.0, movie, user, {d: (0.0, 1) for d in range(7)}, genre)


def test_only_unseen_liked_movies_count_as_hits(spark):
    movies = spark.createDataFrame([(m, f"M{m}", "x") for m in range(1, 6)], "movie_id long, title string, genres string")
    fitted = model(spark, {1: (0.9, 1), 2: (0.8, 9), 3: (0.7, 5), 4: (0.6, 7)})
    train = spark.createDataFrame([(1, 1, 3.0, 1), (1, 1, 3.0, 1), (2, 2, 3.0, 1)], RATINGS)
    test = spark.createDataFrame(
        [
            (1, 2, 5.0, 1), (1, 2, 4.0, 2),  # first unseen by merit and by popularity; counts once
            (1, 1, 5.0, 1),  # seen
            (1, 5, 5.0, 1),  # without a movie effect
            (2, 4, 4.0, 1),  # popular only
            (3, 1, 3.5, 1), (3, 2, None, 1),  # not liked
        ],
        RATINGS,
    )
    got = {r.ranking: tuple(r)[1:] for r in recommendation_hits(fitted, train, test, movies, k=1).collect()}
    assert got == {"model": (2, 2, 1, 0.5), "popular": (2, 2, 2, 1.0)}
    nobody = recommendation_hits(fitted, train, test.limit(0), movies).collect()
    assert [tuple(r)[1:] for r in nobody] == [(0, 0, 0, None)] * 2


def test_a_planted_year_effect_is_found(spark):
    fitted = model(spark, {1: (0.0, 1)})
    train = spark.createDataFrame([(1, 1, 4.0, Y2000, "x")] * 4 + [(1, 1, 2.0, Y2001, "x")] * 4, ENRICHED)
    test = spark.createDataFrame([(2, 1, 4.0, Y2000, "x"), (2, 1, 2.0, Y2001, "x"), (2, 1, 4.0, 10**17, "x")], ENRICHED)
    got = {r.term: (r.rmse_base, r.rmse_with) for r in time_term_gains(fitted, train, test).collect()}
    assert set(got) == {"week", "weekday", "hour", "year"}
    # Errors of 1 shrink by 4 / (4 + 4); the row without a date keeps its own.
    assert got["year"] == pytest.approx((1.0, (1.5 / 3) ** 0.5))
    assert got["hour"] == pytest.approx((1.0, 1.0))
    empty = time_term_gains(fitted, train, test.limit(0)).collect()
    assert [tuple(r)[1:] for r in empty] == [(None, None)] * 4
