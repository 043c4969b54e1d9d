"""Taste components, near titles, communities and time lines against plain versions on small rows."""

import itertools
import random

import numpy as np
import pytest

from ratecraft.operators.activity import activity_cube, movie_mean_shifts
from ratecraft.operators.components import rating_components
from ratecraft.operators.timeline import previous_ratings, rating_sittings
from ratecraft.operators.titles import near_titles

RATINGS = "user_id long, movie_id long, rating double, ts long"
MOVIES = "movie_id long, title string, genres string"
DAY = 86_400
Y2000 = 946_684_800


def test_components_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(1)
    taste = rng.normal(size=(120, 3)) @ np.diag([1.0, 0.7, 0.5]) @ rng.normal(size=(3, 40))
    stars = np.clip(np.round(2 * (3.5 + taste + rng.normal(size=taste.shape) * 0.3)) / 2, 0.5, 5)
    seen = rng.random(stars.shape) < 0.5
    rows = [(int(u), int(m) * 10, float(stars[u, m]), 1) for u, m in zip(*np.nonzero(seen))]
    found = rating_components(spark.createDataFrame(rows + rows[:20], RATINGS)).collect()

    residual = np.where(seen, stars, 0.0)
    residual = np.where(seen, residual - residual.sum() / seen.sum(), 0)
    residual = np.where(seen, residual - residual.sum(axis=0) / seen.sum(axis=0), 0)
    residual = np.where(seen, residual - (residual.sum(axis=1) / seen.sum(axis=1))[:, None], 0)
    exact = np.linalg.svd(residual, compute_uv=False) ** 2 / (residual**2).sum()
    loadings = np.zeros((5, 40))
    for r in found:
        loadings[r.component - 1, r.movie_id // 10] = r.loading
        assert r.share == pytest.approx(exact[r.component - 1], rel=1e-4)
    assert len(found) == 200
    assert loadings @ loadings.T == pytest.approx(np.eye(5), abs=1e-8)
    assert ((residual @ loadings.T) ** 2).sum(axis=0) / (residual**2).sum() == pytest.approx(exact[:5], rel=1e-4)
    assert (loadings[np.arange(5), np.abs(loadings).argmax(axis=1)] > 0).all()


def test_tables_without_residuals_have_no_components(spark):
    assert rating_components(spark.createDataFrame([], RATINGS)).collect() == []
    assert rating_components(spark.createDataFrame([(1, 1, 4.0, 1), (1, 2, None, 1)], RATINGS)).collect() == []


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_no_near_title_is_missed(spark):
    rng = random.Random(6)
    titles = ["", "a", "ab", "Up (2009)", "up  (2009) ", "Up (2010)", "Tide 2 (2001)", "Tide 3 (2001)", "Été (1999)", "été (1999)"]
    bases = ["Winter in Sable Point (2008)", "Moon, The (1990)", "Das Boot", "夏の海辺の家 (2008)", "abcabcabcabc"]
    for base in bases:
        titles.append(base)
        for edits in (1, 2, 3, 3, 4, 5):
            text = list(base)
            for _ in range(edits):
                at = rng.randrange(len(text))
                text[at : at + rng.randrange(2)] = rng.choice(["", "x", "b", " ", "É"])
            titles.append("".join(text))
    movies = list(enumerate(titles, 1))
    expected = set()
    for (i, s), (j, t) in itertools.combinations(movies, 2):
        a, b = (" ".join(x.lower().split()) for x in (s, t))
        digits = ["".join(c if c in "0123456789" else " " for c in x).split() for x in (a, b)]
        if digits[0] == digits[1] and edit_distance(a, b) <= 3:
            expected.add((i, j, s, t, edit_distance(a, b)))
    found = near_titles(spark.createDataFrame([(i, t, None) for i, t in movies], MOVIES)).collect()
    assert len(found) == len(expected) > 30
    assert {tuple(r) for r in found} == expected


def test_the_last_earlier_rating_crosses_days(spark):
    known = [(1, 7, 2.0, 10), (2, 7, 3.0, 10), (3, 7, None, 50), (4, 7, 5.0, 9 * DAY), (5, 8, 1.0, -5)]
    new = [(9, 7, 1.0, 10), (9, 7, 1.0, 60), (9, 7, 1.0, 9 * DAY), (9, 7, 1.0, 9 * DAY + 1), (9, 7, 1.0, 9 * DAY + 1), (9, 9, 4.0, 5)]
    new_rows = spark.createDataFrame(new, RATINGS)
    found = previous_ratings(new_rows, spark.createDataFrame(known, RATINGS).unionByName(new_rows)).collect()
    assert sorted((r.movie_id, r.ts, r.prev_ts, r.prev_rating) for r in found if r.prev_ts is not None) == [
        (7, 60, 10, 3.0), (7, 9 * DAY, 60, 1.0), (7, 9 * DAY + 1, 9 * DAY, 5.0), (7, 9 * DAY + 1, 9 * DAY, 5.0)
    ]
    assert sorted((r.movie_id, r.ts) for r in found if r.prev_ts is None) == [(7, 10), (9, 5)]


def test_only_moments_of_new_ratings_are_joined(spark):
    new, known = (spark.createDataFrame([(1, 1, 4.0, ts)], RATINGS) for ts in (90, 60))
    plan = previous_ratings(new, known)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    asked = next(i for i, line in enumerate(lines) if "Filter" in line and "asked" in line)
    assert any("Window" in line for line in lines[asked:]) and sum("Join" in line for line in lines[:asked]) == 2


def test_a_late_row_joins_two_sittings(spark):
    rows = [(1, 1, 4.0, DAY - 1000), (1, 2, None, DAY + 1800), (1, 2, 2.0, 9 * DAY), (2, 1, None, -(2**63)), (2, 1, None, 2**63 - 1)]
    apart = {tuple(r) for r in rating_sittings(spark.createDataFrame(rows, RATINGS)).collect()}
    others = {(1, 9 * DAY, 9 * DAY, 1, 1, 2.0), (2, -(2**63), -(2**63), 1, 1, None), (2, 2**63 - 1, 2**63 - 1, 1, 1, None)}
    assert apart == others | {(1, DAY - 1000, DAY - 1000, 1, 1, 4.0), (1, DAY + 1800, DAY + 1800, 1, 1, None)}
    late = spark.createDataFrame(rows + [(1, 1, 5.0, DAY + 1), (1, 1, 5.0, DAY + 1)], RATINGS)
    joined = {tuple(r) for r in rating_sittings(late).collect()}
    assert joined == others | {(1, DAY - 1000, DAY + 1800, 4, 2, 14 / 3)}


def test_sittings_cross_several_midnights(spark):
    """User 1 rates every half hour for three days and rests in the middle of the fourth."""
    rows = [(1, t % 7, 4.0, t * 1800) for t in range(-10, 3 * 48)] + [(1, 1, None, 3 * DAY + t) for t in (40_000, 41_800, 43_601)]
    found = {tuple(r) for r in rating_sittings(spark.createDataFrame(rows, RATINGS)).collect()}
    assert found == {
        (1, -18_000, 3 * DAY - 1800, 154, 7, 4.0),
        (1, 3 * DAY + 40_000, 3 * DAY + 41_800, 2, 1, None),
        (1, 3 * DAY + 43_601, 3 * DAY + 43_601, 1, 1, None),
    }


def test_sittings_are_found_without_joining_ratings_again(spark):
    plan = rating_sittings(spark.createDataFrame([(1, 1, 4.0, 5)], RATINGS))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_a_planted_shift_is_found(spark):
    rows = [(u, 1, 4.0 + u % 2 if u < 30 else 2.0 + u % 2, Y2000 + u * DAY) for u in range(50)]
    rows += [(1, 2, 3.0, Y2000 + d * DAY) for d in range(5)] + [(1, 3, float(r), Y2000) for r in (1, 5)] + [(1, 1, 1.0, 0)]
    (row,) = movie_mean_shifts(spark.createDataFrame(rows, RATINGS)).collect()
    assert (row.movie_id, row.n_before, row.n_after, row.avg_before, row.avg_after) == (1, 30, 20, 4.5, 2.5)
    assert str(row.shift_date) == "2000-01-31" and row.gain == pytest.approx(30 * 20 / 50 * 4)


def test_subtotals_add_up_and_stay_apart_from_nulls(spark):
    rows = [(1, 1, 4.0, Y2000), (1, 2, 3.5, Y2000), (2, 1, None, Y2000), (2, 1, 4.0, 2**60), (2, 1, 4.0, 2**60)]
    found = activity_cube(spark.createDataFrame(rows, RATINGS)).collect()
    for flags in itertools.product([True, False], repeat=3):
        group = [r for r in found if (r.by_year, r.by_weekday, r.by_stars) == flags]
        assert sum(r.n_ratings for r in group) == 5
    total = next(r for r in found if not (r.by_year or r.by_weekday or r.by_stars))
    assert (total.n_users, total.avg_rating) == (2, 3.875)
    years = {r.year: (r.n_ratings, r.n_users) for r in found if r.by_year and not (r.by_weekday or r.by_stars)}
    assert years == {2000: (3, 2), None: (2, 1)}


def test_subtotals_do_not_multiply_the_rows_of_users(spark):
    rows = spark.createDataFrame([(1, 1, 4.0, Y2000)], RATINGS)
    plan = activity_cube(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_sums_of_users_meet_stored_residuals_without_a_shuffle(spark):
    from ratecraft.operators import components
    from ratecraft.sources.storage import materialize_by

    rows = [(u, m, float(u - m)) for u in range(5) for m in range(4)]
    residuals = materialize_by(spark.createDataFrame(rows, "user_id long, movie_id long, residual double"), "user_id")
    vectors = [f"CAST(movie_id AS double) AS v{i}" for i in range(components.BLOCK_VECTORS)]
    block = residuals.select("movie_id").distinct().selectExpr("movie_id", *vectors)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        found = components.multiply(residuals, block)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(user_id") == 1
        sums = {u: sum((u - m) * m for m in range(4)) for u in range(5)}
        assert {r.movie_id: r.v3 for r in found.collect()} == {m: sum((u - m) * sums[u] for u in range(5)) for m in range(4)}
    finally:
        spark.conf.set(setting, before)
