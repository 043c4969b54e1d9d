"""Approximate profiles against brute-force counts."""

from collections import Counter

import pytest

from ratecraft.operators import approx
from ratecraft.plans import approximate
from ratecraft.plans.context import enriched
from ratecraft.sources.tables import read_ratings


@pytest.fixture(scope="module")
def ratings(spark, data_root):
    return read_ratings(spark, f"{data_root}/sf0.01")


def test_distinct_estimates_within_two_percent(ratings):
    est = approx.approx_distinct_entities(ratings).first()
    rows = ratings.select("user_id", "movie_id").collect()
    users = len({r.user_id for r in rows})
    movies = len({r.movie_id for r in rows})
    assert abs(est.n_users - users) <= 0.02 * users
    assert abs(est.n_movies - movies) <= 0.02 * movies


def test_sketches_merge_like_their_inputs(ratings):
    a, b = ratings.randomSplit([0.5, 0.5], seed=3)
    merged = approx.estimate_distinct(approx.distinct_sketches(a).unionByName(approx.distinct_sketches(b))).first()
    whole = approx.approx_distinct_entities(ratings).first()
    assert (merged.n_users, merged.n_movies) == (whole.n_users, whole.n_movies)


def _rank_ok(values, q, p, tol):
    n = len(values)
    below = sum(1 for v in values if v < q)
    upto = sum(1 for v in values if v <= q)
    return q in set(values) and below - tol * n <= p * n <= upto + tol * n


def test_rating_quartiles_within_rank_error(ratings):
    values = [r.rating for r in ratings.where("rating is not null").select("rating").collect()]
    q = approx.approx_rating_quantiles(ratings).first()
    for p, v in ((0.25, q.q25), (0.5, q.q50), (0.75, q.q75)):
        assert _rank_ok(values, v, p, 0.01)


def test_user_activity_percentiles_within_rank_error(ratings):
    counts = list(Counter(r.user_id for r in ratings.select("user_id").collect()).values())
    q = approx.approx_user_activity_percentiles(ratings).first()
    for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        assert _rank_ok(counts, v, p, 0.01)


def test_top_movies_match_brute_force(ratings):
    counts = Counter(r.movie_id for r in ratings.select("movie_id").collect())
    got = approx.approx_top_movies(ratings, 100).collect()
    assert len(got) == 100
    assert got[0].movie_id == counts.most_common(1)[0][0]
    for r in got:
        assert r.n == counts[r.movie_id]


def test_genre_tokens_over_one_percent(spark, data_root):
    rows = enriched(spark, f"{data_root}/sf0.01").select("genres").collect()
    exact = Counter()
    for r in rows:
        for token in (r.genres.split("|") if r.genres is not None else [None]):
            exact[token] += 1
    n = len(rows)
    got = {r.genre: r.n for r in approximate.approx_genre_token_counts(spark, f"{data_root}/sf0.01").collect()}
    for token, c in exact.items():
        if c >= 0.01 * n:
            assert abs(got[token] - c) <= 0.01 * c
        if c < 0.005 * n:
            assert token not in got
