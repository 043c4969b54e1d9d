"""Recommendations, the backtest and curation on rows small enough to work out by hand."""

import pytest

from ratecraft.operators.backtest import yearly_backtest
from ratecraft.operators.effects import AdditiveModel
from ratecraft.operators.recommend import recommend_movies

RATINGS = "user_id long, movie_id long, rating double, ts long"
MOVIES = "movie_id long, title string, genres string"
Y1996, Y1997 = 820454400, 852076800


def test_each_user_gets_the_best_unseen_movies(spark):
    movie = spark.createDataFrame([(m, b, 1) for m, b in [(1, 0.9), (2, 0.5), (3, 0.5), (4, -0.2)]], "movie_id long, b_i double, n long")
    user = spark.createDataFrame([(7, 0.0, 1), (8, 2.0, 1), (9, 0.0, 1)], "user_id long, b_u double, n long")
    genre = spark.createDataFrame([(None, 0.5, 1)], "genres string, g double, n long")
    movies = spark.createDataFrame([(1, "A", "x"), (2, "B", "x"), (3, "C", "x"), (4, "D", None), (5, "E", "x")], MOVIES)
    # User 7 saw the best movie, once without a rating; user 9 saw all but one.
    ratings = spark.createDataFrame([(7, 1, None, 1), (7, 1, 4.0, 2), (9, 1, 1.0, 1), (9, 2, 1.0, 1), (9, 4, 1.0, 1)], RATINGS)
    rows = recommend_movies(AdditiveModel(3.0, movie, user, {}, genre), ratings, movies, k=2).collect()
    got = {(r.user_id, r.rank): (r.movie_id, round(r.pred, 6)) for r in rows}
    assert got == {
        (7, 1): (2, 3.5), (7, 2): (3, 3.5),
        (8, 1): (1, 5.0), (8, 2): (2, 5.0),
        (9, 1): (3, 3.5),
    }


def test_a_year_is_predicted_from_earlier_years_only(spark):
    rows = [(1, 1, 5.0, Y1996), (2, 2, 3.0, Y1996), (1, 1, 4.0, Y1997), (3, 3, 2.0, Y1997), (1, 1, None, Y1997), (1, 1, 1.0, 0)]
    (row,) = yearly_backtest(spark.createDataFrame(rows, RATINGS)).collect()
    assert (row.year, row.n_fit, row.n) == (1997, 2, 2)
    # Mean 4; movie 1: (5 - 4) / 5 = 0.2; user 1: (5 - 4.2) / 5 = 0.16.
    assert row.rmse_mean == pytest.approx((4 / 2) ** 0.5)
    assert row.rmse_model == pytest.approx(((0.36**2 + 4) / 2) ** 0.5)
