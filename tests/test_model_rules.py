"""The additive model on a case small enough to check by hand, and its rules."""

import math

import pytest
from pyspark.sql import functions as F

from ratecraft.functions.metrics import clamp, rmse
from ratecraft.operators.effects import fit_additive_model, predict
from ratecraft.operators import tuning
from ratecraft.operators.tuning import best_lambda, fit_grid, score_grid

DAY = 86400
COLUMNS = "user_id bigint, movie_id bigint, rating double, ts bigint, title string, genres string"


def _rows(spark, triples, genres=None):
    return spark.createDataFrame(
        [(u, m, float(r), 10 * DAY + i, f"movie {m}", genres) for i, (u, m, r) in enumerate(triples)],
        COLUMNS,
    )


@pytest.fixture(scope="module")
def hand(spark):
    train = _rows(spark, [(1, 1, 5), (1, 2, 3), (2, 1, 4), (2, 2, 2), (3, 1, 3), (3, 3, 1)])
    test = _rows(spark, [(2, 3, 1), (3, 2, 3)])
    return train, test


def test_unpenalised_effects(hand):
    train, _ = hand
    fit = fit_grid(train, [])
    assert fit.mu == pytest.approx(3.0)
    movie = {r.movie_id: r.s / r.n_i for r in fit.movie.collect()}
    assert movie == pytest.approx({1: 1.0, 2: -0.5, 3: -2.0})
    user = {r.user_id: r.bu[0] for r in fit.user.collect()}
    assert user == pytest.approx({1: 0.75, 2: -0.25, 3: -0.5})


def test_penalised_effects_with_penalty_one(hand):
    train, _ = hand
    fit = fit_grid(train, [1.0])
    movie = {r.movie_id: r.s / (r.n_i + 1.0) for r in fit.movie.collect()}
    assert movie == pytest.approx({1: 3 / 4, 2: -1 / 3, 3: -1.0})
    user = {r.user_id: r.bu[1] for r in fit.user.collect()}
    assert user == pytest.approx({1: 19 / 36, 2: -5 / 36, 3: -7 / 12})


def test_leaderboard_steps_on_hand_case(hand):
    train, test = hand
    scores = score_grid(fit_grid(train, []), test).first()
    assert scores.step1 == pytest.approx(math.sqrt(2), abs=1e-6)
    assert scores.step3 == pytest.approx(0.728869, abs=1e-6)
    model = fit_additive_model(train, penalised=False)
    preds = predict(model, test, use_weekday=False, use_genre=False)
    got = sorted(r.pred for r in preds.collect())
    assert got == pytest.approx([0.75, 2.0])
    clamped = preds.agg(rmse("rating", clamp("pred", 1, 5))).first()[0]
    assert clamped == pytest.approx(0.707107, abs=1e-6)


def test_clamp_keeps_null_and_rmse_is_null_with_a_missing_prediction(spark):
    df = spark.createDataFrame([(3.0, None), (4.0, 0.2), (2.0, 7.0)], "y double, p double")
    got = [r[0] for r in df.select(clamp("p", 1, 5)).collect()]
    assert got == [None, 1.0, 5.0]
    assert df.agg(rmse("y", "p")).first()[0] is None
    assert df.where("p is not null").agg(rmse("y", "p")).first()[0] is not None


def test_unseen_movie_makes_prediction_null_but_unseen_genre_counts_zero(spark, hand):
    train, _ = hand
    model = fit_additive_model(train, lam=1.0, penalised=True, min_count=1)
    rows = spark.createDataFrame(
        [(1, 99, 3.0, 10 * DAY + 50, "x", None), (1, 2, 3.0, 10 * DAY + 50, "x", "Never|Seen")], COLUMNS
    )
    preds = {r.movie_id: r.pred for r in predict(model, rows).collect()}
    assert preds[99] is None
    assert preds[2] is not None


def test_genre_support_threshold(spark):
    rows = [(u, 1, 4.0 if u % 2 else 3.0) for u in range(1000)] + [(u, 2, 2.0) for u in range(999)]
    triples = [(u, m, r) for u, m, r in rows]
    df = spark.createDataFrame(
        [(u, m, r, DAY * (u % 7), "t", "Big" if m == 1 else "Small") for u, m, r in triples], COLUMNS
    )
    model = fit_additive_model(df, penalised=False, min_count=1000)
    genres = {r.genres for r in model.genre.collect()}
    assert genres == {"Big"}
    penalised = fit_additive_model(df, lam=4.0, penalised=True, min_count=1000)
    g = {r.genres: r.g for r in penalised.genre.collect()}
    assert g["Small"] == 0.0


def test_grid_fit_equals_separate_fits(spark, data_root):
    from ratecraft.plans.modelling import split_run

    train = split_run(spark, f"{data_root}/sf0.001").train
    fit = fit_grid(train, [0.5, 4.0], genre_residual="penalised")
    for k, lam in ((1, 0.5), (2, 4.0)):
        single = fit_additive_model(train, lam=lam, penalised=True)
        movie = {r.movie_id: r.b_i for r in single.movie.collect()}
        grid_movie = {r.movie_id: r.s / (r.n_i + lam) for r in fit.movie.collect()}
        assert grid_movie == pytest.approx(movie, rel=1e-9, abs=1e-12)
        user = {r.user_id: r.b_u for r in single.user.collect()}
        grid_user = {r.user_id: r.bu[k] for r in fit.user.collect()}
        assert grid_user == pytest.approx(user, rel=1e-9, abs=1e-12)
        weekday = {d: v[0] for d, v in single.weekday.items()}
        assert {d: v[k] for d, v in fit.weekday.items()} == pytest.approx(weekday, rel=1e-9, abs=1e-15)
        genre = {r.genres: r.g for r in single.genre.collect()}
        grid_genre = {r.genres: r.g[k] for r in fit.genre.collect()}
        assert grid_genre == pytest.approx(genre, rel=1e-9, abs=1e-15)


def test_many_penalties_are_summed_up_where_a_users_ratings_meet(spark, hand):
    train, _ = hand
    fit = fit_grid(train, [0.5 * i for i in range(20)])
    plan = fit.user._jdf.queryExecution().sparkPlan().toString()
    # From the result down to the stored rows: sums first, so only ratings are shuffled.
    assert plan.index("partial_sum") < plan.index("RepartitionByExpression" if "RepartitionByExpression" in plan else "Exchange")
    few = {r.user_id: r.bu[1] for r in fit_grid(train, [1.0]).user.collect()}
    assert {r.user_id: r.bu[3] for r in fit.user.collect()} == pytest.approx(few)


def test_weekday_penalty_divides_the_mean_again(spark):
    df = _rows(spark, [(1, 1, 5), (2, 1, 3), (1, 2, 4), (2, 2, 2)])
    mean_form = fit_additive_model(df, lam=2.0, penalised=True, shrink="mean")
    sum_form = fit_additive_model(df, lam=2.0, penalised=True, shrink="sum")
    for day, (d_mean, n) in mean_form.weekday.items():
        d_sum = sum_form.weekday[day][0]
        # mean / (n + lam) = (sum / n) / (n + lam)
        assert d_mean == pytest.approx(d_sum / n, abs=1e-15)


def test_best_lambda_prefers_the_smaller_penalty_on_a_tie(spark):
    sweep = spark.createDataFrame(
        [(0.5, 0.9000001), (0.25, 0.90000012), (1.0, 0.95), (2.0, None)], "lam double, rmse double"
    )
    best = best_lambda(sweep).first()
    assert best.lam == 0.25
    assert best.rmse == pytest.approx(0.90000012)
    empty = spark.createDataFrame([(0.0, None)], "lam double, rmse double")
    assert [tuple(r) for r in best_lambda(empty).collect()] == [(None, None)]


def test_null_genres_form_one_group(spark):
    df = spark.createDataFrame(
        [(u, 1, 3.0 + (u % 2), DAY, "t", None) for u in range(1200)], COLUMNS
    )
    model = fit_additive_model(df, penalised=False)
    rows = model.genre.collect()
    assert len(rows) == 1 and rows[0].genres is None and rows[0].n == 1200
    scored = predict(model, df).agg(F.count_if(F.col("pred").isNull())).first()[0]
    assert scored == 0


@pytest.mark.parametrize("penalties", [[], [1.0, 2.0, 3.0, 4.0]])
def test_ratings_are_joined_with_their_movies_once(hand, monkeypatch, penalties):
    """They are stored with a weekday instead of a time."""
    stored, store = [], tuning.materialize
    monkeypatch.setattr(tuning, "materialize", lambda df: stored.append(df.columns) or store(df))
    fit_grid(hand[0], penalties)
    assert stored.count(["user_id", "rating", "day_of_week", "genres", "s", "n_i"]) == 1


def test_fits_and_scores_over_one_split_shuffle_no_rating(spark, data_root):
    """Ratings are stored by user with their movies' sums, and give the same fit as plain rows."""
    from ratecraft.plans.modelling import split_run

    run = split_run(spark, f"{data_root}/sf0.001")
    stored = run.movie_ratings("train")
    fit = fit_grid(stored, [0.5 * i for i in range(20)])
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, -1)
    try:
        by_user = stored.rows.join(fit.user, "user_id").select("user_id", "rating", "bu")
        assert "Exchange" not in by_user._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(broadcast, before)
    plain = fit_grid(run.train, [0.5 * i for i in range(20)])
    assert {r.user_id: r.bu for r in fit.user.collect()} == {r.user_id: pytest.approx(r.bu) for r in plain.user.collect()}
    found = score_grid(fit, run.movie_ratings("train", "test").rows).first()
    expected = score_grid(plain, run.test).first()
    assert found.rmses == pytest.approx(expected.rmses) and found.step5 == pytest.approx(expected.step5)


def test_wide_arrays_of_users_are_joined_last(spark, hand):
    train, test = hand
    rows = tuning.scoring_rows(fit_grid(train, [0.5 * i for i in range(20)]), test)
    plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [line for line in plan if "Join" in line]
    assert "user_id" in joins[0]


def test_stored_ratings_carry_numbers_instead_of_genres_texts(spark, data_root):
    """A text would take most of a rating's room in a shuffle; the exported model has the texts again."""
    from ratecraft.plans.modelling import final_model_run, split_run

    run = split_run(spark, f"{data_root}/sf0.001")
    assert "string" not in dict(run.movie_ratings("dev").rows.dtypes).values()
    exported = {r["key"]: r.n for r in final_model_run(run).where("effect = 'genre'").collect()}
    assert exported == {r.genres: r["count"] for r in run.dev.groupBy("genres").count().collect()}
