"""Jobs that judge the model: are its recommendations liked, and would the time of a rating improve it?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators import evaluation
from ratecraft.operators.effects import fit_additive_model
from ratecraft.plans.modelling import DEFAULT_LAMBDA, split_run
from ratecraft.plans.sql import DATE, WEEK, WITH_SPLITS, penalised_effects, rmse_sql, scored
from ratecraft.sources.tables import read_movies


def recommendation_hit_rate(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Hits of the model's first ``k`` movies on held-out likes, beside those of the most-rated movies."""
    run = split_run(spark, data_dir)
    model = fit_additive_model(run.train, lam=DEFAULT_LAMBDA)
    return evaluation.recommendation_hits(model, run.train, run.test, read_movies(spark, data_dir), k)


def time_effect_gain(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Test error of the penalised model without and with an effect of week, weekday, hour or year."""
    run = split_run(spark, data_dir)
    return evaluation.time_term_gains(fit_additive_model(run.train, lam=lam), run.train, run.test, lam)


# --- DuckDB statements of the expected results ------------------------------

_WITH_EFFECTS = WITH_SPLITS.rstrip() + "," + penalised_effects("train", "p", str(DEFAULT_LAMBDA))

# The plain form: every user's candidates are listed and ranked.
RECOMMENDATION_HIT_RATE_SQL = (
    _WITH_EFFECTS
    + """,
catalog AS (SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) = 1),
merits AS (
  SELECT c.movie_id, round(b.b_i + coalesce(g.g, 0), 9) AS merit, b.n
  FROM catalog c JOIN p_bi b ON c.movie_id = b.movie_id LEFT JOIN p_g g ON c.genres IS NOT DISTINCT FROM g.genres
),
likes AS (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 4),
places AS (
  SELECT u.user_id, m.movie_id,
         row_number() OVER (PARTITION BY u.user_id ORDER BY merit DESC, m.movie_id) AS model,
         row_number() OVER (PARTITION BY u.user_id ORDER BY n DESC, m.movie_id) AS popular
  FROM (SELECT DISTINCT user_id FROM likes) u CROSS JOIN merits m
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.movie_id = m.movie_id)
),
users AS (
  SELECT user_id, count(*) AS n_liked, count(*) FILTER (WHERE model <= 10) AS model,
         count(*) FILTER (WHERE popular <= 10) AS popular
  FROM places JOIN likes USING (user_id, movie_id) GROUP BY user_id
)
SELECT 'model' AS ranking, count(*) AS n_users, CAST(coalesce(sum(n_liked), 0) AS BIGINT) AS n_liked,
       CAST(coalesce(sum(model), 0) AS BIGINT) AS n_hits, avg(CAST(model > 0 AS INTEGER)) AS hit_rate FROM users
UNION ALL
SELECT 'popular', count(*), CAST(coalesce(sum(n_liked), 0) AS BIGINT),
       CAST(coalesce(sum(popular), 0) AS BIGINT), avg(CAST(popular > 0 AS INTEGER)) FROM users"""
)


def _readings(rows: str) -> str:
    """One row for each row of ``rows`` and term, with the group it belongs to."""
    hour = f"CASE WHEN {DATE} IS NOT NULL THEN ((ts % 86400) + 86400) % 86400 // 3600 END"
    weekday = f"dayofweek({DATE})"
    groups = {"week": WEEK, "weekday": weekday, "hour": hour, "year": f"year({DATE})"}
    return "\nUNION ALL ".join(
        f"SELECT '{term}' AS term, CAST({value} AS BIGINT) AS value, rating, pred FROM {rows}" for term, value in groups.items()
    )


TIME_EFFECT_GAIN_SQL = (
    _WITH_EFFECTS
    + f""",
fit_scored AS ({scored("train", "p")}),
test_scored AS ({scored("test", "p")}),
fit_read AS ({_readings("fit_scored")}),
test_read AS ({_readings("test_scored")}),
effects AS (
  SELECT term, value, sum(rating - pred) / (count(*) + {DEFAULT_LAMBDA}) AS effect
  FROM fit_read WHERE value IS NOT NULL GROUP BY term, value
),
terms AS (SELECT unnest(['week', 'weekday', 'hour', 'year']) AS term),
both_preds AS (SELECT t.*, pred + coalesce(effect, 0) AS pred_with FROM test_read t LEFT JOIN effects USING (term, value)),
errors AS (
  SELECT term, {rmse_sql("rating", "pred")} AS rmse_base, {rmse_sql("rating", "pred_with")} AS rmse_with
  FROM both_preds GROUP BY term
)
SELECT term, rmse_base, rmse_with FROM terms LEFT JOIN errors USING (term)"""
)
