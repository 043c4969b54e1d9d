"""Profiles by release year and by how often a movie is rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.tuning import fit_grid, scoring_rows
from ratecraft.plans.context import part, splits
from ratecraft.plans.sql import WITH_SPLITS, penalised_effects, plain_effects
from ratecraft.sources.tables import read_movies, read_ratings

PENALTY = 4.0

# A title ends in "1998)", or in "1998-2000)" for a range, which counts by its
# first year; white space may follow.
_YEAR_AT_END = r"(?<![0-9])([0-9]{4})(?:-[0-9]{4})?\)[\s\x0B\x85\p{Z}]*\z"


def title_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies, ratings and mean rating per release year in the title; null without one.

    Ratings are summed up per movie before the catalog is joined, so each title
    is read once and a blockbuster is one row.
    """
    per_movie = read_ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"), F.count("rating").alias("n_rated")
    )
    year = F.expr("try_cast(_year AS INT)")
    titled = (
        per_movie.join(read_movies(spark, data_dir), "movie_id", "left")
        .withColumn("_year", F.regexp_extract("title", _YEAR_AT_END, 1))
        .withColumn("release_year", year)
    )
    return titled.groupBy("release_year").agg(
        F.count("*").alias("n_movies"),
        F.sum("n").alias("n_ratings"),
        (F.sum("total") / F.when(F.sum("n_rated") > 0, F.sum("n_rated"))).alias("avg_rating"),
    )


def penalty_gain_by_popularity(spark: SparkSession, data_dir: str, lam: float = PENALTY) -> DataFrame:
    """Test error of the movie + user model, plain and penalised, by training ratings.

    A movie's band is the power of ten at or below its number of training
    ratings.  The penalty is meant to help where a movie has few of them.
    """
    table = splits(spark, data_dir)
    fit = fit_grid(part(table, "train"), [lam])
    mu, movie_sum, n = F.lit(fit.mu), F.col("s"), F.col("n_i")
    plain = mu + movie_sum / n + F.col("bu")[0]
    penalised = mu + movie_sum / (n + F.lit(float(lam))) + F.col("bu")[1]
    scored = scoring_rows(fit, part(table, "test")).select(
        F.pow(F.lit(10), F.length(n.cast("bigint").cast("string")) - 1).cast("bigint").alias("band"),
        "movie_id",
        F.pow(F.col("rating") - plain, 2).alias("plain"),
        F.pow(F.col("rating") - penalised, 2).alias("penalised"),
    )
    per_movie = scored.groupBy("band", "movie_id").agg(
        F.count("*").alias("n"), F.sum("plain").alias("plain"), F.sum("penalised").alias("penalised")
    )
    return per_movie.groupBy("band").agg(
        F.count("*").alias("n_movies"),
        F.sum("n").alias("n"),
        F.sqrt(F.sum("plain") / F.sum("n")).alias("rmse_plain"),
        F.sqrt(F.sum("penalised") / F.sum("n")).alias("rmse_penalised"),
    )


# --- DuckDB statements of the expected results ------------------------------

TITLE_YEAR_PROFILE_SQL = r"""
WITH dated AS (
  SELECT r.movie_id, r.rating,
         TRY_CAST(regexp_extract(m.title, '(?:^|[^0-9])([0-9]{4})(?:-[0-9]{4})?\)[\s\x{0B}\x{85}\p{Z}]*$', 1) AS INTEGER)
           AS release_year
  FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
)
SELECT release_year, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM dated GROUP BY release_year
"""

PENALTY_GAIN_BY_POPULARITY_SQL = (
    WITH_SPLITS.rstrip()
    + ","
    + plain_effects("train", "plain")
    + ","
    + penalised_effects("train", "pen", str(PENALTY))
    + """,
scored AS (
  SELECT t.movie_id, CAST(pow(10, length(CAST(a.n AS VARCHAR)) - 1) AS BIGINT) AS band,
         t.rating - m.mu - a.b_i - b.b_u AS plain, t.rating - m.mu - c.b_i - d.b_u AS penalised
  FROM test t, plain_mu m, plain_bi a, plain_bu b, pen_bi c, pen_bu d
  WHERE t.movie_id = a.movie_id AND t.user_id = b.user_id AND t.movie_id = c.movie_id AND t.user_id = d.user_id
)
SELECT band, count(DISTINCT movie_id) AS n_movies, count(*) AS n,
       sqrt(avg(plain * plain)) AS rmse_plain, sqrt(avg(penalised * penalised)) AS rmse_penalised
FROM scored GROUP BY band
"""
)
