"""Split jobs: the stratified holdout, cold-start repair and the stored split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.calendar import with_calendar
from ratecraft.operators.enrich import match_catalog_rows, number_catalog_rows
from ratecraft.operators.split import (
    cold_start_repair,
    holdout_split,
    repair_moves,
    stratum_table,
)
from ratecraft.plans.context import SPLIT_PARAMS, splits
from ratecraft.sources.tables import read_movies, read_ratings
from ratecraft.plans.sql import (
    DATE as _DATE,
    WEEK as _WEEK,
    WITH_SPLITS as _S,
)
from ratecraft.plans.sql import _holdout_stage


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings (non-null rating) with ``held_out`` for p = 0.1, seed 1."""
    return holdout_split(read_ratings(spark, data_dir), 0.1, 1)


def cold_start_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout above with cold starts moved back: ``side`` train/holdout."""
    return cold_start_repair(holdout_split(read_ratings(spark, data_dir), 0.1, 1))


def three_way_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test/validation of the enriched ratings, stored partitioned by split."""
    return splits(spark, data_dir)


def persist_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split as read back from its partitioned folder."""
    return splits(spark, data_dir)


def split_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users, movies and unseen-key rows per split; an empty split has a row of zeros."""
    table = splits(spark, data_dir)
    sizes = table.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )
    train = table.where(F.col("split") == "train")
    dev = table.where(F.col("split") != "validation")

    def unseen(part: str, fit: DataFrame) -> DataFrame:
        rows = table.where(F.col("split") == part)
        users = fit.select("user_id").distinct().withColumn("_u", F.lit(True))
        movies = fit.select("movie_id").distinct().withColumn("_m", F.lit(True))
        flagged = rows.join(users, "user_id", "left").join(movies, "movie_id", "left")
        return flagged.agg(
            F.lit(part).alias("split"),
            F.count_if(F.col("_u").isNull() | F.col("_m").isNull()).cast("bigint").alias("n_unseen"),
        )

    spark_ = table.sparkSession
    zero = spark_.range(1).select(F.lit("train").alias("split"), F.lit(0).cast("bigint").alias("n_unseen"))
    unseen_rows = zero.unionByName(unseen("test", train)).unionByName(unseen("validation", dev))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_users", "n_movies", "n_unseen")]
    return unseen_rows.join(sizes, "split", "left").select("split", *counts)


def _narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched ratings with a catalog row number in place of title and genres."""
    return match_catalog_rows(read_ratings(spark, data_dir), number_catalog_rows(read_movies(spark, data_dir)))


def stratum_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strata of the first holdout (p 0.1, seed 1) over enriched non-null ratings."""
    return stratum_table(_narrow(spark, data_dir), SPLIT_PARAMS["p_validation"])


def repair_moves_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows, unseen-key rows and moved rows per split stage."""
    return repair_moves(_narrow(spark, data_dir), **SPLIT_PARAMS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ratings with UTC ``rating_date``, ``week`` and ``day_of_week``."""
    return with_calendar(read_ratings(spark, data_dir))


# --- DuckDB statements of the expected results ------------------------------


_RATINGS_ONLY = (
    "WITH rsrc AS (SELECT user_id, movie_id, rating, ts, CAST(NULL AS VARCHAR) AS title, "
    "CAST(NULL AS VARCHAR) AS genres FROM ratings)," + _holdout_stage("h", "rsrc", "0.1", 1) + "\n"
)
HOLDOUT_SPLIT_SQL = _RATINGS_ONLY + "SELECT user_id, movie_id, rating, ts, held_out FROM h_flag"
COLD_START_REPAIR_SQL = (
    _RATINGS_ONLY + "SELECT user_id, movie_id, rating, ts, CASE WHEN kept THEN 'holdout' ELSE 'train' END AS side "
    "FROM h_side"
)
THREE_WAY_SPLIT_SQL = _S + "SELECT user_id, movie_id, rating, ts, title, genres, split FROM splits"
PERSIST_SPLITS_SQL = THREE_WAY_SPLIT_SQL
SPLIT_INTEGRITY_REPORT_SQL = (
    _S
    + """SELECT 'train' AS split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, 0 AS n_unseen FROM train
UNION ALL SELECT 'test', count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM train)
                        OR movie_id NOT IN (SELECT movie_id FROM train)) FROM test
UNION ALL SELECT 'validation', count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM dev)
                        OR movie_id NOT IN (SELECT movie_id FROM dev)) FROM validation"""
)
STRATUM_SUMMARY_SQL = (
    _S
    + """SELECT CAST(r.stratum AS INTEGER) AS stratum,
       CASE WHEN len(k.c) = 1 THEN k.c[1] ELSE k.c[r.stratum] END AS low,
       CASE WHEN len(k.c) = 1 THEN k.c[1] ELSE k.c[r.stratum + 1] END AS high,
       count(*) AS n,
       count(*) FILTER (WHERE r.rn <= ceil(r.stratum_n * CAST(0.1 AS DECIMAL(18, 6)))) AS n_held_out
FROM s1_ranked r, s1_cuts k GROUP BY r.stratum, k.c"""
)
REPAIR_MOVES_REPORT_SQL = (
    _S
    + """SELECT 'validation' AS stage, count(*) AS n_held_out,
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM s1_flag WHERE NOT held_out)) AS n_unseen_movie,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM s1_flag WHERE NOT held_out)) AS n_unseen_user,
       count(*) FILTER (WHERE NOT kept) AS n_moved
FROM s1_side WHERE held_out
UNION ALL
SELECT 'test', count(*),
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM s2_flag WHERE NOT held_out)),
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM s2_flag WHERE NOT held_out)),
       count(*) FILTER (WHERE NOT kept)
FROM s2_side WHERE held_out"""
)
CALENDAR_FEATURES_SQL = (
    f"SELECT user_id, movie_id, rating, ts, {_DATE} AS rating_date, {_WEEK} AS week, "
    f"CAST(dayofweek({_DATE}) AS INTEGER) AS day_of_week FROM ratings"
)
