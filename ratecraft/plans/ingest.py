"""Ingest jobs: parse raw line files, quarantine bad lines, build the joined table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators.enrich import enrich_ratings
from ratecraft.plans.context import inputs_key
from ratecraft.session import job_folder
from ratecraft.sources.lines import (
    movie_lines_accepted,
    movie_lines_rejected,
    parse_movie_lines,
    parse_rating_lines,
    rating_lines_accepted,
    rating_lines_rejected,
)
from ratecraft.sources.storage import write_once
from ratecraft.sources.tables import (
    ENRICHED_SCHEMA,
    RATINGS_SCHEMA,
    read_movies,
    read_ratings,
    read_table,
)
from ratecraft.plans.sql import (
    WITH_LINES as _L,
)


def _parse_once(
    spark: SparkSession, data_dir: str, table: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The parsed lines of ``table``, stored with accepted and rejected lines in a partition each."""
    folder = job_folder(spark, f"load_{table}", inputs_key(spark, data_dir, table))
    parsed = parse(read_table(spark, data_dir, table))
    return write_once(spark, f"{folder}/parsed", lambda: parsed, parsed.schema, partition_by=["accepted"])


def load_rating_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``rating_lines`` into typed ratings and the quarantine (line, reason)."""
    parsed = _parse_once(spark, data_dir, "rating_lines", parse_rating_lines)
    return rating_lines_accepted(parsed), rating_lines_rejected(parsed)


def load_movie_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``movie_lines`` into the typed catalog and the quarantine (line)."""
    parsed = _parse_once(spark, data_dir, "movie_lines", parse_movie_lines)
    return movie_lines_accepted(parsed), movie_lines_rejected(parsed)


def load_rating_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_rating_lines(spark, data_dir)[0]


def rating_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_rating_lines(spark, data_dir)[1]


def load_movie_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_movie_lines(spark, data_dir)[0]


def movie_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_movie_lines(spark, data_dir)[1]


def enrich_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its catalog title and genres (null when unmatched)."""
    return enrich_ratings(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def build_joined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both line files, join ratings to the distinct parsed catalog, write it.

    An id with several different catalog rows matches each of them.
    """
    ratings, _ = load_rating_lines(spark, data_dir)
    catalog, _ = load_movie_lines(spark, data_dir)
    folder = job_folder(
        spark, "build_joined_ratings", inputs_key(spark, data_dir, "rating_lines", "movie_lines")
    )
    return write_once(
        spark, f"{folder}/joined", lambda: enrich_ratings(ratings, catalog.distinct()), ENRICHED_SCHEMA
    )


def append_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table with the parsed new lines appended exactly once.

    The table is stored with one partition per ``source`` ('base' or 'lines') and
    committed as a whole, keyed by the input files.  A rerun finds the committed
    table and adds nothing; a run that stopped half-way is written again.
    """
    typed, _ = load_rating_lines(spark, data_dir)
    folder = job_folder(spark, "append_rating_lines", inputs_key(spark, data_dir, "ratings", "rating_lines"))
    schema = T.StructType(RATINGS_SCHEMA.fields + [T.StructField("source", T.StringType())])
    base = read_ratings(spark, data_dir).withColumn("source", F.lit("base"))
    appended = base.unionByName(typed.withColumn("source", F.lit("lines")))
    return write_once(spark, f"{folder}/ratings", lambda: appended, schema, partition_by=["source"])


# --- DuckDB statements of the expected results ------------------------------


LOAD_RATING_LINES_SQL = _L + "SELECT user_id, movie_id, rating, ts FROM rl_ok"
RATING_LINE_REJECTS_SQL = _L + "SELECT line, reason FROM rl_bad"
LOAD_MOVIE_LINES_SQL = _L + "SELECT movie_id, title, genres FROM ml_ok"
MOVIE_LINE_REJECTS_SQL = _L + "SELECT line FROM ml_bad"
ENRICH_RATINGS_SQL = (
    "SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres "
    "FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id"
)
BUILD_JOINED_RATINGS_SQL = (
    _L + "SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres "
    "FROM rl_ok r LEFT JOIN (SELECT DISTINCT movie_id, title, genres FROM ml_ok) m ON r.movie_id = m.movie_id"
)
APPEND_RATING_LINES_SQL = (
    _L + "SELECT user_id, movie_id, rating, ts, 'base' AS source FROM ratings "
    "UNION ALL SELECT user_id, movie_id, rating, ts, 'lines' FROM rl_ok"
)
