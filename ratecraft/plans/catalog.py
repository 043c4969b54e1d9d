"""Data-quality and catalog-maintenance jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators import core, quality
from ratecraft.plans.context import inputs_key
from ratecraft.plans.ingest import append_rating_lines, load_movie_lines
from ratecraft.session import job_folder
from ratecraft.sources.storage import write_once
from ratecraft.sources.tables import ENRICHED_SCHEMA, read_movies, read_ratings
from ratecraft.plans.sql import (
    WITH_LINES as _L,
)


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rating_quality_report(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_ratings(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unrated_movies(read_movies(spark, data_dir), read_ratings(spark, data_dir))


def duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_ratings(read_ratings(spark, data_dir))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_rating_per_pair(read_ratings(spark, data_dir))


def rating_core(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The current ratings among users and movies that each have at least ``k`` of them; stored."""
    folder = job_folder(spark, "rating_core", inputs_key(spark, data_dir, "ratings"), k)
    return write_once(spark, folder, lambda: core.rating_core(latest_rating_per_pair(spark, data_dir), k))


def catalog_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_duplicate_titles(read_movies(spark, data_dir))


def merge_catalog_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parsed catalog release; write the merged catalog and the ambiguous ids."""
    release, _ = load_movie_lines(spark, data_dir)
    merged, ambiguous = quality.merge_catalog(read_movies(spark, data_dir), release)
    folder = job_folder(spark, "merge_catalog_release", inputs_key(spark, data_dir, "movies", "movie_lines"))
    write_once(spark, f"{folder}/ambiguous_ids", lambda: ambiguous)
    return write_once(spark, f"{folder}/catalog", lambda: merged)


def refresh_curated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new ratings, update the catalog and store one clean rating per user and movie.

    Rows set aside are stored beside the curated table, with the reason.
    """
    ratings = append_rating_lines(spark, data_dir)
    current, set_aside = quality.curate_ratings(ratings, merge_catalog_release(spark, data_dir))
    key = inputs_key(spark, data_dir, "ratings", "movies", "rating_lines", "movie_lines")
    folder = job_folder(spark, "refresh_curated_ratings", key)
    write_once(spark, f"{folder}/set_aside", lambda: set_aside)
    return write_once(spark, f"{folder}/curated", lambda: current, ENRICHED_SCHEMA)


# --- DuckDB statements of the expected results ------------------------------


RATING_QUALITY_REPORT_SQL = """SELECT 'null_rating' AS check_name, count(*) FILTER (WHERE rating IS NULL) AS n FROM ratings
UNION ALL SELECT 'off_scale', count(*) FILTER (WHERE rating IS NOT NULL
  AND NOT (rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2))) FROM ratings
UNION ALL SELECT 'bad_ts', count(*) FILTER (WHERE ts NOT BETWEEN 788918400 AND 1577836799) FROM ratings
UNION ALL SELECT 'orphan_movie', count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) FROM ratings
UNION ALL SELECT 'exact_copy', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'conflicting_pair', count(*) FROM (
  SELECT user_id, movie_id FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings)
  GROUP BY user_id, movie_id HAVING count(*) >= 2)"""
ORPHAN_RATINGS_SQL = (
    "SELECT user_id, movie_id, rating, ts FROM ratings r "
    "WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)"
)
UNRATED_MOVIES_SQL = (
    "SELECT movie_id, title, genres FROM movies m "
    "WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)"
)
DUPLICATE_RATINGS_SQL = """SELECT user_id, movie_id, sum(c) AS n_rows, count(*) AS n_versions,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT user_id, movie_id, rating, ts, count(*) AS c FROM ratings GROUP BY ALL)
GROUP BY user_id, movie_id HAVING sum(c) >= 2"""
LATEST_RATING_PER_PAIR_SQL = """SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id"""
# Every turn keeps the rows whose user and movie both had ten rows in the turn before.
RATING_CORE_SQL = f"""WITH RECURSIVE latest AS ({LATEST_RATING_PER_PAIR_SQL}),
peel AS (
  SELECT 0 AS turn, *, count(*) OVER (PARTITION BY user_id) AS of_user, count(*) OVER (PARTITION BY movie_id) AS of_movie
  FROM latest
  UNION ALL
  SELECT turn + 1, user_id, movie_id, rating, ts,
         count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY movie_id)
  FROM peel
  WHERE of_user >= 10 AND of_movie >= 10 AND (SELECT min(least(of_user, of_movie)) FROM peel) < 10
)
SELECT user_id, movie_id, rating, ts FROM peel
WHERE turn = (SELECT max(turn) FROM peel) AND of_user >= 10 AND of_movie >= 10"""
CATALOG_DUPLICATE_TITLES_SQL = r"""SELECT title, list_sort(list(movie_id)) AS movie_ids
FROM (SELECT regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, movie_id FROM movies)
GROUP BY title HAVING count(DISTINCT movie_id) >= 2"""
MERGE_CATALOG_RELEASE_SQL = (
    _L.rstrip()
    + """,
rel AS (SELECT DISTINCT movie_id, title, genres FROM ml_ok),
per AS (SELECT movie_id, count(*) AS v, any_value(title) AS t, any_value(genres) AS g FROM rel GROUP BY movie_id)
SELECT m.movie_id,
       CASE WHEN per.v = 1 THEN per.t ELSE m.title END AS title,
       CASE WHEN per.v = 1 THEN per.g ELSE m.genres END AS genres,
       CASE WHEN per.v IS NULL THEN 'unchanged' WHEN per.v >= 2 THEN 'held'
            WHEN m.title IS NOT DISTINCT FROM per.t AND m.genres IS NOT DISTINCT FROM per.g THEN 'unchanged'
            ELSE 'updated' END AS change
FROM movies m LEFT JOIN per ON m.movie_id = per.movie_id
UNION ALL
SELECT movie_id, t, g, 'inserted' FROM per
WHERE v = 1 AND movie_id NOT IN (SELECT movie_id FROM movies)"""
)
REFRESH_CURATED_RATINGS_SQL = (
    MERGE_CATALOG_RELEASE_SQL.replace("SELECT m.movie_id,", ", merged AS (SELECT m.movie_id,", 1)
    + """),
catalog AS (SELECT * FROM merged QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) = 1),
good AS (
  SELECT * FROM (SELECT user_id, movie_id, rating, ts FROM ratings UNION ALL SELECT * FROM rl_ok)
  WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) AND ts BETWEEN 788918400 AND 1577836799
)
SELECT user_id, g.movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts,
       any_value(c.title) AS title, any_value(c.genres) AS genres
FROM good g JOIN catalog c ON g.movie_id = c.movie_id GROUP BY user_id, g.movie_id"""
)
