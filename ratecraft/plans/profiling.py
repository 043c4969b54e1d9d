"""Profiling jobs over the stored split (dev = train + test, or train)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators import profile
from ratecraft.plans.context import dev_rows, train_rows
from ratecraft.plans.sql import (
    DATE as _DATE,
    WEEK as _WEEK,
    WITH_SPLITS as _S,
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shape(dev_rows(spark, data_dir))


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_value_counts(dev_rows(spark, data_dir))


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_entities(dev_rows(spark, data_dir))


def genre_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.genre_pattern_counts(dev_rows(spark, data_dir))


def genre_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.genre_token_counts(dev_rows(spark, data_dir))


def title_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.title_pattern_counts(dev_rows(spark, data_dir))


def most_rated_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.most_rated_candidate(dev_rows(spark, data_dir))


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.title_search(dev_rows(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_distribution(dev_rows(spark, data_dir))


def whole_vs_half_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.whole_vs_half_stars(dev_rows(spark, data_dir))


def weekly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weekly_average(train_rows(spark, data_dir))


def weekday_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weekday_deviation(train_rows(spark, data_dir))


def genre_combination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.genre_combination_stats(train_rows(spark, data_dir))


def popularity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_range(train_rows(spark, data_dir), "movie_id")


def user_activity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_range(train_rows(spark, data_dir), "user_id")


def rating_scale_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean rating and half-star share over all ratings."""
    from ratecraft.sources.tables import read_ratings

    return profile.rating_scale_by_year(read_ratings(spark, data_dir))


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.popularity_histogram(train_rows(spark, data_dir))


# --- DuckDB statements of the expected results ------------------------------


TABLE_SHAPE_SQL = _S + "SELECT count(*) AS n_rows, 6 AS n_columns FROM dev"
RATING_VALUE_COUNTS_SQL = (
    _S + "SELECT v.value, (SELECT count(*) FROM dev WHERE rating = v.value) AS n "
    "FROM (VALUES (0.0), (3.0)) v(value)"
)
DISTINCT_ENTITIES_SQL = _S + "SELECT count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users FROM dev"
GENRE_PATTERN_COUNTS_SQL = (
    _S + "SELECT p.pattern, (SELECT count(*) FROM dev WHERE regexp_matches(genres, p.pattern)) AS n "
    "FROM (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) p(pattern)"
)
GENRE_TOKEN_COUNTS_SQL = (
    _S + "SELECT genre, count(*) AS n FROM (SELECT unnest(CASE WHEN genres IS NULL THEN [NULL] "
    "ELSE string_split(genres, '|') END) AS genre FROM dev) GROUP BY genre"
)
_TITLE_PATTERNS = (
    "(VALUES (0, 'blockbuster', 'Hidden Bridge: Return to Sable Point \\(2009\\)'), (1, 'harbor', 'Harbor'), "
    "(2, 'winter_subtitle', 'Winter: '), (3, 'valley_nineties', 'the Valley \\(199[0-9]\\)'), "
    "(4, 'chateau', 'Château')) p(pos, label, pattern)"
)
TITLE_PATTERN_COUNTS_SQL = (
    _S + "SELECT p.label, (SELECT count(*) FROM dev WHERE regexp_matches(title, p.pattern)) AS n FROM "
    + _TITLE_PATTERNS
)
MOST_RATED_CANDIDATE_SQL = (
    _S + "SELECT label, n FROM (SELECT p.pos, p.label, (SELECT count(*) FROM dev WHERE regexp_matches(title, p.pattern)) AS n FROM "
    + _TITLE_PATTERNS
    + ") ORDER BY n DESC, pos LIMIT 1"
)
TITLE_SEARCH_SQL = _S + "SELECT title FROM dev WHERE regexp_matches(title, 'Hidden Bridge')"
RATING_DISTRIBUTION_SQL = _S + "SELECT rating, count(*) AS n FROM dev GROUP BY rating"
WHOLE_VS_HALF_STARS_SQL = (
    _S + "SELECT count(*) FILTER (WHERE rating = floor(rating)) AS n_whole, "
    "count(*) FILTER (WHERE NOT (rating = floor(rating))) AS n_half, count(*) AS n_total FROM dev"
)
WEEKLY_AVERAGE_SQL = (
    _S + f"SELECT week, avg(rating) AS avg_rating FROM (SELECT rating, {_WEEK} AS week FROM train) "
    "WHERE week IS NOT NULL GROUP BY week"
)
WEEKDAY_DEVIATION_SQL = (
    _S.rstrip()
    + f""",
wk AS (SELECT rating, {_WEEK} AS week, dayofweek({_DATE}) AS day_of_week FROM train),
wa AS (SELECT week, avg(rating) AS avg_rating FROM wk WHERE week IS NOT NULL GROUP BY week)
SELECT day_of_week, avg(rating - avg_rating) AS avg_deviation
FROM wk JOIN wa USING (week) GROUP BY day_of_week"""
)
GENRE_COMBINATION_STATS_SQL = (
    _S
    + """SELECT genres, n, avg_rating, sd_rating, avg_rating - sd_rating AS lower, avg_rating + sd_rating AS upper,
       CAST(row_number() OVER (ORDER BY avg_rating, genres NULLS FIRST) AS INTEGER) AS mean_rank
FROM (SELECT genres, count(*) AS n, avg(rating) AS avg_rating, stddev_samp(rating) AS sd_rating
      FROM train GROUP BY genres HAVING count(*) >= 1000)"""
)
POPULARITY_RANGE_SQL = (
    _S + "SELECT min(c) AS min_ratings, max(c) AS max_ratings FROM (SELECT count(*) AS c FROM train GROUP BY movie_id)"
)
USER_ACTIVITY_RANGE_SQL = (
    _S + "SELECT min(c) AS min_ratings, max(c) AS max_ratings FROM (SELECT count(*) AS c FROM train GROUP BY user_id)"
)
POPULARITY_HISTOGRAM_SQL = (
    _S + "SELECT CAST(round_even(c / 5000.0, 0) * 5000 AS BIGINT) AS bucket, count(*) AS n_movies "
    "FROM (SELECT count(*) AS c FROM train GROUP BY movie_id) GROUP BY bucket"
)
RATING_SCALE_BY_YEAR_SQL = f"""SELECT year(d) AS year, count(*) AS n, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE rating <> floor(rating)) / count(*) AS half_star_share
FROM (SELECT rating, {_DATE} AS d FROM ratings WHERE rating IS NOT NULL)
WHERE d IS NOT NULL GROUP BY year(d)"""
