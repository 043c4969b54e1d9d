"""Approximate profile jobs over all ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators import approx
from ratecraft.sources.tables import read_movies, read_ratings


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_entities(read_ratings(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rating_quantiles(read_ratings(spark, data_dir))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_movies(read_ratings(spark, data_dir))


def approx_user_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_user_activity_percentiles(read_ratings(spark, data_dir))


def approx_genre_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_genre_token_counts(read_ratings(spark, data_dir), read_movies(spark, data_dir))
