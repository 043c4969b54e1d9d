"""Attach catalog attributes to rating events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
ENRICHED_COLUMNS = RATING_COLUMNS + ["title", "genres"]


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join each rating to its catalog row; unmatched ratings keep nulls.

    The catalog side is left to the planner: adaptive execution broadcasts it
    when its runtime size is under the broadcast threshold and otherwise
    splits the partition of a heavily rated movie (skew join), so neither a
    large catalog nor a blockbuster movie lands in one task.
    """
    catalog = movies.select("movie_id", "title", "genres")
    return ratings.join(catalog, on="movie_id", how="left").select(*ENRICHED_COLUMNS)


def number_catalog_rows(movies: DataFrame) -> DataFrame:
    """The catalog with ``catalog_row``, which counts the rows of one movie_id from 1.

    Movie id and catalog row together name one catalog row, so a job can carry
    two numbers through its passes and join title and genres at the end.
    """
    order = Window.partitionBy("movie_id").orderBy(F.asc_nulls_last("title"), F.asc_nulls_last("genres"))
    return movies.select("movie_id", "title", "genres", F.row_number().over(order).alias("catalog_row"))


def match_catalog_rows(ratings: DataFrame, numbered: DataFrame) -> DataFrame:
    """The rows of ``enrich_ratings`` with ``catalog_row`` in place of title and genres.

    Only a movie's further catalog rows add rows, so ratings are joined with the movies
    that have any, and with nothing if none has.  Ratings of movies outside the catalog
    have row 1 too, which no catalog row matches.
    """
    repeated = materialize(numbered.where("catalog_row > 1").groupBy("movie_id").agg(F.max("catalog_row").alias("_rows")))
    if repeated.isEmpty():
        return ratings.select(*RATING_COLUMNS, F.lit(1).alias("catalog_row"))
    places = F.sequence(F.lit(1), F.coalesce("_rows", F.lit(1)))
    return ratings.join(repeated, "movie_id", "left").select(*RATING_COLUMNS, F.explode(places).alias("catalog_row"))
