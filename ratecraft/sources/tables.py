"""Declared schemas and readers for the rating tables.

Schemas are declared, never inferred, so a reader costs no extra pass over the
data and a drifting file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

ENRICHED_SCHEMA = T.StructType(RATINGS_SCHEMA.fields + MOVIES_SCHEMA.fields[1:])

SPLIT_SCHEMA = T.StructType(ENRICHED_SCHEMA.fields + [T.StructField("split", T.StringType())])

# The split without titles and genres: a movie id and a catalog row stand for them.
SPLIT_RATINGS_SCHEMA = T.StructType(
    RATINGS_SCHEMA.fields + [T.StructField("catalog_row", T.IntegerType()), SPLIT_SCHEMA["split"]]
)

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-file-per-table Parquet."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the rating tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")
