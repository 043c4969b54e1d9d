"""Shared inputs of the jobs: tables, the stored split and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.enrich import ENRICHED_COLUMNS, enrich_ratings, match_catalog_rows, number_catalog_rows
from ratecraft.operators.split import three_way_split
from ratecraft.session import job_folder
from ratecraft.sources.storage import fingerprint, path_exists, write_marker, write_once
from ratecraft.sources.tables import SPLIT_RATINGS_SCHEMA, SPLIT_SCHEMA, read_movies, read_ratings, table_path

SPLIT_PARAMS = {"p_validation": 0.1, "p_test": 0.2, "seed_validation": 1, "seed_test": 2}


def inputs_key(spark: SparkSession, data_dir: str, *tables: str) -> str:
    return fingerprint(spark, [table_path(data_dir, t) for t in tables])


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ratings with title and genres attached."""
    return enrich_ratings(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def persist_splits(spark: SparkSession, path: str, ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Split the enriched ratings once and store them, without titles and genres, partitioned by ``split``.

    ``catalog`` has numbered rows.  A complete folder is kept, an incomplete one is
    replaced.  The table is returned only after ``check_no_unseen`` has passed; a marker
    beside the data records that, so a run that stopped before the check is checked later.
    """
    path = f"{path.rstrip('/')}-ratings"
    table = write_once(
        spark,
        path,
        lambda: three_way_split(match_catalog_rows(ratings, catalog), **SPLIT_PARAMS),
        schema=SPLIT_RATINGS_SCHEMA,
        partition_by=["split"],
    ).select(*SPLIT_RATINGS_SCHEMA.fieldNames())
    checked = f"{path}/_CHECKED"
    if not path_exists(spark, checked):
        check_no_unseen(table)
        write_marker(spark, checked)
    return table


def persist_titled_splits(spark: SparkSession, path: str, split: DataFrame, catalog: DataFrame) -> DataFrame:
    """Write the stored split with titles and genres once, partitioned by ``split``; read it back typed."""
    return write_once(
        spark,
        path,
        lambda: split.join(catalog, ["movie_id", "catalog_row"], "left").select(*SPLIT_SCHEMA.fieldNames()),
        schema=SPLIT_SCHEMA,
        partition_by=["split"],
    ).select(*SPLIT_SCHEMA.fieldNames())


def unseen_keys(splits: DataFrame) -> DataFrame:
    """Users and movies of test or validation rows that are unseen on their training side: key, id.

    One grouped pass for each key tells in which splits it occurs.
    """
    in_train, in_test, in_validation = (F.max(F.col("split") == name) for name in ("train", "test", "validation"))
    unseen = (in_test & ~in_train) | (in_validation & ~in_train & ~in_test)
    users, movies = (
        splits.groupBy(F.col(key).alias("id")).agg(unseen.alias("_unseen")).where("_unseen").select(F.lit(key).alias("key"), "id")
        for key in ("user_id", "movie_id")
    )
    return users.unionByName(movies)


def check_no_unseen(splits: DataFrame) -> None:
    """Fail if a test or validation row has a user or movie unseen on its training side."""
    if unseen_keys(splits).limit(1).count():
        raise AssertionError("split has holdout rows with a user or movie unseen in training")


def split_folder(spark: SparkSession, data_dir: str) -> str:
    return job_folder(
        spark, "three_way_split", inputs_key(spark, data_dir, "ratings", "movies"), sorted(SPLIT_PARAMS.items())
    )


def splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored three-way split of the enriched ratings (built on first use).

    Later jobs start from this table; filtering on ``split`` prunes the other
    partitions at the scan.
    """
    path, catalog = split_folder(spark, data_dir), number_catalog_rows(read_movies(spark, data_dir))
    split = persist_splits(spark, path, read_ratings(spark, data_dir), catalog)
    return persist_titled_splits(spark, path, split, catalog)


def part(table: DataFrame, *names: str) -> DataFrame:
    """Rows of the given split values, with the six enriched columns."""
    return table.where(F.col("split").isin(*names)).select(*ENRICHED_COLUMNS)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return part(splits(spark, data_dir), "train")


def dev_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return part(splits(spark, data_dir), "train", "test")
