"""Restart-safe table writes.

A folder counts as complete when Spark's committer has written its
``_SUCCESS`` marker, which happens only after every task's files are in
place.  ``write_once`` reuses a complete folder and replaces an incomplete one,
so a job stopped half-way through a write is simply rerun.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Files that a task writes at once to a partitioned table.
OPEN_PARTS = 8
# Ids and times fill most of a stored rating; zstd takes a quarter less room for them than Spark's default.
CODEC = "zstd"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed table."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the fully committed tables directly under ``folder``."""
    fs, p = _fs_path(spark, f"{folder.rstrip('/')}/*/_SUCCESS")
    return [marker.getPath().getParent().getName() for marker in fs.globStatus(p) or []]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; Spark's readers skip names that begin with an underscore."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> None:
    """Write ``df`` to ``path``, replacing whatever is there.

    Tables are partitioned into a few parts only.  A task keeps a file of each open,
    so that Spark need not sort whole rows by part first.
    """
    writer = df.write.mode("overwrite").option("compression", CODEC)
    if not partition_by:
        writer.parquet(path)
        return
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, max(OPEN_PARTS, int(before)))
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(setting, before)


class _Scopes(threading.local):
    """Per thread, the folders that ``materialize`` created in each open scratch scope."""

    def __init__(self):
        self.open: list[list[str]] = []


_SCOPES = _Scopes()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables made inside the block once it succeeds.

    Only folders that ``materialize`` created in this run, inside this block,
    are removed; after a failure they are kept.
    """
    created: list[str] = []
    _SCOPES.open.append(created)
    try:
        yield
    finally:
        _SCOPES.open.pop()
    for path in created:
        fs, p = _fs_path(spark, path)
        fs.delete(p, True)


def write_once(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    schema: T.StructType | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return the table at ``path``, building and writing it first if needed.

    ``build`` is called only when no complete table exists, so a rerun after a
    stop keeps finished work and redoes an interrupted write from scratch.
    The table is read back with a declared schema (``schema`` or the built
    DataFrame's), so later stages start from stored data, not from lineage.
    """
    if not is_complete(spark, path):
        # Intermediate tables of the build are needed only until the result
        # is committed.
        with scratch_scope(spark):
            df = build()
            if schema is None:
                schema = df.schema
            write_parquet(df, path, partition_by)
    elif schema is None:
        return spark.read.parquet(path)
    return read_parquet(spark, path, schema)


def write_buckets_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], schema: T.StructType, key: str, buckets: int
) -> DataFrame:
    """``write_once`` for a table that is stored in ``buckets`` by ``key``.

    Grouping or joining the returned table by ``key`` shuffles none of its rows.
    Spark knows buckets from its catalog only, so the table has a name there until
    it is read; the files stay.
    """
    name = f"ratecraft_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    complete = is_complete(spark, path)
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (compression '{CODEC}') "
        f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    try:
        if not complete:
            with scratch_scope(spark):
                rows = build().select(*schema.fieldNames()).repartition(buckets, key)
                rows.write.insertInto(name, overwrite=True)
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Name, size and modification time of every file under ``paths``.

    Folder keys built from this change whenever an input file changes, so a
    stored result is reused only for the exact inputs it was built from.
    """
    parts = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        status = fs.getFileStatus(p)
        if not status.isDirectory():
            parts.append(f"{path}:{status.getLen()}:{status.getModificationTime()}")
            continue
        # Spark lists the folder's files, however many; none is opened.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        parts.append(f"{path}:{files.agg(F.count('*'), F.sum(each)).first()}")
    return "|".join(sorted(parts))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a fresh folder under the work root and read it back.

    Cuts the lineage like a reliable checkpoint but computes ``df`` only once
    (an RDD checkpoint recomputes it) and stores it as compressed Parquet.  If
    an executor is lost later, tasks re-read the stored files instead of
    recomputing the plan.  Inside ``write_once`` the table is removed once the
    stored result is committed.
    """
    from ratecraft.session import scratch_folder

    spark = df.sparkSession
    path = scratch_folder(spark)
    write_parquet(df, path)
    if _SCOPES.open:
        _SCOPES.open[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_by(df: DataFrame, key: str) -> DataFrame:
    """``materialize`` in buckets by ``key``: grouping or joining by it shuffles no row of the table."""
    from ratecraft.session import scratch_folder

    spark = df.sparkSession
    path = scratch_folder(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = write_buckets_once(spark, path, lambda: df, df.schema, key, buckets)
    if _SCOPES.open:
        _SCOPES.open[-1].append(path)
    return table
