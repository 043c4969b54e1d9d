"""Exactly-once micro-batch sinks for Structured Streaming queries.

Each micro-batch is written to a folder named after its batch id with
overwrite semantics.  A batch that is replayed after a restart (the checkpoint
says it did not commit) rewrites the same folder, so nothing is lost or
doubled.  Running aggregates are emitted in update mode -- only the keys a
batch changed, carrying their full running values -- and the current result
is the latest value per key across batch folders.  Every ``SNAPSHOT_EVERY``
batches that result is stored as a snapshot, so later runs read the newest
snapshot and the few batches after it instead of the whole log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.sources.storage import complete_tables, path_exists, read_parquet, write_parquet

# Batches after which the running result is stored anew.
SNAPSHOT_EVERY = 10


def batch_writer(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``<path>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch={batch_id:012d}")

    return write


def run_available(stream_writer, checkpoint: str) -> int:
    """Process everything available now, then stop; resumes from ``checkpoint``.

    Returns the number of the last batch this run committed, -1 if there was none.
    """
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return max((p["batchId"] for p in query.recentProgress if p["numInputRows"]), default=-1)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``batch_writer`` under ``path`` (with a ``batch`` column)."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_per_key(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The value columns of the newest batch for each key (null keys included)."""
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def current_values(
    spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str], values: Sequence[str], last_batch: int
) -> DataFrame:
    """The running result after ``last_batch`` of the log ``<folder>/changes``.

    Call it only when that batch is committed.  A snapshot counts once its write
    is complete; one that was interrupted is ignored and written again later, and
    the batches it would have covered are read from the log.
    """
    stored = complete_tables(spark, f"{folder}/snapshots")
    start = int(max(stored)) if stored else -1
    changes = read_batches(spark, f"{folder}/changes", schema).where(F.col("batch") > start)
    if stored:
        snapshot = read_parquet(spark, f"{folder}/snapshots/{max(stored)}", schema)
        changes = changes.unionByName(snapshot.withColumn("batch", F.lit(start).cast("bigint")))
    current = latest_per_key(changes, keys, values)
    if last_batch - start < SNAPSHOT_EVERY:
        return current
    path = f"{folder}/snapshots/{last_batch:012d}"
    write_parquet(current, path)
    return read_parquet(spark, path, current.schema)
