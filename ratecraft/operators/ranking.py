"""Places in one order over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize


def with_place(rows: DataFrame, order: Sequence[Column], name: str = "place") -> DataFrame:
    """Add ``name``: the place of each row, from 1, by ``order``, which must leave no ties.

    The rows are dealt into consecutive ranges of the order, and each range is sorted
    on its own; the sizes of the ranges before it give its first place.  There is one
    size for each task, so the table of sizes is safe to broadcast.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy("_range")
        .agg(F.count("*").alias("_n"))
        .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranges.withColumn("_within", within)
        .join(F.broadcast(starts), "_range")
        .select(*rows.columns, (F.col("_start") + F.col("_within")).alias(name))
    )
