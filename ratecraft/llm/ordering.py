"""Running totals over groups of any size, without sorting a group in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_running_total(
    rows: DataFrame, group: str, key: Column, ties: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group are ordered by ``key``, a 64-bit hash read as an unsigned
    number, and then by the ``ties`` columns.  The hash range is cut into about
    sqrt(rows) equal ranges: each range is sorted and summed on its own, and the
    sums of a group's ranges give each range its starting value.  Neither step
    holds more than about sqrt(rows) rows of a group in one task, so a group
    with a third of all rows is as even as the others.

    ``rows`` is read three times and should be a stored table.  ``group`` must
    be an integer without nulls.  An empty table stays empty.
    """
    ranges = max(1, math.isqrt(rows.count()))
    ordered = (
        rows.withColumn("_order", F.shiftrightunsigned(key, 1))
        .withColumn("_range", F.shiftright(F.shiftright("_order", 32) * F.lit(ranges), 31))
        .withColumn("_value", value.cast("long"))
    )
    earlier_ranges = (
        Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = (
        ordered.groupBy(group, "_range")
        .agg(F.sum("_value").alias("_sum"))
        .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier_ranges), F.lit(0)).alias("_start"))
    )
    earlier_rows = (
        Window.partitionBy(group, "_range")
        .orderBy("_order", *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ordered.withColumn("_within", F.coalesce(F.sum("_value").over(earlier_rows), F.lit(0)))
        .join(starts, [group, "_range"])
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_order", "_range", "_value", "_within", "_start")
    )
