"""The dense core of the ratings, in which every user and every movie keeps enough of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize


def rating_core(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The largest part of ``ratings`` whose users and movies each have ``k`` rows or more.

    Users and movies below ``k`` leave with all their rows, which may bring others
    below ``k``, until none is left below.  The order of leaving doesn't matter, so
    there is one such part; it may be empty.  Each turn counts on the map side and
    writes what is left, so a heavily rated movie never meets in one task.
    """
    rows = materialize(ratings)
    while True:
        weak = {}
        for key in ("user_id", "movie_id"):
            counts = rows.groupBy(key).agg(F.count("*").alias("_n"))
            weak[key] = materialize(counts.where(F.col("_n") < k).select(key))
        leaving = {key: ids for key, ids in weak.items() if not ids.isEmpty()}
        if not leaving:
            return rows
        for key, ids in leaving.items():
            rows = rows.join(ids, key, "left_anti")
        rows = materialize(rows.select(*ratings.columns))
