"""How certain an RMSE is, given that other users might have been drawn.

A user's ratings stand or fall together, so users are the unit that is drawn.  Each
user moves the RMSE by a share that follows from the user's own errors; the standard
error is the root of the shares' squares, exact to first order, from one grouped sum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize

INTERVALS_SCHEMA = "step int, rmse double, gain double, rmse_se double, gain_se double"


def rmse_intervals(rows: DataFrame, predictions: dict[int, Column]) -> DataFrame:
    """RMSE of each step's predictions, its gain over the step before, and their standard errors.

    ``rows`` has user_id and rating; ``predictions`` gives a column of it for each step.
    All steps predict the same rows.  A step that lacks a prediction, and any gain that
    involves it, is null; the first step has no gain.
    """
    steps = sorted(predictions)
    squares = [F.sum((F.col("rating") - predictions[s]) ** 2).alias(f"e{s}") for s in steps]
    missing = [F.count_if(predictions[s].isNull()).alias(f"missing{s}") for s in steps]
    users = materialize(rows.groupBy("user_id").agg(F.count("*").alias("n"), *squares, *missing))
    total = users.agg(*[F.sum(c).alias(c) for c in users.columns if c != "user_id"]).first()
    n = total["n"]
    rmse = {s: math.sqrt(total[f"e{s}"] / n) if n and not total[f"missing{s}"] else None for s in steps}

    def share(step: int) -> Column:
        """How far a user moves the step's RMSE."""
        value = rmse[step]
        return (F.col(f"e{step}") - value**2 * F.col("n")) / (2 * value * n) if value else F.lit(0.0)

    pairs = list(zip([None, *steps], steps))
    known = [(before, step) for before, step in pairs if rmse[step] is not None]
    gains = [(before, step) for before, step in known if before is not None and rmse[before] is not None]
    error = users.agg(
        F.count("*"),
        *[F.sqrt(F.sum(share(step) ** 2)).alias(f"rmse{step}") for _, step in known],
        *[F.sqrt(F.sum((share(before) - share(step)) ** 2)).alias(f"gain{step}") for before, step in gains],
    ).first().asDict()
    listed = [
        (step, rmse[step], rmse[before] - rmse[step] if (before, step) in gains else None, error.get(f"rmse{step}"), error.get(f"gain{step}"))
        for before, step in pairs
    ]
    return rows.sparkSession.createDataFrame(listed, INTERVALS_SCHEMA)
