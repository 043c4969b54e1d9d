"""Prediction clamping and the RMSE aggregate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c: str | Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Hold ``c`` to ``[lo, hi]``; null stays null.

    Written with ``when`` because ``least``/``greatest`` skip nulls and would
    turn a missing prediction into a bound.
    """
    x = _col(c)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(x < lo, F.lit(float(lo)))
        .when(x > hi, F.lit(float(hi)))
        .otherwise(x.cast("double"))
    )


def rmse(y: str | Column, pred: str | Column) -> Column:
    """Root mean squared error; null if any prediction (or truth) is null.

    ``avg`` alone would skip null predictions and report a score over fewer
    rows than were asked for.
    """
    yc, pc = _col(y), _col(pred)
    err = yc - pc
    return F.when(
        F.count_if(err.isNull()) == 0, F.sqrt(F.avg(err * err))
    )
