"""Backtest of the movie plus user model: each year predicted from the years before it.

A model per year would read the ratings once per year.  Here all years are
fitted in the same few passes: sums per (movie, year) are small and are added
up over earlier years, and a user's earlier ratings are gathered only for the
years in which that user rates again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.calendar import utc_date
from ratecraft.operators.quality import TS_WINDOW
from ratecraft.sources.storage import materialize


def _earlier_sums(yearly: DataFrame, years: DataFrame, *keys: str) -> DataFrame:
    """``n`` and ``s`` of every key added up over all years before each later ``year``."""
    later = years.select(F.col("year").alias("_later"))
    summed = yearly.join(F.broadcast(later), F.col("_later") > F.col("year")).groupBy(*keys, "_later")
    return summed.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).withColumnRenamed("_later", "year")


def yearly_backtest(ratings: DataFrame, lam: float = 4.0) -> DataFrame:
    """RMSE per UTC year of the mean alone and of mean + movie + user, fitted on earlier years.

    Rows with a null rating or a time outside the plausible window are left out.
    An unknown movie or user contributes 0.  The first year has nothing to be
    fitted on and gets no row.  At most 25 years fit in the window, so the table of
    years is safe to broadcast.
    """
    rows = ratings.where(F.col("rating").isNotNull() & F.col("ts").between(*TS_WINDOW)).select(
        "user_id", "movie_id", "rating", F.year(utc_date("ts")).alias("year")
    )
    sums = (F.count("*").alias("n"), F.sum("rating").alias("s"))
    movie_years = rows.groupBy("movie_id", "year").agg(*sums).transform(materialize)
    year_sums = movie_years.groupBy("year").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).transform(materialize)
    means = (
        _earlier_sums(year_sums, year_sums)
        .select("year", F.col("n").alias("n_fit"), (F.col("s") / F.col("n")).alias("mu"))
        .transform(materialize)
    )
    movies = (
        _earlier_sums(movie_years, year_sums, "movie_id")
        .join(F.broadcast(means), "year")
        .select("movie_id", "year", ((F.col("s") - F.col("n") * F.col("mu")) / (F.col("n") + lam)).alias("b_i"))
        .transform(materialize)
    )

    # Earlier ratings of the users of each year, as sums per (user, movie, year rated).
    active = rows.select("user_id", F.col("year").alias("target")).distinct()
    history = rows.groupBy("user_id", "movie_id", "year").agg(*sums)
    earlier = (
        history.join(active, "user_id")
        .where(F.col("year") < F.col("target"))
        .groupBy("user_id", "movie_id", F.col("target").alias("year"))
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    residual = F.col("s") - F.col("n") * (F.col("mu") + F.col("b_i"))
    users = (
        earlier.join(movies, ["movie_id", "year"])
        .join(F.broadcast(means), "year")
        .groupBy("user_id", "year")
        .agg((F.sum(residual) / (F.sum("n") + lam)).alias("b_u"))
    )

    off_mean = F.col("rating") - F.col("mu")
    off_model = off_mean - F.coalesce("b_i", F.lit(0.0)) - F.coalesce("b_u", F.lit(0.0))
    return (
        rows.join(F.broadcast(means), "year")
        .join(movies, ["movie_id", "year"], "left")
        .join(users, ["user_id", "year"], "left")
        .groupBy("year")
        .agg(
            F.first("n_fit").alias("n_fit"),
            F.count("*").alias("n"),
            F.sqrt(F.avg(off_mean * off_mean)).alias("rmse_mean"),
            F.sqrt(F.avg(off_model * off_model)).alias("rmse_model"),
        )
    )
