"""When movies and users were active: shifts in a movie's reception, and a cube of activity."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.calendar import epoch_day, utc_date, weekday_from_ts
from ratecraft.operators.quality import TS_WINDOW


def movie_mean_shifts(ratings: DataFrame) -> DataFrame:
    """The day that best divides each movie's ratings into two levels.

    A day splits a movie's ratings into those before it and those from it on; its gain
    is what two means explain beyond one, in squared stars.  The day of greatest gain
    counts, to six places, then the earliest.  Null ratings and implausible times are
    left out, and movies without any gain have no row.

    Days are summed up first, so a movie has at most as many rows as the time window
    has days, however often it was rated.
    """
    rated = ratings.where(F.col("rating").isNotNull() & F.col("ts").between(*TS_WINDOW))
    days = rated.groupBy("movie_id", epoch_day("ts").alias("day")).agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    before = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("movie_id")
    summed = days.select(
        "movie_id",
        "day",
        F.sum("n").over(before).alias("n_before"),
        F.sum("total").over(before).alias("_before"),
        F.sum("n").over(whole).alias("_n"),
        F.sum("total").over(whole).alias("_total"),
    )
    n_after = F.col("_n") - F.col("n_before")
    splits = summed.where("n_before IS NOT NULL").select(
        "movie_id",
        "day",
        "n_before",
        n_after.alias("n_after"),
        (F.col("_before") / F.col("n_before")).alias("avg_before"),
        ((F.col("_total") - F.col("_before")) / n_after).alias("avg_after"),
    )
    gain = (
        F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after"))
        * (F.col("avg_after") - F.col("avg_before")) ** 2
    )
    found = splits.withColumn("gain", gain).withColumn("_rounded", F.round("gain", 6)).where("_rounded > 0")
    best = found.groupBy("movie_id").agg(
        F.max_by(
            F.struct("day", "n_before", "n_after", "avg_before", "avg_after", "gain"),
            F.struct("_rounded", -F.col("day")),
        ).alias("best")
    )
    return best.select(
        "movie_id",
        F.date_from_unix_date(F.col("best.day").cast("int")).alias("shift_date"),
        "best.n_before",
        "best.n_after",
        "best.avg_before",
        "best.avg_after",
        "best.gain",
    )


def activity_cube(ratings: DataFrame) -> DataFrame:
    """Ratings, raters and mean rating by year, weekday and whole or half stars, with all subtotals.

    ``by_year``, ``by_weekday`` and ``by_stars`` tell which dimensions a row is divided
    by; a null value of a dimension is a group of its own there.  Ratings are summed up
    over their combinations of values, a small table.  Raters are counted from one list
    per user of the combinations that the user rated in, so that subtotals never
    multiply the rows that are shuffled.
    """
    stars = F.when(F.col("rating") == F.floor("rating"), "whole").when(F.col("rating").isNotNull(), "half")
    values = ["year", "day_of_week", "stars"]
    dated = ratings.select(
        "user_id",
        "rating",
        F.year(utc_date("ts")).alias("year"),
        weekday_from_ts("ts").alias("day_of_week"),
        stars.alias("stars"),
    )
    flags = ["by_year", "by_weekday", "by_stars"]
    subsets = list(product([True, False], repeat=3))

    def grouped(cell: Column) -> list[Column]:
        """The group that a combination of values falls into, for each subset of the dimensions."""
        return [
            F.struct(
                *[F.lit(divided).alias(flag) for flag, divided in zip(flags, subset)],
                *[F.when(F.lit(divided), cell[v]).alias(v) for v, divided in zip(values, subset)],
            )
            for subset in subsets
        ]

    summed = dated.groupBy(*values).agg(F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
    totals = (
        summed.select(F.inline(F.array(*grouped(F.struct(*values)))), "n", "rated", "total")
        .groupBy(*flags, *values)
        .agg(F.sum("n").alias("n_ratings"), (F.sum("total") / F.nullif(F.sum("rated"), F.lit(0))).alias("avg_rating"))
    )
    users = dated.select("user_id", *values).distinct().groupBy("user_id").agg(F.collect_list(F.struct(*values)).alias("cells"))
    groups = F.array_distinct(F.flatten(F.transform("cells", lambda cell: F.array(*grouped(cell)))))
    raters = users.select(F.inline(groups)).groupBy(*flags, *values).agg(F.count("*").alias("n_users"))
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}")) for c in flags + values]
    return totals.alias("t").join(raters.alias("r"), same).select(
        *[f"t.{c}" for c in flags + values], "n_ratings", "n_users", "avg_rating"
    )
