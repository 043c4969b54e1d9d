"""What came before: earlier ratings of a movie, and sittings in which a user rated.

Both follow one key (a movie or a user) through time.  A key may hold a third of all
rows, so its time is cut into days: each day is ordered on its own, and what earlier
days end with is carried over as one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.calendar import SECONDS_PER_DAY, epoch_day
from ratecraft.sources.storage import materialize


def with_last(moments: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the last ``value`` that isn't null among the earlier moments of the same ``key``.

    ``moments`` has one row per key and second ``ts``, so a key has at most 86,400 rows
    a day.  It is read twice and should be a stored table.
    """
    dated = moments.withColumn("_day", epoch_day("ts")).withColumn("_value", value)
    before = (Window.unboundedPreceding, -1)
    days = dated.groupBy(key, "_day").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("ts"))).alias("_last"))
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(*before)
    carried = days.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_carried"))
    same_day = Window.partitionBy(key, "_day").orderBy("ts").rowsBetween(*before)
    return (
        dated.withColumn("_same_day", F.last("_value", ignorenulls=True).over(same_day))
        .join(carried, [key, "_day"])
        .withColumn(name, F.coalesce("_same_day", "_carried"))
        .drop("_day", "_value", "_same_day", "_carried")
    )


def previous_ratings(new: DataFrame, known: DataFrame) -> DataFrame:
    """Add prev_ts and prev_rating to each row of ``new``: the last rating of its movie before it.

    ``known`` holds all ratings that count, ``new`` ones included if they shall.  Null
    ratings never count, and ratings of the same second are not earlier.  If several
    share the latest earlier second, the greatest counts.  Both columns are null where a
    movie has no earlier rating.  Repeated rows of ``new`` stay.
    """
    moments = (
        known.where("rating IS NOT NULL")
        .select("movie_id", "ts", "rating", F.lit(False).alias("asked"))
        .unionByName(new.select("movie_id", "ts", F.lit(None).cast("double").alias("rating"), F.lit(True).alias("asked")))
        .groupBy("movie_id", "ts")
        .agg(F.max("rating").alias("rating"), F.max("asked").alias("asked"))
    )
    rated = F.when(F.col("rating").isNotNull(), F.struct("ts", "rating"))
    # Only the moments of new ratings go on to the joins.
    found = with_last(materialize(moments), "movie_id", rated, "_previous").where("asked").select("movie_id", "ts", "_previous")
    return new.join(found, ["movie_id", "ts"], "left").select(
        "user_id", "movie_id", "rating", "ts", F.col("_previous.ts").alias("prev_ts"), F.col("_previous.rating").alias("prev_rating")
    )


def rating_sittings(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Stretches in which a user's ratings lie at most ``gap`` seconds apart.

    Returns user_id, start_ts, end_ts, n_ratings, n_movies (distinct) and avg_rating of
    the ratings that aren't null.  All rows count, copies too, in any order.

    Each day of a user is divided on its own.  Only stretches that reach within ``gap`` of
    midnight can go on in another day; these few are compared again, across days.
    """
    counted = ratings.groupBy("user_id", "movie_id", "ts").agg(
        F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total")
    )
    day = Window.partitionBy("user_id", "_day").orderBy("ts")
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.lag("ts").over(day)
    divided = (
        counted.withColumn("_day", epoch_day("ts"))
        .withColumn("_new", F.when(before.isNull() | (F.col("ts") - before > gap), F.col("ts")))
        .withColumn("start_ts", F.last("_new", ignorenulls=True).over(day))
        .withColumn("_last_start", F.last("_new", ignorenulls=True).over(whole_day))
        .withColumn("_last_ts", F.last("ts").over(whole_day))
    )
    per_day = F.lit(SECONDS_PER_DAY)
    ends_late = (F.col("start_ts") == F.col("_last_start")) & (per_day - F.pmod("_last_ts", per_day) <= gap)
    may_go_on = (F.pmod("start_ts", per_day) <= gap) | ends_late

    def by_movie(rows: DataFrame, *keys: str) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("n", "rated", "total")]
        return rows.groupBy("user_id", *keys, "start_ts", "movie_id").agg(F.max("ts").alias("ts"), *sums)

    def summed(movies: DataFrame, *keys: str) -> DataFrame:
        return (
            movies.groupBy("user_id", *keys, "start_ts")
            .agg(
                F.max("ts").alias("end_ts"),
                F.sum("n").alias("n_ratings"),
                F.count("*").alias("n_movies"),
                (F.sum("total") / F.nullif(F.sum("rated"), F.lit(0))).alias("avg_rating"),
            )
            .drop(*keys)
        )

    settled = summed(by_movie(divided.where(~may_go_on), "_day"), "_day")
    pieces = (
        by_movie(divided.where(may_go_on), "_day")
        .groupBy("user_id", "_day", "start_ts")
        .agg(F.max("ts").alias("_end"), F.collect_list(F.struct("movie_id", "ts", "n", "rated", "total")).alias("_movies"))
    )
    in_order = Window.partitionBy("user_id").orderBy("start_ts")
    # Decimals hold the distance of any two 64-bit times.
    apart = F.col("start_ts").cast("decimal(20,0)") - F.lag("_end").over(in_order).cast("decimal(20,0)")
    joined = (
        pieces.withColumn("_new", F.when(F.coalesce(apart > gap, F.lit(True)), F.col("start_ts")))
        .withColumn("start_ts", F.last("_new", ignorenulls=True).over(in_order))
        .select("user_id", "start_ts", F.inline("_movies"))
    )
    return settled.unionByName(summed(by_movie(joined)))
