"""Profiles of rated data: counts, patterns, genres, calendar and popularity.

Each function takes the rows to profile (dev or train of the split) and
returns a small result table.  Patterns and genre tokens are applied to the
counts per distinct text, a few thousand rows instead of every rating.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.calendar import day_of_week, utc_date, week_of_year

DEFAULT_GENRE_PATTERNS = ("Drama", "Comedy", "Thriller", "Romance")
# Labelled title patterns (case-sensitive regular expressions), in tie-break order.
DEFAULT_TITLE_PATTERNS = (
    ("blockbuster", r"Hidden Bridge: Return to Sable Point \(2009\)"),
    ("harbor", "Harbor"),
    ("winter_subtitle", "Winter: "),
    ("valley_nineties", r"the Valley \(199[0-9]\)"),
    ("chateau", "Château"),
)
DEFAULT_TITLE_SEARCH = "Hidden Bridge"


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count("*").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def rating_value_counts(df: DataFrame, values: Sequence[float] = (0.0, 3.0)) -> DataFrame:
    """Rows equal to each asked value; zero rows give n = 0."""
    aggs = [F.count_if(F.col("rating") == F.lit(float(v))).cast("bigint").alias(f"v{i}") for i, v in enumerate(values)]
    one = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(float(v)).alias("value"), F.col(f"v{i}").alias("n")) for i, v in enumerate(values)])
    return one.select(F.inline(pairs))


def distinct_entities(df: DataFrame) -> DataFrame:
    """Distinct movie ids and user ids (ids are never null)."""
    return df.agg(
        F.count_distinct("movie_id").alias("n_movies"), F.count_distinct("user_id").alias("n_users")
    )


def _labelled_counts(df: DataFrame, column: str, labelled: Sequence[tuple[str, str]], label_name: str) -> DataFrame:
    """Rows that match each pattern; every distinct text is tested once."""
    texts = df.groupBy(column).agg(F.count("*").alias("rows"))
    aggs = [
        F.coalesce(F.sum(F.when(F.col(column).rlike(p), F.col("rows"))), F.lit(0)).alias(f"c{i}")
        for i, (_, p) in enumerate(labelled)
    ]
    pairs = F.array(
        *[
            F.struct(F.lit(label).alias(label_name), F.col(f"c{i}").alias("n"), F.lit(i).alias("pos"))
            for i, (label, _) in enumerate(labelled)
        ]
    )
    return texts.agg(*aggs).select(F.inline(pairs))


def genre_pattern_counts(df: DataFrame, patterns: Sequence[str] = DEFAULT_GENRE_PATTERNS) -> DataFrame:
    """Rows whose genres contain a (case-sensitive) match of each pattern."""
    return _labelled_counts(df, "genres", [(p, p) for p in patterns], "pattern").drop("pos")


def genre_token_counts(df: DataFrame, sep: str = "|") -> DataFrame:
    """Rows per single genre token, most common first; null genres give a null token."""
    per_combo = df.groupBy("genres").count()
    tokens = per_combo.select(
        F.explode_outer(F.split(F.col("genres"), re.escape(sep), -1)).alias("genre"),
        "count",
    )
    return tokens.groupBy("genre").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "genre")


def title_pattern_counts(
    df: DataFrame, labelled: Sequence[tuple[str, str]] = DEFAULT_TITLE_PATTERNS
) -> DataFrame:
    """Rows whose title matches each labelled pattern."""
    return _labelled_counts(df, "title", labelled, "label").drop("pos")


def most_rated_candidate(
    df: DataFrame, labelled: Sequence[tuple[str, str]] = DEFAULT_TITLE_PATTERNS
) -> DataFrame:
    """The label with most matching rows; the earlier label wins a tie."""
    counts = _labelled_counts(df, "title", labelled, "label")
    best = counts.agg(F.min_by(F.struct("label", "n"), F.struct(-F.col("n"), F.col("pos"))).alias("b"))
    return best.select("b.label", "b.n")


def title_search(df: DataFrame, pattern: str = DEFAULT_TITLE_SEARCH) -> DataFrame:
    """The title of every matching row, repeats kept."""
    return df.where(F.col("title").rlike(pattern)).select("title")


def rating_distribution(df: DataFrame) -> DataFrame:
    """Rows per rating value, most common first."""
    return df.groupBy("rating").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "rating")


def whole_vs_half_stars(df: DataFrame) -> DataFrame:
    """Whole-star ratings, the rest, and all rows."""
    whole = F.col("rating") == F.floor("rating")
    return df.agg(
        F.count_if(whole).cast("bigint").alias("n_whole"),
        F.count_if(~F.coalesce(whole, F.lit(False))).cast("bigint").alias("n_half"),
        F.count("*").alias("n_total"),
    )


def _weeks(df: DataFrame) -> DataFrame:
    dated = df.withColumn("_date", utc_date("ts"))
    return dated.withColumns({"week": week_of_year("_date"), "day_of_week": day_of_week("_date")}).where(
        F.col("week").isNotNull()
    )


def weekly_average(df: DataFrame) -> DataFrame:
    """Mean rating per week of year (1 January starts week 1), years pooled."""
    return _weeks(df).groupBy("week").agg(F.avg("rating").alias("avg_rating"))


def weekday_deviation(df: DataFrame) -> DataFrame:
    """Per weekday, the mean of (rating - mean rating of the row's week).

    Uses ``mean(rating) - mean(week mean)`` per weekday, which needs only
    counts per (weekday, week): no join of the weekly means back to the rows.
    """
    weeks = _weeks(df)
    cells = weeks.groupBy("day_of_week", "week").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    week_avg = Window.partitionBy("week")
    cells = cells.withColumn("week_mean", F.sum("s").over(week_avg) / F.sum("n").over(week_avg))
    return cells.groupBy("day_of_week").agg(
        ((F.sum("s") - F.sum(F.col("n") * F.col("week_mean"))) / F.sum("n")).alias("avg_deviation")
    )


def genre_combination_stats(df: DataFrame, min_count: int = 1000) -> DataFrame:
    """Count, mean, sample sd, mean -/+ sd and rank by mean per whole genres text."""
    stats = (
        df.groupBy("genres")
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("avg_rating"),
            F.stddev_samp("rating").alias("sd_rating"),
        )
        .where(F.col("n") >= min_count)
    )
    rank = Window.orderBy("avg_rating", F.col("genres").asc_nulls_first())
    return stats.select(
        "genres",
        "n",
        "avg_rating",
        "sd_rating",
        (F.col("avg_rating") - F.col("sd_rating")).alias("lower"),
        (F.col("avg_rating") + F.col("sd_rating")).alias("upper"),
        F.row_number().over(rank).cast("int").alias("mean_rank"),
    )


def count_range(df: DataFrame, key: str) -> DataFrame:
    """Fewest and most rows per value of ``key``."""
    counts = df.groupBy(key).count()
    return counts.agg(F.min("count").alias("min_ratings"), F.max("count").alias("max_ratings"))


def popularity_histogram(df: DataFrame, key: str = "movie_id", width: int = 5000) -> DataFrame:
    """Keys per rounded row count: bucket = round_half_even(n / width) * width."""
    counts = df.groupBy(key).count()
    bucket = (F.bround(F.col("count") / F.lit(float(width)), 0) * width).cast("bigint")
    return counts.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n_movies"))


def rating_scale_by_year(df: DataFrame) -> DataFrame:
    """Per UTC year of rating time: rows, mean rating and share of half-star ratings.

    Shows when half stars entered the rating scale; rows with a null rating or
    a date outside years 1 to 9999 are left out.
    """
    dated = df.where(F.col("rating").isNotNull()).withColumn("year", F.year(utc_date("ts")))
    half = F.col("rating") != F.floor("rating")
    return (
        dated.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("avg_rating"),
            (F.count_if(half) / F.count("*")).alias("half_star_share"),
        )
    )
