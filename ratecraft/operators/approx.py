"""Approximate profiles for very large rating tables.

Sketches keep memory per task bounded however many rows a task reads, and
they merge, so partial sketches from many executors (or from earlier runs)
combine into one estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize

# log2 of the theta sketch's nominal entries: 2**16 retained hashes give a
# relative standard error of about 0.4%, and exact counts below that.
THETA_LG_K = 16
# percentile_approx accuracy: rank error at most about 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def distinct_sketches(ratings: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """One row of mergeable theta sketches of user_id and movie_id."""
    return ratings.agg(
        F.theta_sketch_agg("user_id", lg_k).alias("users"),
        F.theta_sketch_agg("movie_id", lg_k).alias("movies"),
    )


def estimate_distinct(sketches: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """Estimates from one or more sketch rows (the union of their inputs).

    Every estimate goes through a union, which keeps the ``2**lg_k``
    smallest hashes of the combined input: the union of the sketches of two
    inputs is the same sketch as that of their union, so the estimates agree.
    """
    merged = sketches.agg(
        F.theta_union_agg("users", lg_k).alias("users"),
        F.theta_union_agg("movies", lg_k).alias("movies"),
    )
    return merged.select(
        F.theta_sketch_estimate("users").alias("n_users"),
        F.theta_sketch_estimate("movies").alias("n_movies"),
    )


def approx_distinct_entities(ratings: DataFrame) -> DataFrame:
    return estimate_distinct(distinct_sketches(ratings))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Rating quartiles from a bounded-memory quantile summary."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return ratings.where(F.col("rating").isNotNull()).agg(q.alias("q")).select(
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def approx_user_activity_percentiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of ratings per user.

    Per-user counts are a grouped count (partial aggregation); the percentiles
    of those counts come from a bounded-memory summary.
    """
    counts = ratings.groupBy("user_id").count()
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    return counts.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_movies(ratings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-rated movies with their counts.

    Counting per movie is one partially aggregated shuffle whose size is the
    catalog, not the ratings, so the counts are exact at no extra cost; the
    top ``k`` is taken without a global sort (take-ordered).
    """
    counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n"))
    return counts.orderBy(F.desc("n"), "movie_id").limit(k)


def approx_genre_token_counts(ratings: DataFrame, movies: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Rows per single genre token for tokens holding at least ``min_share`` of rows.

    Rows are counted per movie (partial aggregation) before the catalog is
    joined, then per whole combination; the few combinations are exploded into
    tokens, and tokens under the share are dropped.  The counts are exact.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count("*").alias("c"))
    genres = per_movie.join(movies.select("movie_id", "genres"), "movie_id", "left")
    per_combo = genres.groupBy("genres").agg(F.sum("c").alias("c")).transform(materialize)
    total = per_combo.agg(F.sum("c")).first()[0] or 0
    tokens = per_combo.select(F.explode_outer(F.split("genres", r"\|", -1)).alias("genre"), "c")
    counts = tokens.groupBy("genre").agg(F.sum("c").alias("n"))
    return counts.where(F.col("n") >= F.lit(total * min_share)).select("genre", "n")
