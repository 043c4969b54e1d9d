"""Recommendations from the additive model.

A movie's merit (movie plus genre effect) is the same for every user, so the
catalog is ranked once and each user gets the first places not yet seen.  Which
places those are follows from the user's own ratings alone; no user is ever
compared with the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.metrics import clamp
from ratecraft.operators.effects import AdditiveModel
from ratecraft.operators.enrich import number_catalog_rows
from ratecraft.operators.ranking import with_place
from ratecraft.sources.storage import materialize


def rank_catalog(model: AdditiveModel, movies: DataFrame) -> DataFrame:
    """Movies with a movie effect by falling merit: ``place`` from 1, ties to the smaller id."""
    genre = model.genre.select(F.col("genres").alias("_genres"), "g")
    known = number_catalog_rows(movies).where("catalog_row = 1").join(model.movie.select("movie_id", "b_i"), "movie_id")
    merit = F.col("b_i") + F.coalesce("g", F.lit(0.0))
    scored = known.join(genre, F.col("genres").eqNullSafe(F.col("_genres")), "left").withColumn("merit", merit)
    return with_place(
        scored.select("movie_id", "title", "merit"), [F.desc(F.round("merit", 9)), F.asc("movie_id")]
    )


def recommend_movies(model: AdditiveModel, ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For every user of the model, the ``k`` best movies without any rating row of that user.

    If ``p`` is the place of a user's j-th best seen movie, ``p - j`` unseen movies
    rank above it.  The i-th unseen movie therefore stands at place ``i`` plus the
    number of seen movies with fewer than ``i`` unseen ones above them.
    """
    ranked = rank_catalog(model, movies).transform(materialize)
    seen = ratings.select("user_id", "movie_id").distinct().join(ranked.select("movie_id", "place"), "movie_id")
    nth_seen = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    above = (
        seen.withColumn("unseen_above", F.col("place") - nth_seen)
        .where(F.col("unseen_above") < k)
        .groupBy("user_id")
        .agg(F.array(*[F.count_if(F.col("unseen_above") < i) for i in range(1, k + 1)]).alias("shift"))
    )
    ranks = F.posexplode(F.coalesce("shift", F.array_repeat(F.lit(0).cast("bigint"), k))).alias("i", "moved")
    places = (
        model.user.select("user_id", "b_u")
        .join(above, "user_id", "left")
        .select("user_id", "b_u", ranks)
        .select("user_id", "b_u", (F.col("i") + 1).alias("rank"), (F.col("i") + 1 + F.col("moved")).alias("place"))
    )
    pred = F.lit(model.mu) + F.col("b_u") + F.col("merit")
    return (
        places.join(ranked, "place")
        .withColumn("pred", pred)
        .select("user_id", "rank", "movie_id", "title", clamp("pred").alias("pred"))
    )
