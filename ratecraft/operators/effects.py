"""The additive rating model ``mu + movie + user + weekday + genre``.

Each effect is fitted once, in order, on the residual of the effects before
it (this is sequential back-fitting, not alternating least squares).  The
effects are penalised by ``lam``:

* movie and user: ``sum(residual) / (n + lam)``;
* weekday and genre: ``mean(residual) / (n + lam)`` -- the mean divided again
  by the support, as the original analysis defines them, which all but erases
  these two terms (``shrink="mean"``).  ``shrink="sum"`` gives the textbook
  form.

Data movement: the movie and user tables are one grouped aggregate each
(partial aggregation absorbs a blockbuster movie); the weekday and genre terms
come from one more aggregate keyed by (weekday, genres), a table of at most
7 x (genre combinations) rows.  The seven weekday values are folded into the
plan as a literal map, never joined.  Effect tables are stored before they are
joined back, so the planner sees their real file sizes: it broadcasts a table
under the broadcast threshold and shuffle-joins a larger one, where adaptive
execution splits the partition of a heavily rated movie.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize
from ratecraft.functions.calendar import weekday_from_ts

GENRE_MIN_COUNT = 1000


def with_weekday(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumn("day_of_week", weekday_from_ts(ts))


def _map_col(mapping: dict, key: Column) -> Column:
    if not mapping:
        return F.lit(None).cast("double")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(int(k)), F.lit(float(v) if v is not None else None).cast("double")]
    return F.element_at(F.create_map(*pairs), key)


def _shrunk(total: Column, n: Column, lam: float, shrink: str) -> Column:
    if shrink == "none":
        return total / n
    if shrink == "sum":
        return total / (n + F.lit(float(lam)))
    return (total / n) / (n + F.lit(float(lam)))


def global_mean_value(train: DataFrame, y: str = "rating") -> float:
    return train.agg(F.avg(y)).first()[0]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model.

    ``movie``: movie_id, b_i, n.  ``user``: user_id, b_u, n.  ``genre``:
    genres, g, n (may be None).  ``weekday``: day_of_week -> (d_i, n).
    """

    mu: float
    movie: DataFrame
    user: DataFrame
    weekday: dict
    genre: DataFrame | None
    lam: float = 0.0

    def weekday_frame(self, spark) -> DataFrame:
        rows = [(int(k), float(v[0]), int(v[1])) for k, v in sorted(self.weekday.items())]
        return spark.createDataFrame(rows, "day_of_week int, d_i double, n bigint")


def movie_effect(train: DataFrame, mu: float, lam: float = 0.0) -> DataFrame:
    """b_i = sum(rating - mu) / (n + lam) per movie."""
    return train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - F.lit(mu)) / (F.count("*") + F.lit(float(lam)))).alias("b_i"),
        F.count("*").alias("n"),
    )


def user_effect(train: DataFrame, mu: float, movie: DataFrame, lam: float = 0.0) -> DataFrame:
    """b_u = sum(rating - mu - b_i) / (n + lam) per user."""
    return (
        train.join(movie.select("movie_id", "b_i"), "movie_id", "left")
        .groupBy("user_id")
        .agg(
            (
                F.sum(F.col("rating") - F.lit(mu) - F.col("b_i"))
                / (F.count("*") + F.lit(float(lam)))
            ).alias("b_u"),
            F.count("*").alias("n"),
        )
    )


def residual_groups(
    train: DataFrame, mu: float, movie: DataFrame, user: DataFrame
) -> DataFrame:
    """Residual sums after mu, b_i and b_u per (day_of_week, genres)."""
    return (
        with_weekday(train)
        .join(movie.select("movie_id", "b_i"), "movie_id", "left")
        .join(user.select("user_id", "b_u"), "user_id", "left")
        .groupBy("day_of_week", "genres")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("rating") - F.lit(mu) - F.col("b_i") - F.col("b_u")).alias("s"),
        )
    )


def weekday_from_groups(groups: DataFrame, lam: float = 0.0, shrink: str = "none") -> dict:
    """day_of_week -> (d_i, n) from ``residual_groups``; 7 rows at most."""
    rows = groups.groupBy("day_of_week").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    rows = rows.select(
        "day_of_week", _shrunk(F.col("s"), F.col("n"), lam, shrink).alias("d_i"), "n"
    ).collect()
    return {r["day_of_week"]: (r["d_i"], r["n"]) for r in rows}


def genre_from_groups(
    groups: DataFrame,
    weekday: dict,
    lam: float = 0.0,
    shrink: str = "none",
    min_count: int = GENRE_MIN_COUNT,
    keep_small: bool = False,
) -> DataFrame:
    """Genre effect per whole genres text from ``residual_groups``.

    Subtracts each row's weekday effect (``sum(s - n * d_i)``).  Groups under
    ``min_count`` rows are dropped, or kept with g = 0 when ``keep_small``.
    """
    d = _map_col({k: v[0] for k, v in weekday.items()}, F.col("day_of_week"))
    agg = groups.groupBy("genres").agg(
        F.sum("n").alias("n"), F.sum(F.col("s") - F.col("n") * d).alias("num")
    )
    g = _shrunk(F.col("num"), F.col("n"), lam, shrink)
    if keep_small:
        return agg.select("genres", F.when(F.col("n") >= min_count, g).otherwise(0.0).alias("g"), "n")
    return agg.where(F.col("n") >= min_count).select("genres", g.alias("g"), "n")


def fit_additive_model(
    train: DataFrame,
    lam: float = 0.0,
    penalised: bool = True,
    min_count: int = GENRE_MIN_COUNT,
    shrink: str = "mean",
) -> AdditiveModel:
    """Fit all four effects.

    ``penalised=False`` gives plain means (the unpenalised model; genre groups
    under ``min_count`` are absent).  ``penalised=True`` uses ``lam`` with the
    movie/user sums and ``shrink`` for weekday and genre (groups under
    ``min_count`` get g = 0).  Effect tables are checkpointed: each is joined
    back to the ratings more than once.
    """
    mu = global_mean_value(train)
    lam_mv = float(lam) if penalised else 0.0
    movie = movie_effect(train, mu, lam_mv).transform(materialize)
    user = user_effect(train, mu, movie, lam_mv).transform(materialize)
    groups = residual_groups(train, mu, movie, user).transform(materialize)
    wd_shrink = shrink if penalised else "none"
    weekday = weekday_from_groups(groups, lam_mv, wd_shrink)
    genre = genre_from_groups(
        groups, weekday, lam_mv, wd_shrink, min_count, keep_small=penalised
    ).transform(materialize)
    return AdditiveModel(mu, movie, user, weekday, genre, float(lam) if penalised else 0.0)


def predict(
    model: AdditiveModel,
    df: DataFrame,
    use_weekday: bool = True,
    use_genre: bool = True,
    unseen: str = "null",
) -> DataFrame:
    """Add ``pred`` = mu + b_i + b_u (+ d_i) (+ g) to each row of ``df``.

    A genres text absent from the model contributes 0 (null genres match the
    null group).  Any other missing term makes ``pred`` null, unless
    ``unseen="zero"``, which scores unknown movies and users with 0.
    """
    cols = df.columns
    scored = df.join(model.movie.select("movie_id", "b_i"), "movie_id", "left")
    scored = scored.join(model.user.select("user_id", "b_u"), "user_id", "left")
    bi, bu = F.col("b_i"), F.col("b_u")
    if unseen == "zero":
        bi, bu = F.coalesce(bi, F.lit(0.0)), F.coalesce(bu, F.lit(0.0))
    pred = F.lit(model.mu) + bi + bu
    if use_weekday:
        d = _map_col({k: v[0] for k, v in model.weekday.items()}, weekday_from_ts("ts"))
        if unseen == "zero":
            d = F.coalesce(d, F.lit(0.0))
        pred = pred + d
    if use_genre and model.genre is not None:
        genre = model.genre.select(F.col("genres").alias("_genres"), "g")
        scored = scored.join(genre, scored["genres"].eqNullSafe(genre["_genres"]), "left")
        pred = pred + F.coalesce(F.col("g"), F.lit(0.0))
    return scored.select(*cols, pred.alias("pred"))
