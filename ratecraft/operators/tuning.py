"""Penalty sweep: fit and score the four-effect model for a whole grid at once.

Refitting per penalty would cost ten joins and four aggregations per grid
value.  Instead every pass carries one column per penalty, so the sweep costs
the same number of passes over the ratings whatever the grid size:

1. per movie: ``s = sum(rating - mu)`` and ``n``; then ``b_i(l) = s / (n + l)``;
2. per user: ``sum(rating - mu)`` and ``sum(b_i(l))`` for every ``l``, giving
   ``b_u(l)`` as an array;
3. per weekday: residual sums for every ``l``, and per (weekday, genres) those
   that the genre term needs; both effects follow from these small tables;
4. one scoring pass over test with a squared-error sum per ``l``.

Slot 0 of every array is the unpenalised fit (``l = 0`` with plain means),
which the genre term of the sweep uses, as the original tuning loop does, and
which also yields the unpenalised leaderboard steps in the same pass.

Under many penalties a user's array is far wider than a rating, so such arrays are
never stored or shuffled: narrow rating rows go to the tasks of their users, which
add up the arrays where they are used.  Several fits over one split share its ratings
as ``MovieRatings``, stored by user, and then shuffle none of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize
from ratecraft.functions.calendar import weekday_from_ts
from ratecraft.functions.metrics import clamp
from ratecraft.operators.effects import GENRE_MIN_COUNT

# Up to so many slots, a user's array is stored: it takes less room than the user's ratings.
STORED_SLOTS = 4


def penalty_grid(start: float = 0.0, stop: float = 10.0, step: float = 0.25) -> list[float]:
    """Evenly spaced penalties from ``start`` to ``stop`` inclusive."""
    count = int(round((stop - start) / step)) + 1
    return [start + i * step for i in range(count)]


def _array_map(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, values in mapping.items():
        pairs += [F.lit(int(k)), F.array(*[F.lit(float(v)) for v in values])]
    return F.element_at(F.create_map(*pairs), key)


@dataclass(frozen=True)
class MovieRatings:
    """Ratings with the sums of their movies, from which a fit starts."""

    mu: float
    movie: DataFrame  # movie_id, s, n_i
    rows: DataFrame  # user_id, rating, day_of_week, genres, s, n_i
    by_user: bool = False  # the rows are stored in buckets of users


@dataclass(frozen=True)
class GridFit:
    """Effects for ``slots`` = [0.0 (unpenalised)] + penalties."""

    mu: float
    slots: list[float]
    movie: DataFrame  # movie_id, s, n
    user: DataFrame  # user_id, n_u, bu array<double>; stored, or computed where it is used
    weekday0: dict  # day_of_week -> unpenalised d_i
    weekday: dict  # day_of_week -> [penalised d_i per slot]
    weekday_n: dict  # day_of_week -> n
    genre: DataFrame  # genres, n, g0 (unpenalised, null under min_count), g array

    def b_i(self, k: int) -> Column:
        return F.col("s") / (F.col("n_i") + F.lit(self.slots[k]))


def join_movies(train: DataFrame) -> MovieRatings:
    """Sum up the ratings of every movie and attach the sums to each of them."""
    # One pass gives the per-movie sums; the global mean follows from that
    # small stored table (sum of sums / sum of counts) without another pass.
    movie_sums = (
        train.groupBy("movie_id")
        .agg(F.sum("rating").alias("sr"), F.count("*").alias("n_i"))
        .transform(materialize)
    )
    mu = movie_sums.agg(F.sum("sr") / F.sum("n_i")).first()[0]
    movie = movie_sums.select("movie_id", (F.col("sr") - F.col("n_i") * F.lit(mu)).alias("s"), "n_i")
    # Read twice by a fit.  A weekday is shuffled instead of a time, and a movie's sums take
    # little room in the stored rows, which the join leaves in the order of movies.
    rated = (
        train.select("user_id", "movie_id", "rating", weekday_from_ts("ts").alias("day_of_week"), "genres")
        .join(movie, "movie_id", "left")
        .drop("movie_id")
        .transform(materialize)
    )
    return MovieRatings(mu, movie, rated)


def fit_grid(
    train: DataFrame | MovieRatings,
    penalties: list[float],
    genre_residual: str = "unpenalised",
    min_count: int = GENRE_MIN_COUNT,
) -> GridFit:
    """Fit the penalised model for every penalty in one set of passes.

    ``genre_residual="unpenalised"``: the genre numerator uses the unpenalised
    movie, user and weekday effects (the tuning loop's form).  ``"penalised"``
    uses the penalised ones of the same slot (the final fit's form).
    """
    slots = [0.0] + [float(x) for x in penalties]
    r = F.col("rating")
    joined = train if isinstance(train, MovieRatings) else join_movies(train)
    mu, movie, rated = joined.mu, joined.movie, joined.rows

    def bi(k: int) -> Column:
        return F.col("s") / (F.col("n_i") + F.lit(slots[k]))

    many = len(slots) > STORED_SLOTS
    if many and not joined.by_user:
        # Partial sums of a user would be wider than the few ratings they stand for.
        rated = rated.repartition("user_id")
    user_sums = (
        rated.groupBy("user_id")
        .agg(
            F.count("*").alias("n_u"),
            F.sum(r - F.lit(mu)).alias("t"),
            *[F.sum(bi(k)).alias(f"a{k}") for k in range(len(slots))],
        )
    )
    user = user_sums.select(
        "user_id",
        F.col("n_u"),
        F.array(
            *[
                (F.col("t") - F.col(f"a{k}")) / (F.col("n_u") + F.lit(slots[k]))
                for k in range(len(slots))
            ]
        ).alias("bu"),
    )
    if not many and not joined.by_user:
        user = materialize(user)

    def residual_sums(ks) -> list[Column]:
        return [F.sum(r - F.lit(mu) - bi(k) - F.col("bu")[k]).alias(f"r{k}") for k in ks]

    every = range(len(slots))
    # The tuning loop's genre term needs slot 0 only.  Sums for many penalties are then made
    # for seven weekdays, not for every pair of a weekday and genres.
    apart = many and genre_residual == "unpenalised"
    left = rated.join(user.select("user_id", "bu"), "user_id", "left")
    groups = (
        left.groupBy("day_of_week", "genres")
        .agg(F.count("*").alias("n"), *residual_sums([0] if apart else every))
        .transform(materialize)
    )
    if apart:
        wd_rows = left.groupBy("day_of_week").agg(F.count("*").alias("n"), *residual_sums(every)).collect()
    else:
        sums = [F.sum(c).alias(c) for c in ("n", *[f"r{k}" for k in every])]
        wd_rows = groups.groupBy("day_of_week").agg(*sums).collect()
    weekday_n = {w["day_of_week"]: w["n"] for w in wd_rows}
    weekday0 = {w["day_of_week"]: w["r0"] / w["n"] for w in wd_rows}
    weekday = {
        w["day_of_week"]: [(w[f"r{k}"] / w["n"]) / (w["n"] + slots[k]) for k in range(len(slots))]
        for w in wd_rows
    }

    dow = F.col("day_of_week")
    d0 = F.element_at(
        F.create_map(*[x for k, v in weekday0.items() for x in (F.lit(int(k)), F.lit(float(v)))]),
        dow,
    )
    d_pen = _array_map(weekday, dow)
    n = F.col("n")
    if genre_residual == "unpenalised":
        nums = [F.sum(F.col("r0") - n * d0).alias("num0")]
    else:
        nums = [F.sum(F.col("r0") - n * d0).alias("num0")] + [
            F.sum(F.col(f"r{k}") - n * d_pen[k]).alias(f"num{k}") for k in range(1, len(slots))
        ]
    gagg = groups.groupBy("genres").agg(F.sum("n").alias("n"), *nums)
    big = F.col("n") >= min_count

    def g(k: int) -> Column:
        num = F.col("num0") if genre_residual == "unpenalised" or k == 0 else F.col(f"num{k}")
        return F.when(big, (num / F.col("n")) / (F.col("n") + F.lit(slots[k]))).otherwise(0.0)

    # Computed from the small stored groups table when it is used.
    genre = gagg.select(
        "genres",
        "n",
        F.when(big, F.col("num0") / F.col("n")).alias("g0"),
        F.array(*[g(k) for k in range(len(slots))]).alias("g"),
    )
    return GridFit(mu, slots, movie, user, weekday0, weekday, weekday_n, genre)


def _weekday_table(fit: GridFit, spark) -> DataFrame:
    """Seven rows: day_of_week, the unpenalised d_i and the array of penalised ones."""
    rows = [(int(k), float(fit.weekday0[k]), [float(v) for v in fit.weekday[k]]) for k in sorted(fit.weekday)]
    return spark.createDataFrame(rows, "day_of_week int, d0 double, d array<double>")


def scoring_rows(fit: GridFit, df: DataFrame) -> DataFrame:
    """Rows of ``df`` with every effect of ``fit`` attached, ready for ``grid_predictions``.

    Rows that have the sums of their movies (as those of ``MovieRatings``) keep them.
    Users come last, as their arrays are the widest: no later join shuffles them.
    """
    # Genres without an effect of their own add 0, as unknown ones do.  The few others are
    # stored, so that the planner knows their size before it shuffles any rating.
    genre = materialize(fit.genre.where("g0 IS NOT NULL").select(F.col("genres").alias("_genres"), "g0", "g"))
    # At most seven rows, one per weekday: a broadcast with a proven bound.
    weekday = F.broadcast(_weekday_table(fit, df.sparkSession))
    if "n_i" not in df.columns:
        df = df.withColumn("day_of_week", weekday_from_ts("ts")).join(fit.movie, "movie_id", "left")
    return (
        df.join(genre, df["genres"].eqNullSafe(genre["_genres"]), "left")
        .join(weekday, "day_of_week", "left")
        .join(fit.user.select("user_id", "bu"), "user_id", "left")
    )


def grid_predictions(fit: GridFit, df: DataFrame) -> dict[str, Column]:
    """Prediction columns over ``scoring_rows`` rows.

    Keys: 'step1'..'step5' (unpenalised mean, + movie, + user, + weekday,
    + genre; steps 4 and 5 before clamping) and 'pen{k}' for slot k >= 1.
    """
    mu = F.lit(fit.mu)
    d0 = F.col("d0")
    d_pen = F.col("d")
    bi0 = F.col("s") / F.col("n_i")
    bu = F.col("bu")
    preds = {
        "step1": mu,
        "step2": mu + bi0,
        "step3": mu + bi0 + bu[0],
        "step4": mu + bi0 + bu[0] + d0,
        "step5": mu + bi0 + bu[0] + d0 + F.coalesce(F.col("g0"), F.lit(0.0)),
    }
    for k in range(1, len(fit.slots)):
        bi_k = F.col("s") / (F.col("n_i") + F.lit(fit.slots[k]))
        preds[f"pen{k}"] = mu + bi_k + bu[k] + d_pen[k] + F.coalesce(F.col("g")[k], F.lit(0.0))
    return preds


def score_grid(fit: GridFit, test: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """One row of RMSEs: step1..step5 (4 and 5 clamped) and an array per slot.

    All RMSEs come from one aggregation over the scored rows; an RMSE is null
    when any of its predictions is null.
    """
    rows = scoring_rows(fit, test)
    preds = grid_predictions(fit, rows)
    y = F.col("rating")

    def sse(p: Column) -> Column:
        return F.sum((y - p) * (y - p))

    def nulls(p: Column) -> Column:
        return F.count_if(p.isNull())

    aggs = [F.count("*").alias("n")]
    for step in ("step1", "step2", "step3"):
        aggs += [sse(preds[step]).alias(f"{step}_sse"), nulls(preds[step]).alias(f"{step}_null")]
    for step in ("step4", "step5"):
        c = clamp(preds[step], lo, hi)
        aggs += [sse(c).alias(f"{step}_sse"), nulls(c).alias(f"{step}_null")]
    pen = [k for k in range(1, len(fit.slots))]
    aggs += [sse(preds[f"pen{k}"]).alias(f"pen{k}_sse") for k in pen]
    # A row lacks the same effects under every penalty, so one count serves all.
    aggs += [nulls(preds[f"pen{k}"]).alias("pen_null") for k in pen[:1]]
    summed = rows.agg(*aggs)

    def rmse_of(name: str, missing: str | None = None) -> Column:
        return F.when(F.col(missing or f"{name}_null") == 0, F.sqrt(F.col(f"{name}_sse") / F.col("n")))

    return summed.select(
        *[rmse_of(s).alias(s) for s in ("step1", "step2", "step3", "step4", "step5")],
        F.array(*[F.lit(fit.slots[k]) for k in pen]).alias("lams"),
        F.array(*[rmse_of(f"pen{k}", "pen_null") for k in pen]).alias("rmses"),
    )


def sweep_table(scores: DataFrame) -> DataFrame:
    """(lam, rmse) rows from ``score_grid``'s arrays."""
    return scores.select(F.inline(F.arrays_zip(F.col("lams").alias("lam"), F.col("rmses").alias("rmse"))))


def lambda_sweep(
    train: DataFrame, test: DataFrame, penalties: list[float] | None = None
) -> DataFrame:
    """Unclamped test RMSE of the penalised four-effect model per penalty."""
    penalties = penalty_grid() if penalties is None else penalties
    return sweep_table(score_grid(fit_grid(train, penalties), test))


def best_lambda(sweep: DataFrame, digits: int = 6) -> DataFrame:
    """The penalty with the least RMSE rounded to ``digits``; smaller lam wins ties.

    Always one row; both columns are null if no penalty has an RMSE.
    """
    ranked = sweep.where(F.col("rmse").isNotNull()).select(
        "lam", "rmse", F.round("rmse", digits).alias("_r")
    )
    return ranked.agg(F.min_by(F.struct("lam", "rmse"), F.struct("_r", "lam")).alias("b")).select("b.lam", "b.rmse")
