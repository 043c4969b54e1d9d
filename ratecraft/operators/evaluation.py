"""What a fitted model is worth: hits among recommended movies, and gains from further terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.calendar import SECONDS_PER_DAY, with_calendar
from ratecraft.operators.effects import AdditiveModel, predict
from ratecraft.operators.ranking import with_place
from ratecraft.operators.recommend import rank_catalog
from ratecraft.sources.storage import materialize

TIME_TERMS = ("week", "weekday", "hour", "year")


def recommendation_hits(
    model: AdditiveModel, train: DataFrame, test: DataFrame, movies: DataFrame, k: int = 10, liked_from: float = 4.0
) -> DataFrame:
    """How often the first ``k`` unseen movies of a user include one that the user likes in ``test``.

    Two rankings are compared: ``model`` by movie plus genre effect, and ``popular`` by
    number of training ratings.  Returns ``ranking``, ``n_users`` (users with a liked
    movie), ``n_liked``, ``n_hits`` and ``hit_rate`` (share of users with a hit).

    Both rank the catalog once for all users.  A liked movie is in a user's list if its
    place, less the number of the user's seen movies before it, is ``k`` or lower, so no
    list is ever made.  A user's rows meet in one task, one for each movie at most.
    """
    by_merit = rank_catalog(model, movies).join(model.movie.select("movie_id", "n"), "movie_id")
    places = with_place(
        by_merit.select("movie_id", "n", F.col("place").alias("model")), [F.desc("n"), F.asc("movie_id")], "popular"
    )
    likes = F.coalesce(F.col("rating") >= liked_from, F.lit(False))
    pairs = (
        train.select("user_id", "movie_id", F.lit(True).alias("seen"), F.lit(False).alias("liked"))
        .unionByName(test.where(likes).select("user_id", "movie_id", F.lit(False).alias("seen"), F.lit(True).alias("liked")))
        .groupBy("user_id", "movie_id")
        .agg(F.max("seen").alias("seen"), F.max("liked").alias("liked"))
        .join(places.select("movie_id", "model", "popular"), "movie_id")
    )
    wanted = F.col("liked") & ~F.col("seen")

    def hit(ranking: str) -> Column:
        seen_before = F.count_if("seen").over(Window.partitionBy("user_id").orderBy(ranking))
        return wanted & (F.col(ranking) - seen_before <= k)

    rankings = ("model", "popular")
    users = (
        pairs.select("user_id", wanted.alias("wanted"), *[hit(r).alias(r) for r in rankings])
        .groupBy("user_id")
        .agg(F.count_if("wanted").alias("n_liked"), *[F.count_if(r).alias(r) for r in rankings])
        .where("n_liked > 0")
    )
    total = users.agg(
        F.count("*").alias("n_users"),
        F.coalesce(F.sum("n_liked"), F.lit(0)).alias("n_liked"),
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in rankings],
        *[F.avg((F.col(r) > 0).cast("double")).alias(f"{r}_rate") for r in rankings],
    )
    lines = [
        F.struct(
            F.lit(r).alias("ranking"), "n_users", "n_liked", F.col(r).alias("n_hits"), F.col(f"{r}_rate").alias("hit_rate")
        )
        for r in rankings
    ]
    return total.select(F.inline(F.array(*lines)))


def time_term_gains(model: AdditiveModel, train: DataFrame, test: DataFrame, lam: float = 4.0) -> DataFrame:
    """Test error of ``model`` alone and with one further effect of the rating's time.

    Terms are the week of the year, weekday, hour and year in UTC; each is fitted on the
    model's errors on ``train`` as sum / (n + ``lam``).  Rows without a date, and groups
    that ``train`` lacks, get no effect.  Returns ``term``, ``rmse_base`` and
    ``rmse_with``, always one row for each term.

    Count, sum and sum of squares of the errors in each group are all that both the fit
    and the test error need, so one pass over the ratings serves all terms.
    """
    columns = ["user_id", "movie_id", "rating", "ts", "genres"]
    rows = train.select(*columns, F.lit(False).alias("held")).unionByName(
        test.select(*columns, F.lit(True).alias("held"))
    )
    off = F.col("rating") - F.col("pred")
    hour = F.floor(F.pmod("ts", F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
    groups = {
        "week": F.col("week"),
        "weekday": F.col("day_of_week"),
        "hour": F.when(F.col("rating_date").isNotNull(), hour),
        "year": F.year("rating_date"),
    }
    terms = [F.struct(F.lit(t).alias("term"), groups[t].alias("value")) for t in TIME_TERMS]
    errors = with_calendar(predict(model, rows)).select("held", off.alias("off"), F.inline(F.array(*terms)))

    def both(name: str, agg) -> list[Column]:
        return [agg(F.when(F.col("held") == held, F.col("off"))).alias(f"{name}_{part}") for held, part in ((False, "train"), (True, "test"))]

    sums = materialize(
        errors.groupBy("term", "value").agg(
            *both("n", F.count),
            *both("s", F.sum),
            F.sum(F.when(F.col("held"), F.col("off") * F.col("off"))).alias("squares"),
            F.count_if(F.col("held") & F.col("off").isNull()).alias("missing"),
        )
    )
    fitted = F.when(F.col("value").isNotNull() & (F.col("n_train") > 0), F.col("s_train") / (F.col("n_train") + lam))
    effect = F.coalesce(fitted, F.lit(0.0))
    with_term = F.col("squares") - 2 * effect * F.col("s_test") + effect * effect * F.col("n_test")

    def rmse(squares: Column) -> Column:
        return F.when((F.sum("missing") == 0) & (F.sum("n_test") > 0), F.sqrt(F.sum(squares) / F.sum("n_test")))

    found = sums.groupBy("term").agg(rmse(F.col("squares")).alias("rmse_base"), rmse(with_term).alias("rmse_with"))
    every = train.sparkSession.createDataFrame([(t,) for t in TIME_TERMS], "term string")
    return every.join(found, "term", "left")
