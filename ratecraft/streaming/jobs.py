"""Streaming jobs over the ratings and raw rating lines.

Every job reads its table as a stream with a declared schema, keeps running
state in Structured Streaming's state store (checkpointed under the job's
folder, so a restart resumes), and writes micro-batches through the
exactly-once sinks of ``ratecraft.streaming.sinks``.  Each function processes
what is available, stops, and returns the current result as a DataFrame.
No watermark is set: late rows, however late, update their day or key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.calendar import utc_date, week_of_year, weekday_from_ts
from ratecraft.functions.metrics import clamp
from ratecraft.plans.modelling import final_model_run, model_from_export, split_run
from ratecraft.session import job_folder
from ratecraft.sources.lines import parse_rating_lines, rating_lines_accepted
from ratecraft.sources.storage import is_folder
from ratecraft.sources.tables import LINES_SCHEMA, RATINGS_SCHEMA, table_path
from ratecraft.streaming.sinks import batch_writer, current_values, read_batches, run_available
from ratecraft.plans.sql import (
    DATE as _DATE,
    DOW as _DOW,
    RATING_LINES_PARSED as _RL,
    WEEK as _WEEK,
    WITH_MODEL as _M,
    clamp_sql as _clamp,
)


def read_stream(
    spark: SparkSession, data_dir: str, table: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the files of a table, all new ones in one micro-batch or ``max_files`` at a time.

    A table stored as a folder is streamed as is; a table stored as a single
    file is streamed from its folder with a file-name filter, since the file
    source watches folders.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def _running_aggregate(
    spark: SparkSession,
    data_dir: str,
    job: str,
    table: str,
    aggregated: DataFrame,
    keys: list[str],
    values: list[str],
    *identity: object,
) -> DataFrame:
    # Keyed by the table's location, not its files: a stream resumes over a
    # growing table and only reads files it has not seen.
    folder = job_folder(spark, job, table_path(data_dir, table), *identity)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(batch_writer(f"{folder}/changes"))
    last_batch = run_available(writer, f"{folder}/checkpoint")
    return current_values(spark, folder, aggregated.schema, keys, values, last_batch)


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streamed rating lines; append typed rows, with rejected lines in a partition of their own."""
    folder = job_folder(spark, "stream_ingest_rating_lines", table_path(data_dir, "rating_lines"))
    parsed = parse_rating_lines(read_stream(spark, data_dir, "rating_lines", LINES_SCHEMA))
    writer = parsed.writeStream.foreachBatch(batch_writer(f"{folder}/parsed", ["accepted"]))
    run_available(writer, f"{folder}/checkpoint")
    return rating_lines_accepted(read_batches(spark, f"{folder}/parsed", parsed.schema))


def stream_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of ratings per rating value (null is a value)."""
    counts = read_stream(spark, data_dir, "ratings", RATINGS_SCHEMA).groupBy("rating").agg(
        F.count("*").alias("n")
    )
    return _running_aggregate(
        spark, data_dir, "stream_rating_distribution", "ratings", counts, ["rating"], ["n"]
    )


def stream_movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-movie count and mean, and the deviation from the overall mean."""
    sums = (
        read_stream(spark, data_dir, "ratings", RATINGS_SCHEMA)
        .where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    )
    state = _running_aggregate(
        spark, data_dir, "stream_movie_effect", "ratings", sums, ["movie_id"], ["n", "s"]
    )
    mu = state.agg(F.sum("s") / F.sum("n")).first()[0]
    return state.select(
        "movie_id",
        "n",
        (F.col("s") / F.col("n")).alias("avg_rating"),
        (F.col("s") / F.col("n") - F.lit(mu)).alias("b_i"),
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: ratings, distinct users and mean rating, late rows included.

    State is kept per (day, user), so the distinct-user count is exact and the
    state is spread over the cluster by key instead of one set per day.
    """
    pairs = (
        read_stream(spark, data_dir, "ratings", RATINGS_SCHEMA)
        .withColumn("rating_date", utc_date("ts"))
        .where(F.col("rating_date").isNotNull())
        .groupBy("rating_date", "user_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("c"))
    )
    state = _running_aggregate(
        spark, data_dir, "stream_daily_activity", "ratings", pairs, ["rating_date", "user_id"], ["n", "s", "c"]
    )
    return state.groupBy("rating_date").agg(
        F.sum("n").alias("n_ratings"),
        F.count("*").alias("n_users"),
        (F.sum("s") / F.sum("c")).alias("avg_rating"),
    )


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running ratings per user, and the 50th, 90th and 99th percentile of these counts.

    A percentile is the smallest count that enough users stay at or below.  Users
    are reduced to a count per distinct activity before the percentiles are
    taken, so their memory grows with the distinct counts only.
    """
    counts = read_stream(spark, data_dir, "ratings", RATINGS_SCHEMA).groupBy("user_id").agg(F.count("*").alias("n"))
    state = _running_aggregate(spark, data_dir, "stream_user_activity", "ratings", counts, ["user_id"], ["n"])
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    found = state.agg(*[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY n)").alias(m) for m, q in shares.items()])
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("n")) for m in shares])
    percentiles = found.select(F.inline(measures)).select("measure", F.lit(None).cast("bigint").alias("user_id"), "n")
    return state.select(F.lit("user").alias("measure"), "user_id", "n").unionByName(percentiles)


def stream_weekly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean rating per week of year, years pooled."""
    weeks = (
        read_stream(spark, data_dir, "ratings", RATINGS_SCHEMA)
        .where(F.col("rating").isNotNull())
        .withColumn("week", week_of_year(utc_date("ts")))
        .where(F.col("week").isNotNull())
        .groupBy("week")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    )
    state = _running_aggregate(spark, data_dir, "stream_weekly_average", "ratings", weeks, ["week"], ["n", "s"])
    return state.select("week", (F.col("s") / F.col("n")).alias("avg_rating"), "n")


def stream_top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies of each UTC month, ties to the smaller id; late rows count.

    State is one exact count per month and movie: it grows with the catalog and the
    months, not with the ratings.
    """
    month = F.trunc(utc_date("ts"), "month")
    counts = (
        read_stream(spark, data_dir, "ratings", RATINGS_SCHEMA)
        .withColumn("month", month)
        .where("month IS NOT NULL")
        .groupBy("month", "movie_id")
        .agg(F.count("*").alias("n"))
    )
    state = _running_aggregate(spark, data_dir, "stream_top_movies", "ratings", counts, ["month", "movie_id"], ["n"])
    order = Window.partitionBy("month").orderBy(F.desc("n"), "movie_id")
    ranked = state.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "movie_id", "n")


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the RMSE of the exported final model on newly streamed lines.

    Terms missing from the model count as 0 (new users get no user term) and
    the genre term is not used; predictions are clamped to [1, 5].
    """
    run = split_run(spark, data_dir)
    export = final_model_run(run)
    model = model_from_export(export)
    rows = rating_lines_accepted(parse_rating_lines(read_stream(spark, data_dir, "rating_lines", LINES_SCHEMA)))
    movie = model.movie.select("movie_id", "b_i")
    user = model.user.select("user_id", "b_u")
    weekday = F.element_at(
        F.create_map(*[x for k, v in model.weekday.items() for x in (F.lit(int(k)), F.lit(float(v[0])))]),
        weekday_from_ts("ts"),
    )
    pred = clamp(
        F.lit(model.mu)
        + F.coalesce(F.col("b_i"), F.lit(0.0))
        + F.coalesce(F.col("b_u"), F.lit(0.0))
        + F.coalesce(weekday, F.lit(0.0))
    )
    err = F.col("rating") - pred
    daily = (
        rows.join(movie, "movie_id", "left")
        .join(user, "user_id", "left")
        .withColumn("rating_date", utc_date("ts"))
        .where(F.col("rating_date").isNotNull())
        .groupBy("rating_date")
        .agg(F.count("*").alias("n"), F.sum(err * err).alias("sse"))
    )
    state = _running_aggregate(
        spark,
        data_dir,
        "stream_prediction_error",
        "rating_lines",
        daily,
        ["rating_date"],
        ["n", "sse"],
        run.key,
    )
    return state.select("rating_date", "n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))


# --- DuckDB statements of the final results (the whole table as one batch) --


STREAM_INGEST_RATING_LINES_SQL = "WITH " + _RL + "\nSELECT user_id, movie_id, rating, ts FROM rl_ok"
STREAM_RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"
STREAM_MOVIE_EFFECT_SQL = """SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating,
       avg(rating) - (SELECT avg(rating) FROM ratings) AS b_i
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""
STREAM_DAILY_ACTIVITY_SQL = f"""SELECT rating_date, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating
FROM (SELECT *, {_DATE} AS rating_date FROM ratings) WHERE rating_date IS NOT NULL GROUP BY rating_date"""
STREAM_USER_ACTIVITY_SQL = """WITH users AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id),
steps AS (SELECT n, sum(count(*)) OVER (ORDER BY n) AS upto, (SELECT count(*) FROM users) AS total FROM users GROUP BY n)
SELECT 'user' AS measure, user_id, n FROM users
UNION ALL SELECT 'p50', NULL, min(n) FROM steps WHERE upto * 100 >= total * 50
UNION ALL SELECT 'p90', NULL, min(n) FROM steps WHERE upto * 100 >= total * 90
UNION ALL SELECT 'p99', NULL, min(n) FROM steps WHERE upto * 100 >= total * 99"""
STREAM_WEEKLY_AVERAGE_SQL = f"""SELECT week, avg(rating) AS avg_rating, count(*) AS n
FROM (SELECT rating, {_WEEK} AS week FROM ratings WHERE rating IS NOT NULL)
WHERE week IS NOT NULL GROUP BY week"""
STREAM_PREDICTION_ERROR_SQL = (
    _M.rstrip()
    + ",\n"
    + _RL
    + """,
pe AS (
  SELECT l.rating, """
    + _DATE.replace("ts", "l.ts")
    + """ AS rating_date,
         """
    + _clamp(
        "(m.mu + coalesce(bi.b_i, 0) + coalesce(bu.b_u, 0) + coalesce(di.d_i, 0))"
    )
    + """ AS pred
  FROM rl_ok l CROSS JOIN f_mu m
  LEFT JOIN f_bi bi ON l.movie_id = bi.movie_id
  LEFT JOIN f_bu bu ON l.user_id = bu.user_id
  LEFT JOIN f_di di ON di.day_of_week = """
    + _DOW.replace("ts", "l.ts")
    + """
)
SELECT rating_date, count(*) AS n, sqrt(avg((rating - pred) * (rating - pred))) AS rmse
FROM pe WHERE rating_date IS NOT NULL GROUP BY rating_date"""
)
STREAM_TOP_MOVIES_SQL = f"""SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, n
FROM (
  SELECT CAST(date_trunc('month', {_DATE}) AS DATE) AS month, movie_id, count(*) AS n
  FROM ratings WHERE {_DATE} IS NOT NULL GROUP BY ALL
) QUALIFY rank <= 10"""
