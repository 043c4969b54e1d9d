"""Modelling jobs: effects, penalty sweep, refit, validation and the leaderboard.

The jobs form a restart-safe pipeline over one stored split.  Each stage
writes its result under a folder keyed by the split it came from, so a rerun
after a stop reuses finished stages (sweep batches, the final model, the
scored validation rows) and computes only what is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.calendar import weekday_from_ts
from ratecraft.functions.metrics import clamp, rmse
from ratecraft.operators.effects import (
    AdditiveModel,
    fit_additive_model,
    global_mean_value,
    movie_effect,
    predict,
    user_effect,
)
from ratecraft.operators.enrich import number_catalog_rows
from ratecraft.operators.intervals import rmse_intervals
from ratecraft.operators.tuning import (
    MovieRatings,
    best_lambda,
    fit_grid,
    grid_predictions,
    penalty_grid,
    score_grid,
    scoring_rows,
    sweep_table,
)
from ratecraft.plans.context import (
    SPLIT_PARAMS,
    inputs_key,
    part,
    persist_splits,
    persist_titled_splits,
    split_folder,
)
from ratecraft.plans.ingest import build_joined_ratings, load_movie_lines, load_rating_lines
from ratecraft.session import job_folder
from ratecraft.sources.storage import materialize, write_buckets_once, write_once
from ratecraft.sources.tables import read_movies, read_ratings
from ratecraft.plans.sql import (
    DOW as _DOW,
    ENRICHED_CTE as _ENRICHED,
    MOVIE_LINES_PARSED as _ML,
    RATING_LINES_PARSED as _RL,
    WITH_MODEL as _M,
    WITH_SPLITS as _S,
    clamp_sql as _clamp,
    penalised_effects as _pen,
    plain_effects as _plain,
    rmse_sql as _rmse,
    scored as _scored,
)

DEFAULT_LAMBDA = 4.0
SCORES_SCHEMA = T.StructType(
    [T.StructField(f"step{i}", T.DoubleType()) for i in range(1, 6)]
    + [
        T.StructField("lams", T.ArrayType(T.DoubleType())),
        T.StructField("rmses", T.ArrayType(T.DoubleType())),
    ]
)
MOVIE_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("sr_train", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("sr_dev", T.DoubleType()),
        T.StructField("n_dev", T.LongType()),
    ]
)
MOVIE_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("genres", T.LongType()),
        T.StructField("in_train", T.BooleanType()),
    ]
    + MOVIE_SUMS_SCHEMA.fields[1:]
)
GENRE_TEXTS_SCHEMA = T.StructType([T.StructField("number", T.LongType()), T.StructField("text", T.StringType())])
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("effect", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)
SCORED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("pred", T.DoubleType()),
        T.StructField("pred_clamped", T.DoubleType()),
    ]
)
LEADERBOARD_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("method", T.StringType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)
METHODS = {
    1: "Global mean",
    2: "Mean + movie effect",
    3: "Mean + movie + user effects",
    4: "Mean + movie + user + weekday effects, clamped",
    5: "Mean + movie + user + weekday + genre effects, clamped",
    6: "Penalised four effects, best penalty (test)",
    7: "Penalised four effects refitted on dev (validation)",
    8: "Penalised four effects refitted on dev, clamped (validation)",
}


@dataclass(frozen=True)
class SplitRun:
    """One stored split and the folder namespace of everything derived from it."""

    spark: SparkSession
    ratings: DataFrame  # the split without titles and genres
    catalog: DataFrame  # numbered rows
    key: str

    @property
    def table(self) -> DataFrame:
        """The split with titles and genres, stored on first use."""
        return persist_titled_splits(self.spark, self.key, self.ratings, self.catalog)

    @property
    def train(self) -> DataFrame:
        return part(self.table, "train")

    @property
    def test(self) -> DataFrame:
        return part(self.table, "test")

    @property
    def dev(self) -> DataFrame:
        return part(self.table, "train", "test")

    @property
    def validation(self) -> DataFrame:
        return part(self.table, "validation")

    def folder(self, job: str, *params: object) -> str:
        return job_folder(self.spark, job, self.key, *params)

    @property
    def genre_texts(self) -> DataFrame:
        """The distinct genres texts of the catalog, numbered once; null has no number."""
        texts = self.catalog.where("genres IS NOT NULL").select(F.col("genres").alias("text")).distinct()
        return write_once(
            self.spark,
            self.folder("genre_texts"),
            lambda: texts.select(F.monotonically_increasing_id().alias("number"), "text"),
            GENRE_TEXTS_SCHEMA,
        )

    def movie_ratings(self, fitted: str, rows: str | None = None) -> MovieRatings:
        """Rows of 'train', 'test' or 'dev' with the sums of their movies over ``fitted``, 'train' or 'dev'.

        All fits over the split share one stored table of its ratings, in buckets of
        users, which meets the movies once.  ``genres`` holds the numbers of ``genre_texts``,
        as every rating carries it through a shuffle.
        """
        in_train = F.col("split") == "train"
        dev = self.ratings.where(F.col("split").isin("train", "test"))
        sums = write_once(
            self.spark,
            self.folder("movie_sums"),
            lambda: dev.groupBy("movie_id").agg(
                F.sum(F.when(in_train, F.col("rating"))).alias("sr_train"),
                F.count_if(in_train).alias("n_train"),
                F.sum("rating").alias("sr_dev"),
                F.count("*").alias("n_dev"),
            ),
            MOVIE_SUMS_SCHEMA,
        )
        # Movies outside the catalog have row 1 too, and no genres.
        texts = self.genre_texts
        numbered = self.catalog.join(texts, F.col("genres") == texts["text"], "left")
        numbered = numbered.select("movie_id", "catalog_row", F.col("number").alias("genres"))
        movies = sums.join(numbered, "movie_id", "left").fillna(1, "catalog_row")
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        day = weekday_from_ts("ts").alias("day_of_week")
        table = write_buckets_once(
            self.spark,
            self.folder("movie_ratings", buckets),
            lambda: dev.select("user_id", "movie_id", "catalog_row", "rating", day, in_train.alias("in_train")).join(
                movies, ["movie_id", "catalog_row"], "left"
            ),
            MOVIE_RATINGS_SCHEMA,
            "user_id",
            buckets,
        )
        total, n = F.col(f"sr_{fitted}"), F.col(f"n_{fitted}")
        mu = sums.agg(F.sum(total) / F.sum(n)).first()[0]
        effects = [(total - n * F.lit(mu)).alias("s"), n.alias("n_i")]
        chosen = {"train": F.col("in_train"), "test": ~F.col("in_train"), "dev": F.lit(True)}[rows or fitted]
        return MovieRatings(
            mu,
            sums.where(n > 0).select("movie_id", *effects),
            table.where(chosen).select("user_id", "rating", "day_of_week", "genres", *effects),
            by_user=True,
        )


def split_run(spark: SparkSession, data_dir: str) -> SplitRun:
    path, catalog = split_folder(spark, data_dir), number_catalog_rows(read_movies(spark, data_dir))
    return SplitRun(spark, persist_splits(spark, path, read_ratings(spark, data_dir), catalog), catalog, path)


# --- single effects --------------------------------------------------------


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_run(spark, data_dir).train.agg(F.avg("rating").alias("mu"))


def movie_effect_job(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    train = split_run(spark, data_dir).train
    return movie_effect(train, global_mean_value(train), lam)


def user_effect_job(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    train = split_run(spark, data_dir).train
    mu = global_mean_value(train)
    movie = movie_effect(train, mu, lam).transform(materialize)
    return user_effect(train, mu, movie, lam)


def _model(spark: SparkSession, data_dir: str, lam: float | None) -> AdditiveModel:
    train = split_run(spark, data_dir).train
    if lam is None:
        return fit_additive_model(train, penalised=False)
    return fit_additive_model(train, lam=lam, penalised=True)


def weekday_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir, None).weekday_frame(spark)


def genre_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir, None).genre.select("genres", "g", "n")


def regularized_movie_effect(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    return movie_effect_job(spark, data_dir, lam)


def regularized_user_effect(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    return user_effect_job(spark, data_dir, lam)


def regularized_weekday_effect(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    frame = _model(spark, data_dir, lam).weekday_frame(spark)
    return frame.select("day_of_week", "d_i", (F.col("d_i") * 1e6).alias("d_i_e6"), "n")


def regularized_genre_effect(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    genre = _model(spark, data_dir, lam).genre
    return genre.select("genres", "g", (F.col("g") * 1e6).alias("g_e6"), "n")


def predict_ratings(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Test rows scored by the penalised model fitted on train (unclamped)."""
    run = split_run(spark, data_dir)
    model = fit_additive_model(run.train, lam=lam, penalised=True)
    return predict(model, run.test.select("user_id", "movie_id", "rating", "ts", "genres")).drop("genres")


def clamp_predictions_job(spark: SparkSession, data_dir: str, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    return predict_ratings(spark, data_dir).withColumn("pred_clamped", clamp("pred", lo, hi))


def effect_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest |weekday effect| and |genre effect| of the unpenalised model."""
    model = _model(spark, data_dir, None)
    weekday = max((abs(v[0]) for v in model.weekday.values() if v[0] is not None), default=None)
    return model.genre.agg(
        F.lit(weekday).cast("double").alias("max_abs_weekday"), F.max(F.abs("g")).alias("max_abs_genre")
    )


# --- sweep, refit, validation ----------------------------------------------


def train_test_scores(run: SplitRun, penalties: list[float] | None = None, batch_size: int | None = None) -> DataFrame:
    """Stored score rows of the sweep, one per batch of penalties.

    Each batch is a table of its own; after a stop only unfinished batches are
    fitted again.  Every row also carries the unpenalised steps 1 to 5.
    """
    grid = penalty_grid() if penalties is None else list(penalties)
    size = batch_size or len(grid)
    batches = [grid[i : i + size] for i in range(0, len(grid), size)]
    folder = run.folder("lambda_sweep", grid, size)
    parts = []
    for i, batch in enumerate(batches):
        path = f"{folder}/batch={i:04d}"
        parts.append(
            write_once(
                run.spark,
                path,
                lambda batch=batch: score_grid(fit_grid(run.movie_ratings("train"), batch), run.movie_ratings("train", "test").rows),
                SCORES_SCHEMA,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lambda_sweep_run(run: SplitRun, penalties=None, batch_size=None) -> DataFrame:
    return sweep_table(train_test_scores(run, penalties, batch_size))


def best_lambda_run(run: SplitRun) -> DataFrame:
    return best_lambda(lambda_sweep_run(run))


def chosen_lambda(run: SplitRun) -> float | None:
    """The best penalty of the stored sweep; None if every RMSE is null."""
    return best_lambda_run(run).first()["lam"]


def final_model_run(run: SplitRun) -> DataFrame:
    """The penalised model refitted on dev with the best penalty, as an effects table.

    Fails if no penalty could be scored: there is no best model to write then.
    """
    lam = chosen_lambda(run)
    if lam is None:
        raise ValueError("no penalty has an RMSE: a test row has no prediction, so there is no best model")

    def build() -> DataFrame:
        fit = fit_grid(run.movie_ratings("dev"), [lam], genre_residual="penalised")
        spark = run.spark
        n_dev = fit.movie.agg(F.sum("n_i")).first()[0]
        head = spark.createDataFrame(
            [("mu", None, float(fit.mu), int(n_dev))]
            + [("weekday", str(k), float(v[1]), int(fit.weekday_n[k])) for k, v in sorted(fit.weekday.items())],
            EXPORT_SCHEMA,
        )
        movie = fit.movie.select(
            F.lit("movie").alias("effect"),
            F.col("movie_id").cast("string").alias("key"),
            (F.col("s") / (F.col("n_i") + F.lit(lam))).alias("value"),
            F.col("n_i").alias("n"),
        )
        user = fit.user.select(
            F.lit("user").alias("effect"),
            F.col("user_id").cast("string").alias("key"),
            F.col("bu")[1].alias("value"),
            F.col("n_u").alias("n"),
        )
        genre = fit.genre.join(run.genre_texts, F.col("genres") == F.col("number"), "left").select(
            F.lit("genre").alias("effect"), F.col("text").alias("key"), F.col("g")[1].alias("value"), "n"
        )
        return head.unionByName(movie).unionByName(user).unionByName(genre)

    return write_once(run.spark, run.folder("export_final_model", lam), build, EXPORT_SCHEMA)


def model_from_export(table: DataFrame) -> AdditiveModel:
    """Rebuild an ``AdditiveModel`` from an exported effects table."""
    small = table.where(F.col("effect").isin("mu", "weekday")).collect()
    mu = next(r["value"] for r in small if r["effect"] == "mu")
    weekday = {int(r["key"]): (r["value"], r["n"]) for r in small if r["effect"] == "weekday"}
    movie = table.where(F.col("effect") == "movie").select(
        F.col("key").cast("bigint").alias("movie_id"), F.col("value").alias("b_i"), "n"
    )
    user = table.where(F.col("effect") == "user").select(
        F.col("key").cast("bigint").alias("user_id"), F.col("value").alias("b_u"), "n"
    )
    genre = table.where(F.col("effect") == "genre").select(
        F.col("key").alias("genres"), F.col("value").alias("g"), "n"
    )
    return AdditiveModel(mu, movie, user, weekday, genre)


def scored_validation_run(run: SplitRun) -> DataFrame:
    """Validation rows scored with the exported final model, raw and clamped; stored."""
    export = final_model_run(run)
    model = model_from_export(export)

    def build() -> DataFrame:
        rows = run.ratings.where("split = 'validation'").join(run.catalog, ["movie_id", "catalog_row"], "left")
        rows = rows.select("user_id", "movie_id", "rating", "ts", "genres")
        return predict(model, rows).withColumn("pred_clamped", clamp("pred")).drop("genres")

    return write_once(run.spark, run.folder("score_validation", chosen_lambda(run)), build, SCORED_SCHEMA)


def refit_and_validate_run(run: SplitRun) -> DataFrame:
    """Validation RMSE of the refitted model, raw and clamped, with its penalty.

    One row, of nulls if no penalty could be scored.
    """
    if chosen_lambda(run) is None:
        return run.spark.createDataFrame([(None, None, None)], "lam double, rmse_raw double, rmse_clamped double")
    scored = scored_validation_run(run)
    return scored.agg(
        F.lit(chosen_lambda(run)).alias("lam"),
        rmse("rating", "pred").alias("rmse_raw"),
        rmse("rating", "pred_clamped").alias("rmse_clamped"),
    )


def unpenalised_ranges(run: SplitRun) -> DataFrame:
    """Min and max unclamped prediction of steps 4 and 5 over test."""
    fit = fit_grid(run.movie_ratings("train"), [])
    rows = scoring_rows(fit, run.movie_ratings("train", "test").rows)
    preds = grid_predictions(fit, rows)
    one = rows.agg(
        *[F.min(preds[s]).alias(f"{s}_min") for s in ("step4", "step5")],
        *[F.max(preds[s]).alias(f"{s}_max") for s in ("step4", "step5")],
    )
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("step"), F.col(f"step{i}_min").alias("min_pred"), F.col(f"step{i}_max").alias("max_pred")
                    )
                    for i in (4, 5)
                ]
            )
        )
    )


def prediction_range_run(run: SplitRun) -> DataFrame:
    """Range of the predictions of steps 4, 5 and 8; step 8 is null without a best model."""
    if chosen_lambda(run) is None:
        nothing = run.spark.createDataFrame([(8, None, None)], "step int, min_pred double, max_pred double")
        return unpenalised_ranges(run).unionByName(nothing)
    step8 = scored_validation_run(run).agg(
        F.lit(8).alias("step"), F.min("pred").alias("min_pred"), F.max("pred").alias("max_pred")
    )
    return unpenalised_ranges(run).unionByName(step8)


def leaderboard_run(run: SplitRun) -> DataFrame:
    """The eight-row leaderboard, written as a table."""

    def build() -> DataFrame:
        def rows(df: DataFrame, steps: dict[int, str]) -> DataFrame:
            return df.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(i).alias("step"), F.lit(METHODS[i]).alias("method"), F.col(c).alias("rmse"))
                            for i, c in steps.items()
                        ]
                    )
                )
            )

        first = rows(train_test_scores(run).limit(1), {i: f"step{i}" for i in range(1, 6)})
        best = rows(best_lambda_run(run), {6: "rmse"})
        final = rows(refit_and_validate_run(run), {7: "rmse_raw", 8: "rmse_clamped"})
        return first.unionByName(best).unionByName(final)

    return write_once(run.spark, run.folder("model_leaderboard"), build, LEADERBOARD_SCHEMA)


def leaderboard_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each leaderboard step and its gain, with standard errors over the drawing of users.

    Steps 1 to 6 predict test, 7 and 8 validation, so step 7 has no gain.  Models are
    not refitted.  Without a best penalty, steps 6 to 8 are null.
    """
    run = split_run(spark, data_dir)
    lam = chosen_lambda(run)
    fit = fit_grid(run.movie_ratings("train"), [lam or 0.0])
    rows = scoring_rows(fit, run.movie_ratings("train", "test").rows)
    found = grid_predictions(fit, rows)
    clamped = {step: clamp(found[f"step{step}"]) for step in (4, 5)}
    best = found["pen1"] if lam is not None else F.lit(None).cast("double")
    on_test = rmse_intervals(rows, {step: found[f"step{step}"] for step in (1, 2, 3)} | clamped | {6: best})
    if lam is None:
        return on_test.unionByName(spark.createDataFrame([(7, *[None] * 4), (8, *[None] * 4)], on_test.schema))
    scored = scored_validation_run(run)
    return on_test.unionByName(rmse_intervals(scored, {7: F.col("pred"), 8: F.col("pred_clamped")}))


def movie_user_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps 1 to 3: mean, + movie, + user effects, fitted on train, scored on test."""
    run = split_run(spark, data_dir)
    fit = fit_grid(run.train, [])
    scores = score_grid(fit, run.test)
    return scores.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("step"), F.lit(METHODS[i]).alias("method"), F.col(f"step{i}").alias("rmse"))
                    for i in (1, 2, 3)
                ]
            )
        )
    )


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return lambda_sweep_run(split_run(spark, data_dir))


def best_lambda_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_lambda_run(split_run(spark, data_dir))


def refit_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return refit_and_validate_run(split_run(spark, data_dir))


def export_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_model_run(split_run(spark, data_dir))


def score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_validation_run(split_run(spark, data_dir))


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_range_run(split_run(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboard_run(split_run(spark, data_dir))


def raw_archive_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw line files: parse, join, split, fit, tune, validate, leaderboard."""
    build_joined_ratings(spark, data_dir)
    ratings, _ = load_rating_lines(spark, data_dir)
    catalog, _ = load_movie_lines(spark, data_dir)
    key = inputs_key(spark, data_dir, "rating_lines", "movie_lines")
    folder = job_folder(spark, "raw_archive_split", key, sorted(SPLIT_PARAMS.items()))
    numbered = number_catalog_rows(catalog.distinct())
    return leaderboard_run(SplitRun(spark, persist_splits(spark, folder, ratings, numbered), numbered, folder))


# --- DuckDB statements of the expected results ------------------------------
# The plain form: one fit per penalty via a cross join with the grid.


_UNPEN = _S.rstrip() + "," + _plain("train", "u") + "\n"
_PEN4 = _S.rstrip() + "," + _pen("train", "p", "4") + "\n"

GLOBAL_MEAN_SQL = _S + "SELECT avg(rating) AS mu FROM train"
MOVIE_EFFECT_SQL = _UNPEN + "SELECT movie_id, b_i, n FROM u_bi"
USER_EFFECT_SQL = _UNPEN + "SELECT user_id, b_u, n FROM u_bu"
WEEKDAY_EFFECT_SQL = _UNPEN + "SELECT day_of_week, d_i, n FROM u_di"
GENRE_EFFECT_SQL = _UNPEN + "SELECT genres, g, n FROM u_g"
REGULARIZED_MOVIE_EFFECT_SQL = _PEN4 + "SELECT movie_id, b_i, n FROM p_bi"
REGULARIZED_USER_EFFECT_SQL = _PEN4 + "SELECT user_id, b_u, n FROM p_bu"
REGULARIZED_WEEKDAY_EFFECT_SQL = _PEN4 + "SELECT day_of_week, d_i, d_i * 1e6 AS d_i_e6, n FROM p_di"
REGULARIZED_GENRE_EFFECT_SQL = _PEN4 + "SELECT genres, g, g * 1e6 AS g_e6, n FROM p_g"
PREDICT_RATINGS_SQL = _PEN4 + "SELECT user_id, movie_id, rating, ts, pred FROM (" + _scored("test", "p") + ")"
CLAMP_PREDICTIONS_SQL = (
    _PEN4
    + "SELECT user_id, movie_id, rating, ts, pred, "
    + _clamp("pred")
    + " AS pred_clamped FROM ("
    + _scored("test", "p")
    + ")"
)
EFFECT_MAGNITUDE_SQL = (
    _UNPEN
    + "SELECT (SELECT max(abs(d_i)) FROM u_di) AS max_abs_weekday, (SELECT max(abs(g)) FROM u_g) AS max_abs_genre"
)
_STEPS = (
    "steps AS (SELECT t.user_id, t.rating, m.mu AS p1, m.mu + bi.b_i AS p2, m.mu + bi.b_i + bu.b_u AS p3, "
    "m.mu + bi.b_i + bu.b_u + di.d_i AS p4, m.mu + bi.b_i + bu.b_u + di.d_i + coalesce(g.g, 0) AS p5 "
    "FROM test t CROSS JOIN u_mu m LEFT JOIN u_bi bi ON t.movie_id = bi.movie_id "
    "LEFT JOIN u_bu bu ON t.user_id = bu.user_id "
    "LEFT JOIN u_di di ON di.day_of_week = CAST(((CAST(floor(t.ts / 86400.0) AS BIGINT) + 4) % 7 + 7) % 7 AS INTEGER) "
    "LEFT JOIN u_g g ON t.genres IS NOT DISTINCT FROM g.genres)\n"
)
MOVIE_USER_BASELINE_SQL = (
    _UNPEN.rstrip()
    + ",\n"
    + _STEPS
    + " UNION ALL ".join(
        f"SELECT {i} AS step, '{METHODS[i]}' AS method, {_rmse('rating', f'p{i}')} AS rmse FROM steps"
        for i in (1, 2, 3)
    )
)
PREDICTION_RANGE_SQL = (
    _M.rstrip()
    + ",\n"
    + _STEPS
    + "SELECT 4 AS step, min(p4) AS min_pred, max(p4) AS max_pred FROM steps "
    "UNION ALL SELECT 5, min(p5), max(p5) FROM steps "
    "UNION ALL SELECT 8, min(pred), max(pred) FROM final_scored"
)
LAMBDA_SWEEP_SQL = _M + "SELECT lam, rmse FROM sweep"
BEST_LAMBDA_SQL = _M + "SELECT lam, rmse FROM best"
REFIT_AND_VALIDATE_SQL = (
    _M
    + "SELECT (SELECT lam FROM best) AS lam, "
    + _rmse("rating", "pred")
    + " AS rmse_raw, "
    + _rmse("rating", _clamp("pred"))
    + " AS rmse_clamped FROM final_scored"
)
_LEADER_ROWS = [
    f"SELECT 1 AS step, '{METHODS[1]}' AS method, {_rmse('rating', 'p1')} AS rmse FROM steps",
    f"SELECT 2, '{METHODS[2]}', {_rmse('rating', 'p2')} FROM steps",
    f"SELECT 3, '{METHODS[3]}', {_rmse('rating', 'p3')} FROM steps",
    f"SELECT 4, '{METHODS[4]}', {_rmse('rating', _clamp('p4'))} FROM steps",
    f"SELECT 5, '{METHODS[5]}', {_rmse('rating', _clamp('p5'))} FROM steps",
    f"SELECT 6, '{METHODS[6]}', rmse FROM best",
    f"SELECT 7, '{METHODS[7]}', {_rmse('rating', 'pred')} FROM final_scored",
    f"SELECT 8, '{METHODS[8]}', {_rmse('rating', _clamp('pred'))} FROM final_scored",
]
MODEL_LEADERBOARD_SQL = _M.rstrip() + ",\n" + _STEPS + "\nUNION ALL ".join(_LEADER_ROWS)
LEADERBOARD_INTERVALS_SQL = (
    _M.rstrip()
    + ",\n"
    + _STEPS.rstrip()
    + f""",
penalised AS (
  SELECT t.user_id, t.rating, (SELECT mu FROM sw_mu) + bi.b_i + bu.b_u + di.d_i + coalesce(g.g, 0) AS p6
  FROM test t CROSS JOIN best b
  LEFT JOIN sw_bi bi ON bi.lam = b.lam AND bi.movie_id = t.movie_id
  LEFT JOIN sw_bu bu ON bu.lam = b.lam AND bu.user_id = t.user_id
  LEFT JOIN sw_di di ON di.lam = b.lam AND di.day_of_week = {_DOW.replace("ts", "t.ts")}
  LEFT JOIN sw_g g ON g.lam = b.lam AND g.genres IS NOT DISTINCT FROM t.genres
),
errors AS (
  SELECT user_id, unnest([1, 2, 3, 4, 5]) AS step,
         rating - unnest([p1, p2, p3, {_clamp("p4")}, {_clamp("p5")}]) AS e FROM steps
  UNION ALL SELECT user_id, 6, rating - p6 FROM penalised
  UNION ALL SELECT user_id, unnest([7, 8]), rating - unnest([pred, {_clamp("pred")}]) FROM final_scored
),
totals AS (SELECT step, count(*) AS n, sqrt(avg(e * e)) AS rmse FROM errors GROUP BY step),
shares AS (
  SELECT user_id, step, (sum(e * e) - any_value(rmse) ** 2 * count(*)) / (2 * any_value(rmse) * any_value(n)) AS a
  FROM errors JOIN totals USING (step) GROUP BY user_id, step
)
SELECT CAST(t.step AS INTEGER) AS step, t.rmse, p.rmse - t.rmse AS gain, sqrt(sum(u.a ** 2)) AS rmse_se,
       sqrt(sum((v.a - u.a) ** 2)) AS gain_se
FROM totals t JOIN shares u ON u.step = t.step LEFT JOIN totals p ON p.step = t.step - 1 AND t.step <> 7
LEFT JOIN shares v ON v.user_id = u.user_id AND v.step = p.step
GROUP BY t.step, t.rmse, p.rmse"""
)
EXPORT_FINAL_MODEL_SQL = (
    _M
    + """SELECT 'mu' AS effect, CAST(NULL AS VARCHAR) AS key, mu AS value, (SELECT count(*) FROM dev) AS n FROM f_mu
UNION ALL SELECT 'movie', CAST(movie_id AS VARCHAR), b_i, n FROM f_bi
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), b_u, n FROM f_bu
UNION ALL SELECT 'weekday', CAST(day_of_week AS VARCHAR), d_i, n FROM f_di
UNION ALL SELECT 'genre', genres, g, n FROM f_g"""
)
SCORE_VALIDATION_SQL = (
    _M + "SELECT user_id, movie_id, rating, ts, pred, " + _clamp("pred") + " AS pred_clamped FROM final_scored"
)


# The same leaderboard over ratings joined from the parsed raw lines.
_RAW_ENRICHED = """enriched AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres
  FROM rl_ok r LEFT JOIN (SELECT DISTINCT movie_id, title, genres FROM ml_ok) m ON r.movie_id = m.movie_id
)"""
RAW_ARCHIVE_LEADERBOARD_SQL = MODEL_LEADERBOARD_SQL.replace(
    "WITH " + _ENRICHED, "WITH " + _RL + ",\n" + _ML + ",\n" + _RAW_ENRICHED, 1
)
