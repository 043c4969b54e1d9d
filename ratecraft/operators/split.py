"""Repeatable stratified holdout splits with cold-start repair.

The split mirrors the classic "createDataPartition then semi/anti join" recipe
used for rating benchmarks, but is exact and reproducible on any cluster:

* Strata are the right-closed intervals between the distinct 0/25/50/75/100%
  quantiles of the rating (linear interpolation), the lowest interval closed.
* Inside a stratum of ``n`` rows the ``ceil(n * p)`` rows with the smallest
  md5 of ``'seed:user_id:movie_id:R:ts'`` (``R`` = rating * 2 truncated) are
  held out.  The hash depends only on row content, so the split does not
  depend on partitioning, task retries or lost executors.

Finding "the k smallest hashes per stratum" never sorts the data.  Rows are
counted per (rating, 3-hex-digit hash prefix) with map-side partial
aggregation; running totals over that small table locate the one prefix bucket
per stratum that straddles the cut.  A second pass writes the rows once: those
left of the bucket are held out, those right of it are not.  Only the bucket
(about n / 4096 rows) is looked at again: three more digits narrow it to about
n / 16 million rows, and these are ranked.  Copies of one row (equal hashes) are
ranked once as a group and re-emitted in bounded chunks, so even a row repeated
across a third of the data never lands in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize

QUANTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
# Hex digits by which a hash prefix grows from one search level to the next.
HEX_STEP = 3
# Copies of one row emitted by one task when a cut bucket is expanded again.
COPY_CHUNK = 100_000


def _value_counts(df: DataFrame, y: str) -> DataFrame:
    return df.where(F.col(y).isNotNull()).groupBy(F.col(y).alias("_y")).agg(F.count("*").alias("_n"))


def _cuts(values: DataFrame) -> list[float]:
    """Sorted distinct quantiles of ``_y``, each value weighted by its count ``_n``.

    One task merges the distinct values, which suits a rating scale; a target
    with billions of distinct values would need to be binned first.
    """
    found = values.agg(F.percentile("_y", list(QUANTILE_PROBS), F.col("_n"))).first()[0]
    return sorted(set(found or []))


def quantile_cuts(df: DataFrame, y: str = "rating") -> list[float]:
    """Sorted distinct 0/25/50/75/100% quantiles of ``y`` (nulls ignored)."""
    return _cuts(_value_counts(df, y))


def stratum_of(y: Column, cuts: list[float]) -> Column:
    """1-based stratum of ``y`` for right-closed intervals between ``cuts``."""
    stratum = F.lit(1)
    for cut in cuts[1:-1]:
        stratum = stratum + F.when(y > F.lit(cut), 1).otherwise(0)
    return stratum.cast("int")


def _quota(n: Column, p: float) -> Column:
    """ceil(n * p) in exact decimal arithmetic: 30 * 0.1 is 3, not 3.0000000000000004."""
    return F.ceil(n * F.lit(Decimal(str(p)))).cast("bigint")


def split_hash(seed: int, rating: str = "rating") -> Column:
    """Lowercase md5 hex of 'seed:user_id:movie_id:R:ts'."""
    return F.md5(
        F.concat_ws(
            ":",
            F.lit(str(seed)),
            F.col("user_id").cast("string"),
            F.col("movie_id").cast("string"),
            (F.col(rating) * 2).cast("bigint").cast("string"),
            F.col("ts").cast("string"),
        )
    )


def hash_prefix(seed: int, rating: str = "rating") -> Column:
    """The first digits of ``split_hash``, by which rows are counted."""
    return F.substring(split_hash(seed, rating), 1, HEX_STEP)


def _lookup(mapping: dict, key: Column, value_type: str) -> Column:
    """Look ``key`` up in a dict of a few strata baked into the plan."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v).cast(value_type)]
    return F.element_at(F.create_map(*pairs), key)


def _cut_buckets(counts: DataFrame, quota: dict[int, int]) -> tuple[dict[int, str], dict[int, int]]:
    """Per stratum, the prefix whose running count reaches the quota, and what is left to take in it.

    ``counts`` holds (``_s``, ``_p``, ``_n``): at most 4096 prefixes a stratum.
    """
    running = Window.partitionBy("_s").orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = (
        counts.withColumn("_cum", F.sum("_n").over(running))
        .where(F.col("_cum") >= _lookup(quota, F.col("_s"), "bigint"))
        .groupBy("_s")
        .agg(F.min_by(F.struct("_p", (F.col("_cum") - F.col("_n")).alias("before")), F.col("_p")).alias("b"))
        .collect()
    )
    return {r["_s"]: r.b["_p"] for r in reached}, {r["_s"]: quota[r["_s"]] - r.b["before"] for r in reached}


def _take_from_bucket(bucket: DataFrame, quota: dict[int, int], tie_order: list[str]) -> DataFrame:
    """Flag the first ``quota[s]`` rows of each stratum's cut bucket, in hash order.

    ``bucket`` holds distinct rows with their number of copies ``_c``.  Copies
    share a hash, so no prefix can split them and they may be a large share of
    all rows.  They are therefore ranked as one and emitted again in chunks of
    at most ``COPY_CHUNK``, spread over the cluster, with the right number of
    them held out.  No task ever holds a whole group of copies.
    """
    prefix = F.substring("_h", 1, 2 * HEX_STEP)
    counts = bucket.groupBy("_s", prefix.alias("_p")).agg(F.sum("_c").alias("_n"))
    bounds, left = _cut_buckets(counts, quota)
    bound = _lookup(bounds, F.col("_s"), "string")
    order = Window.partitionBy("_s").orderBy("_h", *tie_order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_c").over(order), F.lit(0))
    room = F.greatest(_lookup(left, F.col("_s"), "bigint") - before, F.lit(0))
    ranked = bucket.where(prefix == bound).withColumn("_take", F.least(F.col("_c"), room))
    settled = bucket.where(prefix != bound).withColumn("_take", F.when(prefix < bound, F.col("_c")).otherwise(0))

    chunk = F.lit(COPY_CHUNK)
    chunks = (
        ranked.unionByName(settled)
        .withColumn("_k", F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / chunk).cast("bigint"))))
        .repartition("_h", "_k")
    )
    size = F.least(chunk, F.col("_c") - F.col("_k") * chunk)
    held = F.least(size, F.greatest(F.col("_take") - F.col("_k") * chunk, F.lit(0)))
    flags = F.concat(
        F.array_repeat(F.lit(True), held.cast("int")),
        F.array_repeat(F.lit(False), (size - held).cast("int")),
    )
    return chunks.withColumn("held_out", F.explode(flags)).drop("_s", "_h", "_c", "_take", "_k")


def holdout_split(
    df: DataFrame, p: float = 0.1, seed: int = 1, y: str = "rating", prefix: str | None = None
) -> DataFrame:
    """Mark a seeded, stratified share ``p`` of rows as ``held_out``.

    Rows with a null ``y`` are dropped first.  Returns the input columns plus
    ``held_out``; exactly ``ceil(n * p)`` rows of every stratum are held out.
    The result is read from a stored copy of the rows, so keep ``df`` narrow and
    join wide attributes afterwards.  If ``df`` is stored already and its column
    ``prefix`` holds the ``hash_prefix`` of this seed, its rows are not stored again.
    """
    rows = df.where(F.col(y).isNotNull()).withColumn("_p", F.col(prefix) if prefix else hash_prefix(seed, y))
    cells = rows.groupBy(F.col(y).alias("_y"), "_p").agg(F.count("*").alias("_n")).transform(materialize)
    cuts = _cuts(cells)
    if not cuts:
        return rows.drop("_p").withColumn("held_out", F.lit(False))
    counts = cells.groupBy(stratum_of(F.col("_y"), cuts).alias("_s"), "_p").agg(F.sum("_n").alias("_n"))
    quota = {r["_s"]: r.q for r in counts.groupBy("_s").agg(_quota(F.sum("_n"), p).alias("q")).collect()}
    bounds, left = _cut_buckets(counts, quota)

    # Null marks the rows of the cut buckets, which are settled below.
    stratum = stratum_of(F.col(y), cuts)
    bound = _lookup(bounds, stratum, "string")
    flagged = rows.withColumn("held_out", F.when(F.col("_p") != bound, F.col("_p") < bound)).drop("_p")
    if not prefix:
        flagged = materialize(flagged)
    bucket = (
        flagged.where(F.col("held_out").isNull())
        .select(*df.columns, stratum.alias("_s"), split_hash(seed, y).alias("_h"))
        .groupBy(*df.columns, "_s", "_h")
        .agg(F.count("*").alias("_c"))
        .transform(materialize)
    )
    settled = _take_from_bucket(bucket, left, [y] + [c for c in df.columns if c != y])
    return flagged.where(F.col("held_out").isNotNull()).unionByName(settled.transform(materialize))


def stratum_table(df: DataFrame, p: float = 0.1, y: str = "rating") -> DataFrame:
    """Strata of ``holdout_split``: bounds, sizes and held-out counts.

    All of these follow from the counts per value of ``y``, so no row is hashed.
    """
    values = _value_counts(df, y).transform(materialize)
    cuts = _cuts(values)
    bounds = dict(enumerate(zip(cuts, cuts[1:]), start=1)) or {1: tuple(cuts * 2) or (None, None)}
    sizes = values.groupBy(stratum_of(F.col("_y"), cuts).alias("stratum")).agg(F.sum("_n").alias("n"))
    low = _lookup({s: b[0] for s, b in bounds.items()}, F.col("stratum"), "double")
    high = _lookup({s: b[1] for s, b in bounds.items()}, F.col("stratum"), "double")
    return sizes.select("stratum", low.alias("low"), high.alias("high"), "n", _quota(F.col("n"), p).alias("n_held_out"))


def seen_key_flags(flagged: DataFrame, keys=("movie_id", "user_id")) -> DataFrame:
    """Held-out rows with ``seen_<key>``: does the key occur on the training side?

    Few keys occur only among held-out rows.  These are stored and joined to the
    held-out rows, so the planner knows their size and rarely has to shuffle a rating.
    """
    held = flagged.where(F.col("held_out"))
    for key in keys:
        only_held = flagged.groupBy(key).agg(F.min("held_out").alias("_unseen")).where("_unseen").transform(materialize)
        seen = F.col(key).isNotNull() & F.col("_unseen").isNull()
        held = held.join(only_held, on=key, how="left").withColumn(f"seen_{key}", seen).drop("_unseen")
    return held


def cold_start_repair(
    flagged: DataFrame, keys=("movie_id", "user_id"), columns: list[str] | None = None
) -> DataFrame:
    """Move held-out rows with an unseen key back to training.

    Judged once against the split as given.  Returns every row with ``side``
    'train' or 'holdout'; the two sides together equal the input.
    """
    columns = columns or [c for c in flagged.columns if c != "held_out"]
    return _sides(flagged, seen_key_flags(flagged, keys), keys, columns)


def _sides(flagged: DataFrame, held: DataFrame, keys, columns: list[str]) -> DataFrame:
    keep = F.lit(True)
    for key in keys:
        keep = keep & F.col(f"seen_{key}")
    train = flagged.where(~F.col("held_out")).select(*columns, F.lit("train").alias("side"))
    return train.unionByName(held.select(*columns, F.when(keep, "holdout").otherwise("train").alias("side")))


def _stages(
    df: DataFrame, p_validation: float, p_test: float, seed_validation: int, seed_test: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Judged held-out rows of the first stage, all rows with their ``side`` after it, and the flagged rest.

    The first stage stores the ratings with the hash prefix of the second, which
    therefore neither hashes nor stores them again.  The judged rows, a share
    ``p_validation`` of the input, are stored too: the second stage reads its input
    several times and must not repeat the joins that judge them.
    """
    rows = df.withColumn("_next", hash_prefix(seed_test))
    flagged = holdout_split(rows, p_validation, seed_validation)
    held = seen_key_flags(flagged).transform(materialize)
    sides = _sides(flagged, held, ("movie_id", "user_id"), rows.columns)
    dev = sides.where(F.col("side") == "train").drop("side")
    return held, sides, holdout_split(dev, p_test, seed_test, prefix="_next")


def three_way_split(
    df: DataFrame,
    p_validation: float = 0.1,
    p_test: float = 0.2,
    seed_validation: int = 1,
    seed_test: int = 2,
) -> DataFrame:
    """Add ``split``: 'train', 'test' or 'validation'.

    Stage 1 holds out validation from all non-null ratings; stage 2 holds out
    test from the rest (dev).  Each stage repairs cold starts.
    """
    _, stage1, flagged = _stages(df, p_validation, p_test, seed_validation, seed_test)
    validation = stage1.where(F.col("side") == "holdout").select(*df.columns, F.lit("validation").alias("split"))
    stage2 = cold_start_repair(flagged)
    dev_split = stage2.select(*df.columns, F.when(F.col("side") == "holdout", "test").otherwise("train").alias("split"))
    return dev_split.unionByName(validation)


def repair_moves(
    df: DataFrame,
    p_validation: float = 0.1,
    p_test: float = 0.2,
    seed_validation: int = 1,
    seed_test: int = 2,
) -> DataFrame:
    """Per split stage: rows held out, rows with an unseen movie/user, rows moved."""

    def report(held: DataFrame, stage: str) -> DataFrame:
        return held.agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_held_out"),
            F.count_if(~F.col("seen_movie_id")).cast("bigint").alias("n_unseen_movie"),
            F.count_if(~F.col("seen_user_id")).cast("bigint").alias("n_unseen_user"),
            F.count_if(~(F.col("seen_movie_id") & F.col("seen_user_id")))
            .cast("bigint")
            .alias("n_moved"),
        )

    held, _, flagged = _stages(df, p_validation, p_test, seed_validation, seed_test)
    return report(held, "validation").unionByName(report(seen_key_flags(flagged), "test"))
