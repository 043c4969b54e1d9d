"""Mix document sources to target weights by distributed prefix sums.

Every document gets a random place in its source from a hash of its id; running
word totals along that order say which documents fit the source's budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.common import WORD_PATTERN
from ratecraft.llm.ordering import add_running_total
from ratecraft.sources.storage import materialize

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0


def source_targets(
    sources: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float
) -> DataFrame:
    """Word budget of each source: (source, source_rank, source_size, target).

    ``sources`` has one row per source with its ``source_size``.  Sources in
    order of their names by code point, null last, take the ``weights`` in turn.
    They share ``total_share`` times all words by weight; a source stops at
    ``max_repeats`` times its own words, and what it can't use goes to the
    others by weight.  That is one water level for all: a source's target is the
    smaller of its limit and level x weight.  The windows run over the table of
    sources, one row each.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("source_rank", F.row_number().over(by_name) - 1)
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.col("source_rank") % len(weights) + 1).cast("int"),
    )
    limited = (
        ranked.withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_fills_at", F.col("_limit") / F.col("_weight"))
    )
    by_level = Window.orderBy("_fills_at", "source_rank")
    filled = by_level.rowsBetween(Window.unboundedPreceding, -1)
    open_ones = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(total_share))
    # The level if the sources before this one are full and the rest are not.
    # It is the true level at the first source that it doesn't fill.
    levels = limited.withColumn(
        "_level",
        (budget - F.coalesce(F.sum("_limit").over(filled), F.lit(0.0)))
        / F.sum("_weight").over(open_ones),
    ).withColumn("_place", F.row_number().over(by_level))
    level = F.min_by(
        "_level", F.when(F.col("_level") <= F.col("_fills_at"), F.col("_place"))
    ).over(everything)
    target = F.least(F.col("_limit"), F.coalesce(level * F.col("_weight"), F.col("_limit")))
    return levels.select("source", "source_rank", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Uses ``doc_id``, ``text`` and ``source``; returns one row per document:
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (its source's
    budget, see ``source_targets``) and ``taken``.  A source's whole words are
    taken as often as they fit the budget; the rest of the budget goes to its
    documents in random but repeatable order, and the document at the cut gives
    just the words still missing.  So the taken words of a source add up to its
    rounded budget.

    Null and empty texts have size 0 and give nothing.  A null source is a
    source of its own.  Repeated rows count each.  An empty table gives an empty
    result.
    """
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        )
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sources, weights, total_share, max_repeats))
    placed = materialize(
        sizes.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.doc_id", "d.size", "t.source_rank", "t.source_size", "t.target")
    )
    ordered = add_running_total(
        placed, "source_rank", F.xxhash64(F.lit(seed), "doc_id"), ["doc_id", "size"], F.col("size"), "_before"
    )
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size") - F.col("_before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return ordered.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` takes it.

    A document taken in part is kept whole.  ``doc_id`` must be unique; the
    columns of ``docs`` are unchanged.
    """
    takes = mix_sources(docs, **options).select(
        F.col("doc_id").alias("_id"),
        F.ceil(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int").alias("_copies"),
    )
    chosen = takes.where("_copies > 0")
    columns = [docs[c] for c in docs.columns]
    copies = F.explode(F.sequence(F.lit(1), chosen["_copies"]))
    return docs.join(chosen, docs["doc_id"] == chosen["_id"]).select(*columns, copies).select(*columns)
