"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule rejects a document if one of its measures exceeds a cutoff.  Labelled
documents decide the cutoff: it is tightened only as long as an exact binomial
test shows that at most a small share of good documents is lost, separately for
short and long documents, and corrected for the number of tests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import text_slices
from ratecraft.sources.storage import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_FALSE_REJECTION = 0.02
CONFIDENCE = 0.95

# Documents are judged among those of similar length: strata begin at these
# numbers of words.
STRATA = (0, 150, 400)

# Rules in per mille of words or of characters, and the cutoffs that each may
# take, from lenient to strict.  A text without words has no such measure: null.
RULES = {
    "symbols": "try_divide(1000 * n_symbols, word_chars)",
    "repeats": "try_divide(1000 * n_repeat_words, n_words)",
    "duplicate_lines": "try_divide(1000 * n_dup_lines, n_words)",
    "long_words": "try_divide(100 * word_chars, n_words)",
}
GRID = 64
_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_BATCH_BYTES = 4 << 20


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, duplicate lines and repeated words of a text.

    Words are separated by ASCII white space.  A duplicate line has a word and
    equals an earlier line.  A repeated word lies in a run of three words that
    occurs at least twice in the text.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(text.count, _SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(words), chars, symbols, len(lines) - len(set(lines)), _repeated_words(words)


def _repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(set(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    runs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 1 << 20:
        runs = np.unique(runs, return_inverse=True)[1]
    runs = runs[:-1] * len(number) + ids[2:]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    repeated = np.zeros(len(words), dtype=bool)
    for shared in (order[1:][same], order[:-1][same]):
        for i in range(3):
            repeated[shared + i] = True
    return int(repeated.sum())


def measure_documents(docs: DataFrame) -> DataFrame:
    """``measure_text`` of every document: doc_id, n_words and the four measures."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _BATCH_BYTES):
            measures = np.array([measure_text(t) for t in batch.column("text").to_pylist()], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, measures.T.copy())], names=["doc_id", *names]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{n} long" for n in names)
    )


def is_risk_below(rejected: int, good: int, limit: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` documents proves a rejection rate below ``limit``.

    Exact binomial test: so few rejections must have a probability of at most
    ``error`` if the true rate is ``limit``.
    """
    if good == 0:
        return False
    log_terms = [
        math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
        + k * math.log(limit) + (good - k) * math.log1p(-limit)
        for k in range(rejected + 1)
    ]
    top = max(log_terms)
    return top + math.log(sum(math.exp(t - top) for t in log_terms)) <= math.log(error)


def _stratum() -> Column:
    return sum(((F.col("n_words") >= s).cast("int") for s in STRATA[1:]), F.lit(0))


def learn_cutoffs(
    measures: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> dict[tuple[int, str], float]:
    """The strictest safe cutoff of each rule in each stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  With the stated
    confidence, all rules together reject at most ``max_false_rejection`` of the
    good documents of every stratum: both the share and the error are divided
    among the tests.  For one rule, cutoffs are tested from lenient to strict up
    to the first that fails, which needs no further correction.  A rule without
    a safe cutoff, or that rejects no bad document, is left out.

    Cutoffs are the quantiles of the good documents' measures, and only their
    counts, a table of fixed size, reach Spark's driver.
    """
    labelled = materialize(
        measures.join(
            labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id"
        )
        .where(~base_failed())
        .select("quality", _stratum().alias("stratum"), *[F.expr(e).alias(r) for r, e in RULES.items()])
    )
    # Candidate cutoffs: the measure that a share of good documents exceeds.
    shares = [1 - max_false_rejection * i / GRID for i in range(GRID)]
    candidates = labelled.where("quality = 1").groupBy("stratum").agg(
        *[F.percentile_approx(r, shares, 10_000).alias(r) for r in RULES]
    )
    counts = (
        labelled.alias("l")
        .join(F.broadcast(candidates).alias("c"), "stratum")
        .groupBy("stratum", "quality")
        .agg(
            F.count("*").alias("n"),
            *[
                F.array(*[F.sum((F.col(f"l.{r}") > F.col(f"c.{r}")[i]).cast("long")) for i in range(GRID)]).alias(r)
                for r in RULES
            ],
        )
    )
    found = {(row.stratum, row.quality): row for row in counts.collect()}
    tests = len(RULES) * len(STRATA)
    cutoffs = {}
    for row in candidates.collect():
        good, bad = found[row.stratum, 1], found.get((row.stratum, 0))
        for rule in RULES:
            safe = None
            for i, cutoff in enumerate(row[rule]):
                if not is_risk_below(good[rule][i], good.n, max_false_rejection / len(RULES), (1 - confidence) / tests):
                    break
                safe = i, cutoff
            if safe and bad and bad[rule][safe[0]]:
                cutoffs[row.stratum, rule] = safe[1]
    return cutoffs


def base_failed() -> Column:
    """Too few words, or mostly repeated ones: rejected whatever the labels say."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def judge_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Keep or reject every document by rules with risk-controlled cutoffs.

    Uses ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` and ``kept``.  ``options`` go to ``learn_cutoffs``.

    A null or empty text has no words and fails.  Without labels only the base
    rules apply.  Repeated rows are judged each; an empty table gives an empty
    result.
    """
    measures = materialize(measure_documents(docs))
    exceeded = F.lit(False)
    for (stratum, rule), cutoff in sorted(learn_cutoffs(measures, labels, **options).items()):
        exceeded = exceeded | ((_stratum() == stratum) & (F.expr(RULES[rule]) > F.lit(cutoff)))
    return measures.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(exceeded, F.lit(False))
    )
