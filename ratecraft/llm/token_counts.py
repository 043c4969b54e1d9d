"""Token counts of whole texts without keeping any token.

Texts go to the tokenizer in batches of about equal size in bytes, so one long
document doesn't hold up a batch of short ones; long texts are cut
where the tokenizer always starts a new token.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratecraft.llm.common import text_slices

BATCH_BYTES = 4 << 20
# Distinct pieces whose counts a worker keeps for the next batches, and their greatest
# length, which together bound the memory they take.
KEPT_PIECES = 1_000_000
KEPT_LENGTH = 64

# White space between two other characters: a space belongs to the word after it
# and a line feed stands alone, so a text can be cut there without changing its
# tokens.
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
_UNSAFE = re.compile(r"\s\s|\A\s|\s\Z|\0")


def safe_pieces(text: str) -> list[str]:
    """Cut ``text`` wherever that can't change its tokens; the pieces joined are the text."""
    if _UNSAFE.search(text):
        return _SAFE_CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, dict[str, int]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {"": 0}


def count_tokens(texts: list[str], definition: str) -> list[int]:
    """Number of tokens of each text, without begin, end or other added tokens.

    Each distinct piece of a batch is encoded once, all of them in one call.
    """
    tokenizer, known = _tokenizer(definition)
    cut = [safe_pieces(t) for t in texts]
    needed = set().union(*cut)
    missing = needed - known.keys()
    if len(known) + len(missing) > KEPT_PIECES:
        known.clear()
        missing = needed
    missing = list(missing)
    known.update(zip(missing, map(len, tokenizer.encode_batch_fast(missing, add_special_tokens=False))))
    counts = [sum(map(known.__getitem__, pieces)) for pieces in cut]
    for piece in missing:
        if len(piece) > KEPT_LENGTH:
            del known[piece]
    return counts


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every document.

    Uses ``doc_id`` and ``text``; ``tokenizer_file`` is a tokenizer definition in
    JSON, read once on Spark's driver.  Returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  Null texts
    count as empty, repeated rows are counted each, and an empty table gives an
    empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in text_slices(batches, BATCH_BYTES):
            counts = count_tokens(batch.column("text").to_pylist(), definition)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce("text", F.lit(""))
    return (
        docs.select(
            F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
        )
        .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
