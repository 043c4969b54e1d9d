"""Assign documents to shards by jump consistent hashing.

The shard of a key follows from the key and the number of shards alone, so no
table of places is kept, and appending a shard moves only the rows that the new
shard takes over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.ordering import add_running_total
from ratecraft.sources.storage import materialize

_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to ``shards`` - 1) of each unsigned 64-bit key.

    Each key jumps from shard to shard with a random generator seeded by the key
    itself, and stays at the last shard that exists.  The expected number of
    jumps is ln(shards) + 1.
    """
    state = keys.astype(np.uint64, copy=True)
    at = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    target = np.zeros(len(state), dtype=np.float64)
    while len(moving):
        at[moving] = target[moving].astype(np.int64)
        state[moving] = state[moving] * _STEP + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        target[moving] = np.floor((at[moving] + 1) * (2147483648.0 / draw))
        moving = moving[target[moving] < shards]
    return at


def shard_of(key: Column, shards: int) -> Column:
    """Column form of ``jump_hash`` over a 64-bit integer column; null counts as 0."""
    if shards < 1:
        raise ValueError("the number of shards must be at least 1")

    @F.pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        values = keys.to_numpy(dtype=np.int64).view(np.uint64)
        return pd.Series(jump_hash(values, shards).astype(np.int32))

    return assign(F.coalesce(key.cast("long"), F.lit(0)))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Place every document: size, checksum, shard, slot, and shard after growth.

    Uses ``doc_id`` and ``text``.  Returns ``doc_id``, ``size`` (UTF-8 bytes of
    the text plus 8), ``text_crc32``, ``law`` ("key": id and shard count decide),
    ``shard``, ``slot`` (the document's place in its shard, 0 upwards without
    gaps) and ``grown_shard`` (its shard if one more is appended).

    A null text counts as empty.  Repeated rows share a shard and get a slot
    each.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    placed = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        )
        .withColumn("shard", shard_of(F.xxhash64("doc_id"), shards))
        .withColumn("grown_shard", shard_of(F.xxhash64("doc_id"), shards + 1))
    )
    numbered = add_running_total(
        placed, "shard", F.xxhash64("doc_id"), ["doc_id", "text_crc32"], F.lit(1), "slot"
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
