"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint keeps, per bit, the majority vote of the hashes
of its word shingles.  Fingerprints within a few bits of each other are found
with BK-trees: a node's children are keyed by their Hamming distance to it, and
a search for radius r from a node at distance d follows only the edges from
d - r to d + r.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import drop_repeated_rows
from ratecraft.llm.components import connected_components
from ratecraft.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
_BITS = 64
_SPAN = _BITS + 1
# Codes of one shard that are searched in one task, and a bound on its blocks.
SHARD_CODES = 100_000
_BLOCKS = 1 << 24
# Hamming distances computed at once while a batch of queries walks the trees.
_FRONTIER = 2_000_000


# -- fingerprints -----------------------------------------------------------


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as an unsigned 64-bit number; 0 if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined = b" ".join(words)
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1).tolist()
    n = max(1, len(words) - shingle_words + 1)
    hashes = [
        xxhash.xxh64_intdigest(joined[a:b], 42)
        for a, b in zip(starts[:n], stops[min(shingle_words, len(words)) - 1 :])
    ]
    return _majority(np.array(hashes, dtype="<u8"))


def _majority(hashes: np.ndarray) -> int:
    ones = np.zeros(_BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column (bigint, the 64 bits read as signed) of a text column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint_text(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return fingerprints(text)


# -- BK-trees ---------------------------------------------------------------


class BKForest:
    """BK-trees over 64-bit codes, one tree per group, built level by level.

    ``groups`` must be sorted.  All trees are built and searched together with
    array operations.
    """

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes = codes
        n = len(codes)
        first = np.ones(n, dtype=bool)
        first[1:] = groups[1:] != groups[:-1]
        roots = np.flatnonzero(first)
        self.root = roots[np.cumsum(first) - 1]
        waiting, below = np.flatnonzero(~first), self.root[~first]
        slots, children = [], []
        while len(waiting):
            # The first code at a distance from a node becomes its child there;
            # the others go down to that child.
            slot = below * _SPAN + np.bitwise_count(codes[waiting] ^ codes[below])
            found, at, which = np.unique(slot, return_index=True, return_inverse=True)
            slots.append(found)
            children.append(waiting[at])
            stay = np.ones(len(waiting), dtype=bool)
            stay[at] = False
            below = waiting[at][which][stay]
            waiting = waiting[stay]
        slots = np.concatenate(slots) if slots else np.empty(0, np.int64)
        children = np.concatenate(children) if children else np.empty(0, np.int64)
        order = np.argsort(slots, kind="stable")
        self.slots, self.children = slots[order], children[order]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (earlier, later) of positions whose codes differ in at most ``radius`` bits."""
        pending = [(np.arange(len(self.codes)), self.root)]
        while pending:
            query, node = pending.pop()
            if len(query) > _FRONTIER:
                half = len(query) // 2
                pending += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = np.bitwise_count(self.codes[query] ^ self.codes[node]).astype(np.int64)
            near = (apart <= radius) & (node < query)
            if near.any():
                yield node[near], query[near]
            low = np.searchsorted(self.slots, node * _SPAN + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.slots, node * _SPAN + np.minimum(apart + radius, _BITS), "right")
            count = high - low
            total = int(count.sum())
            if total:
                edge = np.repeat(low - np.cumsum(count) + count, count) + np.arange(total)
                pending.append((np.repeat(query, count), self.children[edge]))


def _link_to_least(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n positions, the smallest position that the links connect it to."""
    least = np.arange(n)
    for a, b in links:
        while True:
            x, y = least[a], least[b]
            differ = x != y
            if not differ.any():
                break
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = least[least]
                if (up == least).all():
                    break
                least = up
    return least


# -- linking ----------------------------------------------------------------


def _shard_keys(radius: int) -> list[int]:
    """Bit masks such that two codes within ``radius`` bits agree on at least one.

    The 64 bits are cut into radius + 2 blocks.  At most ``radius`` blocks can
    differ, so two whole blocks agree; there is a mask for every two blocks.
    """
    blocks = radius + 2
    edges = [round(_BITS * i / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(parts, 2)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _search_shards(radius: int, batch_rows: int = 200_000):
    """Arrow function: rows sorted by (mask, shard) -> links of each shard's codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        rows = 0

        def search(part: np.ndarray) -> pa.RecordBatch:
            change = np.ones(len(part), dtype=bool)
            change[1:] = (part[1:, 0] != part[:-1, 0]) | (part[1:, 1] != part[:-1, 1])
            group = np.cumsum(change)
            sizes = np.bincount(group)
            part, group = part[sizes[group] > 1], group[sizes[group] > 1]
            codes, nodes = part[:, 2].copy().view(np.uint64), part[:, 3]
            least = _link_to_least(len(part), BKForest(codes, group).links(radius))
            linked = np.flatnonzero(least != np.arange(len(part)))
            return pa.RecordBatch.from_arrays(
                [pa.array(nodes[linked]), pa.array(nodes[least[linked]])], names=["a", "b"]
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1))
            rows += batch.num_rows
            if rows >= batch_rows:
                part = np.concatenate(held)
                # The last shard may go on in the next batch.
                last = (part[:, 0] == part[-1, 0]) & (part[:, 1] == part[-1, 1])
                whole = int(np.argmax(last))
                if whole:
                    yield search(part[:whole])
                held, rows = [part[whole:]], len(part) - whole
        if rows:
            yield search(np.concatenate(held))

    return run


def link_fingerprints(codes: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Group 64-bit codes (``code``, ``node``; both unique) that chains of links connect.

    Codes link at ``radius`` or fewer differing bits.  Returns (node, component)
    for each node that is linked; component is the smallest node reached.

    Codes are sharded so that any two within the radius share a shard (see
    ``_shard_keys``), and each shard's BK-tree is built and searched where its
    codes are.  A shard reports one link for each code that has any, to the
    smallest code it is connected with, not all its pairs.  A shard of very many codes is
    dealt into blocks, and every two blocks are searched together in a task of their own.
    """
    masks = _shard_keys(radius)
    sharded = codes.select(
        "code", "node", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("mask", "_bits")
    ).select("mask", F.col("code").bitwiseAND(F.col("_bits")).alias("shard"), "code", "node")
    large = sharded.groupBy("mask", "shard").agg((F.count("*") / SHARD_CODES).cast("int").alias("_more")).where("_more > 0")
    blocks = F.coalesce("_more", F.lit(0)).cast("long") + 1
    pair = F.least("_block", "_other") * _BLOCKS + F.greatest("_block", "_other")
    dealt = (
        sharded.join(materialize(large), ["mask", "shard"], "left")
        .withColumn("_block", F.pmod(F.xxhash64("code"), blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select((F.col("mask") * F.lit(_BLOCKS**2) + pair).alias("mask"), "shard", "code", "node")
    )
    edges = (
        dealt.repartition("mask", "shard")
        .sortWithinPartitions("mask", "shard", "node")
        .mapInArrow(_search_shards(radius), "a long, b long")
    )
    return connected_components(edges)


def simhash_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates.

    Uses ``doc_id`` and ``text``.  Returns ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest doc_id that links of at most
    ``max_bits`` differing bits reach, the document's own included.

    A text without words (null, empty, white space) has fingerprint zero and is
    linked like any other.  A text shorter than a shingle counts as one shingle.
    Equal fingerprints are searched once, however many documents share them.
    Repeated rows share a group.  An empty table gives an empty result.
    """
    prints = materialize(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("code")))
    codes = materialize(prints.groupBy("code").agg(F.min("doc_id").alias("node")))
    groups = codes.join(link_fingerprints(codes, max_bits), "node", "left").select(
        "code", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Columns are unchanged.  ``doc_id`` must not be null.  Of repeated rows one stays.
    """
    docs = drop_repeated_rows(docs)
    groups = simhash_near_duplicates(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")
