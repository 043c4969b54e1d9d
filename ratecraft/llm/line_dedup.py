"""Delete passages that a document shares, line by line, with an earlier one.

Documents that overlap are found through the hashes of lines that they share.
Many lines are common ("Contents", a name), so a short one counts together with
those after it, which makes a rare key.  Each pair of documents found that way is
aligned with a patience diff, and the common blocks are deleted from the later one,
those that stand repeated or in another order included.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize

# A common block is deleted if it has this many characters: a paragraph, not a
# closing formula or a licence line.  Copies of a whole text go at any length.
MIN_BLOCK_CHARS = 150
# Between two documents that share such a block, further blocks count from this size
# where a patience diff aligns them.
ALIGNED_BLOCK_CHARS = 50


def shortest_blocks(
    hashes: np.ndarray, sizes: np.ndarray, min_chars: int
) -> tuple[list[int], list[int], np.ndarray]:
    """Starts, stops and hashes of the shortest blocks of at least ``min_chars`` characters.

    One block begins and one ends at every line that isn't blank, unless the text
    is too short on that side.  Together these blocks hold every line, other than
    blank ones at the edges, of any longer block.
    """
    total = np.concatenate([[0], np.cumsum(sizes)])
    filled = np.flatnonzero(sizes > 0)
    stops = np.searchsorted(total, total[filled] + min_chars)
    starts = np.searchsorted(total, total[filled + 1] - min_chars, "right") - 1
    from_line = np.stack([filled, stops], axis=1)[stops <= len(sizes)]
    to_line = np.stack([starts, filled + 1], axis=1)[starts >= 0]
    blocks = np.unique(np.concatenate([from_line, to_line]), axis=0)
    data = hashes.astype("<i8").tobytes()
    keys = [xxhash.xxh64_intdigest(data[8 * i : 8 * j]) for i, j in blocks.tolist()]
    return blocks[:, 0].tolist(), blocks[:, 1].tolist(), np.array(keys, dtype=np.uint64).view(np.int64)


def block_keys(hashes: np.ndarray, sizes: np.ndarray, min_chars: int) -> np.ndarray:
    """Distinct hashes of the ``shortest_blocks``; texts with a common block share a key."""
    return np.unique(shortest_blocks(hashes, sizes, min_chars)[2])


def text_key(hashes: np.ndarray) -> int:
    """Hash of all lines of a text, which only its exact copies share."""
    return int(np.uint64(xxhash.xxh64_intdigest(hashes.astype("<i8").tobytes(), 1)).view(np.int64))


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions that a patience diff aligns, in order.

    Equal lines at both ends match.  Between them, lines that are unique on both
    sides are matched along the longest increasing run, and the gaps between
    those are treated in the same way.  A gap without unique lines stays apart.
    """
    matches = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        times_a, times_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {line: j for j, line in enumerate(b[b0:b1], b0) if times_b[line] == 1}
        unique = [(i, place[line]) for i, line in enumerate(a[a0:a1], a0) if times_a[line] == 1 and line in place]
        if not unique:
            continue
        last_a, last_b = a0, b0
        for i, j in [*_longest_increasing(unique), (a1, b1)]:
            gaps.append((last_a, i, last_b, j))
            if i < a1:
                matches.append((i, j))
            last_a, last_b = i + 1, j + 1
    return sorted(matches)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second number grows."""
    ends: list[int] = []
    piles: list[int] = []
    previous = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(ends, j)
        previous.append(piles[pile - 1] if pile else -1)
        ends[pile : pile + 1] = [j]
        piles[pile : pile + 1] = [k]
    run, k = [], piles[-1]
    while k >= 0:
        run.append(pairs[k])
        k = previous[k]
    return run[::-1]


def common_block_lines(
    a: list[int], sizes: list[int], b: list[int], min_chars: int, aligned_chars: int | None = None
) -> list[int]:
    """Lines of ``a`` in blocks of at least ``min_chars`` characters that ``b`` has too.

    A patience diff aligns what stands in the same order; such blocks count from
    ``aligned_chars`` if given.  Blocks that it leaves out, since they are repeated or
    moved, are looked up by their hashes.
    """
    aligned_chars = min_chars if aligned_chars is None else aligned_chars
    found, block, chars = set(), [], 0
    last = (-2, -2)
    for i, j in [*patience_matches(a, b), (-1, -1)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if chars >= aligned_chars:
                found.update(block)
            block, chars = [], 0
        if i >= 0:
            block.append(i)
            chars += sizes[i]
        last = (i, j)
    others = set(b)
    if any(size and i not in found and line in others for i, (line, size) in enumerate(zip(a, sizes))):
        found.update(_blocks_anywhere(a, sizes, b, min_chars))
    return sorted(found)


def _blocks_anywhere(a: list[int], sizes: list[int], b: list[int], min_chars: int) -> set[int]:
    """Lines of the shortest blocks of ``a`` that stand anywhere in ``b``."""
    # A line that only b has can't be in a common block, so its size is of no account.
    size_of = dict(zip(a, sizes))
    b_sizes = np.array([size_of.get(line, min_chars) for line in b])
    starts, _, keys = shortest_blocks(np.array(b), b_sizes, min_chars)
    place = dict(zip(keys.tolist(), starts))
    found = set()
    starts, stops, keys = shortest_blocks(np.array(a), np.array(sizes), min_chars)
    for i, stop, key in zip(starts, stops, keys.tolist()):
        j = place.get(key)
        if j is not None and a[i:stop] == b[j : j + stop - i]:
            found.update(range(i, stop))
    return found


def remove_shared_lines(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS, aligned_chars: int = ALIGNED_BLOCK_CHARS
) -> DataFrame:
    """Take out of every document the blocks of lines that an earlier one has too.

    Uses ``doc_id``, which must be unique, and ``text``; smaller ids are earlier.
    Returns ``doc_id``, ``n_lines``, ``n_removed`` and the new ``text``.

    Lines are cut at line feeds and compared exactly.  A document is aligned with
    the first holder of each of its blocks (see ``shortest_blocks``), so the number of
    pairs is at most twice the number of lines, however many documents share one.
    Shorter blocks go too, from ``aligned_chars``, where the two align.  An exact copy loses all its lines, however short it is.  Null texts stay null and
    blank ones as they are.  An empty table gives an empty result.
    """
    @F.pandas_udf("array<long>")
    def keys(hashes: pd.Series, sizes: pd.Series) -> pd.Series:
        found = [
            np.append(block_keys(h, s, min_block_chars), text_key(h)) if s.any() else np.empty(0, np.int64)
            for h, s in zip(hashes, sizes)
        ]
        return pd.Series(found, dtype=object)

    split = F.split("text", "\n")
    lines = materialize(
        docs.where("text IS NOT NULL")
        .select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.transform(split, lambda x: F.xxhash64(x)).alias("hashes"),
            F.transform(split, lambda x: F.length(F.trim(x))).alias("sizes"),
        )
        .withColumn("keys", keys("hashes", "sizes"))
    )
    single = lines.select("doc_id", F.explode("keys").alias("key"))
    # Stored first, so that the join can split a key that very many texts share.
    shared = materialize(
        single.groupBy("key").agg(F.count("*").alias("_n"), F.min("doc_id").alias("first")).where("_n > 1").drop("_n")
    )
    pairs = single.join(shared, "key").where("first < doc_id").select("doc_id", "first").distinct()
    first = lines.select(F.col("doc_id").alias("first"), F.col("hashes").alias("others"))
    aligned = pairs.join(first, "first").join(lines, "doc_id").select("doc_id", "hashes", "sizes", "others")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("hashes", "sizes", "others"))
            found = [
                list(range(len(a))) if a == b else common_block_lines(a, sizes, b, min_block_chars, aligned_chars)
                for a, sizes, b in zip(*columns)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], names=["doc_id", "found"]
            )

    removed = (
        aligned.mapInArrow(align, "doc_id long, found array<int>")
        .where(F.size("found") > 0)
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("_removed"))
    )
    every = F.sequence(F.lit(0), F.size(split) - 1)
    rest = F.transform(F.array_except(every, F.col("_removed")), lambda i: F.get(F.col("_lines"), i))
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .join(removed, "doc_id", "left")
        .withColumn("_lines", split)
        .select(
            "doc_id",
            F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_lines"),
            F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")).cast("long").alias("n_removed"),
            F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
        )
    )
