"""Remove passages that occur more than once, down to the byte.

Any two equal passages of a given length share the same anchor, the least hash
among their short byte strings, at the same place.  So anchors bring the places
that may be equal together, and only text around shared anchors is compared:
with a suffix array of the repeated strings, its tree of common-prefix
intervals, and a test of the byte before each occurrence, which gives all
maximal repeats with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import text_slices
from ratecraft.sources.storage import materialize

REPEAT_BYTES = 200
GRAM_BYTES = 32
# Text compared in one piece, and the largest group of contexts that is compared
# that way; larger groups are matched by the hashes of their passages.
COMPARED_BYTES = 1 << 20
GROUP_CONTEXTS = 2_000
_SLICE_BYTES = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class StringHashes:
    """Hashes of any substring of ``data``, equal for equal strings."""

    def __init__(self, data: np.ndarray):
        self.back = _powers(_INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_FACTOR, len(data)), out=self.sums[1:])

    def of(self, start, stop) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.back[start]


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column without nulls, and the bounds of its values."""
    column = column.cast(pa.binary())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - int(offsets[0])


def find_anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Assign every passage of ``length`` bytes to its anchor.

    ``bounds`` cut ``data`` into texts that passages don't cross.  The anchor is
    the gram with the least hash in the passage, the first one on a tie.  Returns,
    per anchor, the hash of its gram, the hash of its context (all passages
    assigned to it and their place around it), where its first passage starts,
    and the number of its passages.
    """
    n = len(data)
    gram_bytes = min(GRAM_BYTES, length)
    width = length - gram_bytes + 1
    if n < length:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    hashes = StringHashes(data)
    spots = np.arange(n - gram_bytes + 1)
    grams = _mixed(hashes.of(spots, spots + gram_bytes))
    # Sliding minimum of (hash, place): the least of a run is the least of the
    # end of one block and the start of the next.
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | spots.astype(np.uint64)
    blocks = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max)
    blocks[: len(order)] = order
    blocks = blocks.reshape(-1, width)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(to_end[: n - length + 1], from_start[width - 1 : len(order)])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(len(anchor), dtype=bool)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        whole[start : max(start, stop - length + 1)] = True
    change = np.ones(len(anchor) + 1, dtype=bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
    first, last = np.flatnonzero(change[:-1] & whole), np.flatnonzero(change[1:] & whole)
    anchor = anchor[first]
    shape = (anchor - first).astype(np.uint64) * _MIX + (last - first).astype(np.uint64)
    context = _mixed(hashes.of(first, last + length) + shape)
    return grams[anchor].view(np.int64), context.view(np.int64), first, last - first + 1


def maximal_repeats(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every maximal repeat of at least ``length`` bytes: (bytes, places of all occurrences).

    A repeat is maximal if its occurrences are neither all preceded nor all
    followed by the same byte.  ``bounds`` cut ``data`` into texts; a repeat stays
    within a text, and a text's ends differ from every byte.
    """
    if len(data) < length:
        return
    hashes = StringHashes(data)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    spots = np.flatnonzero(ends - np.arange(len(data)) >= length)
    # Only strings that occur twice can start a repeat.
    _, kind, times = np.unique(_mixed(hashes.of(spots, spots + length)), return_inverse=True, return_counts=True)
    twice = times[kind] > 1
    spots, kind = spots[twice], kind[twice]
    if not len(spots):
        return
    # Suffix array: by first string, then by the bytes that follow, eight at a time.
    packed = np.zeros(len(data) + 8, dtype=np.uint64)
    for i in range(8):
        packed[: len(data) - i] |= data[i:].astype(np.uint64) << np.uint64(56 - 8 * i)
    left = ends[spots] - spots - length
    keys = []
    for skip in range(0, int(left.max()), 8):
        here = np.clip(left - skip, 0, 8)
        part = packed[np.minimum(spots + length + skip, len(data))]
        cut = (np.uint64(8) * (8 - np.maximum(here, 1)).astype(np.uint64))
        keys.append(np.where(here > 0, part >> cut << cut, np.uint64(0)))
    order = np.lexsort([left, *keys[::-1], kind])
    suffixes, kind, left = spots[order], kind[order], left[order]
    # Common prefix with the suffix before, by binary search over hashes.
    a, b = suffixes[:-1], suffixes[1:]
    low = np.zeros(len(a), dtype=np.int64)
    high = np.minimum(left[:-1], left[1:])
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + length + middle) == hashes.of(b, b + length + middle)
        low = np.where(open_ & same, middle, low)
        high = np.where(open_ & ~same, middle - 1, high)
    common = np.where(kind[1:] == kind[:-1], low + length, 0)
    before = np.where(np.isin(suffixes, bounds), -1 - np.arange(len(suffixes)), data[suffixes - 1].astype(np.int64))
    yield from _intervals(common.tolist(), before.tolist(), suffixes)


def _intervals(common: list[int], before: list[int], suffixes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Scan the suffix array with a stack of open common-prefix intervals.

    An interval is a set of neighbouring suffixes with the same first bytes; it
    is a maximal repeat if the bytes before its suffixes differ.
    """
    mixed = None
    # Open intervals: common bytes, first suffix, byte before (mixed: several).
    stack: list[tuple[int, int, int | None]] = []
    for i, shared in enumerate([*common, 0]):
        first, byte = i, before[i]
        while stack and stack[-1][0] > shared:
            size, first, other = stack.pop()
            byte = byte if byte == other else mixed
            if byte is mixed:
                yield size, suffixes[first : i + 1]
        if shared:
            if stack and stack[-1][0] == shared:
                _, first, other = stack.pop()
                byte = byte if byte == other else mixed
            stack.append((shared, first, byte))


def _covered(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes that lie in a repeat: text number, start and stop within the text."""
    depth = np.zeros(len(data) + 1, dtype=np.int64)
    for size, places in maximal_repeats(data, bounds, length):
        depth[places] += 1
        depth[places + size] -= 1
    inside = np.cumsum(depth[:-1]) > 0
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = True
    start = np.flatnonzero(edge[:-1] & inside)
    stop = np.flatnonzero(edge[1:] & inside) + 1
    text = np.searchsorted(bounds, start, "right") - 1
    return text, start - bounds[text], stop - bounds[text]


def _spans(doc_id, start, stop) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
        names=["doc_id", "start", "stop"],
    )


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Spans (doc_id, start, stop; bytes) that cover all repeated passages.

    ``docs`` has ``doc_id`` and a ``text`` without nulls.  Spans may overlap;
    their union is every byte of a passage of ``length`` bytes that also starts
    anywhere else.

    Where the whole context of an anchor occurs twice, all its passages do.
    Contexts that share just the anchor are brought together, one of each, and
    compared byte by byte; if an anchor has very many different contexts, their
    single passages are counted by hash instead, in as many tasks as needed.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            data, bounds = _bytes_of(batch.column("text"))
            gram, context, start, passages = find_anchors(data, bounds, length)
            text = np.searchsorted(bounds, start, "right") - 1
            doc_id = batch.column("doc_id").to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (gram, context, doc_id, start - bounds[text], (passages).astype(np.int32))],
                names=["gram", "context", "doc_id", "start", "passages"],
            )

    found = materialize(
        docs.select("doc_id", "text").mapInArrow(
            anchors, "gram long, context long, doc_id long, start long, passages int"
        )
    )
    # Stored first, so that the join can split a gram that very many texts share.
    shared = materialize(found.groupBy("gram").agg(F.count("*").alias("_n")).where("_n > 1").select("gram"))
    shared = materialize(found.join(shared, "gram", "left_semi"))
    contexts = materialize(
        shared.groupBy("gram", "context").agg(
            F.count("*").alias("times"), F.min(F.struct("doc_id", "start", "passages")).alias("one")
        )
    )
    stop = F.col("start") + F.col("passages") + (length - 1)
    whole = shared.join(contexts.where("times > 1").select("gram", "context"), ["gram", "context"], "left_semi")
    whole = whole.select("doc_id", "start", stop.alias("stop"))

    variants = contexts.groupBy("gram").agg(F.count("*").alias("variants")).where("variants > 1")
    wanted = contexts.join(variants, "gram").select("gram", "variants", "times", "one.*")
    cuts = wanted.groupBy("doc_id").agg(
        F.collect_list(F.struct("gram", "variants", "times", "start", "passages")).alias("cuts")
    )
    pieces = (
        docs.select("doc_id", "text")
        .join(cuts, "doc_id")
        .select("doc_id", F.encode("text", "UTF-8").alias("_bytes"), F.explode("cuts").alias("cut"))
        .select(
            "doc_id",
            "cut.*",
            F.substring("_bytes", F.col("cut.start").cast("int") + 1, F.col("cut.passages") + (length - 1)).alias("text"),
        )
    )
    pieces = materialize(pieces)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            text, start, stop = _covered(*_bytes_of(table.column("text")), length)
            # Contexts that occur twice are covered as a whole already.
            once = table.column("times").to_numpy()[text] == 1
            text, start, stop = text[once], start[once], stop[once]
            offset = table.column("start").to_numpy()[text]
            yield _spans(table.column("doc_id").to_numpy()[text], start + offset, stop + offset)

    compared = (
        pieces.where(F.col("variants") <= GROUP_CONTEXTS)
        .select("gram", "doc_id", "start", "times", "text")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(compare, "doc_id long, start long, stop long")
    )

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            data, bounds = _bytes_of(batch.column("text"))
            ends = np.repeat(bounds[1:], np.diff(bounds))
            at = np.flatnonzero(ends - np.arange(len(data)) >= length)
            text = np.searchsorted(bounds, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_mixed(StringHashes(data).of(at, at + length)).view(np.int64)),
                    pa.array(batch.column("doc_id").to_numpy()[text]),
                    pa.array(at - bounds[text] + batch.column("start").to_numpy()[text]),
                ],
                names=["passage", "doc_id", "start"],
            )

    single = (
        pieces.where(F.col("variants") > GROUP_CONTEXTS)
        .select("doc_id", "start", "text")
        .mapInArrow(passages, "passage long, doc_id long, start long")
    )
    # Stored first, so that the join can split a passage that very many texts share.
    twice = materialize(single.groupBy("passage").agg(F.count("*").alias("_n")).where("_n > 1").select("passage"))
    counted = single.join(twice, "passage", "left_semi").select(
        "doc_id", "start", (F.col("start") + length).alias("stop")
    )
    return whole.unionByName(compared).unionByName(counted)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join or cut record batches, sorted by gram, into pieces that hold whole groups."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in text_slices(batches, COMPARED_BYTES // 4):
        held.append(batch)
        size += batch.nbytes
        if size >= COMPARED_BYTES:
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            grams = table.column("gram").to_numpy()
            last = int(np.argmax(grams == grams[-1]))
            if last:
                yield table.slice(0, last)
                held = [table.slice(last)]
                size = held[0].nbytes
    if size:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Take every repeated passage out of every document.

    Uses ``doc_id``, which must be unique, and ``text``, read as UTF-8 bytes.
    Each byte covered by a string of ``length`` bytes that also starts anywhere
    else, in this or another document, goes; strings are judged on the input, and
    all occurrences go, the first included.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (binary; a
    cut may fall inside a character).

    A null text counts as empty.  Texts shorter than ``length`` stay whole.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts, length).groupBy("doc_id").agg(
        F.collect_list(F.col("start")).alias("starts"), F.collect_list(F.col("stop")).alias("stops")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 << 20):
            rows = []
            for text, starts, stops in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "stops"))):
                rows.append(_without(text.encode("utf-8"), starts or [], stops or []))
            size, removed, runs, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (size, removed, runs)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return texts.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _without(data: bytes, starts: list[int], stops: list[int]) -> tuple[int, int, int, bytes]:
    """Size, bytes removed, runs removed and the rest of ``data`` without the spans."""
    kept, at, runs, removed = [], 0, 0, 0
    end = -1
    for start, stop in sorted(zip(starts, stops)):
        if start > end:
            kept.append(data[max(at, 0) : start])
            runs += 1
            removed += stop - start
        elif stop > end:
            removed += stop - end
        end = at = max(end, stop)
    kept.append(data[at:])
    return len(data), removed, runs, b"".join(kept)
