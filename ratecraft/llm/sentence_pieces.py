"""Encode text with a SentencePiece BPE model, and decode it, in array operations.

Words are held as one flat array of symbols.  In each round every word finds its
best pair, merges that pair's occurrences from the left, and the array is
compacted; words without a known pair leave.  The result equals the library's
encoder, which merges one pair at a time.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import text_slices

BATCH_BYTES = 4 << 20
# Encoded words that a worker keeps for the next batches, and their greatest length,
# which together bound the memory they take.
KEPT_WORDS = 600_000
KEPT_LENGTH = 64
SPACE = "▁"

_NEVER = np.iinfo(np.int64).max
_UNITS = re.compile(f"{SPACE}+[^{SPACE}]+|{SPACE}+")


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


class PieceModel:
    """Merge table and pieces of a BPE model with byte fallback.

    Supports models that leave the text as it is (identity normalisation, a
    space put before the text, every space kept).
    """

    def __init__(self, serialized: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        if library.decode(library.encode(" ﬁ  a ")) != " ﬁ  a ":
            raise ValueError("the model changes texts before it encodes them")
        self.size = library.get_piece_size()
        self.begin, self.end = library.bos_id(), library.eos_id()
        pieces = [library.id_to_piece(i) for i in range(self.size)]
        byte_ids = [i for i in range(self.size) if library.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        self.byte_ids = np.array(sorted(byte_ids, key=lambda i: pieces[i]), dtype=np.int64)
        special = {i for i in range(self.size) if library.is_control(i) or library.is_unknown(i)}
        self.output = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for value, i in enumerate(self.byte_ids.tolist()):
            self.output[i] = bytes([value])
        symbols = {p: i for i, p in enumerate(pieces) if i not in special and i not in set(byte_ids)}
        longest = max((len(p) for p in symbols if not p.strip(SPACE)), default=1)
        self.longest_space = longest
        # Characters: their piece, or past the last id one number for each
        # character that only occurs inside pieces, or one for all the others.
        inner = sorted({c for p in symbols for c in p} - symbols.keys())
        symbols |= {c: self.size + 1 + i for i, c in enumerate(inner)}
        self.of_char = np.full(0x110000, self.size, dtype=np.int64)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        # No piece holds a line feed, so words end there too.
        self.lines_part = self.of_char[ord("\n")] == self.size
        self.width = self.size + 1 + len(inner)
        # Neighbouring characters of pieces: between any other two, no merge happens.
        beside = {(a, b) for p in symbols for a, b in zip(p, p[1:])}
        self.beside = np.array(sorted(symbols[a] * self.width + symbols[b] for a, b in beside), dtype=np.int64)
        score = {i: library.get_score(i) for i in range(self.size)}
        ranks = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        rank = np.full(self.width, -1, dtype=np.int64)
        keys, results = [], []
        for piece, i in symbols.items():
            if len(piece) > 1:
                rank[i] = ranks[score[i]]
                for cut in range(1, len(piece)):
                    left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                    if left is not None and right is not None:
                        keys.append(left * self.width + right)
                        results.append(i)
        order = np.argsort(keys)
        self.pairs = np.array(keys, dtype=np.int64)[order]
        self.merged = np.array(results, dtype=np.int64)[order]
        self.rank = rank
        # If a merged piece can go on into a piece that ranks as high or higher,
        # that merge comes before the piece's other occurrences.
        self.alone = np.zeros(self.width, dtype=bool)
        for part in (self.pairs // self.width, self.pairs % self.width):
            self.alone[part[rank[self.merged] <= rank[part]]] = True

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], -1)

    def _cut(self, symbol: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Number the parts of words that can be encoded on their own.

        Long words without a space fall into short parts, so that their number of
        rounds doesn't grow with their length.
        """
        key = symbol[:-1] * self.width + symbol[1:]
        at = np.minimum(np.searchsorted(self.beside, key), len(self.beside) - 1)
        apart = (word[1:] != word[:-1]) | (self.beside[at] != key)
        return np.concatenate([[0], np.cumsum(apart)])

    def _before_interruption(self, found, symbol, word, piece) -> np.ndarray:
        """Which of the merges at ``found`` come before any other merge of their word.

        A merged piece may at once form a pair that ranks as high or higher; that
        pair goes first, so the merges further right wait for the next round.
        """
        made = piece[found]
        check = np.flatnonzero(self.alone[made])
        if not len(check):
            return np.ones(len(found), dtype=bool)
        at, result = found[check], made[check]
        end = len(symbol) - 1
        merges = np.zeros(len(symbol) + 2, dtype=bool)
        merges[found] = True
        after, before = np.minimum(at + 2, end), np.maximum(at - 1, 0)
        right = np.where(merges[at + 2], result, symbol[after])
        left = np.where(merges[at - 2] & (at > 1), result, symbol[before])
        interrupts = np.zeros(len(found), dtype=bool)
        for pair, inside in (
            (self._look_up(result, right), (at + 2 <= end) & (word[after] == word[at])),
            (self._look_up(result, symbol[after]), (at + 2 <= end) & (word[after] == word[at])),
            (self._look_up(left, result), (at > 0) & (word[before] == word[at])),
            (self._look_up(symbol[before], result), (at > 0) & (word[before] == word[at])),
        ):
            interrupts[check] |= inside & (pair >= 0) & (self.rank[pair] <= self.rank[result])
        earlier = np.cumsum(interrupts) - interrupts
        first = np.concatenate([[True], word[found[1:]] != word[found[:-1]]])
        return earlier == earlier[first][np.cumsum(first) - 1]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Piece ids of each word, as little-endian 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        symbol, place = self.of_char[chars], np.arange(len(chars))
        word = np.repeat(np.arange(len(words)), lengths)
        if len(word):
            word = self._cut(symbol, word)
        done_symbol, done_place = [], []
        piece = np.full(len(symbol), -1, dtype=np.int64)
        joined = np.flatnonzero(word[1:] == word[:-1])
        piece[joined] = self._look_up(symbol[joined], symbol[joined + 1])
        while len(symbol):
            rank = np.where(piece >= 0, self.rank[piece], _NEVER)
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            over = np.repeat(best == _NEVER, sizes)
            if over.any():
                done_symbol.append(symbol[over])
                done_place.append(place[over])
                going = ~over
                symbol, place, word, piece = symbol[going], place[going], word[going], piece[going]
                rank, sizes, best = rank[going], sizes[best != _NEVER], best[best != _NEVER]
                if not len(symbol):
                    break
            found = np.flatnonzero(rank == np.repeat(best, sizes))
            # Of overlapping pairs every second one merges, from the left.
            follows = np.concatenate([[False], np.diff(found) == 1])
            run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(found))))
            found = found[(np.arange(len(found)) - run) % 2 == 0]
            found = found[self._before_interruption(found, symbol, word, piece)]
            symbol[found] = piece[found]
            keep = np.ones(len(symbol), dtype=bool)
            keep[found + 1] = False
            at = (np.cumsum(keep) - 1)[found]
            symbol, place, word, piece = symbol[keep], place[keep], word[keep], piece[keep]
            beside = np.zeros(len(symbol), dtype=bool)
            beside[at] = beside[at[at > 0] - 1] = True
            changed = np.flatnonzero(beside)
            piece[changed] = -1
            changed = changed[changed < len(symbol) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            piece[changed] = self._look_up(symbol[changed], symbol[changed + 1])
        if not done_place:
            return [b""] * len(words)
        place, symbol = np.concatenate(done_place), np.concatenate(done_symbol)
        order = np.argsort(place)
        place, symbol = place[order], symbol[order]
        ids, counts = symbol, np.ones(len(symbol), dtype=np.int64)
        unknown = np.flatnonzero(symbol >= self.size)
        if len(unknown):
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in chars[place[unknown]]]
            counts[unknown] = [len(b) for b in spelled]
            ids = np.repeat(symbol, counts)
            ids[ids >= self.size] = self.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        last = np.cumsum(np.concatenate([[0], counts]))
        bounds = last[np.searchsorted(place, np.concatenate([[0], np.cumsum(lengths)]))].tolist()
        data = ids.astype("<u4").tobytes()
        return [data[4 * a : 4 * b] for a, b in zip(bounds, bounds[1:])]

    def words(self, text: str) -> list[str]:
        """Cut a text, with its spaces marked, into words that no piece crosses."""
        if not text:
            return []
        if "  " not in text and SPACE not in text and text[0] != " " and self.lines_part:
            return (SPACE + text).replace(" ", " " + SPACE).replace("\n", " \n ").split(" ")
        words = []
        for unit in _UNITS.findall(SPACE + text.replace(" ", SPACE)):
            # The front of a long run of spaces always becomes the longest
            # pieces of spaces, whatever follows.
            spaces = len(unit) - len(unit.lstrip(SPACE))
            front = max(0, spaces // self.longest_space - 1)
            words += [SPACE * self.longest_space] * front
            words.append(unit[front * self.longest_space :])
        return words

    def encode(self, texts: list[str], known: dict[str, bytes] | None = None) -> list[bytes]:
        """Ids of each text, begin and end included, as little-endian 32-bit integers.

        ``known`` keeps encoded words of up to ``KEPT_LENGTH`` characters from call to
        call; it is emptied at ``KEPT_WORDS`` words.
        """
        known = {} if known is None else known
        cut = [self.words(t) for t in texts]
        needed = set().union(*cut)
        missing = needed - known.keys()
        if len(known) + len(missing) > KEPT_WORDS:
            known.clear()
            missing = needed
        missing = list(missing)
        if missing:
            known.update(zip(missing, self.encode_words(missing)))
        begin, end = (np.uint32(i).astype("<u4").tobytes() for i in (self.begin, self.end))
        ids = [b"".join([begin, *map(known.__getitem__, w), end]) for w in cut]
        for word in missing:
            if len(word) > KEPT_LENGTH:
                del known[word]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of ids in the form that ``encode`` returns."""
        data = b"".join(map(self.output.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace-each-byte")


@lru_cache(maxsize=2)
def _model(serialized: bytes) -> tuple[PieceModel, dict[str, bytes]]:
    return PieceModel(serialized), {}


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every document and decode it again.

    Uses ``doc_id`` and ``text``; ``model_file`` is read once on Spark's driver.
    Returns ``doc_id``, ``ids`` (begin and end included; binary, little-endian
    32-bit integers) and ``decoded``.  Null texts count as empty, repeated rows
    are encoded each, and an empty table gives an empty result.
    """
    with open(model_file, "rb") as f:
        serialized = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = _model(serialized)
        for batch in text_slices(batches, BATCH_BYTES):
            ids = model.encode([t or "" for t in batch.column("text").to_pylist()], known)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(model.decode, ids), pa.string())],
                names=["doc_id", "ids", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids binary, decoded string"
    )
