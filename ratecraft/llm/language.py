"""Language identification with a bit-sliced Bloom filter of n-grams.

Every slot of the filter holds one bit per language.  The slots that an n-gram
hashes to, joined by AND, name all languages that contain it in one look-up.
A text is in the language with the most n-grams, after taking off what the
filter's false positives add.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.common import text_slices

GRAM_BYTES = 5
SAMPLE_DOCS = 2_000
PROFILE_GRAMS = 60_000
SLOT_BITS = 21
UNDETERMINED = "und"
# Texts in a language that isn't learned mostly score below this, texts in a
# learned one above it, if its profile has at least LEARNED_GRAMS n-grams.
MIN_SCORE = 0.5
LEARNED_GRAMS = 16_000
_BATCH_BYTES = 1 << 19
_WORD = 64  # languages in one machine word

# Bytes that aren't part of a letter read as a space; bytes above 127 belong to
# letters beyond ASCII.
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def has_letter(text: str | None) -> bool:
    """True if the text has a letter of any script; numbers such as ½ or ² are none."""
    return any(map(str.isalpha, text or ""))


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts, and the position where each text's begin.

    Texts are lower-cased and everything but letters becomes a space.
    """
    data, starts = [], [0]
    for text in texts:
        spelled = b" " + (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS_ONLY) + b" " * GRAM_BYTES
        data.append(spelled)
        starts.append(starts[-1] + len(spelled))
    flat = np.frombuffer(b"".join(data), dtype=np.uint8).astype(np.uint64)
    grams = flat[: len(flat) - GRAM_BYTES + 1].copy()
    for i in range(1, GRAM_BYTES):
        grams |= flat[i : len(flat) - GRAM_BYTES + 1 + i] << np.uint64(8 * i)
    # Mixed one to one, so different n-grams keep different hashes.
    grams *= _MIX
    grams ^= grams >> np.uint64(32)
    grams *= _MIX
    return grams, np.array(starts[:-1], dtype=np.int64)


@dataclass
class LanguageFilter:
    """The filter: ``slots`` has a row per slot and a 64-bit word per 64 languages."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray
    well_learned: set[str]

    @classmethod
    def build(cls, profiles: dict[str, np.ndarray]) -> LanguageFilter:
        """From the n-gram hashes of each language."""
        languages = sorted(profiles)
        slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // _WORD))), dtype=np.uint64)
        for i, language in enumerate(languages):
            bit = np.uint64(1 << (i % _WORD))
            for at in _places(profiles[language]):
                slots[at, i // _WORD] |= bit
        filled = [
            float(((slots[:, i // _WORD] >> np.uint64(i % _WORD)) & np.uint64(1)).mean())
            for i in range(len(languages))
        ]
        well_learned = {language for language in languages if len(profiles[language]) >= LEARNED_GRAMS}
        return cls(languages, slots, np.array(filled) ** 2, well_learned)

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Per text and language, the share of the text's n-grams that the language has."""
        grams, starts = _grams(texts)
        total = np.diff(np.append(starts, len(grams))).astype(np.float64)
        first, second = _places(grams)
        shares = np.zeros((len(texts), len(self.languages)))
        for word in range(self.slots.shape[1]):
            masks = self.slots[first, word] & self.slots[second, word]
            for i in range(word * _WORD, min(len(self.languages), (word + 1) * _WORD)):
                has = (masks >> np.uint64(i % _WORD)) & np.uint64(1)
                shares[:, i] = np.add.reduceat(has, starts) / total
        return np.clip((shares - self.false_rate) / (1 - self.false_rate), 0, 1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text; see ``identify_languages``."""
        if not texts or not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        shares = self.shares(texts)
        best = shares.argmax(axis=1)
        found = [has_letter(t) for t in texts]
        return (
            [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, found)],
            [float(shares[i, b]) if ok else 0.0 for i, (b, ok) in enumerate(zip(best, found))],
        )


    def matches(self, texts: list[str | None], labels: list[str | None]) -> list[bool]:
        """Which texts may be in a known language; see ``keep_known_languages``."""
        return [
            has_letter(text)
            and (score >= MIN_SCORE or not {language, label or language} <= self.well_learned)
            for text, label, language, score in zip(texts, labels, *self.predict(texts))
        ]


def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return grams >> np.uint64(64 - SLOT_BITS), (grams >> np.uint64(8)) & np.uint64((1 << SLOT_BITS) - 1)


def learn_languages(
    labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, profile_grams: int = PROFILE_GRAMS
) -> LanguageFilter:
    """Learn a filter from documents with a known language (``text``, ``lang``).

    About ``sample_docs`` different whole texts of each language, chosen by their hash,
    give its profile, each counted once however many copies it has: the ``profile_grams`` n-grams that it uses most,
    without those that another language uses over four times as often.  Rows
    without text or language are left out.  The filter's size is fixed and the
    profiles are bounded by the parameters, whatever the size of the table.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("_n"))
    place = F.shiftrightunsigned(F.xxhash64("text"), 33) / F.lit(float(1 << 31))
    sample = known.join(F.broadcast(sizes), "lang").where(place < F.lit(float(sample_docs)) / F.col("_n"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _BATCH_BYTES):
            languages = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = np.array(batch.column("text").to_pylist(), dtype=object)
            for language in set(languages):
                grams, n = np.unique(_grams(texts[languages == language].tolist())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"],
                )

    counts = sample.select("lang", "text").distinct().mapInArrow(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 1")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    most = F.max("share").over(Window.partitionBy("gram"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram"))
    profile = (
        counts.withColumn("share", share)
        .withColumn("most", most)
        .where("share * 4 >= most")
        .withColumn("rank", rank)
        .where(F.col("rank") <= profile_grams)
        .select("lang", "gram")
        .toPandas()
    )
    return LanguageFilter.build(
        {lang: rows.to_numpy(np.int64).view(np.uint64) for lang, rows in profile.groupby("lang")["gram"]}
    )


def identify_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """Predict the language of every document from its text alone.

    Uses ``doc_id`` and ``text``.  Returns ``doc_id``, ``lang_pred`` and
    ``score``, the share (0 to 1) of the text's n-grams that the language has.
    A null text, or one without a letter, gets "und" and score 0.  Ties go to the
    first language by name.  Repeated rows are answered each; an empty table
    gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _BATCH_BYTES):
            found, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def keep_known_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """Drop null texts, texts without a letter and those that match no learned language.

    Uses ``text`` and ``lang``; columns are unchanged.  A text matches if it
    scores ``MIN_SCORE``.  The score says nothing about a language that was
    learned from few texts or not at all, so a text stays if its label, or the
    language found, is one of those.  Repeated rows are judged each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _BATCH_BYTES):
            texts, labels = (batch.column(c).to_pylist() for c in ("text", "lang"))
            yield batch.filter(pa.array(shared.value.matches(texts, labels), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
