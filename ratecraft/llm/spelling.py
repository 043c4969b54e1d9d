"""Spelling variants among the words of a corpus.

Two words are near if exactly one inserted, deleted or replaced character turns
one into the other.  That holds where their common beginning and their common end
together reach the length of the longer word less one.  One of the two then covers
half of the longer word, so only words that share such a half are compared: as
blocks of padded code-point matrices, all pairs of two blocks at once.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize

LETTERS = "[A-Za-zÀ-ÿ]"

# Words in a tile of the comparison, words that one half may gather before they are
# dealt into blocks, and characters that one task's table of words may hold.
TILE_WORDS = 128
BLOCK_WORDS = 4_096
BUCKET_CHARS = 500_000

_BEGINNING, _END = 0, 1


def word_counts(docs: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """Words of all texts with their number of occurrences: word, n.

    A word is an unbroken run of Latin letters; only A-Z are lower-cased.  Words
    with fewer than ``min_chars`` letters or ``min_count`` occurrences are left out.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{min_chars},}}"), F.lit(0))
    counts = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def common_beginnings(left: list[str], right: list[str], wanted: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each wanted pair of a left and a right word."""
    # Shorter words are padded with zeros, which no longer word matches.
    a, b = (np.array(words).view(np.uint32).reshape(len(words), -1) for words in (left, right))
    length, alike = np.zeros(wanted.shape, np.int32), wanted.copy()
    for x, y in zip(a.T, b.T):
        alike &= x[:, None] == y
        if not alike.any():
            break
        length += alike
    return length


def near_words(entries: pd.DataFrame) -> pd.DataFrame:
    """Compare the words that share a half: word, n_near and the near word of largest count.

    ``entries`` holds one row per word and half: word, n, the length ``longer`` of
    the longer word of a pair, the ``side`` of the half, its ``half`` hash, and the
    two blocks ``low`` and ``high`` to compare, of which the word is in ``block``.
    """
    # The row number is a word's rank as a form: larger counts first, then by letters.
    entries = entries.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    groups = entries.groupby(["longer", "side", "half", "low", "high"]).ngroup().to_numpy()
    order = np.argsort(groups, kind="stable")
    words = entries["word"].to_numpy()
    sizes = entries["word"].str.len().to_numpy()
    longer, side, block = (entries[c].to_numpy() for c in ("longer", "side", "block"))
    crossing = (entries["low"] != entries["high"]).to_numpy()
    n_near = np.zeros(len(entries), np.int64)
    best = np.full(len(entries), len(entries))

    tiles = [order[i : i + TILE_WORDS] for i in range(0, len(order), TILE_WORDS)]
    for first, a in enumerate(tiles):
        for b in tiles[first:]:
            if groups[b[0]] > groups[a[-1]]:
                break
            m = longer[a][:, None]
            wanted = groups[a][:, None] == groups[b]
            wanted &= (sizes[a][:, None] == m) | (sizes[b] == m)
            wanted &= ~crossing[a][:, None] | (block[a][:, None] != block[b])
            if a is b:
                wanted = np.triu(wanted, 1)
            if not wanted.any():
                continue
            start = common_beginnings(words[a].tolist(), words[b].tolist(), wanted)
            # A pair that shares both halves is left to its beginning.
            wanted &= (start >= m // 2) == (side[a] == _BEGINNING)[:, None]
            backwards = ([w[::-1] for w in words[tile]] for tile in (a, b))
            near = wanted & (start + common_beginnings(*backwards, wanted) >= m - 1)
            i, j = (tile[found] for tile, found in zip((a, b), np.nonzero(near)))
            for one, other in ((i, j), (j, i)):
                np.add.at(n_near, one, 1)
                np.minimum.at(best, one, other)
    found = np.flatnonzero(n_near)
    return pd.DataFrame(
        {
            "word": words[found],
            "n_near": n_near[found],
            "form": words[best[found]],
            "form_n": entries["n"].to_numpy()[best[found]],
        }
    )


def spelling_variants(counts: DataFrame) -> DataFrame:
    """The likely correct form of every word: word, form, root, n, n_near, form_n.

    ``counts`` has one row per word: word and its number of occurrences n.  n_near
    is the number of near words.  The near word of largest n (ties: the smallest)
    is the word's form if it occurs at least twice as often as the word itself, else
    form and form_n are null.  root is where following the forms ends; a word
    without a form is its own root.  Null words are left out; an empty table gives
    an empty one.

    A half that many words share is dealt into blocks, and each pair of blocks is
    compared on its own, so no task holds all words of a common half.
    """
    counts = materialize(counts.where("word IS NOT NULL").select("word", "n"))
    size = F.length("word")

    def half(longer, side: int):
        text = F.substring("word", F.lit(1), longer / 2) if side == _BEGINNING else F.right("word", longer / 2)
        return F.struct(
            longer.alias("longer"), F.lit(side).alias("side"), F.xxhash64(longer, F.lit(side), text).alias("half")
        )

    # A word meets words of its own length, shorter ones and longer ones.
    halves = F.array(*[half(longer.cast("int"), side) for longer in (size, size + 1) for side in (_BEGINNING, _END)])
    entries = counts.select("word", "n", F.inline(halves))
    common = entries.groupBy("half").agg((F.count("*") / BLOCK_WORDS).cast("int").alias("_more")).where("_more > 0")
    blocks = F.coalesce("_more", F.lit(0)) + 1
    chars = counts.agg(F.sum(size)).first()[0] or 0
    dealt = (
        entries.join(materialize(common), "half", "left")
        .withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .withColumn("_bucket", F.pmod(F.xxhash64("half", "low", "high"), F.lit(4 * chars // BUCKET_CHARS + 1)))
        .drop("_more", "_other")
    )
    near = dealt.groupBy("_bucket").applyInPandas(near_words, "word string, n_near long, form string, form_n long")
    likeliest = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    gathered = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), likeliest.alias("_best"))
    has_form = -F.col("_best.n") >= 2 * F.col("n")
    forms = materialize(
        counts.join(gathered, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("_best.word")).alias("form"),
            F.when(has_form, -F.col("_best.n")).alias("form_n"),
        )
    )
    return forms.join(last_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the forms of each word that has one lead: word, root.

    Every pass doubles the steps taken.  Counts at least double with every step, so
    there are no loops and a few passes suffice.
    """
    links = materialize(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = materialize(links.join(onward, "root", "left").select("word", "root", "_next"))
        links = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next IS NOT NULL").isEmpty():
            return links
