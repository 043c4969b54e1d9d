"""Spelling variants against a plain comparison of all words."""

import itertools
import random

import pandas as pd
import pytest

from document_fixtures import documents
from ratecraft.llm import spelling
from ratecraft.llm.spelling import spelling_variants, word_counts

COUNTS = "word string, n long"


def one_edit(a, b):
    """True if exactly one inserted, deleted or replaced character separates the words."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


@pytest.mark.parametrize("block", [4_096, 5])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "BUCKET_CHARS", 400)
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 8))) for _ in range(350)}
    words |= {"a" * i for i in range(1, 30)} | {"𝒳words", "words", "x" * 300, "x" * 301}
    counts = {w: rng.choice([3, 4, 9, 20, 50, 700]) for w in sorted(words)}
    # With small blocks, halves that many words share are split without losing or repeating a pair.
    found = spelling_variants(spark.createDataFrame(list(counts.items()), COUNTS)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_variants(counts)
    assert len(found) == len(counts)


def test_tiles_of_any_size_find_the_same_pairs(monkeypatch):
    words = sorted({"".join(p) for p in itertools.product("ab", repeat=5)})
    entries = pd.DataFrame({"word": words, "n": range(len(words)), "longer": 5, "side": 0, "half": 1, "low": 0, "high": 0, "block": 0})
    expected = None
    for tile in (1, 5, 32, 128):
        monkeypatch.setattr(spelling, "TILE_WORDS", tile)
        found = spelling.near_words(entries).sort_values("word").values.tolist()
        expected = expected or found
        assert found == expected
    # All 32 words share the half by assumption; those that differ late enough count.
    assert {row[0]: row[1] for row in expected} == {w: 3 for w in words}


def test_words_are_runs_of_letters(spark, documents):
    docs = documents([(1, "Straße, straße STRAße x1straße2"), (2, None), (3, ""), (4, "Über-über ab Abcde abcde")])
    assert {tuple(r) for r in word_counts(docs, 5, 2).collect()} == {("straße", 4), ("abcde", 2)}
    assert spelling_variants(spark.createDataFrame([], COUNTS)).collect() == []
    assert [r.word for r in spelling_variants(spark.createDataFrame([(None, 3), ("abc", 3)], COUNTS)).collect()] == ["abc"]
