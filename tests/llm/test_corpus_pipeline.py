"""Stages of the corpus pipeline on small tables."""

import random

import corpus_pipeline
from document_fixtures import documents
from ratecraft.llm import language


def test_texts_stay_if_no_language_is_known(spark, documents):
    docs = documents([(1, "plain words", None, "s0"), (2, "12 + 3", None, "s0"), (3, None, None, "s0")])
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, "")
    assert [r.doc_id for r in kept.collect()] == [1]


def test_texts_in_no_learned_language_go(spark, documents, monkeypatch):
    monkeypatch.setattr(language, "LEARNED_GRAMS", 500)
    # Made-up languages: random words over different letters.
    rng = random.Random(3)
    words = {c: ["".join(rng.choices(letters, k=6)) for _ in range(200)] for c, letters in
             {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}.items()}

    def text(code):
        return " ".join(rng.choices(words[code], k=40))

    rows = [(i, text(code), code, "s0") for i, code in enumerate(["aa", "bb"] * 60)]
    rows += [(200, text("aa"), None, "s0"), (201, text("cc"), None, "s0"), (202, text("cc"), "aa", "s0")]
    # A label that few texts have: too little is known to judge them.
    rows += [(203, text("cc"), "cc", "s0")]
    kept = corpus_pipeline.drop_unknown_languages(spark, documents(rows), "")
    assert {r.doc_id for r in kept.collect()} == {*range(120), 200, 203}


def test_repeated_rows_do_not_multiply(spark, documents):
    rows = [(i, " ".join(f"{c}{k}" for k in range(40)), "en", "s0") for i, c in enumerate("abc")]
    once, repeated = documents(rows), documents(rows + rows[:1] * 2)

    def ids(stage, docs):
        return sorted(r.doc_id for r in stage(spark, docs, "").collect())

    assert ids(corpus_pipeline.drop_unknown_languages, repeated) == [0, 0, 0, 1, 2]
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_copies):
        assert ids(stage, repeated) == [0, 1, 2]
    assert ids(corpus_pipeline.mix, repeated) == ids(corpus_pipeline.mix, once)
