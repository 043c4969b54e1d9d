"""The document jobs and the whole pipeline on a small folder of tables, made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from document_fixtures import by_id, documents
from ratecraft.llm import jobs

LETTERS = {"aa": "abcdefgh", "bb": "ijklmnop"}


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture
def texts():
    rng = random.Random(21)
    words = {k: ["".join(rng.choices(v, k=rng.randint(2, 8))) for _ in range(300)] for k, v in LETTERS.items()}

    def lines(language, n):
        return "\n".join(" ".join(rng.choices(words[language], k=12)) for _ in range(n))

    rows = [(i, lines(k, 8), k, f"s{i % 3}") for i, k in enumerate(["aa", "bb"] * 40)]
    shared = lines("aa", 5)
    rows += [(100, shared + "\n" + lines("aa", 4), "aa", "s0"), (101, lines("aa", 4) + "\n" + shared, "aa", "s1")]
    rows += [(102, rows[0][1], "aa", "s2"), (103, None, None, None), (104, "", "bb", "s0"), (105, "12 + 3", "aa", "s0")]
    return rows


@pytest.fixture
def folder(spark, documents, texts, tmp_path):
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 4 > 0)) for i in range(0, 80, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_languages_are_learned_from_documents_not_held_out(spark, documents, texts, tmp_path, by_id):
    held = {i for i, *_ in texts if zlib.crc32(str(i).encode()) % 4 == 2}
    # Wrong labels on held-out documents would spoil every answer if they were learned from.
    wrong = {"aa": "bb", "bb": "aa", None: None}
    table = [(i, t, wrong[k] if i in held else k, s) for i, t, k, s in texts]
    documents(table).write.parquet(str(tmp_path / "documents.parquet"))
    found = by_id(jobs.document_languages(spark, str(tmp_path)))
    assert {i for i, r in found.items() if r.held_out} == held
    for i, text, language, _ in texts:
        assert found[i].lang_pred == (language if re.search("[a-z]", text or "") else "und")


def test_checksums_are_those_of_the_results(spark, folder, texts, by_id):
    pieces = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_path("piece_bpe_32k.model"))
    counter = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json"))
    encoded = by_id(jobs.piece_round_trip(spark, folder))
    counted = by_id(jobs.document_token_counts(spark, folder))
    rest = by_id(jobs.shared_lines(spark, folder))
    passages = by_id(jobs.repeated_passages(spark, folder))
    for i, text, *_ in texts:
        text = text or ""
        ids = pieces.encode(text, add_bos=True, add_eos=True)
        assert (encoded[i].n_tokens, encoded[i].ids_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()))
        assert encoded[i].decoded_sha256 == sha(pieces.decode(ids).encode())
        assert counted[i].n_tokens == len(counter.encode(text, add_special_tokens=False))
        if not rest[i].n_removed:
            assert rest[i].kept_sha256 == sha(text.encode())
        if not passages[i].n_removed:
            assert passages[i].kept_sha256 == sha(text.encode())
    assert {i for i, r in rest.items() if r.n_removed} == {101, 102}
    assert (rest[101].n_removed, rest[101].kept_sha256) == (5, sha("\n".join(texts[81][1].split("\n")[:4]).encode()))
    assert {i for i, r in passages.items() if r.n_removed} == {0, 100, 101, 102}


def test_every_job_answers_for_every_document(spark, folder, texts):
    for job in (jobs.source_mix, jobs.document_quality, jobs.near_duplicates, jobs.document_shards):
        assert sorted(r.doc_id for r in job(spark, folder).collect()) == sorted(t[0] for t in texts)


def test_the_pipeline_keeps_clean_documents_and_drops_copies(spark, folder, texts):
    found = corpus_pipeline.run(spark, folder).collect()
    decoded = {r.doc_id: r.decoded for r in found}
    assert set(decoded) <= {*range(80), 100, 101}
    assert {decoded[i] == texts[i][1] for i in decoded if i < 80} == {True}
    # All words of a source are taken at least once where its budget exceeds them.
    assert len(decoded) > 50 and len(found) > len(decoded)
