"""Tokens, pieces, languages, quality, mixing, shards and I-Match fingerprints."""

from collections import Counter
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from document_fixtures import by_id, documents
from ratecraft.llm.imatch import LEXICON_PARTS, build_lexicon, imatch_fingerprints, likeness
from ratecraft.llm.language import (
    UNDETERMINED,
    LanguageFilter,
    _grams,
    has_letter,
    identify_languages,
    learn_languages,
)
from ratecraft.llm.mixing import mix_sources, mixed_documents
from ratecraft.llm.quality import is_risk_below, judge_quality, measure_text
from ratecraft.llm.sentence_pieces import PieceModel, encode_documents
from ratecraft.llm.shards import jump_hash, shard_documents
from ratecraft.llm.token_counts import token_counts

PIECE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(6)
    texts = [
        "", " ", "  ", "a ", " a", "a  b   c", "x\n\ny \n z", "\t\t", "é 执行 😀 ", "▁a▁▁b", "<s></s><unk><0x41>",
        "a\x00b", "　", "ab" * 400, " " * 700 + "x", "it's <|endoftext|> over<|endoftext|>", "don 't , ... !? 12 3",
    ]
    texts += ["q" + " " * k + "w" for k in range(40)]
    texts += ["".join(rng.choices("ab aehtin.\n", k=rng.randint(1, 200))) for _ in range(200)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x3000), 32, 101])) for _ in range(60)) for _ in range(100)]
    return texts


def test_pieces_equal_the_library():
    with open(PIECE_MODEL, "rb") as f:
        model = PieceModel(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL)
    texts = odd_texts()
    for text, ids in zip(texts, model.encode(texts)):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert model.decode(ids) == library.decode(expected)


def test_long_unbroken_texts_equal_the_library_and_are_not_kept():
    with open(PIECE_MODEL, "rb") as f:
        model = PieceModel(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL)
    rng = random.Random(8)
    letters = ["etaoins", "abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+/", "ab", "=", "執行漢字é"]
    texts = ["".join(rng.choices(c, k=20_000)) for c in letters] + ["short words"]
    known = {}
    for text, ids in zip(texts, model.encode(texts, known)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert set(known) == {"▁short", "▁words"}


def test_encoded_documents_decode_to_their_text(documents, by_id):
    found = by_id(encode_documents(documents([(1, "Hello  world"), (2, None), (3, "")]), PIECE_MODEL))
    assert {i: r.decoded for i, r in found.items()} == {1: "Hello  world", 2: "", 3: ""}
    assert encode_documents(documents([]), PIECE_MODEL).count() == 0


def test_token_counts_equal_the_library(documents, by_id):
    texts = [*odd_texts(), None, "long " * 5000]
    library = Tokenizer.from_file(BYTE_BPE)
    found = by_id(token_counts(documents(list(enumerate(texts))), BYTE_BPE))
    for i, text in enumerate(texts):
        expected = len(library.encode(text or "", add_special_tokens=False))
        assert (found[i].n_tokens, found[i].over_limit) == (expected, expected > 512), text
        assert found[i].n_bytes == len((text or "").encode())


def test_languages_are_told_apart_on_held_out_texts(documents, by_id):
    # Made-up languages: random words over different letters, with some shared words.
    rng = random.Random(3)
    letters = {"aa": "abcdefgh", "bb": "defghijk", "cc": "éèàüöñpq"}
    words = {k: ["".join(rng.choices(v, k=rng.randint(2, 7))) for _ in range(150)] + ["the"] for k, v in letters.items()}

    def text(language):
        return " ".join(rng.choices(words[language], k=40))

    known = documents([(i, text(k), k, "s") for i, k in enumerate(["aa", "bb", "cc"] * 40)] + [(900, None, "aa", "s")])
    languages = learn_languages(known)
    fresh = [(i, text(k)) for i, k in enumerate(["aa", "bb", "cc"] * 10)] + [(90, None), (91, ""), (92, "12 !?")]
    found = by_id(identify_languages(documents(fresh), languages))
    assert [found[i].lang_pred for i in range(30)] == ["aa", "bb", "cc"] * 10
    assert {found[i].lang_pred for i in (90, 91, 92)} == {UNDETERMINED}
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = learn_languages(documents([]))
    assert [r.lang_pred for r in identify_languages(documents([(1, "abc")]), nothing).collect()] == [UNDETERMINED]


def test_shares_are_those_of_plain_sets():
    rng = random.Random(4)
    texts = {k: [" ".join("".join(rng.choices(v, k=5)) for _ in range(30)) for _ in range(40)] for k, v in
             {"aa": "abcdef", "bb": "cdefgh", "cc": "éèxyz"}.items()}
    filter_ = LanguageFilter.build({k: np.unique(_grams(v)[0]) for k, v in texts.items()})

    def plain(text):
        spelled = re.sub(r"[^a-zéè]", " ", f" {text.lower()}").encode() + b" " * 5
        return [bytes(spelled[i : i + 5]) for i in range(len(spelled) - 4)]

    has = {k: {g for t in v for g in plain(t)} for k, v in texts.items()}
    asked = [t[:90] + "9 Zz" + u[50:120] for v in texts.values() for t, u in zip(v, reversed(texts["bb"]))]
    for text, shares in zip(asked, filter_.shares(asked)):
        grams = plain(text)
        exact = [sum(g in has[k] for g in grams) / len(grams) for k in sorted(has)]
        assert shares == pytest.approx(exact, abs=0.06)


def test_copies_of_one_text_do_not_fill_the_sample(documents):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(30)) for _ in range(40)]
    once = documents([(i, t) for i, t in enumerate(texts)])
    often = documents([(i, t) for i, t in enumerate(texts + texts[:1] * 3000)])
    assert (learn_languages(often).slots == learn_languages(once).slots).all()


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)}
    lines, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)


def test_numbers_are_no_letters():
    assert [has_letter(t) for t in (None, "", "½ ² 12 _", "½ x", "日", "é")] == [False, False, False, True, True, True]


def test_measures_follow_their_definitions():
    rng = random.Random(1)
    texts = [None, "", " \n ", "a", "a a a a a", "a b c a b c", "x\nx\n\n\ny \nx", "# * | é\x1f<"]
    texts += [" ".join(rng.choices(["a", "b", "c\n", "#d"], k=rng.randint(1, 40))) for _ in range(200)]
    assert [measure_text(t) for t in texts] == [plain_measures(t) for t in texts]


@pytest.mark.parametrize("good, rejected, limit", [(100, 0, 0.05), (500, 3, 0.02), (58, 0, 0.05), (2000, 31, 0.02)])
def test_binomial_test_is_exact(good, rejected, limit):
    chance = sum(math.comb(good, k) * limit**k * (1 - limit) ** (good - k) for k in range(rejected + 1))
    assert is_risk_below(rejected, good, limit, chance * 1.0001)
    assert not is_risk_below(rejected, good, limit, chance * 0.9999)


def test_cutoffs_spare_good_documents(spark, documents, by_id):
    clean = [(i, " ".join(f"w{i}x{j}" for j in range(60))) for i in range(1500)]
    noisy = [(5000 + i, " ".join(f"n{i}#{j}" for j in range(60))) for i in range(100)]
    rest = [(9000, None), (9001, "few words"), (9002, "same words again " * 40)]
    labels = spark.createDataFrame(
        [(i, 1) for i, _ in clean] + [(i, 0) for i, _ in noisy[:50]] + [(1, 1), (2, None)], "doc_id long, quality int"
    )
    found = by_id(judge_quality(documents(clean + noisy + rest), labels))
    assert sum(not found[i].kept for i, _ in clean) <= 0.02 * len(clean)
    assert not any(found[i].kept for i, _ in noisy)
    assert [found[i].base_failed for i in (0, 9000, 9001, 9002)] == [False, True, True, True]
    unlabelled = judge_quality(documents(noisy[:2]), labels.limit(0)).collect()
    assert [r.kept for r in unlabelled] == [True, True]


def test_texts_without_words_fail_where_one_rule_holds_for_several_lengths(spark, documents, by_id):
    """Both lengths get cutoffs of the same rules, which a text without words must pass through."""
    words = [f"w{i}" for i in range(200)]
    clean = [(i, " ".join(words[: 60 + 120 * (i % 2)])) for i in range(2400)]
    noisy = [(5000 + i, " ".join(w + "#" for w in words[: 60 + 120 * (i % 2)])) for i in range(10)]
    labels = spark.createDataFrame([(i, 1) for i, _ in clean] + [(i, 0) for i, _ in noisy], "doc_id long, quality int")
    found = by_id(judge_quality(documents(clean + noisy + [(9000, None), (9001, ""), (9002, " \n")]), labels))
    assert all(found[i].kept for i, _ in clean) and not any(found[i].kept for i, _ in noisy)
    assert all(found[i].base_failed and not found[i].kept for i in (9000, 9001, 9002))


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
    return target


def test_mix_meets_every_budget(documents, by_id):
    rng = random.Random(9)
    rows = [
        (i, " ".join(["w"] * rng.randrange(30)), "en", rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(400)
    ]
    rows += [(500, None, "en", "a"), (501, "w", "en", "empty"), (502, "w\tw\n w", "en", "é")]
    docs = documents(rows)
    found = by_id(mix_sources(docs))
    sizes, taken = Counter(), Counter()
    for i, text, _, source in rows:
        assert found[i].size == len((text or "").split())
        assert found[i].taken <= 2 * found[i].size
        sizes[source] += found[i].size
        taken[source] += found[i].taken
    targets = plain_targets(sizes)
    for i, _, _, source in rows:
        assert found[i].source_size == sizes[source]
        assert found[i].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert found == by_id(mix_sources(docs.repartition(5)))
    copies = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert all(copies[i] == math.ceil(r.taken / max(r.size, 1)) for i, r in found.items())
    assert mix_sources(documents([])).count() == 0


def test_mixed_documents_keep_columns_of_any_name(documents):
    docs = documents([(1, "a b c"), (2, "d")]).withColumns({name: F.lit(7) for name in ("_copies", "_id", "_copy", "col")})
    found = mixed_documents(docs)
    assert found.columns == docs.columns and {r._copies for r in found.collect()} == {7}


def test_one_more_shard_only_takes_rows():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    for shards in (1, 2, 7, 24):
        before, after = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        moved = before != after
        assert set(after[moved]) == {shards}
        assert moved.mean() == pytest.approx(1 / (shards + 1), rel=0.15)


def plain_jump_hash(key, shards):
    at, following = -1, 0
    while following < shards:
        at = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_shards_are_those_of_one_key_at_a_time():
    keys = [0, 1, 2**63, 2**64 - 1, *map(int, np.random.default_rng(2).integers(0, 1 << 63, 2000))]
    for shards in (1, 2, 24, 1000):
        assert jump_hash(np.array(keys, dtype=np.uint64), shards).tolist() == [plain_jump_hash(k, shards) for k in keys]


def test_slots_are_gapless(documents, by_id):
    rows = [(i * 7 - 50, f"text é {i % 5}") for i in range(300)] + [(9999, None)]
    found = by_id(shard_documents(documents(rows), 5))
    for shard in range(5):
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots)))
    for i, text in rows:
        data = (text or "").encode()
        assert (found[i].size, found[i].text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert found[i].grown_shard in (found[i].shard, 5)
    assert shard_documents(documents([])).count() == 0


def test_fingerprints_depend_on_telling_terms_only(documents):
    rng = random.Random(2)
    words = [f"term{i}" for i in range(300)]
    texts = [" ".join(["the", *rng.choices(words, k=60)]) for _ in range(200)]
    texts += [texts[0], " ".join(reversed(texts[0].upper().split())), texts[0] + " unseen", None, "", "zzz", "yyy"]
    docs = documents(list(enumerate(texts)))
    lexicon = build_lexicon(docs, min_idf=0.5, max_idf=5.0)
    terms = {r.term for r in lexicon.collect()}
    assert "the" not in terms and "unseen" not in terms and len(terms) > 250
    found = {r.doc_id: r.fingerprint for r in imatch_fingerprints(docs, lexicon, ["doc_id"]).collect()}
    assert len(found) == len(texts)
    assert found[0] == found[200] == found[201] == found[202]
    assert found[203] == found[204] and found[205] != found[206]
    assert len({found[i] for i in range(200)}) == 200


def plain_fingerprint(text, lexicon):
    """All steps for one text, with hashes of lists chained as Spark chains them."""

    def chained(parts):
        seed = 42
        for part in parts:
            seed = xxhash.xxh64_intdigest(part, seed)
        return seed

    def signed(value):
        return value - 2**64 if value >= 2**63 else value

    terms = sorted(set(re.split(r"[\W_]+", (text or "").lower())), key=str.encode)
    hashes = sorted(signed(chained([t.encode()])) for t in terms if t in lexicon)

    def digits(values):
        return f"{chained(v.to_bytes(8, 'little', signed=True) for v in values) % 2**32:08x}"

    parts = [[h for h in hashes if (h % 2**64 >> 3 * i) % 2**bits == 0] for i, bits in enumerate(LEXICON_PARTS)]
    whole = digits(hashes) if hashes else f"{chained(t.encode() for t in terms) % 2**32:08x}"
    return whole + "".join(digits(p) if p else "0" * 8 for p in parts)


def test_fingerprints_equal_plain_ones(documents):
    rng = random.Random(12)
    words = [f"Term{i}" for i in range(900)] + ["É", "執行"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(300))) for _ in range(60)] + [None, "", " ", "only_unknown", "a, b"]
    docs = documents(list(enumerate(texts)))
    lexicon = build_lexicon(docs, min_idf=0.5, max_idf=5.0)
    terms = {r.term for r in lexicon.collect()}
    found = {r.doc_id: r.fingerprint for r in imatch_fingerprints(docs, lexicon, ["doc_id"]).collect()}
    assert found == {i: plain_fingerprint(t, terms) for i, t in enumerate(texts)}


def test_likeness_grows_with_shared_terms(spark, documents):
    rng = random.Random(2)
    words = [f"term{i}" for i in range(300)]
    rows = []
    for i in range(100):
        text = rng.choices(words, k=60)
        rows += [(3 * i, " ".join(text)), (3 * i + 1, " ".join(text[:57] + rng.choices(words, k=3)))]
    docs = documents(rows)
    prints = imatch_fingerprints(docs, build_lexicon(docs, 0.5, 5.0), ["doc_id"])
    found = {r.doc_id: r.fingerprint for r in prints.collect()}
    pairs = [(found[3 * i], found[3 * i + 1], found[3 * (i + 1) % 300]) for i in range(100)]
    near = spark.createDataFrame(pairs, "a string, b string, c string").select(
        F.avg(likeness(F.col("a"), F.col("b"))), F.avg(likeness(F.col("a"), F.col("c"))), F.avg(likeness(F.col("a"), F.col("a")))
    ).first()
    assert near[0] > near[1] + 0.3 and near[2] == 1
