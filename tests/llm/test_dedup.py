"""SimHash groups, line deduplication, repeated passages and connected components."""

from collections import Counter, defaultdict
import random

import numpy as np
import pytest
import xxhash

from document_fixtures import by_id, documents
from ratecraft.llm import line_dedup, repeats, simhash
from ratecraft.llm.components import connected_components
from ratecraft.llm.line_dedup import block_keys, common_block_lines, patience_matches, remove_shared_lines
from ratecraft.llm.simhash import BKForest, drop_near_duplicates, fingerprint_text, simhash_near_duplicates

PARAGRAPH = " ".join(f"word{i}" for i in range(60))


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "one", "Two words", "A b C d É f", "a b c\td  e\nf"])
def test_fingerprint_follows_its_definition(text):
    assert fingerprint_text(text) == plain_fingerprint(text)


def test_bk_trees_find_exactly_the_close_codes():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    codes = np.unique(np.concatenate([base ^ np.uint64(1 << int(b)) for b in rng.integers(0, 63, 15)] + [base]))
    rng.shuffle(codes)
    groups = np.sort(rng.integers(0, 3, len(codes)))
    found = {(int(a), int(b)) for x, y in BKForest(codes, groups).links(3) for a, b in zip(x, y)}
    expected = {
        (i, j)
        for j in range(len(codes))
        for i in range(j)
        if groups[i] == groups[j] and int(codes[i] ^ codes[j]).bit_count() <= 3
    }
    assert found == expected


@pytest.mark.parametrize("shard_codes", [100_000, 3])
def test_near_duplicate_groups_match_brute_force(documents, by_id, monkeypatch, shard_codes):
    monkeypatch.setattr(simhash, "SHARD_CODES", shard_codes)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one", "one"]
    for _ in range(8):
        original = rng.choices(words, k=120)
        for _ in range(6):
            copy = list(original)
            copy[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(copy))
    found = by_id(simhash_near_duplicates(documents([(i * 3, t) for i, t in enumerate(texts)])))
    codes = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in codes}
    for _ in codes:
        for i in codes:
            group[i] = min(group[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3)
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in found.items()} == {
        i: (codes[i], group[i]) for i in codes
    }
    kept = drop_near_duplicates(documents([(i * 3, t) for i, t in enumerate(texts)]))
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 5), (5, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {found[i] for i in range(11, 41)} == {10}
    assert {found[i] for i in range(101, 130)} == {100}
    assert found[200] == 5 and 7 not in found


def test_patience_diff_aligns_unique_lines_in_order():
    assert patience_matches([1, 2, 3, 4], [1, 2, 3, 4]) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert patience_matches([9, 1, 2, 8], [5, 1, 2, 6]) == [(1, 1), (2, 2)]
    # Moved lines: the longest run in the same order stays.
    assert patience_matches([0, 1, 2, 3, 9], [5, 3, 1, 2, 6]) == [(1, 2), (2, 3)]
    assert patience_matches([], [1]) == []


def test_only_long_blocks_count():
    assert common_block_lines([1, 2, 7, 3], [60, 60, 5, 60], [1, 2, 8, 3], 100) == [0, 1]


def test_aligned_lines_of_paired_documents_go_though_they_are_short(documents, by_id, monkeypatch):
    line = "A line of sixty characters that both of the documents have."
    first, later = [PARAGRAPH, "one", line, "two"], ["three", PARAGRAPH, "four", line, "five"]
    found = by_id(remove_shared_lines(documents([(1, "\n".join(first)), (2, "\n".join(later)), (3, line)])))
    assert found[2].text == "three\nfour\nfive"
    # A document that shares nothing longer isn't compared at all.
    assert found[3].text == line
    sizes = [len(text) for text in later]
    number = {text: i for i, text in enumerate(dict.fromkeys(first + later))}
    a, b = ([number[text] for text in lines] for lines in (later, first))
    assert common_block_lines(a, sizes, b, 150, 50) == [1, 3]
    monkeypatch.setattr(line_dedup, "patience_matches", lambda a, b: [])
    assert common_block_lines(a, sizes, b, 150, 50) == [1]


def test_later_documents_lose_shared_blocks(documents, by_id):
    other = PARAGRAPH.replace("word", "term")
    rows = [
        (1, f"{PARAGRAPH}\nshort"),
        (2, f"own line\n{PARAGRAPH}\nend"),
        (3, f"{PARAGRAPH}\nshort"),
        (4, f"{other}\nshort"),
        (5, None),
        (6, ""),
        (7, "short"),
    ]
    found = by_id(remove_shared_lines(documents(rows)))
    assert {i: r.text for i, r in found.items()} == {
        1: rows[0][1], 2: "own line\nend", 3: "", 4: rows[3][1], 5: None, 6: "", 7: "short",
    }
    assert [found[i].n_removed for i in (1, 2, 3, 4)] == [0, 1, 2, 0]


def test_block_keys_name_the_shortest_blocks():
    hashes, sizes = np.array([5, 6, 0, 7, 8]), np.array([60, 60, 0, 60, 200])
    keys = set(block_keys(hashes, sizes, 100).tolist())
    assert len(keys) == 4
    assert set(block_keys(hashes[:2], sizes[:2], 100).tolist()) < keys
    assert set(block_keys(hashes[4:], sizes[4:], 100).tolist()) < keys
    assert not len(block_keys(hashes[:1], sizes[:1], 100)) and not len(block_keys(hashes[:0], sizes[:0], 100))


def test_a_block_is_found_though_each_of_its_lines_was_seen_before(documents, by_id):
    lines = [f"{i} " + "line of eighty characters " * 3 for i in range(3)]
    rows = [(i, f"{line}\nalone {i}") for i, line in enumerate(lines)]
    block = "\n".join(lines)
    rows += [(10, f"first holder\n{block}"), (11, f"own\n{block}\nend")]
    found = by_id(remove_shared_lines(documents(rows)))
    assert found[10].n_removed == 0 and found[11].text == "own\nend"


def test_blocks_that_most_documents_have_go_too(documents, by_id):
    rows = [(i, f"text {i}\n{PARAGRAPH}") for i in range(40)]
    found = by_id(remove_shared_lines(documents(rows)))
    assert [found[i].text for i in range(40)] == [rows[0][1], *(f"text {i}" for i in range(1, 40))]


def test_repeated_and_moved_passages_of_the_first_holder_go(documents, by_id):
    p1, p2, q = PARAGRAPH, PARAGRAPH.replace("word", "term"), PARAGRAPH.replace("word", "name")
    rows = [
        (1, "\n".join([p1, p2, "x", p1, p2])),
        (2, "\n".join(["y", p1, p2, "z"])),
        (3, "\n".join(["first", q, "between", p2 + "!", "last"])),
        (4, "\n".join(["own", p2 + "!", "other", q, "end"])),
    ]
    found = by_id(remove_shared_lines(documents(rows)))
    assert [found[i].text for i in (1, 2, 3, 4)] == [rows[0][1], "y\nz", rows[2][1], "own\nother\nend"]


def test_copies_of_short_texts_go_whole(documents, by_id):
    texts = ["two\nlines", "two", "two\nlines", "lines\ntwo", " \n", " \n", "two"]
    found = by_id(remove_shared_lines(documents(list(enumerate(texts)))))
    assert [found[i].text for i in range(7)] == ["two\nlines", "two", "", "lines\ntwo", " \n", " \n", ""]
    assert [found[i].n_removed for i in range(7)] == [0, 0, 2, 0, 0, 0, 1]


def test_shared_blocks_match_brute_force(documents, by_id):
    rng = random.Random(6)
    lines = ["", "a", "bcd", "efghi", "jklmnopq"]
    texts = [rng.choices(lines, k=rng.randint(1, 9)) for _ in range(60)]
    found = by_id(remove_shared_lines(documents([(i, "\n".join(t)) for i, t in enumerate(texts)]), 12))
    earlier = set()
    for i, text in enumerate(texts):
        blocks = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1) if len("".join(text[a:b])) >= 12]
        gone = {k for a, b in blocks if tuple(text[a:b]) in earlier for k in range(a, b)}
        gone |= set(range(len(text))) if text in texts[:i] else set()
        kept = [line for k, line in enumerate(text) if line and k not in gone]
        assert [line for line in found[i].text.split("\n") if line] == kept
        earlier |= {tuple(text[a:b]) for a, b in blocks}


def plain_removal(texts, length):
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    rows = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        rows.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return rows


def test_maximal_repeats_match_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        texts = [bytes(rng.choices(b"ab", k=rng.randint(1, 40))) for _ in range(4)]
        length, bounds = rng.randint(3, 8), np.cumsum([0, *map(len, texts)])
        joined = b"".join(texts)
        found = {
            (joined[places[0] : places[0] + size], tuple(sorted(places.tolist())))
            for size, places in repeats.maximal_repeats(np.frombuffer(joined, np.uint8), bounds, length)
        }
        places = defaultdict(list)
        for k, t in enumerate(texts):
            for i in range(len(t)):
                for j in range(i + length, len(t) + 1):
                    places[t[i:j]].append((k, i))
        expected = set()
        for string, spots in places.items():
            before = {texts[k][i - 1] if i else (k, i) for k, i in spots}
            after = {texts[k][i + len(string)] if i + len(string) < len(texts[k]) else (k, i) for k, i in spots}
            if len(spots) > 1 and len(before) > 1 and len(after) > 1:
                expected.add((string, tuple(sorted(int(bounds[k]) + i for k, i in spots))))
        assert found == expected


@pytest.mark.parametrize("group_contexts", [2_000, 2])
def test_repeats_are_removed_to_the_byte(documents, by_id, monkeypatch, group_contexts):
    monkeypatch.setattr(repeats, "GROUP_CONTEXTS", group_contexts)
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdé \n", k=90))
    texts = [None, "", "short", "x" * 300, passage, passage]
    for _ in range(14):
        start = rng.randrange(40)
        parts = ["".join(rng.choices("uvwxyz ", k=rng.randrange(80))), passage[start : start + 60]]
        texts.append("".join(parts + parts[:1]))
    found = by_id(repeats.remove_repeats(documents(list(enumerate(texts))), length=40))
    expected = plain_removal([(t or "").encode() for t in texts], 40)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for _, r in sorted(found.items())] == expected


def test_empty_tables(documents):
    empty = documents([])
    for operator in (simhash_near_duplicates, remove_shared_lines, repeats.remove_repeats, drop_near_duplicates):
        assert operator(empty).count() == 0
