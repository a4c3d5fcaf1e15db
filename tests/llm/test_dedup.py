"""Line, passage, SimHash and vector deduplication against brute-force versions."""

import numpy as np
import pytest
import xxhash
from tests.llm.conftest import ASCII_LOWER, words

from tideflow.llm import lines, simhash, substrings, vectors
from tideflow.llm.components import components
from tideflow.llm.rolling import word_hashes

BLANKS = " \t\n\x0b\f\r"


def key(line):
    return line.strip(BLANKS).translate(ASCII_LOWER)


def test_shared_lines(corpus, texts):
    found = {}
    for i, text in texts.items():
        for line in text.split("\n"):
            found.setdefault(key(line), set()).add(i)
    shared = {k: max(ids) for k, ids in found.items() if len(k) >= 20 and len(ids) >= 3}
    assert shared
    for row in lines.drop_shared_lines(corpus).collect():
        all_lines = texts[row.doc_id].split("\n")
        kept = [x for x in all_lines if shared.get(key(x), row.doc_id) == row.doc_id]
        assert (row._n_lines, row._n_dropped, row.text or "") == (len(all_lines), len(all_lines) - len(kept), "\n".join(kept))
        assert (row.id, row.size, row["count"]) == ("id", "size", "count")
        assert (row.text is None) == (row.doc_id == 7)


@pytest.mark.parametrize("width", [20, 5])
def test_repeated_passages(corpus, texts, width):
    seen, expected = set(), {}
    for i in sorted(texts):
        own = words(texts[i])
        gone = [False] * len(own)
        for start in range(len(own) - width + 1):
            window = tuple(own[start : start + width])
            if window in seen:
                gone[start : start + width] = [True] * width
            seen.add(window)
        expected[i] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
    got = {r.doc_id: r for r in substrings.remove_repeats(corpus, width).collect()}
    assert {i: (r.n_words, r.n_removed, r.kept_text) for i, r in got.items()} == expected
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got.values())
    assert got[3].n_removed > 0


def test_null_ids_and_repeated_rows(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(None, passage), (4, passage), (4, passage), (9, passage)], "doc_id long, text string")
    left = sorted(((r.doc_id or -1), r.n_removed) for r in substrings.remove_repeats(rows, 20).collect())
    assert left == [(-1, 0), (4, 30), (4, 30), (9, 30)]
    cut = sorted(((r.doc_id or -1), r._n_dropped) for r in lines.drop_shared_lines(rows).collect())
    assert cut == [(-1, 1), (4, 1), (4, 1), (9, 0)]
    near = sorted(((r.doc_id or -1), r.component_id) for r in simhash.near_duplicates(rows).collect())
    assert near == [(-1, 4), (4, 4), (4, 4), (9, 4)]


def test_windows_of_equal_rolling_hash(spark):
    """Two long words made to have the same rolling hash are still different words."""
    ones = [bin(i).count("1") % 2 for i in range(2048)]
    first, second = ("".join("ab"[bit ^ turn] for bit in ones) for turn in (0, 1))
    hashes, _ = word_hashes([first.encode(), second.encode()])
    assert hashes[0] == hashes[1]
    rest = " ".join(f"w{i}" for i in range(19))
    rows = spark.createDataFrame([(1, f"{first} {rest}"), (2, f"{second} {rest}"), (3, f"{first} {rest}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in substrings.remove_repeats(rows, 20).collect()} == {1: 0, 2: 0, 3: 20}


def fingerprint(text):
    own = words(text.translate(ASCII_LOWER))
    shingles = [" ".join(own[i : i + 3]) for i in range(len(own) - 2)] or ([" ".join(own)] if own else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest(ids, pairs):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_simhash_groups(corpus, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    groups = smallest(texts, [(a, b) for a in texts for b in texts if (prints[a] ^ prints[b]).bit_count() <= 2])
    got = {r.doc_id: (r.print % 2**64, r.component_id) for r in simhash.near_duplicates(corpus).collect()}
    assert got == {i: (prints[i], groups[i]) for i in texts}
    kept = {r.doc_id for r in simhash.keep_one_each(corpus).select("doc_id").collect()}
    assert kept == set(groups.values()) and len(kept) < len(texts)


@pytest.mark.parametrize("budget", [1, 2, 3])
def test_trie_finds_all_pairs(budget):
    values = np.unique(np.random.default_rng(budget).integers(0, 1 << 11, 500)).astype(np.uint64)
    cut = len(values) // 3  # two tries in one array
    a, b = simhash.trie_pairs(values, np.array([0, cut]), np.array([cut, len(values)]), 16, budget)
    near = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if (i < cut) == (j < cut) and (int(values[i]) ^ int(values[j])).bit_count() <= budget}
    assert {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == near and len(a) == len(near)


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100 + i, 100) for i in range(1, 20)] + [(300, 200), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest({x for pair in links for x in pair}, links)
    assert found == {k: v for k, v in expected.items() if k != v}


@pytest.mark.parametrize("block", [4096, 7])
def test_linked_vectors(spark, block):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + draw.standard_normal(16) * 0.12).tolist(), i % 2) for i in range(150)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [1.0, None] * 8, 1), (203, [float("nan")] * 16, 0), (204, [float("inf")] * 16, 0)]
    odd += [(205, rows[0][1], None), (206, rows[0][1][:8], 0), (207, [], 0), (208, [x * 1e200 for x in rows[0][1]], 0)]
    got = {r.vec_id: r for r in vectors.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), block=block).collect()}
    usable = rows + [odd[-1]]
    units = np.array([np.array(v) / np.abs(v).max() for _, v, _ in usable])
    cosines = (units / np.linalg.norm(units, axis=1, keepdims=True)) @ (units / np.linalg.norm(units, axis=1, keepdims=True)).T
    links = [(usable[i][0], usable[j][0]) for i in range(len(usable)) for j in range(len(usable)) if i != j and usable[i][2] == usable[j][2] and cosines[i, j] >= 0.93]
    groups = smallest(got, links)
    assert len(links) > 100
    for i, row in got.items():
        assert (row.n_links, row.component_id, row.kept) == (sum(a == i for a, _ in links), groups[i], groups[i] == i)


def test_empty_tables(spark, empty):
    for made in (lines.drop_shared_lines(empty), substrings.remove_repeats(empty), simhash.near_duplicates(empty)):
        assert made.count() == 0
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
