"""Mixing, fingerprints, sharding, packing and classifiers on small documents."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tests.llm.conftest import words

from tideflow.llm import mixing, packing, quality, sharding, sketches, tokens, toxicity


def test_mix_meets_targets(corpus, texts):
    rows = mixing.copies(corpus).collect()
    sizes, target, taken = {}, {}, {}
    for r in rows:
        assert r._size == len(words(texts[r.doc_id])) and 0 <= r._copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r._size
        taken[r.source] = taken.get(r.source, 0) + r._size * r._copies
        target[r.source] = r._target
    order = sorted((s for s in sizes if s), key=str) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:  # hand out what is over the limit until nothing is
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in order if x not in full) for s in order}
        over = {s for s in order if s not in full and share[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert target == pytest.approx(share)
    # One text has 3,000 of its source's 3,063 words: taken once is the closest that whole copies come.
    longest = {s: max(r._size for r in rows if r.source == s) for s in order}
    near = {s: longest[s] / 2 if longest[s] > sizes[s] / 2 else 0.01 * target[s] + 5 for s in order}
    assert [s for s in order if abs(taken[s] - target[s]) > near[s]] == []
    again = {r.doc_id: r._copies for r in mixing.copies(corpus.repartition(3)).collect()}
    assert again == {r.doc_id: r._copies for r in rows}
    mixed = mixing.mix(corpus)
    assert mixed.columns == corpus.columns and mixed.count() == sum(again.values())


def test_fingerprints_compare_pieces(corpus, texts):
    piece = re.compile(sketches.PIECE)
    share = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    order = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in sketches.compare_with_edits(corpus).collect()}
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i], texts[after]
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        pieces = set(piece.findall(text))
        row = got[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(share(pieces, set(piece.findall(edited))))
        assert row.near_next == pytest.approx(share(pieces, set(piece.findall(other))))
    assert got[1].fingerprint == got[3].fingerprint != got[5].fingerprint


def test_shards_are_even_and_numbered(corpus, texts):
    rows = sharding.kd_shards(corpus, shards=5).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    total = {s: sum(r._size for r in rows if r._shard == s) for s in range(5)}
    longest = max(r._size for r in rows)
    assert max(total.values()) - min(total.values()) <= 2 * longest
    for shard in range(5):
        slots = sorted(r._slot for r in rows if r._shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r._crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)
    assert {r._shard for r in sharding.kd_shards(corpus, target_bytes=1 << 40).collect()} == {0}


def test_shards_follow_metadata(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('x', 50) AS text", "concat('https://', substr('abcd', int(id % 4) + 1, 1)) AS source")
    rows = sharding.kd_shards(docs, metadata=("source",), shards=4).join(docs, "doc_id").select("source", "_shard").distinct().collect()
    assert sorted((r.source, r._shard) for r in rows) == [(f"https://{c}", i) for i, c in enumerate("abcd")]
    # One text is far longer than all others.
    sized = spark.range(20_000).selectExpr("id AS doc_id", "repeat('x', if(id = 7, 500000, int(id % 100))) AS text")
    sizes = {0: [], 1: []}
    for r in sharding.kd_shards(sized, metadata=("_size",), shards=2).collect():
        sizes[r._shard].append(r._size)
    assert max(sizes[0]) <= min(sizes[1])


def test_packing_round_trip(corpus, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack(corpus, packing.default_tokenizer(), length=64, windows=3, with_ids=True).collect()
    found, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        found.setdefault(r.doc_id, []).append((r.start, bytes(r.ids), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], dtype="<u4").tobytes()
        assert b"".join(p for _, p, _ in sorted(found[i])) == ids and found[i][0][2] == len(ids) // 4
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r.length for r in rows) > 0.95 * 64 * len(sequences)


def test_capitals_with_separate_accents():
    from tokenizers import Tokenizer

    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    texts = ["T\u0308AG Plain", "J\u030c and H\u0331", "W\u030a Y\u030a", "\u00c9COLE Plain WORDS", "Plain WORDS <|X|>"]
    expected = [np.array(Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert tokens.WordTokenizer(definition).encode([t.encode() for t in texts]) == expected


def made_up_texts(n):
    """Texts made up for these tests; every fourth one is an insult to someone."""
    draw = random.Random(3)
    plain = ["".join(draw.choices("bcdfgklmnprst", k=1) + draw.choices("aeiou", k=1) + draw.choices("lmnrst", k=1)) * 2 for _ in range(300)]
    rows = []
    for i in range(n):
        text = draw.choices(plain, k=draw.randint(30, 80))
        if i % 4 == 0:
            for _ in range(4):
                text[draw.randrange(len(text))] = draw.choice(["blockhead", "Blockheads", "numskull"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return rows


def test_toxicity_on_unseen_texts(spark):
    rows = made_up_texts(400)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 300], "doc_id long, toxic int")
    corpus = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string")
    odd = [(900, "some bl0ckhеad and a NUMSKULL, numskull " + rows[1][1], "x"), (901, None, "x"), (902, "", "x")]  # a zero and a Cyrillic letter
    scored = toxicity.score_toxicity(corpus.unionByName(spark.createDataFrame(odd, corpus.schema)), corpus, labels)
    got = {r.doc_id: r._toxicity for r in scored.collect()}
    assert all((got[i] >= 0.7) == bool(t) for i, _, t in rows[300:])
    assert got[900] >= 0.7 and got[901] == got[902] < 0.5
    assert {r._toxicity for r in toxicity.score_toxicity(corpus, corpus, labels.limit(0)).collect()} == {0.0}


def test_exceptions_cover_terms():
    search = toxicity.automaton({"clown": 3.0, "scum": 2.0}, ["clown fish", "pond scum"])
    assert toxicity.measures("A clown-fish in pond scum", search)[0] == 0
    assert toxicity.measures("A cl0wn in the scum", search)[0] == pytest.approx(np.log1p(5.0))


def test_quality_on_unseen_texts(spark):
    draw = random.Random(5)
    rows = [(i, t if i % 3 else " ".join([draw.choice(t.split())] * 40) + " %%% $$$", int(i % 3 > 0)) for i, t, _ in made_up_texts(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300], "doc_id long, label int")
    got = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(y) for i, _, y in rows[300:]]) > 0.95
    assert got[900] == got[901] and all(0 <= s <= 1 for s in got.values())
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_isotonic_rises():
    shares = quality.isotonic(np.array([1, 0, 0, 2, 1, 3.0]), np.array([1, 1, 0, 2, 2, 3.0]))
    assert (np.diff(shares) >= 0).all() and shares[0] == shares[1] == 0.5 and shares[-1] == 1


def test_empty_tables(empty):
    labels = empty.select("doc_id", empty.n_chars.alias("toxic"))
    assert mixing.mix(empty).count() == mixing.copies(empty).count() == 0
    assert sketches.compare_with_edits(empty).count() == sharding.kd_shards(empty, shards=3).count() == 0
    assert packing.pack(empty, packing.default_tokenizer()).count() == 0
    assert toxicity.score_toxicity(empty, empty, labels).count() == 0
    assert quality.score_quality(empty, labels.withColumnRenamed("toxic", "label")).count() == 0
