"""Vector compression against a version that compares every part with every entry."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tideflow.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string, count int"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    kept = sorted(((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows), key=lambda r: (r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for v in cut:
                groups[nearest(v[p], books[p])[1]].append(v[p])
            for i, found in groups.items():
                books[p][i] = [sum(c) // len(found) for c in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    coded = [(i, label, [nearest(x, b) for x, b in zip(v, books)]) for (i, _, label), v in zip(kept, cut)]
    errors = defaultdict(int)
    for _, label, found in coded:
        errors[label] += sum(d for d, _ in found)
    return sorted((i, "".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found), errors[label], digest) for i, label, found in coded)


@pytest.mark.parametrize("large", [1.0, 3e12])
def test_codes_match_plain_search(spark, large):
    """Vectors made up for this test, with few different values so that distances tie."""
    draw = random.Random(11)
    values = [-0.51, -0.25, 0.0, 0.1, 0.26, 1.7]
    rows = [(1000 - i, [float(np.float32(draw.choice(values))) for _ in range(32)], draw.choice([1, 2, None])) for i in range(300)]
    rows += rows[:5]  # repeated rows
    rows[7] = (rows[7][0], [float(np.float32(large))] * 32, 3)
    odd = [(1, None, 1), (2, [0.5] * 31 + [None], 1), (3, [float("nan")] * 32, 2), (4, [float("inf")] * 32, 2), (5, [], 1), (999_999, [1.0] * 16, 1)]
    frame = spark.createDataFrame([(*r, "x", "y", 1) for r in rows + odd], SCHEMA).repartition(4)
    assert sorted(map(tuple, codes.compress(frame).collect())) == plain_codes(rows)


def test_search_looks_at_all_ties():
    book = np.array([[3, 1], [1, 3], [2, 2], [2, 2], [0, 0]])
    index, distance = codes.nearest(np.array([[2, 2], [1, 2], [9, 9], [-5, 0], [2, 1]]), book)
    assert index.tolist() == [2, 1, 2, 4, 0] and distance.tolist() == [0, 1, 98, 25, 1]


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(5, [0.5] * 16, None, "x", "y", 1)], SCHEMA)
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in codes.compress(frame).collect()] == [(5, "00" * 16, 0, 0)]
    assert codes.compress(frame.limit(0)).collect() == []
