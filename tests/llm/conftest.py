import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

DOC = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, count string"


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="session")
def corpus(spark):
    """Small documents made up for these tests: copies, near copies, shared lines and
    passages, empty, blank, null and very long texts, null ids and sources, and
    columns named like internal ones."""
    import random

    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzé", k=draw.randint(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, line = text(45), "A line that MANY documents share"
    rows = []
    for i in range(0, 240, 2):
        body = f"{text(draw.randint(5, 90))}.\n{text(20)}"
        if i % 10 == 0:
            body += f"\n {line.upper() if i % 20 else line}\t"
        if i % 14 == 0:
            body += f"\n{text(3)} {passage} {text(4)}"
        rows.append((i, body))
    rows += [(1, rows[3][1]), (3, rows[3][1]), (5, rows[4][1] + "!"), (7, None), (9, ""), (11, " \n\t"), (13, "one"), (15, "two words")]
    rows += [(17, text(3000)), (19, "long" * 5000), (21, "é" * 30 + "\n" + "é" * 30), (23, "a b\x0bc d\r\ne")]
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 4}" if i % 5 else None, len(t or ""), "id", "size", "count") for i, t in rows]
    return spark.createDataFrame(rows, DOC).repartition(5).cache()


@pytest.fixture(scope="session")
def texts(corpus):
    return {r.doc_id: r.text or "" for r in corpus.collect()}


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOC)
