"""Packing of whole documents into few sequences."""

import zlib

import numpy as np
import pytest

from tideflow.llm import bestfit
from tideflow.llm.tokens import ByteTokenizer, tokenizer_file

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_ids_of_odd_texts(tokenizer):
    with open(TOKENIZER, encoding="utf-8") as file:
        own = ByteTokenizer(file.read())
    texts = ["", " ", "  a  b \n c", " x y", "a <|endoftext|> b", "x　 y", "\x1c a \x1c", "it's 's 12 3 !!  ", "a \n", "\x85 b c", "é è é t", "a\tb \x00 c"]
    assert own.encode([t.encode() for t in texts]) == [ids_of(tokenizer, t) for t in texts]


def test_accented_texts_are_encoded_whole(tokenizer):
    with open(TOKENIZER, encoding="utf-8") as file:
        own = ByteTokenizer(file.read())
    letters = "".join(map(chr, range(0xC0, 0x250)))
    texts = [letters, " ".join(letters), "Straße  élève\n naïve, 3×4 ÷ œuvre's", f"{letters}.\n\n {letters} 12"]
    assert own.encode([t.encode() for t in texts]) == [ids_of(tokenizer, t) for t in texts]
    assert not own._later.values([])  # no word had to be looked up


@pytest.mark.parametrize("group", [7, 20_000])
def test_whole_documents_in_few_sequences(corpus, texts, tokenizer, group):
    length = 256
    rows = bestfit.pack_whole(corpus, TOKENIZER, length=length, group=group, with_ids=True).collect()
    found, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        found.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        pieces = sorted(found[i])
        assert b"".join(p[3] for p in pieces) == ids_of(tokenizer, text) + (2).to_bytes(4, "little")
        assert [p[0] for p in pieces] == list(range(len(pieces))) and all(p[2] == length for p in pieces[1:])
        assert [p[1] for p in pieces] == [sum(q[2] for q in pieces[:n]) for n in range(len(pieces))]
    for pieces in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= length
    if group > len(rows):
        short = [r.length for r in rows if r.length < length]
        fewest = len(rows) - len(short) + max(sum(short) / length, sum(2 * n > length for n in short))
        assert len(sequences) <= 1.02 * fewest + 1


def test_search_empties_bins():
    # Best fit leaves 6+3, 5+4 and 4+2+2: a bin more than 6+4, 5+3+2, 4+... need.
    sizes = np.array([6, 4, 4, 5, 3, 2, 2, 4])
    bins = np.array([0, 1, 2, 3, 0, 1, 2, 2])
    after = bestfit.improve(sizes, bins, 10)
    fill = np.bincount(after, weights=sizes)
    assert fill.max() <= 10 and (fill > 0).sum() == 3
    draw = np.random.default_rng(4)
    for _ in range(30):
        sizes = draw.integers(1, 40, 60)
        before = bestfit.best_fit(sizes, 40)
        after = bestfit.improve(sizes, before, 40)
        fills = [np.bincount(b, weights=sizes) for b in (before, after)]
        assert fills[1].max() <= 40 and (fills[1] > 0).sum() <= (fills[0] > 0).sum()
        assert (fills[1] ** 2).sum() >= (fills[0] ** 2).sum()


def test_no_documents(empty):
    assert bestfit.pack_whole(empty, TOKENIZER).collect() == []
