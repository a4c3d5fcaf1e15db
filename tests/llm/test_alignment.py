"""Token alignment against a version that goes through whole texts byte by byte."""

import hashlib
from collections import Counter, defaultdict

from tideflow.llm import alignment
from tideflow.llm.tokens import byte_vocabulary, tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_alignment(texts):
    """Both tokenizers over whole texts; links by comparing all byte ranges near each other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, model = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    with open(A, encoding="utf-8") as file:
        vocabulary = byte_vocabulary(file.read())
    found, holding = {}, Counter()
    for i, text in texts.items():
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text or "")
        piece = lambda t: bytes([int(model.id_to_piece(t)[3:5], 16)]) if model.is_byte(t) else model.id_to_piece(t).replace("▁", " ").encode()
        owners = []
        for ids, spelled in ((a, vocabulary.__getitem__), (b, piece)):
            owners.append([n for n, t in enumerate(ids) for _ in spelled(t)])
            if b"".join(map(spelled, ids)) != (" " + (text or "")).encode():
                a = []
        if not a:
            found[i] = None
            continue
        links = sorted(set(zip(*owners)))
        parts, start = [], (0, 0)
        for at, (x, y) in enumerate(zip(*owners), 1):
            if at == len(owners[0]) or (owners[0][at] != x and owners[1][at] != y):
                parts.append((a[start[0] : x + 1], b[start[1] : y + 1]))
                start = (x + 1, y + 1)
        found[i] = (len(a), len(b), parts, [(a[x], b[y]) for x, y in links])
        holding.update(set(found[i][3]))
    best = defaultdict(int)
    for (x, _), n in holding.items():
        best[x] = max(best[x], n)
    rows = {}
    for i, f in found.items():
        if not f:
            rows[i] = (0, 0, 0, 0, 0, 0, "")
            continue
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in f[2])
        counts = [(holding[p], holding[p] == best[p[0]]) for p in f[3]]
        rows[i] = (f[0], f[1], len(f[2]), len(counts), sum(c[1] for c in counts), sum(c[0] for c in counts), hashlib.sha256(written.encode()).hexdigest())
    return rows


def test_alignment_matches_whole_texts(spark, corpus, texts):
    odd = ["a <|endoftext|> b </s> <0x41>", "1234567 89,10", " two  blanks \n and\t more ", "▁ sign", "你好，世界 你好", "\U0001f600 \U0001f468‍\U0001f469", "Internationalisation!!!", "\x1c a"]
    more = spark.createDataFrame([(1000 + i, t, None, None, 0, "", "", "") for i, t in enumerate(odd)], corpus.schema)
    expected = plain_alignment(texts | {1000 + i: t for i, t in enumerate(odd)})
    assert expected[1003][-1] == "" and expected[1002][0] > 0
    for links in (50, 1 << 20):
        rows = alignment.align_tokens(corpus.unionByName(more), A, B, block_links=links).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == expected


def test_groups_end_at_every_shared_cut():
    assert alignment.groups([2, 3, 5, 9], [1, 3, 4, 5, 9]) == [(0, 2, 0, 2), (2, 3, 2, 4), (3, 4, 4, 5)]
    assert alignment.groups([4, 8], [3, 8]) == [(0, 2, 0, 2)]
    assert alignment.overlaps([4, 8], [3, 8], (0, 2, 0, 2)) == [(0, 0), (0, 1), (1, 1)]
    assert alignment.groups(list(range(1, 5001)), list(range(1, 5001))) == [(i, i + 1, i, i + 1) for i in range(5000)]


def test_no_documents(empty):
    assert alignment.align_tokens(empty, A, B).collect() == []
