"""Token ids of whole texts, put together from the ids of their words.

Tokenizers never join letters across a single blank between two words.  So each
word is tokenized once in a Python worker and remembered by it, also for its later
tasks.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache

#: A blank between two characters that are no white space.
_SINGLE_BLANK = re.compile(r" (?<=\S )(?=\S)")


def split_words(text: str) -> list[str]:
    """Cut a text at every single blank between two words; other white space stays in the parts."""
    return _SINGLE_BLANK.split(text)


class Remembered:
    """Values computed for words in batches, and kept.

    Once ``limit`` words are held, those not met again while the next ``limit`` came
    are forgotten: frequent words stay.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 300_000):
        self._compute, self._limit = compute, limit
        self._recent: dict = {}
        self._earlier: dict = {}

    def values(self, texts: list[list]) -> dict:
        """A mapping that has the value of each word in ``texts``."""
        if len(self._recent) > self._limit:
            self._earlier, self._recent = self._recent, {}
        missing = set().union(*texts) - self._recent.keys()
        known = {w: self._earlier[w] for w in missing if w in self._earlier}
        new = list(missing - known.keys())
        self._recent.update(known)
        if new:
            self._recent.update(zip(new, self._compute(new)))
        return self._recent


def load_tokenizer(definition: str):
    """A tokenizer from its JSON definition, running on the caller's thread alone."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit numbers in a row."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _lower_words(text: bytes) -> list[bytes]:
    """The words of a text, in lower case where that leaves their ids as they are.

    Not so in special tokens such as <|...|>, nor in words with other letters than
    ASCII: the tokenizer joins a capital and a separate accent before it lower-cases.
    """
    if b"<|" in text:
        return text.split()
    if text.isascii():
        return text.lower().split()
    return [w.lower() if w.isascii() else w for w in text.split()]


class WordTokenizer:
    """Packed ids of UTF-8 texts, for tokenizers that drop white space and case."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        encode = lambda words: tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        self._ids = Remembered(lambda words: [packed(e.ids) for e in encode(words)])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [_lower_words(t) for t in texts]
        ids = self._ids.values(split)
        return [b"".join(map(ids.__getitem__, words)) for words in split]


def byte_vocabulary(definition: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer stands for; special tokens have none."""
    # Printable bytes stand for themselves; the others are written as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    parts = json.loads(definition)
    ids = parts["model"]["vocab"]
    special = {t["content"] for t in parts["added_tokens"]}
    found = [b""] * (max(ids.values(), default=-1) + 1)
    for token, i in ids.items():
        if token not in special:
            found[i] = bytes(byte_of[c] for c in token)
    return found


#: How byte-level tokenizers cut a text before they join letters.
_BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: ASCII and the accented Latin letters, which are letters in every version of Unicode.
_LATIN = re.compile("[\x00-\x7f\u00c0-\u024f]*")


class ByteLevelIds:
    """Ids of short texts by a byte-level tokenizer.

    Latin texts take a faster encoder with the same vocabulary, all others the
    tokenizer itself, as the two may know different versions of Unicode.  Special
    tokens inside a text count as such, or as plain text.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        import tiktoken

        self._tokenizer = load_tokenizer(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        ranks = {token: i for i, token in enumerate(byte_vocabulary(definition)) if token}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})
        self._special = [] if special_as_text else [t["content"] for t in json.loads(definition)["added_tokens"]]

    def is_plain(self, text: str) -> bool:
        """Whether the faster encoder gives the tokenizer's ids."""
        return (text.isascii() or _LATIN.fullmatch(text) is not None) and not any(s in text for s in self._special)

    def packed(self, text: str) -> bytes:
        """Packed ids of a plain text of any length."""
        return self._encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()

    def __call__(self, texts: list[str]) -> list[list[int]]:
        fast = [self.is_plain(t) for t in texts]
        rest = iter(self._tokenizer.encode_batch_fast([t for t, f in zip(texts, fast) if not f], add_special_tokens=False))
        return [self._encoding.encode_ordinary(t) if f else next(rest).ids for t, f in zip(texts, fast)]


class ByteTokenizer:
    """Packed ids of UTF-8 texts, for byte-level tokenizers, which keep all white space.

    Plain texts are encoded whole, others word by word."""

    def __init__(self, definition: str):
        self._ids = ids = ByteLevelIds(definition)
        self._first = Remembered(lambda words: map(packed, ids(words)))
        self._later = Remembered(lambda words: map(packed, ids([" " + w for w in words])))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        decoded = [t.decode("utf-8", "replace") for t in texts]
        whole = [self._ids.packed(t) if self._ids.is_plain(t) else None for t in decoded]
        rest = iter(self._by_words([t for t, ids in zip(decoded, whole) if ids is None]))
        return [next(rest) if ids is None else ids for ids in whole]

    def _by_words(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        split = [split_words(t) for t in texts]
        firsts = [[words.pop(0)] for words in split]
        first, later = self._first.values(firsts), self._later.values(split)
        return [first[head] + b"".join(map(later.__getitem__, words)) for (head,), words in zip(firsts, split)]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One for a worker process, shared by all its tasks."""
    return WordTokenizer(definition)


@lru_cache(maxsize=2)
def byte_tokenizer(definition: str) -> ByteTokenizer:
    """One for a worker process, shared by all its tasks."""
    return ByteTokenizer(definition)


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
