"""Whole texts as numpy arrays: word hashes, word spans and word shingles of many texts at once.

A word is a run of letters, digits or underscores; letter case is ignored. All hashes are the same
in every process and run, so they can be compared between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Characters that are turned into arrays at a time; one longer text is handled on its own.
BLOCK_CHARS = 250_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """By code point: the lower-case letter or digit, or 0 outside words."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalnum() or char == "_":
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    up, down = ones * _BASE, ones * _BASE_INVERSE
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def blocks(texts: list[str | None], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(position of the first, texts) in runs of at most `limit` characters, or one longer text; null is empty."""
    at, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > limit:
            yield at, run
            at, size, run = i, 0, []
        run.append(text)
        size += len(text) + 1
    if run:
        yield at, run


class Words(NamedTuple):
    """Words of several texts in order: text i has words offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # in characters of the word's own text
    ends: np.ndarray


def words_of(texts: list[str]) -> Words:
    codes = codes_of("\n".join(texts))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    begins = np.concatenate(([0], np.cumsum(sizes)))
    folded = _folding()[codes]
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = folded != 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(18, int(len(codes)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(folded * up[: len(codes)], dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    offsets = np.searchsorted(starts, begins)
    own = np.repeat(begins[:-1], np.diff(offsets))
    return Words(hashes, offsets, starts - own, ends - own)


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` words in a row, by the position of the first."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _SHINGLE_BASE + hashes[k : k + count]
    return mix(total)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every shingle of `size` words; a text of fewer words is one shingle, without words none."""
    counts = np.diff(words.offsets)
    whole = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), whole)
    first = np.arange(len(text)) - np.repeat(np.cumsum(whole) - whole, whole) + np.repeat(words.offsets[:-1], whole)
    hashes = rolling(words.hashes, size)[first]
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = [int(rolling(words.hashes[words.offsets[i] : words.offsets[i + 1]], counts[i])[0]) for i in short]
    return np.concatenate((text, short)), np.concatenate((hashes, np.array(extra, np.uint64)))


class Remembered:
    """Joins what `work` returns for the parts of texts, working out each distinct part once while it is remembered.

    Two generations of parts are kept; the older one is dropped when the younger takes `memory` bytes.
    """

    #: Bytes that an entry takes besides its part and result, about.
    ENTRY = 200

    def __init__(self, work: Callable[[list[str]], Iterable[bytes]], memory: int = 80_000_000):
        self.work, self.limit, self.size = work, memory, 0
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """For each text, given as its parts, the results of all parts in a row."""
        young, old = self.young, self.old
        unseen = set().union(*texts).difference(young)
        new = list(unseen.difference(old))
        known = list(unseen.difference(new))
        for parts, found in ((known, list(map(old.__getitem__, known))), (new, list(self.work(new)))):
            young.update(zip(parts, found))
            self.size += 2 * sum(map(len, parts)) + sum(map(len, found)) + self.ENTRY * len(parts)
        joined = [b"".join(map(young.__getitem__, parts)) for parts in texts]
        if self.size > self.limit:
            self.old, self.young, self.size = young, {}, 0
        return joined
