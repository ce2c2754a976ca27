"""Many texts at once as flat numpy arrays: their words, hashes of any stretch of them, and a bounded
memory of what was worked out for a stretch.

Words are split at the ASCII white space that ``bytes.split`` knows. A stretch of bytes is hashed by an
automaton whose state is a 64-bit number: reading byte ``b`` at place ``i`` adds ``VALUE[b] * BASE**i``.
Such steps compose associatively, so one running sum gives the state after every byte, and the state of
any stretch is the difference of two sums.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; temporary arrays take about 30 times as much.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\v\f\r")] = True
#: White space behind a visible ASCII character: no word and no token reaches across.
GAP = re.compile(rb"(?<=[!-~])[ \t\n\v\f\r]")

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def plain(text: bytes) -> bytes:
    """The text with ASCII letters in lower case and without ASCII punctuation."""
    return text.translate(LOWER, PUNCTUATION)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of BASE and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        x = np.full(1 << bits, base, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def running_state(values: np.ndarray) -> np.ndarray:
    """The automaton's state before the first value and after each one."""
    state = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(max(21, len(values).bit_length()))[0][: len(values)], out=state[1:])
    return state


def stretch(state: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end) of the values behind ``state``."""
    return mix((state[end] - state[start]) * _powers(max(21, (len(state) - 1).bit_length()))[1][start])


#: From this length on, sums modulo 2**64 can give different texts of a regular build the same hash.
LONG = 512


def text_keys(text: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of ``text`` under which results are remembered: a long stretch is hashed by BLAKE2."""
    keys = stretch(running_state(VALUE[np.frombuffer(text, np.uint8)]), start, end)
    for i in np.flatnonzero(end - start >= LONG):
        keys[i] = int.from_bytes(blake2b(text[start[i]:end[i]], digest_size=8).digest(), "little")
    return keys


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of about BLOCK bytes of text, with their texts as UTF-8; a null text is empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        ends = np.cumsum([len(x) if x is not None else 0 for x in texts.to_pylist()]) if len(texts) else np.zeros(0, int)
        cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK)) + 1).tolist(), len(texts)]
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo), [x or b"" for x in texts.slice(lo, hi - lo).to_pylist()]


def pieces(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The texts in order, in groups of about BLOCK bytes, each with the index of the text it comes
    from. A longer text is cut at gaps between words."""
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        at = 0
        while at < len(text) or not at:
            gap = GAP.search(text, at + BLOCK) if len(text) - at > BLOCK else None
            end = gap.start() if gap else len(text)
            owners.append(i)
            parts.append(text[at:end])
            held += end - at
            if held >= BLOCK:
                yield np.array(owners), parts
                owners, parts, held = [], [], 0
            at = max(end, 1)
    if parts:
        yield np.array(owners), parts


class Words:
    """The words of a few texts: ``bytes[start[i]:end[i]]`` is word i, and the words of text t are those
    from ``first[t]`` up to ``first[t + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.text = b"\n" + b"\n".join(texts) + b"\n"
        self.bytes = np.frombuffer(self.text, np.uint8)
        space = SPACE[self.bytes]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.start, self.end = edges[0::2], edges[1::2]
        begins = np.cumsum([1, *(len(x) + 1 for x in texts)])
        self.first = np.searchsorted(self.start, begins)

    def hashes(self) -> np.ndarray:
        return stretch(running_state(VALUE[self.bytes]), self.start, self.end)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin (one more entry than texts)."""
    counts, found = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint64)]
    for owners, parts in pieces(texts):
        words = Words(parts)
        found.append(words.hashes())
        np.add.at(counts, owners, np.diff(words.first))
    return np.concatenate(found), np.concatenate([[0], np.cumsum(counts)])


def runs(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words that lies within one text, and the index of
    each run's first word."""
    ends = np.repeat(first[1:], np.diff(first))
    start = np.flatnonzero(np.arange(len(hashes)) + length <= ends)
    return stretch(running_state(hashes), start, start + length), start


class Memo:
    """Whole numbers by 64-bit key, in sorted arrays; it empties itself beyond ``most`` keys."""

    def __init__(self, most: int):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.keys, self.values = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and whether it is known."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.values[at], self.keys[at] == keys

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Remember new keys, given in ascending order."""
        at = np.searchsorted(self.keys, keys)
        self.keys, self.values = np.insert(self.keys, at, keys), np.insert(self.values, at, values)


def shingles(texts: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words of each text, and where each text's runs begin. A text with
    fewer words has one run of all its words; a text without words has none."""
    hashes, first = word_hashes(texts)
    words = np.diff(first)
    counts = np.where(words >= length, words - length + 1, np.minimum(words, 1))
    begins = np.concatenate([[0], np.cumsum(counts)])
    start = np.repeat(first[:-1] - begins[:-1], counts) + np.arange(int(counts.sum()))
    return stretch(running_state(hashes), start, np.minimum(start + length, np.repeat(first[1:], counts))), begins
