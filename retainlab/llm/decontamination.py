"""Find benchmark passages in documents, also where some of their words were replaced.

Both sides are hashed through spaced seeds: fixed masks that look at 6 of 10 consecutive words and ignore
the others. Equal hashes give a hit, and around each hit the two texts are laid side by side and compared
word for word. The four masks together hit every passage of 13 words or more in which a fifth of the words
at most was replaced, but for some of 15 words. Those items and shorter ones have masks of their own. Words are compared in lower case and without ASCII punctuation.

The benchmark is a set of queries put to all documents. It is sent to the executors in blocks of bounded
size, so it may grow without limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.llm.text import BASE, BLOCK, mix, plain, word_hashes

#: The word positions that each mask looks at.
MASKS = ((0, 5, 6, 7, 8, 9), (0, 3, 4, 7, 8, 9), (0, 1, 2, 3, 5, 9), (0, 2, 3, 5, 8, 9))
SPAN = 10
#: Lengths of items that have replacements which all these masks miss.
MISSED = (10, 11, 12, 15)
#: A leak is a stretch of this many words (or a whole shorter item) of which SAME are identical.
STRETCH_WORDS = 25
SAME = 0.8
#: Benchmark text sent to the executors at once.
BLOCK_BYTES = 4 << 20
MATCHES = "array<struct<item:bigint,same:double,at:int>>"


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([plain(x) for x in texts])


def _short_masks(length: int) -> list[tuple[int, ...]]:
    """Masks that hit a whole item of ``length`` words: one for all words, and one without each word that may differ."""
    every = tuple(range(length))
    return [every, *(every[:j] + every[j + 1 :] for j in every if (length - 1) / length >= SAME)]


def _run_masks(length: int) -> list[tuple[int, ...]]:
    """Masks of neighbouring words that cut an item into one run more than words may differ, so one run is whole."""
    runs = length - math.ceil(SAME * length - 1e-9) + 1
    cuts = [length * i // runs for i in range(runs + 1)]
    return [tuple(range(a, b)) for a, b in zip(cuts, cuts[1:])]


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the words that a mask looks at, with its first one at every position."""
    count = max(0, len(words) - (mask[-1] - mask[0]))
    return mix(sum((words[j - mask[0] :][:count] * np.uint64(pow(BASE, j + 1, 1 << 64)) for j in mask), np.zeros(count, np.uint64)))


class Passages:
    """A block of benchmark items, indexed by the spaced seeds of every position."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = [i for i, _ in items]
        self.words, self.first = _words([x for _, x in items])
        length = np.diff(self.first)
        owner = np.repeat(np.arange(len(items)), length)
        inner = np.arange(len(owner)) - self.first[owner]
        self.index = []
        for mask in MASKS:
            self._add(mask, np.flatnonzero(inner + SPAN <= length[owner]), owner)
        for missed in np.unique(length[np.isin(length, MISSED)]).tolist():
            for mask in _run_masks(missed):
                self._add(mask, self.first[:-1][length == missed], owner)
        for short in np.unique(length[(length > 0) & (length < SPAN)]).tolist():
            for mask in _short_masks(short):
                self._add(mask, self.first[:-1][length == short], owner, sure=True)

    def _add(self, mask: tuple[int, ...], at: np.ndarray, owner: np.ndarray, sure: bool = False) -> None:
        """Index what a mask sees when it is laid on the benchmark's words at the places ``at``. A hit of a
        ``sure`` mask is a leak."""
        seeds = _seeds(self.words, mask)[at + mask[0]]
        order = np.argsort(seeds, kind="stable")
        seen = np.zeros(1 << 20, bool)
        seen[seeds >> np.uint64(44)] = True
        self.index.append((mask, seeds[order], at[order] + mask[0], owner[at[order]], seen, sure))

    def find(self, texts: list[bytes]) -> list[list[tuple[int, float, int]]]:
        """For each text the items found in it: id, share of identical words, and first word."""
        words, first = _words(texts)
        hits = [np.zeros((0, 3), np.int64)]
        for mask, keys, places, owners, seen, sure in self.index:
            seeds = _seeds(words, mask)
            at = np.flatnonzero(seen[seeds >> np.uint64(44)])
            low, high = np.searchsorted(keys, seeds[at], "left"), np.searchsorted(keys, seeds[at], "right")
            count = high - low
            entry = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
            at = np.repeat(at, count)
            text = np.searchsorted(first, at, "right") - 1
            inside = at + mask[-1] - mask[0] < first[text + 1]
            found = np.stack([text, owners[entry], at - places[entry]], 1)[inside]
            if sure:
                # All places where a short item's mask fits are equally good: the last one stands for them.
                found = found[len(found) - 1 - np.unique(found[::-1, :2], axis=0, return_index=True)[1]]
            hits.append(found)
        best: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
        for text, item, shift in np.unique(np.concatenate(hits), axis=0).tolist():
            begin, end = self.first[item], self.first[item + 1]
            low, high = max(begin, first[text] - shift), min(end, first[text + 1] - shift)
            stretch = min(STRETCH_WORDS, end - begin)
            # Words of the item before the text begins or after it ends count as different.
            begin, end = max(begin, low - stretch), min(end, high + stretch)
            equal = np.zeros(end - begin + 1, np.int64)
            equal[low - begin + 1 : high - begin + 1] = self.words[low:high] == words[low + shift : high + shift]
            same = np.cumsum(equal)
            shares = (same[stretch:] - same[:-stretch]) / stretch
            top = int(shares.argmax())
            if shares[top] >= SAME:
                found = (float(shares[top]), max(0, int(begin + shift + top - first[text])))
                best[text][item] = max(best[text].get(item, found), found)
        return [[(self.ids[item], *found) for item, found in sorted(x.items())] for x in best]


def leaks(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Column:
    """An array of the benchmark items found in ``text``: item, share of identical words, and the number
    of the first word. It is empty for a null text.

    Null items and items without words are never found. Of repeated items each is reported.
    """
    items = benchmark.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).collect()
        found.append(_finder([(x["id"], x["text"].encode()) for x in block])(text))
    return F.concat(*found)


def _finder(items: list[tuple[int, bytes]]):
    @F.arrow_udf(MATCHES)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passages = Passages(items)
        for texts in batches:
            found, held, size = [], [], 0
            for x in texts.cast(pa.binary()).to_pylist():
                held.append(x or b"")
                size += len(held[-1])
                if size >= BLOCK:
                    found += passages.find(held)
                    held, size = [], 0
            found += passages.find(held)
            yield pa.array([[dict(zip(("item", "same", "at"), m)) for m in x] for x in found],
                           pa.list_(pa.struct([("item", pa.int64()), ("same", pa.float64()), ("at", pa.int32())])))

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each benchmark item found in a row of ``docs``: the row's id, ``item_id``, ``same``
    (share of identical words) and ``first_word``. Clean documents have no row."""
    return docs.select(F.col(id_col).alias("id"), F.explode(leaks(F.col(text_col), benchmark)).alias("leak")).select(
        F.col("id").alias(id_col), F.col("leak.item").alias("item_id"), F.col("leak.same").alias("same"), F.col("leak.at").alias("first_word"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, in whose text no benchmark item is found."""
    return docs.where(F.size(leaks(F.col(text_col), benchmark)) == 0)
