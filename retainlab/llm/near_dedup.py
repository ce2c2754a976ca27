"""Group near copies: texts whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

Signatures are made by throwing darts. Each shingle owns a region as wide as its weight, here 1, along an
axis of ranks. Hashes of the shingle alone say how many darts hit its region up to some rank, where, and which
coordinate of the signature each belongs to. A document keeps the earliest dart of each coordinate, so two
documents agree in a coordinate with a probability equal to their similarity. The number of darts looked
at depends on the length of the signature, not on signature times text.

Documents that agree in a whole band of coordinates share a bucket. Within a bucket every text is compared
with one leader, never with all others. Texts that this leaves in different components are only compared
with each other if they share differences from the leader, as similar ones must. Every link is checked on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlab.llm.components import components
from retainlab.llm.shared import numbered, written
from retainlab.llm.text import BASE, mix, shingles, text_blocks

SHINGLE_WORDS = 5
SIMILAR = 0.8
#: A pair of similarity 0.8 shares at least one of these bands with a probability of 0.9993.
BANDS, ROWS = 24, 6
COORDINATES = BANDS * ROWS
#: Darts that a document expects for each coordinate; a document with an empty coordinate looks further.
DARTS = 8
#: Ranks are whole numbers, UNIT for a rank of 1. The first level of ranks suits 16,384 shingles, and
#: each further level doubles the ranks reached.
UNIT, FIRST_LEVEL = 1 << 56, DARTS / 16384
NO_DART = np.uint64(2**64 - 1)


@lru_cache(maxsize=None)
def _level(number: int) -> tuple[int, int, np.ndarray]:
    """Lower rank and width of a level, and the cumulative Poisson law of the darts in one region."""
    top = int(FIRST_LEVEL * UNIT) << number
    low = top >> 1 if number else 0
    mean = COORDINATES * (top - low) / UNIT
    counts = np.arange(int(mean + 12 * mean**0.5 + 20))
    law = np.exp(counts * np.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(counts[1:]))]))
    return low, top - low, np.cumsum(law)


def _throw(signature: np.ndarray, elements: np.ndarray, owner: np.ndarray, number: int, width_used: np.ndarray | None = None) -> None:
    """Put the earliest darts of one level of ranks into the signatures of the elements' owners. Of each region
    only the share ``width_used`` counts, or all of it."""
    low, width, law = _level(number)
    seed = mix(elements ^ np.uint64((number + 1) * BASE % 2**64))
    darts = np.searchsorted(law, (seed >> np.uint64(11)) * 2.0**-53)
    hit = np.flatnonzero(darts)
    darts = darts[hit]
    turn = np.arange(int(darts.sum())) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = mix(np.repeat(seed[hit], darts) + (turn.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
    rank = np.uint64(low) + mix(dart) % np.uint64(width)
    owner = np.repeat(owner[hit], darts)
    if width_used is not None:
        inside = (mix(dart ^ np.uint64(BASE)) >> np.uint64(11)) * 2.0**-53 < np.repeat(width_used[hit], darts)
        dart, rank, owner = dart[inside], rank[inside], owner[inside]
    np.minimum.at(signature.reshape(-1), owner * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64), rank)


def signatures(elements: np.ndarray, first: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """One row of earliest ranks for each set ``elements[first[i]:first[i + 1]]``; repeats do not count.
    An empty set has no darts.

    With ``weights``, one for each element, two sets agree in a coordinate with a probability equal to the
    sum of their smaller weights over the sum of their larger ones. Only proportions matter, so weights can
    be scaled; those of a set must sum to 0 or to at least 0.5. Without, every element weighs 1.
    """
    size = np.diff(first)
    owner = np.repeat(np.arange(len(size)), size)
    share = None
    if weights is not None:
        sums = np.bincount(owner, weights, len(size))
        if ((sums > 0) & (sums < 0.5)).any():
            raise ValueError("the weights of a set sum to less than 0.5: scale all weights up")
        # A region is made of cells of width 1, the last of which may be used in part.
        cells = np.ceil(weights).astype(np.int64)
        cell = np.arange(int(cells.sum())) - np.repeat(np.cumsum(cells) - cells, cells)
        share = np.minimum(np.repeat(weights, cells) - cell, 1.0)
        elements, owner = np.repeat(elements, cells), np.repeat(owner, cells)
        elements = np.where(cell > 0, mix(elements + cell.astype(np.uint64) * np.uint64(BASE)), elements)
        size = np.bincount(owner, minlength=len(size))
    signature = np.full((len(size), COORDINATES), NO_DART)
    level = np.ceil(np.log2(np.maximum(16384 / np.maximum(size, 1), 1))).astype(int)
    number = 0
    while True:
        open_sets = (size > 0) & ((level >= number) | (signature == NO_DART).any(axis=1))
        if not open_sets.any():
            return signature
        use = open_sets[owner]
        _throw(signature, elements[use], owner[use], number, None if share is None else share[use])
        number += 1


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = np.array([pow(BASE, i + 1, 1 << 64) for i in range(ROWS)], np.uint64)
    for batch, texts in text_blocks(batches):
        elements, first = shingles(texts, SHINGLE_WORDS)
        full = np.flatnonzero(np.diff(first))
        signature = signatures(elements, first)[full].reshape(len(full), BANDS, ROWS)
        bucket = mix((signature * powers).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        key = batch.column(0).to_numpy()[full]
        yield pa.RecordBatch.from_arrays([pa.array(bucket.reshape(-1).view(np.int64)), pa.array(np.repeat(key, BANDS))], names=["bucket", "key"])


def _packed(elements: np.ndarray) -> bytes:
    """The distinct elements as sorted 40-bit hashes of five bytes each. Among n shingles of one text and n
    of another, about n * n / 10**12 different ones look equal, which does not move a similarity noticeably."""
    return np.unique(mix(elements) >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    narrow = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 5)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :5] = narrow
    return wide.view(np.uint64).reshape(-1)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_blocks(batches):
        elements, first = shingles(texts, SHINGLE_WORDS)
        sets = [_packed(elements[a:b]) for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("leaders"), pa.array(sets, pa.binary())], names=["key", "leaders", "shingles"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The similarity of b to a, and the shingles that only one of them has.

    Let B and C be similar texts and C not similar to their leader. Then C shares more than about half of
    the differences between B and the leader. Any ``needed`` of B's differences are enough to find a shared one.
    ``total`` counts b's differences, and two similar texts have at most the sum of their ``spare`` unshared.
    """
    link = (1 - SIMILAR) / (1 + SIMILAR)
    for batch in batches:
        near, differences, needed, totals, spare = [], [], [], [], []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = _unpacked(x), _unpacked(y)
            new, lost = np.setdiff1d(y, x, assume_unique=True), np.setdiff1d(x, y, assume_unique=True)
            total, both = len(new) + len(lost), len(x) - len(lost)
            near.append(both / (both + total))
            totals.append(total)
            spare.append(link * len(y))
            needed.append(min(total, total - int((total + link * (len(lost) - len(new))) / 2 - 1e-9)))
            differences.append(np.concatenate([new, lost]).view(np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in differences])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *differences])))
        columns = [batch.column(0), batch.column(1), pa.array(near, pa.float64()), lists, pa.array(needed, pa.int32()), pa.array(totals, pa.int32()), pa.array(spare, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "similarity", "differences", "needed", "total", "spare"])


def _compared(pairs: DataFrame) -> DataFrame:
    """The exact Jaccard similarity and the differences of every pair (a, b) with its sets of shingles."""
    return pairs.select("a", "b", "of_a", "of_b").mapInArrow(
        _compare, "a long, b long, similarity double, differences array<long>, needed int, total int, spare double")


def _members(texts: DataFrame) -> DataFrame:
    """(bucket, key, leader) for buckets of several texts. The leader is the text that meets the most others
    in its buckets: among copies with different changes, the one closest to their common source."""
    buckets = written(texts.mapInArrow(_buckets, "bucket long, key long"), "buckets")
    shared = buckets.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high").select("bucket")
    rows = written(buckets.join(shared, "bucket").distinct(), "shared-buckets")
    met = rows.join(rows.groupBy("bucket").count(), "bucket").groupBy("key").agg(F.sum("count").alias("met"))
    leaders = rows.join(met, "key").groupBy("bucket").agg(F.max(F.struct("met", "key"))["key"].alias("leader"))
    return written(rows.join(leaders, "bucket"), "members")


def _rarest_first(texts: DataFrame) -> DataFrame:
    """A row for each difference that several texts of a leader have, with its place among all differences of its text."""
    each = written(texts.withColumn("shingle", F.explode("differences")).drop("differences"), "differences")
    common = written(each.groupBy("leader", "shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "common-differences")
    # A text's other differences are its rarest: they come first, and only their number matters.
    text = Window.partitionBy("leader", "text")
    place = F.col("total") - F.count("*").over(text) + F.row_number().over(text.orderBy("texts", "shingle")) - 1
    return written(each.join(common, ["leader", "shingle"]).withColumn("place", place).drop("texts"), "placed-differences")


def near_classes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(key, label) for each text that has a near copy: ``key`` is the text's xxhash64, and texts that are
    linked directly or through others share a label."""
    texts = docs.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    members = _members(texts)
    # Each text has at most one leader for each band, so its set travels with them and only leaders' sets are looked up.
    leaders = members.groupBy("key").agg(F.collect_set("leader").alias("leaders"))
    sets = written(texts.dropDuplicates(["key"]).join(leaders, "key").mapInArrow(_sets, "key long, leaders array<long>, shingles binary"), "shingles")
    led = sets.select(F.explode("leaders").alias("a"), F.col("key").alias("b"), F.col("shingles").alias("of_b")).where("a != b")
    leading = sets.where(F.array_contains("leaders", F.col("key"))).select(F.col("key").alias("a"), F.col("shingles").alias("of_a"))
    scored = written(_compared(led.join(leading, "a")), "scored")
    links = scored.where(F.col("similarity") >= SIMILAR).select("a", "b")
    labels = components(links)

    # What is left are texts of one bucket in different components. They can only be similar if they share
    # differences from their leader, and if their distances to it differ by no more than a link's.
    # All texts of a leader list their differences in one order, the rarest first: what most texts lack or have
    # in place of the leader's own changes says little. From the first one that two texts share, both must have
    # enough left, so the common ones at the end find few pairs that are not similar.
    known = members.join(scored.select(F.col("a").alias("leader"), F.col("b").alias("key"), F.col("similarity").alias("near")), ["leader", "key"]).join(labels.withColumnRenamed("node", "key"), "key", "left")
    known = known.select("bucket", "leader", "key", F.coalesce("label", "key").alias("label"), "near")
    split = known.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("bucket")
    rest = known.join(split, "bucket").drop("bucket").distinct()
    rest = rest.join(scored.select(F.col("a").alias("leader"), F.col("b").alias("key"), "differences", "needed", "total", "spare"), ["leader", "key"])
    differences = _rarest_first(rest.withColumnRenamed("key", "text"))
    x, y = differences.where("place < needed").alias("x"), differences.where(F.col("near") < SIMILAR).alias("y")
    may_link = (
        (F.col("x.leader") == F.col("y.leader")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label"))
        & ((F.col("x.near") >= SIMILAR) | (F.col("x.text") < F.col("y.text"))) & (F.abs(F.col("x.near") - F.col("y.near")) <= 1 - SIMILAR + 1e-9)
        & (F.least(F.col("x.total") - F.col("x.place"), F.col("y.total") - F.col("y.place")) >= (F.col("x.total") + F.col("y.total") - F.col("x.spare") - F.col("y.spare")) / 2 - 1e-9)
    )
    pairs = x.join(y, may_link).select(F.col("x.text").alias("a"), F.col("y.text").alias("b")).distinct()
    pairs = written(pairs, "pairs")
    ends = pairs.select(F.col("a").alias("key")).union(pairs.select("b"))
    sets = written(sets.join(ends, "key", "left_semi").select("key", "shingles"), "shingles-of-pairs")
    left, right = sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a")), sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b"))
    more = written(_compared(pairs.join(left, "a").join(right, "b")).where(F.col("similarity") >= SIMILAR).select("a", "b"), "more")
    return labels if more.isEmpty() else components(links.unionByName(more))


def _labelled(docs: DataFrame, text_col: str) -> DataFrame:
    classes = near_classes(docs, text_col).toDF("_key", "_label")
    return docs.withColumn("_key", F.xxhash64(text_col)).join(classes, "_key", "left").withColumn("_label", F.coalesce("_label", "_key"))


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` (the largest id of its class) and ``class_size``.

    Equal texts share a class. Texts of fewer than five words are compared as one shingle. Texts without
    words, and null texts, are only grouped with equal ones.
    """
    rows = written(_labelled(docs.select(id_col, text_col), text_col).select(F.col(id_col).alias("id"), "_label"), "classes")
    sizes = rows.groupBy("_label").agg(F.max("id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(sizes, "_label").select(F.col("id").alias(id_col), "class_id", "class_size")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row for each class: the one with the largest id."""
    rows, (key, text) = numbered(docs, id_col, text_col)
    order = Window.partitionBy("_label").orderBy(F.col(key).desc_nulls_last())
    return _labelled(rows, text).withColumn("_place", F.row_number().over(order)).where("_place = 1").select(*rows.columns).toDF(*docs.columns)
