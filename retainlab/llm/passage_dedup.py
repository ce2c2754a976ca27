"""Remove passages that occur more than once in a corpus, by parsing every text against all texts.

The parse follows relative Lempel-Ziv factoring: a text is read from left to right as factors copied from
a reference, and factors of at least 35 words are duplicates. Here the reference is the whole corpus, cut
into blocks at places that the words themselves choose, so copies are cut alike wherever they stand. The
blocks are indexed by hash. A factor runs on while the next block is found whole in the index; all of its
inner windows are then settled without being looked at. Where a factor begins or ends, a block is only
partly shared, and each of its windows is looked up on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.llm.shared import join_counted, written
from retainlab.llm.text import running_state, runs, stretch, text_blocks, word_hashes

WINDOW_WORDS = 35
#: Words that an anchor is hashed from. A window's anchor is the smallest such hash in it.
ANCHOR_WORDS = 8
PLACE_BITS = 28


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def blocks(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """The blocks of texts given by their words' hashes: text, first and last window, anchor and content.

    A block is made of consecutive windows with the same anchor and covers all of their words.
    """
    grams, start = runs(hashes, first, ANCHOR_WORDS)
    _, windows = runs(hashes, first, WINDOW_WORDS)
    if not len(windows):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    gram_at = np.full(len(hashes), 2**64 - 1, np.uint64)
    gram_at[start] = grams
    place = np.uint64((1 << PLACE_BITS) - 1)
    anchor = (_smallest((gram_at & ~place) | np.arange(len(hashes), dtype=np.uint64), WINDOW_WORDS - ANCHOR_WORDS + 1)[windows] & place).astype(np.int64)
    new = np.flatnonzero((np.diff(windows) > 1) | (np.diff(anchor) != 0)) + 1
    low, high = windows[np.concatenate([[0], new])], windows[np.concatenate([new - 1, [len(windows) - 1]])]
    text = np.searchsorted(first, low, "right") - 1
    content = stretch(running_state(hashes), low, high + WINDOW_WORDS)
    return text, low - first[text], high - first[text], gram_at[anchor[np.concatenate([[0], new])]].view(np.int64), content.view(np.int64)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_blocks(batches):
        text, low, high, anchor, content = blocks(*word_hashes(texts))
        columns = [anchor, content, batch.column(0).to_numpy()[text], low.astype(np.int32), high.astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor", "content", "key", "low", "high"])


def _edge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the blocks that are only partly shared."""
    for batch, texts in text_blocks(batches):
        hashes, first = word_hashes(texts)
        edges = batch.column(2)
        each = edges.flatten()
        text = np.repeat(np.arange(len(texts)), edges.value_lengths().to_numpy())
        low, high, anchor = (each.field(i).to_numpy() for i in range(3))
        count = high.astype(np.int64) - low + 1
        place = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
        text = np.repeat(text, count)
        start = first[text] + place
        window = stretch(running_state(hashes), start, start + WINDOW_WORDS).view(np.int64)
        columns = [np.repeat(anchor, count), window, batch.column(0).to_numpy()[text], place.astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor", "window", "key", "low"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(key, low, high): the windows low to high of the text with this key also start elsewhere.
    ``texts`` has a hash as ``key`` and the text; repeated rows are copies."""
    index = texts.mapInArrow(_index, "anchor long, content long, key long, low int, high int")
    shared = index.groupBy("anchor").agg(F.count("*").alias("times"), F.min("content").alias("least"), F.max("content").alias("most")).where("times > 1")
    anchors = shared.select("anchor", "times", (F.col("least") != F.col("most")).alias("edge"))
    found = written(join_counted(index.drop("content"), anchors, ["anchor"], "times").drop("times").distinct(), "factors")

    edges = found.where("edge").groupBy("key").agg(F.collect_list(F.struct("low", "high", "anchor")).alias("edges"))
    windows = written(texts.join(edges, "key").select("key", "text", "edges").mapInArrow(_edge_windows, "anchor long, window long, key long, low int"), "edge-windows")
    again = windows.groupBy("anchor", "window").agg(F.count("*").alias("times")).where("times > 1")
    inner = found.where("not edge").select("key", "low", "high")
    return inner.union(join_counted(windows, again, ["anchor", "window"], "times").select("key", "low", F.col("low").alias("high")).distinct())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and ``kept``, the words that are left,
    joined by single spaces.

    Words are separated by ASCII white space and compared unchanged. A word goes if any window of 35 words
    around it also starts elsewhere, in the same text or another; all copies go. Texts of fewer than 35
    words stay whole. A null text has no words.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            total, removed, kept = [], [], []
            for text, spans in zip(texts, batch.column(2)):
                words = text.split()
                total.append(len(words))
                if spans.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, spans.values.field(0).to_numpy(), 1)
                    np.add.at(change, spans.values.field(1).to_numpy() + WINDOW_WORDS, -1)
                    words = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)

    key = F.xxhash64(F.col(text_col)).alias("key")
    spans = repeated_windows(docs.select(key, F.col(text_col).alias("text"))).groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    # Written first, so that Spark can broadcast it or split a text that many rows hold.
    spans = written(spans, "spans")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), key)
    return rows.join(spans, "key", "left").select("id", "text", "spans").mapInArrow(cut, schema)
