"""Score texts for toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts: one of the words that toxic texts use far more
often than others, one of the most usual words of ordinary texts. A window of text is compressed with
either, and the difference in length says which kind of text explains it better. A window is one word,
written twice: the first copy costs what the dictionary does not know, and the second nearly nothing, so
a known word stands out by its full length. How often each pair of lengths occurs in toxic and in ordinary
texts, measured on texts that the dictionaries have not seen, gives the evidence of a window. Evidence
above a threshold is summed over the whole text, and the sum is calibrated to a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.llm.text import BLOCK, Memo, Words, pieces, plain, text_blocks

#: Labelled texts that a model is fitted on, drawn by a hash of their ids.
MOST_LABELLED = 12_000
#: Of these, the rows that a rarer class has at least, if there are so many.
LEAST_OF_CLASS = 1000
#: Words in each dictionary.
MOST_ENTRIES = 1500
#: Compressed lengths in bytes that are told apart; shorter and longer ones count as the ends.
LOW, HIGH = 10, 21
SIDE = HIGH - LOW + 1
#: Evidence of a window, in nats, below which it is left out.
LEAST_EVIDENCE = 0.7
MOST_WORDS = 2_000_000
BEGINNINGS = (4, 5, 6)


@dataclass
class Model:
    name: str
    toxic: bytes
    ordinary: bytes
    evidence: np.ndarray | None = None
    slope: float = 0.0
    offset: float = 0.0


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, window_log=16, hash_log=13, chain_log=14, search_log=6, min_match=4,
        target_length=32, strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)
    words = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=words)


class Distances:
    """The lengths of each word's window with the toxic and the ordinary dictionary, counted per text."""

    def __init__(self, model: Model):
        self.toxic, self.ordinary = _compressor(model.toxic), _compressor(model.ordinary)
        self.memo = Memo(MOST_WORDS)

    def _of_words(self, words: Words) -> np.ndarray:
        hashes = words.hashes()
        found, known = self.memo.find(hashes)
        if known.all():
            return found
        if len(self.memo.keys) > self.memo.most:
            self.memo.clear()
            known[:] = False
        new, at, back = np.unique(hashes[~known], return_index=True, return_inverse=True)
        place = np.flatnonzero(~known)[at]
        windows = [(b" " + words.text[a:b]) * 2 + b" " for a, b in zip(words.start[place], words.end[place])]
        lengths = np.array([(len(self.toxic.compress(x)), len(self.ordinary.compress(x))) for x in windows], np.int64)
        pairs = (np.clip(lengths, LOW, HIGH) - LOW) @ np.array([SIDE, 1])
        self.memo.add(new, pairs)
        found[~known] = pairs[back]
        return found

    def count(self, texts: list[bytes]) -> np.ndarray:
        """One row per text: how many windows have each pair of lengths."""
        bins = SIDE * SIDE
        counts = np.zeros(len(texts) * bins, np.int64)
        for owners, parts in pieces([plain(x) for x in texts]):
            words = Words(parts)
            owner = np.repeat(owners, np.diff(words.first))
            counts += np.bincount(owner * bins + self._of_words(words), minlength=len(counts))
        return counts.reshape(len(texts), bins)


_KEPT: dict[str, Distances] = {}


def _distances(model: Model) -> Distances:
    """The compressors of a model, kept for later tasks of the same worker."""
    if model.name not in _KEPT:
        _KEPT.clear()
        _KEPT[model.name] = Distances(model)
    return _KEPT[model.name]


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and beginnings of words, with the numbers of toxic and ordinary texts that have them."""
    for batch, texts in text_blocks(batches):
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(texts, batch.column(1).to_pylist()):
            words = {x.decode("utf-8", "replace") for x in set(plain(text).split()) if len(x) <= 40}
            counts[toxic].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) > n})
        entries = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *(pa.array([counts[k][e] for e in entries], pa.int64()) for k in (1, 0))], names=["entry", "toxic", "ordinary"])


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through weighted (x, y), slightly held back so that it stays finite."""
    a = np.stack([x, np.ones(len(x))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2), a.T @ (weight * (y - p)) - 1e-3 * w)
    return float(w[0]), float(w[1])


def _up_to(limits: dict[int, int]) -> Column:
    """Whether a row's draw is at most the limit of its class."""
    return F.col("draw") <= F.when(F.col("toxic") == 1, F.lit(limits[1])).otherwise(F.lit(limits[0]))


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """A model from texts labelled 0 or 1; rows without a label are not used.

    It is fitted on about MOST_LABELLED rows at most. They are drawn for each class, and a quarter of each
    class only serves to calibrate. If no row of a class is labelled, nothing tells texts apart: every text
    gets the same score, which is below 0.5.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.xxhash64(id_col).alias("draw"), F.col(label_col).cast("int").alias("toxic"), F.col(text_col).alias("text"))
    sizes = {0: 0, 1: 0} | {x["toxic"]: x["count"] for x in rows.groupBy("toxic").count().collect()}
    total = sum(sizes.values())
    if not all(sizes.values()):
        return Model(uuid4().hex, b"", b"", np.zeros(SIDE * SIDE), offset=-float(np.log(sizes[0] + 2)))
    if total > MOST_LABELLED:
        wanted = {k: min(max(MOST_LABELLED * n / total, LEAST_OF_CLASS), MOST_LABELLED - LEAST_OF_CLASS) for k, n in sizes.items()}
        rows = rows.where(_up_to({k: int(min(1.0, wanted[k] / n) * 2**64) - 2**63 - 1 for k, n in sizes.items()}))
    drawn = rows.groupBy("toxic", "draw").count().orderBy("draw").collect()
    draws = {k: [x["draw"] for x in drawn if x["toxic"] == k] for k in (0, 1)}
    quarter = {k: x[max(len(x) // 4, 1) - 1] for k, x in draws.items()}
    calibrating = _up_to(quarter)

    seen = rows.where(~calibrating)
    texts = {k: sum(x["count"] for x in drawn if x["toxic"] == k and x["draw"] > quarter[k]) for k in (0, 1)}
    entries = seen.select("text", "toxic").mapInArrow(_entries, "entry string, toxic long, ordinary long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    # Evidence, in nats, that an entry is no more frequent in toxic texts by chance alone.
    expected = (F.col("toxic") + F.col("ordinary")) * (texts[1] / max(sum(texts.values()), 1))
    surprise = F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected
    telling = entries.where((F.col("toxic") > 2 * expected) & (surprise > 12)).orderBy(surprise.desc(), "entry").limit(MOST_ENTRIES).collect()
    usual = entries.where("entry like '% '").orderBy(F.desc("ordinary"), "entry").limit(MOST_ENTRIES).collect()
    known = {x["entry"] for x in telling}
    spell = lambda found: "".join(x["entry"][:-1] * 2 + " " if x["entry"].endswith(" ") else x["entry"] for x in reversed(found)).encode()
    model = Model(uuid4().hex, spell(telling), spell([x for x in usual if x["entry"] not in known]))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(_distances(model).count(block).tolist(), pa.list_(pa.int64()))], names=["toxic", "counts"])

    checked = rows.where(calibrating).select("text", "toxic").mapInArrow(counted, "toxic int, counts array<long>").collect()
    label = np.array([x["toxic"] for x in checked], float)
    counts = np.array([x["counts"] for x in checked], float).reshape(len(checked), SIDE * SIDE)
    usual_share = (counts.sum(axis=0) + 0.01) / (counts.sum() + 1)
    often = [counts[label == k].sum(axis=0) + 5 * usual_share for k in (0, 1)]
    evidence = np.log(often[1] / often[1].sum()) - np.log(often[0] / often[0].sum())
    model.evidence = np.where(np.abs(evidence) >= LEAST_EVIDENCE, evidence, 0)
    # Each class weighs as much as it does among all labelled rows.
    weight = np.where(label == 1, sizes[1] / label.sum(), sizes[0] / (1 - label).sum()) * len(label) / total
    model.slope, model.offset = _logistic(counts @ model.evidence, label, weight)
    return model


def score(text: Column, model: Model) -> Column:
    """The probability that a text is toxic. A null text counts as empty and has a score too."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, held, size = [], [], 0
            for x in [*texts.cast(pa.binary()).to_pylist(), None]:
                if size >= BLOCK or len(found) + len(held) == len(texts):
                    total = _distances(model).count(held) @ model.evidence
                    found += (1 / (1 + np.exp(-np.clip(model.slope * total + model.offset, -30, 30)))).tolist()
                    held, size = [], 0
                held.append(x or b"")
                size += len(held[-1])
            yield pa.array(found, pa.float64())

    return scored(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is set aside for measuring accuracy: a fifth of all ids, chosen by CRC-32."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 0, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> Model:
    """A model from the labelled rows of ``docs`` that are not held out."""
    known = labels.where(~held_out(id_col)).select(F.col(id_col).alias("_id"), "toxic")
    return fit(docs.select(F.col(id_col).alias("doc_id"), "text").join(known, F.col("doc_id") == F.col("_id")))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on)."""
    scored = docs.select("doc_id", held_out().alias("held_out"), score(F.col("text"), fit_on(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, with a score below ``least``."""
    return docs.where(score(F.col("text"), fit_on(docs, labels)) < least)
