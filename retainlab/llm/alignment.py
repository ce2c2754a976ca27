"""Align the tokens of two tokenizers over the same texts, and count which tokens end together.

Both tokenizers spell the text out in bytes. The places where a token of each ends cut a text into groups;
the last two tokens of a group are linked. Nearly all groups hold one token of each tokenizer with the same
bytes. An identity map, made once from the vocabularies, tells the partner of such a token, so these links
are counted in a vector as long as the vocabulary. Only the links of other groups are counted as pairs.

No group reaches across a space behind a visible character. Texts are cut there, and a worker aligns every
distinct chunk once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.llm.bpe import _byte_alphabet
from retainlab.llm.shared import written
from retainlab.llm.text import BLOCK, text_blocks

CUT = re.compile(r"(?<=\S)(?= )")
#: Bytes of aligned chunks that one Python worker remembers; each takes about 40 times as much with its groups.
MOST_BYTES = 8_000_000
LINK = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])


def _stretches(text: str) -> Iterator[list[str]]:
    """The chunks of a text, in lists of about BLOCK characters."""
    at = 0
    while at < len(text):
        cut = CUT.search(text, at + BLOCK) if len(text) - at > BLOCK else None
        end = cut.start() if cut else len(text)
        yield CUT.split(text[at:end])
        at = end


class Aligner:
    """The byte-level tokenizer A saved at ``a`` beside the sentencepiece model B saved at ``b``."""

    def __init__(self, a: str, b: str, most: int = MOST_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b)
        alphabet = _byte_alphabet()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(alphabet.__getitem__, token)) if all(c in alphabet for c in token) else token.encode()
        size = self.b.get_piece_size()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(size)))]
        usable = sorted((i for i in range(size) if not self.b.is_control(i) and not self.b.is_unknown(i)), key=self.b.is_byte, reverse=True)
        by_bytes = {self.b_bytes[i]: i for i in usable}
        #: For every id of A the id of B with the same bytes, or -1.
        self.twin = np.array([by_bytes.get(x, -1) for x in self.a_bytes])
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, tuple | None] = {}
        self.held = 0

    def learn(self, chunks: list[str]) -> None:
        """Align new chunks. Each begins with a space, which B adds itself."""
        a = [x.ids for x in self.a.encode_batch_fast(chunks, add_special_tokens=False)]
        # B adds no space to an empty text, which is what a space at the end of a text leaves.
        b = [x or [self.b.piece_to_id("▁")] for x in self.b.encode([x[1:] for x in chunks], num_threads=1)]
        for chunk, x, y in zip(chunks, a, b):
            x_bytes, y_bytes = (list(map(side.__getitem__, ids)) for side, ids in ((self.a_bytes, x), (self.b_bytes, y)))
            same_text = b"".join(x_bytes) == chunk.encode() == b"".join(y_bytes)
            self.known[chunk] = self._aligned(x, y, list(map(len, x_bytes)), list(map(len, y_bytes))) if same_text else None
            self.held += len(chunk)

    def _aligned(self, a: list[int], b: list[int], a_length: list[int], b_length: list[int]) -> tuple[int, int, str, bytes, bytes]:
        """Token numbers, groups, and the links: ids of A with their twin, and pairs of other ids."""
        a_at = {end: i for i, end in enumerate(accumulate(a_length), 1)}
        groups, same, odd, i, j = [], [], [], 0, 0
        for q, end in enumerate(accumulate(b_length), 1):
            p = a_at.get(end)
            if p is None:
                continue
            link = a[p - 1], b[q - 1]
            if p - i == q - j == 1 and self.twin[link[0]] == link[1]:
                same.append(link[0])
                groups.append(f"{link[0]}|{link[1]}")
            else:
                odd += link
                groups.append(f"{','.join(map(str, a[i:p]))}|{','.join(map(str, b[j:q]))}")
            i, j = p, q
        return len(a), len(b), ";".join(groups), array("i", same).tobytes(), array("i", odd).tobytes()

    def align(self, text: str) -> tuple[int, int, str, np.ndarray, np.ndarray]:
        """What ``_aligned`` gives for the whole text; nothing where a tokenizer changes the text."""
        parts = []
        for chunks in _stretches(" " + text if text else ""):
            if self.held > self.most:
                self.forget()
            new = [x for x in dict.fromkeys(chunks) if x not in self.known]
            if new:
                self.learn(new)
            found = list(map(self.known.__getitem__, chunks))
            if None in found:
                parts = []
                break
            a, b, groups, same, odd = zip(*found)
            parts.append((sum(a), sum(b), ";".join(groups), b"".join(same), b"".join(odd)))
        a, b, groups, same, odd = zip(*parts) if parts else ((), (), (), (), ())
        return sum(a), sum(b), ";".join(groups), np.frombuffer(b"".join(same), np.int32), np.frombuffer(b"".join(odd), np.int32)


@lru_cache(maxsize=1)
def _aligner(a: str, b: str) -> Aligner:
    return Aligner(a, b)


def _lists(values: list[np.ndarray], width: int = 1) -> tuple[pa.Array, np.ndarray]:
    """Where the list of each row begins, and all values in a row."""
    counts = np.array([len(x) // width for x in values], np.int64)
    return pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), np.concatenate([np.zeros(0, np.int32), *values])


def align(docs: DataFrame, a: str, b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_a`` and ``n_b`` (tokens), ``groups`` (the ids of both
    tokenizers by group, as ``a1,a2|b1;a3|b2,b3``), ``same`` (ids of A that end together with the token
    of B that has the same bytes) and ``odd`` (the linked ids of all other groups).

    ``a`` is the path of a byte-level tokenizers JSON file, which reads a space before each text, and ``b``
    that of a sentencepiece model, which adds this space itself. Strings of special tokens are plain text.
    A text that is null or empty has no tokens, nor has one that either tokenizer changes. Repeated rows
    and null ids are kept; other columns are not read.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()),
        T.StructField("groups", T.StringType()), T.StructField("same", T.ArrayType(T.IntegerType())), T.StructField("odd", T.ArrayType(LINK)),
    ])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a, b)
        for batch, texts in text_blocks(batches):
            n_a, n_b, groups, same, odd = zip(*(aligner.align(x.decode()) for x in texts))
            same_at, same_flat = _lists(same)
            odd_at, odd_flat = _lists(odd, 2)
            links = pa.StructArray.from_arrays([pa.array(odd_flat[0::2]), pa.array(odd_flat[1::2])], ["a", "b"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(same_at, pa.array(same_flat)), pa.ListArray.from_arrays(odd_at, links)], names=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(aligned, schema)


def link_counts(aligned: DataFrame, a: str, b: str) -> DataFrame:
    """How often each pair of ids is linked in all rows of ``aligned``: (a, b, same, n).

    Each task counts links between twins in one vector; other links are counted by batch before they are
    shuffled.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twin = _aligner(a, b).twin
        vector = np.zeros(len(twin), np.int64)

        def rows(a_ids, b_ids, same, n):
            return pa.RecordBatch.from_arrays(
                [pa.array(a_ids.astype(np.int32)), pa.array(b_ids.astype(np.int32)), pa.array(np.full(len(n), same)), pa.array(n.astype(np.int64))],
                names=["a", "b", "same", "n"])

        for batch in batches:
            vector += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.int64), minlength=len(vector))
            left, right = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in batch.column(1).flatten().flatten())
            pairs, n = np.unique(left << 32 | right, return_counts=True)
            yield rows(pairs >> 32, pairs & 0xFFFFFFFF, False, n)
        met = np.flatnonzero(vector)
        yield rows(met, twin[met], True, vector[met])

    counts = aligned.select("same", "odd").mapInArrow(counted, "a int, b int, same boolean, n long")
    return counts.groupBy("a", "b", "same").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, a: str, b: str) -> DataFrame:
    """``aligned`` without ``same`` and ``odd``, but with ``n_links``, ``count_sum`` (how often the linked
    ids of each link are linked in all rows, summed up) and ``n_best`` (links to the id of A that is most
    often linked to this id of B; equal numbers all count).

    Only vectors as long as the vocabularies reach the driver. Pairs of ids without a common spelling are
    joined as rows.
    """
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = written(link_counts(rows, a, b), "links")
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    rated = written(counts.join(best, "b").select("a", "b", "same", "n", (F.col("n") == F.col("most")).cast("long").alias("best")), "links")
    twins = rated.where("same").select("a", "n", "best").toPandas()
    number, leads = (np.zeros(int(twins["a"].max()) + 1 if len(twins) else 1, np.int64) for _ in range(2))
    number[twins["a"]], leads[twins["a"]] = twins["n"], twins["best"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = batch.column(1)
            ids = same.flatten().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(same.value_lengths().to_numpy(zero_copy_only=False))])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[ids])])[ends]) for x in (number, leads)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(ends)), *map(pa.array, sums)], names=["_row", "n_links", "count_sum", "n_best"])

    twin_links = rows.select("_row", "same").mapInArrow(summed, "_row long, n_links long, count_sum long, n_best long")
    odd_links = rows.select("_row", F.inline("odd")).join(rated.where("not same"), ["a", "b"]).select("_row", F.lit(1).cast("long").alias("n_links"), F.col("n").alias("count_sum"), F.col("best").alias("n_best"))
    sums = twin_links.unionByName(odd_links).groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("n_links", "count_sum", "n_best")])
    return rows.drop("same", "odd").join(sums, "_row").drop("_row")
