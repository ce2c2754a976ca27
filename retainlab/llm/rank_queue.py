"""Encode whole texts by a table of byte-level BPE ranks, and decode them again.

The split pattern cuts a text into pre-tokens, and each of them is merged on its own: of all neighbouring
parts whose bytes together have a rank, the pair with the lowest rank is joined first, the leftmost of
equal ones. The parts form a linked list. Pairs wait in one bucket for each rank, and a bitmap of two
levels tells the lowest rank that has any, so a pre-token of n bytes takes about n steps, each of
almost the same cost however long it is. Pairs that a merge has changed stay in their buckets and are
passed over when they come up.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.llm.text import pieces, text_blocks

#: The split pattern that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids one Python worker remembers: about 200 bytes each.
MOST_KNOWN = 1_000_000
#: Longer pre-tokens are merged each time and not remembered.
LONGEST_KNOWN = 64


class RankQueue:
    """Places by rank: ``pop`` gives the lowest rank that has any, and the first of its places."""

    def __init__(self, ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.words = [0] * (ranks // 256 + 1)
        self.top = 0

    def push(self, rank: int, place: int) -> None:
        bucket = self.buckets[rank]
        if bucket:
            heappush(bucket, place)
            return
        bucket.append(place)
        word = rank >> 8
        if not self.words[word]:
            self.top |= 1 << word
        self.words[word] |= 1 << (rank & 255)

    def pop(self) -> tuple[int, int]:
        top = self.top
        word = (top & -top).bit_length() - 1
        bits = self.words[word]
        low = bits & -bits
        rank = (word << 8) + low.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        self.words[word] = bits ^ low
        if bits == low:
            self.top = top ^ 1 << word
        return rank, bucket.pop()


class RankCoder:
    """Encoder and decoder for the rank file at ``path``: lines of a token in base64 and its rank."""

    def __init__(self, path: str, pattern: str = PATTERN, most: int = MOST_KNOWN):
        with open(path, "rb") as lines:
            self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(pattern).findall
        self.queue = RankQueue(len(self.tokens))
        self.known: dict[str, tuple[int, ...]] = {}
        self.most = most

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token."""
        ranks, queue = self.ranks, self.queue
        push, pop = queue.push, queue.pop
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        waiting = [-1] * (n + 1)  # the rank of the pair that begins at a place; others in the queue are stale
        for i in range(n - 1):
            rank = ranks.get(piece[i:i + 2])
            if rank is not None:
                waiting[i] = rank
                push(rank, i)
        while queue.top:
            rank, i = pop()
            if waiting[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            waiting[gone] = waiting[i] = -1
            if end < n:
                before[end] = i
                new = ranks.get(piece[i:after[end]])
                if new is not None:
                    waiting[i] = new
                    push(new, i)
            if i:
                start = before[i]
                new = ranks.get(piece[start:end])
                if new is None:
                    waiting[start] = -1
                else:
                    waiting[start] = new
                    push(new, start)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self.known
        for piece in self.split(text):
            found = known.get(piece)
            if found is None:
                found = tuple(self.merge(piece.encode()))
                if len(piece) <= LONGEST_KNOWN:
                    if len(known) >= self.most:
                        known.clear()
                    known[piece] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _coder(path: str, pattern: str) -> RankCoder:
    return RankCoder(path, pattern)


def encode_and_decode(docs: DataFrame, ranks: str, pattern: str = PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``ids`` (the tokens of the whole text) and ``decoded`` (the
    bytes that these ids stand for).

    ``ranks`` is the path of a rank file that every executor can read; it must rank all single bytes.
    Strings that look like special tokens are plain text. A null text is empty; repeated rows and null
    ids are kept; other columns are not read.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
        T.StructField("decoded", T.BinaryType()),
    ])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks, pattern)
        for batch, texts in text_blocks(batches):
            ids = [np.zeros(0, np.int32)]
            counts, decoded = np.zeros(len(texts), np.int64), [[] for _ in texts]
            for owners, parts in pieces(texts):
                for owner, part in zip(owners.tolist(), parts):
                    found = coder.encode(part.decode())
                    ids.append(np.array(found, np.int32))
                    counts[owner] += len(found)
                    decoded[owner].append(coder.decode(found))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), type=pa.list_(pa.field("element", pa.int32(), False)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array([b"".join(x) for x in decoded], pa.binary())], names=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(coded, schema)
