"""Encode whole texts with a byte-level BPE tokenizer and decode them again, encoding every distinct
chunk of text once.

Texts are cut where a rolling hash of the last bytes says so, so equal passages are cut alike wherever they
stand, and chunks that documents share are encoded once per worker and copied afterwards. Such a cut may fall
inside a token. Each join is therefore repaired: from the cut, its stretch grows to both sides until it reaches
places that no token can span and behind which nothing depends on what came before. There the tokens of the stretch
agree with those of the chunks around it, and the stretch is encoded in place of the chunks' broken ends. Stretches
are shared like chunks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.llm.text import SPACE, VALUE, Memo, pieces, running_state, stretch, text_blocks, text_keys

#: Bytes that the rolling hash covers, and the bits of it that are 0 at a cut: one place in 4 is cut.
ROLL_BYTES, CUT_BITS = 5, 2
#: Encoded chunks that one Python worker keeps: about 40 bytes each.
MOST_CHUNKS = 2_000_000


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches ``flat[start:start + length]``, one behind the other."""
    before = np.cumsum(length) - length
    return flat[np.repeat(start - before, length) + np.arange(int(length.sum()))]


def _exact_joins(data: np.ndarray) -> np.ndarray:
    """Places of white space behind a character that is certainly none: a visible ASCII character, or one
    of two or three UTF-8 bytes whose first byte begins no Unicode white space."""
    at = np.flatnonzero(SPACE[data[3:]]) + 3
    last, second, third = data[at - 1], data[at - 2], data[at - 3]
    tail = (last >= 0x80) & (last < 0xC0)
    two = tail & (second >= 0xC3) & (second < 0xE0)
    three = tail & (second >= 0x80) & (second < 0xC0) & (third >= 0xE4) & (third < 0xF0)
    return at[((last > 0x20) & (last < 0x7F)) | two | three]


def _rolling_cuts(state: np.ndarray) -> np.ndarray:
    """Places behind which a chunk begins, by the hash of the bytes before them. ``state`` is the running state."""
    end = np.arange(ROLL_BYTES, len(state))
    return end[stretch(state, end - ROLL_BYTES, end) >> np.uint64(64 - CUT_BITS) == 0]


def repaired_chunks(joins: np.ndarray, cuts: np.ndarray, size: int) -> np.ndarray:
    """Where the chunks and the repaired stretches between them begin.

    ``joins`` are the exact places, 0 the first of them. A cut at such a place needs no repair.
    """
    around = np.append(joins, size)
    before = around[np.searchsorted(around, cuts, "right") - 1]
    return np.union1d(before, around[np.searchsorted(around, cuts)])


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 characters
    stand for themselves, and the other bytes follow from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(other)}


class ChunkCoder:
    """Encoder and decoder for the byte-level tokenizer saved at ``path``."""

    def __init__(self, path: str, most: int = MOST_CHUNKS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo = Memo(most)
        self.forget()
        alphabet = _byte_alphabet()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            spelled[i] = bytes(map(alphabet.__getitem__, token)) if all(c in alphabet for c in token) else token.encode()
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled = np.array([len(x) for x in spelled])
        self.spelled_at = np.cumsum(self.spelled) - self.spelled

    def forget(self) -> None:
        self.memo.clear()
        self.ids, self.start, self.length = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _chunks(self, hashes: np.ndarray, text: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The index under which each chunk's tokens are kept; chunks not met before are encoded."""
        index, known = self.memo.find(hashes)
        if known.all():
            return index
        if len(self.memo.keys) > self.memo.most:
            self.forget()
            known[:] = False
        new, at, back = np.unique(hashes[~known], return_index=True, return_inverse=True)
        place = np.flatnonzero(~known)[at]
        texts = [text[a:b].decode("utf-8", "replace") for a, b in zip(start[place], end[place])]
        coded = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        length = np.array([len(x) for x in coded], np.int64)
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
        self.ids = np.concatenate([self.ids, np.array([i for x in coded for i in x], np.int32)])
        numbers = len(self.length) + np.arange(len(new))
        self.length = np.concatenate([self.length, length])
        self.memo.add(new, numbers)
        index[~known] = numbers[back]
        return index

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many belong to each text."""
        ids, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for owners, parts in pieces(texts):
            size = np.array([len(x) for x in parts])
            text = b"".join(parts)
            data = np.frombuffer(text, np.uint8)
            begins = np.cumsum(size) - size
            begun = begins[size > 0]
            joins = np.union1d(_exact_joins(np.concatenate([np.full(3, 32, np.uint8), data])) - 3, begun)
            cuts = _rolling_cuts(running_state(VALUE[data]))
            # Chunks end with their text, where every join is exact.
            start = np.union1d(repaired_chunks(joins, cuts, len(data)), begun)
            start = start[start < len(data)]
            end = np.append(start[1:], len(data))[: len(start)]
            index = self._chunks(text_keys(text, start, end), text, start, end)
            length = self.length[index]
            ids.append(gather(self.ids, self.start[index], length))
            sums = np.concatenate([[0], np.cumsum(length)])
            np.add.at(counts, owners, np.diff(sums[np.searchsorted(start, np.append(begins, len(data)))]))
        return np.concatenate(ids), counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each row of ids; bytes that are no UTF-8 become U+FFFD."""
        length = self.spelled[ids]
        data = gather(self.spelling, self.spelled_at[ids], length).tobytes()
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _coder(path: str) -> ChunkCoder:
    return ChunkCoder(path)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``ids`` (the tokens of the whole text) and ``decoded`` (the
    text that these ids give).

    ``tokenizer`` is the path of a byte-level tokenizers JSON file that every executor can read. A null
    text is empty; repeated rows and null ids are kept; other columns are not read.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
        T.StructField("decoded", T.StringType()),
    ])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer)
        for batch, texts in text_blocks(batches):
            ids, counts = coder.encode(texts)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), type=pa.list_(pa.field("element", pa.int32(), False)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(coder.decode(ids, counts), pa.string())], names=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(coded, schema)
