"""Count the tokens that a word-level BPE tokenizer gives for whole texts, without building the tokens.

The tokenizer is used as a transducer that reads bytes. Between two gaps (ASCII white space) its state is
the hash of the bytes read since the last gap, and only the transition at a gap emits something: the
number of tokens of the word that ends there. Steps compose associatively, so one parallel prefix sum
gives the states of a whole block of text (see ``text``). Gap transitions are compiled when a word is
first met, by asking the tokenizer itself, and kept for later tasks of the same worker. No token reaches
across a gap, so the emitted numbers add up to the exact count.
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

from retainlab.llm.text import Memo, Words, pieces, text_blocks, text_keys

#: Compiled gap transitions that one Python worker keeps: 16 bytes each.
MOST_WORDS = 3_000_000


class CountingTransducer:
    """Token counts of texts by the tokenizer saved at ``path``, which must drop white space."""

    def __init__(self, path: str, most: int = MOST_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo = Memo(most)

    def emitted(self, words: Words) -> np.ndarray:
        """The number that the transition at the end of each word emits."""
        states = text_keys(words.text, words.start, words.end)
        counts, known = self.memo.find(states)
        if known.all():
            return counts
        if len(self.memo.keys) > self.memo.most:
            self.memo.clear()
            known[:] = False
        new, at, back = np.unique(states[~known], return_index=True, return_inverse=True)
        place = np.flatnonzero(~known)[at]
        texts = [words.text[a:b].decode("utf-8", "replace") for a, b in zip(words.start[place], words.end[place])]
        found = np.array([len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], np.int64)
        self.memo.add(new, found)
        counts[~known] = found[back]
        return counts

    def count(self, texts: list[bytes]) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        for owners, parts in pieces(texts):
            words = Words(parts)
            sums = np.concatenate([[0], np.cumsum(self.emitted(words))])
            np.add.at(totals, owners, np.diff(sums[words.first]))
        return totals


@lru_cache(maxsize=1)
def _transducer(path: str) -> CountingTransducer:
    return CountingTransducer(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a tokenizers JSON file that every executor can read. A null text is
    empty and has no tokens; repeated rows and null ids are kept; other columns are not read.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType()),
    ])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(tokenizer)
        for batch, texts in text_blocks(batches):
            tokens = transducer.count(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in texts], pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                names=schema.names,
            )

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(counted, schema)
