"""Steps that operators are made of: joins with hot keys, and chunks cut by content. All rows are made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from retainlab.llm import bpe, shared


@pytest.mark.parametrize("hot_keys", [10_000, 3])
def test_hot_keys_meet_the_same_rows(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(shared, "HOT_KEYS", hot_keys)
    rows = [("a", i % 3) for i in range(50)] + [("b", 1), ("b", 2), ("c", 5), (None, 1)]
    df = spark.createDataFrame(rows, "k string, x int").repartition(4)
    keys = spark.createDataFrame([("a", 50, True), ("b", 2, False), ("z", 9, True)], "k string, n long, flag boolean")
    got = shared.join_counted(df, keys, ["k"], "n")
    assert got.columns == ["k", "x", "n", "flag"]
    assert sorted(tuple(r) for r in got.collect()) == sorted([(k, x, 50, True) for k, x in rows if k == "a"] + [("b", 1, 2, False), ("b", 2, 2, False)])
    assert shared.join_counted(df, keys.limit(0), ["k"], "n").isEmpty()


def test_a_cut_inside_a_word_is_repaired_up_to_exact_places():
    joins = np.array([0, 4, 9, 15])
    assert bpe.repaired_chunks(joins, np.array([6]), 20).tolist() == [4, 9]
    assert bpe.repaired_chunks(joins, np.array([9]), 20).tolist() == [9]
    assert bpe.repaired_chunks(joins, np.array([1, 2, 17]), 20).tolist() == [0, 4, 15, 20]


@pytest.mark.parametrize("bits", [1, 3, 6, 20])
def test_tokens_do_not_depend_on_where_chunks_are_cut(monkeypatch, bits):
    monkeypatch.setattr(bpe, "CUT_BITS", bits)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = np.random.default_rng(bits)
    parts = ["the", " the", "  ", "\n", "it's", "don't", " 12", "é", " ", "　", "日本", "!", "\t", " a", "ing", "🙂", "<|endoftext|>"]
    texts = ["", *("".join(draw.choice(parts, draw.integers(0, 60))) for _ in range(800))]
    ids, counts = bpe.ChunkCoder(path).encode([t.encode() for t in texts])
    plain = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(x) for x in plain]
    assert ids.tolist() == [i for x in plain for i in x]
