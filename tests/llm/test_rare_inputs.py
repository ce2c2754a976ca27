"""Rare inputs that the corpus operators must handle like any other. All texts are made up for the test."""

from __future__ import annotations

import os
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from retainlab.llm import bpe, exact_dedup, language, near_dedup, token_counts
from retainlab.llm.decontamination import SAME, Passages


def test_regular_long_words_keep_their_own_tokens(spark):
    letters = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts = [letters, letters.translate(str.maketrans("ab", "ba")), letters]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    folder = os.environ["TOKENIZER_DIR"]
    coded = {r.doc_id: r for r in bpe.encode_and_decode(docs, os.path.join(folder, "byte_bpe_50k.json")).collect()}
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, os.path.join(folder, "word_bpe_49k.json")).collect()}
    words = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        assert coded[i].decoded == text
        assert counts[i] == len(words.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("length", range(5, 21))
def test_leaks_are_found_wherever_words_were_replaced(length):
    item = [f"w{i}" for i in range(length)]
    most = int(length * (1 - SAME) + 1e-9)
    changed = [" ".join(["before", *("x" if i in places else w for i, w in enumerate(item)), "after"]).encode() for places in combinations(range(length), most)]
    found = Passages([(7, " ".join(item).encode())]).find(changed)
    assert all([x[0] for x in matches] == [7] for matches in found)


def test_markup_is_left_out_as_by_a_plain_pattern():
    plain = re.compile(rb"<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
    draw = random.Random(6)
    parts = [b"<script>", b"</script >", b"<STYLE a=1>", b"</style>", b"<!--", b"-->", b"<", b">", b"<p>", b" text ", b"<scripts>", "é".encode(), b"</script"]
    for _ in range(5000):
        html = b"".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        assert language.without_markup(html) == plain.sub(b" ", html)


@pytest.mark.parametrize("part", [b"<script>", b"<", b"<style><!--", b"<!-- <script> >", b"</script   "])
def test_unclosed_markup_takes_no_time(part):
    start = time.monotonic()
    language.without_markup(part * (2_000_000 // len(part)))
    assert time.monotonic() - start < 10


def test_columns_of_any_name_come_through(spark):
    names = ["doc_id", "text", "_n", "_h", "_key", "_label", "_content", "_place", "c0", "a.b"]
    rows = [(i, f"text number {i // 2} of a few words", *[f"{c}{i}" for c in names[2:]]) for i in range(6)]
    docs = spark.createDataFrame(rows, names)
    for kept in (exact_dedup.drop_copies(docs), near_dedup.drop_near_copies(docs)):
        assert kept.columns == names
        assert sorted(tuple(r) for r in kept.collect()) == [rows[i] for i in (1, 3, 5)]
