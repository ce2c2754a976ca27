"""Token alignment against a plain search for common ends. The texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from retainlab.llm.alignment import Aligner, align, score_links


@pytest.fixture(scope="module")
def paths():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_alignment(aligner: Aligner, text: str | None):
    """Tokens of both sides by group, from whole texts."""
    if not text:
        return [], [], []
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], []
    a_ends, b_ends = ({end: i + 1 for i, end in enumerate(accumulate(map(len, x)))} for x in (a_bytes, b_bytes))
    groups, i, j = [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        groups.append((a[i:a_ends[end]], b[j:b_ends[end]]))
        i, j = a_ends[end], b_ends[end]
    return a, b, groups


def test_groups_and_counts_equal_a_plain_search(spark, paths):
    draw = random.Random(3)
    letters = "ab  \n\t'sré漢字😀1234567890!?. \x1c\x85\xa0▁\x00"
    texts = ["", None, " ", "  ", "<|endoftext|> and <s>", "plain words, twice", "plain words, twice", "x" * 5000, "many words " * 200_000]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randint(0, 40))) for _ in range(400)]
    texts += [" ".join(draw.choice(["the", "founder", "naïve", "unhappily", "réunion", "2024"]) for _ in range(30)) for _ in range(50)]
    aligner = Aligner(*paths)
    want = [plain_alignment(aligner, x) for x in texts]
    links = [Counter((a[-1], b[-1]) for a, b in groups) for _, _, groups in want]
    total = sum(links, Counter())
    most = {}
    for (_, b), n in total.items():
        most[b] = max(n, most.get(b, 0))
    docs = spark.createDataFrame([(i, x, 7) for i, x in enumerate(texts)], "doc_id long, text string, groups int").repartition(4)
    for row in score_links(align(docs, *paths), *paths).collect():
        a, b, groups = want[row["doc_id"]]
        found = links[row["doc_id"]]
        assert row["groups"] == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert (row["n_a"], row["n_b"], row["n_links"]) == (len(a), len(b), len(groups))
        assert row["count_sum"] == sum(total[x] * n for x, n in found.items())
        assert row["n_best"] == sum(n for x, n in found.items() if total[x] == most[x[1]])


def test_texts_without_tokens_and_no_documents(spark, paths):
    schema = "doc_id long, text string"
    rows = score_links(align(spark.createDataFrame([(1, None), (1, None), (None, "")], schema), *paths), *paths).collect()
    assert [tuple(x)[1:] for x in rows] == [(0, 0, "", 0, 0, 0)] * 3
    assert score_links(align(spark.createDataFrame([], schema), *paths), *paths).collect() == []
