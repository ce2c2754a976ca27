"""Encoding by merge ranks against the tiktoken library. The texts are made up for the test."""

from __future__ import annotations

import os
import random
from base64 import b64decode

import pytest
import tiktoken

from retainlab.llm.rank_queue import PATTERN, RankCoder, RankQueue, encode_and_decode


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str | None]:
    draw = random.Random(2)
    letters = "ab  \n\t'sré漢字😀1234567890!?. \x1c\x85\xa0"
    short = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(2000)]
    long = ["a" * 50_000, "ab" * 20_000 + "ba" * 20_000, "".join(draw.choice("abcdeinrst") for _ in range(50_000)), "word " * 300_000]
    return ["", None, " ", "<|endoftext|>", "it's", *short, *long]


def test_ids_and_bytes_equal_the_library(spark, path, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    for row in encode_and_decode(docs, path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_a_full_memory_changes_nothing(path, library):
    coder = RankCoder(path, most=3)
    for text in odd_texts()[4:300]:
        assert coder.encode(text) == library.encode_ordinary(text)


def test_queue_gives_low_ranks_first_and_places_in_order():
    draw = random.Random(4)
    queue, pairs = RankQueue(50_000), [(draw.choice([0, 255, 256, 49_999, draw.randrange(50_000)]), i) for i in range(3000)]
    for rank, place in draw.sample(pairs, len(pairs)):
        queue.push(rank, place)
    assert [queue.pop() for _ in pairs] == sorted(pairs)
    assert not queue.top


def test_no_documents(spark, path):
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
