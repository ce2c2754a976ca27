"""All stages of the corpus pipeline on a few documents. The texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

draw = random.Random(8)
WORDS = ["".join(draw.choice("abcdeilnorst") for _ in range(draw.randint(2, 8))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    clean = [prose(60) for _ in range(600)]
    toxic = [prose(40) + " vilefool nastyrat" * 6 for _ in range(200)]
    leak, near = prose(30), prose(100)
    texts = [*clean, *toxic, clean[0], clean[0], near, near + " more", f"{prose(20)} {leak} {prose(20)}", None, None, "", " \n"]
    docs = spark.createDataFrame([(i, x, "en", "web", len(x or "")) for i, x in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 600)) for i in range(800)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(set(range(1, 600)) & set(kept)) >= 590 and 0 not in kept
    assert len(set(range(600, 800)) & set(kept)) <= 10
    copies, near_copies, leaked, empty = (800, 801), (802, 803), 804, (805, 806, 807, 808)
    assert [i in kept for i in (*copies, *near_copies, leaked, *empty)] == [False, True, False, True, False, False, False, True, True]
    assert kept[807]["n_tokens"] == 0 and kept[1]["n_tokens"] == len(kept[1]["ids"])
