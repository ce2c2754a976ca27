"""Bucketed global ranks equal a plain window row number, with many buckets forced."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retainlab.operators import ranks


def _rows(seed: int):
    rnd = random.Random(seed)
    out = []
    for i in range(3000):
        # a third of the rows share one first-key value, some first keys are null
        a = 7.0 if i % 3 == 0 else (None if i % 97 == 0 else float(rnd.randint(-50, 50)))
        b = None if i % 41 == 0 else rnd.randint(0, 20)
        out.append((i, a, b, i % 2))
    return out


@pytest.mark.parametrize("order", [
    [("a", False), ("b", False), ("id", True)],
    [("a", True), ("b", True), ("id", False)],
    [("b", True), ("a", False), ("id", True)],
])
@pytest.mark.parametrize("groups", [[], ["g"]])
def test_global_rank_matches_row_number(spark, monkeypatch, order, groups):
    monkeypatch.setattr(ranks, "bucket_count", lambda rows, **kw: 6)
    df = spark.createDataFrame(_rows(1), "id long, a double, b int, g int")
    got = ranks.global_rank(df, order, group_cols=groups, rows=3000).select("id", "rank")
    spec = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order]
    w = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))).orderBy(*spec)
    want = df.select("id", F.row_number().over(w).cast("long").alias("rank"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
