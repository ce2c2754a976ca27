"""Answers that go with leaving: ranked pairs, and the columns behind each founder's score."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from retainlab.operators.association import count_level_pairs, wilson_lower
from retainlab.plans import reasons
from retainlab.plans.intake import founder_intake_job
from retainlab.sources.founders import STRING_COLUMNS


def test_wilson_bound(spark):
    bounds = spark.createDataFrame([(8, 10), (0, 4), (1, 1)], "k long, n long").select(wilson_lower(F.col("k"), F.col("n"))).collect()
    assert [r[0] for r in bounds] == [pytest.approx(0.490157, abs=1e-6), 0.0, pytest.approx(0.206543, abs=1e-6)]


def test_answer_pairs_equal_a_plain_count(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    founders = founder_intake_job(spark, folder, f"{tmp_path}/intake").collect()
    n, left, alone = Counter(), Counter(), {}
    for r in founders:
        y = r["retention_status"].lower() == "left"
        answers = [(c, r[c]) for c in STRING_COLUMNS if r[c] is not None]
        for one in answers:
            alone.setdefault(one, []).append(y)
        for a, b in combinations(answers, 2):
            n[a + b] += 1
            left[a + b] += y
    got = reasons.risky_answer_pairs(spark, folder).orderBy("rank").collect()
    assert {(r["column_a"], r["level_a"], r["column_b"], r["level_b"]): (r["n"], r["n_left"]) for r in got} == {k: (n[k], left[k]) for k in n}
    for r in got:
        assert r["left_rate"] == r["n_left"] / r["n"]
        for side in "ab":
            known = alone[r[f"column_{side}"], r[f"level_{side}"]]
            assert r[f"alone_{side}"] == pytest.approx(sum(known) / len(known))
    assert [r["rank"] for r in got] == list(range(1, len(n) + 1))
    order = [(-round(r["lower_bound"], 9), r["column_a"], r["column_b"], r["level_a"], r["level_b"]) for r in got]
    assert order == sorted(order)


def test_reasons_worked_by_hand(spark):
    names = ["founder_age", "founder_role=Legal", "founder_role=Sales", "tenure_ratio", "founder_visibility"]
    scored = spark.createDataFrame([(1, 0.5, Vectors.dense(2.0, 1.0, 0.0, 1.0, 3.0)), (2, 0.4, Vectors.sparse(5, {2: 1.0}))], ["founder_id", "score", "features"])
    got = reasons.strongest_reasons(scored, names, [1.0, 2.0, -4.0, 0.5, -1.0], [1.0, 0.5, 0.5, 0.0, 1.0]).collect()
    assert {(r["founder_id"], r["rank"]): (r["column_name"], r["contribution"], r["rest"]) for r in got} == {
        (1, 1): ("founder_role", 3.0, -2.0), (1, 2): ("founder_age", 1.0, -2.0), (1, 3): ("tenure_ratio", 0.5, -2.0),
        (2, 1): ("founder_visibility", 1.0, -3.0), (2, 2): ("tenure_ratio", 0.0, -3.0), (2, 3): ("founder_age", -1.0, -3.0)}


def test_reasons_explain_the_whole_score(spark, data_dir, tmp_path):
    rows = reasons.risk_reasons_job(spark, f"{data_dir}/sf0.001", f"{tmp_path}/reasons").toPandas()
    assert (rows.groupby("founder_id")["rank"].apply(sorted).map(tuple) == (1, 2, 3)).all()
    one = rows.groupby("founder_id").agg(score=("score", "first"), rest=("rest", "first"), top=("contribution", "sum"))
    left_over = one["score"].map(lambda p: math.log(p / (1 - p))) - one["rest"] - one["top"]
    assert left_over.max() - left_over.min() < 1e-6
    falls = rows.sort_values(["founder_id", "rank"]).groupby("founder_id")["contribution"].diff().dropna()
    assert (falls <= 0).all()


def test_level_pairs_are_counted_before_they_become_rows(spark):
    rows = spark.range(0, 6000, 1, 2).select((F.col("id") % 2).cast("string").alias("a"), F.when(F.col("id") % 3 > 0, (F.col("id") % 3).cast("string")).alias("b"),
                                             F.lit("x").alias("c"), (F.col("id") % 2).alias("y"))
    found = count_level_pairs(rows, ["a", "b", "c"], "y")
    assert {tuple(r) for r in found.collect()} == {
        *[("a", a, "b", b, 1000, 1000 * int(a)) for a in "01" for b in "12"], *[("a", a, "c", "x", 3000, 3000 * int(a)) for a in "01"], *[("b", b, "c", "x", 2000, 1000) for b in "12"]}
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
