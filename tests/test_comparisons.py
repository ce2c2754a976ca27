"""Drift and survival reports: reference SQL on the tables, worked examples on made-up rows."""

from __future__ import annotations

import pytest

from retainlab.operators.drift import drift_report
from retainlab.operators.survival import survival_curve
from retainlab.plans import comparisons, comparisons_sql
from tests.oracle import assert_same


def test_drift_report_equals_sql(spark, sf001):
    assert_same(comparisons.train_test_drift_report(spark, sf001), sf001, comparisons_sql.TRAIN_TEST_DRIFT_REPORT_SQL)


def test_survival_curve_equals_sql(spark, sf001):
    assert_same(comparisons.tenure_survival_curve(spark, sf001), sf001, comparisons_sql.TENURE_SURVIVAL_CURVE_SQL)


def test_distances_worked_by_hand(spark):
    rows = [(1.0, "a", None, 1), (2.0, "a", None, 1), (3.0, "b", None, 1), (4.0, None, None, 1), (3.0, "b", "x", 0), (4.0, "c", None, 0)]
    both = spark.createDataFrame(rows, "n double, t string, u string, is_train int")
    got = {r["column_name"]: tuple(r)[1:] for r in drift_report(both, ["n"], ["t", "u"], 6).collect()}
    assert got["n"] == (0.5, 0.0, 0.0, None, 2)
    assert got["t"] == (pytest.approx(2 / 3), 0.25, 0.0, 0.5, 1)
    assert got["u"] == (None, 1.0, 0.5, 1.0, 3)


def test_survival_worked_by_hand(spark):
    df = spark.createDataFrame([("all", 1, 1), ("all", 2, 0), ("all", 3, 1), ("all", 3, 0), ("all", None, 1), ("Yes", 5, 1), ("Yes", 7, 1)], "g string, t long, y int")
    got = {(r["g"], r["t"]): (r["at_risk"], r["survival"]) for r in survival_curve(df, "g", "t").collect()}
    assert got == {("all", 1): (4, 0.75), ("all", 2): (3, 0.75), ("all", 3): (2, 0.375), ("Yes", 5): (2, 0.5), ("Yes", 7): (1, 0.0)}
