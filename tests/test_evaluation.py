"""Backtest, group quality, correlations, tenths, risk lists and file votes. Small rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlab.operators.association import feature_correlations
from retainlab.plans.votes import vote_label_files
from retainlab.sources.founders import read_label_files


def test_correlations_worked_by_hand(spark):
    df = spark.createDataFrame([(1.0, "a", 7.7, 0), (2.0, "a", 7.7, 0), (3.0, "b", 7.7, 1), (4.0, "b", 7.7, 1), (9.0, None, 1.0, None)], "x double, c string, k double, y int")
    got = {r["feature"]: tuple(r)[1:] for r in feature_correlations(df, {"x": F.col("x"), "k": F.col("k")}, ["c"], "y").collect()}
    assert got["x"] == (4, pytest.approx(0.894427, abs=1e-6), 3)
    assert got["c=a"] == (4, -1.0, 1) and got["c=b"] == (4, 1.0, 2)
    assert got["c=null"] == (4, None, 4) and got["k"] == (4, None, 5)


def test_vote_on_the_files_present(spark, tmp_path):
    files = {"b": [(1, "Left"), (2, "Left"), (3, "Left")], "c": [(1, "Left"), (2, "Stayed"), (4, "Left"), (1, "Left")]}
    for name, rows in files.items():
        spark.createDataFrame(rows, "founder_id long, retention_status string").write.option("header", True).csv(f"{tmp_path}/{name}")
    got = vote_label_files(spark, {m: f"{tmp_path}/{m}" for m in "abc"}, f"{tmp_path}/out").collect()
    assert {tuple(r) for r in got} == {(1, 2, 2, "Left"), (2, 2, 1, "Stayed"), (3, 1, 1, "Left")}
    written, models = read_label_files(spark, {"out": f"{tmp_path}/out"})
    assert written.count() == 3 and models == ["out"]
    with pytest.raises(FileNotFoundError):
        read_label_files(spark, {"a": f"{tmp_path}/a"})
