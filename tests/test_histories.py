"""Founder histories, earlier departures and label checks. Small rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from retainlab.operators import history
from retainlab.operators.labels import label_faults
from retainlab.plans import histories, histories_sql, votes, votes_sql
from tests.oracle import assert_same

DAYS = [datetime(2025, 1, d) for d in range(1, 10)]


def test_history_equals_sql_and_replaces_an_earlier_one(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    for _ in range(2):
        got = histories.founder_history_job(spark, folder, f"{tmp_path}/history")
    assert_same(got, folder, histories_sql.FOUNDER_HISTORY_SQL)


def test_periods_worked_by_hand(spark):
    rows = [(1, DAYS[0], "A", None), (1, DAYS[1], "A", None), (1, DAYS[1], None, 9), (1, DAYS[2], "B", 1), (1, DAYS[3], "A", None), (1, DAYS[3], "A", None), (2, DAYS[5], None, None)]
    df = spark.createDataFrame(rows, "id long, at timestamp, a string, b int").repartition(3)
    assert sorted(tuple(r) for r in history.periods(df, "id", "at").collect()) == [
        (1, 1, DAYS[0], DAYS[2], None, "A", None), (1, 2, DAYS[2], DAYS[3], "a,b", "B", 1), (1, 3, DAYS[3], None, "a,b", "A", None),
        (2, 1, DAYS[5], None, None, None, None)]
    assert history.periods(df.limit(0), "id", "at").isEmpty()


def test_departures_equal_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert_same(histories.colleague_departures(spark, folder), folder, histories_sql.COLLEAGUE_DEPARTURES_SQL)


@pytest.mark.parametrize("rows_a_range", [200_000, 2])
def test_departures_worked_by_hand(spark, monkeypatch, rows_a_range):
    monkeypatch.setattr(history, "bucket_count", lambda n: -(-n // rows_a_range))
    rows = [("A", 7, 1, 1), ("B", 7, 2, 0), ("B", 7, 3, 1), ("C", 7, 3, None), ("C", 7, 4, None), ("A", 7, 5, 0), ("C", 7, 6, 0), ("C", 8, 6, 1), ("B", 7, 7, None)]
    df = spark.createDataFrame([(a, s, DAYS[d], y) for a, s, d, y in rows], "who string, s long, at timestamp, y long")
    got = history.others_before(history.own_past(df, "who", "s", "at", "y"), "s", "at").collect()
    assert {(r["who"], r["s"], r["at"].day - 1): (r["n_others"], r["n_left"]) for r in got} == {
        ("A", 7, 1): (0, 0), ("B", 7, 2): (1, 1), ("B", 7, 3): (1, 1), ("C", 7, 3): (2, 1), ("C", 7, 4): (2, 2),
        ("A", 7, 5): (1, 1), ("C", 7, 6): (2, 1), ("C", 8, 6): (0, 0), ("B", 7, 7): (2, 0)}


def test_label_check_equals_sql(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    got = votes.label_file_check_job(spark, folder, f"{tmp_path}/check")
    assert_same(got, folder, votes_sql.LABEL_FILE_CHECK_SQL)
    listed = spark.read.parquet(f"{tmp_path}/check/faults")
    kinds = {(r["model"], r["kind"]): r["count"] for r in listed.groupBy("model", "kind").count().collect()}
    for r in got.collect():
        assert [kinds.get((r["model"], k), 0) for k in ("missing", "unknown", "repeated", "conflicting")] == [r["n_missing"], r["n_unknown"], r["n_repeated"], r["n_conflicting"]]


def test_label_faults_worked_by_hand(spark):
    template = spark.createDataFrame([(i, "Stayed") for i in (1, 2, 3)], "founder_id long, retention_status string")
    lines = [("good", 1, "Left"), ("good", 2, "Stayed"), ("good", 3, "Left"), ("bad", 1, "Left"), ("bad", 1, "Stayed"), ("bad", 2, None), ("bad", 9, "left"), ("bad", 9, "Left")]
    preds = spark.createDataFrame(lines, "model string, founder_id long, retention_status string")
    faults = label_faults(preds, template).where(F.size("faults") > 0)
    assert {(r["model"], r["founder_id"]): r["faults"] for r in faults.collect()} == {
        ("bad", 1): ["repeated", "conflicting"], ("bad", 2): ["malformed"], ("bad", 3): ["missing"], ("bad", 9): ["unknown", "repeated", "malformed"]}
    assert label_faults(preds.limit(0), template).isEmpty()
