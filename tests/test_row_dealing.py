"""Equal rows and records of one key are brought together before they are grouped. Rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from retainlab.operators import clean, history, profile


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(spark):
    nan = float("nan")
    return spark.createDataFrame([(1, "a", nan), (1, "a", nan), (2, None, 0.0), (2, None, -0.0), (2, None, 1.0)], "id long, c string, x double").repartition(4)


def test_dedupe_deals_rows_out_first(spark):
    once = clean.dedupe(_rows(spark))
    assert once.count() == 3 and "REPARTITION_BY_COL" in _plan(once)


def test_duplicates_are_counted_after_rows_are_dealt_out(spark):
    counts = profile.duplicate_count(_rows(spark), "id")
    assert tuple(counts.first()) == (2, 1)
    assert "REPARTITION_BY_COL" in _plan(counts)


def test_periods_shuffle_records_once(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (2, 1, None)], "k long, t long, c string").repartition(3)
    got = history.periods(rows, "k", "t")
    assert sorted((r["k"], r["version"], r["valid_from"], r["valid_to"]) for r in got.collect()) == [(1, 1, 1, 3), (1, 2, 3, None), (2, 1, 1, None)]
    assert _plan(history.periods(spark.range(9).select("id", F.col("id").alias("t"), F.lit("a").alias("c")), "id", "t")).count("Exchange") == 1


def test_distinct_values_are_counted_without_repeating_rows(spark):
    report = profile.data_health_report(_rows(spark))
    assert {r["column_name"]: (r["non_null"], r["n_distinct"], r["duplicate_rows"]) for r in report.collect()} == {
        "id": (5, 2, 2), "c": (2, 1, 2), "x": (5, 3, 2)}
    assert "Expand" not in _plan(report)
