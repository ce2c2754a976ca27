"""Intake of a raw founder export. The rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from retainlab.operators import intake
from retainlab.plans.intake import founder_intake_job
from retainlab.sources.founders import FOUNDER_TRAIN_SCHEMA

NAMES = FOUNDER_TRAIN_SCHEMA.names


def row(**values):
    base = dict.fromkeys(NAMES) | {"founder_id": 1, "founder_age": 30, "years_with_startup": 2, "retention_status": "Left", "recorded_at": datetime(2025, 1, 1)}
    return tuple((base | values)[c] for c in NAMES)


def run(spark, tmp_path, rows):
    spark.createDataFrame(rows, FOUNDER_TRAIN_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/in/founder_train.parquet")
    kept = founder_intake_job(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    refused = spark.read.parquet(f"{tmp_path}/out/refused.parquet").collect()
    report = {r["what"]: int(r["n"]) for r in spark.read.option("header", True).csv(f"{tmp_path}/out/report").collect()}
    return {r["founder_id"]: r for r in kept}, refused, report


def test_reasons_spellings_and_latest_record(spark, tmp_path):
    day = datetime(2025, 2, 1)
    kept, refused, report = run(spark, tmp_path, [
        row(founder_id=1, founder_role="sales", retention_status=" left "),
        row(founder_id=2, founder_role="Sales "), row(founder_id=3, founder_role="Sales"),
        row(founder_id=3, founder_role="SALES", recorded_at=day, monthly_revenue_generated=float("nan")),
        row(founder_id=4, founder_role="n/A", founder_gender="b"), row(founder_id=5, founder_gender="B"),
        row(founder_id=6, retention_status="gone", founder_age=3), row(founder_id=6, retention_status=None),
        row(founder_id=7, founder_age=17), row(founder_id=7, founder_age=None),
        row(founder_id=8, years_with_startup=15), row(founder_id=8, years_with_startup=None, founder_role=" sales"),
        row(founder_id=9, num_dependents=1.0), row(founder_id=9, num_dependents=2.0, recorded_at=day),
        row(founder_id=9, num_dependents=1.0, founder_role="Design", recorded_at=day), row(founder_id=9, recorded_at=day),
    ])
    assert sorted(kept) == [1, 2, 3, 4, 5, 9]
    assert [kept[i]["founder_role"] for i in (1, 2, 3, 4)] == ["Sales", "Sales", "Sales", None]
    assert kept[1]["retention_status"] == "Left"
    assert kept[3]["recorded_at"] == day and kept[3]["monthly_revenue_generated"] is None
    assert kept[4]["founder_gender"] == kept[5]["founder_gender"] == "B"
    assert kept[9]["num_dependents"] == 2.0
    assert sorted((r["founder_id"], r["reason"]) for r in refused) == [(6, "label"), (6, "label"), (7, "age"), (7, "age"), (8, "tenure"), (8, "tenure")]
    assert " sales" in [r["founder_role"] for r in refused]
    assert report == {"read": 16, "refused: label": 2, "refused: age": 2, "refused: tenure": 2, "superseded or repeated": 4, "kept": 6}


def test_second_run_changes_nothing(spark, data_dir, tmp_path):
    first = founder_intake_job(spark, f"{data_dir}/sf0.001", f"{tmp_path}/first")
    second = founder_intake_job(spark, f"{tmp_path}/first", f"{tmp_path}/second")
    assert first.count() > 1000
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/second/refused.parquet").isEmpty()


def test_no_rows(spark, tmp_path):
    kept, refused, report = run(spark, tmp_path, [])
    assert (kept, refused, report["read"], report["kept"]) == ({}, [], 0, 0)


@pytest.mark.parametrize("text, want", [("\t x \r\n", "x"), (" NaN ", None), ("#n/a", None), ("", None), ("none of it", "none of it")])
def test_stripped(spark, text, want):
    assert spark.createDataFrame([(text,)], "x string").select(intake.stripped("x")).collect()[0][0] == want
