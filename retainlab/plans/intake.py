"""Take in a raw founder export: one clean, current record per founder, and refused rows with their reason."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.operators import intake
from retainlab.session import work_path
from retainlab.sources.founders import FOUNDER_TRAIN_SCHEMA, read_raw, table_path

log = logging.getLogger(__name__)


def founder_intake_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean ``founder_train``, refuse rows without a label or with an impossible age, keep each founder's
    latest record.

    Writes below ``out``: ``founder_train.parquet`` (so the result can be taken in again, which changes
    nothing), ``refused.parquet`` (rows as delivered, with ``reason``) and ``report`` (rows read, refused by
    reason, superseded or repeated, and kept). Earlier results there are replaced.
    """
    out = (out or work_path(spark, "founder_intake_job")).rstrip("/")
    raw = read_raw(spark, table_path(folder, "founder_train"), FOUNDER_TRAIN_SCHEMA)
    cleaned = intake.clean_values(raw)
    # The few changed spellings are written once: every column's join reads them, and Spark knows their size.
    spellings = work_path(spark, "founder_intake_job", "spellings", uuid.uuid4().hex)
    intake.respellings(cleaned, intake.text_columns(cleaned)).write.parquet(spellings)
    judged = raw.withColumn("reason", intake.refusal())
    judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/refused.parquet")
    accepted = intake.clean_values(raw.where(intake.refusal().isNull()))
    records = intake.current_records(intake.respell(accepted, spark.read.parquet(spellings)))
    records.write.mode("overwrite").parquet(table_path(out, "founder_train"))
    kept = read_raw(spark, table_path(out, "founder_train"), FOUNDER_TRAIN_SCHEMA)
    counts = {r["reason"]: r["count"] for r in judged.groupBy("reason").count().collect()}
    n = kept.count()
    report = [("read", sum(counts.values())), *[(f"refused: {x}", counts.get(x, 0)) for x in ("label", "age", "tenure")],
              ("superseded or repeated", counts.get(None, 0) - n), ("kept", n)]
    log.info("founder intake: %s", report)
    spark.createDataFrame(report, "what string, n long").coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/report")
    return kept
