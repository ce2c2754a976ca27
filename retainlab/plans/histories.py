"""Founders over time: dated histories, and what was known of colleagues at each record."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.functions.scales import label_code
from retainlab.operators import history
from retainlab.session import work_path
from retainlab.sources.founders import ID, LABEL, TIME, read_founders, table_path


def founder_history_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the labelled founders' records as dated periods, so that anyone's state on a past day can be looked
    up: ``valid_from <= day AND (valid_to IS NULL OR day < valid_to)``. An earlier history is replaced."""
    path = out or work_path(spark, "founder_history_job", "history")
    history.periods(read_founders(spark, table_path(folder, "founder_train")), ID, TIME).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def colleague_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Every founder record with the colleagues known at its startup before it, and how many had left by then.

    Only earlier records count, so the columns can serve as features without looking ahead.
    """
    tables = [read_founders(spark, table_path(folder, "founder_train")).select(ID, "startup_id", TIME, label_code(LABEL).cast("long").alias("y"), F.lit(1).alias("is_train")),
              read_founders(spark, table_path(folder, "founder_test"), labelled=False).select(ID, "startup_id", TIME, F.lit(None).cast("long").alias("y"), F.lit(0).alias("is_train"))]
    records = tables[0].unionByName(tables[1]).groupBy(ID, "startup_id", TIME).agg(F.max("y").alias("y"), F.collect_set("is_train").alias("tables"))
    # Written once: the running sums and the records that they belong to both read it.
    path = work_path(spark, "colleague_departures", uuid.uuid4().hex)
    history.own_past(records, ID, "startup_id", TIME, "y").write.parquet(path)
    changes = spark.read.parquet(path)
    known = history.others_before(changes.where(F.col("startup_id").isNotNull()), "startup_id", TIME)
    alone = changes.where(F.col("startup_id").isNull()).withColumns({"n_others": F.lit(0).cast("long"), "n_left": F.lit(0).cast("long")})
    return known.unionByName(alone).select(
        F.explode("tables").alias("is_train"), ID, "startup_id", TIME, F.col("n_others").alias("n_colleagues"), "n_left",
        F.try_divide("n_left", "n_others").alias("left_share"))
