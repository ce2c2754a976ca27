"""Compare founders with each other: training against unlabelled ones, and by how long they stayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.operators.drift import drift_report
from retainlab.operators.labels import latest_labelled
from retainlab.operators.survival import survival_curve
from retainlab.sources.founders import (FOUNDER_TRAIN_SCHEMA, ID, LABEL, NUMERIC_COLUMNS, STRING_COLUMNS, TIME, read_founders, read_raw,
                                        table_path)


def train_test_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column of the unlabelled founders has moved from the training founders."""
    train = read_founders(spark, table_path(folder, "founder_train"))
    test = read_founders(spark, table_path(folder, "founder_test"), labelled=False)
    cols = [*NUMERIC_COLUMNS, *STRING_COLUMNS]
    both = train.select(*cols, F.lit(1).alias("is_train")).unionByName(test.select(*cols, F.lit(0).alias("is_train")))
    return drift_report(both, NUMERIC_COLUMNS, STRING_COLUMNS, train.count() + test.count())


def tenure_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of founders still with their startup after each year of tenure, overall and by overtime."""
    raw = read_raw(spark, table_path(folder, "founder_train"), FOUNDER_TRAIN_SCHEMA)
    # The order of columns decides between tied latest rows: the longest tenure, then the greatest text.
    units = latest_labelled(raw.select(ID, TIME, LABEL, F.col("years_with_startup").alias("tenure"), "working_overtime"))
    groups = F.array(F.lit("all"), F.when(F.col("working_overtime").isin("Yes", "No"), F.col("working_overtime")))
    grouped = units.select("y", "tenure", F.explode(groups).alias("working_overtime")).where(F.col("working_overtime").isNotNull())
    return survival_curve(grouped, "working_overtime", "tenure")
