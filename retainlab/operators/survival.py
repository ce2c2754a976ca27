"""Kaplan-Meier curves from one row per subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(df: DataFrame, group: str, time: str, left: str = "y") -> DataFrame:
    """(group, time, at_risk, n_left, n_stayed, survival) for every time that occurs in a group.

    ``left`` is 1 for a departure at ``time`` and 0 for a subject seen no longer. Subjects are counted by
    time first; the running product goes over these few counts.
    """
    counts = df.where(F.col(time).isNotNull()).groupBy(group, time).agg(F.sum(left).cast("long").alias("n_left"), F.sum(1 - F.col(left)).cast("long").alias("n_stayed"))
    later = Window.partitionBy(group).orderBy(F.col(time).desc())
    sooner = Window.partitionBy(group).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("n_left") + F.col("n_stayed")).over(later))
    return at_risk.select(group, time, "at_risk", "n_left", "n_stayed", F.product(1 - F.col("n_left") / F.col("at_risk")).over(sooner).alias("survival"))
