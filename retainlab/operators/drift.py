"""How far the columns of two tables lie apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlab.operators.profile import unpivot_levels
from retainlab.operators.ranks import bucket_count, prefix_sums, with_buckets


def _totals(both: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows and non-null values of each table, from one pass over both."""
    one, zero = F.col("is_train") == 1, F.col("is_train") == 0
    sums = both.agg(F.count_if(one).alias("rows_train"), F.count_if(zero).alias("rows_test"), *[
        e for i, c in enumerate(cols) for e in (F.count_if(one & F.col(c).isNotNull()).alias(f"train{i}"), F.count_if(zero & F.col(c).isNotNull()).alias(f"test{i}"))])
    return sums.select("rows_train", "rows_test", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"train{i}").alias("n_train"), F.col(f"test{i}").alias("n_test")) for i, c in enumerate(cols)])))


def number_distances(both: DataFrame, cols: Sequence[str], rows: int) -> DataFrame:
    """(column_name, distance): the largest difference between the two cumulative shares.

    Equal values are counted first. The running counts are summed by range bucket, so no task orders a whole
    column.
    """
    doubles = both.select("is_train", *[F.col(c).cast("double").alias(c) for c in cols])
    bucketed, buckets, _ = with_buckets(doubles, cols, bucket_count(rows))
    values = bucketed.select("is_train", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(b).alias("bucket"), F.col(c).alias("value")) for c, b in zip(cols, buckets)]))).where(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "bucket", "value").agg(F.sum("is_train").alias("train"), F.sum(1 - F.col("is_train")).alias("test"))
    running = prefix_sums(counts, ["column_name"], ["bucket"], [F.col("value")], ["train", "test"])
    share = [F.try_divide(F.col(f"{t}_before") + F.col(t), F.col(f"{t}_total")) for t in ("train", "test")]
    return running.groupBy("column_name").agg(F.max(F.abs(share[0] - share[1])).alias("distance"), F.lit(None).cast("long").alias("unseen"))


def text_distances(both: DataFrame, cols: Sequence[str], totals: DataFrame) -> DataFrame:
    """(column_name, distance, unseen): half the summed differences between the levels' shares, and the rows of
    the second table whose text the first one lacks."""
    levels = unpivot_levels(both, cols, ["is_train"]).where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.sum("is_train").alias("train"), F.sum(1 - F.col("is_train")).alias("test"))
    shares = levels.join(F.broadcast(totals), "column_name")
    difference = F.abs(F.try_divide("train", "n_train") - F.try_divide("test", "n_test"))
    return shares.groupBy("column_name").agg((F.sum(difference) / 2).alias("distance"), F.sum(F.when(F.col("train") == 0, F.col("test")).otherwise(0)).alias("unseen"))


def drift_report(both: DataFrame, numbers: Sequence[str], texts: Sequence[str], rows: int) -> DataFrame:
    """One row per column of ``both`` (rows flagged ``is_train`` 1 or 0), the most shifted column first.

    A column without values in either table has no distance; null is no value.
    """
    totals = _totals(both, [*numbers, *texts])
    found = number_distances(both, numbers, rows).unionByName(text_distances(both, texts, totals))
    report = totals.join(F.broadcast(found), "column_name", "left").select(
        "column_name", F.when((F.col("n_train") > 0) & (F.col("n_test") > 0), F.col("distance")).alias("distance"),
        (1 - F.try_divide("n_train", "rows_train")).alias("null_share_train"), (1 - F.try_divide("n_test", "rows_test")).alias("null_share_test"),
        F.try_divide("unseen", "n_test").alias("unseen_share"))
    order = Window.orderBy(F.round("distance", 9).desc_nulls_last(), "column_name")
    return report.withColumn("rank", F.row_number().over(order))
