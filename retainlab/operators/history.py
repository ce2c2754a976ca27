"""Dated histories from repeated records, and counts of what was known at an earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlab.operators.ranks import bucket_count, prefix_sums, with_buckets


def periods(df: DataFrame, key: str, time: str) -> DataFrame:
    """(key, version, valid_from, valid_to, changed, the other columns): one row per stretch of equal records.

    Of rows with the same key and time the greatest counts, by columns in order with null lowest. ``changed``
    names the columns that differ from the period before. The last period has no ``valid_to``. Records are dealt
    out by key first, so that no task sorts a whole file split.
    """
    state = [c for c in df.columns if c not in (key, time)]
    records = df.repartition(key).groupBy(key, time).agg(F.max(F.struct(*state)).alias("_now"))
    order = Window.partitionBy(key).orderBy(time)
    starts = records.withColumn("_before", F.lag("_now").over(order)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    differing = [F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in state]
    return starts.select(
        key, F.row_number().over(order).alias("version"), F.col(time).alias("valid_from"), F.lead(time).over(order).alias("valid_to"),
        F.when(F.col("_before").isNotNull(), F.concat_ws(",", *differing)).alias("changed"), *[F.col(f"_now.{c}").alias(c) for c in state])


def own_past(records: DataFrame, key: str, group: str, time: str, y: str) -> DataFrame:
    """``records`` with ``_past``, the member's latest known ``y`` before the record, and what the record changes:
    ``_joined`` is 1 where a member's first ``y`` becomes known, ``_left`` the change of its ``y``."""
    before = Window.partitionBy(group, key).orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    past = records.withColumn("_past", F.last(y, ignorenulls=True).over(before))
    known = F.col(y).isNotNull()
    return past.withColumns({
        "_joined": F.when(known & F.col("_past").isNull(), 1).otherwise(0).cast("long"),
        "_left": F.when(known, F.col(y) - F.coalesce("_past", F.lit(0))).otherwise(0).cast("long"),
    })


def others_before(changes: DataFrame, group: str, time: str) -> DataFrame:
    """``changes``, as ``own_past`` gives them, with ``n_others`` and ``n_left``: other members of the group known
    strictly before the record, and those of them whose latest ``y`` was 1.

    Changes are summed up by time first. Running sums go over ranges of time, so one huge group is worked on by
    many tasks. The record's own member is taken off afterwards. ``group`` must not be null.
    """
    moments = changes.groupBy(group, time).agg(F.sum("_joined").alias("_joined"), F.sum("_left").alias("_left")).withColumn("_at", F.unix_micros(time))
    n = changes.count()
    ranges, at, _ = with_buckets(moments, ["_at"], bucket_count(n))
    sums = prefix_sums(ranges, [group], at, [F.col("_at")], ["_joined", "_left"], max_offset_rows=n)
    known = changes.join(sums.select(group, time, "_joined_before", "_left_before"), [group, time])
    return known.withColumns({
        "n_others": F.col("_joined_before") - F.col("_past").isNotNull().cast("long"),
        "n_left": F.col("_left_before") - F.coalesce("_past", F.lit(0)),
    }).drop("_joined_before", "_left_before")
