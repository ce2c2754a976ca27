"""Exact ranks, prefix sums and quantiles without a single-task window.

A window ordered over a whole table (or over one of two label classes) runs in
one task. These helpers instead cut the sort key into buckets at approximate
quantiles (``approxQuantile`` plus MLlib's ``Bucketizer``, a JVM binary search),
total each bucket, broadcast the small table of bucket offsets, and run the
window only inside a bucket. Only bucket boundaries reach the Spark driver;
every bucket holds about ``rows / buckets`` rows, so tasks stay bounded as the
data grows. Composite keys are bucketed key by key, so a value that holds a
third of all rows is still split by the next key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket the helpers aim for; buckets are sized from the row count.
TARGET_BUCKET_ROWS = 200_000
MAX_BUCKETS = 4096
# Largest offsets table that is broadcast instead of shuffled.
BROADCAST_ROWS = 2_000_000


def bucket_count(rows: int, target: int = TARGET_BUCKET_ROWS, cap: int = MAX_BUCKETS) -> int:
    """Number of quantile buckets for ``rows`` rows."""
    return max(1, min(cap, math.ceil(rows / max(1, target))))


def fit_bucketizer(df: DataFrame, cols: Sequence[str], out_cols: Sequence[str], buckets: int,
                   rel_err: float | None = None) -> Bucketizer:
    """A Bucketizer whose splits are approximate quantiles of each column.

    Splits are deduplicated, so a heavy value never spans two buckets; nulls and
    NaN are skipped when the splits are computed and kept (in an extra bucket)
    when applied.
    """
    cols, out_cols = list(cols), list(out_cols)
    inner: list[list[float]] = [[] for _ in cols]
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        err = rel_err if rel_err is not None else 1.0 / (4 * buckets)
        found = df.approxQuantile(cols, probs, err)
        inner = [sorted({float(v) for v in q if v is not None and math.isfinite(v)}) for q in found]
    # Bucketizer needs at least one inner split; 0.0 keeps a single-bucket column ordered.
    splits = [[-math.inf, *(s or [0.0]), math.inf] for s in inner]
    return Bucketizer(splitsArray=splits, inputCols=cols, outputCols=out_cols, handleInvalid="keep")


def with_buckets(df: DataFrame, cols: Sequence[str], buckets: int, suffix: str = "__bucket",
                 rel_err: float | None = None) -> tuple[DataFrame, list[str], Bucketizer]:
    """Add an order-preserving integer bucket column for each of ``cols``."""
    tmp = [f"{c}__as_double" for c in cols]
    out = [f"{c}{suffix}" for c in cols]
    cast = df.select("*", *[F.col(c).cast("double").alias(t) for c, t in zip(cols, tmp)])
    bucketizer = fit_bucketizer(cast, tmp, out, buckets, rel_err)
    result = bucketizer.transform(cast).drop(*tmp)
    for o in out:
        result = result.withColumn(o, F.col(o).cast("int"))
    return result, out, bucketizer


def prefix_sums(df: DataFrame, group_cols: Sequence[str], bucket_cols: Sequence[str],
                order: Sequence[Column], sum_cols: Sequence[str], max_offset_rows: int | None = None) -> DataFrame:
    """Exclusive running sums of ``sum_cols`` in ``order`` within each group.

    ``bucket_cols`` must be non-decreasing in ``order`` within a group (as the
    Bucketizer output is). Adds ``<c>_before`` (sum over earlier rows) and
    ``<c>_total`` (sum over the group) for each ``c``. ``order`` must be unique
    within a group for the result to be deterministic.
    """
    group_cols, bucket_cols, sum_cols = list(group_cols), list(bucket_cols), list(sum_cols)
    keys = group_cols + bucket_cols
    totals = df.groupBy(*keys).agg(*[F.sum(c).alias(f"{c}__bsum") for c in sum_cols])
    w_prev = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))) \
        .orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    offsets = totals.select(
        *keys,
        *[F.coalesce(F.sum(f"{c}__bsum").over(w_prev), F.lit(0)).alias(f"{c}__offset") for c in sum_cols],
        *[F.sum(f"{c}__bsum").over(w_all).alias(f"{c}_total") for c in sum_cols],
    )
    if max_offset_rows is None or max_offset_rows <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    joined = df.join(offsets, on=keys, how="inner")
    w_in = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    for c in sum_cols:
        out = out.withColumn(f"{c}_before", F.sum(c).over(w_in) - F.col(c) + F.col(f"{c}__offset"))
    return out.drop(*[f"{c}__offset" for c in sum_cols])


def _null_last_bucket(bucket: str, buckets: int) -> Column:
    """The bucket column with nulls moved to a bucket after every value bucket."""
    return F.coalesce(F.col(bucket), F.lit(buckets + 1))


def _chain_buckets(keyed: DataFrame, sort_cols: Sequence[str], buckets: int, rows: int) -> tuple[DataFrame, list[str]]:
    """Order-preserving bucket columns for a multi-key order.

    The first key is bucketed by its quantiles. A later key only subdivides a
    bucket chain in which every earlier key is constant (a heavy value), so the
    bucket tuple never contradicts the order; elsewhere its bucket is 0.
    """
    first = f"{sort_cols[0]}__b"
    keyed = fit_bucketizer(keyed, [sort_cols[0]], [first], buckets).transform(keyed)
    keyed = keyed.withColumn(first, _null_last_bucket(first, buckets).cast("int")).withColumn("__const", F.lit(True))
    bcols = [first]
    for i in range(1, len(sort_cols)):
        prev, cur, out = sort_cols[i - 1], sort_cols[i], f"{sort_cols[i]}__b"
        stats = keyed.groupBy(*bcols).agg(
            (F.min(F.col(prev)).eqNullSafe(F.max(F.col(prev))) & F.min("__const")).alias("__const_next"))
        # One row per bucket chain: a small table, joined as a local relation so the plan does not double.
        small = stats.limit(BROADCAST_ROWS + 1).collect()
        if len(small) <= BROADCAST_ROWS:
            stats = F.broadcast(keyed.sparkSession.createDataFrame(small, stats.schema))
        keyed = keyed.join(stats, bcols).drop("__const").withColumnRenamed("__const_next", "__const")
        heavy = keyed.where(F.col("__const"))
        bucketizer = fit_bucketizer(heavy, [cur], [out], buckets)
        keyed = bucketizer.transform(keyed).withColumn(
            out, F.when(F.col("__const"), _null_last_bucket(out, buckets)).otherwise(F.lit(0)).cast("int"))
        bcols.append(out)
    return keyed.drop("__const"), bcols


def global_rank(df: DataFrame, order: Sequence[tuple[str, bool]], group_cols: Sequence[str] = (),
                rows: int | None = None, rank_col: str = "rank") -> DataFrame:
    """1-based row number of every row in ``order`` (a list of (column, ascending)).

    Ranks restart per ``group_cols`` value. Nulls come last in either direction.
    The order should be unique; ties get distinct ranks in no fixed order. Rows
    are range-bucketed by the first key; a heavy value of one key is split
    further by the next, so no task ranks more than about one bucket of rows.
    """
    group_cols = list(group_cols)
    n = rows if rows is not None else df.count()
    per_key = bucket_count(n)
    keyed = df
    sort_cols: list[str] = []
    for i, (name, asc) in enumerate(order):
        k = f"__rk{i}"
        keyed = keyed.withColumn(k, F.col(name).cast("double") if asc else -F.col(name).cast("double"))
        sort_cols.append(k)
    if per_key == 1:
        keyed, bcols = keyed.withColumn("__rk__b", F.lit(0)), ["__rk__b"]
    else:
        keyed, bcols = _chain_buckets(keyed, sort_cols, per_key, n)
    keyed = keyed.withColumn("__one", F.lit(1))
    order_exprs = [F.col(name).asc_nulls_last() if asc else F.col(name).desc_nulls_last() for name, asc in order]
    ranked = prefix_sums(keyed, group_cols, bcols, order_exprs, ["__one"],
                         max_offset_rows=min(n, per_key * len(bcols) ** 2))
    ranked = ranked.withColumn(rank_col, (F.col("__one_before") + 1).cast("long"))
    return ranked.drop(*sort_cols, *bcols, "__one", "__one_before", "__one_total")


def _covers(rank: Column) -> Column:
    """True on the distinct value whose run of sorted positions contains the 0-based ``rank``."""
    return (F.col("cnt_before") <= rank) & (rank < F.col("cnt_before") + F.col("cnt"))


def value_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), rows: int | None = None,
                 name_col: str = "column_name") -> DataFrame:
    """How often each value of each column occurs per ``by`` group: (by..., column, bucket, value, cnt).

    NaN and null are skipped. Buckets keep the order of values within a column.
    """
    by, cols = list(by), list(cols)
    n = rows if rows is not None else df.count()
    clean = df.select(*by, *[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
                             for c in cols])
    bucketed, bcols, _ = with_buckets(clean, cols, bucket_count(n))
    long = bucketed.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(b).alias("bucket"), F.col(c).alias("value"))
        for c, b in zip(cols, bcols)])).alias("kv")).select(*by, "kv.*").where(F.col("value").isNotNull())
    return long.groupBy(*by, name_col, "bucket", "value").agg(F.count(F.lit(1)).alias("cnt"))


def quantiles_of_counts(counts: DataFrame, probs: Sequence[float], by: Sequence[str] = (),
                        name_col: str = "column_name") -> DataFrame:
    """Linearly interpolated quantiles (position p(n-1)) from ``value_counts``, one row per (by..., column)."""
    ranked = prefix_sums(counts, [*by, name_col], ["bucket"], [F.col("value")], ["cnt"])
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("cnt_total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when(_covers(lo), F.col("value"))).alias(f"__lo{i}"),
                 F.max(F.when(_covers(hi), F.col("value"))).alias(f"__hi{i}"),
                 F.max(pos - lo).alias(f"__fr{i}")]
    grouped = ranked.groupBy(*by, name_col).agg(F.max("cnt_total").alias("n"), *aggs)
    return grouped.select(*by, name_col, "n", *[
        (F.col(f"__lo{i}") + F.col(f"__fr{i}") * (F.col(f"__hi{i}") - F.col(f"__lo{i}"))).alias(f"q{i}")
        for i in range(len(probs))])


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = (),
                    rows: int | None = None, name_col: str = "column_name") -> DataFrame:
    """Linearly interpolated quantiles (position p(n-1)) of each column, per ``by`` group.

    NaN and null are skipped. Returns one row per (by..., column) with ``n`` and
    ``q0``, ``q1``, ... for the requested probabilities, in order.
    """
    return quantiles_of_counts(value_counts(df, cols, by, rows, name_col), probs, by, name_col)
