"""Profiling and association reports: global or per-level hash aggregates.

Each report is one wide aggregate or one unpivot followed by a grouped count, so
a table is scanned once per report. Results are long-form DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from retainlab.operators.clean import deal_equal_rows
from retainlab.operators.ranks import exact_quantiles, global_rank


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric (``kind='numeric'``) or string (``kind='string'``) columns."""
    want = NumericType if kind == "numeric" else StringType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, want) and f.name not in exclude]


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into a single row, without a join."""
    names = [c for f in frames for c in f.columns]
    parts = []
    for f in frames:
        parts.append(f.select(*[F.col(c) if c in f.columns else F.lit(None).alias(c) for c in names]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(*[F.max(c).alias(c) for c in names])


def _long_from_wide(row: DataFrame, cols: Sequence[str], fields: Sequence[str], name_col="column_name") -> DataFrame:
    """Turn a one-row aggregate with columns ``{col}__{field}`` into one row per col."""
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), *[F.col(f"{c}__{f}").alias(f) for f in fields]) for c in cols
    ])).alias("r")).select("r.*")


def unpivot_levels(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
                   name_col="column_name", value_col="level") -> DataFrame:
    """One row per input row and column: (keep..., column_name, level)."""
    return df.unpivot(list(keep), list(cols), name_col, value_col)


# ---------------------------------------------------------------- label association

def label_crosstab(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Rows per (column, level, class) over rows where both are non-null; empty cells absent."""
    long = unpivot_levels(df.where(F.col(label).isNotNull()), cols, [label])
    return (long.where(F.col("level").isNotNull())
            .groupBy("column_name", "level", label).agg(F.count(F.lit(1)).alias("n")))


def class_rates(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Crosstab counts with each level's class shares summing to one."""
    ct = label_crosstab(df, cols, label)
    w = Window.partitionBy("column_name", "level")
    return ct.withColumn("share", F.col("n") / F.sum("n").over(w))


def chi_square_from_counts(ct: DataFrame, label: str) -> DataFrame:
    """Pearson chi-square per column from (column_name, level, label, n_obs) counts.

    Empty cells of the level-by-class grid contribute their expected count, which
    is n minus the expected counts of the observed cells; only 2x2 tables (one
    degree of freedom, with Yates' correction) enumerate their four cells.
    """
    rows_t = ct.groupBy("column_name", "level").agg(F.sum("n_obs").alias("rt"))
    cols_t = ct.groupBy("column_name", label).agg(F.sum("n_obs").alias("ct"))
    shape = (rows_t.groupBy("column_name").agg(F.sum("rt").alias("n"), F.count(F.lit(1)).alias("levels"))
             .join(cols_t.groupBy("column_name").agg(F.count(F.lit(1)).alias("classes")), "column_name"))
    shape = shape.withColumn("dof", ((F.col("levels") - 1) * (F.col("classes") - 1)).cast("int"))
    cells = (ct.join(rows_t, ["column_name", "level"])
             .join(F.broadcast(cols_t), ["column_name", label])
             .join(F.broadcast(shape), "column_name")
             .withColumn("e", F.col("rt") * F.col("ct") / F.col("n")))
    plain = cells.groupBy("column_name").agg(
        F.sum((F.col("n_obs") - F.col("e")) ** 2 / F.col("e")).alias("s_obs"),
        F.sum("e").alias("e_obs"))
    two_by_two = shape.where(F.col("dof") == 1).select("column_name", "n")
    grid = (rows_t.join(F.broadcast(two_by_two), "column_name")
            .join(F.broadcast(cols_t), "column_name")
            .join(ct.select("column_name", "level", label, F.col("n_obs")), ["column_name", "level", label], "left")
            .withColumn("e", F.col("rt") * F.col("ct") / F.col("n"))
            .withColumn("o", F.coalesce(F.col("n_obs"), F.lit(0)).cast("double")))
    yates = grid.groupBy("column_name").agg(
        F.sum(F.greatest(F.abs(F.col("o") - F.col("e")) - F.lit(0.5), F.lit(0.0)) ** 2 / F.col("e")).alias("yates"))
    out = (shape.join(plain, "column_name").join(yates, "column_name", "left")
           .withColumn("chi2", F.when(F.col("dof") == 1, F.col("yates"))
                       .otherwise(F.col("s_obs") + F.col("n") - F.col("e_obs"))))
    return out.select("column_name", F.col("n").cast("long").alias("n"), F.col("levels").cast("int").alias("levels"),
                      F.col("classes").cast("int").alias("classes"), "dof", F.col("chi2").cast("double").alias("chi2"))


def chi_square(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Chi-square of each column against the label, Yates-corrected at one degree of freedom."""
    ct = label_crosstab(df, cols, label).withColumnRenamed("n", "n_obs")
    return chi_square_from_counts(ct, label)


def cramers_v(df: DataFrame, cols: Sequence[str], label: str, noise: float = 0.05) -> DataFrame:
    """Bias-corrected Cramér's V per column, ranked, with a noise line."""
    chi = chi_square(df, cols, label)
    n, r, k = F.col("n").cast("double"), F.col("levels").cast("double"), F.col("classes").cast("double")
    free = F.nullif(n - 1, F.lit(0.0))  # a single usable row shows no association
    phi2 = F.greatest(F.lit(0.0), F.col("chi2") / n - (k - 1) * (r - 1) / free)
    r_c = r - (r - 1) ** 2 / free
    k_c = k - (k - 1) ** 2 / free
    denom = F.least(r_c - 1, k_c - 1)
    v = F.when(denom > 0, F.sqrt(phi2 / denom)).otherwise(F.lit(0.0))
    scored = chi.select("column_name", v.alias("v"))
    w = Window.orderBy(F.col("v").desc(), F.col("column_name").asc())
    return scored.select("column_name", "v", F.row_number().over(w).cast("int").alias("rank"),
                         (F.col("v") > noise).alias("above_noise"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows and percent per non-null label value."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("percent", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy()))


# ---------------------------------------------------------------- table health

def data_health_report(df: DataFrame) -> DataFrame:
    """Per column: type, non-null and null counts, null share and exact distinct count,
    with the row count and the number of repeated rows on every row."""
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count(F.col(c)).alias(f"{c}__non_null") for c in cols])
    # Column by column: counted together, every row would be repeated for each column.
    distinct = reduce(DataFrame.unionByName, [
        df.select(c).where(F.col(c).isNotNull()).distinct().agg(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_distinct"))
        for c in cols])
    dup = deal_equal_rows(df).groupBy(*cols).agg(F.count(F.lit(1)).alias("__k")).agg(
        F.sum(F.col("__k") - 1).alias("__duplicates"))
    row = _one_row(stats, dup)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = row.select(F.col("__rows"), F.col("__duplicates"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"{c}__non_null").alias("non_null"))
        for c in cols])).alias("r")).select("__rows", "__duplicates", "r.*").join(F.broadcast(distinct), "column_name")
    return long.select(
        "column_name", "data_type", F.col("non_null").cast("long").alias("non_null"),
        (F.col("__rows") - F.col("non_null")).cast("long").alias("nulls"),
        (100.0 * (F.col("__rows") - F.col("non_null")) / F.col("__rows")).alias("null_percent"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        F.col("__rows").cast("long").alias("row_count"),
        F.coalesce(F.col("__duplicates"), F.lit(0)).cast("long").alias("duplicate_rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, rows, nulls) for every column, from one aggregate."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in cols])
    return row.select(F.col("__rows").alias("rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls")) for c in cols
    ])).alias("r")).select("r.column_name", F.col("rows").cast("long").alias("rows"),
                           F.col("r.nulls").cast("long").alias("nulls"))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with nulls: count, percent and rank (most nulls first, ties by name)."""
    counts = null_counts(df).where(F.col("nulls") > 0)
    w = Window.orderBy(F.col("nulls").desc(), F.col("column_name").asc())
    return counts.select("column_name", "nulls", (100.0 * F.col("nulls") / F.col("rows")).alias("percent"),
                         F.row_number().over(w).cast("int").alias("rank"))


def duplicate_count(df: DataFrame, id_col: str) -> DataFrame:
    """Rows beyond the first of each identical group, and ids found on several distinct rows."""
    groups = deal_equal_rows(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__k"))
    dups = groups.agg(F.coalesce(F.sum(F.col("__k") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
    ids = (groups.groupBy(id_col).agg(F.count(F.lit(1)).alias("__d"))
           .agg(F.count_if(F.col("__d") > 1).cast("long").alias("repeated_ids")))
    return _one_row(dups, ids)


def cardinality(df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False,
                rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column, exact or HyperLogLog++ estimates."""
    cols = list(cols or df.columns)
    agg = F.approx_count_distinct if approx else F.count_distinct
    row = (df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"{c}__d") for c in cols]) if approx
           else df.agg(*[agg(F.col(c)).alias(f"{c}__d") for c in cols]))
    return _long_from_wide(row, cols, ["d"]).select("column_name", F.col("d").cast("long").alias("n_distinct"))


def low_cardinality_columns(df: DataFrame, cols: Sequence[str], limit: int = 20) -> DataFrame:
    """String columns with fewer than ``limit`` distinct non-null values."""
    return cardinality(df, cols).where(F.col("n_distinct") < limit)


def top_categories(df: DataFrame, cols: Sequence[str], k: int = 5, salts: int = 64) -> DataFrame:
    """The ``k`` most frequent non-null values of each column, ties by value.

    A two-stage top-k: the best ``k`` of each (column, hash salt) slice first, so
    no task ranks every distinct value of a high-cardinality column.
    """
    counts = (unpivot_levels(df, cols, value_col="value").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    order = [F.col("n").desc(), F.col("value").asc()]
    salted = counts.withColumn("__salt", F.pmod(F.xxhash64("value"), F.lit(salts)))
    first = (salted.withColumn("__r", F.row_number().over(Window.partitionBy("column_name", "__salt").orderBy(*order)))
             .where(F.col("__r") <= k).drop("__r", "__salt"))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("column_name", F.col("rank").cast("int"), "value",
                                                   F.col("n").cast("long"))


# ---------------------------------------------------------------- numeric shape

def _as_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in cols])


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample sd, min, interpolated quartiles and max per column."""
    cols = list(cols)
    d = _as_double(df, cols)
    fields = ["n", "mean", "sd", "min", "max"]
    row = d.agg(*[e for c in cols for e in (
        F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd"),
        F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"))])
    basic = _long_from_wide(row, cols, fields)
    quart = exact_quantiles(d, cols, [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    return basic.join(F.broadcast(quart), "column_name", "left").select(
        "column_name", F.col("n").cast("long").alias("n"), "mean", "sd", "min", "q1", "median", "q3", "max")


def skew_kurtosis(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bias-corrected sample skewness and excess kurtosis per column (constant gives 0 and 0)."""
    cols = list(cols)
    d = _as_double(df, cols)
    row = d.agg(*[e for c in cols for e in (
        F.count(c).alias(f"{c}__n"), F.skewness(c).alias(f"{c}__g1"), F.kurtosis(c).alias(f"{c}__g2"),
        F.stddev_pop(c).alias(f"{c}__sd"))])
    long = _long_from_wide(row, cols, ["n", "g1", "g2", "sd"])
    n = F.col("n").cast("double")
    const = F.col("sd") == 0
    skew = (F.when(n < 3, F.lit(None).cast("double")).when(const, F.lit(0.0))
            .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(n < 4, F.lit(None).cast("double")).when(const, F.lit(0.0))
            .otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))))
    return long.select("column_name", F.col("n").cast("long").alias("n"), skew.alias("skewness"),
                       kurt.alias("kurtosis"))


def transform_advice(df: DataFrame, cols: Sequence[str], strong: float = 1.0, moderate: float = 0.5) -> DataFrame:
    """'log' above |skew| 1, 'moderate' above 0.5, else 'none'; most skewed first."""
    sk = skew_kurtosis(df, cols)
    a = F.abs(F.col("skewness"))
    advice = F.when(a > strong, "log").when(a > moderate, "moderate").otherwise("none")
    w = Window.orderBy(a.desc_nulls_last(), F.col("column_name").asc())
    return sk.select("column_name", "skewness", advice.alias("advice"),
                     F.row_number().over(w).cast("int").alias("rank"), (advice == "log").alias("selected"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are present; null if undefined."""
    cols = list(cols)
    d = _as_double(df, cols)
    aggs = []
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i:]]
    for i, (x, y) in enumerate(pairs):
        aggs += [F.regr_count(F.col(y), F.col(x)).alias(f"p{i}__n"),
                 F.regr_sxy(F.col(y), F.col(x)).alias(f"p{i}__sxy"),
                 F.regr_sxx(F.col(y), F.col(x)).alias(f"p{i}__sxx"),
                 F.regr_syy(F.col(y), F.col(x)).alias(f"p{i}__syy")]
    row = d.agg(*aggs)
    structs = []
    for i, (x, y) in enumerate(pairs):
        n = F.col(f"p{i}__n")
        r = F.try_divide(F.col(f"p{i}__sxy"), F.sqrt(F.col(f"p{i}__sxx") * F.col(f"p{i}__syy")))
        r = F.when((n < 2) | (F.col(f"p{i}__sxx") <= 0) | (F.col(f"p{i}__syy") <= 0), F.lit(None).cast("double")) \
            .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
        if x == y:
            r = F.when(r.isNotNull(), F.lit(1.0))
        structs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r"), n.alias("n_pairs")))
        if x != y:
            structs.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), r.alias("r"), n.alias("n_pairs")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select(
        "s.x", "s.y", "s.r", F.col("s.n_pairs").cast("long").alias("n_pairs"))


# ---------------------------------------------------------------- grouped rates

def group_rates(df: DataFrame, key: str, y_col: str = "y") -> DataFrame:
    """Per key over labelled rows: n, positives and their rate, ranked by rate, size, key."""
    g = (df.where(F.col(y_col).isNotNull()).groupBy(key)
         .agg(F.count(F.lit(1)).alias("n"), F.sum(y_col).cast("long").alias("n_left")))
    g = g.withColumn("left_rate", F.col("n_left") / F.col("n"))
    ranked = global_rank(g, [("left_rate", False), ("n", False), (key, True)])
    return ranked.select(key, F.col("n").cast("long"), "n_left", "left_rate", F.col("rank").cast("int"))


# ---------------------------------------------------------------- approximations

def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                     rank_error: float = 0.001) -> DataFrame:
    """Observed values whose rank is within ``rank_error`` x n of each requested quantile."""
    cols = list(cols)
    d = _as_double(df, cols)
    accuracy = max(1, int(math.ceil(1.0 / rank_error)))
    row = d.agg(*[F.percentile_approx(c, list(probs), accuracy).alias(f"{c}__q") for c in cols])
    long = _long_from_wide(row, cols, ["q"])
    return long.select("column_name", *[F.col("q")[i].alias(f"q{i}") for i in range(len(probs))])

