"""Row filters, deduplication, imputation, clipping and train/test tagging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.operators.ranks import exact_quantiles


def drop_columns(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Drop columns; with ``strict`` every name must exist."""
    if strict:
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise ValueError(f"unknown columns: {missing}")
    return df.drop(*cols)


def filter_valid(df: DataFrame, age: str = "founder_age", tenure: str = "years_with_startup",
                 min_age: int = 18, min_start_age: int = 16) -> DataFrame:
    """Keep rows with age >= 18 and age - tenure >= 16; a null operand drops the row."""
    return df.where((F.col(age) >= min_age) & ((F.col(age) - F.col(tenure)) >= min_start_age))


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(subset=list(cols))


def deal_equal_rows(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in the same partition.

    Where most rows differ, grouping them before the shuffle saves nothing and makes each task hold every row of its
    file split. Columns with fractions are left out, as Spark groups by a rounded form of theirs.
    """
    whole = [c for c, kind in df.dtypes if kind in ("bigint", "int", "string", "timestamp", "date", "boolean")]
    return df.repartition(*whole) if whole else df


def dedupe(df: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column (null equals null, NaN equals NaN)."""
    return deal_equal_rows(df).dropDuplicates()


def clip_lower(c: Column | str, lower: float) -> Column:
    """Raise values below ``lower`` to it; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < lower, F.lit(lower)).otherwise(col)


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column over its non-null, non-NaN values."""
    rows = exact_quantiles(df, cols, [0.5]).collect()
    found = {r["column_name"]: r["q0"] for r in rows}
    return {c: found.get(c) for c in cols}


def approx_medians(df: DataFrame, cols: Sequence[str], rank_error: float = 0.001) -> dict[str, float | None]:
    """An observed value within ``rank_error`` x n ranks of the median, per column (one sketch pass)."""
    accuracy = int(round(1.0 / rank_error))
    row = df.agg(*[F.percentile_approx(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")),
                                       0.5, accuracy).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


def modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value of each column; the smallest value wins a tie.

    Values are counted with a grouped aggregate and the winner is picked with
    ``min(struct(-count, value))``, so no single buffer holds every distinct value.
    """
    out = {}
    for c in cols:
        counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        best = counts.agg(F.min(F.struct((-F.col("n")).alias("k"), F.col(c).alias("v"))).alias("b")).collect()[0]
        out[c] = None if best["b"] is None else best["b"]["v"]
    return out


def fill_values(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace nulls (and NaN in float columns) of the named columns with the given values."""
    exprs = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            col = F.col(c)
            kind = dict(df.dtypes)[c]
            missing = col.isNull() | F.isnan(col) if kind in ("double", "float") else col.isNull()
            exprs.append(F.when(missing, F.lit(fills[c])).otherwise(col).cast(kind).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def impute_median(df: DataFrame, cols: Sequence[str], medians: Mapping[str, float] | None = None) -> DataFrame:
    """Fill with exact medians (fitted on ``df`` unless given); the columns become doubles, as a median may be half."""
    medians = medians if medians is not None else exact_medians(df, cols)
    return fill_values(df.withColumns({c: F.col(c).cast("double") for c in cols}), medians)


def impute_mode(df: DataFrame, cols: Sequence[str], fitted: Mapping[str, object] | None = None) -> DataFrame:
    """Fill with the most frequent value (fitted on ``df`` unless given)."""
    return fill_values(df, fitted if fitted is not None else modes(df, cols))


def impute_constant(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Make missing its own category, for example 'Unknown' or 'Missing'."""
    return fill_values(df, fills)


def tag_train_test(train: DataFrame, test: DataFrame, label: str = "retention_status",
                   test_label: str = "Unknown", flag: str = "is_train") -> DataFrame:
    """UNION ALL by column name with a train flag; test rows get the placeholder label."""
    t = train.withColumn(flag, F.lit(1))
    s = test.withColumn(label, F.lit(test_label)).withColumn(flag, F.lit(0))
    return t.unionByName(s.select(*t.columns))


def split_tagged(df: DataFrame, label: str = "retention_status", flag: str = "is_train"
                 ) -> tuple[DataFrame, DataFrame]:
    """Undo ``tag_train_test``: (train, test) without the flag, test without its label."""
    train = df.where(F.col(flag) == 1).drop(flag)
    test = df.where(F.col(flag) == 0).drop(flag, label)
    return train, test
