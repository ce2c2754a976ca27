"""How features and pairs of levels go with a 0/1 label, without building indicator columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlab.operators.encode import NULL_LEVEL_NAME
from retainlab.operators.profile import unpivot_levels

#: 97.5% point of the normal distribution, for intervals that hold 95%.
Z95 = 1.96


def _r(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson's correlation from sums of squares and products; null where a side is constant."""
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx) / F.sqrt(syy))))


def _number_correlations(df: DataFrame, features: Mapping[str, Column], y: str) -> DataFrame:
    """One pass for all features. A feature with one value is constant, whatever rounding makes of its sums."""
    named = df.select(F.col(y).cast("double").alias("y"), *[e.cast("double").alias(f"x{i}") for i, e in enumerate(features.values())])
    sums = named.agg(*[F.struct(
        F.regr_count("y", x).alias("n"), F.regr_sxy("y", x).alias("sxy"), F.regr_syy("y", x).alias("syy"),
        F.when(F.min(F.when(F.col("y").isNotNull(), F.col(x))) < F.max(F.when(F.col("y").isNotNull(), F.col(x))), F.regr_sxx("y", x)).otherwise(0.0).alias("sxx"),
    ).alias(x) for x in (f"x{i}" for i in range(len(features)))])
    rows = sums.select(F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"x{i}").alias("s")) for i, name in enumerate(features)])))
    return rows.select("feature", F.col("s.n").alias("n"), _r(F.col("s.n"), F.col("s.sxy"), F.col("s.sxx"), F.col("s.syy")).alias("r"))


def _level_correlations(df: DataFrame, cols: Sequence[str], y: str) -> DataFrame:
    """The correlation of every 'column=level' indicator from the level's rows and its rows with y = 1."""
    levels = unpivot_levels(df, cols, [y]).groupBy("column_name", "level").agg(F.count(y).cast("double").alias("k"), F.coalesce(F.sum(y), F.lit(0)).cast("double").alias("k1"))
    totals = df.agg(F.count(y).alias("n"), F.coalesce(F.sum(y), F.lit(0)).cast("double").alias("n1"))
    k, k1, n, n1 = (F.col(c) for c in ("k", "k1", "n", "n1"))
    name = F.concat("column_name", F.lit("="), F.coalesce("level", F.lit(NULL_LEVEL_NAME)))
    # Sums of squares and products times n.
    return levels.crossJoin(F.broadcast(totals)).select(name.alias("feature"), "n", _r(n, n * k1 - k * n1, k * (n - k), n1 * (n - n1)).alias("r"))


def feature_correlations(df: DataFrame, numbers: Mapping[str, Column], nominals: Sequence[str], y: str) -> DataFrame:
    """(feature, n, r, rank) for number expressions and for every level of the nominal columns.

    Only rows with a label count, but a level that no such row has is listed too, without a correlation.
    """
    found = _number_correlations(df, numbers, y).unionByName(_level_correlations(df, nominals, y))
    order = Window.orderBy(F.round(F.abs("r"), 9).desc_nulls_last(), "feature")
    return found.withColumn("rank", F.row_number().over(order))


def wilson_lower(hits: Column, n: Column, z: float = Z95) -> Column:
    """Lower end of the Wilson interval of the share ``hits / n``; 0 without hits."""
    p = hits / n
    low = (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    return F.when(hits == 0, 0.0).otherwise(low)


def count_level_pairs(df: DataFrame, cols: Sequence[str], y: str) -> DataFrame:
    """(column_a, level_a, column_b, level_b, n, n_left) for every pair of non-null levels in two of the columns.

    Each batch of rows is counted before its pairs become rows, so a row costs no row per pair of columns.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for a, b in combinations(cols, 2):
                found = pa.table([rows[a], rows[b], rows[y]], ["level_a", "level_b", "y"]).group_by(["level_a", "level_b"], use_threads=False).aggregate([([], "count_all"), ("y", "sum")])
                names = [pa.array([c] * len(found), pa.string()) for c in (a, b)]
                out = pa.table([names[0], found["level_a"], names[1], found["level_b"], found["count_all"], found["y_sum"]], ["column_a", "level_a", "column_b", "level_b", "n", "n_left"])
                yield from out.to_batches()

    parts = df.select(*cols, F.col(y).cast("long").alias(y)).mapInArrow(counted, "column_a string, level_a string, column_b string, level_b string, n long, n_left long")
    return parts.where("level_a IS NOT NULL AND level_b IS NOT NULL").groupBy("column_a", "level_a", "column_b", "level_b").agg(F.sum("n").alias("n"), F.sum("n_left").alias("n_left"))


def level_pair_rates(df: DataFrame, cols: Sequence[str], y: str) -> DataFrame:
    """Rows and ``y`` = 1 rows of every pair of non-null levels that occurs in two of the columns, next to the rate
    of each level alone."""
    both = count_level_pairs(df, cols, y)
    alone = unpivot_levels(df, cols, [y]).where("level IS NOT NULL").groupBy("column_name", "level").agg(F.avg(y).alias("rate"))
    for side in "ab":
        both = both.join(alone.toDF(f"column_{side}", f"level_{side}", f"alone_{side}"), [f"column_{side}", f"level_{side}"])
    n, left = F.col("n"), F.col("n_left")
    return both.select("column_a", "level_a", "column_b", "level_b", "n", "n_left", (left / n).alias("left_rate"), "alone_a", "alone_b", wilson_lower(left, n).alias("lower_bound"))
