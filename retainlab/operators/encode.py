"""Encoders: ordinal codes, rating scales, one-hot and dummy indicators, standard scaling.

Fitted encoders are plain dictionaries of levels and statistics computed by
Spark aggregates; applying them is a single projection. ``Features`` keeps the
output column names apart from the feature names, which may hold spaces, dots
or quotes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.functions.scales import ORDINAL_LEVELS, list_position
from retainlab.operators.profile import unpivot_levels

NULL_LEVEL_NAME = "null"


@dataclass
class Features:
    """Feature columns of a wide DataFrame: output column -> feature name, in order."""

    columns: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)

    def add(self, column: str, name: str) -> None:
        self.columns.append(column)
        self.names.append(name)

    def __len__(self) -> int:
        return len(self.columns)


def ordinal_codes(levels: Mapping[str, Sequence[str]] = ORDINAL_LEVELS) -> dict[str, Column]:
    """0-based position in each column's level list; null reads as 'Missing'; unlisted is -1."""
    return {c: list_position(c, lv) for c, lv in levels.items()}


def first_levels(df: DataFrame, cols: Sequence[str], period: str) -> dict[str, list[tuple]]:
    """Distinct values per column with the first ``period`` that has them, sorted by code point, null last."""
    found: dict[str, list] = {c: [] for c in cols}
    for r in unpivot_levels(df, cols, [period]).groupBy("column_name", "level").agg(F.min(period).alias("first")).collect():
        found[r["column_name"]].append((r["level"], r["first"]))
    return {c: sorted(v, key=lambda x: (x[0] is None, x[0] or "")) for c, v in found.items()}


def fit_levels(df: DataFrame, cols: Sequence[str], include_null: bool) -> dict[str, list]:
    """Distinct values per column, sorted by code point, null last when included.

    One unpivot and one distinct; only the levels reach the Spark driver.
    """
    found = first_levels(df.withColumn("_period", F.lit(0)), cols, "_period")
    return {c: [v for v, _ in values if include_null or v is not None] for c, values in found.items()}


class Indicator(NamedTuple):
    """A feature that is 1 where ``column`` holds ``level``, else 0; null is a level too."""

    column: str
    level: str | None
    name: str

    def expr(self) -> Column:
        return F.col(self.column).eqNullSafe(F.lit(self.level)).cast("double")


def one_hot(levels: Mapping[str, Sequence], sep: str = "=") -> list[Indicator]:
    """'column=level' for every fitted level; null is its own level named 'null'."""
    return [Indicator(c, v, f"{c}{sep}{NULL_LEVEL_NAME if v is None else v}") for c, lv in levels.items() for v in lv]


def dummies(levels: Mapping[str, Sequence[str]], drop_first: bool = True) -> list[Indicator]:
    """'column_level' for the sorted non-null levels, the first dropped; null gives 0."""
    return [Indicator(c, v, f"{c}_{v}") for c, lv in levels.items() for v in [v for v in lv if v is not None][int(drop_first):]]


def one_hot_exprs(levels: Mapping[str, Sequence], sep: str = "=") -> list[tuple[Column, str]]:
    """(indicator, name) for every feature of ``one_hot``."""
    return [(x.expr(), x.name) for x in one_hot(levels, sep)]


def dummy_exprs(levels: Mapping[str, Sequence[str]], drop_first: bool = True) -> list[tuple[Column, str]]:
    """(indicator, name) for every feature of ``dummies``."""
    return [(x.expr(), x.name) for x in dummies(levels, drop_first)]


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population sd of each column's non-null values; an sd of 0 (or none) becomes 1."""
    row = df.agg(*[e for c in cols for e in (F.avg(F.col(c)).alias(f"{c}__m"),
                                             F.stddev_pop(F.col(c)).alias(f"{c}__s"))]).collect()[0]
    out = {}
    for c in cols:
        s = row[f"{c}__s"]
        out[c] = (row[f"{c}__m"], 1.0 if s is None or s == 0 else s)
    return out


def scale_expr(c: Column | str, mean: float | None, sd: float) -> Column:
    """(x - mean) / sd; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    if mean is None:
        return F.lit(None).cast("double")
    return (col.cast("double") - F.lit(mean)) / F.lit(sd)


@dataclass
class Encoding:
    """Rows and what their features are: numbers as (expression, name), and indicators of levels.

    Features are only written out at the end, as columns or as rows. ``scales`` has the mean and deviation of every
    feature, numbers first; without it features stay as they are.
    """

    df: DataFrame
    numbers: Sequence[tuple[Column | str, str]]
    indicators: Sequence[Indicator] = ()
    scales: Sequence[tuple[float | None, float]] = ()

    def scaled(self, rows: str) -> "Encoding":
        """Scale every feature by its mean and population deviation where ``rows`` holds (a deviation of 0 becomes 1).

        Those of an indicator follow from how often its level occurs.
        """
        known = self.df.where(rows)
        names = [f"n{i}" for i in range(len(self.numbers))]
        stats = fit_scaler(known.select(*[self._number(e).alias(n) for n, (e, _) in zip(names, self.numbers)]), names)
        scales = [stats[n] for n in names]
        if self.indicators:
            columns = list(dict.fromkeys(x.column for x in self.indicators))
            counts = {(r["column_name"], r["level"]): r["count"] for r in unpivot_levels(known, columns).groupBy("column_name", "level").count().collect()}
            total = sum(n for (c, _), n in counts.items() if c == columns[0])
            shares = [counts.get((x.column, x.level), 0) / total if total else None for x in self.indicators]
            scales += [(p, sqrt(p * (1 - p)) or 1.0) if total else (None, 1.0) for p in shares]
        return replace(self, scales=scales)

    @staticmethod
    def _number(e: Column | str) -> Column:
        return (F.col(e) if isinstance(e, str) else e).cast("double")

    def wide(self, keep: Sequence[str]) -> tuple[DataFrame, Features]:
        """``keep`` and one column per feature."""
        named = [(self._number(e), n) for e, n in self.numbers] + [(x.expr(), x.name) for x in self.indicators]
        if self.scales:
            named = [(scale_expr(e, *scale), n) for (e, n), scale in zip(named, self.scales)]
        columns = [f"__f{i}" for i in range(len(named))]
        return self.df.select(*keep, *[e.alias(c) for c, (e, _) in zip(columns, named)]), Features(columns, [n for _, n in named])

    def long(self, keep: Sequence[str]) -> DataFrame:
        """One row per input row and feature: (keep..., feature, value).

        Until then a row has its numbers and, for each text column, the place of its level (-1 for null). So the work
        for a row does not grow with the number of levels, and a feature costs one comparison.
        """
        levels: dict[str, list] = {}
        for x in self.indicators:
            levels.setdefault(x.column, []).append(x.level)
        places = [F.when(F.col(c).isNull(), -1).otherwise(F.array_position(F.array(*[F.lit(v) for v in lv if v is not None]).cast("array<string>"), F.col(c))).cast("int")
                  for c, lv in levels.items()]
        at = {c: (i, {v: k + 1 for k, v in enumerate(v for v in lv if v is not None)} | {None: -1}) for i, (c, lv) in enumerate(levels.items())}
        features = [(n, i, None) for i, (_, n) in enumerate(self.numbers)] + [(x.name, at[x.column][0], at[x.column][1][x.level]) for x in self.indicators]
        scales = self.scales or [(0.0, 1.0)] * len(features)
        table = F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(i).alias("_at"), F.lit(place).cast("int").alias("_place"), F.lit(mean).cast("double").alias("_mean"), F.lit(sd).alias("_sd"))
                          for (n, i, place), (mean, sd) in zip(features, scales)])
        rows = self.df.select(*keep, F.array(*[self._number(e) for e, _ in self.numbers]).cast("array<double>").alias("_numbers"), F.array(*places).cast("array<int>").alias("_places"))
        value = F.when(F.col("_place").isNull(), F.col("_numbers")[F.col("_at")]).otherwise((F.col("_places")[F.col("_at")] == F.col("_place")).cast("double"))
        if self.scales:
            value = (value - F.col("_mean")) / F.col("_sd")
        return rows.select("*", F.inline(table)).select(*keep, "feature", value.alias("value"))
