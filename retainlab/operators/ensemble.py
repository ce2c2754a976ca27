"""Ensembles: mean and weighted blends, a blend-weight search, and stacking inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.operators.metrics import apply_threshold


def blend_mean(cols: Sequence[str]) -> Column:
    """Mean of the score columns."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.col(c)
    return total / len(cols)


def normalised_weights(weights: Sequence[float]) -> list[float]:
    """Weights divided by their sum; negative weights or a zero sum are an error."""
    if any(w < 0 for w in weights):
        raise ValueError("blend weights must be non-negative")
    s = float(sum(weights))
    if s == 0:
        raise ValueError("blend weights must not sum to zero")
    return [w / s for w in weights]


def blend_weighted(cols: Sequence[str], weights: Sequence[float]) -> Column:
    """Weighted mean of the score columns with weights normalised to sum to 1."""
    total = F.lit(0.0)
    for c, w in zip(cols, normalised_weights(weights)):
        total = total + F.lit(w) * F.col(c)
    return total


def blended_labels(df: DataFrame, keep: Sequence[str], blend: Column, t: float = 0.5) -> DataFrame:
    return df.select(*keep, blend.alias("blend")).withColumn("retention_status", apply_threshold("blend", t))


def weight_grid(models: int = 3, step_parts: int = 20, add_equal: bool = True) -> list[tuple[float, ...]]:
    """Non-negative weights in multiples of 1/step_parts summing to 1, plus equal weights, in lexical order."""
    def rec(left: int, k: int):
        if k == 1:
            yield (left,)
            return
        for i in range(left + 1):
            for rest in rec(left - i, k - 1):
                yield (i, *rest)
    grid = [tuple(i / step_parts for i in combo) for combo in rec(step_parts, models)]
    if add_equal:
        grid.append(tuple(1.0 / models for _ in range(models)))
    return sorted(set(grid))


def best_blend_weights(df: DataFrame, label: str, cols: Sequence[str], t: float = 0.5,
                       grid: Sequence[tuple[float, ...]] | None = None) -> DataFrame:
    """The grid weights whose blend cut at ``t`` has the best balanced accuracy.

    Every candidate is scored in one scan: two conditional counts per candidate in
    a single aggregate, so rows are never multiplied by the grid. Ties go to the
    first candidate in lexical order.
    """
    grid = list(grid or weight_grid(len(cols)))
    y = F.col(label)
    aggs = [F.count_if(y == 1).alias("__P"), F.count_if(y == 0).alias("__N")]
    for i, ws in enumerate(grid):
        b = F.lit(0.0)
        for c, w in zip(cols, ws):
            b = b + F.lit(w) * F.col(c)
        aggs += [F.count_if((y == 1) & (b >= t)).alias(f"tp{i}"), F.count_if((y == 0) & (b < t)).alias(f"tn{i}")]
    row = df.agg(*aggs)
    names = [f"w_{chr(ord('a') + j)}" for j in range(len(cols))]
    structs = []
    for i, ws in enumerate(grid):
        bal = (F.col(f"tp{i}") / F.nullif(F.col("__P"), F.lit(0)) + F.col(f"tn{i}") / F.nullif(F.col("__N"), F.lit(0))) / 2
        structs.append(F.struct(bal.alias("balanced_accuracy"), F.lit(i).alias("i"),
                                *[F.lit(w).alias(n) for w, n in zip(ws, names)]))
    long = row.select(F.explode(F.array(*structs)).alias("c")).select("c.*")
    best = long.agg(F.min(F.struct((-F.col("balanced_accuracy")).alias("k"), F.col("i"),
                                   *[F.col(n) for n in names], F.col("balanced_accuracy"))).alias("b"))
    return best.select(*[F.col(f"b.{n}").alias(n) for n in names], "b.balanced_accuracy")
