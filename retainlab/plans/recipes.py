"""Feature recipes: fixed compositions of cleaning and encoding steps.

Each recipe fits its statistics and levels with Spark aggregates and returns an
``Encoding``, which writes the features out as columns or as rows. Step order matters and is
kept as documented on each recipe.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from retainlab.functions import features as fx
from retainlab.functions.scales import (ORDINAL_LEVELS, RATING_A, RATING_A_DEFAULT, RATING_B, RATING_B_DEFAULT,
                                        STAGE, STAGE_DEFAULT, lookup)
from retainlab.operators import clean, encode
from retainlab.operators.encode import Encoding, Features
from retainlab.operators.ranks import quantiles_of_counts, value_counts
from retainlab.sources.founders import ID, LABEL, NOMINAL_COLUMNS, NUMERIC_COLUMNS, RATING_COLUMNS, TIME

DERIVED = ["age_at_founding", "tenure_ratio", "unhappy_overtime"]
STANDARD_NUMERICS = [*NUMERIC_COLUMNS, *DERIVED]
CARRY = [ID, "startup_id", TIME]
TRAINING = "is_train = 1"
FOUR_RATINGS = ["work_life_balance_rating", "venture_satisfaction", "startup_performance_rating",
                "startup_reputation"]


def as_columns(encoded: Encoding) -> tuple[DataFrame, Features]:
    """The carried columns and one column per feature (``__f0``, ``__f1`` ...), with the features' names."""
    return encoded.wide([c for c in [*CARRY, LABEL, "is_train", "y"] if c in encoded.df.columns])


def with_derived(df: DataFrame) -> DataFrame:
    """Add founding age, tenure ratio and overtime unhappiness (before any imputation)."""
    return (df.withColumn("age_at_founding", fx.age_at_founding())
            .withColumn("tenure_ratio", fx.tenure_ratio())
            .withColumn("unhappy_overtime", fx.unhappy_overtime()))


# ---------------------------------------------------------------- the shared recipe

@dataclass
class StandardState:
    """Everything the shared recipe learns from training rows; JSON-serialisable."""

    medians: dict = field(default_factory=dict)
    scaler: dict = field(default_factory=dict)
    levels: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "StandardState":
        d = json.loads(text)
        return cls(medians=d["medians"], scaler={k: tuple(v) for k, v in d["scaler"].items()},
                   levels=d["levels"])

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the state as one JSON text line to ``path`` (any Hadoop filesystem), replacing it."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StandardState":
        return cls.from_json(spark.read.text(path).collect()[0]["value"])


def _numbers_as_doubles(df: DataFrame) -> DataFrame:
    """A whole-number column can be filled with a half median only as double."""
    return df.withColumns({c: F.col(c).cast("double") for c in NUMERIC_COLUMNS})


def _filled_scale(periods: list[Row], column: str, median: float | None) -> tuple[float | None, float]:
    """Mean and population deviation of a column whose nulls hold ``median``, merged from the periods' own.

    A deviation of 0 becomes 1.
    """
    parts = [(p[f"{column}__n"], p[f"{column}__mean"], p[f"{column}__var"]) for p in periods if p[f"{column}__n"]]
    if median is None:
        return None, 1.0
    if min(p[f"{column}__min"] for p in periods if p[f"{column}__n"]) == max(p[f"{column}__max"] for p in periods if p[f"{column}__n"]):
        return median, 1.0
    parts.append((sum(p["rows"] - p[f"{column}__n"] for p in periods), median, 0.0))
    n = sum(k for k, _, _ in parts)
    mean = sum(k * m for k, m, _ in parts) / n
    return mean, math.sqrt(sum(k * (v + (m - mean) ** 2) for k, m, v in parts) / n)


def fit_standard_before(train: DataFrame, cuts: Sequence[datetime | None]) -> list[StandardState]:
    """For each cut the state fitted on the rows recorded before it; all rows count for a cut of None.

    ``cuts`` ascend. Rows are summed up per period between two cuts, and the periods are merged: counts of
    values for the medians, moments for the scales, first periods for the levels. So the table is read as
    often for ten cuts as for one.
    """
    last = len(cuts) - 1
    passed = [F.when(F.col(TIME) >= F.lit(c), 1).otherwise(0) for c in cuts if c is not None]
    d = _numbers_as_doubles(with_derived(train)).withColumn("_period", sum(passed, F.lit(0))).where(F.col("_period") <= last)
    moments = d.groupBy("_period").agg(F.count("*").alias("rows"), *[
        e.alias(f"{c}__{name}") for c in STANDARD_NUMERICS for name, e in
        (("n", F.count(c)), ("mean", F.avg(c)), ("var", F.var_pop(c)), ("min", F.min(c)), ("max", F.max(c)))]).collect()
    counts = value_counts(d, STANDARD_NUMERICS, ["_period"], rows=sum(r["rows"] for r in moments))
    if last:
        counts = counts.withColumn("_period", F.explode(F.sequence("_period", F.lit(last)))).groupBy(
            "_period", "column_name", "bucket", "value").agg(F.sum("cnt").alias("cnt"))
    medians = {(r["_period"], r["column_name"]): r["q0"] for r in quantiles_of_counts(counts, [0.5], ["_period"]).collect()}
    levels = encode.first_levels(d, NOMINAL_COLUMNS, "_period")
    states = []
    for i in range(last + 1):
        own = {c: medians.get((i, c)) for c in STANDARD_NUMERICS}
        known = [r for r in moments if r["_period"] <= i]
        states.append(StandardState(
            medians=own, scaler={c: _filled_scale(known, c, own[c]) for c in STANDARD_NUMERICS},
            levels={c: [v for v, first in found if first <= i] for c, found in levels.items()}))
    return states


def fit_standard(train: DataFrame) -> StandardState:
    """Fit medians, scaling and one-hot levels on cleaned training rows (all rows count)."""
    return fit_standard_before(train, [None])[0]


def filled_numbers(df: DataFrame, medians: dict) -> DataFrame:
    """``df`` with the derived features, and the ten numerics as doubles without nulls."""
    return clean.fill_values(_numbers_as_doubles(with_derived(df)), medians)


def unscaled_features() -> dict[str, Column]:
    """The recipe's number features as expressions over ``filled_numbers``, before scaling."""
    return {c: F.col(c) for c in STANDARD_NUMERICS} | encode.ordinal_codes(ORDINAL_LEVELS)


def encode_standard(state: StandardState, df: DataFrame) -> Encoding:
    """The shared recipe's features of ``df`` with a fitted state, no aggregation."""
    numbers = [(encode.scale_expr(c, *state.scaler[c]), c) for c in STANDARD_NUMERICS]
    numbers += [(e, c) for c, e in encode.ordinal_codes(ORDINAL_LEVELS).items()]
    return Encoding(filled_numbers(df, state.medians), numbers, encode.one_hot(state.levels))


def apply_standard(state: StandardState, df: DataFrame) -> tuple[DataFrame, Features]:
    """Apply the shared recipe with a fitted state: one projection, no aggregation."""
    return as_columns(encode_standard(state, df))


# ---------------------------------------------------------------- the cleaning recipes

def _scale_a(c: str):
    return lookup(F.coalesce(F.col(c), F.lit("Unknown")), RATING_A, RATING_A_DEFAULT)


def _scale_b(c: str):
    return lookup(F.coalesce(F.col(c), F.lit("Unknown")), RATING_B, RATING_B_DEFAULT)


def _stage():
    return lookup("startup_stage", STAGE, STAGE_DEFAULT)


def scale_a_recipe(both: DataFrame, clip: bool) -> Encoding:
    """Fills over every row, start age, scale A on five ratings, four binaries, stage, dummies,
    then scaling by the ``is_train == 1`` rows. With ``clip`` ages below 18 become 18 first."""
    if clip:
        both = both.withColumn("founder_age", clean.clip_lower("founder_age", 18))
    med = clean.exact_medians(both, ["monthly_revenue_generated", "years_since_founding", "num_dependents"])
    mode = clean.modes(both, ["team_size_category"])
    d = clean.fill_values(both, {**med, **mode, "work_life_balance_rating": "Unknown",
                                 "venture_satisfaction": "Unknown"})
    d = d.withColumn("start_age", fx.start_age())
    dummies_cols = ["founder_gender", "founder_role", "education_background", "personal_status",
                    "team_size_category"]
    levels = encode.fit_levels(d, dummies_cols, include_null=False)
    named = [(c, c) for c in NUMERIC_COLUMNS] + [("start_age", "start_age")]
    named += [(_scale_a(c), c) for c in RATING_COLUMNS]
    named += [(fx.yes_no(c), c) for c in ["working_overtime", "remote_operations", "leadership_scope",
                                          "innovation_support"]]
    named += [(_stage(), "startup_stage")]
    return Encoding(d, named, encode.dummies(levels)).scaled(TRAINING)


def clipped_features(train: DataFrame, test: DataFrame) -> Encoding:
    """Clip age at 18, fill over both tables, scale A ratings, binaries, stage, dummies, scale on train."""
    return scale_a_recipe(clean.tag_train_test(train, test), clip=True)


def pruned_features(train: DataFrame, test: DataFrame) -> Encoding:
    """Drop five columns, median then log revenue, clip age, start age, scale A, dummies, scale on train."""
    dropped = ["founder_role", "leadership_scope", "founder_visibility", "innovation_support", "team_size_category"]
    both = clean.tag_train_test(train, test).drop(*dropped)
    med = clean.exact_medians(both, ["monthly_revenue_generated", "years_since_founding"])
    mode = clean.modes(both, ["num_dependents"])
    d = clean.fill_values(both, {**med, **mode, "work_life_balance_rating": "Unknown",
                                 "venture_satisfaction": "Unknown"})
    d = (d.withColumn("monthly_revenue_generated", fx.log1p_safe("monthly_revenue_generated"))
         .withColumn("founder_age", clean.clip_lower("founder_age", 18))
         .withColumn("start_age", fx.start_age()))
    levels = encode.fit_levels(d, ["founder_gender", "education_background", "personal_status"], include_null=False)
    named = [(c, c) for c in NUMERIC_COLUMNS] + [("start_age", "start_age")]
    named += [(_scale_a(c), c) for c in FOUR_RATINGS]
    named += [(_stage(), "startup_stage")]
    named += [(fx.yes_no(c), c) for c in ["working_overtime", "remote_operations"]]
    return Encoding(d, named, encode.dummies(levels)).scaled(TRAINING)


def _log_base(train: DataFrame, test: DataFrame, unknown_fill: bool) -> DataFrame:
    both = clean.tag_train_test(train, test).drop("founder_visibility", "innovation_support")
    med = clean.exact_medians(both, ["monthly_revenue_generated", "years_since_founding"])
    mode = clean.modes(both, ["num_dependents"])
    fills = {**med, **mode}
    if unknown_fill:
        fills.update({"work_life_balance_rating": "Unknown", "venture_satisfaction": "Unknown"})
    return clean.fill_values(both, fills)


LOG_DUMMIES = ["founder_gender", "education_background", "personal_status", "founder_role",
               "team_size_category", "leadership_scope"]


def log_features(train: DataFrame, test: DataFrame) -> Encoding:
    """Fills, scale B ratings, stage, binaries defaulting to 0, log revenue, dummies, scale on train."""
    d = _log_base(train, test, unknown_fill=False)
    d = d.withColumn("monthly_revenue_generated", fx.log1p_safe("monthly_revenue_generated"))
    levels = encode.fit_levels(d, LOG_DUMMIES, include_null=False)
    named = [(c, c) for c in NUMERIC_COLUMNS]
    named += [(_scale_b(c), c) for c in FOUR_RATINGS]
    named += [(_stage(), "startup_stage")]
    named += [(fx.yes_no(c, 0), c) for c in ["working_overtime", "remote_operations"]]
    return Encoding(d, named, encode.dummies(levels)).scaled(TRAINING)


def interaction_features(train: DataFrame, test: DataFrame) -> Encoding:
    """The log recipe's fills and dummies, raw revenue, plus start age, revenue efficiency,
    satisfaction score and burnout index; scaled on train."""
    d = _log_base(train, test, unknown_fill=True)
    levels = encode.fit_levels(d, LOG_DUMMIES, include_null=False)
    sat_score = _scale_b("venture_satisfaction").cast("double")
    named = [(c, c) for c in NUMERIC_COLUMNS]
    named += [(_scale_b(c), c) for c in FOUR_RATINGS]
    named += [(_stage(), "startup_stage")]
    named += [(fx.yes_no(c), c) for c in ["working_overtime", "remote_operations"]]
    named += [(fx.revenue_efficiency(), "revenue_efficiency"), (fx.start_age(), "prior_experience"),
              (sat_score, "satisfaction_score"),
              (F.try_divide(fx.yes_no("working_overtime").cast("double"), sat_score + 1), "burnout_index")]
    return Encoding(d, named, encode.dummies(levels)).scaled(TRAINING)
