"""Cleaning and feature tables over the founder tables in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.functions import features as fx
from retainlab.functions.scales import RATING_A, RATING_A_DEFAULT, RATING_B, RATING_B_DEFAULT, label_code, lookup
from retainlab.operators import clean, encode
from retainlab.operators.encode import Encoding
from retainlab.plans import recipes
from retainlab.sources.founders import (FOUNDER_TEST_SCHEMA, FOUNDER_TRAIN_SCHEMA, ID, LABEL, NOMINAL_COLUMNS,
                                        NUMERIC_COLUMNS, TIME, read_founders, read_model_predictions, read_raw,
                                        table_path)

LONG_KEYS = ["is_train", ID, TIME]
LONG_COLUMNS = ["is_train", ID, TIME, "feature", "value"]


def _train(spark, folder):
    return read_founders(spark, table_path(folder, "founder_train"))


def _test(spark, folder):
    return read_founders(spark, table_path(folder, "founder_test"), labelled=False)


def _raw_train(spark, folder):
    return read_raw(spark, table_path(folder, "founder_train"), FOUNDER_TRAIN_SCHEMA)


def _both(spark, folder) -> DataFrame:
    """Cleaned train and test rows stacked by name with ``is_train`` (test label null)."""
    train = _train(spark, folder).withColumn("is_train", F.lit(1))
    test = _test(spark, folder).withColumn(LABEL, F.lit(None).cast("string")).withColumn("is_train", F.lit(0))
    return train.unionByName(test.select(*train.columns))


def _long(encoded: Encoding) -> DataFrame:
    return encoded.long(LONG_KEYS).select(F.col("is_train").cast("int"), ID, TIME, "feature", "value")


def read_founders_query(spark: SparkSession, folder: str) -> DataFrame:
    """Training founders with the explicit schema, missing tokens and NaN as null."""
    return _train(spark, folder)


def filter_valid_founders(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with a plausible age (18+) and joining age (16+)."""
    return clean.filter_valid(_raw_train(spark, folder))


def dedupe_founders(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with exact repeats collapsed."""
    return clean.dedupe(_raw_train(spark, folder))


MEDIAN_COLUMNS = ["years_since_founding", "monthly_revenue_generated", "num_dependents"]


def impute_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Founding years, revenue and dependents with nulls and NaN filled by exact medians."""
    df = _raw_train(spark, folder).select(ID, *MEDIAN_COLUMNS)
    return clean.impute_median(df, MEDIAN_COLUMNS)


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """As ``impute_medians`` with sketch medians (rank error 0.1%) for very large tables."""
    df = _raw_train(spark, folder).select(ID, *MEDIAN_COLUMNS)
    return clean.fill_values(df, clean.approx_medians(df, MEDIAN_COLUMNS, rank_error=0.001))


def impute_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Team size and dependents with nulls filled by the most frequent value."""
    df = _train(spark, folder).select(ID, "team_size_category", "num_dependents")
    return clean.impute_mode(df, ["team_size_category", "num_dependents"])


def tag_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test rows stacked by name with a train flag."""
    train = _raw_train(spark, folder)
    test = read_raw(spark, table_path(folder, "founder_test"), FOUNDER_TEST_SCHEMA)
    return clean.tag_train_test(train, test).withColumn("is_train", F.col("is_train").cast("int"))


def load_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Written model labels with 0/1 codes, one row per written row; empty input is an error."""
    preds = read_model_predictions(spark, table_path(folder, "model_predictions"))
    if not preds.take(1):
        raise ValueError("model_predictions has no rows")
    return preds.select("model", ID, label_code(LABEL).alias("label"), "written_at")


def derived_features(spark: SparkSession, folder: str) -> DataFrame:
    """Founding age, tenure ratio and overtime unhappiness of every training row."""
    d = recipes.with_derived(_train(spark, folder))
    return d.select(ID, TIME, *recipes.DERIVED)


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Start age, revenue efficiency, satisfaction score and burnout index of every training row."""
    df = _train(spark, folder)
    med = clean.exact_medians(df, ["monthly_revenue_generated", "years_since_founding"])
    filled = clean.fill_values(df, med)
    return filled.select(ID, TIME, fx.start_age().alias("start_age"),
                         fx.revenue_efficiency().alias("revenue_efficiency"),
                         fx.satisfaction_score().alias("satisfaction_score"),
                         fx.burnout_index().alias("burnout_index"))


SCORED_RATINGS = {"wlb": "work_life_balance_rating", "sat": "venture_satisfaction",
                  "perf": "startup_performance_rating", "rep": "startup_reputation"}


def rating_scale_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings on scales A and B, stage codes and the overtime answer of every training row."""
    df = _train(spark, folder)
    a = [lookup(F.coalesce(F.col(c), F.lit("Unknown")), RATING_A, RATING_A_DEFAULT).cast("int").alias(f"a_{k}")
         for k, c in SCORED_RATINGS.items()]
    b = [lookup(F.coalesce(F.col(c), F.lit("Unknown")), RATING_B, RATING_B_DEFAULT).cast("int").alias(f"b_{k}")
         for k, c in SCORED_RATINGS.items()]
    return df.select(ID, TIME, *a, *b, recipes._stage().cast("int").alias("stage"),
                     fx.yes_no("working_overtime").alias("overtime"))


def ordinal_encode_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The five ratings as positions in their fixed level lists."""
    df = _train(spark, folder)
    return df.select(ID, TIME, *[e.cast("int").alias(c) for c, e in encode.ordinal_codes().items()])


def one_hot_nominals(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot indicators of the ten nominal columns, levels learned on training rows."""
    both = _both(spark, folder)
    levels = encode.fit_levels(_train(spark, folder), NOMINAL_COLUMNS, include_null=True)
    return _long(Encoding(both, [], encode.one_hot(levels)))


DUMMY_COLUMNS = ["founder_gender", "founder_role", "education_background", "personal_status",
                 "team_size_category"]


def dummy_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Drop-first dummies of five nominal columns, levels from both tables."""
    both = _both(spark, folder)
    levels = encode.fit_levels(both, DUMMY_COLUMNS, include_null=False)
    return _long(Encoding(both, [], encode.dummies(levels)))


def standardize_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """The seven numerics centred and scaled by training means and population deviations."""
    both = _both(spark, folder)
    stats = encode.fit_scaler(_train(spark, folder), NUMERIC_COLUMNS)
    return _long(Encoding(both, [(encode.scale_expr(c, *stats[c]), c) for c in NUMERIC_COLUMNS]))


def standard_features(spark: SparkSession, folder: str) -> DataFrame:
    """The shared recipe fitted on training rows and applied to both tables."""
    train = _train(spark, folder)
    state = recipes.fit_standard(train)
    return _long(recipes.encode_standard(state, _both(spark, folder)))


def _tagged(spark, folder):
    return _train(spark, folder), _test(spark, folder)


def clipped_features(spark: SparkSession, folder: str) -> DataFrame:
    """The clipping recipe over both tables, long form."""
    return _long(recipes.clipped_features(*_tagged(spark, folder)))


def pruned_features(spark: SparkSession, folder: str) -> DataFrame:
    """The pruned recipe over both tables, long form."""
    return _long(recipes.pruned_features(*_tagged(spark, folder)))


def log_features(spark: SparkSession, folder: str) -> DataFrame:
    """The log-revenue recipe over both tables, long form."""
    return _long(recipes.log_features(*_tagged(spark, folder)))


def interaction_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction recipe over both tables, long form."""
    return _long(recipes.interaction_features(*_tagged(spark, folder)))

