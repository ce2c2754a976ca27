"""Profiling reports over the founder tables in a folder of Parquet tables.

Each function takes a Spark session and the folder that holds the tables and
returns a DataFrame; nothing is collected except bucket boundaries and a few
scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.operators import distribution as dist
from retainlab.operators import profile as prof
from retainlab.operators.labels import encode_label
from retainlab.sources.founders import (FOUNDER_TRAIN_SCHEMA, ID, LABEL, NUMERIC_COLUMNS, STRING_COLUMNS,
                                        read_founders, read_raw, table_path)


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return read_founders(spark, table_path(folder, "founder_train"))


def label_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per string-column level and retention class (the count-plot numbers)."""
    return prof.label_crosstab(_train(spark, folder), STRING_COLUMNS, LABEL).select(
        "column_name", "level", LABEL, F.col("n").cast("long"))


def class_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Retention class shares within each level of every string column."""
    return prof.class_rates(_train(spark, folder), STRING_COLUMNS, LABEL).select(
        "column_name", "level", LABEL, F.col("n").cast("long"), "share")


def chi_square_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square of every string column against the label text."""
    return prof.chi_square(_train(spark, folder), STRING_COLUMNS, LABEL)


def cramers_v_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """String columns ranked by bias-corrected Cramér's V against the label, with a 0.05 noise line."""
    return prof.cramers_v(_train(spark, folder), STRING_COLUMNS, LABEL)


def data_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: type, null counts and share, exact distinct count; table rows and repeats."""
    return prof.data_health_report(_train(spark, folder))


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns with missing values, most first."""
    return prof.missing_report(_train(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats of stored rows, and founder ids found on several distinct rows."""
    raw = read_raw(spark, table_path(folder, "founder_train"), FOUNDER_TRAIN_SCHEMA)
    return prof.duplicate_count(raw, ID)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each label value among labelled rows."""
    return prof.class_balance(_train(spark, folder), LABEL).select(LABEL, F.col("n").cast("long"), "percent")


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of each numeric column."""
    return prof.numeric_summary(_train(spark, folder), NUMERIC_COLUMNS)


def skew_kurtosis(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of each numeric column."""
    return prof.skew_kurtosis(_train(spark, folder), NUMERIC_COLUMNS)


def transform_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Transform advice per numeric column from its skewness."""
    return prof.transform_advice(_train(spark, folder), NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric columns."""
    return prof.correlation_matrix(_train(spark, folder), NUMERIC_COLUMNS)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent values of each string column, label included."""
    return prof.top_categories(_train(spark, folder), [*STRING_COLUMNS, LABEL], k=5)


def select_low_cardinality_columns(spark: SparkSession, folder: str) -> DataFrame:
    """String columns with fewer than 20 distinct values."""
    return prof.low_cardinality_columns(_train(spark, folder), STRING_COLUMNS, 20)


def retention_by_startup(spark: SparkSession, folder: str) -> DataFrame:
    """Leaving rate of every startup, ranked."""
    df = encode_label(_train(spark, folder))
    return prof.group_rates(df, "startup_id")


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ distinct-count estimates of every training column."""
    return prof.cardinality(_train(spark, folder), approx=True, rsd=0.01).select(
        "column_name", F.col("n_distinct").alias("n_distinct_approx"))


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of each numeric column from a bounded-memory quantile sketch."""
    return prof.approx_quantiles(_train(spark, folder), NUMERIC_COLUMNS, rank_error=0.001).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))


def histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Sturges histograms of the numeric columns."""
    return dist.histograms(_train(spark, folder), NUMERIC_COLUMNS)


def density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue density per satisfaction level and class (the violin plot numbers)."""
    df = encode_label(_train(spark, folder)).where(F.col("y").isNotNull())
    return dist.density_curves(df, "monthly_revenue_generated", ["venture_satisfaction", "y"]).select(
        "venture_satisfaction", F.col("y").cast("int"), "j", "x", "density")


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers per numeric column and class."""
    df = encode_label(_train(spark, folder)).withColumn("y_value", F.col("y"))
    out = dist.box_stats(df, [*NUMERIC_COLUMNS, "y_value"], by="y")
    return out.withColumn("column_name", F.when(F.col("column_name") == "y_value", F.lit("y"))
                          .otherwise(F.col("column_name")))


def qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q points of monthly revenue with the least-squares line."""
    return dist.qq_points(_train(spark, folder), "monthly_revenue_generated", tiebreak=[ID])


def pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """10 x 10 joint counts of every numeric column pair per class."""
    df = encode_label(_train(spark, folder))
    return dist.pair_density(df, NUMERIC_COLUMNS, by="y")
