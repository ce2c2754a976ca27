"""Founder tables: explicit schemas, readers that null missing tokens, label writers."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from retainlab.functions.tokens import normalise_missing

log = logging.getLogger(__name__)

ID = "founder_id"
LABEL = "retention_status"
TIME = "recorded_at"

NUMERIC_COLUMNS = [
    "founder_age", "years_with_startup", "years_since_founding", "monthly_revenue_generated",
    "funding_rounds_led", "distance_from_investor_hub", "num_dependents",
]
RATING_COLUMNS = [
    "work_life_balance_rating", "venture_satisfaction", "startup_performance_rating",
    "startup_reputation", "founder_visibility",
]
NOMINAL_COLUMNS = [
    "founder_gender", "founder_role", "working_overtime", "education_background", "personal_status",
    "startup_stage", "team_size_category", "remote_operations", "leadership_scope", "innovation_support",
]
# The fifteen string feature columns in table order.
STRING_COLUMNS = [
    "work_life_balance_rating", "venture_satisfaction", "startup_performance_rating", "startup_reputation",
    "founder_visibility", "founder_gender", "founder_role", "education_background", "personal_status",
    "startup_stage", "team_size_category", "working_overtime", "remote_operations", "leadership_scope",
    "innovation_support",
]
# Columns carried through feature recipes but never used as features.
CARRIED_COLUMNS = [ID, "startup_id", TIME, LABEL]

_L, _D, _S = LongType(), DoubleType(), StringType()
FOUNDER_TRAIN_SCHEMA = StructType([
    StructField(ID, _L), StructField("startup_id", _L),
    StructField("founder_age", _L), StructField("years_with_startup", _L),
    StructField("years_since_founding", _D), StructField("monthly_revenue_generated", _D),
    StructField("funding_rounds_led", _L), StructField("distance_from_investor_hub", _D),
    StructField("num_dependents", _D),
    *[StructField(c, _S) for c in STRING_COLUMNS],
    StructField(LABEL, _S), StructField(TIME, TimestampType()),
])
FOUNDER_TEST_SCHEMA = StructType([f for f in FOUNDER_TRAIN_SCHEMA.fields if f.name != LABEL])

MODEL_PREDICTIONS_SCHEMA = StructType([
    StructField("model", _S), StructField(ID, _L), StructField(LABEL, _S),
    StructField("written_at", TimestampType()),
])
LABELS_FILE_SCHEMA = StructType([StructField(ID, _L), StructField(LABEL, _S)])


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table read with an explicit schema and no cleaning."""
    return spark.read.schema(schema).parquet(path)


def read_founders(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Founder records with the explicit schema, missing tokens and NaN turned into nulls."""
    schema = FOUNDER_TRAIN_SCHEMA if labelled else FOUNDER_TEST_SCHEMA
    return normalise_missing(read_raw(spark, path, schema))


def read_founder_csv(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Founder records from CSV files with a header.

    Every field is read as text, missing tokens become null, and the text is then
    cast to the schema type with ``try_cast`` so a malformed number is null, not an error.
    """
    schema = FOUNDER_TRAIN_SCHEMA if labelled else FOUNDER_TEST_SCHEMA
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = spark.read.schema(text).option("header", True).option("nullValue", None).csv(path)
    cleaned = normalise_missing(raw)
    return cleaned.select(*[F.expr(f"try_cast(`{f.name}` as {f.dataType.simpleString()})").alias(f.name)
                            if not isinstance(f.dataType, StringType) else F.col(f.name)
                            for f in schema.fields])


def read_model_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The hard labels earlier model runs wrote, one row per written line, as stored."""
    return read_raw(spark, path, MODEL_PREDICTIONS_SCHEMA)


def read_label_files(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, list[str]]:
    """Label files (CSV with a header: founder_id, retention_status) tagged by model, and the models found.

    An absent file is skipped with a warning; if none exists the read fails.
    """
    frames = {}
    for model, path in paths.items():
        try:
            frame = spark.read.schema(LABELS_FILE_SCHEMA).option("header", True).csv(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("no label file of model %s at %s; it is skipped", model, path)
            continue
        frames[model] = frame.select(F.lit(model).alias("model"), ID, LABEL)
    if not frames:
        raise FileNotFoundError("no label file exists among: " + ", ".join(paths.values()))
    return reduce(DataFrame.unionByName, frames.values()), list(frames)


def write_labels(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write (founder_id, retention_status) as UTF-8 CSV with a header, replacing earlier output.

    The write is deterministic for deterministic input, so a rerun after a stop
    gives the same files. ``single_file`` sorts by id into one file (small outputs).
    """
    out = df.select(F.col(ID).cast("long").alias(ID), F.col(LABEL).cast("string").alias(LABEL))
    if single_file:
        out = out.orderBy(ID).coalesce(1)
    else:
        out = out.sortWithinPartitions(ID)
    out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    return path
