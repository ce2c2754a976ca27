"""Jobs over the hard labels earlier model runs wrote: votes, side-by-side view, template fill."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.operators import labels
from retainlab.session import work_path
from retainlab.sources.founders import (ID, LABEL, LABELS_FILE_SCHEMA, read_label_files, read_model_predictions, read_raw,
                                        table_path, write_labels)

log = logging.getLogger(__name__)


def _votes(spark: SparkSession, folder: str) -> DataFrame:
    return labels.model_votes(read_model_predictions(spark, table_path(folder, "model_predictions")))


def majority_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Per founder: votes, 'Left' votes and the majority label (a tie gives 'Stayed')."""
    return labels.majority_vote(_votes(spark, folder))


def align_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every model's vote per founder side by side, with completeness and repeat flags."""
    return labels.align_votes(_votes(spark, folder))


def _template(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, table_path(folder, "submission_template"), LABELS_FILE_SCHEMA)


def attach_prediction_ids(spark: SparkSession, folder: str, model: str = "gradient_boosting") -> DataFrame:
    """The submission template filled with one model's labels by founder id."""
    v = _votes(spark, folder).where((F.col("model") == model) & F.col("vote").isNotNull())
    lab = v.select(ID, F.when(F.col("vote") == 1, "Left").otherwise("Stayed").alias(LABEL))
    return labels.attach_labels(_template(spark, folder), lab)


def prediction_vote_job(spark: SparkSession, folder: str, out: str | None = None,
                        models=tuple(labels.VOTE_MODELS)) -> DataFrame:
    """Vote the four models' labels per founder, fill the template and write the ensemble file.

    A model without rows is skipped with a warning; if no model has rows the job
    fails. The file is written as CSV with a header, replacing earlier output.
    """
    preds = read_model_predictions(spark, table_path(folder, "model_predictions")).where(
        F.col("model").isin(*models))
    present = {r["model"] for r in preds.select("model").distinct().collect()}
    for m in models:
        if m not in present:
            log.warning("model %s has no label rows; it is skipped", m)
    if not present:
        raise ValueError("no model label rows to vote on")
    vote = labels.majority_vote(labels.model_votes(preds)).select(ID, LABEL)
    result = labels.attach_labels(_template(spark, folder), vote, keep_template=True)
    path = out or work_path(spark, "prediction_vote_job", "ensemble_labels")
    write_labels(result, path)
    return spark.read.schema(LABELS_FILE_SCHEMA).option("header", True).csv(path)


def vote_label_files(spark: SparkSession, paths: dict[str, str], out: str) -> DataFrame:
    """Vote the label files at ``paths`` (by model, in order) and write the ensemble's labels file to ``out``.

    The first file present is the template: founders found only in later files are left out. ``n_files``
    counts the files that name a founder and ``n_left`` those that say 'Left'; a tie gives 'Stayed'. A model
    counts once, however often its file repeats a line.
    """
    found, models = read_label_files(spark, paths)
    votes = found.groupBy(ID).agg(
        F.size(F.collect_set("model")).alias("n_files"), F.size(F.collect_set(F.when(F.col(LABEL) == "Left", F.col("model")))).alias("n_left"),
        F.max(F.col("model") == models[0]).alias("listed"))
    result = votes.where("listed").select(ID, "n_files", "n_left", F.when(F.col("n_left") > F.col("n_files") - F.col("n_left"), "Left").otherwise("Stayed").alias(LABEL))
    write_labels(result, out)
    return result


def label_file_check_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check every model's written labels against the expected layout: one row per model with its fault counts,
    and ``accepted`` where there are none.

    Writes ``faults`` (model, founder_id, kind) and ``models`` (the result) below ``out``, replacing earlier ones.
    """
    out = (out or work_path(spark, "label_file_check_job")).rstrip("/")
    preds = read_model_predictions(spark, table_path(folder, "model_predictions"))
    founders = work_path(spark, "label_file_check_job", "founders", uuid.uuid4().hex)
    labels.label_faults(preds, _template(spark, folder)).write.parquet(founders)
    checked = spark.read.parquet(founders)
    checked.select("model", ID, F.explode("faults").alias("kind")).write.mode("overwrite").parquet(f"{out}/faults")
    counts = {f"n_{kind}": F.count_if(F.array_contains("faults", kind)) for kind in ("missing", "unknown", "repeated", "conflicting")}
    models = checked.groupBy("model").agg(F.sum("lines").alias("n_lines"), *[n.alias(c) for c, n in counts.items()], F.sum("malformed").alias("n_malformed"))
    faults = sum((F.col(c) for c in [*counts, "n_malformed"]), F.lit(0))
    models.withColumn("accepted", faults == 0).write.mode("overwrite").parquet(f"{out}/models")
    return spark.read.parquet(f"{out}/models")
