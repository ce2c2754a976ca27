"""Holdout splits and cross-validation folds of the labelled founders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainlab.operators.labels import founder_labels
from retainlab.operators.split import stratified_folds as _folds
from retainlab.operators.split import stratified_split as _split
from retainlab.sources.founders import ID, read_founders, table_path


def labelled_units(spark: SparkSession, folder: str) -> DataFrame:
    """(founder_id, y) for each founder with a labelled row, from its latest such row."""
    return founder_labels(read_founders(spark, table_path(folder, "founder_train")))


def stratified_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """80/20 class-stratified split of the labelled founders."""
    return _split(labelled_units(spark, folder), "y", ID, 0.2, seed).select(ID, "y", "holdout")


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k class-balanced shuffled folds of the labelled founders."""
    return _folds(labelled_units(spark, folder), "y", ID, k, seed).select(ID, "y", "fold")
