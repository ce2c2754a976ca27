"""Model fitting queries on the labelled founders.

The unit is a founder: its latest labelled row, with the label 1 for 'Left'.
Features are the shared recipe, fitted on every training row. The feature
matrix is cached once per query; each fit is a distributed MLlib job.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.operators import metrics, tuning
from retainlab.operators.labels import latest_labelled
from retainlab.operators.models import PRESETS, GaussianNB, Spec, assemble, feature_importances, \
    training_curve
from retainlab.operators.split import stratified_folds, stratified_split
from retainlab.plans import recipes
from retainlab.functions.scales import label_code
from retainlab.sources.founders import ID, LABEL, TIME, read_founders, table_path

# Rows per task of a cached feature matrix: a tree level over fewer rows costs less than starting its task.
MATRIX_PARTITION_ROWS = 30_000
# A forest grows all its trees at once, so its tasks are worth starting for fewer rows while cores are idle.
FOREST_PARTITION_ROWS = 3_000


@dataclass
class Matrix:
    """Cached labelled units, one row per founder: its id, ``y``, a 0/1 ``label`` and the ``features`` vector.

    ``feature_cols`` names the places of the vector in order.
    """

    df: DataFrame
    feature_cols: list[str]
    feature_names: list[str]
    state: recipes.StandardState | None = None

    def folds(self, k: int, seed: int = 42) -> DataFrame:
        """The matrix with a ``fold`` from 0 to k - 1, drawn from ids and labels alone: no feature is moved or cached again."""
        drawn = stratified_folds(self.df.select(ID, "y"), "y", ID, k, seed).select(ID, "fold")
        parts = self.df.rdd.getNumPartitions()
        return self.df.join(drawn.repartition(parts, ID).sortWithinPartitions(ID).cache(), ID)

    def split(self, seed: int = 42) -> tuple[DataFrame, DataFrame]:
        s = stratified_split(self.df, "y", ID, 0.2, seed).cache()
        return s.where(~F.col("holdout")).drop("holdout"), s.where(F.col("holdout")).drop("holdout")


def matrix_tasks(df: DataFrame, forest: bool = False) -> int:
    """Into how many tasks a matrix of as many rows as ``df`` is dealt."""
    n = df.count()
    tasks = max(1, math.ceil(n / MATRIX_PARTITION_ROWS))
    if forest:
        cores = df.sparkSession.sparkContext.defaultParallelism
        tasks = max(tasks, min(cores, math.ceil(n / FOREST_PARTITION_ROWS)))
    return tasks


def cache_matrix(df: DataFrame, forest: bool = False) -> DataFrame:
    """Cache a feature matrix in partitions of about ``MATRIX_PARTITION_ROWS`` rows, in the order of founder ids:
    row and column draws follow the order of rows, so equal input gives equal models."""
    out = df.repartition(matrix_tasks(df, forest), ID).sortWithinPartitions(ID).cache()
    out.count()
    return out


def latest_units(train: DataFrame, forest: bool = False) -> DataFrame:
    """Latest labelled row per founder, dealt out by founder as a matrix of these rows is."""
    labelled = train.where(label_code(LABEL).isNotNull())
    return latest_labelled(labelled.repartition(matrix_tasks(labelled.select(ID), forest), ID))


def standard_matrix(spark: SparkSession, folder: str, forest: bool = False) -> Matrix:
    """Latest labelled row per founder encoded with the shared recipe fitted on all training rows.

    Records are dealt out by founder once; each founder's row is then chosen, encoded and cached where it lies.
    """
    train = read_founders(spark, table_path(folder, "founder_train"))
    state = recipes.fit_standard(train)
    wide, feats = recipes.apply_standard(state, latest_units(train, forest))
    df = assemble(wide, feats.columns).select(ID, F.col("y").cast("int").alias("y"), F.col("y").cast("double").alias("label"), "features")
    df = df.sortWithinPartitions(ID).cache()
    df.count()
    return Matrix(df, list(feats.columns), list(feats.names), state)


def holdout_scores(spec: Spec, m: Matrix, seed: int = 42) -> DataFrame:
    """Fit on the 80% part of the stratified split and score the 20% holdout: (founder_id, y, score)."""
    fit, hold = m.split(seed)
    return tuning.fit_and_score(spec, fit, hold, m.feature_cols, seed)


def logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression (C = 1) fitted on all founders; each founder's fitted probability."""
    m = standard_matrix(spark, folder)
    return tuning.fit_and_score(PRESETS["logistic"], m.df, m.df, m.feature_cols)


def random_forest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest (square-root feature share, bootstrap rows) scored on the holdout."""
    return holdout_scores(PRESETS["random_forest"], standard_matrix(spark, folder, forest=True))


def gradient_boosting_model(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees (200 trees, rate 0.1, depth 3 preset) scored on the holdout."""
    return holdout_scores(PRESETS["gradient_boosting"], standard_matrix(spark, folder))


def leafwise_boosting_model(spark: SparkSession, folder: str) -> DataFrame:
    """The leaf-wise booster preset (depth-limited substitute) scored on the holdout."""
    return holdout_scores(PRESETS["leafwise"], standard_matrix(spark, folder))


def depthwise_boosting_model(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-wise booster preset (depth 7, 80% row and column shares) scored on the holdout."""
    return holdout_scores(PRESETS["depthwise"], standard_matrix(spark, folder))


def symmetric_boosting_model(spark: SparkSession, folder: str) -> DataFrame:
    """The symmetric-tree booster preset (depth 6, ordinary trees as substitute) scored on the holdout."""
    return holdout_scores(PRESETS["symmetric"], standard_matrix(spark, folder))


def mlp_model(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-forward network, one hidden layer of 128 (sigmoid units, L-BFGS), scored on the holdout."""
    return holdout_scores(PRESETS["mlp"], standard_matrix(spark, folder))


def kernel_svm_model(spark: SparkSession, folder: str) -> DataFrame:
    """RBF-kernel SVM by random Fourier features and a linear SVM; holdout hard labels."""
    s = holdout_scores(PRESETS["svm"], standard_matrix(spark, folder))
    return s.select(ID, "y", F.col("score").cast("int").alias("pred"))


NB_FEATURES = ["founder_age", "years_with_startup", "funding_rounds_led", "distance_from_investor_hub"]


def gaussian_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Class priors, means and smoothed variances of four numeric columns."""
    train = read_founders(spark, table_path(folder, "founder_train"))
    df = train.withColumn("y", label_code(LABEL))
    nb = GaussianNB.fit(df, NB_FEATURES, "y", 1e-9)
    return spark.createDataFrame(nb.table, "y int, feature string, prior double, mean double, variance double, "
                                           "n bigint").select("y", "feature", "prior", "mean", "variance", "n")


def oof_scores(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Out-of-fold logistic probabilities: each founder scored by the model that did not see its fold."""
    m = standard_matrix(spark, folder)
    s = tuning.oof_scores(PRESETS["logistic"], m.folds(k, seed), m.feature_cols, k, seed)
    m.df.unpersist()  # the scores are cached, the features are no longer needed
    return s.select(ID, "y", F.col("fold").cast("int"), "score")


def boosting_training_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Training log loss after each iteration of the symmetric booster fitted on all founders."""
    m = standard_matrix(spark, folder)
    model = tuning.fit_model(PRESETS["symmetric"], m.df, len(m.feature_cols))
    curve = training_curve(model, m.df)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(curve)], "iter int, logloss double")


def top_features(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten features with the highest impurity importance in the forest fitted on all founders."""
    m = standard_matrix(spark, folder, forest=True)
    model = tuning.fit_model(PRESETS["random_forest"], m.df, len(m.feature_cols))
    ranked = feature_importances(model, m.feature_names)[:k]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def latest_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per test founder: its latest recorded row (rows sharing an id are copies)."""
    test = read_founders(spark, table_path(folder, "founder_test"), labelled=False)
    rest = [c for c in test.columns if c not in (ID, TIME)]
    best = test.groupBy(ID).agg(F.max(F.struct(TIME, *rest)).alias("__r"))
    return best.select(ID, *[F.col(f"__r.{c}").alias(c) for c in [TIME, *rest]])


def auc_of(scores: DataFrame) -> float | None:
    return metrics.roc_auc(scores, "y", ["score"]).collect()[0]["auc"]

