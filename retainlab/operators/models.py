"""Classifiers as ``pyspark.ml`` estimators, scoring helpers, naive Bayes and kernel SVM.

Every learner trains on Spark and never collects the table. Boosters share the
gradient-boosted trees of ``trees``: the leaf-wise, depth-wise and symmetric presets
are documented substitutes that keep tree count, rate, depth, row and column
shares and raise an error for a setting that these trees cannot honour (L1/L2 on leaves, leaf-wise growth beyond the depth limit).

A fit uses exactly the trees, rate, depth and iterations that its ``Spec`` names.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LinearSVC, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.operators.trees import BinnedForest, BoostedTrees

DEPTH_CAP = 30  # MLlib's largest tree depth, standing in for "unlimited"


@dataclass(frozen=True)
class Spec:
    """A classifier family and its settings; ``build`` makes the MLlib estimator."""

    family: str
    params: dict = field(default_factory=dict)

    def with_params(self, **kw) -> "Spec":
        return replace(self, params={**self.params, **kw})

    def describe(self) -> str:
        return ", ".join(f"{k}={v}" for k, v in sorted(self.params.items()))


# Settings of each classifier, fitted as they stand.
PRESETS = {
    "logistic": Spec("logistic", {"C": 1.0, "max_iter": 1000}),
    "random_forest": Spec("random_forest", {"trees": 200, "depth": 10, "min_leaf": 1}),
    "random_forest_stack": Spec("random_forest", {"trees": 300, "depth": None, "min_leaf": 1}),
    "gradient_boosting": Spec("gradient_boosting", {"trees": 200, "rate": 0.1, "depth": 3, "subsample": 1.0}),
    "gradient_boosting_stack": Spec("gradient_boosting", {"trees": 300, "rate": 0.05, "depth": 4, "subsample": 1.0}),
    "leafwise": Spec("leafwise", {"trees": 1000, "rate": 0.05, "leaves": 31, "min_leaf": 20, "colsample": 0.8}),
    "depthwise": Spec("depthwise", {"trees": 1000, "rate": 0.05, "depth": 7, "subsample": 0.8, "colsample": 0.8}),
    "symmetric": Spec("symmetric", {"trees": 1000, "rate": 0.05, "depth": 6}),
    "mlp": Spec("mlp", {"hidden": (128,), "max_iter": 100}),
    "svm": Spec("svm", {"C": 1.0, "components": 300}),
    "naive_bayes": Spec("naive_bayes", {"var_smoothing": 1e-9}),
}

# Settings the learners cannot honour; a non-default value raises an error.
UNSUPPORTED = {"l1": 0.0, "l2": 0.0, "l2_leaf": None, "min_split": None}


def _check(spec: Spec) -> None:
    for k, default in UNSUPPORTED.items():
        if k in spec.params and spec.params[k] not in (default, 0, None):
            raise ValueError(f"{spec.family}: setting {k}={spec.params[k]} has no counterpart in this learner")


def _depth_for_leaves(leaves: int) -> int:
    """Deepest full binary tree with at most ``leaves`` leaves."""
    return max(1, int(math.floor(math.log2(leaves))))


def _share(x: float) -> str:
    return "all" if x >= 1.0 else str(float(x))


def build(spec: Spec, n_rows: int, n_features: int, seed: int = 42,
          features: str = "features", label: str = "label"):
    """The MLlib estimator for ``spec`` (``n_rows`` sets the L2 weight of C-parametrised models)."""
    _check(spec)
    p = spec.params
    common = {"featuresCol": features, "labelCol": label}
    if spec.family == "logistic":
        return LogisticRegression(regParam=1.0 / (p.get("C", 1.0) * max(1, n_rows)), elasticNetParam=0.0,
                                  standardization=False, maxIter=p.get("max_iter", 100), tol=1e-6,
                                  **common)
    if spec.family == "random_forest":
        depth = p.get("depth")
        return BinnedForest(numTrees=p.get("trees", 100), maxDepth=DEPTH_CAP if depth is None else depth,
                            minInstancesPerNode=p.get("min_leaf", 1), featureSubsetStrategy="sqrt",
                            bootstrap=True, seed=seed, **common)
    if spec.family in ("gradient_boosting", "leafwise", "depthwise", "symmetric"):
        if spec.family == "leafwise":
            depth = p.get("depth")
            leaf_depth = _depth_for_leaves(p.get("leaves", 31))
            depth = leaf_depth if depth is None else min(depth, leaf_depth)
        else:
            depth = p.get("depth", 3)
        return BoostedTrees(maxIter=p.get("trees", 100), stepSize=p.get("rate", 0.1), maxDepth=depth,
                            minInstancesPerNode=p.get("min_leaf", 1), subsamplingRate=p.get("subsample", 1.0),
                            featureSubsetStrategy=_share(p.get("colsample", 1.0)), lossType="logistic",
                            maxBins=64, seed=seed, **common)
    if spec.family == "mlp":
        layers = [n_features, *p.get("hidden", (128,)), 2]
        return MultilayerPerceptronClassifier(layers=layers, maxIter=p.get("max_iter", 200),
                                              stepSize=p.get("rate", 0.03), solver=p.get("solver", "l-bfgs"),
                                              seed=seed, **common)
    raise ValueError(f"no MLlib estimator for family {spec.family}")


# ---------------------------------------------------------------- matrices and scores

def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Add the feature vector (VectorAssembler picks dense or sparse storage)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def positive_probability(model: Model, df: DataFrame, out: str = "score") -> DataFrame:
    """``df`` with the model's probability of class 1."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).drop(
        "rawPrediction", "probability", "prediction")


def hard_prediction(model: Model, df: DataFrame, out: str = "pred") -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(out, F.col("prediction").cast("int")).drop("rawPrediction", "probability", "prediction")


def training_curve(model, df: DataFrame) -> list[float]:
    """Mean binary log loss (natural log) after each boosting iteration.

    MLlib's logistic loss is twice the usual log loss, so it is halved.
    """
    return [v / 2.0 for v in model.evaluateEachIteration(df)]


def feature_importances(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, impurity importance normalised to sum to 1), highest first, ties by name."""
    imp = model.featureImportances.toArray()
    return sorted(zip(names, [float(v) for v in imp]), key=lambda t: (-t[1], t[0]))


# ---------------------------------------------------------------- gaussian naive Bayes

@dataclass
class GaussianNB:
    """Class priors, per-class feature means and smoothed population variances."""

    table: list[dict]
    features: list[str]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], label: str = "y", var_smoothing: float = 1e-9
            ) -> "GaussianNB":
        feats = list(features)
        rows = df.where(F.col(label).isNotNull())
        for c in feats:
            rows = rows.where(F.col(c).isNotNull())
        overall = rows.agg(*[F.var_pop(c).alias(c) for c in feats]).collect()[0]
        eps = var_smoothing * max([overall[c] or 0.0 for c in feats] + [0.0])
        g = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"{c}__m") for c in feats],
                                    *[F.var_pop(c).alias(f"{c}__v") for c in feats]).collect()
        total = sum(r["n"] for r in g)
        table = [{"y": int(r[label]), "feature": c, "prior": r["n"] / total, "mean": r[f"{c}__m"],
                  "variance": r[f"{c}__v"] + eps, "n": int(r["n"])} for r in g for c in feats]
        return cls(table=table, features=feats)

    def score(self, df: DataFrame, out: str = "score") -> DataFrame:
        """Posterior probability of class 1 from the Gaussian log-likelihoods (a projection)."""
        def loglik(y: int):
            rows = [r for r in self.table if r["y"] == y]
            if not rows:
                return F.lit(-math.inf)
            total = F.lit(math.log(rows[0]["prior"]))
            for r in rows:
                x = F.col(r["feature"]).cast("double")
                total = total - F.lit(0.5 * math.log(2 * math.pi * r["variance"])) \
                    - (x - F.lit(r["mean"])) ** 2 / F.lit(2 * r["variance"])
            return total
        l1, l0 = loglik(1), loglik(0)
        return df.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1)))


# ---------------------------------------------------------------- RBF kernel SVM

@dataclass
class RandomFourierSVM:
    """RBF-kernel SVM approximated by random Fourier features (Rahimi and Recht, 2007).

    z(x) = sqrt(2/D) cos(W x + b) with W ~ N(0, 2 gamma) and b ~ U(0, 2 pi) makes
    z(a).z(b) approximate exp(-gamma |a - b|^2); a linear SVM on z (hinge loss,
    C-weighted as in the kernel SVM) then stands in for the kernel machine. The
    projection runs per Arrow batch with NumPy.
    """

    gamma: float
    weights: np.ndarray
    offsets: np.ndarray
    model: object = None

    @staticmethod
    def scale_gamma(df: DataFrame, cols: Sequence[str]) -> float:
        """gamma = 1 / (d x Var(X)) with the variance over every entry of the matrix."""
        cols = list(cols)
        s = F.lit(0.0)
        s2 = F.lit(0.0)
        for c in cols:
            s = s + F.col(c)
            s2 = s2 + F.col(c) * F.col(c)
        r = df.agg(F.sum(s).alias("s"), F.sum(s2).alias("s2"), F.count(F.lit(1)).alias("n")).collect()[0]
        m = r["n"] * len(cols)
        var = r["s2"] / m - (r["s"] / m) ** 2
        return 1.0 / (len(cols) * var) if var > 0 else 1.0

    @classmethod
    def create(cls, d: int, gamma: float, components: int = 300, seed: int = 42) -> "RandomFourierSVM":
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, components))
        b = rng.uniform(0.0, 2.0 * math.pi, size=components)
        return cls(gamma=gamma, weights=w, offsets=b)

    def project(self, df: DataFrame, cols: Sequence[str], keep: Sequence[str], out: str = "features") -> DataFrame:
        cols, keep = list(cols), list(keep)
        w, b = self.weights, self.offsets
        scale = math.sqrt(2.0 / w.shape[1])
        schema = ", ".join([f"`{k}` {t}" for k, t in df.select(*keep).dtypes] + ["__z array<double>"])

        def fn(batches):
            for pdf in batches:
                x = pdf[cols].to_numpy(dtype=float)
                z = scale * np.cos(x @ w + b)
                res = pdf[keep].copy()
                res["__z"] = list(z)
                yield res

        projected = df.select(*keep, *cols).mapInPandas(fn, schema)
        return projected.withColumn(out, array_to_vector("__z")).drop("__z")

    def fit(self, df: DataFrame, C: float = 1.0, label: str = "label", max_iter: int = 100) -> "RandomFourierSVM":
        n = df.count()
        self.model = LinearSVC(regParam=1.0 / (C * max(1, n)), maxIter=max_iter, labelCol=label).fit(df)
        return self

