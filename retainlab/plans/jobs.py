"""Whole modelling jobs: fit, cross-validate, tune, ensemble, label test founders, write files.

Every job reads both founder tables with the explicit schema, nulls missing
tokens and NaN, fits encoders on training rows only and writes its label files
as CSV with a header under the shared work folder, replacing earlier output.
Inputs, folds and seeds are fixed, so a rerun after a stop writes the same files.
Reports (settings, fold scores, thresholds, confusion counts) are written as
JSON next to the labels and logged.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainlab.functions.scales import label_code
from retainlab.operators import clean, ensemble, metrics, profile, tuning
from retainlab.operators.labels import latest_labelled, majority_vote
from retainlab.operators.models import PRESETS, Spec, assemble, build, positive_probability, training_curve
from retainlab.operators.trees import TreeModel
from retainlab.operators.split import stratified_folds, stratified_split
from retainlab.plans import recipes
from retainlab.plans.modeling import Matrix, cache_matrix, latest_test_rows, \
    standard_matrix
from retainlab.session import work_path
from retainlab.sources.founders import ID, LABEL, LABELS_FILE_SCHEMA, read_founders, table_path, write_labels

log = logging.getLogger(__name__)

# Search spaces of the tuned models, without settings that MLlib can't honour (L1, L2, activation and rates of
# the L-BFGS network, minimum split size of the forest). Those are listed apart and reported as ignored.
LEAFWISE_SPACE = {"rate": [0.01, 0.03, 0.05, 0.1], "leaves": [20, 31, 50, 70], "depth": [None, 6, 8, 10],
                  "min_leaf": [10, 20, 50, 100], "subsample": [0.6, 0.8, 1.0], "colsample": [0.6, 0.8, 1.0]}
LEAFWISE_IGNORED = {"l1": [0, 0.1, 0.5, 1.0], "l2": [0, 0.1, 0.5, 1.0]}
MLP_SPACE = {"hidden": [(64,), (128,), (256,), (64, 32), (128, 64), (256, 128), (128, 128)]}
MLP_IGNORED = {"activation": ["relu", "tanh"], "alpha": [1e-5, 1e-4, 1e-3, 1e-2], "learning_rate_init": [1e-4, 3e-4, 1e-3, 3e-3, 1e-2]}
FOREST_GRID = {"trees": [100, 200], "depth": [10, 20, None], "min_split": [2, 5, 10], "min_leaf": [1, 2, 4]}
BOOSTING_SPACE = {"trees": [100, 200, 300], "rate": [0.01, 0.05, 0.1], "depth": [3, 4, 5],
                  "subsample": [0.8, 0.9, 1.0]}
SVM_SPACE = {"C": [0.1, 1.0, 10.0], "components": [200, 300]}
LOGISTIC_SPACE = {"C": [10 ** (-3 + 6 * i / 19) for i in range(20)]}
NB_SPACE = {"var_smoothing": [10 ** (-9 + 8 * i / 9) for i in range(10)]}
# Trees and iterations of the presets: searches compare boosters and networks of the size that is fitted afterwards.
BOOSTER_SIZE = {"trees": PRESETS["leafwise"].params["trees"]}
NETWORK_SIZE = {"max_iter": PRESETS["mlp"].params["max_iter"]}
# Trees of the boosters that random_search_boosting reports on.
SEARCH_TREES = 4
DEPTHWISE_SPACE = {"depth": [3, 5, 7], "rate": [0.01, 0.05, 0.1], "subsample": [0.7, 0.8, 1.0]}
SYMMETRIC_SPACE = {"depth": [4, 6, 8], "rate": [0.01, 0.05, 0.1]}


def _out(spark: SparkSession, job: str, out: str | None, *parts: str) -> str:
    return "/".join([out.rstrip("/"), *parts]) if out else work_path(spark, job, *parts)


def _write_report(spark: SparkSession, path: str, report: dict) -> None:
    log.info("report %s: %s", path, report)
    spark.createDataFrame([(json.dumps(report, sort_keys=True, default=str),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def _read_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LABELS_FILE_SCHEMA).option("header", True).csv(path)


def test_matrix(spark: SparkSession, folder: str, m: Matrix) -> DataFrame:
    """Latest row per test founder encoded with the training state of ``m``."""
    wide, feats = recipes.apply_standard(m.state, latest_test_rows(spark, folder))
    return assemble(wide, feats.columns).cache()


def _labels(scores: DataFrame, t: float) -> DataFrame:
    return scores.select(ID, metrics.apply_threshold("score", t).alias(LABEL))


def _fit_score(spec: Spec, fit: DataFrame, score: DataFrame, cols: Sequence[str],
               keep=(ID,)) -> DataFrame:
    return tuning.fit_and_score(spec, fit, score, cols, keep=list(keep))


def _threshold_report(oof: DataFrame) -> dict:
    best = metrics.best_f1_threshold(oof, "y", ["score"]).collect()[0]
    conf = metrics.confusion(oof, "y", ["score"], best["threshold"]).collect()[0]
    return {"threshold": best["threshold"], "oof_f1": best["f1"],
            "confusion": {k: conf[k] for k in ("tn", "fp", "fn", "tp")}}


# ---------------------------------------------------------------- single-booster jobs

def booster_job(spark: SparkSession, folder: str, spec: Spec, job: str, k: int = 5, seed: int = 42,
                out: str | None = None, report: dict | None = None) -> DataFrame:
    """Out-of-fold scores, the F1-best threshold, a refit on all founders and labels for the test founders."""
    m = standard_matrix(spark, folder)
    folded = stratified_folds(m.df, "y", ID, k, seed).cache()
    oof = tuning.oof_scores(spec, folded, m.feature_cols, k, seed)
    rep = {**(report or {}), **_threshold_report(oof), "settings": spec.describe()}
    test_scores = _fit_score(spec, m.df, test_matrix(spark, folder, m), m.feature_cols)
    path = _out(spark, job, out, "labels")
    write_labels(_labels(test_scores, rep["threshold"]), path)
    _write_report(spark, _out(spark, job, out, "report"), rep)
    return _read_labels(spark, path)


def leafwise_booster_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Leaf-wise booster preset: 5-fold OOF scores, F1 threshold, refit, test labels."""
    return booster_job(spark, folder, PRESETS["leafwise"], "leafwise_booster_job", out=out)


def symmetric_booster_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Symmetric booster preset as the leaf-wise job; the refit's training loss per iteration is recorded."""
    result = booster_job(spark, folder, PRESETS["symmetric"], "symmetric_booster_job", out=out)
    m = standard_matrix(spark, folder)
    model = tuning.fit_model(PRESETS["symmetric"], m.df, len(m.feature_cols))
    curve = training_curve(model, m.df)
    spark.createDataFrame([(i, float(v)) for i, v in enumerate(curve)], "iter int, logloss double") \
        .coalesce(1).write.mode("overwrite").option("header", True).csv(
            _out(spark, "symmetric_booster_job", out, "training_loss"))
    return result


def _setting_text(s: dict) -> str:
    return ", ".join(f"{k}={v}" for k, v in s.items())


def _leafwise_effective(s: dict) -> dict:
    e = dict(s)
    leaf_depth = max(1, len(bin(int(e.pop("leaves")))) - 3)
    e["depth"] = leaf_depth if e.get("depth") is None else min(e["depth"], leaf_depth)
    return e


def leafwise_search(m: Matrix, n_iter: int = 50, k: int = 5, seed: int = 42, metric: str = "auc",
                    trees: int = BOOSTER_SIZE["trees"]) -> list[tuple[dict, float]]:
    """Seeded random search of the leaf-wise space by mean k-fold score of boosters of ``trees`` trees."""
    folded = stratified_folds(m.df, "y", ID, k, seed).cache()
    settings = tuning.sample_settings(LEAFWISE_SPACE, n_iter, seed)
    return tuning.search("gradient_boosting", settings, folded, m.feature_cols, k, metric,
                         base={"trees": trees}, seed=seed, effective=_leafwise_effective)


def random_search_boosting(spark: SparkSession, folder: str, n_iter: int = 50, seed: int = 42) -> DataFrame:
    """Each tried leaf-wise booster setting with its mean 5-fold ROC AUC; the winner flagged."""
    m = standard_matrix(spark, folder)
    results = leafwise_search(m, n_iter, 5, seed, trees=SEARCH_TREES)
    best, _ = tuning.best_of(results)
    rows = [(_setting_text({"trees": SEARCH_TREES, **s}), float(v), s is best) for s, v in results]
    return spark.createDataFrame(rows, "setting string, mean_auc double, best boolean")


def tuned_leafwise_booster_job(spark: SparkSession, folder: str, out: str | None = None, n_iter: int = 50,
                               seed: int = 42) -> DataFrame:
    """Random search of the leaf-wise space by 5-fold AUC, then the booster job with the winner."""
    m = standard_matrix(spark, folder)
    best, score = tuning.best_of(leafwise_search(m, n_iter, 5, seed))
    spec = Spec("gradient_boosting", {**BOOSTER_SIZE, **_leafwise_effective(best)})
    return booster_job(spark, folder, spec, "tuned_leafwise_booster_job", out=out,
                       report={"best_setting": _setting_text(best), "mean_fold_auc": score,
                               "ignored_settings": LEAFWISE_IGNORED})


def mlp_search_job(spark: SparkSession, folder: str, out: str | None = None, n_iter: int = 30,
                   seed: int = 42) -> DataFrame:
    """Random search of network shapes by 5-fold AUC, OOF threshold, refit, test labels."""
    m = standard_matrix(spark, folder)
    folded = stratified_folds(m.df, "y", ID, 5, seed).cache()
    settings = tuning.sample_settings(MLP_SPACE, n_iter, seed)
    results = tuning.search("mlp", settings, folded, m.feature_cols, 5, "auc",
                            base=NETWORK_SIZE, seed=seed)
    best, score = tuning.best_of(results)
    spec = Spec("mlp", {**NETWORK_SIZE, **best})
    return booster_job(spark, folder, spec, "mlp_search_job", out=out,
                       report={"best_setting": _setting_text(best), "mean_fold_auc": score,
                               "ignored_settings": MLP_IGNORED})


# ---------------------------------------------------------------- three boosters

def three_booster_mean_job(spark: SparkSession, folder: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """OOF scores of three booster presets, their mean's F1 threshold, refits and labels by the mean."""
    m = standard_matrix(spark, folder)
    folded = stratified_folds(m.df, "y", ID, 5, seed).cache()
    test = test_matrix(spark, folder, m)
    names = ["leafwise", "depthwise", "symmetric"]
    oofs, tests, report = [], [], {}
    for name in names:
        oof = tuning.oof_scores(PRESETS[name], folded, m.feature_cols, 5, seed)
        oofs.append(oof.select(ID, "y", F.col("score").alias(name)))
        report[name] = _threshold_report(oof)
        ts = _fit_score(PRESETS[name], m.df, test, m.feature_cols).select(ID, F.col("score").alias(name))
        tests.append(ts.cache())
        write_labels(_labels(ts.withColumnRenamed(name, "score"), report[name]["threshold"]),
                     _out(spark, "three_booster_mean_job", out, f"labels_{name}"))
    joined = oofs[0].join(oofs[1].drop("y"), ID).join(oofs[2].drop("y"), ID)
    mean_oof = joined.select(ID, "y", ensemble.blend_mean(names).alias("score"))
    report["mean"] = _threshold_report(mean_oof)
    t = report["mean"]["threshold"]
    test_mean = tests[0].join(tests[1], ID).join(tests[2], ID).select(ID, ensemble.blend_mean(names).alias("score"))
    path = _out(spark, "three_booster_mean_job", out, "labels_mean")
    write_labels(_labels(test_mean, t), path)
    _write_report(spark, _out(spark, "three_booster_mean_job", out, "report"), report)
    return _read_labels(spark, path)


# ---------------------------------------------------------------- stacking

def interaction_matrices(spark: SparkSession, folder: str) -> tuple[Matrix, DataFrame]:
    """Interaction recipe over both tables: latest labelled row per training founder, latest test rows.

    Features that stay null after the recipe (an unlisted yes/no answer) are set
    to 0, the training mean after scaling, before the vectors are assembled.
    """
    train = read_founders(spark, table_path(folder, "founder_train"))
    test = read_founders(spark, table_path(folder, "founder_test"), labelled=False)
    wide, feats = recipes.as_columns(recipes.interaction_features(train, test))
    wide = wide.fillna(0.0, subset=feats.columns)
    units = latest_labelled(wide.where(F.col("is_train") == 1).drop("is_train"))
    tests = wide.where(F.col("is_train") == 0)
    rest = [c for c in tests.columns if c not in (ID, "recorded_at")]
    tests = tests.groupBy(ID).agg(F.max(F.struct("recorded_at", *rest)).alias("__r")).select(
        ID, *[F.col(f"__r.{c}").alias(c) for c in ["recorded_at", *rest]])
    m = Matrix(cache_matrix(assemble(units, feats.columns).withColumn("label", F.col("y").cast("double"))),
               feats.columns, feats.names)
    return m, assemble(tests, feats.columns).cache()


STACK_BASES = {"gradient_boosting": PRESETS["gradient_boosting_stack"], "random_forest": PRESETS["random_forest_stack"],
               "neural_network": PRESETS["mlp"]}


def stack_fit_predict(fit: DataFrame, score: DataFrame, cols: Sequence[str], seed: int = 42,
                      k: int = 3) -> tuple[DataFrame, DataFrame]:
    """Bases' k-fold OOF probabilities on ``fit``, a logistic meta-model on them, refitted bases on ``score``.

    Returns (per-founder base OOF probabilities, meta scores of ``score`` rows).
    """
    folded = stratified_folds(fit, "y", ID, k, seed).cache()
    oofs, scored = [], []
    for name, spec in STACK_BASES.items():
        o = tuning.oof_scores(spec, folded, cols, k, seed).select(ID, "y", F.col("score").alias(name))
        oofs.append(o)
        keep = [c for c in (ID, "y") if c in score.columns]
        s = tuning.fit_and_score(spec, fit, score, cols, seed, keep=keep)
        scored.append(s.select(*keep, F.col("score").alias(name)).cache())
    names = list(STACK_BASES)
    base_oof = oofs[0].join(oofs[1].drop("y"), ID).join(oofs[2].drop("y"), ID).cache()
    meta_train = assemble(base_oof, names, "meta").withColumn("label", F.col("y").cast("double"))
    meta = build(PRESETS["logistic"], base_oof.count(), len(names), seed,
                 features="meta").fit(meta_train)
    keep = [c for c in (ID, "y") if c in score.columns]
    base_scores = scored[0].join(scored[1].drop("y") if "y" in scored[1].columns else scored[1], ID) \
        .join(scored[2].drop("y") if "y" in scored[2].columns else scored[2], ID)
    meta_in = assemble(base_scores, names, "meta")
    out = positive_probability(meta, meta_in).select(*keep, "score", *names)
    return base_oof, out


def stacked_model(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Stacked boosting, forest and network with a logistic meta-model, scored on the holdout."""
    m, _ = interaction_matrices(spark, folder)
    fit, hold = m.split(seed)
    _, out = stack_fit_predict(fit, hold, m.feature_cols, seed)
    return out.select(ID, F.col("y").cast("int"), "score")


def stacking_job(spark: SparkSession, folder: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Stacking on the interaction features, refitted on all founders; test founders labelled at 0.5."""
    m, test = interaction_matrices(spark, folder)
    base_oof, scored = stack_fit_predict(m.df, test, m.feature_cols, seed)
    base_oof.write.mode("overwrite").parquet(_out(spark, "stacking_job", out, "base_oof"))
    path = _out(spark, "stacking_job", out, "labels")
    write_labels(_labels(scored, 0.5), path)
    return _read_labels(spark, path)


# ---------------------------------------------------------------- searches over families

def _family_search(family: str, space: dict, m_df: DataFrame, cols, n_iter: int, k: int, metric: str,
                   seed: int, base: dict | None = None, effective=None):
    folded = stratified_folds(m_df, "y", ID, k, seed).cache()
    settings = tuning.sample_settings(space, n_iter, seed)
    results = tuning.search(family, settings, folded, cols, k, metric, base=base, seed=seed,
                            effective=effective)
    return tuning.best_of(results)


def _forest_effective(s: dict) -> dict:
    return {k: v for k, v in s.items() if k != "min_split"}


def grid_search_forest(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Every forest setting of the grid with its mean 3-fold accuracy; min_split has no MLlib
    counterpart and is ignored, so settings differing only in it share a score."""
    m = standard_matrix(spark, folder)
    folded = stratified_folds(m.df, "y", ID, 3, seed).cache()
    settings = tuning.grid(FOREST_GRID)
    results = tuning.search("random_forest", settings, folded, m.feature_cols, 3, "accuracy",
                            seed=seed, effective=_forest_effective)
    best, _ = tuning.best_of(results)
    rows = [(s["trees"], s["depth"], s["min_split"], s["min_leaf"], float(v), s is best) for s, v in results]
    return spark.createDataFrame(rows, "trees int, max_depth int, min_split int, min_leaf int, mean_accuracy double, "
                                       "best boolean")


LEADERBOARD = {
    "logistic": ("logistic", LOGISTIC_SPACE, None, {}),
    "naive_bayes": ("naive_bayes", NB_SPACE, None, {}),
    "leafwise": ("gradient_boosting", {k: LEAFWISE_SPACE[k] for k in ("rate", "leaves", "min_leaf")},
                 _leafwise_effective, BOOSTER_SIZE),
    "depthwise": ("depthwise", DEPTHWISE_SPACE, None, {**BOOSTER_SIZE, "colsample": 0.8}),
    "symmetric": ("symmetric", SYMMETRIC_SPACE, None, BOOSTER_SIZE),
    "neural_network": ("mlp", MLP_SPACE, None, NETWORK_SIZE),
}


def tune_families(m: Matrix, fit: DataFrame, families: dict, n_iter: int = 15, seed: int = 42):
    """Best setting of each family by 3-fold AUC on ``fit``: {name: (Spec, mean AUC)}."""
    out = {}
    for name, (family, space, eff, base) in families.items():
        best, score = _family_search(family, space, fit, m.feature_cols, n_iter, 3, "auc", seed, base, eff)
        params = {**base, **(eff(best) if eff else best)}
        out[name] = (Spec(family, params), score, best)
    return out


def model_leaderboard(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Six families tuned on the fit part, ranked by holdout ROC AUC."""
    m = standard_matrix(spark, folder)
    fit, hold = m.split(seed)
    tuned = tune_families(m, fit, LEADERBOARD, 15, seed)
    rows = []
    for name, (spec, _, best) in tuned.items():
        s = tuning.fit_and_score(spec, fit, hold, m.feature_cols, seed)
        rows.append((name, _setting_text(best), metrics.roc_auc(s, "y", ["score"]).collect()[0]["auc"]))
    board = spark.createDataFrame(rows, "family string, params string, holdout_auc double")
    w = Window.orderBy(F.col("holdout_auc").desc(), F.col("family"))
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


def six_model_blend_job(spark: SparkSession, folder: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Tune six families on the 80% split, rank by holdout AUC, blend the top three three ways, label test."""
    m = standard_matrix(spark, folder)
    fit, hold = m.split(seed)
    tuned = tune_families(m, fit, LEADERBOARD, 15, seed)
    test = test_matrix(spark, folder, m)
    hold_scores, test_scores, aucs = {}, {}, []
    for name, (spec, _, _) in tuned.items():
        hs = tuning.fit_and_score(spec, fit, hold, m.feature_cols, seed).cache()
        aucs.append((name, metrics.roc_auc(hs, "y", ["score"]).collect()[0]["auc"]))
        hold_scores[name] = hs.select(ID, "y", F.col("score").alias(name))
        ts = tuning.fit_and_score(spec, m.df, test, m.feature_cols, seed, keep=[ID]).cache()
        test_scores[name] = ts.select(ID, F.col("score").alias(name))
        write_labels(_labels(ts, 0.5), _out(spark, "six_model_blend_job", out, f"labels_{name}"))
    top = [n for n, _ in sorted(aucs, key=lambda t: (-(t[1] or 0), t[0]))[:3]]
    hj = hold_scores[top[0]].join(hold_scores[top[1]].drop("y"), ID).join(hold_scores[top[2]].drop("y"), ID)
    tj = test_scores[top[0]].join(test_scores[top[1]], ID).join(test_scores[top[2]], ID)
    mean_hold = hj.select(ID, "y", ensemble.blend_mean(top).alias("score"))
    bal = metrics.best_balanced_threshold(mean_hold, "y", ["score"]).collect()[0]
    w = ensemble.best_blend_weights(hj, "y", top).collect()[0]
    weights = [w["w_a"], w["w_b"], w["w_c"]]
    outputs = {
        "blend_mean": _labels(tj.select(ID, ensemble.blend_mean(top).alias("score")), 0.5),
        "blend_balanced": _labels(tj.select(ID, ensemble.blend_mean(top).alias("score")), bal["threshold"]),
        "blend_weighted": _labels(tj.select(ID, ensemble.blend_weighted(top, weights).alias("score")), 0.5),
    }
    frames = []
    for name, df in outputs.items():
        path = _out(spark, "six_model_blend_job", out, f"labels_{name}")
        write_labels(df, path)
        frames.append(_read_labels(spark, path).withColumn("output", F.lit(name)))
    _write_report(spark, _out(spark, "six_model_blend_job", out, "report"),
                  {"holdout_auc": dict(aucs), "top3": top, "balanced_threshold": bal["threshold"],
                   "weights": weights, "settings": {n: s.describe() for n, (s, _, _) in tuned.items()}})
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result.select("output", ID, LABEL)


# ---------------------------------------------------------------- recipe-based jobs

def _recipe_matrices(spark: SparkSession, folder: str, recipe) -> tuple[Matrix, DataFrame]:
    train = read_founders(spark, table_path(folder, "founder_train"))
    test = read_founders(spark, table_path(folder, "founder_test"), labelled=False)
    wide, feats = recipes.as_columns(recipe(train, test))
    wide = wide.fillna(0.0, subset=feats.columns)
    units = latest_labelled(wide.where(F.col("is_train") == 1).drop("is_train"))
    tests = wide.where(F.col("is_train") == 0)
    rest = [c for c in tests.columns if c not in (ID, "recorded_at")]
    tests = tests.groupBy(ID).agg(F.max(F.struct("recorded_at", *rest)).alias("__r")).select(
        ID, *[F.col(f"__r.{c}").alias(c) for c in ["recorded_at", *rest]])
    m = Matrix(cache_matrix(assemble(units, feats.columns).withColumn("label", F.col("y").cast("double"))),
               feats.columns, feats.names)
    return m, assemble(tests, feats.columns).cache()


VOTE_FAMILIES = {
    "gradient_boosting": ("gradient_boosting", BOOSTING_SPACE, None, {}),
    "random_forest": ("random_forest", FOREST_GRID, _forest_effective, {}),
    "svm": ("svm", SVM_SPACE, None, {}),
    "neural_network": ("mlp", MLP_SPACE, None, NETWORK_SIZE),
}


def _search_refit_label(spark, m: Matrix, test: DataFrame, families: dict, n_iter: int, job: str, out, seed):
    labels, report = {}, {}
    for name, (family, space, eff, base) in families.items():
        best, score = _family_search(family, space, m.df, m.feature_cols, n_iter, 3, "accuracy", seed, base, eff)
        spec = Spec(family, {**base, **(eff(best) if eff else best)})
        ts = tuning.fit_and_score(spec, m.df, test, m.feature_cols, seed, keep=[ID])
        path = _out(spark, job, out, f"labels_{name}")
        write_labels(_labels(ts, 0.5), path)
        labels[name] = _read_labels(spark, path)
        report[name] = {"best_setting": _setting_text(best), "mean_fold_accuracy": score}
    return labels, report


def four_model_vote_job(spark: SparkSession, folder: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Pruned recipe; four families tuned by 3-fold accuracy; one labels file each and a majority vote."""
    m, test = _recipe_matrices(spark, folder, recipes.pruned_features)
    labels, report = _search_refit_label(spark, m, test, VOTE_FAMILIES, 10, "four_model_vote_job", out, seed)
    long = None
    for name, df in labels.items():
        part = df.select(F.lit(name).alias("model"), ID, F.when(F.col(LABEL) == "Left", 1).otherwise(0).alias("vote"))
        long = part if long is None else long.unionByName(part)
    vote = majority_vote(long).select(ID, LABEL)
    vpath = _out(spark, "four_model_vote_job", out, "labels_vote")
    write_labels(vote, vpath)
    _write_report(spark, _out(spark, "four_model_vote_job", out, "report"), report)
    result = None
    for name, df in [*labels.items(), ("vote", _read_labels(spark, vpath))]:
        part = df.select(F.lit(name).alias("model"), ID, LABEL)
        result = part if result is None else result.unionByName(part)
    return result


def mlp_and_booster_search_job(spark: SparkSession, folder: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Log-revenue recipe; network and booster searches by 3-fold accuracy; labels per model."""
    m, test = _recipe_matrices(spark, folder, recipes.log_features)
    families = {"neural_network": ("mlp", MLP_SPACE, None, NETWORK_SIZE),
                "booster": ("gradient_boosting", {k: LEAFWISE_SPACE[k] for k in LEAFWISE_SPACE},
                            _leafwise_effective, BOOSTER_SIZE)}
    labels, report = _search_refit_label(spark, m, test, families, 40, "mlp_and_booster_search_job", out, seed)
    _write_report(spark, _out(spark, "mlp_and_booster_search_job", out, "report"), report)
    result = None
    for name, df in labels.items():
        part = df.select(F.lit(name).alias("model"), ID, LABEL)
        result = part if result is None else result.unionByName(part)
    return result


def clean_split_features(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Cleaning recipe on training rows: dedupe, plausibility filter, fills, scale A, binaries, stage,
    dummies, an 80/20 class-stratified split of the rows (is_train 1 for the 80%), scaling fitted on the 80%."""
    train = read_founders(spark, table_path(folder, "founder_train"))
    rows = clean.filter_valid(clean.dedupe(train)).withColumn("y", label_code(LABEL)).where(F.col("y").isNotNull())
    rows = rows.withColumn("__row", F.xxhash64(*train.columns))
    # Cut the lineage: the cleaned rows are written once to a new folder in the shared
    # checkpoint folder, so ranking and lost executors re-read them instead of re-deriving.
    path = work_path(spark, "clean_split_features", uuid.uuid4().hex)
    rows.write.mode("errorifexists").parquet(path)
    split = stratified_split(spark.read.parquet(path), "y", "__row", 0.2, seed)
    both = split.withColumn("is_train", F.when(F.col("holdout"), 0).otherwise(1)).drop("holdout", "y", "__row")
    return recipes.scale_a_recipe(both, clip=False).long(["is_train", ID, "recorded_at"]).select(
        F.col("is_train").cast("int").alias("is_train"), ID, "recorded_at", "feature", "value")


def clean_and_forest_job(spark: SparkSession, folder: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Health report, clean-split recipe, five classifiers on the holdout, forest grid search, tuned forest
    refit on all rows, test labels written."""
    train = read_founders(spark, table_path(folder, "founder_train"))
    profile.data_health_report(train).write.mode("overwrite").parquet(_out(spark, "clean_and_forest_job", out,
                                                                            "health_report"))
    m = standard_matrix(spark, folder)
    fit, hold = m.split(seed)
    board = []
    for name in ["logistic", "random_forest", "gradient_boosting", "svm", "mlp"]:
        s = tuning.fit_and_score(PRESETS[name], fit, hold, m.feature_cols, seed)
        board.append((name, metrics.accuracy(s, "y", ["score"]).collect()[0]["accuracy"]))
    folded = stratified_folds(fit, "y", ID, 3, seed).cache()
    results = tuning.search("random_forest", tuning.grid(FOREST_GRID), folded, m.feature_cols, 3,
                            "accuracy", seed=seed, effective=_forest_effective)
    best, score = tuning.best_of(results)
    spec = Spec("random_forest", _forest_effective(best))
    ts = tuning.fit_and_score(spec, m.df, test_matrix(spark, folder, m), m.feature_cols, seed,
                              keep=[ID])
    path = _out(spark, "clean_and_forest_job", out, "labels")
    write_labels(_labels(ts, 0.5), path)
    _write_report(spark, _out(spark, "clean_and_forest_job", out, "report"),
                  {"holdout_accuracy": dict(board), "forest_best": _setting_text(best), "forest_cv_accuracy": score})
    return _read_labels(spark, path)


def score_test_founders(spark: SparkSession, folder: str, out: str | None = None, t: float = 0.5,
                        preset: str = "gradient_boosting") -> DataFrame:
    """Fit the shared recipe and the boosted trees of ``preset`` (gradient_boosting, leafwise, depthwise or
    symmetric) on all training founders, save both, load them and score the latest row of every test founder.
    Scores and labels are written, replacing those of an earlier run."""
    from retainlab.streaming.jobs import fit_scoring_state, score_rows
    base = _out(spark, "score_test_founders", out, "fitted", uuid.uuid4().hex)
    state_path, model_path = fit_scoring_state(spark, folder, base, preset)
    state = recipes.StandardState.load(spark, state_path)
    model = TreeModel.load(spark, model_path)
    scored = score_rows(state, model, latest_test_rows(spark, folder), t).select(ID, "score", LABEL)
    path = _out(spark, "score_test_founders", out, "scores")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
