"""Operators on small hand-made inputs, checked against values worked out by hand or with NumPy."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlab.functions import features as fx
from retainlab.functions.stats import normal_ppf
from retainlab.functions.tokens import normalise_missing
from retainlab.operators import clean, encode, ensemble, labels, profile
from retainlab.operators.ranks import exact_quantiles, global_rank


def test_median_and_quartiles(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 10, 20]], "x double")
    r = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect()[0]
    assert (r["q0"], r["q1"], r["q2"]) == (2.25, 3.5, 8.5)
    assert clean.exact_medians(df, ["x"]) == {"x": 3.5}


def test_quantiles_with_a_heavy_value_match_numpy(spark):
    import retainlab.operators.ranks as ranks
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 40, 20_000).astype(float)
    vals[:7000] = 5.0  # one value holds a third of the rows
    df = spark.createDataFrame([(float(v), i % 3) for i, v in enumerate(vals)], "x double, g int")
    old = ranks.TARGET_BUCKET_ROWS
    ranks.TARGET_BUCKET_ROWS = 1000
    try:
        got = {r["g"]: (r["q0"], r["q1"]) for r in exact_quantiles(df, ["x"], [0.1, 0.9], by=["g"]).collect()}
        ranked = global_rank(df.withColumn("id", F.monotonically_increasing_id()), [("x", True), ("id", True)])
        order = [r["x"] for r in ranked.orderBy("rank").collect()]
    finally:
        ranks.TARGET_BUCKET_ROWS = old
    for g in range(3):
        want = np.quantile(vals[np.arange(len(vals)) % 3 == g], [0.1, 0.9])
        assert got[g] == pytest.approx(tuple(want))
    assert order == sorted(vals.tolist())


def test_skew_kurtosis_and_constant_column(spark):
    df = spark.createDataFrame([(float(x), 1.0) for x in [1, 2, 3, 4, 10, 20]], "x double, c double")
    r = {x["column_name"]: x for x in profile.skew_kurtosis(df, ["x", "c"]).collect()}
    assert r["x"]["skewness"] == pytest.approx(1.613417, abs=1e-6)
    assert r["x"]["kurtosis"] == pytest.approx(2.195369, abs=1e-6)
    assert (r["c"]["skewness"], r["c"]["kurtosis"]) == (0.0, 0.0)


def test_mode_ties_go_to_the_smallest(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (1.0,), (1.0,), (2.0,)], "x double")
    assert clean.modes(df, ["x"]) == {"x": 1.0}


def test_pairwise_correlation_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, None, 5.0), (3.0, 2.0, 5.0), (4.0, 9.0, 5.0)],
                               "x double, y double, c double")
    r = {(x["x"], x["y"]): x["r"] for x in profile.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert r[("x", "y")] == pytest.approx(0.826033, abs=1e-6)
    assert r[("x", "c")] is None and r[("c", "c")] is None and r[("x", "x")] == 1.0


def test_chi_square_with_yates_and_cramers_v(spark):
    rows = [("a", "L")] * 30 + [("a", "S")] * 10 + [("b", "L")] * 15 + [("b", "S")] * 25
    df = spark.createDataFrame(rows, "f string, label string")
    chi = profile.chi_square(df, ["f"], "label").collect()[0]
    assert chi["chi2"] == pytest.approx(9.955556, abs=1e-6)
    v = profile.cramers_v(df, ["f"], "label").collect()[0]
    assert v["v"] == pytest.approx(0.336481, abs=1e-6)


def test_single_level_feature_has_zero_v(spark):
    df = spark.createDataFrame([("a", "L"), ("a", "S"), ("a", "L")], "f string, label string")
    assert profile.cramers_v(df, ["f"], "label").collect()[0]["v"] == 0.0


def test_clip_and_derived_features(spark):
    df = spark.createDataFrame([(17, 3, 0.0, "Yes", "Medium"), (18, 3, 2.0, "No", "Low"), (None, 1, 1.0, "No", None),
                                (20, 1, 1.0, None, "Low")],
                               "founder_age long, years_with_startup long, years_since_founding double, "
                               "working_overtime string, venture_satisfaction string")
    out = df.select(clean.clip_lower("founder_age", 18).alias("a"), fx.tenure_ratio().alias("t"),
                    fx.unhappy_overtime().alias("u")).collect()
    assert [r["a"] for r in out] == [18, 18, None, 20]
    assert out[0]["t"] == pytest.approx(3_000_000)
    assert [r["u"] for r in out] == [0.5, 0.0, None, 0.0]


def test_missing_tokens_become_null_but_variants_stay(spark):
    # Made-up raw text for the test: tokens and near-tokens.
    df = spark.createDataFrame([("NA",), ("None",), (" NA",), ("na",), ("x",)], "v string")
    assert [r[0] for r in normalise_missing(df).collect()] == [None, None, " NA", "na", "x"]


def test_ordinal_one_hot_and_dummies(spark):
    df = spark.createDataFrame([("Poor", None), (None, None), ("Other", "Low")],
                               "work_life_balance_rating string, founder_visibility string")
    codes = encode.ordinal_codes({"work_life_balance_rating": ["Poor", "Fair", "Good", "Excellent", "Missing"],
                                  "founder_visibility": ["Low", "Medium", "High", "Very High"]})
    out = df.select(codes["work_life_balance_rating"].alias("w"), codes["founder_visibility"].alias("v")).collect()
    assert [(r["w"], r["v"]) for r in out] == [(0, -1), (4, -1), (-1, 0)]
    train = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    lv = encode.fit_levels(train, ["c"], include_null=True)
    assert lv == {"c": ["a", "b", None]}
    test = spark.createDataFrame([("b",), (None,), ("z",)], "c string")
    oh = [tuple(r) for r in test.select(*[e.alias(n) for e, n in encode.one_hot_exprs(lv)]).collect()]
    assert oh == [(0.0, 1.0, 0.0), (0.0, 0.0, 1.0), (0.0, 0.0, 0.0)]
    dm = encode.dummy_exprs(encode.fit_levels(train, ["c"], include_null=False))
    assert [n for _, n in dm] == ["c_b"]
    assert [r[0] for r in train.select(dm[0][0]).collect()] == [0.0, 1.0, 0.0]


def test_scaler_uses_population_sd(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 10, 20]], "x double")
    assert encode.fit_scaler(df, ["x"])["x"][1] == pytest.approx(6.624869, abs=1e-6)


def test_majority_vote_tie_is_stayed(spark):
    preds = spark.createDataFrame([("m1", 1, "Left", 1), ("m2", 1, "Left", 1), ("m3", 1, "Stayed", 1),
                                   ("m4", 1, "Stayed", 1), ("m1", 2, "Stayed", 1), ("m1", 2, "Left", 2),
                                   ("m2", 2, " Left", 3)],
                                  "model string, founder_id long, retention_status string, t long") \
        .withColumn("written_at", F.timestamp_seconds("t"))
    votes = labels.majority_vote(labels.model_votes(preds))
    got = {r["founder_id"]: (r["n_votes"], r["n_left"], r["retention_status"]) for r in votes.collect()}
    assert got == {1: (4, 2, "Stayed"), 2: (1, 1, "Left")}


def test_normal_ppf_matches_the_standard_library(spark):
    ps = [1e-12, 1e-6, 0.01, 0.2, 0.5, 0.7, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_ppf("p")).collect()]
    for p, g in zip(ps, got):
        assert g == pytest.approx(NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_blend_weight_grid_and_search(spark):
    grid = ensemble.weight_grid(3)
    assert len(grid) == 232 and all(abs(sum(w) - 1) < 1e-9 for w in grid)
    df = spark.createDataFrame([(1, 0.9, 0.1, 0.1), (0, 0.1, 0.9, 0.9), (1, 0.8, 0.2, 0.3), (0, 0.2, 0.7, 0.6)],
                               "y int, a double, b double, c double")
    best = ensemble.best_blend_weights(df, "y", ["a", "b", "c"]).collect()[0]
    assert best["balanced_accuracy"] == 1.0
    assert (best["w_a"], best["w_b"], best["w_c"]) == (0.55, 0.0, 0.45)
    with pytest.raises(ValueError):
        ensemble.normalised_weights([1, -1, 0])
