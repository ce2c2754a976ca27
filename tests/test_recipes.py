"""The shared feature recipe on made-up founders."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlab.operators import encode
from retainlab.plans import recipes
from retainlab.sources.founders import FOUNDER_TRAIN_SCHEMA, ID, read_founders, table_path


def founders(spark, rows):
    names = FOUNDER_TRAIN_SCHEMA.names
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], FOUNDER_TRAIN_SCHEMA)


def test_a_half_median_fills_a_whole_number_column(spark):
    train = founders(spark, [{ID: 1, "founder_age": 21}, {ID: 2, "founder_age": 22}, {ID: 3}])
    state = recipes.fit_standard(train)
    assert state.medians["founder_age"] == 21.5
    assert state.scaler["founder_age"] == pytest.approx((21.5, np.std([21, 22, 21.5])))
    assert state.scaler["num_dependents"] == (None, 1.0)
    wide, feats = recipes.apply_standard(state, train)
    column = feats.columns[feats.names.index("founder_age")]
    assert {r[ID]: r[column] for r in wide.collect()}[3] == 0.0


def test_a_constant_column_is_only_centred(spark):
    state = recipes.fit_standard(founders(spark, [{ID: i, "distance_from_investor_hub": 0.1} for i in range(9)] + [{ID: 9}]))
    assert state.scaler["distance_from_investor_hub"] == (0.1, 1.0)


def test_states_of_earlier_rows_equal_a_fit_on_those_rows(spark, data_dir):
    train = read_founders(spark, table_path(f"{data_dir}/sf0.001", "founder_train"))
    cuts = [datetime(2024, 4, 1), datetime(2025, 7, 1), None]
    for cut, state in zip(cuts, recipes.fit_standard_before(train, cuts)):
        alone = recipes.fit_standard(train if cut is None else train.where(F.col("recorded_at") < F.lit(cut)))
        assert state.medians == alone.medians and state.levels == alone.levels
        for c, scale in state.scaler.items():
            assert scale == pytest.approx(alone.scaler[c], rel=1e-9)


def test_features_are_the_same_as_rows_and_as_columns(spark):
    df = spark.createDataFrame([(1, 1, 2.0, "a"), (2, 1, None, "b"), (3, 1, 5.0, None), (4, 0, 1.0, "new")], "id int, is_train int, x double, c string")
    for features in (encode.one_hot({"c": ["a", "b", None]}), encode.dummies({"c": ["a", "b", "new"]})):
        plain = encode.Encoding(df, [("x", "x"), (F.col("x") + 1, "more")], features)
        wide, feats = plain.wide(["id", "is_train"])
        known = encode.fit_scaler(wide.where("is_train = 1"), feats.columns)
        scaled = plain.scaled("is_train = 1")
        assert [v for s in scaled.scales for v in s] == pytest.approx([v for c in feats.columns for v in known[c]])
        for encoded in (plain, scaled):
            wide, feats = encoded.wide(["id"])
            spread = {(r["id"], n): r[c] for r in wide.collect() for c, n in zip(feats.columns, feats.names)}
            long = encoded.long(["id"])
            assert {(r["id"], r["feature"]): r["value"] for r in long.collect()} == spread and long.count() == len(spread)
