"""Hand-worked cases at the edges: half medians, single rows, one class only."""

from __future__ import annotations

from retainlab.operators.clean import impute_median
from retainlab.operators.ensemble import best_blend_weights
from retainlab.operators.profile import cramers_v


def test_half_median_of_whole_numbers_is_kept(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "age long")
    assert sorted(r.age for r in impute_median(df, ["age"]).collect()) == [1.0, 1.5, 2.0]


def test_column_with_one_usable_row_has_no_association(spark):
    df = spark.createDataFrame([("a", "x", "Left"), *[("a", None, "Left")] * 9, *[("b", None, "Stayed")] * 10], "full string, rare string, label string")
    found = {r.column_name: r.v for r in cramers_v(df, ["full", "rare"], "label").collect()}
    assert found["rare"] == 0 and found["full"] > 0


def test_blend_search_with_one_class_does_not_fail(spark):
    df = spark.createDataFrame([(1, 0.9, 0.2), (1, 0.1, 0.3)], "y int, a double, b double")
    assert best_blend_weights(df, "y", ["a", "b"]).count() == 1
