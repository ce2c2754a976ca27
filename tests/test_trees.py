"""Tree learners on binned rows: the same trees as MLlib's boosting, few counters for many indicators."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from retainlab.operators.models import PRESETS, build, positive_probability


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: two numbers and a column of 20 levels as indicators; the label follows a number and a level."""
    def draw(seed: int, n: int):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))

    levels = [(draw(3, 20) == v).cast("double") for v in range(20)]
    label = (draw(1, 100) + F.when(draw(3, 20) < 5, 40).otherwise(0) + draw(4, 30) > 80).cast("double")
    return spark.range(0, 1500, 1, 3).select("id", array_to_vector(F.array(draw(1, 100) / 7.0, draw(2, 9).cast("double"), *levels)).alias("features"), label.alias("label")).cache()


def _scores(model, rows) -> np.ndarray:
    return np.array([r["score"] for r in positive_probability(model, rows).orderBy("id").collect()])


def test_forest_repeats_and_finds_what_the_label_follows(rows):
    forest = build(PRESETS["random_forest"].with_params(trees=12, depth=5), 1500, 22)
    model = forest.fit(rows)
    scores, label = _scores(model, rows), np.array([r["label"] for r in rows.orderBy("id").collect()])
    assert (_scores(forest.fit(rows), rows) == scores).all()
    assert scores[label == 1].mean() > scores[label == 0].mean() + 0.2
    assert model.featureImportances.toArray().argmax() == 0
    assert max(t.depth for t in model.trees) == 5
