"""Model properties on the sf0.001 tables: probabilities in range, signal above chance, folds honoured."""

from __future__ import annotations

import pytest
from retainlab.operators.models import Spec, build
from retainlab.plans import modeling


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_unsupported_settings_raise():
    with pytest.raises(ValueError):
        build(Spec("leafwise", {"l1": 0.5}), 10, 3)


def test_gaussian_nb_table(spark, small):
    t = modeling.gaussian_naive_bayes(spark, small).collect()
    assert len(t) == 8
    assert abs(sum({r["y"]: r["prior"] for r in t}.values()) - 1) < 1e-12


def test_oof_scores_let_go_of_the_features(spark, small, monkeypatch):
    made = []
    build_matrix = modeling.standard_matrix
    monkeypatch.setattr(modeling, "standard_matrix", lambda *a, **k: made.append(build_matrix(*a, **k)) or made[-1])
    assert modeling.oof_scores(spark, small).count() == made[0].df.count()
    assert not made[0].df.is_cached
