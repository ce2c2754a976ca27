"""The whole jobs search and fit models of the size that their settings state. Nothing is fitted here."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest

from retainlab.plans import jobs


@pytest.fixture
def fits(monkeypatch):
    """Runs a job with searches and fits that only note what they are asked for."""
    searched, fitted = [], []

    def search(family, settings, *args, base=None, **kwargs):
        searched.append((family, base or {}, settings))
        return [(s, 0.7) for s in settings]

    matrix = MagicMock()
    matrix.return_value.split.return_value = (MagicMock(), MagicMock())
    monkeypatch.setattr(jobs, "standard_matrix", matrix)
    monkeypatch.setattr(jobs, "_recipe_matrices", lambda *args: (MagicMock(), MagicMock()))
    for name in ("read_founders", "profile", "stratified_folds", "test_matrix", "metrics", "training_curve", "write_labels", "_labels", "_write_report", "_read_labels", "F"):
        monkeypatch.setattr(jobs, name, MagicMock())
    monkeypatch.setattr(jobs, "_threshold_report", lambda scores: {"threshold": 0.5})
    monkeypatch.setattr(jobs.tuning, "search", search)
    monkeypatch.setattr(jobs.tuning, "oof_scores", lambda spec, *args, **kwargs: fitted.append(spec))
    monkeypatch.setattr(jobs.tuning, "fit_model", lambda spec, *args, **kwargs: fitted.append(spec))
    monkeypatch.setattr(jobs.tuning, "fit_and_score", lambda spec, *args, **kwargs: fitted.append(spec))

    def run(job):
        job(MagicMock(), "unused", out="unused")
        return searched, fitted

    return run


@pytest.mark.parametrize("job", [jobs.leafwise_booster_job, jobs.symmetric_booster_job])
def test_booster_jobs_fit_the_preset(fits, job):
    _, fitted = fits(job)
    assert {(s.params["trees"], s.params["rate"]) for s in fitted} == {(1000, 0.05)}


@pytest.mark.parametrize("job", [jobs.tuned_leafwise_booster_job, jobs.mlp_and_booster_search_job])
def test_searches_compare_models_of_the_size_that_is_fitted(fits, job):
    searched, fitted = fits(job)
    sizes = {"gradient_boosting": {"trees": 1000}, "mlp": {"max_iter": 100}}
    assert searched and all(base == sizes[family] for family, base, _ in searched)
    assert fitted and all(sizes[s.family].items() <= s.params.items() for s in fitted)


def test_forest_job_searches_the_whole_grid(fits):
    searched, fitted = fits(jobs.clean_and_forest_job)
    assert [len(settings) for _, _, settings in searched] == [54]
    assert fitted[-1].params["trees"] in (100, 200)
