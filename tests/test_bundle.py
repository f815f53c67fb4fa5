"""Training, saving, reloading and scoring a bundle on the smallest tables."""

import math
import os

import pytest
from clipmetrics.operators.features import CLASSES
from clipmetrics.plans import modelling
from clipmetrics.sources import tables

KINDS = ["forest_regressor", "forest_classifier"]


@pytest.fixture(scope="module")
def bundle(spark, sf0001):
    return modelling.train_all(spark, sf0001, trials={k: 1 for k in KINDS}, kinds=KINDS)


def test_winners_and_metrics(bundle):
    assert bundle.winners == {"regression": "forest_regressor", "classification": "forest_classifier"}
    splits = {(m[0], m[2]) for m in bundle.metrics}
    assert splits == {(k, s) for k in KINDS for s in ("val", "test")}
    assert sum(1 for m in bundle.metrics if m[8]) == 4
    assert [t["model"] for t in bundle.trials] == KINDS and all(t["best"] for t in bundle.trials)


def test_a_job_that_reads_one_model_tunes_only_that_one(spark, sf0001, tmp_path, monkeypatch):
    root, tuned, train_all = str(tmp_path / "bundles"), [], modelling.train_all

    def train(spark, folder, kinds=None):
        tuned.append(kinds)
        return train_all(spark, folder, trials={k: 1 for k in kinds}, kinds=kinds)
    small = {"numTrees": 3, "maxDepth": 3, "minInstancesPerNode": 1, "featureSubsetStrategy": "all"}
    monkeypatch.setattr(modelling.M, "sample_params", lambda *_: small)
    monkeypatch.setattr(modelling, "bundle_root", lambda *_: root)
    monkeypatch.setattr(modelling, "train_all", train)
    first = modelling.feature_importance(spark, sf0001).collect()
    assert tuned == [["forest_regressor"]] and first[0]["importance"] > 0
    assert modelling.feature_importance(spark, sf0001).collect() == first and len(tuned) == 1
    assert modelling.list_runs(spark, root) == []  # scoring jobs need all models and do not take this one
