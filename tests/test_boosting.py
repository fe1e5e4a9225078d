"""Boosting that goes on from saved rounds ends with the same model, and layouts don't change a forest."""

from __future__ import annotations

import tempfile
import threading
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from parcelscope.plans import models as M
from tests.conftest import data_dir

SMALL = M.TrainingSettings(rf_trees=4, rf_depth=4, gbt_rounds=7, gbt_depth=3, save_every=3)


def trees(store: M.ModelStore, key: str, name: str) -> str:
    return store.model(key, name).stages[-1].toDebugString.split("\n", 1)[1]


def test_a_stopped_fit_resumes_and_ends_alike(spark, monkeypatch):
    folder = data_dir("sf0.01")
    whole = M.ModelStore(spark, tempfile.mkdtemp(prefix="run-whole-"))
    done = M.train_all(spark, folder, SMALL, models=("boosted_trees",), store=whole)
    stopped = M.ModelStore(spark, tempfile.mkdtemp(prefix="run-stopped-"))
    finish, saved = M.ModelStore.finish, []

    def stop_after_two_saves(self, key, part, path, **info):
        if len([p for p in saved if p.startswith("rounds")]) == 2:
            raise KeyboardInterrupt
        saved.append(part)
        return finish(self, key, part, path, **info)

    monkeypatch.setattr(M.ModelStore, "finish", stop_after_two_saves)
    with pytest.raises(KeyboardInterrupt):
        M.train_all(spark, folder, SMALL, models=("boosted_trees",), store=stopped)
    assert saved == ["rows", "rounds-3", "rounds-6"]
    monkeypatch.setattr(M.ModelStore, "finish", finish)
    fitted = []
    monkeypatch.setattr(M, "boosted_trees", lambda *a, start=None, **k: fitted.append(start.getNumTrees) or M_boosted(*a, start=start, **k))
    resumed = M.train_all(spark, folder, SMALL, models=("boosted_trees",), store=stopped)
    assert fitted == [6]
    assert trees(stopped, resumed.key, "boosted_trees") == trees(whole, done.key, "boosted_trees")


M_boosted = M.boosted_trees


def test_shuffle_partitions_do_not_change_the_forest(spark):
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            store = M.ModelStore(spark, tempfile.mkdtemp(prefix="run-forest-"))
            fit = M.train_all(spark, data_dir("sf0.01"), SMALL, models=("random_forest",), store=store)
            found.append(trees(store, fit.key, "random_forest"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


@pytest.fixture(scope="module")
def invented(spark):
    """Made-up rows: three measures, two indicators and a label that depends on them and on chance."""
    u = [F.rand(i) for i in range(6)]
    x = F.array(u[0], F.floor(u[1] * 9).cast("double"), u[2] * u[2], (u[3] < 0.3).cast("double"), (u[3] > 0.6).cast("double"))
    rows = spark.range(3000, numPartitions=3).select("id", x.alias("x"), u[4].alias("luck"))
    label = (F.col("x")[0] + F.col("x")[1] / 9 + F.col("x")[3] + F.col("luck") > 1.6).cast("double")
    return rows.select("id", array_to_vector("x").alias("features"), label.alias("label"), (1 + 2 * label).alias("weight")).checkpoint()


def test_models_are_fitted_side_by_side(spark, monkeypatch):
    together = threading.Barrier(len(M.MODEL_ORDER))

    def fit(name, *_):
        together.wait(timeout=20)
        return {"auc": 0.5, "precision": 0.5, "recall": 0.5, "f1": len(name) / 100}

    monkeypatch.setattr(M, "training_data", lambda *_: SimpleNamespace(feature_names=[], vocab=M.Vocabulary((), ()), medians={}))
    monkeypatch.setattr(M, "fit_model", fit)
    done = M.train_all(spark, data_dir("sf0.01"), SMALL, store=M.ModelStore(spark, tempfile.mkdtemp(prefix="run-side-")))
    assert list(done.results) == list(M.MODEL_ORDER) and done.meta.winner == "random_forest"


def test_training_rows_are_ready_before_their_medians(spark, monkeypatch):
    ready, find = threading.Event(), M.exact_percentiles
    monkeypatch.setattr(M, "exact_percentiles", lambda *asked: ready.wait(60) and find(*asked))
    store = M.ModelStore(spark, tempfile.mkdtemp(prefix="run-medians-"))
    data = M.training_data(spark, data_dir("sf0.01"), SMALL, store, "early")
    assert not data.pending.done()
    ready.set()
    assert set(data.medians) == set(SMALL.numerics) and store.finished("early", "rows")["medians"] == data.medians
