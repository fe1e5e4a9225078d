"""Drift stays within its allowed error of the exact distance, and obeys its laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.operators.drift import category_drift, numeric_drift
from parcelscope.plans import models as M
from tests.conftest import data_dir


def exact(a, b) -> float:
    a, b = (np.sort([v for v in side if v is not None]) for side in (a, b))
    at = np.concatenate([a, b])
    return float(np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max())


def test_close_to_the_exact_distance(spark):
    """Smooth, tied, tiny, shifted and empty columns."""
    rng = np.random.default_rng(5)
    n = 30_000
    left = {"smooth": rng.normal(size=n), "tied": rng.integers(0, 7, n), "apart": rng.random(n), "same": rng.random(n), "few": [1.0, 2.0] + [None] * (n - 2)}
    right = {"smooth": rng.normal(0.2, 1.1, n), "tied": rng.integers(1, 9, n), "apart": rng.random(n) + 2, "same": left["same"], "few": [2.0, 3.0, 4.0] + [None] * (n - 3)}
    kind = ", ".join(f"{c} double" for c in left) + ", none double"
    a, b = (spark.createDataFrame([(*(None if v is None else float(v) for v in row), None) for row in zip(*side.values())], kind) for side in (left, right))
    columns = [*left, "none"]
    found = {r.feature: r for r in numeric_drift(a, b, columns).collect()}
    swapped = {r.feature: r.drift for r in numeric_drift(b, a, columns).collect()}
    assert {c: r.drift for c, r in found.items()} == swapped
    for c in left:
        assert found[c].drift == pytest.approx(exact(left[c], right[c]), abs=0.005)
    assert found["same"].drift == 0 and found["apart"].drift == 1
    assert (found["none"].drift, found["none"].left_values, found["few"].left_values) == (None, 0, 2)


def test_categories(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "s string")
    b = spark.createDataFrame([("x",), ("Y",)], "s string")
    assert category_drift(a, b, ["s"]).collect() == [("s", 3, 2, pytest.approx(0.5))]
    assert category_drift(a, b.where("false"), ["s"]).collect() == [("s", 3, 0, None)]


def test_requests_against_training_rows(spark):
    folder = data_dir("sf0.01")
    rows = {r.feature: r for r in M.request_feature_drift(spark, folder).collect()}
    assert set(rows) == {*M.NUMERIC_FEATURES, "customer_state", "seller_state"}
    requests = M.align_score_requests(spark, folder).where("parse_error IS NULL")
    training = M.model_feature_rows(spark, folder)
    for c in ("price", "month_ordered"):
        a, b = ([r[0] for r in df.select(F.col(c).cast("double")).collect()] for df in (requests, training))
        assert rows[c].drift == pytest.approx(exact(a, b), abs=0.005)
