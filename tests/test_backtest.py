"""Models judged on later orders: nothing recorded later reaches them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from parcelscope.plans import models as M
from parcelscope.plans.backtest import backtest_late_model, monitor_late_model
from parcelscope.sources.lake import Lake
from tests.conftest import data_dir

SMALL = M.TrainingSettings(lr_max_iter=20, rf_trees=3, rf_depth=4, gbt_rounds=3, gbt_depth=3)
DAY = "2018-04-01"


@pytest.fixture(scope="module")
def changed(spark):
    """A copy of the exports in which every delivery from ``DAY`` on is made up: it comes much later than it did."""
    source, folder = data_dir("sf0.01"), tempfile.mkdtemp(prefix="run-changed-")
    for name in M.MODEL_INPUTS:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "raw_orders":
            delivered, approved = F.col("order_delivered_customer_date"), F.col("order_approved_at")
            df = df.withColumns({
                "order_delivered_customer_date": F.when(delivered >= DAY, "2019-12-31 00:00:00").otherwise(delivered),
                "order_approved_at": F.when(approved >= DAY, "2019-12-30 00:00:00").otherwise(approved),
            })
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_later_records_leave_earlier_quarters_alone(spark, changed, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    before = {r.quarter: r for r in backtest_late_model(spark, data_dir("sf0.01"), lake).collect()}
    scores = {r.order_id: r.late_probability for r in lake.table("late_backtest").where("quarter <= '2018-Q1'").collect()}
    after = {r.quarter: r for r in backtest_late_model(spark, changed, lake).collect()}
    again = {r.order_id: r.late_probability for r in lake.table("late_backtest").where("quarter <= '2018-Q1'").collect()}
    assert len(before) >= 5 and scores.keys() == again.keys()
    # Approvals of orders placed at the quarter's end may fall into the next one.
    same = [k for k in scores if scores[k] == pytest.approx(again[k], abs=1e-9)]
    assert len(same) > 0.98 * len(scores)
    for quarter in ("2017-Q4", "2018-Q1", "2018-Q2"):
        assert (before[quarter].train_rows, before[quarter].train_late) == (after[quarter].train_rows, after[quarter].train_late)
    rows = sum(r.test_rows for r in before.values())
    assert sum(r.auc * r.test_rows for r in before.values() if r.auc is not None) / rows > 0.5


def test_later_records_leave_the_ranking_of_a_day_alone(spark, changed, tmp_path):
    store = M.ModelStore(spark, f"{tmp_path}/models")
    settings = M.TrainingSettings(gbt_rounds=4, gbt_depth=3, point_in_time=True)
    ranked = [M.at_risk_orders(spark, d, day=DAY, k=5, settings=settings, store=store).collect() for d in (data_dir("sf0.01"), changed)]
    assert ranked[0] == ranked[1] and len(ranked[0]) == 5


def test_weeks_of_scored_requests(spark, tmp_path):
    folder, store = data_dir("sf0.01"), M.ModelStore(spark, f"{tmp_path}/models")
    weeks = monitor_late_model(spark, folder, SMALL, store).collect()
    assert sum(w.requests for w in weeks) == spark.read.parquet(f"{folder}/score_requests.parquet").count()
    for w in weeks:
        assert w.week_start.weekday() == 0 and w.late_outcomes <= w.known_outcomes <= w.valid_requests <= w.requests
        assert (w.auc is None) == (w.late_outcomes in (0, w.known_outcomes))
