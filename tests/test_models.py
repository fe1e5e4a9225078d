"""Late-delivery models with small settings: metrics, stored-model reloads and attribution additivity."""

from __future__ import annotations

import dataclasses
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from parcelscope.plans import models as M
from tests.conftest import data_dir

SMALL = M.TrainingSettings(lr_max_iter=30, rf_trees=5, rf_depth=4, gbt_rounds=6, gbt_depth=3)


@pytest.fixture(scope="module")
def trained(spark):
    store = M.ModelStore(spark, tempfile.mkdtemp(prefix="run-models-"))
    return M.train_all(spark, data_dir("sf0.01"), SMALL, store=store)


def test_metrics_and_one_winner(trained):
    rows = trained.metrics().collect()
    assert [r.model for r in rows] == list(M.MODEL_ORDER)
    assert sum(r.is_best for r in rows) == 1
    for r in rows:
        for v in (r.auc, r.precision, r.recall, r.f1):
            assert 0.0 <= v <= 1.0
    best = max(rows, key=lambda r: r.f1)
    assert next(r for r in rows if r.is_best).f1 == best.f1


def test_store_reuses_fit_and_reload_scores_same(spark, trained):
    again = M.train_all(spark, data_dir("sf0.01"), SMALL, store=trained.store)
    assert again.key == trained.key
    assert M.ModelStore(spark, trained.store.root).meta(trained.key).winner == trained.meta.winner
    reloaded = trained.store.model(trained.key, trained.meta.winner)
    test = M._rows(trained).where("split = 'test'")
    a = M.late_probability(trained.model(), test).select("order_id", "late_probability")
    b = M.late_probability(reloaded, test).select("order_id", F.col("late_probability").alias("p2"))
    assert a.join(b, "order_id").where(F.abs(F.col("late_probability") - F.col("p2")) > 1e-12).count() == 0


@pytest.mark.parametrize("winner", list(M.MODEL_ORDER))
def test_attributions_add_up_to_margin(spark, trained, winner):
    t = dataclasses.replace(trained, meta=dataclasses.replace(trained.meta, winner=winner))
    rows = M._rows(t).where("split = 'test'").limit(40)
    attrib, base = M._attribution_frame(t, rows)
    total = {r.order_id: r.s for r in attrib.groupBy("order_id").agg(F.sum("attribution").alias("s")).collect()}
    p = {r.order_id: r.late_probability for r in M.late_probability(t.model(), rows).collect()}
    for oid, prob in p.items():
        margin = prob if winner == "random_forest" else float(np.log(prob / (1 - prob)))
        assert base + total[oid] == pytest.approx(margin, abs=1e-6)


def test_streamed_scores_equal_batch_and_single_request_scores(spark, trained, tmp_path):
    from parcelscope.sources.lake import Lake
    from parcelscope.sources.tables import read_score_requests
    from parcelscope.streaming.scoring import stream_score_requests

    d = data_dir("sf0.01")
    batch = M.score_order_requests(spark, d, SMALL, store=trained.store)
    lake = Lake(spark, f"{tmp_path}/lake")
    streamed = stream_score_requests(spark, d, lake=lake, settings=SMALL, store=trained.store)
    key = ["request_id", "parse_error", "late_probability", "late_pct", "predicted_late"]
    assert sorted(map(tuple, streamed.select(*key).collect()), key=str) == sorted(map(tuple, batch.select(*key).collect()), key=str)
    again = stream_score_requests(spark, d, lake=lake, settings=SMALL, store=trained.store)
    assert again.count() == again.select("request_id").distinct().count() == batch.count()
    requests = read_score_requests(spark, d).orderBy("request_id").limit(4).collect()
    whole = {r.request_id: r.late_probability for r in M.score_requests_frame(trained, spark.createDataFrame(requests)).collect()}
    for r in requests:
        one = M.score_requests_frame(trained, spark.createDataFrame([r])).first()
        assert one.late_probability == whole[r.request_id]


def test_staged_boosted_metrics_match_full_model(spark, trained):
    d = data_dir("sf0.01")
    staged = {r.rounds: r for r in M.train_boosted_model(spark, d, checkpoints=(3, SMALL.gbt_rounds), settings=SMALL, store=trained.store).collect()}
    full = next(r for r in trained.metrics().collect() if r.model == "boosted_trees")
    assert staged[SMALL.gbt_rounds].auc == pytest.approx(full.auc, abs=1e-9)
    assert staged[SMALL.gbt_rounds].f1 == pytest.approx(full.f1, abs=1e-9)
    assert 0.0 <= staged[3].auc <= 1.0


def test_predicted_late_count_laws(spark, trained):
    r = M.predicted_late_count(spark, data_dir("sf0.01"), SMALL, trained.store).first()
    assert 0 <= r.flagged <= r.valid_requests <= r.requests


def test_best_model_beats_chance_on_held_out_rows(trained):
    assert max(r.auc for r in trained.metrics().collect()) > 0.5


def test_at_risk_orders_are_the_days_riskiest(spark, trained):
    d = data_dir("sf0.01")
    pit = dataclasses.replace(SMALL, point_in_time=True)
    day = "2018-06-01"
    top = M.at_risk_orders(spark, d, day=day, k=3, settings=pit, store=trained.store).collect()
    t = M.train_all(spark, d, dataclasses.replace(pit, known_by=day), models=("boosted_trees",), store=trained.store)
    rows = M.model_feature_rows(spark, d, point_in_time=True, fill_medians=False, purchase_day=day)
    every = sorted(((r.late_probability, r.order_id) for r in M.late_probability(t.model(), rows).collect()), key=lambda x: (-x[0], x[1]))
    assert [(r.late_probability, r.order_id) for r in top] == every[:3]
    assert [r.rank for r in top] == [1, 2, 3]
    attrib, _ = M._attribution_frame(t, rows.where(F.col("order_id").isin([r.order_id for r in top])))
    positive = {(a.order_id, a.feature) for a in attrib.collect() if a.attribution > 0}
    for r in top:
        for name in (r.driver_1, r.driver_2, r.driver_3):
            assert name is None or (r.order_id, name) in positive
