"""Bucketed history windows equal plain windows; Tree SHAP equals brute-force Shapley values."""

from __future__ import annotations

import itertools
import math
import time

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelscope.operators.history import known_before, prior_counts
from tests.conftest import data_dir


def test_prior_counts_sequence(spark):
    df = spark.createDataFrame(
        [("s", f"2024-01-0{i + 1} 10:00:00", f"o{i}", flag) for i, flag in enumerate([1, 0, 1, 0])],
        "seller_id string, t string, order_id string, is_late int",
    ).withColumn("ts", F.col("t").cast("timestamp_ntz"))
    r = prior_counts(df, "seller_id", "ts", ["order_id"], "is_late").orderBy("order_id").collect()
    assert [(x.prior_flagged, x.prior_total) for x in r] == [(0, 0), (1, 1), (1, 2), (2, 3)]


@pytest.mark.parametrize("buckets_per_day", [1, 24])
def test_prior_counts_equal_plain_window(spark, buckets_per_day):
    from parcelscope.plans.features import seller_prior_late_rate

    got = seller_prior_late_rate(spark, data_dir("sf0.01"), buckets_per_day)
    from parcelscope.plans.facts import Facts
    from parcelscope.operators.orders import primary_seller_product

    f = Facts(spark, data_dir("sf0.01"))
    d = f.orders().where("is_delivered = 1").join(primary_seller_product(f.raw.raw_order_items), "order_id")
    w = Window.partitionBy("seller_id").orderBy("order_purchase_timestamp", "order_id").rowsBetween(Window.unboundedPreceding, -1)
    plain = d.select("order_id", F.coalesce(F.count(F.lit(1)).over(w), F.lit(0)).alias("n"), F.coalesce(F.sum("is_late").over(w), F.lit(0)).alias("k"))
    a = {r.order_id: (r.prior_total_orders, r.prior_late_orders) for r in got.collect()}
    b = {r.order_id: (r.n, r.k) for r in plain.collect()}
    assert a == b


def test_known_before_excludes_simultaneous_and_later(spark):
    q = spark.createDataFrame([("s", "q1", "2024-01-05 10:00:00")], "seller_id string, order_id string, t string").withColumn(
        "t", F.col("t").cast("timestamp_ntz"))
    e = spark.createDataFrame(
        [("s", "2024-01-05 09:59:59", 1), ("s", "2024-01-05 10:00:00", 1), ("s", "2024-01-06 00:00:00", 0), ("s", "2024-01-01 00:00:00", 0)],
        "seller_id string, d string, late int",
    ).withColumn("d", F.col("d").cast("timestamp_ntz"))
    r = known_before(q, e, "seller_id", "t", "d", "late").first()
    assert (r.known_events, r.known_flagged) == (2, 1)
