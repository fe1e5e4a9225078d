"""Forecasts and promises rest on earlier orders alone, and are better than repeating last month or guessing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from parcelscope.plans.forecasts import forecast_category_sales, promise_delivery_dates
from parcelscope.sources.lake import Lake
from parcelscope.sources.schemas import RAW_TABLES
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def changed(spark):
    """A copy of the exports with made-up later records: orders from July 2018 on hold dearer items, and deliveries from
    then on come at the end of 2019."""
    source, folder = data_dir("sf0.01"), tempfile.mkdtemp(prefix="run-changed-")
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in RAW_TABLES}
    delivered = F.col("order_delivered_customer_date")
    later = tables["raw_orders"].where("order_purchase_timestamp >= '2018-07'").select("order_id", F.lit(9.0).alias("_times"))
    tables["raw_order_items"] = tables["raw_order_items"].join(later, "order_id", "left").withColumn(
        "price", F.col("price") * F.coalesce("_times", F.lit(1.0))).drop("_times")
    tables["raw_orders"] = tables["raw_orders"].withColumn(
        "order_delivered_customer_date", F.when(delivered >= "2018-07", "2019-12-31 00:00:00").otherwise(delivered))
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_sales_forecast(spark, changed):
    before = {r.category: r for r in forecast_category_sales(spark, data_dir("sf0.01"), "2018-07").collect()}
    after = {r.category: r for r in forecast_category_sales(spark, changed, "2018-07").collect()}
    assert before.keys() == after.keys() and len(before) > 10
    for category, row in before.items():
        assert after[category].forecast_sales == pytest.approx(row.forecast_sales) and row.forecast_sales >= 0
        assert after[category].actual_sales == pytest.approx(9 * row.actual_sales)
    rows = forecast_category_sales(spark, data_dir("sf0.01")).collect()
    assert sum(abs(r.forecast_sales - r.actual_sales) for r in rows) <= sum(abs(r.last_sales - r.actual_sales) for r in rows)


def test_promises(spark, changed, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    months = promise_delivery_dates(spark, data_dir("sf0.01"), lake).collect()
    before = {r.order_id: r for r in lake.table("delivery_promises").collect()}
    assert sum(r.orders for r in months) == len(before)
    assert 85 <= sum(r.orders * r.promise_kept_pct for r in months) / len(before) <= 95
    assert all(r.promised_date >= r.approved_at.date() for r in before.values())
    promise_delivery_dates(spark, changed, lake).collect()
    after = {r.order_id: r.promised_date for r in lake.table("delivery_promises").collect()}
    early = [r for r in before.values() if r.month <= "2018-07"]
    assert early and all(after[r.order_id] == r.promised_date for r in early)
