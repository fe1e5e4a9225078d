"""Streaming jobs end with the batch result and resume without duplicates."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelscope.operators.cleaning import clean_orders
from parcelscope.plans.delivery import late_rate_by_state
from parcelscope.sources.lake import Lake
from parcelscope.sources.tables import RawTables
from parcelscope.streaming.orders import STREAM_ORDER_COLUMNS, stream_clean_orders, stream_late_rate_by_state
from parcelscope.streaming.sink import batch_writer, latest_batch, latest_by_key
from tests.conftest import data_dir


def test_stream_clean_orders_equals_batch_and_resumes(spark, tmp_path):
    d = data_dir("sf0.001")
    lake = Lake(spark, f"{tmp_path}/lake")
    first = stream_clean_orders(spark, d, lake=lake)
    batch = clean_orders(RawTables(spark, d).raw_orders, allow_bare_dates=False).select(*STREAM_ORDER_COLUMNS)
    assert sorted(first.collect(), key=str) == sorted(batch.collect(), key=str)
    again = stream_clean_orders(spark, d, lake=lake)
    assert again.count() == batch.count() == again.select("order_id").distinct().count()


def test_replayed_batch_replaces_its_first_copy(spark, tmp_path):
    path, write = f"{tmp_path}/batches", batch_writer(f"{tmp_path}/batches")
    write(spark.range(2), 0)
    for _ in range(2):
        write(spark.range(3), 1)
    assert latest_batch(spark, path).count() == 3
    assert latest_by_key(spark, path, ["id"]).count() == 3


def test_stream_late_rate_by_state_equals_batch(spark, tmp_path):
    d = data_dir("sf0.001")
    lake = Lake(spark, f"{tmp_path}/lake")
    s = stream_late_rate_by_state(spark, d, lake=lake)
    b = late_rate_by_state(spark, d, min_orders=0).drop("overall_late_pct")
    assert sorted(s.collect(), key=str) == sorted(b.collect(), key=str)
    s2 = stream_late_rate_by_state(spark, d, lake=lake)
    assert sorted(s2.collect(), key=str) == sorted(b.collect(), key=str)
    assert s2.agg(F.sum("delivered_orders")).first()[0] == b.agg(F.sum("delivered_orders")).first()[0]


def test_streams_resume_after_new_files_without_double_counting(spark, tmp_path):
    src = data_dir("sf0.01")
    folder = str(tmp_path)
    orders = RawTables(spark, src).raw_orders
    chunk = F.abs(F.hash("order_id")) % 4
    spark.read.parquet(f"{src}/raw_customers.parquet").write.parquet(f"{folder}/raw_customers.parquet")
    for i in range(3):
        orders.where(chunk == i).coalesce(1).write.mode("append").parquet(f"{folder}/raw_orders.parquet")
    lake = Lake(spark, f"{tmp_path}/lake")
    first = stream_late_rate_by_state(spark, folder, lake=lake, max_files_per_trigger=1)
    assert first.count() > 0
    cleaned_first = stream_clean_orders(spark, folder, lake=lake, max_files_per_trigger=1).count()
    orders.where(chunk == 3).coalesce(1).write.mode("append").parquet(f"{folder}/raw_orders.parquet")
    resumed = stream_late_rate_by_state(spark, folder, lake=lake, max_files_per_trigger=1)
    batch = late_rate_by_state(spark, folder, min_orders=0).drop("overall_late_pct")
    assert sorted(resumed.collect(), key=str) == sorted(batch.collect(), key=str)
    cleaned = stream_clean_orders(spark, folder, lake=lake, max_files_per_trigger=1)
    assert cleaned.count() == cleaned.select("order_id").distinct().count() == orders.count() > cleaned_first
