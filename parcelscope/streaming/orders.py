"""Streaming order cleaning and running late counts per customer state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import norm_state
from parcelscope.operators.cleaning import clean_orders as clean_orders_op
from parcelscope.operators.merge import upserted
from parcelscope.sources.lake import Lake, lake_of
from parcelscope.sources.schemas import RAW_SCHEMAS
from parcelscope.sources.tables import read_raw, stream_path
from parcelscope.streaming.sink import batch_writer, batches_after, latest_batch, newest_by_key

STREAM_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "is_delivered", "is_late", "delivery_days",
    "order_to_approval_hrs", "day_of_week_ordered", "month_ordered", "year_ordered",
)


def order_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``raw_orders`` as a file stream with its declared schema."""
    r = spark.readStream.schema(RAW_SCHEMAS["raw_orders"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(stream_path(data_dir, "raw_orders"))


def stream_clean_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean orders as they arrive and keep the stored ``clean_orders`` table current (upsert by order id).

    Progress is kept in the lake, so a later run, in any process, goes on where the last one ended.  Batches are appended
    as they come; when the source is drained, those not yet in ``clean_orders`` are merged into it in one pass.  A run that
    stops before that is noted merges them again, which changes nothing."""
    lake = lake or lake_of(spark, data_dir)
    out, ckpt = lake.path("stream_clean_orders/data"), lake.path("stream_clean_orders/_checkpoint")
    cleaned = clean_orders_op(order_stream(spark, data_dir, max_files_per_trigger), allow_bare_dates=False)
    q = cleaned.writeStream.foreachBatch(batch_writer(out)).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    q.awaitTermination()
    merged = lake.table("stream_clean_orders_merged").first()[0] if lake.exists("stream_clean_orders_merged") else -1
    batches = batches_after(spark, out, merged)
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is not None:
        rows = newest_by_key(batches, ["order_id"])
        stored = lake.current("clean_orders")
        lake.save(upserted(lake.rows(stored), rows, "order_id") if stored else rows, "clean_orders")
        lake.save(spark.range(1).select(F.lit(last).cast("long").alias("batch_id")), "stream_clean_orders_merged")
    return lake.table("clean_orders").select(*STREAM_ORDER_COLUMNS)


def stream_late_rate_by_state(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running delivered and late counts per customer state as orders stream in, joined to the customers as a
    fixed table.  The per-state counts are streaming state kept in the checkpoint; each batch writes the
    complete (state-sized) result."""
    lake = lake or lake_of(spark, data_dir)
    out, ckpt = lake.path("stream_late_rate_by_state/data"), lake.path("stream_late_rate_by_state/_checkpoint")
    customers = read_raw(spark, data_dir, "raw_customers").select("customer_id", norm_state("customer_state").alias("customer_state"))
    o = clean_orders_op(order_stream(spark, data_dir, max_files_per_trigger), allow_bare_dates=False).where(F.col("is_delivered") == 1)
    counts = o.join(customers, "customer_id", "left").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("is_late").cast("long").alias("late_orders")
    )
    q = (
        counts.writeStream.outputMode("complete").foreachBatch(batch_writer(out))
        .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    r = latest_batch(spark, out)
    return r.select(
        "customer_state", "delivered_orders", "late_orders",
        (F.lit(100.0) * F.col("late_orders") / F.col("delivered_orders")).alias("late_pct"),
    )
