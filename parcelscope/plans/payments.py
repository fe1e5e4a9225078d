"""Whether what was paid for each order matches what it cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.session import cut_lineage
from parcelscope.sources.lake import Lake, lake_of
from parcelscope.sources.tables import RawTables

HALF_A_CENT = 0.005


def once_per_order(rows: DataFrame, amount: Column, name: str) -> tuple[DataFrame, DataFrame]:
    """Sum of ``amount`` per order with rows that are equal in every column counted once, and the surplus rows, each
    with ``copies``, how many there are beyond the first."""
    counted = cut_lineage(rows.groupBy(*rows.columns).agg((F.count(F.lit(1)) - 1).alias("copies")))
    return counted.groupBy("order_id").agg(F.sum(amount).alias(name), F.sum("copies").alias(f"{name}_surplus")), counted.where("copies > 0")


def reconcile_payments(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Every order found in the orders, items or payments, with what was billed and paid and how the two compare.

    Item and payment rows that were loaded more than once count once.  The surplus is set aside in the lake's tables
    ``surplus_order_items`` and ``surplus_order_payments``, replaced in full."""
    lake, raw = lake or lake_of(spark, data_dir), RawTables(spark, data_dir)
    items, surplus_items = once_per_order(raw.raw_order_items, F.col("price") + F.col("freight_value"), "billed")
    payments, surplus_payments = once_per_order(raw.raw_order_payments, F.col("payment_value"), "paid")
    lake.save(surplus_items, "surplus_order_items")
    lake.save(surplus_payments, "surplus_order_payments")
    orders = raw.raw_orders.select("order_id").distinct().withColumn("in_orders", F.lit(True))
    every = orders.join(items, "order_id", "full_outer").join(payments, "order_id", "full_outer")
    difference = F.col("paid") - F.col("billed")
    status = (
        F.when(F.col("billed").isNull(), "no_items").when(F.col("paid").isNull(), "no_payment")
        .when(F.abs(difference) < HALF_A_CENT, "balanced").when(difference < 0, "underpaid").otherwise("overpaid")
    )
    surplus = F.coalesce("billed_surplus", F.lit(0)) + F.coalesce("paid_surplus", F.lit(0))
    return every.select(
        "order_id", F.coalesce("in_orders", F.lit(False)).alias("in_orders"), "billed", "paid",
        surplus.cast("long").alias("repeated_rows"), status.alias("status"),
    )
