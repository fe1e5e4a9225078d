"""Profiling jobs over the raw exports: what the data verification report shows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import parse_time_or_date
from parcelscope.operators import profile as P
from parcelscope.sources.lake import Lake, lake_of
from parcelscope.sources.schemas import DECLARED_KEYS, RAW_SCHEMAS, RAW_TABLES
from parcelscope.sources.tables import RawTables

# The six key relationships checked for coverage: (left table, right table, key).
COVERAGE_PAIRS = (
    ("raw_orders", "raw_order_items", "order_id"),
    ("raw_orders", "raw_order_payments", "order_id"),
    ("raw_orders", "raw_order_reviews", "order_id"),
    ("raw_orders", "raw_customers", "customer_id"),
    ("raw_order_items", "raw_sellers", "seller_id"),
    ("raw_order_items", "raw_products", "product_id"),
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and percentage (one decimal) of every declared column of the nine raw tables."""
    raw = RawTables(spark, data_dir)
    parts = [P.null_profile(getattr(raw, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "null_count", "null_pct")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw table with a declared key, how many key values occur on more than one row."""
    raw = RawTables(spark, data_dir)
    parts = [
        P.duplicate_key_count(getattr(raw, t), k).select(F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), "duplicate_keys")
        for t, k in DECLARED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest purchase date of all orders, with the number of order rows."""
    o = RawTables(spark, data_dir).raw_orders.select(parse_time_or_date("order_purchase_timestamp").alias("ts"))
    return P.date_range(o, "ts")


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the six key relationships, graded pass (>= 95), warn (>= 80) or fail."""
    raw = RawTables(spark, data_dir)
    parts = [
        P.join_coverage(getattr(raw, lt), getattr(raw, rt), key, f"{lt}->{rt}") for lt, rt, key in COVERAGE_PAIRS
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_raw_tables(spark: SparkSession, data_dir: str, high_null: float = 10.0, lake: Lake | None = None) -> DataFrame:
    """Per raw table: rows, declared columns, duplicated key values and columns whose rounded NULL percentage
    exceeds ``high_null``.  The profile, the purchase date range and the join coverage are written as three
    report tables of ``lake`` (by default that of the data folder); a failed check is reported, never raised."""
    raw = RawTables(spark, data_dir)
    per_table = []
    for t in RAW_TABLES:
        df = getattr(raw, t)
        nulls = P.null_profile(df, t)
        high = nulls.groupBy("table_name").agg(
            F.first("_rows").alias("row_count"),
            F.array_join(F.array_sort(F.collect_list(F.when(F.col("null_pct") > high_null, F.col("column_name")))), ", ").alias("high_null_columns"),
        )
        if t in DECLARED_KEYS:
            dup = P.duplicate_key_count(df, DECLARED_KEYS[t])
        else:
            dup = spark.range(1).select(F.lit(None).cast("long").alias("duplicate_keys"))
        per_table.append(high.crossJoin(dup).select(
            "table_name", "row_count", F.lit(len(RAW_SCHEMAS[t].fields)).alias("column_count"), "duplicate_keys", "high_null_columns"
        ))
    profile = reduce(DataFrame.unionByName, per_table)
    lake = lake or lake_of(spark, data_dir)
    lake.save(order_date_range(spark, data_dir), "report_order_date_range")
    lake.save(join_coverage(spark, data_dir), "report_join_coverage")
    return lake.save(profile, "report_raw_profile")
