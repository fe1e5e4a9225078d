"""Loading a delivery of CSV exports by their file names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.sources.lake import Lake, lake_of
from parcelscope.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from parcelscope.sources.tables import read_raw_csv

# The fewest rows that a complete export of each table holds.
MIN_ROWS = {
    "raw_orders": 90_000, "raw_order_items": 100_000, "raw_order_payments": 90_000, "raw_order_reviews": 90_000,
    "raw_customers": 90_000, "raw_sellers": 3_000, "raw_products": 30_000, "raw_geolocation": 900_000,
    "raw_category_translation": 50,
}


def export_name(table: str) -> str:
    """The file name under which the marketplace exports ``table``."""
    if table == "raw_category_translation":
        return "product_category_name_translation.csv"
    return f"{table.removeprefix('raw_')}_dataset.csv"


def load_csv_exports(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Load the nine CSV exports in ``folder`` (each a file, or a folder of files) into the raw tables, and audit them.

    Every export is opened before any table is replaced, so a missing one raises and leaves all tables as they were.  A
    table with fewer rows than a complete export has is loaded all the same, and marked 'WARN'."""
    lake = lake or lake_of(spark, folder)
    exports = {name: read_raw_csv(spark, f"{folder.rstrip('/')}/{export_name(name)}", name) for name in RAW_TABLES}
    return reduce(DataFrame.unionByName, [_audit(lake.save(rows, name), name) for name, rows in exports.items()])


def _audit(table: DataFrame, name: str) -> DataFrame:
    columns = RAW_SCHEMAS[name].names
    text = [c for c, kind in table.dtypes if kind == "string"]
    nulls = sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0))
    chars = sum((F.coalesce(F.length(c), F.lit(0)).cast("long") for c in text), F.lit(0))
    totals = table.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(chars), F.lit(0)).cast("long").alias("text_chars"),
    )
    least = F.lit(MIN_ROWS[name]).cast("long")
    return totals.select(
        F.lit(name).alias("table_name"), F.lit(export_name(name)).alias("file_name"), "row_count",
        F.lit(len(columns)).alias("column_count"), "null_count", "text_chars", least.alias("min_rows"),
        F.when(F.col("row_count") >= least, "OK").otherwise("WARN").alias("status"),
    )
