"""Jobs that build the raw, clean and master tables, audit them and export extracts.

Each clean-table job reads one raw export, cleans it and writes it to the
:class:`~parcelscope.sources.lake.Lake` of the exports' folder (or the one given), replacing the
table's earlier version in full, and returns the table as written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import cleaning as C
from parcelscope.operators import orders as O
from parcelscope.operators.merge import with_changes
from parcelscope.plans.facts import pct
from parcelscope.plans.features import model_feature_rows
from parcelscope.sources.lake import Lake, lake_of
from parcelscope.sources.schemas import CLEAN_TABLES, MASTER_TABLE, RAW_SCHEMAS, RAW_TABLES
from parcelscope.sources.tables import RawTables, read_raw_checked, read_raw_csv


def clean_orders(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write and return ``clean_orders``: one row per raw order with parsed times and derived flags."""
    return (lake or lake_of(spark, data_dir)).save(C.clean_orders(RawTables(spark, data_dir).raw_orders), "clean_orders")


def clean_order_items(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write and return ``clean_order_items``: typed items with their value including freight."""
    return (lake or lake_of(spark, data_dir)).save(C.clean_order_items(RawTables(spark, data_dir).raw_order_items), "clean_order_items")


def clean_payments(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write and return ``clean_payments``: one row per paid order."""
    return (lake or lake_of(spark, data_dir)).save(C.clean_payments(RawTables(spark, data_dir).raw_order_payments), "clean_payments")


def clean_reviews(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write and return ``clean_reviews``: typed reviews with low-score and comment flags."""
    return (lake or lake_of(spark, data_dir)).save(C.clean_reviews(RawTables(spark, data_dir).raw_order_reviews), "clean_reviews")


def clean_customers(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write and return ``clean_customers``: normalised city and state."""
    return (lake or lake_of(spark, data_dir)).save(C.clean_customers(RawTables(spark, data_dir).raw_customers), "clean_customers")


def clean_sellers(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write and return ``clean_sellers``: normalised city and state."""
    return (lake or lake_of(spark, data_dir)).save(C.clean_sellers(RawTables(spark, data_dir).raw_sellers), "clean_sellers")


def clean_products(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write and return ``clean_products``: English category, volume, and category-median gap filling."""
    raw = RawTables(spark, data_dir)
    return (lake or lake_of(spark, data_dir)).save(C.clean_products(raw.raw_products, raw.raw_category_translation), "clean_products")


def clean_geolocation(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write and return ``clean_geolocation``: one point per zip prefix."""
    return (lake or lake_of(spark, data_dir)).save(C.clean_geolocation(RawTables(spark, data_dir).raw_geolocation), "clean_geolocation")


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's English category name, else its own name, else 'unknown'."""
    raw = RawTables(spark, data_dir)
    return C.translate_categories(raw.raw_products, raw.raw_category_translation).select(
        "product_id", "product_category_name", "product_category_english"
    )


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items rolled up to one row per order."""
    r = O.order_item_rollup(RawTables(spark, data_dir).raw_order_items)
    return r.select(
        "order_id", "item_count", "total_price", "total_freight", "total_order_value", "avg_item_price",
        "seller_count", "product_count", "freight_to_price_ratio",
    )


def first_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seller of each order's first item."""
    return O.first_seller(RawTables(spark, data_dir).raw_order_items)


def primary_seller_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest seller id and smallest product id per order, independently."""
    return O.primary_seller_product(RawTables(spark, data_dir).raw_order_items)


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's newest review with score, low-score flag and comment flag."""
    return O.latest_review(RawTables(spark, data_dir).raw_order_reviews)


def master_rows(raw: RawTables) -> DataFrame:
    """The master table's rows over one load of the raw tables."""
    clean = {
        "clean_orders": C.clean_orders(raw.raw_orders),
        "clean_payments": C.clean_payments(raw.raw_order_payments),
        "clean_customers": C.clean_customers(raw.raw_customers),
        "clean_sellers": C.clean_sellers(raw.raw_sellers),
    }
    return O.orders_master(
        clean["clean_orders"], raw.raw_order_items, clean["clean_payments"], clean["clean_customers"],
        clean["clean_sellers"], raw.raw_order_reviews,
    )


def orders_master(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write and return the one-row-per-order master table (35 columns)."""
    return (lake or lake_of(spark, data_dir)).save(master_rows(RawTables(spark, data_dir)), MASTER_TABLE)


def refresh_master(raw: RawTables, lake: Lake) -> DataFrame:
    """Bring the stored master up to date with a later, complete load of the raw tables.

    Returns the updated master's rows with ``change``: 'inserted' when the order was not stored before, 'updated' when any
    column differs, else 'unchanged'.  Orders that the load no longer has leave the master.  The rows are written before
    they are compared and count only once the comparison is done, so a stop in between leaves the stored master as it
    was.  When nothing differs, the stored version stays the current one."""
    before = lake.current(MASTER_TABLE)
    written = lake.write(master_rows(raw), MASTER_TABLE)
    fresh = lake.rows(written)
    if before is None:
        lake.commit(written)
        return fresh.withColumn("change", F.lit("inserted"))
    stored = lake.rows(before)
    compared = lake.save(with_changes(stored, fresh, "order_id"), f"{MASTER_TABLE}_changes")
    removed = stored.join(fresh, "order_id", "left_anti")
    if not compared.where("change != 'unchanged'").isEmpty() or not removed.isEmpty():
        lake.commit(written)
    return compared


# Spark's own limit on the buckets of a table.
MOST_BUCKETS = 100_000


def build_clean_tables(spark: SparkSession, data_dir: str, lake: Lake | None = None, order_buckets: int | None = None) -> DataFrame:
    """Clean every raw table, build the master from the written clean tables, and summarise row counts and the
    late percentage of delivered orders.  Each table is written in full as Parquet.  The four order-keyed
    clean tables are bucketed by ``order_id`` into ``order_buckets`` buckets (by default as many as the
    session has shuffle partitions, which are sized to the input), so the master is built from them without shuffling them; the master is partitioned by
    purchase year."""
    lake = lake or lake_of(spark, data_dir)
    order_buckets = order_buckets or min(MOST_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    raw = RawTables(spark, data_dir)
    builders = {
        "clean_orders": lambda: C.clean_orders(raw.raw_orders),
        "clean_order_items": lambda: C.clean_order_items(raw.raw_order_items),
        "clean_payments": lambda: C.clean_payments(raw.raw_order_payments),
        "clean_reviews": lambda: C.clean_reviews(raw.raw_order_reviews),
        "clean_customers": lambda: C.clean_customers(raw.raw_customers),
        "clean_sellers": lambda: C.clean_sellers(raw.raw_sellers),
        "clean_products": lambda: C.clean_products(raw.raw_products, raw.raw_category_translation),
        "clean_geolocation": lambda: C.clean_geolocation(raw.raw_geolocation),
    }
    by_order = {"clean_orders", "clean_order_items", "clean_payments", "clean_reviews"}
    clean = {
        name: lake.save(build(), name, bucket_by=("order_id", order_buckets) if name in by_order else None)
        for name, build in builders.items()
    }
    rows = O.orders_master(
        clean["clean_orders"], clean["clean_order_items"], clean["clean_payments"], clean["clean_customers"],
        clean["clean_sellers"], clean["clean_reviews"], reviews_clean=True,
    )
    master = lake.save(rows, MASTER_TABLE, partition_by=("year_ordered",))
    tables = {**clean, MASTER_TABLE: master}
    counts = reduce(
        DataFrame.unionByName,
        [t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, t in tables.items()],
    )
    # The summary's late percentage parses times from full 'YYYY-MM-DD HH:MM:SS' text only.
    late = C.order_status_facts(raw.raw_orders).where(F.col("is_delivered") == 1).agg(
        pct(F.sum("is_late"), F.count(F.lit(1))).alias("late_pct")
    )
    return counts.crossJoin(late).select("table_name", "row_count", "late_pct")


def load_raw_tables(
    spark: SparkSession, data_dir: str, min_rows: int = 0, lake: Lake | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Load the nine raw exports with declared schemas into raw tables and audit their sizes.

    ``fmt`` is ``parquet`` (``<table>.parquet`` under ``data_dir``) or ``csv`` (a headed CSV folder
    ``<table>`` under ``data_dir``).  A missing input raises."""
    lake = lake or lake_of(spark, data_dir)
    audits = []
    for name in RAW_TABLES:
        src = read_raw_checked(spark, data_dir, name) if fmt == "parquet" else read_raw_csv(spark, f"{data_dir.rstrip('/')}/{name}", name)
        t = lake.save(src, name)
        audits.append(t.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(RAW_SCHEMAS[name].fields)).alias("column_count")
        ))
    a = reduce(DataFrame.unionByName, audits)
    return a.select("table_name", "row_count", "column_count",
                    F.when(F.col("row_count") >= min_rows, "OK").otherwise("WARN").alias("status"))


EXPECTED_TABLES: tuple[str, ...] = (*RAW_TABLES, *CLEAN_TABLES, MASTER_TABLE)


def catalog_check(spark: SparkSession, lake: Lake, expected: tuple[str, ...] = EXPECTED_TABLES) -> DataFrame:
    """Whether each expected table exists in ``lake``, with its row count (NULL when absent)."""
    rows = []
    for name in expected:
        if lake.exists(name):
            rows.append(lake.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("present"), "row_count"))
        else:
            rows.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(False).alias("present"), F.lit(None).cast("long").alias("row_count")))
    return reduce(DataFrame.unionByName, rows)


def check_catalog(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Load the raw tables into a lake, then report which expected raw, clean and master tables exist."""
    lake = lake or lake_of(spark, data_dir)
    load_raw_tables(spark, data_dir, lake=lake).collect()
    return catalog_check(spark, lake)


# Headed CSV with double-quote quoting and escaping; NULL is written as \N so that it stays distinct from
# empty text (written as ""); times are written without a zone.
CSV_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv_extract(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a headed CSV folder (NULL as ``\\N``, empty text as ``""``) and read it back with the
    same schema.  Text that is itself ``\\N`` gets one more backslash in the file."""
    text = [name for name, kind in df.dtypes if kind == "string"]
    marked = df.withColumns({c: F.regexp_replace(c, r"^(\\+N)\z", r"\\$1") for c in text})
    marked.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    back = df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(path)
    return back.withColumns({c: F.regexp_replace(c, r"^\\(\\+N)\z", "$1") for c in text})


def export_bi_extracts(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write three headed CSV extracts for a dashboard tool (order master, raw items, model features) into a
    new folder of the lake, and report rows and columns as read back."""
    lake = lake or lake_of(spark, data_dir)
    raw = RawTables(spark, data_dir)
    extracts = {
        "orders_master": master_rows(raw),
        "order_items": raw.raw_order_items,
        "model_features": model_feature_rows(spark, data_dir),
    }
    parts = []
    for name, df in extracts.items():
        back = write_csv_extract(df, lake.new_path(f"extracts/{name}"))
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("extract_name"), "row_count", F.lit(len(df.columns)).alias("column_count")))
    return reduce(DataFrame.unionByName, parts)
