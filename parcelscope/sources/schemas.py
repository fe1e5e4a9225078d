"""Declared schemas of the raw marketplace exports.

Ids, zip prefixes and every time column are text, so leading zeros survive and
cleaning decides what a valid time is.  Columns are bound by name.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D = StringType(), IntegerType(), DoubleType()

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", S),
        ("order_approved_at", S), ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "raw_order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S), ("payment_installments", I), ("payment_value", D),
    ),
    "raw_order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S), ("customer_city", S), ("customer_state", S),
    ),
    "raw_sellers": _schema(("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I), ("product_description_lenght", I),
        ("product_photos_qty", I), ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S),
    ),
    "raw_category_translation": _schema(("product_category_name", S), ("product_category_name_english", S)),
}

SCORE_REQUESTS_SCHEMA = StructType(
    [StructField("request_id", LongType(), True), StructField("received_at", TimestampNTZType(), True), StructField("features_json", S, True)]
)

REQUEST_OUTCOMES_SCHEMA = StructType([
    StructField("report_id", LongType(), True), StructField("request_id", LongType(), True), StructField("reported_at", TimestampNTZType(), True),
    StructField("order_status", S, True), StructField("estimated_delivery_at", TimestampNTZType(), True), StructField("delivered_at", TimestampNTZType(), True),
])

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Declared single-column keys of the raw tables; items, payments and geolocation have none.
DECLARED_KEYS: dict[str, str] = {
    "raw_orders": "order_id",
    "raw_order_reviews": "review_id",
    "raw_customers": "customer_id",
    "raw_sellers": "seller_id",
    "raw_products": "product_id",
    "raw_category_translation": "product_category_name",
}

CLEAN_TABLES: tuple[str, ...] = (
    "clean_orders", "clean_order_items", "clean_payments", "clean_reviews", "clean_customers",
    "clean_sellers", "clean_products", "clean_geolocation",
)
MASTER_TABLE = "orders_master"
