"""Cleaning of each raw export into its typed, derived clean table.

Every function is a narrow projection except where the table itself is a
roll-up (payments, geolocation) or needs a lookup (products).  None drops
rows unless the roll-up defines one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import (
    calendar_days,
    delivered_flag,
    has_text,
    hours_crossed,
    late_flag,
    norm_city,
    norm_state,
    parse_time,
    parse_time_or_date,
    sunday_zero_weekday,
)
from parcelscope.operators.quantiles import fill_with_group_median

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def clean_orders(raw_orders: DataFrame, allow_bare_dates: bool = True) -> DataFrame:
    """Typed orders with delivered and late flags, delivery days, approval hours and purchase calendar parts.

    One row per raw order.  ``allow_bare_dates`` also accepts ``YYYY-MM-DD`` text as midnight.
    """
    parse = parse_time_or_date if allow_bare_dates else parse_time
    o = raw_orders.select(
        "order_id", "customer_id", "order_status",
        *[parse(c).alias(c) for c in ORDER_TIME_COLUMNS],
        delivered_flag("order_status", "order_delivered_customer_date").alias("is_delivered"),
    )
    purchase, delivery = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    return o.select(
        "order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS, "is_delivered",
        late_flag(F.col("is_delivered"), delivery, F.col("order_estimated_delivery_date")).alias("is_late"),
        F.when(F.col("is_delivered") == 1, calendar_days(purchase, delivery)).alias("delivery_days"),
        hours_crossed(purchase, F.col("order_approved_at")).alias("order_to_approval_hrs"),
        sunday_zero_weekday(purchase).alias("day_of_week_ordered"),
        F.month(purchase).cast("int").alias("month_ordered"),
        F.year(purchase).cast("int").alias("year_ordered"),
    )


def order_status_facts(raw_orders: DataFrame) -> DataFrame:
    """Narrow per-order facts most analyses need: ids, purchase time, delivered and late flags, delivery days.

    Times are parsed from full ``YYYY-MM-DD HH:MM:SS`` text only.
    """
    return clean_orders(raw_orders, allow_bare_dates=False).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_customer_date", "order_estimated_delivery_date", "is_delivered", "is_late",
        "delivery_days", "order_to_approval_hrs", "day_of_week_ordered", "month_ordered", "year_ordered",
    )


def clean_order_items(raw_items: DataFrame) -> DataFrame:
    """Typed items with ``total_item_value`` = price + freight; repeated rows stay."""
    return raw_items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        parse_time_or_date("shipping_limit_date").alias("shipping_limit_date"),
        "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
    )


def clean_payments(raw_payments: DataFrame) -> DataFrame:
    """One row per order with payments: total, most instalments, distinct types, card and boleto flags."""
    return raw_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment"),
        F.max("payment_installments").cast("int").alias("max_installments"),
        F.countDistinct("payment_type").alias("payment_types_count"),
        F.max(F.when(F.col("payment_type") == "credit_card", 1).otherwise(0)).cast("int").alias("paid_credit_card"),
        F.max(F.when(F.col("payment_type") == "boleto", 1).otherwise(0)).cast("int").alias("paid_boleto"),
    )


def clean_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Typed reviews with low-score and comment flags; no deduplication."""
    return raw_reviews.select(
        "review_id", "order_id", "review_score",
        F.when(F.col("review_score").isin(1, 2), 1).otherwise(0).cast("int").alias("is_low_score"),
        has_text("review_comment_message").alias("has_comment"),
        parse_time_or_date("review_creation_date").alias("review_creation_date"),
        parse_time_or_date("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """City trimmed and lower-cased, state trimmed and upper-cased; ids and zip prefix unchanged."""
    return raw_customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        norm_city("customer_city").alias("customer_city"),
        norm_state("customer_state").alias("customer_state"),
    )


def clean_sellers(raw_sellers: DataFrame) -> DataFrame:
    """City trimmed and lower-cased, state trimmed and upper-cased; id and zip prefix unchanged."""
    return raw_sellers.select(
        "seller_id", "seller_zip_code_prefix",
        norm_city("seller_city").alias("seller_city"),
        norm_state("seller_state").alias("seller_state"),
    )


def translate_categories(raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with ``product_category_english``: the translation, else the original name, else ``unknown``.

    The translation is a lookup keyed by its first column; it is left-joined, and Spark broadcasts it
    when its measured size is small.  Only the product columns and the English name are kept.
    """
    lookup = translation.select(
        F.col("product_category_name").alias("_category"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = raw_products.join(lookup, raw_products["product_category_name"] == lookup["_category"], "left")
    return joined.select(
        *raw_products.columns,
        F.coalesce(F.col("_english"), F.col("product_category_name"), F.lit("unknown")).alias("product_category_english"),
    )


def clean_products(raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """English category, volume from the three sizes, and weight and volume gaps filled with the category median."""
    p = translate_categories(raw_products, translation).select(
        "product_id", "product_category_english", "product_weight_g",
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("product_volume_cm3"),
        "product_photos_qty",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
    )
    filled = fill_with_group_median(p, ["product_category_english"], ["product_weight_g", "product_volume_cm3"])
    return filled.select(
        "product_id", "product_category_english", "product_weight_g", "product_volume_cm3",
        "product_photos_qty", "product_name_length", "product_description_length",
    )


def clean_geolocation(raw_geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: mean coordinates and the most common city and state, each chosen independently.

    Modes compare text exactly as stored (NULL ignored); ties go to the smallest value.  ``mode`` keeps a
    value-to-count map per group and combines it map-side, so a hot prefix costs only its distinct
    spellings, not its rows.
    """
    return raw_geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.mode("geolocation_city", True).alias("city"),
        F.mode("geolocation_state", True).alias("state"),
    )
