"""Per-order roll-ups, top-1 picks and the one-row-per-order master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import has_text, parse_time_or_date


def item_facts(items: DataFrame) -> DataFrame:
    """One row per order with items: counts, money totals, mean price, distinct sellers and products, the
    freight-to-price ratio (0 when the price sum is not positive) and the seller of the first item, as in
    :func:`first_seller`.  Repeated rows count each time.

    One aggregation gives all of them.  The sets behind the distinct counts hold one order's sellers and products."""
    item, seller = F.col("order_item_id"), F.col("seller_id")
    first = F.min(F.struct(item.isNull().alias("a"), item.alias("b"), seller.isNull().alias("c"), seller.alias("seller_id")))
    r = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.sum(F.col("price") + F.col("freight_value")).alias("total_order_value"),
        F.avg("price").alias("avg_item_price"),
        F.size(F.collect_set("seller_id")).cast("long").alias("seller_count"),
        F.size(F.collect_set("product_id")).cast("long").alias("product_count"),
        first["seller_id"].alias("first_seller_id"),
    )
    ratio = F.when(F.col("total_price") > 0, F.col("total_freight") / F.col("total_price")).otherwise(F.lit(0.0))
    return r.withColumn("freight_to_price_ratio", ratio)


def order_item_rollup(items: DataFrame) -> DataFrame:
    """The counts, totals and ratio of :func:`item_facts`."""
    return item_facts(items).drop("first_seller_id")


def order_money(items: DataFrame) -> DataFrame:
    """Lean per-order freight and price sums (repeats counting) with the freight-to-price ratio."""
    r = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )
    return r.withColumn(
        "freight_to_price_ratio",
        F.when(F.col("total_price") > 0, F.col("total_freight") / F.col("total_price")).otherwise(F.lit(0.0)),
    )


def first_seller(items: DataFrame) -> DataFrame:
    """Seller of each order's lowest ``order_item_id``; among rows sharing it, the smallest seller id.

    ``row_number() == 1`` is planned as a group limit that keeps one row per order before the shuffle."""
    w = Window.partitionBy("order_id").orderBy(F.col("order_item_id").asc_nulls_last(), F.col("seller_id").asc_nulls_last())
    return (
        items.select("order_id", "order_item_id", "seller_id")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("order_id", "seller_id")
    )


def primary_seller_product(items: DataFrame) -> DataFrame:
    """Smallest seller id and smallest product id of each order, taken independently."""
    return items.groupBy("order_id").agg(F.min("seller_id").alias("seller_id"), F.min("product_id").alias("product_id"))


def latest_review(raw_reviews: DataFrame) -> DataFrame:
    """Each order's newest review: latest creation time (NULL earliest), then latest answer time (NULL earliest),
    then smallest review id.  Exact repeated rows pick the same review."""
    r = raw_reviews.select(
        "order_id", "review_id", "review_score",
        parse_time_or_date("review_creation_date").alias("_created"),
        parse_time_or_date("review_answer_timestamp").alias("_answered"),
        "review_comment_message",
    )
    w = Window.partitionBy("order_id").orderBy(
        F.col("_created").desc_nulls_last(), F.col("_answered").desc_nulls_last(), F.col("review_id").asc_nulls_last()
    )
    return (
        r.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "order_id", "review_id", "review_score",
            F.when(F.col("review_score").isin(1, 2), 1).otherwise(0).cast("int").alias("is_low_score"),
            has_text("review_comment_message").alias("has_comment"),
        )
    )


def latest_clean_review(clean_reviews: DataFrame) -> DataFrame:
    """:func:`latest_review` over already cleaned reviews (parsed times, flags computed)."""
    w = Window.partitionBy("order_id").orderBy(
        F.col("review_creation_date").desc_nulls_last(), F.col("review_answer_timestamp").desc_nulls_last(),
        F.col("review_id").asc_nulls_last(),
    )
    return (
        clean_reviews.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
        .select("order_id", "review_id", "review_score", "is_low_score", "has_comment")
    )


def orders_master(
    clean_orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    reviews_clean: bool = False,
) -> DataFrame:
    """The wide fact table: one row per order, left-joined to its item roll-up, payment roll-up, customer,
    first item's seller and latest review.  ``items`` are item rows (raw or clean); ``reviews`` are raw rows,
    or clean rows with ``reviews_clean``; ``payments`` is the clean per-order roll-up; ``customers`` and
    ``sellers`` are clean.  The order-keyed inputs are each reduced to one row per order before joining, so
    the joins never multiply rows, and when they are read from tables bucketed by ``order_id`` neither the
    reductions nor the joins shuffle."""
    seller = sellers.select(F.col("seller_id").alias("first_seller_id"), "seller_state", "seller_city")
    latest = latest_clean_review(reviews) if reviews_clean else latest_review(reviews)
    review = latest.select("order_id", "review_score", "is_low_score", "has_comment")
    m = (
        clean_orders.join(item_facts(items), "order_id", "left")
        .join(payments, "order_id", "left")
        .join(review, "order_id", "left")
        .join(seller, "first_seller_id", "left")
        .join(customers.select("customer_id", "customer_state", "customer_city", "customer_zip_code_prefix"), "customer_id", "left")
    )
    same = F.when(
        F.col("customer_state").isNotNull() & (F.col("customer_state") == F.col("seller_state")), 1
    ).otherwise(0).cast("int")
    return m.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date",
        "order_delivered_customer_date", "is_delivered", "is_late", "delivery_days", "order_to_approval_hrs",
        "day_of_week_ordered", "month_ordered", "year_ordered", "item_count", "total_price", "total_freight",
        "total_order_value", "avg_item_price", "freight_to_price_ratio", "seller_count", "product_count",
        "total_payment", "max_installments", "payment_types_count", "paid_credit_card", "paid_boleto",
        "customer_state", "customer_city", "customer_zip_code_prefix", "seller_state", "seller_city",
        same.alias("same_state"), "review_score", "is_low_score", "has_comment",
    )
