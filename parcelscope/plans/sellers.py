"""Seller, category and state rankings and scorecards.

Seller-level figures count distinct (seller, order) pairs, so an order with
several items of one seller counts once for that seller.  The pairs are
formed by an aggregation, which combines map-side, so a seller holding a large
share of all items does not become one task's whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions import norm_state
from parcelscope.plans.facts import Facts, ranked, ratio


def _seller_order_pairs(f: Facts) -> DataFrame:
    return f.raw.raw_order_items.select("seller_id", "order_id").distinct()


def seller_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: distinct orders and late rate over all its orders, worst first."""
    f = Facts(spark, data_dir)
    pairs = _seller_order_pairs(f).join(f.orders().select("order_id", "is_late"), "order_id")
    g = pairs.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("is_late").cast("long").alias("late_orders"))
    return g.select("seller_id", "orders", "late_orders", ratio("late_orders", "orders").alias("late_rate")).orderBy(
        F.desc("late_rate"), F.desc("orders"), F.asc("seller_id")
    )


def worst_sellers(spark: SparkSession, data_dir: str, year: int = 2018, k: int = 10, min_orders: int = 1) -> DataFrame:
    """Sellers with the highest late rate among their delivered orders purchased in ``year``."""
    f = Facts(spark, data_dir)
    d = f.orders().where((F.col("is_delivered") == 1) & (F.col("year_ordered") == year)).select("order_id", "is_late")
    g = _seller_order_pairs(f).join(d, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("is_late").cast("long").alias("late_orders")
    )
    g = g.where(F.col("delivered_orders") >= min_orders).withColumn("late_rate", ratio("late_orders", "delivered_orders"))
    top = ranked(g, [F.desc("late_rate"), F.desc("delivered_orders"), F.asc("seller_id")], k)
    return top.select("rank", "seller_id", "delivered_orders", "late_orders", "late_rate")


def most_late_sellers(
    spark: SparkSession, data_dir: str, k: int = 1, year: int | None = None, quarter: int | None = None
) -> DataFrame:
    """Sellers with the most late orders, optionally within a purchase year and quarter."""
    f = Facts(spark, data_dir)
    late = f.orders().where(F.col("is_late") == 1)
    if year is not None:
        late = late.where(F.col("year_ordered") == year)
    if quarter is not None:
        late = late.where(F.quarter("order_purchase_timestamp") == quarter)
    g = _seller_order_pairs(f).join(late.select("order_id"), "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("late_orders")
    )
    return ranked(g, [F.desc("late_orders"), F.asc("seller_id")], k).select("rank", "seller_id", "late_orders")


def seller_state_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate per first-item seller state as a multiple of the national late rate (delivered orders with items)."""
    f = Facts(spark, data_dir)
    d = f.orders().where(F.col("is_delivered") == 1).select("order_id", "is_late").join(
        f.order_seller_state().select("order_id", "seller_state"), "order_id"
    )
    g = d.groupBy("seller_state").agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum("is_late").alias("_late"))
    everything = Window.partitionBy()
    national = ratio(F.sum("_late").over(everything), F.sum("delivered_orders").over(everything))
    g = g.select("seller_state", "delivered_orders", ratio("_late", "delivered_orders").alias("late_rate"), national.alias("_nat"))
    return g.select("seller_state", "delivered_orders", "late_rate", F.when(F.col("_nat") != 0, F.col("late_rate") / F.col("_nat")).alias("lift"))


def _pair_outcomes(f: Facts, pairs: DataFrame, key: str) -> DataFrame:
    """Per ``key``: distinct orders, delivered orders, late rate among delivered, mean latest review score."""
    o = f.orders().select("order_id", "is_delivered", "is_late")
    p = pairs.join(o, "order_id", "left").join(f.latest_scores(), "order_id", "left")
    g = p.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_delivered") == 1).alias("delivered_orders"),
        F.count_if(F.col("is_late") == 1).alias("_late"),
        F.avg("review_score").alias("mean_review_score"),
    )
    return g.withColumn("late_rate", ratio("_late", "delivered_orders")).drop("_late")


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seller of the items: items, revenue, freight, orders, delivered orders, late rate,
    mean latest review score and the seller's normalised state."""
    f = Facts(spark, data_dir)
    items = f.raw.raw_order_items
    money = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")
    )
    outcomes = _pair_outcomes(f, _seller_order_pairs(f), "seller_id")
    states = f.raw.raw_sellers.select("seller_id", norm_state("seller_state").alias("seller_state"))
    return money.join(outcomes, "seller_id").join(states, "seller_id", "left").select(
        "seller_id", "seller_state", "items", "revenue", "freight", "orders", "delivered_orders", "late_rate", "mean_review_score"
    )


def top_categories(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Categories with the highest revenue (sum of item price, freight excluded)."""
    items = Facts(spark, data_dir).item_categories()
    g = items.groupBy("category").agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items"))
    return ranked(g, [F.desc("revenue"), F.asc("category")], k).select("rank", "category", "revenue", "items")


def category_freight_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight-to-price ratio of sums per product category."""
    items = Facts(spark, data_dir).item_categories()
    g = items.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("total_price"), F.sum("freight_value").alias("total_freight")
    )
    return g.select("category", "items", "total_price", "total_freight", ratio("total_freight", "total_price").alias("freight_to_price_ratio"))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category: items, revenue, freight ratio, orders, late rate and mean latest review score."""
    f = Facts(spark, data_dir)
    items = f.item_categories()
    money = items.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("_freight")
    )
    money = money.withColumn("freight_to_price_ratio", ratio("_freight", "revenue"))
    outcomes = _pair_outcomes(f, items.select("category", "order_id").distinct(), "category")
    return money.join(outcomes, "category").select(
        "category", "items", "revenue", "freight_to_price_ratio", "orders", "late_rate", "mean_review_score"
    )


def top_states_freight(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customer states with most orders, with the mean order freight of their orders that have items."""
    f = Facts(spark, data_dir)
    o = f.orders_with_state(False).where(F.col("customer_state").isNotNull()).select("order_id", "customer_state")
    o = o.join(f.order_freight().select("order_id", "total_freight"), "order_id", "left")
    g = o.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), F.avg("total_freight").alias("mean_freight"))
    return ranked(g, [F.desc("orders"), F.asc("customer_state")], k).select("rank", "customer_state", "orders", "mean_freight")
