"""Distance, handoff and repeat-purchase analyses: where lateness comes from and what it costs.

The geolocation export gives many points per zip prefix; its clean form (one
mean point per prefix) places customers and sellers, so each order gets a
great-circle distance between its customer and its first item's seller.
Sellers' handoff to the carrier is measured against the items' shipping
limit.  Repeat purchases follow buyers across orders by ``customer_unique_id``.
Each job joins only small per-prefix, per-order or per-buyer tables to the
orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import hours_crossed, parse_time
from parcelscope.operators.cleaning import clean_geolocation
from parcelscope.plans.facts import Facts, ratio

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: F.Column, lng1: F.Column, lat2: F.Column, lng2: F.Column) -> F.Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def late_rate_by_distance(spark: SparkSession, data_dir: str, band_km: float = 250.0) -> DataFrame:
    """Delivered orders with items, banded by the distance between the customer's and the first item's seller's
    zip-prefix centroids: orders, late rate, mean order freight and mean delivery days per band.
    Orders whose customer or seller cannot be placed form a band of their own, NULL."""
    f = Facts(spark, data_dir)
    points = clean_geolocation(f.raw.raw_geolocation).select("zip_code_prefix", "lat", "lng")
    cust = f.raw.raw_customers.select("customer_id", "customer_zip_code_prefix").join(
        points.withColumnsRenamed({"zip_code_prefix": "customer_zip_code_prefix", "lat": "c_lat", "lng": "c_lng"}), "customer_zip_code_prefix", "left")
    sell = f.raw.raw_sellers.select("seller_id", "seller_zip_code_prefix").join(
        points.withColumnsRenamed({"zip_code_prefix": "seller_zip_code_prefix", "lat": "s_lat", "lng": "s_lng"}), "seller_zip_code_prefix", "left")
    d = f.orders().where(F.col("is_delivered") == 1).select("order_id", "customer_id", "is_late", "delivery_days")
    d = (
        d.join(f.order_seller_state().select("order_id", "seller_id"), "order_id")
        .join(f.order_freight().select("order_id", "total_freight"), "order_id")
        .join(cust, "customer_id", "left").join(sell, "seller_id", "left")
    )
    km = haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
    band = (F.floor(km / F.lit(band_km)) * F.lit(band_km)).cast("long")
    g = d.groupBy(band.alias("distance_band_km")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.avg("is_late").alias("late_rate"),
        F.avg("total_freight").alias("mean_freight"), F.avg("delivery_days").alias("mean_delivery_days"),
    )
    return g.orderBy("distance_band_km")


def seller_handoff_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller of delivered orders (first item's seller): orders with a carrier handoff time, mean hours from
    approval to handoff (hour boundaries crossed, handoffs recorded before approval left out), the share handed
    over after the order's earliest item shipping limit, and the late-delivery rate of its delivered orders."""
    f = Facts(spark, data_dir)
    raw = f.raw.raw_orders.select("order_id", parse_time("order_delivered_carrier_date").alias("carrier"))
    limits = f.raw.raw_order_items.groupBy("order_id").agg(F.min(parse_time("shipping_limit_date")).alias("limit"))
    d = (
        f.orders().where(F.col("is_delivered") == 1).select("order_id", "order_approved_at", "is_late")
        .join(raw, "order_id").join(limits, "order_id", "left")
        .join(f.order_seller_state().select("order_id", "seller_id"), "order_id")
    )
    hrs = hours_crossed(F.col("order_approved_at"), F.col("carrier"))
    g = d.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("carrier").isNotNull()).alias("handed_over"),
        F.avg(F.when(hrs >= 0, hrs)).alias("mean_handoff_hrs"),
        F.count_if(F.col("carrier") > F.col("limit")).alias("_missed"),
        F.avg("is_late").alias("late_rate"),
    )
    return g.select(
        "seller_id", "delivered_orders", "handed_over", "mean_handoff_hrs",
        ratio("_missed", "handed_over").alias("missed_limit_share"), "late_rate",
    )


def repeat_purchase_after_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do buyers come back after a late first delivery?  Per buyer (``customer_unique_id``), the first order by
    purchase time (then order id) among orders with a purchase time; buyers whose first order was delivered
    are split by whether it was late, with the share that placed any later order.

    Each buyer's first order and order count come from aggregations, which combine map-side, so a very
    frequent buyer never sends all of its orders to one task."""
    f = Facts(spark, data_dir)
    o = f.orders().where(F.col("order_purchase_timestamp").isNotNull()).join(
        f.customer_states().select("customer_id", "customer_unique_id"), "customer_id"
    )
    first = o.groupBy("customer_unique_id").agg(
        F.min(F.struct("order_purchase_timestamp", "order_id", "is_delivered", "is_late")).alias("_first"),
        F.count(F.lit(1)).alias("orders"),
    )
    delivered_first = first.where(F.col("_first.is_delivered") == 1)
    status = F.when(F.col("_first.is_late") == 1, F.lit("Late")).otherwise(F.lit("On-Time"))
    return delivered_first.groupBy(status.alias("first_delivery_status")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") > 1).alias("repeat_buyers"),
        (F.count_if(F.col("orders") > 1) / F.count(F.lit(1))).alias("repeat_share"),
    )
