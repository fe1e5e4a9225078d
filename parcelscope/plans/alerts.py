"""Periods in which a seller delivers too many orders late.

A seller's rate after each delivery is a running share, and an order belongs to a period by how many periods had begun and
ended when it was placed.  Both are running sums over a seller's time line, which :func:`running_sums` cuts into days, so
a seller with a tenth of all orders is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.history import running_sums
from parcelscope.operators.orders import primary_seller_product
from parcelscope.plans.facts import Facts
from parcelscope.session import cut_lineage

ALERT_PERCENT = 15


def seller_alert_periods(spark: SparkSession, data_dir: str, percent: int = ALERT_PERCENT) -> DataFrame:
    """One row per seller and period: from the delivery that lifts the seller's late rate over all its deliveries so far
    above ``percent`` to the next one that leaves it at or below.  With the highest rate in the period, and the orders
    placed with the seller meanwhile and how many of them came late."""
    f = Facts(spark, data_dir)
    sellers = primary_seller_product(f.raw.raw_order_items).select("order_id", "seller_id")
    orders = cut_lineage(f.orders().join(sellers, "order_id").select(
        "seller_id", "is_delivered", "is_late", F.col("order_purchase_timestamp").alias("placed"), F.col("order_delivered_customer_date").alias("at")
    ))
    deliveries = orders.where("is_delivered = 1 AND at IS NOT NULL").groupBy("seller_id", "at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_late").alias("late")
    )
    rates = running_sums(deliveries, "seller_id", "at", ["n", "late"])

    def above(late: Column, n: Column) -> Column:
        return late * 100 > n * percent

    now = above(F.col("late_so_far"), F.col("n_so_far"))
    # Without deliveries before, both sums are 0 and the rate counts as not above.
    before = above(F.col("late_so_far") - F.col("late"), F.col("n_so_far") - F.col("n"))
    states = rates.select(
        "seller_id", "at", (F.col("late_so_far") / F.col("n_so_far")).alias("rate"), now.alias("above"),
        (now & ~before).cast("int").alias("begins"), (before & ~now).alias("ends"),
    )
    numbered = running_sums(states, "seller_id", "at", ["begins"]).where("begins_so_far > 0")
    periods = cut_lineage(numbered.groupBy("seller_id", F.col("begins_so_far").alias("period")).agg(
        F.min("at").alias("started_at"), F.min(F.when(F.col("ends"), F.col("at"))).alias("ended_at"),
        F.max(F.when(F.col("above"), F.col("rate"))).alias("peak_late_rate"),
    ))
    placed = orders_in_periods(periods, orders.where("placed IS NOT NULL"))
    return periods.join(placed, ["seller_id", "period"], "left").select(
        "seller_id", "started_at", "ended_at", "peak_late_rate",
        F.coalesce("orders_placed", F.lit(0)).cast("long").alias("orders_placed"),
        F.coalesce("late_orders", F.lit(0)).cast("long").alias("late_orders"),
    )


def orders_in_periods(periods: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and late orders placed in each seller's numbered periods.

    Periods of a seller never overlap, so no join by time is needed: on one time line with the orders, as many periods
    have begun by an order as its period's number, and fewer have ended.  At the same instant, a period's begin or end
    comes before an order."""
    nothing = F.lit(0)
    line = (
        periods.select("seller_id", F.col("started_at").alias("at"), nothing.alias("kind"), F.lit(1).alias("begun"), nothing.alias("ended"), nothing.alias("is_late"))
        .unionByName(periods.where("ended_at IS NOT NULL").select(
            "seller_id", F.col("ended_at").alias("at"), nothing.alias("kind"), nothing.alias("begun"), F.lit(1).alias("ended"), nothing.alias("is_late")))
        .unionByName(orders.select("seller_id", F.col("placed").alias("at"), F.lit(1).alias("kind"), nothing.alias("begun"), nothing.alias("ended"), "is_late"))
    )
    found = running_sums(line, "seller_id", "at", ["begun", "ended"], tiebreak=["kind"])
    return found.where("kind = 1 AND begun_so_far > ended_so_far").groupBy("seller_id", F.col("begun_so_far").alias("period")).agg(
        F.count(F.lit(1)).alias("orders_placed"), F.sum("is_late").alias("late_orders")
    )
