"""Delivery-time and lateness analyses over the raw exports.

"Delivered" means status exactly ``delivered`` with a delivery text present;
"late" means delivered with the parsed delivery strictly after the parsed
estimate.  Every job aggregates on executors; only group-sized results (a
row per state, score, month or bin) are ever ordered or ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions import norm_state
from parcelscope.operators.charts import chart_series
from parcelscope.operators.quantiles import box_stats, join_on_groups
from parcelscope.plans.facts import Facts, pct, ratio, share_of_total



def delivery_status() -> F.Column:
    """'Late' or 'On-Time' from ``is_late``."""
    return F.when(F.col("is_late") == 1, F.lit("Late")).otherwise(F.lit("On-Time"))


def late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of late and on-time deliveries among delivered orders."""
    d = Facts(spark, data_dir).orders().where(F.col("is_delivered") == 1)
    g = d.groupBy(delivery_status().alias("delivery_status")).agg(F.count(F.lit(1)).alias("orders"))
    return g.select("delivery_status", "orders", share_of_total("orders").alias("share_pct"))


def late_rate_by_state(spark: SparkSession, data_dir: str, min_orders: int = 500) -> DataFrame:
    """Customer states with more than ``min_orders`` delivered orders, worst late percentage first, beside the
    overall late percentage of all delivered orders."""
    d = Facts(spark, data_dir).orders_with_state().where(F.col("is_delivered") == 1)
    g = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("is_late").cast("long").alias("late_orders")
    )
    everything = Window.partitionBy()
    g = g.select(
        "customer_state", "delivered_orders", "late_orders",
        pct("late_orders", "delivered_orders").alias("late_pct"),
        pct(F.sum("late_orders").over(everything), F.sum("delivered_orders").over(everything)).alias("overall_late_pct"),
    )
    return g.where(F.col("delivered_orders") > min_orders).orderBy(F.desc("late_pct"), F.asc("customer_state"))


def _delivered_ratios(spark: SparkSession, data_dir: str, cap: float) -> DataFrame:
    f = Facts(spark, data_dir)
    d = f.orders().where(F.col("is_delivered") == 1).select("order_id", "is_late")
    return d.join(f.order_freight(), "order_id").where(F.col("freight_to_price_ratio") < cap).select(
        delivery_status().alias("delivery_status"), "freight_to_price_ratio"
    )


def freight_ratio_box(spark: SparkSession, data_dir: str, cap: float = 2.0) -> DataFrame:
    """Exact box-plot statistics of the freight-to-price ratio for late and on-time delivered orders with items
    and ratio below ``cap``."""
    b = box_stats(_delivered_ratios(spark, data_dir, cap), ["delivery_status"], "freight_to_price_ratio")
    return b.select("delivery_status", "orders", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def approx_freight_ratio_box(spark: SparkSession, data_dir: str, cap: float = 2.0, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the same ratio, one aggregation pass (rank error below count / ``accuracy``)."""
    r = _delivered_ratios(spark, data_dir, cap)
    g = r.groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("freight_to_price_ratio", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select("delivery_status", "orders", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def review_mix_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per late / on-time class of delivered, reviewed orders: the percentage of each latest review score."""
    f = Facts(spark, data_dir)
    d = f.orders().where(F.col("is_delivered") == 1).select("order_id", "is_late")
    r = d.join(f.latest_scores().where(F.col("review_score").isNotNull()), "order_id")
    cells = r.groupBy(delivery_status().alias("delivery_status"), "review_score").agg(F.count(F.lit(1)).alias("n"))
    cells = cells.withColumn("_pct", F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy("delivery_status")))
    return cells.groupBy("delivery_status").agg(
        *[F.max(F.when(F.col("review_score") == s, F.col("_pct"))).alias(f"score_{s}") for s in range(1, 6)]
    )


def monthly_trend(spark: SparkSession, data_dir: str, years: Sequence[int] = (2017, 2018)) -> DataFrame:
    """Delivered orders and late percentage per purchase month ('YYYY-MM') in the chosen years."""
    d = Facts(spark, data_dir).orders().where((F.col("is_delivered") == 1) & F.col("year_ordered").isin(*years))
    g = d.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("is_late").alias("_late")
    )
    return g.select("month", "delivered_orders", pct("_late", "delivered_orders").alias("late_pct")).orderBy("month")


def _delivery_day_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative delivery days of delivered orders."""
    d = Facts(spark, data_dir).orders().where(F.col("is_delivered") == 1)
    return d.where(F.col("delivery_days") >= 0).select(F.col("delivery_days").cast("double").alias("v"))


def avg_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery time in days over delivered orders (non-negative values)."""
    v = _delivery_day_values(spark, data_dir)
    return v.agg(F.count("v").alias("orders"), F.avg("v").alias("mean_delivery_days"))


def delivery_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of delivery days between the smallest and largest value, empty bins included.

    Bin i covers [min + i w, min + (i + 1) w); the last bin also holds the maximum; a constant input is one bin.
    """
    v = _delivery_day_values(spark, data_dir)
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n"))
    stats = stats.where(F.col("n") > 0).select(
        "lo", "hi", F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1)).alias("nb"),
        ((F.col("hi") - F.col("lo")) / F.lit(bins)).alias("w"),
    )

    def edge(i):
        return F.col("lo") + i * F.col("w")

    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int")
    fixed = (
        F.when(F.col("w") == 0, F.lit(0))
        .when(F.col("v") < edge(guess), guess - 1)
        .when(F.col("v") >= edge(guess + 1), guess + 1)
        .otherwise(guess)
    )
    assigned = join_on_groups(v, stats, []).select(F.least(F.greatest(fixed, F.lit(0)), F.col("nb") - 1).alias("bin"))
    counts = assigned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = join_on_groups(spark.range(bins).select(F.col("id").cast("int").alias("bin")), stats, []).where(F.col("bin") < F.col("nb"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        edge(F.col("bin")).alias("bin_start"),
        F.when(F.col("w") == 0, F.col("lo")).otherwise(edge(F.col("bin") + 1)).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out.orderBy("bin")


def delivery_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of delivery days on an even grid of ``points``, Scott's bandwidth
    (sample deviation x n^-1/5).  Repeated values are counted once with their multiplicity, then each
    distinct value contributes to every grid point; the sum is per grid point."""
    v = _delivery_day_values(spark, data_dir)
    stats = v.agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n"), F.stddev_samp("v").alias("s")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    counts = v.groupBy("v").agg(F.count(F.lit(1)).alias("m"))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    per_value = join_on_groups(counts, stats, []).select(
        "m", "v", "lo", "h", "n", step.alias("step"),
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i", "point"),
    )
    x = F.col("lo") + F.col("point") * F.col("step")
    contrib = F.col("m") * F.exp(-F.pow((x - F.col("v")) / F.col("h"), 2) / 2)
    summed = per_value.groupBy("point").agg(
        F.first(x).alias("x"), F.sum(contrib).alias("_k"), F.first("n").alias("n"), F.first("h").alias("h")
    )
    norm = F.lit(1.0) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return summed.select(F.col("point").cast("int").alias("point"), "x", (norm * F.col("_k")).alias("density")).orderBy("point")


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of raw payment rows per payment type, largest first."""
    p = Facts(spark, data_dir).raw.raw_order_payments
    g = p.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payments"))
    return g.select("payment_type", "payments", share_of_total("payments").alias("share_pct")).orderBy(
        F.desc("payments"), F.asc_nulls_first("payment_type")
    )


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each latest review score over all reviewed orders, delivered or not."""
    f = Facts(spark, data_dir)
    s = f.latest_scores().where(F.col("review_score").isNotNull()).join(f.raw.raw_orders.select("order_id"), "order_id", "left_semi")
    g = s.groupBy("review_score").agg(F.count(F.lit(1)).alias("orders"))
    return g.select("review_score", "orders", share_of_total("orders").alias("share_pct")).orderBy("review_score")


def freight_by_review(spark: SparkSession, data_dir: str, cap: float = 100.0) -> DataFrame:
    """Mean and exact box statistics of order freight per latest review score, for orders with freight below ``cap``."""
    f = Facts(spark, data_dir)
    o = f.raw.raw_orders.select("order_id").join(f.order_freight(), "order_id").where(F.col("total_freight") < cap)
    r = o.join(f.latest_scores().where(F.col("review_score").isNotNull()), "order_id")
    b = box_stats(r.select("review_score", "total_freight"), ["review_score"], "total_freight", with_mean=True)
    return b.select(
        "review_score", "orders", F.col("mean").alias("mean_freight"), "q1", "median", "q3",
        "lower_whisker", "upper_whisker", "outliers",
    ).orderBy("review_score")


def late_count_chart_series(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Bar-chart series of the customer states with the most late deliveries: title, ordered labels and values."""
    late = Facts(spark, data_dir).orders_with_state(False).where((F.col("is_late") == 1) & F.col("customer_state").isNotNull())
    g = late.groupBy("customer_state").agg(F.count(F.lit(1)).alias("late_orders"))
    return chart_series(g, "customer_state", "late_orders", "Late deliveries by customer state", limit)


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state, exact order counts."""
    d = Facts(spark, data_dir).orders_with_state().where((F.col("is_delivered") == 1) & F.col("delivery_days").isNotNull())
    g = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.percentile_approx("delivery_days", [0.5, 0.9], accuracy).alias("_q")
    )
    return g.select("customer_state", "orders", F.col("_q")[0].cast("long").alias("p50_days"), F.col("_q")[1].cast("long").alias("p90_days"))


def approx_distinct_buyers_by_state(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Exact orders and approximate distinct buyers (customer_unique_id) per customer state (HyperLogLog++)."""
    f = Facts(spark, data_dir)
    o = f.raw.raw_orders.select("customer_id").join(f.customer_states(), "customer_id")
    g = o.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_unique_id", rsd).alias("_b")
    )
    return g.select("customer_state", "orders", F.least("_b", "orders").alias("buyers"))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders, late rate over all orders (undelivered count on time) and mean order freight."""
    f = Facts(spark, data_dir)
    o = f.orders().select("order_id", "is_late")
    withf = o.join(f.order_freight().select("order_id", "total_freight"), "order_id", "left")
    return withf.agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.avg("is_late").alias("late_rate"),
        F.avg("total_freight").alias("mean_freight"),
    )


def state_late_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate per customer state over all orders, no minimum."""
    o = Facts(spark, data_dir).orders_with_state()
    return o.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), F.avg("is_late").alias("late_rate"))


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and late orders per purchase month 1 to 12, years pooled."""
    o = Facts(spark, data_dir).orders().where(F.col("order_purchase_timestamp").isNotNull())
    return o.groupBy("month_ordered").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("is_late").cast("long").alias("late_orders")
    ).orderBy("month_ordered")


def freight_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of order freight and latest review score over orders having both."""
    f = Facts(spark, data_dir)
    o = f.raw.raw_orders.select("order_id").join(f.order_freight().select("order_id", "total_freight"), "order_id")
    pairs = o.join(f.latest_scores().where(F.col("review_score").isNotNull()), "order_id")
    g = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.corr("total_freight", F.col("review_score").cast("double")).alias("_c"))
    return g.select("pairs", F.when((F.col("pairs") >= 2) & ~F.isnan("_c"), F.col("_c")).alias("correlation"))


def late_rate_by_approval(spark: SparkSession, data_dir: str, width: int = 12) -> DataFrame:
    """Late rate per ``width``-hour bucket of hours from purchase to approval; unknown hours form a NULL bucket."""
    o = Facts(spark, data_dir).orders()
    bucket = (F.floor(F.col("order_to_approval_hrs") / F.lit(width)) * F.lit(width)).cast("long")
    return o.groupBy(bucket.alias("approval_bucket_hrs")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("is_late").alias("late_rate")
    ).orderBy(F.asc_nulls_last("approval_bucket_hrs"))


def quarter_comparison(spark: SparkSession, data_dir: str, quarters: Sequence[int] = (1, 4)) -> DataFrame:
    """Late-delivery rate of delivered orders per chosen purchase quarter, years pooled."""
    d = Facts(spark, data_dir).orders().where(F.col("is_delivered") == 1)
    d = d.withColumn("quarter", F.quarter("order_purchase_timestamp").cast("int")).where(F.col("quarter").isin(*quarters))
    g = d.groupBy("quarter").agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum("is_late").cast("long").alias("late_orders"))
    return g.select("quarter", "delivered_orders", "late_orders", pct("late_orders", "delivered_orders").alias("late_pct")).orderBy("quarter")


def late_rate_for_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Late-delivery percentage of one purchase year; always one row, NULL rate when the year has no deliveries."""
    d = Facts(spark, data_dir).orders().where((F.col("is_delivered") == 1) & (F.col("year_ordered") == year))
    g = d.agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum("is_late").alias("_late"))
    return g.select(F.lit(year).cast("int").alias("year"), "delivered_orders", pct("_late", "delivered_orders").alias("late_pct"))


def on_time_vs_national(spark: SparkSession, data_dir: str, state: str = "QA") -> DataFrame:
    """On-time percentage of one customer state's delivered orders beside the national figure."""
    d = Facts(spark, data_dir).orders_with_state().where(F.col("is_delivered") == 1)
    wanted = norm_state(F.lit(state))
    mine = F.col("customer_state") == wanted
    g = d.agg(
        F.count_if(mine).alias("state_orders"),
        F.count_if(mine & (F.col("is_late") == 0)).alias("_state_on_time"),
        F.count(F.lit(1)).alias("national_orders"),
        F.count_if(F.col("is_late") == 0).alias("_on_time"),
    )
    return g.select(
        wanted.alias("state"), "state_orders", pct("_state_on_time", "state_orders").alias("state_on_time_pct"),
        "national_orders", pct("_on_time", "national_orders").alias("national_on_time_pct"),
    )


def state_pair_late_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate per (customer state, first-item seller state) pair of delivered orders with items."""
    f = Facts(spark, data_dir)
    d = f.orders_with_state().where(F.col("is_delivered") == 1).select("order_id", "customer_state", "is_late")
    d = d.join(f.order_seller_state().select("order_id", "seller_state"), "order_id")
    g = d.groupBy("customer_state", "seller_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("is_late").cast("long").alias("late_orders")
    )
    same = F.when(F.col("customer_state").isNotNull() & (F.col("customer_state") == F.col("seller_state")), 1).otherwise(0)
    return g.select(
        "customer_state", "seller_state", same.cast("int").alias("same_state"), "delivered_orders", "late_orders",
        ratio("late_orders", "delivered_orders").alias("late_rate"),
    )
