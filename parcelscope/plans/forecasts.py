"""What past orders tell about coming ones: next month's sales of a category, and a delivery date that can be kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions import calendar_days
from parcelscope.plans.facts import Facts, pct
from parcelscope.session import cut_lineage
from parcelscope.sources.lake import Lake, lake_of

# Shares that the newest month may have in a category's level; 1.0 repeats the last month.
WEIGHTS = tuple(i / 10 for i in range(1, 11))
# The months before the forecast on which the weights are compared.
JUDGED_MONTHS = 6


def forecast_category_sales(spark: SparkSession, data_dir: str, month: str = "2018-08") -> DataFrame:
    """Sales (sum of item prices) of each category expected in ``month`` ('YYYY-MM'), beside those of the month before and
    what was then sold.

    The forecast is an exponentially smoothed level.  All categories share one weight for the newest month: the one whose
    forecasts of the last few months before ``month`` were the least wrong, summed over all categories.  Nothing purchased
    later has a part in it.  Categories first sold from ``month`` on are left out."""
    f = Facts(spark, data_dir)
    target = F.to_date(F.lit(f"{month}-01"))
    purchased = F.to_date(F.date_trunc("month", "order_purchase_timestamp")).alias("_month")
    orders = f.orders().where("order_purchase_timestamp IS NOT NULL").select("order_id", purchased)
    sales = f.item_categories().join(orders, "order_id").where(F.col("_month") <= target)
    sales = cut_lineage(sales.groupBy("category", "_month").agg(F.sum("price").alias("_sales")))
    last = F.add_months(target, -1)

    # One short row per category: its sales in every month from its first one on, months without sales as 0.
    past = sales.where(F.col("_month") < target).groupBy("category").agg(
        F.min("_month").alias("_first"), F.map_from_entries(F.collect_list(F.struct("_month", "_sales"))).alias("_known")
    )
    months = F.sequence("_first", last, F.expr("INTERVAL 1 MONTH"))
    series = F.transform(months, lambda m: F.coalesce(F.element_at("_known", m), F.lit(0.0)))
    weighed = past.select("category", series.alias("_series"), F.explode(F.array(*map(F.lit, WEIGHTS))).alias("_weight"))
    weighed = weighed.select("category", "_weight", F.element_at("_series", -1).alias("last_sales"), _smoothed("_series", "_weight").alias("_s"))
    errors = weighed.groupBy("_weight").agg(F.sum("_s.error").alias("_error"))
    best = errors.agg(F.min_by("_weight", F.struct("_error", "_weight")).alias("_weight"))
    actual = sales.where(F.col("_month") == target).select("category", F.col("_sales").alias("actual_sales"))
    return weighed.join(best, "_weight").join(actual, "category", "left").select(
        "category", "last_sales", F.coalesce("actual_sales", F.lit(0.0)).alias("actual_sales"),
        F.greatest(F.col("_s.level"), F.lit(0.0)).alias("forecast_sales"),
    )


def _smoothed(series: str, weight: str) -> Column:
    """The smoothed level after a series, and how far the levels before each of its last months were off in total."""
    size, start = F.size(series), F.struct(F.element_at(series, 1).alias("level"), F.lit(0.0).alias("error"), F.lit(1).alias("at"))

    def step(state: Column, value: Column) -> Column:
        level, at = state["level"], state["at"] + 1
        miss = F.when(at > size - JUDGED_MONTHS, F.abs(value - level)).otherwise(0.0)
        return F.struct((level + F.col(weight) * (value - level)).alias("level"), (state["error"] + miss).alias("error"), at.alias("at"))

    return F.aggregate(F.slice(series, F.lit(2), size), start, step)


# The share of orders that should arrive by the promised date.
KEPT = 0.9
# A route, or else a customer state, needs this many earlier deliveries to have a promise of its own.
ENOUGH = 100
# Months after which nearly all orders have arrived.  Of newer orders only the fast ones have, so they make promises too short.
SETTLED_MONTHS = 2


def promise_delivery_dates(spark: SparkSession, data_dir: str, lake: Lake | None = None, kept: float = KEPT, enough: int = ENOUGH) -> DataFrame:
    """Per purchase month, how often a promised delivery date and the estimate given were kept, and how far off they were.

    An order's promise is its approval date plus the days within which the share ``kept`` of earlier orders on its route
    (first item's seller state to customer state) arrived.  Routes with fewer than ``enough`` earlier deliveries go by the
    customer state, and those with too few by all orders.  Earlier orders are those delivered before the purchase month
    began, and approved long enough before it where there are enough such; months without any are left out.  Every order's promise is stored in the lake's table ``delivery_promises``."""
    f = Facts(spark, data_dir)
    times = ["order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date", "order_estimated_delivery_date"]
    purchased, approved, delivered, estimated = map(F.col, times)
    orders = f.orders_with_state().where("order_status = 'delivered'").dropna(subset=times)
    orders = orders.join(f.order_seller_state().select("order_id", "seller_state"), "order_id", "left")
    to = F.coalesce("customer_state", F.lit("?"))
    orders = cut_lineage(orders.select(
        "order_id", F.to_date(F.date_trunc("month", purchased)).alias("month"), approved.alias("approved_at"),
        delivered.alias("delivered_at"), estimated.alias("estimated_at"), to.alias("state"),
        F.concat_ws(">", F.coalesce("seller_state", F.lit("?")), to).alias("route"), F.lit("all").alias("anywhere"),
    ))
    days = _days_to_promise(orders, kept)
    whole, part = days.where("area IS NULL").drop("area", "known"), days.where(F.col("known") >= enough).drop("known")
    promised = orders.join(whole.withColumnRenamed("days", "_any"), "month")
    for area in ("anywhere", "state", "route"):
        promised = promised.join(part.select("month", F.col("area").alias(area), F.col("days").alias(f"_{area}")), ["month", area], "left")
    date = F.date_add(F.to_date("approved_at"), F.coalesce("_route", "_state", "_anywhere", "_any").cast("int"))
    stored = (lake or lake_of(spark, data_dir)).save(promised.select(
        "order_id", F.date_format("month", "yyyy-MM").alias("month"), "approved_at", "delivered_at", "estimated_at", date.alias("promised_date")
    ), "delivery_promises")
    count = F.count(F.lit(1))
    return stored.groupBy("month").agg(
        count.alias("orders"),
        pct(F.count_if(F.col("delivered_at") <= F.col("estimated_at")), count).alias("estimate_kept_pct"),
        F.avg(calendar_days("approved_at", "estimated_at")).alias("estimate_days"),
        pct(F.count_if(F.to_date("delivered_at") <= F.col("promised_date")), count).alias("promise_kept_pct"),
        F.avg(calendar_days("approved_at", "promised_date")).alias("promise_days"),
    )


def _days_to_promise(orders: DataFrame, kept: float) -> DataFrame:
    """Per purchase month and area (a route, a state or anywhere): how many settled orders were delivered before the month,
    and within how many days of their approval the share ``kept`` of them arrived.  Rows without an area are for all orders
    delivered before the month, settled or not.

    Deliveries are first counted by area, months and days.  The counts grow with the calendar, not with the orders."""
    took = F.greatest(calendar_days("approved_at", "delivered_at"), F.lit(0)).alias("days")
    since, until = (F.to_date(F.date_trunc("month", c)) for c in ("approved_at", "delivered_at"))
    count = F.sum("_n").alias("_n")
    counts = orders.groupBy("route", "state", "anywhere", since.alias("_since"), until.alias("_until"), took).agg(F.count(F.lit(1)).alias("_n"))
    areas = F.array("route", "state", "anywhere", F.lit(None).cast("string"))
    counts = counts.select(F.explode(areas).alias("area"), "_since", "_until", "days", "_n").groupBy("area", "_since", "_until", "days").agg(count)
    settled = F.col("area").isNull() | (F.col("_since") <= F.add_months("month", -SETTLED_MONTHS))
    earlier = orders.select("month").distinct().join(counts, (F.col("_until") < F.col("month")) & settled).groupBy("month", "area", "days").agg(count)
    area = Window.partitionBy("month", "area")
    placed = earlier.withColumns({"known": F.sum("_n").over(area), "_within": F.sum("_n").over(area.orderBy("days"))})
    return placed.where(F.col("_within") >= kept * F.col("known")).groupBy("month", "area", "known").agg(F.min("days").alias("days"))
