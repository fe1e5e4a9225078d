"""Per-order and per-item facts that many jobs share, derived lazily from the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions import norm_state
from parcelscope.operators.cleaning import order_status_facts, translate_categories
from parcelscope.operators.orders import first_seller, latest_review, order_money
from parcelscope.sources.tables import RawTables


class Facts:
    """Shared derivations over one data directory.  Nothing is computed until an action runs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)

    def orders(self) -> DataFrame:
        """One row per raw order: ids, parsed times, is_delivered, is_late, delivery days, calendar parts."""
        return order_status_facts(self.raw.raw_orders)

    def customer_states(self) -> DataFrame:
        return self.raw.raw_customers.select("customer_id", "customer_unique_id", norm_state("customer_state").alias("customer_state"))

    def orders_with_state(self, keep_missing_customer: bool = True) -> DataFrame:
        """Orders with the customer's normalised state; NULL state when the customer is missing."""
        how = "left" if keep_missing_customer else "inner"
        return self.orders().join(self.customer_states().select("customer_id", "customer_state"), "customer_id", how)

    def order_freight(self) -> DataFrame:
        """Per order with items: item count, price and freight sums, freight-to-price ratio."""
        return order_money(self.raw.raw_order_items)

    def order_seller_state(self) -> DataFrame:
        """Per order with items: the seller of the lowest item number and that seller's normalised state."""
        sellers = self.raw.raw_sellers.select("seller_id", norm_state("seller_state").alias("seller_state"))
        return first_seller(self.raw.raw_order_items).join(sellers, "seller_id", "left").select("order_id", "seller_id", "seller_state")

    def latest_scores(self) -> DataFrame:
        """Per reviewed order: the latest review's score (may be NULL)."""
        return latest_review(self.raw.raw_order_reviews).select("order_id", "review_score")

    def item_categories(self) -> DataFrame:
        """Item rows with the product's English category ('unknown' also for a missing product)."""
        cats = translate_categories(self.raw.raw_products, self.raw.raw_category_translation).select(
            "product_id", "product_category_english"
        )
        items = self.raw.raw_order_items
        return items.join(cats, "product_id", "left").select(
            *items.columns, F.coalesce("product_category_english", F.lit("unknown")).alias("category")
        )


def share_of_total(count_col: str) -> F.Column:
    """100 x count / sum of counts over an already-aggregated, group-sized table."""
    return F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def pct(num: F.Column | str, den: F.Column | str) -> F.Column:
    """100 x num / den as a double, NULL when den is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, F.lit(100.0) * num / den).cast("double")


def ratio(num: F.Column | str, den: F.Column | str) -> F.Column:
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, num.cast("double") / den).cast("double")


def ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top ``k`` rows of a group-sized table by ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.partitionBy().orderBy(*order)).cast("int"))
