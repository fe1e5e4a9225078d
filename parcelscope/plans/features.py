"""Feature tables for late-delivery models, the split, samples and class weights.

``model_features`` is what the models train on: one row per delivered order
with items and a known product, its two states, nine numeric features and the
seller's earlier late rate.  ``order_features`` is a wider second set with
schedule, money and payment facts.  Missing numerics are filled with exact
whole-table medians computed by the distributed rank operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions import calendar_days
from parcelscope.operators.cleaning import clean_payments, clean_products
from parcelscope.operators.encoding import fit_vocabulary, vocabulary_table
from parcelscope.operators.history import known_before, prior_counts
from parcelscope.operators.orders import primary_seller_product as primary_of
from parcelscope.operators.quantiles import fill_with_group_median
from parcelscope.operators.split import sample_rows as sample_by_hash
from parcelscope.operators.split import stratified_split as split_by_hash
from parcelscope.plans.facts import Facts, pct
from parcelscope.session import cut_lineage
from parcelscope.sources.lake import Lake, lake_of

NUMERIC_FEATURES: tuple[str, ...] = (
    "product_weight_g", "product_volume_cm3", "freight_value", "price", "freight_to_price_ratio",
    "order_to_approval_hrs", "day_of_week_ordered", "month_ordered", "seller_recent_late_rate",
)
ORDER_FEATURE_NUMERICS: tuple[str, ...] = (
    "est_delivery_days", "day_of_week_ordered", "month_ordered", "order_to_approval_hrs", "total_price",
    "total_freight", "freight_to_price_ratio", "item_count", "total_payment", "max_installments",
    "payment_types_count", "paid_credit_card", "paid_boleto",
)


def _seller_history(f: Facts, buckets_per_day: int) -> DataFrame:
    d = f.orders().where(F.col("is_delivered") == 1).select("order_id", "order_purchase_timestamp", "is_late")
    rows = d.join(primary_of(f.raw.raw_order_items).select("order_id", "seller_id"), "order_id")
    return prior_counts(rows, "seller_id", "order_purchase_timestamp", ["order_id"], "is_late", buckets_per_day)


def seller_prior_late_rate(spark: SparkSession, data_dir: str, buckets_per_day: int = 1) -> DataFrame:
    """For each delivered order with items, its smallest-id seller's late share over that seller's earlier
    delivered orders (purchase time, then order id); 0.0 for a seller's first order."""
    h = _seller_history(Facts(spark, data_dir), buckets_per_day)
    rate = F.coalesce(F.try_divide(F.col("prior_flagged").cast("double"), F.col("prior_total")), F.lit(0.0))
    return h.select(
        "order_id", "seller_id", F.col("prior_flagged").alias("prior_late_orders"),
        F.col("prior_total").alias("prior_total_orders"), rate.alias("seller_recent_late_rate"),
    )


def _point_in_time(f: Facts, buckets_per_day: int, purchase_day: str | None = None) -> DataFrame:
    o = f.orders()
    sellers = primary_of(f.raw.raw_order_items).select("order_id", "seller_id")
    asked = o.where(F.col("order_purchase_timestamp").isNotNull())
    if purchase_day is not None:
        asked = asked.where(F.to_date("order_purchase_timestamp") == F.lit(purchase_day).cast("date"))
    queries = asked.select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "is_late",
        (F.col("order_status") == "delivered").alias("_status_delivered"),
    ).join(sellers, "order_id")
    events = o.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()).join(
        sellers, "order_id"
    ).select("seller_id", "order_delivered_customer_date", "is_late")
    k = known_before(queries, events, "seller_id", "order_purchase_timestamp", "order_delivered_customer_date", "is_late", buckets_per_day)
    own = (
        F.col("_status_delivered") & F.col("order_delivered_customer_date").isNotNull()
        & (F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"))
    )
    return k.select(
        "order_id", "seller_id",
        (F.col("known_events") - F.when(own, 1).otherwise(0)).cast("long").alias("known_deliveries"),
        (F.col("known_flagged") - F.when(own, F.col("is_late")).otherwise(0)).cast("long").alias("known_late"),
    )


def seller_late_rate_point_in_time(spark: SparkSession, data_dir: str, buckets_per_day: int = 1) -> DataFrame:
    """For every order with items and a purchase time, its smallest-id seller's late share over the seller's
    other deliveries completed strictly before the purchase."""
    k = _point_in_time(Facts(spark, data_dir), buckets_per_day)
    rate = F.coalesce(F.try_divide(F.col("known_late").cast("double"), F.col("known_deliveries")), F.lit(0.0))
    return k.select("order_id", "seller_id", "known_deliveries", "known_late", rate.alias("late_rate"))


def model_feature_rows(
    spark: SparkSession, data_dir: str, point_in_time: bool = False, buckets_per_day: int = 1, fill_medians: bool = True,
    purchase_day: str | None = None, known_history: bool = False,
) -> DataFrame:
    """Rows of ``model_features``.  By default: delivered orders with an estimate, items and a known product,
    with the seller history over earlier purchases.  With ``point_in_time`` every order with items is kept,
    its product known or not, and the history counts only deliveries completed before the purchase, so open orders can be scored;
    ``purchase_day`` then limits the rows (not the history they draw on) to one purchase date.  ``known_history`` keeps
    the default rows but takes the history known at the purchase; both options add the order's times."""
    f = Facts(spark, data_dir)
    o = f.orders_with_state().select(
        "order_id", "is_delivered", "is_late", "order_purchase_timestamp", "order_estimated_delivery_date",
        "order_delivered_customer_date", "customer_state", "order_to_approval_hrs", "day_of_week_ordered", "month_ordered",
    )
    if not point_in_time:
        o = o.where((F.col("is_delivered") == 1) & F.col("order_estimated_delivery_date").isNotNull())
    elif purchase_day is not None:
        o = o.where(F.to_date("order_purchase_timestamp") == F.lit(purchase_day).cast("date"))
    money = f.order_freight().select(
        "order_id", F.col("total_freight").alias("freight_value"), F.col("total_price").alias("price"), "freight_to_price_ratio"
    )
    primary = primary_of(f.raw.raw_order_items).select("order_id", "product_id")
    products = clean_products(f.raw.raw_products, f.raw.raw_category_translation).select(
        "product_id", "product_weight_g", "product_volume_cm3"
    )
    if point_in_time or known_history:
        hist = _point_in_time(f, buckets_per_day, purchase_day).select(
            "order_id",
            F.coalesce(F.try_divide(F.col("known_late").cast("double"), F.col("known_deliveries")), F.lit(0.0)).alias("seller_recent_late_rate"),
        )
    else:
        hist = _seller_history(f, buckets_per_day).select(
            "order_id",
            F.coalesce(F.try_divide(F.col("prior_flagged").cast("double"), F.col("prior_total")), F.lit(0.0)).alias("seller_recent_late_rate"),
        )
    rows = (
        o.join(primary, "order_id").join(products, "product_id", "left" if point_in_time else "inner")
        .join(hist, "order_id", "left" if known_history else "inner")
        .join(money, "order_id").join(f.order_seller_state().select("order_id", "seller_state"), "order_id", "left")
    )
    out = rows.select(
        "order_id", "is_late", "customer_state", "seller_state",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *(["order_purchase_timestamp", "order_delivered_customer_date", "is_delivered"] if point_in_time or known_history else []),
    )
    if not fill_medians:
        return out
    return fill_with_group_median(cut_lineage(out), [], list(NUMERIC_FEATURES))


def build_model_features(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write and return the late-delivery training table ``model_features``."""
    return (lake or lake_of(spark, data_dir)).save(model_feature_rows(spark, data_dir), "model_features")


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second feature set: one row per delivered order with schedule, money, payment, state and
    interstate features; numeric gaps filled with exact whole-table medians."""
    f = Facts(spark, data_dir)
    o = f.orders_with_state().where(F.col("is_delivered") == 1)
    o = o.select(
        "order_id", "is_late", "customer_state", "day_of_week_ordered", "month_ordered", "order_to_approval_hrs",
        calendar_days("order_purchase_timestamp", "order_estimated_delivery_date").alias("est_delivery_days"),
    )
    rows = (
        o.join(f.order_freight(), "order_id", "left")
        .join(clean_payments(f.raw.raw_order_payments), "order_id", "left")
        .join(f.order_seller_state().select("order_id", "seller_state"), "order_id", "left")
    )
    interstate = F.when(
        F.col("customer_state").isNotNull() & (F.col("customer_state") == F.col("seller_state")), 0
    ).otherwise(1).cast("int")
    typed = rows.select(
        "order_id", F.col("is_late").cast("int").alias("is_late"),
        *[F.col(c).cast("double").alias(c) for c in ORDER_FEATURE_NUMERICS],
        "customer_state", "seller_state", interstate.alias("is_interstate"),
    )
    return fill_with_group_median(cut_lineage(typed), [], list(ORDER_FEATURE_NUMERICS))


def _delivered_orders(f: Facts) -> DataFrame:
    return f.orders().where(F.col("is_delivered") == 1).select("order_id", "is_late")


def _delivered_with_items_states(f: Facts) -> DataFrame:
    d = f.orders_with_state().where(F.col("is_delivered") == 1).select("order_id", "customer_state")
    return d.join(f.order_seller_state().select("order_id", "seller_state"), "order_id")


def state_indicator_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot vocabulary of customer and seller states over delivered orders with items."""
    vocab = fit_vocabulary(_delivered_with_items_states(Facts(spark, data_dir)))
    return vocabulary_table(spark, vocab)


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable exact 80/20 train/test split of delivered orders, stratified by lateness."""
    d = _delivered_orders(Facts(spark, data_dir))
    return split_by_hash(d, "order_id", "is_late", test_share, seed).select("order_id", "is_late", "split")


def stratified_split_membership(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """The split of :func:`stratified_split` with the key that decides it: the MD5 of the seed, a colon and the order id.
    The smallest keys of each class are its test rows, so any engine can repeat the split."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), "order_id"))
    return stratified_split(spark, data_dir, test_share, seed).select("order_id", "is_late", key.alias("split_key"), "split")


def split_summary(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Size and late rate of the train and test parts of the split over delivered orders, with the model's
    feature count (nine numerics plus kept state indicators)."""
    f = Facts(spark, data_dir)
    s = split_by_hash(_delivered_orders(f), "order_id", "is_late", test_share, seed)
    vocab = fit_vocabulary(_delivered_with_items_states(f))
    g = s.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("is_late").cast("long").alias("late_rows"))
    return g.select(
        "split", "rows", "late_rows", pct("late_rows", "rows").alias("late_pct"),
        F.lit(len(NUMERIC_FEATURES) + len(vocab.feature_names)).cast("int").alias("feature_count"),
    )


def class_weights(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Balanced class weights (train rows / (2 x class rows)) and the boosting positive weight (negatives /
    positives) of the training part of the split."""
    s = split_by_hash(_delivered_orders(Facts(spark, data_dir)), "order_id", "is_late", test_share, seed)
    return class_weight_table(s.where(F.col("split") == "train"), "is_late")


def class_weight_table(train: DataFrame, label: str) -> DataFrame:
    """Per label of ``train``: rows, balanced weight and boosting weight."""
    g = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    total = F.sum("rows").over(everything)
    neg = F.sum(F.when(F.col("label") == 0, F.col("rows"))).over(everything)
    pos = F.sum(F.when(F.col("label") == 1, F.col("rows"))).over(everything)
    return g.select(
        "label", "rows",
        (total.cast("double") / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col("label") == 1, neg.cast("double") / pos).otherwise(F.lit(1.0)).alias("boosting_weight"),
    )


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly min(n, delivered orders) delivered orders, without replacement."""
    return sample_by_hash(_delivered_orders(Facts(spark, data_dir)), "order_id", n, seed).select("order_id", "is_late")


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, late and on-time counts and shares of ``order_features``, and NULLs left in each column."""
    of = order_features(spark, data_dir)
    cols = [c for c in of.columns if c != "order_id"]
    one = of.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("is_late") == 1).alias("late_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    long = one.select(
        "total_rows", "late_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])).alias("_c"),
    )
    return long.select(
        "_c.column_name", "_c.null_count", "total_rows", "late_rows",
        (F.col("total_rows") - F.col("late_rows")).alias("on_time_rows"), pct("late_rows", "total_rows").alias("late_pct"),
    )


def build_order_features(spark: SparkSession, data_dir: str, lake: Lake | None = None, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Write ``order_features`` with one-hot state indicators and a stored stratified split, partitioned by split."""
    of = order_features(spark, data_dir)
    vocab = fit_vocabulary(of)
    encoded = of.select("*", *vocab.indicator_columns())
    split = split_by_hash(encoded, "order_id", "is_late", test_share, seed)
    return (lake or lake_of(spark, data_dir)).save(split, "order_features", partition_by=("split",))
