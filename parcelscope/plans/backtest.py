"""How the late-delivery model does on orders and requests that came after what it learned from."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.boosting import fixed_layout
from parcelscope.operators.encoding import fit_vocabulary
from parcelscope.operators.metrics import precision_recall_f1, roc_auc
from parcelscope.plans.features import NUMERIC_FEATURES, model_feature_rows
from parcelscope.plans.models import ModelStore, TrainingSettings, feature_stage, late_probability, score_requests_frame, train_all
from parcelscope.sources.lake import Lake, lake_of
from parcelscope.sources.tables import read_request_outcomes, read_score_requests


def _fit(train: DataFrame, rows: int, late: int):
    """A balanced logistic model whose gap fillings and state levels come from ``train`` alone."""
    middle = train.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in NUMERIC_FEATURES]).first().asDict()
    stage, inputs, _ = feature_stage(fit_vocabulary(train), {c: m if m is not None else 0.0 for c, m in middle.items()})
    weight = F.when(F.col("is_late") == 1, rows / (2 * late)).otherwise(rows / (2 * (rows - late)))
    model = LogisticRegression(featuresCol="features", labelCol="is_late", weightCol="_weight", maxIter=100, regParam=0.01)
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    return Pipeline(stages=[stage, assembler, model]).fit(train.withColumn("_weight", weight))


def backtest_late_model(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """For each purchase quarter: a model trained on the orders delivered before it, tested on the orders placed in it.

    Features hold what was known when each order was placed or paid, so nothing recorded from a quarter's start on changes
    its model.  Quarters without earlier deliveries of both kinds are left out.  Every tested order's late probability
    is stored in the lake's table ``late_backtest``, by quarter.  The quarters are fitted one after the other; their number
    grows with the calendar, not with the orders."""
    rows = fixed_layout(model_feature_rows(spark, data_dir, known_history=True, fill_medians=False), "order_id")
    start = F.date_trunc("quarter", "order_purchase_timestamp").cast("timestamp_ntz")
    rows = rows.withColumn("_quarter", start)
    tested, sizes = [], []
    for (quarter,) in rows.where("_quarter IS NOT NULL").select("_quarter").distinct().orderBy("_quarter").collect():
        train = rows.where(F.col("order_delivered_customer_date") < F.lit(quarter))
        n, late = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("is_late"), F.lit(0))).first()
        if 0 < late < n:
            name = f"{quarter.year}-Q{(quarter.month + 2) // 3}"
            scored = late_probability(_fit(train, n, late), rows.where(F.col("_quarter") == F.lit(quarter)))
            tested.append(scored.select(F.lit(name).alias("quarter"), "order_id", "is_late", "late_probability"))
            sizes.append((name, n, late))
    result = spark.createDataFrame(sizes, "quarter string, train_rows long, train_late long")
    none = spark.createDataFrame([], "quarter string, order_id string, is_late int, late_probability double")
    scored = (lake or lake_of(spark, data_dir)).save(reduce(DataFrame.unionByName, tested, none), "late_backtest", partition_by=("quarter",))
    counts = scored.groupBy("quarter").agg(F.count(F.lit(1)).alias("test_rows"), F.sum("is_late").cast("long").alias("test_late"))
    return result.join(counts, "quarter").join(_metrics(scored, "is_late", "quarter"), "quarter")


def _metrics(scored: DataFrame, label: str, group: str) -> DataFrame:
    """AUC, and precision, recall and F1 at a probability of one half, of each group."""
    flagged = scored.withColumn("_flagged", (F.col("late_probability") >= 0.5).cast("int"))
    return roc_auc(scored, label, "late_probability", [group]).join(precision_recall_f1(flagged, label, "_flagged", [group]), group)


def monitor_late_model(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings(), store: ModelStore | None = None
) -> DataFrame:
    """The saved model against what became of the requests it scored, by the week (from Monday) they were received in.

    A request's outcome is its latest report, and is known once that says delivered and when."""
    trained = train_all(spark, data_dir, settings, store=store)
    week = F.to_date(F.date_trunc("week", "received_at")).alias("week_start")
    scored = score_requests_frame(trained, read_score_requests(spark, data_dir)).select("request_id", week, "parse_error", "late_probability")
    latest = F.max_by(F.struct("order_status", "delivered_at", "estimated_delivery_at"), F.struct("reported_at", "report_id")).alias("r")
    outcomes = read_request_outcomes(spark, data_dir).where("reported_at IS NOT NULL").groupBy("request_id").agg(latest)
    known = F.col("r.delivered_at").isNotNull() & F.col("r.estimated_delivery_at").isNotNull() & (F.col("r.order_status") == "delivered")
    late = F.when(known, (F.col("r.delivered_at") > F.col("r.estimated_delivery_at")).cast("int")).alias("late")
    rows = fixed_layout(scored.join(outcomes.select("request_id", late), "request_id", "left"), "request_id")
    judged = rows.where("parse_error IS NULL AND late IS NOT NULL")
    weeks = rows.groupBy("week_start").agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("parse_error").isNull()).alias("valid_requests"))
    found = judged.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("known_outcomes"), F.sum("late").cast("long").alias("late_outcomes"), F.avg("late_probability").alias("mean_probability")
    )
    joined = weeks.join(found, "week_start", "left").join(_metrics(judged, "late", "week_start"), "week_start", "left")
    return joined.fillna(0, ["known_outcomes", "late_outcomes"]).fillna(0.0, ["precision", "recall", "f1"]).select(
        *weeks.columns, *found.columns[1:], "auc", "precision", "recall", "f1"
    )
