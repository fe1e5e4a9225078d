"""Late-delivery models: training, evaluation, scoring and explanation.

Training rows are ``model_features`` (one per delivered order) split 80/20 by
the exact stratified split.  Each model is a ``PipelineModel`` of three
stages: a ``SQLTransformer`` that fills missing numerics with training medians
and one-hot encodes the two states with the fitted vocabulary, a
``VectorAssembler``, and the classifier.  So a stored model scores raw
feature columns by itself.

Fitted models live in a :class:`ModelStore` under a key made from the input
files (path, size, modification time) and the training settings: every job
that needs "the saved model" loads it once, and only the first one trains.
"""

from __future__ import annotations

import hashlib
import json
import sys
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from parcelscope.operators import treeshap as TS
from parcelscope.operators.boosting import boosted_trees, fixed_layout
from parcelscope.operators.drift import category_drift, numeric_drift
from parcelscope.operators.encoding import STATE_COLUMNS, Vocabulary, fit_vocabulary
from parcelscope.operators.metrics import confusion_counts, precision_recall_f1, roc_auc
from parcelscope.operators.quantiles import exact_percentiles
from parcelscope.operators.scoring import align_requests
from parcelscope.operators.split import sample_rows as sample_by_hash
from parcelscope.operators.split import stratified_split as split_by_hash
from parcelscope.plans.facts import Facts
from parcelscope.plans.features import NUMERIC_FEATURES, model_feature_rows
from parcelscope.session import checkpoint_dir, cut_lineage
from parcelscope.sources.lake import Lake, lake_of
from parcelscope.sources.tables import input_fingerprint, read_score_requests


def _ship_kernels() -> None:
    """Pickle the attribution kernels by value into Python tasks, so executors need no installed copy of
    this package."""
    cloudpickle.register_pickle_by_value(TS)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


MODEL_ORDER: tuple[str, ...] = ("logistic", "random_forest", "boosted_trees")
STORE_VERSION = "3"


@dataclass(frozen=True)
class TrainingSettings:
    """Settings of the three classifiers and the split.

    With ``point_in_time``, features hold only what is known at the purchase, and models learn from the orders delivered
    before the day ``known_by`` (all deliveries when it is None)."""

    test_share: float = 0.2
    seed: int = 42
    lr_max_iter: int = 1000
    lr_c: float = 1.0
    rf_trees: int = 100
    rf_depth: int = 10
    gbt_rounds: int = 200
    gbt_depth: int = 6
    gbt_rate: float = 0.1
    save_every: int = 50
    point_in_time: bool = False
    known_by: str | None = None

    @property
    def numerics(self) -> tuple[str, ...]:
        """Numeric features; the approval comes after the purchase, so point-in-time models do without it."""
        return tuple(c for c in NUMERIC_FEATURES if not (self.point_in_time and c == "order_to_approval_hrs"))

    def key(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)


@dataclass
class ModelMeta:
    """What a stored model needs besides its pipeline: feature names in vector order, vocabulary and medians."""

    feature_names: list[str]
    vocabulary: dict
    medians: dict
    models: list[str]
    winner: str

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @staticmethod
    def from_json(s: str) -> "ModelMeta":
        return ModelMeta(**json.loads(s))


def _sql_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def feature_stage(vocab: Vocabulary, medians: dict[str, float], numerics: Sequence[str] = NUMERIC_FEATURES) -> tuple[SQLTransformer, list[str], list[str]]:
    """The SQL stage producing assembler inputs ``f_0 .. f_k`` from raw feature columns, with their names."""
    exprs, names = [], []
    for c in numerics:
        m = medians.get(c)
        fill = f"coalesce(CAST(`{c}` AS DOUBLE), CAST({m!r} AS DOUBLE))" if m is not None else f"CAST(`{c}` AS DOUBLE)"
        exprs.append(fill)
        names.append(c)
    for col, levels in vocab.levels:
        for lv in levels:
            exprs.append(f"CASE WHEN `{col}` = {_sql_literal(lv)} THEN 1.0 ELSE 0.0 END")
            names.append(f"{col}_{lv}")
    cols = [f"f_{i}" for i in range(len(exprs))]
    sql = "SELECT *, " + ", ".join(f"{e} AS {c}" for e, c in zip(exprs, cols)) + " FROM __THIS__"
    return SQLTransformer(statement=sql), cols, names


MODEL_INPUTS = ("raw_orders", "raw_order_items", "raw_customers", "raw_sellers", "raw_products", "raw_category_translation")


class ModelStore:
    """Fitted models on shared storage under ``<root>/<key>/<part>/<attempt>``.

    Everything that can be used again is a part of its own: the training rows, each model, each stretch of boosting
    rounds and the final choice.  A part is written into a new attempt folder and counts once its marker stands under
    ``<root>/<key>/done/<part>``.  Nothing is overwritten or deleted, so a fit that stops half-way leaves the parts it
    finished and an unused folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_dir(spark)}/parcelscope/models").rstrip("/")

    def new_path(self, key: str, part: str) -> str:
        return f"{self.root}/{key}/{part}/fit-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"

    def finish(self, key: str, part: str, path: str, **info) -> dict:
        """Mark a part as finished; ``info`` is what its readers need besides the files."""
        mark = {"path": path, **info}
        marker = self.spark.range(1, numPartitions=1).select(F.lit(json.dumps(mark)).alias("value"))
        marker.write.mode("errorifexists").text(f"{self.root}/{key}/done/{part}/{path.rsplit('/', 1)[-1]}")
        return mark

    def finished(self, key: str, part: str) -> dict | None:
        """What was noted about the earliest finished attempt at a part, or None."""
        try:
            rows = self.spark.read.text(f"{self.root}/{key}/done/{part}/*").select("value").collect()
        except AnalysisException:
            return None
        return min((json.loads(r["value"]) for r in rows), key=lambda mark: mark["path"], default=None)

    def meta(self, key: str) -> ModelMeta | None:
        mark = self.finished(key, "choice")
        return mark and ModelMeta.from_json(mark["meta"])

    def path(self, key: str, part: str) -> str:
        mark = self.finished(key, part)
        if mark is None:
            raise ValueError(f"{self.root}/{key} holds no finished {part}")
        return mark["path"]

    def model(self, key: str, name: str) -> PipelineModel:
        return PipelineModel.load(self.path(key, name))


@dataclass
class TrainingData:
    """Training rows and what the models share.  The rows have no gaps, so ``encoder`` makes their features without the
    medians, which only the stored models need and which may still be on their way."""

    rows: DataFrame
    vocab: Vocabulary
    numerics: Sequence[str]
    assembler_inputs: list[str]
    feature_names: list[str]
    encoder: SQLTransformer
    pending: Future

    @property
    def medians(self) -> dict[str, float]:
        return self.pending.result()

    @property
    def stage(self) -> SQLTransformer:
        return feature_stage(self.vocab, self.medians, self.numerics)[0]


def training_data(spark: SparkSession, data_dir: str, settings: TrainingSettings, store: ModelStore, key: str) -> TrainingData:
    """Feature rows with ``label``, ``split`` and balanced/boosting weights, stored once for all fits."""
    def ready(stored: DataFrame, vocab: Vocabulary, medians: Future) -> TrainingData:
        encoder, cols, names = feature_stage(vocab, {}, settings.numerics)
        return TrainingData(stored, vocab, settings.numerics, cols, names, encoder, medians)

    mark = store.finished(key, "rows")
    if mark:
        known: Future = Future()
        known.set_result(mark["medians"])
        return ready(spark.read.parquet(mark["path"]), Vocabulary.from_json(mark["vocabulary"]), known)
    rows = model_feature_rows(spark, data_dir, point_in_time=settings.point_in_time)
    if settings.point_in_time:
        rows = rows.where((F.col("is_delivered") == 1) & F.col("order_delivered_customer_date").isNotNull())
        if settings.known_by:
            rows = rows.where(F.col("order_delivered_customer_date") < F.lit(settings.known_by).cast("timestamp_ntz"))
    vocab = fit_vocabulary(rows)
    split = split_by_hash(rows, "order_id", "is_late", settings.test_share, settings.seed)
    split = split.withColumn("label", F.col("is_late").cast("double"))
    counts = {(r["split"], int(r["label"])): r["n"] for r in split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = counts.get(("train", 0), 0), counts.get(("train", 1), 0)
    bal = {0: (n0 + n1) / (2.0 * n0) if n0 else 0.0, 1: (n0 + n1) / (2.0 * n1) if n1 else 0.0}
    boost = n0 / n1 if n1 else 1.0
    split = split.withColumn("w_balanced", F.when(F.col("label") == 1, bal[1]).otherwise(bal[0])).withColumn(
        "w_boost", F.when(F.col("label") == 1, boost).otherwise(1.0)
    )
    path = store.new_path(key, "rows")
    split.write.parquet(path)
    stored = spark.read.parquet(path)
    stacked = stored.where(F.col("split") == "train").select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).alias("_val")) for c in settings.numerics
    ])).alias("_s")).select("_s.*")

    def find_medians() -> dict[str, float]:
        med = {r["_col"]: r["m"] for r in exact_percentiles(stacked, ["_col"], "_val", {"m": 0.5}).collect()}
        store.finish(key, "rows", path, vocabulary=vocab.to_json(), medians=med)
        return med

    pool = ThreadPoolExecutor(1)
    medians = pool.submit(inheritable_thread_target(spark)(find_medians))
    pool.shutdown(wait=False)
    return ready(stored, vocab, medians)


def _classifiers(settings: TrainingSettings, n_train: int) -> dict:
    return {
        "logistic": LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="w_balanced", maxIter=settings.lr_max_iter,
            regParam=1.0 / (settings.lr_c * max(n_train, 1)), elasticNetParam=0.0, standardization=False,
        ),
        "random_forest": RandomForestClassifier(
            featuresCol="features", labelCol="label", weightCol="w_balanced", numTrees=settings.rf_trees,
            maxDepth=settings.rf_depth, featureSubsetStrategy="sqrt", seed=settings.seed,
        ),
    }


def late_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``late_probability`` from a stored pipeline."""
    out = model.transform(df)
    return out.withColumn("late_probability", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def _metrics(scored: DataFrame) -> dict:
    s = scored.select("label", F.col("late_probability").alias("score"), (F.col("late_probability") >= 0.5).cast("int").alias("prediction"))
    s = cut_lineage(s)
    prf = precision_recall_f1(s).first()
    auc = roc_auc(s).first()["auc"]
    return {"auc": auc, "precision": prf["precision"], "recall": prf["recall"], "f1": prf["f1"]}


@dataclass
class Trained:
    """Handle on stored models; each model is loaded at most once per handle."""

    store: ModelStore
    key: str
    meta: ModelMeta
    results: dict[str, dict]
    loaded: dict = field(default_factory=dict)

    def model(self, name: str | None = None) -> PipelineModel:
        name = name or self.meta.winner
        if name not in self.loaded:
            self.loaded[name] = self.store.model(self.key, name)
        return self.loaded[name]

    def metrics(self) -> DataFrame:
        """One row per model with its test metrics and whether it is the winner."""
        names = ("auc", "precision", "recall", "f1")
        rows = [(model, *(m[n] for n in names), model == self.meta.winner) for model, m in self.results.items()]
        kind = "model string, auc double, precision double, recall double, f1 double, is_best boolean"
        return self.store.spark.createDataFrame(rows, kind)


# Handles on stored models already opened in this process, so a model is loaded once per process.
_HANDLES: dict[tuple[str, str, tuple[str, ...]], Trained] = {}


def _boosted(data: DataFrame, settings: TrainingSettings, store: ModelStore, key: str, rows_stored: Future) -> GBTClassificationModel:
    """The boosted model for rows with ``features``, from the last rounds that a stopped fit has saved.  Rounds are saved
    once the training rows are, as a fit that goes on needs both."""
    points = range(settings.gbt_rounds - settings.gbt_rounds % settings.save_every, 0, -settings.save_every)
    saved = next((mark for n in points if (mark := store.finished(key, f"rounds-{n}"))), None)

    def save(model: GBTClassificationModel) -> None:
        rows_stored.result()
        part = f"rounds-{model.getNumTrees}"
        path = store.new_path(key, part)
        model.write().save(path)
        store.finish(key, part, path)

    return boosted_trees(
        data, settings.gbt_rounds, settings.gbt_depth, settings.gbt_rate, settings.seed, weight="w_boost",
        start=GBTClassificationModel.load(saved["path"]) if saved else None, save_every=settings.save_every, save=save,
    )


def fit_model(name: str, data: TrainingData, settings: TrainingSettings, store: ModelStore, key: str) -> dict:
    """Fit one model on the training rows, score the test rows and save both; a finished one is only looked up."""
    mark = store.finished(key, name)
    if mark:
        return mark["metrics"]
    train = fixed_layout(data.rows.where(F.col("split") == "train"), "order_id")
    assembler = VectorAssembler(inputCols=data.assembler_inputs, outputCol="features")
    vectors = assembler.transform(data.encoder.transform(train))
    if name == "boosted_trees":
        classifier = _boosted(vectors.select("features", "label", "w_boost"), settings, store, key, data.pending)
    else:
        classifier = _classifiers(settings, train.count())[name].fit(vectors)
    fitted = PipelineModel([data.stage, assembler, classifier])
    path = store.new_path(key, name)
    fitted.write().save(path)
    metrics = _metrics(late_probability(fitted, data.rows.where(F.col("split") == "test")))
    return store.finish(key, name, path, metrics=metrics)["metrics"]


def train_all(spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings(),
              models: tuple[str, ...] = MODEL_ORDER, store: ModelStore | None = None) -> Trained:
    """Fit (or load) the models, score the test split, store metrics, models and the winner (highest F1,
    earlier model on ties).  A run that stopped goes on from the last finished model or boosting rounds."""
    store = store or ModelStore(spark)
    source = input_fingerprint(spark, data_dir, MODEL_INPUTS)
    key = hashlib.sha1(f"{source} {settings.key()} {STORE_VERSION}".encode()).hexdigest()[:20]
    cached = _HANDLES.get((store.root, key, models))
    if cached is not None:
        return cached
    data = training_data(spark, data_dir, settings, store, key)
    # Boosting grows one tree after the other and leaves most cores free, so the other models are fitted meanwhile.
    fit = inheritable_thread_target(spark)(lambda name: fit_model(name, data, settings, store, key))
    with ThreadPoolExecutor(len(models)) as pool:
        metrics = dict(zip(models, pool.map(fit, models)))
    winner = max(models, key=lambda name: metrics[name]["f1"])
    meta = ModelMeta(data.feature_names, data.vocab.to_json(), data.medians, list(models), winner)
    if models == MODEL_ORDER and store.meta(key) is None:
        store.finish(key, "choice", store.new_path(key, "choice"), meta=meta.to_json())
    return _HANDLES.setdefault((store.root, key, models), Trained(store, key, meta, metrics))


def _rows(t: Trained) -> DataFrame:
    return t.store.spark.read.parquet(t.store.path(t.key, "rows"))


def train_late_models(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings(), store: ModelStore | None = None
) -> DataFrame:
    """Train logistic, forest and boosted classifiers on the training split, score the test split, pick the
    best by F1 and save it; returns the metrics report."""
    return train_all(spark, data_dir, settings, store=store).metrics()


def train_logistic_model(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings(), store: ModelStore | None = None
) -> DataFrame:
    """Coefficients (log-odds per unit) of the balanced logistic model, intercept last."""
    t = train_all(spark, data_dir, settings, models=("logistic",), store=store)
    lr = t.model("logistic").stages[-1]
    rows = [(n, float(c)) for n, c in zip(t.meta.feature_names, lr.coefficients.toArray())] + [("(intercept)", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def train_forest_model(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings(), store: ModelStore | None = None
) -> DataFrame:
    """Impurity-decrease importances of the balanced random forest, summing to 1."""
    t = train_all(spark, data_dir, settings, models=("random_forest",), store=store)
    rf = t.model("random_forest").stages[-1]
    imp = rf.featureImportances.toArray()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(t.meta.feature_names, imp)], "feature string, importance double")


def _tree_ensemble(t: Trained, name: str) -> tuple[list[TS.Tree], float]:
    """Trees of a stored forest or boosted model with weights, and the margin scale (cached on the handle).

    The node table is read through Arrow: a few thousand rows per hundred trees."""
    cache_key = ("trees", name)
    if cache_key in t.loaded:
        return t.loaded[cache_key]
    spark = t.store.spark
    clf = t.model(name).stages[-1]
    nodes = spark.read.parquet(f"{t.store.path(t.key, name)}/stages/2_{clf.uid}/data").select(
        "treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats").alias("stats"), F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"), F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
    ).toPandas()
    boosted = name == "boosted_trees"
    weights = list(clf.treeWeights) if boosted else None
    trees = []
    groups = dict(tuple(nodes.groupby("treeID")))
    for tid in sorted(groups):
        g = groups[tid].sort_values("id")
        n = int(g["id"].max()) + 1
        idx = g["id"].to_numpy()
        inner = g["left"].to_numpy() >= 0
        stats = g["stats"].to_list()
        left, right = np.full(n, -1, dtype=np.int64), np.full(n, -1, dtype=np.int64)
        feature, threshold = np.full(n, -1, dtype=np.int64), np.zeros(n)
        value, cover = np.zeros(n), np.zeros(n)
        left[idx] = np.where(inner, g["left"].to_numpy(), -1)
        right[idx] = np.where(inner, g["right"].to_numpy(), -1)
        feature[idx] = np.where(inner, g["feature"].to_numpy(), -1)
        threshold[idx] = np.where(inner, g["threshold"].fillna(0.0).to_numpy(dtype=float), 0.0)
        if boosted:
            # Regression trees: impurity statistics are (weighted count, sum, sum of squares).
            cover[idx] = [float(st[0]) for st in stats]
            value[idx] = g["prediction"].to_numpy(dtype=float)
        else:
            # Classification trees: impurity statistics are weighted class counts; a leaf votes its class-1 share.
            totals = np.array([float(np.sum(st)) for st in stats])
            cover[idx] = totals
            value[idx] = np.array([float(st[1]) for st in stats]) / np.maximum(totals, 1e-300)
        w = weights[tid] if boosted else 1.0
        trees.append(TS.Tree(left, right, feature, threshold, value, cover, float(w)))
    if not boosted:
        for tr in trees:
            tr.weight = 1.0 / len(trees)
    result = (trees, 2.0 if boosted else 1.0)
    t.loaded[cache_key] = result
    return result


def _feature_matrix(t: Trained, df: DataFrame) -> DataFrame:
    """``df`` with the model's assembler inputs ``f_i`` (medians filled, states encoded)."""
    return t.model().stages[0].transform(df)


def _attribution_frame(t: Trained, df: DataFrame, key: str = "order_id") -> tuple[DataFrame, float]:
    """Long table (key, feature, attribution) of the winner's attributions for rows of ``df``, with the base
    value.  Trees are explained with Tree SHAP inside ``mapInPandas`` (one Arrow batch at a time); a logistic
    winner with coefficient x (value - training mean), a plain column expression."""
    _ship_kernels()
    names = t.meta.feature_names
    cols = [f"f_{i}" for i in range(len(names))]
    fm = _feature_matrix(t, df).select(key, *cols)
    schema = f"{key} string, feature string, attribution double"
    if t.meta.winner == "logistic":
        lr = t.model().stages[-1]
        coef = lr.coefficients.toArray()
        train = _feature_matrix(t, _rows(t).where(F.col("split") == "train"))
        means = train.agg(*[F.avg(c).alias(c) for c in cols]).first()
        mu = np.array([means[c] for c in cols], dtype=float)
        base = float(lr.intercept + coef @ mu)
        terms = F.array(*[
            F.struct(F.lit(n).alias("feature"), ((F.col(c) - F.lit(float(m))) * F.lit(float(w))).alias("attribution"))
            for n, c, m, w in zip(names, cols, mu, coef)
        ])
        return fm.select(key, F.explode(terms).alias("_a")).select(key, "_a.feature", "_a.attribution"), base
    trees, scale = _tree_ensemble(t, t.meta.winner)
    base = TS.ensemble_expected(trees, scale)

    def explain(batches):
        for b in batches:
            x = b[cols].to_numpy(dtype=float)
            phi = TS.ensemble_shap(trees, x, len(names), scale)
            yield _long(b[key], names, phi, key)
    return fm.mapInPandas(explain, schema), base


def _long(keys: pd.Series, names: list[str], phi: np.ndarray, key: str) -> pd.DataFrame:
    n, k = phi.shape
    return pd.DataFrame({
        key: np.repeat(keys.to_numpy(), k), "feature": np.tile(np.array(names, dtype=object), n), "attribution": phi.reshape(-1),
    })


def shap_values(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings(), store: ModelStore | None = None
) -> DataFrame:
    """Per test row and model feature, the winner's exact attribution and the model's base value."""
    t = train_all(spark, data_dir, settings, store=store)
    test = _rows(t).where(F.col("split") == "test")
    attrib, base = _attribution_frame(t, test)
    return attrib.withColumn("base_value", F.lit(base))


def explain_late_model(
    spark: SparkSession, data_dir: str, n: int = 5000, k: int = 5, lake: Lake | None = None,
    settings: TrainingSettings = TrainingSettings(), store: ModelStore | None = None,
) -> DataFrame:
    """Top ``k`` features by mean absolute attribution over a repeatable sample of min(n, test rows) test rows;
    the ranking is written as the ``late_model_importance`` table of ``lake`` (by default that of the data folder)."""
    t = train_all(spark, data_dir, settings, store=store)
    test = _rows(t).where(F.col("split") == "test")
    sample = sample_by_hash(test, "order_id", n, 42)
    attrib, _ = _attribution_frame(t, sample)
    imp = attrib.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    top = imp.orderBy(F.desc("mean_abs_attribution"), F.asc("feature")).limit(k)
    ranked = top.select(
        F.row_number().over(Window.partitionBy().orderBy(F.desc("mean_abs_attribution"), F.asc("feature"))).cast("int").alias("rank"),
        "feature", "mean_abs_attribution",
    )
    return (lake or lake_of(spark, data_dir)).save(ranked, "late_model_importance")


def evaluate_late_model(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings(), store: ModelStore | None = None
) -> DataFrame:
    """Confusion matrix (actual x predicted at probability 0.5) of the saved winner on the test split."""
    t = train_all(spark, data_dir, settings, store=store)
    scored = late_probability(t.model(), _rows(t).where(F.col("split") == "test"))
    return confusion_counts(scored.select("label", (F.col("late_probability") >= 0.5).cast("int").alias("prediction")))


def train_boosted_model(
    spark: SparkSession, data_dir: str, checkpoints: tuple[int, ...] = (50, 100, 150, 200),
    settings: TrainingSettings = TrainingSettings(), store: ModelStore | None = None,
) -> DataFrame:
    """Test AUC and F1 of the boosted model using only its first 50, 100, 150 and 200 trees."""
    t = train_all(spark, data_dir, settings, models=("boosted_trees",), store=store)
    _ship_kernels()
    trees, scale = _tree_ensemble(t, "boosted_trees")
    names = t.meta.feature_names
    cols = [f"f_{i}" for i in range(len(names))]
    test = t.model("boosted_trees").stages[0].transform(_rows(t).where(F.col("split") == "test")).select("label", *cols)
    usable = [c for c in checkpoints if c <= len(trees)]

    def margins(batches):
        for b in batches:
            x = b[cols].to_numpy(dtype=float)
            out, acc, done = [], np.zeros(len(b)), 0
            for c in usable:
                acc = acc + TS.ensemble_margin(trees[done:c], x, scale)
                done = c
                out.append(pd.DataFrame({"rounds": c, "label": b["label"].to_numpy(), "score": 1.0 / (1.0 + np.exp(-acc))}))
            yield pd.concat(out) if out else pd.DataFrame({"rounds": [], "label": [], "score": []})

    scored = cut_lineage(test.mapInPandas(margins, "rounds int, label double, score double"))
    rows = []
    for c in usable:
        s = scored.where(F.col("rounds") == c).withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
        auc = roc_auc(s).first()["auc"]
        f1 = precision_recall_f1(s).first()["f1"]
        rows.append((c, auc, f1))
    return spark.createDataFrame(rows, "rounds int, auc double, f1 double")


def _score_aligned(t: Trained, aligned: DataFrame) -> DataFrame:
    valid = aligned.where(F.col("parse_error").isNull())
    scored = late_probability(t.model(), valid).select("request_id", "late_probability")
    out = aligned.select("request_id", "parse_error").join(scored, "request_id", "left")
    return out.select(
        "request_id", "parse_error", "late_probability",
        F.round(F.lit(100.0) * F.col("late_probability"), 2).alias("late_pct"),
        F.when(F.col("late_probability").isNotNull(), (F.col("late_probability") >= 0.5).cast("int")).alias("predicted_late"),
    )


def align_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests parsed into the model's typed features."""
    return align_requests(read_score_requests(spark, data_dir))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's distribution in the valid scoring requests is from that of the training table: 0 when they
    are alike, 1 when they have nothing in common."""
    aligned = align_score_requests(spark, data_dir).where(F.col("parse_error").isNull())
    training = model_feature_rows(spark, data_dir)
    drift = numeric_drift(aligned, training, NUMERIC_FEATURES).unionByName(category_drift(aligned, training, STATE_COLUMNS))
    return drift.withColumnsRenamed({"left_values": "request_values", "right_values": "training_values"})


def score_requests_frame(t: Trained, requests: DataFrame) -> DataFrame:
    """Score a (batch or streaming) DataFrame of requests with a stored model."""
    aligned = align_requests(requests, keep=("request_id", "received_at"))
    valid = aligned.where(F.col("parse_error").isNull())
    scored = late_probability(t.model(), valid)
    invalid = aligned.where(F.col("parse_error").isNotNull()).withColumn("late_probability", F.lit(None).cast("double"))
    both = scored.select("request_id", "received_at", "parse_error", "late_probability").unionByName(
        invalid.select("request_id", "received_at", "parse_error", "late_probability")
    )
    return both.select(
        "request_id", "received_at", "parse_error", "late_probability",
        F.round(F.lit(100.0) * F.col("late_probability"), 2).alias("late_pct"),
        F.when(F.col("late_probability").isNotNull(), (F.col("late_probability") >= 0.5).cast("int")).alias("predicted_late"),
    )


def score_order_requests(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings(), store: ModelStore | None = None
) -> DataFrame:
    """Late probability (and percentage to two decimals) of every scoring request with the saved winner."""
    t = train_all(spark, data_dir, settings, store=store)
    return score_requests_frame(t, read_score_requests(spark, data_dir)).drop("received_at")


def predicted_late_count(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings(), store: ModelStore | None = None
) -> DataFrame:
    """How many valid scoring requests the saved winner flags as likely late."""
    s = score_order_requests(spark, data_dir, settings, store)
    g = s.agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("parse_error").isNull()).alias("valid_requests"),
        F.count_if(F.col("predicted_late") == 1).alias("flagged"),
    )
    return g.withColumn("flagged_pct", F.when(F.col("valid_requests") > 0, F.lit(100.0) * F.col("flagged") / F.col("valid_requests")))


def at_risk_orders(
    spark: SparkSession, data_dir: str, day: str | None = None, k: int = 20,
    settings: TrainingSettings = TrainingSettings(point_in_time=True), store: ModelStore | None = None,
) -> DataFrame:
    """A day's orders with items (delivered or not) ranked by late probability, each with its three largest positive
    attributions.  The boosted model learns from orders delivered before that day, and from what was known of each when it
    was placed, so nothing recorded later changes the ranking.  ``day`` defaults to the latest purchase date."""
    if day is None:
        purchases = Facts(spark, data_dir).orders()
        day = purchases.agg(F.max(F.to_date("order_purchase_timestamp")).alias("d")).first()["d"]
    t = train_all(spark, data_dir, replace(settings, known_by=str(day)), models=("boosted_trees",), store=store)
    # Missing numerics are filled by the stored pipeline with training medians.
    todays = model_feature_rows(spark, data_dir, point_in_time=True, fill_medians=False, purchase_day=str(day))
    scored = late_probability(t.model(), todays)
    top = scored.orderBy(F.desc("late_probability"), F.asc("order_id")).limit(k)
    top = cut_lineage(top.select("order_id", "late_probability", *[c for c in todays.columns if c not in ("order_id",)]))
    attrib, _ = _attribution_frame(t, top)
    pos = attrib.where(F.col("attribution") > 0)
    w = Window.partitionBy("order_id").orderBy(F.desc("attribution"), F.asc("feature"))
    drivers = pos.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 3).groupBy("order_id").agg(
        *[F.max(F.when(F.col("_r") == i, F.col("feature"))).alias(f"driver_{i}") for i in (1, 2, 3)]
    )
    out = top.select("order_id", "late_probability").join(drivers, "order_id", "left")
    return out.select(
        F.row_number().over(Window.partitionBy().orderBy(F.desc("late_probability"), F.asc("order_id"))).cast("int").alias("rank"),
        "order_id", "late_probability", "driver_1", "driver_2", "driver_3",
    )
