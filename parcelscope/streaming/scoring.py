"""Streaming scoring of late-delivery requests with the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.plans.models import ModelStore, TrainingSettings, score_requests_frame, train_all
from parcelscope.sources.lake import Lake, lake_of
from parcelscope.sources.schemas import SCORE_REQUESTS_SCHEMA
from parcelscope.sources.tables import stream_path
from parcelscope.streaming.sink import batch_writer, latest_by_key


def stream_score_requests(
    spark: SparkSession, data_dir: str, lake: Lake | None = None,
    settings: TrainingSettings = TrainingSettings(), store: ModelStore | None = None,
) -> DataFrame:
    """Score requests as they arrive.  The model is loaded once on the driver before the stream starts; each
    micro-batch is scored as a batch DataFrame and appended under its batch id, so a restart neither skips
    nor repeats a request in the result."""
    lake = lake or lake_of(spark, data_dir)
    trained = train_all(spark, data_dir, settings, store=store)
    trained.model()
    out, ckpt = lake.path("stream_score_requests/data"), lake.path("stream_score_requests/_checkpoint")
    src = spark.readStream.schema(SCORE_REQUESTS_SCHEMA).parquet(stream_path(data_dir, "score_requests"))
    q = (
        src.writeStream.foreachBatch(batch_writer(out, lambda b: score_requests_frame(trained, b)))
        .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return latest_by_key(spark, out, ["request_id"])
