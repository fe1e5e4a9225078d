"""Session settings and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings a job relies on; they are applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "parcelscope", master: str | None = None, conf: dict[str, str] | None = None, input_bytes: float | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off, sized to the input by :func:`scale_conf` when its size is
    given; ``conf`` adds or overrides settings."""
    sized = scale_conf(input_bytes) if input_bytes else {}
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    When the session names none, a folder under the session's warehouse directory is set as the
    SparkContext checkpoint folder, so that checkpoints and written tables land on shared storage
    rather than a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception as e:  # a remote session exposes no SparkContext
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this session") from e
    d = sc.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        d = f"{warehouse.rstrip('/')}/_parcelscope_checkpoints"
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used where one intermediate result feeds several branches of a plan: each branch then reads the stored
    rows instead of recomputing (and re-planning) everything upstream, and a lost executor costs a re-read,
    not a recomputation from the raw tables."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scale_conf(input_bytes: float, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized to the input: enough initial shuffle partitions that each holds about
    ``target_partition_bytes`` before adaptive execution coalesces them, file splits of the same size, an
    explicit broadcast limit, and skew splitting for partitions far above the median.

    For 100 TB this gives about 370,000 initial shuffle partitions of 256 MiB; adaptive execution merges small
    ones after each stage, so small queries do not pay for the count."""
    parts = max(200, int(input_bytes // target_partition_bytes) + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    }
