"""Running counts of a key's earlier events, split so that no key runs in one task.

A window partitioned by seller alone would hand one task every row of the
largest seller.  Here each key's time line is cut into buckets (days by
default): totals of earlier buckets come from a small per-(key, bucket)
table with a running sum, and only the rows inside one bucket are ordered
together.  Results are identical to the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.operators.quantiles import join_on_groups
from parcelscope.session import cut_lineage


def time_bucket(ts: Column | str, buckets_per_day: int = 1) -> Column:
    """A long that never decreases with ``ts``: days since 1970 x ``buckets_per_day`` plus the part of the day."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return days * buckets_per_day + F.floor(seconds * buckets_per_day / 86400).cast("long")


def prior_counts(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: Sequence[str],
    flag: str,
    buckets_per_day: int = 1,
) -> DataFrame:
    """Adds ``prior_total`` (rows of the same key strictly before this one in (ts, *tiebreak) order, NULL times
    first) and ``prior_flagged`` (how many of those have ``flag`` = 1)."""
    b = df.withColumn("_bucket", time_bucket(ts, buckets_per_day))
    per_bucket = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_bn"), F.sum(flag).alias("_bf"))
    earlier = Window.partitionBy(key).orderBy(F.asc_nulls_first("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        key, "_bucket",
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_base_n"),
        F.coalesce(F.sum("_bf").over(earlier), F.lit(0)).alias("_base_f"),
    )
    j = join_on_groups(b, per_bucket, [key, "_bucket"])
    order = [F.asc_nulls_first(ts), *[F.asc_nulls_first(c) for c in tiebreak]]
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return j.withColumn("prior_total", (F.col("_base_n") + F.coalesce(F.count(F.lit(1)).over(inside), F.lit(0))).cast("long")).withColumn(
        "prior_flagged", (F.col("_base_f") + F.coalesce(F.sum(flag).over(inside), F.lit(0))).cast("long")
    ).drop("_bucket", "_base_n", "_base_f")


def known_before(
    queries: DataFrame,
    events: DataFrame,
    key: str,
    query_ts: str,
    event_ts: str,
    flag: str,
    buckets_per_day: int = 1,
) -> DataFrame:
    """For each query row (``key``, ``query_ts``, other columns), the number of ``events`` of the same key with
    ``event_ts`` strictly before ``query_ts`` (``known_events``) and how many have ``flag`` = 1 (``known_flagged``).
    Events and queries are merged into one time line per key, cut into buckets as in :func:`prior_counts`;
    at equal times the query comes first, so a simultaneous event is not yet known."""
    qcols = [c for c in queries.columns]
    q = queries.select(
        *[F.col(c) for c in qcols],
        F.col(query_ts).alias("_t"), F.lit(0).alias("_kind"), F.lit(0).alias("_e"), F.lit(0).alias("_f"),
    )
    e = events.select(
        *[(F.col(c) if c == key else F.lit(None).cast(queries.schema[c].dataType)).alias(c) for c in qcols],
        F.col(event_ts).alias("_t"), F.lit(1).alias("_kind"), F.lit(1).alias("_e"), F.col(flag).cast("int").alias("_f"),
    ).where(F.col("_t").isNotNull())
    line = q.unionByName(e).withColumn("_bucket", time_bucket("_t", buckets_per_day))
    per_bucket = line.groupBy(key, "_bucket").agg(F.sum("_e").alias("_be"), F.sum("_f").alias("_bf"))
    earlier = Window.partitionBy(key).orderBy(F.asc_nulls_first("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        key, "_bucket",
        F.coalesce(F.sum("_be").over(earlier), F.lit(0)).alias("_base_e"),
        F.coalesce(F.sum("_bf").over(earlier), F.lit(0)).alias("_base_f"),
    )
    j = join_on_groups(line, per_bucket, [key, "_bucket"])
    inside = Window.partitionBy(key, "_bucket").orderBy(F.asc_nulls_first("_t"), F.asc("_kind")).rowsBetween(Window.unboundedPreceding, -1)
    out = j.withColumn("known_events", (F.col("_base_e") + F.coalesce(F.sum("_e").over(inside), F.lit(0))).cast("long")).withColumn(
        "known_flagged", (F.col("_base_f") + F.coalesce(F.sum("_f").over(inside), F.lit(0))).cast("long")
    )
    return out.where(F.col("_kind") == 0).select(*qcols, "known_events", "known_flagged")


def running_sums(df: DataFrame, key: str, ts: str, columns: Sequence[str], tiebreak: Sequence[str] = (), buckets_per_day: int = 1) -> DataFrame:
    """Adds ``<c>_so_far`` for each of ``columns``: its sum over the key's rows up to and including this one, in
    (ts, *tiebreak) order.  The rows are stored first, as they are read once for the buckets' totals and once for the sums."""
    b = cut_lineage(df.withColumn("_bucket", time_bucket(ts, buckets_per_day)))
    totals = b.groupBy(key, "_bucket").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(key, "_bucket", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    inside = Window.partitionBy(key, "_bucket").orderBy(ts, *tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {f"{c}_so_far": F.col(f"_{c}") + F.sum(c).over(inside) for c in columns}
    return join_on_groups(b, base, [key, "_bucket"]).withColumns(sums).drop("_bucket", *[f"_{c}" for c in columns])
