"""Exact order statistics without sending a whole group to one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window ordered within a group runs that group in one
task.  Both fail for groups that hold a third of the data.

* **Percentiles** (medians, box plots) look for a few ranks only.  A mergeable
  summary first gives a narrow range of values around each wanted rank; a second
  pass counts what lies below that range and ranks only what lies inside it.
* **Ranks of every value** (AUC) need all values in order.  Distinct values are
  counted map-side and cut into ranges, one for each shuffle partition; each
  range is ranked on its own, offset by the totals of the earlier ones.

Results are exact; the approximate summaries only decide where to look and how
work is spread.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.session import cut_lineage

ACCURACY = 10_000


def join_on_groups(left: DataFrame, right: DataFrame, group_cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the group columns with NULL matching NULL.  With no group columns ``right`` must be a one-row
    global aggregate, which is broadcast; ``how`` is then irrelevant."""
    if not group_cols:
        return left.crossJoin(F.broadcast(right))
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in group_cols], *[c for c in right.columns if c not in group_cols])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in group_cols]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{c}" for c in group_cols])


def value_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Distinct non-NULL (group, value) rows with ``_n`` (rows holding it) and ``_below`` (rows of the group with a
    strictly smaller value).  Each column in ``sum_cols`` gets its sum ``<c>`` and its below-sum ``<c>_below``.

    Each group is cut into ``buckets`` ranges, by default as many as the session has shuffle partitions; more than the
    summary can tell apart would stay empty."""
    g = list(group_cols)
    buckets = buckets or min(ACCURACY, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = distinct_counts(df, g, value_col, sum_cols)
    probs = [i / buckets for i in range(1, buckets)] or [0.5]
    cuts = counts.groupBy(*g).agg(F.percentile_approx(value_col, probs, ACCURACY).alias("_cuts"))
    v = F.col(value_col)
    bucketed = join_on_groups(counts, cuts, g).withColumn(
        "_b", F.size(F.filter(F.col("_cuts"), lambda c: c < v))
    ).drop("_cuts")
    totals = [F.sum("_n").alias("_bn"), *[F.sum(c).alias(f"_b_{c}") for c in sum_cols]]
    per_bucket = bucketed.groupBy(*g, "_b").agg(*totals)
    earlier = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *g, "_b",
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_base"),
        *[F.coalesce(F.sum(f"_b_{c}").over(earlier), F.lit(0)).alias(f"_base_{c}") for c in sum_cols],
    )
    with_base = join_on_groups(bucketed, per_bucket, g + ["_b"])
    inside = Window.partitionBy(*g, "_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    return with_base.select(
        *g, value_col, "_n",
        (F.col("_base") + F.coalesce(F.sum("_n").over(inside), F.lit(0))).alias("_below"),
        *[F.col(c) for c in sum_cols],
        *[(F.col(f"_base_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}_below") for c in sum_cols],
    )


def distinct_counts(df: DataFrame, group_cols: Sequence[str], value_col: str, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Stored (group, value, ``_n``, sums) rows of the non-NULL values."""
    return cut_lineage(df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in sum_cols]
    ))


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Mapping[str, float]) -> DataFrame:
    """Per group: row count ``_count`` and, for each named probability, the percentile by linear interpolation
    between closest ranks (position (n - 1) p), over non-NULL values.  ``df`` is read twice."""
    g, v = list(group_cols), F.col(value_col)
    values = df.where(v.isNotNull()).select(*g, value_col)
    # The summary's ranks are off by at most rows / ACCURACY, so a range this wide misses a wanted rank by one at most.
    slack = 2 / ACCURACY
    edges = [min(1.0, max(0.0, p + side)) for p in probs.values() for side in (-slack, slack)]
    summary = values.groupBy(*g).agg(F.count(F.lit(1)).alias("_count"), F.percentile_approx(v, edges, ACCURACY).alias("_edges"))
    ranges = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p"), F.col("_edges")[2 * i].alias("low"), F.col("_edges")[2 * i + 1].alias("high"))
        for i, (name, p) in enumerate(probs.items())
    ])
    looked = join_on_groups(values, summary.select(*g, "_count", ranges.alias("_ranges")), g)
    looked = looked.select(*g, "_count", value_col, F.explode("_ranges").alias("_r"))
    side = F.when(v < F.col("_r.low"), -1).when(v > F.col("_r.high"), 1).otherwise(0)
    looked = looked.select(*g, "_count", "_r.name", "_r.p", v.alias("_at"), side.alias("_side"))
    # All values below a range become one row, and so do those above: of these, only the ones next to the range matter.
    inside = F.when(F.col("_side") == 0, F.col("_at")).alias("_v")
    counts = looked.groupBy(*g, "_count", F.col("name").alias("_name"), F.col("p").alias("_p"), "_side", inside).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_at").alias("_most"), F.min("_at").alias("_least")
    )
    counts = counts.withColumn("_at", F.when(F.col("_side") < 0, F.col("_most")).otherwise(F.col("_least")))
    order = Window.partitionBy(*g, "_name").orderBy("_side", "_v").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("_start", F.coalesce(F.sum("_n").over(order), F.lit(0))).withColumn("_h", (F.col("_count") - 1) * F.col("_p"))

    def value_at(position: Column) -> Column:
        return F.max(F.when((position >= F.col("_start")) & (position < F.col("_start") + F.col("_n")), F.col("_at")))

    found = placed.groupBy(*g, "_count", "_name", "_h").agg(value_at(F.floor("_h")).alias("_lo"), value_at(F.ceil("_h")).alias("_hi"))
    value = (F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo"))).cast("double")
    return found.groupBy(*g, "_count").agg(*[F.max(F.when(F.col("_name") == name, value)).alias(name) for name in probs])


def fill_with_group_median(df: DataFrame, group_cols: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace NULLs in ``cols`` by the exact median of the column's non-NULL values in the same group
    (whole table when ``group_cols`` is empty).  A group with no values stays NULL.  All columns are
    handled in one pass by stacking them into (column, value) rows."""
    g = list(group_cols)
    stacked = df.select(
        *g,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_val")) for c in cols
        ])).alias("_s"),
    ).select(*g, "_s._col", "_s._val")
    med = exact_percentiles(stacked, g + ["_col"], "_val", {"_median": 0.5})
    wide = med.groupBy(*g).agg(*[F.max(F.when(F.col("_col") == c, F.col("_median"))).alias(f"_med_{c}") for c in cols])
    if not g:
        # A whole-table median is one row of numbers: it is applied as literals, not joined.
        row = wide.collect()[0]
        return df.select(*[
            (F.coalesce(F.col(c), F.lit(row[f"_med_{c}"]).cast(df.schema[c].dataType)) if c in cols else F.col(c)).alias(c)
            for c in df.columns
        ])
    joined = join_on_groups(df, wide, g, "left")
    return joined.select(
        *[
            (F.coalesce(F.col(c), F.col(f"_med_{c}").cast(df.schema[c].dataType)) if c in cols else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def box_stats(df: DataFrame, group_cols: Sequence[str], value_col: str, with_mean: bool = False) -> DataFrame:
    """Box-plot statistics per group: rows, quartiles by linear interpolation, whiskers (outermost values within
    1.5 IQR of the quartiles) and the number of values outside the fences; ``mean`` when asked."""
    g = list(group_cols)
    values = cut_lineage(df.where(F.col(value_col).isNotNull()).select(*g, value_col))
    q = exact_percentiles(values, g, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    joined = join_on_groups(values, q.drop("_count"), g)
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(value_col)
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("orders"),
        *([F.avg(v).alias("mean")] if with_mean else []),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.count_if((v < lo_fence) | (v > hi_fence)).alias("outliers"),
    ]
    return joined.groupBy(*g).agg(*aggs)
