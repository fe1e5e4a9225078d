"""How far apart two samples' distributions are, from summaries that tasks merge.

Numbers are compared by the largest difference between the two sides' shares of values at or below any threshold.  Each
side is reduced to ``GRID`` evenly spaced quantiles by Spark's mergeable quantile summary; no value is sorted or shuffled.
The quantiles' spacing and the summary's rank error together keep the result within 0.003 of the exact one.
Categories are compared by their exact shares.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRID = 1000
ACCURACY = 10_000


def _quantiles(df: DataFrame, columns: Sequence[str], side: str) -> DataFrame:
    """(feature, side, n, values): number of non-NULL values of each column and its quantiles; one pass over ``df``."""
    steps = [(i + 0.5) / GRID for i in range(GRID)]
    one = df.agg(*[
        F.struct(F.count(c).alias("n"), F.percentile_approx(F.col(c).cast("double"), steps, ACCURACY).alias("values")).alias(c) for c in columns
    ])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c)["n"].alias("n"), F.col(c)["values"].alias("values")) for c in columns]))
    return one.select(stacked.alias("_f")).select("_f.*", F.lit(side).alias("side"))


def numeric_drift(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, left_values, right_values, drift) of numeric columns; ``drift`` is NULL when a side has no values."""
    both = _quantiles(left, columns, "left").unionByName(_quantiles(right, columns, "right"))
    points = both.select("feature", F.explode("values").alias("value"), F.when(F.col("side") == "left", 1).otherwise(-1).alias("step"))
    # At most 2 x GRID distinct values for each feature, whatever the input.
    steps = points.groupBy("feature", "value").agg(F.sum("step").alias("step"))
    apart = F.abs(F.sum("step").over(Window.partitionBy("feature").orderBy("value"))) / GRID
    drift = steps.select("feature", apart.alias("apart")).groupBy("feature").agg(F.max("apart").alias("drift"))
    return _with_counts(both.select("feature", "side", "n"), drift)


def category_drift(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """As :func:`numeric_drift` for text columns: half the sum of the differences between the two sides' shares."""

    def counts(df: DataFrame, side: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("feature"), "value", "n", F.lit(side).alias("side"))
            for c in columns
        ])

    found = counts(left, "left").unionByName(counts(right, "right"))
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    totals = found.groupBy("feature", "side").agg(F.sum(known).alias("n"))
    shares = found.where("value IS NOT NULL").join(totals.withColumnRenamed("n", "all"), ["feature", "side"])
    signed = F.sum(F.when(F.col("side") == "left", F.col("n") / F.col("all")).otherwise(-F.col("n") / F.col("all")))
    drift = shares.groupBy("feature", "value").agg(F.abs(signed).alias("apart")).groupBy("feature").agg((F.sum("apart") / 2).alias("drift"))
    return _with_counts(totals, drift)


def _with_counts(counts: DataFrame, drift: DataFrame) -> DataFrame:
    def of(side: str):
        return F.coalesce(F.max(F.when(F.col("side") == side, F.col("n"))), F.lit(0)).cast("long").alias(f"{side}_values")

    wide = counts.groupBy("feature").agg(of("left"), of("right"))
    known = (F.col("left_values") > 0) & (F.col("right_values") > 0)
    return wide.join(drift, "feature", "left").select("feature", "left_values", "right_values", F.when(known, F.col("drift")).alias("drift"))
