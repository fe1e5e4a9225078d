"""Data-quality profiles: NULL shares, duplicated keys, date ranges and join coverage.

Each profile is one aggregation pass over its table; per-column figures come
from a single ``agg`` with one conditional count per column, unpivoted after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def round_half_away(c: F.Column, digits: int = 1) -> F.Column:
    """Round to ``digits`` decimals with halves away from zero (SQL ``round``)."""
    return F.round(c, digits)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count, null_pct) for every column; 0.0 for an empty table."""
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    long = one.select(
        "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"), F.lit(i).alias("_pos"))
            for i, c in enumerate(cols)
        ])).alias("_c"),
    )
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.null_count").alias("null_count"),
        F.when(F.col("_rows") > 0, round_half_away(F.lit(100.0) * F.col("_c.null_count") / F.col("_rows")))
        .otherwise(F.lit(0.0)).alias("null_pct"),
        F.col("_c._pos").alias("_pos"),
        F.col("_rows"),
    )


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """One row: the number of distinct key values (NULL as one value) that occur on two or more rows."""
    return df.groupBy(key).count().agg(F.count_if(F.col("count") > 1).alias("duplicate_keys"))


def date_range(df: DataFrame, ts_col: str) -> DataFrame:
    """One row: calendar dates of the earliest and latest non-NULL time, and the count of all rows."""
    return df.agg(
        F.to_date(F.min(ts_col)).alias("min_date"), F.to_date(F.max(ts_col)).alias("max_date"),
        F.count(F.lit(1)).alias("order_count"),
    )


def join_coverage(left: DataFrame, right: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct non-NULL left keys, how many occur on the right, the percentage (one decimal) and a grade."""
    lk = left.select(key).where(F.col(key).isNotNull()).distinct()
    rk = right.select(F.col(key).alias("_rk")).where(F.col("_rk").isNotNull()).distinct()
    j = lk.join(rk, lk[key] == rk["_rk"], "left")
    g = j.agg(F.count(F.lit(1)).alias("left_keys"), F.count("_rk").alias("matched"))
    cov = F.when(F.col("left_keys") > 0, round_half_away(F.lit(100.0) * F.col("matched") / F.col("left_keys"))).otherwise(F.lit(0.0))
    g = g.select(F.lit(name).alias("join_name"), "left_keys", "matched", cov.alias("coverage_pct"))
    return g.withColumn(
        "status",
        F.when(F.col("coverage_pct") >= 95, "pass").when(F.col("coverage_pct") >= 80, "warn").otherwise("fail"),
    )
