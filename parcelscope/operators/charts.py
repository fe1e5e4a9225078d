"""Chart series: the data behind a bar chart, as ordered label and value lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chart_series(df: DataFrame, label_col: str, value_col: str, title: str, limit: int = 10) -> DataFrame:
    """One row (title, labels, values): the ``limit`` labels with the largest values, largest first, ties by
    label ascending.  ``df`` is already aggregated to one row per label; only ``limit`` rows are gathered."""
    top = df.where(F.col(label_col).isNotNull()).orderBy(F.desc(value_col), F.asc(label_col)).limit(limit)
    pairs = F.array_sort(F.collect_list(F.struct(
        (-F.col(value_col)).alias("k"), F.col(label_col).alias("label"), F.col(value_col).alias("value"))))
    return top.agg(pairs.alias("_p")).select(
        F.lit(title).alias("title"),
        F.transform("_p", lambda e: e["label"]).alias("labels"),
        F.transform("_p", lambda e: e["value"]).alias("values"),
    )
