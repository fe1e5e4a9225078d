"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole text.

Each step looks only at rows that the step before could not tell apart, so the whole content is hashed only for texts
whose length and beginning occur more than once.  Rows are grouped by partial counts, never gathered: a text that a
third of all rows share costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.shared import among, join_few, stored

BEGINNING = 256


def mark_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", keep_text: bool = True) -> DataFrame:
    """``df`` with ``keep_id`` (the key of the row that stays of all rows with the same text), ``group_size`` and
    ``kept``; columns of these names are replaced.

    Texts are compared as they are; null counts as empty.  The row with the largest key stays, a null key being the
    smallest; of rows that repeat both key and text exactly one stays.  ``keep_text=False`` leaves the text out."""
    rows = df.drop("keep_id", "group_size", "kept").withColumns(
        {
            "__text": F.coalesce(text, F.lit("")),
            "__row": F.monotonically_increasing_id(),
        }
    )
    rows = rows.withColumns({"__length": F.octet_length("__text"), "__start": F.xxhash64(F.substring("__text", 1, BEGINNING))})
    looks = rows.select("__length", "__start")
    lengths = looks.groupBy("__length").count().where("count > 1")
    starts = among(looks, lengths, "__length").groupBy("__length", "__start").count().where("count > 1")
    starts = stored(starts.select("__length", "__start"), "same-beginning")
    bucket = F.pmod(F.xxhash64("__length", "__start"), F.lit(1 << 18)).cast("int")
    alike = starts.select(bucket.alias("__bucket")).distinct().withColumn("__alike", F.lit(True))
    # A text that is already known to be alone gets a key of its own, which also spreads such rows over the tasks.
    whole = F.when(F.col("__alike"), F.sha2("__text", 256)).otherwise(F.col("__row").cast("string"))
    hashed = rows.withColumn("__bucket", bucket).join(F.broadcast(alike), "__bucket", "left").withColumn("__whole", whole)
    hashed = stored(hashed.drop("__bucket", "__alike", "__text", "__start", "__length", *([] if keep_text else [text])), "hashed")
    last = F.max(F.struct(F.col(key).alias("id"), "__row"))
    groups = hashed.groupBy("__whole").agg(F.count("*").alias("group_size"), last.alias("__last")).where("group_size > 1")
    return (
        join_few(hashed, stored(groups, "copies"), "__whole")
        .withColumns(
            {
                "keep_id": F.when(F.col("group_size").isNull(), F.col(key)).otherwise(F.col("__last.id")),
                "kept": F.coalesce(F.col("__row") == F.col("__last.__row"), F.lit(True)),
                "group_size": F.coalesce("group_size", F.lit(1).cast("long")),
            }
        )
        .drop("__whole", "__row", "__last")
    )
