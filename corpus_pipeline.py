"""A training corpus from raw documents, in stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes each stage's result to shared storage
and hands the stored rows to the next.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import bpe, exact_dedup, mixing, ngram_join, quality
from parcelscope.llm.shared import join_few, read_table, stored, word_count


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and the model trained on the labelled ones."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return docs.withColumn("__q", quality.quality("text", model)).where("__q.kept").drop("__q")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    return exact_dedup.mark_duplicates(docs).where("kept").select(docs.columns)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8), the one with the smallest
    id.  Rows are told apart by a number of their own, as ids may be missing or shared; a missing id counts as largest."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("__row").alias("row"))
    groups = ngram_join.similar_texts(rows.withColumn("__key", key), size=5, percent=80, key="__key")
    copies = groups.where("__key.row != component_id.row").select(F.col("__key.row").alias("__row"), F.lit(True).alias("__copy"))
    return join_few(rows, stored(copies, "near-copies"), "__row").where("__copy IS NULL").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights; a document that the mix takes several times is repeated."""
    mix = mixing.mix(docs.withColumn("__size", word_count(F.col("text"))), "__size").where("copies > 0")
    return mix.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    encoded = docs.withColumn("__t", bpe.round_trip("text", bpe.read_vocabulary()))
    restored = F.col("__t.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "lang", "source", F.col("__t.ids").alias("ids"), F.size("__t.ids").alias("n_tokens"), restored.alias("restored")
    )


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
