"""The operators of this subpackage applied to whole tables: each function takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import (
    bpe, chat, exact_dedup, merkle, mixing, ngram_join, pii, quality, secret_scan, suffix_dedup, toxicity,
    vector_codes, warc,
)
from parcelscope.llm.shared import read_table, stored, word_count, work_folder

def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    docs = read_table(spark, folder, "documents").select("doc_id", bpe.round_trip("text", bpe.read_vocabulary()).alias("t"))
    return docs.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = F.col("copies") * F.col("size")
    return mixing.mix(docs, "size").select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Render every conversation (rows of conv_id, turn, role, text) for training and digest what is read back."""
    events = rows.select(
        "conv_id", F.col("turn").alias("message"), F.lit(0).alias("seq"), F.lit("message").alias("event"), "role", "text"
    )
    return chat.read_back(chat.format_chats(events))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document, by a model trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", quality.quality("text", model).alias("q")).select("doc_id", "q.*")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives on shared storage and read them back."""
    pages = read_table(spark, folder, "pages")
    return warc.archived(pages, work_folder(spark, "warc"), date="2024-01-01T00:00:00Z").drop("url")


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", secret_scan.secrets("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "literal")
    return docs.select(
        "doc_id",
        *(of_kind("found", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        *(of_kind("base", kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 0.9 between their sets of three-word shingles."""
    groups = ngram_join.similar_texts(read_table(spark, folder, "documents"), size=3, percent=90)
    return groups.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with the same text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_dedup.mark_duplicates(docs, keep_text=False).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on two thirds of the labelled ones, picked by their ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", toxicity.train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def manifest_proofs(docs: DataFrame) -> DataFrame:
    """Build the manifest of documents and check every row against it.  ``text`` is what was published, ``text_now`` what
    the row holds when it is checked; where they differ, the proof must fail."""
    fields = ("doc_id", "source", "lang", "n_chars")
    rows = docs.select("doc_id", "source", merkle.row_digest(*fields, "text").alias("leaf"), merkle.row_digest(*fields, "text_now").alias("seen"))
    manifest = merkle.build(rows)
    root = F.lit(manifest.root).cast("string")
    found = merkle.proofs(manifest).withColumn("folded_root", merkle.fold("seen"))
    return found.select(
        "doc_id", "leaf", "subroot", root.alias("root"), merkle.path_digest().alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == root).alias("verified"),
    )


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, with its own error and that of all vectors with its label."""
    coded, books = vector_codes.compress(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded, "vector-codes")
    # Labels are summed within tasks first; the join leaves it to adaptive execution to split a frequent label.
    totals = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one holds."""
    rows = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
