"""Helpers that several text operators share: stored intermediate tables, Arrow text access, labelled samples."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.session import checkpoint_dir

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.  These are
# exactly the separators of ``bytes.split()``.
WORD = r"[^\x20\x09-\x0D]+"


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def fit_batches(spark: SparkSession) -> None:
    """Send texts to Python workers 1,000 at a time, unless the session sets a number itself.  Spark's own 10,000 whole
    texts are tens of megabytes, which the JVM and the worker both hold, each more than once."""
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, "1000")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder on the cluster's shared storage for one run's intermediate tables."""
    fit_batches(spark)
    return f"{checkpoint_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back: later steps start from the stored rows, so a lost executor
    costs a re-read, and a result used twice is computed once."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    fit_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def among(df: DataFrame, keys: DataFrame, *columns: str, bits: int = 18) -> DataFrame:
    """The rows of ``df`` whose key columns may occur in ``keys``, and few others.

    Only the 2**bits buckets that the keys hash to are broadcast, so their size is bounded whatever ``keys`` holds; the
    rows are not shuffled.  Callers match the keys exactly afterwards."""
    bucket = F.pmod(F.xxhash64(*columns), F.lit(1 << bits)).cast("int")
    hit = keys.select(bucket.alias("__bucket")).distinct()
    return df.withColumn("__bucket", bucket).join(F.broadcast(hit), "__bucket", "left_semi").drop("__bucket")


def join_few(df: DataFrame, few: DataFrame, key: str, bits: int = 20) -> DataFrame:
    """``df`` left joined with ``few``, which has at most one row for each ``key`` and lacks most keys of ``df``.

    Rows that share none of 2**bits buckets with ``few`` can't match.  They stay where they are, so long texts aren't
    shuffled for the sake of the few that match."""
    bucket = F.pmod(F.xxhash64(key), F.lit(1 << bits)).cast("int")
    hit = F.broadcast(few.select(bucket.alias("__bucket")).distinct())
    placed = df.withColumn("__bucket", bucket)
    near = placed.join(hit, "__bucket", "left_semi").drop("__bucket").join(few, key, "left")
    return near.unionByName(placed.join(hit, "__bucket", "left_anti").drop("__bucket"), allowMissingColumns=True)


def as_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column, one at a time; null counts as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def as_text(column: pa.Array) -> Iterator[str]:
    """Each text of an Arrow column; null counts as empty, bytes that are not UTF-8 become U+FFFD."""
    for raw in as_bytes(column):
        yield raw.decode("utf-8", "replace")


BASE = 0x5851F42D4C957F2D
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
SPACE = re.compile(rb"[ \t\n\v\f\r]")
BLOCK_BITS = 16


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of ``BASE`` and of its inverse, modulo 2**64."""
    return tuple(
        np.multiply.accumulate(np.array([1] + [base] * ((1 << bits) - 1), np.uint64))
        for base in (BASE, pow(BASE, -1, 1 << 64))
    )


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text, in order.  Texts are read in blocks that end where a word does, so
    what this needs beside its result doesn't grow with the text."""
    found, at = [np.array([], np.uint64)], 0
    while at < len(raw):
        gap = SPACE.search(raw, at + (1 << BLOCK_BITS))
        end = gap.start() if gap else len(raw)
        found.append(block_hashes(raw[at:end]))
        at = end
    return np.concatenate(found)


def block_hashes(raw: bytes) -> np.ndarray:
    """The hashes of a block's words: each word's bytes as a polynomial, taken from running sums over the block, then
    mixed."""
    chars = np.frombuffer(raw, np.uint8)
    gap = np.concatenate([[True], IS_SPACE[chars], [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(max(BLOCK_BITS + 1, len(raw).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((chars + np.uint64(1)) * up[: len(chars)])])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive words."""
    count = len(words) - size + 1
    if count < 1:
        return np.array([], np.uint64)
    joined = words[:count].copy()
    for i in range(1, size):
        joined = joined * np.uint64(BASE) + words[i : i + count]
    return mixed(joined)


def word_count(text: Column) -> Column:
    """Number of words of a text column, null counting as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, label) of at most ``per_class`` labelled documents of each of the classes 0 and 1.

    Rows are picked by a hash of ``doc_id``, so reruns agree.  The picked ids are at most twice ``per_class``, which
    bounds what is broadcast.  Labels without an id or a value are skipped; a document labelled twice counts as
    labelled with the lower value."""
    known = labels.groupBy("doc_id").agg(F.min(label).alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    picked = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)
    ]
    ids = picked[0].unionByName(picked[1])
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", "text", "label")
