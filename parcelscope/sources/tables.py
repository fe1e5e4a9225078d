"""Reading the raw exports.

Each export is one Parquet file or folder named ``<table>.parquet`` (or a CSV
folder, see :func:`read_raw_csv`) under a data directory.  Reading with the
declared schema binds columns by name; a missing input raises.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.sources.schemas import RAW_SCHEMAS, REQUEST_OUTCOMES_SCHEMA, SCORE_REQUESTS_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw export with its declared schema; Parquet binds columns by name, so file column order does
    not matter and no footer is read to infer a schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """As :func:`read_raw`, but first check that the stored file has every declared column (an absent column
    would otherwise read as NULL), and cast stored types to the declared ones."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name}: input lacks declared columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SCORE_REQUESTS_SCHEMA).parquet(table_path(data_dir, "score_requests"))


def read_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery reports on the orders behind the scoring requests."""
    return spark.read.schema(REQUEST_OUTCOMES_SCHEMA).parquet(table_path(data_dir, "request_outcomes"))


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export and bind its columns to the declared schema by header name.

    Every field is read as text first (quotes escaped by doubling, commas and line breaks inside quoted
    fields kept, leading zeros kept), then numeric columns are converted; text that is not a number becomes
    NULL.  A field with nothing in it is NULL, and one of two quotes is empty text.  A declared column missing from the
    header raises.  As fields may hold line breaks, one task reads each file: large exports should come as a folder of files."""
    schema = RAW_SCHEMAS[name]
    text = (
        spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
        .option("escape", '"').option("mode", "FAILFAST")
        # The reader takes text equal to this mark for NULL, so the mark is new each time and no export can hold it.
        .option("nullValue", uuid.uuid4().hex).csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{name}: CSV header lacks declared columns {missing}")
    return text.select([
        (F.col(f.name) if f.dataType.simpleString() == "string" else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def input_fingerprint(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """A digest of the input files' paths, sizes and modification times.  The files are listed, not read, and summed up
    where they are listed, so only one row reaches the driver however many there are."""
    files = spark.read.format("binaryFile").load([table_path(data_dir, t) for t in tables])
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(mark)).first()
    return f"{count}:{total}"


class RawTables:
    """Lazy accessor for the raw exports of one data directory.  A table set as an attribute takes the place of the
    stored export."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name == "score_requests":
            return read_score_requests(self.spark, self.data_dir)
        key = name if name.startswith("raw_") else f"raw_{name}"
        if key not in RAW_SCHEMAS:
            raise AttributeError(name)
        return read_raw(self.spark, self.data_dir, key)


def stream_path(data_dir: str, name: str) -> str:
    """Path for streaming one export, whether ``<name>.parquet`` is a file or a folder of files.

    The file stream source treats a plain path as its base folder, which a single file cannot be; a glob
    that matches exactly the export's own name (a one-letter character class) is accepted for both."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
