"""Stored tables with lasting names.

A :class:`Lake` keeps tables under a root on shared storage.  Jobs use one for each folder of exports (:func:`lake_of`).
Every write of a table is a new version in a folder of its own.  The version counts once its entry stands in the table's
log; readers take the latest entry.  So a table is replaced in full or not at all, a run that stops half-way leaves the
last version in place, and a job that is still reading an older version can finish.  Nothing is ever deleted.

Any process that opens the same root sees the same tables.  :meth:`Lake.publish` also gives them to SQL, as views whose
names stay the same from version to version.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from parcelscope.session import checkpoint_dir


@dataclass(frozen=True)
class Version:
    """One written version of a table: where its files are and how they are laid out."""

    table: str
    id: str
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, int] | None = None


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Bucketed versions are read through the catalog, which knows their buckets.
        self.database = "parcelscope_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]

    def path(self, folder: str) -> str:
        """A lasting folder for files that are not tables (stream outputs and checkpoints)."""
        return f"{self.root}/files/{folder}"

    def new_path(self, folder: str) -> str:
        """A folder that no other run uses (extracts, working tables)."""
        return f"{self.path(folder)}/{_new_id()}"

    def write(
        self, df: DataFrame, table: str, partition_by: tuple[str, ...] = (), bucket_by: tuple[str, int] | None = None
    ) -> Version:
        """Write ``df`` as a new version that readers don't see until it is committed.

        ``partition_by`` writes one folder per value (later filters on it skip whole folders).  ``bucket_by``
        = (column, n) hash-partitions the rows into ``n`` buckets by that column, one file per bucket; tables
        bucketed alike are later joined and grouped on that column without a shuffle."""
        new = _new_id()
        version = Version(table, new, f"{self.root}/tables/{table}/{new}", df.schema.json(), tuple(partition_by), bucket_by)
        if bucket_by:
            column, buckets = bucket_by
            self._create_database()
            out = df.repartition(buckets, column).write.format("parquet").partitionBy(*partition_by)
            out.bucketBy(buckets, column).sortBy(column).option("path", version.path).saveAsTable(self._catalog_name(version))
        else:
            df.write.partitionBy(*partition_by).parquet(version.path)
        return version

    def commit(self, version: Version) -> DataFrame:
        """Make ``version`` the table's current one and return its rows."""
        entry = self.spark.range(1, numPartitions=1).select(F.lit(json.dumps(asdict(version))).alias("value"))
        entry.write.text(f"{self.root}/log/{version.table}/{version.id}")
        return self.rows(version)

    def save(
        self, df: DataFrame, table: str, partition_by: tuple[str, ...] = (), bucket_by: tuple[str, int] | None = None
    ) -> DataFrame:
        """Replace ``table`` in full by ``df`` and return it as stored."""
        return self.commit(self.write(df, table, partition_by, bucket_by))

    def current(self, table: str) -> Version | None:
        """The latest committed version of ``table``, or None."""
        try:
            entries = self.spark.read.text(f"{self.root}/log/{table}/*")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        # Ids begin with the time of writing, so the largest one is the latest.
        last = entries.select(F.max_by("value", F.get_json_object("value", "$.id"))).first()[0]
        if last is None:
            return None
        found = json.loads(last)
        bucket_by = found["bucket_by"] and tuple(found["bucket_by"])
        return Version(**{**found, "partition_by": tuple(found["partition_by"]), "bucket_by": bucket_by})

    def rows(self, version: Version) -> DataFrame:
        """The rows of one version, in their written column order."""
        schema = StructType.fromJson(json.loads(version.schema))
        if version.bucket_by and not version.partition_by:
            self._register(version, schema)
            df = self.spark.table(self._catalog_name(version))
        else:
            df = self.spark.read.schema(schema).parquet(version.path)
        return df.select(*schema.names)

    def table(self, table: str) -> DataFrame:
        """The current rows of ``table``.  The version is chosen now: later writes don't change this DataFrame."""
        version = self.current(table)
        if version is None:
            raise ValueError(f"{self.root} holds no table {table!r}")
        return self.rows(version)

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def publish(self, *tables: str) -> None:
        """Point a temporary view named after each table at its current version."""
        for table in tables:
            self.table(table).createOrReplaceTempView(table)

    def _catalog_name(self, version: Version) -> str:
        return f"`{self.database}`.`{version.table}_{version.id.replace('-', '_')}`"

    def _create_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def _register(self, version: Version, schema: StructType) -> None:
        """Tell this session's catalog of a bucketed version that another process wrote."""
        name = self._catalog_name(version)
        if self.spark.catalog.tableExists(name.replace("`", "")):
            return
        self._create_database()
        column, buckets = version.bucket_by
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY (`{column}`) SORTED BY (`{column}`) INTO {buckets} BUCKETS LOCATION '{version.path}'"
        )


def lake_of(spark: SparkSession, data_dir: str) -> Lake:
    """The lake of the tables made from one folder of exports.  Its place depends on the folder's path alone, so later
    runs and other processes find what earlier ones stored."""
    source = data_dir.rstrip("/")
    name = f"{source.rsplit('/', 1)[-1]}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    return Lake(spark, f"{checkpoint_dir(spark)}/parcelscope/{name}")


def _new_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
