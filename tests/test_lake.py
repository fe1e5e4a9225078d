"""Stored tables outlive the process that wrote them, and are replaced in full or not at all."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F
from parcelscope.sources.lake import Lake
from parcelscope.sources.tables import RawTables
from parcelscope.streaming.orders import stream_clean_orders
from tests.conftest import ROOT, data_dir


def in_new_process(code: str) -> str:
    """What ``code`` prints when run with a session of its own."""
    start = """
        from parcelscope.session import build_session
        from parcelscope.sources.lake import Lake
        spark = build_session(master="local[2]", conf={"spark.sql.shuffle.partitions": "2"})
    """
    script = textwrap.dedent(start) + textwrap.dedent(code)
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, cwd=os.environ["PYTEST_SCRATCH"], env={**os.environ, "PYTHONPATH": str(ROOT)})
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout.strip()


@pytest.fixture(autouse=True)
def scratch(tmp_path, monkeypatch):
    monkeypatch.setenv("PYTEST_SCRATCH", str(tmp_path))


def test_another_process_replaces_and_reads_tables(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    old = lake.save(spark.range(5).withColumnRenamed("id", "n"), "numbers", bucket_by=("n", 3))
    out = in_new_process(f"""
        lake = Lake(spark, {lake.root!r})
        before = lake.table("numbers")
        print(before.count())
        before.groupBy("n").count().explain()
        lake.save(spark.range(100, 102).withColumnRenamed("id", "n"), "numbers")
    """)
    assert out.startswith("5") and "Bucketed: true" in out and "Exchange" not in out
    assert [r.n for r in lake.table("numbers").orderBy("n").collect()] == [100, 101]
    assert old.count() == 5  # a reader of the replaced version can finish


def test_an_unfinished_write_changes_nothing(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    assert not lake.exists("t")
    with pytest.raises(ValueError, match="no table"):
        lake.table("t")
    lake.save(spark.range(3), "t")
    lake.write(spark.range(9), "t")
    assert lake.table("t").count() == 3


def test_partition_columns_keep_their_place_and_prune(spark, tmp_path):
    rows = spark.createDataFrame([(2017, "a", 1.5), (2018, "b", None)], "year int, name string, x double")
    stored = Lake(spark, f"{tmp_path}/lake").save(rows, "t", partition_by=("year",))
    assert stored.schema.names == ["year", "name", "x"]
    assert stored.where("year = 2018").collect() == [(2018, "b", None)]


def test_a_stream_goes_on_in_another_process(spark, tmp_path):
    """Orders that another process has streamed are neither lost nor read again."""
    folder, lake = f"{tmp_path}/exports", Lake(spark, f"{tmp_path}/lake")
    orders = RawTables(spark, data_dir("sf0.001")).raw_orders
    half = F.crc32("order_id") % 2
    orders.where(half == 0).coalesce(1).write.parquet(f"{folder}/raw_orders.parquet")
    first = in_new_process(f"""
        from parcelscope.streaming.orders import stream_clean_orders
        print(stream_clean_orders(spark, {folder!r}, Lake(spark, {lake.root!r})).count())
    """)
    orders.where(half == 1).coalesce(1).write.mode("append").parquet(f"{folder}/raw_orders.parquet")
    streamed = stream_clean_orders(spark, folder, lake)
    assert 0 < int(first) < streamed.count() == lake.table("clean_orders").select("order_id").distinct().count() == orders.count()
    batches = spark.read.parquet(lake.path("stream_clean_orders/data"))
    assert batches.count() == orders.count()
