"""The SQL guard refuses changes; CSV extracts round-trip every value."""

from __future__ import annotations

import tempfile

import pytest

from parcelscope.plans.sql import RefusedStatement, check_read_only, run_sql_question, sql_query
from parcelscope.plans.tables import write_csv_extract
from tests.conftest import data_dir


@pytest.mark.parametrize("stmt", ["SELECT 1 AS last_update", "WITH a AS (SELECT 1 AS x) SELECT * FROM a", "VALUES (1)"])
def test_queries_are_accepted(spark, stmt):
    check_read_only(spark, stmt)


@pytest.mark.parametrize("stmt", [
    "DROP TABLE t", "SET x=1", "INSERT INTO t SELECT 1", "CREATE TABLE z AS SELECT 1", "SELECT 1; SELECT 2",
    "SELECT * FROM parquet.`/tmp/x`", "SELECT reflect('java.lang.Thread', 'sleep', 1)", "CACHE TABLE t",
    "SELECT TRANSFORM(1) USING 'cat'",
])
def test_changes_are_refused(spark, stmt):
    with pytest.raises(RefusedStatement):
        check_read_only(spark, stmt)


def test_question_over_master(spark):
    rows = run_sql_question(spark, data_dir("sf0.001")).collect()
    assert rows and all(0.0 <= r.late_rate <= 1.0 for r in rows)
    assert sql_query(spark, "SELECT count(*) AS n FROM orders_master").first().n == sql_query(spark, "SELECT count(*) AS n FROM raw_orders").first().n


def test_csv_round_trip(spark):
    # Text values made up for the test: a leading-zero zip, a doubled quote with a line break, empty and NULL.
    rows = [("01234", 'say ""hi""\nthere, ok', ""), ("00001", None, None)]
    df = spark.createDataFrame(rows, "zip string, msg string, note string")
    back = write_csv_extract(df, tempfile.mkdtemp(prefix="run-csv-") + "/out")
    assert sorted(back.collect(), key=lambda r: r.zip) == sorted(df.collect(), key=lambda r: r.zip)


def test_csv_ingest_binds_by_name_and_keeps_text(spark, tmp_path):
    import csv

    from parcelscope.sources.tables import read_raw_csv

    # Customer and review rows made up for the test; the header order differs from the declared order.
    folder = tmp_path / "raw_customers"
    folder.mkdir()
    with open(folder / "part.csv", "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(["customer_state", "customer_id", "customer_unique_id", "customer_city", "customer_zip_code_prefix"])
        w.writerow(["SP", "c1", "u1", 'vila "nova",\nnorte', "01234"])
    df = read_raw_csv(spark, str(folder), "raw_customers")
    assert df.columns == ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    r = df.collect()
    assert len(r) == 1 and r[0].customer_zip_code_prefix == "01234" and r[0].customer_city == 'vila "nova",\nnorte'
