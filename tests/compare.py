"""Order-insensitive comparison of query results with floating-point tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_VIEWS = (
    "raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews", "raw_customers", "raw_sellers",
    "raw_products", "raw_geolocation", "raw_category_translation", "score_requests",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return float(f"{float(v):.9g}")
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_cols, spark_rows, ref_cols, ref_rows, rel=1e-7):
    assert list(spark_cols) == list(ref_cols), f"columns differ: {spark_cols} vs {ref_cols}"
    assert len(spark_rows) == len(ref_rows), f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9), f"{ra} vs {rb}"
            else:
                assert x == y, f"{ra} vs {rb}"
