"""Plan checks: analytics stay inside the JVM and scans read only the columns a query needs."""

from __future__ import annotations

import contextlib
import io

import pytest

from parcelscope.plans import delivery, geography, quality, sellers
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

ANALYTICS = [
    delivery.late_share, delivery.late_rate_by_state, delivery.freight_ratio_box, delivery.review_mix_by_lateness,
    delivery.monthly_trend, delivery.delivery_histogram, delivery.delivery_density, delivery.payment_mix,
    delivery.kpi_overview, delivery.state_pair_late_matrix, sellers.seller_matrix, sellers.seller_scorecard,
    sellers.category_scorecard, sellers.top_categories, quality.null_profile, quality.join_coverage,
    geography.late_rate_by_distance, geography.seller_handoff_delay,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", ANALYTICS, ids=lambda j: j.__name__)
def test_no_python_in_analytics(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(delivery.late_rate_by_state(spark, data_dir("sf0.001")))
    orders_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "order_status" in line]
    assert orders_scan, text
    assert "order_approved_at" not in orders_scan[0] and "order_delivered_carrier_date" not in orders_scan[0]


def test_top_one_per_order_limits_before_the_shuffle(spark):
    from parcelscope.operators.orders import first_seller
    from parcelscope.sources.tables import RawTables

    text = plan_text(first_seller(RawTables(spark, data_dir("sf0.001")).raw_order_items))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_master_from_bucketed_tables_does_not_shuffle_order_keys(spark, tmp_path):
    from parcelscope.operators.orders import orders_master
    from parcelscope.plans.tables import build_clean_tables
    from parcelscope.sources.lake import Lake

    lake = Lake(spark, f"{tmp_path}/lake")
    build_clean_tables(spark, data_dir("sf0.001"), lake=lake, order_buckets=4).collect()
    t = {n: lake.table(n) for n in ("clean_orders", "clean_order_items", "clean_payments", "clean_customers", "clean_sellers", "clean_reviews")}
    m = orders_master(t["clean_orders"], t["clean_order_items"], t["clean_payments"], t["clean_customers"],
                      t["clean_sellers"], t["clean_reviews"], reviews_clean=True)
    # Broadcasting is switched off so the plan is the shuffle-join plan large tables would get.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            m.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    exchanges = [line for line in buf.getvalue().splitlines() if "Exchange hashpartitioning(" in line]
    by_order = [line for line in exchanges if "hashpartitioning(order_id" in line]
    assert exchanges and len(by_order) <= 1, exchanges
