"""Hand-computed edge cases for time parsing, flags, trimming, roll-ups, ties and encodings."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import Row

from parcelscope.operators import cleaning as C
from parcelscope.operators import orders as O
from parcelscope.operators import profile as P
from parcelscope.operators.encoding import fit_vocabulary
from parcelscope.operators.quantiles import box_stats, exact_percentiles, fill_with_group_median
from parcelscope.operators.scoring import align_requests
from parcelscope.operators.split import stratified_split, split_quotas
from parcelscope.plans.features import model_feature_rows
from parcelscope.sources.schemas import RAW_SCHEMAS
from tests.conftest import data_dir


def orders(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"])


def order(oid, status, purchase, approved=None, delivered=None, estimate="2024-02-01 00:00:00"):
    return (oid, "c", status, purchase, approved, None, delivered, estimate)


def test_boundaries_crossed_and_sunday_zero(spark):
    df = orders(spark, [order("a", "delivered", "2024-01-06 23:50:00", "2024-01-07 00:10:00", "2024-01-07 00:10:00")])
    r = C.clean_orders(df).first()
    assert (r.order_to_approval_hrs, r.delivery_days) == (1, 1)
    sunday = C.clean_orders(orders(spark, [order("b", "created", "2024-01-07 12:00:00")])).first()
    assert sunday.day_of_week_ordered == 0


def test_late_is_strictly_after_estimate_and_junk_counts_as_delivered(spark):
    est = "2024-01-20 00:00:00"
    df = orders(spark, [
        order("on", "delivered", "2024-01-10 10:00:00", delivered="2024-01-20 00:00:00", estimate=est),
        order("late", "delivered", "2024-01-10 10:00:00", delivered="2024-01-20 00:00:01", estimate=est),
        order("junk", "delivered", "2024-01-10 10:00:00", delivered="junk", estimate=est),
        order("cancel", "canceled", "2024-01-10 10:00:00", delivered="2024-01-25 00:00:00", estimate=est),
        order("feb30", "delivered", "2024-01-10 10:00:00", delivered="2024-02-30 10:00:00", estimate=est),
    ])
    got = {r.order_id: (r.is_delivered, r.is_late, r.delivery_days) for r in C.clean_orders(df).collect()}
    assert got == {"on": (1, 0, 10), "late": (1, 1, 10), "junk": (1, 0, None), "cancel": (0, 0, None), "feb30": (1, 0, None)}


def test_time_parsing_rejects_partial_shapes(spark):
    df = orders(spark, [order(str(i), "created", t) for i, t in enumerate(["2018", "2018-01", "2018/01/02 00:00:00", "2018-01-02T03:04:05", "", "2018-01-02"])])
    got = {r.order_id: r.order_purchase_timestamp for r in C.clean_orders(df).collect()}
    assert [got[str(i)] for i in range(5)] == [None] * 5
    assert got["5"] is not None
    strict = {r.order_id: r.order_purchase_timestamp for r in C.order_status_facts(df).collect()}
    assert strict["5"] is None


def test_unicode_trimming(spark):
    # City and state texts padded with tab, no-break space and ideographic space, made up for the test.
    df = spark.createDataFrame(
        [("c1", "u1", "01234", "\t São Paulo ", " sp　"), ("c2", "u2", "00001", None, " rj ")],
        RAW_SCHEMAS["raw_customers"],
    )
    got = {r.customer_id: (r.customer_zip_code_prefix, r.customer_city, r.customer_state) for r in C.clean_customers(df).collect()}
    assert got == {"c1": ("01234", "são paulo", "SP"), "c2": ("00001", None, "RJ")}
    twice = C.clean_customers(C.clean_customers(df).select(*RAW_SCHEMAS["raw_customers"].fieldNames())).collect()
    assert sorted(twice) == sorted(C.clean_customers(df).collect())


def test_payment_rollup(spark):
    df = spark.createDataFrame(
        [("o", 1, "credit_card", 3, 10.0), ("o", 2, "voucher", 1, 5.0), ("o", 3, "voucher", 1, 5.0)],
        RAW_SCHEMAS["raw_order_payments"],
    )
    r = C.clean_payments(df).first()
    assert (r.total_payment, r.max_installments, r.payment_types_count, r.paid_credit_card, r.paid_boleto) == (20.0, 3, 2, 1, 0)


def test_has_comment(spark):
    # Review texts made up for the test: NULL, empty, blank and a short word.
    rows = [(f"r{i}", f"o{i}", 5, None, m, "2024-01-01", None) for i, m in enumerate([None, "", " \t\r\n ", "ok"])]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_order_reviews"])
    assert [r.has_comment for r in C.clean_reviews(df).orderBy("review_id").collect()] == [0, 0, 0, 1]


def test_translation_fallbacks(spark):
    products = spark.createDataFrame(
        [("p1", "a", None, None, None, None, None, None, None), ("p2", "b", None, None, None, None, None, None, None),
         ("p3", None, None, None, None, None, None, None, None)],
        RAW_SCHEMAS["raw_products"],
    )
    lookup = spark.createDataFrame([("a", "a_en"), ("zz", "zz_en")], RAW_SCHEMAS["raw_category_translation"])
    got = {r.product_id: r.product_category_english for r in C.translate_categories(products, lookup).collect()}
    assert got == {"p1": "a_en", "p2": "b", "p3": "unknown"}


def test_group_median_fill(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", None), ("h", None)], "g string, w double")
    got = sorted(fill_with_group_median(df, ["g"], ["w"]).collect(), key=lambda r: (r.g, r.w is None, r.w))
    assert [(r.g, r.w) for r in got] == [("g", 1.0), ("g", 1.5), ("g", 2.0), ("h", None)]


def test_exact_percentiles_match_builtin_with_hot_values(spark):
    from pyspark.sql import functions as F

    vals = [(i % 3, float(v)) for i, v in enumerate([5] * 400 + list(range(300)) + [7.5] * 50)]
    df = spark.createDataFrame(vals, "g int, v double")
    ours = {r.g: (r.q1, r.median, r.q3) for r in exact_percentiles(df, ["g"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()}
    ref = df.groupBy("g").agg(F.percentile("v", 0.25).alias("a"), F.median("v").alias("b"), F.percentile("v", 0.75).alias("c"))
    for r in ref.collect():
        assert ours[r.g] == pytest.approx((r.a, r.b, r.c))


def test_exact_percentiles_of_large_and_tiny_groups(spark):
    """Ranks next to the narrowed range count too, which shows in groups of a few values."""
    from pyspark.sql import functions as F

    probs = {f"p{i}": i / 20 for i in range(21)}
    big = spark.range(60_000).select(F.lit(-1).alias("g"), (F.xxhash64("id") % 1_000_003).cast("double").alias("v"))
    tiny = spark.range(1, 12).select(F.col("id").cast("int").alias("g"), F.explode(F.sequence(F.lit(1).cast("long"), "id").cast("array<double>")).alias("v"))
    df = big.unionByName(tiny).repartition(5)
    ref = df.groupBy("g").agg(*[F.percentile("v", p).alias(name) for name, p in probs.items()])
    ours = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    for r in ref.collect():
        assert [ours[r.g][name] for name in probs] == pytest.approx([r[name] for name in probs])


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [1, 2, 3, 4, 100]], "g string, v double")
    r = box_stats(df, ["g"], "v").first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("01000", 0.0, 0.0, "b", "S"), ("01000", 2.0, 2.0, "a", "S")], RAW_SCHEMAS["raw_geolocation"])
    r = C.clean_geolocation(df).first()
    assert (r.city, r.state, r.lat) == ("a", "S", 1.0)


def test_first_seller_and_primary_seller_differ(spark):
    items = spark.createDataFrame(
        [("o", 1, "p2", "z", "2024-01-01 00:00:00", 0.0, 5.0), ("o", 2, "p1", "a", "2024-01-01 00:00:00", 0.0, 5.0)],
        RAW_SCHEMAS["raw_order_items"],
    )
    assert O.first_seller(items).first().seller_id == "z"
    p = O.primary_seller_product(items).first()
    assert (p.seller_id, p.product_id) == ("a", "p1")
    assert O.order_item_rollup(items).first().freight_to_price_ratio == 0.0


def test_latest_review_ties(spark):
    rows = [
        ("r2", "o", 1, None, None, "2024-01-05", "2024-01-06 10:00:00"),
        ("r1", "o", 5, None, None, "2024-01-05", "2024-01-06 10:00:00"),
        ("r0", "o", 3, None, None, "", "2024-01-09 10:00:00"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_order_reviews"])
    assert O.latest_review(df).first().review_id == "r1"
    assert O.latest_review(df.unionAll(df)).first().review_id == "r1"


def test_duplicate_key_count_counts_values(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "a", "a", "b", None, None]], "k string")
    assert P.duplicate_key_count(df, "k").first().duplicate_keys == 2


def test_join_coverage_grades(spark):
    left = spark.createDataFrame([(k,) for k in ["a", "a", "b", None]], "k string")
    right = spark.createDataFrame([("a",), ("a",)], "k string")
    r = P.join_coverage(left, right, "k", "l->r").first()
    assert (r.left_keys, r.matched, r.coverage_pct, r.status) == (2, 1, 50.0, "fail")


def test_split_quotas_and_exact_sizes(spark):
    assert split_quotas(90, 10, 0.2) == (18, 2)
    df = spark.createDataFrame([(f"o{i}", 1 if i < 10 else 0) for i in range(100)], "order_id string, is_late int")
    s = stratified_split(df, "order_id", "is_late")
    counts = {(r.is_late, r.split): r["count"] for r in s.groupBy("is_late", "split").count().collect()}
    assert counts[(0, "test")] == 18 and counts[(1, "test")] == 2
    again = stratified_split(df.repartition(7), "order_id", "is_late")
    assert sorted(s.collect()) == sorted(again.collect())


def test_vocabulary_drops_first_and_unseen_is_zero(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", None)], "customer_state string, seller_state string")
    v = fit_vocabulary(df)
    assert v.feature_names == ["customer_state_b", "customer_state_c"]
    enc = spark.createDataFrame([("a",), (None,), ("z",)], "customer_state string").select(*v.indicator_columns()[:2])
    assert all(sum(r) == 0.0 for r in enc.collect())


def test_request_parsing(spark):
    # Scoring requests made up for the test.
    reqs = spark.createDataFrame(
        [(1, "{}"), (2, "{'price': 1}"), (3, '{"price": "4.5", "x": 1}'), (4, '{"price": null, "customer_state": "SP"'),
         (5, '{"price": "abc", "customer_state": "SP"}')],
        "request_id long, features_json string",
    )
    got = {r.request_id: r for r in align_requests(reqs).collect()}
    assert got[1].parse_error is None and got[1].price == 0.0 and got[1].customer_state is None
    assert got[2].parse_error == "invalid_json" and got[2].price is None
    assert got[3].price == 4.5 and got[3].freight_value == 0.0
    assert got[4].parse_error == "invalid_json"
    assert got[5].price is None and got[5].customer_state == "SP"


def test_year_without_orders_gives_one_row(spark):
    from tests.conftest import data_dir
    from parcelscope.plans.delivery import late_rate_for_year

    r = late_rate_for_year(spark, data_dir("sf0.01"), year=2050).collect()
    assert r == [Row(year=2050, delivered_orders=0, late_pct=None)]


def test_only_listed_white_space_counts_as_blank_and_times_end_with_their_text(spark):
    from parcelscope.functions.text import has_text
    from parcelscope.functions.time import parse_time

    # Made-up texts: the listed white space alone, then an em space, then a time followed by a line feed.
    df = spark.createDataFrame([(" \t\r\n\u00a0", "2018-01-01 00:00:00"), ("\u2003", "2018-01-01 00:00:00\n")], "t string, at string")
    rows = df.select(has_text("t").alias("has"), parse_time("at").alias("at")).collect()
    assert [r.has for r in rows] == [0, 1]
    assert rows[0]["at"] is not None and rows[1]["at"] is None


def test_requests_take_strict_json_and_finite_decimals_only(spark):
    from parcelscope.operators.scoring import align_requests

    # Made-up requests, most of them broken on purpose.
    texts = ['{"price": 1} xyz', '{"price": NaN}', '{"price": 1}, {"price": 2}', '{"price": "1.5d"}', '{"price": "Infinity"}', '{"price": "NaN"}', '{"price": "1e999"}', '{"price": " 2.5 "}', '{"price": 3}', "{}"]
    rows = align_requests(spark.createDataFrame(list(enumerate(texts)), "request_id int, features_json string")).orderBy("request_id").collect()
    assert [r.parse_error for r in rows] == ["invalid_json"] * 3 + [None] * 7
    assert [r.price for r in rows] == [None] * 7 + [2.5, 3.0, 0.0]


def test_extracts_keep_padding_tabs_and_literal_null_marks(spark, tmp_path):
    from parcelscope.plans.tables import write_csv_extract

    values = [" pad ", "\t", "\\N", "\\\\N", "", None, 'q"uote, and\nline']
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    assert [r.v for r in write_csv_extract(df, str(tmp_path / "extract")).orderBy("i").collect()] == values


def test_guard_looks_at_the_whole_statement_but_not_at_quoted_text(spark):
    from parcelscope.plans.sql import RefusedStatement, check_read_only

    check_read_only(spark, "SELECT 1 AS note WHERE 'x' = 'last command'")
    wide = ", ".join(f"{i} AS c{i}" for i in range(40))
    with pytest.raises(RefusedStatement):
        check_read_only(spark, f"SELECT {wide}, reflect('java.lang.System', 'nanoTime') AS r")


def test_orders_with_unknown_products_can_be_scored(spark, tmp_path):
    source = Path(data_dir("sf0.001"))
    for table in source.glob("raw_*.parquet"):
        if table.stem != "raw_products":
            (tmp_path / table.name).symlink_to(table)
    spark.read.parquet(f"{source}/raw_products.parquet").limit(5).write.parquet(f"{tmp_path}/raw_products.parquet")
    rows = lambda folder: model_feature_rows(spark, str(folder), point_in_time=True, fill_medians=False).select("order_id", "price", "seller_recent_late_rate")
    assert sorted(rows(tmp_path).collect()) == sorted(rows(source).collect())
