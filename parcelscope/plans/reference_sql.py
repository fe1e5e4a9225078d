"""Reference SQL (DuckDB dialect) stating what each query returns, over views named after the raw tables.

Each constant is an independent restatement of one query, written as plain
SQL over the raw exports; the tests run it in DuckDB and compare the rows with
the Spark job's.  Shared fragments (time parsing, white-space trimming, the
delivered and late flags) are spelled once below and spliced in.
"""

from __future__ import annotations

from parcelscope.sources.schemas import DECLARED_KEYS, RAW_SCHEMAS

# Text of a full 'YYYY-MM-DD HH:MM:SS' time parsed to a timestamp, else NULL.
_FULL = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"
_DATE_OR_FULL = r"'^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$'"


def _ts(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, {_FULL}) THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"


def _ts_or_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({col}, {_FULL}) THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_matches({col}, {_DATE_OR_FULL}) THEN try_strptime({col}, '%Y-%m-%d') END)"
    )


def _trim(col: str) -> str:
    return rf"regexp_replace({col}, '^[\s\p{{Z}}\x{{FEFF}}]+|[\s\p{{Z}}\x{{FEFF}}]+$', '', 'g')"


ORDERS_CTE = f"""o AS (
  SELECT order_id, customer_id, order_status,
         {_ts('order_purchase_timestamp')} AS pur,
         {_ts('order_approved_at')} AS appr,
         {_ts('order_delivered_customer_date')} AS del,
         {_ts('order_estimated_delivery_date')} AS est,
         CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END AS is_delivered
  FROM raw_orders),
ol AS (
  SELECT *, CASE WHEN is_delivered = 1 AND del > est THEN 1 ELSE 0 END AS is_late,
         CASE WHEN is_delivered = 1 THEN date_diff('day', CAST(pur AS DATE), CAST(del AS DATE)) END AS delivery_days,
         date_diff('day', CAST(pur AS DATE), CAST(appr AS DATE)) * 24 + hour(appr) - hour(pur) AS approval_hrs
  FROM o)"""

CUSTOMER_STATE_CTE = f"""cs AS (SELECT customer_id, customer_unique_id, upper({_trim('customer_state')}) AS customer_state FROM raw_customers)"""

LATEST_REVIEW_CTE = f"""rv AS (
  SELECT order_id, review_id, review_score, review_comment_message,
         {_ts_or_date('review_creation_date')} AS created, {_ts_or_date('review_answer_timestamp')} AS answered
  FROM raw_order_reviews),
lr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created DESC NULLS LAST, answered DESC NULLS LAST, review_id ASC) AS rn
    FROM rv) WHERE rn = 1)"""

FREIGHT_CTE = """fr AS (SELECT order_id, count(*) AS item_count, sum(price) AS total_price, sum(freight_value) AS total_freight,
  CASE WHEN sum(price) > 0 THEN sum(freight_value) / sum(price) ELSE 0.0 END AS ratio
  FROM raw_order_items GROUP BY order_id)"""

FIRST_SELLER_CTE = f"""fs AS (
  SELECT order_id, seller_id FROM (
    SELECT order_id, seller_id, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id, seller_id) AS rn FROM raw_order_items)
  WHERE rn = 1),
fss AS (SELECT fs.order_id, fs.seller_id, upper({_trim('s.seller_state')}) AS seller_state FROM fs LEFT JOIN raw_sellers s USING (seller_id))"""

CATEGORY_CTE = """cat AS (
  SELECT i.*, coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM raw_order_items i LEFT JOIN raw_products p USING (product_id)
  LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name)"""

LATE_SHARE_SQL = f"""WITH {ORDERS_CTE}
SELECT CASE WHEN is_late = 1 THEN 'Late' ELSE 'On-Time' END AS delivery_status, count(*) AS orders,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ol WHERE is_delivered = 1 GROUP BY 1"""

LATE_RATE_BY_STATE_SQL = f"""WITH {ORDERS_CTE}, {CUSTOMER_STATE_CTE},
g AS (SELECT cs.customer_state, count(*) AS delivered_orders, sum(is_late) AS late_orders
      FROM ol LEFT JOIN cs USING (customer_id) WHERE is_delivered = 1 GROUP BY 1)
SELECT customer_state, delivered_orders, late_orders, 100.0 * late_orders / delivered_orders AS late_pct,
       100.0 * sum(late_orders) OVER () / sum(delivered_orders) OVER () AS overall_late_pct
FROM g QUALIFY delivered_orders > 500"""

_BOX = """quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3"""

FREIGHT_RATIO_BOX_SQL = f"""WITH {ORDERS_CTE}, {FREIGHT_CTE},
v AS (SELECT CASE WHEN is_late = 1 THEN 'Late' ELSE 'On-Time' END AS g, ratio AS v
      FROM ol JOIN fr USING (order_id) WHERE is_delivered = 1 AND ratio < 2.0),
q AS (SELECT g, count(*) AS orders, {_BOX} FROM v GROUP BY g)
SELECT q.g AS delivery_status, orders, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (g) GROUP BY q.g, orders, q1, median, q3"""

REVIEW_MIX_BY_LATENESS_SQL = f"""WITH {ORDERS_CTE}, {LATEST_REVIEW_CTE},
c AS (SELECT CASE WHEN is_late = 1 THEN 'Late' ELSE 'On-Time' END AS s, review_score, count(*) AS n
      FROM ol JOIN lr USING (order_id) WHERE is_delivered = 1 AND review_score IS NOT NULL GROUP BY 1, 2),
p AS (SELECT s, review_score, 100.0 * n / sum(n) OVER (PARTITION BY s) AS pct FROM c)
SELECT s AS delivery_status,
  max(pct) FILTER (WHERE review_score = 1) AS score_1, max(pct) FILTER (WHERE review_score = 2) AS score_2,
  max(pct) FILTER (WHERE review_score = 3) AS score_3, max(pct) FILTER (WHERE review_score = 4) AS score_4,
  max(pct) FILTER (WHERE review_score = 5) AS score_5
FROM p GROUP BY s"""

MONTHLY_TREND_SQL = f"""WITH {ORDERS_CTE}
SELECT strftime(pur, '%Y-%m') AS month, count(*) AS delivered_orders, 100.0 * sum(is_late) / count(*) AS late_pct
FROM ol WHERE is_delivered = 1 AND year(pur) IN (2017, 2018) GROUP BY 1"""

_VALUES = f"""WITH {ORDERS_CTE}, v AS (SELECT CAST(delivery_days AS DOUBLE) AS v FROM ol WHERE is_delivered = 1 AND delivery_days >= 0)"""

AVG_DELIVERY_DAYS_SQL = f"""{_VALUES}
SELECT count(v) AS orders, avg(v) AS mean_delivery_days FROM v"""

DELIVERY_HISTOGRAM_SQL = f"""{_VALUES},
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v HAVING count(*) > 0),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi, (hi - lo) / 50 AS w FROM s, range(CASE WHEN hi > lo THEN 50 ELSE 1 END) r(i))
SELECT bin, lo + bin * w AS bin_start, CASE WHEN w = 0 THEN lo ELSE lo + (bin + 1) * w END AS bin_end,
  (SELECT count(*) FROM v WHERE v >= lo + bin * w AND (v < lo + (bin + 1) * w OR (bin = (CASE WHEN hi > lo THEN 50 ELSE 1 END) - 1))) AS count
FROM b"""

DELIVERY_DENSITY_SQL = f"""{_VALUES},
s AS (SELECT min(v) AS lo, max(v) AS hi, count(v) AS n, stddev_samp(v) * pow(count(v), -0.2) AS h FROM v
      HAVING count(v) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT CAST(j AS INTEGER) AS point, lo + j * (hi - lo) / 199 AS x, n, h FROM s, range(200) r(j))
SELECT point, x, sum(exp(-pow((x - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, x, n, h"""

PAYMENT_MIX_SQL = """SELECT payment_type, count(*) AS payments, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM raw_order_payments GROUP BY payment_type"""

REVIEW_DISTRIBUTION_SQL = f"""WITH {LATEST_REVIEW_CTE}
SELECT review_score, count(*) AS orders, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM lr WHERE review_score IS NOT NULL AND order_id IN (SELECT order_id FROM raw_orders) GROUP BY review_score"""

FREIGHT_BY_REVIEW_SQL = f"""WITH {LATEST_REVIEW_CTE}, {FREIGHT_CTE},
v AS (SELECT lr.review_score AS g, fr.total_freight AS v FROM raw_orders o JOIN fr USING (order_id) JOIN lr USING (order_id)
      WHERE lr.review_score IS NOT NULL AND fr.total_freight < 100),
q AS (SELECT g, count(*) AS orders, avg(v) AS mean_freight, {_BOX} FROM v GROUP BY g)
SELECT q.g AS review_score, orders, mean_freight, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (g) GROUP BY q.g, orders, mean_freight, q1, median, q3"""

KPI_OVERVIEW_SQL = f"""WITH {ORDERS_CTE}, {FREIGHT_CTE}
SELECT count(DISTINCT order_id) AS total_orders, avg(is_late) AS late_rate, avg(fr.total_freight) AS mean_freight
FROM ol LEFT JOIN fr USING (order_id)"""

STATE_LATE_MAP_SQL = f"""WITH {ORDERS_CTE}, {CUSTOMER_STATE_CTE}
SELECT cs.customer_state, count(*) AS orders, avg(is_late) AS late_rate FROM ol LEFT JOIN cs USING (customer_id) GROUP BY 1"""

MONTH_SEASONALITY_SQL = f"""WITH {ORDERS_CTE}
SELECT CAST(month(pur) AS INTEGER) AS month_ordered, count(DISTINCT order_id) AS orders, sum(is_late) AS late_orders
FROM ol WHERE pur IS NOT NULL GROUP BY 1"""

FREIGHT_REVIEW_CORRELATION_SQL = f"""WITH {LATEST_REVIEW_CTE}, {FREIGHT_CTE},
p AS (SELECT fr.total_freight AS f, CAST(lr.review_score AS DOUBLE) AS s FROM raw_orders JOIN fr USING (order_id) JOIN lr USING (order_id)
      WHERE lr.review_score IS NOT NULL)
SELECT count(*) AS pairs, CASE WHEN count(*) >= 2 AND stddev_pop(f) > 0 AND stddev_pop(s) > 0 THEN corr(f, s) END AS correlation FROM p"""

LATE_RATE_BY_APPROVAL_SQL = f"""WITH {ORDERS_CTE}
SELECT CAST(floor(approval_hrs / 12) * 12 AS BIGINT) AS approval_bucket_hrs, count(*) AS orders, avg(is_late) AS late_rate
FROM ol GROUP BY 1"""

QUARTER_COMPARISON_SQL = f"""WITH {ORDERS_CTE}
SELECT CAST(quarter(pur) AS INTEGER) AS quarter, count(*) AS delivered_orders, sum(is_late) AS late_orders,
       100.0 * sum(is_late) / count(*) AS late_pct
FROM ol WHERE is_delivered = 1 AND quarter(pur) IN (1, 4) GROUP BY 1"""

LATE_RATE_FOR_YEAR_SQL = f"""WITH {ORDERS_CTE}
SELECT 2018 AS year, count(*) AS delivered_orders, CASE WHEN count(*) > 0 THEN 100.0 * sum(is_late) / count(*) END AS late_pct
FROM ol WHERE is_delivered = 1 AND year(pur) = 2018"""

ON_TIME_VS_NATIONAL_SQL = f"""WITH {ORDERS_CTE}, {CUSTOMER_STATE_CTE},
d AS (SELECT cs.customer_state, is_late FROM ol LEFT JOIN cs USING (customer_id) WHERE is_delivered = 1)
SELECT 'QA' AS state, count(*) FILTER (WHERE customer_state = 'QA') AS state_orders,
  100.0 * count(*) FILTER (WHERE customer_state = 'QA' AND is_late = 0) / nullif(count(*) FILTER (WHERE customer_state = 'QA'), 0) AS state_on_time_pct,
  count(*) AS national_orders, 100.0 * count(*) FILTER (WHERE is_late = 0) / nullif(count(*), 0) AS national_on_time_pct
FROM d"""

STATE_PAIR_LATE_MATRIX_SQL = f"""WITH {ORDERS_CTE}, {CUSTOMER_STATE_CTE}, {FIRST_SELLER_CTE}
SELECT cs.customer_state, fss.seller_state,
  CASE WHEN cs.customer_state IS NOT NULL AND cs.customer_state = fss.seller_state THEN 1 ELSE 0 END AS same_state,
  count(*) AS delivered_orders, sum(is_late) AS late_orders, sum(is_late) / count(*) AS late_rate
FROM ol LEFT JOIN cs USING (customer_id) JOIN fss USING (order_id) WHERE is_delivered = 1 GROUP BY 1, 2"""

SELLER_MATRIX_SQL = f"""WITH {ORDERS_CTE}, p AS (SELECT DISTINCT seller_id, order_id FROM raw_order_items)
SELECT seller_id, count(*) AS orders, sum(is_late) AS late_orders, sum(is_late) / count(*) AS late_rate
FROM p JOIN ol USING (order_id) GROUP BY seller_id"""

WORST_SELLERS_SQL = f"""WITH {ORDERS_CTE}, p AS (SELECT DISTINCT seller_id, order_id FROM raw_order_items),
g AS (SELECT seller_id, count(*) AS delivered_orders, sum(is_late) AS late_orders, sum(is_late) / count(*) AS late_rate
      FROM p JOIN ol USING (order_id) WHERE is_delivered = 1 AND year(pur) = 2018 GROUP BY seller_id)
SELECT CAST(row_number() OVER (ORDER BY late_rate DESC, delivered_orders DESC, seller_id) AS INTEGER) AS rank,
       seller_id, delivered_orders, late_orders, late_rate
FROM g QUALIFY rank <= 10"""

MOST_LATE_SELLERS_SQL = f"""WITH {ORDERS_CTE}, p AS (SELECT DISTINCT seller_id, order_id FROM raw_order_items),
g AS (SELECT seller_id, count(*) AS late_orders FROM p JOIN ol USING (order_id) WHERE is_late = 1 GROUP BY seller_id)
SELECT CAST(row_number() OVER (ORDER BY late_orders DESC, seller_id) AS INTEGER) AS rank, seller_id, late_orders
FROM g QUALIFY rank <= 1"""

SELLER_STATE_LIFT_SQL = f"""WITH {ORDERS_CTE}, {FIRST_SELLER_CTE},
g AS (SELECT seller_state, count(*) AS delivered_orders, sum(is_late) AS late FROM ol JOIN fss USING (order_id)
      WHERE is_delivered = 1 GROUP BY 1)
SELECT seller_state, delivered_orders, late / delivered_orders AS late_rate,
  (late / delivered_orders) / nullif(sum(late) OVER () / sum(delivered_orders) OVER (), 0) AS lift
FROM g"""

TOP_CATEGORIES_SQL = f"""WITH {CATEGORY_CTE},
g AS (SELECT category, sum(price) AS revenue, count(*) AS items FROM cat GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS rank, category, revenue, items FROM g QUALIFY rank <= 3"""

CATEGORY_FREIGHT_RATIO_SQL = f"""WITH {CATEGORY_CTE}
SELECT category, count(*) AS items, sum(price) AS total_price, sum(freight_value) AS total_freight,
  sum(freight_value) / nullif(sum(price), 0) AS freight_to_price_ratio FROM cat GROUP BY 1"""

TOP_STATES_FREIGHT_SQL = f"""WITH {ORDERS_CTE}, {CUSTOMER_STATE_CTE}, {FREIGHT_CTE},
g AS (SELECT cs.customer_state, count(*) AS orders, avg(fr.total_freight) AS mean_freight
      FROM ol JOIN cs USING (customer_id) LEFT JOIN fr USING (order_id) WHERE cs.customer_state IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_state) AS INTEGER) AS rank, customer_state, orders, mean_freight
FROM g QUALIFY rank <= 5"""

SELLER_SCORECARD_SQL = f"""WITH {ORDERS_CTE}, {LATEST_REVIEW_CTE},
m AS (SELECT seller_id, count(*) AS items, sum(price) AS revenue, sum(freight_value) AS freight FROM raw_order_items GROUP BY 1),
p AS (SELECT DISTINCT seller_id, order_id FROM raw_order_items),
q AS (SELECT p.seller_id, count(*) AS orders, count(*) FILTER (WHERE ol.is_delivered = 1) AS delivered_orders,
        count(*) FILTER (WHERE ol.is_late = 1) AS late, avg(lr.review_score) AS mean_review_score
      FROM p LEFT JOIN ol USING (order_id) LEFT JOIN lr USING (order_id) GROUP BY 1)
SELECT seller_id, upper({_trim('s.seller_state')}) AS seller_state, items, revenue, freight, orders, delivered_orders,
  late / nullif(delivered_orders, 0) AS late_rate, mean_review_score
FROM m JOIN q USING (seller_id) LEFT JOIN raw_sellers s USING (seller_id)"""

CATEGORY_SCORECARD_SQL = f"""WITH {ORDERS_CTE}, {LATEST_REVIEW_CTE}, {CATEGORY_CTE},
m AS (SELECT category, count(*) AS items, sum(price) AS revenue, sum(freight_value) / nullif(sum(price), 0) AS freight_to_price_ratio FROM cat GROUP BY 1),
p AS (SELECT DISTINCT category, order_id FROM cat),
q AS (SELECT p.category, count(*) AS orders, count(*) FILTER (WHERE ol.is_delivered = 1) AS delivered,
        count(*) FILTER (WHERE ol.is_late = 1) AS late, avg(lr.review_score) AS mean_review_score
      FROM p LEFT JOIN ol USING (order_id) LEFT JOIN lr USING (order_id) GROUP BY 1)
SELECT category, items, revenue, freight_to_price_ratio, orders, late / nullif(delivered, 0) AS late_rate, mean_review_score
FROM m JOIN q USING (category)"""

CLEAN_ORDERS_SQL = f"""WITH t AS (
  SELECT order_id, customer_id, order_status,
    {_ts_or_date('order_purchase_timestamp')} AS order_purchase_timestamp,
    {_ts_or_date('order_approved_at')} AS order_approved_at,
    {_ts_or_date('order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {_ts_or_date('order_delivered_customer_date')} AS order_delivered_customer_date,
    {_ts_or_date('order_estimated_delivery_date')} AS order_estimated_delivery_date,
    CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END AS is_delivered
  FROM raw_orders)
SELECT *, CASE WHEN is_delivered = 1 AND order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS is_late,
  CASE WHEN is_delivered = 1 THEN date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) END AS delivery_days,
  date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_approved_at AS DATE)) * 24 + hour(order_approved_at) - hour(order_purchase_timestamp) AS order_to_approval_hrs,
  CAST(dayofweek(order_purchase_timestamp) AS INTEGER) AS day_of_week_ordered,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS month_ordered, CAST(year(order_purchase_timestamp) AS INTEGER) AS year_ordered
FROM t"""

CLEAN_ORDER_ITEMS_SQL = f"""SELECT order_id, order_item_id, product_id, seller_id, {_ts_or_date('shipping_limit_date')} AS shipping_limit_date,
  price, freight_value, price + freight_value AS total_item_value FROM raw_order_items"""

CLEAN_PAYMENTS_SQL = """SELECT order_id, sum(payment_value) AS total_payment, max(payment_installments) AS max_installments,
  count(DISTINCT payment_type) AS payment_types_count,
  max(CASE WHEN payment_type = 'credit_card' THEN 1 ELSE 0 END) AS paid_credit_card,
  max(CASE WHEN payment_type = 'boleto' THEN 1 ELSE 0 END) AS paid_boleto
FROM raw_order_payments GROUP BY order_id"""

CLEAN_REVIEWS_SQL = f"""SELECT review_id, order_id, review_score, CASE WHEN review_score IN (1, 2) THEN 1 ELSE 0 END AS is_low_score,
  CASE WHEN length({_trim('review_comment_message')}) > 0 THEN 1 ELSE 0 END AS has_comment,
  {_ts_or_date('review_creation_date')} AS review_creation_date, {_ts_or_date('review_answer_timestamp')} AS review_answer_timestamp
FROM raw_order_reviews"""

CLEAN_CUSTOMERS_SQL = f"""SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
  lower({_trim('customer_city')}) AS customer_city, upper({_trim('customer_state')}) AS customer_state FROM raw_customers"""

CLEAN_SELLERS_SQL = f"""SELECT seller_id, seller_zip_code_prefix, lower({_trim('seller_city')}) AS seller_city,
  upper({_trim('seller_state')}) AS seller_state FROM raw_sellers"""

TRANSLATE_CATEGORIES_SQL = """SELECT p.product_id, p.product_category_name,
  coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category_english
FROM raw_products p LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name"""

CLEAN_PRODUCTS_SQL = """WITH p AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category_english,
    p.product_weight_g, p.product_length_cm * p.product_height_cm * p.product_width_cm AS product_volume_cm3,
    p.product_photos_qty, p.product_name_lenght AS product_name_length, p.product_description_lenght AS product_description_length
  FROM raw_products p LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name),
m AS (SELECT product_category_english, median(product_weight_g) AS mw, median(product_volume_cm3) AS mv FROM p GROUP BY 1)
SELECT product_id, product_category_english, coalesce(product_weight_g, mw) AS product_weight_g,
  coalesce(product_volume_cm3, mv) AS product_volume_cm3, product_photos_qty, product_name_length, product_description_length
FROM p JOIN m USING (product_category_english)"""

CLEAN_GEOLOCATION_SQL = """WITH m AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM raw_geolocation GROUP BY 1),
c AS (SELECT geolocation_zip_code_prefix AS z, geolocation_city AS v, count(*) AS n FROM raw_geolocation WHERE geolocation_city IS NOT NULL GROUP BY 1, 2),
s AS (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS v, count(*) AS n FROM raw_geolocation WHERE geolocation_state IS NOT NULL GROUP BY 1, 2),
cb AS (SELECT z, v FROM c QUALIFY row_number() OVER (PARTITION BY z ORDER BY n DESC, v) = 1),
sb AS (SELECT z, v FROM s QUALIFY row_number() OVER (PARTITION BY z ORDER BY n DESC, v) = 1)
SELECT m.z AS zip_code_prefix, lat, lng, cb.v AS city, sb.v AS state FROM m LEFT JOIN cb USING (z) LEFT JOIN sb USING (z)"""

ORDER_ITEM_ROLLUP_SQL = """SELECT order_id, count(*) AS item_count, sum(price) AS total_price, sum(freight_value) AS total_freight,
  sum(price + freight_value) AS total_order_value, avg(price) AS avg_item_price, count(DISTINCT seller_id) AS seller_count,
  count(DISTINCT product_id) AS product_count, CASE WHEN sum(price) > 0 THEN sum(freight_value) / sum(price) ELSE 0.0 END AS freight_to_price_ratio
FROM raw_order_items GROUP BY order_id"""

FIRST_SELLER_SQL = f"""WITH {FIRST_SELLER_CTE} SELECT order_id, seller_id FROM fs"""

PRIMARY_SELLER_PRODUCT_SQL = """SELECT order_id, min(seller_id) AS seller_id, min(product_id) AS product_id FROM raw_order_items GROUP BY order_id"""

LATEST_REVIEW_SQL = f"""WITH {LATEST_REVIEW_CTE}
SELECT order_id, review_id, review_score, CASE WHEN review_score IN (1, 2) THEN 1 ELSE 0 END AS is_low_score,
  CASE WHEN length({_trim('review_comment_message')}) > 0 THEN 1 ELSE 0 END AS has_comment FROM lr"""

SELLER_PRIOR_LATE_RATE_SQL = f"""WITH {ORDERS_CTE},
ps AS (SELECT order_id, min(seller_id) AS seller_id FROM raw_order_items GROUP BY order_id),
r AS (SELECT ol.order_id, ps.seller_id, pur, is_late FROM ol JOIN ps USING (order_id) WHERE is_delivered = 1),
w AS (SELECT order_id, seller_id,
  coalesce(sum(is_late) OVER (PARTITION BY seller_id ORDER BY pur NULLS FIRST, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_late_orders,
  count(*) OVER (PARTITION BY seller_id ORDER BY pur NULLS FIRST, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_total_orders
  FROM r)
SELECT order_id, seller_id, prior_late_orders, prior_total_orders,
  coalesce(prior_late_orders / nullif(prior_total_orders, 0), 0.0) AS seller_recent_late_rate FROM w"""

SELLER_LATE_RATE_POINT_IN_TIME_SQL = f"""WITH {ORDERS_CTE},
ps AS (SELECT order_id, min(seller_id) AS seller_id FROM raw_order_items GROUP BY order_id),
q AS (SELECT ol.order_id, ps.seller_id, pur FROM ol JOIN ps USING (order_id) WHERE pur IS NOT NULL),
e AS (SELECT ol.order_id, ps.seller_id, del, is_late FROM ol JOIN ps USING (order_id) WHERE order_status = 'delivered' AND del IS NOT NULL),
k AS (SELECT q.order_id, q.seller_id, count(e.order_id) AS known_deliveries, coalesce(sum(e.is_late), 0) AS known_late
      FROM q LEFT JOIN e ON e.seller_id = q.seller_id AND e.del < q.pur AND e.order_id <> q.order_id GROUP BY 1, 2)
SELECT order_id, seller_id, known_deliveries, known_late, coalesce(known_late / nullif(known_deliveries, 0), 0.0) AS late_rate FROM k"""

NULL_PROFILE_SQL = None  # built from the declared schemas below

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, (SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS duplicate_keys"
    for t, k in (
        ("raw_orders", "order_id"), ("raw_order_reviews", "review_id"), ("raw_customers", "customer_id"),
        ("raw_sellers", "seller_id"), ("raw_products", "product_id"), ("raw_category_translation", "product_category_name"),
    )
)

ORDER_DATE_RANGE_SQL = f"""SELECT CAST(min({_ts_or_date('order_purchase_timestamp')}) AS DATE) AS min_date,
  CAST(max({_ts_or_date('order_purchase_timestamp')}) AS DATE) AS max_date, count(*) AS order_count FROM raw_orders"""

JOIN_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{lt}->{rt}' AS join_name, count(*) AS left_keys, count(r.k) AS matched,
  CASE WHEN count(*) > 0 THEN round(100.0 * count(r.k) / count(*), 1) ELSE 0.0 END AS coverage_pct,
  CASE WHEN round(100.0 * count(r.k) / nullif(count(*), 0), 1) >= 95 THEN 'pass'
       WHEN round(100.0 * count(r.k) / nullif(count(*), 0), 1) >= 80 THEN 'warn' ELSE 'fail' END AS status
FROM (SELECT DISTINCT {k} AS k FROM {lt} WHERE {k} IS NOT NULL) l LEFT JOIN (SELECT DISTINCT {k} AS k FROM {rt}) r USING (k)"""
    for lt, rt, k in (
        ("raw_orders", "raw_order_items", "order_id"), ("raw_orders", "raw_order_payments", "order_id"),
        ("raw_orders", "raw_order_reviews", "order_id"), ("raw_orders", "raw_customers", "customer_id"),
        ("raw_order_items", "raw_sellers", "seller_id"), ("raw_order_items", "raw_products", "product_id"),
    )
)


def _null_profile_sql() -> str:
    parts = []
    for t, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            c = f.name
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
                f"CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 1) ELSE 0.0 END AS null_pct FROM {t}"
            )
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

STATE_INDICATOR_VOCABULARY_SQL = f"""WITH {ORDERS_CTE}, {CUSTOMER_STATE_CTE}, {FIRST_SELLER_CTE},
d AS (SELECT cs.customer_state, fss.seller_state FROM ol LEFT JOIN cs USING (customer_id) JOIN fss USING (order_id) WHERE is_delivered = 1),
l AS (SELECT DISTINCT 'customer_state' AS column_name, customer_state AS level FROM d WHERE customer_state IS NOT NULL
      UNION SELECT DISTINCT 'seller_state', seller_state FROM d WHERE seller_state IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "binary") AS pos FROM l),
k AS (SELECT *, CASE WHEN pos > 1 THEN row_number() OVER (ORDER BY pos = 1, column_name, level COLLATE "binary") - 1 END AS s FROM r)
SELECT column_name, level, pos = 1 AS is_dropped, CAST(s AS INTEGER) AS slot, column_name || '_' || level AS feature_name FROM k"""

LATE_RATE_BY_DISTANCE_SQL = f"""WITH {ORDERS_CTE}, {FIRST_SELLER_CTE}, {FREIGHT_CTE},
pt AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM raw_geolocation GROUP BY 1),
d AS (SELECT ol.is_late, ol.delivery_days, fr.total_freight, c.lat AS clat, c.lng AS clng, s.lat AS slat, s.lng AS slng
      FROM ol JOIN fs USING (order_id) JOIN fr USING (order_id)
      LEFT JOIN raw_customers cu USING (customer_id) LEFT JOIN pt c ON c.z = cu.customer_zip_code_prefix
      LEFT JOIN raw_sellers se ON se.seller_id = fs.seller_id LEFT JOIN pt s ON s.z = se.seller_zip_code_prefix
      WHERE ol.is_delivered = 1),
k AS (SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(slat) - radians(clat)) / 2), 2)
      + cos(radians(clat)) * cos(radians(slat)) * pow(sin((radians(slng) - radians(clng)) / 2), 2)))) AS km FROM d)
SELECT CAST(floor(km / 250.0) * 250.0 AS BIGINT) AS distance_band_km, count(*) AS delivered_orders, avg(is_late) AS late_rate,
  avg(total_freight) AS mean_freight, avg(delivery_days) AS mean_delivery_days FROM k GROUP BY 1"""

SELLER_HANDOFF_DELAY_SQL = f"""WITH {ORDERS_CTE}, {FIRST_SELLER_CTE},
c AS (SELECT order_id, {_ts('order_delivered_carrier_date')} AS carrier FROM raw_orders),
lim AS (SELECT order_id, min({_ts('shipping_limit_date')}) AS lim FROM raw_order_items GROUP BY 1),
d AS (SELECT fs.seller_id, ol.is_late, c.carrier, lim.lim,
        date_diff('day', CAST(ol.appr AS DATE), CAST(c.carrier AS DATE)) * 24 + hour(c.carrier) - hour(ol.appr) AS hrs
      FROM ol JOIN c USING (order_id) LEFT JOIN lim USING (order_id) JOIN fs USING (order_id) WHERE ol.is_delivered = 1)
SELECT seller_id, count(*) AS delivered_orders, count(carrier) AS handed_over, avg(hrs) FILTER (WHERE hrs >= 0) AS mean_handoff_hrs,
  count(*) FILTER (WHERE carrier > lim) / nullif(count(carrier), 0) AS missed_limit_share, avg(is_late) AS late_rate
FROM d GROUP BY seller_id"""

# Delivered orders with the split's key hash: the first 15 hex digits of md5('42:' || order_id) as a number.
_DELIVERED_HASHED = f"""{ORDERS_CTE},
d AS (SELECT order_id, is_late, CAST(('0x' || substr(md5('42:' || order_id), 1, 15)) AS BIGINT) AS h FROM ol WHERE is_delivered = 1),
c AS (SELECT count(*) FILTER (WHERE is_late = 0) AS n0, count(*) FILTER (WHERE is_late = 1) AS n1 FROM d),
q AS (SELECT ceil(round(0.2 * (n0 + n1), 9)) AS total, floor(0.2 * n0) AS f0, floor(0.2 * n1) AS f1,
        0.2 * n0 - floor(0.2 * n0) AS r0, 0.2 * n1 - floor(0.2 * n1) AS r1 FROM c),
k AS (SELECT CASE WHEN total - f0 - f1 = 2 OR (total - f0 - f1 = 1 AND r0 > r1) THEN f0 + 1 ELSE f0 END AS t0,
             CASE WHEN total - f0 - f1 = 2 OR (total - f0 - f1 = 1 AND r1 >= r0) THEN f1 + 1 ELSE f1 END AS t1 FROM q),
sp AS (SELECT order_id, is_late, CASE WHEN row_number() OVER (PARTITION BY is_late ORDER BY h) <= CASE WHEN is_late = 1 THEN t1 ELSE t0 END
             THEN 'test' ELSE 'train' END AS split FROM d, k)"""

STRATIFIED_SPLIT_SQL = f"""WITH {_DELIVERED_HASHED} SELECT order_id, is_late, split FROM sp"""

SPLIT_SUMMARY_SQL = f"""WITH {_DELIVERED_HASHED}, {CUSTOMER_STATE_CTE}, {FIRST_SELLER_CTE},
v AS (SELECT cs.customer_state, fss.seller_state FROM ol LEFT JOIN cs USING (customer_id) JOIN fss USING (order_id) WHERE is_delivered = 1),
fc AS (SELECT 9 + greatest(count(DISTINCT customer_state) - 1, 0) + greatest(count(DISTINCT seller_state) - 1, 0) AS feature_count FROM v)
SELECT split, count(*) AS rows, sum(is_late) AS late_rows, 100.0 * sum(is_late) / count(*) AS late_pct, CAST(any_value(feature_count) AS INTEGER) AS feature_count
FROM sp, fc GROUP BY split"""

CLASS_WEIGHTS_SQL = f"""WITH {_DELIVERED_HASHED},
t AS (SELECT CAST(is_late AS INTEGER) AS label, count(*) AS rows FROM sp WHERE split = 'train' GROUP BY 1)
SELECT label, rows, sum(rows) OVER () / (2.0 * rows) AS balanced_weight,
  CASE WHEN label = 1 THEN (sum(rows) FILTER (WHERE label = 0) OVER ()) / rows ELSE 1.0 END AS boosting_weight FROM t"""

SAMPLE_ROWS_SQL = f"""WITH {ORDERS_CTE},
d AS (SELECT order_id, is_late, CAST(('0x' || substr(md5('sample:42:' || order_id), 1, 15)) AS BIGINT) AS h FROM ol WHERE is_delivered = 1)
SELECT order_id, is_late FROM d QUALIFY row_number() OVER (ORDER BY h) <= 5000"""

_ORDER_FEATURE_NUMERICS = (
    "est_delivery_days", "day_of_week_ordered", "month_ordered", "order_to_approval_hrs", "total_price", "total_freight",
    "freight_to_price_ratio", "item_count", "total_payment", "max_installments", "payment_types_count", "paid_credit_card", "paid_boleto",
)

_ORDER_FEATURE_ROWS = f"""{ORDERS_CTE}, {CUSTOMER_STATE_CTE}, {FIRST_SELLER_CTE}, {FREIGHT_CTE},
pay AS ({CLEAN_PAYMENTS_SQL}),
b AS (SELECT ol.order_id, CAST(is_late AS INTEGER) AS is_late,
        CAST(date_diff('day', CAST(pur AS DATE), CAST(est AS DATE)) AS DOUBLE) AS est_delivery_days,
        CAST(dayofweek(pur) AS DOUBLE) AS day_of_week_ordered, CAST(month(pur) AS DOUBLE) AS month_ordered,
        CAST(approval_hrs AS DOUBLE) AS order_to_approval_hrs, fr.total_price, fr.total_freight, fr.ratio AS freight_to_price_ratio,
        CAST(fr.item_count AS DOUBLE) AS item_count, pay.total_payment, CAST(pay.max_installments AS DOUBLE) AS max_installments,
        CAST(pay.payment_types_count AS DOUBLE) AS payment_types_count, CAST(pay.paid_credit_card AS DOUBLE) AS paid_credit_card,
        CAST(pay.paid_boleto AS DOUBLE) AS paid_boleto, cs.customer_state, fss.seller_state,
        CASE WHEN cs.customer_state IS NOT NULL AND cs.customer_state = fss.seller_state THEN 0 ELSE 1 END AS is_interstate
      FROM ol LEFT JOIN cs USING (customer_id) LEFT JOIN fr USING (order_id) LEFT JOIN pay USING (order_id)
      LEFT JOIN fss USING (order_id) WHERE is_delivered = 1),
m AS (SELECT {", ".join(f"median({c}) AS m_{c}" for c in _ORDER_FEATURE_NUMERICS)} FROM b),
of AS (SELECT order_id, is_late, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in _ORDER_FEATURE_NUMERICS)},
         customer_state, seller_state, is_interstate FROM b, m)"""

ORDER_FEATURES_SQL = f"""WITH {_ORDER_FEATURE_ROWS} SELECT * FROM of"""

FEATURE_AUDIT_SQL = f"""WITH {_ORDER_FEATURE_ROWS},
t AS (SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_late = 1) AS late_rows FROM of),
n AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM of" for c in ("is_late", *_ORDER_FEATURE_NUMERICS, "customer_state", "seller_state", "is_interstate"))})
SELECT column_name, null_count, total_rows, late_rows, total_rows - late_rows AS on_time_rows,
  CASE WHEN total_rows > 0 THEN 100.0 * late_rows / total_rows END AS late_pct FROM n, t"""

LATE_COUNT_CHART_SERIES_SQL = f"""WITH {ORDERS_CTE}, {CUSTOMER_STATE_CTE},
g AS (SELECT cs.customer_state AS s, count(*) AS n FROM ol JOIN cs USING (customer_id) WHERE is_late = 1 AND cs.customer_state IS NOT NULL GROUP BY 1),
t AS (SELECT * FROM g ORDER BY n DESC, s LIMIT 10)
SELECT 'Late deliveries by customer state' AS title, coalesce(list(s ORDER BY n DESC, s), []) AS labels,
  coalesce(list(n ORDER BY n DESC, s), []) AS "values" FROM t"""

def _load_raw_tables_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count, {len(s.fields)} AS column_count, 'OK' AS status FROM {t}"
        for t, s in RAW_SCHEMAS.items()
    )


LOAD_RAW_TABLES_SQL = _load_raw_tables_sql()

BUILD_CLEAN_TABLES_SQL = f"""WITH {ORDERS_CTE},
lp AS (SELECT CASE WHEN count(*) > 0 THEN 100.0 * sum(is_late) / count(*) END AS late_pct FROM ol WHERE is_delivered = 1),
c AS (
  SELECT 'clean_orders' AS table_name, (SELECT count(*) FROM raw_orders) AS row_count
  UNION ALL SELECT 'clean_order_items', (SELECT count(*) FROM raw_order_items)
  UNION ALL SELECT 'clean_payments', (SELECT count(DISTINCT order_id) FROM raw_order_payments)
  UNION ALL SELECT 'clean_reviews', (SELECT count(*) FROM raw_order_reviews)
  UNION ALL SELECT 'clean_customers', (SELECT count(*) FROM raw_customers)
  UNION ALL SELECT 'clean_sellers', (SELECT count(*) FROM raw_sellers)
  UNION ALL SELECT 'clean_products', (SELECT count(*) FROM raw_products)
  UNION ALL SELECT 'clean_geolocation', (SELECT count(DISTINCT geolocation_zip_code_prefix) + max(CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 ELSE 0 END) FROM raw_geolocation)
  UNION ALL SELECT 'orders_master', (SELECT count(*) FROM raw_orders))
SELECT table_name, row_count, late_pct FROM c, lp"""


def _profile_raw_tables_sql() -> str:
    parts = []
    for t, schema in RAW_SCHEMAS.items():
        cols = [f.name for f in schema.fields]
        high = " UNION ALL ".join(
            f"SELECT '{c}' AS c, CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 1) ELSE 0.0 END AS p FROM {t}"
            for c in cols
        )
        k = DECLARED_KEYS.get(t)
        dup = f"(SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1))" if k else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, {len(cols)} AS column_count, {dup} AS duplicate_keys, "
            f"(SELECT coalesce(string_agg(c, ', ' ORDER BY c), '') FROM ({high}) WHERE p > 10.0) AS high_null_columns"
        )
    return " UNION ALL ".join(parts)


PROFILE_RAW_TABLES_SQL = _profile_raw_tables_sql()

_REQUEST_NUMERICS = (
    "product_weight_g", "product_volume_cm3", "freight_value", "price", "freight_to_price_ratio",
    "order_to_approval_hrs", "day_of_week_ordered", "month_ordered", "seller_recent_late_rate",
)


def _num(name: str) -> str:
    p = f"'$.\"{name}\"'"
    return (
        f"CASE WHEN NOT ok THEN NULL WHEN json_type(j, {p}) IS NULL THEN 0.0 "
        f"WHEN json_type(j, {p}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, {p}) AS DOUBLE) "
        f"WHEN json_type(j, {p}) = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, {p}) AS DOUBLE) END AS {name}"
    )


def _state(name: str) -> str:
    p = f"'$.\"{name}\"'"
    return f"CASE WHEN ok AND json_type(j, {p}) NOT IN ('NULL') THEN json_extract_string(j, {p}) END AS {name}"


ALIGN_SCORE_REQUESTS_SQL = f"""WITH v AS (
  SELECT request_id, features_json, coalesce(json_valid(features_json), false) AS valid FROM score_requests),
r AS (
  SELECT request_id, CASE WHEN valid THEN features_json END AS j,
    valid AND coalesce(json_type(CASE WHEN valid THEN features_json END) = 'OBJECT', false) AS ok FROM v)
SELECT request_id, CASE WHEN NOT ok THEN 'invalid_json' END AS parse_error,
  {", ".join(_num(n) for n in _REQUEST_NUMERICS)}, {_state("customer_state")}, {_state("seller_state")}
FROM r"""

ORDERS_MASTER_SQL = f"""WITH co AS ({CLEAN_ORDERS_SQL}), ro AS ({ORDER_ITEM_ROLLUP_SQL}), pay AS ({CLEAN_PAYMENTS_SQL}),
{LATEST_REVIEW_CTE}, {FIRST_SELLER_CTE},
fsc AS (SELECT fs.order_id, upper({_trim('s.seller_state')}) AS seller_state, lower({_trim('s.seller_city')}) AS seller_city
        FROM fs LEFT JOIN raw_sellers s USING (seller_id)),
cc AS (SELECT customer_id, upper({_trim('customer_state')}) AS customer_state, lower({_trim('customer_city')}) AS customer_city,
         customer_zip_code_prefix FROM raw_customers)
SELECT co.order_id, co.customer_id, co.order_status, co.order_purchase_timestamp, co.order_estimated_delivery_date,
  co.order_delivered_customer_date, co.is_delivered, co.is_late, co.delivery_days, co.order_to_approval_hrs,
  co.day_of_week_ordered, co.month_ordered, co.year_ordered, ro.item_count, ro.total_price, ro.total_freight,
  ro.total_order_value, ro.avg_item_price, ro.freight_to_price_ratio, ro.seller_count, ro.product_count,
  pay.total_payment, pay.max_installments, pay.payment_types_count, pay.paid_credit_card, pay.paid_boleto,
  cc.customer_state, cc.customer_city, cc.customer_zip_code_prefix, fsc.seller_state, fsc.seller_city,
  CASE WHEN cc.customer_state IS NOT NULL AND cc.customer_state = fsc.seller_state THEN 1 ELSE 0 END AS same_state,
  lr.review_score, CASE WHEN lr.review_score IN (1, 2) THEN 1 WHEN lr.order_id IS NULL THEN NULL ELSE 0 END AS is_low_score,
  CASE WHEN lr.order_id IS NULL THEN NULL WHEN length({_trim('lr.review_comment_message')}) > 0 THEN 1 ELSE 0 END AS has_comment
FROM co LEFT JOIN ro USING (order_id) LEFT JOIN pay USING (order_id) LEFT JOIN lr USING (order_id)
LEFT JOIN fsc USING (order_id) LEFT JOIN cc USING (customer_id)"""

STREAM_CLEAN_ORDERS_SQL = f"""WITH {ORDERS_CTE}
SELECT order_id, customer_id, order_status, is_delivered, is_late, delivery_days, approval_hrs AS order_to_approval_hrs,
  CAST(dayofweek(pur) AS INTEGER) AS day_of_week_ordered, CAST(month(pur) AS INTEGER) AS month_ordered,
  CAST(year(pur) AS INTEGER) AS year_ordered FROM ol"""

STREAM_LATE_RATE_BY_STATE_SQL = f"""WITH {ORDERS_CTE}, {CUSTOMER_STATE_CTE}
SELECT cs.customer_state, count(*) AS delivered_orders, sum(is_late) AS late_orders, 100.0 * sum(is_late) / count(*) AS late_pct
FROM ol LEFT JOIN cs USING (customer_id) WHERE is_delivered = 1 GROUP BY 1"""

_MODEL_NUMERICS = (
    "product_weight_g", "product_volume_cm3", "freight_value", "price", "freight_to_price_ratio",
    "order_to_approval_hrs", "day_of_week_ordered", "month_ordered", "seller_recent_late_rate",
)

_MODEL_FEATURE_ROWS = f"""{ORDERS_CTE}, {CUSTOMER_STATE_CTE}, {FIRST_SELLER_CTE}, {FREIGHT_CTE},
cp AS ({CLEAN_PRODUCTS_SQL}),
pp AS (SELECT order_id, min(product_id) AS product_id FROM raw_order_items GROUP BY order_id),
hist AS ({SELLER_PRIOR_LATE_RATE_SQL}),
b AS (SELECT ol.order_id, CAST(is_late AS INTEGER) AS is_late, cs.customer_state, fss.seller_state,
        cp.product_weight_g, cp.product_volume_cm3, fr.total_freight AS freight_value, fr.total_price AS price,
        fr.ratio AS freight_to_price_ratio, CAST(approval_hrs AS DOUBLE) AS order_to_approval_hrs,
        CAST(dayofweek(pur) AS DOUBLE) AS day_of_week_ordered, CAST(month(pur) AS DOUBLE) AS month_ordered,
        hist.seller_recent_late_rate
      FROM ol LEFT JOIN cs USING (customer_id) JOIN pp USING (order_id) JOIN cp USING (product_id) JOIN hist USING (order_id)
      JOIN fr USING (order_id) LEFT JOIN fss USING (order_id)
      WHERE is_delivered = 1 AND est IS NOT NULL),
m AS (SELECT {", ".join(f"median({c}) AS m_{c}" for c in _MODEL_NUMERICS)} FROM b),
mf AS (SELECT order_id, is_late, customer_state, seller_state, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in _MODEL_NUMERICS)} FROM b, m)"""

BUILD_MODEL_FEATURES_SQL = f"""WITH {_MODEL_FEATURE_ROWS} SELECT * FROM mf"""

EXPORT_BI_EXTRACTS_SQL = f"""WITH {_MODEL_FEATURE_ROWS}
SELECT 'orders_master' AS extract_name, (SELECT count(*) FROM raw_orders) AS row_count, 35 AS column_count
UNION ALL SELECT 'order_items', (SELECT count(*) FROM raw_order_items), 7
UNION ALL SELECT 'model_features', (SELECT count(*) FROM mf), 13"""

CHECK_CATALOG_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, true AS present, (SELECT count(*) FROM {t}) AS row_count" for t in RAW_SCHEMAS]
    + [f"SELECT '{t}', false, CAST(NULL AS BIGINT)" for t in (
        "clean_orders", "clean_order_items", "clean_payments", "clean_reviews", "clean_customers", "clean_sellers",
        "clean_products", "clean_geolocation", "orders_master")]
)

REPEAT_PURCHASE_AFTER_LATE_SQL = f"""WITH {ORDERS_CTE},
b AS (SELECT c.customer_unique_id AS u, ol.order_id, ol.pur, ol.is_delivered, ol.is_late
      FROM ol JOIN raw_customers c USING (customer_id) WHERE ol.pur IS NOT NULL),
f AS (SELECT u, count(*) OVER (PARTITION BY u) AS orders, is_delivered, is_late FROM b
      QUALIFY row_number() OVER (PARTITION BY u ORDER BY pur, order_id) = 1)
SELECT CASE WHEN is_late = 1 THEN 'Late' ELSE 'On-Time' END AS first_delivery_status, count(*) AS buyers,
  count(*) FILTER (WHERE orders > 1) AS repeat_buyers, count(*) FILTER (WHERE orders > 1) / count(*) AS repeat_share
FROM f WHERE is_delivered = 1 GROUP BY 1"""

PRIMARY_SELLER_CTE = "ps AS (SELECT order_id, min(seller_id) AS seller_id FROM raw_order_items GROUP BY order_id)"

SELLER_ALERT_PERIODS_SQL = f"""WITH {ORDERS_CTE}, {PRIMARY_SELLER_CTE},
d AS (SELECT seller_id, del AS t, count(*) AS n, sum(is_late) AS l FROM ol JOIN ps USING (order_id)
      WHERE is_delivered = 1 AND del IS NOT NULL GROUP BY 1, 2),
r AS (SELECT seller_id, t, sum(n) OVER w AS n, sum(l) OVER w AS l FROM d WINDOW w AS (PARTITION BY seller_id ORDER BY t)),
s AS (SELECT *, l * 100 > n * 15 AS above, coalesce(lag(l * 100 > n * 15) OVER (PARTITION BY seller_id ORDER BY t), false) AS before FROM r),
k AS (SELECT *, sum(CASE WHEN above AND NOT before THEN 1 ELSE 0 END) OVER (PARTITION BY seller_id ORDER BY t) AS period FROM s),
p AS (SELECT seller_id, period, min(t) AS started_at, min(t) FILTER (WHERE before AND NOT above) AS ended_at,
             max(l / n) FILTER (WHERE above) AS peak_late_rate
      FROM k WHERE period > 0 GROUP BY 1, 2),
q AS (SELECT seller_id, pur, is_late FROM ol JOIN ps USING (order_id))
SELECT p.seller_id, started_at, ended_at, peak_late_rate, count(q.pur) AS orders_placed, coalesce(sum(is_late), 0) AS late_orders
FROM p LEFT JOIN q ON p.seller_id = q.seller_id AND pur >= started_at AND (ended_at IS NULL OR pur < ended_at)
GROUP BY p.seller_id, started_at, ended_at, peak_late_rate"""

RECONCILE_PAYMENTS_SQL = """WITH
i AS (SELECT order_id, sum(price + freight_value) AS billed, count(*) AS n FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY 1),
y AS (SELECT order_id, sum(payment_value) AS paid, count(*) AS n FROM (SELECT DISTINCT * FROM raw_order_payments) GROUP BY 1),
ia AS (SELECT order_id, count(*) AS n FROM raw_order_items GROUP BY 1),
ya AS (SELECT order_id, count(*) AS n FROM raw_order_payments GROUP BY 1),
ids AS (SELECT order_id FROM raw_orders UNION SELECT order_id FROM raw_order_items UNION SELECT order_id FROM raw_order_payments)
SELECT order_id, order_id IN (SELECT order_id FROM raw_orders) AS in_orders, billed, paid,
       coalesce(ia.n - i.n, 0) + coalesce(ya.n - y.n, 0) AS repeated_rows,
       CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment' WHEN abs(billed - paid) < 0.005 THEN 'balanced'
            WHEN paid < billed THEN 'underpaid' ELSE 'overpaid' END AS status
FROM ids LEFT JOIN i USING (order_id) LEFT JOIN y USING (order_id) LEFT JOIN ia USING (order_id) LEFT JOIN ya USING (order_id)"""

STRATIFIED_SPLIT_MEMBERSHIP_SQL = f"""WITH {ORDERS_CTE},
d AS (SELECT order_id, is_late, md5('42:' || order_id) AS split_key FROM ol WHERE is_delivered = 1),
c AS (SELECT is_late, count(*) AS n, count(*) // 5 AS whole, count(*) % 5 AS rest FROM d GROUP BY 1),
m AS (SELECT (sum(n) + 4) // 5 - sum(whole) AS missing FROM c),
t AS (SELECT is_late, whole + CASE WHEN row_number() OVER (ORDER BY rest DESC, is_late DESC) <= missing THEN 1 ELSE 0 END AS quota FROM c, m),
r AS (SELECT *, row_number() OVER (PARTITION BY is_late ORDER BY split_key, order_id) AS place FROM d)
SELECT order_id, is_late, split_key, CASE WHEN place <= quota THEN 'test' ELSE 'train' END AS split FROM r JOIN t USING (is_late)"""

REFERENCE_SQL: dict[str, str] = {
    "repeat_purchase_after_late": REPEAT_PURCHASE_AFTER_LATE_SQL,
    "stream_clean_orders": STREAM_CLEAN_ORDERS_SQL,
    "stream_late_rate_by_state": STREAM_LATE_RATE_BY_STATE_SQL,
    "build_model_features": BUILD_MODEL_FEATURES_SQL,
    "export_bi_extracts": EXPORT_BI_EXTRACTS_SQL,
    "check_catalog": CHECK_CATALOG_SQL,
    "orders_master": ORDERS_MASTER_SQL,
    "load_raw_tables": LOAD_RAW_TABLES_SQL,
    "build_clean_tables": BUILD_CLEAN_TABLES_SQL,
    "profile_raw_tables": PROFILE_RAW_TABLES_SQL,
    "align_score_requests": ALIGN_SCORE_REQUESTS_SQL,
    "late_count_chart_series": LATE_COUNT_CHART_SERIES_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "sample_rows": SAMPLE_ROWS_SQL,
    "order_features": ORDER_FEATURES_SQL,
    "feature_audit": FEATURE_AUDIT_SQL,
    "late_rate_by_distance": LATE_RATE_BY_DISTANCE_SQL,
    "seller_handoff_delay": SELLER_HANDOFF_DELAY_SQL,
    "late_share": LATE_SHARE_SQL,
    "late_rate_by_state": LATE_RATE_BY_STATE_SQL,
    "freight_ratio_box": FREIGHT_RATIO_BOX_SQL,
    "review_mix_by_lateness": REVIEW_MIX_BY_LATENESS_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "delivery_histogram": DELIVERY_HISTOGRAM_SQL,
    "delivery_density": DELIVERY_DENSITY_SQL,
    "avg_delivery_days": AVG_DELIVERY_DAYS_SQL,
    "payment_mix": PAYMENT_MIX_SQL,
    "review_distribution": REVIEW_DISTRIBUTION_SQL,
    "freight_by_review": FREIGHT_BY_REVIEW_SQL,
    "kpi_overview": KPI_OVERVIEW_SQL,
    "state_late_map": STATE_LATE_MAP_SQL,
    "month_seasonality": MONTH_SEASONALITY_SQL,
    "freight_review_correlation": FREIGHT_REVIEW_CORRELATION_SQL,
    "late_rate_by_approval": LATE_RATE_BY_APPROVAL_SQL,
    "quarter_comparison": QUARTER_COMPARISON_SQL,
    "late_rate_for_year": LATE_RATE_FOR_YEAR_SQL,
    "on_time_vs_national": ON_TIME_VS_NATIONAL_SQL,
    "state_pair_late_matrix": STATE_PAIR_LATE_MATRIX_SQL,
    "seller_matrix": SELLER_MATRIX_SQL,
    "worst_sellers": WORST_SELLERS_SQL,
    "most_late_sellers": MOST_LATE_SELLERS_SQL,
    "seller_state_lift": SELLER_STATE_LIFT_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "category_freight_ratio": CATEGORY_FREIGHT_RATIO_SQL,
    "top_states_freight": TOP_STATES_FREIGHT_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "category_scorecard": CATEGORY_SCORECARD_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_order_items": CLEAN_ORDER_ITEMS_SQL,
    "clean_payments": CLEAN_PAYMENTS_SQL,
    "clean_reviews": CLEAN_REVIEWS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_sellers": CLEAN_SELLERS_SQL,
    "translate_categories": TRANSLATE_CATEGORIES_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_geolocation": CLEAN_GEOLOCATION_SQL,
    "order_item_rollup": ORDER_ITEM_ROLLUP_SQL,
    "first_seller": FIRST_SELLER_SQL,
    "primary_seller_product": PRIMARY_SELLER_PRODUCT_SQL,
    "latest_review": LATEST_REVIEW_SQL,
    "seller_prior_late_rate": SELLER_PRIOR_LATE_RATE_SQL,
    "seller_late_rate_point_in_time": SELLER_LATE_RATE_POINT_IN_TIME_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "order_date_range": ORDER_DATE_RANGE_SQL,
    "join_coverage": JOIN_COVERAGE_SQL,
    "state_indicator_vocabulary": STATE_INDICATOR_VOCABULARY_SQL,
    "seller_alert_periods": SELLER_ALERT_PERIODS_SQL,
    "reconcile_payments": RECONCILE_PAYMENTS_SQL,
    "stratified_split_membership": STRATIFIED_SPLIT_MEMBERSHIP_SQL,
}
