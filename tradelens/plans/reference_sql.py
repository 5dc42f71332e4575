"""Reference SQL (DuckDB dialect) stating what the marts and reports return.

Each constant is a complete query over the raw tables, registered as views
under their own names. The SQL follows the analysis' literal step order
(outer joins, then dropping incomplete rows), so comparing it with the Spark
plans also checks their rewrites. Tests run both and compare.
"""

from __future__ import annotations

from tradelens.functions.rfm import RFM_BINS

_ORDER_COLS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
               "order_delivered_carrier_date", "order_delivered_customer_date",
               "order_estimated_delivery_date"]
_ITEM_COLS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
              "freight_value"]
_PAYMENT_COLS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]
_PRODUCT_COLS = ["product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
                 "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                 "product_width_cm"]


def _present(alias: str, cols) -> str:
    return " AND ".join(f"{alias}.{c} IS NOT NULL" for c in cols)


def _days(a: str, b: str) -> str:
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS INTEGER)"


CLEAN_ORDERS_CTE = f"clean_orders AS (SELECT * FROM market_orders o WHERE {_present('o', _ORDER_COLS)})"

PRODUCT_DIMENSION_CTE = f"""product_dimension AS (
  SELECT DISTINCT p.product_id, t.product_category_name_english
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
  WHERE {_present('p', _PRODUCT_COLS)} AND t.product_category_name_english IS NOT NULL)"""

TRANSACTIONS_CTE = f"""transactions AS (
  SELECT i.order_id, i.order_item_id, o.customer_id, o.order_purchase_timestamp, i.product_id, i.seller_id,
         i.price, i.freight_value, i.price + i.freight_value AS sales
  FROM clean_orders o RIGHT JOIN order_items i ON o.order_id = i.order_id
  WHERE {_present('o', _ORDER_COLS)} AND {_present('i', _ITEM_COLS)})"""

SALES_MART_CTE = f"""sales_base AS (
  SELECT DISTINCT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
    o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
    i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
    p.payment_type, p.payment_value, r.review_id, r.review_score,
    COALESCE(d.product_category_name_english, 'unknown') AS product_category_name_english
  FROM clean_orders o
  LEFT JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN order_payments p ON p.order_id = o.order_id
  LEFT JOIN order_reviews r ON r.order_id = o.order_id
  LEFT JOIN product_dimension d ON d.product_id = i.product_id
  WHERE {_present('i', _ITEM_COLS)} AND {_present('p', _PAYMENT_COLS)} AND r.review_id IS NOT NULL),
sales_mart AS (
  SELECT b.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         s.seller_zip_code_prefix, s.seller_city, s.seller_state
  FROM sales_base b
  LEFT JOIN customers c ON c.customer_id = b.customer_id
  LEFT JOIN (SELECT DISTINCT * FROM sellers) s ON s.seller_id = b.seller_id)"""

CENTROIDS_CTE = """centroids AS (
  SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
         avg(geolocation_lng) AS geolocation_lng
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1)"""

_CUSTOMER_COLS = ["order_id", "order_item_id", "order_purchase_timestamp", "product_id",
                  "product_category_name_english", "customer_id", "customer_unique_id", "payment_type",
                  "payment_value", "customer_zip_code_prefix", "customer_city", "customer_state"]
_SELLER_COLS = ["order_id", "order_item_id", "order_purchase_timestamp", "product_id",
                "product_category_name_english", "customer_id", "customer_unique_id", "payment_type",
                "payment_value", "order_approved_at", "shipping_limit_date", "order_status",
                "order_delivered_carrier_date", "seller_id", "seller_zip_code_prefix", "seller_city",
                "seller_state", "review_id", "review_score"]
_GEO = ["geolocation_lat", "geolocation_lng"]

CUSTOMER_MART_CTE = f"""customer_rows AS (
  SELECT {', '.join('m.' + c for c in _CUSTOMER_COLS)}, g.geolocation_lat, g.geolocation_lng
  FROM sales_mart m LEFT JOIN centroids g ON g.geolocation_zip_code_prefix = m.customer_zip_code_prefix),
customer_mart AS (SELECT * FROM customer_rows x WHERE {_present('x', _CUSTOMER_COLS + _GEO)})"""

SELLER_MART_CTE = f"""seller_mart AS (
  SELECT * FROM (
    SELECT {', '.join('m.' + c for c in _SELLER_COLS)}, g.geolocation_lat, g.geolocation_lng
    FROM sales_mart m LEFT JOIN centroids g ON g.geolocation_zip_code_prefix = m.seller_zip_code_prefix) x
  WHERE {_present('x', _SELLER_COLS + _GEO)})"""

_SALES = f"WITH {CLEAN_ORDERS_CTE}, {PRODUCT_DIMENSION_CTE}, {SALES_MART_CTE}"
_MARTS = f"{_SALES}, {CENTROIDS_CTE}, {CUSTOMER_MART_CTE}, {SELLER_MART_CTE}"
_TXN = f"WITH {CLEAN_ORDERS_CTE}, {PRODUCT_DIMENSION_CTE}, {TRANSACTIONS_CTE}"

CLEAN_ORDERS = f"WITH {CLEAN_ORDERS_CTE} SELECT * FROM clean_orders"
TRANSACTIONS = f"{_TXN} SELECT * FROM transactions"
ORDERS_WITH_ITEMS = f"""WITH {CLEAN_ORDERS_CTE}
SELECT i.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value
FROM clean_orders o RIGHT JOIN order_items i ON o.order_id = i.order_id"""
PRODUCT_DIMENSION = f"WITH {PRODUCT_DIMENSION_CTE} SELECT * FROM product_dimension"
PRODUCT_SALES_CTE = """product_sales AS (
  SELECT t.order_id, t.order_item_id, t.order_purchase_timestamp, t.product_id, t.sales,
         COALESCE(d.product_category_name_english, 'Unknown') AS product_category_name_english
  FROM transactions t LEFT JOIN product_dimension d ON d.product_id = t.product_id
  WHERE year(t.order_purchase_timestamp) = 2018)"""
PRODUCT_SALES_2018 = f"{_TXN}, {PRODUCT_SALES_CTE} SELECT * FROM product_sales"
SALES_MART = f"{_SALES} SELECT * FROM sales_mart"
CUSTOMER_MART = f"{_MARTS} SELECT * FROM customer_mart"
SELLER_MART = f"{_MARTS} SELECT * FROM seller_mart"
ZIP_CENTROIDS = f"WITH {CENTROIDS_CTE} SELECT * FROM centroids"
SALES_FIRST_HALF_2018 = f"""{_SALES} SELECT * FROM sales_mart
WHERE CAST(order_purchase_timestamp AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'"""
MISSING_GEO_BY_CITY = f"""{_MARTS}
SELECT customer_city, count(*) AS rows FROM customer_rows WHERE geolocation_lat IS NULL
GROUP BY 1 ORDER BY rows DESC, customer_city LIMIT 5"""

MONTHLY_SALES_2018 = f"""{_TXN}
SELECT CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       strftime(make_date(2018, month(order_purchase_timestamp), 1), '%b') AS month_name, sum(sales) AS sales
FROM transactions WHERE year(order_purchase_timestamp) = 2018 GROUP BY 1, 2"""
MONTHLY_SALES_VS_AVERAGE_2018 = f"""WITH m AS ({MONTHLY_SALES_2018})
SELECT month, month_name, sales, avg(CAST(sales AS DOUBLE)) OVER () AS average_sales FROM m"""
CATEGORY_MONTH_COUNTS = f"""{_TXN}, {PRODUCT_SALES_CTE}
SELECT CAST(month(order_purchase_timestamp) AS INTEGER) AS month, product_category_name_english,
       count(*) AS quantity
FROM product_sales WHERE month(order_purchase_timestamp) IN (3, 4, 5) GROUP BY 1, 2"""
TOP_CATEGORIES_PER_MONTH = f"""WITH c AS ({CATEGORY_MONTH_COUNTS}),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY quantity DESC,
      product_category_name_english) AS INTEGER) AS rank, product_category_name_english, quantity FROM c)
SELECT * FROM r WHERE rank <= 5"""
PEAK_TOP_CATEGORIES = f"""WITH c AS ({CATEGORY_MONTH_COUNTS})
SELECT product_category_name_english AS product, sum(quantity) AS total_quantity FROM c
GROUP BY 1 ORDER BY total_quantity DESC, product LIMIT 5"""


def _trend(end_expr: str, start_expr: str, step: str, label: str) -> str:
    return f"""{_SALES},
agg AS (SELECT {end_expr.format(d='CAST(order_purchase_timestamp AS DATE)')} AS period_end,
               count(DISTINCT order_id) AS total_orders, sum(payment_value) AS total_sales
        FROM sales_mart GROUP BY 1),
cal AS (SELECT CAST({end_expr.format(d='CAST(s AS DATE)')} AS DATE) AS period_end FROM (
          SELECT unnest(generate_series(CAST({start_expr.format(e='min(period_end)')} AS TIMESTAMP),
                                        CAST({start_expr.format(e='max(period_end)')} AS TIMESTAMP),
                                        {step})) AS s FROM agg))
SELECT c.period_end, {label.format(e='c.period_end')} AS order_purchase_timestamp,
       COALESCE(a.total_orders, 0) AS total_orders, COALESCE(a.total_sales, 0) AS total_sales
FROM cal c LEFT JOIN agg a ON a.period_end = c.period_end"""


SALES_TREND_YEARLY = _trend("make_date(year({d}), 12, 31)", "date_trunc('year', {e})", "INTERVAL 1 YEAR",
                            "CAST(year({e}) AS VARCHAR)")
SALES_TREND_QUARTERLY = _trend("last_day(CAST(date_trunc('quarter', {d}) AS DATE) + INTERVAL 2 MONTH)",
                               "date_trunc('quarter', {e})", "INTERVAL 3 MONTH",
                               "'Q' || quarter({e}) || ' ' || year({e})")
SALES_TREND_MONTHLY = _trend("last_day({d})", "date_trunc('month', {e})", "INTERVAL 1 MONTH",
                             "strftime({e}, '%b %y')")
SALES_TREND_WEEKLY = _trend("CAST({d} + CAST((7 - isodow({d})) AS INTEGER) AS DATE)", "({e} - INTERVAL 6 DAY)",
                            "INTERVAL 7 DAY",
                            "'W-' || lpad(CAST(CAST(floor((dayofyear({e}) + 6) / 7) AS INTEGER) AS VARCHAR), 2, '0')"
                            " || ' ' || year({e})")
CATEGORY_SALES_TREND_MONTHLY = f"""{_SALES}
SELECT last_day(CAST(order_purchase_timestamp AS DATE)) AS period_end, product_category_name_english,
       count(DISTINCT order_id) AS total_orders, sum(payment_value) AS total_sales
FROM sales_mart GROUP BY 1, 2"""

_LATE = (f"COALESCE({_days('order_purchase_timestamp', 'order_estimated_delivery_date')} - "
         f"{_days('order_purchase_timestamp', 'order_delivered_customer_date')} < 0, TRUE)")
_SALES_AGGS = """COALESCE(sum(payment_value), 0) AS total_sales,
  CAST(sum(payment_value) AS DOUBLE) / NULLIF(count(*), 0) AS avg_sales, count(*) AS total_orders,
  CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT customer_id), 0) AS orders_per_customer"""
_SVC_AGGS = f"""100.0 * count(*) FILTER (WHERE order_status = 'delivered') / NULLIF(count(*), 0)
    AS delivery_success_rate,
  100.0 * count(*) FILTER (WHERE {_LATE}) / NULLIF(count(*), 0) AS delivery_late_rate,
  avg(CAST(review_score AS DOUBLE)) AS avg_review_score"""

SALES_KPIS = f"{_SALES} SELECT {_SALES_AGGS} FROM sales_mart"
STATE_KPIS = f"""{_SALES} SELECT customer_state, {_SALES_AGGS}, {_SVC_AGGS} FROM sales_mart
WHERE customer_state IS NOT NULL GROUP BY customer_state"""
SELLER_SCORECARD = f"""{_SALES}
SELECT seller_id, count(*) AS rows, count(DISTINCT order_id) AS orders, COALESCE(sum(payment_value), 0) AS total_sales,
  avg(CAST(review_score AS DOUBLE)) AS avg_review_score,
  100.0 * count(*) FILTER (WHERE {_LATE}) / count(*) AS late_rate
FROM sales_mart GROUP BY seller_id"""
BEST_CATEGORIES = f"""{_SALES}
SELECT product_category_name_english AS product_category, count(*) AS quantity FROM sales_mart
WHERE product_category_name_english IS NOT NULL GROUP BY 1 ORDER BY quantity DESC, product_category LIMIT 5"""
WORST_CATEGORIES = f"""{_SALES}
SELECT product_category_name_english AS product_category, count(*) AS quantity FROM sales_mart
WHERE product_category_name_english IS NOT NULL GROUP BY 1 ORDER BY quantity ASC, product_category LIMIT 5"""
LATEST_SALES_PREVIEW = f"""{_SALES}
SELECT order_id, order_item_id, order_purchase_timestamp, payment_type, payment_value, review_id,
       product_category_name_english
FROM sales_mart ORDER BY order_purchase_timestamp DESC, order_id, order_item_id, payment_type, payment_value,
       review_id LIMIT 5"""
TIME_BOUNDS = f"""{_SALES} SELECT CAST(min(order_purchase_timestamp) AS DATE) AS first_date,
       CAST(max(order_purchase_timestamp) AS DATE) AS last_date FROM sales_mart"""
ORDER_STATUS_DISTRIBUTION = f"""{_SALES} SELECT order_status, count(*) AS rows FROM sales_mart
WHERE order_status IS NOT NULL GROUP BY 1"""
REVIEW_SCORE_DISTRIBUTION = f"""{_SALES} SELECT review_score, count(*) AS rows FROM sales_mart
WHERE review_score IS NOT NULL GROUP BY 1"""
PAYMENT_TYPE_DISTRIBUTION = f"""{_SALES}, c AS (SELECT payment_type, count(*) AS rows FROM sales_mart
WHERE payment_type IS NOT NULL GROUP BY 1)
SELECT payment_type, rows, 2 * rows >= max(rows) OVER () AS at_least_half_max FROM c"""

_CLASS = f"""CASE WHEN estimated_delivery_days - days_to_delivered > 0 THEN 'Early'
  WHEN estimated_delivery_days - days_to_delivered = 0 THEN 'On-Time' ELSE 'Late' END"""
_CLASSED = f"""classed AS (SELECT *, {_CLASS} AS delivery_performance FROM (
  SELECT *, {_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS days_to_delivered,
         {_days('order_purchase_timestamp', 'order_estimated_delivery_date')} AS estimated_delivery_days
  FROM sales_mart))"""
DELIVERY_DAYS = f"""{_SALES}, {_CLASSED}
SELECT DISTINCT order_id, days_to_delivered, estimated_delivery_days, delivery_performance FROM classed"""
DELIVERY_PERFORMANCE_SHARE = f"""{_SALES}, {_CLASSED},
k AS (SELECT * FROM (VALUES ('Early', 0), ('On-Time', 1), ('Late', 2)) v(class, ord)),
c AS (SELECT delivery_performance, count(*) AS rows FROM classed GROUP BY 1),
t AS (SELECT sum(rows) AS total FROM c)
SELECT k.class, COALESCE(c.rows, 0) AS rows, round(100.0 * COALESCE(c.rows, 0) / t.total, 2) AS percent
FROM k LEFT JOIN c ON c.delivery_performance = k.class CROSS JOIN t"""
DELIVERY_SUCCESS_RATE = f"""{_SALES} SELECT 100.0 * count(*) FILTER (WHERE order_status = 'delivered')
  / NULLIF(count(*), 0) AS delivery_success_rate FROM sales_mart"""
AVG_DELIVERY_DAYS = f"""{_SALES} SELECT avg({_days('order_purchase_timestamp', 'order_delivered_customer_date')})
  AS avg_delivery_days FROM sales_mart"""
DELIVERY_LATE_RATE = f"""{_SALES} SELECT 100.0 * count(*) FILTER (WHERE {_LATE}) / NULLIF(count(*), 0)
  AS delivery_late_rate FROM sales_mart"""
AVG_REVIEW_SCORE = f"{_SALES} SELECT avg(CAST(review_score AS DOUBLE)) AS avg_review_score FROM sales_mart"
REVIEW_SCORE_BY_DELIVERY_CLASS = f"""{_SALES}, {_CLASSED}
SELECT delivery_performance, count(*) AS rows, avg(CAST(review_score AS DOUBLE)) AS avg_review_score,
       CAST(count(*) FILTER (WHERE review_score IN (1, 2)) AS DOUBLE) / count(*) AS low_score_share
FROM classed GROUP BY 1"""

RFM_METRICS_CTE = f"""people AS (
  SELECT customer_unique_id, max(order_purchase_timestamp) AS last_ts, count(DISTINCT order_id) AS frequency,
         sum(payment_value) AS monetary FROM customer_mart GROUP BY 1),
rfm AS (SELECT customer_unique_id,
   {_days('last_ts', "(SELECT max(last_ts) FROM people) + INTERVAL 1 DAY")} AS recency, frequency, monetary
   FROM people)"""


def _bins(col: str, edges, labels) -> str:
    parts = []
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = f"{col} > {lo}" + (f" AND {col} <= {hi}" if hi is not None else "")
        parts.append(f"WHEN {cond} THEN {lab!r}")
    return "CASE " + " ".join(parts) + " END"


_R, _F, _M = ((b.edges, b.labels, b.scores) for b in RFM_BINS)

RFM_SCORES_CTE = f"""{RFM_METRICS_CTE},
scored AS (SELECT *, {_bins('recency', _R[0], _R[1])} AS cus_status,
  {_bins('frequency', _F[0], _F[1])} AS cus_activities, {_bins('monetary', _M[0], _M[1])} AS cus_value,
  CAST({_bins('recency', _R[0], _R[2])} AS INTEGER) AS cus_status_score,
  CAST({_bins('frequency', _F[0], _F[2])} AS INTEGER) AS cus_activities_score,
  CAST({_bins('monetary', _M[0], _M[2])} AS INTEGER) AS cus_value_score FROM rfm),
rfm_scores AS (SELECT *, (2 * cus_status_score + 3 * cus_activities_score + 5 * cus_value_score) / 10.0
    AS cus_rating,
  CASE WHEN 2 * cus_status_score + 3 * cus_activities_score + 5 * cus_value_score > 33 THEN 'Super'
       WHEN 2 * cus_status_score + 3 * cus_activities_score + 5 * cus_value_score > 23 THEN 'Regular'
       WHEN 2 * cus_status_score + 3 * cus_activities_score + 5 * cus_value_score > 13 THEN 'Potential'
       WHEN cus_status_score IS NOT NULL AND cus_activities_score IS NOT NULL AND cus_value_score IS NOT NULL
       THEN 'Risk' END AS segment FROM scored)"""

RFM_METRICS = f"{_MARTS}, {RFM_METRICS_CTE} SELECT * FROM rfm"
RFM_SCORES = f"{_MARTS}, {RFM_SCORES_CTE} SELECT * FROM rfm_scores"
RFM_BIN_COUNTS = f"""{_MARTS}, {RFM_SCORES_CTE},
labels AS (SELECT 'recency' AS metric, cus_status AS label FROM rfm_scores
  UNION ALL SELECT 'frequency', cus_activities FROM rfm_scores
  UNION ALL SELECT 'monetary', cus_value FROM rfm_scores),
bins AS (SELECT * FROM (VALUES {', '.join(
    f"('{m}', '{lab}', {s})" for m, spec in (('recency', _R), ('frequency', _F), ('monetary', _M))
    for lab, s in zip(spec[1], spec[2]))}) v(metric, label, score))
SELECT b.metric, b.label, b.score, count(l.label) AS persons
FROM bins b LEFT JOIN labels l ON l.metric = b.metric AND l.label = b.label GROUP BY 1, 2, 3"""
CUSTOMER_SEGMENTS_CTE = f"""{RFM_SCORES_CTE},
segments AS (SELECT * FROM (
  SELECT p.customer_unique_id, p.customer_city, p.customer_state, s.recency, s.frequency, s.monetary,
         s.cus_status, s.cus_activities, s.cus_value, s.cus_status_score, s.cus_activities_score,
         s.cus_value_score, s.cus_rating, s.segment
  FROM (SELECT DISTINCT customer_unique_id, customer_city, customer_state FROM customer_mart) p
  LEFT JOIN rfm_scores s ON s.customer_unique_id = p.customer_unique_id) x
  WHERE x.recency IS NOT NULL AND x.frequency IS NOT NULL AND x.monetary IS NOT NULL AND x.segment IS NOT NULL
    AND x.customer_unique_id IS NOT NULL AND x.customer_city IS NOT NULL AND x.customer_state IS NOT NULL)"""
CUSTOMER_SEGMENTS = f"{_MARTS}, {CUSTOMER_SEGMENTS_CTE} SELECT * FROM segments"
SEGMENT_DISTRIBUTION = f"{_MARTS}, {CUSTOMER_SEGMENTS_CTE} SELECT segment, count(*) AS rows FROM segments GROUP BY 1"
TOP_CITY_SEGMENTS = f"""{_MARTS}, {CUSTOMER_SEGMENTS_CTE},
top AS (SELECT customer_city, count(*) AS n FROM segments GROUP BY 1 ORDER BY n DESC, customer_city LIMIT 5)
SELECT customer_city, segment, count(*) AS rows FROM segments WHERE customer_city IN (SELECT customer_city FROM top)
GROUP BY 1, 2"""
USER_COUNTS = f"""{_MARTS} SELECT (SELECT count(DISTINCT customer_unique_id) FROM customer_mart) AS total_customers,
  (SELECT count(DISTINCT seller_id) FROM seller_mart) AS total_sellers"""
FREQUENCY_COUNTS = f"{_MARTS}, {RFM_METRICS_CTE} SELECT frequency, count(*) AS persons FROM rfm GROUP BY 1"
DESCRIBE_RFM = f"""{_MARTS}, {RFM_METRICS_CTE},
v AS (SELECT 'recency' AS metric, 1 AS ord, CAST(recency AS DOUBLE) AS x FROM rfm
      UNION ALL SELECT 'frequency', 2, CAST(frequency AS DOUBLE) FROM rfm
      UNION ALL SELECT 'monetary', 3, CAST(monetary AS DOUBLE) FROM rfm)
SELECT metric, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY metric, ord ORDER BY ord"""
SELLER_POINTS = f"""{_MARTS} SELECT seller_zip_code_prefix, max(geolocation_lat) AS geolocation_lat,
  max(geolocation_lng) AS geolocation_lng, count(*) AS points FROM seller_mart GROUP BY 1"""
MAP_CENTER = f"""{_MARTS} SELECT avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude,
  count(*) AS points FROM customer_mart"""

_TABLES = ("customers", "sellers", "market_orders", "order_items", "order_payments", "order_reviews", "products",
           "category_translation", "geolocation")
_FIRST = {"customers": "customer_id", "sellers": "seller_id", "market_orders": "order_id",
          "order_items": "order_id", "order_payments": "order_id", "order_reviews": "review_id",
          "products": "product_id", "category_translation": "product_category_name",
          "geolocation": "geolocation_zip_code_prefix"}
DATA_QUALITY = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
  (SELECT sum(n) FROM (UNPIVOT (SELECT CAST(COLUMNS(*) IS NULL AS INTEGER) FROM {t}) ON COLUMNS(*) INTO NAME c VALUE n)) AS null_cells,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows,
  (SELECT count(DISTINCT {_FIRST[t]}) FROM {t}) AS first_column_distinct"""
    for t in _TABLES
)
GEOLOCATION_DUPLICATES = """WITH g AS (SELECT *, count(*) OVER (PARTITION BY geolocation_zip_code_prefix,
  geolocation_lat, geolocation_lng, geolocation_city, geolocation_state) AS copies FROM geolocation)
SELECT * FROM g WHERE copies > 1"""
PERIOD_LABELS = """WITH d AS (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS purchase_date FROM market_orders
  WHERE order_purchase_timestamp IS NOT NULL),
s AS (SELECT purchase_date, CAST(purchase_date + CAST((7 - isodow(purchase_date)) AS INTEGER) AS DATE) AS sunday FROM d)
SELECT purchase_date, strftime(purchase_date, '%b') AS month_label, strftime(purchase_date, '%b %y') AS month_year_label,
  'Q' || quarter(purchase_date) || ' ' || year(purchase_date) AS quarter_label,
  CAST(year(purchase_date) AS VARCHAR) AS year_label,
  'W-' || lpad(CAST(CAST(floor((dayofyear(sunday) + 6) / 7) AS INTEGER) AS VARCHAR), 2, '0') || ' ' || year(sunday)
    AS week_label
FROM s"""
MONTHLY_ITEM_SALES = f"""{_TXN}
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER)
  AS month, sum(sales) AS sales, count(*) AS items FROM transactions GROUP BY 1, 2"""
ORDER_STATUS_COUNTS = """SELECT order_status, count(*) AS orders, max(order_purchase_timestamp) AS last_purchase
FROM market_orders WHERE order_status IS NOT NULL GROUP BY 1"""

LINES_CTE = f"""lines AS (SELECT * FROM clean_orders o
  JOIN (SELECT * FROM order_items i WHERE {_present('i', _ITEM_COLS)}) USING (order_id))"""
JOIN_ORDERS_ITEMS_LEFT = f"WITH {CLEAN_ORDERS_CTE} SELECT * FROM clean_orders LEFT JOIN order_items USING (order_id)"
JOIN_PAYMENTS = f"WITH {CLEAN_ORDERS_CTE}, {LINES_CTE} SELECT * FROM lines LEFT JOIN order_payments USING (order_id)"
JOIN_REVIEWS = f"WITH {CLEAN_ORDERS_CTE}, {LINES_CTE} SELECT * FROM lines LEFT JOIN order_reviews USING (order_id)"
DISTINCT_GEOLOCATION = "SELECT DISTINCT * FROM geolocation"
TRANSACTIONS_2018 = f"{_TXN} SELECT * FROM transactions WHERE year(order_purchase_timestamp) = 2018"
DATE_PARTS = """SELECT order_id, CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS month, CAST(order_purchase_timestamp AS DATE) AS purchase_date
FROM market_orders"""
LINE_SALES = "SELECT order_id, order_item_id, price, freight_value, price + freight_value AS sales FROM order_items"
DELIVERY_PERFORMANCE = f"""WITH {CLEAN_ORDERS_CTE},
d AS (SELECT order_id, {_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS days_to_delivered,
  {_days('order_purchase_timestamp', 'order_estimated_delivery_date')} AS estimated_delivery_days FROM clean_orders)
SELECT *, {_CLASS} AS delivery_performance FROM d"""
COMPLETE_PRODUCTS = f"SELECT * FROM products p WHERE {_present('p', _PRODUCT_COLS)}"
PRODUCTS_WITH_TRANSLATION = f"""SELECT p.product_category_name, {', '.join('p.' + c for c in _PRODUCT_COLS if c != 'product_category_name')},
  t.product_category_name_english
FROM ({COMPLETE_PRODUCTS}) p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name"""
TRANSACTIONS_WITH_CUSTOMERS = f"""{_TXN}
SELECT t.customer_id, t.order_id, t.order_item_id, t.order_purchase_timestamp, t.product_id, t.seller_id, t.price,
  t.freight_value, t.sales, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM transactions t LEFT JOIN customers c ON c.customer_id = t.customer_id"""
CUSTOMER_ROWS_WITH_CENTROID = f"{_MARTS} SELECT * FROM customer_rows"

# Pipeline steps and profiles ---------------------------------------------------

_TXN_COLS = ["order_id", "order_item_id", "customer_id", "order_purchase_timestamp", "product_id", "seller_id",
             "price", "freight_value", "sales"]


def _txn_except(key: str) -> str:
    return ", ".join(f"t.{c}" for c in _TXN_COLS if c != key)


SELECTED_CUSTOMER_COLUMNS = f"{_SALES} SELECT {', '.join(_CUSTOMER_COLS)} FROM sales_mart"
LINES_WITHOUT_DROPPED_COLUMNS = f"""WITH {CLEAN_ORDERS_CTE}, {LINES_CTE}
SELECT l.*, p.payment_type, p.payment_value, r.review_id, r.review_score
FROM lines l JOIN order_payments p ON p.order_id = l.order_id JOIN order_reviews r ON r.order_id = l.order_id"""
CENTROIDS_BY_CUSTOMER_ZIP = f"""WITH {CENTROIDS_CTE}
SELECT geolocation_zip_code_prefix AS customer_zip_code_prefix, geolocation_lat, geolocation_lng FROM centroids"""
LINES_WITH_REVIEW = f"""WITH {CLEAN_ORDERS_CTE}, {LINES_CTE}
SELECT l.order_id, l.order_item_id, r.review_id, r.review_score
FROM lines l LEFT JOIN order_reviews r ON r.order_id = l.order_id WHERE r.review_id IS NOT NULL"""
TRANSACTIONS_WITH_CATEGORY = f"""{_TXN}
SELECT t.product_id, {_txn_except('product_id')}, d.product_category_name_english
FROM transactions t LEFT JOIN product_dimension d ON d.product_id = t.product_id"""
TRANSACTIONS_WITH_FILLED_CATEGORY = f"""{_TXN}
SELECT t.product_id, {_txn_except('product_id')},
  COALESCE(d.product_category_name_english, 'Unknown') AS product_category_name_english
FROM transactions t LEFT JOIN product_dimension d ON d.product_id = t.product_id"""
TRANSACTIONS_WITH_SELLERS = f"""{_TXN}
SELECT t.seller_id, {_txn_except('seller_id')}, s.seller_zip_code_prefix, s.seller_city, s.seller_state
FROM transactions t LEFT JOIN (SELECT DISTINCT * FROM sellers) s ON s.seller_id = t.seller_id"""
PEAK_MONTH_PRODUCT_SALES = f"""{_TXN}, {PRODUCT_SALES_CTE}
SELECT * FROM product_sales WHERE month(order_purchase_timestamp) IN (3, 4, 5)"""
SALES_BY_TIME = f"""{_SALES} SELECT * FROM sales_mart
ORDER BY order_purchase_timestamp NULLS LAST, order_id, order_item_id, payment_type, payment_value, review_id"""
EARLIEST_TRANSACTIONS = f"""{_TXN} SELECT * FROM transactions
ORDER BY order_purchase_timestamp NULLS LAST, order_id, order_item_id LIMIT 5"""
RFM_BINS = f"""{_MARTS}, {RFM_SCORES_CTE}
SELECT customer_unique_id, recency, frequency, monetary, cus_status, cus_activities, cus_value FROM rfm_scores"""
RFM_RATING = f"""{_MARTS}, {RFM_SCORES_CTE}
SELECT customer_unique_id, cus_status_score, cus_activities_score, cus_value_score, cus_rating FROM rfm_scores"""
RFM_SEGMENT = f"{_MARTS}, {RFM_SCORES_CTE} SELECT customer_unique_id, cus_rating, segment FROM rfm_scores"
PLACES_WITH_SCORES = f"""{_MARTS}, {RFM_SCORES_CTE}
SELECT p.customer_unique_id, p.customer_city, p.customer_state, s.recency, s.frequency, s.monetary,
  s.cus_status, s.cus_activities, s.cus_value, s.cus_status_score, s.cus_activities_score, s.cus_value_score,
  s.cus_rating, s.segment
FROM (SELECT DISTINCT customer_unique_id, customer_city, customer_state FROM customer_mart) p
LEFT JOIN rfm_scores s ON s.customer_unique_id = p.customer_unique_id"""
TOP_CITY_SEGMENT_ROWS = f"""{_MARTS}, {CUSTOMER_SEGMENTS_CTE},
top AS (SELECT customer_city, count(*) AS n FROM segments GROUP BY 1 ORDER BY n DESC, customer_city LIMIT 5)
SELECT customer_city, customer_unique_id, customer_state, recency, frequency, monetary, cus_status,
  cus_activities, cus_value, cus_status_score, cus_activities_score, cus_value_score, cus_rating, segment
FROM segments WHERE customer_city IN (SELECT customer_city FROM top)"""
CUSTOMER_HEX_DENSITY = f"""{_MARTS},
stats AS (SELECT CASE WHEN count(*) < 1000 THEN 15000 WHEN count(*) < 50000 THEN 12000 ELSE 10000 END AS s,
  round(avg(geolocation_lat), 0) AS lat0 FROM customer_mart),
xy AS (SELECT 6371000 * radians(geolocation_lng) * cos(radians(lat0)) AS x, 6371000 * radians(geolocation_lat) AS y,
  s FROM customer_mart, stats),
f AS (SELECT (x * sqrt(3) / 3 - y / 3) / s AS fq, (y * 2 / 3) / s AS fr, s FROM xy),
rd AS (SELECT fq, fr, -fq - fr AS fz, floor(fq + 0.5) AS rq, floor(fr + 0.5) AS rr, floor(-fq - fr + 0.5) AS rz, s FROM f),
c AS (SELECT CASE WHEN abs(rq - fq) > abs(rr - fr) AND abs(rq - fq) > abs(rz - fz) THEN -rr - rz ELSE rq END AS q,
  CASE WHEN abs(rq - fq) > abs(rr - fr) AND abs(rq - fq) > abs(rz - fz) THEN rr
       WHEN abs(rr - fr) > abs(rz - fz) THEN -rq - rz ELSE rr END AS r, s FROM rd)
SELECT CAST(q AS BIGINT) AS q, CAST(r AS BIGINT) AS r, count(*) AS points, CAST(s AS INTEGER) AS radius_m
FROM c GROUP BY 1, 2, 4"""


def _raw_schemas():
    from tradelens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
    return [(t, RAW_SCHEMAS[t]) for t in RAW_TABLES]


PROFILE_NULLS = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls "
     f"FROM {t}" for t, s in _raw_schemas() for f in s.fields]
    + [f"SELECT '{t}', '*', " + " + ".join(f"count(*) FILTER (WHERE {f.name} IS NULL)" for f in s.fields)
       + f" FROM {t}" for t, s in _raw_schemas()]
)
PROFILE_SCHEMA = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null, count(*) AS row_count FROM {t}"
    for t, s in _raw_schemas() for i, f in enumerate(s.fields)
)
PROFILE_DUPLICATES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'all' AS subset, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicates\n"
    f"UNION ALL SELECT '{t}', '{s.fields[0].name}', "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {s.fields[0].name} FROM {t}))"
    for t, s in _raw_schemas()
)
PROFILE_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
    f"count(DISTINCT {f.name}) AS distinct_values, count(*) - count({f.name}) AS nulls, "
    f"count(DISTINCT {f.name}) = count(*) AND count({f.name}) = count(*) AS is_key FROM {t}"
    for t, s in _raw_schemas() for f in s.fields if f.name.endswith("_id")
)
PAYMENT_INSTALLMENTS_DISTRIBUTION = f"""{_SALES}
SELECT payment_type, payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
  sum(payment_value) AS total_value
FROM (SELECT DISTINCT * FROM order_payments) p
WHERE {_present('p', _PAYMENT_COLS)} AND order_id IN (SELECT order_id FROM sales_mart)
GROUP BY 1, 2"""
SELLER_STATE_FLOWS = f"""{_SALES}
SELECT seller_state, customer_state, count(*) AS rows, count(DISTINCT order_id) AS orders,
  sum(payment_value) AS total_sales, 100.0 * count(*) FILTER (WHERE {_LATE}) / count(*) AS delivery_late_rate
FROM sales_mart WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL GROUP BY 1, 2"""
DELIVERY_BY_STATE = f"""{_SALES}
SELECT customer_state, count(DISTINCT order_id) AS orders,
  avg({_days('order_purchase_timestamp', 'order_delivered_customer_date')}) AS avg_delivery_days,
  avg({_days('order_purchase_timestamp', 'order_estimated_delivery_date')}) AS avg_estimated_days,
  100.0 * count(*) FILTER (WHERE {_LATE}) / count(*) AS delivery_late_rate
FROM sales_mart WHERE customer_state IS NOT NULL GROUP BY 1"""
REVIEW_ANSWER_DELAY = f"""{_SALES},
pairs AS (SELECT DISTINCT ON (review_id, order_id) review_id, order_id, review_score,
  {_days('review_creation_date', 'review_answer_timestamp')} AS d
  FROM order_reviews WHERE review_id IS NOT NULL AND review_score IS NOT NULL
    AND order_id IN (SELECT order_id FROM sales_mart))
SELECT review_score, count(*) AS reviews, avg(CAST(d AS DOUBLE)) AS avg_answer_days, max(d) AS max_answer_days
FROM pairs GROUP BY 1"""
CATEGORY_REVIEW_SCORES = f"""{_SALES}
SELECT product_category_name_english, count(*) AS rows, avg(CAST(review_score AS DOUBLE)) AS avg_review_score,
  CAST(count(*) FILTER (WHERE review_score IN (1, 2)) AS DOUBLE) / count(*) AS low_score_share
FROM sales_mart WHERE product_category_name_english IS NOT NULL GROUP BY 1"""
REPEAT_PURCHASE_RATE = f"""{_MARTS},
p AS (SELECT customer_unique_id, min(order_purchase_timestamp) AS f, count(DISTINCT order_id) AS o
      FROM customer_mart GROUP BY 1)
SELECT last_day(CAST(f AS DATE)) AS first_month_end, count(*) AS persons,
  count(*) FILTER (WHERE o > 1) AS repeat_persons,
  CAST(count(*) FILTER (WHERE o > 1) AS DOUBLE) / count(*) AS repeat_rate
FROM p GROUP BY 1"""

_LINKS = [("order_items", "order_id", "market_orders", "order_id"), ("order_payments", "order_id", "market_orders", "order_id"),
          ("order_reviews", "order_id", "market_orders", "order_id"), ("market_orders", "customer_id", "customers", "customer_id"),
          ("order_items", "product_id", "products", "product_id"), ("order_items", "seller_id", "sellers", "seller_id"),
          ("products", "product_category_name", "category_translation", "product_category_name"),
          ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
          ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix")]
BROKEN_REFERENCES = " UNION ALL ".join(f"""SELECT '{child}' AS child_table, '{c}' AS child_column, '{parent}' AS parent_table,
  count({c}) AS rows, count(*) FILTER (WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{k} = x.{c})) AS broken_rows,
  count(DISTINCT {c}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{k} = x.{c})) AS broken_values
FROM {child} x""" for child, c, parent, k in _LINKS)
_PAID_CTE = """paid AS (SELECT order_id, sum(v) AS paid FROM (
  SELECT order_id, payment_sequential, max(payment_value) AS v FROM order_payments GROUP BY 1, 2) GROUP BY 1)"""
REVENUE_RECONCILIATION = f"""{_SALES}, {_PAID_CTE},
sales AS (SELECT order_id, sum(payment_value) AS sales FROM sales_mart GROUP BY 1),
classed AS (SELECT year(order_purchase_timestamp) AS year, month(order_purchase_timestamp) AS month, order_id,
  CASE WHEN NOT ({_present('o', _ORDER_COLS)}) THEN 'incomplete'
       WHEN NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id AND {_present('i', _ITEM_COLS)}) THEN 'no_items'
       WHEN NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id AND {_present('p', _PAYMENT_COLS)}) THEN 'no_payments'
       WHEN NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id AND r.review_id IS NOT NULL) THEN 'no_reviews'
       ELSE 'mart' END AS lost
  FROM market_orders o WHERE order_purchase_timestamp IS NOT NULL)
SELECT year, month, count(*) AS orders, count(*) FILTER (lost = 'incomplete') AS incomplete, count(*) FILTER (lost = 'no_items') AS no_items,
  count(*) FILTER (lost = 'no_payments') AS no_payments, count(*) FILTER (lost = 'no_reviews') AS no_reviews,
  count(*) FILTER (lost = 'mart') AS mart_orders, coalesce(sum(paid), 0) AS paid,
  coalesce(sum(paid) FILTER (lost = 'mart'), 0) AS mart_paid, coalesce(sum(sales), 0) AS mart_sales
FROM classed LEFT JOIN paid USING (order_id) LEFT JOIN sales USING (order_id) GROUP BY 1, 2"""
PAYMENT_MISMATCHES = f"""WITH {_PAID_CTE},
lines AS (SELECT order_id, sum(price + freight_value) AS v FROM order_items WHERE order_id IS NOT NULL GROUP BY 1),
sums AS (SELECT coalesce(l.order_id, p.order_id) AS order_id, coalesce(v, 0) AS order_value, coalesce(paid, 0) AS paid
  FROM lines l FULL JOIN (SELECT * FROM paid WHERE order_id IS NOT NULL) p ON p.order_id = l.order_id)
SELECT order_id, (SELECT min(order_status) FROM market_orders o WHERE o.order_id = s.order_id) AS order_status,
  order_value, paid, paid - order_value AS difference FROM sums s WHERE paid <> order_value"""
OVERDUE_ORDERS = f"""WITH now AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS now FROM market_orders)
SELECT order_id, order_status, (SELECT min(customer_state) FROM customers c WHERE c.customer_id = o.customer_id) AS customer_state,
  order_delivered_carrier_date IS NOT NULL AS handed_over, {_days('order_estimated_delivery_date', 'now')} AS days_overdue,
  coalesce((SELECT sum(price + freight_value) FROM order_items i WHERE i.order_id = o.order_id), 0) AS order_value
FROM market_orders o, now WHERE order_delivered_customer_date IS NULL AND order_status NOT IN ('delivered', 'canceled', 'unavailable')
  AND order_estimated_delivery_date < now"""
SELLER_RESPONSE_BY_STATE = f"""SELECT seller_state, count(*) AS dispatches, avg(CAST(days AS DOUBLE)) AS avg_response_days, max(days) AS max_response_days
FROM (SELECT DISTINCT order_id, seller_id FROM order_items) i
JOIN (SELECT order_id, {_days('order_approved_at', 'order_delivered_carrier_date')} AS days FROM market_orders) o ON o.order_id = i.order_id
JOIN sellers s ON s.seller_id = i.seller_id WHERE days IS NOT NULL GROUP BY 1"""
BASKET_SIZE_DISTRIBUTION = """SELECT lines, products, count(*) AS orders FROM (
  SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS products FROM order_items WHERE order_id IS NOT NULL GROUP BY 1) GROUP BY 1, 2"""
CITY_NAMES = r"""WITH spellings AS (SELECT state, spelling, count(*) AS occurrences FROM (
    SELECT customer_state AS state, customer_city AS spelling FROM customers UNION ALL SELECT seller_state, seller_city FROM sellers
    UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation) WHERE state IS NOT NULL AND spelling IS NOT NULL GROUP BY 1, 2),
forms AS (SELECT *, trim(regexp_replace(lower(spelling), '\s+', ' ', 'g')) AS form FROM spellings),
counted AS (SELECT *, strip_accents(form) AS place, sum(occurrences) OVER (PARTITION BY state, form) AS n FROM forms)
SELECT state, spelling, occurrences, first_value(form) OVER (PARTITION BY state, place ORDER BY n DESC, form) AS city FROM counted"""
CATEGORY_AFFINITY = f"""{_TXN},
bought AS (SELECT DISTINCT c.customer_unique_id AS person, d.product_category_name_english AS category FROM transactions t
  JOIN product_dimension d ON d.product_id = t.product_id JOIN customers c ON c.customer_id = t.customer_id WHERE c.customer_unique_id IS NOT NULL),
each_one AS (SELECT category, count(*) AS n FROM bought GROUP BY 1)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS persons, x.n AS persons_a, y.n AS persons_b,
  count(*) * CAST((SELECT count(DISTINCT person) FROM bought) AS DOUBLE) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM bought a JOIN bought b ON a.person = b.person AND a.category < b.category
JOIN each_one x ON x.category = a.category JOIN each_one y ON y.category = b.category GROUP BY a.category, b.category, x.n, y.n"""
REVIEW_WORDS = r"""WITH once AS (SELECT review_id, order_id, min(review_score) AS review_score, min(review_comment_title) AS title,
    min(review_comment_message) AS message FROM order_reviews GROUP BY 1, 2),
words AS (SELECT review_score, unnest(list_distinct(list_transform(list_concat(
    regexp_extract_all(coalesce(title, ''), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*'),
    regexp_extract_all(coalesce(message, ''), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*')), lambda x: lower(x)))) AS word FROM once)
SELECT word, count(*) AS reviews, avg(CAST(review_score AS DOUBLE)) AS avg_review_score,
  avg(CAST(review_score <= 2 AS INTEGER)) AS low_score_share FROM words GROUP BY 1"""


def _segments_until(day: str) -> str:
    ctes = RFM_SCORES_CTE.replace("customer_mart", "purchases")
    return f"""(WITH purchases AS (SELECT * FROM customer_mart WHERE CAST(order_purchase_timestamp AS DATE) <= {day}),
  {ctes} SELECT customer_unique_id, segment FROM rfm_scores WHERE segment IS NOT NULL)"""


SEGMENT_MIGRATION = f"""{_MARTS},
last_day AS (SELECT CAST(max(order_purchase_timestamp) AS DATE) AS d FROM sales_mart)
SELECT coalesce(a.segment, 'New') AS from_segment, b.segment AS to_segment, count(*) AS persons
FROM {_segments_until('(SELECT d FROM last_day)')} b
LEFT JOIN {_segments_until('(SELECT d - 90 FROM last_day)')} a ON a.customer_unique_id = b.customer_unique_id GROUP BY 1, 2"""
FREE_SHIPPING_COST_2018 = f"""{_TXN},
baskets AS (SELECT coalesce(d.product_category_name_english, 'Unknown') AS category, t.order_id, sum(t.price) AS value, sum(t.freight_value) AS freight
  FROM transactions t LEFT JOIN product_dimension d ON d.product_id = t.product_id WHERE year(t.order_purchase_timestamp) = 2018 GROUP BY 1, 2)
SELECT category, CAST(m AS DECIMAL(18,2)) AS minimum, count(*) AS baskets, count(*) FILTER (value >= m) AS qualifying,
  coalesce(sum(value) FILTER (value >= m), 0) AS qualifying_value, coalesce(sum(freight) FILTER (value >= m), 0) AS freight_cost
FROM baskets, (SELECT unnest([50, 100, 150, 200, 300]) AS m) GROUP BY category, m"""
FREIGHT_BY_DISTANCE = f"""{_TXN}, {CENTROIDS_CTE},
places AS (SELECT geolocation_zip_code_prefix AS zip, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng FROM centroids),
lines AS (SELECT t.freight_value, {_days('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS days,
    {_days('o.order_purchase_timestamp', 'o.order_estimated_delivery_date')} AS promised,
    12742 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lng - b.lng) / 2), 2)))) AS km
  FROM transactions t JOIN (SELECT DISTINCT * FROM clean_orders) o ON o.order_id = t.order_id AND o.customer_id = t.customer_id
  JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix AS zip FROM customers) c ON c.customer_id = t.customer_id JOIN places a ON a.zip = c.zip
  JOIN (SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip FROM sellers) s ON s.seller_id = t.seller_id JOIN places b ON b.zip = s.zip)
SELECT CAST(floor(km / 100) * 100 AS INTEGER) AS from_km, count(*) AS lines, avg(CAST(freight_value AS DOUBLE)) AS avg_freight,
  avg(days) AS avg_delivery_days, 100.0 * count(*) FILTER (days > promised) / count(*) AS late_rate
FROM lines WHERE km IS NOT NULL GROUP BY 1"""
SALES_COMPLETENESS = f"""{_SALES},
seen AS (SELECT m.order_id, date_trunc('month', min(m.order_purchase_timestamp)) AS month_start,
    greatest(min(m.order_approved_at), min(m.order_delivered_carrier_date), min(m.order_delivered_customer_date),
             (SELECT min(review_creation_date) FROM order_reviews r WHERE r.order_id = m.order_id)) AS visible
  FROM sales_mart m GROUP BY m.order_id),
lines AS (SELECT order_id, sum(price + freight_value) AS sales
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM sales_mart) GROUP BY 1),
aged AS (SELECT *, CAST(month_start + INTERVAL 1 MONTH AS TIMESTAMP) + to_days(CAST(age AS INTEGER)) AS moment
  FROM seen JOIN lines USING (order_id), (SELECT unnest([0, 7, 14, 30, 60]) AS age))
SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month, age AS age_days, count(*) AS orders,
  count(*) FILTER (visible <= moment) AS visible_orders, sum(sales) AS sales, coalesce(sum(sales) FILTER (visible <= moment), 0) AS visible_sales,
  CAST(coalesce(sum(sales) FILTER (visible <= moment), 0) AS DOUBLE) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS visible_share
FROM aged WHERE moment <= (SELECT max(order_purchase_timestamp) FROM market_orders) GROUP BY 1, 2, 3"""
