"""Reference SQL (DuckDB dialect) for the feed jobs and the table builds.

The statements share one prefix that scans, de-duplicates and checks the
feed, written independently of the DataFrame code in ``feed`` and
``normalize``.
"""

from __future__ import annotations

from tallyspark.functions.text import WHITE_SPACE_CLASS

_TRIM = rf"\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"
_RTRIM = rf"{WHITE_SPACE_CLASS}+\z"
_OTHERS = ["address", "city", "country", "region", "product_names", "product_categories",
           "category_descriptions", "unit_prices", "quantities", "order_dates"]


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '{_TRIM}', '', 'g')"


def _items(col: str) -> str:
    return f"list_transform(string_split({col}, ';'), lambda x: {_trim('x')})"


FEED_PREFIX = f"""
WITH scan AS (
  SELECT feed_file, CAST(line_no AS BIGINT) AS line_no, received_at,
         {_trim("coalesce(name, '')")} AS name,
         {", ".join(f"coalesce({c}, '') AS {c}" for c in _OTHERS[:-1])},
         regexp_replace(coalesce(order_dates, ''), '{_RTRIM}', '', 'g') AS order_dates
  FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_file, line_no ORDER BY received_at) AS copy_no
    FROM order_feed
    WHERE line_no <> 0
      AND NOT ({_trim("coalesce(name, '')")} = '' AND {" AND ".join(f"{c} IS NULL" for c in _OTHERS)})
  ) WHERE copy_no = 1
), items AS (
  SELECT scan.*,
         {_items("product_names")} AS n_l, {_items("product_categories")} AS c_l,
         {_items("category_descriptions")} AS d_l, {_items("unit_prices")} AS p_l,
         {_items("quantities")} AS q_l, {_items("order_dates")} AS o_l
  FROM scan
), pos AS (
  SELECT items.*, unnest(range(CAST(len(n_l) AS BIGINT))) AS pos FROM items
), faults AS (
  SELECT DISTINCT feed_file, line_no, name, pos AS position, reason FROM (
    SELECT feed_file, line_no, name, pos, unnest([
      CASE WHEN len(c_l) <= pos OR len(d_l) <= pos OR len(p_l) <= pos OR len(q_l) <= pos
                OR len(o_l) <= pos THEN 'missing_item' END,
      CASE WHEN len(p_l) > pos AND NOT (regexp_full_match(p_l[pos + 1], '[0-9]+(\\.[0-9]+)?')
                ) THEN 'bad_price' END,
      CASE WHEN len(q_l) > pos AND NOT (regexp_full_match(q_l[pos + 1], '-?[0-9]+')
                AND TRY_CAST(q_l[pos + 1] AS BIGINT) IS NOT NULL) THEN 'bad_quantity' END,
      CASE WHEN len(o_l) > pos AND NOT (regexp_full_match(o_l[pos + 1], '[0-9]{{8}}')
                AND try_strptime(o_l[pos + 1], '%Y%m%d') IS NOT NULL) THEN 'bad_date' END
    ]) AS reason FROM pos
  ) WHERE reason IS NOT NULL
), acc AS (
  SELECT * FROM items i
  WHERE NOT EXISTS (SELECT 1 FROM faults f WHERE f.feed_file = i.feed_file AND f.line_no = i.line_no)
), lines AS (
  SELECT feed_file, line_no, pos, name, address, city, country, region,
         n_l[pos + 1] AS product_name, c_l[pos + 1] AS category, d_l[pos + 1] AS category_description,
         CAST(p_l[pos + 1] AS DECIMAL(24,10)) AS price,
         CAST(p_l[pos + 1] AS DOUBLE) AS unit_price,
         CAST(q_l[pos + 1] AS BIGINT) AS quantity,
         CAST(strptime(o_l[pos + 1], '%Y%m%d') AS DATE) AS order_date
  FROM pos p
  WHERE NOT EXISTS (SELECT 1 FROM faults f WHERE f.feed_file = p.feed_file AND f.line_no = p.line_no)
), b_region AS (
  SELECT CAST(row_number() OVER (ORDER BY region) AS BIGINT) AS region_id, region
  FROM (SELECT DISTINCT region FROM acc)
), b_country AS (
  SELECT CAST(row_number() OVER (ORDER BY f.country) AS BIGINT) AS country_id, f.country, r.region_id
  FROM (SELECT country, region FROM (
          SELECT country, region, row_number() OVER (PARTITION BY country ORDER BY feed_file, line_no) AS k
          FROM acc) WHERE k = 1) f
  JOIN b_region r ON f.region = r.region
), cust_src AS (
  SELECT feed_file, line_no, name,
         CASE WHEN strpos(name, ' ') > 0 THEN substr(name, 1, strpos(name, ' ') - 1) ELSE name END AS first_name,
         CASE WHEN strpos(name, ' ') > 0 THEN substr(name, strpos(name, ' ') + 1) ELSE '' END AS last_name,
         address, city, country
  FROM acc
), b_customer_lines AS (
  SELECT CAST(row_number() OVER (ORDER BY s.first_name, s.feed_file, s.line_no) AS BIGINT) AS customer_id,
         s.first_name, s.last_name, s.address, s.city, c.country_id, s.feed_file, s.line_no,
         s.first_name || CASE WHEN s.last_name <> '' THEN ' ' || s.last_name ELSE '' END AS full_name
  FROM cust_src s JOIN b_country c ON s.country = c.country
), b_category AS (
  SELECT CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS category_id, category, category_description
  FROM (SELECT category, category_description FROM (
          SELECT category, category_description,
                 row_number() OVER (PARTITION BY category ORDER BY feed_file DESC, line_no DESC, pos DESC) AS k
          FROM lines) WHERE k = 1)
), b_product_dec AS (
  SELECT CAST(row_number() OVER (ORDER BY t.product_name, t.price, c.category_id) AS BIGINT) AS product_id,
         t.product_name, t.price, c.category_id
  FROM (SELECT DISTINCT product_name, price, category FROM lines) t
  JOIN b_category c ON t.category = c.category
), b_order AS (
  SELECT CAST(row_number() OVER (ORDER BY o.customer_id, l.feed_file, l.line_no, l.pos) AS BIGINT) AS order_id,
         o.customer_id, pm.product_id, l.order_date, l.quantity
  FROM lines l
  JOIN (SELECT full_name, max(customer_id) AS customer_id FROM b_customer_lines GROUP BY full_name) o
    ON l.name = o.full_name
  JOIN (SELECT product_name, max(product_id) AS product_id FROM b_product_dec GROUP BY product_name) pm
    ON l.product_name = pm.product_name
)
"""

FEED_SCAN = FEED_PREFIX + "SELECT * FROM scan"

REJECTED_LINES = FEED_PREFIX + "SELECT feed_file, line_no, name, position, reason FROM faults"

FEED_LINES = FEED_PREFIX + """
SELECT feed_file, line_no, pos, name, address, city, country, region, product_name, category,
       category_description, unit_price, quantity, order_date FROM lines"""

BUILD_REGION = FEED_PREFIX + "SELECT region_id, region FROM b_region"

BUILD_COUNTRY = FEED_PREFIX + "SELECT country_id, country, region_id FROM b_country"

BUILD_CUSTOMER = FEED_PREFIX + """
SELECT customer_id, first_name, last_name, address, city, country_id FROM b_customer_lines"""

BUILD_PRODUCT_CATEGORY = FEED_PREFIX + "SELECT category_id, category, category_description FROM b_category"

BUILD_PRODUCT = FEED_PREFIX + """
SELECT product_id, product_name, CAST(price AS DOUBLE) AS unit_price, category_id FROM b_product_dec"""

BUILD_ORDER_DETAIL = FEED_PREFIX + "SELECT order_id, customer_id, product_id, order_date, quantity FROM b_order"

BY_JOB = {
    "feed_scan": FEED_SCAN,
    "rejected_lines": REJECTED_LINES,
    "feed_lines": FEED_LINES,
    "build_region": BUILD_REGION,
    "build_country": BUILD_COUNTRY,
    "build_customer": BUILD_CUSTOMER,
    "build_product_category": BUILD_PRODUCT_CATEGORY,
    "build_product": BUILD_PRODUCT,
    "build_order_detail": BUILD_ORDER_DETAIL,
}

COUNTRY_REGION_CONFLICTS = FEED_PREFIX + """
, fr AS (
  SELECT country, region AS first_region FROM (
    SELECT country, region, row_number() OVER (PARTITION BY country ORDER BY feed_file, line_no) AS k FROM acc
  ) WHERE k = 1
), pr AS (SELECT country, region, count(*) AS lines FROM acc GROUP BY 1, 2)
SELECT pr.country, pr.region, pr.lines, pr.region = fr.first_region AS first
FROM pr JOIN fr ON pr.country = fr.country
WHERE pr.country IN (SELECT country FROM pr GROUP BY country HAVING count(*) >= 2)
"""

PRODUCT_PRICE_CONFLICTS = FEED_PREFIX + """
SELECT product_name, list_transform(array_agg(DISTINCT price ORDER BY price), lambda x: CAST(x AS DOUBLE)) AS prices,
       array_agg(DISTINCT category ORDER BY category) AS categories, count(*) AS purchases,
       CAST(max(price) AS DOUBLE) AS kept_price
FROM lines GROUP BY product_name
HAVING count(DISTINCT price) >= 2 OR count(DISTINCT category) >= 2
"""

CATEGORY_DESCRIPTION_CONFLICTS = FEED_PREFIX + """
SELECT l.category, array_agg(DISTINCT l.category_description ORDER BY l.category_description) AS descriptions,
       any_value(b.category_description) AS kept
FROM lines l JOIN b_category b ON l.category = b.category
GROUP BY l.category HAVING count(DISTINCT l.category_description) >= 2
"""

LATE_FEED_PURCHASES = FEED_PREFIX + """
SELECT l.feed_file, l.line_no, l.pos, l.order_date, CAST(timezone('UTC', s.received_at) AS DATE) AS received_date,
       date_diff('day', l.order_date, CAST(timezone('UTC', s.received_at) AS DATE)) AS days_late
FROM lines l JOIN scan s ON l.feed_file = s.feed_file AND l.line_no = s.line_no
WHERE date_diff('day', l.order_date, CAST(timezone('UTC', s.received_at) AS DATE)) > 7
"""

FEED_FILE_SUMMARY = FEED_PREFIX + """
, raw AS (
  SELECT feed_file, count(DISTINCT CASE WHEN line_no = 0 THEN received_at END) AS deliveries,
         count(*) AS raw_rows, min(received_at) AS first_received
  FROM order_feed GROUP BY feed_file
), dl AS (SELECT feed_file, count(*) AS data_lines FROM scan GROUP BY 1),
rj AS (SELECT feed_file, count(DISTINCT line_no) AS rejected FROM faults GROUP BY 1),
pu AS (SELECT feed_file, count(*) AS purchases FROM lines GROUP BY 1)
SELECT raw.feed_file, raw.deliveries, raw.raw_rows, coalesce(dl.data_lines, 0) AS data_lines,
       coalesce(rj.rejected, 0) AS rejected, coalesce(pu.purchases, 0) AS purchases, raw.first_received
FROM raw LEFT JOIN dl ON raw.feed_file = dl.feed_file LEFT JOIN rj ON raw.feed_file = rj.feed_file
LEFT JOIN pu ON raw.feed_file = pu.feed_file
"""

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empties, count(DISTINCT {c}) AS distinct_values, "
    f"CAST(min(length({c})) AS BIGINT) AS min_length, CAST(max(length({c})) AS BIGINT) AS max_length "
    f"FROM order_feed"
    for c in ["name", *_OTHERS]
)

BY_JOB.update({
    "country_region_conflicts": COUNTRY_REGION_CONFLICTS,
    "product_price_conflicts": PRODUCT_PRICE_CONFLICTS,
    "category_description_conflicts": CATEGORY_DESCRIPTION_CONFLICTS,
    "late_feed_purchases": LATE_FEED_PURCHASES,
    "feed_file_summary": FEED_FILE_SUMMARY,
    "column_profile": COLUMN_PROFILE,
})

_WS = WHITE_SPACE_CLASS

NON_NORMALIZED_NAMES = f"""
SELECT customer_id, first_name, last_name, issue FROM (
  SELECT customer_id, first_name, last_name, unnest([
    CASE WHEN nfc_normalize(first_name) <> first_name OR nfc_normalize(last_name) <> last_name THEN 'not_nfc' END,
    CASE WHEN regexp_matches(first_name, '{_TRIM}') OR regexp_matches(last_name, '{_TRIM}') THEN 'outer_space' END,
    CASE WHEN regexp_matches(first_name, '{_WS}{{2}}') OR regexp_matches(last_name, '{_WS}{{2}}') THEN 'double_space' END,
    CASE WHEN first_name = '' THEN 'empty_first' END
  ]) AS issue FROM customer_dim
) WHERE issue IS NOT NULL
"""

NAMESAKE_CUSTOMERS = f"""
WITH k AS (
  SELECT customer_id,
         trim(regexp_replace(lower(nfc_normalize(first_name || ' ' || last_name)), '{_WS}+', ' ', 'g')) AS match_key,
         first_name || CASE WHEN last_name <> '' THEN ' ' || last_name ELSE '' END AS full_name
  FROM customer_dim
)
SELECT match_key, count(*) AS customers, array_agg(customer_id ORDER BY customer_id) AS customer_ids,
       count(DISTINCT full_name) AS spellings
FROM k GROUP BY match_key HAVING count(*) >= 2
"""

BY_JOB.update({
    "non_normalized_names": NON_NORMALIZED_NAMES,
    "namesake_customers": NAMESAKE_CUSTOMERS,
})

# Names one insertion, deletion, replacement or swap of neighbours apart have this distance 1.
MISSPELT_CUSTOMERS = f"""
WITH keyed AS (
  SELECT customer_id, country_id, city,
         trim(regexp_replace(lower(nfc_normalize(concat_ws(' ', first_name, last_name))), '{_WS}+', ' ', 'g')) AS name
  FROM customer_dim)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.name AS name_a, b.name AS name_b
FROM keyed a JOIN keyed b ON a.country_id = b.country_id AND a.city = b.city AND a.customer_id < b.customer_id
WHERE damerau_levenshtein(a.name, b.name) = 1
"""

STRICT_ORDER_LOAD = f"""
WITH bought AS ({FEED_LINES}),
named AS (
  SELECT 'category' AS kind, category AS key, feed_file, line_no FROM bought
  UNION ALL SELECT 'customer', name, feed_file, line_no FROM bought
  UNION ALL SELECT 'product', product_name, feed_file, line_no FROM bought),
known AS (
  SELECT 'category' AS kind, category AS key FROM category_dim
  UNION SELECT 'customer', first_name || CASE WHEN last_name = '' THEN '' ELSE ' ' || last_name END FROM customer_dim
  UNION SELECT 'product', product_name FROM product_dim)
SELECT kind, key, count(*) AS purchases, arg_min(feed_file, (feed_file, line_no)) AS first_file, arg_min(line_no, (feed_file, line_no)) AS first_line
FROM named ANTI JOIN known USING (kind, key) GROUP BY kind, key
"""

FULL_LOAD = FEED_PREFIX + """
SELECT 'region' AS table_name, count(*) AS rows FROM b_region
UNION ALL SELECT 'country', count(*) FROM b_country
UNION ALL SELECT 'customer', count(*) FROM b_customer_lines
UNION ALL SELECT 'product_category', count(*) FROM b_category
UNION ALL SELECT 'product', count(*) FROM b_product_dec
UNION ALL SELECT 'order_detail', count(*) FROM b_order
UNION ALL SELECT 'rejected_lines', count(*) FROM faults
"""

BY_JOB.update({"full_load": FULL_LOAD, "restart_load": FULL_LOAD})

LOAD_REVENUE_RECONCILIATION = f"""
WITH l AS ({FEED_LINES}), k AS (
  SELECT *, max(unit_price) OVER (PARTITION BY product_name) AS kept FROM l
), a AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, unit_price <> kept AS repriced,
         CAST(unit_price AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(20,0)) AS paid,
         CAST(kept AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(20,0)) AS booked FROM k
)
SELECT month, count(*) AS purchases, count_if(repriced) AS repriced, CAST(round(sum(paid), 2) AS DOUBLE) AS paid,
       CAST(round(sum(booked), 2) AS DOUBLE) AS booked, CAST(round(sum(booked) - sum(paid), 2) AS DOUBLE) AS difference
FROM a GROUP BY month
"""
BY_JOB["load_revenue_reconciliation"] = LOAD_REVENUE_RECONCILIATION

BY_JOB.update({"misspelt_customers": MISSPELT_CUSTOMERS, "strict_order_load": STRICT_ORDER_LOAD})
