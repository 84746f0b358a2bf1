"""Reference SQL of the jobs whose result SQL states exactly, for DuckDB over the raw tables.

Each constant computes one job's rows from views named like the raw tables (``web_events``,
``order_lines``, ...). The test suite runs them with DuckDB and compares with the Spark jobs, so each
job is checked against an independent formulation. ``QUERIES`` maps job names to their SQL.
"""

from __future__ import annotations

# Canonical page types, matched after trimming and ignoring case.
_TYPES = ["Home", "Category", "Brand", "Product", "Cart", "Purchase", "History", "Cancel", "Return", "Login",
          "Register"]
_CANONICAL = "CASE lower(trim(event_type)) " + " ".join(f"WHEN '{t.lower()}' THEN '{t}'" for t in _TYPES) + " END"

CLEAN_EVENTS_CTE = f"""
typed AS (
  SELECT * REPLACE ({_CANONICAL} AS event_type) FROM web_events
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
    FROM typed WHERE event_type IS NOT NULL)
  WHERE rn = 1
)"""

VALID_PRODUCTS_CTE = """
feed AS (SELECT DISTINCT * FROM product_feed),
typed_feed AS (
  SELECT id, cost, trim(category) AS category, name, trim(brand) AS brand, retail_price,
         CASE lower(trim(department)) WHEN 'men' THEN 'Men' WHEN 'women' THEN 'Women' END AS department,
         trim(sku) AS sku, distribution_center_id, rank
  FROM feed
),
checked AS (
  SELECT *, (id IS NOT NULL AND category IS NOT NULL AND name IS NOT NULL AND retail_price IS NOT NULL
             AND department IS NOT NULL
             AND distribution_center_id IN (SELECT id FROM centers)) AS ok
  FROM typed_feed
),
valid_products AS (
  SELECT * EXCLUDE (ok, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM checked
    WHERE ok AND id NOT IN (SELECT id FROM checked WHERE NOT ok AND id IS NOT NULL))
  WHERE rn = 1
)"""

SESSIONS_CTE = f"""
{CLEAN_EVENTS_CTE.strip()},
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY session_id ORDER BY created_at, event_id) AS rn_first,
    row_number() OVER (PARTITION BY session_id ORDER BY created_at DESC, event_id DESC) AS rn_last,
    row_number() OVER (PARTITION BY session_id ORDER BY user_id IS NULL, created_at DESC, event_id DESC) AS rn_user
  FROM clean
),
summary AS (
  SELECT session_id,
    max(visitor_id) FILTER (WHERE rn_first = 1) AS visitor_id,
    count(*) AS event_count,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    max(event_type) FILTER (WHERE rn_last = 1) AS last_page,
    min(created_at) FILTER (WHERE event_type = 'Register') AS registered_at,
    max(user_id) FILTER (WHERE rn_user = 1) AS user_id,
    bool_or(event_type = 'Product') AS has_product,
    bool_or(event_type = 'Cart') AS has_cart,
    bool_or(event_type = 'Purchase') AS has_purchase,
    bool_or(event_type = 'Cancel') AS has_cancel,
    bool_or(event_type = 'Return') AS has_return,
    count(*) FILTER (WHERE event_type = 'Purchase') AS purchases,
    max(traffic_source) FILTER (WHERE rn_first = 1) AS first_source
  FROM ranked GROUP BY session_id
),
history AS (
  SELECT *,
    row_number() OVER w AS session_no,
    coalesce(sum(purchases) OVER wb, 0) AS earlier_orders,
    coalesce(bool_or(user_id IS NOT NULL OR registered_at IS NOT NULL) OVER wb, false) AS registered_before,
    first_value(first_source) OVER w AS first_traffic_source
  FROM summary
  WINDOW w AS (PARTITION BY visitor_id ORDER BY started_at, session_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY visitor_id ORDER BY started_at, session_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
last_checkouts AS (
  SELECT session_id,
    max((created_at, event_id)) FILTER (WHERE event_type = 'Purchase') AS last_purchase,
    max((created_at, event_id)) FILTER (WHERE event_type = 'Cancel') AS last_cancel
  FROM clean GROUP BY session_id
),
outcomes AS (
  SELECT h.*, n.has_cancel AS next_has_cancel, n.has_return AS next_has_return, n.started_at AS next_started_at,
    CASE WHEN NOT h.has_purchase THEN 'no_order'
         WHEN c.last_cancel > c.last_purchase THEN 'cancelled_in_session'
         WHEN coalesce(n.has_cancel, false) THEN 'cancels_later'
         WHEN coalesce(n.has_return, false) THEN 'returns_items'
         ELSE 'kept_order' END AS outcome
  FROM history h
  JOIN last_checkouts c USING (session_id)
  LEFT JOIN history n ON n.visitor_id = h.visitor_id AND n.session_no = h.session_no + 1
),
churned AS (
  SELECT *, CASE outcome
      WHEN 'cancelled_in_session' THEN 0.4
      WHEN 'cancels_later' THEN 0.0
      WHEN 'returns_items' THEN 0.0
      WHEN 'kept_order' THEN CASE WHEN first_source = 'Organic' THEN 0.35 ELSE 0.25 END
      ELSE CASE WHEN registered_at IS NOT NULL THEN 0.3
                WHEN registered_before OR user_id IS NOT NULL THEN 0.1
                WHEN event_count = 1 AND last_page = 'Home' THEN 0.9
                WHEN has_cart THEN 0.6
                WHEN has_product THEN 0.8
                ELSE 0.9 END
    END::DOUBLE AS churn
  FROM outcomes
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


DEDUPE_WEB_EVENTS_SQL = """
SELECT event_id, session_id, visitor_id, created_at, received_at, event_type, uri, user_id,
       copies::INT AS copies,
       floor((epoch_us(received_at) - epoch_us(created_at)) / 1000000)::BIGINT AS delay_seconds
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn,
         count(*) OVER (PARTITION BY event_id) AS copies
  FROM web_events)
WHERE rn = 1
"""

DENSE_EVENT_IDS_SQL = _with(CLEAN_EVENTS_CTE) + """
SELECT event_id, row_number() OVER (ORDER BY created_at, event_id)::BIGINT AS id FROM clean
"""

SESSION_SUMMARY_SQL = _with(SESSIONS_CTE) + """
SELECT session_id, visitor_id, event_count, started_at, ended_at, last_page, registered_at, user_id,
       has_product, has_cart, has_purchase, has_cancel, has_return, purchases
FROM summary
"""

VISITOR_HISTORY_SQL = _with(SESSIONS_CTE) + """
SELECT session_id, visitor_id, session_no::INT AS session_no, (session_no - 1)::INT AS earlier_sessions,
       earlier_orders::BIGINT AS earlier_orders, registered_before, first_traffic_source
FROM history
"""

SESSION_OUTCOMES_SQL = _with(SESSIONS_CTE) + """
SELECT session_id, visitor_id, outcome, churn FROM churned
"""

CONVERSION_FUNNEL_SQL = _with(SESSIONS_CTE) + """
SELECT CAST(started_at AS DATE) AS day, first_source AS traffic_source, count(*) AS sessions,
       count(*) FILTER (WHERE has_product) AS with_product, count(*) FILTER (WHERE has_cart) AS with_cart,
       count(*) FILTER (WHERE has_purchase) AS with_purchase,
       count(*) FILTER (WHERE has_purchase) / count(*) AS purchase_rate
FROM summary GROUP BY ALL
"""

CHURN_RATES_BY_OUTCOME_SQL = _with(SESSIONS_CTE) + """
SELECT outcome, count(*) AS sessions, count(*) FILTER (WHERE next_started_at IS NULL) AS without_next,
       count(*) FILTER (WHERE next_started_at IS NULL) / count(*) AS observed_churn, avg(churn) AS rule_churn
FROM churned
WHERE date_diff('day', CAST(ended_at AS DATE), DATE '2025-12-31') >= 90
GROUP BY outcome
"""

COHORT_RETENTION_SQL = _with(SESSIONS_CTE) + """,
active AS (SELECT DISTINCT visitor_id, date_trunc('month', started_at)::DATE AS month FROM summary),
cohort AS (SELECT visitor_id, min(month) AS cohort_month FROM active GROUP BY visitor_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month)::INT AS months_since, s.cohort_size,
       count(*) AS active, count(*) / any_value(s.cohort_size) AS share
FROM active a JOIN cohort c USING (visitor_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 3
"""

OBSERVED_TRANSITION_WEIGHTS_SQL = _with(CLEAN_EVENTS_CTE) + """,
pairs AS (
  SELECT event_type AS from_page,
         coalesce(lead(event_type) OVER (PARTITION BY session_id ORDER BY created_at, event_id), 'End') AS next_page
  FROM clean
),
counts AS (SELECT from_page, next_page, count(*) AS transitions FROM pairs GROUP BY ALL)
SELECT from_page, next_page, transitions, transitions / sum(transitions) OVER (PARTITION BY from_page) AS probability
FROM counts
"""

_ALLOWED = [("Home", "Category"), ("Home", "Brand"), ("Home", "Login"), ("Home", "Register"), ("Home", "End"),
            ("Category", "Home"), ("Category", "Product"), ("Category", "Login"), ("Category", "Register"),
            ("Category", "End"), ("Brand", "Home"), ("Brand", "Product"), ("Brand", "Login"), ("Brand", "Register"),
            ("Brand", "End"), ("Product", "Home"), ("Product", "Category"), ("Product", "Brand"),
            ("Product", "Product"), ("Product", "Cart"), ("Product", "Login"), ("Product", "Register"),
            ("Product", "End"), ("Cart", "Home"), ("Cart", "Purchase"), ("Cart", "Cancel"), ("Cart", "Login"),
            ("Cart", "Register"), ("Cart", "End"), ("Purchase", "Home"), ("Purchase", "History"), ("Purchase", "End"),
            ("History", "Home"), ("History", "End"), ("Cancel", "Home"), ("Cancel", "End")]

SESSION_PATH_VALIDITY_SQL = _with(CLEAN_EVENTS_CTE) + f""",
pairs AS (
  SELECT session_id, event_id, created_at, event_type,
         lag(event_type) OVER (PARTITION BY session_id ORDER BY created_at, event_id) AS prev_type
  FROM clean
),
flagged AS (
  SELECT *, prev_type IS NOT NULL AND NOT (
      (prev_type || '>' || event_type) IN ({", ".join(f"'{a}>{b}'" for a, b in _ALLOWED)})
      OR prev_type IN ('Register', 'Login')
      OR (prev_type = 'History' AND event_type IN ('Cancel', 'Return'))
      OR (prev_type = 'Cancel' AND event_type = 'History')) AS bad
  FROM pairs
)
SELECT session_id, count(*) AS steps, count(*) FILTER (WHERE bad) AS invalid_pairs,
       arg_min(event_id, (created_at, event_id)) FILTER (WHERE bad) AS first_invalid_event_id,
       count(*) FILTER (WHERE bad) = 0 AS valid
FROM flagged GROUP BY session_id
"""

_PRODUCT_ID = ("CASE WHEN regexp_matches(lower(url_decode(regexp_replace(split_part(uri, '?', 1), '/+$', ''))), "
               "'^/product/[0-9]+$') THEN regexp_extract(lower(url_decode(regexp_replace(split_part(uri, '?', 1), "
               "'/+$', ''))), '^/product/([0-9]+)$', 1)::BIGINT END")

TOP_VIEWED_PRODUCTS_SQL = _with(CLEAN_EVENTS_CTE, VALID_PRODUCTS_CTE) + f""",
views AS (SELECT session_id, {_PRODUCT_ID} AS product_id FROM clean WHERE event_type = 'Product'),
g AS (SELECT product_id, count(DISTINCT session_id) AS sessions, count(*) AS views
      FROM views WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT *, row_number() OVER (ORDER BY sessions DESC, product_id) AS rank FROM g)
SELECT r.rank::INT AS rank, r.product_id, p.name, sessions, views
FROM r LEFT JOIN valid_products p ON p.id = r.product_id
WHERE r.rank <= 20
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = _with(VALID_PRODUCTS_CTE) + """,
lines AS (SELECT DISTINCT * FROM order_lines)
SELECT date_trunc('month', l.created_at)::DATE AS month, p.department, p.category, count(*) AS lines,
       count(DISTINCT l.order_id) AS orders, sum(l.sale_price) AS revenue, count(l.sale_price) AS priced_lines
FROM lines l JOIN valid_products p ON p.id = l.product_id
GROUP BY ALL
"""

EXPAND_RECEIPT_UNITS_SQL = """
SELECT receipt_id, unnest(generate_series(1, units))::INT AS unit_no, product_id, center_id, received_on
FROM (SELECT DISTINCT * FROM stock_receipts) WHERE units > 0
"""

TAG_ORDER_CALENDAR_SQL = """
WITH d AS (SELECT CAST(created_at AS DATE) AS order_date, count(*) AS line_count FROM order_lines GROUP BY 1),
y AS (
  SELECT *,
    make_date(year(order_date), 11, 1) AS nov1,
    make_date(year(order_date), 3, 1) AS mar1
  FROM d
),
k AS (
  SELECT *,
    nov1 + ((4 - isodow(nov1) + 7) % 7)::INT + 21 + 1 AS black_friday_day,
    mar1 + ((7 - isodow(mar1)) % 7)::INT + 7 AS spring_change,
    nov1 + ((7 - isodow(nov1)) % 7)::INT AS autumn_change
  FROM y
)
SELECT order_date, isodow(order_date)::INT AS iso_weekday, isodow(order_date) >= 6 AS weekend,
       order_date = black_friday_day AS black_friday, order_date = black_friday_day + 3 AS cyber_monday,
       order_date IN (spring_change, autumn_change) AS clock_change, line_count
FROM k
"""

LOAD_NAME_LISTS_SQL = """
WITH parts AS (
  SELECT list, line_no, string_split_regex(trim(replace(line, chr(9), ' ')), '[ \\t]+') AS f FROM name_lines
)
SELECT list, line_no, f[1] AS name, round(TRY_CAST(f[2] AS DECIMAL(20, 6)) * 1000)::BIGINT AS weight
FROM parts
WHERE len(f) >= 2 AND TRY_CAST(f[2] AS DECIMAL(20, 6)) IS NOT NULL AND f[1] <> ''
"""

LOAD_LOCATIONS_SQL = """
SELECT city, state, country, weight, (a.i - 1)::INT AS area_index, len(areas)::INT AS area_count,
       a.e.zip AS zip, a.e.lat AS latitude, a.e.lon AS longitude, a.e.ip_addresses AS ip_addresses
FROM cities, LATERAL (SELECT unnest(areas) AS e, unnest(generate_series(1, len(areas))) AS i) a
"""

PRODUCT_WEIGHT_INTERVALS_SQL = _with(VALID_PRODUCTS_CTE) + """,
w AS (SELECT department, category, id, rank::BIGINT AS weight FROM valid_products WHERE rank > 0)
SELECT department, category, id, weight, sum(weight) OVER g AS total, weight / sum(weight) OVER g AS probability,
       (sum(weight) OVER r - weight)::BIGINT AS lo, sum(weight) OVER r::BIGINT AS hi
FROM w
WINDOW g AS (PARTITION BY department, category),
       r AS (PARTITION BY department, category ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

INVENTORY_ON_HAND_SQL = _with(VALID_PRODUCTS_CTE) + """,
rec AS (SELECT product_id, center_id, sum(greatest(units, 0))::BIGINT AS received
        FROM (SELECT DISTINCT * FROM stock_receipts) WHERE received_on <= DATE '2025-12-31' GROUP BY ALL),
sold AS (SELECT l.product_id, p.distribution_center_id AS center_id, count(*) AS sold
         FROM (SELECT DISTINCT * FROM order_lines) l JOIN valid_products p ON p.id = l.product_id
         WHERE CAST(l.created_at AS DATE) <= DATE '2025-12-31' GROUP BY ALL),
j AS (SELECT coalesce(r.product_id, s.product_id) AS product_id, coalesce(r.center_id, s.center_id) AS center_id,
             coalesce(received, 0)::BIGINT AS received, coalesce(sold, 0)::BIGINT AS sold
      FROM rec r FULL JOIN sold s ON r.product_id = s.product_id AND r.center_id = s.center_id)
SELECT product_id, center_id, received, sold, received - sold AS net FROM j WHERE received > 0 OR sold > 0
"""

KEY_INTEGRITY_REPORT_SQL = _with(VALID_PRODUCTS_CTE) + """,
lines AS (SELECT DISTINCT * FROM order_lines),
rec AS (SELECT DISTINCT * FROM stock_receipts)
SELECT 'lines_unknown_product' AS check_name, count(*) AS violations FROM lines
  WHERE product_id NOT IN (SELECT id FROM valid_products)
UNION ALL SELECT 'lines_unknown_user', count(*) FROM lines
  WHERE user_id NOT IN (SELECT user_id FROM web_events WHERE user_id IS NOT NULL)
UNION ALL SELECT 'receipts_unknown_product', count(*) FROM rec WHERE product_id NOT IN (SELECT id FROM valid_products)
UNION ALL SELECT 'receipts_unknown_center', count(*) FROM rec WHERE center_id NOT IN (SELECT id FROM centers)
UNION ALL SELECT 'feed_unknown_center', count(*) FROM feed
  WHERE distribution_center_id IS NULL OR distribution_center_id NOT IN (SELECT id FROM centers)
UNION ALL SELECT 'events_unknown_visitor', count(*) FROM (SELECT DISTINCT * FROM web_events)
  WHERE visitor_id NOT IN (SELECT visitor_id FROM visitors)
UNION ALL SELECT 'sessions_many_visitors', count(*) FROM (
  SELECT session_id FROM web_events GROUP BY session_id HAVING count(DISTINCT visitor_id) > 1)
UNION ALL SELECT 'event_ids_conflicting', count(*) FROM (
  SELECT event_id FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM web_events) GROUP BY event_id HAVING count(*) > 1)
"""

PUBLISH_PRODUCTS_SQL = _with(VALID_PRODUCTS_CTE) + """
SELECT id, cost, category, name, brand, retail_price, department, sku, distribution_center_id FROM valid_products
"""

PUBLISH_CENTERS_SQL = "SELECT id, name, latitude, longitude FROM centers"

STAMP_IDENTITY_SQL = _with(CLEAN_EVENTS_CTE) + """,
stamped AS (
  SELECT event_id, session_id, visitor_id, created_at,
    last_value(user_id IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY created_at, event_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stamped_user_id
  FROM clean
),
sessions AS (
  SELECT session_id, arg_min(visitor_id, (created_at, event_id)) AS visitor_id, min(created_at) AS started_at,
         bool_or(user_id IS NOT NULL) AS had_user
  FROM clean GROUP BY session_id
),
known AS (
  SELECT session_id, coalesce(bool_or(had_user) OVER (PARTITION BY visitor_id ORDER BY started_at, session_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS known_before
  FROM sessions
)
SELECT s.event_id, s.session_id, s.visitor_id, s.stamped_user_id,
       CASE WHEN s.stamped_user_id IS NOT NULL THEN 'logged_in' WHEN k.known_before THEN 'logged_out'
            ELSE 'anonymous' END AS login_state
FROM stamped s JOIN known k USING (session_id)
"""

SESSIONIZE_BY_GAP_SQL = _with(CLEAN_EVENTS_CTE) + """,
gaps AS (
  SELECT event_id, visitor_id, session_id, created_at,
    CASE WHEN lag(created_at) OVER w IS NULL
           OR epoch(created_at) - epoch(lag(created_at) OVER w) > 1800 THEN 1 ELSE 0 END AS start
  FROM clean WINDOW w AS (PARTITION BY visitor_id ORDER BY created_at, event_id)
),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY visitor_id ORDER BY created_at, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::INT AS derived_no
  FROM gaps
),
derived AS (
  SELECT visitor_id, derived_no, count(*) AS n, min(session_id) AS sid, max(session_id) AS sid2
  FROM numbered GROUP BY ALL
),
tracker AS (SELECT session_id, count(*) AS tn FROM clean GROUP BY session_id)
SELECT e.event_id, e.visitor_id, e.derived_no, e.visitor_id::VARCHAR || '-' || e.derived_no::VARCHAR AS derived_session,
       (d.sid = d.sid2 AND d.n = t.tn) AS same_as_tracker
FROM numbered e JOIN derived d USING (visitor_id, derived_no) LEFT JOIN tracker t ON t.session_id = d.sid
"""

_MONTH_FACTOR = "[0.97, 0.97, 0.97, 0.97, 0.87, 0.87, 0.87, 0.97, 1.07, 1.07, 1.17, 1.27]"
_WEEKDAY_FACTOR = "[1.25, 1.15, 1.05, 1.05, 0.9, 0.5, 0.5]"

DAILY_ARRIVALS_VS_CURVE_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM visitors WHERE country IS NOT NULL),
counts AS (SELECT country, CAST(first_seen AS DATE) AS day, count(*) AS first_visits FROM v GROUP BY ALL),
spine AS (SELECT c.country, CAST(d.day AS DATE) AS day
          FROM (SELECT DISTINCT country FROM v) c,
               generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS d(day)),
series_days AS (
  SELECT s.series, s.country, s.first_day, s.base, CAST(d.day AS DATE) AS day
  FROM demand_series s, generate_series(s.first_day, DATE '2025-12-31', INTERVAL 1 DAY) AS d(day)
  WHERE s.kind = 'arrivals'
),
holidays AS (
  SELECT *, make_date(year(day), 11, 1) AS nov1 FROM series_days
),
curve AS (
  SELECT country, day,
    base * pow(1.45, floor(datediff('month', first_day, day) - CASE WHEN day(day) < day(first_day)
                                                                     AND day <> last_day(day) THEN 1 ELSE 0 END) / 12.0)
      * {_MONTH_FACTOR}[month(day)] / day(last_day(day)) * {_WEEKDAY_FACTOR}[isodow(day)]
      * CASE WHEN day = nov1 + ((4 - isodow(nov1) + 7) % 7)::INT + 22 THEN 1.15
             WHEN day = nov1 + ((4 - isodow(nov1) + 7) % 7)::INT + 25 THEN 1.16 ELSE 1.0 END AS mean
  FROM holidays
),
expected AS (SELECT country, day, sum(mean) AS expected FROM curve GROUP BY ALL)
SELECT s.country, s.day, coalesce(c.first_visits, 0)::BIGINT AS first_visits, coalesce(e.expected, 0.0) AS expected,
       CASE WHEN coalesce(e.expected, 0.0) <> 0 THEN coalesce(c.first_visits, 0) / e.expected END AS ratio
FROM spine s LEFT JOIN counts c USING (country, day) LEFT JOIN expected e USING (country, day)
"""


def _uniform(seed: int, salt: str, key: str) -> str:
    """The keyed uniform draw of ``functions.draws.uniform`` in DuckDB SQL."""
    return (f"((('0x' || substr(md5(concat_ws('|', '{seed}', '{salt}', CAST({key} AS VARCHAR))), 1, 13))::BIGINT"
            f" + 0.5) / 4503599627370496.0)")


FLAG_REVERSALS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM order_lines),
d AS (
  SELECT line_id, order_id, product_id, created_at,
         {_uniform(13, 'order_cancel', 'order_id')} < 0.02 AS cancelled,
         {_uniform(13, 'line_return', 'line_id')} < 0.01 AS drawn
  FROM lines
),
m AS (SELECT *, bool_or(drawn) OVER (PARTITION BY order_id, product_id) AS any_returned FROM d)
SELECT line_id, order_id, product_id, cancelled, any_returned AND NOT cancelled AS returned,
       CASE WHEN any_returned AND NOT cancelled THEN created_at END AS returned_at
FROM m
"""

CONFORM_WEB_EVENTS_SQL = f"""
WITH checked AS (
  SELECT event_id, received_at, list_filter([
      CASE WHEN length(ip_address) > 16 THEN 'ip_address longer than 16 characters' END,
      CASE WHEN length(uri) > 255 THEN 'uri longer than 255' END,
      CASE WHEN length(session_id) > 255 THEN 'session_id longer than 255' END,
      CASE WHEN length(os) > 30 OR length(browser) > 30 OR length(traffic_source) > 30
           THEN 'os, browser or traffic_source longer than 30' END,
      CASE WHEN NOT coalesce(event_type IN ({", ".join(f"'{t}'" for t in _TYPES)}), false)
           THEN 'event_type not one of the eleven canonical names' END,
      CASE WHEN event_id IS NULL OR session_id IS NULL OR visitor_id IS NULL OR created_at IS NULL
             OR received_at IS NULL OR event_type IS NULL OR uri IS NULL OR ip_address IS NULL OR os IS NULL
             OR browser IS NULL OR traffic_source IS NULL THEN 'a null in any column except user_id' END
    ], lambda x: x IS NOT NULL) AS violations
  FROM web_events
)
SELECT event_id, received_at, violations, len(violations) = 0 AS ok FROM checked
"""

CART_CONTENTS_CTE = _with(CLEAN_EVENTS_CTE) + f""",
steps AS (
  SELECT session_id, event_id, created_at, event_type, user_id,
         lag(event_type) OVER w AS prev_type, lag({_PRODUCT_ID}) OVER w AS prev_pid
  FROM clean WINDOW w AS (PARTITION BY session_id ORDER BY created_at, event_id)
),
flagged AS (
  SELECT *, CASE WHEN event_type = 'Cart' AND prev_type = 'Product' THEN prev_pid END AS added,
         (event_type = 'Purchase' OR (event_type = 'Cancel' AND coalesce(prev_type, '') = 'Cart'))::INT AS checkout
  FROM steps
),
segmented AS (
  SELECT *, sum(checkout) OVER (PARTITION BY session_id ORDER BY created_at, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - checkout AS segment
  FROM flagged
),
units AS (
  SELECT session_id, segment, list(added ORDER BY created_at, event_id) AS product_ids
  FROM segmented WHERE added IS NOT NULL GROUP BY ALL
),
carts AS (
  SELECT c.session_id, c.event_id, c.event_type AS checkout_type, c.created_at, c.user_id,
         coalesce(u.product_ids, []::BIGINT[]) AS product_ids
  FROM segmented c LEFT JOIN units u USING (session_id, segment)
  WHERE c.checkout = 1
)"""

CART_CONTENTS_SQL = CART_CONTENTS_CTE + """
SELECT session_id, event_id, checkout_type, created_at, user_id, product_ids, len(product_ids)::INT AS units
FROM carts
"""

CHECKOUT_LINES_FROM_EVENTS_SQL = CART_CONTENTS_CTE + ",\n" + VALID_PRODUCTS_CTE.strip() + """,
lines AS (
  SELECT event_id, session_id, checkout_type, user_id, created_at,
         unnest(product_ids) AS product_id, unnest(generate_series(1, len(product_ids))) AS line_no
  FROM carts WHERE len(product_ids) > 0
)
SELECT l.event_id AS order_event_id, l.line_no::INT AS line_no, l.session_id, l.checkout_type, l.user_id,
       l.product_id, p.retail_price AS sale_price, l.created_at
FROM lines l LEFT JOIN valid_products p ON p.id = l.product_id
"""

RESTAMP_EVENT_TIMES_SQL = _with(CLEAN_EVENTS_CTE) + f""",
gaps AS (
  SELECT event_id, session_id, created_at,
         CAST(15 + floor({_uniform(7, 'event_gap', 'event_id')} * 60) AS INT) AS gap,
         min(created_at) OVER (PARTITION BY session_id) AS start
  FROM clean
)
SELECT event_id, session_id,
       start + to_seconds(sum(gap) OVER (PARTITION BY session_id ORDER BY created_at, event_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS new_created_at
FROM gaps
"""

SHIPPING_CTE = _with(CLEAN_EVENTS_CTE, VALID_PRODUCTS_CTE) + """,
lines AS (SELECT DISTINCT * FROM order_lines),
buyers AS (SELECT user_id, arg_min(visitor_id, (created_at, visitor_id)) AS buyer
           FROM clean WHERE user_id IS NOT NULL GROUP BY user_id),
vis AS (SELECT DISTINCT visitor_id, latitude, longitude FROM visitors),
located AS (
  SELECT l.line_id, l.created_at, p.distribution_center_id AS center_id, b.buyer AS buyer_visitor_id,
         radians(c.latitude) AS p1, radians(v.latitude) AS p2,
         radians(v.latitude) - radians(c.latitude) AS dp, radians(v.longitude) - radians(c.longitude) AS dl
  FROM lines l
  LEFT JOIN valid_products p ON p.id = l.product_id
  LEFT JOIN centers c ON c.id = p.distribution_center_id
  LEFT JOIN buyers b ON b.user_id = l.user_id
  LEFT JOIN vis v ON v.visitor_id = b.buyer
),
distance AS (
  SELECT line_id, created_at, center_id, buyer_visitor_id,
         2 * 3958.761 * atan2(sqrt(pow(sin(dp / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)),
                              sqrt(1 - (pow(sin(dp / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)))) AS miles
  FROM located
)"""

SHIPPING_DISTANCE_SQL = SHIPPING_CTE + """
SELECT line_id, center_id, buyer_visitor_id, miles, (3 + floor(miles / 1000))::INT AS transit_days FROM distance
"""

FULFILMENT_CTE = SHIPPING_CTE + f""",
drawn AS (
  SELECT line_id, CAST(created_at AS DATE) AS order_date, center_id, (3 + floor(miles / 1000))::INT AS transit,
         {_uniform(17, 'quick', 'line_id')} < 0.1 AS quick,
         floor({_uniform(17, 'extra_processing', 'line_id')} * 100) AS t,
         {_uniform(17, 'transit_delay', 'line_id')} < 0.6 AS delayed
  FROM distance
),
days AS (
  SELECT line_id, order_date, transit,
    (CASE WHEN quick AND center_id IS NOT NULL THEN 2
          ELSE (CASE WHEN center_id % 2 = 0 THEN 2 WHEN center_id IS NOT NULL THEN 3 END)
               + CASE WHEN t < 63 THEN 0 WHEN t < 85 THEN 1 WHEN t < 95 THEN 2 WHEN t < 98 THEN 3 ELSE 8 END
     END)::INT AS processing_days,
    (CASE WHEN center_id IS NULL THEN NULL WHEN quick AND delayed THEN 4 ELSE 0 END)::INT AS delay_days
  FROM drawn
),
shipped AS (
  SELECT *, order_date + processing_days AS raw_ship FROM days
),
rolled AS (
  SELECT *, CASE isodow(raw_ship) WHEN 6 THEN raw_ship + 2 WHEN 7 THEN raw_ship + 1 ELSE raw_ship END AS ship_date
  FROM shipped
),
dated AS (
  SELECT line_id, order_date, processing_days, delay_days, ship_date,
         CASE isodow(ship_date + transit + delay_days) WHEN 6 THEN ship_date + transit + delay_days + 2
              WHEN 7 THEN ship_date + transit + delay_days + 1 ELSE ship_date + transit + delay_days END AS delivery_date
  FROM rolled
)"""

FULFILMENT_DATES_SQL = FULFILMENT_CTE + """
SELECT line_id, order_date, processing_days, delay_days, ship_date, delivery_date FROM dated
"""

ORDER_STATUS_SQL = FULFILMENT_CTE + f""",
flags AS (
  SELECT line_id, order_id, user_id, sale_price, created_at,
         {_uniform(13, 'order_cancel', 'order_id')} < 0.02 AS cancelled,
         {_uniform(13, 'line_return', 'line_id')} < 0.01 AS drawn
  FROM lines
),
marked AS (SELECT *, bool_or(drawn) OVER (PARTITION BY order_id, product_id) AS any_returned
           FROM flags JOIN (SELECT line_id, product_id FROM lines) USING (line_id)),
statused AS (
  SELECT m.line_id, m.order_id, m.user_id, m.sale_price, m.created_at, d.ship_date, d.delivery_date,
         m.any_returned AND NOT m.cancelled AS returned,
         CASE WHEN m.cancelled THEN 'Cancelled'
              WHEN m.any_returned AND NOT m.cancelled THEN 'Returned'
              WHEN d.ship_date > DATE '2025-12-31' THEN 'Processing'
              WHEN d.delivery_date IS NULL OR d.delivery_date > DATE '2025-12-31' THEN 'Shipped'
              ELSE 'Complete' END AS status
  FROM marked m JOIN dated d USING (line_id)
)
SELECT line_id, order_id, user_id, sale_price, status, created_at,
       CASE WHEN status = 'Returned' THEN created_at END AS returned_at,
       CASE WHEN status IN ('Cancelled', 'Processing') THEN NULL
            WHEN ship_date <= DATE '2025-12-31' THEN ship_date END AS shipped_at,
       CASE WHEN status IN ('Returned', 'Complete') AND delivery_date <= DATE '2025-12-31' THEN delivery_date END
         AS delivered_at
FROM statused
"""

STREAM_DAILY_EVENT_COUNTS_SQL = _with(CLEAN_EVENTS_CTE) + """
SELECT CAST(created_at AS DATE) AS day, event_type, count(*) AS events FROM clean GROUP BY ALL
"""

STREAM_SESSION_SUMMARY_SQL = _with(SESSIONS_CTE) + """
SELECT session_id, visitor_id, event_count, started_at, ended_at, last_page, has_purchase, purchases FROM summary
"""

def _pick(u: str, items: list[tuple[str, int]]) -> str:
    """CASE over cumulative integer bounds of a weight list; zero weights are never picked."""
    items = [(v, w) for v, w in items if w > 0]
    total = sum(w for _, w in items)
    acc, whens = 0, []
    for v, w in items[:-1]:
        acc += w
        whens.append(f"WHEN floor({u} * {total}) < {acc} THEN {v}")
    return f"CASE {' '.join(whens)} ELSE {items[-1][0]} END"


_BROWSERS = ["'Chrome'", "'Safari'", "'IE'", "'Firefox'", "'Other'"]
# Browser weights given OS, age bands with weekday and weekend weights, and traffic sources.
_BROWSER_BY_OS = {"Macintosh": [35, 56, 0, 9, 2], "Windows": [60, 4, 23, 17, 2], "Linux": [68, 0, 0, 28, 4]}
_BANDS = [(12, 13), (14, 15), (16, 17), (18, 35), (36, 40), (41, 45), (46, 50), (51, 55), (56, 60), (61, 65),
          (66, 75), (76, 90), (91, 102)]
_BAND_WEEKDAY = [60, 70, 80, 100, 95, 88, 78, 65, 52, 42, 35, 20, 10]
_BAND_WEEKEND = [60, 70, 80, 93, 100, 78, 65, 55, 49, 45, 30, 20, 10]
_SOURCES = [("'Organic'", 42), ("'Email'", 8), ("'Search'", 20), ("'Facebook'", 12), ("'Display'", 9)]


def _profiles_sql() -> str:
    def u(salt: str) -> str:
        return _uniform(29, salt, "visitor_id")

    def band_idx(weights: list[int]) -> str:
        return _pick(u("age_band"), list(zip([str(i + 1) for i in range(13)], weights)))

    browser = "CASE os " + " ".join(
        f"WHEN '{o}' THEN {_pick(u('browser'), list(zip(_BROWSERS, w)))}" for o, w in _BROWSER_BY_OS.items()) + " END"
    los = "[" + ", ".join(str(lo) for lo, _ in _BANDS) + "]"
    his = "[" + ", ".join(str(hi) for _, hi in _BANDS) + "]"
    return f"""
WITH v AS (SELECT DISTINCT visitor_id, first_seen FROM visitors),
o AS (
  SELECT visitor_id, first_seen,
         {_pick(u('os'), [("'Macintosh'", 48), ("'Windows'", 41), ("'Linux'", 11)])} AS os,
         CASE WHEN isodow(CAST(first_seen AS DATE)) >= 6 THEN {band_idx(_BAND_WEEKEND)}
              ELSE {band_idx(_BAND_WEEKDAY)} END AS band
  FROM v
)
SELECT visitor_id, os, {browser} AS browser,
       CASE WHEN {u('gender')} < CASE os WHEN 'Macintosh' THEN 0.58 WHEN 'Windows' THEN 0.55 ELSE 0.47 END
            THEN 'F' ELSE 'M' END AS gender,
       CAST({los}[band] + floor({u('age')} * ({his}[band] - {los}[band] + 1)) AS INT) AS age,
       {_pick(u('source'), _SOURCES)} AS traffic_source
FROM o
"""


DRAW_VISITOR_PROFILES_SQL = _profiles_sql()

# Landing page weights by traffic source, and first action weights by landing page.
_LANDING = {"Facebook": [("'Brand'", 35), ("'Product'", 65)],
            "Display": [("'Category'", 53), ("'Brand'", 47)],
            "Email": [("'Category'", 20), ("'Brand'", 12), ("'Product'", 68)],
            "Search": [("'Home'", 61), ("'Category'", 7), ("'Brand'", 8), ("'Product'", 24)],
            "Organic": [("'Home'", 75), ("'Category'", 11), ("'Product'", 13)]}
_FIRST_ACTION = {"Home": [("'Category'", 29), ("'Product'", 19), ("'End'", 52)],
                 "Category": [("'Home'", 40), ("'Brand'", 20), ("'End'", 40)],
                 "Brand": [("'Home'", 35), ("'Brand'", 18), ("'End'", 47)],
                 "Product": [("'Home'", 5), ("'Category'", 7), ("'Brand'", 18), ("'Product'", 7), ("'Cart'", 42),
                             ("'End'", 21)]}


def _entry_steps_sql() -> str:
    landing_u, first_u = _uniform(43, "landing", "session_id"), _uniform(43, "first_action", "session_id")
    landing = "CASE traffic_source " + " ".join(
        f"WHEN '{k}' THEN {_pick(landing_u, v)}" for k, v in _LANDING.items()) + " END"
    first = "CASE landing " + " ".join(
        f"WHEN '{k}' THEN {_pick(first_u, v)}" for k, v in _FIRST_ACTION.items()) + " END"
    return _with(CLEAN_EVENTS_CTE) + f""",
sessions AS (
  SELECT session_id, arg_min(traffic_source, (created_at, event_id)) AS traffic_source FROM clean GROUP BY session_id
),
landed AS (SELECT session_id, traffic_source, {landing} AS landing FROM sessions)
SELECT session_id, traffic_source, landing, {first} AS first_action FROM landed
"""


ENTRY_STEPS_SQL = _entry_steps_sql()

# Profit offset (percent) of each category by department.
_OFFSETS = {"Men": {"Accessories": 10, "Active": 8, "Fashion Hoodies & Sweatshirts": -5, "Jeans": -3,
                    "Outerwear & Coats": 6, "Pants": 4, "Shorts": 0, "Sleep & Lounge": 10, "Socks": -10,
                    "Suits & Sport Coats": 10, "Sweaters": 0, "Swim": -10, "Tops & Tees": -6, "Underwear": 3},
            "Women": {"Accessories": 10, "Active": 8, "Blazers & Jackets": 12, "Clothing Sets": -12, "Dresses": 5,
                      "Fashion Hoodies & Sweatshirts": 3, "Intimates": -3, "Jeans": -4, "Jumpsuits & Rompers": -3,
                      "Leggings": -10, "Maternity": 6, "Outerwear & Coats": 5, "Pants & Capris": -3, "Plus": 0,
                      "Shorts": 0, "Skirts": 10, "Sleep & Lounge": -10, "Socks & Hosiery": 10, "Suits": -10,
                      "Sweaters": 5, "Swim": 8, "Tops & Tees": -6}}

FILL_MISSING_COSTS_SQL = _with(VALID_PRODUCTS_CTE) + f""",
k AS (
  SELECT *, CAST(-49 + floor({_uniform(41, 'cost_margin', 'id')} * 100) AS INT) AS k,
         CASE {" ".join(f"WHEN department = '{d}' AND category = '{c}' THEN {o}"
                        for d, cats in _OFFSETS.items() for c, o in cats.items())} END AS offset_pct
  FROM valid_products
)
SELECT id, coalesce(cost, retail_price * (0.5 + k / 1000.0 - offset_pct / 100.0)) AS cost, cost IS NULL AS filled
FROM k
"""

QUERIES = {
    "fill_missing_costs": FILL_MISSING_COSTS_SQL,
    "entry_steps": ENTRY_STEPS_SQL,
    "draw_visitor_profiles": DRAW_VISITOR_PROFILES_SQL,
    "stream_daily_event_counts": STREAM_DAILY_EVENT_COUNTS_SQL,
    "stream_session_summary": STREAM_SESSION_SUMMARY_SQL,
    "order_status": ORDER_STATUS_SQL,
    "shipping_distance": SHIPPING_DISTANCE_SQL,
    "fulfilment_dates": FULFILMENT_DATES_SQL,
    "restamp_event_times": RESTAMP_EVENT_TIMES_SQL,
    "cart_contents": CART_CONTENTS_SQL,
    "checkout_lines_from_events": CHECKOUT_LINES_FROM_EVENTS_SQL,
    "conform_web_events": CONFORM_WEB_EVENTS_SQL,
    "dedupe_web_events": DEDUPE_WEB_EVENTS_SQL,
    "dense_event_ids": DENSE_EVENT_IDS_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "visitor_history": VISITOR_HISTORY_SQL,
    "session_outcomes": SESSION_OUTCOMES_SQL,
    "conversion_funnel": CONVERSION_FUNNEL_SQL,
    "churn_rates_by_outcome": CHURN_RATES_BY_OUTCOME_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "observed_transition_weights": OBSERVED_TRANSITION_WEIGHTS_SQL,
    "session_path_validity": SESSION_PATH_VALIDITY_SQL,
    "top_viewed_products": TOP_VIEWED_PRODUCTS_SQL,
    "monthly_revenue_by_category": MONTHLY_REVENUE_BY_CATEGORY_SQL,
    "expand_receipt_units": EXPAND_RECEIPT_UNITS_SQL,
    "tag_order_calendar": TAG_ORDER_CALENDAR_SQL,
    "load_name_lists": LOAD_NAME_LISTS_SQL,
    "load_locations": LOAD_LOCATIONS_SQL,
    "product_weight_intervals": PRODUCT_WEIGHT_INTERVALS_SQL,
    "inventory_on_hand": INVENTORY_ON_HAND_SQL,
    "key_integrity_report": KEY_INTEGRITY_REPORT_SQL,
    "publish_products": PUBLISH_PRODUCTS_SQL,
    "publish_centers": PUBLISH_CENTERS_SQL,
    "stamp_identity": STAMP_IDENTITY_SQL,
    "sessionize_by_gap": SESSIONIZE_BY_GAP_SQL,
    "daily_arrivals_vs_curve": DAILY_ARRIVALS_VS_CURVE_SQL,
    "flag_reversals": FLAG_REVERSALS_SQL,
}
