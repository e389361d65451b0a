"""Reference SQL (DuckDB dialect) for the visitor reports."""

from tablepipes.plans.clickstream_sql import NORMALIZE_EVENT_LOGS, PARSE_LOG_LINES, SESSIONIZE_EVENTS

USER_RETENTION_COHORTS = f"""
WITH visits AS (
  SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS day FROM ({NORMALIZE_EVENT_LOGS}) WHERE timestamp IS NOT NULL
),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM visits GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, any_value(cohort_users) AS cohort_users,
  count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM visits JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY 1, 2"""

_EVENTS = f"""
events AS (
  SELECT s.*, p.product_id, p.path, p.currency, p.total_amount
  FROM ({SESSIONIZE_EVENTS}) s JOIN ({PARSE_LOG_LINES}) p USING (log_file, line_no)
)"""

PRODUCT_RECOMMENDATIONS = f"""
WITH {_EVENTS},
added AS (SELECT DISTINCT session, product_id FROM events WHERE user_action = 'cart_add' AND product_id IS NOT NULL),
pairs AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, count(*) AS sessions_together
  FROM added a JOIN added b ON a.session = b.session AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT product_id,
  CAST(row_number() OVER (PARTITION BY product_id ORDER BY sessions_together DESC, recommended_product_id) AS INTEGER)
    AS rank,
  recommended_product_id, sessions_together,
  sessions_together / (SELECT count(*) FROM added a WHERE a.product_id = pairs.product_id) AS share
FROM pairs QUALIFY rank <= 5"""

PURCHASE_ATTRIBUTION = f"""
WITH {_EVENTS},
purchases AS (
  SELECT * FROM events WHERE user_action = 'purchase'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_file, line_no) = 1
),
touches AS (
  SELECT p.event_id, w.timestamp, w.event_id AS touch, string_split(w.path, '?')[1] AS page
  FROM purchases p JOIN events w ON w.session = p.session AND w.user_action = 'web' AND w.timestamp <= p.timestamp
),
first_touches AS (
  SELECT event_id, page FROM touches
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY timestamp, touch) = 1
),
last_touches AS (
  SELECT event_id, page FROM touches
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY timestamp DESC, touch) = 1
),
credits AS (
  SELECT f.page, currency, 1 AS firsts, total_amount AS first_amount, 0 AS lasts, 0.0 AS last_amount
  FROM purchases LEFT JOIN first_touches f USING (event_id)
  UNION ALL
  SELECT l.page, currency, 0, 0.0, 1, total_amount FROM purchases LEFT JOIN last_touches l USING (event_id)
)
SELECT page, currency, CAST(sum(firsts) AS BIGINT) AS first_touch_purchases, sum(first_amount) AS first_touch_revenue,
  CAST(sum(lasts) AS BIGINT) AS last_touch_purchases, sum(last_amount) AS last_touch_revenue
FROM credits GROUP BY page, currency"""
