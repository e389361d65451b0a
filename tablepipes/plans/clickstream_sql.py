"""Reference SQL (DuckDB dialect) stating what each clickstream job returns.

Each constant reads the landed tables as views named after them.  The SQL is
written independently of the Spark jobs (one global window, plain
``count(DISTINCT ...)``) so that tests can compare the two.
"""

_TS = r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2}))"
_UUID = r"([0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12})"
_W = r"([A-Za-z0-9_]+)"
_HEAD = _TS + " event_id=" + _UUID + " type=" + _W + " user_id=" + _W + " "
WEB_LINE = _HEAD + r'path=(/\S*) referrer=(/\S*) user_agent="([^"]*)"'
CART_LINE = _HEAD + "cart_id=" + _W + " action=" + _W + r" product_id=(-?\d+) quantity=(-?\d+) price=(-?\d+(?:\.\d+)?)"
PURCHASE_LINE = (_HEAD + "cart_id=" + _W + " order_id=" + _W + r" total=(-?\d+(?:\.\d+)?) currency=" + _W
                 + " payment_method=" + _W)

_SCANNED = """
scanned AS (
  SELECT log_file, line_no, modified_at, message,
    CASE WHEN starts_with(regexp_extract(log_file, '[^/]*$'), 'web_activity.log') THEN 'web'
         WHEN starts_with(regexp_extract(log_file, '[^/]*$'), 'cart_activity.log') THEN 'cart'
         WHEN starts_with(regexp_extract(log_file, '[^/]*$'), 'purchase_activity.log') THEN 'purchase' END AS stream
  FROM log_lines
)"""

_PARSED = _SCANNED + f""",
matched AS (
  SELECT *,
    CASE stream WHEN 'web' THEN regexp_full_match(message, '{WEB_LINE}')
                WHEN 'cart' THEN regexp_full_match(message, '{CART_LINE}')
                ELSE regexp_full_match(message, '{PURCHASE_LINE}') END AS ok,
    CASE stream WHEN 'web' THEN '{WEB_LINE}' WHEN 'cart' THEN '{CART_LINE}' ELSE '{PURCHASE_LINE}' END AS pat
  FROM scanned WHERE stream IS NOT NULL
),
parsed AS (
  SELECT log_file, line_no, stream, message, modified_at, ok,
    CASE WHEN ok THEN regexp_extract(message, '^' || pat || '$', 1) END AS timestamp,
    CASE WHEN ok THEN regexp_extract(message, '^' || pat || '$', 2) END AS event_id,
    CASE WHEN ok THEN regexp_extract(message, '^' || pat || '$', 3) END AS event_type,
    CASE WHEN ok THEN regexp_extract(message, '^' || pat || '$', 4) END AS user_id,
    CASE WHEN ok AND stream = 'web' THEN regexp_extract(message, '^' || pat || '$', 5) END AS path,
    CASE WHEN ok AND stream = 'web' THEN regexp_extract(message, '^' || pat || '$', 6) END AS referrer,
    CASE WHEN ok AND stream = 'web' THEN regexp_extract(message, '^' || pat || '$', 7) END AS user_agent,
    CASE WHEN ok AND stream IN ('cart', 'purchase') THEN regexp_extract(message, '^' || pat || '$', 5) END AS cart_id,
    CASE WHEN ok AND stream = 'cart' THEN regexp_extract(message, '^' || pat || '$', 6) END AS cart_action,
    CASE WHEN ok AND stream = 'cart' THEN TRY_CAST(regexp_extract(message, '^' || pat || '$', 7) AS INTEGER) END AS product_id,
    CASE WHEN ok AND stream = 'cart' THEN TRY_CAST(regexp_extract(message, '^' || pat || '$', 8) AS INTEGER) END AS quantity,
    CASE WHEN ok AND stream = 'cart' THEN TRY_CAST(regexp_extract(message, '^' || pat || '$', 9) AS DOUBLE) END AS price,
    CASE WHEN ok AND stream = 'purchase' THEN regexp_extract(message, '^' || pat || '$', 6) END AS order_id,
    CASE WHEN ok AND stream = 'purchase' THEN TRY_CAST(regexp_extract(message, '^' || pat || '$', 7) AS DOUBLE) END AS total_amount,
    CASE WHEN ok AND stream = 'purchase' THEN regexp_extract(message, '^' || pat || '$', 8) END AS currency,
    CASE WHEN ok AND stream = 'purchase' THEN regexp_extract(message, '^' || pat || '$', 9) END AS payment_method
  FROM matched
)"""

_TIMELINE = _PARSED + """,
timeline AS (
  SELECT log_file, line_no, message, modified_at,
    timezone('UTC', CAST(timestamp AS TIMESTAMPTZ)) AS timestamp,
    event_id, user_id,
    CASE WHEN stream = 'cart' THEN event_type || '_' || cart_action ELSE event_type END AS user_action,
    strftime(timezone('UTC', CAST(timestamp AS TIMESTAMPTZ)), '%Y-%m-%d %H:%M') AS time_pretty
  FROM parsed WHERE ok
)"""

_SESSIONIZED = _TIMELINE + """,
gaps AS (
  SELECT *, date_sub('minute', lag(timestamp) OVER w, timestamp) AS timediff
  FROM timeline WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, event_id, log_file, line_no)
),
opened AS (
  SELECT *, CASE WHEN timediff IS NULL OR (timediff > 30 AND user_action <> 'purchase') THEN 1 ELSE 0 END AS opens
  FROM gaps
),
seqd AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY timestamp, event_id, log_file, line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_seq
  FROM opened
),
sessionized AS (
  SELECT log_file, line_no, user_id, event_id, timestamp, user_action, timediff,
    CAST(session_seq AS BIGINT) AS session_seq,
    CAST(dense_rank() OVER (ORDER BY user_id, session_seq) AS BIGINT) AS session
  FROM seqd
)"""


SCAN_LOG_STREAMS = "WITH " + _SCANNED + """
SELECT stream, log_file, line_no, message FROM scanned WHERE stream IS NOT NULL"""

LOG_LINES_MODIFIED_AFTER = """
SELECT log_file, line_no, modified_at, message FROM log_lines
WHERE modified_at > TIMESTAMP '2025-03-10 00:00:00'"""

PARSE_LOG_LINES = "WITH " + _PARSED + """
SELECT log_file, line_no, stream, message, timestamp, event_id, event_type, user_id, path, referrer,
  user_agent, cart_id, cart_action, product_id, quantity, price, order_id, total_amount, currency, payment_method
FROM parsed"""

QUARANTINE_MALFORMED_LOG_LINES = "WITH " + _PARSED + """
SELECT stream, log_file, line_no, message FROM parsed WHERE NOT ok"""

NORMALIZE_EVENT_LOGS = "WITH " + _TIMELINE + """
SELECT log_file, line_no, message, timestamp, event_id, user_id, user_action, time_pretty FROM timeline"""

SESSIONIZE_EVENTS = "WITH " + _SESSIONIZED + """
SELECT * FROM sessionized"""

SESSION_METRICS = "WITH " + _SESSIONIZED + """,
agg AS (
  SELECT session, user_id,
    count(*) FILTER (WHERE user_action = 'web') AS count_of_web_activities,
    count(*) AS count_of_total_activities,
    count(*) FILTER (WHERE starts_with(user_action, 'cart')) AS count_of_cart_activities,
    count(*) FILTER (WHERE starts_with(user_action, 'purchase')) AS count_of_purchase_activities,
    min(timestamp) AS t0, max(timestamp) AS t1,
    min(timestamp) FILTER (WHERE starts_with(user_action, 'purchase')) AS tp
  FROM sessionized GROUP BY session, user_id
)
SELECT session, user_id, count_of_web_activities, count_of_total_activities, count_of_cart_activities,
  count_of_purchase_activities,
  CAST((epoch_us(tp) - epoch_us(t0)) // 60000000 AS VARCHAR) || 'm ' ||
    CAST(((epoch_us(tp) - epoch_us(t0)) % 60000000) // 1000000 AS VARCHAR) || 's' AS time_to_purchase,
  CAST((epoch_us(t1) - epoch_us(t0)) // 60000000 AS VARCHAR) || 'm ' ||
    CAST(((epoch_us(t1) - epoch_us(t0)) % 60000000) // 1000000 AS VARCHAR) || 's' AS total_session_time
FROM agg"""

CART_ABANDONMENT = "WITH " + _SESSIONIZED + """
SELECT session, user_id, min(timestamp) AS session_start,
  count(*) FILTER (WHERE user_action = 'cart_add') AS cart_adds,
  count(*) FILTER (WHERE user_action = 'cart_remove') AS cart_removes
FROM sessionized GROUP BY session, user_id
HAVING count(*) FILTER (WHERE user_action = 'cart_add') > 0
   AND count(*) FILTER (WHERE user_action = 'purchase') = 0"""

USER_ACTIVITY_SUMMARY = "WITH " + _SESSIONIZED + """
SELECT user_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS events,
  count(DISTINCT event_id) AS distinct_events, max(session_seq) AS sessions,
  count(DISTINCT event_id) FILTER (WHERE user_action = 'purchase') AS purchases
FROM sessionized GROUP BY user_id"""

DAILY_ACTIVITY_FUNNEL = "WITH " + _TIMELINE + """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS events, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (WHERE user_action = 'web') AS web_users,
  count(DISTINCT user_id) FILTER (WHERE user_action = 'cart_add') AS cart_users,
  count(DISTINCT user_id) FILTER (WHERE user_action = 'purchase') AS purchase_users,
  count(DISTINCT event_id) FILTER (WHERE user_action = 'purchase') AS purchases
FROM timeline WHERE timestamp IS NOT NULL GROUP BY 1"""

PURCHASE_REVENUE_DAILY = "WITH " + _TIMELINE + """,
purchases AS (
  SELECT p.event_id, arg_min(t.timestamp, (p.log_file, p.line_no)) AS ts,
    arg_min(p.user_id, (p.log_file, p.line_no)) AS user_id,
    arg_min(p.currency, (p.log_file, p.line_no)) AS currency,
    arg_min(p.total_amount, (p.log_file, p.line_no)) AS total_amount
  FROM parsed p JOIN timeline t USING (log_file, line_no)
  WHERE p.ok AND p.stream = 'purchase' GROUP BY p.event_id
)
SELECT CAST(ts AS DATE) AS day, currency, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
  sum(total_amount) AS revenue
FROM purchases GROUP BY 1, 2"""

DUPLICATE_EVENT_LINES = "WITH " + _PARSED + """
SELECT event_id, count(*) AS line_count, count(DISTINCT log_file) AS file_count,
  min(message) = max(message) AS same_message
FROM parsed WHERE ok GROUP BY event_id HAVING count(*) >= 2"""

LATE_LOG_LINES = "WITH " + _TIMELINE + """,
keyed AS (
  SELECT *, split_part(log_file, '/', 1) AS host,
    CASE WHEN starts_with(regexp_extract(log_file, '[^/]*$'), 'web_activity.log') THEN 'web'
         WHEN starts_with(regexp_extract(log_file, '[^/]*$'), 'cart_activity.log') THEN 'cart'
         ELSE 'purchase' END AS stream
  FROM timeline
),
file_newest AS (
  SELECT host, stream, modified_at, max(timestamp) AS newest FROM keyed GROUP BY ALL
),
priors AS (
  SELECT a.host, a.stream, a.modified_at, max(b.newest) AS prior_max
  FROM (SELECT DISTINCT host, stream, modified_at FROM keyed) a
  JOIN file_newest b ON a.host = b.host AND a.stream = b.stream AND b.modified_at < a.modified_at
  GROUP BY ALL
)
SELECT k.log_file, k.line_no, k.event_id, k.user_id, k.timestamp, p.prior_max,
  CAST(date_sub('second', k.timestamp, p.prior_max) AS BIGINT) AS delay_seconds
FROM keyed k JOIN priors p USING (host, stream, modified_at)
WHERE k.timestamp < p.prior_max"""

APPROX_DAILY_DISTINCT_USERS = "WITH " + _TIMELINE + """
SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT user_id) AS approx_users FROM timeline GROUP BY 1"""

APPEND_EVENT_HISTORY = "WITH " + _TIMELINE + """
SELECT log_file, line_no, message, timestamp, event_id, user_id, user_action, time_pretty,
  modified_at AS batch_time
FROM timeline"""

SESSION_WAREHOUSE_EXPORT = SESSION_METRICS

# One row per user session, numbered per user: the shape kept current by the
# streaming re-sessionization.
USER_SESSIONS = "WITH " + _SESSIONIZED + """
SELECT user_id, session_seq, min(timestamp) AS session_start, max(timestamp) AS session_end,
  count(*) AS event_count, bool_or(user_action = 'purchase') AS has_purchase
FROM sessionized GROUP BY user_id, session_seq"""

SESSION_FUNNEL_CONVERSION = "WITH " + _SESSIONIZED + """,
flags AS (
  SELECT user_id, session_seq, min(timestamp) AS start, bool_or(user_action = 'web') AS web,
    bool_or(user_action = 'cart_add') AS cart, bool_or(user_action = 'purchase') AS bought
  FROM sessionized GROUP BY user_id, session_seq
)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions, count(*) FILTER (WHERE web) AS browsing_sessions,
  count(*) FILTER (WHERE cart) AS cart_sessions, count(*) FILTER (WHERE bought) AS purchase_sessions,
  (count(*) FILTER (WHERE cart AND bought)) / nullif(count(*) FILTER (WHERE cart), 0) AS cart_to_purchase
FROM flags GROUP BY 1"""
