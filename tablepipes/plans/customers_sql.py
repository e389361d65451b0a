"""Reference SQL (DuckDB dialect) for the customer change-capture jobs."""

_STEPS = """
steps AS (SELECT DISTINCT snapshot_no AS k, taken_at AS t FROM customer_snapshots),
n AS (SELECT s.k, s.t, c.* FROM steps s JOIN customer_snapshots c ON c.snapshot_no = s.k),
o AS (SELECT s.k, s.t, c.* FROM steps s JOIN customer_snapshots c ON c.snapshot_no = s.k - 1),
pairs AS (
  SELECT coalesce(n.k, o.k) AS k, coalesce(n.t, o.t) AS t, coalesce(n.SEQ, o.SEQ) AS SEQ,
    n.SEQ IS NOT NULL AS in_new, o.SEQ IS NOT NULL AS in_old,
    o.FIRST AS o_first, o.LAST AS o_last, o.AGE AS o_age, o.STATE AS o_state, o.ZIP AS o_zip,
    n.FIRST AS n_first, n.LAST AS n_last, n.AGE AS n_age, n.STATE AS n_state, n.ZIP AS n_zip
  FROM n FULL OUTER JOIN o ON n.k = o.k AND n.SEQ = o.SEQ
),
ops AS (
  SELECT *, CASE WHEN NOT in_new THEN 'DELETE' WHEN NOT in_old THEN 'INSERT'
    WHEN o_first IS DISTINCT FROM n_first OR o_last IS DISTINCT FROM n_last OR o_age IS DISTINCT FROM n_age
      OR o_state IS DISTINCT FROM n_state OR o_zip IS DISTINCT FROM n_zip THEN 'UPDATE' END AS op
  FROM pairs
),
log AS (
  SELECT SEQ,
    CASE WHEN op = 'DELETE' THEN o_first ELSE n_first END AS FIRST,
    CASE WHEN op = 'DELETE' THEN o_last ELSE n_last END AS LAST,
    CASE WHEN op = 'DELETE' THEN o_age ELSE n_age END AS AGE,
    CASE WHEN op = 'DELETE' THEN o_state ELSE n_state END AS STATE,
    CASE WHEN op = 'DELETE' THEN o_zip ELSE n_zip END AS ZIP,
    op AS OPERATION, t AS DATA_CHANGE_DATETIME, k
  FROM ops WHERE op IS NOT NULL
)"""

CUSTOMER_CDC_LOG = "WITH " + _STEPS + """
SELECT SEQ, FIRST, LAST, AGE, STATE, ZIP, OPERATION, DATA_CHANGE_DATETIME FROM log"""

SNAPSHOT_DIFF = """
WITH o AS (SELECT * FROM customer_snapshots WHERE snapshot_no = 2),
n AS (SELECT * FROM customer_snapshots WHERE snapshot_no = 3),
p AS (
  SELECT coalesce(n.SEQ, o.SEQ) AS SEQ, n.SEQ IS NOT NULL AS in_new, o.SEQ IS NOT NULL AS in_old, o, n
  FROM o FULL OUTER JOIN n ON o.SEQ = n.SEQ
),
ops AS (
  SELECT *, CASE WHEN NOT in_new THEN 'DELETE' WHEN NOT in_old THEN 'INSERT'
    WHEN (o).FIRST IS DISTINCT FROM (n).FIRST OR (o).LAST IS DISTINCT FROM (n).LAST
      OR (o).AGE IS DISTINCT FROM (n).AGE OR (o).STATE IS DISTINCT FROM (n).STATE
      OR (o).ZIP IS DISTINCT FROM (n).ZIP THEN 'UPDATE' END AS op
  FROM p
)
SELECT SEQ,
  CASE WHEN op = 'DELETE' THEN (o).FIRST ELSE (n).FIRST END AS FIRST,
  CASE WHEN op = 'DELETE' THEN (o).LAST ELSE (n).LAST END AS LAST,
  CASE WHEN op = 'DELETE' THEN (o).AGE ELSE (n).AGE END AS AGE,
  CASE WHEN op = 'DELETE' THEN (o).STATE ELSE (n).STATE END AS STATE,
  CASE WHEN op = 'DELETE' THEN (o).ZIP ELSE (n).ZIP END AS ZIP,
  op AS OPERATION, (SELECT max(taken_at) FROM n) AS DATA_CHANGE_DATETIME
FROM ops WHERE op IS NOT NULL"""

SELECT_CUSTOMER_SNAPSHOT = """
SELECT SEQ, FIRST, LAST, AGE, STATE, ZIP FROM customer_snapshots
WHERE snapshot_no = (SELECT snapshot_no FROM (SELECT DISTINCT snapshot_no FROM customer_snapshots)
                     ORDER BY snapshot_no DESC LIMIT 1 OFFSET 1)"""

CHANGED_COLUMNS = "WITH " + _STEPS + """,
cells AS (
  SELECT SEQ, k AS snapshot_no, 'FIRST' AS column_name, o_first AS old_value, n_first AS new_value FROM ops WHERE op = 'UPDATE'
  UNION ALL SELECT SEQ, k, 'LAST', o_last, n_last FROM ops WHERE op = 'UPDATE'
  UNION ALL SELECT SEQ, k, 'AGE', CAST(o_age AS VARCHAR), CAST(n_age AS VARCHAR) FROM ops WHERE op = 'UPDATE'
  UNION ALL SELECT SEQ, k, 'STATE', o_state, n_state FROM ops WHERE op = 'UPDATE'
  UNION ALL SELECT SEQ, k, 'ZIP', o_zip, n_zip FROM ops WHERE op = 'UPDATE'
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value"""

CUSTOMER_VERSION_HISTORY = "WITH " + _STEPS + """,
v AS (
  SELECT *, lead(DATA_CHANGE_DATETIME) OVER (PARTITION BY SEQ ORDER BY DATA_CHANGE_DATETIME) AS valid_to FROM log
)
SELECT SEQ, FIRST, LAST, AGE, STATE, ZIP, DATA_CHANGE_DATETIME AS valid_from, valid_to,
  valid_to IS NULL AS is_current
FROM v WHERE OPERATION <> 'DELETE'"""

REBUILD_SNAPSHOT_FROM_LOG = """
SELECT SEQ, FIRST, LAST, AGE, STATE, ZIP FROM customer_snapshots WHERE snapshot_no = 4"""

SNAPSHOT_COUNT_RECONCILIATION = """
WITH c AS (SELECT snapshot_no, count(*) AS row_count FROM customer_snapshots GROUP BY 1)
SELECT c.snapshot_no, c.row_count, p.row_count AS previous_count, c.row_count - p.row_count AS difference
FROM c LEFT JOIN c p ON p.snapshot_no = c.snapshot_no - 1"""

MERGE_CUSTOMER_CHANGES = "WITH " + _STEPS + """,
last_upsert AS (
  SELECT SEQ, max(DATA_CHANGE_DATETIME) AS last_changed FROM log WHERE OPERATION <> 'DELETE' GROUP BY SEQ
)
SELECT s.SEQ, s.FIRST, s.LAST, s.AGE, s.STATE, s.ZIP, u.last_changed
FROM customer_snapshots s JOIN last_upsert u USING (SEQ)
WHERE s.snapshot_no = (SELECT max(snapshot_no) FROM customer_snapshots)"""
