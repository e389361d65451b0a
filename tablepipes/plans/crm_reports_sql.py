"""Reference SQL (DuckDB dialect) for the CRM report snapshot jobs."""

LEAD_STATUS_COUNT_DELTA = """
WITH s AS (SELECT max(snapshot_no) AS snap FROM report_snapshots),
now AS (
  SELECT STATUS, count(STATUS) AS c FROM report_snapshots, s WHERE snapshot_no = snap GROUP BY STATUS
),
prev AS (
  SELECT STATUS, count(STATUS) AS c FROM report_snapshots, s WHERE snapshot_no = snap - 1 GROUP BY STATUS
),
has_prev AS (SELECT count(*) > 0 AS e FROM report_snapshots, s WHERE snapshot_no = snap - 1)
SELECT now.STATUS, now.c AS STATUS_COUNT,
  CASE WHEN now.STATUS IS NULL THEN NULL
       WHEN NOT (SELECT e FROM has_prev) THEN 0
       ELSE now.c - prev.c END AS DELTA
FROM now LEFT JOIN prev ON now.STATUS = prev.STATUS"""

STATUS_COUNTS_BY_SNAPSHOT = """
WITH snaps AS (SELECT DISTINCT snapshot_no FROM report_snapshots),
pairs AS (
  SELECT DISTINCT k.snapshot_no, r.STATUS FROM snaps k JOIN report_snapshots r
    ON r.snapshot_no = k.snapshot_no OR r.snapshot_no = k.snapshot_no - 1
),
counted AS (
  SELECT p.snapshot_no, p.STATUS,
    (SELECT count(*) FROM report_snapshots r WHERE r.snapshot_no = p.snapshot_no
       AND r.STATUS IS NOT DISTINCT FROM p.STATUS) AS lead_count,
    (SELECT count(*) FROM report_snapshots r WHERE r.snapshot_no = p.snapshot_no - 1
       AND r.STATUS IS NOT DISTINCT FROM p.STATUS) AS previous_count
  FROM pairs p
)
SELECT snapshot_no, STATUS, lead_count, previous_count, lead_count - previous_count AS delta
FROM counted"""

LEAD_STATUS_TRANSITIONS = """
SELECT b.snapshot_no, a.STATUS AS from_status, b.STATUS AS to_status, count(DISTINCT b.ID) AS leads
FROM report_snapshots a JOIN report_snapshots b ON b.ID = a.ID AND b.snapshot_no = a.snapshot_no + 1
WHERE a.STATUS IS DISTINCT FROM b.STATUS
GROUP BY ALL"""

LEAD_STATUS_AGING = """
WITH RECURSIVE snaps AS (
  SELECT snapshot_no, max(taken_at) AS taken_at, row_number() OVER (ORDER BY snapshot_no DESC) AS age
  FROM report_snapshots GROUP BY snapshot_no
),
runs AS (
  SELECT r.ID, r.COMPANY, r.LEAD_SOURCE, r.STATUS, s.taken_at AS status_since, s.age
  FROM report_snapshots r JOIN snaps s USING (snapshot_no) WHERE s.age = 1
  UNION ALL
  SELECT runs.ID, runs.COMPANY, runs.LEAD_SOURCE, runs.STATUS, s.taken_at, s.age
  FROM runs JOIN snaps s ON s.age = runs.age + 1 JOIN report_snapshots r ON r.snapshot_no = s.snapshot_no
    AND r.ID = runs.ID AND r.STATUS IS NOT DISTINCT FROM runs.STATUS
)
SELECT ID, COMPANY, LEAD_SOURCE, STATUS, min(status_since) AS status_since, count(*) AS snapshots_in_status,
  date_sub('day', min(status_since), (SELECT max(taken_at) FROM snaps WHERE age = 1)) AS days_in_status
FROM runs GROUP BY ID, COMPANY, LEAD_SOURCE, STATUS"""
