"""Reference SQL (DuckDB dialect) for the claim reports."""

from tablepipes.plans.claims_sql import CLAIM_FIELD_QUARANTINE, CONFORM_CLAIM_ROWS, PARSE_CLAIM_CSV, UPSERT_CURRENT_CLAIMS

CLAIMS_LOSS_TRIANGLE = f"""
WITH dated AS (
  SELECT CASE WHEN regexp_full_match(date_of_loss, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(date_of_loss AS DATE) END AS loss,
    CASE WHEN regexp_full_match(date_reported, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(date_reported AS DATE) END AS reported,
    coalesce(total_incurred, 0) AS incurred
  FROM ({UPSERT_CURRENT_CLAIMS})
),
lagged AS (
  SELECT CAST(date_trunc('month', loss) AS DATE) AS loss_month,
    CAST(date_diff('month', date_trunc('month', loss), date_trunc('month', reported)) AS INTEGER) AS lag_months, incurred
  FROM dated WHERE loss IS NOT NULL AND reported IS NOT NULL
),
cells AS (SELECT DISTINCT loss_month, lag_months FROM lagged)
SELECT c.loss_month, c.lag_months, count(*) FILTER (WHERE l.lag_months = c.lag_months) AS claims,
  sum(l.incurred) FILTER (WHERE l.lag_months = c.lag_months) AS incurred,
  count(*) AS cumulative_claims, sum(l.incurred) AS cumulative_incurred
FROM cells c JOIN lagged l ON l.loss_month = c.loss_month AND l.lag_months <= c.lag_months GROUP BY 1, 2"""

CLAIM_POLICY_MISMATCHES = f"""
SELECT DISTINCT c.policy_number, c.claim_reference, c.insured_name, p.insured_name AS insured_name_policy,
  c.months_insured, p.months_insured AS months_insured_policy,
  c.policy_start_date, p.policy_start_date AS policy_start_date_policy, c.broker_id, p.broker_id AS broker_id_policy
FROM ({UPSERT_CURRENT_CLAIMS}) c JOIN policies p ON p.policy_number = c.policy_number
WHERE c.insured_name <> p.insured_name OR c.months_insured <> p.months_insured
  OR c.policy_start_date <> p.policy_start_date OR c.broker_id <> p.broker_id"""

CLAIM_LINEAGE = f"""
WITH mails AS (SELECT DISTINCT mail_id, attachment_name, sender, received_at FROM claim_mails),
lines AS (
  SELECT c.policy_number, c.claim_reference, c.mail_id, c.attachment_name, c.row_no, m.sender, m.received_at
  FROM ({CONFORM_CLAIM_ROWS}) c JOIN mails m USING (mail_id, attachment_name) WHERE claim_reference IS NOT NULL
)
SELECT *, count(*) OVER same_key AS times_received, min(received_at) OVER same_key AS first_received_at FROM lines
WINDOW same_key AS (PARTITION BY policy_number, claim_reference)
QUALIFY row_number() OVER (PARTITION BY policy_number, claim_reference
  ORDER BY CAST(received_at AS DATE) DESC, received_at, mail_id, attachment_name, row_no) = 1"""

CLAIM_SENDER_SCORECARD = f"""
WITH files AS (
  SELECT *, row_number() OVER (PARTITION BY content ORDER BY received_at, mail_id, attachment_name) > 1 AS resent
  FROM claim_mails
  WHERE starts_with(attachment_name, 'TPA_Claim_Data') AND ends_with(attachment_name, '.csv') AND content IS NOT NULL
),
headers AS (
  SELECT sender, resent, list_sort(string_split(string_split_regex(content, '\\r?\\n')[1], ',')) AS names FROM files
),
per_file AS (
  SELECT sender, count(*) AS claim_files, count(*) FILTER (WHERE resent) AS resent_files,
    count(*) FILTER (WHERE names <> list_sort(['policy_number', 'months_insured', 'has_claims', 'items_insured',
      'claim_reference', 'insured_name', 'policy_start_date', 'date_of_loss', 'date_reported', 'claim_status',
      'loss_type', 'paid_amount', 'reserve_amount', 'total_incurred', 'claim_propensity', 'broker_id'])) AS drifted_files
  FROM headers GROUP BY sender
),
data AS (SELECT sender, count(*) AS n FROM ({PARSE_CLAIM_CSV}) JOIN files USING (mail_id, attachment_name) GROUP BY sender),
bad AS (SELECT sender, count(*) AS n FROM ({CLAIM_FIELD_QUARANTINE}) JOIN files USING (mail_id, attachment_name) GROUP BY sender)
SELECT m.sender, count(DISTINCT m.mail_id) AS mails, coalesce(any_value(claim_files), 0) AS claim_files,
  coalesce(any_value(resent_files), 0) AS resent_files, coalesce(any_value(drifted_files), 0) AS drifted_files,
  coalesce(any_value(data.n), 0) AS data_lines, coalesce(any_value(bad.n), 0) AS rejected_fields,
  max(m.received_at) AS last_received_at
FROM claim_mails m LEFT JOIN per_file USING (sender) LEFT JOIN data USING (sender) LEFT JOIN bad USING (sender)
GROUP BY m.sender"""
