"""Reference SQL (DuckDB dialect) for the claims jobs.

CSV lines are split with a left-to-right field pattern (each field preceded
by a comma), independent of the Spark job's look-ahead split.
"""

_ATTACH = """
attach AS (
  SELECT * FROM claim_mails
  WHERE starts_with(attachment_name, 'TPA_Claim_Data') AND ends_with(attachment_name, '.csv') AND content IS NOT NULL
),
lined AS (
  SELECT mail_id, received_at, seen, attachment_name,
    string_split_regex(regexp_replace(content, '\\r?\\n$', ''), '\\r?\\n') AS lines FROM attach
),
fields AS (
  SELECT mail_id, received_at, seen, attachment_name, lines[1] AS header_line,
    unnest(lines[2:]) AS line, unnest(generate_series(1, len(lines) - 1)) AS row_no
  FROM lined
),
split AS (
  SELECT mail_id, received_at, seen, attachment_name, CAST(row_no AS BIGINT) AS row_no,
    list_transform(regexp_extract_all(',' || header_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS hdr,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS vals
  FROM fields
),
parsed AS (
  SELECT mail_id, received_at, seen, attachment_name, row_no, map(hdr, vals) AS record FROM split
),
conformed AS (
  SELECT mail_id, received_at, seen, attachment_name, row_no,
    nullif(record['policy_number'], '') AS policy_number,
    TRY_CAST(nullif(record['months_insured'], '') AS BIGINT) AS months_insured,
    CASE upper(record['has_claims']) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS has_claims,
    TRY_CAST(nullif(record['items_insured'], '') AS BIGINT) AS items_insured,
    nullif(record['claim_reference'], '') AS claim_reference,
    nullif(record['insured_name'], '') AS insured_name,
    nullif(record['policy_start_date'], '') AS policy_start_date,
    nullif(record['date_of_loss'], '') AS date_of_loss,
    nullif(record['date_reported'], '') AS date_reported,
    nullif(record['claim_status'], '') AS claim_status,
    nullif(record['loss_type'], '') AS loss_type,
    TRY_CAST(nullif(record['paid_amount'], '') AS DOUBLE) AS paid_amount,
    TRY_CAST(nullif(record['reserve_amount'], '') AS DOUBLE) AS reserve_amount,
    TRY_CAST(nullif(record['total_incurred'], '') AS DOUBLE) AS total_incurred,
    TRY_CAST(nullif(record['claim_propensity'], '') AS DOUBLE) AS claim_propensity,
    nullif(record['broker_id'], '') AS broker_id
  FROM parsed
)"""

_COLS = """policy_number, months_insured, has_claims, items_insured, claim_reference, insured_name,
  policy_start_date, date_of_loss, date_reported, claim_status, loss_type, paid_amount, reserve_amount,
  total_incurred, claim_propensity, broker_id"""

_INGEST = _ATTACH + f""",
selected AS (
  SELECT * FROM conformed
  WHERE NOT seen AND CAST(received_at AS DATE) BETWEEN DATE '2025-06-30' - 200 AND DATE '2025-06-30'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY policy_number, claim_reference
                               ORDER BY received_at, mail_id, attachment_name, row_no) AS rn
  FROM selected
),
ingested AS (SELECT {_COLS}, DATE '2025-06-30' AS date_loaded FROM ranked WHERE rn = 1)"""

_ENRICH_INGESTED = """,
dim AS (
  SELECT policy_number, months_insured,
    CASE WHEN has_claims = 1 THEN true WHEN has_claims = 0 THEN false END AS has_claims,
    insured_name, policy_start_date, reserve_amount, total_incurred, claim_propensity, broker_id
  FROM policies
),
enriched AS (
  SELECT c.policy_number, coalesce(d.months_insured, c.months_insured) AS months_insured,
    coalesce(d.has_claims, c.has_claims) AS has_claims, c.items_insured, c.claim_reference,
    coalesce(d.insured_name, c.insured_name) AS insured_name,
    coalesce(d.policy_start_date, c.policy_start_date) AS policy_start_date,
    c.date_of_loss, c.date_reported, c.claim_status, c.loss_type, c.paid_amount,
    coalesce(d.reserve_amount, c.reserve_amount) AS reserve_amount,
    coalesce(d.total_incurred, c.total_incurred) AS total_incurred,
    coalesce(d.claim_propensity, c.claim_propensity) AS claim_propensity,
    coalesce(d.broker_id, c.broker_id) AS broker_id, c.date_loaded
  FROM ingested c LEFT JOIN dim d ON c.policy_number = d.policy_number
  WHERE c.claim_reference IS NOT NULL
)"""

_ENRICHED = _INGEST + _ENRICH_INGESTED

SELECT_CLAIM_ATTACHMENTS = """
SELECT mail_id, received_at, attachment_name, content FROM claim_mails
WHERE NOT seen AND CAST(received_at AS DATE) BETWEEN DATE '2025-06-30' - 200 AND DATE '2025-06-30'
  AND starts_with(attachment_name, 'TPA_Claim_Data') AND ends_with(attachment_name, '.csv')"""

PARSE_CLAIM_CSV = "WITH " + _ATTACH + """
SELECT mail_id, attachment_name, row_no, record FROM parsed"""

CONFORM_CLAIM_ROWS = "WITH " + _ATTACH + f"""
SELECT {_COLS}, mail_id, attachment_name, row_no FROM conformed"""

CLAIM_FIELD_QUARANTINE = "WITH " + _ATTACH + """,
cells AS (
  SELECT mail_id, attachment_name, row_no, 'months_insured' AS column_name, record['months_insured'] AS raw_value,
    months_insured IS NULL AS bad FROM conformed p JOIN parsed USING (mail_id, attachment_name, row_no)
  UNION ALL SELECT mail_id, attachment_name, row_no, 'has_claims', record['has_claims'], has_claims IS NULL
    FROM conformed JOIN parsed USING (mail_id, attachment_name, row_no)
  UNION ALL SELECT mail_id, attachment_name, row_no, 'items_insured', record['items_insured'], items_insured IS NULL
    FROM conformed JOIN parsed USING (mail_id, attachment_name, row_no)
  UNION ALL SELECT mail_id, attachment_name, row_no, 'paid_amount', record['paid_amount'], paid_amount IS NULL
    FROM conformed JOIN parsed USING (mail_id, attachment_name, row_no)
  UNION ALL SELECT mail_id, attachment_name, row_no, 'reserve_amount', record['reserve_amount'], reserve_amount IS NULL
    FROM conformed JOIN parsed USING (mail_id, attachment_name, row_no)
  UNION ALL SELECT mail_id, attachment_name, row_no, 'total_incurred', record['total_incurred'], total_incurred IS NULL
    FROM conformed JOIN parsed USING (mail_id, attachment_name, row_no)
  UNION ALL SELECT mail_id, attachment_name, row_no, 'claim_propensity', record['claim_propensity'], claim_propensity IS NULL
    FROM conformed JOIN parsed USING (mail_id, attachment_name, row_no)
)
SELECT mail_id, attachment_name, row_no, column_name, raw_value FROM cells
WHERE bad AND raw_value IS NOT NULL AND raw_value <> ''"""

INGEST_CLAIMS = "WITH " + _INGEST + """
SELECT * FROM ingested"""

ENRICH_CLAIMS = "WITH " + _ENRICHED + """
SELECT * FROM enriched"""

CLAIMS_OPEN = "WITH " + _ENRICHED + """
SELECT * FROM enriched WHERE claim_status = 'Open'"""

CLAIMS_LAST_90_DAYS = "WITH " + _ENRICHED + """,
aged AS (
  SELECT *, CAST(DATE '2025-06-30' - CASE WHEN regexp_full_match(date_reported, '\\d{4}-\\d{2}-\\d{2}')
      THEN TRY_CAST(date_reported AS DATE) END AS INTEGER) AS days_since_reported
  FROM enriched
)
SELECT * FROM aged WHERE days_since_reported <= 90"""

CLAIMS_PAID_OVER_10000 = "WITH " + _ENRICHED + """
SELECT * FROM enriched WHERE paid_amount > 10000"""

CLAIMS_BY_BROKER = "WITH " + _ENRICHED + """
SELECT broker_id, count(*) AS claim_rows,
  count(*) FILTER (WHERE claim_status = 'Open') AS open_claims,
  count(*) FILTER (WHERE claim_status = 'Pending') AS pending_claims,
  count(*) FILTER (WHERE claim_status = 'Closed') AS closed_claims,
  sum(paid_amount) AS paid_total, sum(total_incurred) AS incurred_total
FROM enriched GROUP BY broker_id"""

_HISTORY = _ATTACH + f""",
hranked AS (
  SELECT *, CAST(received_at AS DATE) AS date_loaded,
    row_number() OVER (PARTITION BY CAST(received_at AS DATE), policy_number, claim_reference
                       ORDER BY received_at, mail_id, attachment_name, row_no) AS rn
  FROM conformed
),
history AS (SELECT {_COLS}, date_loaded FROM hranked WHERE rn = 1)"""

CLAIMS_HISTORY_APPEND = "WITH " + _HISTORY + """
SELECT * FROM history"""

UPSERT_CURRENT_CLAIMS = "WITH " + _HISTORY + """,
cur AS (
  SELECT *, row_number() OVER (PARTITION BY policy_number, claim_reference ORDER BY date_loaded DESC) AS rn,
    min(date_loaded) OVER (PARTITION BY policy_number, claim_reference) AS first_loaded
  FROM history WHERE claim_reference IS NOT NULL
)
SELECT policy_number, claim_reference, months_insured, has_claims, items_insured, insured_name,
  policy_start_date, date_of_loss, date_reported, claim_status, loss_type, paid_amount, reserve_amount,
  total_incurred, claim_propensity, broker_id, date_loaded, first_loaded
FROM cur WHERE rn = 1"""

CLAIMS_LAKEHOUSE_EXPORT = "WITH " + _ENRICHED + """
SELECT 'open_pending_claims' AS table_name, count(*) AS row_count FROM enriched WHERE claim_status = 'Open'
UNION ALL
SELECT 'claims_last_90_days', count(*) FROM enriched
WHERE CAST(DATE '2025-06-30' - CASE WHEN regexp_full_match(date_reported, '\\d{4}-\\d{2}-\\d{2}')
      THEN TRY_CAST(date_reported AS DATE) END AS INTEGER) <= 90
UNION ALL
SELECT 'paid_amount_greater_10000', count(*) FROM enriched WHERE paid_amount > 10000"""

# The open subset when the enriched claims are built from the whole history
# (every date's batch) instead of one ingest batch.
CLAIMS_OPEN_OVER_HISTORY = "WITH " + _HISTORY + """,
ingested AS (SELECT * FROM history)""" + _ENRICH_INGESTED + """
SELECT * FROM enriched WHERE claim_status = 'Open'"""

_CHANGE_FIELDS = ["months_insured", "has_claims", "items_insured", "insured_name", "policy_start_date",
                  "date_of_loss", "date_reported", "claim_status", "loss_type", "paid_amount", "reserve_amount",
                  "total_incurred", "claim_propensity", "broker_id"]

CLAIM_HISTORY_CHANGES = "WITH " + _HISTORY + """,
ordered AS (
  SELECT *, lag(date_loaded) OVER w AS previous_loaded,
    """ + ", ".join(f"lag({c}) OVER w AS old_{c}" for c in _CHANGE_FIELDS) + """
  FROM history WHERE claim_reference IS NOT NULL
  WINDOW w AS (PARTITION BY policy_number, claim_reference ORDER BY date_loaded)
)
""" + "\nUNION ALL\n".join(
    f"SELECT policy_number, claim_reference, date_loaded, previous_loaded, '{c}' AS column_name, "
    f"CAST(old_{c} AS VARCHAR) AS old_value, CAST({c} AS VARCHAR) AS new_value FROM ordered "
    f"WHERE previous_loaded IS NOT NULL AND old_{c} IS DISTINCT FROM {c}"
    for c in _CHANGE_FIELDS)
