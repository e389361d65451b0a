"""Reference SQL (DuckDB dialect) for the follow-up list."""


def _key(column: str) -> str:
    return f"nullif(lower(trim({column}, ' \t\r\n')), '')"


BOOTH_FOLLOW_UP_LIST = f"""
WITH visitors AS (
  SELECT {_key('email')} AS email_key, full_name, company, job_title, wants_demo FROM booth_visitors
  WHERE email_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_key('email')} ORDER BY try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S')
    DESC NULLS LAST, full_name NULLS LAST, company NULLS LAST, job_title NULLS LAST, wants_demo NULLS LAST) = 1
)
SELECT v.*,
  (SELECT count(*) FROM report_snapshots r WHERE r.snapshot_no = (SELECT max(snapshot_no) FROM report_snapshots)
     AND {_key('r.COMPANY')} = {_key('v.company')}) AS crm_leads,
  (SELECT count(*) FROM leads l WHERE {_key('l.COMPANY_NAME')} = {_key('v.company')}) AS lead_rows,
  (SELECT max(DEAL_VALUE) FROM leads l WHERE {_key('l.COMPANY_NAME')} = {_key('v.company')}) AS max_deal_value
FROM visitors v"""
