"""Reference SQL (DuckDB dialect) for the lead and sign-up sheet jobs."""

EXPORT_LEADS_JSONL = "SELECT FIRST_NAME, LAST_NAME, COMPANY_NAME, EMAIL, WEB FROM leads"

EXPORT_LEADS_CATALOG = EXPORT_LEADS_JSONL

HIGH_VALUE_LEADS = """
SELECT FIRST_NAME, LAST_NAME, COMPANY_NAME, EMAIL, WEB, CITY, DEAL_VALUE FROM leads WHERE DEAL_VALUE >= 4000"""

LEAD_COUNT_RECONCILIATION = """
SELECT (SELECT count(*) FROM leads) AS source_rows,
       (SELECT count(*) FROM leads WHERE DEAL_VALUE >= 4000) AS copy_rows,
       (SELECT count(*) FROM leads) - (SELECT count(*) FROM leads WHERE DEAL_VALUE >= 4000) AS difference"""

LEADS_BY_EMAIL = """
SELECT lower(trim(EMAIL, ' \t\r\n')) AS email_key, count(*) AS lead_rows,
  count(DISTINCT (FIRST_NAME, LAST_NAME, COMPANY_NAME, ADDRESS, CITY, COUNTY, POSTAL, PHONE1, PHONE2, EMAIL, WEB,
                  DEAL_VALUE)) AS distinct_rows,
  max(DEAL_VALUE) AS max_deal_value
FROM leads GROUP BY 1"""

PREVIEW_LEADS = """
SELECT * FROM leads
ORDER BY LAST_NAME NULLS FIRST, FIRST_NAME NULLS FIRST, EMAIL NULLS FIRST, COMPANY_NAME NULLS FIRST,
  ADDRESS NULLS FIRST, CITY NULLS FIRST, COUNTY NULLS FIRST, POSTAL NULLS FIRST, PHONE1 NULLS FIRST,
  PHONE2 NULLS FIRST, WEB NULLS FIRST, DEAL_VALUE NULLS FIRST
LIMIT 10"""

EXPORT_BOOTH_VISITORS = """
SELECT submitted_at, full_name, email, company, job_title, wants_demo FROM booth_visitors"""

LEAD_DEDUPE_EXPORT = """
SELECT FIRST_NAME, LAST_NAME, COMPANY_NAME, EMAIL, WEB FROM leads
QUALIFY row_number() OVER (PARTITION BY lower(trim(EMAIL, ' \t\r\n')) ORDER BY DEAL_VALUE DESC, FIRST_NAME, LAST_NAME,
  COMPANY_NAME, ADDRESS, CITY, COUNTY, POSTAL, PHONE1, PHONE2, EMAIL, WEB) = 1"""
