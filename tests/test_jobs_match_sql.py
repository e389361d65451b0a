"""Every job with a SQL statement of its result is compared with DuckDB over the same tables.

The SQL is written independently of the Spark plans (global windows, plain
distinct counts), so agreement checks the distributed rewrites.  The small
scale factor and the odd-row copy (nulls, repeated rows, repeated keys) are
both used.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows, duckdb_rows
from tablepipes.plans import (
    claim_reports,
    claim_reports_sql,
    claims,
    claims_sql,
    clickstream,
    clickstream_sql,
    crm_reports,
    crm_reports_sql,
    customer_pii,
    customer_pii_sql,
    customers,
    customers_sql,
    follow_ups,
    follow_ups_sql,
    leads,
    leads_sql,
    trip_models,
    trip_models_sql,
    trips,
    trips_sql,
    visitor_reports,
    visitor_reports_sql,
)

CASES = [
    (clickstream.scan_streams, clickstream_sql.SCAN_LOG_STREAMS),
    (clickstream.modified_after, clickstream_sql.LOG_LINES_MODIFIED_AFTER),
    (clickstream.parsed_lines, clickstream_sql.PARSE_LOG_LINES),
    (clickstream.quarantined_lines, clickstream_sql.QUARANTINE_MALFORMED_LOG_LINES),
    (clickstream.event_timeline, clickstream_sql.NORMALIZE_EVENT_LOGS),
    (clickstream.sessionized_events, clickstream_sql.SESSIONIZE_EVENTS),
    (clickstream.session_metrics, clickstream_sql.SESSION_METRICS),
    (clickstream.cart_abandonment, clickstream_sql.CART_ABANDONMENT),
    (clickstream.user_activity_summary, clickstream_sql.USER_ACTIVITY_SUMMARY),
    (clickstream.daily_activity_funnel, clickstream_sql.DAILY_ACTIVITY_FUNNEL),
    (clickstream.purchase_revenue_daily, clickstream_sql.PURCHASE_REVENUE_DAILY),
    (clickstream.duplicate_event_lines, clickstream_sql.DUPLICATE_EVENT_LINES),
    (clickstream.late_log_lines, clickstream_sql.LATE_LOG_LINES),
    (clickstream.append_event_history, clickstream_sql.APPEND_EVENT_HISTORY),
    (clickstream.session_warehouse_export, clickstream_sql.SESSION_WAREHOUSE_EXPORT),
    (clickstream.session_funnel_conversion, clickstream_sql.SESSION_FUNNEL_CONVERSION),
    (trips.daily_trip_metrics, trips_sql.DAILY_TRIP_METRICS),
    (trips.zone_daily_trip_metrics, trips_sql.ZONE_DAILY_TRIP_METRICS),
    (trips.trip_zone_skew_report, trips_sql.TRIP_ZONE_SKEW_REPORT),
    (trips.trip_file_profile, trips_sql.TRIP_FILE_PROFILE),
    (trips.trip_quality_report, trips_sql.TRIP_QUALITY_REPORT),
    (trips.weather_rows, trips_sql.WEATHER_DAILY_ROWS),
    (trips.normalize_weather, trips_sql.NORMALIZE_WEATHER),
    (trips.weather_fetch_failures, trips_sql.WEATHER_FETCH_FAILURES),
    (trips.daily_metrics_with_weather, trips_sql.DAILY_METRICS_WITH_WEATHER),
    (customers.customer_cdc_log, customers_sql.CUSTOMER_CDC_LOG),
    (customers.snapshot_diff, customers_sql.SNAPSHOT_DIFF),
    (customers.select_customer_snapshot, customers_sql.SELECT_CUSTOMER_SNAPSHOT),
    (customers.changed_columns, customers_sql.CHANGED_COLUMNS),
    (customers.customer_version_history, customers_sql.CUSTOMER_VERSION_HISTORY),
    (customers.rebuild_snapshot_from_log, customers_sql.REBUILD_SNAPSHOT_FROM_LOG),
    (customers.snapshot_count_reconciliation, customers_sql.SNAPSHOT_COUNT_RECONCILIATION),
    (customers.merge_customer_changes, customers_sql.MERGE_CUSTOMER_CHANGES),
    (claims.select_claim_attachments, claims_sql.SELECT_CLAIM_ATTACHMENTS),
    (claims.parse_claim_csv, claims_sql.PARSE_CLAIM_CSV),
    (claims.conform_claim_rows, claims_sql.CONFORM_CLAIM_ROWS),
    (claims.claim_field_quarantine, claims_sql.CLAIM_FIELD_QUARANTINE),
    (claims.ingest_claims, claims_sql.INGEST_CLAIMS),
    (claims.enrich_claims, claims_sql.ENRICH_CLAIMS),
    (claims.claims_open, claims_sql.CLAIMS_OPEN),
    (claims.claims_last_90_days, claims_sql.CLAIMS_LAST_90_DAYS),
    (claims.claims_paid_over_10000, claims_sql.CLAIMS_PAID_OVER_10000),
    (claims.claims_by_broker, claims_sql.CLAIMS_BY_BROKER),
    (claims.claims_history_append, claims_sql.CLAIMS_HISTORY_APPEND),
    (claims.upsert_current_claims, claims_sql.UPSERT_CURRENT_CLAIMS),
    (claims.claims_lakehouse_export, claims_sql.CLAIMS_LAKEHOUSE_EXPORT),
    (claims.claim_history_changes, claims_sql.CLAIM_HISTORY_CHANGES),
    (leads.export_leads_jsonl, leads_sql.EXPORT_LEADS_JSONL),
    (leads.export_leads_catalog, leads_sql.EXPORT_LEADS_CATALOG),
    (leads.high_value_leads, leads_sql.HIGH_VALUE_LEADS),
    (leads.lead_count_reconciliation, leads_sql.LEAD_COUNT_RECONCILIATION),
    (leads.leads_by_email, leads_sql.LEADS_BY_EMAIL),
    (leads.preview_leads, leads_sql.PREVIEW_LEADS),
    (leads.export_booth_visitors, leads_sql.EXPORT_BOOTH_VISITORS),
    (crm_reports.lead_status_count_delta, crm_reports_sql.LEAD_STATUS_COUNT_DELTA),
    (crm_reports.status_counts_by_snapshot, crm_reports_sql.STATUS_COUNTS_BY_SNAPSHOT),
    (crm_reports.lead_status_transitions, crm_reports_sql.LEAD_STATUS_TRANSITIONS),
    (customer_pii.load_customer_records, customer_pii_sql.LOAD_CUSTOMER_RECORDS),
    (customer_pii.mask_customer_pii, customer_pii_sql.MASK_CUSTOMER_PII),
    (customer_pii.customer_pii_profile, customer_pii_sql.CUSTOMER_PII_PROFILE),
    (visitor_reports.user_retention_cohorts, visitor_reports_sql.USER_RETENTION_COHORTS),
    (visitor_reports.product_recommendations, visitor_reports_sql.PRODUCT_RECOMMENDATIONS),
    (visitor_reports.purchase_attribution, visitor_reports_sql.PURCHASE_ATTRIBUTION),
    (claim_reports.claims_loss_triangle, claim_reports_sql.CLAIMS_LOSS_TRIANGLE),
    (claim_reports.claim_policy_mismatches, claim_reports_sql.CLAIM_POLICY_MISMATCHES),
    (claim_reports.claim_lineage, claim_reports_sql.CLAIM_LINEAGE),
    (claim_reports.claim_sender_scorecard, claim_reports_sql.CLAIM_SENDER_SCORECARD),
    (leads.lead_dedupe_export, leads_sql.LEAD_DEDUPE_EXPORT),
    (crm_reports.lead_status_aging, crm_reports_sql.LEAD_STATUS_AGING),
    (customer_pii.clean_customer_records, customer_pii_sql.CLEAN_CUSTOMER_RECORDS),
    (follow_ups.booth_follow_up_list, follow_ups_sql.BOOTH_FOLLOW_UP_LIST),
    (trip_models.trip_price_audit_by_zone, trip_models_sql.TRIP_PRICE_AUDIT_BY_ZONE),
    (trip_models.weather_effect_on_trips, trip_models_sql.WEATHER_EFFECT_ON_TRIPS),
]
FOLDERS = ["sf0.001", "odd"]


def _folder(data_root: str, name: str) -> str:
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under the test data folder")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    path = _folder(data_root, folder)
    result = job(spark, path)
    cols, rows = duckdb_rows(path, sql)
    assert_same_rows(result.collect(), result.columns, cols, rows)
