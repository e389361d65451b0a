"""Reports on small made-up rows, with the expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tablepipes.plans.claim_reports import loss_triangle, policy_mismatches
from tablepipes.plans.crm_reports import time_in_status
from tablepipes.plans.leads import LEAD_SCHEMA, one_lead_per_email
from tablepipes.plans.trip_models import price_audit, weather_effects
from tablepipes.plans.visitor_reports import credit_pages, products_added_together, purchases_with_touches, retention


def at(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute)


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


EVENTS = ("user_id string, session_seq long, timestamp timestamp_ntz, event_id string, user_action string, "
          "path string, log_file string, line_no long, currency string, total_amount double")


def test_purchases_are_credited_to_the_first_and_last_page_seen_before_them(spark):
    events = spark.createDataFrame([
        ("u", 1, at(9, 50), "a", "web", "/home?x=1", "w", 1, None, None),
        ("u", 1, at(10, 5), "c", "web", "/late", "w", 2, None, None),
        ("u", 1, at(10, 5), "b", "web", "/tie", "w", 3, None, None),
        ("u", 1, at(10, 5), "p1", "purchase", None, "p", 1, "EUR", 10.0),
        ("u", 1, at(10, 5), "p1", "purchase", None, "p", 2, "EUR", 99.0),  # the same purchase written again
        ("u", 1, at(11, 0), "d", "web", "/after", "w", 4, None, None),
        ("u", 2, at(20, 0), "p2", "purchase", None, "p", 3, "EUR", 5.0),
        ("u", 2, at(20, 1), "e", "web", "/after", "w", 5, None, None),
        ("u", 3, None, "p3", "purchase", None, "p", 4, "USD", 1.0),
    ], EVENTS)
    purchases = purchases_with_touches(events)
    assert rows(purchases.select("event_id", "total_amount", "first_page", "last_page")) == {
        ("p1", 10.0, "/home", "/tie"), ("p2", 5.0, None, None), ("p3", 1.0, None, None)}
    assert rows(credit_pages(purchases)) == {
        ("/home", "EUR", 1, 10.0, 0, 0.0), ("/tie", "EUR", 0, 0.0, 1, 10.0),
        (None, "EUR", 1, 5.0, 1, 5.0), (None, "USD", 1, 1.0, 1, 1.0)}


def test_the_last_page_may_lie_hours_before_the_purchase(spark):
    events = spark.createDataFrame([
        ("u", 1, at(8), "a", "web", "/one", "w", 1, None, None), ("u", 1, at(9), "b", "web", "/two", "w", 2, None, None),
        ("u", 1, at(12), "p", "purchase", None, "p", 1, "EUR", 1.0)], EVENTS)
    assert rows(purchases_with_touches(events).select("first_page", "last_page")) == {("/one", "/two")}


def test_retention_counts_each_user_once_a_day(spark):
    timeline = spark.createDataFrame(
        [("a", at(1)), ("a", at(2)), ("a", at(1, day=3)), ("b", at(5)), ("c", at(1, day=3)), ("d", None)],
        "user_id string, timestamp timestamp_ntz")
    first, third = dt.date(2025, 3, 1), dt.date(2025, 3, 3)
    assert rows(retention(timeline)) == {(first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (third, 0, 1, 1, 1.0)}


def test_recommendations_rank_by_sessions_then_by_product(spark):
    added = [("u", 1, 1), ("u", 1, 2), ("u", 1, 2), ("u", 1, 3), ("v", 1, 1), ("v", 1, 3), ("v", 2, 1), ("v", 3, 9)]
    events = spark.createDataFrame([(*row, "cart_add") for row in added] + [("v", 3, 1, "cart_remove")],
                                   "user_id string, session_seq long, product_id int, user_action string")
    assert rows(products_added_together(events, k=1)) == {(1, 1, 3, 2, 2 / 3), (2, 1, 1, 1, 1.0), (3, 1, 1, 2, 1.0)}


def test_time_in_status_restarts_after_a_change_or_an_absence(spark):
    taken = {1: at(0, day=1), 2: at(0, day=8), 5: at(12, day=15)}
    statuses = {"same": {1: "New", 2: "New", 5: "New"}, "changed": {1: "New", 2: "Open", 5: "New"},
                "away": {1: "New", 5: "New"}, "null": {1: "New", 2: None, 5: None}, "gone": {1: "New", 2: "New"}}
    reports = spark.createDataFrame(
        [(n, taken[n], lead, "Acme", "Web", s) for lead, by in statuses.items() for n, s in by.items()],
        "snapshot_no long, taken_at timestamp_ntz, ID string, COMPANY string, LEAD_SOURCE string, STATUS string")
    assert rows(time_in_status(reports).select("ID", "STATUS", "status_since", "snapshots_in_status", "days_in_status")) == {
        ("same", "New", taken[1], 3, 14), ("changed", "New", taken[5], 1, 0),
        ("away", "New", taken[5], 1, 0), ("null", None, taken[2], 2, 7)}


def test_loss_triangle_counts_calendar_months(spark):
    claims = spark.createDataFrame(
        [("2024-12-31", "2025-01-01", 5.0), ("2024-12-01", "2024-12-31", None), ("2024-12-05", "2024-11-30", 1.0),
         ("2024-02-30", "2024-03-01", 9.0), ("2024-12-05", None, 9.0)],
        "date_of_loss string, date_reported string, total_incurred double")
    december = dt.date(2024, 12, 1)
    assert rows(loss_triangle(claims)) == {(december, -1, 1, 1.0, 1, 1.0), (december, 0, 1, 0.0, 2, 1.0),
                                           (december, 1, 1, 5.0, 3, 6.0)}


def test_a_missing_value_is_no_policy_mismatch(spark):
    fields = "insured_name string, months_insured long, policy_start_date string, broker_id string"
    claims = spark.createDataFrame([("p", "c1", "Ann", None, "2024-01-01", "b"), (None, "c2", "Ann", 1, "x", "b")],
                                   f"policy_number string, claim_reference string, {fields}")
    others = "has_claims int, reserve_amount double, total_incurred double, claim_propensity double"
    policies = spark.createDataFrame(
        [("p", "ann", 3, None, "b", 1, 0.0, 1.0, 0.0), ("p", "ann", 3, None, "b", 1, 0.0, 2.0, 0.0),
         ("p", "Ann", 9, "2024-01-01", None, 0, 0.0, 0.0, 0.0)], f"policy_number string, {fields}, {others}")
    assert [tuple(r) for r in policy_mismatches(claims, policies).collect()] == [
        ("p", "c1", "Ann", "ann", None, 3, "2024-01-01", None, "b", "b")]


def test_one_lead_per_email_keeps_a_whole_row(spark):
    def lead(first: str, email: str, deal: int) -> tuple:
        return (first, *["x"] * 8, email, "w", deal)

    leads = spark.createDataFrame([lead("B", "A@x.org ", 5), lead("A", "a@x.org", 5), lead("C", "a@X.org", 1),
                                   lead("D", " ", 2), lead("E", "", 3)], LEAD_SCHEMA)
    assert rows(one_lead_per_email(leads).select("FIRST_NAME", "EMAIL", "DEAL_VALUE")) == {("A", "a@x.org", 5), ("E", "", 3)}


TRIPS = ("PULocationID int, total_amount double, trip_distance double, tpep_pickup_datetime timestamp_ntz, "
         "tpep_dropoff_datetime timestamp_ntz")


def test_prices_that_follow_the_rule_have_no_error(spark):
    trips = spark.createDataFrame(
        [(zone, 3 + 2.0 * miles + 0.5 * minutes, miles, at(1), at(1, minutes))
         for zone, miles, minutes in [(1, 1.0, 5), (1, 4.0, 9), (2, 2.0, 30), (2, 8.0, 12)]]
        + [(3, -5.0, 1.0, at(1), at(2)), (3, 5.0, 1.0, at(2), at(1))], TRIPS)
    found = {r["PULocationID"]: r for r in price_audit(trips).collect()}
    assert set(found) == {1, 2}
    for r in found.values():
        assert r["expected_amount"] == pytest.approx(r["actual_amount"]) and r["mean_error"] == pytest.approx(0, abs=1e-9)
    assert price_audit(trips.limit(0)).count() == 0


def test_weather_effects_always_have_four_rows(spark):
    daily = spark.createDataFrame(
        [(10, 1.0, 1.0, 7.0, None, 2.0), (20, 1.0, 2.0, 7.0, None, None), (30, 1.0, 3.0, 7.0, 4.0, None)],
        "total_trips long, total_amount double, temperature_celsius double, wind_speed double, "
        "hours_precipitation double, hours_sunshine double")
    found = {r["measure"]: tuple(r)[1:] for r in weather_effects(daily).collect()}
    days, trips, revenue, slope = found.pop("temperature_celsius")
    assert (days, revenue) == (3, None) and trips == pytest.approx(1) and slope == pytest.approx(10)
    assert found == {"wind_speed": (3, None, None, None), "hours_precipitation": (1, None, None, None),
                     "hours_sunshine": (1, None, None, None)}
    assert weather_effects(daily.limit(0)).count() == 4
