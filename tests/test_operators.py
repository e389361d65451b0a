"""Operators checked on small rows built here, including odd rows, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tablepipes.functions.columns import duration_text, mask_characters, round_sig_figs, whole_minutes
from tablepipes.operators.dedupe import keep_first, keep_latest
from tablepipes.operators.numbering import prefix_offsets
from tablepipes.operators.sessions import sessionize
from tablepipes.plans.crm_reports import counts_by_snapshot, status_count_delta, status_transitions
from tablepipes.plans.customer_pii import profile_columns
from tablepipes.plans.leads import group_by_email, reconcile_counts
from tablepipes.sources.claim_mail import parse_csv_attachments

T0 = dt.datetime(2025, 3, 1, 9, 0, 0)


def _events(seed: int = 7):
    """Made-up events: one hot user spanning many hours, a few light users, ties and purchases."""
    rng = random.Random(seed)
    rows, n = [], 0
    for user, count in [("hot", 400), ("u1", 12), ("u2", 1), ("u10", 30)]:
        t = T0
        for _ in range(count):
            t = t + dt.timedelta(seconds=rng.choice([0, 5, 600, 1799, 1800, 1859, 1860, 1861, 3600, 7300]))
            action = rng.choice(["web", "cart_add", "purchase", "web"])
            n += 1
            rows.append((user, t, f"e{n % 50:03d}", action, "f", n))
    return rows


def _brute_sessions(rows):
    out = {}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2], r[4], r[5]))
    for user, grp in groupby(ordered, key=lambda r: r[0]):
        seq, prev = 0, None
        for r in grp:
            gap = None if prev is None else int((r[1] - prev).total_seconds() // 60)
            if prev is None or (gap > 30 and r[3] != "purchase"):
                seq += 1
            out[(user, r[5])] = (gap, seq)
            prev = r[1]
    users = sorted({u for u, _ in out})
    base, offsets = 0, {}
    for u in users:
        offsets[u] = base
        base += max(s for (uu, _), (_, s) in out.items() if uu == u)
    return {k: (gap, seq, offsets[k[0]] + seq) for k, (gap, seq) in out.items()}


def test_sessionize_matches_brute_force_for_hot_user(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "user_id string, timestamp timestamp_ntz, event_id string, "
                                     "user_action string, log_file string, line_no bigint")
    got = sessionize(df, tiebreak_cols=("log_file", "line_no")).collect()
    expected = _brute_sessions(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.timediff, r.session_seq, r.session) == expected[(r.user_id, r.line_no)], r


def test_sessionize_purchase_never_opens_but_next_gap_counts_from_it(spark):
    rows = [("a", T0, "1", "web"), ("a", T0 + dt.timedelta(minutes=45), "2", "purchase"),
            ("a", T0 + dt.timedelta(minutes=80), "3", "web"), ("a", T0 + dt.timedelta(minutes=100), "4", "web")]
    df = spark.createDataFrame(rows, "user_id string, timestamp timestamp_ntz, event_id string, user_action string")
    got = {r.event_id: r.session_seq for r in sessionize(df).collect()}
    assert got == {"1": 1, "2": 1, "3": 2, "4": 2}


def test_prefix_offsets_equal_running_sums(spark):
    rng = random.Random(3)
    rows = [(f"k{i:04d}", rng.randint(0, 9)) for i in rng.sample(range(2000), 500)]
    got = {r.k: r.offset for r in prefix_offsets(spark.createDataFrame(rows, "k string, n long"), ["k"], "n",
                                                 num_partitions=7).collect()}
    total = 0
    for k, n in sorted(rows):
        assert got[k] == total
        total += n


def test_keep_first_and_latest_treat_null_keys_as_equal(spark):
    df = spark.createDataFrame([(None, 3, "c"), (None, 1, "a"), ("x", 2, "b"), ("x", 5, "e")],
                               "k string, o int, v string")
    first = {r.k: r.v for r in keep_first(df, ["k"], ["o"]).collect()}
    latest = {r.k: r.v for r in keep_latest(df, ["k"], ["o"]).collect()}
    assert first == {None: "a", "x": "b"}
    assert latest == {None: "c", "x": "e"}


def test_csv_attachments_keep_quoted_commas_and_doubled_quotes(spark):
    content = 'a,b,c\r\n"x, y",2,"say ""hi"""\r\n,,\r\nonly\r\n'
    df = spark.createDataFrame([(1, "f.csv", content)], "mail_id long, attachment_name string, content string")
    rows = {r.row_no: r.record for r in parse_csv_attachments(df).collect()}
    assert rows[1] == {"a": "x, y", "b": "2", "c": 'say "hi"'}
    assert rows[2] == {"a": "", "b": "", "c": ""}
    assert rows[3] == {"a": "only", "b": None, "c": None}
    assert set(rows) == {1, 2, 3}


def test_mask_keeps_line_feeds_and_counts_code_points(spark):
    df = spark.createDataFrame([("a\r\nb",), ("😀x",), (None,), ("",)], "v string")
    got = [r.m for r in df.select(mask_characters(F.col("v")).alias("m")).collect()]
    assert got == ["**\n*", "**", None, ""]


def test_column_helpers(spark):
    df = spark.createDataFrame([(T0, T0 + dt.timedelta(minutes=75, seconds=3, milliseconds=900), 0.012345)],
                               "s timestamp_ntz, e timestamp_ntz, x double")
    r = df.select(duration_text(F.col("s"), F.col("e")).alias("d"), whole_minutes("e", "s").alias("neg"),
                  round_sig_figs(F.col("x"), 3).alias("r"), round_sig_figs(F.lit(12345.0), 3).alias("r2")).first()
    assert r.d == "75m 3s"
    assert r.neg == -75
    assert r.r == pytest.approx(0.0123)
    assert r.r2 == pytest.approx(12300.0)


def test_profile_counts_blanks_nulls_and_lengths(spark):
    df = spark.createDataFrame([(1, " \t"), (-12, None), (None, "héllo\n")], "n bigint, t string")
    got = {r.column_name: (r.row_count, r.null_count, r.blank_count, r.max_length)
           for r in profile_columns(df).collect()}
    assert got == {"n": (3, 1, 0, 3), "t": (3, 1, 1, 6)}


def test_status_reports_handle_null_and_vanished_statuses(spark):
    rows = [(1, "a", "Open"), (1, "b", None), (1, "c", "Won"),
            (2, "a", "Won"), (2, "b", "Open"), (2, "d", None)]
    df = spark.createDataFrame(rows, "snapshot_no bigint, ID string, STATUS string")
    moves = {(r.from_status, r.to_status): r.leads for r in status_transitions(df).collect()}
    assert moves == {("Open", "Won"): 1, (None, "Open"): 1}
    counts = {(r.snapshot_no, r.STATUS): (r.lead_count, r.previous_count, r.delta)
              for r in counts_by_snapshot(df).collect()}
    assert counts[(2, "Won")] == (1, 1, 0)
    assert counts[(2, None)] == (1, 1, 0)
    assert counts[(1, "Open")] == (1, 0, 1)
    delta = {r.STATUS: (r.STATUS_COUNT, r.DELTA) for r in status_count_delta(df).collect()}
    assert delta == {"Won": (1, 0), "Open": (1, 0), None: (0, None)}


def test_email_groups_and_count_reconciliation(spark):
    cols = "EMAIL string, DEAL_VALUE int"
    df = spark.createDataFrame([(" A@x.com ", 5), ("a@x.com", 7), ("a@x.com", 7), ("b@y", 1)], cols)
    got = {r.email_key: (r.lead_rows, r.distinct_rows, r.max_deal_value) for r in group_by_email(df).collect()}
    assert got == {"a@x.com": (3, 2, 7), "b@y": (1, 1, 1)}
    r = reconcile_counts(df, df.filter("DEAL_VALUE >= 5")).first()
    assert (r.source_rows, r.copy_rows, r.difference) == (4, 3, 1)


def test_current_claims_merge_keeps_latest_and_first_load(spark):
    from tablepipes.plans.claims import INGEST_COLUMNS, CLAIM_SCHEMA, merge_current
    schema = ", ".join(f"{c} {t}" for c, t in CLAIM_SCHEMA) + ", date_loaded date"

    def row(policy, ref, status, day):
        values = {c: None for c in INGEST_COLUMNS}
        values.update(policy_number=policy, claim_reference=ref, claim_status=status,
                      date_loaded=dt.date(2025, 1, day))
        return tuple(values[c] for c in INGEST_COLUMNS)

    day1 = spark.createDataFrame([row("P1", "C1", "Open", 1), row(None, "C2", "Open", 1),
                                  row("P3", None, "Open", 1)], schema)
    day2 = spark.createDataFrame([row("P1", "C1", "Closed", 2), row(None, "C2", "Pending", 2)], schema)
    stepwise = merge_current(merge_current(None, day1), day2)
    at_once = merge_current(None, day1.unionByName(day2))
    for table in (stepwise, at_once):
        got = {(r.policy_number, r.claim_reference): (r.claim_status, r.date_loaded.day, r.first_loaded.day)
               for r in table.collect()}
        assert got == {("P1", "C1"): ("Closed", 2, 1), (None, "C2"): ("Pending", 2, 1)}
    for last in ("Closed", "Open"):  # the last date is loaded again
        again = merge_current(stepwise, spark.createDataFrame([row("P1", "C1", last, 2)], schema))
        assert again.where("policy_number = 'P1'").first().claim_status == last


def test_status_delta_is_zero_without_a_previous_snapshot(spark):
    df = spark.createDataFrame([(1, "a", "Open"), (1, "b", "Open"), (1, "c", None)],
                               "snapshot_no bigint, ID string, STATUS string")
    got = {r.STATUS: (r.STATUS_COUNT, r.DELTA) for r in status_count_delta(df).collect()}
    assert got == {"Open": (2, 0), None: (0, None)}


def test_snapshot_references_and_missing_versions(spark):
    from tablepipes.sources.snapshots import resolve_reference, select_snapshot
    df = spark.createDataFrame([(n, n * 10) for n in (1, 2, 5)], "snapshot_no bigint, v bigint")
    assert [resolve_reference(df, r) for r in ("HEAD", "HEAD^", "HEAD~2", "HEAD^^^")] == [5, 2, 1, None]
    empty = select_snapshot(df, "HEAD~3", ["v"])
    assert empty.count() == 0 and empty.columns == ["v"]
    with pytest.raises(ValueError):
        resolve_reference(df, "main")


def test_claim_load_changes_list_changed_fields_null_safely(spark):
    from tablepipes.plans.claims import CLAIM_SCHEMA, INGEST_COLUMNS, load_changes
    schema = ", ".join(f"{c} {t}" for c, t in CLAIM_SCHEMA) + ", date_loaded date"

    def row(ref, status, paid, day):
        values = {c: None for c in INGEST_COLUMNS}
        values.update(policy_number="P1", claim_reference=ref, claim_status=status, paid_amount=paid,
                      date_loaded=dt.date(2025, 1, day))
        return tuple(values[c] for c in INGEST_COLUMNS)

    history = spark.createDataFrame([row("C1", "Open", None, 1), row("C1", "Open", 50.0, 3),
                                     row("C1", "Closed", 50.0, 7), row("C2", "Open", 1.0, 1),
                                     row(None, "Open", 1.0, 2), row(None, "Closed", 1.0, 3)], schema)
    got = sorted((r.claim_reference, r.date_loaded.day, r.previous_loaded.day, r.column_name, r.old_value,
                  r.new_value) for r in load_changes(history).collect())
    assert got == [("C1", 3, 1, "paid_amount", None, "50.0"), ("C1", 7, 3, "claim_status", "Open", "Closed")]


def test_status_counts_with_a_missing_snapshot_number(spark):
    rows = [(1, "a", "Open"), (3, "a", "Won"), (3, "b", None)]
    df = spark.createDataFrame(rows, "snapshot_no bigint, ID string, STATUS string")
    counts = {(r.snapshot_no, r.STATUS): (r.lead_count, r.previous_count, r.delta)
              for r in counts_by_snapshot(df).collect()}
    assert counts == {(1, "Open"): (1, 0, 1), (3, "Won"): (1, 0, 1), (3, None): (1, 0, 1)}
    assert status_transitions(df).count() == 0


def test_utc_instant_and_literals_ignore_the_session_time_zone(spark):
    from tablepipes.functions.columns import ntz_literal, utc_instant
    texts = ["2025-03-09T01:30:00-05:00", "2025-11-02T01:30:00.250-04:00", "2025-03-10T10:00:00Z",
             "2025-03-10T10:00:00+01:00", "not a time", None]
    expected = [dt.datetime(2025, 3, 9, 6, 30), dt.datetime(2025, 11, 2, 5, 30, 0, 250000),
                dt.datetime(2025, 3, 10, 10, 0), dt.datetime(2025, 3, 10, 9, 0), None, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.u for r in df.select(utc_instant(F.col("t")).alias("u")).collect()]
            assert got == expected, zone
            stamp = dt.datetime(2025, 3, 9, 2, 30)
            assert spark.range(1).select(ntz_literal(stamp).alias("s")).first().s == stamp, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_csv_attachments_agree_with_the_csv_module(spark):
    import csv
    import io
    rng = random.Random(11)
    alphabet = ['a', 'b', ' ', ',', '"', 'é', '1', '.', '-']
    header = ["policy_number", "claim_reference", "paid_amount", "notes"]
    attachments, expected = [], {}
    for mail_id in range(1, 6):
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator="\r\n")
        writer.writerow(header)
        rows = [["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in header]
                for _ in range(rng.randint(0, 40))]
        writer.writerows(rows)
        attachments.append((mail_id, f"TPA_Claim_Data_{mail_id}.csv", buf.getvalue()))
        parsed = list(csv.reader(io.StringIO(buf.getvalue())))
        for i, fields in enumerate(parsed[1:], start=1):
            expected[(mail_id, i)] = dict(zip(parsed[0], fields))
    df = spark.createDataFrame(attachments, "mail_id long, attachment_name string, content string")
    got = {(r.mail_id, r.row_no): r.record for r in parse_csv_attachments(df).collect()}
    assert got == expected


def test_weather_fetch_failures_count_uncovered_days(spark):
    from tablepipes.plans.trips import fetch_failures
    t = dt.datetime(2025, 3, 1, 6, 0)
    responses = spark.createDataFrame(
        [(1, t, 200, "2025-01-01", "2025-01-03", ""), (2, t, 429, "2025-01-02", "2025-01-05", ""),
         (3, t, 500, "2025-01-09", "2025-01-08", "")],
        "fetch_id bigint, fetched_at timestamp_ntz, http_status int, start_date string, end_date string, body string")
    daily = spark.createDataFrame([("2025-01-01",), ("2025-01-02",), ("2025-01-03",)], "time string")
    got = {r.fetch_id: (r.requested_days, r.uncovered_days) for r in fetch_failures(responses, daily).collect()}
    assert got == {2: (4, 2), 3: (0, 0)}


def test_an_empty_report_table_gives_no_status_counts(spark):
    from tablepipes.plans.crm_reports import status_count_delta
    assert status_count_delta(spark.createDataFrame([], "snapshot_no bigint, STATUS string")).count() == 0
