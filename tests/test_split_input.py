"""Jobs give the same result however their input is split over files and runs, and read odd values exactly.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablepipes.operators.sessions import sessionize
from tablepipes.plans.claims import append_batches, conform_rows, read_history
from tablepipes.plans.clickstream import append_event_batches, read_event_history
from tablepipes.sinks.writers import write_parquet
from tablepipes.sources.claim_mail import parse_csv_attachments
from tablepipes.sources.log_files import parse_log_lines
from tablepipes.streaming.customer_cdc import SNAPSHOT_SCHEMA, log_snapshots, read_change_log

MAILS = "mail_id bigint, received_at timestamp_ntz, attachment_name string, content string"
HEADER = "policy_number,claim_reference,paid_amount,items_insured"
WEB = '2025-03-03T10:00:0{0}Z event_id=00000000-0000-4000-8000-00000000000{0} type=web user_id=7 path=/a referrer=/b user_agent="ab\u0001cd"'
LINES = "log_file string, line_no bigint, modified_at timestamp_ntz, message string"
DAY = dt.datetime(2025, 3, 3, 12)


def test_claims_of_one_date_may_come_in_two_runs(spark, tmp_path):
    path = str(tmp_path / "history")
    mails = [(i, DAY, "TPA_Claim_Data_01.csv", f"{HEADER}\r\nP{i},C{i},5,1\r\n") for i in (1, 2)]
    for mail in [*mails, mails[0]]:
        append_batches(spark.createDataFrame([mail], MAILS), path)
    assert sorted(r.policy_number for r in read_history(spark, path).collect()) == ["P1", "P2"]


def test_one_snapshot_may_come_in_two_batches(spark, tmp_path):
    rows = [(n, DAY + dt.timedelta(days=n), seq, "a", "b", n if seq == 2 else 1, "S", "0") for n in (1, 2) for seq in (1, 2, 3)]
    batches = [rows[:1], rows[3:4], rows[1:3], rows[4:], rows[:1]]
    for batch in batches:
        log_snapshots(spark.createDataFrame(batch, SNAPSHOT_SCHEMA), str(tmp_path / "archive"), str(tmp_path / "log"))
    found = sorted((r.SEQ, r.OPERATION) for r in read_change_log(spark, str(tmp_path)).collect())
    assert found == [(1, "INSERT"), (2, "INSERT"), (2, "UPDATE"), (3, "INSERT")]


def test_events_of_one_file_time_may_come_in_two_runs(spark, tmp_path):
    path = str(tmp_path / "events")
    lines = [(f"h{i}/web_activity.log.1", 1, DAY, WEB.format(i)) for i in (1, 2)]
    for line in [*lines, lines[0]]:
        append_event_batches(spark.createDataFrame([line], LINES), path)
    assert sorted(r.event_id[-1] for r in read_event_history(spark, path).collect()) == ["1", "2"]


def test_fields_keep_control_characters(spark):
    line = spark.createDataFrame([("h/web_activity.log.1", 1, DAY, WEB.format(1))], LINES)
    row = parse_log_lines(line).first().asDict()
    assert "ab\u0001cd" in row.values() and row["event_id"].endswith("1")


def test_only_numbers_are_read_as_numbers(spark):
    texts = ["NaN", "inf", "5d", "-1.5", "1e3", " 7 ", ".5"]
    content = "\n".join([HEADER + ",paid_amount", *[f"P,C,{t},{t},99" for t in texts]])
    parsed = parse_csv_attachments(spark.createDataFrame([(1, DAY, "TPA_Claim_Data_01.csv", content)], MAILS))
    paid = [r.paid_amount for r in conform_rows(parsed).orderBy("row_no").collect()]
    assert paid == [None, None, None, -1.5, 1000.0, 7.0, 0.5]


def test_events_without_a_readable_time_stay_in_the_last_session(spark):
    events = spark.createDataFrame([("7", "a", DAY, "web"), ("7", "b", None, "web"), ("8", "c", None, "web")],
                                   "user_id string, event_id string, timestamp timestamp_ntz, user_action string")
    found = {r.event_id: (r.session, r.timediff) for r in sessionize(events).collect()}
    assert found == {"a": (1, None), "b": (1, None), "c": (2, None)}


def test_a_replaced_table_loses_old_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    write_parquet(spark.range(4).withColumn("part", F.col("id") % 2), path, partition_by=["part"])
    write_parquet(spark.range(1).withColumn("part", F.col("id")), path, partition_by=["part"])
    assert spark.read.parquet(path).count() == 1
