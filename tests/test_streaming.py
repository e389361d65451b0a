"""Streaming jobs on small made-up batches: restarts and replays must not lose or repeat rows."""

from __future__ import annotations

import datetime as dt
import os
from tablepipes.streaming.trip_metrics import  upsert_days

TRIP_SCHEMA = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, total_amount double"
SNAPSHOT_SCHEMA = ("snapshot_no bigint, taken_at timestamp_ntz, SEQ bigint, FIRST string, LAST string, AGE bigint, "
                   "STATE string, ZIP string")


def _land(spark, rows, schema, landing, name, stamp):
    """Write one file of ``rows`` into ``landing`` with modification time ``stamp``."""
    tmp = f"{landing}_tmp/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    target = f"{landing}/{name}.parquet"
    os.rename(f"{tmp}/{part}", target)
    os.utime(target, (stamp, stamp))


def _trip(day: str, minutes: int, amount: float):
    start = dt.datetime.fromisoformat(day) + dt.timedelta(hours=8)
    return (start, start + dt.timedelta(minutes=minutes, seconds=30), amount)


def test_replayed_upsert_keeps_one_row_per_day(spark, tmp_path):
    table = str(tmp_path / "daily")
    update = spark.createDataFrame([(dt.date(2025, 1, 2), 12.0, 2, 30)],
                                   "pickup_day date, total_amount double, total_trips bigint, "
                                   "total_driving_time bigint")
    upsert_days(update, table)
    upsert_days(update, table)
    rows = spark.read.parquet(table).collect()
    assert len(rows) == 1 and rows[0].total_trips == 2


def test_session_export_over_no_valid_lines_writes_typed_empty_tables(spark, tmp_path):
    from tablepipes.plans.clickstream import export_sessions, read_event_history
    history = read_event_history(spark, str(tmp_path / "no_history"))
    sessions = export_sessions(history, "empty_events_table", "empty_sessions_table", str(tmp_path / "out"))
    assert sessions.count() == 0
    assert sessions.columns[:2] == ["session", "user_id"]
    events = spark.table("empty_events_table")
    assert events.count() == 0 and "session" in events.columns


def _web_line(ts: str, user: str, n: int) -> str:
    """A made-up web activity line in the stream's format."""
    return (f"{ts} event_id=00000000-0000-0000-0000-{n:012d} type=web user_id={user} "
            f'path=/p referrer=/r user_agent="ua"')
