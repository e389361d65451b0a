"""Small appends are merged without losing rows or the safety of replays.  All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

from tablepipes.plans.clickstream import append_event_batches, merge_event_batches, read_event_history
from tablepipes.sinks.compaction import merge_small_files

LINES = "log_file string, line_no bigint, modified_at timestamp_ntz, message string"


def _line(i: int) -> tuple:
    message = (f"2025-03-03T10:00:{i:02d}Z event_id=00000000-0000-4000-8000-0000000000{i:02d} type=web user_id=7 "
               'path=/a referrer=/b user_agent="x"')
    return f"h/web_activity.log.{i}", 1, dt.datetime(2025, 3, 3 + i % 2, 12, i), message


def test_many_batches_leave_few_files(spark, tmp_path):
    path, lines = tmp_path / "history", [_line(i) for i in range(10)]
    for line in lines:
        append_event_batches(spark.createDataFrame([line], LINES), str(path))
    history = sorted(read_event_history(spark, str(path)).collect())
    assert len(history) == 10 and len(list(path.glob("_day=*/*.parquet"))) == 10
    assert merge_event_batches(spark, str(path)) == 2
    assert len(list(path.glob("_day=*/*.parquet"))) == 2
    append_event_batches(spark.createDataFrame(lines, LINES), str(path))
    assert sorted(read_event_history(spark, str(path)).collect()) == history
    assert merge_event_batches(spark, str(path)) == 0


def test_repeated_rows_and_untouched_partitions_stay(spark, tmp_path):
    path, schema = tmp_path / "table", "n int, text string, part int"
    for part in (1, 1, None, None, 2):
        spark.createDataFrame([(5, "a", part), (5, "a", part), (None, None, part)], schema).coalesce(1) \
            .write.mode("append").partitionBy("part").parquet(str(path))
    before = sorted(map(repr, spark.read.schema(schema).parquet(str(path)).collect()))
    untouched = list(path.glob("part=2/*.parquet"))
    assert merge_small_files(spark, str(path), schema, "part") == 2
    assert sorted(map(repr, spark.read.schema(schema).parquet(str(path)).collect())) == before
    assert list(path.glob("part=2/*.parquet")) == untouched
    assert merge_small_files(spark, str(path), schema, "part") == 0
