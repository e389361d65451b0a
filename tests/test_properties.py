"""Properties of the jobs: input layout changes nothing, diffs replay to snapshots, plans stay on the JVM."""

from __future__ import annotations

import os
import re

from oracle import assert_same_rows
from pyspark.sql import functions as F

from tablepipes.operators.sessions import sessionize
from tablepipes.plans import clickstream, customers
from tablepipes.plans.customers import CUSTOMER_COLUMNS, change_log, diff_pair, merge_changes, replay_log
from tablepipes.tables import read_table


def test_sessions_do_not_depend_on_input_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    timeline = clickstream.event_timeline(spark, folder)
    plain = clickstream.sessionize_timeline(timeline)
    shuffled = clickstream.sessionize_timeline(timeline.repartition(13, "event_id"))
    assert_same_rows(shuffled.collect(), shuffled.columns, plain.columns, plain.collect())


def test_sessions_per_hour_and_per_day_buckets_agree(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    timeline = clickstream.event_timeline(spark, folder)
    cols = ["log_file", "line_no", "timediff", "session_seq", "session"]
    hourly = sessionize(timeline, tiebreak_cols=("log_file", "line_no")).select(*cols)
    daily = sessionize(timeline, tiebreak_cols=("log_file", "line_no"), bucket_unit="day").select(*cols)
    assert_same_rows(daily.collect(), daily.columns, hourly.columns, hourly.collect())


def test_applying_each_diff_to_the_old_snapshot_gives_the_new_one(spark, data_root):
    snapshots = read_table(spark, os.path.join(data_root, "sf0.001"), "customer_snapshots")
    numbers = sorted(r[0] for r in snapshots.select("snapshot_no").distinct().collect())
    current = snapshots.limit(0).select(*CUSTOMER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("last_changed"),
                                       F.lit(False).alias("deleted"))
    steps = []
    for k in numbers:
        new = snapshots.filter(F.col("snapshot_no") == k).select(*CUSTOMER_COLUMNS)
        stamp = snapshots.filter(F.col("snapshot_no") == k).agg(F.max("taken_at")).first()[0]
        changes = diff_pair(current.filter("NOT deleted").select(*CUSTOMER_COLUMNS), new, stamp)
        steps.append(changes.collect())
        current = spark.createDataFrame(merge_changes(current, changes).collect(), current.schema)
        got = current.filter("NOT deleted").select(*CUSTOMER_COLUMNS)
        assert_same_rows(got.collect(), got.columns, new.columns, new.collect())
        replayed = replay_log(change_log(snapshots), stamp)
        assert_same_rows(replayed.collect(), replayed.columns, new.columns, new.collect())
    for step in steps:
        again = merge_changes(current, spark.createDataFrame(step, changes.schema))
        assert_same_rows(again.collect(), again.columns, current.columns, current.collect())


def _plans(spark, folder):
    jobs = [clickstream.sessionized_events, clickstream.session_metrics, clickstream.user_activity_summary,
            clickstream.daily_activity_funnel, clickstream.late_log_lines, customers.customer_cdc_log,
            customers.customer_version_history]
    for job in jobs:
        yield job.__name__, job(spark, folder)._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_no_unpartitioned_row_windows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name, plan in _plans(spark, folder):
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan), name
        for window in re.findall(r"Window \[(.*?)\], \[(.*?)\], \[", plan):
            expressions, partition_by = window
            assert partition_by or "_total" in expressions, (name, window)
