"""Jobs leave their tables behind, and running them again adds nothing twice."""

from __future__ import annotations

import datetime as dt

import pytest

from tablepipes.plans import claims, clickstream, customers, trips


@pytest.fixture
def small_folder(data_root):
    return f"{data_root}/sf0.001"


def rows(df):
    return sorted(map(str, df.collect()))


def test_change_log_grows_by_new_snapshots_only(spark, tmp_path):
    # Made-up customers: one changes, one leaves, one comes.
    def row(k, seq, first):
        return k, dt.datetime(2025, 1, k), seq, first, "L", 30, "NY", "1"

    snapshots = [row(1, 1, "A"), row(1, 2, "B"), row(2, 1, "C"), row(2, 2, "B"), row(3, 1, "C"), row(3, 3, None)]
    schema = ("snapshot_no bigint, taken_at timestamp_ntz, SEQ bigint, FIRST string, LAST string, AGE bigint, "
              "STATE string, ZIP string")
    folder, root = f"{tmp_path}/tables", f"{tmp_path}/log"

    def run(upto):
        known = spark.createDataFrame([r for r in snapshots if r[0] <= upto], schema)
        known.write.mode("overwrite").parquet(f"{folder}/customer_snapshots.parquet")
        log = customers.customer_cdc_log(spark, folder, root, "test_changes", "test_change_files")
        assert rows(spark.table("test_changes")) == rows(spark.table("test_change_files")) == rows(log)
        return [(r.SEQ, r.FIRST, r.OPERATION, r.DATA_CHANGE_DATETIME.day) for r in log.collect()]

    first = [(1, "A", "INSERT", 1), (2, "B", "INSERT", 1)]
    second = [*first, (1, "C", "UPDATE", 2)]
    third = [*second, (2, "B", "DELETE", 3), (3, None, "INSERT", 3)]
    assert sorted(run(1), key=str) == sorted(first, key=str)
    for _ in range(2):
        assert sorted(run(2), key=str) == sorted(second, key=str)
    for _ in range(2):
        assert sorted(run(3), key=str) == sorted(third, key=str)


def test_event_and_weather_tables_are_written(spark, small_folder):
    for job, table in [(clickstream.event_timeline, "test_timeline"), (clickstream.quarantined_lines, "test_bad_lines"),
                       (clickstream.sessionized_events, "test_sessionized"), (trips.normalize_weather, "test_weather")]:
        first = rows(job(spark, small_folder, table=table))
        assert first and rows(spark.table(table)) == first
        assert rows(job(spark, small_folder, table=table)) == first


def test_claims_of_a_day_are_added_to_the_history_once(spark, small_folder, tmp_path):
    days = [dt.date(2025, 6, 29), dt.date(2025, 6, 30), dt.date(2025, 6, 30)]
    batches = [rows(claims.ingest_claims(spark, small_folder, day, history_path=f"{tmp_path}/history")) for day in days]
    assert batches[1] == batches[2]
    assert rows(claims.read_history(spark, f"{tmp_path}/history")) == sorted(batches[0] + batches[1])


def test_policies_may_come_from_a_table(spark, small_folder):
    spark.read.parquet(f"{small_folder}/policies.parquet").createOrReplaceTempView("test_policies")
    found = rows(claims.enrich_claims(spark, small_folder, policies="test_policies", table="test_enriched"))
    assert found == rows(spark.table("test_enriched")) == rows(claims.enrich_claims(spark, small_folder))
