"""Sinks written to a fresh folder and read back."""

from __future__ import annotations

import datetime as dt
import glob

from tablepipes.sinks.writers import (
    register_external_table,
    replace_catalog_table,
    timestamped_path,
    write_csv,
    write_jsonl,
    write_lakehouse_table,
    write_parquet,
)


def _text(folder: str, pattern: str) -> str:
    return "".join(open(p).read() for p in sorted(glob.glob(f"{folder}/{pattern}")))


def test_jsonl_writes_nulls_and_replaces(spark, tmp_path):
    out = str(tmp_path / "leads")
    df = spark.createDataFrame([("a", None)], "A string, B string")
    write_jsonl(df, out)
    write_jsonl(df, out)
    text = _text(out, "part-*")
    assert text.strip().splitlines() == ['{"A":"a","B":null}']


def test_csv_quotes_commas_and_writes_null_as_empty(spark, tmp_path):
    out = str(tmp_path / "csv")
    write_csv(spark.createDataFrame([('x, "y"', None, 3)], "a string, b string, n int").coalesce(1), out)
    lines = _text(out, "part-*.csv").splitlines()
    assert lines == ["a,b,n", '"x, ""y""",,3']


def test_export_time_goes_into_the_path():
    now = dt.datetime(2025, 9, 23, 12, 0, 0, tzinfo=dt.timezone.utc)
    path = timestamped_path("/exports/metrics_$EXPORT_TIMESTAMP.csv", now)
    assert path == f"/exports/metrics_{int(now.timestamp() * 1000)}.csv"
    assert len(path.split("_")[1].split(".")[0]) == 13


def test_lakehouse_append_adds_new_columns(spark, tmp_path):
    location = str(tmp_path / "lake")
    write_lakehouse_table(spark.createDataFrame([(1,)], "id int"), "lake_claims", path=location)
    write_lakehouse_table(spark.createDataFrame([(2, "Open")], "id int, status string"), "lake_claims",
                          mode="append")
    rows = sorted(tuple(r) for r in spark.table("lake_claims").select("id", "status").collect())
    assert rows == [(1, None), (2, "Open")]
    write_lakehouse_table(spark.createDataFrame([(3, "x", 1.5)], "id int, s string, v double"), "lake_claims",
                          path=location)
    assert spark.table("lake_claims").columns == ["id", "s", "v"]


def test_catalog_tables_are_replaced_not_appended(spark, tmp_path):
    first = spark.createDataFrame([(i,) for i in range(5)], "n int")
    second = spark.createDataFrame([(i,) for i in range(7)], "n int")
    replace_catalog_table(first, "replaced_table", str(tmp_path / "t"))
    replace_catalog_table(second, "replaced_table", str(tmp_path / "t"))
    assert spark.table("replaced_table").count() == 7
    write_parquet(first, str(tmp_path / "ext1"))
    register_external_table(spark, "external_table", str(tmp_path / "ext1"))
    write_parquet(second, str(tmp_path / "ext2"))
    register_external_table(spark, "external_table", str(tmp_path / "ext2"))
    assert spark.table("external_table").count() == 7
