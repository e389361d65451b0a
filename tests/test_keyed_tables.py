"""Merges rewrite only the buckets of changed keys.  All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StructType

from tablepipes.plans.customers import CDC_SCHEMA, CURRENT_SCHEMA, merge_changes
from tablepipes.sinks.keyed_tables import merge_into_table


def test_a_merge_rewrites_only_the_buckets_of_changed_keys(spark, tmp_path):
    path, schema = tmp_path / "current", StructType.fromDDL(CURRENT_SCHEMA)

    def merge(day: int, *changes: tuple) -> dict:
        rows = [(key, name, None, None, None, None, kind, dt.datetime(2025, 1, day)) for key, name, kind in changes]
        table = merge_into_table(str(path), schema, spark.createDataFrame(rows, CDC_SCHEMA), ["SEQ"], merge_changes)
        return {row.SEQ: row.FIRST for row in table.where("NOT deleted").collect()}

    files = lambda: {file.parent.name: file.name for file in path.glob("_bucket=*/*.parquet")}
    assert merge(1) == {}
    names = {key: f"n{key}" for key in [None, *range(100)]}
    assert merge(1, *[(key, name, "INSERT") for key, name in names.items()]) == names
    before = files()
    changes = [(7, "new", "UPDATE"), (8, "n8", "DELETE"), (200, "added", "INSERT")]
    expected = {key: name for key, name in names.items() if key != 8} | {7: "new", 200: "added"}
    assert merge(2, *changes) == expected
    assert 1 <= sum(before[bucket] != name for bucket, name in files().items()) <= 3
    assert merge(2, *changes) == merge(1, (8, "n8", "INSERT")) == expected
