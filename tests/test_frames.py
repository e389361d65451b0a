"""Frame helpers on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablepipes.operators.frames import (
    drop_matching,
    first_and_last,
    hash_key,
    join_on_different_keys,
    join_with_suffix,
    map_columns_of_type,
    union_diagonal,
)
from tablepipes.sinks.writers import write_many
from tablepipes.sources.files import read_csv


def test_column_set_helpers(spark):
    df = spark.createDataFrame([(1, " a ", "x")], "id bigint, name string, tmp_1 string")
    assert drop_matching(df, "tmp_.*").columns == ["id", "name"]
    assert map_columns_of_type(df, "string", F.trim).first().name == "a"


def test_joins_and_unions(spark):
    left = spark.createDataFrame([(1, "l"), (2, "m")], "k int, v string")
    right = spark.createDataFrame([(1, "r")], "k int, v string")
    got = join_with_suffix(left, right, ["k"], "left").orderBy("k").collect()
    assert [tuple(r) for r in got] == [(1, "l", "r"), (2, "m", None)]
    other = spark.createDataFrame([(1, "r")], "key int, w string")
    joined = join_on_different_keys(left, other, ["k"], ["key"])
    assert joined.columns == ["k", "v", "w"]
    stacked = union_diagonal(left, other.withColumnRenamed("key", "k"), left)
    assert stacked.count() == 5 and set(stacked.columns) == {"k", "v", "w"}


def test_first_last_and_keys(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z"), ("b", 1, "q")], "g string, o int, v string")
    got = {r.g: (r.first, r.last) for r in first_and_last(df, ["g"], "o", "v").collect()}
    assert got == {"a": ("x", "z"), "b": ("q", "q")}
    only = {r.g: (r.first, r.last) for r in first_and_last(df, ["g"], "o", "v", F.col("o") > 1).collect()}
    assert only == {"a": ("y", "z"), "b": (None, None)}
    assert dict(df.select(hash_key("g").alias("h")).dtypes)["h"] == "bigint"


def test_csv_round_trip_and_fan_out(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text('a,b\n"x, ""y""",2\n,3\n')
    df = read_csv(spark, str(path))
    assert [tuple(r) for r in df.collect()] == [('x, "y"', "2"), (None, "3")]
    seen = []
    write_many([df, df.limit(1)], [lambda d: seen.append(d.count()), lambda d: seen.append(d.count())])
    assert seen == [2, 1]


def test_monthly_parquet_files_merge_drifting_columns(spark, tmp_path):
    from tablepipes.sources.files import read_parquet_files
    jan, feb = str(tmp_path / "2025-01"), str(tmp_path / "2025-02")
    spark.createDataFrame([(1, 2.5)], "VendorID int, fare double").write.parquet(jan)
    spark.createDataFrame([(2, 3.5, 1)], "VendorID int, fare double, cbd_fee int").write.parquet(feb)
    merged = read_parquet_files(spark, jan, feb)
    assert sorted(merged.columns) == ["VendorID", "cbd_fee", "fare"]
    assert sorted((r.VendorID, r.cbd_fee) for r in merged.collect()) == [(1, None), (2, 1)]
