"""JDBC writers and readers against an in-memory Derby database inside the test's own JVM.

Embedded Derby opens no port and no server; the database lives only in this
process, which is enough to check create-if-absent, append, replace,
range-partitioned reads, copies of new rows and repeated loads through Spark's
JDBC data source.  All rows are made up for these tests.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tablepipes.plans.customer_pii import mask_customer_pii
from tablepipes.plans.leads import high_value_leads
from tablepipes.sinks.database_loads import load_once
from tablepipes.sinks.writers import JdbcTarget, append_table, read_table_at, replace_table
from tablepipes.sources.databases import copy_new_rows, read_in_ranges, read_jdbc, read_queries

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(autouse=True, scope="module")
def derby_log_in_temp(spark, tmp_path_factory):
    """Keep Derby's log file out of the working directory."""
    log = tmp_path_factory.mktemp("derby") / "derby.log"
    spark.sparkContext._jvm.System.setProperty("derby.stream.error.file", str(log))


def _database() -> str:
    return f"jdbc:derby:memory:tp{uuid.uuid4().hex[:8]};create=true"


def test_append_creates_then_adds_and_replace_refills(spark):
    url = _database()
    target = JdbcTarget(url, "LEADS_COPY", DRIVER)
    rows = spark.createDataFrame([("Ann", 4000), ("Bo", 10)], "FIRST_NAME string, DEAL_VALUE int")
    append_table(rows, target)
    append_table(rows, target)
    assert read_table_at(spark, target).count() == 4
    replace_table(rows.filter(F.col("DEAL_VALUE") >= 4000), target)
    got = [tuple(r) for r in read_table_at(spark, target).collect()]
    assert got == [("Ann", 4000)]


def test_partitioned_query_read_matches_whole_read(spark):
    url = _database()
    rows = spark.createDataFrame([(i, f"c{i % 7}") for i in range(1, 501)], "ID int, CITY string")
    append_table(rows, JdbcTarget(url, "CUSTOMERS", DRIVER))
    whole = read_jdbc(spark, url, "SELECT ID, CITY FROM CUSTOMERS", DRIVER)
    split = read_jdbc(spark, url, "SELECT ID, CITY FROM CUSTOMERS", DRIVER, partition_column="ID",
                      lower_bound=1, upper_bound=500, num_partitions=4)
    assert split.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))
    counts = read_queries(spark, url, ["SELECT COUNT(*) AS N FROM CUSTOMERS",
                                       "SELECT COUNT(*) AS N FROM CUSTOMERS WHERE CAST(CITY AS VARCHAR(32)) = 'c0'"], DRIVER)
    assert [frame.first()[0] for frame in counts] == [500, 71]


def test_only_new_rows_are_copied(spark, tmp_path):
    source = JdbcTarget(_database(), "ORDERS", DRIVER)
    rows = lambda first, last: spark.range(first, last).select(F.col("id").alias("Id"), (F.col("id") % 3).alias("KIND"))
    ids = lambda df: sorted(row.Id for row in df.collect())
    append_table(rows(0, 0), source)
    path = str(tmp_path / "copy")
    assert ids(copy_new_rows(spark, source, "Id", path)) == []
    append_table(rows(1, 41), source)
    assert ids(copy_new_rows(spark, source, "Id", path, connections=4)) == list(range(1, 41))
    assert ids(copy_new_rows(spark, source, "Id", path)) == list(range(1, 41))
    # A row below the mark is not read again, so a change to it cannot show.
    append_table(rows(41, 61).union(rows(5, 6)), source)
    # A run that failed before it wrote its mark left some rows behind.
    rows(41, 50).withColumn("_load", F.lit(2)).write.partitionBy("_load").mode("append").parquet(f"{path}/rows")
    assert ids(copy_new_rows(spark, source, "Id", path)) == list(range(1, 61))
    assert [row.n for row in spark.read.parquet(f"{path}/rows").groupBy("_load").agg(F.count("*").alias("n"))
            .orderBy("_load").collect()] == [40, 20]


def test_rows_are_copied_by_the_time_they_came(spark, tmp_path):
    source = JdbcTarget(_database(), "VISITS", DRIVER)
    at = lambda *minutes: spark.createDataFrame([(m,) for m in minutes], "M int") \
        .select("M", F.timestamp_seconds(F.col("M") * 60 + F.lit(0.25)).alias("CAME_AT"))
    append_table(at(1, 2, 3), source)
    copy_new_rows(spark, source, "CAME_AT", str(tmp_path))
    append_table(at(4, 5), source)
    assert sorted(row.M for row in copy_new_rows(spark, source, "CAME_AT", str(tmp_path)).collect()) == [1, 2, 3, 4, 5]


def test_a_load_counts_once(spark):
    target = JdbcTarget(_database(), "VISITORS", DRIVER)
    rows = spark.createDataFrame([(1, "Ann"), (1, "Ann"), (2, None)], "id int, Name string")
    assert load_once(rows, target, "monday's") == 3
    assert load_once(rows, target, "monday's") == 3
    assert load_once(rows.limit(0), target, "empty") == 0
    # A run that failed while staging left rows there.
    append_table(rows, JdbcTarget(target.url, "VISITORS_STAGED", DRIVER))
    assert read_table_at(spark, target).count() == 3
    assert load_once(rows, target, "tuesday") == 3
    found = [(row.id, row.Name, row.LOAD_ID) for row in read_table_at(spark, target).collect()]
    assert sorted(found, key=str) == sorted([(i, n, load) for load in ("monday's", "tuesday")
                                             for i, n in [(1, "Ann"), (1, "Ann"), (2, None)]], key=str)


def test_leads_and_customers_come_from_a_database(spark, data_root):
    url, folder = _database(), f"{data_root}/odd"
    for table, job, column in [("leads", high_value_leads, "DEAL_VALUE"), ("customer_pii", mask_customer_pii, "id")]:
        source = JdbcTarget(url, table.upper(), DRIVER)
        append_table(spark.read.parquet(f"{folder}/{table}.parquet"), source)
        assert read_in_ranges(spark, source, column).rdd.getNumPartitions() > 1
        from_database = sorted(map(repr, job(spark, source).collect()))
        assert from_database == sorted(map(repr, job(spark, folder).collect())) != []
