"""Database sources read through JDBC, whole or only what is new since the last time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablepipes.sinks.writers import JdbcTarget, overwrite_partitions
from tablepipes.tables import read_or_empty

#: Connections to the database at the same time.
CONNECTIONS = 8
MARKS_SCHEMA = "load_no bigint, newest string"


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | str | None = None,
              upper_bound: int | str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Run ``query`` on a database; with a numeric or time ``partition_column`` the read is split into ranges.

    Filters and projections applied afterwards are pushed into the database
    query where the dialect allows.
    """
    reader = spark.read.format("jdbc").option("url", url) \
        .option("dbtable", f"({query.strip().rstrip(';')}) q")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound) \
            .option("upperBound", upper_bound).option("numPartitions", num_partitions or CONNECTIONS)
    return reader.load()


def read_queries(spark: SparkSession, url: str, queries: list[str], properties: dict | None = None) -> list[DataFrame]:
    """One DataFrame per query, in order (PostgreSQL, MySQL, Oracle: any JDBC URL)."""
    return [read_jdbc(spark, url, q, properties) for q in queries]


def _range_of(spark: SparkSession, source: JdbcTarget, column: str) -> tuple[str | None, str | None]:
    """The smallest and largest value of a column, as text; the database finds them in its index."""
    name = source.quoted(column)
    ends = read_jdbc(spark, source.url, f"SELECT MIN({name}) AS LOW, MAX({name}) AS HIGH FROM {source.table}",
                     source.properties)
    return tuple(ends.select(*[F.col(c).cast("string") for c in ends.columns]).first())


def _read_between(spark: SparkSession, source: JdbcTarget, column: str, low: str | None, high: str | None,
                  connections: int) -> DataFrame:
    split = {"partition_column": column, "lower_bound": low, "upper_bound": high, "num_partitions": connections}
    return read_jdbc(spark, source.url, f"SELECT * FROM {source.table}", source.properties,
                     **(split if low is not None and low != high else {}))


def read_in_ranges(spark: SparkSession, source: JdbcTarget, column: str, connections: int = CONNECTIONS) -> DataFrame:
    """A whole database table, read over several connections.

    Each reads one range of ``column`` (whole numbers, dates or times); the
    ranges span the values that the table holds now.  Rows without a value
    are read too.
    """
    return _read_between(spark, source, column, *_range_of(spark, source, column), connections)


def copy_new_rows(spark: SparkSession, source: JdbcTarget, column: str, path: str,
                  connections: int = CONNECTIONS) -> DataFrame:
    """Add the rows that are new in a database table to its copy under ``path``, and return the copy.

    New are rows whose ``column`` (whole numbers, dates or times that only
    grow, never null) lies above the largest value copied so far.  The
    database sends no others.  A row that changed and got a new value comes
    again, beside its older version.

    That largest value is written after the rows.  A run that fails before
    leaves rows that no reader sees, and the next run writes them anew.
    """
    rows, marks = f"{path}/rows", f"{path}/marks"
    last = read_or_empty(spark, marks, MARKS_SCHEMA).agg(F.max_by(F.struct("load_no", "newest"), "load_no")).first()[0]
    load_no, copied = last or (0, None)
    smallest, newest = _range_of(spark, source, column)
    table = _read_between(spark, source, column, copied or smallest, newest, connections)
    value, kind = F.col(column), table.schema[column].dataType
    is_new = value <= F.lit(newest).cast(kind)
    if copied is not None:
        is_new &= value > F.lit(copied).cast(kind)
    if newest is not None and (copied is None or spark.range(1).select(
            F.lit(newest).cast(kind) > F.lit(copied).cast(kind)).first()[0]):
        load_no += 1
        overwrite_partitions(table.where(is_new).withColumn("_load", F.lit(load_no)), rows, ["_load"])
        spark.createDataFrame([(load_no, newest)], MARKS_SCHEMA).coalesce(1).write.mode("append").parquet(marks)
    copy = read_or_empty(spark, rows, table.schema.add("_load", LongType()))
    return copy.where(F.col("_load") <= load_no).drop("_load")
