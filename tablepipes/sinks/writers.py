"""Writers for exported tables.

Spark writes a folder of part files where a single-process tool writes one
file; every writer here takes a folder path.  Writers that replace a
destination do so atomically per Spark's commit protocol, so a retried run
leaves the same result as one run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.session import scratch_path

EXPORT_TIMESTAMP = "$EXPORT_TIMESTAMP"


def export_timestamp(now: dt.datetime | None = None) -> str:
    """The export time as 13-digit epoch milliseconds (UTC)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return str(int(now.timestamp() * 1000))


def timestamped_path(template: str, now: dt.datetime | None = None) -> str:
    """Substitute the export time into ``template`` once per run, so older exports stay."""
    return template.replace(EXPORT_TIMESTAMP, export_timestamp(now))


def write_jsonl(df: DataFrame, path: str) -> None:
    """Replace a JSON Lines export; null fields are written as ``null``, not omitted."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header; null is an empty field, quotes are escaped by doubling, outer white space stays."""
    df.write.mode(mode).options(header=True, escape='"', nullValue="", ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write a folder of Parquet files; ``overwrite`` replaces all of it, also partitions that ``df`` lacks."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` (others untouched)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)


def replace_catalog_table(df: DataFrame, table: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Create the catalog table over the exported data, or replace it when it exists.

    With ``fmt="iceberg"`` (an Iceberg catalog configured on the session) the
    table is replaced through the v2 writer; otherwise a Parquet table is
    written at ``path`` and registered in the session catalog.
    """
    if fmt == "iceberg":
        df.writeTo(table).using("iceberg").createOrReplace()
        return
    writer = df.write.mode("overwrite").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_lakehouse_table(df: DataFrame, table: str, mode: str = "overwrite", path: str | None = None,
                          fmt: str = "parquet") -> None:
    """Replace or append a lakehouse table, letting its schema gain new columns.

    On append, columns missing from the existing table are added first with
    ``ALTER TABLE ... ADD COLUMNS`` so the write does not fail; on replace the
    new schema simply takes over.
    """
    spark = df.sparkSession
    if mode == "append" and spark.catalog.tableExists(table):
        existing = {f.name.lower() for f in spark.table(table).schema.fields}
        added = [f for f in df.schema.fields if f.name.lower() not in existing]
        if added:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        target = spark.table(table).columns
        df = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in target],
                       *[c for c in df.columns if c not in target])
        df.write.mode("append").format(fmt).saveAsTable(table)
        return
    writer = df.write.mode("overwrite").format(fmt).option("overwriteSchema", True)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def register_external_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> None:
    """Create the catalog table over files already exported to ``path``, replacing an older one.

    An external table with the same columns is only pointed to the new files,
    so that readers always find it.
    """
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "EXTERNAL" \
            and spark.table(table).schema == spark.read.format(fmt).load(path).schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source=fmt)


@dataclass(frozen=True)
class JdbcTarget:
    """A database table reached through JDBC; ``properties`` carry user, password and driver."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)

    def quoted(self, column: str) -> str:
        """A column's name as the database's SQL writes it, with upper and lower case kept."""
        mark = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return f"{mark}{column.replace(mark, 2 * mark)}{mark}"


def write_jdbc(df: DataFrame, target: JdbcTarget, mode: str = "append", num_partitions: int | None = None) -> None:
    """Write to a database table: ``append`` (creating it when absent) or ``overwrite`` to replace it.

    ``num_partitions`` caps concurrent connections to the database.
    """
    if num_partitions:
        df = df.coalesce(num_partitions)
    df.write.jdbc(target.url, target.table, mode=mode, properties=dict(target.properties))


def replace_table(df: DataFrame, destination: JdbcTarget | str, path: str | None = None) -> None:
    """Replace a database table (JDBC) or a catalog table with ``df``.

    A JDBC table is truncated and refilled, so its definition and grants stay;
    a catalog table is rewritten at ``path`` when one is given.
    """
    if isinstance(destination, JdbcTarget):
        df.write.mode("overwrite").option("truncate", True) \
            .jdbc(destination.url, destination.table, properties=dict(destination.properties))
    else:
        replace_catalog_table(df, destination, path)


def append_table(df: DataFrame, destination: JdbcTarget | str, path: str | None = None) -> None:
    """Append ``df`` to a database or catalog table, creating the table when it does not exist."""
    if isinstance(destination, JdbcTarget):
        write_jdbc(df, destination, mode="append")
        return
    writer = df.write.mode("append").format("parquet")
    if path and not df.sparkSession.catalog.tableExists(destination):
        writer = writer.option("path", path)
    writer.saveAsTable(destination)


def read_table_at(spark: SparkSession, source: JdbcTarget | str) -> DataFrame:
    """Read back a database table (JDBC) or a catalog table."""
    if isinstance(source, JdbcTarget):
        return spark.read.jdbc(source.url, source.table, properties=dict(source.properties))
    return spark.table(source)


def stored_table(df: DataFrame, destination: JdbcTarget | str, path: str | None = None) -> DataFrame:
    """Replace a table with ``df`` and read it back.

    The files of a catalog table go to ``path``, by default a new folder of
    the shared scratch space.
    """
    spark = df.sparkSession
    if isinstance(destination, str) and path is None:
        path = scratch_path(spark, destination)
    replace_table(df, destination, path)
    return read_table_at(spark, destination)


def write_many(frames: Sequence[DataFrame], writers: Sequence) -> None:
    """Send the i-th frame to the i-th writer (a function of one DataFrame); counts must match."""
    if len(frames) != len(writers):
        raise ValueError(f"{len(frames)} frames for {len(writers)} destinations")
    for frame, write in zip(frames, writers):
        write(frame)
