"""Loading a database table so that a load counts once, however often it is run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepipes.session import cut_lineage
from tablepipes.sinks.writers import JdbcTarget

#: Column of the target that names the load a row came with.
LOAD_COLUMN = "LOAD_ID"


def load_once(df: DataFrame, target: JdbcTarget, load_id: str, connections: int = 8) -> int:
    """Add all rows of ``df`` to a database table, or none if the load ``load_id`` is there already.

    The rows go to a staging table (``<table>_STAGED``) over several
    connections first.  One statement, which the database does wholly or not
    at all, then moves them to the target, if the staging table holds exactly
    the rows of ``df`` and the target none of this load.  So a run that fails
    at any point can be repeated.

    The target gets a column ``LOAD_ID``; it is created when absent.  Returns
    the rows of this load in the target.  Loads of one target must not run at
    the same time, since they share the staging table.
    """
    spark = df.sparkSession
    df = cut_lineage(df)  # a repeated task must write the same rows
    expected = df.count()
    options = {**target.properties, "numPartitions": str(connections)}
    marked = df.limit(0).withColumn(LOAD_COLUMN, F.lit(load_id))
    marked.write.option("createTableColumnTypes", f"{LOAD_COLUMN} VARCHAR(200)") \
        .jdbc(target.url, target.table, mode="append", properties=options)
    staged = f"{target.table}_STAGED"
    df.write.jdbc(target.url, staged, mode="overwrite", properties=options)

    columns = ", ".join(map(target.quoted, df.columns))
    marker, name = target.quoted(LOAD_COLUMN), "'" + load_id.replace("'", "''") + "'"
    move = (f"INSERT INTO {target.table} ({columns}, {marker}) SELECT {columns}, {name} FROM {staged} "
            f"WHERE (SELECT COUNT(*) FROM {staged}) = {expected} "
            f"AND NOT EXISTS (SELECT 1 FROM {target.table} WHERE {marker} = {name})")
    # The statement runs on the connection that then counts the rows.
    count = spark.read.format("jdbc").options(**target.properties).option("url", target.url) \
        .option("sessionInitStatement", move) \
        .option("query", f"SELECT COUNT(*) AS N FROM {target.table} WHERE {marker} = {name}").load()
    loaded = int(count.first()[0])
    if expected and not loaded:
        raise RuntimeError(f"{staged} does not hold the {expected} rows of load {load_id}; run the load again")
    df.limit(0).write.jdbc(target.url, staged, mode="overwrite", properties=options)
    return loaded
