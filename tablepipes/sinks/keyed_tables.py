"""Tables of current rows, kept in buckets of their keys so that a merge touches few of them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablepipes.session import cut_lineage
from tablepipes.sinks.writers import overwrite_partitions
from tablepipes.tables import read_or_empty

#: Buckets of a new table; about 1 GB of rows each is a good size.
BUCKETS = 32


def merge_into_table(path: str, schema: StructType, changes: DataFrame, keys: Sequence[str],
                     merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Merge ``changes`` into the Parquet table at ``path``, made when absent, and return the table.

    ``merge`` gets the current rows and the changes of the same keys, and
    returns the new rows.  Only buckets that hold a changed key are read and
    replaced.  ``merge`` must keep a row for every key (deleted ones marked),
    and give the same rows when changes are merged again: then a run that
    fails can be repeated.  ``buckets`` must stay the same for a table.
    """
    spark = changes.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    changes = cut_lineage(changes.withColumn("_bucket", bucket))
    touched = [row[0] for row in changes.select("_bucket").distinct().collect()]
    stored = StructType([*schema.fields]).add("_bucket", "integer")
    if touched:
        current = read_or_empty(spark, path, stored).where(F.col("_bucket").isin(touched))
        merged = merge(current.drop("_bucket"), changes.drop("_bucket")).select(schema.names)
        # The new rows are written apart first, since the old ones are still read.
        merged = cut_lineage(merged.withColumn("_bucket", bucket).repartition("_bucket"))
        overwrite_partitions(merged, path, ["_bucket"])
    return read_or_empty(spark, path, stored).drop("_bucket")
