"""Running offsets in a global key order without a single-partition window.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into one
task.  :func:`prefix_offsets` instead range-partitions the rows by the key,
takes a running sum inside each partition, and adds the totals of the
partitions before it.  Only one row per partition reaches the small final
window, so the cost is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablepipes.session import cut_lineage


def prefix_offsets(df: DataFrame, order_cols: list[str], count_col: str,
                   out_col: str = "offset", num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``count_col`` over all rows ordered before this row.

    ``order_cols`` must identify a row.  The range partitioning samples its
    bounds, so the partitioned rows are checkpointed once to keep partition
    ids stable if tasks are retried.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id())
    ranged = cut_lineage(ranged)

    inside = Window.partitionBy("_part").orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_within", F.coalesce(F.sum(count_col).over(inside), F.lit(0)))

    # One row per range partition: the window over it is tiny and its size is
    # bounded by the partition count, so broadcasting it is safe.
    totals = ranged.groupBy("_part").agg(F.sum(count_col).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))

    return within.join(F.broadcast(bases), "_part") \
        .withColumn(out_col, (F.col("_base") + F.col("_within")).cast("long")) \
        .drop("_part", "_within", "_base")
