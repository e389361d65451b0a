"""Merging the small files that many small appends leave in a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.session import cut_lineage, scratch_path
from tablepipes.sinks.writers import overwrite_partitions

FILE_BYTES = 128 << 20


def crowded_partitions(table: DataFrame, partition: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Partitions with more files than their bytes need: the partition's value, ``files`` and ``needed``."""
    file = F.struct("_metadata.file_path", "_metadata.file_size")
    files = table.select(partition, file.alias("file")).distinct()
    return files.groupBy(partition).agg(
        F.count(F.lit(1)).alias("files"), F.ceil(F.sum("file.file_size") / file_bytes).alias("needed")).where("files > needed")


def merge_small_files(spark: SparkSession, path: str, schema: str, partition: str, file_bytes: int = FILE_BYTES) -> int:
    """Rewrite the partitions of a Parquet table that have too many files; returns how many those were.

    The table keeps its rows, repeated ones too.  Partitions that are fine are
    neither read nor written.  The merged rows are written beside the table
    first, so they exist at any time.  Nothing else may write to these
    partitions meanwhile.
    """
    table = spark.read.schema(schema).parquet(path)
    crowded = cut_lineage(crowded_partitions(table, partition, file_bytes))
    values = [row[0] for row in crowded.select(partition).collect()]
    if not values:
        return 0
    # The literal values keep all other partitions from being read.
    chosen = F.col(partition).isin([value for value in values if value is not None])
    chosen = F.coalesce(chosen, F.lit(False)) | F.col(partition).isNull() if None in values else chosen
    needed = F.broadcast(crowded.select(F.col(partition).alias("_of"), F.col("needed").alias("_needed")))
    share = F.pmod(F.xxhash64(*[c for c in table.columns if c != partition]), F.col("_needed"))
    merged = scratch_path(spark, "merged-files")
    table.where(chosen).join(needed, F.col(partition).eqNullSafe(F.col("_of"))).withColumn("_share", share) \
        .repartition(partition, "_share").select(table.columns).write.partitionBy(partition).parquet(merged)
    overwrite_partitions(spark.read.schema(schema).parquet(merged), path, [partition])
    return len(values)
