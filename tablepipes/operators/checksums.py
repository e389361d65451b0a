"""Comparing a table with its copy by checksums, without moving or sorting their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of keys that are compared; more of them point to a difference more closely.
BUCKETS = 1000


def bucket_checksums(df: DataFrame, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Rows and checksum of each bucket of keys; the order of rows and how they are split do not matter."""
    row = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in (0, 1)]
    return df.groupBy(F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(",", *sums).alias("checksum"))


def differing_buckets(source: DataFrame, copy: DataFrame, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Buckets in which a copy has other rows than its source, with both counts; no row if the copy is true.

    Repeated rows count each time.  The columns of ``source`` are compared,
    as text; ``copy`` may have more.
    """
    one = bucket_checksums(source, keys, buckets).withColumnsRenamed({"rows": "source_rows", "checksum": "_source"})
    two = bucket_checksums(copy.select(source.columns), keys, buckets).withColumnsRenamed({"rows": "copy_rows", "checksum": "_copy"})
    return one.join(two, "bucket", "full").filter(~F.col("_source").eqNullSafe(F.col("_copy"))) \
        .select("bucket", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("source_rows", "copy_rows")])
