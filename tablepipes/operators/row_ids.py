"""Ids for the rows of a table that has no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of one row that a task writes out at a time.
COPIES = 10_000


def with_row_ids(df: DataFrame, source: str, id_col: str = "row_id", source_col: str = "source",
                 copies: int = COPIES) -> DataFrame:
    """Add the name of the rows' ``source`` and an id that no other row has.

    The id is a hash of the source and all columns, and the row's number among
    equal rows.  It stays the same however the input is split or ordered, and
    when other rows are added.  Equal rows are counted before they are
    shuffled.  A row with more than ``copies`` copies is then written out by
    several tasks.
    """
    content = F.sha2(F.to_json(F.struct(F.lit(source).alias("source"), F.struct(*df.columns).alias("row"))), 256)
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_count"))
    few = counted.filter(F.col("_count") <= copies).withColumn("_first", F.lit(1).cast("long"))
    many = counted.filter(F.col("_count") > copies) \
        .withColumn("_first", F.explode(F.sequence(F.lit(1).cast("long"), "_count", F.lit(copies).cast("long")))) \
        .repartition("_first", *df.columns)
    last = F.least(F.col("_first") + (copies - 1), "_count")
    return few.unionByName(many).withColumn("_nth", F.explode(F.sequence("_first", last))) \
        .select(F.concat_ws("-", content, "_nth").alias(id_col), F.lit(source).alias(source_col), *df.columns)
