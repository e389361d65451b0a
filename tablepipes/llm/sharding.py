"""Equal shards by histogram sort.

Documents are ordered by a hash of their text, so that shards are well mixed
and equal texts lie together.  Candidate boundaries are prefixes of that key.
Each round counts exactly how many bytes and rows lie between neighbouring
boundaries over all partitions and divides the intervals that are still too
heavy.  When every interval is light, the shard boundaries are picked among
them and the documents are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import LongType, StringType, IntegerType, StructField, StructType

from tablepipes.session import cut_lineage
from tablepipes.tables import read_table

#: Hexadecimal digits of the key added per round: 4096 new boundaries in each divided interval.
DIGITS = 3
#: Digits of the key that come from the text; the rest come from the id and part equal texts.
TEXT_DIGITS = 16
KEY_DIGITS = 32


def _key(id_col: str, text_col: str) -> Column:
    digits = lambda value: F.lpad(F.hex(F.xxhash64(value)), 16, "0")
    return F.concat(digits(F.col(text_col)), digits(F.col(id_col)))


def _interval(divided: list[list[str]]) -> Column:
    """The key prefix that names a row's interval, when those in ``divided`` (by depth) have been divided."""
    name = F.substring("key", 1, DIGITS * (len(divided) + 1))
    for depth in range(len(divided), 0, -1):
        prefix = F.substring("key", 1, DIGITS * depth)
        name = F.when(prefix.isin(divided[depth - 1]), name).otherwise(prefix)
    return name


def _intervals(keys: DataFrame, shards: int, tolerance: float) -> tuple[list[list[str]], list[tuple[str, int, int]]]:
    """Intervals of the key with their bytes and rows, in key order, none heavier than the tolerance allows."""
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    most_bytes, most_rows = tolerance * total / shards, max(1.0, tolerance * rows / shards)
    divided: list[list[str]] = []
    done: list[tuple[str, int, int]] = []
    rest = keys
    while True:
        prefix = F.substring("key", 1, DIGITS * (len(divided) + 1)).alias("prefix")
        # At most 4096 rows for each divided interval, of which there are few: each holds a share of the total.
        counted = [tuple(r) for r in rest.groupBy(prefix).agg(F.sum("size"), F.count("*")).collect()]
        heavy = [p for p, size, n in counted
                 if len(p) < KEY_DIGITS and n > 1 and (size > most_bytes or n > most_rows)]
        done += [c for c in counted if c[0] not in set(heavy)]
        if not heavy:
            return divided, sorted(done)
        divided.append(heavy)
        rest = rest.where(F.substring("key", 1, DIGITS * len(divided)).isin(heavy))


def _place(intervals: list[tuple[str, int, int]], shards: int, tolerance: float) -> list[tuple[str, int, int]]:
    """Shard and first slot of each interval: cuts fall next to equal steps of the running byte count."""
    total = sum(size for _, size, _ in intervals)
    ends, below = [0], 0
    for _, size, _ in intervals:
        below += size
        ends.append(below)
    # A cut between different texts is taken if one is within the tolerance; else any nearest cut.
    whole = [i for i in range(len(ends)) if i in (0, len(intervals))
             or intervals[i - 1][0][:TEXT_DIGITS] != intervals[i][0][:TEXT_DIGITS]]
    cuts = []
    for k in range(1, shards):
        aim = total * k / shards
        cut = min(whole, key=lambda i: abs(ends[i] - aim))
        if abs(ends[cut] - aim) > tolerance * total / shards:
            cut = min(range(len(ends)), key=lambda i: abs(ends[i] - aim))
        cuts.append(cut)
    placed, slots = [], [0] * shards
    for i, (prefix, _, rows) in enumerate(intervals):
        shard = sum(cut <= i for cut in cuts)
        placed.append((prefix, shard, slots[shard]))
        slots[shard] += rows
    return placed


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.02,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``, in shards of nearly equal bytes.

    A document weighs its UTF-8 bytes plus one (null: one).  Slots count from
    0 in each shard without gaps.  Shards differ from the mean by about
    ``tolerance`` of it, or by one document if that is larger.  Equal texts
    share a shard unless a cut through them is needed for that.  Rows equal
    in text and id stay together.  Columns of ``docs`` named like the new
    ones are replaced.
    """
    spark = docs.sparkSession
    kept = docs.drop("size", "shard", "slot")
    sized = docs.select(F.struct(*kept.columns).alias("row"),
                        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
                        _key(id_col, text_col).alias("key"))
    keys = cut_lineage(sized.select("key", "size"))
    divided, intervals = _intervals(keys, shards, tolerance)
    schema = StructType([StructField("interval", StringType()), StructField("shard", IntegerType()),
                         StructField("first_slot", LongType())])
    # Its length depends on the number of shards and the tolerance, not on the documents.
    places = F.broadcast(spark.createDataFrame(_place(intervals, shards, tolerance), schema))
    inside = Window.partitionBy("interval").orderBy("key")
    return (sized.withColumn("interval", _interval(divided)).withColumn("nth", F.row_number().over(inside))
            .join(places, "interval")
            .select("row.*", "size", "shard", (F.col("first_slot") + F.col("nth") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of the corpus with nearly equal bytes, each document by its size and checksum."""
    placed = shard_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
