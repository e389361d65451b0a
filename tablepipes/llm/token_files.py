"""Compressed files of token ids, in document order.

Documents are range-partitioned by id and each task writes its range as
segments: the documents' ids and lengths beside one payload of independently
coded blocks.  The container is Parquet, so Spark's commit protocol applies
and a lost executor's files are written again.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablepipes.llm import range_coder
from tablepipes.llm.batches import in_slices, to_batch
from tablepipes.llm.token_ids import tokenizer_path, word_tokenizer
from tablepipes.session import scratch_path, small_batches
from tablepipes.tables import read_table

#: A segment is closed when it holds this many ids.
SEGMENT_TOKENS = range_coder.BLOCK * range_coder.LANES
#: Texts tokenised at once, and documents returned at once.
BATCH = 500

SEGMENTS = pa.schema([("part", pa.int64()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("lengths", pa.list_(pa.int64())), ("blocks", pa.binary())])
DOCUMENTS = pa.schema([("part", pa.int64()), ("in_part", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])


def to_payload(ids: np.ndarray) -> bytes:
    """The block count, then checksum and length of each block, then the blocks."""
    coded = range_coder.encode(ids)
    head = struct.pack("<I", len(coded)) + b"".join(struct.pack("<II", check, len(data)) for check, data in coded)
    return head + b"".join(data for _, data in coded)


def from_payload(payload: bytes, count: int) -> np.ndarray:
    """The first ``count`` ids of a payload."""
    (n,) = struct.unpack_from("<I", payload)
    at, blocks = 4 + 8 * n, []
    for check, length in struct.iter_unpack("<II", payload[4: at]):
        blocks.append((check, payload[at: at + length]))
        at += length
    return range_coder.decode(blocks, count)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text to a new folder ``path``, in ascending order of the documents' ids.

    Each document ends with ``end_id``; null and empty texts are that id
    alone.  Ids must be below 65536.  Documents without an id come first;
    rows that repeat an id are all written, in any order.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())
    end = end_id.to_bytes(4, "little")

    def segment(part: int, first: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
        payload = to_payload(np.frombuffer(b"".join(texts), "<u4"))
        return to_batch([(part, first, doc_ids, [len(ids) // 4 for ids in texts], payload)], SEGMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(definition.value), TaskContext.get().partitionId()
        first, tokens, doc_ids, texts = 0, 0, [], []
        for some_ids, some_texts in in_slices(batches, BATCH):
            for doc_id, ids in zip(some_ids, tokenizer.encode(some_texts)):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                tokens += len(ids) // 4 + 1
                if tokens >= SEGMENT_TOKENS:
                    yield segment(part, first, doc_ids, texts)
                    first, tokens, doc_ids, texts = first + tokens, 0, [], []
        if doc_ids:
            yield segment(part, first, doc_ids, texts)

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id")
    with small_batches(spark, BATCH):
        ordered.mapInArrow(run, "part long, first_token long, doc_ids array<long>, lengths array<long>, blocks binary") \
            .write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, the end id included.
    Damaged blocks are an error.
    """
    files = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts, firsts, all_ids, all_lengths, payloads in in_slices(batches, 1):
            at, lengths = 0, all_lengths[0]
            tokens = from_payload(payloads[0], sum(lengths))
            for i in range(0, len(lengths), BATCH):
                rows = []
                for doc_id, length in zip(all_ids[0][i: i + BATCH], lengths[i: i + BATCH]):
                    rows.append((parts[0], firsts[0] + at, doc_id, tokens[at: at + length].tobytes()))
                    at += length
                yield to_batch(rows, DOCUMENTS)

    found = files.mapInArrow(run, "part long, in_part long, doc_id long, ids binary")
    # One row per written part, so this small window and the broadcast stay small.
    parts = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return found.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("in_part")).alias("start"), "ids")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as token files and read back: length and checksum of each document's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
