"""Packing tokenised documents into sequences of a fixed length, best-two-fit.

A sequence is filled greedily with the largest pieces that fit; then its
smallest piece gives way to two waiting pieces if those fill the gap more
tightly.  Each task packs the documents it reads, in windows of a few thousand
sequences, without a shuffle.  What a window cannot fill well is left over.
The leftovers of all tasks, a small part of the corpus, are then packed
together, so the number of sequences hardly depends on how the input is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.llm.batches import in_slices, to_batch
from tablepipes.llm.token_ids import tokenizer_path, word_tokenizer
from tablepipes.session import scratch_path, small_batches
from tablepipes.tables import read_table

#: Tokens held at once by a task before they are packed: 4 bytes each.
WINDOW_TOKENS = 8_000_000
#: Sequences filled to a smaller share than this are packed again with those of other windows.
WELL_FILLED = 0.98
#: Texts tokenised at once, and pieces returned at once.
BATCH = 500

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

PIECES_SQL = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
#: Numbers of sequences of the second pass start here, above those of any task of the first.
SECOND_PASS = 1 << 62


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``sizes`` in bins of ``capacity``; every size is from 1 to ``capacity``."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    present = 0  # bit n: a piece of size n waits
    for i, size in enumerate(sizes):
        waiting[size].append(i)
        present |= 1 << size

    def largest(most: int) -> int:
        return (present & ((1 << (most + 1)) - 1)).bit_length() - 1

    def take(size: int) -> int:
        nonlocal present
        i = waiting[size].pop()
        if not waiting[size]:
            present ^= 1 << size
        return i

    bins = []
    while present:
        held, gap = [], capacity
        while gap and (size := largest(gap)) > 0:
            held.append(take(size))
            gap -= size
        if gap and present and len(held) > 1:
            smallest = sizes[held[-1]]
            room, best, pair = gap + smallest, smallest, None
            first = largest(room - 1)
            while first > 0 and 2 * first >= best and best < room:
                second = largest(min(first, room - first))
                if second == first and len(waiting[first]) == 1:
                    second = largest(first - 1)
                if second > 0 and first + second > best:
                    best, pair = first + second, (first, second)
                first = largest(first - 1)
            if pair:
                back = held.pop()
                held += [take(size) for size in pair]
                waiting[smallest].append(back)
                present |= 1 << smallest
        bins.append(held)
    return bins


def _cut(doc_id: int | None, ids: bytes, capacity: int) -> list[tuple]:
    """Pieces (doc_id, piece, start, length, ids) of one document; only its first may be short."""
    n = len(ids) // 4
    ends = range((n - 1) % capacity + 1, n + 1, capacity)
    starts = [0, *ends][: len(ends)]
    return [(doc_id, k, a, b - a, ids[4 * a: 4 * b]) for k, (a, b) in enumerate(zip(starts, ends))]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a packed sequence.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers;
    a document's tokens end with ``end_id``.  Documents longer than
    ``capacity`` are cut into full pieces after a first one that may be
    shorter.  A sequence is the pieces of one ``sequence_id`` by ``offset``.
    Null and empty texts are the end id alone.  Rows that repeat an id are
    packed as they come; other columns are ignored.

    The packed pieces are written to the shared scratch folder, where those
    left over are found.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())
    end = end_id.to_bytes(4, "little")

    def packed(window: list[tuple], first_sequence: int, least: float = 0) -> Iterator[pa.RecordBatch]:
        """Pieces with their places; those of sequences filled to less than ``least`` have none yet."""
        rows = []
        for sequence, held in enumerate(pack([piece[3] for piece in window], capacity), first_sequence):
            offset, placed = 0, sum(window[i][3] for i in held) >= least
            for i in held:
                rows.append((*window[i], sequence, offset) if placed else (*window[i], None, None))
                offset += window[i][3]
            if len(rows) >= BATCH:
                yield to_batch(rows, PIECES)
                rows = []
        if rows:
            yield to_batch(rows, PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        sequence = TaskContext.get().partitionId() << 40
        window, tokens = [], 0
        for doc_ids, texts in in_slices(batches, BATCH):
            for doc_id, ids in zip(doc_ids, tokenizer.encode(texts)):
                window += _cut(doc_id, ids + end, capacity)
                tokens += len(ids) // 4 + 1
            if tokens >= WINDOW_TOKENS:
                yield from packed(window, sequence, WELL_FILLED * capacity)
                sequence += len(window)
                window, tokens = [], 0
        if window:
            yield from packed(window, sequence, WELL_FILLED * capacity)

    def run_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window = [row for columns in in_slices(batches, BATCH) for row in zip(*columns)]
        if window:
            yield from packed(window, SECOND_PASS + (TaskContext.get().partitionId() << 40))

    path = scratch_path(spark, "packed-pieces")
    with small_batches(spark, BATCH):
        docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, PIECES_SQL).write.parquet(path)
    pieces = spark.read.parquet(path)
    left = pieces.where("sequence_id IS NULL")
    windows = (left.agg(F.sum("length")).first()[0] or 0) // WINDOW_TOKENS + 1
    again = left.drop("sequence_id", "offset").repartition(windows).mapInArrow(run_again, PIECES_SQL)
    return pieces.where("sequence_id IS NOT NULL").unionByName(again)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus in sequences of 1024 tokens: where each piece lies, and its checksum."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
