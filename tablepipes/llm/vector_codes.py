"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found through coarse grid cells.  For a cell that holds a
part, only those entries are kept that can be nearest to some point in it: an
entry drops out if its least distance to the cell's box exceeds another one's
greatest.  A task remembers these short lists by cell, and only their entries
are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.llm.vectors import is_finite, squared_distances, whole_numbers
from tablepipes.session import cut_lineage, scratch_path
from tablepipes.tables import read_table

#: Cells remembered at most; beyond that a task forgets all and finds them again when needed.
CELLS = 200_000
#: Vectors coded at a time.
ROWS = 2000
#: Labels whose sums are sent to every executor; more are joined by a shuffle.
BROADCAST_LABELS = 100_000

SUMS = pa.schema([("entry", pa.int32()), ("members", pa.int64()), ("total", pa.list_(pa.int64()))])
CODES = pa.schema([("id", pa.int64()), ("label", pa.string()), ("code", pa.string()), ("error", pa.int64())])


class Codebooks:
    """One codebook for each part position: ``entries`` has the shape (positions, entries, components)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.flat = entries.reshape(-1, entries.shape[2])
        spread = int(entries.max() - entries.min()) if entries.size else 0
        #: Cells are powers of two wide, about an eighth of the entries' spread.
        self.shift = max(0, (spread // 8).bit_length() - 1)
        self.lists: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """The entries worth comparing for each cell, given as its position and corner."""
        found = []
        for some in np.array_split(cells, len(cells) // 500 + 1):
            entries = self.entries[some[:, 0]]
            low = (some[:, 1:] << self.shift)[:, None]
            high = low + (1 << self.shift) - 1
            outside = np.maximum(np.maximum(low - entries, entries - high), 0)
            across = np.maximum(np.abs(entries - low), np.abs(entries - high))
            least, greatest = (outside ** 2).sum(axis=2), (across ** 2).sum(axis=2)
            kept = least <= greatest.min(axis=1, keepdims=True)
            found += [np.flatnonzero(row) + position * len(self.entries[0]) for row, position in zip(kept, some[:, 0])]
        return found

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each part and its squared distance; of equally near ones the first."""
        positions, size = len(self.entries), len(self.entries[0])
        parts = vectors.reshape(-1, self.flat.shape[1])
        cells = np.column_stack([np.tile(np.arange(positions), len(vectors)), parts >> self.shift])
        keys = np.ascontiguousarray(cells).view(np.dtype((np.void, cells.shape[1] * 8))).reshape(-1)
        distinct, first, cell = np.unique(keys, return_index=True, return_inverse=True)
        names = [key.tobytes() for key in distinct]
        if len(self.lists) + len(names) > CELLS:
            self.lists.clear()
        new = [i for i, name in enumerate(names) if name not in self.lists]
        self.lists.update(zip([names[i] for i in new], self._candidates(cells[first[new]])))
        lists = [self.lists[name] for name in names]
        lengths = np.array([len(found) for found in lists])
        begins = np.cumsum(lengths) - lengths
        times = lengths[cell]
        ends = np.cumsum(times)
        nth = np.arange(ends[-1]) - np.repeat(ends - times, times)
        entry = np.concatenate(lists)[np.repeat(begins[cell], times) + nth]
        far = squared_distances(np.repeat(parts, times, axis=0), self.flat[entry])
        least = np.minimum.reduceat(far, ends - times)
        tied = np.where(far == np.repeat(least, times), entry, len(self.flat))
        best = np.minimum.reduceat(tied, ends - times) % size
        return best.reshape(-1, positions), least.reshape(-1, positions)


def _in_parts(batch: pa.RecordBatch, column: int, scale: int, dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, batch.num_rows, ROWS):
        some = batch.slice(at, ROWS)
        yield some, whole_numbers(some.column(column), scale, dims)


def _improve(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; unused ones stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    positions, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = Codebooks(shared.value)
        members = np.zeros(positions * size, np.int64)
        totals = np.zeros((positions * size, width), np.int64)
        for batch in batches:
            for _, numbers in _in_parts(batch, 0, scale, positions * width):
                entry = (codebooks.nearest(numbers)[0] + np.arange(positions) * size).reshape(-1)
                np.add.at(members, entry, 1)
                np.add.at(totals, entry, numbers.reshape(-1, width))
        used = np.flatnonzero(members)
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(members[used]),
                                              pa.array(totals[used].tolist(), SUMS[2].type)], schema=SUMS)

    sums = vectors.select("v").mapInArrow(run, "entry int, members long, total array<long>")
    parts = sums.select("entry", "members", F.posexplode("total").alias("part", "total"))
    better = books.reshape(-1, width).copy()
    for row in parts.groupBy("entry", "part").agg(F.sum("members").alias("n"), F.sum("total").alias("t")).collect():
        better[row.entry, row.part] = row.t // row.n
    return better.reshape(books.shape)


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                   dims: int = 64, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """The code of each vector and the codebooks, shaped (parts, entries, components).

    Vectors are compared as whole numbers ``floor(scale * x)`` and cut into
    ``parts`` equal parts.  The codebooks start as the parts of the vectors
    with the smallest ids (at most 256 ``entries``) and are improved in
    ``rounds`` rounds over all vectors.  One row per vector, repeated ids too:
    its id, its label as text, ``code`` (two hex digits for each part) and
    ``error``, the squared distance between the vector and what its code stands for.

    Vectors that are null, hold a null or non-finite component, or have not
    exactly ``dims`` components get no row.
    """
    usable = vectors.where(is_finite(F.col(vector_col)) & (F.size(vector_col) == dims)) \
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                F.col(vector_col).cast("array<double>").alias("v"))
    first = [row.v for row in usable.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()]
    start = whole_numbers(pa.array(first, pa.list_(pa.float64())), scale, dims)
    books = np.ascontiguousarray(start.reshape(len(first), parts, dims // parts).transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        books = _improve(usable, books, scale)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = Codebooks(shared.value)
        for batch in batches:
            for some, numbers in _in_parts(batch, 2, scale, dims):
                best, far = codebooks.nearest(numbers)
                codes = [bytes(row).hex() for row in best.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(codes),
                                                  pa.array(far.sum(axis=1))], schema=CODES)

    return usable.mapInArrow(run, "id long, label string, code string, error long") \
        .withColumnsRenamed({"id": id_col, "label": label_col}), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of 16 bytes for all embeddings, with how much each label loses by them."""
    coded, books = encode_vectors(read_table(spark, folder, "embeddings"))
    path = scratch_path(spark, "vector-codes")
    coded.write.parquet(path)
    coded = spark.read.parquet(path)
    errors = cut_lineage(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    if errors.count() <= BROADCAST_LABELS:
        errors = F.broadcast(errors)
    text = ",".join(map(str, books.reshape(-1).tolist()))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))) \
        .select("vec_id", "code", "error", "label_error",
                F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"))
