"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is put in a bin, and each bin has an addend in a
lookup table; so has each pair of bins of a few interacting features.  The
tables are grown by cyclic boosting: feature after feature, a shallow tree is
fitted to what the model still gets wrong.  A score is a sum of lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.llm.batches import in_slices, to_batch
from tablepipes.llm.characters import codes_of, folded, word_hashes
from tablepipes.llm.selection import only_documents, without_documents
from tablepipes.tables import read_table

#: Labelled documents learned from at most; a hash of their id chooses them.
LEARNED_DOCUMENTS = 20_000
BINS = 32
ROUNDS = 150
RATE = 0.1
#: Interacting pairs, and rounds for them.
PAIRS, PAIR_ROUNDS = 6, 50
#: Least number of documents in a leaf of a tree.
LEAF = 10
THRESHOLD = 0.3

SCORES = pa.schema([("id", pa.int64()), ("score", pa.float64())])

#: Kinds of characters: other, space, lower case, upper case, digit, sentence mark, other ASCII sign.
OTHER, SPACE, LOWER, UPPER, DIGIT, MARK, SIGN = range(7)


def _kinds() -> np.ndarray:
    """The kind of each code point below 0x3000; later ones count as lower-case letters."""
    def kind(char: str) -> int:
        if char.isspace():
            return SPACE
        if char.isalpha():
            return UPPER if char.isupper() else LOWER
        if char.isdigit():
            return DIGIT
        return MARK if char in ".,;:'\"?-()" else SIGN if char.isascii() else OTHER
    return np.array([*map(kind, map(chr, range(0x3000))), LOWER])


KINDS = _kinds()


def features(text: str | None) -> list[float]:
    """Length, make-up and repetition of a text; null counts as empty."""
    codes = codes_of(text or "")
    size = max(1, len(codes))
    kinds = np.bincount(KINDS[np.minimum(codes, 0x3000)], minlength=7)
    words = word_hashes(folded(text)[0])
    distinct, times = np.unique(words, return_counts=True)
    lines = [line for line in (text or "").split("\n") if line]
    count = max(1, len(words))
    return [float(np.log1p(len(codes))), kinds[UPPER] / max(1, kinds[UPPER] + kinds[LOWER]), kinds[DIGIT] / size,
            kinds[MARK] / size, kinds[SIGN] / size, kinds[SPACE] / size, kinds[OTHER] / size, size / count,
            len(distinct) / count, float(times.max(initial=0)) / count, len(set(lines)) / max(1, len(lines)),
            float(np.log1p(size / max(1, len(lines))))]


def _leaves(gain: np.ndarray, weight: np.ndarray, count: np.ndarray, depth: int) -> np.ndarray:
    """Newton steps of a shallow tree over ordered bins: each split is the best for its part."""
    if depth and len(gain) > 1:
        g, w, n = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1], np.cumsum(count)[:-1]
        value = g ** 2 / (w + 1) + (gain.sum() - g) ** 2 / (weight.sum() - w + 1)
        value[(n < LEAF) | (count.sum() - n < LEAF)] = -1
        cut = int(np.argmax(value)) + 1
        if value[cut - 1] > gain.sum() ** 2 / (weight.sum() + 1) + 1e-9:
            return np.concatenate([_leaves(gain[part], weight[part], count[part], depth - 1)
                                   for part in (slice(None, cut), slice(cut, None))])
    return np.full(len(gain), gain.sum() / (weight.sum() + 1))


class AdditiveModel:
    """Lookup tables for binned features and for pairs of them."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        inner = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, inner)) if len(column) else column for column in rows.T]
        self.tables = [np.zeros(len(edges) + 1) for edges in self.edges]
        self.pairs: list[tuple[int, int, np.ndarray]] = []
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        bins, sums = self._bins(rows), np.full(len(labels), self.base)
        for _ in range(ROUNDS):
            for table, column in zip(self.tables, bins):
                self._grow(table, column, sums, labels, lambda *sides: _leaves(*sides, depth=2))
        chosen = sorted(combinations(range(len(bins)), 2), key=lambda pair: -self._promise(bins, pair, sums, labels))
        for i, j in chosen[:PAIRS]:
            self.pairs.append((i, j, np.zeros((len(self.tables[i]), len(self.tables[j])))))
        for _ in range(PAIR_ROUNDS):
            for i, j, table in self.pairs:
                flat = bins[i] * table.shape[1] + bins[j]
                self._grow(table.reshape(-1), flat, sums, labels, lambda *sides: self._quadrants(table.shape, *sides))

    def _bins(self, rows: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, rows.T)]

    @staticmethod
    def _sides(size: int, column: np.ndarray, sums: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """For each bin: what is still wrong, how firmly, and how many documents there are."""
        chance = 1 / (1 + np.exp(-sums))
        return [np.bincount(column, weights, size) for weights in (labels - chance, chance * (1 - chance), None)]

    def _grow(self, table: np.ndarray, column: np.ndarray, sums: np.ndarray, labels: np.ndarray, tree) -> None:
        step = RATE * tree(*self._sides(len(table), column, sums, labels))
        table += step
        sums += step[column]

    @staticmethod
    def _quadrants(shape: tuple[int, int], *sides: np.ndarray) -> np.ndarray:
        """A tree that first splits one feature, then the other within each part."""
        gain, weight, count = (side.reshape(shape) for side in sides)
        rows = _leaves(gain.sum(axis=1), weight.sum(axis=1), count.sum(axis=1), depth=1)
        cut = int(np.argmax(rows != rows[0])) or shape[0]
        parts = [slice(None, cut), slice(cut, None)] if cut < shape[0] else [slice(None)]
        return np.concatenate([np.tile(_leaves(*(s[part].sum(axis=0) for s in (gain, weight, count)), depth=1),
                                       (len(gain[part]), 1)) for part in parts]).reshape(-1)

    def _promise(self, bins: list[np.ndarray], pair: tuple[int, int], sums: np.ndarray, labels: np.ndarray) -> float:
        """How much a single tree over a pair of features would mend."""
        shape = tuple(len(self.tables[i]) for i in pair)
        sides = self._sides(shape[0] * shape[1], bins[pair[0]] * shape[1] + bins[pair[1]], sums, labels)
        return float((self._quadrants(shape, *sides) * sides[0]).sum())

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, higher where label 1 is likelier."""
        bins = self._bins(rows)
        total = self.base + sum(table[column] for table, column in zip(self.tables, bins))
        total = total + sum(table[bins[i], bins[j]] for i, j, table in self.pairs)
        return 1 / (1 + np.exp(-total))


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = LEARNED_DOCUMENTS, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> AdditiveModel:
    """A model of the 0/1 label, from at most ``documents`` labelled texts.

    Rows without an id or label are left out.  Without any labelled text every
    score is one half.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, label_col)
    chosen = known.orderBy(F.xxhash64(id_col), id_col, label_col).limit(documents)
    marks = {i: int(label) for i, label in chosen.collect()}
    texts = only_documents(docs.select(id_col, text_col), chosen.select(id_col), id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, some in in_slices(batches, 500):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([features(t) for t in some])],
                                             names=["id", "features"])

    rows = sorted(tuple(row) for row in texts.mapInArrow(run, "id long, features array<double>").collect())
    width = len(features(""))
    return AdditiveModel(np.array([row for _, row in rows], float).reshape(-1, width),
                         np.array([marks[i] for i, _ in rows], float))


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``.  Only the text decides; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in in_slices(batches, 500):
            scores = shared.value.scores(np.array([features(text) for text in texts]))
            yield to_batch(list(zip(ids, scores.tolist())), SCORES)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def drop_poor_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score below the threshold; columns unchanged."""
    model = learn_quality(docs, labels.where(~_held_out()))
    return without_documents(docs, score_quality(docs, model).where(F.col("score") < threshold).select("doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, read_table(spark, folder, "labels").where(~_held_out()))
    return score_quality(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
