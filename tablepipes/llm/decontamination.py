"""Finding benchmark passages in documents, also slightly edited ones.

An item of ``m`` characters with at most ``e`` edits still shares at least
``m + 1 - q * (e + 1)`` of its q-grams with the text, all near one diagonal.
So shared q-grams are counted in overlapping bands of diagonals, and only
bands that reach that number are aligned.  Items of fewer than ``GRAM``
characters have no q-gram and no room for edits; they are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.llm.batches import in_slices, to_batch
from tablepipes.llm.characters import GAP, folded
from tablepipes.llm.selection import without_documents
from tablepipes.tables import read_table

#: Length of the q-grams, and edits allowed per character of an item.
GRAM = 8
EDITS = 0.1
#: Characters of the benchmark searched at once (about 16 bytes each in every Python worker).
#: A larger benchmark is searched block by block.
BLOCK_CHARS = 4_000_000

FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("begin", pa.int64()), ("end", pa.int64()),
                   ("edits", pa.int32())])


def grams_of(codes: np.ndarray) -> np.ndarray:
    """Every run of eight characters as one number, a byte for each (characters beyond 255 are reduced to one)."""
    one = ((codes ^ codes >> 8) & 255).astype(np.uint64)
    two = one[:-1] | one[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    return four[:-4] | four[4:] << np.uint64(32)


def _slot(grams: np.ndarray) -> np.ndarray:
    """A number below 2**22 for each gram."""
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


class PassageIndex:
    """Where each q-gram occurs in the items of a benchmark."""

    def __init__(self, items: list[tuple[int | None, str | None]], edits: float = EDITS):
        self.ids, self.items = [], []
        #: Items without a q-gram, by their characters.
        self.short: dict[bytes, list[int | None]] = {}
        for item_id, text in items:
            codes = folded(text)[0][1:-1]
            if 0 < len(codes) < GRAM:
                self.short.setdefault(codes.tobytes(), []).append(item_id)
            elif len(codes):
                self.ids.append(item_id)
                self.items.append(codes)
        lengths = np.array([len(codes) for codes in self.items], np.int64)
        self.longest = int(lengths.max(initial=1))
        # Fewer edits for short items, so that at least one q-gram must be shared.
        self.edits = np.minimum((lengths * edits).astype(np.int64), lengths // GRAM - 1)
        self.needed = lengths + 1 - GRAM * (self.edits + 1)
        grams = [grams_of(codes) for codes in self.items]
        places = [np.stack([np.full(len(g), i), np.arange(len(g))]) for i, g in enumerate(grams)]
        self.grams = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(self.grams, kind="stable")
        self.grams = self.grams[order]
        self.item, self.at = np.concatenate([np.zeros((2, 0), np.int64), *places], axis=1)[:, order]
        # Most q-grams of a text are in no item; one look at this table tells.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[_slot(self.grams)] = True

    def _bands(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Items and first diagonals of the bands that share enough q-grams."""
        grams = grams_of(codes)
        begins = np.flatnonzero(self.maybe[_slot(grams)])
        grams = grams[begins]
        first, last = np.searchsorted(self.grams, grams, "left"), np.searchsorted(self.grams, grams, "right")
        times = last - first
        hit = np.repeat(first - np.concatenate([[0], np.cumsum(times)[:-1]]) if len(times) else first, times) \
            + np.arange(times.sum())
        item = self.item[hit]
        # Shifted by the item's length, so that no diagonal is negative.
        diagonal = np.repeat(begins, times) - self.at[hit] + len(codes)
        step = self.edits[item] + 1
        band = np.concatenate([diagonal // step, diagonal // step - 1])
        keys = np.concatenate([item, item]) * (1 << 40) + band + 1
        found, nth, counts = np.unique(keys, return_inverse=True, return_counts=True)
        # A q-gram that the text repeats counts once.
        likely = (counts >= self.needed[found >> 40])[nth]
        at = np.concatenate([self.at[hit], self.at[hit]])
        pairs = np.unique(nth[likely] * self.longest + at[likely])
        nth, counts = np.unique(pairs // self.longest, return_counts=True)
        item, band = found[nth] >> 40, (found[nth] & ((1 << 40) - 1)) - 1
        enough = counts >= self.needed[item]
        return [(int(i), int(b * (self.edits[i] + 1) - len(codes))) for i, b in zip(item[enough], band[enough])]

    def _short_items(self, codes: np.ndarray) -> Iterator[tuple[int | None, int, int]]:
        """Short items that stand in a text as whole words, with their bounds in ``codes``."""
        gaps = np.flatnonzero(codes == GAP)
        for words in range(1, min(GRAM // 2, len(gaps) - 1) + 1):
            begins, ends = gaps[:-words] + 1, gaps[words:]
            few = ends - begins < GRAM
            for begin, end in zip(begins[few].tolist(), ends[few].tolist()):
                for item_id in self.short.get(codes[begin:end].tobytes(), ()):
                    yield item_id, begin, end

    def search(self, text: str | None) -> list[tuple[int | None, int, int, int]]:
        """Each item found: its id, the first and last character's positions (end exclusive), and the edits."""
        codes, positions = folded(text)
        found = [(item_id, int(positions[begin]), int(positions[end - 1]) + 1, 0)
                 for item_id, begin, end in self._short_items(codes)] if self.short else []
        if len(codes) < GRAM or not self.items:
            return found
        last = {}
        for i, diagonal in self._bands(codes):
            edits, begin, end = aligned(self.items[i], codes, diagonal, 2 * int(self.edits[i]) + 2, int(self.edits[i]))
            if edits <= self.edits[i] and begin >= last.get(i, 0):
                last[i] = end
                found.append((self.ids[i], int(positions[begin]), int(positions[end - 1]) + 1, edits))
        return found


def aligned(item: np.ndarray, codes: np.ndarray, diagonal: int, width: int, margin: int) -> tuple[int, int, int]:
    """Fewest edits between ``item`` and a part of ``codes`` near a band of diagonals, and that part's bounds."""
    for begin in range(max(0, diagonal), min(diagonal + width, len(codes) - len(item) + 1)):
        if codes[begin] == item[0] and np.array_equal(codes[begin: begin + len(item)], item):
            return 0, begin, begin + len(item)
    first, width = diagonal - margin, width + 2 * margin
    edits, end = _banded(item, _window(codes, first, len(item) + width), np.zeros(width, np.int64))
    end += first + len(item)
    # The same alignment backwards from its end gives the begin.
    length = len(item) + margin
    back = _window(codes, end - length - margin, length + margin)[::-1]
    _, spare = _banded(item[::-1], back, np.arange(margin + 1))
    begin = max(0, end - len(item) - spare)
    return int(edits), begin, min(max(end, begin + 1), len(codes))


def _window(codes: np.ndarray, first: int, length: int) -> np.ndarray:
    """``codes[first:first + length]``, with zeros where the text has no characters."""
    window = np.zeros(length, codes.dtype)
    low, high = max(0, first), max(0, min(len(codes), first + length))
    if high > low:
        window[low - first: high - first] = codes[low: high]
    return window


def _banded(item: np.ndarray, window: np.ndarray, costs: np.ndarray) -> tuple[int, int]:
    """Least cost of aligning the whole item within a band, and the diagonal where it ends."""
    steps = np.arange(len(costs))
    for i, code in enumerate(item):
        changed = costs + (window[i: i + len(costs)] != code)
        changed[:-1] = np.minimum(changed[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(changed - steps) + steps
    best = int(np.argmin(costs))
    return int(costs[best]), best


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", edits: float = EDITS,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per benchmark passage in a document: ``doc_id, item_id, begin, end, edits``.

    Case, punctuation and white space do not count.  ``begin`` and ``end``
    are character positions in the document's text.  Items of fewer than eight
    letters, digits and gaps between words are found as whole words, without
    edits.  Null and empty texts, and items without a letter or digit, are
    never found.  Rows
    that repeat an id each report their own passages.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(PassageIndex([tuple(row) for row in rows], edits))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for doc_ids, texts in in_slices(batches, 200):
                hits = [(doc_id, *hit) for doc_id, text in zip(doc_ids, texts) for hit in index.value.search(text)]
                if hits:
                    yield to_batch(hits, FOUND)

        part = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
            .mapInArrow(run, "doc_id long, item_id long, begin long, end long, edits int")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage; columns unchanged."""
    return without_documents(docs, find_passages(docs, benchmark).select("doc_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the benchmark found in the corpus."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
