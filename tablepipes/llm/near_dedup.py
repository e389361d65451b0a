"""Near duplicates by weighted Jaccard similarity of word shingles (BagMinHash).

A document is the multiset of its runs of five words.  Every shingle owns a
Poisson process over its possible weights, split into levels that double in
width; a document sees the points below its own count of the shingle.  The
earliest point of each signature position is the same in two documents with a
probability equal to their weighted Jaccard similarity.

Documents that agree on a band of positions meet in a bucket.  There each is
linked to the members most like it, the links are checked on the whole texts,
and linked documents form a class.  Where members of one bucket are then still
in different classes, all members of these classes are compared on their whole
texts, so no link is lost to the choice of the most similar members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.llm.batches import in_slices, to_batch
from tablepipes.llm.characters import folded, mixed, word_hashes
from tablepipes.llm.selection import only_documents, without_documents
from tablepipes.operators.components import connected_components
from tablepipes.session import cut_lineage
from tablepipes.tables import read_table

WORDS = 5
SIMILARITY = 0.8
#: Bands and positions in each: documents of similarity 0.8 meet in some band in 99.9 of 100 cases.
BANDS, ROWS = 24, 6
POSITIONS = BANDS * ROWS
#: Links are tried from this estimated similarity on: four standard errors below the one asked for.
LIKELY = 0.65
#: Members of a bucket compared with each other.  A larger bucket is cut into such parts, in each band another way.
PART = 256
#: Most members and characters of a part where whole texts are compared.
TEXTS, CHARACTERS = 1024, 4_000_000
#: Members that one is linked to: all others in buckets of up to SMALL, else the most similar.
SMALL, BEST = 8, 3

SIGNATURES = pa.schema([("id", pa.int64()), ("bag", pa.binary()), ("signature", pa.binary())])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
CHECKED = LINKS.append(pa.field("similar", pa.bool_()))

_STEP = np.uint64(0xD1342543DE82EF95)


def shingle_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's distinct shingles and how often each occurs; a shorter text is one shingle."""
    words = word_hashes(folded(text)[0])
    width = min(WORDS, len(words))
    if not width:
        return words, np.zeros(0, np.int64)
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = runs * _STEP + words[k: len(words) - width + 1 + k]
    return np.unique(mixed(runs), return_counts=True)


def overlap(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags."""
    _, in_one, in_two = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(one[1][in_one], two[1][in_two]).sum())
    total = int(one[1].sum() + two[1].sum()) - shared
    return shared / total if total else 0.0


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of 16-bit numbers for each bag; no bag is empty."""
    doc = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    shingle, count = np.concatenate([b[0] for b in bags]), np.concatenate([b[1] for b in bags])
    streams = []
    level, floor, width = 0, 0, 1
    while doc.size:
        # Weights from floor to floor + width; the next level is twice as high.
        streams.append((doc, mixed(shingle + np.uint64(level * int(_STEP) % (1 << 64))), count - floor, np.full(doc.size, width)))
        floor, width, level = floor + width, floor + width, level + 1
        more = count > floor
        doc, shingle, count = doc[more], shingle[more], count[more]
    doc, seed, reach, width = (np.concatenate(part) for part in zip(*streams))
    earliest = np.full(len(bags) * POSITIONS, np.iinfo(np.uint64).max)
    time = np.zeros(doc.size)
    while doc.size:
        seed = mixed(seed + _STEP)
        time = time - np.log1p(-(seed >> np.uint64(11)).astype(np.float64) / (1 << 53)) / width
        place = mixed(seed)
        counts = (place >> np.uint64(40)).astype(np.int64) * width >> 24 < reach
        at = doc * POSITIONS + (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % POSITIONS
        # Times compare like their bits; the lowest 16 bits name the point instead.
        point = time.view(np.uint64) & ~np.uint64(0xFFFF) | seed & np.uint64(0xFFFF)
        np.minimum.at(earliest, at[counts], point[counts])
        latest = earliest.reshape(-1, POSITIONS).max(axis=1)
        alive = time.view(np.uint64) < latest[doc]
        doc, seed, reach, width, time = doc[alive], seed[alive], reach[alive], width[alive], time[alive]
    return (earliest & np.uint64(0xFFFF)).astype("<u2").reshape(-1, POSITIONS)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in in_slices(batches, 256):
        bags = [(i, shingle_bag(text)) for i, text in zip(ids, texts)]
        bags = [(i, bag) for i, bag in bags if len(bag[0])]
        if bags:
            rows = []
            for (i, (shingles, counts)), row in zip(bags, signatures([bag for _, bag in bags])):
                # Two sums over the bag tell equal bags from others.
                weighted = mixed(shingles ^ mixed(counts))
                digest = np.array([weighted.sum(), mixed(weighted + _STEP).sum()], np.uint64)
                rows.append((i, digest.tobytes(), row.tobytes()))
            yield to_batch(rows, SIGNATURES)


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Rows that agree in the first ``keys`` columns, which lie together."""
    run: list[tuple] = []
    for columns in in_slices(batches, 2000):
        for row in zip(*columns):
            if run and run[-1][:keys] != row[:keys]:
                yield run
                run = []
            run.append(row)
    if run:
        yield run


def bucket_links(ids: list[int], rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links from each member to the members before it that are most like it, in a greedy tree order."""
    left = np.ones(len(ids), bool)
    nearest = np.zeros(len(ids))
    seen: list[int] = []
    alike = np.zeros((len(ids), len(ids)))
    for _ in ids:
        new = int(np.argmax(np.where(left, nearest, -1)))
        if seen:
            before = np.array(seen)
            likely = before[alike[new, before] >= LIKELY]
            best = likely if len(ids) <= SMALL else likely[np.argsort(-alike[new, likely], kind="stable")[:BEST]]
            yield from ((min(ids[new], ids[i]), max(ids[new], ids[i])) for i in best)
        left[new] = False
        seen.append(new)
        alike[:, new] = alike[new] = (rows == rows[new]).mean(axis=1)
        nearest = np.maximum(nearest, alike[new])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: set[tuple[int, int]] = set()
    for run in _runs(batches, 2):
        if len(run) > 1:
            members = np.frombuffer(b"".join(row[3] for row in run), "<u2").reshape(len(run), -1)
            new = set(bucket_links([row[2] for row in run], members)) - known
            if new:
                known = new if len(known) > 100_000 else known | new
                yield to_batch(sorted(new), LINKS)


def class_links(classes: np.ndarray, bags: list[tuple[np.ndarray, np.ndarray]], similarity: float) -> set[tuple[int, int]]:
    """Pairs of different classes that have members at least so similar; no bag is empty."""
    starts = np.cumsum([0, *[len(shingles) for shingles, _ in bags]])
    known, at = np.unique(np.concatenate([shingles for shingles, _ in bags]), return_inverse=True)
    counts = np.concatenate([times for _, times in bags])
    totals = np.add.reduceat(counts, starts[:-1])
    found, mine = set(), np.zeros(len(known), np.int64)
    for i in range(1, len(bags)):
        own, before = slice(starts[i], starts[i + 1]), slice(0, starts[i])
        mine[at[own]] = counts[own]
        shared = np.add.reduceat(np.minimum(mine[at[before]], counts[before]), starts[:i])
        mine[at[own]] = 0
        alike = shared >= similarity * (totals[:i] + totals[i] - shared)
        found |= {(int(classes[i]), int(c)) for c in np.unique(classes[:i][alike & (classes[:i] != classes[i])])}
    return found


def _across(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, 3):
            bags = [(row[3], shingle_bag(row[4])) for row in rows]
            bags = [(c, bag) for c, bag in bags if len(bag[0])]
            if len({c for c, _ in bags}) > 1:
                found = class_links(np.array([c for c, _ in bags]), [bag for _, bag in bags], similarity)
                if found:
                    yield to_batch(sorted(found), LINKS)
    return run


def links_between_classes(tried: DataFrame, own: DataFrame, texts: DataFrame,
                          similarity: float = SIMILARITY) -> DataFrame | None:
    """Links between classes that were ``tried`` in vain for some of their members; None if there are none.

    ``own`` has the ``class`` of each ``id``; a class is named by one of its
    members.  Classes joined by such trials form a family.  All its members are
    compared on their whole texts: a family is cut into blocks, and every two
    blocks are compared in a group of their own, which returns pairs of classes
    only.
    """
    failed = tried.join(own.select(F.col("id").alias("a"), F.col("class").alias("one")), "a") \
        .join(own.select(F.col("id").alias("b"), F.col("class").alias("two")), "b") \
        .where("one <> two").select(F.col("one").alias("a"), F.col("two").alias("b")).distinct()
    failed = cut_lineage(failed)
    if failed.isEmpty():
        return None
    families = connected_components(failed).select(F.col("node").alias("class"), F.col("component").alias("family"))
    members = cut_lineage(own.join(families, "class"))
    placed = only_documents(texts, members.select("id"), "id").dropDuplicates(["id"]).join(members, "id")
    sizes = placed.groupBy("family").agg(F.greatest(F.ceil(F.count("*") / TEXTS), F.ceil(F.sum(F.length("text")) / CHARACTERS))
                                         .cast("int").alias("blocks"))
    return placed.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "class", "text") \
        .repartition("family", "one", "two").sortWithinPartitions("family", "one", "two") \
        .mapInArrow(_across(similarity), "a long, b long").distinct()


def _checked(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first row of each run is the document itself, the others are its partners.
        a, bag = None, None
        for columns in in_slices(batches, 200):
            kept = []
            for key, partner, text in zip(*columns):
                if key != a:
                    a, bag = key, shingle_bag(text)
                elif partner != key:
                    kept.append((key, partner, overlap(bag, shingle_bag(text)) >= similarity))
            if kept:
                yield to_batch(kept, CHECKED)
    return run


def _check(links: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``links`` and whether their whole texts are at least so ``similar``."""
    involved = links.select(F.explode(F.array("a", "b")).alias("id"))
    linked_texts = only_documents(texts, involved, "id").dropDuplicates(["id"])
    # Each document's text comes first, then those that it is compared with.
    pairs = links.unionByName(links.select("a", F.col("a").alias("b")).distinct())
    return cut_lineage(pairs.join(linked_texts, pairs.b == linked_texts.id).select("a", "b", "text")
                       .repartition("a").sortWithinPartitions("a", "b").mapInArrow(_checked(similarity), "a long, b long, similar boolean"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id of the class of its near duplicates.

    Words are compared without case and punctuation.  Documents are in one
    class if a chain of links of at least ``similarity`` joins them.  A
    document without near duplicates, or without words, is alone in its
    class.  Rows that repeat an id are one document if their texts are
    alike; rows without an id have no class and are not compared.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(texts.where("id IS NOT NULL").mapInArrow(_signed, "id long, bag binary, signature binary"))

    # Texts with equal bags are one node from here on, whatever their number.
    nodes = cut_lineage(signed.groupBy("bag").agg(F.min(F.struct("id", "signature")).alias("first"))
                        .select("bag", "first.id", "first.signature"))
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 2 * ROWS * b + 1, 2 * ROWS)) for b in range(BANDS)])
    keyed = nodes.select("id", F.explode(bands).alias("bucket"))
    shared = cut_lineage(keyed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"))
    part = F.pmod(F.xxhash64("id", "bucket"), F.ceil(F.col("members") / PART))
    members = keyed.join(shared, "bucket").select("bucket", part.alias("part"), "id") \
        .join(nodes.select("id", "signature"), "id").select("bucket", "part", "id", "signature")
    links = cut_lineage(members.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "id")
                        .mapInArrow(_linked, "a long, b long").distinct())

    checked = _check(links, texts, similarity)
    similar = checked.where("similar").select("a", "b")
    classes = connected_components(similar)
    own = cut_lineage(nodes.select("id").join(classes.withColumnRenamed("node", "id"), "id", "left")
                      .select("id", F.coalesce("component", "id").alias("class")))
    # Parts of a large bucket never met in it, so its classes count as tried with one of them.
    large = keyed.join(shared.where(F.col("members") > PART).select("bucket"), "bucket").join(own, "id")
    held = large.select("bucket", "class").distinct()
    apart = held.join(held.groupBy("bucket").agg(F.min("class").alias("a")), "bucket").select("a", F.col("class").alias("b"))
    more = links_between_classes(checked.where("NOT similar").select("a", "b").unionByName(apart), own, texts, similarity)
    if more is not None:
        classes = connected_components(similar.unionByName(more))

    copies = signed.select("id", "bag").join(nodes.select("bag", F.col("id").alias("node")), "bag")
    found = copies.join(classes, "node", "left").select("id", F.coalesce("component", "node").alias("class_id"))
    found = cut_lineage(found.where("id <> class_id").distinct())
    return texts.select("id").join(found, "id", "left") \
        .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the document of the smallest id left of each class; columns unchanged."""
    classes = near_duplicate_classes(docs, similarity)
    return without_documents(docs, classes.where("doc_id <> class_id").select("doc_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document of the corpus."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
