"""K-means clustering in exact whole numbers, with a search that looks at few centroids.

Every vector remembers its nearest and second-nearest centroid and bounds on
how far they are.  When the centroids move, most bounds still settle the
vector.  For the others the search starts at the closer of the two remembered
centroids and goes through that centroid's neighbours in order of distance.
It ends as soon as a neighbour is too far from the start to be among the two
nearest; each closer centroid found draws that limit in.

The vectors are written once, as blocks in a bucketed table.  A round joins
them to the small table of what the last round remembered, so that only the
latter is shuffled.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.llm.vectors import is_finite, squared_distances, whole_numbers
from tablepipes.session import scratch_path
from tablepipes.tables import read_table

#: Components of a block of vectors, about 1 MB.
BLOCK = 1 << 18
#: Bounds are floating-point numbers; a comparison of them must hold by this factor to count.
SAFE = 1 + 1e-9

BLOCKS = pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary())])
SUMS = pa.struct([("cluster", pa.int32()), ("members", pa.int64()), ("total", pa.list_(pa.int64()))])
STATE = pa.schema([("block", pa.int64()), ("near", pa.binary()), ("second", pa.binary()), ("upper", pa.binary()),
                   ("lower", pa.binary()), ("sums", pa.list_(SUMS))])
STATE_SQL = ("block long, near binary, second binary, upper binary, lower binary, "
             "sums array<struct<cluster int, members long, total array<long>>>")
MEMBERS = pa.schema([("id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])


class Centroids:
    """Centroids, the distances between them, and how far each moved since the last round."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points, count = points, len(points)
        gaps = np.stack([np.sqrt(squared_distances(points, point[None])) for point in points])
        np.fill_diagonal(gaps, -1)  # each centroid comes first in its own list
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        self.alone = self.gaps[:, 1] / 2 if count > 1 else np.full(count, np.inf)
        self.moves = np.sqrt(squared_distances(points, points if before is None else before))
        others = np.where(np.eye(count, dtype=bool), 0, self.moves[None])
        self.other_moves = others.max(axis=1)

    def distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return squared_distances(vectors, self.points[numbers])


class Remembered:
    """For each vector of a block its two nearest centroids and bounds on their distance.

    ``upper`` is at least the distance to the nearest one, ``lower`` at most
    the distance to any other.
    """

    def __init__(self, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        self.near, self.second, self.upper, self.lower = near, second, upper, lower

    @classmethod
    def nothing(cls, vectors: int, centroids: int) -> Remembered:
        return cls(np.zeros(vectors, np.int32), np.full(vectors, min(1, centroids - 1), np.int32),
                   np.full(vectors, np.inf), np.zeros(vectors))

    def update(self, vectors: np.ndarray, centroids: Centroids) -> None:
        """Make up for the centroids' last moves.  Of centroids equally near, the smaller number counts as nearer."""
        self.upper += centroids.moves[self.near]
        self.lower -= centroids.other_moves[self.near]
        if len(centroids.points) == 1:
            return
        unsettled = self._unsettled(np.arange(len(vectors)), centroids)
        self.upper[unsettled] = np.sqrt(centroids.distances(vectors[unsettled], self.near[unsettled]))
        unsettled = self._unsettled(unsettled, centroids)
        if len(unsettled):
            self._search(unsettled, vectors[unsettled], centroids)

    def _unsettled(self, rows: np.ndarray, centroids: Centroids) -> np.ndarray:
        others = np.maximum(self.lower[rows], centroids.alone[self.near[rows]])
        return rows[self.upper[rows] * SAFE >= others]

    def _search(self, rows: np.ndarray, vectors: np.ndarray, centroids: Centroids) -> None:
        one, two = self.near[rows], self.second[rows]
        far_one, far_two = centroids.distances(vectors, one), centroids.distances(vectors, two)
        swap = (far_two < far_one) | ((far_two == far_one) & (two < one))
        one, two = np.where(swap, two, one), np.where(swap, one, two)
        far_one, far_two = np.where(swap, far_two, far_one), np.where(swap, far_one, far_two)
        start, from_start = one.copy(), np.sqrt(far_one)
        left = np.arange(len(rows))
        for rank in range(1, len(centroids.points)):
            limit = (from_start[left] + np.sqrt(far_two[left])) * SAFE
            left = left[centroids.gaps[start[left], rank] <= limit]
            if not len(left):
                break
            new = centroids.order[start[left], rank].astype(np.int32)
            far = centroids.distances(vectors[left], new)
            first = (far < far_one[left]) | ((far == far_one[left]) & (new < one[left]))
            at = left[first]
            two[at], far_two[at] = one[at], far_one[at]
            one[at], far_one[at] = new[first], far[first]
            next_ = ~first & ((far < far_two[left]) | ((far == far_two[left]) & (new < two[left])))
            two[left[next_]], far_two[left[next_]] = new[next_], far[next_]
        self.near[rows], self.second[rows] = one, two
        self.upper[rows], self.lower[rows] = np.sqrt(far_one), np.sqrt(far_two)


def _write_blocks(vectors: DataFrame, id_col: str, vector_col: str, scale: int, dims: int) -> str:
    """The vectors in whole numbers, as blocks in a new table bucketed by block; returns its name."""
    rows = max(1, BLOCK // dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                some = batch.slice(at, rows)
                ids += some.column(0).to_pylist()
                parts.append(whole_numbers(some.column(1), scale, dims).astype(np.int32).tobytes())
                held += some.num_rows
                if held >= rows:
                    yield pa.RecordBatch.from_arrays([pa.array([ids], BLOCKS[0].type), pa.array([b"".join(parts)])],
                                                     schema=BLOCKS)
                    ids, parts, held = [], [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([ids], BLOCKS[0].type), pa.array([b"".join(parts)])],
                                             schema=BLOCKS)

    spark = vectors.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"vector_blocks_{uuid.uuid4().hex}"
    blocks = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")) \
        .mapInArrow(run, "ids array<long>, vectors binary").withColumn("block", F.monotonically_increasing_id())
    blocks.repartition(buckets, "block").write.bucketBy(buckets, "block") \
        .option("path", scratch_path(spark, "vector-blocks")).saveAsTable(name)
    return name


def _assign(blocks: DataFrame, centroids: Centroids, dims: int, last: bool) -> DataFrame:
    """What each block remembers after this round and the sums of its clusters, or if ``last`` one row per vector."""
    shared = blocks.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"], np.int32).astype(np.int64).reshape(-1, dims)
                if row["near"] is None:
                    state = Remembered.nothing(len(vectors), len(centroids.points))
                else:
                    state = Remembered(*(np.frombuffer(row[name], kind).copy() for name, kind in
                                         [("near", "i4"), ("second", "i4"), ("upper", "f8"), ("lower", "f8")]))
                state.update(vectors, centroids)
                if last:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["ids"], pa.int64()), pa.array(state.near),
                         pa.array(centroids.distances(vectors, state.near))], schema=MEMBERS)
                    continue
                sums = [{"cluster": int(number), "members": int((state.near == number).sum()),
                         "total": vectors[state.near == number].sum(axis=0).tolist()}
                        for number in np.unique(state.near)]
                yield pa.RecordBatch.from_pylist(
                    [{"block": row["block"], "near": state.near.tobytes(), "second": state.second.tobytes(),
                      "upper": state.upper.tobytes(), "lower": state.lower.tobytes(), "sums": sums}], schema=STATE)

    return blocks.mapInArrow(run, "id long, cluster int, distance long" if last else STATE_SQL)


def _means(state: DataFrame, points: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster; one without members keeps its centroid."""
    sums = state.select(F.inline("sums")).select("cluster", "members", F.posexplode("total").alias("part", "total"))
    means = points.copy()
    for row in sums.groupBy("cluster", "part").agg(F.sum("members").alias("n"), F.sum("total").alias("t")).collect():
        means[row.cluster, row.part] = row.t // row.n
    return means


def cluster_vectors(vectors: DataFrame, centroids: DataFrame, rounds: int, scale: int, dims: int,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The cluster of each vector after ``rounds`` rounds, and the final centroids.

    ``centroids`` holds the vectors to start from, in order; they are collected
    to the driver, where all pairs of them are compared each round.  Vectors
    are compared as whole numbers ``floor(scale * x)``.  Each round assigns
    every vector to the nearest centroid and moves the centroids to the
    rounded-down means.  The result has one row per row of ``vectors``
    (repeated ids too): the id, ``cluster`` and ``distance`` (squared).

    Vectors without exactly ``dims`` finite components are left out.  Without
    starting centroids no row is returned.
    """
    spark = vectors.sparkSession
    start = [row[0] for row in centroids.select(F.col(vector_col).cast("array<double>")).collect()]
    if not start:
        return spark.createDataFrame([], f"{id_col} long, cluster int, distance long"), np.zeros((0, dims), np.int64)
    points, before = whole_numbers(pa.array(start, pa.list_(pa.float64())), scale, dims), None
    usable = vectors.where(is_finite(F.col(vector_col)) & (F.size(vector_col) == dims))
    name = _write_blocks(usable, id_col, vector_col, scale, dims)
    blocks = spark.table(name)
    known = blocks.select("*", *(F.lit(None).cast("binary").alias(c) for c in ("near", "second", "upper", "lower")))
    for _ in range(rounds):
        path = scratch_path(spark, "nearest-centroids")
        _assign(known, Centroids(points, before), dims, last=False).write.parquet(path)
        state = spark.read.parquet(path)
        before, points = points, _means(state, points)
        known = blocks.join(state.drop("sums"), "block")
        if np.array_equal(points, before):  # further rounds would change nothing
            break
    path = scratch_path(spark, "clusters")
    _assign(known, Centroids(points, before), dims, last=True).write.parquet(path)
    spark.sql(f"DROP TABLE {name}")
    return spark.read.parquet(path).withColumnRenamed("id", id_col), points


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with how tight each cluster and the whole clustering is.

    The vectors whose ids have the smallest hashes are the first centroids.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding") \
        .where(is_finite(F.col("embedding")) & (F.size("embedding") == 64))
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "embedding").limit(8)
    found, points = cluster_vectors(vectors, first, rounds=10, scale=1024, dims=64)
    totals = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in points.tolist()]
    clusters = spark.createDataFrame([(number, totals.get(number, 0), sum(totals.values()), text)
                                      for number, text in enumerate(hashes)],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
