"""Exact k-means over integer vectors, with most centroids ruled out by mean and deviation.

The squared distance of two vectors of n components is at least n times the
squared difference of their means plus n times that of their standard
deviations. Centroids are sorted by mean; a vector's search begins at its own
mean and goes outward, ends where the means alone are too far apart, skips
centroids whose deviation is, and measures the others exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import fixed_bytes, map_batches, matrix_of
from ledgerlens.session import job_folder

#: Components must stay below this, so that squared distances fit in 64 bits.
LARGEST = 2**27


class Centroids:
    """Centroids ready to be searched; a centroid's number is its place in ``points``."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.means, self.deviations = _moments(points)
        self.order = np.argsort(self.means, kind="stable")
        self.sorted_means = self.means[self.order]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; of equally near ones, the smallest number."""
        n, size = len(vectors), vectors.shape[1]
        means, deviations = _moments(vectors)
        best = np.full(n, np.iinfo(np.int64).max)
        number = np.full(n, len(self.points))
        above = np.searchsorted(self.sorted_means, means)
        below = above - 1
        padded = np.concatenate([[-np.inf], self.sorted_means, [np.inf]])  # place i is at i + 1
        rows = np.arange(n)
        while len(rows):
            down, up = means[rows] - padded[below[rows] + 1], padded[above[rows] + 1] - means[rows]
            go_down = down <= up
            gap = np.minimum(down, up)
            # The slack keeps rounding from ruling out a centroid that is as near as the best.
            limit = best[rows] * (1 + 1e-9) + 1
            open_ = size * gap**2 <= limit
            open_ &= np.isfinite(gap)
            rows, go_down, gap, limit = rows[open_], go_down[open_], gap[open_], limit[open_]
            centroid = self.order[np.where(go_down, below[rows], above[rows])]
            below[rows] -= go_down
            above[rows] += ~go_down
            near = size * (gap**2 + (deviations[rows] - self.deviations[centroid]) ** 2) <= limit
            measured, centroid = rows[near], centroid[near]
            distance = ((vectors[measured] - self.points[centroid]) ** 2).sum(axis=1)
            better = (distance < best[measured]) | ((distance == best[measured]) & (centroid < number[measured]))
            best[measured[better]], number[measured[better]] = distance[better], centroid[better]
        return number, best


def _moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    means = vectors.mean(axis=1)
    return means, np.sqrt(((vectors - means[:, None]) ** 2).mean(axis=1))


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int = 8,
    n_rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster the vectors that have ``size`` components, none null or not finite.

    Components x become the integers floor(scale * x), so sums are exact and
    the result doesn't depend on how rows are spread; one of 2^27 or more is an
    error. The first centroids are the vectors with the smallest SHA-256 of
    "seed:id". A centroid becomes the floor of its vectors' mean, and one without
    vectors stays. Returns per vector: vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distances summed over its cluster and all), and
    centroid_sha256 (of its centroid's components, joined by commas). Repeated
    rows count each; fewer vectors than clusters give one cluster each.
    """
    spark = vectors.sparkSession
    folder = job_folder(spark, "vectors")
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector_column) == size) & F.forall(
        vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    )
    rows = vectors.where(usable).select(F.col(id_column).cast("long").alias("vec_id"), whole.alias("vector"))
    map_batches(rows, _packed, "vec_id long, vector binary").write.parquet(f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(digest.asc_nulls_last(), "vector").limit(n_clusters).collect()
    points = np.array([np.frombuffer(row.vector, np.int32) for row in first], dtype=np.int64).reshape(len(first), size)
    for _ in range(n_rounds if len(points) else 0):
        points = _moved(packed, points)

    centroids = Centroids(points)

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        number, distance = centroids.nearest(matrix_of(batch["vector"], np.int32, size).astype(np.int64))
        return pa.RecordBatch.from_arrays(
            [batch["vec_id"], pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
        )

    map_batches(packed, assign, "vec_id long, cluster int, distance long").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, point)).encode()).hexdigest() for point in points.tolist()]
    clusters = spark.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def _packed(batch: pa.RecordBatch) -> pa.RecordBatch:
    values = batch["vector"].flatten().to_numpy()
    if len(values) and max(-int(values.min()), int(values.max())) >= LARGEST:
        raise ValueError(f"vector components times the scale must be below {LARGEST}")
    return pa.RecordBatch.from_arrays(
        [batch["vec_id"], fixed_bytes(values.astype(np.int32).reshape(batch.num_rows, -1))], names=["vec_id", "vector"]
    )


def _moved(packed: DataFrame, points: np.ndarray) -> np.ndarray:
    """The centroids after one round. Each task adds up its own vectors first."""
    centroids, size = Centroids(points), points.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(points), size + 1), dtype=np.int64)  # the last column counts vectors
        for batch in batches:
            vectors = matrix_of(batch["vector"], np.int32, size).astype(np.int64)
            number, _ = centroids.nearest(vectors)
            for c in range(len(points)):
                own = vectors[number == c]
                sums[c, :size] += own.sum(axis=0)
                sums[c, size] += len(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(points)), size + 1)), pa.array(np.tile(np.arange(size + 1), len(points))), pa.array(sums.ravel())],
            names=["cluster", "place", "total"],
        )

    parts = packed.select("vector").mapInArrow(add_up, "cluster long, place long, total long")
    moved = points.copy()
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total")).collect()
    total = {(r.cluster, r.place): int(r.total) for r in totals}
    for c in range(len(points)):
        if total[c, size]:
            moved[c] = [total[c, i] // total[c, size] for i in range(size)]
    return moved
