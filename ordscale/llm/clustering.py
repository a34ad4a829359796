"""K-means clusters of embedding vectors, each vector's centroid found by Orchard's search.

Every centroid keeps a list of the others, nearest first.  A vector walks along
the list of the best centroid so far and jumps to the list of any that is
closer.  It stops where a centroid is more than twice as far from the current
one as the vector is: nothing from there on can be closer.  Vectors are whole
numbers, so that distances, means and ties are exact and don't depend on how the
rows are spread.  Only sums per cluster and task leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordscale.llm.scratch import Scratch
from ordscale.session import materialize

CLUSTERS = 16
ROUNDS = 3
COMPONENTS = 64
SCALE = 64
SEED = 1
_BLOCK = 8192
_FAR = np.iinfo(np.int64).max


@dataclass
class Orchard:
    """Centroids with the lists of their neighbours, for exact nearest-centroid search."""

    centroids: np.ndarray  # one row of whole numbers each

    def __post_init__(self) -> None:
        k = len(self.centroids)
        gaps = np.stack([((self.centroids - c) ** 2).sum(axis=1) for c in self.centroids])
        gaps[np.arange(k), np.arange(k)] = -1  # each list begins with its own centroid, which is left out
        self.near = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.column_stack([np.take_along_axis(gaps, self.near, axis=1), np.full(k, _FAR)])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid (the smaller of equals) and the squared distance."""
        parts = [self._nearest(vectors[a : a + _BLOCK]) for a in range(0, len(vectors), _BLOCK)]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(both) for both in zip(*parts))

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(vectors)
        best, place = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, len(self.centroids)), dtype=bool)
        visited[:, 0] = True
        walking = np.arange(n)
        while True:
            walking = walking[self.gaps[best[walking], place[walking]] <= 4 * distance[walking]]
            if not len(walking):
                return best, distance
            other = self.near[best[walking], place[walking]]
            place[walking] += 1
            new = ~visited[walking, other]
            row, other = walking[new], other[new]
            visited[row, other] = True
            d = ((vectors[row] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (d < distance[row]) | ((d == distance[row]) & (other < best[row]))
            row = row[closer]
            best[row], distance[row], place[row] = other[closer], d[closer], 0


def whole_vectors(column: pa.Array, components: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``components`` finite values, and ``floor(scale * value)`` of those."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), components), False)
    values = column.filter(usable).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, components)
    finite = np.isfinite(values).all(axis=1)
    kept = usable.to_numpy(zero_copy_only=False).copy()
    kept[kept] = finite
    whole = np.floor(scale * values[finite])
    if 16 * components * np.abs(whole).max(initial=0) ** 2 >= 2.0**63:
        raise ValueError("vector components are too large for exact distances")
    return kept, whole.astype(np.int64)


def _unpacked(batch: pa.RecordBatch, components: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("vector").to_pylist()), "<i8").reshape(-1, components)


def _sums(vectors: DataFrame, search: Orchard, components: int) -> dict[int, list[int]]:
    """Per cluster, the number of its vectors and the sum of each component."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(search.centroids), components + 1), dtype=np.int64)
        for batch in batches:
            rows = _unpacked(batch, components)
            cluster, _ = search.nearest(rows)
            order = np.argsort(cluster, kind="stable")
            own, first = np.unique(cluster[order], return_index=True)
            if len(own):
                total[own, 1:] += np.add.reduceat(rows[order], first, axis=0)
                total[own, 0] += np.diff(np.append(first, len(order)))
        cluster, place = np.indices(total.shape)
        columns = [pa.array(x.ravel()) for x in (cluster, place, total)]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "place", "total"])

    parts = vectors.select("vector").mapInArrow(run, "cluster long, place long, total long")
    out = {c: [0] * (components + 1) for c in range(len(search.centroids))}
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        out[cluster][place] = total
    return out


def cluster_vectors(
    table: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    scale: int = SCALE,
    seed: int = SEED,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Each usable vector's ``cluster``, squared ``distance`` to its centroid, and what describes the cluster.

    ``cluster_inertia`` and ``inertia`` add up the distances within the cluster
    and over all vectors; ``centroid`` holds the cluster's final components.
    Vectors count as ``floor(scale * value)``.  Those that are null, have another
    number of components or hold a null or non-finite one are left out.  The
    first centroids are the vectors whose ids have the smallest hashes, fewer if
    there are fewer vectors; equal vectors may become several centroids, of which
    the first gets the rows.  A cluster without vectors keeps its centroid.
    Repeated rows count each, a null id comes last among the first centroids, and
    other columns are left out.
    """
    spark = table.sparkSession
    scratch = Scratch(spark)
    id_type = table.schema[id_col].dataType.simpleString()

    def quantise(batches):
        for batch in batches:
            kept, whole = whole_vectors(batch.column("vector"), components, scale)
            packed = pa.array([row.tobytes() for row in whole.astype("<i8")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(kept)), packed], names=["id", "vector"])

    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    vectors = scratch.table(rows.mapInArrow(quantise, f"id {id_type}, vector binary"), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "id", "vector").limit(clusters).collect()
    if not first:
        search = None
        centroids = np.zeros((0, components), dtype=np.int64)
    else:
        centroids = np.stack([np.frombuffer(r["vector"], "<i8") for r in first])
        for _ in range(rounds):
            sums = _sums(vectors, Orchard(centroids), components)
            centroids = np.array(
                [[s // n for s in total] if n else old for (n, *total), old in zip(sums.values(), centroids.tolist())],
                dtype=np.int64,
            )
        search = Orchard(centroids)

    def assign(batches):
        for batch in batches:
            if search is not None:
                cluster, distance = search.nearest(_unpacked(batch, components))
                columns = [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    assigned = materialize(vectors.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), spark, "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    described = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    scratch.remove()
    # One row per cluster, so the broadcast is bounded.
    return assigned.join(F.broadcast(described), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def cluster_digest(clustered: DataFrame) -> DataFrame:
    """SHA-256 of the centroid's components, joined by commas, instead of the centroid."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return clustered.withColumn("centroid_sha256", digest).drop("centroid")
