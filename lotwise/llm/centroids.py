"""k-means on quantised vectors, with heap-ordered bounds (Hamerly and Drake, 2015).

A vector's margin is its distance to the second nearest centroid minus the distance to its own. In one iteration the
margin shrinks by at most its centroid's shift plus the largest shift of any other centroid. A cluster's drift is the
cumulative sum of these bounds. Each cluster keeps a min-heap keyed by margin plus the drift at measurement time, so
bounds never need updating: an iteration pops the entries whose key the drift has reached, and recomputes distances for
those vectors only.

Vectors stay in their input partitions, in blocks that store their own heaps. An iteration shuffles only the deltas to
the sums of clusters that gained or lost a vector. All arithmetic is exact, so the result matches standard Lloyd's
algorithm regardless of partitioning.
"""

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    forall,
    inline,
    lit,
    sha2,
    when,
)

from lotwise.llm.batches import to_struct_array
from lotwise.workspace import materialize

ROUNDS = 10
SCALE = 1024
CHECKPOINT_EVERY = 8

# Sums are aggregated as 38-digit decimals.
MAX_QUANTISED = 1e36
MAX_LONG = 2**63 - 1

# A heap entry packs a fixed-point key (TICKS per unit of distance) into its high bits, and the vector's index within
# its block into its low bits.
TICKS = 256
PLACE_BITS = 13
BLOCK_SIZE = 1 << PLACE_BITS
MAX_KEY = 1 << 48
ROUNDING_MARGIN = 1e-12

# Approximate number of distances a scan holds in memory at once, regardless of the number of centroids.
DISTANCES_AT_ONCE = 1 << 20

# A cell is a row-major index into the matrix of cluster sums and sizes. This sentinel cell counts scanned vectors.
SCANNED = -1
NO_CLUSTER = -1

CHANGE = "STRUCT<cell: BIGINT, change: DECIMAL(38, 0)>"
BLOCK = (
    f"ids ARRAY<BIGINT>, points BINARY, heaps ARRAY<BINARY>, changes ARRAY<{CHANGE}>"
)


@dataclass(frozen=True)
class Clustering:
    """Final centroids, `vec_id, cluster, distance` assignments, and the number of vectors `rescanned` in each pass."""

    centroids: list[list[int]]
    assignments: DataFrame
    rescanned: list[int]

    def with_inertia(self) -> DataFrame:
        """Return the assignments with distances summed per cluster (`cluster_inertia`) and overall (`inertia`)."""
        exact_sum = when(
            F.count("distance") == F.count("*"),
            F.sum(col("distance").cast("decimal(38, 0)")),
        )
        sums = dict(
            self.assignments.rollup("cluster").agg(exact_sum.try_cast("long")).collect()
        )
        inertia_by_cluster = array(
            *(lit(sums.get(cluster)) for cluster in range(len(self.centroids)))
        )
        cluster_inertia = inertia_by_cluster[col("cluster")]
        total_inertia = lit(sums.get(None))
        return self.assignments.withColumns(
            {
                "cluster_inertia": cluster_inertia.cast("long"),
                "inertia": total_inertia.cast("long"),
            }
        )


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    dimension: int,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = 0,
) -> Clustering:
    """Run k-means on `vec_id, embedding` rows, quantising each component x to floor(`scale` * x).

    The initial centroids are the `k` vectors with the smallest SHA-256 of `<seed>:<vec_id>`, or all vectors if there
    are fewer. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and updates
    each non-empty cluster's centroid to its mean, rounded down. A final assignment step follows. Distances are squared,
    and a distance or inertia that overflows a long is null. A quantised value beyond `MAX_QUANTISED` raises an error.

    Vectors that are null, have the wrong dimension or contain non-finite values are skipped. Duplicate rows count
    separately, rows with a null id are chosen last as initial centroids, and other columns are ignored. Empty input
    produces no clusters.
    """
    if k < 1 or dimension < 1 or rounds < 0:
        raise ValueError(
            "There must be at least one cluster and one dimension, and no negative number of rounds."
        )
    initial_centroids = _starts(
        _filter_valid_vectors(vectors, dimension), k, seed, at_most=vectors.count()
    )
    if not initial_centroids:
        return Clustering(
            [],
            vectors.sparkSession.createDataFrame(
                [], "vec_id LONG, cluster INT, distance LONG"
            ),
            [],
        )
    return cluster_from_centroids(
        vectors,
        _to_python_ints(_quantise(np.array(initial_centroids), scale)).tolist(),
        rounds,
        scale,
    )


def cluster_from_centroids(
    vectors: DataFrame,
    initial_centroids: list[list[int]],
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> Clustering:
    """Like `cluster_vectors`, but warm-start from given centroids, e.g. an earlier `Clustering` at the same `scale`.

    Cluster ids are preserved, so a run can be resumed, or refreshed after the vectors change. With `rounds=0`, vectors
    are assigned without updating the centroids. The centroids are also unchanged if there are no valid vectors.
    """
    if (
        len({*map(len, initial_centroids)}) != 1
        or not len(initial_centroids[0])
        or rounds < 0
    ):
        raise ValueError(
            "There must be centroids, all of one dimension, and no negative number of rounds."
        )
    centroids = Centroids(
        _to_python_ints(np.array(initial_centroids, object)),
        np.zeros(len(initial_centroids), object),
    )
    dimension = len(initial_centroids[0])
    blocks = materialize(
        _build_initial_blocks(
            _filter_valid_vectors(vectors, dimension), centroids, scale
        )
    )
    prev_blocks = None
    sums = np.zeros((len(initial_centroids), dimension + 1), object)
    rescan_counts = []
    for iteration in count():
        deltas = dict(
            blocks.select(inline("changes"))
            .groupBy("cell")
            .agg(F.sum("change"))
            .collect()
        )
        rescan_counts.append(int(deltas.pop(SCANNED, 0)))
        for cell, delta in deltas.items():
            sums.flat[cell] += int(delta)
        if prev_blocks is not None:
            prev_blocks.unpersist()
        next_centroids = centroids.moved_to_means(sums)
        if iteration == rounds or (next_centroids.points == centroids.points).all():
            break
        centroids = next_centroids
        prev_blocks = blocks
        blocks = _next_pass(blocks, next_centroids)
        # If an executor is lost, its cached blocks are recomputed from the last checkpoint.
        blocks = (
            blocks.persist()
            if (iteration + 1) % CHECKPOINT_EVERY
            else materialize(blocks)
        )

    assignments = materialize(_extract_assignments(blocks, centroids))
    blocks.unpersist()
    return Clustering(centroids.points.tolist(), assignments, rescan_counts)


@dataclass(frozen=True)
class Centroids:
    """Centroid coordinates as rows of Python integers, and each cluster's cumulative `drift` in ticks, rounded up."""

    points: np.ndarray
    drift: np.ndarray

    def moved_to_means(self, sums: np.ndarray) -> "Centroids":
        """Return the updated centroids. Each row of `sums` holds a cluster's component sums followed by its size."""
        sizes = sums[:, -1:]
        means = np.where(sizes > 0, sums[:, :-1] // np.maximum(sizes, 1), self.points)
        shifts = [
            math.isqrt(TICKS**2 * sq_shift) + (sq_shift > 0)
            for sq_shift in ((means - self.points) ** 2).sum(axis=1)
        ]
        second_largest, largest = sorted([0, *shifts])[-2:]
        drift_deltas = [
            shift + (second_largest if shift == largest else largest)
            for shift in shifts
        ]
        return Centroids(means, self.drift + np.array(drift_deltas, object))

    def scan(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and the cluster drift below which that assignment cannot change."""
        points, centres = _to_exact_dtype(points, self.points)
        chunks = np.array_split(
            points, 1 + len(points) * len(centres) // DISTANCES_AT_ONCE
        )
        nearest, margins = np.hstack(
            [_find_nearest_with_margins(chunk, centres) for chunk in chunks]
        )
        return (
            nearest,
            margins + np.minimum(self.drift, MAX_KEY).astype(np.int64)[nearest],
        )


@dataclass(frozen=True)
class Block:
    """A batch of vectors, with one min-heap of assigned vectors per cluster."""

    ids: pa.Array
    points: np.ndarray
    heaps: list[list[int]]

    @classmethod
    def unpack(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Block"]:
        """Deserialize blocks from the rows produced by `rescan`."""
        for row in (row for batch in batches for row in batch.to_struct_array()):
            heaps = [
                np.frombuffer(heap, np.int64).tolist() for heap in row["heaps"].as_py()
            ]
            yield cls(
                row["ids"].values, np.load(io.BytesIO(row["points"].as_py())), heaps
            )

    def pop_expired(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pop the vectors whose heap key is at most their cluster's drift, and return their indices and clusters."""
        entries, clusters = [], []
        for cluster, heap in enumerate(self.heaps):
            min_valid_entry = drift[cluster] + 1 << PLACE_BITS
            while heap and heap[0] < min_valid_entry:
                entries.append(heapq.heappop(heap))
            clusters += [cluster] * (len(entries) - len(clusters))
        return np.array(entries, np.int64) % BLOCK_SIZE, np.array(clusters, np.int64)

    def rescan(
        self, centroids: Centroids, indices: np.ndarray, before: np.ndarray
    ) -> pa.RecordBatch:
        """Push the vectors at `indices` onto their nearest cluster's heap and return the block serialized as a row.

        The `changes` column holds the deltas to cluster sums and sizes for vectors whose cluster differs from `before`.
        """
        nearest, keys = centroids.scan(self.points[indices])
        for cluster, entry in zip(
            nearest.tolist(), (keys << PLACE_BITS | indices).tolist(), strict=True
        ):
            heapq.heappush(self.heaps[cluster], entry)
        is_reassigned = nearest != before
        terms = np.column_stack(
            [self.points[indices[is_reassigned]], np.ones(is_reassigned.sum())]
        )
        cells, sums = _sum_by_cluster(
            np.vstack([terms, -terms]),
            np.append(nearest[is_reassigned], before[is_reassigned]),
        )
        deltas = to_struct_array(
            cell=np.append(cells, SCANNED),
            change=pa.array([*sums, len(indices)], pa.decimal128(38, 0)),
        )

        buffer = io.BytesIO()
        np.save(buffer, self.points)
        row = {
            "ids": pa.ListArray.from_arrays([0, len(self.ids)], self.ids),
            "points": [buffer.getvalue()],
            "heaps": [[np.array(heap, np.int64).tobytes() for heap in self.heaps]],
            "changes": pa.ListArray.from_arrays([0, len(deltas)], deltas),
        }
        return pa.record_batch(row)


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.filter((array_size("embedding") == dimension) & is_finite)


def _starts(vectors: DataFrame, k: int, seed: int, at_most: int) -> list[list[float]]:
    """Select the `k` vectors with the smallest hashes as initial centroids. `at_most` bounds the input row count.

    Only vectors below a hash threshold are ranked, since every partition would otherwise send its own top `k`. The
    threshold is raised until enough vectors are found.
    """
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    fraction = (2 * k + 32) / max(at_most, 1)
    while True:
        sampled = (
            vectors
            if fraction >= 1
            else vectors.filter(id_hash < f"{int(fraction * 2**64):016x}")
        )
        top_rows = sampled.orderBy(id_hash.asc_nulls_last(), "embedding").take(k)
        if len(top_rows) == k or fraction >= 1:
            return [row.embedding for row in top_rows]
        fraction *= 16


def _build_initial_blocks(
    vectors: DataFrame, centroids: Centroids, scale: int
) -> DataFrame:
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, BLOCK_SIZE)
            for batch in batches
            for start in range(0, len(batch), BLOCK_SIZE)
        ):
            points = _quantise(
                rows["embedding"].flatten().to_numpy().reshape(len(rows), -1), scale
            )
            block = Block(rows["vec_id"], points, [[] for _ in centroids.points])
            yield block.rescan(
                centroids, np.arange(len(rows)), np.full(len(rows), NO_CLUSTER)
            )

    return vectors.mapInArrow(build_blocks, BLOCK)


def _next_pass(blocks: DataFrame, centroids: Centroids) -> DataFrame:
    def rescan_expired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.unpack(batches):
            yield block.rescan(centroids, *block.pop_expired(centroids.drift))

    return blocks.drop("changes").mapInArrow(rescan_expired, BLOCK)


def _extract_assignments(blocks: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each vector's cluster, given by the heap that contains it, and its squared distance to the centroid."""

    def read_assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.unpack(batches):
            clusters = np.zeros(len(block.ids), np.int32)
            for cluster, heap in enumerate(block.heaps):
                clusters[np.array(heap, np.int64) % BLOCK_SIZE] = cluster
            points, centres = _to_exact_dtype(block.points, centroids.points)
            sq_distances = ((points - centres[clusters]) ** 2).sum(axis=1)
            distances = pa.array(
                np.minimum(sq_distances, MAX_LONG).astype(np.int64),
                mask=sq_distances > MAX_LONG,
            )
            yield pa.record_batch(
                {"vec_id": block.ids, "cluster": clusters, "distance": distances}
            )

    return blocks.drop("changes").mapInArrow(
        read_assignments, "vec_id BIGINT, cluster INT, distance BIGINT"
    )


def _find_nearest_with_margins(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a two-row array: each point's nearest centroid, and a lower bound on its margin in ticks."""
    sq_distances = (
        (points * points).sum(axis=1)[:, None]
        - 2 * (points @ centres.T)
        + (centres * centres).sum(axis=1)
    )
    rows = np.arange(len(points))
    nearest = sq_distances.argmin(axis=1)
    distances = np.sqrt(sq_distances.astype(float))
    upper_bound = distances[rows, nearest] * (1 + ROUNDING_MARGIN)
    distances[rows, nearest] = np.inf
    lower_bound = distances.min(axis=1) * (1 - ROUNDING_MARGIN)
    return np.stack(
        [
            nearest,
            np.clip(TICKS * (lower_bound - upper_bound), 0, MAX_KEY).astype(np.int64),
        ]
    )


def _sum_by_cluster(
    terms: np.ndarray, clusters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the rows of `terms` by cluster, and return the cell indices and exact sums of the clusters present."""
    is_assigned = clusters != NO_CLUSTER
    width = terms.shape[1]
    (terms,) = _to_exact_dtype(terms[is_assigned])
    unique_clusters, row_indices = np.unique(clusters[is_assigned], return_inverse=True)
    sums = np.zeros((len(unique_clusters), width), terms.dtype)
    np.add.at(sums, row_indices, terms)
    return (
        unique_clusters[:, None] * width + np.arange(width)
    ).ravel(), _to_python_ints(sums).ravel()


def _quantise(values: np.ndarray, scale: int) -> np.ndarray:
    """Scale and floor the values, downcasting to int16 if they fit."""
    points = np.floor(values.astype(float) * scale)
    max_abs = np.abs(points).max()
    if max_abs > MAX_QUANTISED:
        raise ValueError(f"A component times the scale exceeds {MAX_QUANTISED}.")
    return points.astype(np.int16) if max_abs <= np.iinfo(np.int16).max else points


def _to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer-valued matrices to doubles if every sum of products stays exact, otherwise to Python integers."""
    doubles = [matrix.astype(float) for matrix in matrices]
    max_abs = max(np.abs(matrix).max(initial=0) for matrix in doubles)
    return (
        doubles
        if doubles[-1].shape[1] * (2 * max_abs) ** 2 < 2.0**52
        else [_to_python_ints(matrix) for matrix in matrices]
    )


def _to_python_ints(matrix: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(matrix)
