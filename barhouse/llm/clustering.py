"""Cluster embeddings with k-means in exact integer arithmetic, so results do not depend on partitioning or retries.

Vectors are packed into blocks once and cached on the executors. Each block has one heap per cluster (``gap_heaps``).
Only the heaps, at eight bytes per vector, are shuffled and written to shared storage in each iteration. A block emits
only the deltas to the cluster sums from its reassigned vectors, so the driver collects one matrix per iteration.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.errors import require_positive
from barhouse.llm.gap_heaps import GapHeaps, compute_centroid_drift, paired_distances
from barhouse.workspace import cached, stored

_BLOCK_ROWS = 2048
_BLOCKS_PER_TASK = 128
_BLOCK_SCHEMA = "ids array<long>, item_bytes int, vectors binary"
_STATE_SCHEMA = "block long, heaps array<array<long>>, changes array<decimal(38, 0)>"
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Clustering:
    """A k-means result: the ``centroids``, one per row, and each vector's vec_id, ``cluster`` and squared ``distance``.

    ``scanned`` holds the number of vectors compared against all centroids in each assignment pass.
    """

    centroids: np.ndarray
    assigned: DataFrame = field(repr=False)
    scanned: tuple[int, ...]

    def centroid_digests(self) -> list[str]:
        """Return the SHA-256 of each centroid's comma-separated decimal components, for comparing runs."""
        return [
            hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()
            for row in self.centroids.tolist()
        ]

    def with_inertia(self) -> DataFrame:
        """Return ``assigned`` with per-cluster and total inertia (sum of squared distances), null on long overflow."""
        exact_sum = F.expr(
            "IF(count(distance) = count(*), sum(CAST(distance AS DECIMAL(38, 0))), NULL)"
        )
        inertia_by_cluster = dict(
            self.assigned.groupBy("cluster").agg(exact_sum).collect()
        )
        inertias = [
            inertia_by_cluster.get(cluster, 0) for cluster in range(len(self.centroids))
        ]
        total = None if None in inertias else sum(map(int, inertias))
        inertia_array = F.lit(list(map(_as_long, inertias))).cast("array<long>")
        return self.assigned.withColumns(
            {
                "cluster_inertia": F.get(inertia_array, "cluster"),
                "inertia": F.lit(_as_long(total)).cast("long"),
            }
        )


def _as_long(value) -> int | None:
    return int(value) if value is not None and value < 2**63 else None


def quantise(embeddings_df: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Return the vec_id and integer ``vector`` for each ``embedding`` with exactly ``dimensions`` finite components.

    Each component x becomes floor(``scale`` * x), clamped to the range of a long. Invalid rows are dropped.
    """
    typed_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS embedding"
    )
    valid_df = typed_df.filter(
        f"size(embedding) = {dimensions} AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale}D * x)) AS vector"
    )


def seed_centroids(vectors_df: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """Select up to ``clusters`` vectors as initial centroids, in ascending order of the SHA-256 of ``<seed>:<vec_id>``.

    Ties on vec_id are broken by the vector's components, and null vec_ids sort last.
    """
    sort_key = F.expr(f"sha2('{seed:d}:' || vec_id, 256)").asc_nulls_last()
    return np.array(
        [
            row.vector
            for row in vectors_df.orderBy(sort_key, "vector").limit(clusters).collect()
        ],
        np.int64,
    )


def _pack_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pack vector rows into blocks, using the narrowest integer dtype that fits each block."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            rows = batch[start : start + _BLOCK_ROWS]
            values = rows["vector"].flatten().to_numpy()
            dtype = np.min_scalar_type(min(values.min(), ~values.max(), -1))
            ids = pa.ListArray.from_arrays([0, len(rows)], rows["vec_id"])
            packed = {
                "item_bytes": np.int32([dtype.itemsize]),
                "vectors": [values.astype(dtype).tobytes()],
            }
            yield pa.record_batch({"ids": ids} | packed)


def _unpack_blocks(
    batches: Batches, num_clusters: int
) -> Iterator[tuple[pa.RecordBatch, GapHeaps]]:
    """Yield each block's row and its heaps, which are empty before the first assignment pass."""
    for batch in batches:
        for block in (batch[row : row + 1] for row in range(len(batch))):
            values = np.frombuffer(
                block["vectors"][0].as_buffer(), f"i{block['item_bytes'][0]}"
            )
            heaps = [[] for _ in range(num_clusters)]
            if "heaps" in block.column_names:
                heaps = [heap.values.to_numpy().tolist() for heap in block["heaps"][0]]
            yield block, GapHeaps(values.reshape(len(block["ids"][0]), -1), heaps)


def _reassign(
    heaps: GapHeaps, centroids: np.ndarray, drift: np.ndarray
) -> tuple[np.ndarray, int]:
    """Update a block's assignments and return the deltas to the cluster totals and the number of vectors scanned."""
    if not any(heaps.heaps):
        rows = np.arange(len(heaps.vectors))
        return heaps.totals(rows, heaps.assign(rows, centroids, drift)), len(rows)
    rows, old_clusters = heaps.pop_expired(drift)
    new_clusters = heaps.assign(rows, centroids, drift)
    moved = old_clusters != new_clusters
    return heaps.totals(rows[moved], new_clusters[moved]) - heaps.totals(
        rows[moved], old_clusters[moved]
    ), len(rows)


def _run_assignment_pass(
    blocks_df: DataFrame, centroids: np.ndarray, drift: np.ndarray
) -> tuple[DataFrame, np.ndarray, int]:
    """Run ``_reassign`` on every block and return the updated heaps, summed deltas and total vectors scanned."""

    def reassign_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block, heaps in _unpack_blocks(batches, len(centroids)):
            deltas, scan_count = _reassign(heaps, centroids, drift)
            entries = pa.array([heaps.heaps], pa.list_(pa.list_(pa.int64())))
            stats = pa.array(
                [[*deltas.ravel(), scan_count]], pa.list_(pa.decimal128(38, 0))
            )
            yield pa.record_batch(
                {"block": block["block"], "heaps": entries, "changes": stats}
            )

    state_df = stored(
        blocks_df.mapInArrow(reassign_partition, _STATE_SCHEMA),
        "gap-heaps",
        batch_rows=_BLOCKS_PER_TASK,
    )
    sums_by_position = (
        state_df.selectExpr("posexplode(changes)")
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    *deltas, scan_count = (int(value) for _, value in sorted(sums_by_position))
    return (
        state_df.drop("changes"),
        np.array(deltas, object).reshape(len(centroids), -1),
        scan_count,
    )


def _compute_distances(blocks_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    def compute_partition_distances(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block, heaps in _unpack_blocks(batches, len(centroids)):
            clusters = heaps.clusters()
            distances = pa.array(
                map(
                    _as_long,
                    paired_distances(heaps.vectors, centroids[clusters]).tolist(),
                ),
                "int64",
            )
            yield pa.record_batch(
                {
                    "vec_id": block["ids"].flatten(),
                    "cluster": clusters,
                    "distance": distances,
                }
            )

    return stored(
        blocks_df.mapInArrow(compute_partition_distances, _ASSIGNMENT_SCHEMA),
        "assigned-vectors",
    )


def cluster_vectors(
    vectors_df: DataFrame, centroids: np.ndarray, rounds: int = 10
) -> Clustering:
    """Run k-means from integer ``centroids`` on rows of vec_id and integer ``vector``, then assign every vector.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index. It then sets the
    centroid of each non-empty cluster to the floor of the cluster mean. Stops early once the centroids converge.
    """
    spark = vectors_df.sparkSession
    packed_df = vectors_df.select("vec_id", "vector").mapInArrow(
        _pack_blocks, _BLOCK_SCHEMA
    )
    packed_df = stored(
        packed_df.withColumn("block", F.monotonically_increasing_id()),
        "vector-blocks",
        batch_rows=16,
    )
    if not (num_blocks := packed_df.count()):
        return Clustering(centroids, spark.createDataFrame([], _ASSIGNMENT_SCHEMA), ())

    num_tasks = max(
        math.ceil(num_blocks / _BLOCKS_PER_TASK),
        min(num_blocks, spark.sparkContext.defaultParallelism),
    )
    with cached(packed_df.repartition(num_tasks, "block")) as cached_df:
        blocks_df, drift, totals, scan_counts = (
            cached_df,
            np.zeros(len(centroids)),
            0,
            [],
        )
        while True:
            heaps_df, deltas, scan_count = _run_assignment_pass(
                blocks_df, centroids, drift
            )
            blocks_df, totals = (
                cached_df.join(heaps_df.hint("shuffle_hash"), "block"),
                totals + deltas,
            )
            scan_counts.append(scan_count)
            sums, sizes = totals[:, :-1], totals[:, -1:]
            means = np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids).astype(
                np.int64
            )
            if len(scan_counts) > rounds or np.array_equal(means, centroids):
                return Clustering(
                    centroids,
                    _compute_distances(blocks_df, centroids),
                    tuple(scan_counts),
                )
            centroids, drift = means, drift + compute_centroid_drift(centroids, means)


def cluster_embeddings(
    embeddings_df: DataFrame,
    dimensions: int,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> Clustering:
    """Quantise (vec_id, embedding) rows and run ``cluster_vectors`` on them, initialised with ``seed_centroids``.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are dropped. Duplicate
    rows each count, a null vec_id is preserved, and other columns are ignored. With fewer vectors than ``clusters``
    there is one centroid per vector, and none for empty input. A distance that overflows a long is null.
    """
    require_positive(dimensions=dimensions, clusters=clusters, scale=scale)
    vectors_df = quantise(embeddings_df, dimensions, scale)
    return cluster_vectors(
        vectors_df, seed_centroids(vectors_df, clusters, seed), rounds
    )


def assign_embeddings(
    embeddings_df: DataFrame, centroids: np.ndarray, rounds: int = 0, scale: int = 1024
) -> Clustering:
    """Assign new embeddings to the ``centroids`` of an earlier clustering, which must have used the same ``scale``.

    If ``rounds`` is positive, the centroids are first refined on these rows and keep their cluster IDs. Invalid rows,
    duplicates and empty input are handled as in ``cluster_embeddings``.
    """
    centroids = np.asarray(centroids, np.int64)
    require_positive(centroids=len(centroids), scale=scale)
    return cluster_vectors(
        quantise(embeddings_df, centroids.shape[1], scale), centroids, rounds
    )
