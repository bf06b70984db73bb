"""K-means (Lloyd's algorithm) for integer vectors. Exact arithmetic makes the result independent of partitioning."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.arrays import lengths_to_offsets, max_abs, segment_sums
from pricelens.llm.frames import make_batch_builder, store
from pricelens.llm.orchard import NearestCentroids, OrchardIndex
from pricelens.operators.columns import with_column_evaluated_once
from pricelens.sources.tables import create_small_table

# Every task holds all neighbour lists in memory, at 12 bytes per pair of centroids.
MAX_CLUSTERS = 4096
_BLOCK_ROWS = 2048
_BLOCK_SCHEMA = "ids array<long>, points binary, point_type string, guesses binary"
_MEMBER_SCHEMA = "vec_id long, cluster int, distance long"
_CENTROID_SCHEMA = "cluster int, centroid array<long>"


@dataclass(frozen=True)
class KMeansSettings:
    """K-means parameters: vector dimension, cluster count, maximum iterations and initialization seed."""

    width: int
    clusters: int = 8
    rounds: int = 10
    seed: int = 0

    def __post_init__(self):
        if self.width < 1 or not 1 <= self.clusters <= MAX_CLUSTERS:
            raise ValueError(
                f"Vectors need a component, and there can be 1 to {MAX_CLUSTERS} clusters, not {self}."
            )


class Clustering(NamedTuple):
    """Cluster assignments and per-cluster statistics.

    ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance``. ``clusters`` has each cluster's
    ``centroid``, ``size`` and ``inertia`` (the sum of squared distances).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(vectors_df: DataFrame, settings: KMeansSettings) -> Clustering:
    """Run k-means on rows of ``vec_id`` and integer ``vector``; other columns are ignored.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, so there are never more
    clusters than vectors. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster
    id, and updates each non-empty cluster's centroid to its mean, rounded down. A final assignment follows.

    Rows with a null id, vector or component, or with the wrong dimension, are dropped. Duplicate rows each count.
    Empty input gives empty output. A distance or inertia that overflows a long is null, but the assignment is
    still exact.
    """
    spark = vectors_df.sparkSession
    points_df = with_column_evaluated_once(
        vectors_df.select("vec_id", "vector"),
        "point",
        F.col("vector").cast("array<long>"),
    )
    is_valid = (F.size("point") == settings.width) & (
        F.size(F.array_compact("point")) == settings.width
    )
    points_df = points_df.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long"), "point"
    )
    seeded_hash = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    centroids = np.array(
        [
            row.point
            for row in points_df.orderBy(seeded_hash, "point").take(settings.clusters)
        ],
        np.int64,
    )
    members_df = create_small_table(spark, _MEMBER_SCHEMA)
    if len(centroids):
        blocks_df = _pack_vector_blocks(points_df, OrchardIndex(centroids))
        for _ in range(settings.rounds):
            centroids, previous_centroids = (
                _update_centroids(blocks_df, centroids),
                centroids,
            )
            if np.array_equal(centroids, previous_centroids):
                break
        members_df = store(_assign_clusters(blocks_df, centroids)).rows

    stats_df = members_df.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.expr("if(count(distance) = count(*), try_sum(distance), NULL) AS inertia"),
    )
    clusters_df = create_small_table(
        spark, _CENTROID_SCHEMA, enumerate(centroids.tolist())
    ).join(stats_df, "cluster", "left")
    zero_filled_stats = {
        "size": F.zeroifnull("size"),
        "inertia": F.expr("if(size IS NULL, 0, inertia)"),
    }
    return Clustering(members_df, clusters_df.withColumns(zero_filled_stats))


def _pack_vector_blocks(points_df: DataFrame, initial_index: OrchardIndex) -> DataFrame:
    """Pack vectors into blocks of the smallest integer dtype that fits, checkpointed once for all iterations.

    Each vector's nearest initial centroid is stored as the starting guess for later searches.
    """
    to_batch = make_batch_builder(_BLOCK_SCHEMA)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, _BLOCK_ROWS)
                for start in range(0, len(batch), _BLOCK_ROWS)
            ):
                points = chunk["point"].flatten().to_numpy().reshape(len(chunk), -1)
                points = points.astype(
                    np.min_scalar_type(max(-max_abs(points) - 1, -(2**63)))
                )
                guesses = initial_index.nearest(
                    points, np.zeros(len(chunk))
                ).clusters.astype(np.int16)
                ids = pa.ListArray.from_arrays([0, len(chunk)], chunk["vec_id"])
                yield to_batch(
                    [ids, [points.tobytes()], [points.dtype.str], [guesses.tobytes()]]
                )

    return store(points_df.mapInArrow(pack_blocks, _BLOCK_SCHEMA)).rows


def _find_nearest_centroids(
    batches: Iterator[pa.RecordBatch], index: OrchardIndex
) -> Iterator[tuple[pa.Array, np.ndarray, NearestCentroids]]:
    for ids, point_bytes, point_type, guesses in (
        block for batch in batches for block in zip(*batch.columns)
    ):
        points = np.frombuffer(point_bytes.as_buffer(), point_type.as_py()).reshape(
            len(ids), -1
        )
        yield ids.values, points, index.nearest(
            points, np.frombuffer(guesses.as_buffer(), np.int16)
        )


def _update_centroids(blocks_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration, shuffling only per-task sums and collecting one row per cluster and component."""
    schema = "cluster long, component long, total decimal(38, 0), size long"
    to_batch = make_batch_builder(schema)
    index = OrchardIndex(centroids)
    num_clusters, width = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_clusters, width), object)
        sizes = np.zeros(num_clusters, np.int64)
        for _, points, nearest in _find_nearest_centroids(batches, index):
            dtype = np.int64 if max_abs(points) * len(points) < 2**63 else object
            cluster_ids, counts = np.unique(nearest.clusters, return_counts=True)
            totals[cluster_ids] += segment_sums(
                points[np.argsort(nearest.clusters)].astype(dtype),
                lengths_to_offsets(counts),
            )
            sizes[cluster_ids] += counts
        clusters, components = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
        yield to_batch(
            [
                clusters,
                components,
                totals[clusters, components].tolist(),
                sizes[clusters],
            ]
        )

    grouped_sums = blocks_df.mapInArrow(compute_partial_sums, schema).groupBy(
        "cluster", "component"
    )
    means = grouped_sums.agg(
        F.expr("(sum(total) - pmod(sum(total), sum(size))) DIV sum(size)")
    ).toArrow()
    clusters, components, values = (column.to_numpy() for column in means.columns)
    new_centroids = centroids.copy()
    new_centroids[clusters, components] = values
    return new_centroids


def _assign_clusters(blocks_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    to_batch = make_batch_builder(_MEMBER_SCHEMA)
    index = OrchardIndex(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest in _find_nearest_centroids(batches, index):
            overflow_mask = nearest.distances > 2**63 - 1
            distances = pa.array(
                np.where(overflow_mask, 0, nearest.distances).astype(np.int64),
                mask=overflow_mask,
            )
            yield to_batch([ids, nearest.clusters, distances])

    return blocks_df.mapInArrow(assign, _MEMBER_SCHEMA)
