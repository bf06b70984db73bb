"""Exact top-k search by inner product, as a Voronoi k-nearest-neighbour join.

Data vectors are mapped onto a unit sphere by adding a dimension, and queries are normalised, so that a higher inner
product means a shorter distance (Neyshabur and Srebro, 2015). The join then follows Lu, Shen, Chen and Ooi, "Efficient
processing of k nearest neighbor joins using MapReduce" (2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.arrays import expand_segments, max_abs, is_run_start, salt_hashes
from pricelens.llm.frames import (
    make_batch_builder,
    sample_prefilter,
    deterministic_uniform,
)
from pricelens.operators.ordering import top_per_group
from pricelens.sources.tables import create_small_table
from pricelens.workspace import materialize, get_shuffle_partitions

# Tolerance for rounding error in unit-sphere distances. Distances are only used for routing; scores are exact.
_SLACK = 1e-6
_SCORES_AT_ONCE = 1 << 21
_SAMPLE_PER_PIVOT, _PIVOT_REFINEMENTS = 16, 3
# Query cells share a block only while the data it needs is at most this multiple of the smallest per-cell requirement.
_BLOCK_GROWTH = 1.5
_ROUTED = "query_block int, data_block int, is_query boolean, id long, cell int, vector array<long>"
# The full score is ``excess * 2 ** 64 + score``.
_MATCHES = "query_id long, vec_id long, excess decimal(38, 0), score long"


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Quantise each component to the long nearest to ``floor(scale * x)``. Null and non-finite values become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int = 1024,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` rows of ``data`` per query, as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its
    own id, and ties go to the smaller id. Shorter vectors are zero-padded. Rows with a null id, vector or component
    are dropped. Duplicate ids keep the lexicographically smallest vector. If either input is empty, so is the
    result. Scores are exact at any magnitude; one that overflows a long is ranked correctly but returned as null.

    Each task processes at most about ``block_rows`` vectors from each side, regardless of cell skew.
    """
    spark = data.sparkSession
    queries, data = _prepare_vectors(queries), _prepare_vectors(data)
    aggs = [F.count("*"), F.max(F.size("vector")), F.max("squares")]
    (query_count, query_width, _), (data_count, width, max_sq_norm) = (
        df.agg(*aggs).first() for df in (queries, data)
    )
    if not (query_count and data_count and k > 0):
        return create_small_table(
            spark, "query_id long, rank int, vec_id long, score long"
        )

    sphere = _SphereTransform(max(width, query_width), math.sqrt(max_sq_norm) or 1.0)
    pivots = _choose_pivots(
        data, data_count, sphere, min(math.isqrt(data_count), max_pivots)
    )
    queries, data = _assign_cells(queries, sphere, pivots, True), _assign_cells(
        data, sphere, pivots, False
    )
    routing = _Routing.of(
        pivots,
        _Summary.of(queries, len(pivots)),
        _Summary.of(data, len(pivots), k + 1),
        block_rows,
    )
    routed = queries.mapInArrow(routing.router(True), _ROUTED).union(
        data.mapInArrow(routing.router(False), _ROUTED)
    )
    to_batch = make_batch_builder(_MATCHES)

    def search_block(block: pa.Table) -> pa.Table:
        results = _top_k_in_block(
            block.sort_by([("cell", "ascending"), ("id", "ascending")]), sphere.width, k
        )
        return pa.Table.from_batches([to_batch([[]] * 4), *map(to_batch, results)])

    block_keys = ["query_block", "data_block"]
    partitioned = routed.repartition(
        max(int(routing.data_blocks.sum()), get_shuffle_partitions(spark)), *block_keys
    )
    matches = partitioned.groupBy(*block_keys).applyInArrow(search_block, _MATCHES)
    top_k = top_per_group(
        matches, ["query_id"], [F.desc("excess"), F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select(
        "query_id",
        "rank",
        "vec_id",
        F.when(F.col("excess") == 0, F.col("score")).alias("score"),
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = vectors.filter(F.col("id").isNotNull() & sq_norm.isNotNull())
    return materialize(
        valid_df.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("squares", sq_norm)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


@dataclass(frozen=True)
class _SphereTransform:
    """Maps ``width``-dimensional vectors onto the unit sphere. ``radius`` is the largest data vector norm."""

    width: int
    radius: float

    def points(self, vectors: pa.Array | pa.ChunkedArray, is_query: bool) -> np.ndarray:
        matrix = _to_matrix(vectors, self.width).astype(float)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if is_query:
            return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [
                matrix / self.radius,
                np.sqrt(np.maximum(1 - (norms / self.radius) ** 2, 0)),
            ]
        )


def _choose_pivots(
    data: DataFrame, data_count: int, sphere: _SphereTransform, num_pivots: int
) -> np.ndarray:
    """Choose pivots by running k-means on a bounded sample. Pivots affect pruning, never the results."""
    size = num_pivots * _SAMPLE_PER_PIVOT
    sample = (
        data.filter(sample_prefilter("id", size, data_count))
        .orderBy(deterministic_uniform("id"))
        .limit(size)
        .toArrow()
    )
    points = sphere.points(sample["vector"], False)
    pivots = points[:num_pivots]
    for _ in range(_PIVOT_REFINEMENTS):
        cells = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_cells(
    rows: DataFrame, sphere: _SphereTransform, pivots: np.ndarray, is_query: bool
) -> DataFrame:
    """Add each vector's nearest pivot as ``cell``, and the ``distance`` to that pivot."""

    @F.arrow_udf("cell int, distance double")
    def find_cell(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(sphere.points(vectors, is_query), pivots)
        arrays = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
        return pa.StructArray.from_arrays(arrays, ["cell", "distance"])

    return materialize(
        rows.select("id", "vector", find_cell("vector").alias("home")).select(
            "id", "vector", "home.*"
        )
    )


@dataclass(frozen=True)
class _Summary:
    """Per-cell statistics: vector count, maximum distance to the pivot, and distances of the nearest vectors."""

    counts: np.ndarray
    radii: np.ndarray
    innermost: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, num_cells: int, num_nearest: int = 0) -> "_Summary":
        summary = cls(
            np.zeros(num_cells, np.int64),
            np.zeros(num_cells),
            np.full((num_cells, num_nearest), np.inf),
        )
        for cell, count, radius in (
            rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            summary.counts[cell], summary.radii[cell] = count, radius
        if num_nearest:
            nearest = top_per_group(
                rows.select("cell", "distance"),
                ["cell"],
                ["distance"],
                num_nearest,
                "place",
            )
            for cell, distance, rank in nearest.select(
                "cell", "distance", "place"
            ).collect():
                summary.innermost[cell, rank - 1] = distance
        return summary


@dataclass(frozen=True)
class _Routing:
    """Assignment of query and data vectors to blocks.

    Queries are ordered by cell along a nearest-neighbour path through the pivots and split into blocks. A large cell
    spans several blocks, and a cell that needs different data from the preceding cells starts a new one. Block ``b``
    needs the data in cell ``c`` at least ``floors[b, c]`` from its pivot, split across ``data_blocks[b]`` data blocks.
    """

    query_starts: np.ndarray
    query_counts: np.ndarray
    floors: np.ndarray
    data_blocks: np.ndarray
    block_rows: int

    @classmethod
    def of(
        cls, pivots: np.ndarray, queries: _Summary, data: _Summary, block_rows: int
    ) -> "_Routing":
        pivot_dists = _pairwise_distances(pivots, pivots)
        top_n = data.innermost.shape[1]
        starts = np.zeros(len(pivots), np.int64)
        floors, min_rows = [], 0
        pending, cell, offset = queries.counts > 0, 0, 0

        def estimate_rows(floor: np.ndarray) -> np.ndarray:
            return (floor <= data.radii) @ data.counts

        while pending.any():
            cell = np.where(pending, pivot_dists[cell], np.inf).argmin()
            # By the triangle inequality, every query in the cell has k neighbours within this distance.
            knn_bound = (
                queries.radii[cell]
                + np.sort(pivot_dists[cell][:, None] + data.innermost, axis=None)[
                    top_n - 1
                ]
            )
            floor = pivot_dists[cell] - queries.radii[cell] - knn_bound - _SLACK
            min_rows = min(min_rows, estimate_rows(floor))
            if (
                offset % block_rows
                and estimate_rows(np.minimum(floors[-1], floor))
                <= _BLOCK_GROWTH * min_rows
            ):
                floors[-1] = np.minimum(floors[-1], floor)
            else:
                offset = len(floors) * block_rows
                min_rows = estimate_rows(floor)
            pending[cell], starts[cell] = False, offset
            offset += queries.counts[cell]
            floors += [floor] * (math.ceil(offset / block_rows) - len(floors))
        floors = np.array(floors)
        return cls(
            starts,
            queries.counts,
            floors,
            np.maximum(-(-estimate_rows(floors) // block_rows), 1),
            block_rows,
        )

    def router(self, is_query: bool):
        """Return a ``mapInArrow`` function that replicates each row to every block that needs it."""
        to_batch = make_batch_builder(_ROUTED)
        step = self.block_rows // max(len(self.floors), self.data_blocks.max()) + 1

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch.slice(start, step)
                for batch in batches
                for start in range(0, len(batch), step)
            ):
                cells = chunk["cell"].to_numpy()
                hashes = (
                    salt_hashes(chunk["id"].to_numpy().view(np.uint64), 0)
                    >> np.uint64(1)
                ).view(np.int64)
                if is_query:
                    block_ids = (
                        self.query_starts[cells] + hashes % self.query_counts[cells]
                    ) // self.block_rows
                    rows, data_blocks = expand_segments(self.data_blocks[block_ids])
                    query_blocks = block_ids[rows]
                else:
                    query_blocks, rows = np.nonzero(
                        self.floors[:, cells] <= chunk["distance"].to_numpy()
                    )
                    data_blocks = hashes[rows] % self.data_blocks[query_blocks]
                replicated = chunk.select(["id", "cell", "vector"]).take(rows).columns
                yield to_batch(
                    [
                        query_blocks,
                        data_blocks,
                        np.full(len(rows), is_query),
                        *replicated,
                    ]
                )

        return route


def _top_k_in_block(block: pa.Table, width: int, k: int) -> Iterator[list]:
    """Yield each query's top ``k`` matches within a block. The block must be sorted by cell and id."""
    is_query = block["is_query"].to_numpy()
    ids = block["id"].to_numpy()
    if is_query.all():
        return
    vectors = _to_matrix(block["vector"], width)
    # Doubles multiply much faster, and are exact as long as no sum can exceed 2 ** 53.
    score_bound = (
        width * max(max_abs(vectors[is_query]), 1) * max(max_abs(vectors[~is_query]), 1)
    )
    vectors = vectors.astype(
        float if score_bound < 2**53 else np.int64 if score_bound < 2**63 else object
    )
    index = _CellIndex(
        ids[~is_query], vectors[~is_query], block["cell"].to_numpy()[~is_query]
    )
    query_ids = ids[is_query]
    queries = vectors[is_query]
    step = _SCORES_AT_ONCE // max(len(index.radii), np.diff(index.bounds).max()) + 1
    for start in range(0, len(queries), step):
        candidates = index.best(
            query_ids[start : start + step],
            queries[start : start + step],
            k,
            -score_bound - 1,
        )
        query_id, vec_id, scores = map(np.concatenate, zip(*candidates))
        order = np.lexsort(
            [vec_id, -np.unique(scores, return_inverse=True)[1], query_id]
        )
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order])
            < k
        ]
        parts = [divmod(int(score) + 2**63, 2**64) for score in scores[top_k]]
        yield [
            query_id[top_k],
            vec_id[top_k],
            [high for high, _ in parts],
            [low - 2**63 for _, low in parts],
        ]


class _CellIndex:
    """One task's data vectors, grouped by cell, with a bounding ball for each cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.bounds = np.append(np.flatnonzero(is_run_start(cells)), len(cells))
        sizes = np.diff(self.bounds)
        points = vectors.astype(float)
        self.centres = np.add.reduceat(points, self.bounds[:-1]) / sizes[:, None]
        distances = _lengths(
            points - np.repeat(self.centres, sizes, axis=0)
        ) + _SLACK * _lengths(points)
        self.radii = np.maximum.reduceat(distances, self.bounds[:-1])

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, sentinel: int
    ) -> Iterator[list]:
        """Yield candidate matches that include each query's top ``k``. ``sentinel`` must be below every score.

        Each query scans the cell with the highest score upper bound first, then prunes cells whose bound is below
        its current k-th score.
        """
        points = queries.astype(float)
        max_scores = points @ self.centres.T + _lengths(points)[:, None] * self.radii
        first = max_scores.argmax(axis=1)
        top_k = np.full((len(queries), k), sentinel, queries.dtype)
        scans = [(cell, True) for cell in np.unique(first)] + [
            (cell, False) for cell in np.argsort(-max_scores.sum(0))
        ]
        for cell, is_first in scans:
            rows = np.flatnonzero(
                ((first == cell) == is_first)
                & (max_scores[:, cell] >= top_k[:, 0].astype(float))
            )
            if not len(rows):
                continue
            cell_slice = slice(*self.bounds[cell : cell + 2])
            not_self = query_ids[rows, None] != self.ids[cell_slice]
            scores = np.where(
                not_self, _scores(queries[rows], self.vectors[cell_slice]), sentinel
            )
            top_k[rows] = np.partition(np.hstack([top_k[rows], scores]), -k, axis=1)[
                :, -k:
            ]
            tied = not_self & (scores == top_k[rows, :1])
            query_idx, data_idx = np.nonzero(
                (scores > top_k[rows, :1]) | tied & (tied.cumsum(axis=1) <= k)
            )
            yield [
                query_ids[rows[query_idx]],
                self.ids[cell_slice][data_idx],
                scores[query_idx, data_idx],
            ]


def _lengths(points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points, axis=1)


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    return queries @ data.T
