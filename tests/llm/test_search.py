import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricelens.llm import queries, search
from pricelens.llm.search import quantise_vector, top_inner_products
from tests.builders import collect_multiset
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query_ids, k):
    top_k = set()
    for query_id in query_ids:
        scores = [
            (-sum(map(math.prod, zip(vectors[query_id], vectors[i]))), i)
            for i in vectors
            if i != query_id
        ]
        top_k |= {
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        }
    return top_k


def clustered(draw):
    centres = 1000 * np.vstack([np.eye(4), -np.eye(4)])
    return (centres[draw.integers(8, size=900)] + draw.normal(0, 15, (900, 4))).astype(
        int
    )


def crowded_with_ties(draw):
    vectors = draw.integers(-2, 3, (600, 3))
    vectors[::3] = [2, 1, 0]
    return vectors


def too_large_for_doubles(draw):
    return 2**30 + draw.integers(0, 3, (200, 3))


@pytest.mark.parametrize("make", [clustered, crowded_with_ties, too_large_for_doubles])
def test_top_k_join_matches_brute_force(table, monkeypatch, make):
    routings, build_routing = [], search._Routing.of
    monkeypatch.setattr(
        search._Routing,
        "of",
        lambda *args: routings.append(build_routing(*args)) or routings[0],
    )
    vectors = dict(enumerate(make(np.random.default_rng(2)).tolist()))
    data = table(VECTORS_SCHEMA, vectors.items())
    result = top_inner_products(data.where("vec_id % 4 = 0"), data, k=5, block_rows=40)
    assert collect_multiset(result) == dict.fromkeys(
        brute_force_top_k(vectors, range(0, len(vectors), 4), 5), 1
    )
    if make is clustered:
        assert routings[0].data_blocks.mean() < len(vectors) / 40 / 2


def test_production_settings_prune_most_pairs_of_clustered_vectors(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    pairs_scored = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        search,
        "_scores",
        lambda query_vectors, data: pairs_scored.add(len(query_vectors) * len(data))
        or query_vectors @ data.T,
    )
    centres = rng.normal(size=(16, 64))
    points = rng.normal(centres[rng.integers(16, size=50_000)], 0.05).astype(np.float32)
    pq.write_table(
        pa.table({"vec_id": range(len(points)), "embedding": list(points)}),
        tmp_path / "embeddings.parquet",
    )
    result = (
        queries.nearest_vectors(spark, str(tmp_path))
        .toPandas()
        .sort_values(["query_id", "rank"])
    )

    vectors = np.floor(256 * points.astype(float))
    for query_id, neighbours in result.groupby("query_id"):
        scores = np.where(
            np.arange(len(vectors)) == query_id, -np.inf, vectors @ vectors[query_id]
        )
        expected = sorted(
            (-scores[i], i)
            for i in np.flatnonzero(scores >= np.partition(scores, -5)[-5])
        )[:5]
        assert list(zip(-neighbours.score, neighbours.vec_id)) == expected
    assert len(result) == 5000 and 0 < pairs_scored.value <= 1000 * len(points) / 10


def test_overflowing_scores_are_null_but_ranked_exactly(table):
    data = table(
        VECTORS_SCHEMA,
        [
            (1, [2**62, 1]),
            (2, [2**62, 1]),
            (3, [2**62, 2]),
            (4, [-(2**63), 0]),
            (5, [1, -7]),
        ],
    )
    result = top_inner_products(data.where("vec_id = 1"), data, k=5)
    assert set(collect_multiset(result, "rank", "vec_id", "score")) == {
        (1, 3, None),
        (2, 2, None),
        (3, 5, 2**62 - 7),
        (4, 4, None),
    }


def test_handles_edge_case_vectors(table):
    valid = {1: [0.5, -0.001], 2: [0.0, 0.0], 3: [], 4: [1.0, 1.0, 1.0], 9: [1e7, 0.0]}
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings = table(
        "vec_id bigint, embedding array<float>",
        [*valid.items(), *invalid, (1, valid[1]), (4, [2.0])],
    )
    data = with_conflicting_columns(
        embeddings.withColumn("vector", quantise_vector("embedding", 256))
    )
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid.items()
    }
    assert collect_multiset(top_inner_products(data, data, k=5)) == dict.fromkeys(
        brute_force_top_k(quantised, quantised, 5), 1
    )


@pytest.mark.parametrize("rows", [[], [(1, [1])]])
def test_returns_no_rows_without_candidates(table, rows):
    assert (
        top_inner_products(
            table(VECTORS_SCHEMA, [(1, [1])]), table(VECTORS_SCHEMA, rows), k=5
        ).collect()
        == []
    )
