import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pricelens.llm import jaccard_join as joining
from pricelens.llm.arrays import lengths_to_offsets
from pricelens.llm.jaccard_join import JaccardSettings, jaccard_components, jaccard_join
from pricelens.llm.queries import OVERLAP
from pricelens.llm.set_relations import (
    BlockIndex,
    Threshold,
    derive_difference_sizes,
    find_spanning_forest,
)
from tests.builders import collect_multiset, collect_by_key
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    find_connected_components,
    generate_words,
    split,
    windows,
    with_conflicting_columns,
)


def shingle_set(text, width):
    words = split((text or "").encode().lower().decode())
    return frozenset(windows(words, min(width, len(words))) if words else ())


def brute_force_jaccard_join(rows, settings):
    """Return each row's shingle count, component and representative, plus the edges between representatives."""
    sets = [
        (doc_id, shingle_set(text, settings.shingle_words)) for doc_id, text, *_ in rows
    ]
    valid_sets = sorted(
        ((i, shingles) for i, shingles in sets if shingles and i is not None),
        key=lambda row: -row[0],
    )
    representatives = {shingles: i for i, shingles in valid_sets}
    similarities = (
        (
            *sorted((representatives[left], representatives[right])),
            Fraction(len(left & right), len(left | right)),
        )
        for left, right in combinations(representatives, 2)
        if representatives[left] != representatives[right]
        and not left.isdisjoint(right)
    )
    edges = {
        (a, b): float(similarity)
        for a, b, similarity in similarities
        if similarity >= Fraction(str(settings.threshold))
    }
    roots = find_connected_components(
        {i for i, _ in sets} - {None},
        [*edges, *((i, representatives[shingles]) for i, shingles in valid_sets)],
    )
    members = Counter(
        (
            i,
            len(shingles),
            roots.get(i),
            None if i is None else representatives.get(shingles, i),
        )
        for i, shingles in sets
    )
    return members, edges


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            ["new", "NEW", "other"], k=rng.randint(0, 1)
        )
    return words


@pytest.fixture(scope="module")
def rows():
    """Generate near-duplicate clusters with and without their original, a chain of overlapping texts, and shared passages."""
    rng, texts = random.Random(11), []
    for length in (12, 40, 90, 150):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(length == 90, 3))
            for _ in range(45)
        ]
        texts += [
            original[: length - n_dropped] for n_dropped in range(1, length // 4, 3)
        ]
    chain_words = generate_words(rng, 140)
    passage = generate_words(rng, 70)
    texts += [chain_words[start : start + 60] for start in range(0, 80, 3)]
    texts += [passage + generate_words(rng, rng.randint(1, 25)) for _ in range(30)] + [
        generate_words(rng, 30) for _ in range(20)
    ]
    texts += [["Two", "words"], ["two\t", "WORDS"], ["words", "two"], ["É"], ["é"]]
    rng.shuffle(texts)
    return [
        (100 + i, " ".join(words)) for i, words in enumerate(texts)
    ] + EDGE_CASE_DOCS


@pytest.mark.parametrize(
    "overlap", [replace(OVERLAP, tile_rows=8), JaccardSettings(2, 0.6, follow_from=0.9)]
)
def test_join_matches_brute_force(table, rows, overlap, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    members, edges = brute_force_jaccard_join(rows, overlap)
    result = jaccard_join(
        with_conflicting_columns(table(DOCS_SCHEMA, rows)).repartition(3), overlap
    )
    assert collect_multiset(result.links) == {
        (*pair, similarity): 1 for pair, similarity in edges.items()
    }
    assert collect_multiset(result.members) == Counter(
        (i, size, representative) for i, size, _, representative in members.elements()
    )


@pytest.mark.parametrize(
    "overlap", [replace(OVERLAP, tile_rows=16), JaccardSettings(threshold=1.0)]
)
def test_components_match_brute_force(table, rows, overlap, as_if_large, monkeypatch):
    monkeypatch.setattr(joining, "HOT_SHINGLES", 400)
    result = jaccard_components(
        with_conflicting_columns(table(DOCS_SCHEMA, rows)).repartition(3), overlap
    )
    assert collect_multiset(result) == brute_force_jaccard_join(rows, overlap)[0]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(table):
    words = [f"w{i}" for i in range(23)]
    long_doc = [f"x{i}" for i in range(400_000)]
    texts = [
        words,
        words[:20],
        words[4:],
        long_doc,
        long_doc[:360_000],
        [*long_doc[:300_000], *(f"y{i}" for i in range(90_000))],
    ]
    result = jaccard_components(
        table(DOCS_SCHEMA, enumerate(map(" ".join, texts))), OVERLAP
    )
    assert collect_by_key(result, "doc_id", "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 3,
        5: 5,
    }


def test_near_duplicate_cluster_needs_linear_number_of_full_set_comparisons(
    table, monkeypatch
):
    rng = random.Random(3)
    pair_counts = []
    original_compare = joining._compare
    monkeypatch.setattr(
        joining,
        "_compare",
        lambda pairs, sets: pair_counts.append(pairs.count())
        or original_compare(pairs, sets),
    )
    original = generate_words(rng, 200)
    rows = [
        (i, " ".join(apply_random_edits(rng, original, rng.randint(1, 6))))
        for i in range(500)
    ]
    members, edges = brute_force_jaccard_join(rows, OVERLAP)
    assert (
        collect_multiset(jaccard_components(table(DOCS_SCHEMA, rows), OVERLAP))
        == members
    )
    assert sum(pair_counts) < 3 * len(rows) < len(edges) / 10


def test_index_probe_returns_exactly_the_entries_passing_positional_filter():
    rng = np.random.default_rng(0)
    threshold = Threshold.of(0.85)
    entries = sorted(
        zip(
            rng.integers(3, size=600),
            rng.integers(80, 120, 600),
            rng.integers(15, size=600),
        )
    )
    probes = [(0, 100, 0), (1, 100, 8), (2, 85, 12), (2, 500, 0), (3, 100, 0)]
    list_ids, sizes, positions = map(np.array, zip(*probes))
    index = BlockIndex(*map(np.array, zip(*entries)), threshold)
    candidates = {
        pair
        for batch in index.probe(
            list_ids, sizes, (sizes - positions) * 185 // 85 - sizes
        )
        for pair in zip(*batch)
    }
    assert candidates == {
        (probe, entry)
        for probe, (probe_list_id, probe_size, probe_position) in enumerate(probes)
        for entry, (entry_list_id, entry_size, entry_position) in enumerate(entries)
        if probe_list_id == entry_list_id
        and 185 * min(probe_size - probe_position, entry_size - entry_position)
        >= 85 * (probe_size + entry_size)
    }
    assert 0 < len(candidates) < len(entries) / 3


def test_derived_difference_sizes_match_direct_symmetric_differences():
    rng = random.Random(1)
    pivot, *others = (set(rng.sample(range(40), rng.randrange(40))) for _ in range(30))
    probes = others[:12]
    candidates = [pivot, *others[12:]]

    def compute_deltas(sets):
        return np.array(
            [x for items in sets for x in items ^ pivot]
        ), lengths_to_offsets([len(items ^ pivot) for items in sets])

    actual = derive_difference_sizes(compute_deltas(probes), compute_deltas(candidates))
    assert actual.tolist() == [
        [len(probe ^ candidate) for candidate in candidates] for probe in probes
    ]


@pytest.mark.parametrize("density", [0, 0.03, 0.5])
def test_spanning_forest_is_acyclic_and_preserves_components(density):
    adjacency = np.random.default_rng(2).random((30, 40)) < density
    forest = find_spanning_forest(adjacency)
    before, after = (
        find_connected_components(
            range(70), [(a, 30 + b) for a, b in np.argwhere(matrix)]
        )
        for matrix in (adjacency, forest)
    )
    assert (
        before == after
        and (adjacency >= forest).all()
        and forest.sum() == 70 - len(set(after.values()))
    )
