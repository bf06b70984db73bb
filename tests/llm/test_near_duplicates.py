import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from pricelens.llm import near_duplicates, queries
from pricelens.llm.bagminhash import build_shingle_bags, compute_signatures
from pricelens.llm.components import connected_components
from pricelens.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
    near_duplicate_partners,
)
from pricelens.llm.words import Words
from tests.builders import collect_multiset, collect_by_key
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    find_connected_components,
    generate_words,
    shingles,
    weighted_jaccard,
    with_conflicting_columns,
)


def signature_of(texts, n_hashes):
    return compute_signatures(build_shingle_bags(Words(pa.array(texts)), 1), n_hashes)


def assert_classes_and_partners(result, bags, edges):
    rows = result.collect()
    symmetric_edges = {*edges, *((dst, src) for src, dst in edges)}
    assert len(rows) == len(bags)
    assert {row.doc_id: row.class_id for row in rows} == find_connected_components(
        bags, edges
    )
    assert {row.doc_id for row in rows if row.partner_id is not None} == {
        src for src, _ in symmetric_edges
    }
    for row in rows:
        if row.partner_id is None:
            assert row.similarity is None
        else:
            assert (row.doc_id, row.partner_id) in symmetric_edges
            assert row.similarity == pytest.approx(
                weighted_jaccard(bags[row.doc_id], bags[row.partner_id])
            )


@pytest.mark.parametrize(
    "one, other",
    [
        ({"a": 1}, {"a": 3}),
        ({"a": 1000, "b": 5}, {"a": 700, "c": 90}),
        ({"a": 5, "b": 6}, {"a": 6, "b": 5, "c": 1}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    one, other = Counter(one), Counter(other)
    left_signature, right_signature = signature_of(
        [" ".join(counts.elements()) for counts in (one, other)], 8192
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        weighted_jaccard(one, other), abs=0.02
    )


def test_signature_is_independent_of_batch():
    text = " ".join(generate_words(random.Random(0), 300))
    assert (
        signature_of([text], 128)[0]
        == signature_of(["a", "", text, "b " * 999], 128)[2]
    ).all()


def test_components_of_paths_stars_and_cycles(table):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((90, i) for i in range(50, 70)),
        (100, 101),
        (101, 102),
        (102, 100),
        (7, 7),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_by_key(
        connected_components(table("a bigint, b bigint", edges)), "node", "root"
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_classes_match_brute_force(table, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(3)
    chain_words, passage, texts = generate_words(rng, 120), generate_words(rng, 64), []
    for step in range(25):
        chain_words[step * 4] = f"edit{step}"
        texts.append(chain_words.copy())
    texts += [passage + generate_words(rng, rng.randint(6, 24)) for _ in range(60)]
    for _ in range(12):
        original = generate_words(rng, rng.randint(30, 90))
        texts += [
            [word if rng.random() > 0.02 else "typo" for word in original]
            for _ in range(5)
        ]
    exactly_at_threshold = generate_words(rng, 14)
    texts += [
        exactly_at_threshold,
        exactly_at_threshold[:12],
        *(["a", "b"] * n for n in (20, 23, 60)),
    ]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    bags = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        pair
        for pair in combinations(bags, 2)
        if weighted_jaccard(*map(bags.get, pair)) >= 0.8
    ]
    assert_classes_and_partners(
        near_duplicate_partners(table(DOCS_SCHEMA, rows)), bags, edges
    )


def test_default_corpus_classes_match_exhaustive_search(spark, data_dir):
    bags = {
        row.doc_id: shingles(row.text)
        for row in queries.read_corpus_table(spark, data_dir, "documents").collect()
    }
    inverted_index = defaultdict(list)
    for doc_id, counts in bags.items():
        for shingle in counts:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        pair
        for pair in candidate_pairs
        if weighted_jaccard(*map(bags.get, pair)) >= 0.8
    ]
    assert_classes_and_partners(queries.duplicate_classes(spark, data_dir), bags, edges)


def test_candidates_exclude_shared_boilerplate_and_same_class_pairs(table):
    rng = random.Random(4)
    passage = generate_words(rng, 60)
    original = generate_words(rng, 200)
    boilerplate_rows = [
        (i, " ".join([*passage, f"own{i}", *generate_words(rng, 20)]), i)
        for i in range(300)
    ]
    same_class_rows = [
        (i, " ".join([*original, f"own{i}"]), 1000) for i in range(1000, 1300)
    ]
    docs = table(
        "doc_id bigint, text string, class_id bigint",
        [*boilerplate_rows, *same_class_rows, (2000, " ".join(original), 2000)],
    )
    assert set(
        collect_multiset(
            near_duplicates._find_candidate_pairs(docs, NearDuplicateSettings())
        )
    ) == {(i, 2000) for i in range(1000, 1300)}


def test_exact_duplicates_share_class_and_duplicate_id_merges_classes(table):
    rng = random.Random(5)
    text_a, text_b, text_c = (" ".join(generate_words(rng, 80)) for _ in range(3))
    rows = [
        (1, f"{text_a} more"),
        (5, text_a),
        (6, text_a),
        (6, text_b),
        (2, text_b),
        (7, text_b),
        (8, text_c),
        (9, text_c),
    ]
    classes = collect_by_key(
        near_duplicate_classes(table(DOCS_SCHEMA, rows)).distinct(),
        "doc_id",
        "class_id",
    )
    assert classes == {1: 1, 2: 1, 5: 1, 6: 1, 7: 1, 8: 8, 9: 8}


def test_exact_duplicates_match_each_other_and_near_duplicate_matches_their_min_id(
    table,
):
    text = " ".join(f"word{i}" for i in range(13))
    rows = [
        (1, f"{text} more"),
        (5, text),
        (6, text),
        (7, text),
        (7, text),
        (8, "alone"),
        (9, None),
        (None, text),
    ]
    result = near_duplicate_partners(with_conflicting_columns(table(DOCS_SCHEMA, rows)))
    expected_matches = [
        (1, 1, 5, 0.9),
        (5, 1, 7, 1.0),
        (6, 1, 5, 1.0),
        (7, 1, 5, 1.0),
        (7, 1, 5, 1.0),
    ]
    assert collect_multiset(result) == Counter(
        [*expected_matches, *((doc_id, doc_id, None, None) for doc_id in (8, 9, None))]
    )


def test_edge_case_rows_get_expected_classes(table):
    classes = near_duplicate_classes(
        with_conflicting_columns(table(DOCS_SCHEMA, EDGE_CASE_DOCS))
    )
    assert collect_multiset(classes) == Counter(
        (doc_id, -(2**63) if text == "a word" else doc_id)
        for doc_id, text, *_ in EDGE_CASE_DOCS
    )


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(table):
    docs = with_conflicting_columns(table(DOCS_SCHEMA, EDGE_CASE_DOCS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id", "place") == {
        (doc_id, "mine"): 1 for doc_id in [*range(1, 10), None, -(2**63)]
    }
