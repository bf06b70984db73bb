import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm import substrings
from pricelens.llm.relative_lz import ReferenceBlock
from pricelens.llm.substrings import remove_duplicate_spans
from tests.builders import collect_by_key
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_words,
    split,
    windows,
    with_conflicting_columns,
    remove_duplicate_passages,
)

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=30)


@given(WORDS, WORDS, st.integers(1, 5))
@settings(deadline=None, max_examples=500)
def test_duplicate_spans_cover_exactly_the_shared_windows(reference, words, width):
    spans = ReferenceBlock(reference).duplicate_spans(words, width)
    match_starts = [
        start
        for start, window in enumerate(windows(words, width))
        if window in windows(reference, width)
    ]
    assert {i for span in spans for i in range(*span)} == {
        i for start in match_starts for i in range(start, start + width)
    }


def pasted_together(draw):
    passages = [generate_words(draw, length) for length in (12, 13, 14, 30, 60, 700)]
    for _ in range(80):
        excerpts = [
            draw.choice(passages)[draw.randrange(3) :]
            + generate_words(draw, draw.randrange(3))
            for _ in range(3)
        ]
        yield draw.choice(" \n\t").join(
            sum(excerpts, generate_words(draw, draw.randrange(300)))
        )


def from_two_words(draw):
    return (" ".join(draw.choices("ab", k=draw.randrange(400))) for _ in range(25))


@pytest.mark.parametrize("make", [pasted_together, from_two_words])
def test_span_deduplication_matches_reference(table, as_if_large, make):
    rng = random.Random(6)
    rows = [
        *zip(rng.sample(range(10, 999), 80), make(rng)),
        *EDGE_CASE_DOCS,
        (1000, f"{EDGE_CASE_DOCS[9][1]} {EDGE_CASE_DOCS[10][1]}"),
    ]
    result = remove_duplicate_spans(
        with_conflicting_columns(table(DOCS_SCHEMA, rows)).repartition(3)
    ).collect()
    assert Counter((row.doc_id, tuple(split(row.text))) for row in result) == Counter(
        remove_duplicate_passages(rows)
    )
    assert all(
        row.n_words - row.n_removed == len(split(row.text)) and row.spans == "mine"
        for row in result
    )


def test_preserves_whitespace_in_remaining_text(table):
    texts = ["p q r", " one\n\ntwo p  q\nr three\tfour ", "p q r", "start p q r ", None]
    deduplicated = remove_duplicate_spans(table(DOCS_SCHEMA, enumerate(texts)), width=3)
    assert collect_by_key(deduplicated, "doc_id", "text") == dict(
        enumerate(["p q r", " one\n\ntwo three\tfour ", "", "start ", None])
    )


def test_passage_shared_by_all_documents_yields_one_block_pair_per_duplicate(spark):
    docs = spark.range(0, 3000, 1, 6).selectExpr(
        "id AS doc_id", "'own' || id || repeat(' la', 40) AS text"
    )
    block_pairs = substrings._find_block_pairs(docs, 13).toPandas()
    assert (
        len(block_pairs) == 2999 and block_pairs.reference_id.value_counts().max() < 600
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_removes_all_duplicate_passages_regardless_of_partitioning(spark, partitions):
    # Synthetic texts: the last two each contain the first one's passage twice, more than a block apart.
    passage = [f"shared{i}" for i in range(60)]
    rows = [(2, " ".join(passage))]
    for doc_id in (900, 901):
        rows.append(
            (
                doc_id,
                " ".join(
                    [*passage, *(f"own{doc_id}x{i}" for i in range(540)), *passage]
                ),
            )
        )
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), "doc_id long, text string"
    )
    result = remove_duplicate_spans(docs).collect()
    assert {row.doc_id: row.n_removed for row in result} == {2: 0, 900: 120, 901: 120}
    assert {row.doc_id: tuple(split(row.text)) for row in result} == dict(
        remove_duplicate_passages(rows)
    )
