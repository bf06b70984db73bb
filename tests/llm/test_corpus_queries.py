"""Test the built-in corpus queries against reference SQL, and the queries and pipeline on edge-case and empty tables."""

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from pricelens.llm import queries, queries_sql
from pricelens.llm.__main__ import QUERIES, main
from tests.builders import collect_multiset, collect_by_key
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    generate_words,
    split,
    with_conflicting_columns,
    remove_duplicate_passages,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


@pytest.fixture
def write_tables(table, tmp_path_factory):
    def write(**rows_by_table):
        tmp_path = tmp_path_factory.mktemp("tables")
        for name, schema in SCHEMAS.items():
            table(schema, rows_by_table.get(name, ())).coalesce(2).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write


@pytest.mark.parametrize(
    "name",
    [
        "nearest_vectors",
        "removed_passages",
        "shingle_components",
        "resampled_documents",
        "embedding_clusters",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = getattr(queries, name)
    sql = getattr(queries_sql, name.upper())
    assert_tables_equal(query(spark, data_dir).toArrow(), run_sql(sql, data_dir))


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, write_tables, query):
    assert query(spark, write_tables()).collect() == []


@pytest.mark.parametrize(
    "query, folds, fold",
    [
        (queries.document_languages, 5, 0),
        (queries.toxicity_scores, 4, 2),
        (queries.quality_scores, 3, 1),
    ],
)
def test_held_out_labels_do_not_affect_scores(spark, write_tables, query, folds, fold):
    rng = random.Random(4)
    held_out = {i for i in range(160) if zlib.crc32(str(i).encode()) % folds == fold}
    # Synthetic texts; every second one contains a placeholder toxic word.
    texts = [
        " ".join([*generate_words(rng, 30), *["BLORSAT!"] * (i % 2)])
        for i in range(160)
    ]

    def compute_scores(flipped_ids):
        labels = [(i % 2) ^ (i in flipped_ids) for i in range(160)]
        docs = [
            (i, text, "ab"[label]) for i, (text, label) in enumerate(zip(texts, labels))
        ]
        input_dir = write_tables(
            documents=docs,
            labels=[(i, 1 - label, label) for i, label in enumerate(labels)],
        )
        return collect_by_key(query(spark, input_dir), "doc_id", "held_out", "score")

    baseline = compute_scores(flipped_ids=())
    assert {i for i, (is_held_out, _) in baseline.items() if is_held_out} == held_out
    assert (
        compute_scores(held_out) == baseline
        and len({score for _, score in baseline.values()}) > 1
    )


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (queries.quality_scores, "score > 0", {1: True, 2: True}),
        (queries.toxicity_scores, "score", {1: 0, 2: 0}),
        (
            queries.document_languages,
            "element_at(lang_spans, -1).end",
            {1: 400_000, 2: 400_001},
        ),
        (queries.duplicate_classes, "class_id", {1: 1, 2: 1}),
        (queries.removed_passages, "n_words - n_removed", {1: 400_000, 2: 1}),
        (queries.source_mix, "size", {1: 400_000, 2: 400_001}),
        (
            queries.sequence_layout,
            "sum(length) OVER (PARTITION BY doc_id) = doc_tokens",
            {1: True, 2: True},
        ),
    ],
)
def test_multi_megabyte_texts_are_not_truncated(
    spark, write_tables, query, column, expected
):
    text = " ".join(f"w{i}" for i in range(400_000))
    result = query(
        spark,
        write_tables(documents=[(1, text, "aa", "s"), (2, f"{text} end", "aa", "s")]),
    )
    assert set(collect_multiset(result.selectExpr("doc_id", column))) == set(
        expected.items()
    )


def test_low_quality_host_is_blocked_without_matching_rule(spark, write_tables):
    rng = random.Random(5)
    # Synthetic pages: one host serves only low-quality text, and one page has a multi-megabyte URL.
    texts = [
        " ".join(
            f"{word.upper()}$$$" if i % 5 == 0 else word
            for word in generate_words(rng, 60)
        )
        for i in range(200)
    ]
    paths = ["x" * 3_000_000, *range(1, 200)]
    pages = [
        (i, f"https://site{i % 5}.org/{paths[i]}", f"<p>{text}</p>")
        for i, text in enumerate(texts)
    ]
    input_dir = write_tables(
        documents=enumerate(texts),
        labels=[(i, 1, 0) for i in range(200) if i % 5],
        pages=pages,
    )
    verdicts = collect_multiset(
        queries.url_verdicts(spark, input_dir), "host", "rule", "verdict"
    )
    assert verdicts == {
        (f"site{i}.org", None, "allow" if i else "block"): 40 for i in range(5)
    }


def test_cli_writes_query_result(spark, tiny_data_dir, tmp_path):
    main(["sequence_layout", f"--data={tiny_data_dir}", f"--output={tmp_path}/layout"])
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/layout")
    ) == collect_multiset(queries.sequence_layout(spark, tiny_data_dir))


def test_each_stage_transforms_previous_stage_output(
    spark, table, write_tables, tmp_path
):
    rng = random.Random(7)
    texts = {100 + i: generate_words(rng, 150) for i in range(150)}
    texts |= {
        300: texts[100],
        301: [*texts[101], "more"],
        302: generate_words(rng, 90) + texts[102][:60],
    }
    # Synthetic low-quality documents.
    texts |= {
        400 + i: [f"{word.upper()}$$$" for word in generate_words(rng, 100)]
        for i in range(30)
    }
    rows = [
        (i, " ".join(words), "aa", "abc"[i % 3], 0) for i, words in texts.items()
    ] + EDGE_CASE_DOCS
    input_dir = write_tables(labels=[(i, 1, 0) for i in range(100, 250)])
    docs = with_conflicting_columns(table(SCHEMAS["documents"], rows))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, input_dir).write.parquet(f"{tmp_path}/{name}")
        docs, previous_docs = spark.read.parquet(f"{tmp_path}/{name}"), docs
        if name != "packing":
            assert docs.dtypes == previous_docs.dtypes and set(
                collect_multiset(docs, "score", "n_words")
            ) == {("mine", "mine")}
        stage_outputs.append(docs.collect())

    filtered, deduplicated, trimmed, mixed, chunks = stage_outputs
    assert {row.doc_id for row in filtered} & texts.keys() == {
        i for i in texts if i < 400
    }
    assert {row.doc_id for row in deduplicated} & texts.keys() == {
        *range(100, 250),
        302,
    }
    expected = Counter(doc for doc in remove_duplicate_passages(deduplicated) if doc[1])
    assert Counter((row.doc_id, tuple(split(row.text))) for row in trimmed) == expected
    assert (302, tuple(texts[302][:90])) in expected and all(
        row.n_chars == len(row.text) for row in trimmed
    )
    words_before, words_after = (
        sum(len(split(row.text)) for row in rows) for rows in (trimmed, mixed)
    )
    assert set(mixed) < set(trimmed) and words_after == pytest.approx(
        1.5 * words_before, rel=0.02
    )
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )
