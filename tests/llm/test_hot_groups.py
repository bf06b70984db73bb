"""Test that hot keys are distributed across tasks, even with broadcast joins and AQE skew handling disabled."""

import pytest
from pyspark.sql import functions as F

from pricelens.llm import components, exchange
from pricelens.llm.mixing import MixSettings, plan_mix
from pricelens.llm.quality_rules import apply_quality_rules
from pricelens.llm.substrings import remove_duplicate_spans
from pricelens.llm.urls import classify_urls
from pricelens.operators import joins
from tests.builders import collect_multiset

N_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which two thirds of the rows have ``key`` 0."""
    return spark.range(1, N_ROWS + 1, 1, 8).selectExpr(
        "id", "if(id % 3 < 2, 0, id % 400 + 1) AS key"
    )


@pytest.fixture
def largest_task(as_if_large, configure, monkeypatch):
    """Return a function that measures the largest partition's fraction of rows in the last join eligible for salting."""
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    join_results, original_lookup = [], joins.lookup
    monkeypatch.setattr(
        joins,
        "lookup",
        lambda *args, **kwargs: join_results.append(original_lookup(*args, **kwargs))
        or join_results[-1],
    )

    def get_max_partition_fraction():
        sizes = [
            size
            for _, size in join_results[-1]
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        return max(sizes) / sum(sizes)

    return get_max_partition_fraction


def test_mixing_distributes_hot_null_source_across_tasks(rows, largest_task):
    docs = rows.selectExpr(
        "id AS doc_id", "'two words' AS text", "string(nullif(key, 0)) AS source"
    )
    hot_rows = (
        plan_mix(docs, MixSettings((1,), budget=1.5)).where("source IS NULL").toPandas()
    )
    assert (
        len(hot_rows) == N_ROWS * 2 // 3
        and abs(2 * hot_rows.copies.sum() - hot_rows.target[0]) <= 1
    )
    assert largest_task() < 0.25


def test_url_classification_distributes_hot_host_across_tasks(rows, largest_task):
    pages = rows.selectExpr(
        "'https://h' || key || '.example.org/' || id AS url", "key = 0 AS bad"
    )
    verdicts = collect_multiset(classify_urls(pages, pages), "bad", "verdict")
    assert verdicts == {(True, "block"): N_ROWS * 2 // 3, (False, "allow"): N_ROWS // 3}
    assert largest_task() < 0.25


def test_quality_rules_distribute_hot_language_across_tasks(rows, largest_task):
    docs = rows.selectExpr(
        "id AS doc_id",
        "'a b c d e f g h i j' AS text",
        "string(nullif(key, 0)) AS lang",
    )
    assert collect_multiset(apply_quality_rules(docs), "kept") == {(True,): N_ROWS}
    assert largest_task() < 0.25


def test_large_star_distributes_high_degree_node_across_tasks(
    rows, table, largest_task
):
    edges = rows.selectExpr("id + 1000 AS node", "key + 1 AS root").union(
        table("node bigint, root bigint", [(1, 0)])
    )
    assert (
        components._large_star(edges).where("root = 0").count() == N_ROWS * 2 // 3 + 1
    )
    assert largest_task() < 0.25


def test_hot_passage_is_shuffled_in_stages_and_parsed_across_tasks(
    rows, largest_task, monkeypatch
):
    monkeypatch.setattr(exchange, "FAN_OUT", 2)
    docs = rows.coalesce(2).selectExpr(
        "id AS doc_id", "if(key = 0, 'a b c d e f g h i j k l m ', '') || id AS text"
    )
    assert collect_multiset(remove_duplicate_spans(docs), "n_removed") == {
        (13,): N_ROWS * 2 // 3 - 1,
        (0,): N_ROWS // 3 + 1,
    }
    assert largest_task() < 0.25
