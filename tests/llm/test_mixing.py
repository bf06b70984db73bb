import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from pricelens.llm import mixing, queries
from pricelens.llm.mixing import (
    MixSettings,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from tests.builders import collect_multiset, collect_by_key
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    split,
    with_conflicting_columns,
)

SOURCES_SCHEMA = "source string, source_size bigint"


def redistribute_budget(sizes, weights, budget, max_epochs):
    capped = set()
    while True:
        remaining = budget * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        allocations = {
            s: remaining * weights[s] / sum(weights[t] for t in sizes.keys() - capped)
            for s in sizes.keys() - capped
        }
        over_cap = {
            source
            for source, allocation in allocations.items()
            if allocation > max_epochs * sizes[source]
        }
        if not over_cap:
            return {
                source: allocations.get(source, max_epochs * size)
                for source, size in sizes.items()
            }
        capped |= over_cap


@pytest.mark.parametrize("budget", [0.5, 1.5, 3])
def test_targets_are_capped_and_excess_is_redistributed(table, as_if_large, budget):
    sizes = dict(
        zip(
            ["", "B", "a", "a0", "é", "\uffff", "𝒜", None],
            [10, 500, 9000, 0, 2000, 70, 4000, 1500],
        )
    )
    targets = compute_source_targets(
        table(SOURCES_SCHEMA, sizes.items()), MixSettings((5, 2, 1), budget)
    )
    expected = redistribute_budget(sizes, dict(zip(sizes, [5, 2, 1] * 3)), budget, 2)
    assert collect_by_key(targets, "source", "target") == pytest.approx(expected)


def test_accepts_weights_keyed_by_source(table):
    weights = table("source string, weight int", [("a", 3), (None, 1), ("absent", 9)])
    targets = compute_source_targets(
        table(SOURCES_SCHEMA, [("a", 200), (None, 100), ("unnamed", 100)]),
        MixSettings(weights),
    )
    assert collect_by_key(targets, "source", "target") == {
        "a": 300,
        None: 100,
        "unnamed": 0,
    }


def test_rounding_meets_targets_without_document_size_bias(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 32)
    columns = (
        "id AS doc_id",
        "repeat('w ', int(array(0, 1, 5, 40)[id % 4])) AS text",
        "string(id % 3 = 0) AS source",
    )
    docs = spark.range(24_000).selectExpr(*columns)
    settings = MixSettings((1, 2), budget=0.9)
    plan = plan_mix(docs, settings)
    rows = plan.withColumn("taken", F.expr("size * copies")).toPandas()
    for _, group in rows.groupby("source"):
        rate = group.target.max() / group.source_size.max()
        assert abs(group.taken.sum() - group.target.max()) <= 20
        assert set(group.copies[group["size"] > 0]) == {int(rate), int(rate) + 1}
        assert group.groupby("size").copies.mean().tolist() == pytest.approx(
            [0, rate, rate, rate], abs=0.035
        )
    assert collect_multiset(
        plan_mix(docs.repartition(5), settings)
    ) == collect_multiset(plan)


def test_default_mix_approximates_source_targets(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).toPandas()
    by_source = rows.groupby("source")
    sizes = by_source["size"].sum().to_dict()
    targets = redistribute_budget(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5, 2
    )
    assert (
        by_source.target.max().to_dict() == pytest.approx(targets)
        and (rows.taken <= 2 * rows["size"]).all()
    )
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_edge_case_rows_are_replicated_as_planned_without_python_udfs(table):
    docs = with_conflicting_columns(table(DOCS_SCHEMA, EDGE_CASE_DOCS))
    plan = plan_mix(docs, queries.RECIPE).collect()
    mixed = mix_documents(docs, queries.RECIPE)
    assert Counter(row[:3] for row in plan) == Counter(
        (i, source, len(split(text))) for i, text, _, source in EDGE_CASE_DOCS
    )
    expected = Counter(row[:3] for row in plan for _ in range(row.copies))
    assert (
        Counter(
            (row.doc_id, row.source, len(split(row.text))) for row in mixed.collect()
        )
        == expected
    )
    assert mixed.columns == docs.columns and max(row.copies for row in plan) == 2
    assert not re.search(
        "Python|Arrow|Pandas", mixed._jdf.queryExecution().executedPlan().toString()
    )
