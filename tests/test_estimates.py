"""Test that each approximation is within its stated error bound of the exact result."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import sketches
from pricelens.queries import estimates, evaluation_sql, features_sql, pricing_sql
from tests.builders import collect_multiset, collect_by_key
from tests.compare import run_sql

PRICED_ROWS_SUBQUERY = "(FROM training_rows WHERE NOT isnan(price_market))"


def test_approx_threshold_within_rank_error(spark):
    df = spark.range(0, 300_000, 1, 16).selectExpr(
        "double(id * 7919 % 300000) AS price_market"
    )
    cutoff = sketches.approx_tier_cut(df).first()
    assert (cutoff.n_priced, cutoff.k, cutoff.n_positive) == (
        300_000,
        60_000,
        300_000 - cutoff.threshold,
    )
    assert abs(cutoff.n_positive - cutoff.k) <= 300_000 / sketches.QUANTILE_ACCURACY


@pytest.mark.parametrize("n", [3, 5, 10, 999, 1001, 54_321])
def test_rank_error_bound_holds_for_skewed_partitions(spark, n):
    skewed_df = spark.range(0, n // 10, 1, 5).union(spark.range(n // 10, n, 1, 2))
    cutoff = sketches.approx_tier_cut(
        skewed_df.selectExpr("double(id) AS price_market")
    ).first()
    assert abs(cutoff.n_positive - cutoff.k) <= math.ceil(
        n * (1 / 4000 + 1 / sketches.QUANTILE_ACCURACY)
    )


@pytest.mark.parametrize(
    "prices, expected",
    [([None], (0, 1, None, 0)), ([1.0, math.inf], (2, 1, math.inf, 1))],
)
def test_approx_threshold_handles_null_and_non_finite_prices(table, prices, expected):
    assert collect_multiset(
        sketches.approx_tier_cut(table("price_market double", zip([*prices, math.nan])))
    ) == {expected: 1}


def test_approx_distinct_cards_is_exact_at_low_cardinality(spark, data_dir):
    sql = f"SELECT set_slug, count(DISTINCT {pricing_sql.key('name')}) FROM price_listings WHERE set_slug IS NOT NULL"
    exact = dict(zip(*run_sql(f"{sql} GROUP BY 1", data_dir).to_pydict().values()))
    assert (
        collect_by_key(
            estimates.approx_distinct_cards(spark, data_dir), "set_slug", "n_cards"
        )
        == exact
    )


def test_approx_distinct_cards_ignores_duplicates_at_high_cardinality(spark, table):
    edge_cases_df = table(
        "set_slug string, name string", [("nameless", None), ("empty key", "!")]
    )
    df = (
        spark.range(100_000)
        .selectExpr("'large' AS set_slug", "string(id) AS name")
        .union(edge_cases_df)
    )
    counts = collect_by_key(sketches.approx_distinct_cards(df), "set_slug", "n_cards")
    assert counts == {
        "large": pytest.approx(100_000, rel=0.04),
        "nameless": 0,
        "empty key": 1,
    }
    assert (
        collect_by_key(
            sketches.approx_distinct_cards(df.union(df).repartition(3)),
            "set_slug",
            "n_cards",
        )
        == counts
    )


def test_approx_medians_within_rank_error(spark, data_dir):
    priced_rows = run_sql(f"FROM {PRICED_ROWS_SUBQUERY}", data_dir)
    actual = estimates.approx_numeric_medians(spark, data_dir).collect()
    assert len(actual) == 8
    for feature, n_present, n_missing, median in actual:
        values = priced_rows[feature].to_numpy()
        values = values[np.isfinite(values)]
        assert (n_present, n_missing) == (
            len(values),
            priced_rows.num_rows - len(values),
        )
        assert max((values < median).sum(), (values > median).sum()) <= math.ceil(
            0.501 * n_present
        )


def test_median_is_null_without_finite_values(table):
    assert collect_multiset(
        sketches.approx_medians(table("x double", [(math.inf,), (None,)]), ["x"])
    ) == {("x", 0, 2, None): 1}


def test_frequent_terms_are_found_with_bounded_undercount(spark, data_dir):
    sql = f"SELECT term, sum(term_count)::BIGINT FROM ({features_sql.term_counts(PRICED_ROWS_SUBQUERY, 'row_id')}) GROUP BY term"
    exact = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    error_bound = sum(exact.values()) / 10_000
    actual = collect_by_key(
        estimates.approx_frequent_terms(spark, data_dir), "term", "total_count"
    )
    assert actual.keys() >= {
        term for term, count in exact.items() if count >= 2 * error_bound
    }
    assert all(
        exact[term] >= error_bound > exact[term] - count >= 0
        for term, count in actual.items()
    )


def test_frequent_terms_excludes_rare_terms(spark):
    df = spark.range(0, 1000, 1, 2).select(
        F.expr("if(id % 2 = 0, 'common', if(id = 1, NULL, 'w' || id)) AS text")
    )
    assert collect_multiset(sketches.frequent_terms(df, "text", resolution=100)) == {
        ("common", 500): 1
    }
    assert sketches.frequent_terms(df.filter("text IS NULL"), "text").collect() == []


def test_approx_roc_auc_within_tolerance(spark, data_dir):
    exact = {
        row.pop("model_run"): tuple(row.values())
        for row in run_sql(evaluation_sql.ROC_AUC, data_dir).to_pylist()
    }
    actual = collect_by_key(
        estimates.approx_roc_auc(spark, data_dir),
        "model_run",
        "n_positive",
        "n_negative",
        "auc",
    )
    assert actual == {
        run: pytest.approx(values, abs=0.0022) for run, values in exact.items()
    }
