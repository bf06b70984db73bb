import math
from dataclasses import replace

import pytest

from pricelens.learning.features import FittedFeatures
from pricelens.learning.spec import FeatureSpec
from pricelens.sources.outputs import OutputFolder
from tests.builders import collect_multiset, collect_by_key

SCHEMA = "row_id bigint, description string, race string, type string, atk double, def double, level double, views double"
TRAINING_ROWS = [
    (1, "draw card", "b", None, 1.0, 7.0, None, 1e300),
    (2, "Draw card, draw", "a", None, 2.0, 7.0, math.nan, -1e300),
    (3, "draw card", "b", None, 3.0, 7.0, math.inf, 1e300),
    (4, "draw 1", "a", None, 10.0, None, None, -1e300),
]


@pytest.fixture(scope="module")
def features(table):
    return FittedFeatures.fit(table(SCHEMA, TRAINING_ROWS))


def get_feature_values(features, df, row_id):
    return collect_by_key(
        features.matrix(df).filter(f"row_id = {row_id}"), "feature_name", "value"
    )


def test_feature_indices_are_contiguous_and_ordered_by_block(features):
    names = [
        "text:card",
        "text:draw",
        "text:draw card",
        "cat:race=a",
        "cat:race=b",
        "num:atk",
        "num:def",
        "num:views",
    ]
    assert collect_by_key(features.table, "feature_index", "feature_name") == dict(
        enumerate(names)
    )


def test_training_row_has_expected_feature_values(features, table):
    assert get_feature_values(
        features, table(SCHEMA, TRAINING_ROWS), 1
    ) == pytest.approx(
        {
            "text:card": 0.612172,
            "text:draw": 0.500491,
            "text:draw card": 0.612172,
            "cat:race=b": 1,
            "num:atk": 1 / math.sqrt(12.5),
            "num:def": 7,
            "num:views": 1,
        },
        abs=1e-6,
    )


def test_saved_preprocessing_imputes_missing_and_ignores_unseen_values(
    spark, features, table, tmp_path
):
    features.save(OutputFolder(spark, str(tmp_path)))
    loaded = FittedFeatures.load(OutputFolder(spark, str(tmp_path)))
    df = table(
        "row_id bigint, description string, race string, type string",
        [(1, None, None, "x"), (2, "new", "z")],
    )
    medians = {"num:atk": 2.5 / math.sqrt(12.5), "num:def": 7}
    assert get_feature_values(loaded, df, 1) == pytest.approx(
        {"cat:race=a": 1, **medians}
    )
    assert get_feature_values(loaded, df, 2) == pytest.approx(medians)
    assert collect_by_key(loaded.filled_categories(df), "row_id", "race", "type") == {
        1: ("a", None),
        2: ("z", None),
    }


def test_vocabulary_keeps_most_frequent_terms_and_breaks_ties_lexicographically(table):
    fitted = FittedFeatures.fit(
        table(SCHEMA, TRAINING_ROWS),
        FeatureSpec(categories=(), numbers=(), max_terms=2),
    )
    assert collect_by_key(fitted.table, "feature_index", "token") == {
        0: "card",
        1: "draw",
    }


def test_empty_training_set_produces_no_features(table):
    assert (
        FittedFeatures.fit(table(SCHEMA)).matrix(table(SCHEMA, TRAINING_ROWS)).collect()
        == []
    )


@pytest.mark.parametrize("max_shipped", [100, 1], ids=["shipped", "joined"])
def test_vectors_match_feature_matrix(features, table, as_if_large, max_shipped):
    features = replace(
        features, spec=replace(features.spec, common_categories=max_shipped)
    )
    df = table(
        SCHEMA,
        [*TRAINING_ROWS, (5, None, None, "x", 1e100), (6, "card", "unseen", None, 0.1)],
    )
    vectors = collect_by_key(features.with_vectors(df), "row_id", "features")
    entries = [
        (row_id, *entry)
        for row_id, vector in sorted(vectors.items())
        for entry in zip(vector.indices, vector.values)
    ]
    assert entries == sorted(
        collect_multiset(features.matrix(df), "row_id", "feature_index", "value")
    )
    assert {vector.size for vector in vectors.values()} == {8} and len(vectors) == 6


def test_rejects_input_without_feature_columns(table):
    with pytest.raises(ValueError, match="none of the feature columns"):
        FeatureSpec().available_in(table("row_id bigint, price_market double"))
