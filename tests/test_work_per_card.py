"""Card-level values are computed before cards are joined to printings. All test data is synthetic."""

import pytest
from pricelens.operators.catalog import Catalog
from pricelens.operators.prices import with_join_keys
from pricelens.queries import models
from tests.builders import collect_multiset, collect_by_key

NO_CATEGORIES = [None] * 5
CARDS = [
    (1, "Ash!", "Banish a card"),
    (2, " Öak ", "Draw one “card” ÉTÉ", *NO_CATEGORIES, 0.25),
    (3, None, None, *NO_CATEGORIES, 1.7e308),
]
SETS = [(1, "Ember's Fall"), (2, None)]
LINKS = [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 9), (5, 9, 1), (6, None, None)]


@pytest.fixture
def catalog(table):
    return Catalog(
        table("cards", CARDS), table("card_sets", SETS), table("card_set_links", LINKS)
    )


@pytest.fixture
def training_rows(spark, table):
    text_expr = "if(id % 5 = 0, 'Banish a card', 'Draw one card') AS description"
    price_expr = "if(id % 5 = 0, 9D, 1D)"
    name_expr = "elt(int(id % 3) + 1, 'Ash!', 'Oak', 'Elm') AS name"
    other_exprs = (
        """if(id % 4 = 0, "Ember's Fall", 'Tide') AS set_name""",
        "id % 7 / 10D AS atk",
    )
    df = spark.range(60).selectExpr(
        "id AS row_id",
        name_expr,
        text_expr,
        *other_exprs,
        f"{price_expr} AS price_market",
    )
    return df.unionByName(table("training_rows"), allowMissingColumns=True)


def get_post_join_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString().partition("Join ")[0]


def test_join_keys_are_computed_before_joins_and_match_per_printing_keys(catalog):
    catalog = catalog._replace(
        cards=catalog.cards.union(catalog.cards.filter("id = 2"))
    )
    keyed_df = catalog.names_only().keyed_printings()
    expected_df = with_join_keys(catalog.names_only().printings())
    assert collect_multiset(keyed_df, *expected_df.columns) == collect_multiset(
        expected_df
    )
    assert "regexp_replace" in get_post_join_plan(
        expected_df
    ) and "regexp_replace" not in get_post_join_plan(keyed_df)


def test_saved_models_score_printings_without_joining_descriptions(
    spark, table, training_rows, tmp_path
):
    tables = {
        "cards": CARDS,
        "card_sets": SETS,
        "card_set_links": LINKS,
        "slug_rules": [("ember", "Ember's Fall", False)],
        "price_listings": [
            ("ember", name, None, None, None, price)
            for name, price in (("Ash", "9"), ("Öak", "1"))
        ],
    }
    for name, rows in tables.items():
        table(name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    training_rows.write.parquet(f"{tmp_path}/training_rows.parquet")
    scores_df = models.score_with_saved_models(spark, str(tmp_path))
    assert collect_by_key(
        scores_df, "link_id", "logistic_prediction", "svm_prediction"
    ) == {1: (1, 1), 2: (1, 1), 3: (0, 0)}
    assert "description#" not in get_post_join_plan(scores_df)
