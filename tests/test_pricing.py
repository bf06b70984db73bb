import json
import math
from dataclasses import replace

import pytest

from pricelens import cli
from pricelens.operators import audits, prices, tiers
from pricelens.operators.catalog import Catalog
from pricelens.plans.reconcile import (
    Reconciliation,
    ReconciliationSummary,
    price_catalog,
    reconcile,
)
from pricelens.settings import PricingSettings
from tests.builders import collect_multiset, collect_by_key

SETTINGS = PricingSettings(game_suffix="-tcg")
RULES = [("ember-core-tcg", "Ember Core", False), ("banned-tcg", None, True)]
LISTINGS = [
    ("ember-core-tcg", "Ash & Oak", "1st Edition", "Near Mint", None, "5.00"),
    ("ember-core-tcg", "Ash & Oak", "Unlimited", "Damaged", "Rare", "2.00"),
    ("ember-core-tcg", "Iron-Gate", "1st Edition", "Near Mint", "Common", "3.00"),
    ("ember-core-tcg", "IRONGATE", "Unlimited", "Damaged", "Common", "1.00"),
    ("tides-of-asia-tcg", "Sea Wyrm", "1st Edition", "Near Mint", "Rare", "5.00"),
    ("banned-tcg", "Lost Relic", "1st Edition", "Near Mint", "Rare", "99.00"),
    ("ember-core-tcg", "Lost Relic", "1st Edition", "Near Mint", "Rare", "$4"),
    ("zz-9-tcg", "Lost Relic", "1st Edition", "Near Mint", "Rare", "7.00"),
    ("ember-core-tcg", None, None, None, None, "0.5"),
]
CARDS = [(1, "Ash & Oak"), (2, "Iron-Gate"), (3, "Sea Wyrm"), (4, "Lost Relic")]
SETS = [(1, "Ember Core"), (2, "Tides of Asia"), (3, "Old Vault")]
LINKS = [
    (1, 1, 1),
    (2, 1, 3),
    (3, 2, 1),
    (4, 2, 3),
    (5, 3, 2),
    (6, 3, 3),
    (7, 4, 1),
    (8, 99, None),
]
DUMP = "set,name,variant,condition,rarity,price\n" + "".join(
    ",".join(v or "" for v in row) + "\n" for row in LISTINGS
)


@pytest.fixture(scope="module")
def catalog(table):
    return Catalog(
        table("id bigint, name string", CARDS),
        table("card_sets", SETS),
        table("card_set_links", LINKS),
    )


@pytest.fixture(scope="module")
def clean(table):
    return lambda listings: prices.clean_listings(
        table("price_listings", listings), table("slug_rules", RULES)
    )


def test_price_matching_falls_back_from_exact_to_fuzzy_to_name(
    clean, catalog, as_if_large
):
    result = price_catalog(clean(LISTINGS), catalog, SETTINGS)
    actual = collect_by_key(
        result.printings,
        "link_id",
        "price_market",
        "rarity",
        "match_stage",
        "match_level",
        "price_tier",
    )
    assert actual == {
        1: (5.0, None, "exact", "name+set", 1),
        2: (5.0, None, "name", "name-only", 1),
        3: (3.0, "Common", "exact", "name+set", 0),
        4: (3.0, "Common", "name", "name-only", 0),
        5: (5.0, "Rare", "fuzzy", "name+set", 1),
        **dict.fromkeys([6, 7, 8], (None, None, "none", "no-match", None)),
    }
    assert tuple(result.cut) == (0.2, 5, 1, 5.0, 3)


def test_legacy_price_matching(clean, catalog):
    result = price_catalog(clean(LISTINGS), catalog, replace(SETTINGS, legacy=True))
    assert (
        result.best_prices().count(),
        result.best_prices(by_spelling=True).count(),
    ) == (3, 4)
    priced_rows = [(1, 5.0), (2, 5.0), (3, 3.0), (3, 1.0), (4, 1.0), (5, 5.0), (8, 0.5)]
    expected = [(*row, "name+set") for row in priced_rows] + [
        (6, None, "no-match"),
        (7, None, "no-match"),
    ]
    assert collect_multiset(
        result.printings, "link_id", "price_market", "match_level"
    ) == dict.fromkeys(expected, 1)


def test_empty_listings_leave_catalog_unpriced(clean, catalog):
    result = price_catalog(clean([]), catalog, SETTINGS)
    assert collect_multiset(result.printings, "match_stage", "price_tier") == {
        ("none", None): len(LINKS)
    }
    assert tuple(result.cut) == (0.2, 0, 1, None, 0)
    assert collect_multiset(
        audits.compare_tiers_by_policy(result.printings).drop("policy")
    ) == {(0, None, 0, 0): 3}


def test_tie_break_sorts_nulls_last_and_selects_a_single_listing(clean):
    slug = "ember-core-tcg"
    listings = [
        (slug, "a", "x", "x", None, "2"),
        (slug, "a", None, "y", "é", "2"),
        (slug, "a", None, None, "z", "2.0"),
    ]
    assert collect_multiset(
        prices.best_per_card_set(clean(listings)), "rarity", "variant", "condition"
    ) == {("z", None, None): 1}


def test_every_listing_is_either_clean_or_quarantined(table, clean):
    listings = [
        *LISTINGS,
        (None, "a", None, None, None, "  "),
        ("banned-tcg",),
        (None, None, None, None, None, "-1"),
    ]
    dropped_df = prices.get_dropped_listings(
        table("price_listings", listings), table("slug_rules", RULES)
    )
    assert collect_multiset(dropped_df, "reason") == {
        ("denied_set",): 2,
        ("bad_price",): 1,
        ("missing_price",): 1,
    }
    assert clean(listings).count() == len(listings) - 4


def test_tier_thresholds_count_ties_and_infinities_but_not_nan(table, as_if_large):
    df = table(
        "price_market double",
        zip([math.inf, 3.0, 3.0, 3.0, 0.0, -0.0, -1.0, math.nan, None]),
    )
    thresholds = collect_by_key(
        tiers.compute_tier_thresholds(df, [0.01, 0.2, 0.7, 1]),
        "top_fraction",
        "k",
        "threshold",
        "n_positive",
    )
    assert thresholds == {
        0.01: (1, math.inf, 1),
        0.2: (2, 3.0, 4),
        0.7: (5, 0.0, 6),
        1.0: (7, -1.0, 7),
    }


def test_printings_generate_missing_link_ids_and_rename_conflicting_columns(
    table, catalog
):
    cards_df = table(
        "id bigint, name string, rarity string", [(1, "Ash & Oak", "printed")]
    )
    links_df = table("card_id bigint, set_id bigint", [(1, 3), (1, 1), (1, 1)])
    actual = collect_by_key(
        Catalog(cards_df, catalog.sets, links_df).printings(),
        "link_id",
        "set_id",
        "rarity_of_card",
    )
    assert actual == {1: (1, "printed"), 2: (1, "printed"), 3: (3, "printed")}


def test_reconcile_cli_writes_outputs_and_rerun_overwrites_them(
    spark, table, catalog, tmp_path, capsys
):
    contents = {
        "a_data.csv": DUMP,
        "b_data.csv": "name,price\nAsh & Oak,1000\n",
        "cards.csv": "name,desc,id\n"
        + "".join(f'{name},"two\nlines",{i}\n' for i, name in CARDS),
        "sets.csv": "id,set_name\n" + "".join(f"{i},{name}\n" for i, name in SETS),
        "links.csv": "id,card_id,set_id\n"
        + "".join(f"{i},{card_id},{set_id or ''}\n" for i, card_id, set_id in LINKS),
        "rules.csv": "set_slug,set_name,denied\nember-core-tcg,Ember Core,false\nbanned-tcg,,true\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    output_dir = str(tmp_path / "out")
    table_args = [
        f"--{name}={tmp_path / name}.csv"
        for name in ("cards", "sets", "links", "rules")
    ]
    cli.main(
        [
            "reconcile",
            f"--prices={tmp_path}",
            *table_args,
            "--game-suffix=-tcg",
            f"--output={output_dir}",
        ]
    )

    first_run = Reconciliation(spark, output_dir)
    assert json.loads(capsys.readouterr().out)["path"] == first_run.path
    assert first_run.summary() == ReconciliationSummary(2, 1, 9, 7, 3, 8, 5, 3, 5.0)
    assert collect_multiset(first_run.read("skipped_files")) == {
        ("b_data.csv", "set"): 1
    }
    assert [row.price_market for row in first_run.read("best_prices").collect()] == [
        5.0,
        3.0,
        0.5,
    ]
    assert first_run.read("clean_prices").columns == list(prices.CLEAN_COLUMNS)
    labelled_df = first_run.read("labelled")
    assert labelled_df.columns == [
        "link_id",
        "name",
        "set_name",
        "description",
        "price_market",
        "price_tier",
    ]
    assert collect_multiset(labelled_df, "description", "price_tier") == {
        ("two\nlines", 1): 3,
        ("two\nlines", 0): 2,
    }

    files_df = table(
        "file_name string, content string", [("c_data.csv", "set,name,price\n")]
    )
    second_run = reconcile(
        files_df,
        prices.slug_rules(spark, {"a": "A"}, ["b"]),
        catalog,
        output_dir,
        file_format="parquet",
    )
    assert second_run.summary() == ReconciliationSummary(1, 0, 0, 0, 0, 8, 0, 0, None)
    assert spark.read.parquet(f"{output_dir}/priced_catalog").count() == 8 and not list(
        (tmp_path / "out").rglob("*.csv")
    )


@pytest.mark.parametrize(
    "content, n_read", [(DUMP, len(LISTINGS)), ("set,name,price", 0)]
)
def test_rows_are_counted_when_rules_are_shuffle_joined(
    table, catalog, tmp_path, as_if_large, content, n_read
):
    files_df = table("file_name string, content string", [("a_data.csv", content)])
    assert (
        reconcile(files_df, table("slug_rules", RULES), catalog, str(tmp_path))
        .summary()
        .n_read
        == n_read
    )


@pytest.mark.parametrize("values", [{"cutoff": 0}, {"top_fraction": 1.5}])
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        PricingSettings(**values)
