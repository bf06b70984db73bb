from types import SimpleNamespace

import pytest

from pricelens.operators.catalog import Catalog
from pricelens.operators.prices import clean_listings
from pricelens.plans.upkeep import BestPrices, CurrentPrices, SlugRules, StoredCatalog
from pricelens.workspace import get_shared_folder
from tests.builders import at, collect_multiset, collect_by_key, get_file_mtimes


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_older_scan_does_not_overwrite_newer_scan(spark, table, tmp_path, order):
    def make_listing(slug, name, minute):
        return slug, name, "", " x ", None, "$1", at(minute)

    batches = [
        [
            make_listing("a", "gone", 1),
            make_listing("b", "stays", 1),
            make_listing("b", "stays", 1),
            make_listing("b", "older", 0),
        ],
        [make_listing("a", "new", 2), make_listing(None, "no slug", 2)],
    ]
    store = CurrentPrices(spark, str(tmp_path))
    for batch_index in order:
        store.load(table("price_listings", batches[batch_index]))
    actual = collect_multiset(
        store.table.read(), "set_slug", "name", "variant", "condition"
    )
    assert actual == {("a", "new", None, " x "): 1, ("b", "stays", None, " x "): 2}


def test_reloading_one_set_does_not_rewrite_other_partitions(spark, table, tmp_path):
    def make_listings_df(slugs, minute):
        return table(
            "price_listings",
            [
                (slug, f"at {minute}", None, None, None, "1", at(minute))
                for slug in slugs
            ],
        )

    store = CurrentPrices(spark, str(tmp_path))
    store.load(make_listings_df(["busy", "quiet", "Odd/Slug"], 0))
    other_files = {
        file for file in store.table.read().inputFiles() if "/slug=busy/" not in file
    }
    for minute in (1, 2, 20):
        store.load(make_listings_df(["busy"], minute))
    current_df = store.table.read()
    assert collect_by_key(current_df, "set_slug", "name") == {
        "busy": "at 20",
        "quiet": "at 0",
        "Odd/Slug": "at 0",
    }
    assert (
        len(other_files) == 2
        and len(current_df.inputFiles()) == 3
        and other_files < set(current_df.inputFiles())
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


@pytest.fixture
def clean(table):
    rules_df = table(
        "slug_rules", [("a", "Alpha Set", False), ("b", "Beta Vault", False)]
    )
    schema = "set_slug string, name string, price string, rarity string, variant string, condition string"
    return lambda *listings: clean_listings(table(schema, listings), rules_df)


def test_best_price_merge_reports_actions_and_is_idempotent(spark, clean, tmp_path):
    store = BestPrices(spark, str(tmp_path))
    store.merge(
        clean(("a", "up", "1"), ("a", "same", "2"), ("a", None, "3"), ("a", "tie", "4"))
    )
    updates_df = clean(
        ("a", "UP!", "5"),
        ("a", "same", "2"),
        ("a", None, "1"),
        ("a", "tie", "4", "R"),
        ("b", "new", "1"),
    )
    assert collect_by_key(
        store.merge(updates_df), "name", "price_market", "action"
    ) == {
        "UP!": (5, "updated"),
        "same": (2, "kept"),
        None: (3, "kept"),
        "tie": (4, "updated"),
        "new": (1, "inserted"),
    }
    assert collect_multiset(store.merge(updates_df), "action") == {("kept",): 5}


def test_fuzzy_matches_fill_only_unresolved_slug_rules(spark, table, tmp_path):
    store = SlugRules(spark, str(tmp_path))
    store.put(
        table(
            "slug_rules",
            [("mapped", "M", False), ("denied", None, True), ("open", None, False)],
        )
    )
    for name in ("First", "Second"):
        fuzzy_matches = [
            (slug, name, 0.7) for slug in ("mapped", "denied", "open", "new")
        ] + [("unlike any",)]
        store.merge_guesses(
            table("set_slug string, set_name string, score double", fuzzy_matches)
        )
    assert collect_by_key(store.table.read(), "set_slug", "set_name", "origin") == {
        "mapped": ("M", "manual"),
        "denied": (None, "manual"),
        "open": ("First", "fuzzy"),
        "new": ("First", "fuzzy"),
    }


def test_fuzzy_match_replaces_higher_priced_name_only_match(table, clean, tmp_path):
    catalog = Catalog(
        table("cards", [(1, "Oak"), (2, "Elm")]),
        table("card_sets", [(1, "Alpha Set")]),
        table("card_set_links", [(1, 1, 1), (2, 2, 1)]),
    )
    store = StoredCatalog(catalog, str(tmp_path))
    store.refresh(clean(("b", "Oak", "9"), ("a", "Elm", "5")))
    assert set(collect_multiset(store.refresh(clean(("alpha-set", "Oak", "1"))))) == {
        (1, 9.0, 1.0, "name", "fuzzy", 1, 0),
        (2, 5.0, 5.0, "exact", "exact", 0, 1),
    }
    assert store.refresh(clean(("alpha-set", "Oak", "1"))).collect() == []
    assert collect_by_key(store.read(), "link_id", "price_market", "price_tier") == {
        1: (1.0, 0),
        2: (5.0, 1),
    }


def test_single_listing_update_reads_and_rewrites_only_its_bucket(
    spark, table, clean, tmp_path
):
    cards_df = spark.range(100).selectExpr("id", "'card ' || id AS name")
    links_df = cards_df.selectExpr("id", "id AS card_id", "1L AS set_id")
    store = StoredCatalog(
        Catalog(cards_df, table("card_sets", [(1, "Alpha Set")]), links_df),
        str(tmp_path),
    )
    store.update_prices(clean(("a", "card 1", "5")))
    mtimes_before = get_file_mtimes(tmp_path / "priced_catalog")
    rows_read = []
    original_read = store.table.read_beside
    store.table.read_beside = lambda df: rows_read.append(
        original_read(df).count()
    ) or original_read(df)
    store.update_prices(clean(("a", "card 2", "7")))
    (rewritten_dir,) = {
        path.parent
        for path, _ in mtimes_before.items()
        ^ get_file_mtimes(tmp_path / "priced_catalog").items()
    }
    assert (
        rows_read == [spark.read.parquet(str(rewritten_dir)).count()]
        and len(store.table.parts()) == 8
    )
    assert collect_by_key(store.read(), "link_id", "price_market") == {
        **dict.fromkeys(range(100)),
        1: 5,
        2: 7,
    }


def session_stub(master, checkpoint_dir):
    recorded_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    session, recorded_dirs = session_stub("yarn", "hdfs:///shared")
    assert [get_shared_folder(session)] == recorded_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_stub(master, None)[0])
