import json

import pytest

from pricelens import cli
from pricelens.sources.csv_tables import read_csv
from tests.builders import at, collect_multiset, body, card, make_scan_rows


def fetch_page(slug, offset, limit):
    """Return a page from a fake feed in which every set has twelve cards."""
    return 200, body(
        *(card(f"Card {i}", i, 0.5) for i in range(12)[offset : offset + limit])
    )


def fetch_sets(game):
    return 200, body({"id": "old-vault", "name": "Old Vault"})


def fetch_sorted(slug, order, limit):
    return 200, body(*(card(f"Card {i}", i, 0.5) for i in range(11, 11 - limit, -1)))


@pytest.fixture
def catalog_inputs(tmp_path):
    tables = {
        "cards": "id,name\n1,Card 3",
        "sets": "id,set_name\n1,Old Vault",
        "links": "id,card_id,set_id\n1,1,1",
    }
    for name, text in tables.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return [f"--{name}={tmp_path}/{name}.csv" for name in tables]


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*arguments, output="out"):
        cli.main([*arguments, f"--output={tmp_path}/{output}"])
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def scan_inputs(table, tmp_path):
    (tmp_path / "requests.csv").write_text("request_id,game,set_name\n1,g,old vault\n")
    set_listings_df = table(
        "set_listings", [(1, "g", 200, body({"id": "old-vault", "name": "Old Vault"}))]
    )
    set_listings_df.write.parquet(f"{tmp_path}/lists.parquet")
    return (
        f"--requests={tmp_path}/requests.csv",
        f"--set-lists={tmp_path}/lists.parquet",
    )


@pytest.mark.parametrize(
    "source",
    [f"--fetch={__name__}:fetch_page", f"--fetch-sorted={__name__}:fetch_sorted"],
)
def test_top_cards_from_live_feed(spark, run, scan_inputs, source):
    top_cards_df = read_csv(
        spark, run("top-cards", *scan_inputs, source, "--limit=2")["path"]
    )
    assert set(collect_multiset(top_cards_df, "card_rank", "name", "price")) == {
        (1, "Card 11", 11),
        (2, "Card 10", 10),
    }


def test_scan_set_by_name_and_reconcile_snapshot(tmp_path, run, catalog_inputs):
    run(
        "scan",
        "--set",
        "g",
        "old vault",
        f"--fetch-sets={__name__}:fetch_sets",
        f"--fetch={__name__}:fetch_page",
    )
    (tmp_path / "_more_data.csv").write_text("set,name,price\nother,Card 3,9\n")
    summary = run(
        "reconcile",
        f"--snapshots={tmp_path}/out",
        f"--prices={tmp_path}",
        *catalog_inputs,
        output="priced",
    )
    assert (summary["n_files"], summary["n_read"], summary["threshold"]) == (2, 13, 0.5)


def test_survey_ranks_top_cards_for_game(spark, run):
    sources = (
        f"--fetch-sets={__name__}:fetch_sets",
        f"--fetch-sorted={__name__}:fetch_sorted",
    )
    cards_df = read_csv(spark, run("survey", "--game=g", *sources, "--limit=1")["path"])
    assert collect_multiset(cards_df, "name", "game_rank") == {("Card 11", 1): 1}


def test_retry_completes_saved_scans(tmp_path, run):
    (tmp_path / "pages.csv").write_text(
        "scan_id,set_slug,page_offset,fetched_at,status,body\n1,s,0,2025-03-01,503,\n"
    )
    assert (
        run("retry", f"--pages={tmp_path}/pages.csv", f"--fetch={__name__}:fetch_page")[
            "complete"
        ]
        == 1
    )


def test_history_and_change_commands_from_listings_table(
    spark, table, tmp_path, run, catalog_inputs
):
    listings_df = table(
        "price_listings", [("old-vault", "Card 3", None, None, None, "2", at(0))]
    )
    listings_df.write.parquet(f"{tmp_path}/l.parquet")
    (tmp_path / "changes.csv").write_text(
        "change_id,link_id,removed,card_id,set_id\n1,2,false,1,1\n"
    )
    inputs = f"--listings={tmp_path}/l.parquet", *catalog_inputs
    first, second = (run("history", *inputs, output="history") for _ in range(2))
    assert (
        first == second
        and second["months"] == ["2025-03"]
        and spark.read.parquet(second["path"]).count() == 1
    )
    store_path = run("store-catalog", *inputs, output="store")["path"]
    report = run(
        "change-catalog",
        f"--store={store_path}",
        f"--link-changes={tmp_path}/changes.csv",
    )
    changes_df = read_csv(spark, report["path"])
    assert collect_multiset(changes_df, "link_id", "price_market", "action") == {
        (2, 2, "inserted"): 1
    }
    (tmp_path / "rules.csv").write_text(
        "change_id,set_slug,removed,set_name,denied\n1,old-vault,false,,true\n"
    )
    report = run(
        "change-rules", f"--store={store_path}", f"--rule-changes={tmp_path}/rules.csv"
    )
    assert collect_multiset(
        read_csv(spark, report["path"]), "match_stage", "action"
    ) == {("none", "updated"): 2}


def test_publish_from_live_feed(spark, run, scan_inputs, catalog_inputs):
    output_path = run(
        "publish", *scan_inputs, f"--fetch={__name__}:fetch_page", *catalog_inputs
    )["path"]
    assert [
        read_csv(spark, f"{output_path}/{name}").count()
        for name in ("snapshots", "labelled")
    ] == [12, 1]


def test_snapshot_from_saved_pages(spark, table, tmp_path, run, scan_inputs):
    table(
        "card_pages", make_scan_rows(1, "old-vault", [card("a", 3, 2)], [])
    ).write.parquet(f"{tmp_path}/pages.parquet")
    snapshot_df = read_csv(
        spark,
        run("snapshot", *scan_inputs, f"--pages={tmp_path}/pages.parquet")["path"],
    )
    assert collect_multiset(snapshot_df) == {
        ("old-vault", "a", "run 1", "grade 1", "Rare", 2): 1
    }


def test_watch_does_not_reprocess_files(tmp_path, run):
    (tmp_path / "a_data.csv").write_text("set,name,price\ns,a,1\n")
    assert [run("watch", f"--prices={tmp_path}")["batches"] for _ in range(2)] == [1, 1]


def test_query_exports_csv(spark, tiny_data_dir, run):
    assert (
        read_csv(
            spark,
            run("query", "pricing.catalog_integrity", f"--data={tiny_data_dir}")[
                "path"
            ],
        ).count()
        == 8
    )


def test_reconcile_exits_with_error_when_no_price_files(tmp_path, tiny_data_dir, run):
    table_names = {"cards": "cards", "sets": "card_sets", "links": "card_set_links"}
    table_args = [
        f"--{option}={tiny_data_dir}/{name}.parquet"
        for option, name in table_names.items()
    ]
    with pytest.raises(SystemExit, match="no price files"):
        run("reconcile", f"--prices={tmp_path}", *table_args)
