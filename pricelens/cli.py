"""The command line. Each command reads its inputs, runs one job and prints where the results are."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.catalog import Catalog, CatalogChanges
from pricelens.operators.prices import slug_rules
from pricelens.operators.scans import TOP_CARDS
from pricelens.plans import exports, live, scanning
from pricelens.plans import reconcile as reconciling
from pricelens.plans.catalog_changes import CatalogStore
from pricelens.plans.end_to_end import scan_reconcile_train
from pricelens.plans.history import PriceHistory
from pricelens.plans.promotion import retrain_and_promote
from pricelens.plans.publishing import publish_outputs
from pricelens.plans.training import SavedModels, TrainingSettings, train_price_tier
from pricelens.session import build_session
from pricelens.settings import SIMILARITY_CUTOFF, TOP_FRACTION, PricingSettings
from pricelens.sources.lookups import (
    CardSource,
    SetListSource,
    live_card_source,
    live_set_lists,
    saved_set_lists,
)
from pricelens.sources.outputs import OutputFolder, export_csv
from pricelens.sources.paging import PageArchive, PageSource, Patience, live_page_source
from pricelens.sources.price_files import NoUsableFilesError
from pricelens.sources.tables import SCHEMAS, create_small_table
from pricelens.sources.user_tables import read_catalog, read_user_table
from pricelens.streaming.listings import PriceFileStream

FUNCTION = "MODULE:FUNCTION"


def _load_slug_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_user_table(spark, args.rules, "slug_rules")
        if args.rules
        else slug_rules(spark, {})
    )


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    return read_catalog(spark, args.cards, args.sets, args.links)


def _load_scan_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.requests:
        return read_user_table(spark, args.requests, "scan_requests")
    return create_small_table(
        spark,
        SCHEMAS["scan_requests"],
        [(number, *named) for number, named in enumerate(args.set, 1)],
    )


def _build_set_source(spark: SparkSession, args: argparse.Namespace) -> SetListSource:
    if args.set_lists:
        return saved_set_lists(read_user_table(spark, args.set_lists, "set_listings"))
    return live_set_lists(pkgutil.resolve_name(args.fetch_sets), args.connections)


def _build_page_source(args: argparse.Namespace) -> PageSource:
    return live_page_source(pkgutil.resolve_name(args.fetch), args.connections)


def _build_card_source(args: argparse.Namespace) -> CardSource:
    return live_card_source(pkgutil.resolve_name(args.fetch_sorted), args.connections)


def _build_live_scan_args(spark: SparkSession, args: argparse.Namespace) -> tuple:
    sources = _build_set_source(spark, args), _build_page_source(args)
    return (
        _load_scan_requests(spark, args),
        *sources,
        args.output,
        args.run,
        Patience(args.asks, args.wait),
    )


def _load_requests_and_feed(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, scanning.Feed]:
    if args.fetch:
        requests, *others = _build_live_scan_args(spark, args)
        return requests, live.fetch_requested_sets(requests, *others).feed
    requests = _load_scan_requests(spark, args)
    pages = read_user_table(spark, args.pages, "card_pages")
    if args.retried:
        pages = live.merge_retried_pages(pages, PageArchive(spark, args.retried))
    if args.set_lists:
        return requests, scanning.Feed(
            read_user_table(spark, args.set_lists, "set_listings"), pages
        )
    set_lists = live.fetch_set_lists(
        requests, _build_set_source(spark, args), args.output, args.run
    )
    return requests, scanning.Feed(set_lists, pages)


def _load_priced_catalog(spark: SparkSession, path: str) -> DataFrame:
    if (reconciled := OutputFolder(spark, path)).holds("priced_catalog"):
        return reconciled.read("priced_catalog")
    return read_user_table(spark, path, "training_rows")


def _build_pricing_settings(args: argparse.Namespace) -> PricingSettings:
    return PricingSettings(
        args.game_suffix, args.cutoff, args.top_fraction, args.legacy
    )


def _build_training_settings(args: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        top_fraction=args.top_fraction,
        strict=args.strict,
        grouped_folds=args.grouped_folds,
    )


def snapshot(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write one CSV snapshot per requested set."""
    requests, feed = _load_requests_and_feed(spark, args)
    if args.top:
        scanning.snapshot_top_cards(requests, feed, args.output, args.top)
        return {"path": f"{args.output}/top_cards"}
    return {"path": scanning.snapshot_sets(requests, feed, args.output).path}


def scan(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Scan the requested sets from a live feed, write their snapshots, and tell how each request ended."""
    return {
        "path": export_csv(
            live.scan_requests(*_build_live_scan_args(spark, args)),
            args.output,
            "outcomes",
        )
    }


def retry(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Take up the saved scans that failed on a passing error."""
    pages = read_user_table(spark, args.pages, "card_pages")
    status = live.retry_failed_scans(
        pages, _build_page_source(args), args.output, Patience(args.asks, args.wait)
    ).status
    return {
        "path": args.output,
        **dict(status.filter("n_asks > 0").groupBy("outcome").count().collect()),
    }


def top_cards(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Answer each request with its set's most valuable cards."""
    if args.fetch_sorted:
        sources = _build_set_source(spark, args), _build_card_source(args)
        answers = live.fetch_top_cards_for_requests(
            _load_scan_requests(spark, args),
            *sources,
            args.output,
            args.limit,
            args.run,
        )
    else:
        answers = scanning.report_top_cards(
            *_load_requests_and_feed(spark, args), args.output, args.limit
        )
    return {
        "path": export_csv(
            answers.orderBy("request_id", "card_rank"),
            args.output,
            "top_cards_by_request",
        )
    }


def survey(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Find the most valuable cards of each game and of each of its sets."""
    games = create_small_table(spark, "game string", zip(args.game))
    sources = (_build_set_source(spark, args), _build_card_source(args))
    cards = live.fetch_top_cards_for_games(
        games, *sources, args.output, args.limit, args.run
    )
    return {
        "path": export_csv(
            cards.orderBy("game", "set_slug", "card_rank"), args.output, "survey"
        )
    }


def history(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Rebuild each printing's price and tier at every month's end."""
    store = PriceHistory(spark, args.output)
    listings = read_user_table(spark, args.listings, "price_listings")
    store.backfill(
        listings,
        _load_slug_rules(spark, args),
        _load_catalog(spark, args),
        _build_pricing_settings(args),
        args.month,
    )
    return {"path": store.table.path, "months": store.table.parts()}


def store_catalog(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Price a catalog from a table of listings, into a store that can follow later changes."""
    listings = read_user_table(spark, args.listings, "price_listings")
    CatalogStore.create(
        listings,
        _load_slug_rules(spark, args),
        _load_catalog(spark, args),
        _build_pricing_settings(args),
        args.output,
    )
    return {"path": args.output}


def change_catalog(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Take changed cards, sets and links into a stored catalog, and list the links that they affect."""
    paths = {
        "card_changes": args.card_changes,
        "set_changes": args.set_changes,
        "link_changes": args.link_changes,
    }
    logs = (
        (
            read_user_table(spark, path, log)
            if path
            else create_small_table(spark, SCHEMAS[log])
        )
        for log, path in paths.items()
    )
    return _export_changed_links(
        CatalogStore.open(spark, args.store).apply(CatalogChanges(*logs)), args.output
    )


def change_rules(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Take changed slug rules into a stored catalog, and list the links that they affect."""
    changes = read_user_table(spark, args.rule_changes, "rule_changes")
    return _export_changed_links(
        CatalogStore.open(spark, args.store).apply_rules(changes), args.output
    )


def _export_changed_links(links: DataFrame, output: str) -> dict:
    return {
        "path": export_csv(links.filter("action != 'kept'"), output, "changed_links")
    }


def publish(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Renew the requested sets' snapshots and reconcile all snapshots, as plain CSV at fixed paths."""
    inputs = (
        *_load_requests_and_feed(spark, args),
        _load_slug_rules(spark, args),
        _load_catalog(spark, args),
    )
    result = publish_outputs(*inputs, args.output, _build_pricing_settings(args))
    return {"path": result.path, **result.summary()._asdict()}


def reconcile(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Price and label a catalog from a folder of price dumps, the scanner's snapshots, or both."""
    inputs = (
        reconciling.price_files_in(spark, args.prices, args.snapshots),
        _load_slug_rules(spark, args),
        _load_catalog(spark, args),
    )
    result = reconciling.reconcile(
        *inputs, args.output, _build_pricing_settings(args), file_format=args.format
    )
    return {"path": result.path, **result.summary()._asdict()}


def train(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Tune, evaluate and save the price-tier models."""
    models = train_price_tier(
        _load_priced_catalog(spark, args.input),
        args.output,
        _build_training_settings(args),
        args.key,
    )
    return {"path": models.folder.path, **models.report()}


def score(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Score printings with a saved model."""
    classifier = SavedModels.latest(spark, args.models).classifier(args.model)
    return {
        "path": export_csv(
            classifier.transform(_load_priced_catalog(spark, args.input)),
            args.output,
            "scores",
        )
    }


def retrain(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train a new logistic model, and put it in the saved one's place if it does better on held-out names."""
    rows = _load_priced_catalog(spark, args.input)
    retrain_and_promote(
        rows, args.models, args.output, _build_training_settings(args), args.key
    )
    return {
        "path": args.output,
        **OutputFolder(spark, args.output).read_document("report.json"),
    }


def export_features(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write the labelled train and test rows as sparse MLlib vectors."""
    rows = _load_priced_catalog(spark, args.input)
    folder = exports.export_feature_matrix(
        rows, args.output, _build_training_settings(args), args.key
    )
    return {
        "path": folder.path_of("matrix"),
        "features": folder.read_document("spec.json"),
    }


def export_models(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write saved models as MLlib pipelines that need nothing of this package."""
    return exports.export_standard_models(
        SavedModels.latest(spark, args.models), args.output
    )


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Scan, reconcile and train, skipping the stages that this run has finished."""
    inputs = (
        *_load_requests_and_feed(spark, args),
        _load_slug_rules(spark, args),
        _load_catalog(spark, args),
    )
    scan_reconcile_train(
        *inputs,
        args.output,
        _build_pricing_settings(args),
        _build_training_settings(args),
        args.run,
    )
    models = SavedModels.latest(spark, f"{args.output}/models")
    return {"path": models.folder.path, **models.report()}


def watch(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Take each new price dump in a folder into a table of clean prices."""
    job = PriceFileStream(_load_slug_rules(spark, args), args.output)
    job.watch(args.prices, args.every)
    return {"path": job.table.path, "batches": len(job.table.parts())}


def query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Export the result of a ready-made query."""
    function = pkgutil.resolve_name(f"pricelens.queries.{args.name}")
    options = (
        {"output": f"{args.output}/files"}
        if "output" in inspect.signature(function).parameters
        else {}
    )
    return {
        "path": export_csv(function(spark, args.data, **options), args.output, "result")
    }


def _request_options(parser: argparse.ArgumentParser) -> None:
    requests = parser.add_mutually_exclusive_group(required=True)
    requests.add_argument("--requests", help="table of request_id, game, set_name")
    requests.add_argument(
        "--set",
        nargs=2,
        action="append",
        metavar=("GAME", "NAME"),
        help="one set; may be repeated",
    )


def _set_list_options(parser: argparse.ArgumentParser) -> None:
    lists = parser.add_mutually_exclusive_group(required=True)
    lists.add_argument("--set-lists", help="table of the feed's set-list answers")
    lists.add_argument(
        "--fetch-sets",
        metavar=FUNCTION,
        help="function of a game that gets its list of sets",
    )
    parser.add_argument(
        "--run",
        type=int,
        default=1,
        help="repeat a number to resume, raise it to start afresh",
    )


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--connections", type=int, default=8, help="requests under way at a time"
    )
    parser.add_argument(
        "--asks",
        type=int,
        default=Patience().asks,
        help="retries of a page after passing errors",
    )
    parser.add_argument(
        "--wait",
        type=float,
        default=Patience().wait,
        help="seconds between those retries",
    )


def _make_card_source_options(*names: str) -> Callable[[argparse.ArgumentParser], None]:
    """Options of which exactly one says where the cards come from."""
    options = {
        "--pages": {"help": "table of saved card pages"},
        "--fetch": {
            "metavar": FUNCTION,
            "help": "function of slug, offset and limit that gets a page",
        },
        "--fetch-sorted": {
            "metavar": FUNCTION,
            "help": "function of slug, order and limit that gets the top cards",
        },
    }

    def add_options(parser: argparse.ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for name in names:
            group.add_argument(name, **options[name])
        if "--pages" in names:
            parser.add_argument(
                "--retried",
                help="the output folder of retry, whose pages replace the saved ones",
            )
        _add_feed_options(parser)

    return add_options


def _rules_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rules", help="table of set_slug, set_name, denied")


def _catalog_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--cards", required=True, help="table of id, name and any further card columns"
    )
    parser.add_argument("--sets", required=True, help="table of id, set_name")
    parser.add_argument(
        "--links",
        required=True,
        help="table of card_id, set_id and, if there is one, id",
    )
    parser.add_argument(
        "--game-suffix",
        default="",
        help="removed from slugs, as in --game-suffix=-mygame",
    )
    parser.add_argument(
        "--cutoff",
        type=float,
        default=SIMILARITY_CUTOFF,
        help="least similarity of a guessed set",
    )
    parser.set_defaults(legacy=False)


def _tier_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--top-fraction",
        type=float,
        default=TOP_FRACTION,
        help="share of the top price tier",
    )


def _training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="leave out printings with a borrowed price",
    )
    parser.add_argument(
        "--grouped-folds",
        action="store_true",
        help="keep a card's reprints in one fold",
    )


def _listings_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--listings",
        required=True,
        help="table of price listings with their scanned_at",
    )


def _store_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="the output folder of store-catalog"
    )


def _input_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="a priced catalog, or the output folder of reconcile",
    )


def _key_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--key",
        default="row_id",
        help="unique column, such as link_id; if absent, rows are numbered",
    )


def _models_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--models", required=True, help="the output folder of train")


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. A table is a file or folder: Parquet if it is named ``*.parquet``, else CSV."""
    parser = argparse.ArgumentParser(
        prog="pricelens", description="Scan, reconcile and model trading-card prices."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *option_groups) -> argparse.ArgumentParser:
        child = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        child.set_defaults(command=command)
        child.add_argument("--output", required=True, help="output folder")
        for add_options in option_groups:
            add_options(child)
        return child

    of_sets = (_request_options, _set_list_options)
    of_pages = _make_card_source_options("--pages", "--fetch")
    of_pricing = _rules_option, _catalog_options, _tier_option
    add(snapshot, *of_sets, of_pages).add_argument(
        "--top", type=int, help="keep only this many most valuable cards"
    )
    add(scan, *of_sets, _make_card_source_options("--fetch"))
    add(retry, _make_card_source_options("--fetch")).add_argument(
        "--pages", required=True, help="table of saved card pages"
    )
    ranker = add(
        top_cards,
        *of_sets,
        _make_card_source_options("--pages", "--fetch", "--fetch-sorted"),
    )
    ranker.add_argument(
        "--limit", type=int, default=TOP_CARDS, help="cards per request"
    )
    surveyor = add(
        survey, _set_list_options, _make_card_source_options("--fetch-sorted")
    )
    surveyor.add_argument(
        "--game", action="append", required=True, help="may be repeated"
    )
    surveyor.add_argument(
        "--limit", type=int, default=TOP_CARDS, help="cards per set and per game"
    )
    historian = add(history, _listings_option, *of_pricing)
    historian.add_argument(
        "--month",
        action="append",
        help="only this month, as in 2025-03; may be repeated",
    )
    add(store_catalog, _listings_option, *of_pricing)
    changer = add(change_catalog, _store_option)
    for log in ("card", "set", "link"):
        changer.add_argument(
            f"--{log}-changes",
            help=f"table of change_id, {log}_id, removed and the new row",
        )
    ruler = add(change_rules, _store_option)
    ruler.add_argument(
        "--rule-changes",
        required=True,
        help="table of change_id, set_slug, removed and the new rule",
    )
    add(publish, *of_sets, of_pages, *of_pricing)
    reconciler = add(reconcile, *of_pricing)
    reconciler.add_argument("--prices", help="folder of *_data.csv files")
    reconciler.add_argument("--snapshots", help="the output folder of snapshot or scan")
    reconciler.add_argument(
        "--legacy", action="store_true", help="match by the legacy rules"
    )
    reconciler.add_argument(
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="of the output tables",
    )
    of_learning = _input_option, _key_option, _tier_option, _training_options
    add(train, *of_learning)
    add(retrain, *of_learning, _models_option)
    add(export_features, *of_learning)
    add(export_models, _models_option)
    scorer = add(score, _input_option, _models_option)
    scorer.add_argument("--model", choices=["logistic", "svm"], default="logistic")
    add(run, *of_sets, of_pages, *of_pricing, _training_options)
    watcher = add(watch, _rules_option)
    watcher.add_argument("--prices", required=True, help="folder of *_data.csv files")
    watcher.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep watching instead of stopping when done",
    )
    querier = add(query)
    querier.add_argument(
        "name",
        help="module and function in pricelens.queries, as in pricing.price_catalog",
    )
    querier.add_argument(
        "--data", required=True, help="folder of the standard Parquet tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricelens").setLevel(logging.INFO)
    try:
        print(json.dumps(args.command(build_session(args.master), args), indent=2))
    except NoUsableFilesError as error:
        raise SystemExit(str(error)) from error
