"""Queries over the saved feed responses."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import scans
from pricelens.plans import live, scanning
from pricelens.queries import inputs
from pricelens.sources import feed
from pricelens.sources.outputs import export_csv, export_parquet
from pricelens.sources.paging import PageArchive, Patience, replay_page_source
from pricelens.sources.tables import read_table
from pricelens.workspace import new_temp_path, spread

CARD_POSITION_COLUMNS = ("scan_id", "page_offset", "card_index")
LISTING_COLUMNS = ("set_slug", "name", "rarity", "variant", "condition", "price")


def snapshot_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a CSV snapshot of each requested set's latest complete scan, and read the snapshots back."""
    requests = read_table(spark, data_dir, "scan_requests")
    return scanning.snapshot_sets(
        requests, inputs.feed(spark, data_dir), output or new_temp_path(spark, "scan")
    ).read()


def snapshot_top_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a CSV of each requested set's ten highest-priced cards."""
    requests = read_table(spark, data_dir, "scan_requests")
    return scanning.snapshot_top_cards(
        requests, inputs.feed(spark, data_dir), output or new_temp_path(spark, "scan")
    )


def report_top_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top ten cards in each request's set, ranked by their highest-priced variant."""
    requests = read_table(spark, data_dir, "scan_requests")
    return scanning.report_top_cards(
        requests, inputs.feed(spark, data_dir), output or new_temp_path(spark, "scan")
    )


def unserved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests with no matching snapshot, to show which names to correct and which sets to scan."""
    requests = read_table(spark, data_dir, "scan_requests")
    return scanning.RequestedScans.find(
        requests, inputs.feed(spark, data_dir), keep_cards=False
    ).unserved()


def scan_set_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the feed's sets per game, and export the unusable responses."""
    responses = read_table(spark, data_dir, "set_listings")
    export_csv(
        feed.unusable_set_lists(responses),
        output or new_temp_path(spark, "scan"),
        "unusable_set_lists",
    )
    return feed.explode_set_lists(responses)


def resolve_set_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested set name to its feed slug."""
    sets = feed.explode_set_lists(read_table(spark, data_dir, "set_listings"))
    return scans.resolve_requests(read_table(spark, data_dir, "scan_requests"), sets)


def scan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scan completed, failed or stopped early, and where it ended."""
    return scans.scan_status(
        feed.parse_card_pages(spread(read_table(spark, data_dir, "card_pages")))
    )


def fetch_set_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay every scan against the saved responses and archive the requested pages."""
    pages = read_table(spark, data_dir, "card_pages")
    return PageArchive(spark, output or new_temp_path(spark, "pages")).fetch(
        pages, replay_page_source(pages)
    )


def retry_failed_scans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume scans that failed with a transient error, replaying the logged retry responses as the feed."""
    pages = read_table(spark, data_dir, "card_pages")
    source = replay_page_source(read_table(spark, data_dir, "page_retries"))
    folder = output or new_temp_path(spark, "retries")
    return live.retry_failed_scans(
        pages, source, folder, Patience(asks=3, wait=0)
    ).status


def flatten_card_variants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the scanned cards to one row per variant, and quarantine invalid pages."""
    parsed_pages = feed.parse_and_materialize_pages(
        feed.deduplicate_pages(read_table(spark, data_dir, "card_pages"))
    )
    export_parquet(
        feed.filter_invalid_pages(parsed_pages),
        output or new_temp_path(spark, "scan"),
        "quarantined_pages",
    )
    return scans.variant_listings(feed.explode_page_cards(parsed_pages)).select(
        *CARD_POSITION_COLUMNS, "variant_index", *LISTING_COLUMNS
    )


def _card_listings(
    spark: SparkSession, data_dir: str, variant_policy: str
) -> DataFrame:
    parsed_pages = feed.parse_card_pages(
        feed.deduplicate_pages(read_table(spark, data_dir, "card_pages"))
    )
    return scans.card_listings(
        feed.explode_page_cards(parsed_pages), variant_policy
    ).select(*CARD_POSITION_COLUMNS, *LISTING_COLUMNS)


def last_variant_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last variant of each scanned card, matching the policy used for snapshots."""
    return _card_listings(spark, data_dir, "last")


def max_variant_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priced variant of each scanned card."""
    return _card_listings(spark, data_dir, "max")


def variant_policy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the last-variant policy understates card prices in each set."""
    pages = read_table(spark, data_dir, "card_pages")
    return scans.variant_policy_gap(scans.LatestScans.find(pages).cards())


def rescan_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each set's latest scan and the snapshot it replaces."""
    return scans.diff_latest_scans(read_table(spark, data_dir, "card_pages"))
