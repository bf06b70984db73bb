"""Jobs that query the feed: scanning requested sets, retrying failed scans, and fetching top cards for whole games.

Sources are supplied by the caller. Every raw response is persisted under the output folder before it is used, so a job
restarted with the same folder and run number does not refetch cached responses.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators import scans
from pricelens.operators.joins import broadcast_if_small, lookup
from pricelens.operators.ordering import top_per_group
from pricelens.plans.scanning import Feed
from pricelens.sources.feed import (
    explode_set_lists,
    explode_page_cards,
    parse_card_pages,
)
from pricelens.sources.lookups import (
    CARD_RESPONSE_SCHEMA,
    PRICE_DESC_ORDER,
    CardSource,
    SetListSource,
    fetch_with_cache,
)
from pricelens.sources.outputs import export_csv
from pricelens.sources.paging import (
    TRANSIENT_ERROR_STATUSES,
    PageArchive,
    PageSource,
    Patience,
)
from pricelens.sources.partitioned import PartitionedTable
from pricelens.sources.snapshots import SnapshotFolder
from pricelens.sources.tables import SCHEMAS
from pricelens.workspace import materialize, spread

log = logging.getLogger(__name__)


def _answers_path(output: str, run_number: int) -> str:
    return f"{output}/answers/run-{run_number}"


def fetch_set_lists(
    games: DataFrame,
    source: SetListSource,
    output: str,
    run_number: int,
    retry: bool = False,
) -> DataFrame:
    """Fetch the set-list response for each distinct ``game``, once per run."""
    archive = PartitionedTable(
        games.sparkSession,
        _answers_path(output, run_number),
        "sets",
        SCHEMAS["set_listings"],
        "wave",
    )
    return fetch_with_cache(games.select("game"), source, archive, retry)


class FetchResult(NamedTuple):
    """Requests with their resolved slugs, the fetched responses, and the ``scan_status`` of each set."""

    resolved: DataFrame
    feed: Feed
    status: DataFrame


def fetch_requested_sets(
    requests: DataFrame,
    set_source: SetListSource,
    page_source: PageSource,
    output: str,
    run_number: int = 1,
    retry_policy: Patience | None = None,
) -> FetchResult:
    """Fetch each requested game's set list and each resolved set's pages once, using ``run_number`` as the scan ID.

    A new run number refetches everything. Transient errors are retried only if ``retry_policy`` is given.
    """
    set_lists = fetch_set_lists(
        requests, set_source, output, run_number, retry=retry_policy is not None
    )
    resolved = materialize(
        scans.resolve_requests(requests, explode_set_lists(set_lists))
    )
    scan_keys = resolved.filter("set_slug IS NOT NULL").select(
        F.lit(run_number).cast("bigint").alias("scan_id"), "set_slug"
    )
    archive = PageArchive(requests.sparkSession, _answers_path(output, run_number))
    archive.fetch(scan_keys, page_source)
    if retry_policy:
        archive.retry(scan_keys, page_source, retry_policy)
    return FetchResult(
        resolved,
        Feed(set_lists, archive.pages()),
        materialize(archive.status(scan_keys)),
    )


def scan_requests(
    requests: DataFrame,
    set_source: SetListSource,
    page_source: PageSource,
    output: str,
    run_number: int = 1,
    retry_policy: Patience | None = None,
) -> DataFrame:
    """Scan the sets requested by ``game`` and ``set_name``, and overwrite the snapshots of fully scanned sets.

    Returns each request with its game's ``n_sets``, its ``set_slug``, an ``outcome`` (``no_sets``, ``not_found`` or
    the scan's outcome), the ``stop_offset`` and, if a snapshot was written, its ``n_cards``.
    """
    resolved, feed, status = fetch_requested_sets(
        requests, set_source, page_source, output, run_number, retry_policy
    )
    complete = status.filter("outcome = 'complete'").select(
        *scans.SCAN_KEY, "stop_offset"
    )
    listings = scans.card_listings(
        explode_page_cards(parse_card_pages(scans.get_scan_pages(feed.pages, complete)))
    )
    SnapshotFolder(requests.sparkSession, output).replace(
        listings, ["page_offset", "card_index"], complete
    )

    set_counts = (
        explode_set_lists(feed.set_lists)
        .groupBy("game")
        .agg(F.count("*").alias("n_sets"))
    )
    return lookup(
        lookup(resolved, set_counts, ["game"]), status, ["set_slug"]
    ).selectExpr(
        *requests.columns,
        "coalesce(n_sets, 0) AS n_sets",
        "set_slug",
        "CASE WHEN n_sets IS NULL THEN 'no_sets' WHEN set_slug IS NULL THEN 'not_found' ELSE outcome END AS outcome",
        "stop_offset",
        "if(outcome = 'complete', n_cards, NULL) AS n_cards",
    )


class RetryResult(NamedTuple):
    """The ``status`` of every scan after retries, including ``n_asks``, and the full, updated set of ``pages``."""

    status: DataFrame
    pages: DataFrame


def retry_failed_scans(
    pages: DataFrame,
    source: PageSource,
    output: str,
    retry_policy: Patience = Patience(),
) -> RetryResult:
    """Resume each saved scan that failed with a transient error, starting from the failed page.

    The scan's pages up to that offset are stored in ``<output>/pages`` with the new responses, and its later pages are
    dropped. Scans that remain incomplete are listed in ``<output>/incomplete_scans``.
    """
    initial_status = materialize(scans.scan_status(parse_card_pages(spread(pages))))
    errors = pages.filter(F.col("status").isin(*TRANSIENT_ERROR_STATUSES))
    errors = errors.selectExpr(*scans.SCAN_KEY, "page_offset AS stop_offset")
    failed = broadcast_if_small(
        materialize(
            initial_status.join(errors, errors.columns, "left_semi").select(
                *errors.columns
            )
        )
    )
    archive = PageArchive(pages.sparkSession, output)
    archive.adopt(
        lookup(pages, failed, scans.SCAN_KEY, "inner").filter(
            "page_offset <= stop_offset"
        )
    )
    archive.retry(failed, source, retry_policy)

    not_retried = lookup(
        initial_status, failed, scans.SCAN_KEY, "left_anti"
    ).withColumn("n_asks", F.lit(0).cast("bigint"))
    status = materialize(not_retried.unionByName(archive.status(failed)))
    report_path = export_csv(
        status.filter("outcome != 'complete'"), output, "incomplete_scans"
    )
    log.info("The scans that are still not complete are listed in %s", report_path)
    return RetryResult(status, merge_retried_pages(pages, archive))


def merge_retried_pages(pages: DataFrame, archive: PageArchive) -> DataFrame:
    """Merge the archive into ``pages``, replacing all pages of each scan present in the archive."""
    retried = broadcast_if_small(
        materialize(archive.table.read().select(*scans.SCAN_KEY).distinct())
    )
    return lookup(pages, retried, scans.SCAN_KEY, "left_anti").unionByName(
        archive.pages(), allowMissingColumns=True
    )


def _fetch_top_cards(
    slugs: DataFrame, source: CardSource, output: str, limit: int, run_number: int
) -> DataFrame:
    """Fetch each set's highest-priced cards with one sorted request.

    Sets without a usable response are reported with the failure reason.
    """
    archive = PartitionedTable(
        slugs.sparkSession,
        _answers_path(output, run_number),
        f"top-{limit}",
        CARD_RESPONSE_SCHEMA,
        "wave",
    )
    responses = fetch_with_cache(
        slugs.select("set_slug"),
        lambda uncached: source(uncached, PRICE_DESC_ORDER, limit),
        archive,
    )
    parsed = materialize(parse_card_pages(responses).drop("body"))
    failed_sets = lookup(slugs, parsed, ["set_slug"]).filter("n_cards IS NULL")
    failed_sets = failed_sets.selectExpr(
        *slugs.columns, "status", "coalesce(fault, 'no_answer') AS fault"
    )
    log.info(
        "The sets without a usable answer are listed in %s",
        export_csv(failed_sets, output, "unanswered_sets"),
    )
    cards = parsed.select("set_slug", F.posexplode(F.slice("cards", 1, limit)))
    return scans.card_listings(
        cards.selectExpr("set_slug", "pos + 1 AS card_rank", "col.*"), "max"
    )


def fetch_top_cards_for_requests(
    requests: DataFrame,
    set_source: SetListSource,
    card_source: CardSource,
    output: str,
    limit: int = scans.TOP_CARDS,
    run_number: int = 1,
) -> DataFrame:
    """Return the highest-priced cards in each request's set, using one sorted request per set."""
    resolved = scans.resolve_requests(
        requests,
        explode_set_lists(fetch_set_lists(requests, set_source, output, run_number)),
    )
    resolved = materialize(resolved.select("request_id", "set_slug"))
    return lookup(
        resolved,
        _fetch_top_cards(resolved, card_source, output, limit, run_number),
        ["set_slug"],
        "inner",
    )


def fetch_top_cards_for_games(
    games: DataFrame,
    set_source: SetListSource,
    card_source: CardSource,
    output: str,
    limit: int = scans.TOP_CARDS,
    run_number: int = 1,
) -> DataFrame:
    """Return the highest-priced cards in every set of each ``game``, using one sorted request per set.

    ``card_rank`` is a card's rank within its set. ``game_rank`` is its rank within the game, or null beyond ``limit``.
    """
    game_sets = explode_set_lists(
        fetch_set_lists(games, set_source, output, run_number)
    )
    sets = materialize(
        game_sets.filter("set_slug != ''").select("game", "set_slug").distinct()
    )
    cards = materialize(
        lookup(
            sets,
            _fetch_top_cards(sets, card_source, output, limit, run_number),
            ["set_slug"],
            "inner",
        )
    )
    join_keys = ["game", "set_slug", "card_rank"]
    sort_order = [F.desc("price"), "set_slug", "card_rank"]
    top_cards = top_per_group(
        cards.filter("price IS NOT NULL"), ["game"], sort_order, limit, "game_rank"
    )
    return lookup(cards, top_cards.select(*join_keys, "game_rank"), join_keys)
