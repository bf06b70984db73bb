"""Extract the cards of each set's latest complete scan from set requests and paginated responses."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.variants import (
    VARIANT_POLICIES,
    last_variant,
    top_price,
    variant_columns,
)
from pricelens.operators.joins import broadcast_if_small, is_broadcastable, lookup
from pricelens.operators.ordering import top_per_group
from pricelens.sources.feed import (
    PAGE_KEY,
    deduplicate_pages,
    explode_page_cards,
    parse_card_pages,
)
from pricelens.workspace import materialize_as_parquet, materialize, spread

SCAN_KEY = ["scan_id", "set_slug"]
PAGE_SIZE = 10
TOP_CARDS = 10


def resolve_requests(requests: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the ``set_slug`` of the first listed set matching each request's game and case-insensitive name."""
    slug_lookup = (
        sets.groupBy("game", F.lower("set_name").alias("_name"))
        .agg(F.min(F.struct("listing_id", "entry_index", "set_slug")).alias("first"))
        .selectExpr("game", "_name", "nullif(first.set_slug, '') AS set_slug")
    )
    return lookup(
        requests.withColumn("_name", F.lower("set_name")),
        slug_lookup,
        ["game", "_name"],
    ).drop("_name")


def is_valid_offset(page_size: int = PAGE_SIZE) -> Column:
    """Check that ``page_offset`` is a non-negative multiple of ``page_size``."""
    return F.expr(f"page_offset >= 0 AND page_offset % {page_size} = 0")


def build_page_slots(
    parsed_pages: DataFrame,
    page_size: int = PAGE_SIZE,
    cursors: DataFrame | None = None,
) -> DataFrame:
    """Return the ``result`` for each offset that has a response, follows a page with cards, or starts a scan.

    Each page with cards also emits the next offset, so a plain aggregation detects gaps without sorting
    a scan in a single task. Scans start at 0, or at their ``page_offset`` in ``cursors``.
    """
    offset_exprs = [
        "page_offset",
        f"if(n_cards > 0, try_add(page_offset, {page_size}), NULL)",
    ]
    if cursors is None:
        offset_exprs.append("0")
    slots = parsed_pages.selectExpr(
        "*", f"explode(array({', '.join(offset_exprs)})) AS slot"
    ).selectExpr(
        *SCAN_KEY,
        "slot AS page_offset",
        "if(slot = page_offset, fetched_at, NULL) AS fetched_at",
        "if(slot = page_offset, n_cards, NULL) AS n_cards",
    )
    if cursors is not None:
        slots = slots.unionByName(cursors.select(*PAGE_KEY), allowMissingColumns=True)
    result_sql = """CASE WHEN fetched_at IS NULL THEN 'unanswered' WHEN n_cards IS NULL THEN 'bad'
                     WHEN n_cards = 0 THEN 'empty' ELSE 'cards' END"""
    return (
        slots.filter(is_valid_offset(page_size))
        .groupBy(*PAGE_KEY)
        .agg(F.max("fetched_at").alias("fetched_at"), F.max("n_cards").alias("n_cards"))
        .withColumn("result", F.expr(result_sql))
    )


def find_scan_stops(slots: DataFrame) -> DataFrame:
    """Derive each scan's ``outcome``, ``stop_offset`` and ``ended_at`` from its first slot without cards."""
    return (
        slots.filter("result != 'cards'")
        .groupBy(*SCAN_KEY)
        .agg(F.min(F.struct("page_offset", "result", "fetched_at")).alias("stop"))
        .selectExpr(
            *SCAN_KEY,
            "CASE stop.result WHEN 'empty' THEN 'complete' WHEN 'bad' THEN 'failed' ELSE 'unfinished' END AS outcome",
            "stop.page_offset AS stop_offset",
            "stop.fetched_at AS ended_at",
        )
    )


def get_visited_slots(slots: DataFrame) -> DataFrame:
    """Return each scan's slots up to and including ``stop_offset``, with the ``find_scan_stops`` columns added."""
    slots = materialize(slots)
    return lookup(slots, find_scan_stops(slots), SCAN_KEY, "inner").filter(
        "page_offset <= stop_offset"
    )


def scan_status(parsed_pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each scan's outcome, its resume offset, and the page and card counts before that offset."""
    return (
        get_visited_slots(build_page_slots(parsed_pages, page_size))
        .groupBy(*SCAN_KEY, "outcome", "stop_offset", "ended_at")
        .agg(
            F.expr("count_if(result = 'cards') AS n_pages"),
            F.expr("coalesce(sum(n_cards), 0) AS n_cards"),
        )
        .select(*SCAN_KEY, "outcome", "stop_offset", "n_pages", "n_cards", "ended_at")
    )


def get_latest_scans(scan_stops: DataFrame, num_scans: int = 1) -> DataFrame:
    """Return the latest ``num_scans`` complete scans of each set; ``recency`` is 1 for the most recent."""
    complete_scans = scan_stops.filter("outcome = 'complete'").drop("outcome")
    return top_per_group(
        complete_scans,
        ["set_slug"],
        [F.desc("ended_at"), F.desc("scan_id")],
        num_scans,
        "recency",
    )


def get_scan_pages(
    pages: DataFrame, scans: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Join pages to the materialized ``scans`` and return the deduplicated pages before each ``stop_offset``."""
    scan_pages = lookup(
        pages.filter(is_valid_offset(page_size)),
        broadcast_if_small(scans),
        SCAN_KEY,
        "inner",
    )
    return deduplicate_pages(scan_pages.filter("page_offset < stop_offset"))


class LatestScans(NamedTuple):
    """The materialized result of ``get_latest_scans`` and the ``parsed`` pages it was derived from."""

    scans: DataFrame
    parsed: DataFrame
    page_size: int

    @classmethod
    def find(
        cls,
        pages: DataFrame,
        num_scans: int = 1,
        page_size: int = PAGE_SIZE,
        slugs: DataFrame | None = None,
        keep_cards: bool = True,
    ) -> "LatestScans":
        """Find the latest ``num_scans`` complete scans per set, optionally limited to the distinct ``slugs``.

        A broadcastable slug filter is applied before parsing and a larger one after, so no join shuffles the response
        bodies. With ``keep_cards``, parsed pages are materialized as Parquet so that ``cards`` doesn't reparse them.
        """
        pages = spread(pages)
        if slugs is not None and is_broadcastable(slugs):
            pages = lookup(pages, F.broadcast(slugs), ["set_slug"], "inner")
            slugs = None
        parsed_pages = parse_card_pages(pages).select(
            *PAGE_KEY, "fetched_at", "n_cards", "cards"
        )
        if keep_cards:
            parsed_pages = materialize_as_parquet(parsed_pages)
        latest_scans = get_latest_scans(
            find_scan_stops(build_page_slots(parsed_pages, page_size)), num_scans
        )
        if slugs is not None:
            latest_scans = lookup(latest_scans, slugs, ["set_slug"], "inner")
        return cls(materialize(latest_scans), parsed_pages, page_size)

    def cards(self, scans: DataFrame | None = None) -> DataFrame:
        """Return the cards of these scans, or of a materialized subset, with their scan's ``recency``."""
        selected_scans = self.scans if scans is None else scans
        return explode_page_cards(
            get_scan_pages(self.parsed, selected_scans, self.page_size), "recency"
        )


def card_listings(cards: DataFrame, policy: str = "last") -> DataFrame:
    """Return one listing per card, using its ``last`` or ``max``-priced variant according to ``policy``."""
    return cards.select(
        "*", *variant_columns(VARIANT_POLICIES[policy](F.col("variants")))
    ).drop("variants")


def variant_listings(cards: DataFrame) -> DataFrame:
    """Explode cards into one listing per variant. A card without variants keeps one row, with ``variant_index`` -1."""
    exploded_df = cards.select(
        "*", F.posexplode_outer("variants").alias("_place", "_variant")
    )
    return exploded_df.select(
        "*",
        F.expr("coalesce(_place, -1) AS variant_index"),
        *variant_columns(F.col("_variant")),
    ).drop("variants", "_place", "_variant")


def top_cards(cards: DataFrame, limit: int = TOP_CARDS) -> DataFrame:
    """Return each set's top cards with their ``card_rank``, ranked by highest variant price, then feed order."""
    cards_with_price = cards.withColumn("_value", top_price(F.col("variants")))
    order = [F.desc_nulls_last("_value"), "page_offset", "card_index"]
    return top_per_group(
        cards_with_price, ["set_slug"], order, limit, "card_rank"
    ).drop("_value")


def variant_policy_gap(cards: DataFrame) -> DataFrame:
    """Summarize per set how often and by how much a card's last variant price is below its highest."""
    variants = F.col("variants")
    prices = cards.select(
        "set_slug",
        last_variant(variants)["price"].alias("last"),
        top_price(variants).alias("top"),
    )
    return prices.groupBy("set_slug").agg(
        F.expr("count(*) AS n_cards"),
        F.expr("count_if(top IS NULL) AS n_unpriced"),
        F.expr("count_if(top IS NOT NULL AND last IS NULL) AS n_lost"),
        F.expr("count_if(last < top) AS n_lower"),
        F.expr("max(if(top = last, 0D, top - last)) AS max_gap"),
    )


def diff_latest_scans(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the card names added, removed or repriced between each set's two latest complete scans."""
    latest = LatestScans.find(pages, 2, page_size)
    paired_scans = latest.scans.withColumn(
        "_scans", F.expr("count(*) OVER (PARTITION BY set_slug)")
    ).filter("_scans = 2")
    comparison_df = (
        card_listings(latest.cards(materialize(paired_scans)))
        .groupBy("set_slug", "name")
        .agg(
            F.expr("bool_or(recency = 2) AS in_old"),
            F.expr("bool_or(recency = 1) AS in_new"),
            F.expr("max(if(recency = 2, price, NULL)) AS old_price"),
            F.expr("max(if(recency = 1, price, NULL)) AS new_price"),
        )
    )
    change_sql = """CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
                     WHEN NOT old_price <=> new_price THEN 'repriced' END AS change"""
    return comparison_df.selectExpr(
        "set_slug", "name", change_sql, "old_price", "new_price"
    ).filter("change IS NOT NULL")
