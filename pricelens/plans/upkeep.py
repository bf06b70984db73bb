"""Incrementally updated tables that ingest new prices without reprocessing history.

Each update rewrites only the affected partitions and is safe to retry after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import matching, prices
from pricelens.operators.catalog import Catalog
from pricelens.operators.joins import broadcast_if_small, is_broadcastable, lookup
from pricelens.operators.tiers import tier_at_threshold, tier_cut
from pricelens.settings import PricingSettings
from pricelens.sources.partitioned import (
    NUM_BUCKETS,
    PartitionedTable,
    safe_folder_name,
)
from pricelens.sources.tables import SCHEMAS
from pricelens.workspace import materialize

MIN_BUCKETS, LINKS_PER_BUCKET = 8, 250_000


class CurrentPrices:
    """Listings from each slug's latest scan, where a scan is all rows with the same slug and timestamp.

    Partitioned by set. A load reads only the scan timestamps of the incoming sets and writes only sets with newer scans.
    """

    def __init__(self, spark: SparkSession, folder: str):
        slug = safe_folder_name(F.coalesce("set_slug", F.lit("")))
        self.table = PartitionedTable(
            spark, folder, "current_prices", SCHEMAS["price_listings"], "slug", slug
        )

    def load(self, listings: DataFrame) -> None:
        """Overwrite the sets for which ``listings`` has a newer scan. Empty strings are stored as null."""
        latest_scans = (
            listings.filter("set_slug IS NOT NULL")
            .groupBy("set_slug")
            .agg(F.max("scanned_at").alias("scanned_at"))
        )
        latest_scans = materialize(latest_scans.select("*", self.table.part_of))
        stored_scans = (
            self.table.read_beside(latest_scans)
            .groupBy("set_slug")
            .agg(F.max("scanned_at").alias("stored_at"))
        )
        joined = latest_scans.join(
            stored_scans.select(self.table.part_of, "stored_at"), "slug", "left"
        )
        newer_scans = materialize(
            joined.filter("stored_at IS NULL OR scanned_at > stored_at")
        )
        updates = lookup(
            listings,
            broadcast_if_small(newer_scans),
            ["set_slug", "scanned_at"],
            "left_semi",
        )
        self.table.replace(updates.replace("", None))


class BestPrices:
    """The all-time best listing per card and mapped set, bucketed by set. Merges are atomic."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        self.table = PartitionedTable.bucketed(
            spark, folder, "best_prices", prices.BEST_SCHEMA, "set_key", buckets
        )

    def merge(self, cleaned_listings: DataFrame) -> DataFrame:
        """Upsert the best listings. Return the full table with rows marked ``inserted``, ``updated`` or ``kept``."""
        join_keys = prices.CARD_SET_KEY
        incoming = materialize(prices.best_per_card_set(cleaned_listings))
        stored = self.table.read_beside(incoming).select(
            *join_keys, prices.ranked_listing_struct().alias("stored")
        )
        if is_broadcastable(incoming.select(*join_keys)):
            stored = lookup(
                stored,
                F.broadcast(incoming.select(*join_keys)),
                join_keys,
                "left_semi",
                match_nulls=True,
            )
        joined = lookup(incoming, stored, join_keys, match_nulls=True)
        action = F.when(F.isnull("stored"), "inserted").when(
            prices.ranked_listing_struct() < F.col("stored"), "updated"
        )
        changes = materialize(
            joined.withColumn("action", action)
            .filter("action IS NOT NULL")
            .drop("stored")
        )
        self.table.upsert(changes, join_keys)
        return lookup(
            self.table.read(),
            changes.select(*join_keys, "action"),
            join_keys,
            match_nulls=True,
        ).fillna("kept", "action")


class SlugRules:
    """The slug-to-set mapping. Fuzzy matches are marked with ``origin`` and ``score`` for manual review."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = MIN_BUCKETS):
        schema = f"{SCHEMAS['slug_rules']}, origin string, score double"
        self.table = PartitionedTable.bucketed(
            spark, folder, "slug_rules", schema, "set_slug", buckets
        )

    def put(self, rules: DataFrame) -> None:
        """Upsert manual rules, replacing any fuzzy matches for the same slugs."""
        self.table.upsert(
            rules.selectExpr("*", "'manual' AS origin", "double(NULL) AS score"),
            ["set_slug"],
        )

    def merge_guesses(self, fuzzy_matches: DataFrame) -> None:
        """Upsert the results of ``matching.guess_sets`` for slugs that are neither mapped nor denied."""
        resolved_slugs = self.table.read().filter("denied OR set_name IS NOT NULL")
        new_mappings = fuzzy_matches.filter("set_name IS NOT NULL").join(
            resolved_slugs, "set_slug", "left_anti"
        )
        self.table.upsert(
            new_mappings.selectExpr("*", "false AS denied", "'fuzzy' AS origin"),
            ["set_slug"],
        )


class StoredCatalog:
    """A priced catalog that stores each link's full best-match struct for comparison with new listings.

    Links are a snapshot of the catalog at the first update. They are bucketed by name key, so an update reads
    only the buckets of the incoming names and rewrites only those in which a match changes. The bucket count is
    fixed at table creation and is derived from the catalog size by default. Updates are atomic.
    """

    SCHEMA = (
        "link_id bigint, card_id bigint, name string, set_name string, name_key string, set_key string, "
        f"match {matching.MATCH_TYPE}, price_tier int"
    )

    def __init__(
        self,
        catalog: Catalog,
        folder: str,
        settings: PricingSettings = PricingSettings(),
        buckets: int = 0,
    ):
        spark = catalog.links.sparkSession
        self.catalog = catalog
        self.settings = settings
        buckets = buckets or max(MIN_BUCKETS, catalog.links.count() // LINKS_PER_BUCKET)
        self.table = PartitionedTable.bucketed(
            spark, folder, "priced_catalog", self.SCHEMA, "name_key", buckets
        )

    def read(self) -> DataFrame:
        """Return every link with its price, match and tier. Tiers are as of the last ``refresh``."""
        return matching.flatten_matches(self.table.read())

    def _compete(
        self, deduped_listings: DataFrame, stored_links: DataFrame
    ) -> DataFrame:
        """Return ``stored_links`` (all links on first load) with ``old_match``, ``old_tier`` and the best ``match``."""
        if self.table.parts():
            links = stored_links.withColumnsRenamed(
                {"match": "old_match", "price_tier": "old_tier"}
            )
        else:
            null_exprs = (
                f"CAST(NULL AS {matching.MATCH_TYPE}) AS old_match",
                "int(NULL) AS old_tier",
            )
            links = prices.with_join_keys(
                self.catalog.names_only().printings()
            ).selectExpr("*", *null_exprs)
        matched = matching.find_matches(
            deduped_listings, links, self.catalog.sets, self.settings
        )
        return materialize(matched.withColumn("match", F.least("old_match", "match")))

    def _store(self, links: DataFrame, change_predicate: str) -> None:
        if self.table.parts():
            changed_buckets = broadcast_if_small(
                materialize(
                    links.filter(change_predicate).select(self.table.part_of).distinct()
                )
            )
            links = lookup(
                links.select("*", self.table.part_of),
                changed_buckets,
                ["bucket"],
                "left_semi",
            )
        self.table.rewrite(links)

    def update_prices(self, cleaned_listings: DataFrame) -> None:
        """Merge cleaned listings without recomputing tiers. Links whose match changes get a null tier."""
        deduped_listings = matching.deduplicate_listings(cleaned_listings)
        links = self._compete(
            deduped_listings, self.table.read_beside(deduped_listings)
        )
        tier = F.expr("if(match <=> old_match, old_tier, NULL)")
        self._store(links.withColumn("price_tier", tier), "NOT match <=> old_match")

    def refresh(self, cleaned_listings: DataFrame) -> DataFrame:
        """Merge cleaned listings and recompute tiers. Return the links whose price, stage or tier changed."""
        links = self._compete(
            matching.deduplicate_listings(cleaned_listings), self.table.read()
        )
        links = links.selectExpr("*", "-match.offer.minus_price AS price_market")
        links = links.withColumn(
            "price_tier",
            tier_at_threshold(tier_cut(links, self.settings.top_fraction).threshold),
        )
        self._store(links, "NOT (match <=> old_match AND price_tier <=> old_tier)")
        return links.selectExpr(
            "link_id",
            "-old_match.offer.minus_price AS old_price",
            "price_market AS new_price",
            f"{matching.stage_name_sql('old_match')} AS old_stage",
            f"{matching.stage_name_sql('match')} AS new_stage",
            "old_tier",
            "price_tier AS new_tier",
        ).filter(
            "NOT (old_price <=> new_price AND old_stage = new_stage AND old_tier <=> new_tier)"
        )
