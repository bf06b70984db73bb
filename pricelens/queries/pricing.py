"""Queries that clean the listings archive and match it to the catalog."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import audits, matching, prices, tiers
from pricelens.plans import reconcile
from pricelens.plans.catalog_changes import CatalogStore
from pricelens.plans.history import PriceHistory
from pricelens.plans.upkeep import CurrentPrices, SlugRules, StoredCatalog
from pricelens.queries import inputs
from pricelens.sources.csv_tables import read_csv
from pricelens.sources.outputs import OutputFolder, export_csv, export_parquet
from pricelens.sources.tables import read_table
from pricelens.workspace import materialize, new_temp_path

# The incremental queries load the archive in two batches: scans before this timestamp, and scans at or after it.
CUTOVER = datetime(2025, 6, 1, tzinfo=timezone.utc)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep listings with a valid price and a slug that isn't denylisted, and add their set names."""
    return inputs.clean(spark, data_dir).select(*prices.CLEAN_COLUMNS)


def quarantine_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the listings dropped during cleaning, each with its rejection reason."""
    dropped_listings = prices.get_dropped_listings(
        read_table(spark, data_dir, "price_listings"), inputs.rules(spark, data_dir)
    )
    return export_parquet(
        dropped_listings,
        output or new_temp_path(spark, "quarantine"),
        "quarantined_prices",
    )


def best_price_per_card_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priced listing for each card in each mapped set."""
    return prices.best_per_card_set(inputs.clean(spark, data_dir))


def best_price_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's highest-priced listing across mapped sets, used as the fallback for unmatched reprints."""
    return prices.best_per_card(inputs.clean(spark, data_dir))


def export_best_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the best prices to CSV in descending price order, each with its global rank."""
    ranked_prices = prices.build_price_list(best_price_per_card_set(spark, data_dir))
    export_csv(
        ranked_prices.orderBy("list_position"),
        output or new_temp_path(spark, "export"),
        "best_prices",
    )
    return ranked_prices


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join links, sets and cards into one table of printings."""
    return inputs.catalog(spark, data_dir).printings()


def fuzzy_match_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmapped slug to the most similar catalog set name."""
    return matching.guess_sets(
        inputs.clean(spark, data_dir),
        read_table(spark, data_dir, "card_sets"),
        inputs.SETTINGS,
    )


def price_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Price every printing by exact, fuzzy-set or name-only match, and label the top quintile.

    The catalog is written with a report of the priced row count, positive label count and tier threshold.
    """
    priced_catalog = inputs.priced_catalog(spark, data_dir)
    with OutputFolder(spark, output or new_temp_path(spark, "export")).run() as folder:
        folder.write("priced_catalog", priced_catalog.full())
        folder.write_document("report.json", priced_catalog.cut.asDict())
    return folder.read("priced_catalog").select(*reconcile.PRICED_COLUMNS)


def price_catalog_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the catalog using the legacy rules, for comparison with legacy outputs."""
    settings = replace(inputs.SETTINGS, legacy=True)
    result = reconcile.price_catalog(
        inputs.clean(spark, data_dir), inputs.catalog(spark, data_dir), settings
    )
    return result.printings.select(
        "link_id", "name", "set_name", "price_market", "match_level", "price_tier"
    )


def legacy_price_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the printings that the legacy rules duplicate or price differently, for review before migrating."""
    pricing_args = (
        matching.deduplicate_listings(inputs.clean(spark, data_dir)),
        inputs.catalog(spark, data_dir),
        inputs.SETTINGS,
    )
    return audits.compare_with_legacy(
        matching.price_printings(*pricing_args),
        matching.price_printings_legacy(*pricing_args),
    )


def price_catalog_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and label printings using exact matches only, with no fallback prices."""
    printings = (
        inputs.catalog(spark, data_dir)
        .printings()
        .select("link_id", "name", "set_name")
    )
    matched_df = materialize(
        matching.join_exact_prices(printings, best_price_per_card_set(spark, data_dir))
    )
    return matched_df.withColumn(
        "price_tier", tiers.tier_at_threshold(tiers.tier_cut(matched_df).threshold)
    )


def export_labelled_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled, priced printings to CSV with a reduced set of columns, and read them back."""
    labelled_df = inputs.priced_catalog(spark, data_dir).labelled()
    return read_csv(
        spark,
        export_csv(labelled_df, output or new_temp_path(spark, "export"), "labelled"),
        labelled_df.schema,
    )


def suggest_card_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching card for each misspelt listing name from the printings in the same set."""
    printings = inputs.catalog(spark, data_dir).printings()
    return matching.suggest_cards(best_price_per_card_set(spark, data_dir), printings)


def match_unknown_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unknown listing name against all catalog cards, including listings in unmapped sets."""
    return matching.match_unknown_names(
        inputs.clean(spark, data_dir), read_table(spark, data_dir, "cards")
    )


def replace_set_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Load the current prices table in two batches, each overwriting only the sets scanned in that batch."""
    listings = read_table(spark, data_dir, "price_listings")
    store = CurrentPrices(spark, output or new_temp_path(spark, "current-prices"))
    store.load(listings.filter(F.col("scanned_at") < cutover))
    store.load(listings.filter(F.col("scanned_at") >= cutover))
    return store.table.read()


def refresh_priced_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Store the catalog as priced before ``cutover``, apply later listings incrementally, and return the changes."""
    clean_listings = inputs.clean(spark, data_dir)
    folder = output or new_temp_path(spark, "priced-catalog")
    store = StoredCatalog(inputs.catalog(spark, data_dir), folder, inputs.SETTINGS)
    store.refresh(clean_listings.filter(F.col("scanned_at") < cutover))
    return store.refresh(clean_listings.filter(F.col("scanned_at") >= cutover))


def _create_catalog_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> CatalogStore:
    listings = read_table(spark, data_dir, "price_listings")
    folder = output or new_temp_path(spark, "catalog-store")
    rules = inputs.rules(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return CatalogStore.create(listings, rules, catalog, inputs.SETTINGS, folder)


def refresh_catalog_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the priced catalog, apply the card, set and link change logs, and return the action taken on each link."""
    return _create_catalog_store(spark, data_dir, output).apply(
        inputs.catalog_changes(spark, data_dir)
    )


def refresh_slug_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the priced catalog, apply the slug rule change log, and report which links were repriced."""
    return _create_catalog_store(spark, data_dir, output).apply_rules(
        read_table(spark, data_dir, "rule_changes")
    )


def backfill_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill every printing's month-end price and tier, which rescans otherwise overwrite."""
    history = PriceHistory(spark, output or new_temp_path(spark, "price-history"))
    listings = read_table(spark, data_dir, "price_listings")
    history.backfill(
        listings,
        inputs.rules(spark, data_dir),
        inputs.catalog(spark, data_dir),
        inputs.SETTINGS,
    )
    return history.table.read()


def upsert_slug_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the slug rules and upsert the fuzzy set matches, marking their origin as fuzzy."""
    store = SlugRules(spark, output or new_temp_path(spark, "slug-rules"))
    store.put(inputs.rules(spark, data_dir))
    store.merge_guesses(fuzzy_match_sets(spark, data_dir))
    return store.table.read()


def name_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised name keys shared by multiple spellings."""
    return audits.find_key_collisions(
        read_table(spark, data_dir, "price_listings"),
        read_table(spark, data_dir, "cards"),
    )


def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations in the catalog and the slug rules."""
    return audits.audit_catalog_integrity(
        inputs.catalog(spark, data_dir), inputs.rules(spark, data_dir)
    )


def match_coverage_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each set's printings by match stage, to help decide which sets to scan or map next."""
    result = inputs.priced_catalog(spark, data_dir)
    return audits.coverage_by_set(result.printings, result.catalog.sets)


def unmatched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced listing names that match no printing, such as sealed products and typos."""
    catalog = inputs.catalog(spark, data_dir)
    return audits.find_unmatched_names(
        inputs.clean(spark, data_dir), catalog.cards, catalog.links
    )


def cascade_tier_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how fuzzy set matches and name-only fallback prices affect the tier threshold and labels."""
    return audits.compare_tiers_by_policy(
        inputs.priced_catalog(spark, data_dir).printings
    )
