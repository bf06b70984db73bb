"""Build a priced and labelled catalog from listings or price dumps."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import prices
from pricelens.operators.catalog import Catalog, CardTransform
from pricelens.operators.columns import select_available
from pricelens.operators.matching import (
    PAYLOAD_COLUMNS,
    deduplicate_listings,
    price_printings,
    price_printings_legacy,
)
from pricelens.operators.tiers import filter_priced, tier_at_threshold, tier_cut
from pricelens.settings import PricingSettings
from pricelens.sources.documents import exists
from pricelens.sources.folders import read_folder
from pricelens.sources.outputs import OutputFolder
from pricelens.sources.price_files import Aliases, NoUsableFilesError, PriceFiles
from pricelens.sources.snapshots import SnapshotFolder, snapshot_files
from pricelens.workspace import run_concurrently, materialize, lower_file_open_cost

log = logging.getLogger(__name__)

TABLES = ("clean_prices", "best_prices", "priced_catalog", "labelled")
PRICED_COLUMNS = (
    "link_id",
    "card_id",
    "name",
    "set_name",
    *PAYLOAD_COLUMNS,
    "match_stage",
    "match_level",
    "price_tier",
)
# Columns of the narrow modelling table, in output order.
LABELLED_COLUMNS = (
    "link_id",
    "name",
    "set_name",
    "description",
    "frame_type",
    "attribute",
    "race",
    "archetype",
    "atk",
    "def",
    "level",
    "linkval",
    "price_market",
    "price_tier",
)
SUMMARY_SCHEMA = (
    "n_files bigint, n_skipped bigint, n_read bigint, n_clean bigint, n_best bigint, n_catalog bigint, "
    "n_priced bigint, n_positive bigint, threshold double"
)


class PricedCatalog(NamedTuple):
    """Every printing's price and tier, the tier threshold and counts (``cut``), and the deduplicated source listings.

    The name is the only card column in ``printings``, which keeps rules text out of the matching joins.
    """

    catalog: Catalog
    spellings: DataFrame
    printings: DataFrame
    cut: Row

    def full(self, card_transform: CardTransform | None = None) -> DataFrame:
        """Return the priced printings with all card columns, or with the columns produced by ``card_transform``."""
        return self.catalog.with_card_columns(self.printings, card_transform)

    def labelled(self) -> DataFrame:
        """Return the narrow modelling table of printings that have a price."""
        return select_available(filter_priced(self.full()), LABELLED_COLUMNS)

    def best_prices(self, by_spelling: bool = False) -> DataFrame:
        """Return the best listing per card (or per raw spelling, if ``by_spelling``) in each mapped set."""
        keys = (
            [*prices.CARD_SET_KEY, "name", "set_name"]
            if by_spelling
            else prices.CARD_SET_KEY
        )
        return prices.select_best_listings(
            self.spellings.filter("set_name IS NOT NULL"), keys
        )


def price_catalog(
    listings: DataFrame, catalog: Catalog, settings: PricingSettings = PricingSettings()
) -> PricedCatalog:
    """Match clean listings to the catalog and label the top tier. The listings are read exactly once."""
    return price_catalog_from_spellings(
        deduplicate_listings(listings), catalog, settings
    )


def price_catalog_from_spellings(
    spellings: DataFrame, catalog: Catalog, settings: PricingSettings
) -> PricedCatalog:
    """Price the catalog as ``price_catalog`` does, from listings that are already deduplicated."""
    match_fn = price_printings_legacy if settings.legacy else price_printings
    printings = materialize(match_fn(spellings, catalog.names_only(), settings))
    tier_stats = tier_cut(printings, settings.top_fraction)
    log.info(
        "Priced %d printings; %d are top tier, from %s up",
        tier_stats.n_priced,
        tier_stats.n_positive,
        tier_stats.threshold,
    )
    return PricedCatalog(
        catalog,
        spellings,
        printings.withColumn("price_tier", tier_at_threshold(tier_stats.threshold)),
        tier_stats,
    )


class ReconciliationSummary(NamedTuple):
    """A run's file and row counts, and the lowest top-tier price."""

    n_files: int
    n_skipped: int
    n_read: int
    n_clean: int
    n_best: int
    n_catalog: int
    n_priced: int
    n_positive: int
    threshold: float | None


class Reconciliation(OutputFolder):
    """A reconciliation's output folder, containing the ``TABLES``, ``skipped_files`` and ``summary.json``."""

    def summary(self) -> ReconciliationSummary:
        """Return the latest run's counts and threshold."""
        return ReconciliationSummary(**self.read_document("summary.json"))


def _counted(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that gets its row count after a write, without a second pass."""
    observation = Observation()
    return (
        rows.observe(observation, F.count("*").alias("n")),
        lambda: observation.get["n"],
    )


def _write_table(
    folder: OutputFolder, file_format: str, name: str, rows: DataFrame
) -> int:
    observed, get_count = _counted(rows)
    folder.write(name, observed, file_format)
    return get_count()


def reconcile(
    files: DataFrame,
    rules: DataFrame,
    catalog: Catalog,
    output: str,
    settings: PricingSettings = PricingSettings(),
    *,
    aliases: Aliases | None = None,
    file_format: str = "csv",
    number: int | None = None,
    require_files: bool = True,
) -> Reconciliation:
    """Reconcile price files with the catalog, overwriting the previous run's outputs at ``<output>/<table>``.

    Files missing a required column are skipped and reported. If no file is usable, the run fails unless
    ``require_files`` is false. Nothing is written until the catalog is priced, and if writing is interrupted, no
    output is marked as finished.
    """
    spark = files.sparkSession
    with lower_file_open_cost(spark):
        price_files = PriceFiles(files, aliases)
        if require_files:
            price_files.require_usable()
        mapped_listings, get_read_count = _counted(
            prices.apply_rules(price_files.listings(), rules)
        )
        clean = materialize(
            prices.filter_clean_listings(mapped_listings).select(*prices.CLEAN_COLUMNS)
        )
    result = price_catalog(clean, catalog, settings)
    best = result.best_prices(settings.legacy).orderBy(*prices.price_desc_order())
    tables = dict(
        zip(TABLES, (clean, best, result.full(), result.labelled())),
        skipped_files=price_files.skipped(),
    )

    with Reconciliation(spark, output).run(number) as folder:
        write_tasks = (
            partial(_write_table, folder, file_format, *table)
            for table in tables.items()
        )
        n_clean, n_best, n_catalog, *_ = run_concurrently(spark, *write_tasks)
        tier_stats = result.cut.n_priced, result.cut.n_positive, result.cut.threshold
        n_read = get_read_count() if price_files.n_files else 0
        summary = ReconciliationSummary(
            price_files.n_files,
            price_files.n_skipped,
            n_read,
            n_clean,
            n_best,
            n_catalog,
            *tier_stats,
        )
        folder.write_document("summary.json", summary._asdict())
    log.info("Reconciled into %s: %s", folder.path, summary)
    return folder


def price_files_in(
    spark: SparkSession,
    dumps_path: str | None = None,
    scanner_output: str | None = None,
) -> DataFrame:
    """Return the input files for ``reconcile``: a folder's ``*_data.csv`` files, a scanner's snapshots, or both."""
    sources = [read_folder(spark, dumps_path)] if dumps_path else []
    if scanner_output:
        snapshots_path = SnapshotFolder(spark, scanner_output).path
        sources.append(
            snapshot_files(
                spark,
                snapshots_path if exists(spark, snapshots_path) else scanner_output,
            )
        )
        if sources[-1].isEmpty():
            raise NoUsableFilesError(f"There are no snapshots in {scanner_output}.")
    if not sources:
        raise NoUsableFilesError(
            "Name a folder of price dumps, a scanner's output folder, or both."
        )
    return reduce(DataFrame.unionByName, sources)
