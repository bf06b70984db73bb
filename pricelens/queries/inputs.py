"""Load the standard tables from a data directory as job inputs."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.catalog import Catalog, CatalogChanges
from pricelens.operators.prices import clean_listings
from pricelens.operators.tiers import labelled
from pricelens.plans.reconcile import PricedCatalog, price_catalog
from pricelens.plans.scanning import Feed
from pricelens.settings import PricingSettings
from pricelens.sources.price_files import choose_dumps
from pricelens.sources.tables import read_table

# In the standard tables, the slugs of the catalog's game end in this suffix.
SETTINGS = PricingSettings(game_suffix="-vorlanth")


def feed(spark: SparkSession, data_dir: str) -> Feed:
    """Load the saved set listings and card pages."""
    return Feed(
        read_table(spark, data_dir, "set_listings"),
        read_table(spark, data_dir, "card_pages"),
    )


def dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price files, keeping only the dumps."""
    return choose_dumps(read_table(spark, data_dir, "price_files"))


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the slug mapping and deny list."""
    return read_table(spark, data_dir, "slug_rules")


def catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Load the card, set and link tables."""
    return Catalog(
        *(
            read_table(spark, data_dir, name)
            for name in ("cards", "card_sets", "card_set_links")
        )
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> CatalogChanges:
    """Load the change logs for the card, set and link tables."""
    return CatalogChanges(
        *(
            read_table(spark, data_dir, f"{name}_changes")
            for name in ("card", "set", "link")
        )
    )


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the archived listings."""
    return clean_listings(
        read_table(spark, data_dir, "price_listings"), rules(spark, data_dir)
    )


def priced_catalog(spark: SparkSession, data_dir: str) -> PricedCatalog:
    """Price the catalog using the archived listings."""
    return price_catalog(clean(spark, data_dir), catalog(spark, data_dir), SETTINGS)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training export, including unpriced rows."""
    return read_table(spark, data_dir, "training_rows")


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the priced rows of the training export and label them with their price tiers."""
    return labelled(training_rows(spark, data_dir))
