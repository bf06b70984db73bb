"""A persisted priced catalog that applies card, set, link and slug rule changes without rereading the listings."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import prices
from pricelens.operators.catalog import Catalog, CatalogChanges, apply_changes
from pricelens.plans.reconcile import PRICED_COLUMNS, price_catalog_from_spellings
from pricelens.settings import PricingSettings
from pricelens.sources.outputs import OutputFolder, DoubleBufferedState
from pricelens.workspace import run_concurrently, materialize


class CatalogStore:
    """Stores the priced printings with all card columns, plus the inputs needed to reprice them.

    The inputs are the slug rules, all cards and sets (including unlinked ones), and the best listing per spelling and
    slug (including unmatched and denied ones). Every update is atomic and recomputes the inferred sets and the
    tiers.
    """

    def __init__(self, store_folder: OutputFolder):
        self.settings = PricingSettings(**store_folder.read_document("settings.json"))
        self.offers = store_folder.read("offers")
        self.state = DoubleBufferedState(
            store_folder.spark, f"{store_folder.path}/state"
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "CatalogStore":
        """Open the existing store in ``folder``."""
        return cls(DoubleBufferedState(spark, folder).current())

    @classmethod
    def create(
        cls,
        listings: DataFrame,
        rules: DataFrame,
        catalog: Catalog,
        settings: PricingSettings,
        folder: str,
    ) -> "CatalogStore":
        """Price a catalog from raw listings, replacing any existing store in ``folder``. The listings are read once."""
        if settings.legacy:
            raise ValueError(
                "A catalog priced by the legacy rules can repeat a link, and so can't be kept up to date."
            )
        with DoubleBufferedState(
            listings.sparkSession, folder
        ).publish() as store_folder:
            store_folder.write("offers", prices.best_raw_listings(listings))
            store_folder.write_document("settings.json", asdict(settings))
            store = cls(store_folder)
            store._price(catalog, rules.select("set_slug", "set_name", "denied"))
        return store

    def read(self, table: str = "printings") -> DataFrame:
        """Read ``printings``, ``cards``, ``sets`` or ``rules``. The result stays valid across one update, not two."""
        return self.state.current().read(table)

    def catalog(self) -> Catalog:
        """Return the current catalog."""
        links = self.read().selectExpr("link_id AS id", "card_id", "set_id")
        return Catalog(self.read("cards"), self.read("sets"), links)

    def apply(self, changes: CatalogChanges) -> DataFrame:
        """Apply changes to cards, sets and links.

        Returns the priced columns of every link in the old or new state, read back from the store, with an
        ``action``: ``inserted``, ``removed``, ``updated`` if any of those columns changed, or ``kept``.
        """
        return self._update(
            Catalog(*map(materialize, changes.applied_to(self.catalog()))),
            self.read("rules"),
        )

    def apply_rules(self, changes: DataFrame) -> DataFrame:
        """Apply a change log of ``change_id``, ``set_slug``, ``removed`` and the new rule.

        Returns the same diff as ``apply``.
        """
        return self._update(
            self.catalog(),
            materialize(apply_changes(self.read("rules"), changes, "set_slug")),
        )

    def _update(self, catalog: Catalog, rules: DataFrame) -> DataFrame:
        before = self.read().select(
            "link_id", F.struct(*PRICED_COLUMNS).alias("before")
        )
        self._price(catalog, rules)
        after = self.read().select(
            *PRICED_COLUMNS, F.struct(*PRICED_COLUMNS).alias("after")
        )
        action_sql = """CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'removed'
                         WHEN before = after THEN 'kept' ELSE 'updated' END AS action"""
        return materialize(
            before.join(after, "link_id", "full").selectExpr(
                *PRICED_COLUMNS, action_sql
            )
        )

    def _price(self, catalog: Catalog, rules: DataFrame) -> None:
        priced = price_catalog_from_spellings(
            materialize(prices.apply_rules_to_best_listings(self.offers, rules)),
            catalog,
            self.settings,
        )
        tables = {
            "printings": priced.full(),
            "cards": catalog.cards,
            "sets": catalog.sets,
            "rules": rules,
        }
        with self.state.publish() as state:
            run_concurrently(
                state.spark,
                *(partial(state.write, name, rows) for name, rows in tables.items()),
            )
