"""The catalog of printings: every card in every set that it appears in."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import name_key
from pricelens.operators.joins import lookup, lookup_evenly
from pricelens.operators.ordering import add_row_numbers, top_per_group

# Columns that pricing adds. A card column with one of these names gets the suffix "_of_card".
RESERVED_COLUMNS = (
    "link_id",
    "card_id",
    "set_id",
    "set_name",
    "name_key",
    "set_key",
    "match",
    "price_market",
    "rarity",
    "variant",
    "condition",
    "match_stage",
    "match_level",
    "price_tier",
)
# A transformation of the cards table, which is cheaper to apply before the one-to-many join to printings.
CardTransform = Callable[[DataFrame], DataFrame]


class CatalogChanges(NamedTuple):
    """Change logs with ``change_id``, the changed row's id and a ``removed`` flag, followed by the full new row.

    The id columns are ``card_id``, ``set_id`` and ``link_id``. For each id, the highest ``change_id`` takes precedence.
    """

    cards: DataFrame
    sets: DataFrame
    links: DataFrame

    def applied_to(self, catalog: "Catalog") -> "Catalog":
        """Return the catalog with these changes applied."""
        logs = (
            log.withColumnRenamed(key, "id")
            for log, key in zip(self, ("card_id", "set_id", "link_id"))
        )
        return Catalog(*map(apply_changes, catalog, logs))


def apply_changes(table: DataFrame, log: DataFrame, key: str = "id") -> DataFrame:
    """Apply the latest logged change for each ``key`` to the table, as a delete or an upsert."""
    latest_changes = top_per_group(log, [key], [F.desc("change_id")], 1, "_place")
    unchanged = lookup(table, latest_changes.select(key), [key], "left_anti")
    return unchanged.unionByName(
        latest_changes.filter("NOT removed"), allowMissingColumns=True
    ).select(*table.columns)


class Catalog(NamedTuple):
    """``cards(id, name, ...)``, ``sets(id, set_name)`` and the ``links(id, card_id, set_id)`` between them."""

    cards: DataFrame
    sets: DataFrame
    links: DataFrame

    def printings(self) -> DataFrame:
        """Return one row per link with its set name and all card columns. Orphaned links are kept, with nulls.

        If the links have no ``id`` column, they are numbered in order of card and set.
        """
        return self.with_card_columns(self._with_set_names(self._numbered_links()))

    def keyed_printings(self) -> DataFrame:
        """Return the ``printings`` with ``name_key`` and ``set_key``, computed once per card and once per set."""
        links = self._with_set_names(
            self._numbered_links(), name_key("set_name").alias("set_key")
        )
        return self.with_card_columns(
            links, lambda cards: cards.withColumn("name_key", name_key("name"))
        )

    def _numbered_links(self) -> DataFrame:
        if "id" in self.links.columns:
            return self.links.selectExpr("id AS link_id", "card_id", "set_id")
        key_cols = ["card_id", "set_id"]
        return add_row_numbers(
            self.links.select(*key_cols), key_cols, "link_id"
        ).select("link_id", *key_cols)

    def _with_set_names(self, links: DataFrame, *derived_cols: Column) -> DataFrame:
        sets = self.sets.select(F.col("id").alias("set_id"), "set_name", *derived_cols)
        return lookup_evenly(links, sets, ["set_id"], self.links)

    def with_card_columns(
        self, df: DataFrame, card_transform: CardTransform | None = None
    ) -> DataFrame:
        """Join the card columns missing from ``df`` on ``card_id``, applying any ``card_transform`` to them first."""
        renames = {
            name: f"{name}_of_card"
            for name in self.cards.columns
            if name in RESERVED_COLUMNS
        }
        cards = (
            self.cards.withColumnsRenamed(renames)
            .drop(*df.columns)
            .withColumnRenamed("id", "card_id")
        )
        return lookup_evenly(
            df,
            card_transform(cards) if card_transform else cards,
            ["card_id"],
            self.links,
        )

    def names_only(self) -> "Catalog":
        """Return the catalog with only the card columns needed for matching."""
        return self._replace(cards=self.cards.select("id", "name"))

    def card_reach(self) -> DataFrame:
        """Return every card with its link count (``n_links``) and distinct set name count (``n_sets``)."""
        counts_per_card = (
            self._with_set_names(self.links)
            .groupBy(F.col("card_id").alias("id"))
            .agg(
                F.count("*").alias("n_links"),
                F.countDistinct("set_name").alias("n_sets"),
            )
        )
        return self.cards.join(counts_per_card, "id", "left").fillna(
            0, ["n_links", "n_sets"]
        )
