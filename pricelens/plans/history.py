"""Month-end price and tier history for each printing, rebuilt from archived listings."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators import matching, prices, tiers
from pricelens.operators.catalog import Catalog
from pricelens.operators.joins import broadcast_if_small, lookup
from pricelens.settings import PricingSettings
from pricelens.sources.partitioned import PartitionedTable
from pricelens.workspace import materialize


class PriceHistory:
    """The table ``<folder>/history``, with one partition per UTC month that has a scan."""

    SCHEMA = "month string, link_id bigint, price_market double, match_stage string, price_tier int, previous_price double"

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedTable(
            spark, folder, "history", self.SCHEMA, "as_of", F.col("month")
        )

    def backfill(
        self,
        listings: DataFrame,
        rules: DataFrame,
        catalog: Catalog,
        settings: PricingSettings = PricingSettings(),
        months: Collection[str] | None = None,
    ) -> None:
        """Overwrite the partitions for ``months`` (e.g. ``2025-03``; all by default), leaving the others unchanged.

        Each month uses each slug's latest scan as of month end, regardless of its age and even if cleaning drops all
        of its listings. Tier thresholds are computed per month. All months are matched in a single pass.
        """
        scans = materialize(_month_end_scans(listings))
        scan_months = sorted(
            month for (month,) in scans.select("month").distinct().collect()
        )
        target_months = [
            month for month in scan_months if months is None or month in months
        ]
        if not target_months:
            return
        required_months = F.lit(
            [
                month
                for month, next_month in zip(scan_months, [*scan_months[1:], None])
                if {month, next_month} & {*target_months}
            ]
        )
        links = prices.with_join_keys(catalog.names_only().printings())
        links = links.select(
            "link_id", *prices.CARD_SET_KEY, F.explode(required_months).alias("month")
        )
        spellings = materialize(
            _spellings_by_month(listings, rules, scans, required_months)
        )
        matched = matching.flatten_matches(
            matching.find_matches(spellings, links, catalog.sets, settings, ["month"])
        )
        priced = materialize(
            matched.select("month", "link_id", "price_market", "match_stage")
        )

        tier_stats = tiers.compute_tier_thresholds(
            priced, [settings.top_fraction], ["month"]
        )
        # There is one threshold per month, so the broadcast stays small regardless of data volume.
        thresholds = F.broadcast(tier_stats.select("month", "threshold"))
        history = lookup(priced, thresholds, ["month"]).withColumns(
            {
                "price_tier": F.expr("int(price_market >= threshold)"),
                "previous_price": F.lag("price_market").over(
                    Window.partitionBy("link_id").orderBy("month")
                ),
            }
        )
        self.table.replace(history.filter(F.col("month").isin(target_months)))


def _month_end_scans(listings: DataFrame) -> DataFrame:
    """Return the latest scan per slug and ``month``, valid ``until`` the month of the slug's next scan (exclusive)."""
    month = F.substring_index(
        prices.utc_date("scanned_at").cast("string"), "-", 2
    ).alias("month")
    by_month = listings.filter("set_slug IS NOT NULL").groupBy("set_slug", month)
    latest_scans = by_month.agg(F.max("scanned_at").alias("scanned_at"))
    return latest_scans.withColumn(
        "until", F.lead("month").over(Window.partitionBy("set_slug").orderBy("month"))
    )


def _spellings_by_month(
    listings: DataFrame, rules: DataFrame, scans: DataFrame, months: Column
) -> DataFrame:
    """Return the best listing per spelling and scan, exploded over the ``months`` in which that scan is valid."""
    scan_listings = lookup(
        listings, broadcast_if_small(scans), ["set_slug", "scanned_at"], "inner"
    )
    dedup_keys = ["name", "set_slug", "set_name", "month", "until"]
    best = prices.with_join_keys(
        prices.select_best_listings(
            prices.clean_listings(scan_listings, rules), dedup_keys
        )
    )
    valid_from = F.col("month")
    valid_to = F.col("until")
    valid_months = F.filter(
        months,
        lambda month: (valid_from <= month) & (valid_to.isNull() | (month < valid_to)),
    )
    return best.withColumn("month", F.explode(valid_months)).drop("until")
