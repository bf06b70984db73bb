"""Streaming jobs over price listings and price dump files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import prices
from pricelens.operators.catalog import Catalog
from pricelens.operators.joins import lookup
from pricelens.operators.ordering import top_per_group
from pricelens.operators.scans import TOP_CARDS
from pricelens.plans.upkeep import StoredCatalog
from pricelens.settings import PricingSettings
from pricelens.sources.folders import load_large_files, read_overlooked, watch_folder
from pricelens.sources.overlooked import read_skipped_files
from pricelens.sources.partitioned import NUM_BUCKETS, PartitionedTable
from pricelens.sources.price_files import (
    DUMP_SUFFIX,
    LARGE_FILE_BYTES,
    PriceFiles,
    choose_dumps,
)
from pricelens.streaming.job import StreamJob
from pricelens.workspace import limit_listing_parallelism, materialize


class PriceFileStream(StreamJob):
    """Appends the cleaned listings from each incoming dump and records which dumps were skipped."""

    SCHEMA = (
        "file_name string, set_slug string, name string, variant string, condition string, rarity string, "
        "price_market double, set_name string"
    )

    def __init__(self, rules: DataFrame, folder: str):
        super().__init__(folder)
        self.rules = rules
        make_batch_table = partial(
            PartitionedTable, rules.sparkSession, folder, column="batch"
        )
        self.table = make_batch_table("clean_prices", self.SCHEMA)
        self.skipped = make_batch_table(
            "skipped_files", "file_name string, missing string"
        )
        self._swept = make_batch_table("overlooked_files", "file_name string")

    def transform(self, stream: DataFrame) -> DataFrame:
        return choose_dumps(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        files = PriceFiles(load_large_files(batch))
        self.skipped.put(batch_id, files.skipped())
        self.table.put(batch_id, prices.clean_listings(files.listings(), self.rules))

    def watch(
        self,
        dumps_dir: str,
        interval_seconds: int | None = None,
        large_file_bytes: int = LARGE_FILE_BYTES,
    ) -> DataFrame:
        """Ingest new dumps from a folder once, or poll every ``interval_seconds`` if it is set."""
        trigger = (
            {"processingTime": f"{interval_seconds} seconds"}
            if interval_seconds
            else {}
        )
        self.take_overlooked(dumps_dir)
        with limit_listing_parallelism(self.table.spark):
            query = self.start(
                watch_folder(
                    self.table.spark, dumps_dir, large_file_bytes=large_file_bytes
                ),
                **trigger,
            )
            while query.awaitTermination(interval_seconds) is False:
                self.take_overlooked(dumps_dir)
        return self.result()

    def take_overlooked(self, dumps_dir: str) -> None:
        """Ingest new dumps that the file stream source ignores, as a batch with a negative ID.

        Their file names are recorded last, so a restart after a failure rewrites the same batch.
        """
        ignored_files = read_skipped_files(
            self.table.spark, dumps_dir, DUMP_SUFFIX, max_bytes=0
        )
        new_files = materialize(
            ignored_files.join(self._swept.read(), "file_name", "left_anti")
        )
        batch_id = self._swept.next_number()
        if not new_files.isEmpty():
            self.store(read_overlooked(new_files), -batch_id)
            self._swept.put(batch_id, new_files)


class BestPriceStream(StreamJob):
    """Maintains the best listing and the listing count for each card in each mapped set."""

    output_mode = "update"

    def __init__(self, rules: DataFrame, folder: str, buckets: int = NUM_BUCKETS):
        super().__init__(folder)
        self.rules = rules
        schema = f"{prices.BEST_SCHEMA}, n_listings bigint"
        self.table = PartitionedTable.bucketed(
            rules.sparkSession, folder, "best_prices", schema, "set_key", buckets
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        mapped_listings = prices.with_join_keys(
            prices.clean_listings(stream, self.rules).filter("set_name IS NOT NULL")
        )
        return prices.select_best_listings(
            mapped_listings, prices.CARD_SET_KEY, n_listings=F.count("*")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, prices.CARD_SET_KEY)


class DailyIntakeStream(StreamJob):
    """Maintains denied, unusable and clean listing counts per day and slug. Late rows update their scan date's counts."""

    output_mode = "update"
    SCHEMA = (
        "scan_date date, set_slug string, n_listings bigint, n_denied bigint, n_unusable bigint, n_clean bigint, "
        "max_price double"
    )

    def __init__(self, rules: DataFrame, folder: str):
        super().__init__(folder)
        self.rules = rules
        week = F.trunc("scan_date", "week")
        self.table = PartitionedTable(
            rules.sparkSession, folder, "daily_intake", self.SCHEMA, "week", week
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return prices.summarize_daily_intake(stream, self.rules)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, ["scan_date", "set_slug"])


class TopCardStream(StreamJob):
    """Maintains the top N card names by price for each slug.

    A card's maximum price never decreases, so a card outside the top N can re-enter only through a new
    listing. The stored ranking is therefore the only state required.
    """

    SCHEMA = "set_slug string, card_rank int, name string, price_market double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: int = TOP_CARDS,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(folder)
        self.limit = limit
        self.table = PartitionedTable.bucketed(
            spark, folder, "top_cards", self.SCHEMA, "set_slug", buckets
        )

    def _board(self, max_prices: DataFrame) -> DataFrame:
        return top_per_group(
            max_prices,
            ["set_slug"],
            [F.desc("price_market"), "name"],
            self.limit,
            "card_rank",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_top_cards = materialize(self._board(prices.get_max_prices(batch)))
        affected_slugs = batch_top_cards.filter("card_rank = 1")
        stored_top_cards = lookup(
            self.table.read_beside(affected_slugs),
            affected_slugs,
            ["set_slug"],
            "left_semi",
        )
        grouped = batch_top_cards.unionByName(stored_top_cards).groupBy(
            "set_slug", "name"
        )
        self.table.upsert(
            self._board(grouped.agg(F.max("price_market").alias("price_market"))),
            ["set_slug"],
        )


class PricedCatalogStream(StreamJob):
    """Maintains the best price match so far for each printing. A closer match replaces a fallback price."""

    def __init__(
        self,
        rules: DataFrame,
        catalog: Catalog,
        folder: str,
        settings: PricingSettings = PricingSettings(),
    ):
        super().__init__(folder)
        self.rules = rules
        self.catalog = StoredCatalog(catalog, folder, settings)
        self.table = self.catalog.table

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.catalog.update_prices(prices.clean_listings(batch, self.rules))

    def result(self) -> DataFrame:
        return self.catalog.read().drop("price_tier")
