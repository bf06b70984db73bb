"""Schemas and Parquet readers for the standard input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CARD_COLUMNS = (
    "name string, description string, frame_type string, attribute string, race string, archetype string, "
    "type string, atk double, def double, level double, linkval double, views double, upvotes double, "
    "favorites double, comments double"
)

SCHEMAS = {
    "scan_requests": "request_id bigint, game string, set_name string",
    "set_listings": "listing_id bigint, game string, status int, body string",
    "card_pages": "scan_id bigint, set_slug string, page_offset int, fetched_at timestamp, status int, body string",
    "page_retries": (
        "scan_id bigint, set_slug string, page_offset int, attempt int, fetched_at timestamp, status int, body string"
    ),
    "price_files": "file_name string, modified_at timestamp, content string",
    "price_listings": (
        "set_slug string, name string, variant string, condition string, rarity string, price string, "
        "scanned_at timestamp"
    ),
    "slug_rules": "set_slug string, set_name string, denied boolean",
    "rule_changes": "change_id bigint, set_slug string, removed boolean, set_name string, denied boolean",
    "cards": f"id bigint, {CARD_COLUMNS}",
    "card_sets": "id bigint, set_name string",
    "card_set_links": "id bigint, card_id bigint, set_id bigint",
    "card_changes": f"change_id bigint, card_id bigint, removed boolean, {CARD_COLUMNS}",
    "set_changes": "change_id bigint, set_id bigint, removed boolean, set_name string",
    "link_changes": "change_id bigint, link_id bigint, removed boolean, card_id bigint, set_id bigint",
    "training_rows": (
        f"row_id bigint, card_id bigint, {CARD_COLUMNS}, set_name string, price_market double, rarity string, "
        "variant string, condition string, match_level string"
    ),
    "holdout_scores": "score_id bigint, model_run string, label int, prediction int, probability double",
}

# By default, a file stream ignores files a week or more older than the newest file it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Read a standard table as a file stream. ``options`` such as ``maxBytesPerTrigger`` control micro-batch size."""
    # A file stream rejects a plain path to a single file but accepts a glob that matches it.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **MAX_FILE_AGE_OPTIONS, **options
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_small_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame that has optimizer size statistics and needs no Python worker to read."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
