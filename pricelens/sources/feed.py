"""Parse the price feed's JSON responses into DataFrames using explicit schemas."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.columns import with_column_evaluated_once
from pricelens.workspace import materialize

# Element schemas for a response's "data" array. Missing, null and extra fields are all accepted.
SET_SCHEMA = "struct<id: string, name: string>"
VARIANT_SCHEMA = "struct<price: double, printing: string, condition: string>"
CARD_SCHEMA = f"struct<name: string, rarity: string, variants: array<{VARIANT_SCHEMA}>>"

STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
SENTINEL_FIELD = "_pricelens_seal"
FIRST_ERROR_STATUS = 400
PAGE_KEY = ["scan_id", "set_slug", "page_offset"]


def _parse_with_sentinels(element_schema: str) -> str:
    """Return SQL that parses the body as an array element between two sentinels containing its hash.

    On its own, ``from_json`` accepts ``null`` and ignores trailing text. A body can't forge its own hash, so the
    array has exactly one value between the two sentinels only if the entire body is a single JSON value.
    """
    schema = f"answers array<struct<data: array<{element_schema}>, {SENTINEL_FIELD}: bigint>>, corrupt string"
    sentinel = f"""'{{"{SENTINEL_FIELD}":' || xxhash64(body) || '}}'"""
    wrapped_body = f"""'{{"answers":[' || {sentinel} || ',' || body || ',' || {sentinel} || ']}}'"""
    return f"from_json({wrapped_body}, '{schema}', {STRICT_JSON})"


def _has_mistyped_text(element_schema: str, string_fields_sql: str) -> str:
    """Return SQL that detects numbers, arrays or objects in string fields, which ``from_json`` coerces to strings.

    A regex prefilter rules out nearly every body; only those that match are parsed again to check the types.
    """
    key_pattern = "|".join(re.findall(r"(\w+): string", element_schema))
    values = f"flatten(transform(get({_parse_with_sentinels(element_schema.replace('string', 'variant'))}.answers, 1).data, {string_fields_sql}))"
    has_type_mismatch = (
        f"exists({values}, value -> schema_of_variant(value) NOT IN ('STRING', 'VOID'))"
    )
    return rf"""if(body RLIKE r'"(?:{key_pattern})"\s*+:\s*+[^"n]', {has_type_mismatch}, false)"""


def _parse(
    responses: DataFrame, element_schema: str, string_fields_sql: str
) -> DataFrame:
    """Add each response's parsed ``data`` array and a ``fault`` column with its validation error, if any."""
    sentinels_match = " AND ".join(
        f"get(parsed.answers, {index}).{SENTINEL_FIELD} <=> xxhash64(body)"
        for index in (0, 2)
    )
    fault = f"""CASE WHEN status >= {FIRST_ERROR_STATUS} THEN 'error_status'
                     WHEN body IS NULL THEN 'no_body'
                     WHEN parsed.corrupt IS NOT NULL OR NOT ({sentinels_match}) OR get(parsed.answers, 1) IS NULL
                          OR {_has_mistyped_text(element_schema, string_fields_sql)} THEN 'malformed_body' END AS fault"""
    parsed = with_column_evaluated_once(
        responses, "parsed", F.expr(_parse_with_sentinels(element_schema))
    )
    return parsed.selectExpr(
        *responses.columns, "get(parsed.answers, 1).data AS data", fault
    )


def parse_set_lists(responses: DataFrame) -> DataFrame:
    """Parse set-list responses, adding ``data`` and ``fault``. A response without a ``data`` array is invalid."""
    parsed = _parse(responses, SET_SCHEMA, "entry -> array(entry.id, entry.name)")
    return parsed.withColumn(
        "fault", F.expr("coalesce(fault, if(data IS NULL, 'no_data', NULL))")
    )


def explode_set_lists(responses: DataFrame) -> DataFrame:
    """Explode valid set-list responses into one row per set, with its index in the list."""
    entries = F.posexplode(F.expr("if(fault IS NULL, data, NULL)")).alias(
        "entry_index", "entry"
    )
    return (
        parse_set_lists(responses)
        .select("listing_id", "game", entries)
        .selectExpr(
            "listing_id",
            "entry_index",
            "game",
            "entry.id AS set_slug",
            "entry.name AS set_name",
        )
    )


def unusable_set_lists(responses: DataFrame) -> DataFrame:
    """Return the invalid set-list responses with their ``fault``."""
    return (
        parse_set_lists(responses)
        .filter("fault IS NOT NULL")
        .select("listing_id", "game", "status", "fault")
    )


def parse_card_pages(pages: DataFrame) -> DataFrame:
    """Parse card pages, adding ``fault``, ``cards`` and ``n_cards``.

    A valid page has a null ``fault``, and a name and a variants array for every card. ``n_cards`` is 0 for the
    empty page that ends a scan and null for an invalid page.
    """
    string_fields_sql = "c -> array(c.name, c.rarity) || coalesce(c.variants.printing || c.variants.condition, array())"
    has_incomplete_card = (
        "exists(data, card -> card.name IS NULL OR card.variants IS NULL)"
    )
    fault = F.expr(
        f"coalesce(fault, if({has_incomplete_card}, 'incomplete_card', NULL))"
    )
    return with_column_evaluated_once(
        _parse(pages, CARD_SCHEMA, string_fields_sql), "_fault", fault
    ).selectExpr(
        *pages.columns,
        "_fault AS fault",
        "if(_fault IS NULL, data, NULL) AS cards",
        "if(_fault IS NULL, coalesce(array_size(data), 0), NULL) AS n_cards",
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``PAGE_KEY``. A scan has one response per offset, so duplicates are identical."""
    return pages.dropDuplicates(PAGE_KEY)


def explode_page_cards(parsed_pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode valid pages into one row per card, with its position, ``name``, ``rarity`` and ``variants``."""
    cards = parsed_pages.select(
        *PAGE_KEY,
        *passthrough_columns,
        F.posexplode("cards").alias("card_index", "card"),
    )
    return cards.select(*PAGE_KEY, *passthrough_columns, "card_index", "card.*")


def parse_and_materialize_pages(pages: DataFrame) -> DataFrame:
    """Materialize the result of ``parse_card_pages`` for reuse. Only invalid pages keep their ``body``."""
    return materialize(
        parse_card_pages(pages).withColumn(
            "body", F.expr("if(fault IS NULL, NULL, body)")
        )
    )


def filter_invalid_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return invalid pages with their original columns and ``fault``, for quarantine."""
    return parsed_pages.filter("fault IS NOT NULL").drop("cards", "n_cards")
