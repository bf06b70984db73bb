"""Clean listings and aggregate them into best prices."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.numbers import is_number, to_number
from pricelens.functions.text import name_key
from pricelens.operators.joins import lookup
from pricelens.operators.ordering import add_row_numbers
from pricelens.sources.tables import SCHEMAS, create_small_table

# Price ties are broken by these columns, ascending with nulls last.
TIE_BREAKERS = ("set_name", "name", "rarity", "variant", "condition")
RANKED_LISTING_TYPE = f"struct<minus_price: double, {', '.join(f'no_{c}: boolean, {c}: string' for c in TIE_BREAKERS)}>"

CLEAN_COLUMNS = (
    "set_slug",
    "name",
    "variant",
    "condition",
    "rarity",
    "price_market",
    "set_name",
)
CARD_SET_KEY = ["name_key", "set_key"]
BEST_COLUMNS = ("name", "set_name", "price_market", "rarity", "variant", "condition")
BEST_SCHEMA = (
    "name_key string, set_key string, name string, set_name string, price_market double, rarity string, "
    "variant string, condition string"
)


def slug_rules(
    spark: SparkSession,
    set_names: Mapping[str, str],
    denied_slugs: Collection[str] = (),
) -> DataFrame:
    """Build the rules table from a mapping of slugs to catalog set names and a deny list."""
    rows = [
        (slug, set_names.get(slug), slug in denied_slugs)
        for slug in sorted({*set_names, *denied_slugs})
    ]
    return create_small_table(spark, SCHEMAS["slug_rules"], rows)


def apply_rules(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each slug's ``set_name`` (null if unmapped) and ``denied`` flag."""
    joined_df = lookup(
        listings, rules.select("set_slug", "set_name", "denied"), ["set_slug"]
    )
    return joined_df.withColumn("denied", F.expr("coalesce(denied, false)"))


def filter_clean_listings(listings_with_rules: DataFrame) -> DataFrame:
    """Keep non-denied listings with a valid price, cast to ``price_market``. Rules must already be applied."""
    price = F.col("price").cast("string")
    valid_df = listings_with_rules.filter(is_number(price) & ~F.col("denied"))
    return valid_df.withColumn("price_market", price.try_cast("double")).drop(
        "price", "denied"
    )


def clean_listings(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return listings with a valid price and a non-denied slug, adding ``price_market`` and ``set_name``."""
    return filter_clean_listings(apply_rules(listings, rules))


def with_drop_reasons(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``reason`` each listing is dropped during cleaning, or null if it is kept."""
    price = F.col("price").cast("string")
    reason = (
        F.when(F.col("denied"), "denied_set")
        .when(price.isNull() | (F.trim(price) == ""), "missing_price")
        .when(~is_number(price), "bad_price")
    )
    return apply_rules(listings, rules).select(
        *listings.columns, reason.alias("reason")
    )


def get_dropped_listings(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the listings dropped during cleaning, each with its ``reason``."""
    return with_drop_reasons(listings, rules).filter("reason IS NOT NULL")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def summarize_daily_intake(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count denied, unusable and clean listings and find the highest clean price per UTC day and slug."""
    return (
        with_drop_reasons(listings, rules)
        .groupBy(utc_date("scanned_at").alias("scan_date"), "set_slug")
        .agg(
            F.expr("count(*) AS n_listings"),
            F.expr("count_if(reason = 'denied_set') AS n_denied"),
            F.expr("count_if(reason != 'denied_set') AS n_unusable"),
            F.expr("count_if(reason IS NULL) AS n_clean"),
            F.expr(
                "max(if(reason IS NULL, try_cast(price AS double), NULL)) AS max_price"
            ),
        )
    )


def get_max_prices(listings: DataFrame) -> DataFrame:
    """Return the highest valid price per slug and exact name, without applying rules."""
    non_null_df = listings.filter("set_slug IS NOT NULL AND name IS NOT NULL")
    max_prices = non_null_df.groupBy("set_slug", "name").agg(
        F.max(to_number(F.col("price"))).alias("price_market")
    )
    return max_prices.filter("price_market IS NOT NULL")


def with_join_keys(df: DataFrame) -> DataFrame:
    """Add the ``name_key`` and ``set_key`` join keys used to match listings to printings."""
    return df.withColumns(
        {"name_key": name_key("name"), "set_key": name_key("set_name")}
    )


def ranked_listing_struct(tie_breakers: Sequence[str] = TIE_BREAKERS) -> Column:
    """Pack a clean listing into a struct that sorts by descending price, then by the tie-breakers.

    Aggregating it with ``min`` selects a whole listing and never mixes fields from different rows. Partial
    aggregation runs before the shuffle, so even a card with a third of all listings causes no skew.
    """
    tie_breaker_sql = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in tie_breakers
    )
    return F.expr(f"struct(-price_market AS minus_price, {tie_breaker_sql})")


def unpack_ranked_listing(
    struct_col: str, columns: Sequence[str] = BEST_COLUMNS
) -> list[str]:
    """Return SQL expressions that unpack the ranked listing in ``struct_col`` into listing columns."""
    return [
        (
            f"-{struct_col}.minus_price AS {c}"
            if c == "price_market"
            else f"{struct_col}.{c} AS {c}"
        )
        for c in columns
    ]


def select_best_listings(
    clean_df: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the best listing in each group, along with any aggregates in ``extra_aggs``."""
    agg_exprs = (expr.alias(name) for name, expr in extra_aggs.items())
    tie_breakers = [column for column in TIE_BREAKERS if column not in keys]
    best_df = clean_df.groupBy(*keys).agg(
        F.min(ranked_listing_struct(tie_breakers)).alias("offer"), *agg_exprs
    )
    return best_df.selectExpr(
        *keys,
        *unpack_ranked_listing("offer", [c for c in BEST_COLUMNS if c not in keys]),
        *extra_aggs,
    )


def best_per_spelling(clean_df: DataFrame) -> DataFrame:
    """Return the best listing per slug and raw name, with its join keys.

    All downstream selections can be made from these rows, so join keys are computed once per spelling
    rather than once per listing.
    """
    group_cols = ["name", "set_slug", "set_name"]
    # Spark uses sort-based aggregation here; a leading hash avoids comparing names with common prefixes.
    hashed_df = clean_df.withColumn("_spelling", F.xxhash64(*group_cols))
    return with_join_keys(
        select_best_listings(hashed_df, ["_spelling", *group_cols]).drop("_spelling")
    )


def best_raw_listings(listings: DataFrame) -> DataFrame:
    """Return the best listing with a valid price per slug and raw name, before any rules are applied."""
    valid_df = filter_clean_listings(
        listings.withColumns(
            {"denied": F.lit(False), "set_name": F.lit(None).cast("string")}
        )
    )
    return best_per_spelling(valid_df).drop("set_name", "set_key")


def apply_rules_to_best_listings(
    best_listings: DataFrame, rules: DataFrame
) -> DataFrame:
    """Apply ``rules`` to ``best_raw_listings`` output. Equivalent to ``best_per_spelling`` on the cleaned listings.

    A rule applies equally to all listings of a slug, so it can't change which one is best for a spelling.
    """
    return (
        apply_rules(best_listings, rules)
        .filter("NOT denied")
        .drop("denied")
        .withColumn("set_key", name_key("set_name"))
    )


def best_per_card_set(clean_df: DataFrame) -> DataFrame:
    """Return the best listing per card and mapped set. Spellings with the same key count as one card."""
    return select_best_listings(
        best_per_spelling(clean_df.filter("set_name IS NOT NULL")), CARD_SET_KEY
    )


def best_per_card(clean_df: DataFrame) -> DataFrame:
    """Return the best listing for each named card across all mapped sets."""
    return select_best_listings(
        best_per_spelling(clean_df.filter("set_name IS NOT NULL AND name IS NOT NULL")),
        ["name_key"],
    )


def price_desc_order() -> list[Column]:
    """Return the price list sort order: price descending, then set name and card name."""
    return [
        F.desc("price_market"),
        F.asc_nulls_last("set_name"),
        F.asc_nulls_last("name"),
    ]


def build_price_list(best_prices: DataFrame) -> DataFrame:
    """Return best prices with their global ``list_position``, ranked by descending price."""
    columns = ["set_name", "name", "price_market", "rarity", "variant", "condition"]
    return add_row_numbers(
        best_prices.select(*columns), price_desc_order(), "list_position"
    ).select("list_position", *columns)
