"""Match catalog printings to prices by name and set, by name and a fuzzy-matched set, or by name alone."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import name_key, slug_to_title
from pricelens.operators.catalog import Catalog
from pricelens.operators.joins import (
    get_broadcast_threshold,
    is_broadcastable,
    lookup,
    lookup_evenly,
)
from pricelens.operators.prices import (
    CARD_SET_KEY,
    RANKED_LISTING_TYPE,
    best_per_spelling,
    ranked_listing_struct,
    unpack_ranked_listing,
    with_join_keys,
)
from pricelens.operators.similarity import (
    find_best_match_in_group,
    find_closest_by_join,
    find_closest_match,
)
from pricelens.settings import SIMILARITY_CUTOFF, PricingSettings
from pricelens.workspace import estimate_input_bytes, materialize

# Match stages from strictest to loosest. A stricter stage takes precedence even at a lower price.
EXACT, FUZZY, NAME = range(3)
# The best match sorts first, so matches from separate loads can be merged with "least".
MATCH_TYPE = f"struct<stage: int, offer: {RANKED_LISTING_TYPE}>"
PAYLOAD_COLUMNS = ("price_market", "rarity", "variant", "condition")
# The join key for a null name under the legacy rules.
LEGACY_NULL_KEY = "nan"


def guess_sets(
    clean_listings: DataFrame, sets: DataFrame, settings: PricingSettings
) -> DataFrame:
    """Fuzzy-match each unmapped slug, returning its ``probe`` title, the closest ``set_name`` and its ``score``."""
    slugs = (
        clean_listings.filter("set_name IS NULL AND set_slug IS NOT NULL")
        .select("set_slug")
        .distinct()
    )
    probes = slugs.withColumn("probe", slug_to_title("set_slug", settings.game_suffix))
    matched = find_closest_match(
        probes, sets.selectExpr("set_name AS candidate"), settings.cutoff
    )
    return matched.withColumnRenamed("candidate", "set_name")


def deduplicate_listings(clean_listings: DataFrame) -> DataFrame:
    """Keep the best listing per spelling and slug, materialized so that the listings are scanned only once."""
    return materialize(best_per_spelling(clean_listings))


def _build_match_struct(stage: int) -> Column:
    return F.struct(F.lit(stage).alias("stage"), ranked_listing_struct().alias("offer"))


def _assign_fuzzy_matched_sets(
    spellings: DataFrame, sets: DataFrame, settings: PricingSettings
) -> DataFrame:
    """Return listings of unmapped slugs with their fuzzy-matched sets, dropping those without a match."""
    set_matches = guess_sets(spellings, sets, settings).filter("set_name IS NOT NULL")
    slug_to_set = set_matches.select(
        "set_slug", "set_name", name_key("set_name").alias("set_key")
    )
    return lookup(
        spellings.filter("set_name IS NULL").drop("set_name", "set_key"),
        slug_to_set,
        ["set_slug"],
        "inner",
    )


def _join_offers(
    keyed_printings: DataFrame,
    spellings: DataFrame,
    *offers: tuple[DataFrame, Sequence[str]],
) -> DataFrame:
    """Left-join tables aggregated from ``spellings``, each on its own join keys."""
    if is_broadcastable(spellings):
        # No offer table is larger than spellings, so broadcast them all to avoid shuffling the catalog.
        join, offers = lookup, [(F.broadcast(table), on) for table, on in offers]
    elif estimate_input_bytes(keyed_printings) <= get_broadcast_threshold(
        keyed_printings
    ):
        # The whole catalog fits in one task, so key skew is not a concern.
        join = lookup
    else:
        keyed_printings = materialize(keyed_printings)
        join = partial(lookup_evenly, census=keyed_printings)
    return reduce(
        lambda joined, table_and_keys: join(joined, *table_and_keys),
        offers,
        keyed_printings,
    )


def find_matches(
    spellings: DataFrame,
    keyed_printings: DataFrame,
    sets: DataFrame,
    settings: PricingSettings,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the best ``match`` among the deduplicated listings to rows that have a name key and a set key.

    The ``by`` columns are used as additional join keys.
    """
    set_join_keys = [*by, *CARD_SET_KEY]
    name_join_keys = [*by, "name_key"]
    mapped = spellings.filter("set_name IS NOT NULL")
    exact = mapped.select(*set_join_keys, _build_match_struct(EXACT).alias("match"))
    fuzzy = _assign_fuzzy_matched_sets(spellings, sets, settings).select(
        *set_join_keys, _build_match_struct(FUZZY).alias("match")
    )
    set_matches = (
        exact.unionByName(fuzzy)
        .groupBy(*set_join_keys)
        .agg(F.min("match").alias("_in_set"))
    )
    name_matches = mapped.groupBy(*name_join_keys).agg(
        F.min(_build_match_struct(NAME)).alias("_any_set")
    )
    joined = _join_offers(
        keyed_printings,
        spellings,
        (set_matches, set_join_keys),
        (name_matches, name_join_keys),
    )
    return joined.withColumn("match", F.coalesce("_in_set", "_any_set")).drop(
        "_in_set", "_any_set"
    )


def stage_name_sql(match_col: str) -> str:
    """Return a SQL expression for the stage name of the match in ``match_col``."""
    when_clauses = (
        f"WHEN {EXACT} THEN 'exact' WHEN {FUZZY} THEN 'fuzzy' WHEN {NAME} THEN 'name'"
    )
    return f"CASE {match_col}.stage {when_clauses} ELSE 'none' END"


def flatten_matches(matched: DataFrame) -> DataFrame:
    """Replace ``match`` and the join keys with the listing's price and details, ``match_stage`` and ``match_level``."""
    level_sql = f"CASE WHEN match IS NULL THEN 'no-match' WHEN match.stage = {NAME} THEN 'name-only' ELSE 'name+set' END"
    return matched.selectExpr(
        "*",
        *unpack_ranked_listing("match.offer", PAYLOAD_COLUMNS),
        f"{stage_name_sql('match')} AS match_stage",
        f"{level_sql} AS match_level",
    ).drop("match", *CARD_SET_KEY)


def price_printings(
    spellings: DataFrame, catalog: Catalog, settings: PricingSettings
) -> DataFrame:
    """Return one row per printing with the price and details of its best match among the deduplicated listings."""
    return flatten_matches(
        find_matches(spellings, catalog.keyed_printings(), catalog.sets, settings)
    )


def join_exact_prices(printings: DataFrame, best_prices: DataFrame) -> DataFrame:
    """Add the price and details of the best listing that matches the printing on name and mapped set."""
    keyed_printings = materialize(with_join_keys(printings))
    return lookup_evenly(
        keyed_printings,
        best_prices.select(*CARD_SET_KEY, *PAYLOAD_COLUMNS),
        CARD_SET_KEY,
        keyed_printings,
    ).drop(*CARD_SET_KEY)


def price_printings_legacy(
    spellings: DataFrame, catalog: Catalog, settings: PricingSettings
) -> DataFrame:
    """Price printings using the legacy rules, for comparison with catalogs that were priced that way.

    Null names match each other. A printing gets one row for each spelling that matches it
    exactly. Name-only matches use the lowest of the spellings' best prices. Every priced row
    has the level ``name+set``, regardless of how it was matched.
    """
    spellings = spellings.fillna(LEGACY_NULL_KEY, ["name_key"])
    mapped = spellings.filter("set_name IS NOT NULL")
    exact = mapped.groupBy(*CARD_SET_KEY, "name", "set_name").agg(
        F.min(_build_match_struct(EXACT)).alias("_exact")
    )
    fuzzy_mapped = _assign_fuzzy_matched_sets(spellings, catalog.sets, settings)
    fuzzy = fuzzy_mapped.groupBy(*CARD_SET_KEY).agg(
        F.min(_build_match_struct(FUZZY)).alias("_fuzzy")
    )
    per_spelling = mapped.groupBy("name_key", "name").agg(
        F.min(_build_match_struct(NAME)).alias("match")
    )
    cheapest = per_spelling.groupBy("name_key").agg(F.max("match").alias("_name"))

    keyed_printings = catalog.keyed_printings().fillna(LEGACY_NULL_KEY, CARD_SET_KEY)
    set_matches = exact.drop("name", "set_name").join(fuzzy, CARD_SET_KEY, "full")
    joined = _join_offers(
        keyed_printings,
        spellings,
        (set_matches, CARD_SET_KEY),
        (cheapest, ["name_key"]),
    )
    matched = joined.withColumn("match", F.coalesce("_exact", "_fuzzy", "_name")).drop(
        "_exact", "_fuzzy", "_name"
    )
    level = F.expr("if(price_market IS NULL, 'no-match', 'name+set')")
    return flatten_matches(matched).withColumn("match_level", level)


def suggest_cards(
    best_prices: DataFrame, printings: DataFrame, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Suggest a similarly named card from the same set for each best price that matches no card in its set.

    The most similar card is guaranteed to be found if its similarity is at least 0.9.
    """
    cards = materialize(
        with_join_keys(printings)
        .filter("name_key != ''")
        .select(*CARD_SET_KEY)
        .distinct()
    )
    unmatched_prices = best_prices.filter("name_key != ''").join(
        cards, CARD_SET_KEY, "left_anti"
    )
    matched = find_best_match_in_group(
        unmatched_prices.selectExpr("set_key", "name_key AS probe"),
        cards.selectExpr("set_key", "name_key AS candidate"),
        ["set_key"],
        cutoff,
    )
    return matched.selectExpr(
        "probe AS name_key", "set_key", "candidate AS suggested_key", "score"
    )


def match_unknown_names(
    clean_listings: DataFrame, cards: DataFrame, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Return each listed ``name_key`` not in the catalog, with its ``n_listings`` and the most similar ``card_key``.

    Unlike ``suggest_cards`` this needs no set, and is exact down to the cutoff. Below that, key and score are null.
    """
    card_keys = materialize(
        cards.select(name_key("name").alias("candidate")).filter("candidate != ''")
    )
    name_counts = clean_listings.groupBy("name").count()
    listing_keys = name_counts.groupBy(name_key("name").alias("probe")).agg(
        F.sum("count").alias("n_listings")
    )
    unknown_keys = materialize(
        listing_keys.filter("probe != ''").join(
            card_keys.toDF("probe"), "probe", "left_anti"
        )
    )
    matched = unknown_keys.join(
        find_closest_by_join(unknown_keys, card_keys, cutoff), "probe", "left"
    )
    return matched.toDF("name_key", "n_listings", "card_key", "score")
