"""Data quality reports that explain unpriced printings, unused prices and label changes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import name_key
from pricelens.operators.catalog import Catalog
from pricelens.operators.joins import lookup
from pricelens.operators.tiers import (
    policy_thresholds,
    filter_priced,
    tier_at_threshold,
)
from pricelens.settings import TOP_FRACTION

MATCH_STAGES = ("exact", "fuzzy", "name", "none")
MATCH_POLICIES = {
    "exact": "match_stage = 'exact'",
    "name+set": "match_stage IN ('exact', 'fuzzy')",
    "all": "true",
}


def find_key_collisions(listings: DataFrame, cards: DataFrame) -> DataFrame:
    """Find name keys shared by multiple spellings, with their listing and card counts."""
    names = listings.selectExpr("name", "true AS listed").unionByName(
        cards.selectExpr("name", "false AS listed")
    )
    return (
        names.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            F.expr("count_if(listed) AS n_listings"),
            F.expr("count_if(NOT listed) AS n_cards"),
        )
        .groupBy(name_key("name").alias("name_key"))
        .agg(
            F.count("*").alias("n_spellings"),
            F.min("name").alias("first_spelling"),
            F.sum("n_listings").alias("n_listings"),
            F.sum("n_cards").alias("n_cards"),
        )
        .filter("n_spellings > 1")
    )


def _count_check_failures(group_counts: DataFrame, **failure_exprs: str) -> DataFrame:
    """Return one row of totals per check. Each SQL expression counts the failing rows in a group of ``n`` rows."""
    totals = group_counts.selectExpr(
        "coalesce(sum(n), 0) AS n_checked",
        *(
            f"coalesce(sum({expr}), 0) AS {name}"
            for name, expr in failure_exprs.items()
        ),
    )
    return totals.unpivot("n_checked", list(failure_exprs), "check_name", "n_failed")


def audit_catalog_integrity(catalog: Catalog, rules: DataFrame) -> DataFrame:
    """Count orphaned, duplicate, unnamed and ambiguous rows in the catalog and the slug rules."""
    cards, sets, links = catalog
    row_count = F.count("*").alias("n")

    pairs = links.groupBy("card_id", "set_id").agg(row_count)
    pairs = lookup(
        pairs, cards.selectExpr("id AS card_id", "true AS has_card"), ["card_id"]
    )
    pairs = lookup(
        pairs, sets.selectExpr("id AS set_id", "true AS has_set"), ["set_id"]
    )
    linked_card_ids = links.selectExpr("card_id AS id", "true AS linked").distinct()
    card_keys = (
        lookup(cards, linked_card_ids, ["id"])
        .groupBy(name_key("name").alias("key"))
        .agg(row_count, F.expr("count_if(linked IS NULL) AS n_unlinked"))
    )
    set_keys = sets.groupBy(name_key("set_name").alias("key")).agg(row_count)
    rule_keys = rules.groupBy(name_key("set_name").alias("key")).agg(row_count)
    rule_keys = lookup(
        rule_keys, set_keys.selectExpr("key", "true AS has_set"), ["key"]
    )

    duplicate_key_sql = "if(key IS NOT NULL AND n > 1, n, 0)"
    checks = [
        _count_check_failures(
            pairs,
            link_without_card="if(has_card, 0, n)",
            link_without_set="if(has_set, 0, n)",
            repeated_link="if(card_id IS NULL OR set_id IS NULL, 0, n - 1)",
        ),
        _count_check_failures(
            card_keys,
            card_without_link="n_unlinked",
            card_without_name="if(key IS NULL, n, 0)",
            shared_card_key=duplicate_key_sql,
        ),
        _count_check_failures(set_keys, shared_set_key=duplicate_key_sql),
        _count_check_failures(
            rule_keys, rule_without_set="if(key IS NULL OR has_set, 0, n)"
        ),
    ]
    return reduce(DataFrame.unionByName, checks).select(
        "check_name", "n_checked", "n_failed"
    )


def coverage_by_set(priced_catalog: DataFrame, sets: DataFrame) -> DataFrame:
    """Report each set's printing counts by match stage, its top-tier count and its maximum price."""
    count_conditions = {
        "n_links": "true",
        **{f"n_{stage}": f"match_stage = '{stage}'" for stage in MATCH_STAGES},
        "n_high": "price_tier = 1",
    }
    per_set = priced_catalog.groupBy("set_id").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
        F.max("price_market").alias("max_price"),
    )
    return (
        sets.selectExpr("id AS set_id", "set_name")
        .join(per_set, "set_id", "left")
        .fillna(0, list(count_conditions))
    )


def find_unmatched_names(
    clean_listings: DataFrame, cards: DataFrame, links: DataFrame
) -> DataFrame:
    """Find listing names whose prices are unused because their key matches no card with a printing."""
    linked_card_ids = links.selectExpr("card_id AS id", "true AS linked").distinct()
    card_keys = (
        lookup(cards, linked_card_ids, ["id"])
        .groupBy(name_key("name").alias("name_key"))
        .agg(F.expr("count(linked) > 0 AS printed"))
    )
    spellings = (
        clean_listings.filter("name IS NOT NULL")
        .groupBy("name", "set_slug")
        .agg(F.count("*").alias("n"), F.max("price_market").alias("price"))
        .withColumn("name_key", name_key("name"))
    )
    return (
        lookup(spellings, card_keys, ["name_key"])
        .filter("printed IS NOT TRUE")
        .groupBy("name_key", F.expr("printed IS NOT NULL AS known_card"))
        .agg(
            F.expr("min(struct(-price, name)).name AS name"),
            F.sum("n").alias("n_listings"),
            F.countDistinct("set_slug").alias("n_slugs"),
            F.max("price").alias("max_price"),
        )
        .select("name_key", "name", "n_listings", "n_slugs", "max_price", "known_card")
    )


def compare_tiers_by_policy(
    priced_catalog: DataFrame, fraction: float = TOP_FRACTION
) -> DataFrame:
    """Report each match policy's tier threshold and how many labels differ from the most permissive policy."""
    thresholds = policy_thresholds(priced_catalog, MATCH_POLICIES, fraction)

    def summarize_policy(policy: str):
        matches_policy = F.expr(MATCH_POLICIES[policy])
        tier = tier_at_threshold(thresholds[policy])
        return F.struct(
            F.lit(policy).alias("policy"),
            F.count_if(matches_policy).alias("n_priced"),
            F.lit(thresholds[policy]).cast("double").alias("threshold"),
            F.count_if(matches_policy & (tier == 1)).alias("n_positive"),
            F.count_if(
                matches_policy & (tier != tier_at_threshold(thresholds["all"]))
            ).alias("n_relabelled"),
        )

    summaries = filter_priced(priced_catalog).agg(
        F.array(*map(summarize_policy, MATCH_POLICIES)).alias("policies")
    )
    return summaries.select(F.inline("policies"))


def compare_with_legacy(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Find links that the legacy rules duplicate or price differently, with their legacy price range."""
    per_link = legacy.groupBy("link_id").agg(
        F.count("*").alias("n_legacy_rows"),
        F.min("price_market").alias("legacy_min_price"),
        F.max("price_market").alias("legacy_max_price"),
    )
    links = current.select(
        "link_id", "name", "set_name", "match_stage", "price_market"
    ).join(per_link, "link_id")
    return links.filter("n_legacy_rows > 1 OR NOT price_market <=> legacy_max_price")
