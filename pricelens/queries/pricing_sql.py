"""DuckDB SQL equivalents of the pricing queries. The shared CTEs read from a relation named ``listings``."""

WHITESPACE_CHARS = r"\p{Z}\t-\r\x1c-\x1f\x85"
BEST_FIRST = "price_market DESC, set_name NULLS LAST, name NULLS LAST, rarity NULLS LAST, variant NULLS LAST, condition"
PAYLOAD = "price_market, rarity, variant, condition"
CUTOVER = "epoch(TIMESTAMP '2025-06-01')"
VALID_PRICE = r"regexp_full_match(lower(trim(price, ' ')), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def key(name: str) -> str:
    """Return SQL that normalises a name into a join key."""
    without_punctuation = (
        rf"regexp_replace({name}, '[^\pL\pN_{WHITESPACE_CHARS}]', '', 'g')"
    )
    return f"lower({strip_whitespace(without_punctuation)})"


def nan_to_null(*columns: str) -> str:
    """Return SQL that selects the given columns, replacing NaN with null."""
    return ", ".join(
        f'if(isnan("{name}"), NULL, "{name}") AS "{name}"' for name in columns
    )


def threshold(relation: str) -> str:
    """Return a scalar subquery for the minimum price in a relation's top quintile."""
    return f"""(SELECT min(price_market) FROM (
        SELECT price_market FROM {relation} WHERE price_market IS NOT NULL
        QUALIFY row_number() OVER (ORDER BY price_market DESC) <= (count(*) OVER () + 4) // 5))"""


ARCHIVE = "listings AS (FROM price_listings)"

CLEANING = f"""
clean AS (
    SELECT l.*, try_cast(price AS DOUBLE) AS price_market, r.set_name
    FROM listings l LEFT JOIN slug_rules r USING (set_slug) WHERE r.denied IS NOT TRUE AND {VALID_PRICE}),
mapped AS (
    SELECT {key("name")} AS name_key, {key("set_name")} AS set_key, name, set_name, {PAYLOAD}
    FROM clean WHERE set_name IS NOT NULL),
best AS (FROM mapped QUALIFY row_number() OVER (PARTITION BY name_key, set_key ORDER BY {BEST_FIRST}) = 1),
best_by_name AS (
    FROM mapped WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY {BEST_FIRST}) = 1)"""

PRINTINGS = f"""
printings AS (
    SELECT l.id AS link_id, card_id, set_id, set_name, c.* EXCLUDE (id)
    FROM card_set_links l LEFT JOIN card_sets s ON s.id = set_id LEFT JOIN cards c ON c.id = card_id),
keyed AS (
    SELECT link_id, card_id, set_id, name, set_name, {key("name")} AS name_key, {key("set_name")} AS set_key
    FROM printings)"""

# Pairwise string similarity (Ratcliff/Obershelp) between the ``probes`` and ``candidates`` relations.
# Each step finds the longest common substring of a and b, then recurses on the left and right remainders.
# Pairs that share too few characters to reach the similarity threshold are pruned first.
SIMILARITIES = """
parts(probe, candidate, a, b, matched) AS (
    SELECT probe, candidate, candidate, probe, 0::BIGINT
    FROM (SELECT DISTINCT probe FROM probes) JOIN candidates
      ON 10 * list_sum(list_transform(list_distinct(string_split(probe, '')), lambda c: least(
             length(probe) - length(replace(probe, c, '')), length(candidate) - length(replace(candidate, c, '')))))
         >= 3 * (length(probe) + length(candidate))
    UNION ALL
    SELECT probe, candidate, unnest([a[:instr(a, common) - 1], a[instr(a, common) + length(common):]]),
           unnest([b[:instr(b, common) - 1], b[instr(b, common) + length(common):]]), unnest([length(common), 0])
    FROM (SELECT *, list_reduce(
                  list_transform(range(1, length(a) + 1), lambda i: a[i:i - 1 + len(
                      list_filter(range(i, length(a) + 1), lambda j: contains(b, a[i:j])))]),
                  lambda longest, other: if(length(other) > length(longest), other, longest), '') AS common
          FROM parts WHERE a != '' AND b != '')
    WHERE common != ''),
similarities AS (
    SELECT probe, candidate, if(probe = candidate, 1, 2 * sum(matched) / (length(probe) + length(candidate))) AS score
    FROM parts GROUP BY probe, candidate HAVING score >= 0.6)"""

SET_GUESSES = rf"""
probes AS (
    SELECT set_slug, coalesce(array_to_string(list_transform(
               regexp_extract_all(replace(replace(set_slug, '-vorlanth', ''), '-', ' '), '\pL+|\PL+'),
               lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS probe
    FROM (SELECT DISTINCT set_slug FROM clean WHERE set_name IS NULL AND set_slug IS NOT NULL)),
candidates AS (SELECT DISTINCT set_name AS candidate FROM card_sets), {SIMILARITIES},
guesses AS (
    SELECT set_slug, probe, candidate AS set_name, score FROM probes LEFT JOIN similarities USING (probe)
    QUALIFY row_number() OVER (PARTITION BY set_slug ORDER BY score DESC, candidate DESC) = 1)"""

CASCADE = f"""{CLEANING}, {PRINTINGS}, {SET_GUESSES},
best_guessed AS (
    SELECT {key("name")} AS name_key, {key("set_name")} AS set_key, *
    FROM (SELECT name, g.set_name, {PAYLOAD} FROM clean JOIN guesses g USING (set_slug))
    QUALIFY row_number() OVER (PARTITION BY name_key, set_key ORDER BY {BEST_FIRST}) = 1),
winners AS (
    FROM (SELECT link_id, 'exact' AS stage, {PAYLOAD} FROM keyed JOIN best USING (name_key, set_key)
          UNION ALL SELECT link_id, 'fuzzy', {PAYLOAD} FROM keyed JOIN best_guessed USING (name_key, set_key)
          UNION ALL SELECT link_id, 'name', {PAYLOAD} FROM keyed JOIN best_by_name USING (name_key))
    QUALIFY stage = min(stage) OVER (PARTITION BY link_id)),
priced_catalog AS (
    SELECT link_id, card_id, name, set_name, {PAYLOAD}, coalesce(stage, 'none') AS match_stage,
           CASE WHEN stage IS NULL THEN 'no-match' WHEN stage = 'name' THEN 'name-only' ELSE 'name+set' END
               AS match_level,
           (price_market >= {threshold("winners")})::INT AS price_tier
    FROM keyed LEFT JOIN winners USING (link_id))"""

CLEAN_PRICES = f"""WITH {ARCHIVE}, {CLEANING}
SELECT set_slug, name, variant, condition, rarity, price_market, set_name FROM clean"""

QUARANTINE_PRICES = f"""
SELECT l.*, CASE WHEN denied THEN 'denied_set' WHEN coalesce(trim(price, ' '), '') = '' THEN 'missing_price'
                 WHEN NOT {VALID_PRICE} THEN 'bad_price' END AS reason
FROM price_listings l LEFT JOIN slug_rules USING (set_slug) WHERE reason IS NOT NULL"""

BEST_PRICE_PER_CARD_SET = f"WITH {ARCHIVE}, {CLEANING} SELECT * FROM best"

BEST_PRICE_PER_CARD = (
    f"WITH {ARCHIVE}, {CLEANING} SELECT * EXCLUDE (set_key) FROM best_by_name"
)

EXPORT_BEST_PRICES = f"""WITH {ARCHIVE}, {CLEANING}
SELECT row_number() OVER (ORDER BY {BEST_FIRST}) AS list_position, set_name, name, {PAYLOAD} FROM best"""

BUILD_CATALOG = f"WITH {PRINTINGS} SELECT * FROM printings"

FUZZY_MATCH_SETS = (
    f"WITH RECURSIVE {ARCHIVE}, {CLEANING}, {SET_GUESSES} SELECT * FROM guesses"
)

PRICE_CATALOG = f"WITH RECURSIVE {ARCHIVE}, {CASCADE} SELECT * FROM priced_catalog"

PRICE_CATALOG_LEGACY = f"""WITH RECURSIVE {ARCHIVE}, {CASCADE},
by_spelling AS (
    SELECT coalesce(name_key, 'nan') AS name_key, set_key, name, set_name, max(price_market) AS price
    FROM mapped GROUP BY ALL),
by_guess AS (SELECT coalesce(name_key, 'nan') AS k, set_key, max(price_market) AS price FROM best_guessed GROUP BY ALL),
by_name AS (
    SELECT name_key, min(price) AS price
    FROM (SELECT name_key, name, max(price) AS price FROM by_spelling GROUP BY ALL) GROUP BY ALL),
legacy AS (
    SELECT link_id, c.name, c.set_name, coalesce(s.price, g.price, n.price) AS price_market
    FROM (SELECT * REPLACE (coalesce(name_key, 'nan') AS name_key, coalesce(set_key, 'nan') AS set_key) FROM keyed) c
    LEFT JOIN by_spelling s ON s.name_key = c.name_key AND s.set_key = c.set_key
    LEFT JOIN by_guess g ON g.k = c.name_key AND g.set_key = c.set_key
    LEFT JOIN by_name n ON n.name_key = c.name_key)
SELECT *, if(price_market IS NULL, 'no-match', 'name+set') AS match_level,
       (price_market >= {threshold("legacy")})::INT AS price_tier
FROM legacy"""

LEGACY_PRICE_DIFFERENCES = f"""
SELECT link_id, c.name, c.set_name, match_stage, c.price_market, count(*) AS n_legacy_rows,
       min(l.price_market) AS legacy_min_price, max(l.price_market) AS legacy_max_price
FROM ({PRICE_CATALOG}) c JOIN ({PRICE_CATALOG_LEGACY}) l USING (link_id)
GROUP BY ALL HAVING count(*) > 1 OR bool_or(c.price_market IS DISTINCT FROM l.price_market)"""

PRICE_CATALOG_EXACT = f"""WITH {ARCHIVE}, {CLEANING}, {PRINTINGS},
matched AS (SELECT link_id, k.name, k.set_name, {PAYLOAD} FROM keyed k LEFT JOIN best USING (name_key, set_key))
SELECT *, (price_market >= {threshold("matched")})::INT AS price_tier FROM matched"""

EXPORT_LABELLED_CATALOG = f"""WITH RECURSIVE {ARCHIVE}, {CASCADE}
SELECT link_id, nullif(COLUMNS('^(name|set_name|description|frame_type|attribute|race|archetype)$'), '') AS '\\1',
       {nan_to_null("atk", "def", "level", "linkval")}, price_market, price_tier
FROM (SELECT p.*, c.* EXCLUDE (name) FROM priced_catalog p JOIN cards c ON c.id = card_id)
WHERE price_market IS NOT NULL"""

MATCH_UNKNOWN_NAMES = f"""WITH RECURSIVE {ARCHIVE}, {CLEANING},
candidates AS (SELECT DISTINCT {key("name")} AS candidate FROM cards WHERE candidate != ''),
probes AS (
    SELECT probe, count(*) AS n_listings FROM (SELECT {key("name")} AS probe FROM clean)
    WHERE probe != '' AND probe NOT IN (FROM candidates) GROUP BY probe), {SIMILARITIES}
SELECT probe AS name_key, n_listings, candidate AS card_key, score FROM probes LEFT JOIN similarities USING (probe)
QUALIFY row_number() OVER (PARTITION BY probe ORDER BY score DESC, candidate DESC) = 1"""

REPLACE_SET_SNAPSHOTS = r"""
SELECT nullif(COLUMNS('^(set_slug|name|variant|condition|rarity|price)$'), '') AS '\1', scanned_at
FROM (FROM price_listings WHERE set_slug IS NOT NULL
      QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY set_slug))"""

REFRESH_PRICED_CATALOG = f"""
SELECT link_id, o.price_market AS old_price, n.price_market AS new_price, o.match_stage AS old_stage,
       n.match_stage AS new_stage, o.price_tier AS old_tier, n.price_tier AS new_tier
FROM (WITH RECURSIVE listings AS (FROM price_listings WHERE epoch(scanned_at) < {CUTOVER}), {CASCADE}
      SELECT * FROM priced_catalog) o
JOIN ({PRICE_CATALOG}) n USING (link_id)
WHERE old_price IS DISTINCT FROM new_price OR old_stage != new_stage OR old_tier IS DISTINCT FROM new_tier"""

UPSERT_SLUG_RULES = f"""WITH RECURSIVE {ARCHIVE}, {CLEANING}, {SET_GUESSES}
SELECT set_slug, coalesce(r.set_name, g.set_name) AS set_name, coalesce(denied, false) AS denied,
       if(score IS NULL, 'manual', 'fuzzy') AS origin, score
FROM slug_rules r FULL JOIN (FROM guesses WHERE set_name IS NOT NULL) g USING (set_slug)"""

NAME_KEY_COLLISIONS = f"""
SELECT {key("name")} AS name_key, count(DISTINCT name) AS n_spellings, min(name) AS first_spelling,
       count(*) FILTER (listed) AS n_listings, count(*) FILTER (NOT listed) AS n_cards
FROM (SELECT name, true AS listed FROM price_listings UNION ALL SELECT name, false FROM cards)
GROUP BY name_key HAVING n_spellings > 1"""

CATALOG_INTEGRITY = f"""
WITH verdicts(check_name, failed) AS (
    SELECT 'link_without_card', NOT EXISTS (FROM cards c WHERE c.id = card_id) FROM card_set_links
    UNION ALL SELECT 'link_without_set', NOT EXISTS (FROM card_sets s WHERE s.id = set_id) FROM card_set_links
    UNION ALL SELECT 'repeated_link', card_id IS NOT NULL AND set_id IS NOT NULL
                                      AND id > min(id) OVER (PARTITION BY card_id, set_id) FROM card_set_links
    UNION ALL SELECT 'card_without_link', NOT EXISTS (FROM card_set_links WHERE card_id = c.id) FROM cards c
    UNION ALL SELECT 'card_without_name', name IS NULL FROM cards
    UNION ALL SELECT 'shared_card_key', count(name) OVER (PARTITION BY {key("name")}) > 1 FROM cards
    UNION ALL SELECT 'shared_set_key', count(set_name) OVER (PARTITION BY {key("set_name")}) > 1 FROM card_sets
    UNION ALL SELECT 'rule_without_set', set_name IS NOT NULL AND NOT EXISTS (
        FROM card_sets s WHERE {key("s.set_name")} = {key("r.set_name")}) FROM slug_rules r)
SELECT check_name, count(failed) AS n_checked, count(*) FILTER (failed) AS n_failed
FROM (SELECT unnest(['link_without_card', 'link_without_set', 'repeated_link', 'card_without_link', 'card_without_name',
                     'shared_card_key', 'shared_set_key', 'rule_without_set']) AS check_name)
LEFT JOIN verdicts USING (check_name) GROUP BY check_name"""

MATCH_COVERAGE_BY_SET = f"""WITH RECURSIVE {ARCHIVE}, {CASCADE}
SELECT s.id AS set_id, s.set_name, count(link_id) AS n_links,
       count(*) FILTER (match_stage = 'exact') AS n_exact, count(*) FILTER (match_stage = 'fuzzy') AS n_fuzzy,
       count(*) FILTER (match_stage = 'name') AS n_name, count(*) FILTER (match_stage = 'none') AS n_none,
       count(*) FILTER (price_tier = 1) AS n_high, max(price_market) AS max_price
FROM card_sets s LEFT JOIN card_set_links l ON l.set_id = s.id LEFT JOIN priced_catalog ON link_id = l.id
GROUP BY s.id, s.set_name"""

UNMATCHED_LISTINGS = f"""WITH {ARCHIVE}, {CLEANING}, {PRINTINGS}
SELECT name_key, first(name ORDER BY price_market DESC, name) AS name, count(*) AS n_listings,
       count(DISTINCT set_slug) AS n_slugs, max(price_market) AS max_price,
       name_key IN (SELECT {key("name")} FROM cards WHERE name IS NOT NULL) AS known_card
FROM (SELECT *, {key("name")} AS name_key FROM clean WHERE name IS NOT NULL) ANTI JOIN keyed USING (name_key)
GROUP BY name_key"""

CASCADE_TIER_SHIFT = f"""WITH RECURSIVE {ARCHIVE}, {CASCADE},
policies(policy, loosest) AS (VALUES ('exact', 'exact'), ('name+set', 'fuzzy'), ('all', 'name')),
kept AS (SELECT policy, price_market, price_tier FROM policies LEFT JOIN priced_catalog ON match_stage <= loosest),
cuts AS (
    SELECT policy, list(price_market ORDER BY price_market DESC)[(count(*) + 4) // 5] AS threshold
    FROM kept GROUP BY policy)
SELECT policy, count(price_market) AS n_priced, threshold, count(*) FILTER (price_market >= threshold) AS n_positive,
       count(*) FILTER ((price_market >= threshold)::INT != price_tier) AS n_relabelled
FROM kept JOIN cuts USING (policy) GROUP BY policy, threshold"""


def apply_change_log(
    table: str, change_log: str, log_key: str, table_key: str = "id"
) -> str:
    """Return SQL that selects a table with the latest upsert or delete for each key applied."""
    return f"""
    SELECT * FROM main.{table} WHERE {table_key} NOT IN (SELECT {log_key} FROM {change_log})
    UNION ALL SELECT * EXCLUDE (change_id, removed) FROM {change_log}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY {log_key}) AND NOT removed"""


REFRESH_CATALOG_LINKS = f"""
SELECT link_id, n.* EXCLUDE (link_id),
       CASE WHEN o.link_id IS NULL THEN 'inserted' WHEN n.link_id IS NULL THEN 'removed'
            WHEN o IS DISTINCT FROM n THEN 'updated' ELSE 'kept' END AS action
FROM ({PRICE_CATALOG}) o FULL JOIN (
    WITH cards AS ({apply_change_log("cards", "card_changes", "card_id")}),
         card_sets AS ({apply_change_log("card_sets", "set_changes", "set_id")}),
         card_set_links AS ({apply_change_log("card_set_links", "link_changes", "link_id")})
    FROM ({PRICE_CATALOG})) n USING (link_id)"""

REFRESH_SLUG_RULES = f"""
SELECT n.*, if(o IS DISTINCT FROM n, 'updated', 'kept') AS action
FROM ({PRICE_CATALOG}) o JOIN (
    WITH slug_rules AS ({apply_change_log("slug_rules", "rule_changes", "set_slug", "set_slug")})
    FROM ({PRICE_CATALOG})) n USING (link_id)"""
