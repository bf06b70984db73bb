"""DuckDB SQL for the results of the scanning queries."""

LISTED_SETS = """
listed AS (
    SELECT listing_id, game, generate_subscripts(entries, 1) - 1 AS entry_index, unnest(entries) AS entry
    FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS entries
          FROM set_listings WHERE status < 400))"""

RESOLVED_REQUESTS = f"""{LISTED_SETS},
resolved AS (
    SELECT r.*, nullif(l.entry ->> 'id', '') AS set_slug
    FROM scan_requests r LEFT JOIN listed l ON l.game = r.game AND lower(l.entry ->> 'name') = lower(r.set_name)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY listing_id, entry_index) = 1)"""

PAGES_AND_CARDS = """
parsed AS (
    SELECT *, coalesce(json_extract(doc, '$.data[*]'), []) AS page_cards
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM card_pages)),
checked AS (
    SELECT *, CASE WHEN status < 400 AND json_type(doc) = 'OBJECT'
                    AND coalesce(json_type(doc, '$.data'), 'NULL') IN ('NULL', 'ARRAY')
                    AND len(page_cards) = len(list_filter(page_cards, lambda card:
                        json_type(card, '$.name') = 'VARCHAR' AND json_type(card, '$.variants') = 'ARRAY'))
                    AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.data[*].variants[*]'))
                    AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                                     json_type(doc, '$.data[*].variants[*].price'))
                    AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.data[*].rarity')
                                     || json_type(doc, '$.data[*].variants[*].printing')
                                     || json_type(doc, '$.data[*].variants[*].condition'))
                   THEN len(page_cards) END AS n_cards
    FROM parsed),
nested_cards AS (
    SELECT * EXCLUDE (card), card ->> 'name' AS name, card ->> 'rarity' AS rarity,
           from_json(card -> 'variants', '[{"price": "DOUBLE", "printing": "VARCHAR", "condition": "VARCHAR"}]')
               AS variants
    FROM (SELECT scan_id, set_slug, page_offset, generate_subscripts(page_cards, 1) - 1 AS card_index,
                 unnest(page_cards) AS card
          FROM checked WHERE n_cards > 0)),
scanned_cards AS (
    SELECT *, variants[-1] AS final, list_filter(variants, lambda v: v.price = top_price)[1] AS dearest
    FROM (SELECT *, list_max(list_transform(variants, lambda v: v.price)) AS top_price FROM nested_cards))"""

SCANS = f"""{PAGES_AND_CARDS},
offsets AS (
    SELECT scan_id, set_slug, unnest(range(0, 10 * count(*) + 1, 10)) AS page_offset
    FROM checked GROUP BY scan_id, set_slug),
asked AS (
    SELECT scan_id, set_slug, page_offset, n_cards, fetched_at,
           CASE WHEN status IS NULL THEN 'unanswered' WHEN n_cards > 0 THEN 'cards'
                WHEN n_cards = 0 THEN 'empty' ELSE 'bad' END AS result
    FROM offsets LEFT JOIN checked USING (scan_id, set_slug, page_offset)
    QUALIFY page_offset <= min(page_offset) FILTER (coalesce(n_cards, 0) = 0) OVER (PARTITION BY scan_id, set_slug)),
scans AS (
    SELECT scan_id, set_slug,
           CASE arg_max(result, page_offset) WHEN 'empty' THEN 'complete' WHEN 'bad' THEN 'failed'
                ELSE 'unfinished' END AS outcome,
           max(page_offset)::INT AS stop_offset, count(*) - 1 AS n_pages, coalesce(sum(n_cards), 0)::BIGINT AS n_cards,
           max(fetched_at) FILTER (result != 'cards') AS ended_at
    FROM asked GROUP BY scan_id, set_slug),
complete AS (
    SELECT scan_id, set_slug, stop_offset,
           row_number() OVER (PARTITION BY set_slug ORDER BY ended_at DESC, scan_id DESC) AS recency
    FROM scans WHERE outcome = 'complete'),
complete_cards AS (
    SELECT *, row_number() OVER (PARTITION BY scan_id, set_slug
                                 ORDER BY top_price DESC NULLS LAST, page_offset, card_index)::INT AS card_rank
    FROM scanned_cards JOIN complete USING (scan_id, set_slug)
    WHERE list_contains(range(0, stop_offset, 10), page_offset))"""

SCAN_SET_LISTINGS = f"""WITH {LISTED_SETS}
SELECT listing_id, entry_index::INT AS entry_index, game, entry ->> 'id' AS set_slug, entry ->> 'name' AS set_name
FROM listed"""

RESOLVE_SET_IDS = f"WITH {RESOLVED_REQUESTS} SELECT request_id, game, set_name, set_slug FROM resolved"

SCAN_STATUS = f"WITH {SCANS} SELECT * FROM scans"

FETCH_SET_PAGES = f"""WITH {SCANS}
SELECT scan_id, set_slug, page_offset::INT AS page_offset, result, n_cards::INT AS n_cards FROM asked"""

FLATTEN_CARD_VARIANTS = f"""WITH {PAGES_AND_CARDS}
SELECT scan_id, page_offset, card_index::INT AS card_index, (place - 1)::INT AS variant_index, set_slug, name, rarity,
       variants[place].printing AS variant, variants[place].condition AS condition, variants[place].price AS price
FROM (SELECT *, unnest(if(len(variants) = 0, [0], range(1, len(variants) + 1))) AS place FROM nested_cards)"""

MAX_VARIANT_LISTINGS = f"""WITH {PAGES_AND_CARDS}
SELECT scan_id, page_offset, card_index::INT AS card_index, set_slug, name, rarity,
       dearest.printing AS variant, dearest.condition AS condition, dearest.price AS price
FROM scanned_cards"""

LAST_VARIANT_LISTINGS = MAX_VARIANT_LISTINGS.replace("dearest.", "final.")

UNSERVED_REQUESTS = f"""WITH {RESOLVED_REQUESTS}, {SCANS}
SELECT *, if(set_slug IS NULL, 'unresolved', 'no_complete_scan') AS problem
FROM resolved ANTI JOIN complete USING (set_slug)"""

SNAPSHOT_SETS = f"""WITH {RESOLVED_REQUESTS}, {SCANS}
SELECT set_slug, nullif(name, '') AS name, nullif(final.printing, '') AS variant,
       nullif(final.condition, '') AS condition, nullif(rarity, '') AS rarity, final.price AS price
FROM complete_cards WHERE recency = 1 AND set_slug IN (SELECT set_slug FROM resolved)"""

SETS_WITH_SNAPSHOTS = f"""WITH {RESOLVED_REQUESTS}, {SCANS}
SELECT set_slug FROM complete WHERE recency = 1 AND set_slug IN (SELECT set_slug FROM resolved)"""

SNAPSHOT_TOP_CARDS = f"""WITH {RESOLVED_REQUESTS}, {SCANS}
SELECT set_slug, card_rank, name, final.printing AS variant, final.condition AS condition, rarity, final.price AS price
FROM complete_cards WHERE recency = 1 AND card_rank <= 10 AND set_slug IN (SELECT set_slug FROM resolved)"""

REPORT_TOP_CARDS = f"""WITH {RESOLVED_REQUESTS}, {SCANS}
SELECT request_id, card_rank, set_slug, name,
       dearest.printing AS variant, dearest.condition AS condition, dearest.price AS price
FROM resolved JOIN complete_cards USING (set_slug) WHERE recency = 1 AND card_rank <= 10"""

VARIANT_POLICY_GAP = f"""WITH {SCANS}
SELECT set_slug, count(*) AS n_cards, count(*) FILTER (top_price IS NULL) AS n_unpriced,
       count(top_price) FILTER (final.price IS NULL) AS n_lost, count(*) FILTER (final.price < top_price) AS n_lower,
       max(top_price - final.price) AS max_gap
FROM complete_cards WHERE recency = 1 GROUP BY set_slug"""

RESCAN_PRICE_CHANGES = f"""WITH {SCANS},
name_prices AS (
    SELECT set_slug, name, recency, max(final.price) AS price FROM complete_cards
    WHERE set_slug IN (SELECT set_slug FROM complete WHERE recency = 2) GROUP BY ALL)
SELECT set_slug, name,
       CASE WHEN o.recency IS NULL THEN 'added' WHEN n.recency IS NULL THEN 'removed' ELSE 'repriced' END AS change,
       o.price AS old_price, n.price AS new_price
FROM (FROM name_prices WHERE recency = 2) o FULL JOIN (FROM name_prices WHERE recency = 1) n USING (set_slug, name)
WHERE o.recency IS NULL OR n.recency IS NULL OR o.price IS DISTINCT FROM n.price"""

TRANSIENT_ERROR = "(status IN (408, 429) OR status BETWEEN 500 AND 599)"

RETRY_FAILED_SCANS = f"""WITH
failed AS (
    SELECT DISTINCT scan_id, set_slug, stop_offset AS failed_at
    FROM ({SCAN_STATUS}) JOIN card_pages USING (scan_id, set_slug) WHERE page_offset = stop_offset AND {TRANSIENT_ERROR}),
allowance AS (
    SELECT scan_id, set_slug, page_offset, count(*) FILTER (attempt = 1 AND {TRANSIENT_ERROR}) > 0 AS twice,
           1 + twice::INT + (twice AND count(*) FILTER (attempt = 2 AND {TRANSIENT_ERROR}) > 0)::INT AS asks
    FROM page_retries JOIN failed USING (scan_id, set_slug) WHERE page_offset >= failed_at
    GROUP BY scan_id, set_slug, page_offset),
final_pages AS (
    SELECT * EXCLUDE (attempt)
    FROM (SELECT p.*, 0 AS attempt FROM card_pages p LEFT JOIN failed USING (scan_id, set_slug)
          WHERE failed_at IS NULL OR page_offset <= failed_at
          UNION ALL BY NAME
          SELECT r.* FROM page_retries r JOIN allowance USING (scan_id, set_slug, page_offset)
          WHERE attempt BETWEEN 1 AND asks)
    QUALIFY attempt = max(attempt) OVER (PARTITION BY scan_id, set_slug, page_offset))
SELECT s.*, coalesce((stop_offset - failed_at) // 10 + 1 + (
           SELECT coalesce(sum(asks - 1), 0) FROM allowance a
           WHERE (a.scan_id, a.set_slug) = (s.scan_id, s.set_slug) AND page_offset <= stop_offset
             AND page_offset % 10 = 0), 0)::BIGINT AS n_asks
FROM ({SCAN_STATUS.replace("card_pages", "final_pages")}) s LEFT JOIN failed USING (scan_id, set_slug)"""
