"""DuckDB reference SQL for the queries over price dumps and catalog files."""

from pricelens.learning.spec import NUMBER_COLUMNS
from pricelens.queries.pricing_sql import (
    BEST_FIRST,
    BEST_PRICE_PER_CARD_SET,
    CASCADE,
    CLEANING,
    strip_whitespace,
    nan_to_null,
)
from pricelens.queries.scanning_sql import SETS_WITH_SNAPSHOTS, SNAPSHOT_SETS
from pricelens.sources.price_files import NULL_TOKENS

DUMPS = rf"""
dumps AS (FROM price_files WHERE suffix(file_name, '_data.csv') AND NOT contains(file_name, '/')),
records AS (
    SELECT file_name, place, list_transform(
               regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
               lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM (SELECT file_name, generate_subscripts(lines, 1) AS place, unnest(lines) AS record
          FROM (SELECT file_name, regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS lines
                FROM dumps))),
header_cells AS (
    SELECT *, lower(regexp_replace({strip_whitespace("header")}, '[^\pL\pN_]+', '_', 'g')) AS normalized
    FROM (SELECT file_name, (generate_subscripts(cells, 1) - 1)::INT AS column_index, unnest(cells) AS header
          FROM records WHERE place = 1)),
bindings AS (
    SELECT *, CASE WHEN normalized IN ('set', 'name', 'variant', 'condition', 'rarity', 'price')
                    AND column_index = max(column_index) OVER (PARTITION BY file_name, normalized)
                   THEN normalized END AS bound_to
    FROM header_cells),
verdicts AS (
    SELECT file_name, len(absent) = 0 AS accepted, coalesce(array_to_string(absent, ','), '') AS missing
    FROM (SELECT file_name, list_filter(['set', 'name', 'price'], lambda c: NOT list_contains(found, c)) AS absent
          FROM (SELECT file_name, list(coalesce(bound_to, '')) AS found
                FROM dumps LEFT JOIN bindings USING (file_name) GROUP BY file_name))),
listings AS (
    SELECT file_name, max(text) FILTER (bound_to = 'set') AS set_slug, max(text) FILTER (bound_to = 'name') AS name,
           max(text) FILTER (bound_to = 'variant') AS variant, max(text) FILTER (bound_to = 'condition') AS condition,
           max(text) FILTER (bound_to = 'rarity') AS rarity, max(text) FILTER (bound_to = 'price') AS price
    FROM (SELECT file_name, place, bound_to, cells[column_index + 1] AS cell,
                 if(cell IN {NULL_TOKENS}, NULL, cell) AS text
          FROM records JOIN verdicts USING (file_name) JOIN bindings USING (file_name) WHERE accepted AND place > 1)
    GROUP BY file_name, place)"""

CONFORM_PRICE_HEADERS = f"WITH {DUMPS} SELECT * FROM bindings"

GATE_PRICE_FILES = f"WITH {DUMPS} SELECT * FROM verdicts"

COMBINE_PRICE_FILES = f"WITH {DUMPS} SELECT * FROM listings"

LOAD_CATALOG_CSV = rf"""
SELECT id, nullif(COLUMNS('^(name|description|frame_type|attribute|race|archetype|type)$'), '') AS '\1',
       {nan_to_null(*NUMBER_COLUMNS)},
       (SELECT count(*) FROM card_set_links WHERE card_id = c.id) AS n_links,
       (SELECT count(DISTINCT nullif(set_name, ''))
        FROM card_set_links JOIN card_sets s ON s.id = set_id WHERE card_id = c.id) AS n_sets
FROM cards c"""

RECONCILE_PRICE_FILES = (
    f"WITH RECURSIVE {DUMPS}, {CASCADE} SELECT * FROM priced_catalog"
)

RECONCILE_SCANNER_OUTPUT = f"""WITH RECURSIVE listings AS (
    SELECT * FROM (
        SELECT * EXCLUDE (file_name) FROM ({COMBINE_PRICE_FILES})
        UNION ALL SELECT if(COLUMNS(*) IN {NULL_TOKENS}, NULL, COLUMNS(*))
        FROM (SELECT * REPLACE (price::VARCHAR AS price) FROM ({SNAPSHOT_SETS})))),
{CASCADE}
SELECT * FROM priced_catalog"""

RECONCILE_SUMMARY = f"""WITH RECURSIVE {DUMPS}, {CASCADE}
SELECT (SELECT count(*) FROM dumps) AS n_files, (SELECT count(*) FROM verdicts WHERE NOT accepted) AS n_skipped,
       (SELECT count(*) FROM listings) AS n_read, (SELECT count(*) FROM clean) AS n_clean,
       (SELECT count(*) FROM best) AS n_best, count(*) AS n_catalog, count(price_market) AS n_priced,
       count(*) FILTER (price_tier = 1) AS n_positive, min(price_market) FILTER (price_tier = 1) AS threshold
FROM priced_catalog"""

MERGE_BEST_PRICES = f"""
SELECT * EXCLUDE (was_stored),
       CASE WHEN was_stored THEN 'kept' WHEN count(*) OVER card_in_set = 1 THEN 'inserted' ELSE 'updated' END AS action
FROM (SELECT *, true AS was_stored FROM ({BEST_PRICE_PER_CARD_SET})
      UNION ALL SELECT *, false FROM (WITH {DUMPS}, {CLEANING} SELECT * FROM best))
WINDOW card_in_set AS (PARTITION BY name_key, set_key)
QUALIFY row_number() OVER (PARTITION BY name_key, set_key ORDER BY {BEST_FIRST}, was_stored DESC) = 1"""


def _query_for_run(run: int, query: str) -> str:
    """Build SQL that restricts a scanning query to the scans of publish run 1 or 2."""
    return f"""WITH card_pages AS (
        FROM main.card_pages
        WINDOW scan AS (PARTITION BY scan_id, set_slug)
        QUALIFY if(max(epoch(fetched_at)) OVER scan < epoch(DATE '2025-05-01'), 1, 2) = {run})
    SELECT *, {run} AS written_by FROM ({query})"""


def _output_stats(price_col: str, count_expr: str = "*") -> str:
    """Build SQL aggregates for an output's row counts and price range."""
    counts = f"count({count_expr}) AS n_rows, count({price_col}) AS n_priced"
    return f"{counts}, min({price_col}) AS min_price, max({price_col}) AS max_price"


def _outputs_after_run(run: int) -> str:
    """Build SQL that summarizes the outputs after the given publish run."""
    return f"""WITH RECURSIVE
    in_force AS (SELECT set_slug, max(written_by) AS written_by FROM written WHERE written_by <= {run} GROUP BY ALL),
    listings AS (
        SELECT if(COLUMNS(*) IN {NULL_TOKENS}, NULL, COLUMNS(*))
        FROM (SELECT * EXCLUDE (written_by) REPLACE (price::VARCHAR AS price)
              FROM snapshots SEMI JOIN in_force USING (set_slug, written_by))),
    {CASCADE}
    SELECT {run} AS run, 'snapshot:' || set_slug AS output, {_output_stats("price", "s.set_slug")}, written_by
    FROM in_force LEFT JOIN snapshots s USING (set_slug, written_by) GROUP BY ALL
    UNION ALL SELECT {run}, 'clean_prices', {_output_stats("price_market")}, {run} FROM clean
    UNION ALL SELECT {run}, 'best_prices', {_output_stats("price_market")}, {run} FROM best
    UNION ALL SELECT {run}, 'priced_catalog', {_output_stats("price_market")}, {run} FROM priced_catalog
    UNION ALL SELECT {run}, 'labelled', {_output_stats("price_market", "price_market")}, {run} FROM priced_catalog"""


PUBLISH_CURRENT_OUTPUTS = f"""
WITH written AS MATERIALIZED (
         ({_query_for_run(1, SETS_WITH_SNAPSHOTS)}) UNION ALL ({_query_for_run(2, SETS_WITH_SNAPSHOTS)})),
     snapshots AS MATERIALIZED (({_query_for_run(1, SNAPSHOT_SETS)}) UNION ALL ({_query_for_run(2, SNAPSHOT_SETS)}))
({_outputs_after_run(1)}) UNION ALL ({_outputs_after_run(2)})"""
