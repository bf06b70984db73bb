"""DuckDB SQL for the output of the streaming queries after all input has been processed."""

from pricelens.queries.files_sql import DUMPS
from pricelens.queries.pricing_sql import (
    ARCHIVE,
    BEST_FIRST,
    CASCADE,
    CLEANING,
    PAYLOAD,
    VALID_PRICE,
)
from pricelens.queries.scanning_sql import LAST_VARIANT_LISTINGS, SCANS

STREAM_CARD_LISTINGS = LAST_VARIANT_LISTINGS

STREAM_SET_SNAPSHOTS = f"""WITH {SCANS}
SELECT set_slug, page_offset, card_index::INT AS card_index, scan_id, name, rarity,
       final.printing AS variant, final.condition AS condition, final.price AS price
FROM complete_cards WHERE recency = 1"""

STREAM_PRICE_FILES = f"""WITH {DUMPS}, {CLEANING}
SELECT file_name, set_slug, name, variant, condition, rarity, price_market, set_name FROM clean"""

STREAM_BEST_PRICES = f"""WITH {ARCHIVE}, {CLEANING}
SELECT *, count(*) OVER (PARTITION BY name_key, set_key) AS n_listings
FROM mapped QUALIFY row_number() OVER (PARTITION BY name_key, set_key ORDER BY {BEST_FIRST}) = 1"""

STREAM_PRICED_CATALOG = f"""WITH RECURSIVE {ARCHIVE}, {CASCADE}
SELECT link_id, {PAYLOAD}, match_stage, match_level FROM priced_catalog"""

STREAM_TOP_CARDS = f"""
SELECT set_slug, row_number() OVER (PARTITION BY set_slug ORDER BY price_market DESC, name)::INT AS card_rank,
       name, price_market
FROM (SELECT set_slug, name, max(try_cast(price AS DOUBLE)) AS price_market FROM price_listings
      WHERE set_slug IS NOT NULL AND name IS NOT NULL AND {VALID_PRICE} GROUP BY ALL)
QUALIFY card_rank <= 10"""

STREAM_DAILY_INTAKE = f"""
SELECT make_timestamp(epoch_us(scanned_at))::DATE AS scan_date, set_slug, count(*) AS n_listings,
       count(*) FILTER (kind = 'denied') AS n_denied, count(*) FILTER (kind = 'unusable') AS n_unusable,
       count(*) FILTER (kind = 'clean') AS n_clean, max(try_cast(price AS DOUBLE)) FILTER (kind = 'clean') AS max_price
FROM (SELECT *, CASE WHEN denied THEN 'denied' WHEN {VALID_PRICE} THEN 'clean' ELSE 'unusable' END AS kind
      FROM price_listings LEFT JOIN slug_rules USING (set_slug))
GROUP BY ALL"""
