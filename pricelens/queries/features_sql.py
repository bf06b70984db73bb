"""DuckDB reference SQL for the feature queries."""

from collections.abc import Sequence

from pricelens.learning.spec import CATEGORY_COLUMNS, NUMBER_COLUMNS
from pricelens.queries.labels_sql import GROUP_SPLIT, LABEL_PRICE_TIER, LABELLED


def term_counts(relation: str, key: str) -> str:
    """Build SQL that counts term occurrences in each description of a relation."""
    return rf"""
    SELECT {key}, term, count(*) AS term_count
    FROM (SELECT {key}, unnest(words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]))
                     AS term
          FROM (SELECT {key}, regexp_extract_all(lower(description), '[\pL\pN_]{{2,}}') AS words FROM {relation}))
    GROUP BY ALL"""


def _unpivot_columns(columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT row_id, {index} AS place, '{name}' AS feature, "{name}" AS cell, NOT isnan(price_market) AS fitted
            FROM training_rows"""
        for index, name in enumerate(columns)
    )


TEXT = f"""
counts AS ({term_counts("training_rows", "row_id")}),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_freq, total_count,
           ln((1 + (SELECT count(*) FROM priced)) / (1 + doc_freq)) + 1 AS idf
    FROM (SELECT term, count(*) AS doc_freq, sum(term_count)::BIGINT AS total_count
          FROM counts SEMI JOIN priced USING (row_id) GROUP BY term HAVING doc_freq >= 3
          ORDER BY total_count DESC, term LIMIT 30000)),
weights AS (
    SELECT row_id, term, term_index,
           term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY row_id)) AS weight
    FROM counts JOIN vocabulary USING (term))"""

CATEGORIES = f"""
category_cells AS ({_unpivot_columns(CATEGORY_COLUMNS)}),
slots AS (
    SELECT feature, cell AS category, count(*) AS n, (row_number() OVER (ORDER BY place, cell) - 1)::INT AS slot
    FROM category_cells WHERE fitted AND cell IS NOT NULL GROUP BY place, feature, cell),
filled_categories AS (
    SELECT row_id, feature, coalesce(cell, commonest) AS category
    FROM category_cells
    JOIN (SELECT feature, first(category ORDER BY n DESC, category) AS commonest FROM slots GROUP BY feature)
    USING (feature)),
indicators AS (SELECT row_id, feature, category, slot FROM filled_categories JOIN slots USING (feature, category))"""

NUMBERS = f"""
filled_numbers AS (
    SELECT *, if(isfinite(cell), cell, middle) AS filled
    FROM (SELECT *, median(cell) FILTER (fitted AND isfinite(cell)) OVER (PARTITION BY feature) AS middle
          FROM ({_unpivot_columns(NUMBER_COLUMNS)}))
    WHERE middle IS NOT NULL),
scales AS (
    SELECT feature, row_number() OVER (ORDER BY place) - 1 AS slot,
           if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
    FROM filled_numbers WHERE fitted GROUP BY feature, place),
scaled_numbers AS (
    SELECT row_id, feature, slot, filled, filled / scale AS scaled FROM filled_numbers JOIN scales USING (feature))"""

FINITE_NUMBERS = ", ".join(
    f'if(isfinite("{name}"), "{name}", NULL) AS "{name}"' for name in NUMBER_COLUMNS
)
FILLED_CATEGORIES = ", ".join(
    f"max(category) FILTER (feature = '{name}') AS {name}" for name in CATEGORY_COLUMNS
)

SELECT_FEATURES = f"""WITH {LABELLED}
SELECT row_id, name, price_tier, coalesce(description, '') AS description, {", ".join(CATEGORY_COLUMNS)},
       {FINITE_NUMBERS}
FROM labelled"""

TEXT_TERMS = (
    f"SELECT id AS card_id, term, term_count FROM ({term_counts('cards', 'id')})"
)

FIT_VOCABULARY = f"WITH {LABELLED}, {TEXT} SELECT * FROM vocabulary"

TFIDF_FEATURES = f"WITH {LABELLED}, {TEXT} SELECT * FROM weights"

IMPUTE_CATEGORIES = f"""WITH {CATEGORIES}
SELECT row_id, {FILLED_CATEGORIES}
FROM (SELECT row_id FROM training_rows) LEFT JOIN filled_categories USING (row_id) GROUP BY row_id"""

ONE_HOT_CATEGORIES = f"WITH {CATEGORIES} SELECT * FROM indicators"

IMPUTE_SCALE_NUMBERS = (
    f"WITH {NUMBERS} SELECT row_id, feature, filled, scaled FROM scaled_numbers"
)

ENTRIES = f"""{LABELLED}, {TEXT}, {CATEGORIES}, {NUMBERS},
entries(row_id, feature_index, feature_name, value) AS (
    SELECT row_id, term_index, 'text:' || term, weight FROM weights
    UNION ALL SELECT row_id, (SELECT count(*) FROM vocabulary) + slot, 'cat:' || feature || '=' || category, 1
              FROM indicators
    UNION ALL SELECT row_id, (SELECT count(*) FROM vocabulary) + (SELECT count(*) FROM slots) + slot,
                     'num:' || feature, scaled FROM scaled_numbers)"""

ASSEMBLE_FEATURES = f"""WITH {ENTRIES}
SELECT row_id, feature_index::INT AS feature_index, feature_name, value FROM entries WHERE value != 0"""

# Features are fitted on priced rows, so null out the test rows' prices to exclude them from the fit.
EXPORT_FEATURE_MATRIX = f"""
WITH sides AS MATERIALIZED (FROM ({GROUP_SPLIT}) JOIN ({LABEL_PRICE_TIER}) USING (row_id))
FROM (
    WITH training_rows AS (
        SELECT t.* REPLACE (if(split = 'train', t.price_market, NULL) AS price_market)
        FROM main.training_rows t JOIN sides USING (row_id)), {ENTRIES}
    SELECT row_id, price_tier, split,
           ((SELECT count(*) FROM vocabulary) + (SELECT count(*) FROM slots) + (SELECT count(*) FROM scales))::INT
               AS n_features,
           coalesce(list(feature_index::INT ORDER BY feature_index) FILTER (value != 0), []) AS feature_indices,
           coalesce(list(value ORDER BY feature_index) FILTER (value != 0), []) AS feature_values
    FROM sides LEFT JOIN entries USING (row_id) GROUP BY row_id, price_tier, split)"""
