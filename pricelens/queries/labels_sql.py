"""DuckDB reference SQL for the labelling and fold queries."""

from pricelens.queries.pricing_sql import threshold

LABELLED = f"""
priced AS (FROM training_rows WHERE NOT isnan(price_market)),
labelled AS (
    SELECT *, (price_market >= threshold)::INT AS price_tier
    FROM (SELECT *, {threshold("priced")} AS threshold FROM priced))"""

# Allocate fold IDs round-robin, then assign each tier's k-th row the k-th smallest ID allocated to that tier.
FOLDS = f"""{LABELLED},
dealt AS (
    SELECT price_tier, (row_number() OVER (ORDER BY first_row, row_id) - 1) % 3 AS fold
    FROM (SELECT *, min(row_id) OVER (PARTITION BY price_tier) AS first_row FROM labelled)),
folded AS (
    SELECT row_id, name, price_tier, fold::INT AS fold
    FROM (SELECT *, row_number() OVER (PARTITION BY price_tier ORDER BY row_id) AS k FROM labelled)
    JOIN (SELECT *, row_number() OVER (PARTITION BY price_tier ORDER BY fold) AS k FROM dealt) USING (price_tier, k))"""

TOP_FRACTION_THRESHOLDS = f"""WITH {LABELLED},
cuts AS (
    SELECT top_percent, n_priced, greatest(1, (n_priced * top_percent + 99) // 100) AS k, prices[k] AS threshold
    FROM (SELECT unnest([1, 5, 10, 20, 50]) AS top_percent, count(*) AS n_priced,
                 list(price_market ORDER BY price_market DESC) AS prices FROM priced))
SELECT *, (SELECT count(*) FROM priced WHERE price_market >= threshold) AS n_positive FROM cuts"""

LABEL_PRICE_TIER = (
    f"WITH {LABELLED} SELECT row_id, price_market, threshold, price_tier FROM labelled"
)

LABEL_STRICT_MATCHES = f"""WITH {LABELLED}, in_own_set AS (FROM labelled WHERE match_level = 'name+set')
SELECT row_id, price_market, (price_market >= {threshold("in_own_set")})::INT AS strict_tier, price_tier
FROM in_own_set"""

GROUP_SPLIT = f"""WITH {LABELLED},
drawn AS (SELECT row_id, name, dense_rank() OVER (ORDER BY md5(concat_ws(':', '42', name))) AS place FROM priced)
SELECT row_id, name, if(place <= (max(place) OVER () + 4) // 5, 'test', 'train') AS split FROM drawn"""

STRATIFIED_FOLDS = f"WITH {FOLDS} SELECT row_id, price_tier, fold FROM folded"

FOLD_LEAKAGE = f"""WITH {FOLDS}
SELECT fold, count(*) AS n_rows, count(*) FILTER (price_tier = 1) AS n_positive, count(*) FILTER (leaked) AS n_leaked,
       count(*) FILTER (leaked AND price_tier = 1) AS n_leaked_positive,
       count(DISTINCT name) FILTER (leaked) AS n_leaked_names, n_leaked / n_rows AS leaked_share
FROM (SELECT *, EXISTS (FROM folded other WHERE other.name = f.name AND other.fold != f.fold) AS leaked FROM folded f)
GROUP BY fold"""

BALANCED_WEIGHTS = f"""WITH {LABELLED}
SELECT row_id, price_tier,
       count(*) OVER () / (count(DISTINCT price_tier) OVER () * count(*) OVER (PARTITION BY price_tier)) AS weight
FROM labelled"""
