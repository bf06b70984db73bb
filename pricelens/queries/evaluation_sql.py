"""DuckDB reference SQL for the evaluation queries."""

LOGGED_PREDICTIONS = "predictions AS (FROM holdout_scores WHERE label IN (0, 1) AND prediction IN (0, 1))"

REPORT = """
per_tier AS (
    SELECT model_run, tier, count(*) FILTER (label = tier AND prediction = tier) AS hits,
           count(*) FILTER (label = tier) AS support,
           if(hits = 0, 0, hits / count(*) FILTER (prediction = tier)) AS p, if(hits = 0, 0, hits / support) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest([0, 1]) AS tier FROM predictions) GROUP BY model_run, tier),
report(model_run, entry, "precision", recall, f1, support) AS (
    SELECT model_run, if(tier = 1, 'high', 'low'), p, r, f, support FROM per_tier
    UNION ALL SELECT model_run, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
              FROM per_tier GROUP BY model_run
    UNION ALL SELECT model_run, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
              FROM per_tier GROUP BY model_run
    UNION ALL SELECT model_run, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
                     sum(f * support) / sum(support), sum(support)::BIGINT FROM per_tier GROUP BY model_run)"""

CURVE = """
scored AS (FROM holdout_scores WHERE label IN (0, 1) AND NOT isnan(probability)),
points AS (
    SELECT model_run, threshold, tp, fp, tp / (tp + fp) AS "precision", if(tp = 0, 0, tp / positives) AS recall
    FROM (SELECT DISTINCT model_run, probability AS threshold, count(*) FILTER (label = 1) OVER at_or_above AS tp,
                 count(*) FILTER (label = 0) OVER at_or_above AS fp,
                 sum(label) OVER (PARTITION BY model_run) AS positives
          FROM scored WINDOW at_or_above AS (PARTITION BY model_run ORDER BY probability DESC))),
best_points AS (
    SELECT model_run, threshold, "precision", recall, 2 * ("precision" * recall) / ("precision" + recall + 1e-12) AS f1
    FROM points QUALIFY row_number() OVER (PARTITION BY model_run ORDER BY f1 DESC, threshold) = 1)"""

CONFUSION_MATRIX = f"""WITH {LOGGED_PREDICTIONS}
SELECT model_run, if(a = 1, 'high', 'low') AS actual, if(p = 1, 'high', 'low') AS predicted,
       count(*) FILTER (label = a AND prediction = p) AS n_rows
FROM (SELECT *, unnest([0, 0, 1, 1]) AS a, unnest([0, 1, 0, 1]) AS p FROM predictions) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"WITH {LOGGED_PREDICTIONS}, {REPORT} SELECT * FROM report"

# Compute AUC from the Mann-Whitney U statistic: sum the ranks of the positives, using the mean rank for ties.
ROC_AUC = f"""WITH {CURVE}
SELECT model_run, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
      FROM scored WINDOW rising AS (PARTITION BY model_run ORDER BY probability))
GROUP BY model_run"""

PRECISION_RECALL_CURVE = f"""WITH {CURVE}
SELECT model_run, row_number() OVER (PARTITION BY model_run ORDER BY threshold NULLS LAST) - 1 AS point_index,
       threshold, tp, fp, "precision", recall
FROM (FROM points UNION ALL SELECT DISTINCT model_run, NULL, 0, 0, 1, 0 FROM points)"""

BEST_F1_THRESHOLD = f"WITH {CURVE} SELECT * FROM best_points"

REPORT_AT_BEST_THRESHOLD = f"""WITH {CURVE},
predictions AS (
    SELECT model_run, label, (probability >= threshold)::INT AS prediction
    FROM scored JOIN best_points USING (model_run)),
{REPORT}
SELECT model_run, entry, threshold, r."precision", r.recall, r.f1, support
FROM report r JOIN best_points USING (model_run)"""
