"""Reference SQL queries for the scoring and evaluation jobs."""

from shutterwatch.learning.catalog import MODEL_NAMES
from shutterwatch.plans.shared_sql import (
    BOOSTER_LOG_ODDS,
    NETWORK_LOG_ODDS,
    PROFILES,
    metrics,
)

_LOGGED_METRICS = metrics("holdout_scores", "model_name")
_SAVED_SCORES = f"""{PROFILES}, {BOOSTER_LOG_ODDS}, {NETWORK_LOG_ODDS},
saved_scores AS (
    SELECT *, 1 / (1 + exp(-log_odds)) AS score, (log_odds > 0)::INT AS prediction
    FROM (SELECT 'booster' AS model_name, * FROM booster_odds UNION ALL SELECT 'network', * FROM network_odds)
    JOIN profiled USING (profile)
)"""

SAVED_MODEL_SCORES = f"""
WITH {_SAVED_SCORES}
SELECT model_name, row_id, log_odds, score, prediction
FROM (SELECT unnest(['booster', 'network']) AS model_name, row_id FROM premises_panel)
LEFT JOIN saved_scores USING (model_name, row_id)
"""

SAVED_MODEL_METRICS = f"""
WITH {_SAVED_SCORES}, {metrics("(FROM saved_scores WHERE fecha_reporte >= 202401)", "model_name")}
SELECT * EXCLUDE (row_count),
       auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM metrics
"""

SOFT_VOTES = """
WITH finite AS (FROM holdout_scores WHERE isfinite(score))
SELECT *, (score > 0.5)::INT AS prediction FROM (
    SELECT case_id, forest.actividad, (3 * forest.score + 2 * booster.score + network.score) / 6 AS score
    FROM finite forest JOIN finite booster USING (case_id) JOIN finite network USING (case_id)
    WHERE forest.model_name = 'random_forest' AND booster.model_name = 'boosted_trees' AND network.model_name = 'mlp')
"""

LEADERBOARD = rf"""
WITH {_LOGGED_METRICS}
SELECT model_name, array_to_string(list_transform(regexp_extract_all(replace(model_name, '_', ' '), '\pL+|\PL+'),
           lambda run: upper(run[1]) || lower(run[2:])), '') AS display_name,
       * EXCLUDE (model_name, row_count),
       (row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name))::INT AS auc_rank
FROM metrics
"""

CONFUSION_MATRICES = f"""
WITH {_LOGGED_METRICS}
SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS row_count
FROM metrics
"""

CLASSIFICATION_REPORT = f"""
WITH {_LOGGED_METRICS},
classes AS (
    SELECT model_name, '1' AS report_line, precision_score, recall, f1, tp + fn AS support, accuracy FROM metrics
    UNION ALL
    SELECT model_name, '0', coalesce(tn / nullif(tn + fn, 0), 0), specificity,
           coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0), tn + fp, accuracy FROM metrics
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', avg(precision_score), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(precision_score * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
"""

ROC_POINTS = """
WITH finite AS (FROM holdout_scores WHERE actividad IN (0, 1) AND isfinite(score)),
steps AS (
    SELECT model_name, score + 0 AS threshold, sum(actividad) AS p, sum(1 - actividad) AS n FROM finite GROUP BY ALL
    UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM finite
)
SELECT model_name, row_number() OVER along - 1 AS point_no, threshold,
       (sum(p) OVER along)::BIGINT AS tp, (sum(n) OVER along)::BIGINT AS fp,
       sum(p) OVER along / nullif(sum(p) OVER whole, 0) AS tpr, sum(n) OVER along / nullif(sum(n) OVER whole, 0) AS fpr
FROM steps
WINDOW whole AS (PARTITION BY model_name), along AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)
"""

BEST_PER_METRIC = f"""
WITH {_LOGGED_METRICS}
SELECT *, metric_value IS NOT NULL AND row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC NULLS LAST,
          list_position({list(MODEL_NAMES)}, model_name) NULLS LAST, model_name) = 1 AS is_best
FROM (SELECT model_name, unnest(['accuracy', 'precision', 'recall', 'f1', 'auc']) AS metric,
             unnest([accuracy, precision_score, recall, f1, auc]) AS metric_value FROM metrics)
"""

METRICS_BY_SLICE = f"""
WITH sliced AS (
    FROM (SELECT *, unnest(['month', 'barrio']) AS slice_kind, unnest([fecha_reporte, id_barrio_local]) AS slice_value
          FROM holdout_scores) WHERE slice_value IS NOT NULL
),
{metrics("sliced", "model_name, slice_kind, slice_value")}
SELECT model_name, slice_kind, slice_value, row_count, (tp + fn) / row_count AS active_rate,
       (tp + fp) / row_count AS predicted_rate, accuracy, specificity, auc
FROM metrics
"""
