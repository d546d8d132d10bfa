"""Reference SQL for the feature preparation jobs."""

from shutterwatch.plans.shared_sql import CATEGORY_VALUES, FEATURE_CELLS, SPLIT, levels

_CORRELATIONS = f"""{FEATURE_CELLS},
products AS (
    SELECT a.feature_pos AS pos_a, b.feature_pos AS pos_b, least(abs(fsum(a.scaled * b.scaled)) / count(*), 1) AS abs_r
    FROM scaled_cells a JOIN scaled_cells b USING (row_id)
    WHERE a.split_name = 'train' AND a.feature_pos < b.feature_pos GROUP BY ALL
),
correlations AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, if(a.varies AND b.varies, abs_r, NULL) AS abs_r
    FROM scaler a JOIN scaler b ON a.feature_pos < b.feature_pos
    LEFT JOIN products ON pos_a = a.feature_pos AND pos_b = b.feature_pos
)"""

PREPARED_FEATURES = f"""
WITH {FEATURE_CELLS}
SELECT row_id, split_name, actividad, list(raw ORDER BY feature_pos) AS raw_values,
       list(scaled ORDER BY feature_pos) AS scaled_values
FROM scaled_cells GROUP BY ALL
"""

RELOADED_INCOME = f"""
WITH {FEATURE_CELLS}
SELECT row_id, split_name, actividad, raw AS renta_media, scaled AS renta_scaled, scaled AS renta_rescaled
FROM scaled_cells WHERE feature_pos = 1
"""

ALIGNED_INDICATORS = f"""
WITH {levels("fecha_reporte < 202401")},
compared AS (
    SELECT row_id, {SPLIT} AS split_name, levels.*, {CATEGORY_VALUES}[column_pos] = level AS is_hot
    FROM premises_panel LEFT JOIN levels ON true WHERE fecha_reporte IS NOT NULL
)
SELECT row_id, split_name,
       coalesce(list(coalesce(is_hot::INT, 0) ORDER BY column_pos, level) FILTER (level_pos > 1), []) AS indicators,
       coalesce(list(feature ORDER BY column_pos) FILTER (is_hot AND level_pos > 1), []) AS hot_features,
       count(is_hot) FILTER (level_pos = 1) > count(*) FILTER (is_hot) AS has_unseen
FROM compared GROUP BY row_id, split_name
"""

SCALER_STATISTICS = f"""
WITH {FEATURE_CELLS}
SELECT feature, feature_pos, train_mean, train_scale, avg(scaled) FILTER (split_name = 'test') AS test_mean_scaled
FROM scaler LEFT JOIN scaled_cells USING (feature_pos) GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"WITH {_CORRELATIONS} SELECT * FROM correlations"

INCOME_CORRELATIONS = f"""
WITH {_CORRELATIONS}
SELECT feature_b AS feature, abs_r, coalesce(abs_r > 0.7, false) AS is_high
FROM correlations WHERE feature_a = 'renta_media'
"""

SCREENING_RESULTS = f"""
WITH {_CORRELATIONS}
SELECT feature, CASE WHEN varies IS NOT TRUE THEN 'low_variance' WHEN max(abs_r) > 0.95 THEN 'correlated'
                     ELSE 'kept' END AS verdict, max(abs_r) AS max_abs_r
FROM scaler LEFT JOIN correlations ON feature = feature_b GROUP BY feature, varies
"""
