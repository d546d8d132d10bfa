"""SQL equivalent of the sector baseline job."""

from shutterwatch.plans.shared_sql import USABLE_ROWS, metrics

SECTOR_BASELINE = f"""
WITH {USABLE_ROWS},
rates AS (SELECT desc_seccion, sum(actividad) / count(*) AS rate FROM usable WHERE split_name = 'train' GROUP BY ALL),
scored AS (
    SELECT *, (score > 0.5)::INT AS prediction FROM (
        SELECT split_name, actividad,
               coalesce(rate, (SELECT sum(actividad) / count(*) FROM usable WHERE split_name = 'train')) AS score
        FROM usable LEFT JOIN rates USING (desc_seccion) WHERE split_name = 'test')
),
{metrics("scored", "split_name")}
SELECT count(*) FILTER (split_name = 'train') AS train_rows, count(*) FILTER (split_name = 'test') AS test_rows,
       count(*) FILTER (split_name = 'test' AND actividad = 1) AS test_active,
       (SELECT accuracy FROM metrics) AS accuracy, (SELECT auc FROM metrics) AS auc
FROM usable
"""
