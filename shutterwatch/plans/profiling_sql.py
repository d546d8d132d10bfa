"""Reference SQL for the profiling jobs."""

from shutterwatch import census
from shutterwatch.plans.inputs import CENSUS, PANEL
from shutterwatch.plans.shared_sql import SPLIT, build_spellings_cte

_AS_TEXT = "if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)::VARCHAR)"

COLUMN_PROFILES = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name, (cid + 1)::INT AS column_pos,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type,
       (SELECT count(*) FROM {table}) AS row_count, (SELECT count(*) FROM {table}) - filled AS null_count
FROM (UNPIVOT (SELECT count({_AS_TEXT}) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled)
JOIN pragma_table_info('{table}') ON name = column_name
""" for table in (CENSUS, PANEL))

DUPLICATE_COUNTS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count, count(*) AS distinct_rows,
       (SELECT count(*) FROM {table}) - count(*) AS duplicate_rows
FROM (SELECT DISTINCT {_AS_TEXT} FROM (SELECT * EXCLUDE (row_id) FROM {table}))
""" for table in (CENSUS, PANEL))

SPELLING_VARIANTS = f"""
WITH {build_spellings_cte(census.TEXT_COLUMNS)},
uses AS (
    SELECT column_name, raw, count(*) AS row_count
    FROM (UNPIVOT census_raw ON {", ".join(census.TEXT_COLUMNS)} INTO NAME column_name VALUE raw) GROUP BY ALL
)
SELECT column_name, clean AS clean_value, sum(row_count)::BIGINT AS row_count, count(*) AS raw_spellings,
       first(raw ORDER BY uses.row_count DESC, raw) AS top_spelling
FROM uses JOIN spellings USING (raw) GROUP BY column_name, clean
"""

CLASS_BALANCE = f"""
SELECT *, row_count / sum(row_count) OVER split AS class_share,
       sum(row_count) OVER split / (count(*) OVER split * row_count) AS class_weight
FROM (SELECT split_name, actividad, count(*) AS row_count
      FROM (SELECT unnest(['all', {SPLIT}]) AS split_name, actividad FROM premises_panel)
      WHERE split_name IS NOT NULL AND actividad IN (0, 1) GROUP BY ALL)
WINDOW split AS (PARTITION BY split_name)
"""

CARDINALITIES = f"""
SELECT column_name, distinct_values, column_name IN {census.CATEGORICAL_COLUMNS} AS is_candidate,
       is_candidate AND distinct_values <= 30 AS is_encoded
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM premises_panel) ON COLUMNS(*)
      INTO NAME column_name VALUE distinct_values)
JOIN pragma_table_info('premises_panel') ON name = column_name WHERE type = 'VARCHAR'
"""

INPUT_VIOLATIONS = f"""
SELECT split_name, check_name, count(row_id) AS row_count,
       count(row_id) FILTER (CASE check_name
           WHEN 'period_missing' THEN fecha_reporte IS NULL
           WHEN 'label_missing' THEN actividad IS NULL
           WHEN 'label_not_binary' THEN actividad NOT IN (0, 1)
           WHEN 'feature_missing' THEN coalesce(isnan(renta_media), true) OR coalesce(isnan(total_poblacion), true)
           ELSE isinf(renta_media) OR isinf(total_poblacion) END) AS violations,
       violations = 0 AS passed
FROM (SELECT split_name, unnest(
          ['period_missing', 'label_missing', 'label_not_binary', 'feature_missing', 'feature_infinite']) AS check_name
      FROM (SELECT unnest(['train', 'test', 'none']) AS split_name))
LEFT JOIN premises_panel ON split_name = coalesce({SPLIT}, 'none') GROUP BY split_name, check_name
"""
