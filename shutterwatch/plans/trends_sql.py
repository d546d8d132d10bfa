"""SQL equivalents of the trend jobs."""

from shutterwatch import census
from shutterwatch.plans.shared_sql import (
    FILLED,
    HAS_FINITE_NUMERICS,
    IS_ACTIVE,
    MERGED,
    RISKS,
    USABLE_ROWS,
    clean_text,
    build_spellings_cte,
)

AREAS_BY_RISK = f"""
WITH {RISKS}
SELECT id_barrio_local, count(*) AS row_count, count(DISTINCT id_local) AS premises,
       count(*) FILTER (risk >= 0.5) AS at_risk_rows, avg(risk) AS mean_risk,
       avg(1 - actividad) FILTER (actividad IN (0, 1)) AS observed_inactive_rate,
       (row_number() OVER (ORDER BY avg(risk) DESC, id_barrio_local))::INT AS risk_rank
FROM risks WHERE fecha_reporte >= 202401 AND id_barrio_local IS NOT NULL GROUP BY id_barrio_local
"""

YEARLY_ACTIVITY = f"""
WITH {build_spellings_cte([census.SECTION, census.STATUS])}, {FILLED},
totals AS (
    SELECT anio, id_distrito_local, section AS desc_seccion, count(*) AS row_count,
           count(*) FILTER (is_active) AS active_rows, count(DISTINCT id_local) AS premises,
           active_rows / row_count AS active_rate
    FROM (SELECT anio, id_distrito_local, id_local, {clean_text(census.SECTION)} AS section, {IS_ACTIVE} AS is_active
          FROM filled)
    WHERE anio IS NOT NULL AND id_distrito_local IS NOT NULL AND section IS NOT NULL
    GROUP BY anio, id_distrito_local, section
)
SELECT totals.*, earlier.active_rate AS previous_rate
FROM totals LEFT JOIN (SELECT * REPLACE (anio + 1 AS anio) FROM totals) earlier
USING (anio, id_distrito_local, desc_seccion)
"""

MONTHLY_CLOSURES = f"""
WITH {build_spellings_cte([census.STATUS])}, {MERGED},
states AS (
    SELECT id_local, fecha_reporte, bool_or({IS_ACTIVE}) AS is_active FROM merged
    WHERE id_local IS NOT NULL AND fecha_reporte >= 0 AND mes BETWEEN 1 AND 12 GROUP BY id_local, fecha_reporte
)
SELECT later.fecha_reporte, count(*) AS premises, count(*) FILTER (later.is_active) AS active_premises,
       count(*) FILTER (earlier.is_active > later.is_active) AS closures,
       count(*) FILTER (earlier.is_active < later.is_active) AS reopenings,
       count(*) FILTER (earlier.is_active IS NULL) AS first_seen
FROM states later ASOF LEFT JOIN states earlier
ON later.id_local = earlier.id_local AND later.fecha_reporte > earlier.fecha_reporte
GROUP BY later.fecha_reporte
"""

CLOSURE_CASES = f"""
WITH {USABLE_ROWS},
months AS (
    SELECT *, fecha_reporte // 100 * 12 + fecha_reporte % 100 AS month_no FROM usable
    WHERE id_local IS NOT NULL AND fecha_reporte >= 0 AND fecha_reporte % 100 BETWEEN 1 AND 12
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id_local, fecha_reporte)
),
pasts AS (
    SELECT now.row_id, list(past.actividad ORDER BY past.month_no DESC) AS labels
    FROM months now JOIN months past ON past.id_local = now.id_local AND past.month_no <= now.month_no GROUP BY ALL
)
SELECT now.id_local, now.fecha_reporte, now.row_id, len(labels)::INT AS months_seen, list_avg(labels) AS active_share,
       (list_position(list_append(labels, 0), 0) - 1)::INT AS open_streak, 1 - later.actividad AS closes,
       coalesce(later.fecha_reporte < 202401, false) AS is_train
FROM months now JOIN pasts USING (row_id)
LEFT JOIN months later ON later.id_local = now.id_local AND later.month_no = now.month_no + 3
WHERE now.actividad = 1
"""

VACANT_LOCATIONS = f"""
WITH latest AS (
    FROM premises_panel WHERE id_local IS NOT NULL AND fecha_reporte IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_local ORDER BY fecha_reporte DESC, row_id DESC) = 1
),
options AS (
    SELECT * REPLACE (coalesce(candidate_section, desc_seccion) AS desc_seccion, row_number() OVER () AS row_id),
           latest.row_id AS record_id
    FROM latest, (SELECT desc_seccion AS candidate_section FROM premises_panel UNION SELECT NULL)
    WHERE fecha_reporte >= 202401 AND actividad = 0 AND {HAS_FINITE_NUMERICS}
),
scored AS (
    WITH premises_panel AS (FROM options), {RISKS}
    SELECT *, max(risk) FILTER (candidate_section IS NULL) OVER (PARTITION BY id_local) AS unchanged_risk FROM risks
)
SELECT id_local, candidate_section, record_id AS row_id, id_barrio_local, 1 - risk AS score,
       unchanged_risk - risk AS score_gain,
       (row_number() OVER (PARTITION BY candidate_section ORDER BY risk, id_local))::INT AS location_rank,
       (row_number() OVER (PARTITION BY id_local ORDER BY risk, candidate_section))::INT AS section_rank
FROM scored WHERE candidate_section IS NOT NULL
"""
