"""Reference SQL for the final state of the streaming tables, after all input has been processed."""

from shutterwatch import census
from shutterwatch.plans.shared_sql import (
    AREA_METRICS,
    FILLED,
    IS_ACTIVE,
    MERGED,
    COORDINATES,
    RISKS,
    clean_text,
    build_spellings_cte,
)

CLEAN_RECORDS = f"""
WITH {build_spellings_cte([census.ACCESS, census.SECTION, census.STATUS])}, {MERGED}, {COORDINATES}, {AREA_METRICS}
SELECT row_id, id_local, fecha_reporte, id_barrio_local,
       {clean_text("merged.desc_tipo_acceso_local")} AS desc_tipo_acceso_local,
       {clean_text("merged.desc_seccion")} AS desc_seccion, {IS_ACTIVE}::INT AS actividad,
       latitud_local, longitud_local, renta_media, total_poblacion
FROM merged JOIN positions USING (row_id) LEFT JOIN area_figures USING (id_barrio_local, anio)
"""

REPAIRED_AREAS = f"WITH {FILLED} SELECT row_id, id_local, {', '.join(census.AREA_COLUMNS)}, donor_row_id FROM filled"

LATEST_STATUS = f"""
WITH {build_spellings_cte([census.STATUS])}, {MERGED}
SELECT id_local, row_id, fecha_reporte, rotulo, {IS_ACTIVE}::INT AS actividad,
       min(fecha_reporte) OVER (PARTITION BY id_local) AS first_period,
       count(*) OVER (PARTITION BY id_local) AS record_count
FROM merged WHERE id_local IS NOT NULL AND fecha_reporte IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_local ORDER BY fecha_reporte DESC, row_id DESC) = 1
"""

MONTHLY_ACTIVITY = f"""
WITH {build_spellings_cte([census.STATUS])}, {MERGED}
SELECT fecha_reporte, id_distrito_local, count(*) AS row_count, count(*) FILTER (is_active) AS active_rows,
       count(*) FILTER (NOT is_complete) AS incomplete_rows, active_rows / row_count AS active_rate
FROM (SELECT *, {IS_ACTIVE} AS is_active FROM merged) GROUP BY fecha_reporte, id_distrito_local
"""

RISK_ALERTS = f"""
WITH {RISKS}
SELECT fecha_reporte, id_barrio_local, count(*) AS row_count, count(*) FILTER (risk >= 0.5) AS at_risk_rows,
       avg(risk) AS mean_risk, avg(risk) > 0.35 AS is_alert
FROM risks WHERE fecha_reporte IS NOT NULL AND id_barrio_local IS NOT NULL GROUP BY fecha_reporte, id_barrio_local
"""
