"""Reference SQL queries for the cleaning jobs."""

from shutterwatch import census
from shutterwatch.plans.shared_sql import (
    AREA_METRICS,
    FILLED,
    IS_ACTIVE,
    MERGED,
    COORDINATES,
    clean_text,
    build_spellings_cte,
    strip_whitespace,
)

_CLEAN_TEXTS = ", ".join(
    f"{clean_text(f'record.{name}')} AS {name}" for name in census.TEXT_COLUMNS
)
_CODES = ", ".join(
    f"{strip_whitespace(name)} AS {name}" for name in census.CODE_COLUMNS
)
_RECODINGS = " ".join(
    f"WHEN '{status}' THEN '{recoded}'"
    for status, recoded in census.STATUS_RECODING.items()
)
_LABELS = f"""(SELECT CASE clean {_RECODINGS} ELSE clean END FROM spellings WHERE raw = record.desc_situacion_local)
    AS desc_situacion_recodificada, {IS_ACTIVE}::INT AS actividad"""

NORMALIZED_SIGNS = f"""
WITH {build_spellings_cte([census.SIGN])}
SELECT row_id, normalized AS rotulo_normalized FROM census_raw LEFT JOIN spellings ON raw = rotulo
"""

CLEAN_TEXT_COLUMNS = f"WITH {build_spellings_cte(census.TEXT_COLUMNS)} SELECT row_id, {_CLEAN_TEXTS} FROM census_raw record"

FILLED_AREAS = f"""
WITH {FILLED}
SELECT row_id, id_local, {", ".join(census.AREA_COLUMNS)},
       CASE WHEN is_complete THEN 'complete' WHEN donor_row_id IS NULL THEN 'no_donor' ELSE 'filled' END AS fill_status,
       donor_row_id
FROM filled
"""

PROJECTED_COORDINATES = f"WITH {COORDINATES} SELECT * FROM positions"

STATUS_LABELS = f"WITH {build_spellings_cte([census.STATUS])} SELECT row_id, {_LABELS} FROM census_raw record"

NORMALIZED_KEYS = (
    f"WITH {MERGED} SELECT row_id, id_local, anio, mes, {_CODES} FROM merged"
)

ENRICHED_RECORDS = f"""
WITH {MERGED}, {AREA_METRICS}
SELECT row_id, id_barrio_local, anio, renta_media, total_poblacion, source_rows IS NOT NULL AS is_matched
FROM merged LEFT JOIN area_figures USING (id_barrio_local, anio)
"""

CLEAN_CENSUS = f"""
WITH {build_spellings_cte(census.TEXT_COLUMNS)}, {FILLED}, {COORDINATES},
cleaned AS (
    SELECT row_id, id_local, fecha_reporte, anio, mes, id_distrito_local, id_barrio_local, {_CLEAN_TEXTS}, {_CODES},
           positions.* EXCLUDE (row_id), {_LABELS}
    FROM filled record JOIN positions USING (row_id)
)
SELECT * REPLACE (if(id_barrio_local = 206, 'palos de la frontera', desc_barrio_local) AS desc_barrio_local)
FROM cleaned
"""

BUILT_PANEL = f"""
WITH {AREA_METRICS}
SELECT row_id, id_local, fecha_reporte, {", ".join(census.AREA_COLUMNS)}, latitud_local, longitud_local,
       desc_tipo_acceso_local, desc_situacion_local, rotulo, id_seccion, desc_seccion, id_epigrafe, actividad,
       renta_media, total_poblacion
FROM ({CLEAN_CENSUS}) LEFT JOIN area_figures USING (id_barrio_local, anio)
"""

REFRESHED_PANEL = f"""
WITH earlier AS (
    WITH census_raw AS (
        FROM main.census_raw WHERE row_id < ALL (SELECT row_id FROM main.census_raw WHERE fecha_reporte = 202412)
    )
    SELECT row_id, panel AS old_row FROM ({BUILT_PANEL}) panel
)
SELECT *, bool_or(row_change != 'kept') OVER (PARTITION BY fecha_reporte) AS month_rewritten
FROM (
    SELECT panel.*, CASE WHEN earlier.row_id IS NULL THEN 'added' WHEN panel IS DISTINCT FROM old_row THEN 'repaired'
                         ELSE 'kept' END AS row_change
    FROM ({BUILT_PANEL}) panel LEFT JOIN earlier ON panel.row_id = earlier.row_id
)
"""

PANEL_WITHOUT_SUPERSEDED = f"""
WITH {MERGED},
latest AS (
    SELECT * EXCLUDE (row_id, id_local_twin, desc_situacion_local), max(row_id) AS last_row FROM merged GROUP BY ALL
),
superseded AS (
    SELECT row_id, fecha_reporte FROM merged WHERE id_local IS NOT NULL AND row_id NOT IN (SELECT last_row FROM latest)
),
earlier AS (SELECT row_id, panel AS old_row FROM ({BUILT_PANEL}) panel),
remaining AS (WITH census_raw AS (FROM main.census_raw ANTI JOIN superseded USING (row_id)) FROM ({BUILT_PANEL}))
SELECT *, bool_or(row_change != 'kept') OVER (PARTITION BY fecha_reporte) AS month_rewritten
FROM (
    SELECT panel.*, if(panel IS DISTINCT FROM old_row, 'repaired', 'kept') AS row_change
    FROM remaining panel JOIN earlier ON panel.row_id = earlier.row_id
    UNION ALL BY NAME SELECT *, 'withdrawn' AS row_change FROM superseded
)
"""

PANEL_WITH_NEW_FIGURES = f"""
SELECT *, bool_or(row_change != 'kept') OVER (PARTITION BY fecha_reporte) AS month_rewritten
FROM (
    SELECT *, if(fecha_reporte >= 202400 AND coalesce(renta_media, total_poblacion) IS NOT NULL, 'repaired', 'kept')
              AS row_change
    FROM ({BUILT_PANEL})
)
"""
