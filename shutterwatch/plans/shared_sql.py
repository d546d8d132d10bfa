"""Common table expressions (CTEs) and predicates shared across the jobs' reference SQL."""

import sys
import unicodedata
from collections.abc import Sequence

from shutterwatch import census


def quoted(text: str) -> str:
    """Escape and quote ``text`` as an SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def _build_ascii_folding_map() -> dict[int, str]:
    """Map decomposable code points to their ASCII equivalents, since DuckDB has no built-in NFKD normalisation."""
    code_points = (
        code
        for code in range(128, sys.maxunicode + 1)
        if unicodedata.decomposition(chr(code))
    )
    ascii_by_code = {
        code: unicodedata.normalize("NFKD", chr(code).lower()).encode("ascii", "ignore")
        for code in code_points
    }
    return {
        code: ascii_bytes.decode()
        for code, ascii_bytes in ascii_by_code.items()
        if ascii_bytes
    }


_ASCII_FOLDING_MAP = _build_ascii_folding_map()
_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x85]"


def strip_whitespace(text: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def build_spellings_cte(columns: Sequence[str]) -> str:
    """Build the ``spellings(raw, normalized, clean)`` CTE for the distinct values in the given census columns."""
    corrected_expr = "replace(lower(normalized), '0', 'o')"
    for misspelling, correction in census.TEXT_CORRECTIONS:
        corrected_expr = (
            f"replace({corrected_expr}, {quoted(misspelling)}, {quoted(correction)})"
        )
    return f"""
folds AS (SELECT unnest({list(_ASCII_FOLDING_MAP)}) AS code, unnest([{", ".join(map(quoted, _ASCII_FOLDING_MAP.values()))}]) AS plain),
texts AS (
    SELECT raw, list_append(regexp_extract_all({strip_whitespace("raw")}, '(?s).'), chr(128)) AS letters
    FROM (SELECT DISTINCT unnest([{", ".join(columns)}]) AS raw FROM census_raw) WHERE raw IS NOT NULL
),
normalized_texts AS (
    SELECT raw, string_agg(if(unicode(letter) < 128, lower(letter), coalesce(plain, '')), '' ORDER BY pos) AS normalized
    FROM (SELECT raw, unnest(letters) AS letter, generate_subscripts(letters, 1) AS pos FROM texts)
    LEFT JOIN folds ON code = unicode(letter) GROUP BY raw
),
spellings AS MATERIALIZED (
    SELECT raw, normalized, trim(regexp_replace({corrected_expr}, '{_WHITESPACE_PATTERN}+', ' ', 'g')) AS clean FROM normalized_texts
)"""


def clean_text(column: str) -> str:
    """Build a subquery that looks up a column's cleaned value. Requires the CTE from :func:`build_spellings_cte`."""
    return f"(SELECT clean FROM spellings WHERE raw = {column})"


DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_decimal(text: str, padding: str = " ") -> str:
    """Build an expression that parses ``text`` as a double, returning null for malformed or non-finite values."""
    cast_expr = f"try_cast(regexp_extract({text}, '{DECIMAL_PATTERN}') AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{padding}*{DECIMAL_PATTERN}{padding}*') AND isfinite({cast_expr}), {cast_expr}, NULL)"


IS_ACTIVE = f"coalesce({clean_text(census.STATUS)} = 'abierto', false)"
IS_COMPLETE = (
    "(" + " AND ".join(f"{name} IS NOT NULL" for name in census.AREA_COLUMNS) + ")"
)
HAS_FINITE_NUMERICS = "isfinite(renta_media) AND isfinite(total_poblacion)"
SPLIT = "CASE WHEN fecha_reporte < 202401 THEN 'train' WHEN fecha_reporte >= 202401 THEN 'test' END"

MERGED = f"""
merged AS (
    SELECT * REPLACE (coalesce(id_local, id_local_twin) AS id_local), {IS_COMPLETE} AS is_complete,
           floor(fecha_reporte / 100)::INT AS anio, ((fecha_reporte % 100 + 100) % 100)::INT AS mes
    FROM census_raw
)"""

FILLED = f"""{MERGED},
donors AS (FROM merged WHERE is_complete QUALIFY row_number() OVER (PARTITION BY id_local ORDER BY row_id) = 1),
filled AS (
    SELECT m.* REPLACE ({", ".join(f"coalesce(d.{name}, m.{name}) AS {name}" for name in census.AREA_COLUMNS)}),
           d.row_id AS donor_row_id
    FROM merged m LEFT JOIN donors d ON if(m.is_complete, NULL, m.id_local) = d.id_local
)"""

# The constants are the scaled rectifying radius and the Krüger coefficients of the WGS84 ellipsoid.
COORDINATES = f"""
grid AS (
    SELECT row_id, {parse_decimal(census.EASTING, "[[:space:]]")} AS x, {parse_decimal(census.NORTHING, "[[:space:]]")} AS y,
           x > 0 AND x <= 1000000 AND y > 0 AND y <= 9400000 AS is_known,
           if(is_known, y, NULL) / 6364902.166165085e0 AS xi,
           if(is_known, x - 500000, NULL) / 6364902.166165085e0 AS eta
    FROM census_raw
),
sphere AS (
    SELECT *,
           xi - 8.377321640579488e-4 * sin(2 * xi) * cosh(2 * eta) - 5.905870152220203e-8 * sin(4 * xi) * cosh(4 * eta)
              - 1.673482665283997e-10 * sin(6 * xi) * cosh(6 * eta) - 2.1648e-13 * sin(8 * xi) * cosh(8 * eta) AS u,
           eta - 8.377321640579488e-4 * cos(2 * xi) * sinh(2 * eta) - 5.905870152220203e-8 * cos(4 * xi) * sinh(4 * eta)
               - 1.673482665283997e-10 * cos(6 * xi) * sinh(6 * eta) - 2.1648e-13 * cos(8 * xi) * sinh(8 * eta) AS v,
           asin(sin(u) / cosh(v)) AS chi
    FROM grid
),
positions AS (
    SELECT row_id, x AS coordenada_x_local, y AS coordenada_y_local,
           degrees(chi + 3.356551469132832e-3 * sin(2 * chi) + 6.571872710798e-6 * sin(4 * chi)
                   + 1.76465e-8 * sin(6 * chi) + 5.388e-11 * sin(8 * chi)) AS latitud_local,
           degrees(atan2(sinh(v), cos(u))) - 3 AS longitud_local
    FROM sphere
)"""

AREA_METRICS = """
area_values AS (
    SELECT id_barrio_local, anio, count(*) AS source_rows,
           list_distinct(list(if(isfinite(renta_media), renta_media, NULL))) AS incomes,
           list_distinct(list(if(isfinite(total_poblacion), total_poblacion, NULL))) AS populations
    FROM area_indicators WHERE id_barrio_local IS NOT NULL AND anio IS NOT NULL GROUP BY ALL
),
area_figures AS (
    SELECT id_barrio_local, anio, if(len(incomes) = 1, incomes[1], NULL) AS renta_media,
           if(len(populations) = 1, populations[1], NULL) AS total_poblacion, source_rows,
           len(incomes) > 1 OR len(populations) > 1 AS has_conflict
    FROM area_values
)"""

USABLE_ROWS = f"""
usable AS (
    SELECT *, {SPLIT} AS split_name FROM premises_panel
    WHERE fecha_reporte IS NOT NULL AND actividad IN (0, 1) AND {HAS_FINITE_NUMERICS}
)"""

CATEGORY_VALUES = f"[{', '.join(census.CATEGORICAL_COLUMNS)}]"


def levels(condition: str) -> str:
    """Build the ``levels(column_pos, level, level_pos, feature)`` CTE.

    It covers the low-cardinality categorical columns of the panel rows that match ``condition``.
    """
    return f"""
levels AS (
    SELECT column_pos, level, row_number() OVER (PARTITION BY column_pos ORDER BY level) AS level_pos,
           {list(census.CATEGORICAL_COLUMNS)}[column_pos] || '_' || level AS feature
    FROM (SELECT DISTINCT unnest([1, 2, 3]) AS column_pos, unnest({CATEGORY_VALUES}) AS level
          FROM premises_panel WHERE {condition})
    WHERE level IS NOT NULL QUALIFY count(*) OVER (PARTITION BY column_pos) <= 30
)"""


FEATURE_CELLS = f"""{USABLE_ROWS}, {levels("true")},
features AS (
    SELECT feature, (2 + row_number() OVER (ORDER BY column_pos, level))::INT AS feature_pos, column_pos, level
    FROM levels WHERE level_pos > 1
    UNION ALL VALUES ('renta_media', 1, NULL, NULL), ('total_poblacion', 2, NULL, NULL)
),
cells AS MATERIALIZED (
    SELECT row_id, split_name, actividad, feature_pos,
           CASE feature_pos WHEN 1 THEN renta_media WHEN 2 THEN total_poblacion
                ELSE coalesce({CATEGORY_VALUES}[column_pos] = level, false)::INT END AS raw
    FROM usable, features
),
scaler AS (
    SELECT feature, feature_pos, fsum(raw) / count(raw) AS train_mean, min(raw) < max(raw) AS varies,
           if(min(raw) = max(raw), 1, stddev_pop(raw)) AS train_scale
    FROM features LEFT JOIN (FROM cells WHERE split_name = 'train') USING (feature_pos) GROUP BY ALL
),
scaled_cells AS (
    SELECT cells.*, (raw - train_mean) / train_scale AS scaled FROM cells JOIN scaler USING (feature_pos)
)"""


def feature_value(name_expr: str) -> str:
    """Build an expression for a panel row's unscaled value of the feature named by ``name_expr``."""
    return f"""CASE {name_expr} WHEN 'renta_media' THEN renta_media WHEN 'total_poblacion' THEN total_poblacion
        WHEN 'desc_tipo_acceso_local_' || desc_tipo_acceso_local THEN 1
        WHEN 'desc_seccion_' || desc_seccion THEN 1 ELSE 0 END"""


PROFILES = f"""
profiled AS MATERIALIZED (
    SELECT *,
           min(row_id) OVER (PARTITION BY renta_media, total_poblacion, desc_tipo_acceso_local, desc_seccion) AS profile
    FROM premises_panel WHERE {HAS_FINITE_NUMERICS}
),
profiles AS (FROM profiled WHERE row_id = profile)"""

NETWORK_LOG_ODDS = f"""
links AS (SELECT unit_id, bias, out_weight, unnest(list_append(in_weights, NULL)) AS link FROM network_units),
network_odds AS (
    SELECT profile, sum(output ORDER BY unit_id) AS log_odds FROM (
        SELECT profile, unit_id, any_value(out_weight) * greatest(0, any_value(bias)
               + coalesce(sum(link.weight * {feature_value("link.feature")} ORDER BY link.feature), 0)) AS output
        FROM profiles, links GROUP BY profile, unit_id
    ) GROUP BY profile
)"""

BOOSTER_LOG_ODDS = f"""
steps AS (SELECT leaf_id, leaf_value, unnest(list_append(path_tests, NULL)) AS step FROM booster_leaves),
booster_odds AS (
    SELECT profile, sum(earned ORDER BY leaf_id) AS log_odds FROM (
        SELECT profile, leaf_id, any_value(leaf_value)
               * coalesce(bool_and(({feature_value("step.feature")} > step.threshold) = step.is_above), true)::INT
               AS earned
        FROM profiles, steps GROUP BY profile, leaf_id
    ) GROUP BY profile
)"""

RISKS = f"""{PROFILES}, {NETWORK_LOG_ODDS},
risks AS (SELECT *, 1 - 1 / (1 + exp(-log_odds)) AS risk FROM profiled JOIN network_odds USING (profile))"""


def metrics(source: str, group_keys: str) -> str:
    """Build the per-group ``metrics`` CTE from ``actividad``, ``prediction`` and ``score``. AUC uses rank sums."""
    return f"""
ranked AS (
    SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY finite NULLS LAST)
              + (count(*) OVER (PARTITION BY {group_keys}, finite) - 1) / 2 AS mean_rank
    FROM (SELECT *, if(isfinite(score), score, NULL) AS finite FROM {source}
          WHERE actividad IN (0, 1) AND prediction IN (0, 1))
),
counted AS (
    SELECT {group_keys}, count(*) AS row_count,
           count(*) FILTER (actividad = 0 AND prediction = 0) AS tn, count(*) FILTER (actividad < prediction) AS fp,
           count(*) FILTER (actividad > prediction) AS fn, count(*) FILTER (actividad = 1 AND prediction = 1) AS tp,
           count(finite) FILTER (actividad = 1) AS p, count(finite) FILTER (actividad = 0) AS n,
           sum(mean_rank) FILTER (actividad = 1 AND finite IS NOT NULL) AS rank_sum
    FROM ranked GROUP BY {group_keys}
),
metrics AS (
    SELECT {group_keys}, row_count, tn, fp, fn, tp, (tn + tp) / row_count AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
           (rank_sum - p * (p + 1) / 2) / nullif(p * n, 0) AS auc
    FROM counted
)"""
