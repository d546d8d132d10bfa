"""Reference SQL for the ingestion jobs."""

from collections.abc import Callable, Mapping

from shutterwatch import census
from shutterwatch.functions.delimited import MISSING_TOKENS
from shutterwatch.plans.shared_sql import AREA_METRICS, DECIMAL_PATTERN, parse_decimal

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_MISSING_HEADERS = f"list_filter({list(census.REQUIRED_PANEL_HEADERS)}, lambda name: name NOT IN coalesce(names, []))"


def _split_lines(source: str) -> str:
    """Build the ``headers`` and ``good_lines`` CTEs from a table with ``line_text`` and ``is_header`` columns."""
    return f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM {source}
),
headers AS (SELECT file_id, file_name, fields AS names FROM split WHERE is_header),
good_lines AS (
    SELECT line_id, file_id, fields, names FROM split JOIN headers USING (file_id)
    WHERE NOT is_header AND line_text <> '' AND len(fields) = len(names)
)"""


def _parse_strict_integer(text: str, kind: str) -> str:
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), try_cast({text} AS {kind}), NULL)"


def _parse_whole_number(text: str, kind: str) -> str:
    return f"if({parse_decimal(text)} % 1 = 0, try_cast({text} AS {kind}), NULL)"


def _cast_columns(
    column_types: Mapping[str, str], parse_integer: Callable[[str, str], str]
) -> str:
    def parse_field(text: str, kind: str) -> str:
        if kind == "string":
            return f"if({text} IN {MISSING_TOKENS}, NULL, {text})"
        return parse_decimal(text) if kind == "double" else parse_integer(text, kind)

    field_exprs = {
        name: f"fields[list_position(names, '{name}')]" for name in column_types
    }
    return ", ".join(
        f"{parse_field(field_exprs[name], kind)} AS {name.lower()}"
        for name, kind in column_types.items()
    )


_IS_HEADER = "line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header"
_PANEL_LINES = _split_lines(f"(SELECT *, {_IS_HEADER} FROM panel_lines)")
_CENSUS_RECORDS = rf"""
decoded AS (
    SELECT *, {_IS_HEADER}, CASE WHEN file_charset = 'iso-8859-1' THEN coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(line_bytes), '..'), lambda pair: chr(('0x' || pair)::INT)), ''), '')
        ELSE try(decode(line_bytes)) END AS content
    FROM census_lines
),
tidied AS (
    SELECT *, if(is_header, lower(regexp_replace(content, '^[\x{{FEFF}}?]', '')), content) AS line_text FROM decoded
),
{_split_lines("tidied")},
records AS (SELECT line_id, file_id, {_cast_columns(census.CENSUS_FILE_COLUMNS, _parse_strict_integer)} FROM good_lines)"""

HEADER_CHECKS = f"""
WITH {_PANEL_LINES}
SELECT file_id, file_name, coalesce(array_to_string({_MISSING_HEADERS}, ', '), '') AS missing_columns,
       len({_MISSING_HEADERS}) = 0 AS is_accepted,
       (SELECT count(*) FROM split
        WHERE split.file_id = headers.file_id AND NOT is_header AND line_text <> '') AS data_lines
FROM headers
"""

COLUMN_TYPES = f"""
WITH {_PANEL_LINES},
declared AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_pos, unnest(names) AS column_name FROM headers
),
seen AS (
    SELECT *, if(field IN {MISSING_TOKENS}, NULL, field) AS content
    FROM (SELECT file_id, generate_subscripts(fields, 1) AS column_pos, unnest(fields) AS field FROM good_lines)
)
SELECT file_id, column_pos::INT AS column_pos, column_name,
       CASE WHEN count(content) > 0 AND count(content) = count({_parse_strict_integer("content", "BIGINT")}) THEN 'bigint'
            WHEN coalesce(bool_and(regexp_full_match(content, ' *({DECIMAL_PATTERN}|-?inf) *')), true) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(content) AS value_count, count(field) - count(content) AS null_count
FROM declared LEFT JOIN seen USING (file_id, column_pos) GROUP BY file_id, column_pos, column_name
"""

COMMON_COLUMN_TYPES = f"""
SELECT column_name, min(column_pos) AS first_pos,
       coalesce(max(inferred_type) FILTER (value_count > 0), 'double') AS common_type, count(DISTINCT file_id) AS files,
       (count(DISTINCT inferred_type) FILTER (value_count > 0))::INT AS types_seen
FROM ({COLUMN_TYPES}) GROUP BY column_name
"""

LOADED_PANEL = f"""
WITH {_PANEL_LINES}
SELECT line_id, file_id, {_cast_columns(census.PANEL_FILE_COLUMNS, _parse_whole_number)} FROM good_lines WHERE len({_MISSING_HEADERS}) = 0
"""

STACKED_CENSUS = f"WITH {_CENSUS_RECORDS} SELECT * FROM records"

REJECTED_CENSUS_LINES = f"""
WITH {_CENSUS_RECORDS}
SELECT line_id, file_id, split.file_name,
       CASE WHEN names IS NULL THEN 'unreadable_header' WHEN line_text IS NULL THEN 'undecodable'
            WHEN fields IS NULL THEN 'broken_quoting' ELSE 'field_count' END AS reason
FROM split JOIN headers USING (file_id)
WHERE NOT is_header AND octet_length(line_bytes) > 0 AND line_id NOT IN (SELECT line_id FROM good_lines)
"""

CURRENT_DELIVERIES = f"""
WITH {_CENSUS_RECORDS},
winners AS (
    SELECT file_name, first(file_id ORDER BY delivered_at DESC, file_id DESC) AS file_id, count(*) AS deliveries
    FROM decoded WHERE is_header GROUP BY file_name
)
SELECT file_name, file_id, deliveries, count(line_id) AS stored_rows, count(DISTINCT id_local) AS premises
FROM winners LEFT JOIN records USING (file_id) GROUP BY ALL
"""

RECONCILED_INDICATORS = f"WITH {AREA_METRICS} SELECT * FROM area_figures"

EXPORTED_CENSUS = (
    "SELECT unnest(['csv', 'parquet']) AS stored_format, * FROM census_raw"
)

TEST_PERIOD_ROWS = "FROM premises_panel WHERE fecha_reporte >= 202401"
