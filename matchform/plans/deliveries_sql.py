"""DuckDB SQL for validating and ingesting delivered CSV files."""

from collections.abc import Iterable

from matchform.plans.tables_sql import GAME_COLUMNS, VALID_LISTINGS_SQL, over
from matchform.schemas import (
    SCHEDULE,
    SCHEDULE_OPTIONAL,
    SCHEDULE_REQUIRED,
    TEAM_ALIASES,
)


def _parse_csv_sql(files_table: str) -> str:
    return rf"""
    SELECT file_id, received_at, coalesce(all_lines[1], []) AS header, all_lines[2:] AS lines
    FROM (
        SELECT *, [
            string_split(regexp_replace(line, '\r$', ''), ',')
            FOR line IN string_split(coalesce(csv_text, ''), chr(10)) IF line NOT IN ('', chr(13))
        ] AS all_lines
        FROM {files_table}
    )"""


def _well_formed_lines_sql(files_table: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT file_id, received_at, header,
               generate_subscripts(lines, 1) AS line_no, unnest(lines) AS fields
        FROM ({_parse_csv_sql(files_table)})
    ) WHERE len(fields) = len(header)"""


def _field_sql(*aliases: str) -> str:
    positions = ", ".join(f"list_position(header, '{alias}')" for alias in aliases)
    return f"nullif(fields[coalesce({positions})], '')"


def _typed_field_sql(name: str, dtype: str) -> str:
    text = _field_sql(name)
    if name == "div_game":
        text = f"CASE {text} WHEN 'TRUE' THEN '1' WHEN 'FALSE' THEN '0' ELSE {text} END"
    if dtype == "string":
        return text
    pattern = r"-?[0-9]{1,9}(\.0+)?" if dtype == "int" else r"[+-]?[0-9]+(\.[0-9]+)?"
    number = f"CAST(if(regexp_full_match({text}, '{pattern}'), {text}, NULL) AS DOUBLE)"
    return f"CAST({number} AS {dtype})"


def _missing_columns_sql(columns: Iterable[str]) -> str:
    return f"coalesce(array_to_string([n FOR n IN {list(columns)} IF n NOT IN header], ','), '')"


SCHEDULE_FILE_CHECKS_SQL = f"""
SELECT file_id, list_has_all(header, {list(SCHEDULE_REQUIRED)}) AS accepted,
       {_missing_columns_sql(SCHEDULE_REQUIRED)} AS missing_required,
       {_missing_columns_sql(SCHEDULE_OPTIONAL)} AS missing_optional,
       CAST(len(header) - len(list_distinct(header)) AS INTEGER) AS repeated_n,
       len(lines) AS rows_n,
       len([fields FOR fields IN lines IF len(fields) <> len(header)]) AS malformed_n
FROM ({_parse_csv_sql("schedule_files")})
"""

_SCHEDULE_FIELDS = [
    f'{_typed_field_sql(name, dtype)} AS "{name}"' for name, dtype in SCHEDULE.items()
]

DELIVERED_GAMES_SQL = over(
    f"""
    SELECT {GAME_COLUMNS} FROM valid WHERE played
    QUALIFY row_number() OVER (
        PARTITION BY game_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
    """,
    listings=f"""
    SELECT received_at, file_id, line_no, {", ".join(_SCHEDULE_FIELDS)}
    FROM ({_well_formed_lines_sql("schedule_files")})
    WHERE list_has_all(header, {list(SCHEDULE_REQUIRED)})
    """,
    valid=VALID_LISTINGS_SQL,
)

_TEAM_FIELDS = [
    f"{_field_sql(*aliases)} AS {name}" for name, aliases in TEAM_ALIASES.items()
]

DELIVERED_TEAMS_SQL = f"""
SELECT file_id, {", ".join(_TEAM_FIELDS)}
FROM ({_well_formed_lines_sql("team_files")})
WHERE team_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, team_id)
"""
