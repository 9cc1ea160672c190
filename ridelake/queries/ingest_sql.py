"""DuckDB reference SQL for ``ridelake.queries.ingest``."""

from collections.abc import Sequence

from ridelake.queries.reports_sql import (
    ALL_REPORTS,
    with_model_ctes,
    build_report_queries,
    union_reports,
)
from ridelake.schemas import FILE_COLUMNS, STAGED_COLUMNS

_FIELD_PATTERN = ',(?:"((?:[^"]|"")*)"?)?([^,]*)'
_FIELDS = f"""
[replace(coalesce(parts[1], ''), '""', '"') || parts[2]
 FOR parts IN list_zip(regexp_extract_all(',' || line_text, '{_FIELD_PATTERN}', 1),
                       regexp_extract_all(',' || line_text, '{_FIELD_PATTERN}', 2))]
"""
_IS_NON_BLANK = "regexp_matches(line_text, '[^ ]')"

_FOLDER_LINES = f"""
SELECT *, {_FIELDS} AS fields, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
FROM (
    SELECT file_path AS file_name, arrived_at, line_text,
           row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_no
    FROM trip_file_lines JOIN trip_files USING (file_id)
    WHERE NOT contains(file_path, '/')
)
WHERE {_IS_NON_BLANK}
"""


def _select_by_position(columns: Sequence[str]) -> str:
    return ", ".join(
        f"nullif(fields[{position}], '') AS {name}"
        for position, name in enumerate(columns, 1)
    )


CONSOLIDATE_TRIP_FILES = f"""
SELECT {_select_by_position(FILE_COLUMNS)}, file_name
FROM ({_FOLDER_LINES})
WHERE NOT is_header AND len(fields) = 15
"""

READ_CSV_FOLDER = CONSOLIDATE_TRIP_FILES

CSV_FOLDER_TO_REPORTS = with_model_ctes(ALL_REPORTS, f"({CONSOLIDATE_TRIP_FILES})")

HEADER_AUDIT = (
    f"""SELECT file_name, fields AS "columns" FROM ({_FOLDER_LINES}) WHERE is_header"""
)

HEADER_DRIFT = f"""
WITH layouts AS (
    SELECT file_name,
           [translate(field, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ _', 'abcdefghijklmnopqrstuvwxyz')
            FOR field IN "columns"] AS layout
    FROM ({HEADER_AUDIT})
), compared AS (
    SELECT *,
           (SELECT layout FROM layouts GROUP BY layout
            ORDER BY count(*) DESC, min(file_name) LIMIT 1) AS usual
    FROM layouts
)
SELECT file_name, place::INTEGER AS position, usual[place] AS expected, layout[place] AS found
FROM (
    SELECT *, unnest(generate_series(1, greatest(len(layout), len(usual)))) AS place FROM compared
)
WHERE usual[place] IS DISTINCT FROM layout[place]
"""

REJECT_RAGGED_RECORDS = f"""
SELECT file_name, line_no, len(fields)::INTEGER AS no_fields, line_text
FROM ({_FOLDER_LINES})
WHERE NOT is_header AND len(fields) != 15
"""

LOAD_STAGING = f"""
SELECT {_select_by_position(STAGED_COLUMNS)}
FROM (SELECT {_FIELDS} AS fields FROM consolidated_lines)
WHERE len(fields) = 16
"""

APPEND_NEW_FILES = f"""
SELECT records.*, if(arrived_at < TIMESTAMP '2019-06-01', 1, 2) AS load_no
FROM ({CONSOLIDATE_TRIP_FILES}) records JOIN trip_files ON file_path = file_name
"""

REBUILD_FROM_APPENDED_FILES = CSV_FOLDER_TO_REPORTS

_FOLLOWING_YEAR_REPORTS = build_report_queries(
    """CASE WHEN period BETWEEN '201906' AND '202005' THEN '1st yr Jun 2019 - May 2020'
            WHEN period BETWEEN '202006' AND '202105' THEN '2nd yr Jun 2020 - May 2021' END""",
    "start_time BETWEEN TIMESTAMP '2020-06-01' AND TIMESTAMP '2021-05-31'",
    "2020-05-31",
)

CONSOLIDATED_CSV_TO_REPORTS = with_model_ctes(
    f"""SELECT 'default' AS edition, * FROM ({ALL_REPORTS})
        UNION ALL SELECT 'custom', * FROM ({union_reports(_FOLLOWING_YEAR_REPORTS)})""",
    f"({LOAD_STAGING})",
)

_NORMALISED_COLUMN_NAMES = [name.replace("_", "") for name in FILE_COLUMNS]
_COLUMNS_BY_NAME = [
    f"""nullif(fields[coalesce(list_position(header, '{normalised_name}'),
                               if(header[{position}] IN {_NORMALISED_COLUMN_NAMES}, NULL, {position}))], '') AS {name}"""
    for position, (name, normalised_name) in enumerate(
        zip(FILE_COLUMNS, _NORMALISED_COLUMN_NAMES), 1
    )
]

REALIGN_DRIFTED_FILES = f"""
WITH headers AS (
    SELECT file_name,
           [translate(field, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ _', 'abcdefghijklmnopqrstuvwxyz')
            FOR field IN "columns"] AS header,
           list_has_any(header, {_NORMALISED_COLUMN_NAMES}) AS headed
    FROM ({HEADER_AUDIT})
)
SELECT {", ".join(_COLUMNS_BY_NAME)}, file_name,
       CASE WHEN NOT headed THEN 'headerless'
            WHEN len(header) = 15 AND list_bool_and(
                [header[n] = {_NORMALISED_COLUMN_NAMES}[n] OR header[n] NOT IN {_NORMALISED_COLUMN_NAMES} FOR n IN range(1, 16)])
            THEN 'usual' ELSE 'realigned' END AS layout
FROM ({_FOLDER_LINES}) JOIN headers USING (file_name)
WHERE NOT (headed AND is_header) AND len(fields) = if(headed, len(header), 15)
"""
