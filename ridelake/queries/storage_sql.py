"""DuckDB SQL equivalents of ``ridelake.queries.storage``, selecting the rows before storage."""

from ridelake.queries.stations_sql import INLIER_STATIONS, STATION_VARIANTS
from ridelake.queries.steps_sql import DISTINCT_ENDPOINTS
from ridelake.queries.trips_sql import typed_trips_sql

TAG_SOURCE_FILE = """
SELECT file_path AS file_name, count(*) AS no_lines
FROM trip_file_lines JOIN trip_files USING (file_id)
WHERE NOT contains(file_path, '/')
GROUP BY file_path
"""

WRITE_CONSOLIDATED = r"""
SELECT nullif(COLUMNS('(.*)'), '') AS "\1" FROM raw_trips
WHERE regexp_full_match(coalesce(COLUMNS(*), ''), '[^\r\n]*')
"""

INSERT_TYPED = (
    f"{typed_trips_sql('raw_trips')} UNION ALL {typed_trips_sql('trip_redeliveries')}"
)

MATERIALIZE = DISTINCT_ENDPOINTS

DROP_TABLE = f"SELECT 'inlier_stations' AS table_name, count(*) AS no_rows FROM ({INLIER_STATIONS})"

EXPORT_CSV = STATION_VARIANTS
