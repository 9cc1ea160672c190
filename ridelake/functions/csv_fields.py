"""Split and join CSV lines with a variable number of fields.

Spark's CSV reader pads or truncates every record to fit the schema. Ingestion needs the actual
field count to distinguish malformed records from those with trailing empty fields, and the header
audit has no fixed field count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_QUOTED_BODY = '(?:[^"]++|"")*+'
_FIELD = f',((?:"{_QUOTED_BODY}"?)?[^,]*+)'
_QUOTED_FIELD = f'(?s)^"({_QUOTED_BODY})"?(.*)'
_ALL_FIELDS_SIMPLY_QUOTED = r'^"[^"]*+(?:","[^"]*+)*+"\z'


def split_fields(line: str) -> Column:
    """Split a CSV line into an array of strings.

    Double quotes may enclose a field and are escaped by doubling inside it; elsewhere they are
    literal. An unclosed quote runs to the end of the line, and a trailing comma adds an empty
    field. Unquoted and fully quoted lines take a fast path that gives the same result.
    """
    return expr(f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
             WHEN {line} RLIKE r'{_ALL_FIELDS_SIMPLY_QUOTED}'
             THEN split(substring({line}, 2, length({line}) - 2), '","', -1)
             ELSE transform(
                 regexp_extract_all(concat(',', {line}), r'{_FIELD}', 1),
                 field -> if(
                     startswith(field, '"'),
                     concat(replace(regexp_extract(field, r'{_QUOTED_FIELD}', 1), '""', '"'),
                            regexp_extract(field, r'{_QUOTED_FIELD}', 2)),
                     field))
        END
        """)


def join_fields(fields: str) -> Column:
    """Join an array of strings into a CSV line, quoting fields only where needed."""
    quoted = """concat('"', replace(field, '"', '""'), '"')"""
    serialized = f"""if(field RLIKE '[",\\r\\n]', {quoted}, field)"""
    return expr(f"array_join(transform({fields}, field -> {serialized}), ',')")


def has_content(line: str) -> Column:
    """Return true unless the line is empty or contains only spaces."""
    return expr(f"ltrim({line}) != ''")
