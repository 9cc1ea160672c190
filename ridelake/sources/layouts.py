"""Map the fields of a trip file to the expected columns based on the file's header."""

import string

from pyspark.sql import DataFrame

from ridelake.schemas import FILE_COLUMNS

USUAL = "usual"
REALIGNED = "realigned"
HEADERLESS = "headerless"


def normalize_field_names_sql(fields: str) -> str:
    """Return SQL that lowercases header fields and strips their spaces and underscores."""
    normalized = (
        f"translate(field, '{string.ascii_uppercase} _', '{string.ascii_lowercase}')"
    )
    return f"transform({fields}, field -> {normalized})"


def infer_file_layouts(headers_df: DataFrame) -> DataFrame:
    """Infer ``layout``, record ``width`` and ``picks`` for each row of ``read_file_headers``.

    ``picks`` holds each column's source field index. A column maps to the first field with its
    name, falling back to the field at the same position unless that field names another column,
    in which case it is unmapped. A first line with no known column name is treated as data.
    """
    num_columns = len(FILE_COLUMNS)
    expected_names = (
        "array("
        + ", ".join(f"'{name.replace('_', '')}'" for name in FILE_COLUMNS)
        + ")"
    )
    by_position = f"sequence(0, {num_columns - 1})"
    by_name = f"""
        transform({expected_names}, (name, own) ->
            CASE WHEN array_contains(found, name) THEN int(array_position(found, name)) - 1
                 WHEN NOT array_contains({expected_names}, get(found, own)) THEN own END)
    """
    return (
        headers_df.selectExpr(
            "file_name", f"{normalize_field_names_sql('columns')} AS found"
        )
        .selectExpr("*", f"arrays_overlap(found, {expected_names}) AS named")
        .selectExpr(
            "*",
            f"if(named, size(found), {num_columns}) AS width",
            f"if(named, {by_name}, {by_position}) AS picks",
        )
        .selectExpr(
            "file_name",
            f"""CASE WHEN NOT named THEN '{HEADERLESS}'
                     WHEN width = {num_columns} AND picks = {by_position} THEN '{USUAL}'
                     ELSE '{REALIGNED}' END AS layout""",
            "width",
            "picks",
        )
    )
