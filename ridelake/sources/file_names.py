"""Naming convention for trip files stored in a folder.

A file normally keeps its original name. If it is too large for a single task to write, or Spark
would skip its name or treat it as an archive, it is stored as ``<percent-encoded name>`` followed
by ``.ridelake-piece-000000``, ``-000001`` and so on. Readers treat the pieces as one file, with the
header in the first piece. That piece is delivered last, and listing fails while it is missing.
"""

import re
from urllib.parse import quote, unquote

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PIECE_MARKER = ".ridelake-piece-"
_PIECE_NAME_PATTERN = rf"^(.*){re.escape(_PIECE_MARKER)}(\d{{6}})$"
_SAFE_FILE_NAME_PATTERN = re.compile(
    r"[^\W_][\w +()\[\].,&-]*\.(csv|txt)", re.ASCII | re.IGNORECASE
)


def build_stored_name(file_name: str, piece_no: int = 0) -> str:
    """Return the name under which one piece of a file is stored."""
    if piece_no == 0 and _SAFE_FILE_NAME_PATTERN.fullmatch(file_name):
        return file_name
    encoded = re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):X}", quote(file_name, safe="")
    )
    return f"{encoded}{_PIECE_MARKER}{piece_no:06d}"


def file_and_piece(name_in_folder: str) -> tuple[str, int]:
    """Return the original file name and piece number; the inverse of ``build_stored_name``."""
    match = re.match(_PIECE_NAME_PATTERN, name_in_folder)
    return (unquote(match[1]), int(match[2])) if match else (name_in_folder, 0)


def source_file_name(name_col: str = "_metadata.file_name") -> Column:
    """Return a row's original file name. Spark reports scanned file names percent-encoded."""
    decoded_name = f"url_decode(replace({name_col}, '+', '%2B'))"
    original_name = (
        f"url_decode(regexp_extract({decoded_name}, r'{_PIECE_NAME_PATTERN}', 1))"
    )
    return expr(f"""
        CASE WHEN {_is_piece_sql(name_col)} THEN {original_name}
             WHEN contains({name_col}, '%') THEN {decoded_name}
             ELSE {name_col} END
        """)


def source_piece_no(name_col: str = "_metadata.file_name") -> Column:
    """Return the number of the piece a row was read from, or 0 if the file is not split."""
    return expr(f"if({_is_piece_sql(name_col)}, int(right({name_col}, 6)), 0)")


def _is_piece_sql(name_col: str) -> str:
    return f"contains({name_col}, '{_PIECE_MARKER}') AND {name_col} RLIKE r'{_PIECE_NAME_PATTERN}'"
