"""Text patterns and repairs shared by the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns the feeds require (Java regex syntax):
#   FILE_MARKER  the START/END OF FILE banner lines landing adds to every file
#   ROOT_TAG     opening or closing SalesData root tags, attributes included
#   ANNOTATION   a human note glued to the last CSV column, with its leading blanks
#   EMAIL        the accepted e-mail shape (one dot in the domain part)
FILE_MARKER = r"-{5}\s*(START|END)\s+OF\s+FILE[^\n]*-{5}"
ROOT_TAG = r"</?SalesData[^>]*>"
ANNOTATION = r"\s*<--.*"
EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+\.[A-Za-z]{2,}$"

#: Text that marks a CSV footer row when found, in any case, in its first column.
FOOTER_TEXT = "end of file"


def strip_markers(col: Column) -> Column:
    """Delete every START/END OF FILE banner."""
    return F.regexp_replace(col, FILE_MARKER, "")


def strip_annotation(col: Column) -> Column:
    """Delete a trailing ``<-- note`` and the blanks before it; case is kept."""
    return F.regexp_replace(col, ANNOTATION, "")


def annotation_note(col: Column) -> Column:
    """The note after the first ``<--``, trimmed; NULL when there is none."""
    pos = F.instr(col, "<--")
    rest = F.substr(col, pos + F.lit(3))
    return F.when(pos > 0, F.regexp_replace(rest, r"^\s+|\s+$", ""))


def is_footer(col: Column) -> Column:
    """True for a footer row: first column contains 'end of file' in any case.

    A NULL first column is not a footer.
    """
    return F.coalesce(F.lower(col).contains(FOOTER_TEXT), F.lit(False))
