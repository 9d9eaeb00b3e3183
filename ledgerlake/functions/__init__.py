"""Column-level building blocks: text repair, parsing and rule flags."""

from ledgerlake.functions.parse import (parse_date, parse_flag, parse_plain_decimal,
                                        valid_email)
from ledgerlake.functions.rules import anomaly_array, blank, is_valid_from
from ledgerlake.functions.text import (ANNOTATION, EMAIL, FILE_MARKER, ROOT_TAG, is_footer,
                                       strip_annotation, strip_markers)

__all__ = [
    "ANNOTATION", "EMAIL", "FILE_MARKER", "ROOT_TAG", "anomaly_array", "blank", "is_footer",
    "is_valid_from", "parse_date", "parse_flag", "parse_plain_decimal", "strip_annotation",
    "strip_markers", "valid_email",
]
