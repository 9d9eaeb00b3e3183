"""Lenient parsers: text to decimal, date, flag; all give NULL (or 0) instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.functions.text import EMAIL, strip_annotation

#: A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

#: Accepted date layouts (Spark datetime patterns): ISO year-month-day, US month/day/year,
#: and the others: ISO followed by T and a time, and day-abbreviated month-year.
ISO_DATE, US_DATE = "yyyy-M-d", "M/d/yyyy"
OTHER_DATES = ("yyyy-M-d'T'H:m:s", "yyyy-M-d'T'H:m", "yyyy-M-d'T'H:m:s.SSS", "d-MMM-yyyy", ISO_DATE)

#: Flag words read as true (compared trimmed and lower-cased); anything else is false.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")


def parse_plain_decimal(col: Column, precision: int, scale: int, *, trim: bool = False) -> Column:
    """Read text as a plain decimal at ``scale`` places, rounding half away from zero.

    Currency signs, thousands separators, exponents, words and overflow give NULL.
    With ``trim`` surrounding spaces are ignored.
    """
    text = F.trim(col) if trim else col
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(DecimalType(precision, scale)))


def parse_date(col: Column) -> Column:
    """Read text as a date in one of the accepted layouts; impossible dates and other text give NULL.

    The text's shape picks the layout, so that nearly all values are parsed once.
    """
    def read(layout: str) -> Column:
        return F.to_date(F.try_to_timestamp(col, F.lit(layout)))

    return (F.when(col.rlike(r"^\d{4}-\d{1,2}-\d{1,2}\z"), read(ISO_DATE)).when(col.contains("/"), read(US_DATE))
            .when(col.rlike(r"\d-"), F.coalesce(*map(read, OTHER_DATES))))


def parse_flag(col: Column) -> Column:
    """1 when the value (note removed, trimmed) is a true word in any case, else 0."""
    word = F.lower(F.trim(strip_annotation(col)))
    return F.when(word.isin(*TRUE_WORDS), F.lit(1)).otherwise(F.lit(0))


def valid_email(col: Column) -> Column:
    """True when the whole value matches the accepted e-mail shape; never NULL."""
    anchored = r"\A" + EMAIL[1:-1] + r"\z"
    return F.coalesce(col.rlike(anchored), F.lit(False))
