"""Typing raw text into the silver schema, as native Spark expressions.

Every function returns a ``Column`` that stays inside whole-stage codegen:
text is trimmed of spaces (tabs and other white space stay), empty text is
NULL, and values that do not match the accepted shape are NULL rather than
errors, so one bad field never fails a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Boolean spellings accepted in any case.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip leading and trailing spaces; empty becomes NULL; case is kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def parse_timestamp(c: str | Column) -> Column:
    """``YYYY-MM-DD`` then ``T`` or a space, ``HH:MM:SS``, optional fraction, read as UTC."""
    t = clean_text(c)
    as_utc = F.concat(F.regexp_replace(t, " ", "T"), F.lit("Z"))
    return F.when(t.rlike(TIMESTAMP_TEXT), as_utc.try_cast("timestamp"))


def parse_int(c: str | Column) -> Column:
    """Plain integer text to int; fractions, words and overflow are NULL."""
    t = clean_text(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_money(c: str | Column) -> Column:
    """Decimal text (exponent allowed) rounded half-up to cents; ``12,90`` is NULL."""
    t = clean_text(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(12,2)"))


def parse_bool(c: str | Column) -> Column:
    t = F.lower(clean_text(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def landing_batch_date(c: str | Column = "source_file") -> Column:
    """The date written after ``batch_date=`` in a landing path; NULL when absent or invalid."""
    text = F.regexp_extract(_col(c), r"batch_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.nullif(text, F.lit("")).try_cast("date")


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp; the session zone is pinned to UTC."""
    return F.to_date(_col(c))


_PARSERS = {
    "text": clean_text,
    "timestamp": parse_timestamp,
    "int": parse_int,
    "money": parse_money,
    "bool": parse_bool,
}


def typed_value(c: str | Column, kind: str) -> Column:
    """Type one raw text value by column kind."""
    return _PARSERS[kind](c)
