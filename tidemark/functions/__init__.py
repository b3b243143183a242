"""Column expressions: cleaning and typing raw text with Spark built-ins."""

from tidemark.functions.parsing import (
    clean_text,
    landing_batch_date,
    parse_bool,
    parse_int,
    parse_money,
    parse_timestamp,
    typed_value,
    utc_date,
)

__all__ = [
    "clean_text",
    "landing_batch_date",
    "parse_bool",
    "parse_int",
    "parse_money",
    "parse_timestamp",
    "typed_value",
    "utc_date",
]
