"""Column expressions with explicit NULL, cast and date rules."""

from tallyspark.functions.dates import ISO_DATE, parse_date, year_of
from tallyspark.functions.numbers import (
    DECIMAL_TEXT,
    has_fraction,
    is_decimal_text,
    percent,
    ratio,
    text_to_bigint,
    text_to_double,
)
from tallyspark.functions.predicates import differs_keep_null, equals_or_false

__all__ = [
    "DECIMAL_TEXT",
    "ISO_DATE",
    "differs_keep_null",
    "equals_or_false",
    "has_fraction",
    "is_decimal_text",
    "parse_date",
    "percent",
    "ratio",
    "text_to_bigint",
    "text_to_double",
    "year_of",
]
