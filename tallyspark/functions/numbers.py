"""Numbers stored as text, and division that never raises.

Counts in the epidemic feeds arrive as text (``'12'``, ``'12.0'``, ``' 12 '``,
``''``, ``'n/a'``). A plain cast is either strict (ANSI mode raises on the
first bad value) or too loose (``'1d'`` and ``'Infinity'`` parse as doubles).
These expressions accept exactly one textual form, a decimal number, and turn
everything else into NULL, so results do not depend on session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after trimming spaces: optional sign, digits, optional
# fraction; at least one digit overall. No exponent, no grouping commas.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; NULL for NULL input."""
    return F.trim(_col(c)).rlike(DECIMAL_TEXT)


def text_to_bigint(c: Column | str) -> Column:
    """Text to a 64-bit integer: trim, read a decimal number, truncate toward zero.

    ``'12'``, ``'12.0'`` and ``'12.9'`` give 12, ``'-2.9'`` gives -2. Empty text,
    other text and values outside the 64-bit range give NULL. Only the integer
    digits are cast, so truncation is exact for any number of fraction digits.
    """
    t = F.trim(_col(c))
    # Once the text is known to be a decimal number, its integer part is the text before the point.
    whole = F.substring_index(t, ".", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(t.rlike(DECIMAL_TEXT), whole.try_cast("bigint"))


def text_to_double(c: Column | str) -> Column:
    """Text to a double when the trimmed text is a decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def has_fraction(c: Column | str) -> Column:
    """True when decimal text has a non-zero digit after the point (``'12.5'``, not ``'12.0'``)."""
    return F.trim(_col(c)).rlike(r"\.[0-9]*[1-9]")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or the divisor is 0."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``(numerator / denominator) * 100``, unrounded; NULL on a NULL or zero divisor."""
    return ratio(numerator, denominator) * F.lit(100.0)
