"""DuckDB spellings of the library's column rules, for the SQL that states each analysis.

Every analysis in ``tallyspark.plans`` has a SQL statement over tables
registered under their own names (``daily_cases``, ``matches``...). The
statements are an independent second route to each result; the test suite
runs both and compares them. These helpers keep the NULL, cast and date rules
identical across all statements.
"""

from __future__ import annotations

# Same textual form as tallyspark.functions.numbers.DECIMAL_TEXT, as a full-match pattern.
DECIMAL_FULL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def bigint_of(expr: str) -> str:
    """Trim, read a decimal number, truncate toward zero to BIGINT; NULL otherwise."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_FULL}') THEN TRY_CAST("
        f"regexp_extract({t}, '^([+-]?)', 1) || coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0')"
        f" AS BIGINT) END)"
    )


def double_of(expr: str) -> str:
    """Decimal text to DOUBLE; NULL for anything else."""
    t = f"trim({expr})"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_FULL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def has_fraction(expr: str) -> str:
    return f"regexp_matches(trim({expr}), '\\.[0-9]*[1-9]')"


def percent(num: str, den: str) -> str:
    """``(num / den) * 100`` in double; NULL on a NULL or zero divisor."""
    return f"(CASE WHEN ({den}) <> 0 THEN (CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE)) * 100.0 END)"


def ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"


def iso_year(expr: str) -> str:
    """Year of trimmed ``yyyy-MM-dd`` text that is a real calendar date, else NULL."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL "
        f"THEN CAST(year(try_strptime({t}, '%Y-%m-%d')) AS BIGINT) END)"
    )


def dmy_year(expr: str) -> str:
    """Year of trimmed ``dd/MM/yyyy`` text that is a real calendar date, else NULL."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"AND try_strptime({t}, '%d/%m/%Y') IS NOT NULL "
        f"THEN CAST(year(try_strptime({t}, '%d/%m/%Y')) AS BIGINT) END)"
    )


def latest_cases() -> str:
    """daily_cases reduced to the latest report per (location, date)."""
    return (
        "(SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER "
        "(PARTITION BY location, date ORDER BY reported_at DESC) AS _rank FROM daily_cases) WHERE _rank = 1)"
    )


def seasons() -> str:
    """matches with its season column."""
    return f"(SELECT *, {iso_year('date')} AS season FROM matches)"


MOST_REPORTED_LOCATION = (
    "(SELECT location FROM daily_cases WHERE location IS NOT NULL "
    "GROUP BY location ORDER BY count(*) DESC, location LIMIT 1)"
)

BUSIEST_BATSMAN = (
    "(SELECT batsman FROM deliveries WHERE batsman IS NOT NULL "
    "GROUP BY batsman ORDER BY count(*) DESC, batsman LIMIT 1)"
)
