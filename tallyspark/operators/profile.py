"""Table profiles: missing values per column, shape and column listing.

Each profile is one aggregation pass over the table, never one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` and ``n_nulls``.

    NULL counts as missing, and so does NaN in a floating-point column; empty
    text does not. Computed in a single aggregate, then turned into rows, so
    the result has one row per column even for an empty table.
    """
    names = df.columns
    counts = df.agg(*[F.count_if(_is_missing(df, n)).alias(f"c{i}") for i, n in enumerate(names)])
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("n_nulls"))
            for i, n in enumerate(names)
        ]
    )
    return counts.select(F.inline(rows))


def shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats included) and ``n_columns``."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
    )


def column_listing(df: DataFrame) -> DataFrame:
    """One row per column in table order: ``ordinal`` from 0 and ``column_name``.

    The listing comes from the table's schema, so no data is scanned.
    """
    names = F.array(*[F.lit(n) for n in df.columns])
    return (
        df.sparkSession.range(1)
        .select(F.posexplode(names).alias("ordinal", "column_name"))
        .select(F.col("ordinal").cast("bigint"), "column_name")
    )


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias(name))
