"""Typed conversion with a quarantine, and counts of what a conversion would lose."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import has_fraction, text_to_bigint


def convert_or_quarantine(
    df: DataFrame,
    columns: list[str],
    convert: Callable[[Column], Column] = text_to_bigint,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into converted rows and rejected rows.

    A row is rejected when any of ``columns`` holds a value that ``convert``
    turns into NULL; a NULL input stays NULL and is fine. Returns
    ``(typed, quarantine)``: ``typed`` has the same columns with ``columns``
    converted; ``quarantine`` has the rejected rows unchanged plus
    ``failed_columns``, the names of the columns that did not convert. Every
    input row lands in exactly one of the two.
    """
    failed = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull() & convert(F.col(c)).isNull(), F.lit(c)) for c in columns])
    )
    tagged = df.withColumn("failed_columns", failed)
    typed = tagged.where(F.size("failed_columns") == 0).select(
        *[convert(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    )
    quarantine = tagged.where(F.size("failed_columns") > 0)
    return typed, quarantine


def conversion_losses(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Per text column: values present, values that fail integer conversion, and values with a fraction.

    One aggregation pass; one output row per column.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        converted = text_to_bigint(v)
        aggs += [
            F.count(v).alias(f"t{i}"),
            F.count_if(v.isNotNull() & converted.isNull()).alias(f"f{i}"),
            F.count_if(converted.isNotNull() & has_fraction(v)).alias(f"r{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"t{i}").cast("bigint").alias("n_text"),
                F.col(f"f{i}").cast("bigint").alias("n_failed"),
                F.col(f"r{i}").cast("bigint").alias("n_fraction"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))
