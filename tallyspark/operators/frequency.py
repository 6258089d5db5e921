"""Frequency tables, modes, shares and top-k rankings.

All of them aggregate first and only then rank, so no step ever holds raw rows
of one value together: a value that owns a third of the table is combined
map-side like any other. Comparisons against a table-wide figure (the largest
count, the total) use a scalar subquery, which Spark evaluates once into a
literal, instead of a single-partition window or a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frequency(df: DataFrame, value: Column | str, name: str | None = None, count_name: str = "n") -> DataFrame:
    """Rows per non-NULL value, most frequent first, ties by value ascending.

    ``name`` renames the value column. Missing values are dropped, as in a
    data frame ``value_counts``.
    """
    name = name or (value if isinstance(value, str) else None)
    v = _col(value).alias(name) if name else _col(value)
    counts = (
        df.select(v)
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return counts.orderBy(F.desc(count_name), F.asc(name))


def counts_by(df: DataFrame, *keys: str, count_name: str = "n") -> DataFrame:
    """Rows per observed combination of non-NULL ``keys``, in key order."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).orderBy(*keys)


def keep_largest(df: DataFrame, measure: str) -> DataFrame:
    """Rows of an aggregate whose ``measure`` equals the largest value; ties all stay."""
    largest = df.select(F.max(measure)).scalar()
    return df.where(F.col(measure) == largest)


def modes(df: DataFrame, value: Column | str, name: str | None = None) -> DataFrame:
    """Every non-NULL value tied for most frequent, in value order; no rows for empty input."""
    name = name or (value if isinstance(value, str) else None)
    counts = frequency(df, value, name, "_n")
    return keep_largest(counts, "_n").select(name).orderBy(name)


def keep_largest_per_group(df: DataFrame, group: list[str], measure: str) -> DataFrame:
    """Rows of an aggregate whose ``measure`` equals the largest within their group.

    Rows below the largest are dropped inside each task before the groups are
    brought together.
    """
    largest_first = Window.partitionBy(*group).orderBy(F.desc_nulls_last(measure))
    return df.withColumn("_rank", F.rank().over(largest_first)).where("_rank = 1").drop("_rank")


def share(df: DataFrame, value: Column | str, name: str | None = None) -> DataFrame:
    """Count and percentage of each non-NULL value; percentages sum to 100.

    Ordered by count descending, ties by value. ``pct`` is unrounded.
    """
    name = name or (value if isinstance(value, str) else None)
    counts = frequency(df, value, name, "n")
    total = counts.select(F.sum("n")).scalar()
    return counts.withColumn("pct", F.col("n") / total * F.lit(100.0)).orderBy(F.desc("n"), F.asc(name))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def most_frequent_value(df: DataFrame, value: str) -> Column:
    """The single most frequent non-NULL value (ties: smallest) as a scalar subquery; NULL for an empty table.

    Used to pick a default parameter. Nothing runs until the query that uses it does.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc(value))
        .limit(1)
        .select(value)
        .scalar()
    )


def two_way_counts(df: DataFrame, row: str, column: str, values: list | None = None, count_name: str = "n") -> DataFrame:
    """Rows per observed (``row``, ``column``) pair of non-NULL values.

    Long form by default: one row per pair that occurs, in key order. With
    ``values``, wide form instead: one row per ``row`` value and one count
    column per listed ``column`` value, 0 where a pair never occurs. Listing
    the values keeps the pivot to one aggregation; without them there is no
    wide form, since finding them would need a separate pass.
    """
    if values is None:
        return counts_by(df, row, column, count_name=count_name)
    present = df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    wide = present.groupBy(row).pivot(column, list(values)).agg(F.count(F.lit(1)))
    return wide.fillna(0, subset=[str(v) for v in values]).orderBy(row)
