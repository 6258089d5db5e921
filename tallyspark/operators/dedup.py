"""Removing repeated rows and superseded reports.

Both operators collapse copies inside each map task before anything is
shuffled, so a key whose copies make up a large share of the table reaches
the reducers as at most one row per map task instead of all of its copies.
Neither shuffles on fewer columns than the key: that would route every copy
of a hot key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``version``.

    Written as ``row_number() == 1``, which Spark plans with a partial
    per-key limit before the shuffle, so superseded copies never cross the
    network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def distinct_rows(df: DataFrame, counted: str | None = None) -> DataFrame:
    """One row per distinct row, all columns compared and NULL equal to NULL.

    Planned as a partial aggregation on every column before the shuffle.

    For sums over the distinct rows, ``counted`` may name a column of whole numbers. Distinct rows that differ in it alone then
    come as one row without it, and ``n_rows`` says how many they are. Far fewer rows are shuffled if many are alike otherwise.
    Numbers that are not in the same run of 64 (0 to 63, 64 to 127 and so on) give separate rows, and so does a missing one.
    """
    if counted is None:
        return df.distinct()
    others = [c for c in df.columns if c != counted]
    return (
        df.groupBy(*others, F.shiftright(counted, 6).alias("_run"))
        .agg(F.expr(f"coalesce(bit_count(bit_or(shiftleft(1L, CAST({counted} & 63 AS INT)))), 1)").alias("n_rows"))
        .drop("_run")
    )


#: Words of 64 bits in the bitmap by which ``distinct_wide_rows`` finds rows that may have copies.
BITMAP_WORDS = 1 << 19


def distinct_wide_rows(df: DataFrame, series: list[str] | None = None, number: str | None = None) -> DataFrame:
    """The same rows as ``distinct_rows``, for large tables of wide rows of which few have copies.

    Rows with the same values of ``series`` are looked at together. If each of them has its own ``number``, none has a copy. Only a
    hash, a count and the set of numbers of each series are shuffled, and where a series is stored in one place, each task adds its
    rows up first. Without a ``series``, each row is one by itself. Missing numbers, and those that differ by a multiple of 64,
    count as repeated.

    Series with repeated numbers are marked in a bitmap of 4 MB, whatever the size of the table, and rows of all others
    stay where they are. Rows of marked series, among them the few that share a mark by chance, are compared in full.
    ``df`` is read three times, so it must give the same rows each time.
    """
    word, bit = f"_hash & {BITMAP_WORDS - 1}L", "CAST(shiftrightunsigned(_hash, 58) AS INT)"
    series_hash = F.xxhash64(*(series or ["*"])).alias("_hash")
    place = F.col(number).cast("long") if number else F.lit(0).cast("long")
    numbers = df.select(series_hash, place.alias("_number")).groupBy("_hash").agg(
        F.count(F.lit(1)).alias("_rows"), F.expr("bit_or(shiftleft(1L, CAST(_number & 63 AS INT)))").alias("_numbers")
    )
    repeated = numbers.where("_rows > coalesce(bit_count(_numbers), 0)")
    marks = repeated.groupBy(F.expr(word).alias("_word")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("_marks"))
    rows = df.select("*", series_hash).withColumn("_word", F.expr(word)).join(F.broadcast(marks), "_word", "left")
    marked = F.expr(f"coalesce(shiftright(_marks, {bit}) & 1L, 0L) = 1L")
    return rows.where(~marked).select(*df.columns).union(distinct_rows(rows.where(marked).select(*df.columns)))
