"""Cutting lineage between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet in the shared folder and read back.

    The result does not depend on the tasks that made it, so a lost executor costs no earlier step, and
    later steps read the same rows however often they run.
    """
    path = f"{run_dir(df.sparkSession, name)}/part"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, by: list[str], order: list[str], name: str = "position", total: str = "size") -> DataFrame:
    """``df`` with each row's place among the rows that are equal in ``by``, counted from 0, and how many these are.

    The two are in new last columns, ``name`` and ``total``.

    Rows keep the order of their partitions and are sorted by ``order`` within each, so ``df`` has to be partitioned by
    ranges of ``by`` and ``order`` for a sorted whole. No task sees more than its own rows: each counts them by itself,
    and a row's place is the sum of the counts before its partition and its place there. NULLs in ``by`` are equal. The
    rows are stored once, so that places don't change when a task runs again.
    """
    keys = [f"key{i}" for i in range(len(by))]
    at = F.monotonically_increasing_id()
    rows = written(
        (df.sortWithinPartitions(*by, *order) if by or order else df).select(
            F.struct("*").alias("row"), *(F.col(c).alias(k) for c, k in zip(by, keys)), at.alias("at")
        ),
        "numbered",
    ).withColumn("part", F.shiftright("at", 33))
    counts = rows.groupBy("part", *keys).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    alike = Window.partitionBy(*keys or [F.lit(0)])
    before = alike.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        F.col("part").alias("its_part"), *(F.col(k).alias(f"its_{k}") for k in keys),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(alike).alias("total"),
    )
    same = F.col("part") == F.col("its_part")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"its_{k}"))
    return rows.join(shifts, same).select("row.*", (F.col("at") + F.col("shift")).alias(name), F.col("total").alias(total))
