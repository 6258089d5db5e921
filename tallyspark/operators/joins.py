"""Equi-joins whose result keeps each key once and never clashes on names.

No join here carries a broadcast hint: inputs grow with the data. Adaptive
execution measures each side at runtime and broadcasts only a side that is
really small; otherwise it shuffles (and splits skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_suffixed(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", suffix: str = "_right") -> DataFrame:
    """Join on ``keys``; keys appear once, then left's columns, then right's.

    A right-side column whose name the left side also uses gets ``suffix``.
    NULL keys never match.
    """
    left_rest = [c for c in left.columns if c not in keys]
    right_rest = [c for c in right.columns if c not in keys]
    renamed = right.select(
        *keys, *[F.col(c).alias(f"{c}{suffix}" if c in left_rest else c) for c in right_rest]
    )
    joined = left.join(renamed, keys, how)
    return joined.select(*keys, *left_rest, *[f"{c}{suffix}" if c in left_rest else c for c in right_rest])


def side_by_side(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Two results over the same keys as one table, aligned by key rather than by row position.

    A full outer join on ``keys``: a key present on one side only keeps its
    row, with NULLs for the other side's columns. Keys appear once.
    """
    return join_suffixed(left, right, keys, "full")
