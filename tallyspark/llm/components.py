"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import written

#: Links that one task takes to settle a graph, about 100 MB.
AT_ONCE = 1 << 21


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id in the links ``a[i] - b[i]``, and the smallest id that each can reach."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return ids, ids[root]
        root = new


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a partition by as few that connect the same ids."""
    a = b = np.empty(0, np.int64)
    for batch in batches:
        ids, roots = forest(np.concatenate([a, batch["a"].to_numpy()]), np.concatenate([b, batch["b"].to_numpy()]))
        a, b = ids[ids != roots], roots[ids != roots]
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id it can reach, for every id in ``links`` (``a``, ``b``: long).

    Links with a null end are ignored; repeated links, links from an id to itself and either order of the
    ends make no difference, except that an id linked only to itself may be left out. Without links the
    result is empty.

    Tasks first replace the links they hold by a spanning forest. What then fits in one task is settled there at once. Of a
    larger graph, every round points each id, and the ids around it, at the smallest id around it. The number of rounds
    grows with the logarithm of the longest path. No task holds more than ``AT_ONCE`` links, and the driver none.
    """
    links = _spanning(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b"))
    while links.count() > AT_ONCE and not _settled(links):
        ends = links.union(links.select("b", "a"))
        lowest = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        around = ends.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = _spanning(around.union(lowest).where("a <> b"))
    if links.count() <= AT_ONCE:
        links = written(links.coalesce(1).mapInArrow(_contract, "a long, b long"), "components")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )


def _spanning(links: DataFrame) -> DataFrame:
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return written(links.mapInArrow(_contract, "a long, b long"), "components")


def _settled(links: DataFrame) -> bool:
    """Whether each id hangs from one other, and that one from none."""
    once = links.select("a").union(links.select("b").distinct())
    return once.groupBy("a").count().where("count > 1").isEmpty()
