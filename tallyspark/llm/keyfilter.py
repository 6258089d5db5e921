"""A bitmap of fixed size that tells which 64-bit keys may be in a table of any size.

Tasks that scan texts drop most keys without a partner by it, before anything is shuffled. It never
rejects a key that the table holds; a join or a comparison after it removes the few others. The bitmap
takes 4 MB whatever the size of the table, so it can be broadcast safely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.arrowtext import mix

BITS = 25


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = mix(keys.view(np.uint64)) >> np.uint64(64 - BITS)
    return (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))


def _marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word, bit = _places(batch["key"].to_numpy())
        words, at = np.unique(word, return_inverse=True)
        marks = np.zeros(len(words), np.uint64)
        np.bitwise_or.at(marks, at, bit)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(marks.view(np.int64))], names=["word", "marks"])


def key_filter(keys: DataFrame) -> Broadcast:
    """The bitmap of all values of ``keys``, a table with one column ``key`` of longs without nulls."""
    marks = keys.mapInArrow(_marks, "word long, marks long").groupBy("word").agg(F.bit_or("marks").alias("marks"))
    found = marks.toArrow()  # at most 2 ** BITS / 64 rows
    bitmap = np.zeros(1 << (BITS - 6), np.uint64)
    bitmap[found["word"].to_numpy()] = found["marks"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the table may hold it; false only if it doesn't."""
    word, bit = _places(keys)
    return (bitmap[word] & bit) != 0
