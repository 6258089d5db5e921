"""Benchmark passages in training documents, found by spaced seeds and checked with tolerance for changed words.

A mask such as ``1110010111`` hashes ten words in a row but ignores those at the zeros, so a passage is found
although some of its words were replaced. Documents and benchmark items hash all their positions under each
mask. Where hashes meet, both texts are laid over each other. A document is contaminated by an item if, in some
``WINDOW`` words in a row (or all words of a shorter item), at least ``SHARE`` of the words are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrowtext import list_array, mix, ragged_ranges, text_slices, words
from tallyspark.llm.keyfilter import key_filter, may_hold
from tallyspark.llm.tables import written
from tallyspark.sources.tables import read_table

#: Ones are compared, zeros ignored. The last mask is for short items; items of fewer words than it aren't looked for.
MASKS = ("1110010111", "1101110101", "1011101011", "11111")
WINDOW, SHARE = 16, 0.75


def _seeds(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all words at which a mask fits into its text."""
    ends = np.repeat(first[1:], np.diff(first))
    places, seeds = [], []
    for number, mask in enumerate(MASKS):
        at = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= ends)
        total = np.full(len(at), number + 1, np.uint64)
        for i in (i for i, used in enumerate(mask) if used == "1"):
            total = mix(total) + hashes[at + i]
        places.append(at)
        seeds.append(mix(total))
    return np.concatenate(places), np.concatenate(seeds)


def _items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in text_slices(batches, "text"):
        found = words(data, offsets)
        places, seeds = _seeds(found.hashes, found.first)
        order = np.argsort(places, kind="stable")
        places, seeds = places[order], seeds[order]
        rows = np.searchsorted(found.first, places, "right") - 1
        each = np.bincount(rows, minlength=len(part))
        columns = [
            part["item_id"],
            list_array(found.hashes.view(np.int64), np.diff(found.first), pa.int64()),
            list_array(places - found.first[rows], each, pa.int64()),
            list_array(seeds.view(np.int64), each, pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "item_words", "places", "seeds"])


def _stretches(known):
    """Stretches of documents around seeds that the broadcast filter ``known`` lets pass."""

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            found = words(data, offsets)
            places, seeds = _seeds(found.hashes, found.first)
            hit = may_hold(known.value, seeds)
            order = np.argsort(places[hit], kind="stable")
            places, seeds = places[hit][order], seeds[hit][order]
            if not len(places):
                continue
            rows = np.searchsorted(found.first, places, "right") - 1
            begins = np.flatnonzero(np.r_[True, (np.diff(places) > WINDOW) | (np.diff(rows) > 0)])
            ends = np.r_[begins[1:], len(places)]
            rows = rows[begins]
            low = np.maximum(places[begins] - WINDOW, found.first[rows])
            high = np.minimum(places[ends - 1] + 2 * WINDOW, found.first[rows + 1])
            columns = [
                part["doc_id"].take(pa.array(rows)),
                pa.array(low - found.first[rows]),
                list_array(found.hashes.view(np.int64)[ragged_ranges(low, high - low)], high - low, pa.int64()),
                list_array(places - np.repeat(found.first[rows], ends - begins), ends - begins, pa.int64()),
                list_array(seeds.view(np.int64), ends - begins, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "begin", "doc_words", "places", "seeds"])

    return stretches


def _overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay each item over a stretch at the offset that a seed gave, and keep those with enough equal words."""
    for batch in batches:
        kept, begins, equal = [], [], []
        columns = [batch[c].to_numpy(zero_copy_only=False) for c in ("begin", "offset", "doc_words", "item_words")]
        for row, (begin, offset, doc, item) in enumerate(zip(*columns)):
            low, high = max(0, begin - offset), min(len(item), begin + len(doc) - offset)
            size = min(WINDOW, len(item))
            if high - low < size:
                continue
            same = np.r_[0, np.cumsum(item[low:high] == doc[low + offset - begin : high + offset - begin])]
            best = same[size:] - same[:-size]
            if best.max() >= SHARE * size:
                kept.append(row)
                begins.append(int(low + offset + np.argmax(best)))
                equal.append(int(same[-1]))
        ids = batch.select(["doc_id", "item_id"]).take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(begins, pa.int64()), pa.array(equal, pa.int64())], names=["doc_id", "item_id", "at_word", "n_equal"])


def contaminations(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``at_word`` and ``n_equal`` for each document that holds a passage of an item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are ignored.
    There is one row for each document and item: ``at_word`` is the first place at which they overlap, and
    ``n_equal`` the most equal words around one place. Null or empty texts, and items of fewer than five words,
    overlap with nothing. Rows without an id are left out, and rows of ``docs`` that share an id count as one
    document. An empty table gives an empty result. Texts count whole, and neither table must fit into memory.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    items = written(items.mapInArrow(_items, "item_id long, item_words array<long>, places array<long>, seeds array<long>"), "decontamination")
    seeds = items.select("item_id", F.explode(F.arrays_zip("places", "seeds")).alias("s")).select("item_id", F.col("s.places").alias("item_place"), F.col("s.seeds").alias("seed"))
    known = key_filter(seeds.select(F.col("seed").alias("key")))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    kinds = "doc_id long, begin long, doc_words array<long>, places array<long>, seeds array<long>"
    found = written(texts.mapInArrow(_stretches(known), kinds), "decontamination")
    hits = found.select("doc_id", "begin", F.explode(F.arrays_zip("places", "seeds")).alias("s")).select("doc_id", "begin", F.col("s.places").alias("place"), F.col("s.seeds").alias("seed"))
    laid = hits.join(seeds, "seed").select("doc_id", "begin", "item_id", (F.col("place") - F.col("item_place")).alias("offset")).distinct()
    both = laid.join(found.select("doc_id", "begin", "doc_words"), ["doc_id", "begin"]).join(items.select("item_id", "item_words"), "item_id")
    checked = both.select("doc_id", "item_id", "begin", "offset", "doc_words", "item_words").mapInArrow(_overlaps, "doc_id long, item_id long, at_word long, n_equal long")
    return checked.groupBy("doc_id", "item_id").agg(F.min("at_word").alias("at_word"), F.max("n_equal").alias("n_equal"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no passage of ``benchmark``.

    Rows are told apart by their texts, so it makes no difference whether an id is missing or stands for several texts.
    """
    text_key = F.xxhash64(F.col("text").cast("string"))
    found = contaminations(docs.select(text_key.alias("doc_id"), "text"), benchmark)
    found_key = "found_" + max(docs.columns, key=len)  # longer than any name in ``docs``
    return docs.join(written(found.select(F.col("doc_id").alias(found_key)).distinct(), "decontamination"), text_key == F.col(found_key), "left_anti")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``."""
    return contaminations(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
