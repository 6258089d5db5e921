"""Links between documents whose sets of word n-grams have a high Jaccard similarity, found with signature trees.

Two documents are linked when their sets share at least 75 % of their union. The work has four steps:

1. Each document becomes a set of hashed n-grams, a bitmap of them, and its smallest hashes as keys.
   Documents with the same set are one from here on.
2. Documents that share a key meet in one group. Linked documents miss each other with a probability of
   ``(1 - 0.75) ** KEYS``, about 4e-15, less than that of a clash of hashes; sets with few n-grams never do.
   Keys that more than ``COMMON`` documents have, such as those of a licence or a cookie notice, would bring crowds
   of unlike documents together. A document that has one among its keys goes without them if ``RARE`` of its ``LOW``
   smallest hashes are rare, and looks for partners by all of these instead. To share none of them with a linked
   document, ``RARE`` of the ``LOW`` smallest hashes of both would have to be in one of the two only, which is as
   unlikely as the above.
3. Each group is arranged as a tree. A node holds the OR of the bitmaps below it and the range of set sizes.
   Two trees are walked together, and a pair of nodes is left out when no pair of documents below it can
   share enough, or when all of them are connected already.
4. Pairs that remain are compared by their whole sets.

A first walk pairs only neighbours in a tree. Their links connect most of a large group of near copies, so the
full walk has few pairs left there and never lists all pairs of such a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrowtext import list_array, mix, ragged_ranges, runs_of, text_slices, whole_groups, words
from tallyspark.llm.components import connected_components
from tallyspark.llm.keyfilter import key_filter, may_hold
from tallyspark.llm.tables import written
from tallyspark.sources.tables import read_table

#: Words in an n-gram.
N = 5
#: Keys by which a document looks for partners, hashes from which they are chosen, and rare ones that are enough.
KEYS, LOW, RARE = 24, 72, 50
#: A key that more documents have counts as common.
COMMON = 200
#: Column added to a table for a while, named so that it clashes with none of its own.
ROW_KEY = "__row_key"
#: Bits of a signature, children of a tree node, and node pairs looked at together.
SIGNATURE_BITS, FAN_OUT, AT_ONCE = 2048, 8, 1 << 16


def shingles(data: np.ndarray, offsets: np.ndarray, n: int = N) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-gram hashes of each text, joined, and how many each has.

    A text of fewer than ``n`` words has its whole sequence of words as its one n-gram, or none without words.
    """
    found = words(data, offsets)
    runs, sets = runs_of(found.hashes, n), []
    for a, b in zip(found.first[:-1], found.first[1:]):
        if b - a >= n:
            own = np.sort(runs[a : b - n + 1])
            sets.append(own[np.r_[True, own[1:] != own[:-1]]])
        else:
            sets.append(runs_of(found.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.array([len(s) for s in sets], np.int64)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in text_slices(batches, "text"):
        values, counts = shingles(data, offsets)
        rows, first = np.repeat(np.arange(len(part)), counts), np.cumsum(counts) - counts
        marks = np.zeros((len(part), SIGNATURE_BITS), bool)
        marks[rows, (values & np.uint64(SIGNATURE_BITS - 1)).astype(np.int64)] = True
        sums = [np.r_[np.uint64(0), np.cumsum(x)] for x in (values, mix(values ^ np.uint64(0x5DEECE66D)))]
        digests = [(s[first + counts] - s[first]).view(np.int64) for s in sums]
        few = np.minimum(counts, LOW)
        bits = np.packbits(marks, axis=1).tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                part["doc_id"],
                part["row_key"],
                pa.array(counts),
                *map(pa.array, digests),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(SIGNATURE_BITS // 8), len(part), [None, pa.py_buffer(bits)]).cast(pa.binary()),
                list_array(values.view(np.int64)[ragged_ranges(first, few)], few, pa.int64()),
            ],
            names=["doc_id", "row_key", "n_shingles", "digest", "digest2", "bits", "low"],
        )


def _sets_of(wanted):
    """Whole sets of the rows that the broadcast filter ``wanted`` lets pass."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = (b.filter(pa.array(may_hold(wanted.value, b["row_key"].to_numpy()))) for b in batches if len(b))
        for part, data, offsets in text_slices(own, "text"):
            values, counts = shingles(data, offsets)
            yield pa.RecordBatch.from_arrays([part["row_key"], list_array(values.view(np.int64), counts, pa.int64())], names=["id", "set"])

    return sets


def _keys_of(wanted):
    """The keys among each row's ``low`` hashes that the broadcast filter ``wanted`` lets pass."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = batch["low"]
            rows, values = np.repeat(np.arange(len(batch)), low.value_lengths().to_numpy()), low.flatten().to_numpy()
            ok = may_hold(wanted.value, values)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows[ok])), pa.array(values[ok])], names=["id", "key"])

    return keys


class SignatureTrees:
    """One tree for each group of rows; level 0 holds the rows, and each level above joins ``FAN_OUT`` nodes of a group."""

    def __init__(self, group: np.ndarray, size: np.ndarray, bits: np.ndarray, component: np.ndarray):
        slack = size - np.bitwise_count(bits).sum(1, dtype=np.int64)  # n-grams that share a bit with another
        self.levels = [(bits, size, size, slack, component, component)]
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        while True:
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
            if self.children and not place.any():
                break
            first = np.flatnonzero(place % FAN_OUT == 0)
            self.children.append((first, np.diff(np.r_[first, len(group)])))
            kinds = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum)
            self.levels.append(tuple(kind.reduceat(x, first) for kind, x in zip(kinds, self.levels[-1])))
            group = group[first]

    def _may_link(self, level: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        bits, least, most, slack, low, high = self.levels[level]
        ok = (low[x] != high[x]) | (low[y] != high[y]) | (low[x] != low[y])
        ok &= (4 * most[x] >= 3 * least[y]) & (4 * most[y] >= 3 * least[x])
        x, y, at = x[ok], y[ok], np.flatnonzero(ok)
        shared = np.bitwise_count(bits[x] & bits[y]).sum(1, dtype=np.int64) + np.minimum(slack[x], slack[y])
        ok[at] = 7 * shared >= 3 * (least[x] + least[y])
        return ok

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that may link a row to the one before it under the same node, or to the first under that node."""
        first, counts = self.children[0]
        head = np.repeat(first, counts)
        row = np.arange(len(head))
        top = self._tops()[row]
        x = np.concatenate([row[:-1][top[1:] == top[:-1]], head, top])
        y = np.concatenate([row[1:][top[1:] == top[:-1]], row, row])
        x, y = x[x != y], y[x != y]
        ok = self._may_link(0, x, y)
        return x[ok], y[ok]

    def _tops(self) -> np.ndarray:
        """For each row, the first row of its tree."""
        top = np.arange(len(self.levels[-1][1]))
        starts = top
        for first, _ in reversed(self.children):
            starts = first[starts]
        return np.repeat(starts, np.diff(np.r_[starts, len(self.levels[0][1])]))

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of rows that may be linked and aren't connected yet."""
        top = np.arange(len(self.levels[-1][1]))
        todo = [(len(self.children), top, top)]
        while todo:
            level, x, y = todo.pop()
            if len(x) > AT_ONCE // FAN_OUT and level:
                half = len(x) // 2
                todo += [(level, x[:half], y[:half]), (level, x[half:], y[half:])]
                continue
            ok = self._may_link(level, x, y)
            x, y = x[ok], y[ok]
            if not level:
                yield x, y
            elif len(x):
                first, counts = self.children[level - 1]
                each = counts[x] * counts[y]
                pair, place = np.repeat(np.arange(len(x)), each), ragged_ranges(np.zeros(len(x), np.int64), each)
                wide = counts[y][pair]
                a, b = first[x][pair] + place // wide, first[y][pair] + place % wide
                keep = (a < b) if level == 1 else (a <= b)
                todo.append((level - 1, a[keep], b[keep]))


def _tree_pairs(full: bool):
    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            ids = table["id"].to_numpy()
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
            trees = SignatureTrees(table["key"].to_numpy(), table["n_shingles"].to_numpy(), bits, table["component_id"].to_numpy())
            for x, y in trees.walk() if full else [trees.neighbours()]:
                a, b = np.minimum(ids[x], ids[y]), np.maximum(ids[x], ids[y])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return pairs


def _linked(members: DataFrame, docs: DataFrame, full: bool) -> DataFrame:
    """Links among ``members`` (key, id, n_shingles, bits, component_id), checked by whole sets made from ``docs``."""
    grouped = members.repartition("key").sortWithinPartitions("key", "component_id", "n_shingles", "id")
    pairs = written(grouped.mapInArrow(_tree_pairs(full), "a long, b long").where("a <> b").distinct(), "ngram_join")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = key_filter(ids.select(F.col("id").alias("key")))
    sets = docs.mapInArrow(_sets_of(wanted), "id long, set array<long>").join(ids, "id", "left_semi").dropDuplicates(["id"])
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"
    )
    shared, total = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return written(both.where(7 * shared >= 3 * total).select("a", "b"), "ngram_join")


def _keys() -> Column:
    """The hashes by which a set looks for partners, from its ``low`` hashes, those of them that are ``common`` and ``n_shingles``.

    The first ones are enough unless one of these is common. A hash that a linked set shares with them is then rare, so that
    set has it among its keys too, whether it goes by its first or by its rare ones.
    """
    # All but short sets need only their first keys: with 0.75 n n-grams in common, one is among the first n / 4 + 1.
    needed = F.least(F.lit(KEYS), (F.col("n_shingles") / 4).cast("int") + 1)
    first, rare = F.slice("low", F.lit(1), needed), F.array_except("low", "common")
    all_rare = F.col("common").isNull() | ~F.arrays_overlap(first, F.col("common"))
    return F.when(all_rare, first).when(F.size(rare) >= RARE, rare).otherwise(F.array_union(first, rare))


def _row_key() -> Column:
    """A hash of a row's id and text. Only rows that have both in common share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``component_id``, ``component`` and ``n_rows`` for each row of ``docs``.

    ``component`` is a key of the row's component, ``component_id`` the smallest id there, and ``n_rows`` its number of rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), _row_key().alias("row_key"), F.col("text").cast("string"))
    kinds = "doc_id long, row_key long, n_shingles long, digest long, digest2 long, bits binary, low array<long>"
    signed = written(docs.mapInArrow(_signatures, kinds), "ngram_join")
    digests = ["n_shingles", "digest", "digest2"]
    full = signed.where("n_shingles > 0")
    # One row for each distinct set, named by a row key, since ids can be missing or stand for several texts.
    firsts = full.groupBy(*digests).agg(F.min("row_key").alias("id"), F.min("doc_id").alias("first"), F.count("*").alias("n"))
    firsts = written(firsts, "ngram_join")
    sets_once = (
        full.join(firsts.select(*digests, F.col("id").alias("row_key")), [*digests, "row_key"], "left_semi")
        .dropDuplicates([*digests, "row_key"])
        .select(F.col("row_key").alias("id"), "n_shingles", "bits", "low")
    )
    common = sets_once.select(F.explode("low").alias("key")).groupBy("key").count().where(F.col("count") > COMMON).select("key")
    common = written(common, "ngram_join")
    maybe = sets_once.select("id", "low").mapInArrow(_keys_of(key_filter(common)), "id long, key long")
    commons = maybe.join(common, "key").groupBy("id").agg(F.collect_set("key").alias("common"))
    keyed = sets_once.select("id", "low", "n_shingles").join(commons, "id", "left").select("id", F.explode(_keys()).alias("key"))
    keyed = written(keyed, "ngram_join")
    shared = keyed.join(keyed.groupBy("key").count().where("count > 1").select("key"), "key")
    members = written(shared.join(sets_once.select("id", "n_shingles", "bits"), "id").withColumn("component_id", F.col("id")), "ngram_join")
    links = _linked(members, docs, full=False)
    known = connected_components(links).withColumnRenamed("component_id", "known")
    members = members.join(known, "id", "left").withColumn("component_id", F.coalesce("known", "id")).drop("known")
    links = links.union(_linked(members, docs, full=True))
    linked = written(connected_components(links).withColumnRenamed("component_id", "component").join(firsts.select("id", "first", "n"), "id"), "ngram_join")
    whole = linked.groupBy("component").agg(F.min("first").alias("least"), F.sum("n").alias("total"))
    reached = firsts.join(linked.select("id", "component").join(whole, "component"), "id", "left").select(
        *digests,
        F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("least")).alias("component_id"),
        F.coalesce("component", "id").alias("component"),
        F.coalesce("total", "n").alias("n_rows"),
    )
    names = ["doc_id", "row_key", "n_shingles", "component_id", "component", "n_rows"]
    alone = signed.where("n_shingles = 0").select(*names[:3], F.col("doc_id"), F.col("row_key"), F.lit(1).cast("long")).toDF(*names)
    return alone.union(full.select("doc_id", "row_key", *digests).join(reached, digests).select(*names))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for each row of ``docs``.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are ignored. Words are lower-cased in
    A-Z and split at ASCII white space. A null or empty text, or one of white space only, has no n-grams and links
    with nothing. A row without an id is left out. Rows that share an id are separate documents. Texts of any length
    count whole. An empty table gives an empty result.
    """
    return _components(docs.where(F.col("doc_id").cast("long").isNotNull())).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, but of each group of near copies only that with the smallest id.

    Rows without an id come last. Of rows with the same id, one text is kept, and of rows that also share the text, one
    row. Rows without words have no copies, so all of them stay.
    """
    copies = written(_components(docs).where("n_rows > 1").select("doc_id", "row_key", "component"), "ngram_join")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_key"))
    kept = copies.groupBy("component").agg(first.alias("first")).select(F.col("first.row_key").alias("row_key"), F.lit(True).alias("kept"))
    counts = copies.groupBy("row_key").agg(F.count("*").alias("n")).join(kept, "row_key", "left")
    left_out = counts.where("kept is null or n > 1").select(F.col("row_key").alias(ROW_KEY), F.col("kept").isNotNull().alias("once"))
    left_out = written(left_out, "ngram_join")
    keyed = docs.withColumn(ROW_KEY, _row_key())
    rest = keyed.join(left_out, ROW_KEY, "left_anti").drop(ROW_KEY)
    equal = left_out.where("once")
    if equal.isEmpty():
        return rest
    return rest.union(keyed.join(equal, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).drop(ROW_KEY))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
