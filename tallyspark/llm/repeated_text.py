"""Removal of long byte strings that occur more than once in a corpus, found with suffix arrays.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else, in the same text or another.
The strings are judged on the input, so every copy goes, the first one too.

1. In every string of ``LENGTH`` bytes, the ``CORE`` bytes with the smallest hash are its anchor. Equal strings have
   equal anchors at the same place, so only strings that share an anchor need to be compared. Neighbouring strings
   mostly share theirs: a text has one anchor for about 37 bytes.
2. Anchors meet by their hash. Those that occur once are dropped. Where the bytes around an anchor are the same as
   around another one, all its strings are repeated.
3. What remains are the ends of repeated passages. The bytes around these anchors, with the anchor as one letter,
   go into a suffix array for each anchor. Strings that start alike for their whole length are neighbours there.
4. Each text loses the bytes that its repeated strings cover.

The suffix array is built by Lyndon prefixes; see ``suffix_order``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.arrowtext import few_rows, mix, prefix_hashes, span_hashes, text_slices, whole_groups
from tallyspark.llm.keyfilter import key_filter, may_hold
from tallyspark.llm.tables import written
from tallyspark.sources.tables import read_table

LENGTH, CORE = 200, 128
#: How far an anchor can lie behind the start of a string.
REACH = LENGTH - CORE
#: Columns added to a table for a while, named so that they clash with none of its own.
KEY, SPANS = "__text_key", "__text_spans"


def suffix_order(texts: list[bytes]) -> list[tuple[int, int]]:
    """(text, start) of every non-empty suffix of ``texts``, in ascending order; equal ones by text.

    The longest Lyndon word that begins a suffix ends where the next smaller suffix starts. Suffixes with the same
    word form a group, and groups follow the order of their words. From the highest group down, each gets its
    places in the result. Then the result is read from its start. A suffix that was reached settles those that
    it follows directly: their words end at it, and pointers to previous smaller suffixes lead from one to the
    next. Each takes the first free place of its group. So no suffix is ever sorted or renamed again.
    """
    owners: list[int] = []
    bases, ends, before, prefixes = [0], [], [], []
    for number, text in enumerate(texts):
        n, base = len(text), bases[-1]
        end, previous, word = [0] * (n + 1), [-1] * (n + 1), [b""] * (n + 1)
        for i in range(n - 1, -1, -1):
            j, own = i + 1, text[i : i + 1]
            while j < n and own < word[j]:
                previous[j] = i
                j = end[j]
                own = text[i:j]
            end[i], word[i] = j, own
        ends += [base + e for e in end[:n]]
        before += [base + p if p >= 0 else -1 for p in previous[:n]]
        prefixes += word[:n]
        owners += [number] * n
        bases.append(base + n)
    sizes: dict[bytes, int] = {}
    for word in prefixes:
        sizes[word] = sizes.get(word, 0) + 1
    free, top = {}, len(prefixes)
    for word in sorted(sizes, reverse=True):
        top -= sizes[word]
        free[word] = top
    order = [0] * len(prefixes)

    def settle(start: int, first: int) -> None:
        at = start - 1
        while at >= first and ends[at] == start:
            place = free[prefixes[at]]
            order[place] = at
            free[prefixes[at]] = place + 1
            at = before[at]

    for number in range(len(texts)):
        settle(bases[number + 1], bases[number])
    for place in range(len(order)):
        settle(order[place], bases[owners[order[place]]])
    return [(owners[at], at - bases[owners[at]]) for at in order]


def _text_keys(sums: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return mix(span_hashes(sums, offsets[:-1], offsets[1:]) + np.diff(offsets).astype(np.uint64))


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor's hash, that of its surroundings, its text's key, its place, and how far before it its strings start."""
    for _, data, offsets in text_slices(batches, "text"):
        if len(data) < LENGTH:
            continue
        sums = prefix_hashes(data)
        at = np.arange(len(data) - CORE + 1)
        cores = span_hashes(sums, at, at + CORE)
        # The smallest hash, and of equal ones the first, for every start of a string.
        least, span = (cores & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), 1
        while 2 * span <= REACH + 1:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        rest = REACH + 1 - span
        least = np.minimum(least[: len(least) - rest], least[rest:])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
        starts = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= offsets[text + 1])
        if not len(starts):
            continue
        anchor, text = anchor[starts], text[starts]
        new = np.r_[True, (np.diff(anchor) != 0) | (np.diff(text) != 0)]
        low, high = starts[new], starts[np.r_[new[1:], True]]
        anchor, text = anchor[new], text[new]
        far, near = anchor - low, anchor - high
        around = mix(span_hashes(sums, low, high + LENGTH) + (far * 256 + near).astype(np.uint64))
        columns = [x.view(np.int64) for x in (cores[anchor], around, _text_keys(sums, offsets)[text])]
        place = (anchor - offsets[text]) << 16 | far << 8 | near
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(place)], names=["core", "around", "key", "place"])


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors that occur again, whether their surroundings do, and whether they must be compared by their bytes."""
    for table in whole_groups(batches, "core"):
        core, around, n = (table[c].to_numpy() for c in ("core", "around", "n"))
        new = np.r_[True, core[1:] != core[:-1]]
        part = new | np.r_[True, around[1:] != around[:-1]]
        group, sub = np.cumsum(new) - 1, np.cumsum(part) - 1
        sure = np.bincount(sub, n)[sub] > 1
        # One of several equal surroundings is enough to compare others with.
        compared = part & (np.bincount(group, part)[group] > 1)
        keep = pa.array(np.bincount(group, n)[group] > 1)
        found = table.select(["core", "key", "place"]).append_column("sure", pa.array(sure)).append_column("compared", pa.array(compared))
        yield from found.filter(keep).to_batches()


def _surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after each anchor that its strings reach, with the anchor itself as one letter."""
    for batch in few_rows(batches):
        for row in range(len(batch)):
            text = batch["text"][row].as_py().encode()
            places = batch["anchors"][row].values
            cores, places = places.field("core"), places.field("place")
            pieces = []
            for place in places.to_pylist():
                at, far, near = place >> 16, place >> 8 & 255, place & 255
                pieces.append(text[at - far : at] + b"\xff" + text[at + CORE : at + LENGTH - near])
            keys = pa.array([batch["key"][row].as_py()] * len(pieces), pa.int64())
            yield pa.RecordBatch.from_arrays([cores, keys, places, pa.array(pieces, pa.binary())], names=["core", "key", "place", "bytes"])


def _repeated_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the texts that strings cover which a suffix array shows to be repeated."""
    for table in whole_groups(batches, "core"):
        core, key, place = (table[c].to_numpy() for c in ("core", "key", "place"))
        pieces = table["bytes"].to_pylist()
        bounds = np.r_[np.flatnonzero(np.r_[True, core[1:] != core[:-1]]), len(core)]
        rows, starts = [], []
        for low, high in zip(bounds[:-1], bounds[1:]):
            texts = pieces[low:high]
            last = [len(t) - REACH - 1 for t in texts]
            earlier, begun = b"", (0, 0)
            for text, start in suffix_order(texts):
                if start > last[text]:
                    continue
                string = texts[text][start : start + REACH + 1]
                if string == earlier:
                    rows += [low + begun[0], low + text]
                    starts += [begun[1], start]
                earlier, begun = string, (text, start)
        rows, starts = np.array(rows, np.int64), np.array(starts, np.int64)
        begins = (place[rows] >> 16) - (place[rows] >> 8 & 255) + starts
        yield pa.RecordBatch.from_arrays([pa.array(key[rows]), pa.array(begins), pa.array(begins + LENGTH)], names=["key", "begin", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key`` of each text that holds repeated strings, and ``spans``, what these cover, as structs of ``begin`` and ``end``.

    Spans may overlap. The key is a hash of the text, so rows with the same text share one.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    anchors = texts.mapInArrow(_anchors, "core long, around long, key long, place long")
    # Copies of a text bring the same anchors, which are counted before they are brought together.
    counted = anchors.groupBy("core", "around", "key", "place").agg(F.count("*").alias("n"))
    grouped = counted.repartition("core").sortWithinPartitions("core", "around", "key", "place")
    found = written(grouped.mapInArrow(_repeated, "core long, key long, place long, sure boolean, compared boolean"), "repeated_text")
    unclear = found.where("compared").groupBy("key").agg(F.collect_list(F.struct("core", "place")).alias("anchors"))
    wanted = key_filter(found.where("compared").select("key").distinct())
    once = texts.mapInArrow(_keyed(wanted, True), _with_key(texts)).groupBy(F.col(KEY).alias("key")).agg(F.first("text").alias("text"))
    around = unclear.join(once, "key").mapInArrow(_surroundings, "core long, key long, place long, bytes binary")
    compared = around.repartition("core").sortWithinPartitions("core", "key", "place").mapInArrow(_repeated_starts, "key long, begin long, end long")
    at, far, near = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    sure = found.where("sure").select("key", (at - far).alias("begin"), (at - near + LENGTH).alias("end"))
    return sure.union(compared).groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))


def _keyed(wanted, among: bool) -> Callable:
    """Adds the key of each text as column ``KEY`` to those rows that the broadcast filter ``wanted`` lets pass, or to the others."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            keys = _text_keys(prefix_hashes(data), offsets).view(np.int64)
            keep = may_hold(wanted.value, keys) == among
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(keys)], names=[*part.schema.names, KEY]).filter(pa.array(keep))

    return keyed


def _with_key(docs: DataFrame) -> T.StructType:
    return T.StructType([*docs.schema.fields, T.StructField(KEY, T.LongType())])


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """The spans in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _with_spans(docs: DataFrame, act: Callable, schema: str) -> DataFrame:
    """``act`` on batches of ``docs`` (with a column ``text``) that have the repeated spans of each text, or null, as column ``SPANS``."""
    spans = written(repeated_spans(docs), "repeated_text")
    wanted = key_filter(spans.select("key"))
    spans = spans.select(F.col("key").alias(KEY), F.col("spans").alias(SPANS))
    # Only texts that may hold repeated strings are shuffled.
    touched = docs.mapInArrow(_keyed(wanted, True), _with_key(docs)).join(spans, KEY, "left").drop(KEY)
    untouched = _keyed(wanted, False)

    def act_on_others(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In one step, since each further one takes a Python process of its own.
        return act(b.append_column(SPANS, pa.nulls(len(b))) for b in untouched(batches))

    return docs.mapInArrow(act_on_others, schema).union(touched.mapInArrow(act, schema))


def removal_digests(docs: DataFrame) -> DataFrame:
    """What each row of ``docs`` (``doc_id``, ``text``) loses, and a digest of what it keeps.

    ``n_bytes`` of the text in UTF-8, ``n_removed`` of them in ``n_spans`` runs, and ``kept_sha256`` of the rest,
    joined. A null text counts as empty, and texts below ``LENGTH`` bytes lose nothing. Rows keep their id, null or
    repeated; equal rows are copies of each other. Other columns are ignored. An empty table gives an empty result.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch[SPANS].to_pylist()):
                raw, runs = (text or "").encode(), merged(spans or [])
                kept = b"".join(raw[a:b] for a, b in zip([0, *(e for _, e in runs)], [*(b for b, _ in runs), len(raw)]))
                rows.append((len(raw), len(raw) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int64()] * 3 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _with_spans(texts, digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``; a character that is only partly covered stays.

    All rows and other columns stay as they are. A null text stays null.
    """
    names = docs.columns

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = []
            for text, spans in zip(batch["text"].to_pylist(), batch[SPANS].to_pylist()):
                if spans:
                    raw, kept, done = text.encode(), [], 0
                    for begin, end in merged(spans):
                        while begin < end and raw[begin] & 0xC0 == 0x80:
                            begin += 1
                        while end > begin and end < len(raw) and raw[end] & 0xC0 == 0x80:
                            end -= 1
                        kept.append(raw[done:begin])
                        done = end
                    text = b"".join([*kept, raw[done:]]).decode()
                texts.append(text)
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns)} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    return _with_spans(docs, cut, docs.schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all ``documents`` lose when repeated strings go."""
    return removal_digests(read_table(spark, data_dir, "documents"))
