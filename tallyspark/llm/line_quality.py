"""Quality of documents from a linear-chain conditional random field that labels every line good or bad.

A line is seen by the make-up of its characters and words and by those of the lines before and after it. The chain
adds a weight for neighbours with the same label. A document's score is the mean chance of its lines to be good,
weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrowtext import mix, text_slices, words
from tallyspark.llm.samples import labelled_sample
from tallyspark.sources.tables import read_table

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 8_000
#: A document with at least this score is predicted to be good.
GOOD = 0.7

_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "|", "#$%&*+<=>@[]^_{}~/\\", "'\"()-")
_KIND = np.full(256, len(_KINDS))
for _number, _characters in enumerate(_KINDS):
    _KIND[[ord(c) for c in _characters]] = _number


@dataclass(frozen=True)
class LineModel:
    """``weights`` of a line's features, the last a constant, and ``stay``, what two bad and two good neighbours add."""

    weights: np.ndarray
    stay: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the first line of each text; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 0x0A)
    # A line starts at the start of its text or after a line break, which may end the text.
    text_of_break = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    texts = np.concatenate([np.arange(len(offsets) - 1), text_of_break])
    order = np.lexsort((starts, texts))
    starts, texts = starts[order], texts[order]
    first = np.searchsorted(texts, np.arange(len(offsets)))
    last = np.r_[texts[1:] != texts[:-1], True]
    ends = np.where(last, offsets[texts + 1], np.r_[starts[1:], 0] - 1)
    size, n = ends - starts, len(starts)
    full = np.flatnonzero(size > 0)
    owner = np.repeat(full, size[full])
    kinds = _KIND[data[data != 0x0A]]
    counts = np.bincount(owner * (len(_KINDS) + 1) + kinds, minlength=n * (len(_KINDS) + 1)).reshape(n, -1)[:, :-1]
    found = words(data, offsets)
    line = full[np.searchsorted(starts[full], found.starts, "right") - 1] if len(found.starts) else np.empty(0, np.int64)
    n_words = np.bincount(line, minlength=n)
    again = np.zeros(len(line), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (line[1:] == line[:-1])
    _, one_each = np.unique(mix(found.hashes + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    distinct = np.bincount(line[one_each], minlength=n)
    per_word = np.maximum(1, n_words)
    own = np.c_[
        np.minimum(counts / np.maximum(1, size)[:, None] * 4, 2),
        np.bincount(line, again, n) / per_word,
        1 - distinct / per_word,
        np.minimum(size / per_word, 40) / 20,
        np.log1p(n_words) / 5,
        size == 0,
    ]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[np.flatnonzero(last)] = 0, 0
    return np.c_[own, before, after, np.ones(n)], size, first


def marginals(score: np.ndarray, first: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each line to be good, and the expected numbers of bad and good neighbours with the same label.

    ``score`` is a line's own evidence for being good. All texts take each step of the forward and of the backward
    pass together.
    """
    own = np.c_[np.ones(len(score)), np.exp(np.clip(score, -30, 30))]
    step = np.exp(np.array([[stay[0], 0.0], [0.0, stay[1]]]))
    lengths = np.diff(first)
    by_length = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][by_length], lengths[by_length]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # texts with more lines than this
    forward, backward = np.empty_like(own), np.ones_like(own)
    same = np.zeros(2)
    for t in range(longest):
        at = starts[: active[t]] + t
        now = own[at] if t == 0 else own[at] * (forward[at - 1] @ step)
        forward[at] = now / now.sum(1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        after = own[at] * backward[at]
        pairs = forward[at - 1] * np.diag(step) * after
        back = after @ step
        same += (pairs / (forward[at - 1] * back).sum(1, keepdims=True)).sum(0)
        backward[at - 1] = back / back.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), same


def fit_lines(sample: DataFrame, steps: int = 150) -> LineModel:
    """A model fitted on ``sample`` (``text``, ``label``: 1 for good), which must be bounded.

    Only features of lines leave the tasks. Each line of a labelled text is taken to have the text's label; a text
    counts the same however many lines it has. Without a sample, every text gets a score of one half.
    """

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            features, size, first = line_features(data, offsets)
            flat = features.astype(np.float32).ravel()
            ends = first * features.shape[1]
            columns = [part["label"], pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat)), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(size))]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "features", "size"])

    found = sample.mapInArrow(lines, "label int, features array<float>, size array<long>").toArrow().combine_chunks()
    label, counts = found["label"].to_numpy(), found["size"].combine_chunks().value_lengths().to_numpy()
    size = found["size"].combine_chunks().flatten().to_numpy()
    width = line_features(np.empty(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    x = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    theta = np.zeros(width + 2)
    if not len(label):
        return LineModel(theta[:-2], theta[-2:])
    first = np.r_[0, np.cumsum(counts)]
    y = np.repeat(label, counts)
    # Bad and good texts weigh the same together, and long lines more than short ones.
    of_class = np.where(label == 1, 0.5 / max(1, (label == 1).sum()), 0.5 / max(1, (label != 1).sum()))
    share = (size + 1) / np.repeat(np.add.reduceat(size + 1, first[:-1]), counts)
    weight = np.repeat(of_class, counts) * share
    neighbours = np.maximum(1, (counts - 1).sum())
    kept = np.array([((counts - 1) * (label != 1)).sum(), ((counts - 1) * (label == 1)).sum()])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        good, same = marginals(x @ theta[:-2], first, theta[-2:])
        slope = np.r_[x.T @ ((y - good) * weight) - 1e-5 * theta[:-2], (kept - same) / neighbours - 0.05 * theta[-2:]]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-2], theta[-2:])


def quality_scores(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row of ``docs`` (``doc_id``, ``text``).

    Texts count whole. A null or empty text is scored as one empty line. Rows keep their id, null or repeated. Other
    columns are ignored. An empty table gives an empty result.
    """

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            features, size, first = line_features(data, offsets)
            good, _ = marginals(features @ model.weights, first, model.stay)
            weight = size + 1e-9
            score = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.clip(score, 0, 1))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``; a quarter, told by a checksum of the id, is held out of fitting."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_lines(labelled_sample(docs, labels.where(~held_out), "quality", SAMPLE_ROWS))
    predicted = (F.col("score") >= GOOD).cast("int").alias("predicted")
    return quality_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted)
