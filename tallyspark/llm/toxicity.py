"""Severity grades of toxic text from a cumulative-link ordinal regression on sparse word features.

Grades run from 0 (clean) to 3. The chance that a text is above grade ``k`` is ``sigmoid(w . x - cut[k])``: all
grades share the weights ``w``, and the cuts rise. Features are words and the beginnings of words, so that
inflected forms of a stem count together. ``x`` holds the logarithm of one plus each feature's count.

Labels only tell toxic texts from clean ones. The grade of a toxic text in the sample is its third of the toxic
texts by how much it has of the features that clean texts hardly ever have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrowtext import mix, span_hashes, text_slices, words
from tallyspark.llm.samples import labelled_sample
from tallyspark.sources.tables import read_table

#: Labelled texts that a model is fitted on, at most, and features that it uses, at most.
SAMPLE_ROWS, FEATURES = 20_000, 1024
GRADES = 4
#: Beginnings of words that are features, in bytes.
STEMS = (4, 5, 7)

#: ASCII characters other than letters and digits part words here.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class SeverityModel:
    """``weights`` of the sorted feature hashes ``features``, and the rising ``cuts`` between grades."""

    features: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """For each score, the chance of being above grade 0, above grade 1, and so on."""
        return 1 / (1 + np.exp(np.clip(self.cuts - score[:, None], -50, 50)))


def _word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all words, and the row of each."""
    found = words(data, offsets, _GAPS)
    counts = np.diff(found.first)
    rows = np.repeat(np.arange(len(counts)), counts)
    hashes, owners = [found.hashes], [rows]
    for n in STEMS:
        long = found.ends - found.starts > n
        starts = found.starts[long]
        hashes.append(mix(span_hashes(found.sums, starts, starts + n) ^ np.uint64(n)))
        owners.append(rows[long])
    return np.concatenate(hashes), np.concatenate(owners)


def _text_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and in how many clean texts each feature occurs."""
    for part, data, offsets in text_slices(batches, "text"):
        toxic = part["label"].to_numpy() > 0
        hashes, rows = _word_features(data, offsets)
        features, at = np.unique(hashes, return_inverse=True)
        once = np.unique(at * len(part) + rows)
        at, of_toxic = once // len(part), toxic[once % len(part)]
        counts = [np.bincount(at[x], minlength=len(features)) for x in (of_toxic, ~of_toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), *map(pa.array, counts)], names=["feature", "toxic", "clean"])


def _matches(features: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, feature numbers and counts of what the texts have of ``features``."""
    near = np.zeros(1 << 16, bool)
    near[(features >> np.uint64(48)).astype(np.int64)] = True
    hashes, rows = _word_features(data, offsets)
    keep = near[(hashes >> np.uint64(48)).astype(np.int64)]
    hashes, rows = hashes[keep], rows[keep]
    at = np.minimum(np.searchsorted(features, hashes), max(0, len(features) - 1))
    same = features[at] == hashes if len(features) else np.zeros(len(hashes), bool)
    pairs, counts = np.unique(rows[same] * max(1, len(features)) + at[same], return_counts=True)
    return pairs // max(1, len(features)), pairs % max(1, len(features)), counts


def fit_severity(sample: DataFrame) -> SeverityModel:
    """A model fitted on ``sample`` (``text``, ``label``: 1 for toxic), which must be bounded.

    Without toxic or without clean texts in the sample, the model takes every text for clean.
    """
    sample = sample.dropDuplicates(["text", "label"]).cache()
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sum(n for label, n in sizes.items() if label != 1)
    if not n_toxic or not n_clean:
        sample.unpersist()
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.full(GRADES - 1, 20.0))
    # How much more often toxic texts have a feature, against the spread that chance gives that figure.
    share = F.col("toxic") / n_toxic - F.col("clean") / n_clean
    spread = F.sqrt((F.col("toxic") + 1) / n_toxic**2 + (F.col("clean") + 1) / n_clean**2)
    telling = (
        sample.mapInArrow(_text_counts, "feature long, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 3").where(F.col("toxic") / n_toxic > 4 * F.col("clean") / n_clean)
        .orderBy((share / spread).desc(), "feature").limit(FEATURES).toArrow()
    )
    order = np.argsort(telling["feature"].to_numpy().view(np.uint64))
    features = telling["feature"].to_numpy().view(np.uint64)[order]
    strong = (telling["clean"].to_numpy() * 50 * n_toxic < telling["toxic"].to_numpy() * n_clean)[order]

    def matrix(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            rows, which, counts = _matches(features, data, offsets)
            ends = np.searchsorted(rows, np.arange(len(part) + 1))
            cells = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(x)) for x in (which, counts)]
            yield pa.RecordBatch.from_arrays([part["label"], *cells], names=["label", "which", "counts"])

    found = sample.mapInArrow(matrix, "label int, which array<long>, counts array<long>").toArrow().combine_chunks()
    sample.unpersist()
    sizes = found["which"].combine_chunks().value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(found)), sizes)
    which, counts = (found[c].combine_chunks().flatten().to_numpy() for c in ("which", "counts"))
    toxic = found["label"].to_numpy() == 1
    amount = np.bincount(rows, np.log1p(counts) * strong[which], len(found))
    thirds = np.quantile(amount[toxic], [1 / 3, 2 / 3])
    grade = np.where(toxic, 1 + np.searchsorted(thirds, amount, "right"), 0)
    return _descend(features, rows, which, np.log1p(counts), grade)


def _descend(features: np.ndarray, rows: np.ndarray, which: np.ndarray, x: np.ndarray, grade: np.ndarray, steps: int = 400) -> SeverityModel:
    """Maximise the likelihood of the grades, with a small penalty on the weights, by Adam."""
    n, m = len(grade), len(features)
    # The first cut, then the logarithms of the gaps above it, so that the cuts keep their order.
    theta = np.r_[np.zeros(m), 1.0, np.zeros(GRADES - 2)]
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        gaps = np.exp(theta[m + 1 :])
        model = SeverityModel(features, theta[:m], theta[m] + np.r_[0, np.cumsum(gaps)])
        above = np.c_[np.ones(n), model.above(np.bincount(rows, theta[which] * x, n)), np.zeros(n)]
        chance = np.maximum(above[np.arange(n), grade] - above[np.arange(n), grade + 1], 1e-9)
        slope = above * (1 - above)
        lower, upper = slope[np.arange(n), grade], slope[np.arange(n), grade + 1]
        by_score = (lower - upper) / chance
        by_cut = np.zeros((n, GRADES + 1))
        by_cut[np.arange(n), grade] -= lower / chance
        by_cut[np.arange(n), grade + 1] += upper / chance
        cuts = by_cut[:, 1:-1].sum(0)
        slopes = np.r_[np.bincount(which, by_score[rows] * x, m), cuts.sum(), [cuts[k + 1 :].sum() * gaps[k] for k in range(GRADES - 2)]] / n
        slopes[:m] -= 1e-5 * theta[:m]
        mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes**2
        theta = theta + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SeverityModel(features, theta[:m], theta[m] + np.r_[0, np.cumsum(np.exp(theta[m + 1 :]))])


def _scored(model: SeverityModel) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    def above(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, which, counts = _matches(model.features, data, offsets)
        return model.above(np.bincount(rows, model.weights[which] * np.log1p(counts), len(offsets) - 1))

    return above


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``expected_severity`` (0 to 3) and ``toxic`` (likelier toxic than not) for each row of ``docs``.

    Whole texts count, however long. A null or empty text has no features and gets the lowest severity. Rows keep
    their id, null or repeated; other columns are ignored. An empty table gives an empty result.
    """
    above = _scored(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            chances = above(data, offsets)
            columns = [part["doc_id"], pa.array(chances.sum(1)), pa.array(chances[:, 0] >= 0.5)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "expected_severity", "toxic"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, expected_severity double, toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is likelier clean than toxic."""
    above = _scored(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            yield part.filter(pa.array(above(data, offsets)[:, 0] < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of all ``documents``, by a model fitted on those that ``labels`` marks toxic or clean."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return severity(docs, fit_severity(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS)))
