"""How much closer each document is to chosen text than to the whole corpus, as a cross-entropy difference.

Two models of word pairs are counted, one on the target texts and one on all texts. Both share one vocabulary, all words
of the corpus. Its most frequent words are followed and preceded as themselves. All others form one class: such a word's
chance is that of the class after the word before it, times the word's own share of the class. A document's score is its
mean loss per word under the target model less that under the background model, so low scores mark text like the target's.

The table of pairs and rare words grows with the corpus and stays in Spark. Its most frequent rows, of a bounded number,
go to every task, so that most words are scored where the text is read and no frequent pair is ever shuffled. Losses
of all others come from a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrowtext import mix, prefix_hashes, span_hashes, text_slices, words
from tallyspark.llm.keyfilter import key_filter, may_hold
from tallyspark.llm.tables import written
from tallyspark.sources.tables import read_table

#: A frequent word's number has so many bits. 0 stands for the beginning of a text and 1 for the class of rare words.
BITS = 16
OTHER, FIRST = 1, 2
#: Keys of rare words by themselves begin here, above those of all pairs.
RARE = 1 << 62
#: Pairs of words that every task knows, at most, and words or pairs that a task holds before it sends their counts on.
KNOWN_PAIRS, HELD_KEYS = 1 << 20, 1 << 22
#: Weight of the model of single words in that of pairs, in observations.
PRIOR = 4.0

#: ASCII characters other than letters and digits part words here.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _counted(keys: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each key with its count, for every ``HELD_KEYS`` keys or so of a task."""

    def batch(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["key", "n"])

    held: list[np.ndarray] = []
    for some in keys:
        held.append(some)
        if sum(map(len, held)) > HELD_KEYS:
            yield batch(held)
            held = []
    yield batch(held)


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the largest ``n``, at most ``most``; rows with nearly the same ``n`` are all in or all out."""
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).toArrow()  # at most 1024 rows
    fitting = int((np.cumsum(levels["count"].to_numpy()) <= most).sum())
    return counts.where(level >= levels["level"][fitting - 1].as_py()) if fitting else counts.limit(0)


def frequent_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the most frequent words of ``texts``. A word's place here, plus ``FIRST``, is its number."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(words(data, offsets, _GAPS).hashes.view(np.int64) for _, data, offsets in text_slices(batches, "text"))

    counts = written(texts.mapInArrow(hashes, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words")
    return np.sort(_frequent(counts, (1 << BITS) - FIRST).toArrow()["key"].to_numpy().view(np.uint64))


def _keys(vocab: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word with the one before it in its text as one number, where each text's words begin, and the places and keys
    of rare words.
    """
    found = words(data, offsets, _GAPS)
    own = np.full(len(found.hashes), OTHER)
    if len(vocab):
        at = np.minimum(np.searchsorted(vocab, found.hashes), len(vocab) - 1)
        own = np.where(vocab[at] == found.hashes, at + FIRST, OTHER)
    before = np.r_[0, own[:-1]][: len(own)]
    begins = found.first[:-1]
    before[begins[begins < found.first[1:]]] = 0
    rare = np.flatnonzero(own == OTHER)
    return before << BITS | own, found.first, rare, (found.hashes[rare] >> np.uint64(2)).astype(np.int64) | RARE


def count_pairs(texts: DataFrame, vocab: np.ndarray) -> DataFrame:
    """``key`` and ``n`` of each pair of words and each rare word in ``texts``, as partial sums."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(np.concatenate(_keys(vocab, data, offsets)[::3]) for _, data, offsets in text_slices(batches, "text"))

    return texts.mapInArrow(counted, "key long, n long")


@dataclass(frozen=True)
class WordModel:
    """The chance of each word number by itself, how often it occurs before another word, and the count of all rare words.

    ``rare`` counts every rare word of the vocabulary once more than it occurs, so that none has a chance of 0.
    """

    single: np.ndarray
    before: np.ndarray
    rare: float

    def losses(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The loss of each pair's second word after its first, or of a rare word within its class, where it occurred ``counts`` times."""
        alone = keys >= RARE
        pairs = np.where(alone, 0, keys)
        first, second = pairs >> BITS, pairs & ((1 << BITS) - 1)
        after = (counts + PRIOR * self.single[second]) / (self.before[first] + PRIOR)
        return -np.log(np.where(alone, (counts + 1) / max(self.rare, 1), after))


def _word_models(pairs: DataFrame, size: int) -> list[WordModel]:
    """The target's and the background's model of single words, from the counts of pairs."""
    sums = [F.sum(c).alias(c) for c in ("target", "background")]
    sides, rare = [], pairs.where(F.col("key") >= RARE).count()
    pairs = pairs.where(F.col("key") < RARE)
    for word in (F.col("key").bitwiseAND((1 << BITS) - 1), F.shiftright("key", BITS)):
        found = pairs.groupBy(word.alias("word")).agg(*sums).toArrow()  # at most one row for each word number
        sides.append(np.zeros((2, size)))
        sides[-1][:, found["word"].to_numpy()] = [found[c].to_numpy() for c in ("target", "background")]
    return [WordModel((own + PRIOR / size) / (own.sum() + PRIOR), before, own[OTHER] + rare) for own, before in zip(*sides)]


def loss_differences(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and ``difference`` for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are ignored. Texts count whole. A
    null or empty text has no words, and its losses are 0. Without target texts, the target model takes all words
    for equally likely. Rows keep their id, null or repeated. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    vocab = frequent_words(docs.select("text"))
    zero = F.lit(0).cast("long")
    parts = count_pairs(target.select("text"), vocab).select("key", F.col("n").alias("target"), zero.alias("background")).union(
        count_pairs(docs.select("text"), vocab).select("key", zero, "n")
    )
    pairs = written(parts.groupBy("key").agg(F.sum("target").alias("target"), F.sum("background").alias("background")), "pairs")
    models = _word_models(pairs, len(vocab) + FIRST)

    def with_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            found = [pa.array(m.losses(keys, batch[c].to_numpy())) for m, c in zip(models, ("target", "background"))]
            yield pa.RecordBatch.from_arrays([batch["key"], *found], names=["key", "target_loss", "background_loss"])

    lossy = "key long, target_loss double, background_loss double"
    frequent = _frequent(pairs.withColumn("n", F.col("background")).where("n > 0"), KNOWN_PAIRS)
    table = frequent.select("key", "target", "background").mapInArrow(with_losses, lossy).toArrow().sort_by("key")
    known = docs.sparkSession.sparkContext.broadcast([c.to_numpy() for c in table.columns])

    names, columns = ["n_words", "target_loss", "background_loss"], ["doc_id", "text", "key", "whole"]

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with the losses that are known here, and one for each pair or rare word whose loss is not."""
        known_keys, *known_losses = known.value

        def places(keys: np.ndarray) -> np.ndarray:
            """Each key's place among the known ones, or -1."""
            if not len(known_keys):
                return np.full(len(keys), -1)
            at = np.minimum(np.searchsorted(known_keys, keys), len(known_keys) - 1)
            return np.where(known_keys[at] == keys, at, -1)

        for part, data, offsets in text_slices(batches, "text"):
            keys, first, rare, rare_keys = _keys(vocab, data, offsets)
            at, rare_at = places(keys), places(rare_keys)
            sums = []
            for losses in known_losses:
                each = np.r_[losses, 0.0][at]
                each[rare] += np.r_[losses, 0.0][rare_at]
                sums.append(np.r_[0, np.cumsum(each)])
            texts = span_hashes(prefix_hashes(data), offsets[:-1], offsets[1:])
            # No pair has a negative key. These are spread, so that the join deals the texts evenly.
            own_keys = -1 - (mix(texts + np.arange(len(part), dtype=np.uint64)) >> np.uint64(1)).astype(np.int64)
            whole = pa.StructArray.from_arrays([pa.array(np.diff(first)), *(pa.array(s[first[1:]] - s[first[:-1]]) for s in sums)], names=names)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts.view(np.int64)), pa.array(own_keys), whole], names=columns)
            rows = np.repeat(np.arange(len(part)), np.diff(first))
            rows, unknown = np.r_[rows[at < 0], rows[rare[rare_at < 0]]], np.r_[keys[at < 0], rare_keys[rare_at < 0]]
            others = [part["doc_id"].take(pa.array(rows)), pa.array(texts.view(np.int64)[rows]), pa.array(unknown), pa.nulls(len(rows), whole.type)]
            yield pa.RecordBatch.from_arrays(others, names=columns)

    rows = docs.mapInArrow(scored, "doc_id long, text long, key long, whole struct<n_words: long, target_loss: double, background_loss: double>")
    rows = rows.join(pairs.mapInArrow(with_losses, lossy), "key", "left")
    # Rows with the same id and text have the same losses, so they are summed as one and then told apart again.
    whole = rows.groupBy("doc_id", "text").agg(
        F.max("whole.n_words").alias("n_words"), F.count("whole").alias("copies"),
        *(F.sum(F.coalesce(f"whole.{c}", c)).alias(c) for c in names[1:]),
    )
    each = F.col("copies") * F.greatest("n_words", F.lit(1))
    return whole.select(
        "doc_id", "n_words", (F.col("target_loss") / each).alias("target_loss"), (F.col("background_loss") / each).alias("background_loss"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).select("doc_id", "n_words", "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("difference"))


def document_loss_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``; the target is those that ``labels`` marks good and not toxic."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    chosen = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    wanted = key_filter(chosen.select(F.col("doc_id").alias("key")))

    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted.value, batch["doc_id"].to_numpy())))

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(likely, "doc_id long, text string")
    return loss_differences(docs, texts.join(chosen, "doc_id", "left_semi"))
