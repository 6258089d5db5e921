"""From raw documents to token ids for training, in five stages.

Every stage works on all documents that the one before it kept. ``run`` stores each stage's result in the shared
folder and reads it back, so a lost executor or a failed stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.bpe import encode, word_tokenizer_path
from tallyspark.llm.decontamination import without_contaminated
from tallyspark.llm.ngram_join import without_near_duplicates
from tallyspark.llm.repeated_text import without_repeated_text
from tallyspark.llm.samples import labelled_sample
from tallyspark.llm.tables import written
from tallyspark.llm.toxicity import SAMPLE_ROWS, fit_severity, without_toxic
from tallyspark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model fitted on ``labels`` takes for toxic."""
    return without_toxic(docs, fit_severity(labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", SAMPLE_ROWS)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long strings out of the texts that occur more than once."""
    return without_repeated_text(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of ``benchmark``."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text."""
    return encode(docs, word_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of what the stages keep of ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
