"""Prepares a document table for training: filters, removes copies, mixes and encodes it.

Each stage takes the documents that the one before it kept and returns whole documents; the
last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparsefit.llm import copies, mixing, near_copies, piece_transducer, toxicity
from sparsefit.llm.tables import read
from sparsefit.llm.token_counts import model_bytes
from sparsefit.session import new_run_dir, remove_own_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the lexicon, learned from the labelled ones, doesn't find toxic."""
    model = toxicity.learn(docs, read(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(toxicity.whole_text(), model) < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return copies.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.keep_one_of_each_class(docs)


def mix_qualities(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, some repeated, so that good texts reach their target share of tokens."""
    return mixing.mix(docs, mixing.quality_labels(spark, data_dir), mixing.QUALITY_TARGETS, least=1.0)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids."""
    return piece_transducer.encode_documents(docs, model_bytes())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_qualities),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's result is written to the shared checkpoint folder and read again by the next;
    a table goes once the next is written. The last one stays, as the returned rows read it.
    """
    docs, written = read(spark, data_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        path = new_run_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            remove_own_path(spark, written)
        written = path
    return STAGES[-1][1](spark, docs, data_dir)
