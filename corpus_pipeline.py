"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes the documents that the one before it kept and returns them
with its own decisions applied; the last returns token ids.  `run` writes
every stage as Parquet below the session's checkpoint folder and reads it
again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import bpe, bwt, decontaminate, jaccard, toxicity
from tidings.llm.inputs import read
from tidings.llm.paths import Windows
from tidings.session import ensure_checkpoint_dir

# A repeated passage has at least so many words.  The search looks for repeated strings of bytes,
# short enough to lie inside any such passage.
PASSAGE_WORDS = 50
PASSAGE_BYTES = Windows(length=200, gram=100, of_bytes=True)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped(doc_id)``."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    return toxicity.keep_clean(docs, toxicity.learn(docs, read(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    return without(docs, jaccard.link_texts(docs.select("doc_id", "text")).where(~F.col("kept")))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of `PASSAGE_WORDS` or more words that occur more than once."""
    return bwt.remove_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not hold most of a benchmark item."""
    return without(docs, decontaminate.leaks(docs.select("doc_id", "text"), read(spark, data_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_documents(docs.select("doc_id", "lang", "source", "text")).drop("text").withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
