"""From raw documents to token ids for training, in five stages.

Each stage is a function of the session, the documents that the stage before
has left, and the folder of the input tables. Stages are written as Parquet
and read again, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.bpe import encode_and_decode
from tasteflow.llm.decontamination import drop_contaminated
from tasteflow.llm.encoding import tokenizer_path
from tasteflow.llm.line_dedup import replace_shared_lines
from tasteflow.llm.near_duplicates import keep_one_of_each
from tasteflow.llm.quality_classifier import drop_low_quality
from tasteflow.llm.text import read_corpus
from tasteflow.session import new_work_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents share, and count the characters left."""
    cleaned = replace_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and the text they decode to."""
    return encode_and_decode(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("drop poor documents", drop_poor_documents),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark copies", drop_benchmark_copies),
    ("encode documents", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir`` and return what the last one wrote."""
    docs, folder = read_corpus(spark, data_dir), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
