"""Token counts of documents, encoded in Arrow batches that return lengths only."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.encoding import byte_level_encoder, tokenizer_path
from tasteflow.llm.text import read_corpus, whole_text


def count_tokens(docs: DataFrame, tokenizer: str, max_tokens: int = 1024) -> DataFrame:
    """Count the tokens of every whole text with a byte-level tokenizer file.

    Within an Arrow batch, texts are encoded in runs of about a megabyte, each
    cut at white space, so one long text neither holds up nor outgrows a batch.
    No tokens are added, and special strings in a text count as their token.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``max_tokens``). A null text counts as empty
    and has none. The file must exist on every executor.
    """
    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = byte_level_encoder(tokenizer)
        for texts in batches:
            yield pa.array(encoder.count(texts.to_pylist()), pa.int64())

    text = whole_text(docs)
    counted = docs.select(docs["doc_id"], F.octet_length(text).cast("long").alias("n_bytes"),
                          lengths(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(read_corpus(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
