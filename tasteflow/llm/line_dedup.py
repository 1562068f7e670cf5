"""Removal of lines that many documents share.

Lines are exploded and hashed under a normalised key; the documents of each
key are counted; lines of frequent keys are dropped everywhere but in one
document; the other lines are put together again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.text import BLANKS, ascii_lower, read_corpus, whole_text


def _hashes(value: Column, names: tuple[str, str]) -> list[Column]:
    """Two independent 64-bit hashes, which together stand for the value."""
    return [F.xxhash64(value).alias(names[0]), F.xxhash64(F.lit(1), value).alias(names[1])]


def _without_shared_lines(docs: DataFrame, carried: list[str], min_docs: int, min_chars: int) -> DataFrame:
    """For every row ``text``, ``n_lines``, ``n_dropped`` and the columns ``carried``.

    Carried columns are called ``own0``, ``own1`` and so on, so that their names can't clash.
    """
    own = [docs[name].alias(f"own{i}") for i, name in enumerate(carried)]
    texts = docs.select(docs["doc_id"], whole_text(docs).alias("text"), *own)
    lines = texts.select(
        "doc_id", F.xxhash64("text").alias("version"),
        F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keyed = (lines.withColumn("line", F.btrim("line", F.lit(BLANKS)))
             .where(F.length("line") >= min_chars)
             .select("doc_id", "version", "position", *_hashes(ascii_lower(F.col("line")), ("key", "key2"))))
    shared = (keyed.groupBy("key", "key2")
              .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs)
              .select("key", "key2", "keeper"))
    dropped = (keyed.join(shared, ["key", "key2"])
               .where(F.col("doc_id") != F.col("keeper"))
               .groupBy("doc_id", "version")
               .agg(F.collect_set("position").alias("dropped")))
    marked = (texts.withColumn("version", F.xxhash64("text"))
              .join(dropped, ["doc_id", "version"], "left")
              .withColumn("lines", F.split("text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return marked.select(
        *(f"own{i}" for i in range(len(carried))),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the last of them.

    A line's key is the line without blanks at both ends and with A-Z in lower
    case; keys under ``min_chars`` characters are never dropped. The document
    with the largest ``doc_id`` keeps its lines of a shared key.

    Returns one row per input row: ``doc_id``, ``text`` (the lines kept, joined
    by line feeds), ``n_lines`` and ``n_dropped``. A null or empty text is one
    empty line. Rows with the same ``doc_id`` count as one document. Rows
    without a ``doc_id`` are not counted and keep all lines.
    """
    cleaned = _without_shared_lines(docs, ["doc_id"], min_docs, min_chars)
    return cleaned.select(F.col("own0").alias("doc_id"), "text", "n_lines", "n_dropped")


def replace_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` with the same columns and rows, and texts as ``drop_shared_lines`` leaves them."""
    cleaned = _without_shared_lines(docs, docs.columns, min_docs, min_chars)
    return cleaned.select(*(F.col("text" if name == "text" else f"own{i}").alias(name)
                            for i, name in enumerate(docs.columns)))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, the lines dropped as shared, and a digest of the text kept."""
    kept = drop_shared_lines(read_corpus(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
