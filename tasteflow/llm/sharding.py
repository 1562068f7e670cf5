"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each document's hash. It starts
as one bucket; only buckets over the byte limit are split on another bit, so
several slots of a deep directory can share one shallow shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.text import read_corpus, whole_text
from tasteflow.session import materialize

HASH_BITS = 64
#: Bits by which one round deepens the directory, so that a round's directory has at most 65,536
#: slots under each bucket still too large.
ROUND_BITS = 16


def _directory(docs: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """The shard of each directory slot of ``depth + ROUND_BITS`` bits, for slots whose shard fits.

    All levels between are summed at once; a slot's shard is the shallowest
    bucket above it that fits.
    """
    deepest = depth + ROUND_BITS
    slots = docs.groupBy(F.left("bits", F.lit(deepest)).alias("slot")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.min("bits").alias("first"), F.max("bits").alias("last"))
    buckets = (slots.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
               .withColumn("shard", F.expr("left(slot, depth)")))
    fitting = (buckets.groupBy("shard")
               .agg(F.sum("n_bytes").alias("shard_bytes"), F.min("first").alias("first"), F.max("last").alias("last"))
               .where((F.col("shard_bytes") <= max_bytes) | (F.col("first") == F.col("last"))))
    shallowest = F.min_by(F.struct("shard", "shard_bytes"), "depth").alias("found")
    return (buckets.select("slot", "depth", "shard").join(fitting.select("shard", "shard_bytes"), "shard")
            .groupBy("slot").agg(shallowest).select("slot", "found.*"))


def _hash_bits(docs: DataFrame) -> Column:
    return F.lpad(F.bin(F.xxhash64(docs["doc_id"], whole_text(docs))), HASH_BITS, "0")


def _place(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Id, size, hash bits and shard of every row."""
    open_docs = materialize(docs.select(
        docs["doc_id"], F.octet_length(whole_text(docs)).cast("long").alias("n_bytes"),
        _hash_bits(docs).alias("bits")))
    assigned = []
    for depth in range(0, HASH_BITS, ROUND_BITS):
        slot = F.left("bits", F.lit(depth + ROUND_BITS))
        placed = materialize(open_docs.withColumn("slot", slot)
                             .join(_directory(open_docs, depth, max_bytes), "slot", "left"))
        assigned.append(placed.where(F.col("shard").isNotNull()))
        open_docs = placed.where(F.col("shard").isNull()).select("doc_id", "n_bytes", "bits")
        if open_docs.isEmpty():
            break
    return reduce(DataFrame.unionByName, assigned)


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Assign every document to a shard of at most ``max_bytes`` of UTF-8 text.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``shard`` (its hash
    bits as text; empty if one shard holds everything) and ``shard_bytes``. The
    hash covers id and text, so it depends on no other row. Only a text longer
    than the limit, or repeated rows equal in id and text, can make a shard
    larger. A null text has no bytes.
    """
    return _place(docs, max_bytes).select("doc_id", "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, max_bytes: int = 64 << 20) -> None:
    """Write ``docs`` as Parquet with one folder ``shard=s<bits>`` per shard.

    A column ``shard`` that ``docs`` has already is replaced.
    """
    shards = _place(docs, max_bytes).select("bits", F.col("shard").alias("found")).distinct()
    placed = docs.join(shards, _hash_bits(docs) == shards["bits"]).select(
        *[docs[name] for name in docs.columns if name != "shard"],
        F.concat(F.lit("s"), shards["found"]).alias("shard"))
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its shard of at most 64 MB and that shard's size."""
    return assign_shards(read_corpus(spark, data_dir))
