"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.session import materialize


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link each node's neighbours under ``low`` to the smallest of them, and the node itself as well."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return (moved.unionByName(smallest.select("high", F.col("least").alias("low")))
            .where("high > low").distinct())


def _past_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it, itself included."""
    down = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    up = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    return (up.join(down, "node", "left")
            .select(F.col("other").alias("high"), F.coalesce("least", "node").alias("low"))
            .unionByName(down.select(F.col("node").alias("high"), F.col("least").alias("low")))
            .distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component, as ``node`` and ``component``.

    ``links`` has two columns of node ids in any order. Both steps of a round
    replace links by links to smaller nodes, as minima that Spark combines
    before it shuffles, so a node with very many links is no bottleneck. Rounds
    end when links no longer change; each is written to the checkpoint folder.
    """
    first, second = (links[name] for name in links.columns)
    current = materialize(links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
                          .where("high > low").distinct())
    state = None
    while state != (state := current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()):
        current = materialize(_toward_smallest(_past_smallest(current)))
    edges = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return edges.unionByName(edges.select(F.col("component").alias("node"), "component").distinct())
