"""What features tell about a label: mutual information from counts, and a choice without repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.operators.indexing import with_running_totals

TIERS = 10


def tier_starts(rows: DataFrame, features: list[str]) -> dict[tuple[int, int], float]:
    """The smallest value of each tier, by the feature's place and the tier.

    A value's tier is the whole part of 10 times the share of rows below it.
    Rows below are counted over one order of all values of all features, which
    Spark sorts in ranges. At most ten numbers a feature come back.
    """
    n = rows.count()
    values = (rows.select(F.posexplode(F.array(*features)).alias("place", "value"))
              .groupBy("place", "value").agg(F.count("*").alias("n")))
    ordered = with_running_totals(values, [F.col("place"), F.col("value")], {"below": F.col("n")})
    tier = F.floor(F.lit(TIERS) * (F.col("below") - F.col("place") * n) / F.lit(max(n, 1)))
    starts = ordered.groupBy("place", tier.alias("tier")).agg(F.min("value").alias("start"))
    return {(row["place"], row["tier"]): row["start"] for row in starts.collect()}


def _tier(feature: str, starts: dict[int, float]) -> Column:
    tier = F.lit(0)
    for number in sorted(starts):
        tier = F.when(F.col(feature) >= F.lit(starts[number]), number).otherwise(tier)
    return tier


def conditional_information(rows: DataFrame, label: str) -> dict[tuple[int, int], float]:
    """What each tier tells about ``label`` if another is known, in natural units.

    ``rows`` has ``label`` and ``tiers``, an array. The result is by the places
    of the feature and of the known one in that array. Rows are counted for all
    pairs at once, and Spark sums counts before it shuffles them, so only the
    numbers of tiers and labels matter beyond the one pass.
    """
    n, size = rows.count(), len(rows.first()["tiers"]) if not rows.isEmpty() else 0
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in range(size) for b in range(a + 1, size)]
    if not pairs:
        return {}
    counts = (rows.select(label, "tiers", F.explode(F.array(*pairs)).alias("pair"))
              .groupBy(label, "pair.a", "pair.b", F.get("tiers", F.col("pair.a")).alias("x"),
                       F.get("tiers", F.col("pair.b")).alias("y")).agg(F.count("*").alias("n")))
    turned = counts.select(label, F.col("b").alias("a"), F.col("a").alias("b"), F.col("y").alias("x"),
                           F.col("x").alias("y"), "n")

    def total(*columns: str) -> Column:
        return F.sum("n").over(Window.partitionBy("a", "b", "y", *columns)).cast("double")

    share = F.col("n") * F.log(total() * F.col("n") / (total("x") * total(label))) / n
    found = counts.unionByName(turned).withColumn("share", share).groupBy("a", "b").agg(F.sum("share").alias("told"))
    return {(row["a"], row["b"]): row["told"] for row in found.collect()}


def rank_by_information(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """``features`` in an order in which each adds most to those before it.

    Returns feature, rank, relevance (the mutual information of feature and
    ``label``) and gain: the least that the feature tells if one ranked before
    it is known. So a copy of a ranked feature has gain 0. Values count by
    tenths of the rows; neither they nor ``label`` may be null. Both measures
    are 0 if there are no rows, and ties go by the order of ``features``.
    """
    starts = tier_starts(rows, features)
    tiers = [_tier(name, {tier: start for (place, tier), start in starts.items() if place == number})
             for number, name in enumerate(features)]
    # The last tier is the same for all rows: knowing it tells nothing.
    told = conditional_information(rows.select(label, F.array(*tiers, F.lit(0)).alias("tiers")), label)
    told = {pair: round(value, 9) + 0.0 for pair, value in told.items()}
    nothing = len(features)
    left, known, ranked = list(range(nothing)), [nothing], []
    while left:
        gains = {place: min(told.get((place, other), 0.0) for other in known) for place in left}
        best = max(left, key=gains.__getitem__)
        ranked.append((features[best], len(ranked) + 1, told.get((best, nothing), 0.0), gains[best]))
        left.remove(best)
        known = [place for place in range(nothing) if place not in left]
    return rows.sparkSession.createDataFrame(ranked, "feature string, rank int, relevance double, gain double")
