"""Correcting probabilities so that they match observed shares, without changing their order."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scores are grouped in so many equal steps, which bounds what the regression has to hold.
STEPS = 10_000


def fit_steps(scored: DataFrame, score: str, label: str) -> list[tuple[float, float]]:
    """The share of ``label`` 1 by score, as points of a line that never falls.

    Isotonic regression over the mean score and mean label of each small range
    of scores. Without rows the line is that of equal values.
    """
    grouped = (scored.groupBy(F.floor(F.col(score) * STEPS).alias("step"))
               .agg(F.avg(label).alias("share"), F.avg(score).alias("at"), F.count("*").cast("double").alias("rows")))
    # Merged partitions would all be added up by one task, each with memory of its own.
    points = grouped.repartition(1).persist()
    try:
        if points.isEmpty():
            return [(0.0, 0.0), (1.0, 1.0)]
        model = IsotonicRegression(featuresCol="at", labelCol="share", weightCol="rows").fit(points)
    finally:
        points.unpersist()
    return list(zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()))


def apply_steps(score: Column | str, points: list[tuple[float, float]]) -> Column:
    """The line through ``points`` at each score, and its end values beyond them."""
    value = F.col(score) if isinstance(score, str) else score
    line = F.array(*(F.struct(F.lit(at).alias("at"), F.lit(share).alias("share")) for at, share in points))
    below = F.try_element_at(F.filter(line, lambda point: point["at"] <= value), F.lit(-1))
    above = F.get(F.filter(line, lambda point: point["at"] > value), F.lit(0))
    between = below["share"] + (above["share"] - below["share"]) * (value - below["at"]) / (above["at"] - below["at"])
    return F.when(below.isNull(), above["share"]).when(above.isNull(), below["share"]).otherwise(between)
