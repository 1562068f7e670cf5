"""Label and decision expressions for classifiers."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_label(col: Column | str, positive: str) -> Column:
    """1 when the value equals ``positive`` exactly, else 0 (null and empty included)."""
    col = F.col(col) if isinstance(col, str) else col
    return col.eqNullSafe(F.lit(positive)).cast("int")


def positive_probability(probability: Column | str) -> Column:
    """P(class 1) from an ML probability vector."""
    probability = F.col(probability) if isinstance(probability, str) else probability
    return vector_to_array(probability).getItem(1)


def apply_threshold(score: Column | str, threshold: float) -> Column:
    """1 when the score is strictly above the threshold, else 0."""
    score = F.col(score) if isinstance(score, str) else score
    return (score > F.lit(threshold)).cast("int")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
