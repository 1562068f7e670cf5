"""Error bars for the hold-out metrics of recommenders and classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.models import ranking
from tasteflow.operators import metrics
from tasteflow.operators.resampling import interval, resampled_sums
from tasteflow.plans.classify import logistic_decisions
from tasteflow.plans.hybrid import numbered_split
from tasteflow.plans.recommend import TOP_K_EVAL
from tasteflow.session import materialize

RANKING = {"precision_at_5": "precision", "map": "average_precision", "ndcg_at_10": "ndcg"}


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``part / whole``, undefined where ``whole`` is 0."""
    return np.divide(part, whole, out=np.full(len(whole), np.nan), where=whole > 0)


def _rows(model: str, figures: dict[str, tuple[list[str], list[str]]], table: DataFrame, key: str) -> list[tuple]:
    """Model, metric, n, value and interval of each figure, a sum of columns over another sum.

    The value comes from the table as it is, the interval from resamples.
    """
    columns = [name for name in table.columns if name != key]
    sums = table.agg(F.count("*").alias("n"), *(F.sum(name).cast("double").alias(name) for name in columns)).first()
    drawn = resampled_sums(table, key, columns)

    def figure(totals: np.ndarray, part: list[str], whole: list[str]) -> np.ndarray:
        added = [sum(totals[:, columns.index(name)] for name in names) for names in (part, whole)]
        return _ratio(*added)

    observed = np.array([[sums[name] or 0.0 for name in columns]])
    rows = []
    for name, (part, whole) in figures.items():
        [value] = figure(observed, part, whole).tolist()
        known = not np.isnan(value)
        rows.append((model, name, sums["n"], value if known else None,
                     *(interval(figure(drawn, part, whole)) if known else (None, None))))
    return rows


def ranking_rows(scores: dict[str, DataFrame]) -> list[tuple]:
    """Intervals of the mean of each ranking score, per model; each row of ``scores`` is a user's."""
    return [row for model, table in scores.items()
            for row in _rows(model, {name: ([column], ["one"]) for name, column in RANKING.items()},
                             table.select("uid", F.lit(1.0).alias("one"), *RANKING.values()), "uid")]


def decision_rows(model: str, decisions: DataFrame) -> list[tuple]:
    """Intervals of precision, recall and accuracy, from the columns ``row``, ``label`` and ``decision``."""
    yes, right = F.col("decision") == 1, F.col("label") == 1
    counted = decisions.select("row", *(condition.cast("double").alias(name) for name, condition in {
        "tp": yes & right, "fp": yes & ~right, "fn": ~yes & right, "tn": ~yes & ~right}.items()))
    return _rows(model, {"precision": (["tp"], ["tp", "fp"]), "recall": (["tp"], ["tp", "fn"]),
                         "accuracy": (["tp", "tn"], ["tp", "fp", "fn", "tn"])}, counted, "row")


def hold_out_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics with the range they would fall into, 95 times in 100, had other users or tracks been drawn.

    Compares recommending popular songs with factorisation, user by user, so
    that 'difference' tells a better recommender from luck.
    """
    train, held_out, users = numbered_split(spark, data_dir)
    popular = ranking.popular_songs(train, users, TOP_K_EVAL)
    tastes = popular if users.isEmpty() or train.isEmpty() else ranking.songs_to_taste(
        ranking.fit_tastes(train), train, users, TOP_K_EVAL)
    scores = {"popularity": materialize(metrics.user_ranking_scores(popular, held_out)),
              "factorisation": materialize(metrics.user_ranking_scores(tastes, held_out))}
    first, second = (scores[name].select("uid", F.struct(*RANKING.values()).alias(name)) for name in scores)
    scores["difference"] = first.join(second, "uid").select(
        "uid", *((F.col("factorisation")[name] - F.col("popularity")[name]).alias(name) for name in RANKING.values()))
    decisions = logistic_decisions(spark, data_dir).select(
        F.concat_ws("|", "track_id", "genre").alias("row"), "label", "decision")
    return spark.createDataFrame(
        ranking_rows(scores) + decision_rows("logistic", materialize(decisions)),
        "model string, metric string, n bigint, value double, lower double, upper double")
