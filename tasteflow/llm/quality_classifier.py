"""Quality classifier: a linear hinge-loss model over n-gram indicators scaled by naive Bayes.

Indicators of words and of word-shape n-grams are hashed into a fixed number
of features. Each feature is scaled by the log ratio of its frequency in good
and in bad texts, and a support vector machine is fitted on the scaled
features by dual coordinate descent. A logistic curve turns margins into
probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.text import read_corpus, whole_text

FEATURES = 1 << 20
MAX_KNOWN = 500_000


def word_shape(word: str) -> str:
    """The word with runs of lower-case letters as x, upper-case as X, others as Xx, digits as 9."""
    shape = re.sub(r"[^\W\d_]+", lambda run: "x" if run[0].islower() else
                   "X" if run[0].isupper() and len(run[0]) > 1 else "Xx", word)
    return re.sub(r"\d+", "9", shape)[:12]


class Indicators:
    """Feature numbers of the n-grams that a text has.

    The n-grams are lower-cased words, and one to three neighbouring word
    shapes, where a word equal to the one before it has the shape ``=``.
    """

    def __init__(self) -> None:
        self.shapes: dict[str, str] = {}
        self.numbers: dict[object, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        words = text.split()
        if len(self.shapes) + len(self.numbers) > MAX_KNOWN:
            self.shapes, self.numbers = {}, {}
        self.shapes.update((word, word_shape(word)) for word in set(words).difference(self.shapes))
        shapes = list(map(self.shapes.__getitem__, words))
        for i in [i for i, same in enumerate(map(str.__eq__, words, words[1:]), 1) if same]:
            shapes[i] = "="
        grams = {("", word) for word in set(text.lower().split())}
        grams.update(shapes, zip(shapes, shapes[1:]), zip(shapes, shapes[1:], shapes[2:]))
        self.numbers.update((gram, zlib.crc32(repr(gram).encode("utf-8", "replace")) % FEATURES)
                            for gram in grams.difference(self.numbers))
        return np.unique(np.fromiter(map(self.numbers.__getitem__, grams), np.int32, len(grams)))


@dataclass(frozen=True)
class QualityModel:
    """Weight of each feature, and the curve from margins to probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        margin = float(self.weights[features].sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -40, 40))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of how much likelier each feature is in good than in bad texts, smoothed by one."""
    counts = [np.bincount(np.concatenate([row for row, is_good in zip(rows, good) if is_good == side]),
                          minlength=FEATURES) + 1.0 for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float = 0.01,
              sweeps: int = 10) -> tuple[np.ndarray, float]:
    """Weights and bias of the L2-regularised squared hinge loss, by dual coordinate descent.

    Both classes weigh the same in total.
    """
    values = [scale[row] for row in rows]
    share = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0))
    slack = share / cost
    curvature = np.array([value @ value + 1.0 for value in values]) + slack
    dual, weights, bias = np.zeros(len(rows)), np.zeros(FEATURES), 0.0
    order = np.random.default_rng(0)
    for _ in range(sweeps):
        for i in order.permutation(len(rows)):
            row, value, sign = rows[i], values[i], signs[i]
            slope = sign * (weights[row] @ value + bias) - 1 + slack[i] * dual[i]
            new = max(0.0, dual[i] - slope / curvature[i])
            step, dual[i] = (new - dual[i]) * sign, new
            if step:
                weights[row] += step * value
                bias += step
    return weights * scale, bias


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of ``good`` over ``margins``, by Newton steps.

    Targets are drawn in from 0 and 1 by the class sizes, so separable margins give a finite slope.
    """
    n_good, n_bad = good.sum(), (~good).sum()
    targets = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.stack([margins, np.ones_like(margins)])
    curve = np.array([0.0, np.log((n_good + 1) / (n_bad + 1))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        hessian = (inputs * (chance * (1 - chance))) @ inputs.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs @ (targets - chance))
        curve = curve + np.clip(step, -2, 2)
    return float(max(curve[0], 0.0)), float(curve[1])


def indicator_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    indicators = Indicators()
    for texts in batches:
        yield pa.array([indicators(text) for text in texts.to_pylist()], pa.list_(pa.int32()))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> QualityModel:
    """Fit on the documents that ``labels`` marks with ``quality`` 1 (good) or 0 (bad).

    At most about ``max_rows`` labelled documents are used, chosen by a hash of
    ``doc_id``; only their feature numbers reach Spark's driver. Documents
    without a label or with a null one are ignored. With no good or no bad
    document the model gives every text the same score: the share of good ones,
    or one half without any.
    """
    marks = labels.where(labels["quality"].isin(0, 1)).select(
        labels["doc_id"].alias("marked"), labels["quality"].alias("mark")).dropDuplicates(["marked"])
    share = max_rows / max(marks.count(), 1)
    marks = marks.where(F.pmod(F.xxhash64("marked"), F.lit(1 << 20)) < share * (1 << 20))
    known = docs.select(docs["doc_id"], whole_text(docs).alias("text")).join(marks, F.col("doc_id") == F.col("marked"))
    sample = known.select("doc_id", "mark", F.arrow_udf(indicator_lists, "array<int>")("text").alias("row")).toArrow()
    order = np.argsort(sample["doc_id"].to_numpy(), kind="stable")
    good = sample["mark"].to_numpy()[order] == 1
    if good.all() or not good.any():
        odds = (good.sum() + 1) / ((~good).sum() + 1)
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, 0.0, float(np.log(odds)))
    column = sample["row"].combine_chunks()
    ends, flat = column.offsets.to_numpy(), column.values.to_numpy()
    rows = [flat[ends[i]:ends[i + 1]] for i in order]

    held = np.arange(len(rows)) % 5 == 0
    if len(set(good[~held])) < 2 or len(set(good[held])) < 2:
        held[:] = False
    fitted = [i for i in range(len(rows)) if not held[i]]
    scale = log_count_ratios([rows[i] for i in fitted], good[fitted])
    weights, bias = fit_hinge([rows[i] for i in fitted], np.where(good[fitted], 1.0, -1.0), scale)
    apart = np.flatnonzero(held) if held.any() else np.arange(len(rows))
    slope, offset = fit_curve(np.array([weights[rows[i]].sum() + bias for i in apart]), good[apart])
    return QualityModel(weights.astype(np.float32), bias, slope, offset)


def score_quality(docs: DataFrame, model: QualityModel) -> Column:
    """The probability that each whole text of ``docs`` is good; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indicators = Indicators()
        for texts in batches:
            yield pa.array([shared.value.score(indicators(text)) for text in texts.to_pylist()], pa.float64())

    return F.arrow_udf(score, "double")(whole_text(docs))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, kept from fitting to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_low_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that a model fitted on ``labelled`` and ``labels`` scores at least ``threshold``."""
    model = fit_quality_model(labelled, labels.where(~is_held_out(labels["doc_id"])))
    return docs.where(score_quality(docs, model) >= threshold)


def quality_score_report(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Per document: its quality score, the verdict, and whether its label was kept from fitting."""
    docs, labels = read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    model = fit_quality_model(docs, labels.where(~is_held_out(labels["doc_id"])))
    scored = docs.select("doc_id", is_held_out(docs["doc_id"]).alias("held_out"), score_quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
