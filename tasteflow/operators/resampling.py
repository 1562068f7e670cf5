"""Error bars by resampling: what a figure would be had other users or rows been drawn."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chances that a row is drawn at most 0, 1, 2 ... times when as many rows are drawn as there are.
DRAWN_AT_MOST = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))


def draws(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each key is drawn in each resample: Poisson numbers that depend on the key alone."""
    mixed = keys.astype(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN_AT_MOST, (mixed >> np.uint64(11)) / float(1 << 53))


def resampled_sums(rows: DataFrame, key: str, values: list[str], resamples: int = 1000) -> np.ndarray:
    """Sums of ``values`` over rows drawn with replacement, one line for each resample.

    All resamples are drawn in one pass: each row counts a Poisson number of
    times in each, which comes close to drawing exactly as many rows as there
    are. Equal keys are drawn together. A partition sends one line for each
    resample, whatever its size.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((resamples, len(values)))
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                figures = np.column_stack([part[name].to_numpy() for name in values])
                totals += draws(part["key"].to_numpy().view(np.uint64), resamples).T @ figures
        yield pa.RecordBatch.from_pydict({"resample": np.arange(resamples), "sums": pa.array(totals.tolist())})

    numbers = rows.select(F.xxhash64(key).alias("key"), *(F.col(name).cast("double") for name in values))
    sums = (numbers.mapInArrow(add_up, "resample long, sums array<double>").groupBy("resample")
            .agg(*(F.sum(F.get("sums", F.lit(i))).alias(name) for i, name in enumerate(values)))
            .orderBy("resample").toPandas())
    return sums[values].to_numpy()


def interval(figures: np.ndarray, share: float = 0.95) -> tuple[float, float] | tuple[None, None]:
    """The range that holds ``share`` of the figures, half of the rest on either side; undefined ones are left out."""
    known = figures[np.isfinite(figures)]
    if not len(known):
        return None, None
    lower, upper = np.quantile(known, [(1 - share) / 2, (1 + share) / 2])
    return float(lower), float(upper)
