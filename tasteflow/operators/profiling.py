"""Feature profiling: summary statistics, correlations, quantiles, PCA.

Each statistic over many columns is one aggregation (one scan) whose
one-row result is unpivoted with ``inline``; per-pair correlations use the
``regr_*`` moments so that only rows where both values are present count and
a constant column yields null instead of an error.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpivot(one_row: DataFrame, structs: list) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def describe_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: position, count of non-null values, mean, sample stddev, min and max."""
    aggs = []
    for i, name in enumerate(features):
        aggs += [F.count(name).alias(f"c{i}"), F.avg(name).alias(f"a{i}"),
                 F.stddev_samp(name).alias(f"s{i}"), F.min(name).alias(f"lo{i}"),
                 F.max(name).alias(f"hi{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("feature"), F.lit(i + 1).alias("position"),
                        F.col(f"c{i}").alias("count"), F.col(f"a{i}").alias("mean"),
                        F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                        F.col(f"lo{i}").cast("double").alias("min"),
                        F.col(f"hi{i}").cast("double").alias("max"))
               for i, name in enumerate(features)]
    return _unpivot(row, structs)


def _pair_moments(features: list[str], shifts: list[float]):
    """Per-partition pairwise moments of shifted values, as (i, j, n, sa, saa, sab) rows.

    For column i and partner j, over rows where both are present: n, the sum
    of x_i, the sum of x_i squared and the sum of x_i * x_j.  Values are shifted
    by the column mean first, which keeps the one-pass formulas accurate.
    """
    import numpy as np
    import pandas as pd

    d = len(features)
    shift = np.asarray(shifts, dtype="float64")
    ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")

    def run(batches):
        n = np.zeros((d, d))
        sa = np.zeros((d, d))
        saa = np.zeros((d, d))
        sab = np.zeros((d, d))
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64", na_value=np.nan)
            present = ~np.isnan(x)
            m = present.astype("float64")
            xs = np.where(present, x - shift, 0.0)
            n += m.T @ m
            sa += xs.T @ m
            saa += (xs * xs).T @ m
            sab += xs.T @ xs
        yield pd.DataFrame({"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
                            "n": n.ravel(), "sa": sa.ravel(), "saa": saa.ravel(),
                            "sab": sab.ravel()})
    return run


def correlation_matrix(df: DataFrame, features: list[str]) -> DataFrame:
    """Pearson r and pair count for every unordered pair, earlier column first.

    r is computed over rows where both values are present and is null when
    fewer than two such rows exist or either column is constant over them.
    Each partition reduces its rows to d-by-d moment matrices with NumPy (a
    few hundred numbers per partition); Spark sums them and forms r.  Cost is
    one scan for the means and one for the moments, whatever the column count.
    """
    means = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)]).first()
    shifts = [float(means[i]) if means[i] is not None else 0.0 for i in range(len(features))]
    doubles = df.select(*[F.col(c).cast("double").alias(c) for c in features])
    partial = doubles.mapInPandas(_pair_moments(features, shifts),
                                  "i int, j int, n double, sa double, saa double, sab double")
    total = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "saa", "sab")])
    a = total.alias("a")
    b = total.select(F.col("i").alias("bi"), F.col("j").alias("bj"),
                     F.col("sa").alias("sb"), F.col("saa").alias("sbb"))
    pairs = a.where(F.col("i") < F.col("j")).join(
        b, (F.col("i") == F.col("bj")) & (F.col("j") == F.col("bi")), "inner")
    n = F.col("n")
    sxy = F.col("sab") - F.try_divide(F.col("sa") * F.col("sb"), n)
    sxx = F.col("saa") - F.try_divide(F.col("sa") * F.col("sa"), n)
    syy = F.col("sbb") - F.try_divide(F.col("sb") * F.col("sb"), n)
    # A column constant over the pair's rows has sxx == 0 up to rounding of its own scale.
    varies_a = sxx > F.lit(1e-10) * F.col("saa")
    varies_b = syy > F.lit(1e-10) * F.col("sbb")
    r = F.when((n >= 2) & varies_a & varies_b,
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                              F.try_divide(sxy, F.sqrt(sxx * syy)))))
    names = F.array(*[F.lit(c) for c in features])
    return pairs.select(names[F.col("i")].alias("feature_a"),
                        names[F.col("j")].alias("feature_b"),
                        n.cast("bigint").alias("n"), r.cast("double").alias("r"))


def correlated_pairs(matrix: DataFrame, threshold: float = 0.89) -> DataFrame:
    """Pairs whose absolute correlation is strictly above ``threshold``."""
    return matrix.where(F.abs(F.col("r")) > F.lit(threshold))


def choose_uncorrelated(features: list[str], pairs: list[tuple[str, str]]) -> list[tuple]:
    """Walk features in order, keeping one unless it pairs with a feature already kept.

    Returns (feature, position, kept, correlated_with) with the earliest kept
    partner, or None when kept.  Works on the pair list, whose size is bounded
    by the square of the number of features.
    """
    partners: dict[str, set[str]] = {f: set() for f in features}
    for a, b in pairs:
        partners[a].add(b)
        partners[b].add(a)
    kept: list[str] = []
    out = []
    for pos, name in enumerate(features, start=1):
        blocker = next((k for k in kept if k in partners[name]), None)
        if blocker is None:
            kept.append(name)
        out.append((name, pos, blocker is None, blocker))
    return out


def drop_correlated(df: DataFrame, features: list[str], threshold: float = 0.89
                    ) -> tuple[DataFrame, list[str]]:
    """Remove redundant features: walk ``features`` in order and drop each one that is
    correlated (absolute r above ``threshold``) with a feature already kept.

    Returns the DataFrame without the dropped columns and the kept feature list.
    """
    pairs = correlated_pairs(correlation_matrix(df, features), threshold)
    decisions = choose_uncorrelated(features, [(r["feature_a"], r["feature_b"])
                                               for r in pairs.collect()])
    kept = [name for name, _, keep, _ in decisions if keep]
    dropped = [name for name, _, keep, _ in decisions if not keep]
    return df.drop(*dropped), kept


def feature_quantiles(df: DataFrame, features: list[str], qs: list[float],
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per feature (rank error at most 1/accuracy of the count)."""
    aggs = [F.percentile_approx(name, qs, accuracy).alias(f"p{i}")
            for i, name in enumerate(features)]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("feature"), F.lit(float(q)).alias("q"),
                        F.col(f"p{i}").getItem(k).cast("double").alias("value"))
               for i, name in enumerate(features) for k, q in enumerate(qs)]
    return _unpivot(row, structs)


def pca_projection(df: DataFrame, features: list[str], k: int, keep: list[str]) -> DataFrame:
    """Project raw feature vectors onto the top-``k`` principal components.

    The components are eigenvectors of the sample covariance, computed by
    MLlib from a distributed d-by-d Gram matrix; only that small matrix meets
    on the driver.  Projection uses the raw, uncentred vectors.
    """
    vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(df)
    model = PCA(k=k, inputCol="_features", outputCol="_pca").fit(vectors)
    projected = model.transform(vectors)
    return projected.select(*keep, vector_to_array("_pca").alias("components"))


def group_feature_means(df: DataFrame, group: str, features: list[str]) -> DataFrame:
    """Per group value and feature: count of non-null values and their mean."""
    aggs = []
    for i, name in enumerate(features):
        aggs += [F.count(name).alias(f"n{i}"), F.avg(name).alias(f"m{i}")]
    per_group = df.groupBy(group).agg(*aggs)
    structs = [F.struct(F.lit(name).alias("feature"), F.col(f"n{i}").alias("n"),
                        F.col(f"m{i}").alias("mean")) for i, name in enumerate(features)]
    return per_group.select(group, F.inline(F.array(*structs)))
