"""Reproducible splits and samples, and the cold-start repair of a rating split.

Every decision is a function of a row's key through a portable hash
(:mod:`tasteflow.functions.hashing`), so results do not depend on
partitioning, executor loss or re-runs.  Capped samples take the rows with
the smallest hashes; the cut is found from a bounded histogram of hash
prefixes, so no ordering of the whole sample meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.functions.hashing import hash_percent, portable_hash


def hash_split(df: DataFrame, keys: list[str], train_percent: int = 80, seed: int = 100,
               purpose: str = "split", out: str = "split", method: str = "hash") -> DataFrame:
    """Add ``out`` = 'train' for hash buckets below ``train_percent``, else 'test'.

    ``method='random'`` uses Spark's seeded row sampler instead, which is
    faster to state but depends on how the rows are partitioned.
    """
    if method == "random":
        return df.withColumn(out, F.when(F.rand(seed) * 100 < train_percent, F.lit("train"))
                             .otherwise(F.lit("test")))
    bucket = hash_percent(purpose, seed, *keys)
    return df.withColumn(out, F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test")))


def hash_sample(df: DataFrame, keys: list[str], percent: int, seed: int,
                purpose: str) -> DataFrame:
    """Rows whose hash bucket is below ``percent`` (about that share of rows)."""
    return df.where(hash_percent(purpose, seed, *keys) < percent)


def undersample(df: DataFrame, keys: list[str], label: str = "label", keep_percent: int = 10,
                seed: int = 100, purpose: str = "undersample") -> DataFrame:
    """Every label-1 row plus about ``keep_percent`` of the label-0 rows."""
    keep0 = hash_percent(purpose, seed, *keys) < keep_percent
    return df.where((F.col(label) == 1) | ((F.col(label) == 0) & keep0))


def smallest_by_hash(df: DataFrame, keys: list[str], n: int, seed: int, purpose: str,
                     histogram_bits: int = 16) -> DataFrame:
    """The ``n`` rows with the smallest (hash, keys) - an exact, distributed top-n.

    Rows are bucketed by the top ``histogram_bits`` bits of the hash; the
    bucket counts (at most 2**histogram_bits rows) locate the bucket where the
    n-th row falls, and only that bucket is ordered row by row.
    """
    if n <= 0:
        return df.limit(0)
    shift = 32 - histogram_bits
    h = portable_hash(purpose, seed, *keys)
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), shift))
    counts = hashed.groupBy("_b").count().orderBy("_b").collect()
    taken, cut_bucket, remaining = 0, None, 0
    for row in counts:
        if taken + row["count"] > n:
            cut_bucket, remaining = row["_b"], n - taken
            break
        taken += row["count"]
    if cut_bucket is None:
        return hashed.drop("_h", "_b")
    whole = hashed.where(F.col("_b") < cut_bucket)
    w = Window.partitionBy("_b").orderBy("_h", *keys)
    part = (hashed.where(F.col("_b") == cut_bucket)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= remaining).drop("_rn"))
    return whole.unionByName(part).drop("_h", "_b")


def unseen_users(split: DataFrame, user: str = "uid", split_col: str = "split") -> DataFrame:
    """Users with test rows and no training row, with their number of test rows."""
    per_user = split.groupBy(user).agg(
        F.count_if(F.col(split_col) == "train").alias("_train"),
        F.count_if(F.col(split_col) == "test").alias("_test"))
    return per_user.where((F.col("_train") == 0) & (F.col("_test") > 0)) \
        .select(user, F.col("_test").alias("held_out_rows"))


def sample_donors(split: DataFrame, n_cap: int, user: str = "uid", split_col: str = "split",
                  rows_above: int = 24, percent: int = 10, seed: int = 0,
                  purpose: str = "sample") -> DataFrame:
    """About ``percent`` of users with more than ``rows_above`` training rows, at most ``n_cap``."""
    eligible = (split.where(F.col(split_col) == "train").groupBy(user)
                .agg(F.count(F.lit(1)).alias("training_rows"))
                .where(F.col("training_rows") > rows_above))
    sampled = hash_sample(eligible, [user], percent, seed, purpose)
    return smallest_by_hash(sampled, [user], n_cap, seed, purpose)


def repair_cold_start(split: DataFrame, donors: DataFrame, row_keys: list[str],
                      user: str = "uid", split_col: str = "split", seed: int = 0,
                      purpose: str = "donate") -> DataFrame:
    """Move unseen users' test rows to training, then one training row of each donor
    to test.

    ``donors`` must already be capped at the number of unseen users (see
    :func:`sample_donors`).  No row is lost or repeated; each donor gives
    exactly one row (the one with the smallest hash), chosen by a per-user
    ``min_by`` aggregate rather than a window, so a donor with millions of
    rows is combined map-side.
    """
    unseen = unseen_users(split, user, split_col).select(user).withColumn("_unseen", F.lit(True))
    after_move = (split.join(unseen, user, "left")
                  .withColumn(split_col, F.when(F.col("_unseen"), F.lit("train"))
                              .otherwise(F.col(split_col)))
                  .drop("_unseen"))
    train_rows = (after_move.where(F.col(split_col) == "train")
                  .join(donors.select(user), user, "left_semi"))
    chosen = (train_rows.withColumn("_h", portable_hash(purpose, seed, *row_keys))
              .groupBy(user)
              .agg(F.min_by(F.struct(*row_keys), F.col("_h")).alias("_row"))
              .select("_row.*").withColumn("_donated", F.lit(True)))
    out = after_move.join(chosen, row_keys, "left").withColumn(
        split_col, F.when(F.col("_donated"), F.lit("test")).otherwise(F.col(split_col)))
    return out.select(*split.columns)
