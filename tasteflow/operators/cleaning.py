"""Mismatch removal and row validation.

Songs or tracks named in either mismatch log are flagged; rows that refer to
them are removed with an anti-join (never a whole-row EXCEPT, which compares
by position and removes nothing when the column orders differ).  Validation
attaches the first failing rule's name to each bad row so that failures can
be quarantined instead of dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.ids import is_quoted_track_id, is_song_id, is_user_id


def flagged_keys(mismatches: DataFrame, accepted: DataFrame, key: str,
                 on_accepted: str = "drop") -> DataFrame:
    """Distinct ``key`` values named by the parsed logs.

    ``on_accepted='drop'`` (the default) flags hand-accepted mismatches too;
    ``'keep'`` treats the accepted log as an allow-list and flags only the
    mismatches it does not name.
    """
    mis = mismatches.select(key)
    acc = accepted.select(key)
    if on_accepted == "drop":
        return mis.union(acc).distinct()
    if on_accepted == "keep":
        return mis.join(acc, key, "left_anti").distinct()
    raise ValueError("on_accepted must be 'drop' or 'keep'")


def remove_flagged(rows: DataFrame, flagged: DataFrame, key: str) -> DataFrame:
    """Distinct rows whose ``key`` is not flagged.

    The flagged side is an aggregate of the logs; adaptive execution turns the
    anti-join into a broadcast when its measured size allows, and otherwise
    shuffles both sides on the key.
    """
    return rows.join(flagged, key, "left_anti").select(*rows.columns).distinct()


def log_membership(mismatches: DataFrame, accepted: DataFrame, key: str) -> DataFrame:
    """One row per key named by either log, with ``in_mismatch_log`` and ``in_accepted_log``."""
    both = (mismatches.select(key, F.lit(True).alias("m"), F.lit(False).alias("a"))
            .union(accepted.select(key, F.lit(False).alias("m"), F.lit(True).alias("a"))))
    return both.groupBy(key).agg(F.bool_or("m").alias("in_mismatch_log"),
                                 F.bool_or("a").alias("in_accepted_log"))


def flagged_rows(rows: DataFrame, mismatches: DataFrame, accepted: DataFrame,
                 key: str) -> DataFrame:
    """Rows (repeats kept) whose key either log names, with which log names it."""
    return rows.join(log_membership(mismatches, accepted, key), key, "inner") \
        .select(*rows.columns, "in_mismatch_log", "in_accepted_log")


def log_overlap(mismatches: DataFrame, accepted: DataFrame) -> DataFrame:
    """Songs named by both logs with the track each log gives, once per distinct triple."""
    mis = mismatches.select("song_id", F.col("track_id").alias("mismatch_track_id")).distinct()
    acc = accepted.select("song_id", F.col("track_id").alias("accepted_track_id")).distinct()
    return mis.join(acc, "song_id", "inner") \
        .select("song_id", "mismatch_track_id", "accepted_track_id")


def link_status(links: DataFrame, mismatches: DataFrame, accepted: DataFrame) -> DataFrame:
    """Status of each (song_id, track_id) link: 'accepted', 'mismatched' or 'ok'."""
    acc = accepted.select("song_id", "track_id").distinct().withColumn("_acc", F.lit(True))
    mis = mismatches.select("song_id", "track_id").distinct().withColumn("_mis", F.lit(True))
    joined = (links.join(acc, ["song_id", "track_id"], "left")
              .join(mis, ["song_id", "track_id"], "left"))
    status = (F.when(F.col("_acc"), F.lit("accepted"))
              .when(F.col("_mis"), F.lit("mismatched"))
              .otherwise(F.lit("ok")))
    return joined.select("song_id", "track_id", status.alias("status"))


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose check is false, or null when all pass."""
    reason = F.lit(None).cast("string")
    for name, passes in reversed(rules):
        reason = F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def taste_row_rules() -> list[tuple[str, Column]]:
    """Checks of a play-count row, in the order they are applied."""
    return [
        ("bad_uid", is_user_id("uid")),
        ("bad_song_id", is_song_id("song_id")),
        ("missing_count", F.col("play_count").isNotNull()),
        ("bad_count", F.col("play_count") >= 1),
    ]


def validate_taste_rows(rows: DataFrame) -> DataFrame:
    """Every play-count row with ``reason``: null when it passes, else the first failing rule."""
    return rows.withColumn("reason", first_failure(taste_row_rules()))


def validate_feature_rows(rows: DataFrame, features: list[str],
                          id_col: str = "MSD_TRACKID") -> DataFrame:
    """Every feature row with ``reason`` and ``feature_position``.

    Rules in order: the id must be a quoted track id ('bad_track_id'); no
    feature may be null ('missing_feature'); none may be negative
    ('negative_feature').  ``feature_position`` is the 1-based column of the
    first offending feature, null for an id failure or a passing row.
    """
    first_null = F.lit(None).cast("int")
    first_negative = F.lit(None).cast("int")
    for pos, name in reversed(list(enumerate(features, start=1))):
        first_null = F.when(F.col(name).isNull(), F.lit(pos)).otherwise(first_null)
        first_negative = F.when(F.col(name) < 0, F.lit(pos)).otherwise(first_negative)
    good_id = is_quoted_track_id(id_col)
    reason = (F.when(~good_id, F.lit("bad_track_id"))
              .when(first_null.isNotNull(), F.lit("missing_feature"))
              .when(first_negative.isNotNull(), F.lit("negative_feature")))
    position = (F.when(~good_id, F.lit(None).cast("int"))
                .when(first_null.isNotNull(), first_null)
                .when(first_negative.isNotNull(), first_negative))
    return rows.withColumn("feature_position", position).withColumn("reason", reason)
