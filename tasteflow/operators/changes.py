"""What has changed between two states of a table, so that only those rows are redone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def play_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The (uid, song_id) pairs that only one side has or whose summed ``play_count`` differs.

    ``change`` is 'added', 'removed' or 'changed'; ``old_plays`` and
    ``new_plays`` are null where a side lacks the pair or any count for it.
    Both sides are stacked and summed at once, so each row is shuffled once at
    most and pairs with a null id meet as well.
    """
    sides = (old.select("uid", "song_id", "play_count", F.lit(False).alias("is_new"))
             .unionByName(new.select("uid", "song_id", "play_count", F.lit(True).alias("is_new"))))
    pairs = sides.groupBy("uid", "song_id").agg(
        F.bool_and("is_new").alias("added"), F.bool_and(~F.col("is_new")).alias("removed"),
        F.sum(F.when(~F.col("is_new"), F.col("play_count"))).alias("old_plays"),
        F.sum(F.when(F.col("is_new"), F.col("play_count"))).alias("new_plays"))
    change = (F.when(F.col("added"), "added").when(F.col("removed"), "removed")
              .when(~F.col("old_plays").eqNullSafe(F.col("new_plays")), "changed"))
    return (pairs.select("uid", "song_id", change.alias("change"), "old_plays", "new_plays")
            .where(F.col("change").isNotNull()))


def update_song_plays(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """``totals`` (song_id, plays) with the differences of ``play_changes`` added.

    Only changed pairs are read besides the totals. A song whose last plays
    went away stays, with 0 plays.
    """
    moved = changes.select("song_id", (F.coalesce("new_plays", F.lit(0)) - F.coalesce("old_plays", F.lit(0))).alias("plays"))
    return totals.select("song_id", "plays").unionByName(moved).groupBy("song_id").agg(F.sum("plays").alias("plays"))


def songs_to_update(reports: DataFrame, flagged: DataFrame) -> DataFrame:
    """Songs that reviewers' verdicts take out of the cleaned profile or bring back: song_id and change.

    One verdict 'different' confirms a mismatch, whatever others say; 'same'
    clears a song otherwise. ``flagged`` has the songs left out so far.
    """
    def has(verdict: str):
        return F.bool_or(F.col("verdict").eqNullSafe(F.lit(verdict)))

    judged = (reports.where(F.col("song_id").isNotNull()).groupBy("song_id")
              .agg(has("different").alias("confirmed"), has("same").alias("cleared")))
    known = judged.join(flagged.select("song_id", F.lit(True).alias("flagged")), "song_id", "left")
    change = (F.when(F.col("confirmed") & F.col("flagged").isNull(), "removed")
              .when(~F.col("confirmed") & F.col("cleared") & F.col("flagged"), "restored"))
    return known.select("song_id", change.alias("change")).where(F.col("change").isNotNull())


def update_profile(profile: DataFrame, changes: DataFrame) -> DataFrame:
    """The cleaned profile without 'removed' rows and with 'restored' ones.

    A change concerns all rows of a song, so rows are told by song alone and
    the others pass through without a shuffle while the changed songs are few.
    """
    gone = changes.where("change = 'removed'").select("song_id").distinct()
    back = changes.where("change = 'restored'").select(*profile.columns)
    return profile.join(gone, "song_id", "left_anti").select(*profile.columns).unionByName(back)
