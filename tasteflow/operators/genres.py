"""Genre labels: counts, conflicts, the labelled feature table and song-level genres.

Songs and tracks are different keys: play counts and the listen feed name
songs, labels and audio features name tracks.  ``song_genres`` bridges them
through the track metadata, one row per (song, genre).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.ids import unquote


def genre_counts(labels: DataFrame, genre: str = "genre", key: str = "track_id") -> DataFrame:
    """Rows with a non-null key per genre value (null genre is a group of its own)."""
    return labels.groupBy(genre).agg(F.count(key).alias("tracks"))


def genre_conflicts(labels: DataFrame, key: str = "track_id", genre: str = "genre") -> DataFrame:
    """Keys with two or more distinct non-null genres, listed in code-point order.

    Each track's genre set is bounded by the number of genres.
    """
    per_key = (labels.where(F.col(genre).isNotNull()).groupBy(key)
               .agg(F.sort_array(F.collect_set(genre)).alias("genres")))
    return (per_key.withColumn("n_genres", F.size("genres").cast("int"))
            .where(F.col("n_genres") >= 2))


def label_features(labels: DataFrame, features: DataFrame, feature_cols: list[str],
                   id_col: str = "MSD_TRACKID") -> DataFrame:
    """Join label rows to feature rows on the unquoted track id.

    Output: track_id, genre, then the feature columns in order; a repeated
    feature row gives a repeated output row.
    """
    feats = features.select(unquote(id_col).alias("track_id"), *feature_cols)
    return labels.join(feats, "track_id", "inner").select("track_id", "genre", *feature_cols)


def song_genres(tracks: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct (song_id, genre) pairs: a song has the non-null genres of its tracks."""
    return (tracks.select("track_id", "song_id")
            .join(labels.where(F.col("genre").isNotNull()).select("track_id", "genre"),
                  "track_id", "inner")
            .select("song_id", "genre").distinct())


def genre_play_totals(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: summed plays, distinct listeners and distinct songs of its songs' rows.

    A song with two genres counts fully for each.  The song-genre table is
    small (songs times a few genres) next to the play rows.
    """
    joined = plays.join(genres, "song_id", "inner")
    return joined.groupBy("genre").agg(
        F.sum("play_count").cast("bigint").alias("plays"),
        F.count_distinct("uid").alias("listeners"),
        F.count_distinct("song_id").alias("songs"))


def user_genre_shares(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (uid, genre): plays, the user's plays of labelled songs and the share."""
    labelled_songs = genres.select("song_id").distinct()
    labelled = (plays.join(labelled_songs, "song_id", "left_semi").groupBy("uid")
                .agg(F.sum("play_count").cast("bigint").alias("labelled_plays")))
    per_genre = (plays.join(genres, "song_id", "inner").groupBy("uid", "genre")
                 .agg(F.sum("play_count").cast("bigint").alias("plays")))
    return (per_genre.join(labelled, "uid", "inner")
            .select("uid", "genre", "plays", "labelled_plays",
                    F.try_divide(F.col("plays").cast("double"),
                                 F.col("labelled_plays").cast("double")).alias("share")))
