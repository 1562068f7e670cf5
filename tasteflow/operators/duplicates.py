"""Songs that the catalogue lists under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.operators.components import connected_components


def plain_name(name: str) -> Column:
    """A name in lower case, with single blanks and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def canonical_songs(tracks: DataFrame) -> DataFrame:
    """Each song of ``tracks`` with the smallest id among its copies: song_id, canonical_song_id.

    Two songs are copies if tracks of theirs share artist and title; so are
    copies of copies. Every song is linked to the smallest one of each name, so
    a name that very many songs have costs one link for each of them.
    """
    songs = tracks.where(F.col("song_id").isNotNull())
    named = (songs.select("song_id", plain_name("artist_name").alias("artist"), plain_name("title").alias("title"))
             .where("artist <> '' AND title <> ''").distinct())
    first = named.groupBy("artist", "title").agg(F.min("song_id").alias("first"))
    links = named.join(first, ["artist", "title"]).where("song_id <> first").select("song_id", "first")
    groups = connected_components(links).withColumnRenamed("node", "song_id")
    return (songs.select("song_id").distinct().join(groups, "song_id", "left")
            .select("song_id", F.coalesce("component", "song_id").alias("canonical_song_id")))


def merged_plays(songs: DataFrame, plays: DataFrame) -> DataFrame:
    """``songs`` as ``canonical_songs`` gives them, with the number of copies and their summed plays."""
    played = plays.groupBy("song_id").agg(F.sum("play_count").alias("own_plays"))
    totals = (songs.join(played, "song_id", "left").groupBy("canonical_song_id")
              .agg(F.count("*").alias("songs"), F.sum("own_plays").alias("plays")))
    return songs.join(totals, "canonical_song_id").select("song_id", "canonical_song_id", "songs", "plays")
