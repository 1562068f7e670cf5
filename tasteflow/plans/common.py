"""Inputs shared by the jobs: the cleaned taste profile, parsed logs, cleaned labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasteflow.operators.cleaning import flagged_keys, remove_flagged
from tasteflow.operators.interactions import prune_interactions, share_ratings
from tasteflow.session import materialize
from tasteflow.sources.logs import parse_accepted_log, parse_mismatch_log
from tasteflow.sources.tables import read_table

# Pruning bounds of the recommender's data preparation (strict: "more than").
SONG_PLAYS_ABOVE = 100
USER_ROWS_ABOVE = 20
RATING_SCALE = 5.0


def parsed_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(mismatch log, accepted log), each parsed to song_id, track_id, name."""
    mis = parse_mismatch_log(read_table(spark, data_dir, "mismatch_log"))
    acc = parse_accepted_log(read_table(spark, data_dir, "accepted_log"))
    return mis, acc


def clean_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct play-count rows whose song neither log names."""
    mis, acc = parsed_logs(spark, data_dir)
    taste = read_table(spark, data_dir, "taste_triplets")
    return remove_flagged(taste, flagged_keys(mis, acc, "song_id"), "song_id")


def clean_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genre-label rows whose track neither log names."""
    mis, acc = parsed_logs(spark, data_dir)
    labels = read_table(spark, data_dir, "genre_assignments")
    return remove_flagged(labels, flagged_keys(mis, acc, "track_id"), "track_id")


def rated(plays: DataFrame) -> DataFrame:
    """Play-share ratings over the pruned rows: uid, song_id, play_count, user_total, rating."""
    return share_ratings(prune_interactions(plays, SONG_PLAYS_ABOVE, USER_ROWS_ABOVE), RATING_SCALE)


def clean_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-share ratings of the cleaned taste profile.

    Pruning and totals read the profile several times, so it is cleaned once first.
    """
    return rated(materialize(clean_taste(spark, data_dir)))


# Portable SQL: the parsed logs and the cleaned taste profile, as common table expressions.
LOGS_CTE = """
mis_text AS (SELECT split_part(line, chr(9), 1) AS t FROM mismatch_log),
mis AS (
  SELECT substring(t, 9, 18) AS song_id, substring(t, 28, 18) AS track_id,
         substring(t, 48, 250) AS name
  FROM mis_text
  WHERE starts_with(t, 'ERROR: <')
    AND regexp_full_match(substring(t, 9, 18), 'SO[0-9A-Z]{16}')
    AND regexp_full_match(substring(t, 28, 18), 'TR[0-9A-Z]{16}')),
acc_text AS (SELECT split_part(line, chr(9), 1) AS t FROM accepted_log),
acc AS (
  SELECT substring(t, 11, 18) AS song_id, substring(t, 30, 18) AS track_id,
         substring(t, 50, 250) AS name
  FROM acc_text
  WHERE starts_with(t, '< ERROR: <')
    AND regexp_full_match(substring(t, 11, 18), 'SO[0-9A-Z]{16}')
    AND regexp_full_match(substring(t, 30, 18), 'TR[0-9A-Z]{16}'))
"""

_CLEAN_TASTE_PART = """,
flagged_songs AS (SELECT song_id FROM mis UNION SELECT song_id FROM acc),
clean AS (
  SELECT DISTINCT uid, song_id, play_count FROM taste_triplets t
  WHERE NOT EXISTS (SELECT 1 FROM flagged_songs f WHERE f.song_id = t.song_id))
"""
CLEAN_TASTE_CTE = LOGS_CTE + _CLEAN_TASTE_PART

_RATINGS_PART = """,
song_tot AS (SELECT song_id, sum(play_count) AS tot FROM clean GROUP BY song_id),
popular AS (SELECT c.uid, c.song_id, c.play_count FROM clean c
            JOIN song_tot s ON c.song_id = s.song_id WHERE s.tot > 100),
user_n AS (SELECT uid, count(song_id) AS n FROM popular GROUP BY uid),
active AS (SELECT p.uid, p.song_id, p.play_count FROM popular p
           JOIN user_n u ON p.uid = u.uid WHERE u.n > 20),
utot AS (SELECT uid, CAST(sum(play_count) AS BIGINT) AS user_total FROM active GROUP BY uid),
ratings AS (
  SELECT a.uid, a.song_id, a.play_count, u.user_total,
         CASE WHEN u.user_total = 0 THEN NULL
              ELSE a.play_count / u.user_total * 5 END AS rating
  FROM active a JOIN utot u ON a.uid = u.uid)
"""
CLEAN_RATINGS_CTE = CLEAN_TASTE_CTE + _RATINGS_PART

_CLEAN_GENRES_PART = """,
flagged_tracks AS (SELECT track_id FROM mis UNION SELECT track_id FROM acc),
clean_genres AS (
  SELECT DISTINCT track_id, genre FROM genre_assignments g
  WHERE NOT EXISTS (SELECT 1 FROM flagged_tracks f WHERE f.track_id = g.track_id))
"""
CLEAN_GENRES_CTE = LOGS_CTE + _CLEAN_GENRES_PART
# Both cleaned tables at once (they share the parsed logs).
CLEAN_TASTE_AND_GENRES_CTE = LOGS_CTE + _CLEAN_TASTE_PART + _CLEAN_GENRES_PART
# Ratings and cleaned genre labels together.
CLEAN_RATINGS_AND_GENRES_CTE = CLEAN_RATINGS_CTE + _CLEAN_GENRES_PART
