"""Jobs that keep songs and their tracks in order: reported mismatches, verdicts on them, songs with several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasteflow.models import matching
from tasteflow.operators import changes, duplicates
from tasteflow.operators.cleaning import flagged_keys
from tasteflow.plans.common import CLEAN_TASTE_CTE, clean_taste, parsed_logs
from tasteflow.plans.publish import saved_table
from tasteflow.session import materialize
from tasteflow.sources.tables import read_table


def merge_duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song with the id that stands for all its copies, how many they are and the plays of all."""
    songs = duplicates.canonical_songs(read_table(spark, data_dir, "track_metadata"))
    return duplicates.merged_plays(materialize(songs), clean_taste(spark, data_dir))


MERGE_DUPLICATE_SONGS_SQL = "WITH RECURSIVE " + CLEAN_TASTE_CTE + """,
named AS (
  SELECT DISTINCT song_id, trim(regexp_replace(lower(artist_name), ' +', ' ', 'g')) AS artist,
         trim(regexp_replace(lower(title), ' +', ' ', 'g')) AS title
  FROM track_metadata WHERE song_id IS NOT NULL),
links AS (
  SELECT DISTINCT a.song_id, b.song_id AS other FROM named a JOIN named b ON a.artist = b.artist AND a.title = b.title
  WHERE a.artist <> '' AND a.title <> ''),
reached AS (
  SELECT DISTINCT song_id, song_id AS other FROM named
  UNION SELECT r.song_id, l.other FROM reached r JOIN links l ON r.other = l.song_id),
played AS (SELECT song_id, sum(play_count) AS plays FROM clean GROUP BY song_id)
SELECT r.song_id, min(r.other) AS canonical_song_id, count(*) AS songs, CAST(sum(p.plays) AS BIGINT) AS plays
FROM reached r LEFT JOIN played p ON p.song_id = r.other GROUP BY r.song_id"""


def apply_mismatch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that reviewers' verdicts remove from the cleaned taste profile or restore to it.

    The updated profile is written as well. Only rows of songs whose place
    changes are looked up in the raw play counts.
    """
    flagged = flagged_keys(*parsed_logs(spark, data_dir), "song_id")
    songs = changes.songs_to_update(read_table(spark, data_dir, "mismatch_reports"), flagged)
    plays = read_table(spark, data_dir, "taste_triplets")
    rows = materialize(plays.join(songs, "song_id").select(*plays.columns, "change").distinct())
    saved_table(changes.update_profile(clean_taste(spark, data_dir), rows), "updated_taste_profile")
    return rows


APPLY_MISMATCH_VERDICTS_SQL = "WITH " + CLEAN_TASTE_CTE + """,
confirmed AS (SELECT DISTINCT song_id FROM mismatch_reports WHERE verdict = 'different' AND song_id IS NOT NULL),
cleared AS (SELECT DISTINCT song_id FROM mismatch_reports
            WHERE verdict = 'same' AND song_id NOT IN (SELECT song_id FROM confirmed)),
updated AS (
  SELECT DISTINCT uid, song_id, play_count FROM taste_triplets t
  WHERE EXISTS (SELECT 1 FROM cleared c WHERE c.song_id = t.song_id)
     OR NOT EXISTS (SELECT 1 FROM confirmed c WHERE c.song_id = t.song_id)
        AND NOT EXISTS (SELECT 1 FROM flagged_songs f WHERE f.song_id = t.song_id))
SELECT *, 'removed' AS change FROM (SELECT * FROM clean EXCEPT SELECT * FROM updated)
UNION ALL SELECT *, 'restored' FROM (SELECT * FROM updated EXCEPT SELECT * FROM clean)"""


def judge_mismatch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probably the song and track of each report are the same recording, learnt from reviewed reports."""
    return matching.judge_reports(read_table(spark, data_dir, "mismatch_reports"))
