"""Taste-profile jobs: log parsing, mismatch removal, activity statistics,
pruning, play-share ratings and dense ids for the recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.operators import cleaning, interactions
from tasteflow.operators.indexing import index_column
from tasteflow.plans.common import (CLEAN_RATINGS_CTE, CLEAN_TASTE_CTE, LOGS_CTE,
                                    SONG_PLAYS_ABOVE, USER_ROWS_ABOVE, clean_rating_rows,
                                    clean_taste, parsed_logs, rated)
from tasteflow.plans.publish import saved_failures, saved_table, saved_text
from tasteflow.session import materialize
from tasteflow.sources.tables import read_table


# ---------------------------------------------------------------- logs

def parse_mismatch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song id, track id and description of each parsable mismatch-log line."""
    return parsed_logs(spark, data_dir)[0]


PARSE_MISMATCH_LOG_SQL = "WITH " + LOGS_CTE + " SELECT song_id, track_id, name FROM mis"


def parse_accepted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song id, track id and description of each parsable accepted-log line."""
    return parsed_logs(spark, data_dir)[1]


PARSE_ACCEPTED_LOG_SQL = "WITH " + LOGS_CTE + " SELECT song_id, track_id, name FROM acc"


def mismatch_log_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs named by both logs, with the track each log gives."""
    mis, acc = parsed_logs(spark, data_dir)
    return cleaning.log_overlap(mis, acc)


MISMATCH_LOG_OVERLAP_SQL = "WITH " + LOGS_CTE + """
SELECT DISTINCT m.song_id, m.track_id AS mismatch_track_id, a.track_id AS accepted_track_id
FROM mis m JOIN acc a ON m.song_id = a.song_id"""


def song_track_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metadata song-track link marked 'accepted', 'mismatched' or 'ok'."""
    mis, acc = parsed_logs(spark, data_dir)
    links = read_table(spark, data_dir, "track_metadata").select("song_id", "track_id")
    return cleaning.link_status(links, mis, acc)


SONG_TRACK_LINKS_SQL = "WITH " + LOGS_CTE + """
SELECT t.song_id, t.track_id,
  CASE WHEN EXISTS (SELECT 1 FROM acc a WHERE a.song_id = t.song_id AND a.track_id = t.track_id)
         THEN 'accepted'
       WHEN EXISTS (SELECT 1 FROM mis m WHERE m.song_id = t.song_id AND m.track_id = t.track_id)
         THEN 'mismatched'
       ELSE 'ok' END AS status
FROM track_metadata t"""


# ---------------------------------------------------------------- cleaning

def clean_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct play-count rows of songs that neither mismatch log names, as written for later jobs."""
    return saved_table(clean_taste(spark, data_dir), "clean_taste_profile")


CLEAN_TASTE_PROFILE_SQL = "WITH " + CLEAN_TASTE_CTE + " SELECT uid, song_id, play_count FROM clean"


def mismatched_taste_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-count rows (repeats kept) whose song a log names, with which log names it."""
    mis, acc = parsed_logs(spark, data_dir)
    taste = read_table(spark, data_dir, "taste_triplets")
    return cleaning.flagged_rows(taste, mis, acc, "song_id")


MISMATCHED_TASTE_ROWS_SQL = "WITH " + LOGS_CTE + """
SELECT t.uid, t.song_id, t.play_count,
       EXISTS (SELECT 1 FROM mis m WHERE m.song_id = t.song_id) AS in_mismatch_log,
       EXISTS (SELECT 1 FROM acc a WHERE a.song_id = t.song_id) AS in_accepted_log
FROM taste_triplets t
WHERE EXISTS (SELECT 1 FROM mis m WHERE m.song_id = t.song_id)
   OR EXISTS (SELECT 1 FROM acc a WHERE a.song_id = t.song_id)"""


def validate_taste_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw play-count rows that break an id or count rule, with the first rule broken.

    Valid and failing rows are written apart first.
    """
    checked = cleaning.validate_taste_rows(read_table(spark, data_dir, "taste_triplets"))
    return saved_failures(checked, "validated_taste")


VALIDATE_TASTE_TRIPLETS_SQL = """
SELECT uid, song_id, play_count, reason FROM (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_full_match(uid, '[0-9a-f]{40}'), false) THEN 'bad_uid'
    WHEN NOT coalesce(regexp_full_match(song_id, 'SO[0-9A-Z]{16}'), false) THEN 'bad_song_id'
    WHEN play_count IS NULL THEN 'missing_count'
    WHEN play_count < 1 THEN 'bad_count'
  END AS reason FROM taste_triplets) WHERE reason IS NOT NULL"""


# ---------------------------------------------------------------- statistics

def catalog_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct songs and distinct users of the cleaned profile."""
    return interactions.distinct_counts(clean_taste(spark, data_dir))


CATALOG_CARDINALITIES_SQL = "WITH " + CLEAN_TASTE_CTE + """
SELECT count(DISTINCT song_id) AS songs, count(DISTINCT uid) AS users FROM clean"""


def top_user_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most plays, their distinct songs and share of the catalog."""
    return interactions.top_user(clean_taste(spark, data_dir), by="total_plays")


_PER_USER = """,
per_user AS (
  SELECT uid, CAST(sum(play_count) AS BIGINT) AS total_plays, count(song_id) AS song_rows,
         count(DISTINCT song_id) AS songs FROM clean GROUP BY uid),
catalog AS (SELECT count(DISTINCT song_id) AS n FROM clean)
"""

TOP_USER_BY_PLAYS_SQL = "WITH " + CLEAN_TASTE_CTE + _PER_USER + """
SELECT uid, total_plays, songs, songs / (SELECT n FROM catalog) AS catalog_share
FROM per_user ORDER BY total_plays DESC NULLS LAST, uid LIMIT 1"""


def top_user_by_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most song rows, their distinct songs and share of the catalog."""
    return interactions.top_user(clean_taste(spark, data_dir), by="song_rows")


TOP_USER_BY_SONGS_SQL = "WITH " + CLEAN_TASTE_CTE + _PER_USER + """
SELECT uid, song_rows, songs, songs / (SELECT n FROM catalog) AS catalog_share
FROM per_user ORDER BY song_rows DESC, uid LIMIT 1"""


def user_catalog_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct songs, total plays and share of the whole catalog."""
    shares = interactions.user_catalog_share(clean_taste(spark, data_dir))
    return shares.select("uid", "songs", "total_plays", "catalog_share")


USER_CATALOG_SHARE_SQL = "WITH " + CLEAN_TASTE_CTE + _PER_USER + """
SELECT uid, songs, total_plays, songs / (SELECT n FROM catalog) AS catalog_share FROM per_user"""


def song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays per song, songs above 100 plays only, as exported to text without a header."""
    totals = interactions.item_popularity(clean_taste(spark, data_dir), SONG_PLAYS_ABOVE)
    return saved_text(totals, "song_popularity", header=False)


SONG_POPULARITY_SQL = "WITH " + CLEAN_TASTE_CTE + """
SELECT song_id, CAST(sum(play_count) AS BIGINT) AS total_plays FROM clean
GROUP BY song_id HAVING sum(play_count) > 100"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays per user before any pruning, as exported to text with a header."""
    return saved_text(interactions.user_activity(clean_taste(spark, data_dir)), "user_activity", header=True)


USER_ACTIVITY_SQL = "WITH " + CLEAN_TASTE_CTE + """
SELECT uid, CAST(sum(play_count) AS BIGINT) AS total_plays FROM clean GROUP BY uid"""


def user_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song rows per user (a row count, not a distinct count)."""
    return interactions.user_item_counts(clean_taste(spark, data_dir))


USER_SONG_COUNTS_SQL = "WITH " + CLEAN_TASTE_CTE + """
SELECT uid, count(song_id) AS song_rows FROM clean GROUP BY uid"""


# ---------------------------------------------------------------- pruning and ratings

def popular_song_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of songs with more than 100 total plays."""
    return interactions.keep_popular_items(clean_taste(spark, data_dir), SONG_PLAYS_ABOVE)


POPULAR_SONG_INTERACTIONS_SQL = "WITH " + CLEAN_RATINGS_CTE + \
    " SELECT uid, song_id, play_count FROM popular"


def active_user_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of popular songs whose user has more than 20 of them."""
    popular = interactions.keep_popular_items(clean_taste(spark, data_dir), SONG_PLAYS_ABOVE)
    return interactions.keep_active_users(popular, USER_ROWS_ABOVE)


ACTIVE_USER_INTERACTIONS_SQL = "WITH " + CLEAN_RATINGS_CTE + \
    " SELECT uid, song_id, play_count FROM active"


def play_share_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings proportional to each row's share of the user's plays, over all cleaned rows."""
    return interactions.share_ratings(clean_taste(spark, data_dir))


PLAY_SHARE_RATINGS_SQL = "WITH " + CLEAN_TASTE_CTE + """,
tot AS (SELECT uid, CAST(sum(play_count) AS BIGINT) AS user_total FROM clean GROUP BY uid)
SELECT c.uid, c.song_id, c.play_count, t.user_total,
       CASE WHEN t.user_total = 0 THEN NULL ELSE c.play_count / t.user_total * 5 END AS rating
FROM clean c JOIN tot t ON c.uid = t.uid"""


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-share ratings after mismatch removal and pruning of thin histories."""
    return clean_rating_rows(spark, data_dir)


CLEAN_RATINGS_SQL = "WITH " + CLEAN_RATINGS_CTE + \
    " SELECT uid, song_id, play_count, user_total, rating FROM ratings"


def _id_dictionaries(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = index_column(ratings, "uid", "idx")
    songs = index_column(ratings, "song_id", "idx")
    return users, songs


def user_song_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense user and song indices of the rating table, most frequent first."""
    users, songs = _id_dictionaries(clean_rating_rows(spark, data_dir))
    return (users.select(F.lit("user").alias("kind"), F.col("uid").alias("id"), "idx", "rows")
            .unionByName(songs.select(F.lit("song").alias("kind"),
                                      F.col("song_id").alias("id"), "idx", "rows")))


USER_SONG_INDICES_SQL = "WITH " + CLEAN_RATINGS_CTE + """
SELECT 'user' AS kind, uid AS id,
       CAST(row_number() OVER (ORDER BY count(*) DESC, uid) - 1 AS INTEGER) AS idx,
       count(*) AS rows
FROM ratings GROUP BY uid
UNION ALL
SELECT 'song' AS kind, song_id AS id,
       CAST(row_number() OVER (ORDER BY count(*) DESC, song_id) - 1 AS INTEGER) AS idx,
       count(*) AS rows
FROM ratings GROUP BY song_id"""


def indexed_ratings(ratings: DataFrame) -> DataFrame:
    """Attach ``user_index`` and ``song_index`` from freshly built dictionaries.

    The ratings feed three jobs (two dictionaries and the join), so they are
    materialised once instead of re-running the cleaning and pruning shuffles.
    """
    ratings = materialize(ratings)
    users, songs = _id_dictionaries(ratings)
    return (ratings
            .join(users.select("uid", F.col("idx").alias("user_index")), "uid", "inner")
            .join(songs.select("song_id", F.col("idx").alias("song_index")), "song_id", "inner")
            .select("uid", "song_id", "play_count", "user_total", "rating",
                    "user_index", "song_index"))


def prepare_indexed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, pruned ratings with dense user and song indices (rows with null rating kept).

    The recommender's preparation: exports of song popularity and user activity
    are written as well, from one cleaned profile.
    """
    plays = saved_table(clean_taste(spark, data_dir), "clean_taste_profile")
    saved_text(interactions.item_popularity(plays, SONG_PLAYS_ABOVE), "song_popularity", header=False)
    saved_text(interactions.user_activity(plays), "user_activity", header=True)
    return saved_table(indexed_ratings(rated(plays)), "indexed_ratings")


PREPARE_INDEXED_RATINGS_SQL = "WITH " + CLEAN_RATINGS_CTE + """,
u AS (SELECT uid, CAST(row_number() OVER (ORDER BY count(*) DESC, uid) - 1 AS INTEGER) AS user_index
      FROM ratings GROUP BY uid),
s AS (SELECT song_id,
             CAST(row_number() OVER (ORDER BY count(*) DESC, song_id) - 1 AS INTEGER) AS song_index
      FROM ratings GROUP BY song_id)
SELECT r.uid, r.song_id, r.play_count, r.user_total, r.rating, u.user_index, s.song_index
FROM ratings r JOIN u ON r.uid = u.uid JOIN s ON r.song_id = s.song_id"""


def ranked_play_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's songs from most to least played."""
    return interactions.ranked_lists(clean_taste(spark, data_dir))


RANKED_PLAY_LISTS_SQL = "WITH " + CLEAN_TASTE_CTE + """,
pairs AS (SELECT uid, song_id, CAST(sum(play_count) AS BIGINT) AS plays FROM clean
          GROUP BY uid, song_id)
SELECT uid, list(song_id ORDER BY plays DESC NULLS LAST, song_id) AS songs,
       list(plays ORDER BY plays DESC NULLS LAST, song_id) AS plays
FROM pairs GROUP BY uid"""
