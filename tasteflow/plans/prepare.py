"""The data-preparation entry point: every prepared table written in one run.

Each table is written with overwrite semantics through Spark's output
commit protocol, so a run that is stopped and started again leaves every
table complete (never partial, never doubled).  Row counts are read back
from the written tables.  Feature families with an unknown type token are
reported and skipped; they do not stop the run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasteflow.operators.changes import play_changes
from tasteflow.operators.cleaning import flagged_keys, remove_flagged
from tasteflow.operators.genres import genre_counts, label_features
from tasteflow.operators.interactions import item_popularity, user_activity
from tasteflow.plans import features, labels, taste
from tasteflow.plans.common import (CLEAN_RATINGS_AND_GENRES_CTE, CLEAN_TASTE_CTE, SONG_PLAYS_ABOVE, clean_genres, clean_taste,
                                    parsed_logs, rated)
from tasteflow.session import materialize, new_work_dir
from tasteflow.sources.delimited import write_delimited, write_parquet
from tasteflow.sources.exports import parse_export
from tasteflow.sources.tables import GENRE_ASSIGNMENTS, TASTE_TRIPLETS, table_path

log = logging.getLogger(__name__)


@dataclass
class PreparedTables:
    """Where each prepared table went, its row count and the rejected feature families."""

    paths: dict[str, str] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    rejected_families: dict[str, str] = field(default_factory=dict)


def prepare_all(spark: SparkSession, data_dir: str, out_dir: str) -> PreparedTables:
    """Run the whole preparation and write six tables below ``out_dir``."""
    out_dir = out_dir.rstrip("/")
    result = PreparedTables()
    catalog = features.load_feature_catalog(spark, data_dir)
    result.rejected_families = dict(catalog.rejected)
    for family, reason in sorted(catalog.rejected.items()):
        log.warning("feature family %s rejected: %s", family, reason)

    def path(name: str) -> str:
        result.paths[name] = f"{out_dir}/{name}"
        return result.paths[name]

    write_parquet(clean_taste(spark, data_dir), path("clean_taste_profile"), mode="overwrite")
    plays = spark.read.schema(TASTE_TRIPLETS).parquet(result.paths["clean_taste_profile"])
    write_delimited(item_popularity(plays, SONG_PLAYS_ABOVE), path("song_popularity"),
                    header=False, mode="overwrite")
    write_delimited(user_activity(plays), path("user_activity"), header=True, mode="overwrite")
    write_parquet(taste.indexed_ratings(rated(plays)), path("indexed_ratings"), mode="overwrite")
    write_delimited(genre_counts(clean_genres(spark, data_dir)), path("genre_track_counts"),
                    header=False, mode="overwrite")
    write_delimited(labels.labeled_features(spark, data_dir), path("labeled_features"),
                    header=True, mode="overwrite")

    readers = {
        "clean_taste_profile": lambda p: spark.read.parquet(p),
        "song_popularity": lambda p: spark.read.option("header", False).csv(p),
        "user_activity": lambda p: spark.read.option("header", True).csv(p),
        "indexed_ratings": lambda p: spark.read.parquet(p),
        "genre_track_counts": lambda p: spark.read.option("header", False).csv(p),
        "labeled_features": lambda p: spark.read.option("header", True).csv(p),
    }
    for name, reader in readers.items():
        result.rows[name] = reader(result.paths[name]).count()
    return result


def prepare_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the six tables written by one preparation run."""
    prepared = prepare_all(spark, data_dir, new_work_dir(spark, "prepared"))
    return spark.createDataFrame(sorted(prepared.rows.items()), "table_name string, rows bigint")


PREPARE_ALL_TABLES_SQL = "WITH " + CLEAN_RATINGS_AND_GENRES_CTE + labels.LABELED_PART + """
SELECT 'clean_taste_profile' AS table_name, count(*) AS rows FROM clean
UNION ALL SELECT 'song_popularity', count(*) FROM song_tot WHERE tot > 100
UNION ALL SELECT 'user_activity', count(DISTINCT uid) FROM clean
UNION ALL SELECT 'indexed_ratings', count(*) FROM ratings
UNION ALL SELECT 'genre_track_counts', count(DISTINCT coalesce(genre, chr(0) || 'null')) FROM clean_genres
UNION ALL SELECT 'labeled_features', count(*) FROM labeled"""


# ---------------------------------------------------------------- raw text exports

SPECTRAL_SCHEMA = T.StructType([T.StructField(name, T.DoubleType()) for name in features.SPECTRAL_FEATURES]
                               + [T.StructField(features.ID_COLUMN, T.StringType())])

#: By source of the lines: column types, separator, columns that may not be empty, and the header line.
EXPORT_FORMATS = {
    "plays": (TASTE_TRIPLETS, "\t", ["uid", "song_id"], "uid\tsong_id\tcount"),
    "genres": (GENRE_ASSIGNMENTS, "\t", ["track_id"], "track_id\tgenre"),
    "spectral": (SPECTRAL_SCHEMA, ",", [features.ID_COLUMN], None),
}


def parsed_export(lines: DataFrame, source: str) -> DataFrame:
    """The lines of one source with their typed ``row`` and whether they are ``rejected``."""
    return parse_export(lines.where(F.col("source") == source), *EXPORT_FORMATS[source])


def prepare_exports(lines: DataFrame, mismatches: DataFrame, accepted: DataFrame, out_dir: str) -> DataFrame:
    """Load play counts, genre labels and spectral features from text lines, clean and join them.

    ``lines`` has ``source`` ('plays', 'genres' or 'spectral') and ``line``.
    Writes below ``out_dir``: the rejected lines with their source, the cleaned
    play counts, the tracks per genre and the labelled features. Returns one row
    per source: loaded rows, rejected lines and prepared rows.
    """
    parsed = {source: materialize(parsed_export(lines, source)) for source in EXPORT_FORMATS}
    loaded = {source: rows.where(~F.col("rejected")).select("row.*") for source, rows in parsed.items()}

    bad = [rows.where("rejected").select(F.lit(source).alias("source"), "line") for source, rows in parsed.items()]
    write_parquet(bad[0].unionByName(bad[1]).unionByName(bad[2]), f"{out_dir}/rejected_lines")

    plays = materialize(remove_flagged(loaded["plays"], flagged_keys(mismatches, accepted, "song_id"), "song_id"))
    genres = materialize(remove_flagged(loaded["genres"], flagged_keys(mismatches, accepted, "track_id"), "track_id"))
    labelled = materialize(label_features(genres, loaded["spectral"], features.SPECTRAL_FEATURES))
    write_delimited(plays, f"{out_dir}/clean_taste_profile", header=True)
    write_delimited(genre_counts(genres), f"{out_dir}/genre_track_counts", header=False)
    write_delimited(labelled, f"{out_dir}/labeled_features", header=True)

    rows = [(source, loaded[source].count(), parsed[source].where("rejected").count(), prepared.count())
            for source, prepared in (("plays", plays), ("genres", genres), ("spectral", labelled))]
    return lines.sparkSession.createDataFrame(
        rows, "source string, loaded_rows bigint, rejected_lines bigint, prepared_rows bigint")


def prepare_from_text_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation from raw text exports and count loaded, rejected and prepared rows."""
    lines = spark.read.parquet(table_path(data_dir, "text_exports"))
    return prepare_exports(lines, *parsed_logs(spark, data_dir), new_work_dir(spark, "text-exports"))


def taste_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uid, song_id) pairs whose plays differ between the cleaned profile and a later text export of it.

    Tables derived from the profile can be brought up to date from these rows
    alone, as ``operators.changes.update_song_plays`` does for song totals.
    """
    lines = spark.read.parquet(table_path(data_dir, "text_exports"))
    exported = parsed_export(lines, "plays").where(~F.col("rejected")).select("row.*")
    flagged = flagged_keys(*parsed_logs(spark, data_dir), "song_id")
    return play_changes(clean_taste(spark, data_dir), remove_flagged(exported, flagged, "song_id"))


TASTE_EXPORT_CHANGES_SQL = "WITH " + CLEAN_TASTE_CTE + """,
fields AS (SELECT string_split(line, chr(9)) AS f FROM text_exports
           WHERE source = 'plays' AND line <> concat_ws(chr(9), 'uid', 'song_id', 'count')),
loaded AS (
  SELECT DISTINCT f[1] AS uid, f[2] AS song_id, TRY_CAST(nullif(f[3], '') AS INTEGER) AS play_count FROM fields
  WHERE len(f) = 3 AND f[1] <> '' AND f[2] <> ''
    AND (f[3] = '' OR regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)),
sides AS (
  SELECT uid, song_id, play_count, false AS is_new FROM clean
  UNION ALL SELECT uid, song_id, play_count, true FROM loaded l
  WHERE NOT EXISTS (SELECT 1 FROM flagged_songs f WHERE f.song_id = l.song_id)),
pairs AS (
  SELECT uid, song_id, bool_and(is_new) AS added, bool_and(NOT is_new) AS removed,
         CAST(sum(play_count) FILTER (NOT is_new) AS BIGINT) AS old_plays,
         CAST(sum(play_count) FILTER (is_new) AS BIGINT) AS new_plays
  FROM sides GROUP BY uid, song_id)
SELECT uid, song_id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       old_plays, new_plays
FROM pairs WHERE added OR removed OR old_plays IS DISTINCT FROM new_plays"""
