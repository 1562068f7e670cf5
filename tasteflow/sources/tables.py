"""Fixed schemas of the music tables and a typed Parquet reader.

Tables are read with an explicit schema, never inferred, so a changed
upstream type fails at the scan instead of leaking into results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TASTE_TRIPLETS = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("play_count", T.IntegerType()),
])

LISTENS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("uid", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("played_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("ms_played", T.IntegerType()),
])

TRACK_METADATA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
])

GENRE_ASSIGNMENTS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("genre", T.StringType()),
])

AUDIO_ATTRIBUTES = T.StructType([
    T.StructField("feature_set", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("attribute_name", T.StringType()),
    T.StructField("attribute_type", T.StringType()),
])

MISMATCH_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("song_artist", T.StringType()),
    T.StructField("song_title", T.StringType()),
    T.StructField("track_artist", T.StringType()),
    T.StructField("track_title", T.StringType()),
    T.StructField("verdict", T.StringType()),
])

LOG_LINES = T.StructType([T.StructField("line", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "taste_triplets": TASTE_TRIPLETS,
    "listens": LISTENS,
    "track_metadata": TRACK_METADATA,
    "genre_assignments": GENRE_ASSIGNMENTS,
    "audio_attributes": AUDIO_ATTRIBUTES,
    "mismatch_log": LOG_LINES,
    "accepted_log": LOG_LINES,
    "mismatch_reports": MISMATCH_REPORTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one Parquet table with its fixed schema (or the one given)."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
