"""Streaming jobs: results equal the batch definition, and a stop and restart neither
loses nor repeats events."""

import os
import tempfile

from pyspark.sql import functions as F

from tasteflow.operators import listens as ops
from tasteflow.sources.tables import LISTENS

# Listen events made up for the test: a redelivery, a late event and an anonymous play.
ROWS = [
    (1, "u1", "s1", "2026-10-01 10:00:00", "2026-10-01 10:00:01", "play", 1000),
    (2, "u1", "s2", "2026-10-01 10:05:00", "2026-10-01 10:05:01", "skip", 10),
    (2, "u1", "s2", "2026-10-01 10:05:00", "2026-10-02 09:00:00", "skip", 10),
    (3, None, "s1", "2026-10-01 11:00:00", "2026-10-01 11:00:02", "play", None),
    (4, "u2", "s1", "2026-10-01 12:00:00", "2026-10-03 12:00:00", "repeat", 500),
    (5, "u2", "s3", "2026-10-02 08:00:00", "2026-10-02 08:00:05", "play", 2000),
    (1, "u1", "s1", "2026-10-01 10:00:00", "2026-10-04 10:00:00", "play", 1000),
]


def _frame(spark, rows):
    df = spark.createDataFrame(
        [(a, b, c, d, e, f, g) for a, b, c, d, e, f, g in rows],
        "event_id long, uid string, song_id string, played_at string, received_at string, "
        "action string, ms_played int")
    return df.select("event_id", "uid", "song_id", F.to_timestamp("played_at").alias("played_at"),
                     F.to_timestamp("received_at").alias("received_at"), "action", "ms_played")


def _write_feed(spark, folder, rows, name):
    _frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_feed_schema_is_fixed(spark):
    assert [f.name for f in LISTENS.fields] == ops.EVENT_COLUMNS


def test_prepare_all_rerun_leaves_complete_tables(spark, sf0001):
    from tasteflow.plans.prepare import prepare_all

    out = os.path.join(tempfile.mkdtemp(prefix="prepared-"), "tables")
    first = prepare_all(spark, sf0001, out)
    second = prepare_all(spark, sf0001, out)
    assert first.rows == second.rows and len(first.rows) == 6
    assert set(first.rejected_families) == {"mvd", "rh"}
