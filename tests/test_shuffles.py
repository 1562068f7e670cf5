"""Jobs over long histories: right results without sending the same rows around again and again."""

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tasteflow.operators.listens import merge_new_events, sessionize
from tasteflow.plans.common import clean_rating_rows


def shuffles(df: DataFrame, by: str = "") -> int:
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return plan.count(f"Exchange hashpartitioning({by}")


def test_sessions_cross_hours(spark):
    # Made-up events: minutes after midnight, song.
    plays = [(5, "a"), (50, "b"), (50, "b"), (70, "a"), (100, "c"), (131, "a"), (400, "a")]
    start = dt.datetime(2026, 1, 1)
    rows = [(i, "u", song, start + dt.timedelta(minutes=minute), 10) for i, (minute, song) in enumerate(plays)]
    rows.append((99, None, "a", start, 10))
    events = spark.createDataFrame(rows, "event_id long, uid string, song_id string, played_at timestamp, ms_played long")
    found = sessionize(events)
    assert shuffles(found) <= 5
    minutes = sorted(((r["session_start"] - start).seconds // 60, (r["session_end"] - start).seconds // 60,
                      r["events"], r["songs"], r["ms_played"]) for r in found.collect())
    assert minutes == [(5, 5, 1, 1, 10), (50, 100, 4, 3, 40), (131, 131, 1, 1, 10), (400, 400, 1, 1, 10)]


def test_ratings_clean_the_profile_once(spark, sf0001):
    assert shuffles(clean_rating_rows(spark, sf0001), "uid, song_id, play_count") == 0


def test_new_events_are_worked_out_once(spark, tmp_path):
    spark.createDataFrame([("u", "a", 3.0)], "uid string, song_id string, play_count double").write.parquet(f"{tmp_path}/0/profile")
    spark.createDataFrame([(1,)], "event_id long").write.parquet(f"{tmp_path}/0/applied_events")
    read = spark.sparkContext.accumulator(0)

    def counted(event_id):
        read.add(1)
        return event_id

    rows = spark.createDataFrame([(1, "u", "a"), (2, "u", "a"), (3, "v", "b")], "id long, uid string, song_id string")
    events = rows.select(F.udf(counted, "long")("id").alias("event_id"), "uid", "song_id")
    merged = merge_new_events(f"{tmp_path}/0", events, f"{tmp_path}/1")
    assert sorted(map(tuple, merged.collect())) == [("u", "a", 4), ("v", "b", 1)]
    assert sorted(r["event_id"] for r in spark.read.parquet(f"{tmp_path}/1/applied_events").collect()) == [1, 2, 3]
    assert read.value == 3


def test_ratings_hash_figures_instead_of_sorting_plays(spark, sf0001):
    # Small tables would be broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = clean_rating_rows(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan
