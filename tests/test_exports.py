"""Text exports: parsing, the written tables and the counts."""

import math
from tasteflow.plans.prepare import SPECTRAL_SCHEMA, prepare_exports
from tasteflow.sources.exports import parse_export

LOG = "song_id string, track_id string, name string"


def test_exports_are_loaded_cleaned_and_joined(spark, tmp_path):
    # Made-up lines, some of them damaged on purpose.
    numbers = ",".join(["1.5", "-2", "3e-4"] + ["7"] * 13)
    lines = {
        "plays": ["uid\tsong_id\tcount", "u\ts1\t3", "u\ts1\t3", "u\ts2\t-4", "u\ts3\t", "u\tgone\t1",
                  "u\t\t3", "u\ts1\t3.0", "u\ts1\t 3", "u\ts1\t2147483648", "u\ts1", "", "uid\tsong_id\tcount"],
        "genres": ["track_id\tgenre", "t1\tRock", "t1\t", "t9\tPop", "off\tPop", "\tRock", "t1\tRock\tx", None],
        "spectral": [f"{numbers},'t1'", f"{numbers},'t1'", f"{numbers[:-1]},'t1'", f"{numbers}x,'t1'", f"{numbers},",
                     f"{numbers},'t1',"],
    }
    rows = [(source, line) for source, own in lines.items() for line in own]
    mismatches = spark.createDataFrame([("gone", "off", "n")], LOG)
    report = prepare_exports(spark.createDataFrame(rows, "source string, line string"), mismatches,
                             spark.createDataFrame([], LOG), str(tmp_path))
    assert {row[0]: tuple(row[1:]) for row in report.collect()} == {
        "plays": (5, 6, 3), "genres": (4, 3, 3), "spectral": (3, 3, 6)}
    assert spark.read.parquet(f"{tmp_path}/rejected_lines").groupBy("source").count().count() == 3
    plays = spark.read.option("header", True).csv(f"{tmp_path}/clean_taste_profile")
    assert plays.columns == ["uid", "song_id", "play_count"] and plays.count() == 3
    assert spark.read.csv(f"{tmp_path}/genre_track_counts").count() == 3
    assert spark.read.option("header", True).csv(f"{tmp_path}/labeled_features").count() == 6


def test_numbers_keep_their_values(spark):
    line = ",".join(["1.5", "-2", "3e-4", ""] + ["7"] * 12 + ["'t 1'"])
    row = parse_export(spark.createDataFrame([(line,)], "line string"), SPECTRAL_SCHEMA, ",", ["MSD_TRACKID"]).first()
    assert not row.rejected and list(row.row)[:4] == [1.5, -2.0, 3e-4, None] and row.row.MSD_TRACKID == "'t 1'"
