"""Round trips through the text formats: delimited tables, fixed-width logs and a
sidecar-described feature export read back equal to their Parquet source."""

import os
import tempfile

from pyspark.sql import functions as F

from tasteflow.plans import publish
from tasteflow.sources import delimited
from tasteflow.sources.attributes import family_schema, read_feature_table
from tasteflow.sources.logs import parse_mismatch_log
from tasteflow.sources.tables import TASTE_TRIPLETS, read_table


def test_delimited_round_trip(spark, sf0001):
    taste = read_table(spark, sf0001, "taste_triplets")
    out = os.path.join(tempfile.mkdtemp(prefix="tsv-"), "taste")
    delimited.write_delimited(taste, out, header=True, sep="\t")
    back = delimited.read_delimited(spark, out, TASTE_TRIPLETS, header=True, sep="\t")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, taste.collect()), key=str)


def test_fixed_width_log_round_trip(spark, sf0001):
    lines = read_table(spark, sf0001, "mismatch_log")
    out = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")
    lines.select(F.col("line").alias("value")).write.text(out)
    back = delimited.read_lines(spark, out)
    assert sorted(map(tuple, parse_mismatch_log(back).collect())) == \
        sorted(map(tuple, parse_mismatch_log(lines).collect()))


def test_sidecar_schema_reads_headerless_csv(spark, sf0001):
    attrs = read_table(spark, sf0001, "audio_attributes")
    schema = family_schema(attrs, "spectral")
    source = read_feature_table(spark, os.path.join(sf0001, "spectral_features.parquet"), schema)
    out = os.path.join(tempfile.mkdtemp(prefix="feat-"), "spectral")
    delimited.write_delimited(source, out, header=False)
    back = read_feature_table(spark, out, schema, fmt="csv")
    assert back.schema == source.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, source.collect()), key=str)


def test_saved_tables_come_back_as_they_were(spark):
    rows = [("  Pop ", 1, 0.1), ("", None, 2.0), (None, 3, None), ('a "b", c', -4, 1e-9)]
    table = spark.createDataFrame(rows, "genre string, tracks long, share double")
    for header in (True, False):
        saved = publish.saved_text(table, "genres", header)
        assert sorted(map(str, saved.collect())) == sorted(map(str, table.collect()))
        lines = spark.read.text(saved.inputFiles()).collect()
        assert any(line[0] == "genre,tracks,share" for line in lines) == header
    checked = table.withColumn("reason", F.when(F.col("tracks") < 0, "negative"))
    failures = publish.saved_failures(checked, "checked")
    assert [row["reason"] for row in failures.collect()] == ["negative"]
    assert {name.split("outcome=")[1].split("/")[0] for name in failures.inputFiles()} <= {"valid", "quarantine"}
