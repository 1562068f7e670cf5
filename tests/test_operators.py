"""Small hand-built inputs with known answers, including odd rows (nulls, repeats, ties)."""

import math

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tasteflow.operators import cleaning, interactions, profiling, sampling
from tasteflow.operators.indexing import index_column
from tasteflow.sources.attributes import UnknownTypeToken, family_schema, typed_attributes
from tasteflow.sources.logs import parse_accepted_log, parse_mismatch_log

# Log lines made up for the test in the two fixed-width layouts.
MISMATCH_LINE = "ERROR: <SO0000000000000020 TR0000000000000020> first title != second title"
ACCEPTED_LINE = "< ERROR: <SO0000000000000050 TR0000000000000050> first title != second title"


def test_parse_fixed_width_layouts(spark):
    lines = spark.createDataFrame(
        [(MISMATCH_LINE,), (MISMATCH_LINE + "\tnote",), ("",), ("ERROR: <SO00",),
         (ACCEPTED_LINE,), ("ERROR: <so0000000000000020 TR0000000000000020> lower",)], "line string")
    mis = parse_mismatch_log(lines).collect()
    assert [(r.song_id, r.track_id) for r in mis] == [("SO0000000000000020", "TR0000000000000020")] * 2
    assert mis[0].name == "first title != second title" and mis[1].name == mis[0].name
    acc = parse_accepted_log(lines).collect()
    assert [(r.song_id, r.track_id) for r in acc] == [("SO0000000000000050", "TR0000000000000050")]


def test_attribute_tokens(spark):
    attrs = spark.createDataFrame(
        [("f", 1, "a", "real"), ("f", 2, "b", "NUMERIC"), ("f", 3, "c", "string"),
         ("f", 4, "d", "STRING"), ("g", 1, "x", "real"), ("g", 2, "y", "REAL"),
         ("h", 1, "z", "real ")],
        "feature_set string, ordinal int, attribute_name string, attribute_type string")
    schema = family_schema(attrs, "f")
    assert [f.dataType.simpleString() for f in schema.fields] == ["double", "double", "string", "string"]
    with pytest.raises(UnknownTypeToken, match="REAL"):
        family_schema(attrs, "g")
    typed = {(r.feature_set, r.ordinal): (r.spark_type, r.family_valid)
             for r in typed_attributes(attrs).collect()}
    assert typed[("g", 1)] == ("double", False) and typed[("h", 1)] == (None, False)
    assert typed[("f", 4)] == ("string", True)


def test_clean_keeps_or_drops_accepted(spark):
    rows = spark.createDataFrame([("u", "a", 1), ("u", "b", 1), ("u", "c", 1), ("u", "d", 1),
                                  ("u", "d", 1)], "uid string, song_id string, play_count int")
    mis = spark.createDataFrame([("a",), ("b",)], "song_id string")
    acc = spark.createDataFrame([("b",), ("c",)], "song_id string")
    drop = cleaning.remove_flagged(rows, cleaning.flagged_keys(mis, acc, "song_id"), "song_id")
    keep = cleaning.remove_flagged(rows, cleaning.flagged_keys(mis, acc, "song_id", "keep"), "song_id")
    assert sorted(r.song_id for r in drop.collect()) == ["d"]
    assert sorted(r.song_id for r in keep.collect()) == ["b", "c", "d"]
    assert drop.columns == ["uid", "song_id", "play_count"]


def test_strict_bounds_and_share_ratings(spark):
    rows = ([("u1", "s100", 100)] + [("u1", "s101", 101)]
            + [("heavy", f"x{i}", 10) for i in range(21)] + [("light", f"x{i}", 10) for i in range(20)])
    df = spark.createDataFrame(rows, "uid string, song_id string, play_count int")
    popular = {r.song_id for r in interactions.keep_popular_items(df, 100).collect()}
    assert "s101" in popular and "s100" not in popular
    active = {r.uid for r in interactions.keep_active_users(df, 20).collect()}
    assert active == {"heavy"}
    one = spark.createDataFrame([("u", "a", 1), ("u", "b", 3), ("u", "c", 6), ("v", "a", None),
                                 ("w", "a", 0)], "uid string, song_id string, play_count int")
    got = {(r.uid, r.song_id): r.rating for r in interactions.share_ratings(one).collect()}
    assert got[("u", "a")] == pytest.approx(0.5) and got[("u", "c")] == pytest.approx(3.0)
    assert got[("v", "a")] is None and got[("w", "a")] is None


def test_dense_index_matches_string_indexer(spark):
    values = ["z", "z", "z", "b", "b", "a", "a", "c"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ours = {r.v: r.idx for r in index_column(df, "v").collect()}
    assert ours == {"z": 0, "a": 1, "b": 2, "c": 3}
    model = StringIndexer(inputCol="v", outputCol="i").fit(df)
    assert {v: i for i, v in enumerate(model.labels)} == ours


def test_dense_index_is_gapless_over_many_partitions(spark):
    df = spark.range(5000).select((F.col("id") % 997).cast("string").alias("k"))
    idx = index_column(df.repartition(13), "k").collect()
    assert sorted(r.idx for r in idx) == list(range(997))
    by = sorted(idx, key=lambda r: r.idx)
    assert all((a.rows, b.k) >= (b.rows, a.k) or a.rows > b.rows for a, b in zip(by, by[1:]))


def test_correlation_pairs_and_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0), (4.0, None, 5.0)],
                               "x double, y double, z double")
    got = {(r.feature_a, r.feature_b): (r.n, r.r)
           for r in profiling.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert got[("x", "y")][0] == 3 and got[("x", "y")][1] == pytest.approx(1.0)
    assert got[("x", "z")] == (4, None) and got[("y", "z")] == (3, None)


def test_choose_uncorrelated_walk():
    names = [f"f{i}" for i in range(1, 17)]
    pairs = [(1, 2), (1, 8), (2, 8), (3, 5), (3, 11), (5, 6), (9, 10), (9, 16), (10, 16),
             (11, 13), (11, 14), (13, 14)]
    out = profiling.choose_uncorrelated(names, [(f"f{a}", f"f{b}") for a, b in pairs])
    kept = [pos for _, pos, k, _ in out if k]
    assert kept == [1, 3, 4, 6, 7, 9, 12, 13, 15]
    partner = {n: w for n, _, _, w in out}
    assert partner["f11"] == "f3" and partner["f14"] == "f13" and partner["f13"] is None


SCORES = [0.9, 0.8, 0.6, 0.45, 0.4, 0.3, 0.3, 0.1]
LABELS = [1, 0, 1, 1, 0, 1, 0, 0]


def _scored(spark):
    df = spark.createDataFrame(list(zip(SCORES, LABELS)), "score double, label int")
    return df.withColumn("prediction", (F.col("score") > 0.45).cast("int"))


def _ranked(spark, lists):
    pred = [(u, i + 1, x) for u, (p, _) in lists.items() for i, x in enumerate(p)]
    rel = [(u, x) for u, (_, r) in lists.items() for x in r]
    return (spark.createDataFrame(pred, "uid string, rank int, song_id string"),
            spark.createDataFrame(rel, "uid string, song_id string"))


def test_cold_start_repair_moves_rows_both_ways(spark):
    rows = [("lonely", "s1", 1, "test")] + [("donor", f"s{i}", 1, "train") for i in range(25)]
    split = spark.createDataFrame(rows, "uid string, song_id string, play_count int, split string")
    donors = sampling.sample_donors(split, n_cap=1, percent=100)
    assert [r.uid for r in donors.collect()] == ["donor"]
    fixed = sampling.repair_cold_start(split, donors, ["uid", "song_id", "play_count"]).collect()
    assert len(fixed) == 26
    by = {(r.uid, r.song_id): r.split for r in fixed}
    assert by[("lonely", "s1")] == "train"
    assert sum(1 for (u, _), s in by.items() if u == "donor" and s == "test") == 1


def test_smallest_by_hash_is_exact(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"))
    got = sampling.smallest_by_hash(df, ["k"], 137, seed=3, purpose="t", histogram_bits=4)
    from tasteflow.functions.hashing import portable_hash
    want = df.withColumn("h", portable_hash("t", 3, "k")).orderBy("h", "k").limit(137)
    assert sorted(r.k for r in got.collect()) == sorted(r.k for r in want.collect())


def test_hash_split_is_stable_under_repartitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = sampling.hash_split(df, ["k"]).collect()
    b = sampling.hash_split(df.repartition(7), ["k"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r.split == "train" for r in a) / len(a)
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / len(a))


def test_drop_correlated_removes_later_duplicates(spark):
    rows = [(float(i), 2.0 * i + 1, float((i * 7) % 5)) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out, kept = profiling.drop_correlated(df, ["a", "b", "c"])
    assert kept == ["a", "c"] and out.columns == ["a", "c"]


def test_ids_end_with_their_last_character(spark):
    from tasteflow.functions.ids import is_user_id

    rows = spark.createDataFrame([("a" * 40,), ("a" * 40 + "\n",)], "uid string")
    assert [r[0] for r in rows.select(is_user_id("uid")).collect()] == [True, False]


def test_merging_events_again_changes_nothing(spark, tmp_path):
    from tasteflow.operators.listens import merge_new_events

    spark.createDataFrame([("u", "s", 3)], "uid string, song_id string, play_count bigint").write.parquet(f"{tmp_path}/0/profile")
    spark.createDataFrame([], "event_id bigint").write.parquet(f"{tmp_path}/0/applied_events")
    events = spark.createDataFrame([(1, "u", "s"), (2, "v", "s")], "event_id bigint, uid string, song_id string")
    for i in range(2):
        merged = merge_new_events(f"{tmp_path}/{i}", events, f"{tmp_path}/{i + 1}")
        assert sorted(map(tuple, merged.collect())) == [("u", "s", 4), ("v", "s", 1)]
