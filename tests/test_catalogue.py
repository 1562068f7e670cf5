"""Reported mismatches, changed exports, informative features and next songs, on small made-up tables."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasteflow.models.matching import judge_reports
from tasteflow.operators import changes, duplicates, information

REPORTS = ("report_id long, song_id string, track_id string, song_artist string, song_title string,"
           "track_artist string, track_title string, verdict string")
PLAYS = "uid string, song_id string, play_count int"


def made_up_reports(n=240):
    """Names of one recording differ by case, accents, an added part or a letter; others share half their names."""
    draw = np.random.default_rng(3)
    words = ["silver", "río", "garden", "Émile", "north", "glass", "echo", "harbour", "quiet", "dust", "neon", "paper"]

    def name():
        return " ".join(draw.choice(words, 3, replace=False))

    rows = []
    for i in range(n):
        artist, title = name(), name()
        if i % 2:
            other = [artist.upper(), "The " + artist, artist.replace("É", "E")][i % 3], title[:-1] if i % 5 else title + " (live)"
        else:
            other = (artist, name()) if i % 4 else (name(), title)
        verdict = ("same" if i % 2 else "different") if i % 10 < 7 else [None, "unsure"][i % 2]
        rows.append((i, f"S{i % 90}", f"T{i}", artist, title, *other, verdict))
    return rows


def test_reports_are_judged_by_their_names(spark):
    rows = made_up_reports()
    upper = [(row[0] + 1000, row[1], row[2], *(name.upper() for name in row[3:7]), None) for row in rows]
    odd = [(2000, None, None, None, None, None, None, None), (2001, None, None, "", "x", "y", None, "same")]
    found = judge_reports(spark.createDataFrame(rows + upper + odd, REPORTS)).collect()
    p = {row["report_id"]: row["probability"] for row in found}
    assert len(found) == len(p) == 2 * len(rows) + 2 and all(0 <= value <= 1 for value in p.values())
    same, different = ([p[row[0]] for row in rows if row[7] == verdict] for verdict in ("same", "different"))
    assert np.mean([a > b for a in same for b in different]) > 0.9
    assert all(p[row[0]] == pytest.approx(p[row[0] + 1000]) for row in rows if row[7] in (None, "unsure"))


def test_a_report_is_not_scored_by_verdicts_on_its_song(spark):
    rows = made_up_reports()
    turned = [(*row[:7], {"same": "different", "different": "same"}.get(row[7], row[7])) if row[1] == "S5" else row
              for row in rows]
    first, second = ({row["report_id"]: row["probability"] for row in judge_reports(spark.createDataFrame(table, REPORTS)).collect()}
                     for table in (rows, turned))
    own = [row[0] for row in rows if row[1] == "S5" and row[7] in ("same", "different")]
    assert own and all(first[i] == second[i] for i in own) and first != second


def test_reports_with_one_verdict_only_have_no_probability(spark):
    rows = [(*row[:7], "same" if row[7] == "same" else None) for row in made_up_reports(20)]
    found = judge_reports(spark.createDataFrame(rows, REPORTS)).collect()
    assert len(found) == 20 and {row["probability"] for row in found} == {None}
    assert judge_reports(spark.createDataFrame([], REPORTS)).count() == 0


def test_changes_bring_song_totals_up_to_date(spark):
    old = spark.createDataFrame([("a", "s", 1), ("a", "s", 2), ("b", "s", None), ("b", "t", 4), (None, "t", 1)], PLAYS)
    new = spark.createDataFrame([("a", "s", 5), ("b", "s", None), ("c", "t", 7), (None, "t", 1), ("d", "u", 0)], PLAYS)
    found = changes.play_changes(old, new)
    assert {tuple(row) for row in found.collect()} == {
        ("a", "s", "changed", 3, 5), ("b", "t", "removed", 4, None), ("c", "t", "added", None, 7), ("d", "u", "added", None, 0)}
    assert changes.play_changes(old, old).isEmpty()

    def totals(plays):
        return plays.groupBy("song_id").agg(F.sum("play_count").alias("plays"))

    updated = changes.update_song_plays(totals(old), found)
    assert {tuple(row) for row in updated.collect()} == {tuple(row) for row in totals(new).collect()}


def test_verdicts_change_only_their_songs(spark):
    reports = [("new", "different"), ("new", "same"), ("named", "same"), ("named", None), ("both", "same"),
               ("both", "different"), ("fine", "same"), ("open", "unsure"), (None, "different")]
    flagged = spark.createDataFrame([("named",), ("both",), ("other",)], "song_id string")
    songs = changes.songs_to_update(spark.createDataFrame(reports * 2, "song_id string, verdict string"), flagged)
    assert {tuple(row) for row in songs.collect()} == {("new", "removed"), ("named", "restored")}
    rows = spark.createDataFrame([("a", "new", 1, "removed"), ("a", "named", 2, "restored")], PLAYS + ", change string")
    profile = spark.createDataFrame([("a", "new", 1), ("b", "fine", 3), ("b", None, 3)], PLAYS)
    assert {tuple(row) for row in changes.update_profile(profile, rows).collect()} == {("b", "fine", 3), ("b", None, 3), ("a", "named", 2)}


def test_copies_of_copies_are_one_song(spark):
    tracks = [("s3", "Ann ", "One"), ("s2", "ann", "one"), ("s2", "Bob", "Two  B"), ("s1", "BOB", " two b"), ("s0", "Bob", None),
              ("s4", "", "one"), ("s5", "", "one"), (None, "Ann", "One")]
    songs = duplicates.canonical_songs(spark.createDataFrame(tracks, "song_id string, artist_name string, title string"))
    assert dict(map(tuple, songs.collect())) == {"s0": "s0", "s1": "s1", "s2": "s1", "s3": "s1", "s4": "s4", "s5": "s5"}
    plays = spark.createDataFrame([("a", "s3", 2), ("b", "s3", None), ("a", "s1", 5), ("a", "s4", None)], PLAYS)
    rows = {row["song_id"]: tuple(row)[2:] for row in duplicates.merged_plays(songs, plays).collect()}
    assert rows == {"s0": (1, None), "s1": (3, 7), "s2": (3, 7), "s3": (3, 7), "s4": (1, None), "s5": (1, None)}


def told(x, label, known):
    """Conditional mutual information by direct counts."""
    n, all3 = len(x), Counter(zip(x, label, known))
    xz, lz, z = Counter(zip(x, known)), Counter(zip(label, known)), Counter(known)
    return sum(c / n * math.log(z[k] * c / (xz[a, k] * lz[b, k])) for (a, b, k), c in all3.items())


def test_features_are_ranked_as_by_direct_counts(spark):
    draw = np.random.default_rng(8)
    label = draw.integers(0, 4, 600)
    table = np.column_stack([label + draw.normal(size=600), draw.normal(size=600), np.round(label % 2 + draw.random(600), 1)])
    table = np.column_stack([table, table[:, 0], np.where(draw.random(600) < 0.1, np.nan, table[:, 2])])
    names = list("abcde")
    rows = spark.createDataFrame([(*map(float, row), str(kind)) for row, kind in zip(table, label)],
                                 ", ".join(f"{name} double" for name in names) + ", kind string")
    order = np.where(np.isnan(table), np.inf, table)
    tiers = [[int(10 * np.sum(column < value) // 600) for value in column] for column in order.T]
    relevance = [round(told(x, label, [0] * 600), 9) for x in tiers]
    expected, left = [], list(range(5))
    while left:
        gains = {f: min((round(told(tiers[f], label, tiers[z]), 9) for z, *_ in expected), default=relevance[f]) for f in left}
        best = max(left, key=lambda f: gains[f])
        expected.append((best, gains[best]))
        left.remove(best)
    found = information.rank_by_information(rows, names, "kind").orderBy("rank").collect()
    assert [row["feature"] for row in found] == [names[f] for f, _ in expected]
    assert [row["gain"] for row in found] == pytest.approx([gain for _, gain in expected], abs=2e-9)
    assert [row["relevance"] for row in found] == pytest.approx([relevance[f] for f, _ in expected], abs=2e-9)
    assert next(row["gain"] for row in found if row["feature"] == "d") == 0
    nothing = information.rank_by_information(rows.limit(0), names, "kind").orderBy("rank").collect()
    assert [tuple(row) for row in nothing] == [(name, i + 1, 0.0, 0.0) for i, name in enumerate(names)]
