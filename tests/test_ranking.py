"""Learned rankings, error bars, calibrated probabilities and recent tastes on small made-up tables."""

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import functions as F

from tasteflow.models import calibration
from tasteflow.operators import listens, resampling

LISTENS = "event_id long, uid string, song_id string, played_at timestamp, received_at timestamp, action string, ms_played int"


def test_intervals_agree_with_a_plain_bootstrap(spark):
    draw = np.random.default_rng(5)
    scores = draw.random(2000) ** 3
    table = spark.createDataFrame([(str(i), float(x), 1.0) for i, x in enumerate(scores)], "key string, x double, one double")
    sums = resampling.resampled_sums(table.repartition(3), "key", ["x", "one"])
    assert np.allclose(sums, resampling.resampled_sums(table.coalesce(1), "key", ["x", "one"]))
    plain = [draw.choice(scores, len(scores)).mean() for _ in range(1000)]
    width = 0.2 * scores.std() / len(scores) ** 0.5
    assert np.allclose(resampling.interval(sums[:, 0] / sums[:, 1]), np.quantile(plain, [0.025, 0.975]), atol=width)
    assert resampling.interval(np.array([np.nan])) == (None, None)


def test_calibration_keeps_order_and_lowers_the_error(spark):
    scored = spark.range(20_000).select((F.rand(1)).alias("p")).withColumn(
        "label", (F.rand(2) < F.col("p") ** 3).cast("int"))
    points = calibration.fit_steps(scored, "p", "label")
    grid = spark.range(0, 1001).select((F.col("id") / 1000).alias("p"))
    fixed = [row[0] for row in grid.select(calibration.apply_steps("p", points), "p").orderBy("p").collect()]
    assert fixed == sorted(fixed) and 0 <= fixed[0] <= fixed[-1] <= 1
    assert max(abs(value - (i / 1000) ** 3) for i, value in enumerate(fixed)) < 0.1
    assert calibration.fit_steps(scored.limit(0), "p", "label") == [(0.0, 0.0), (1.0, 1.0)]


def test_weighed_plays_do_not_depend_on_batches(spark, tmp_path):
    draw = np.random.default_rng(7)
    start = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f"u{draw.integers(4)}" if i % 9 else None, f"s{draw.integers(5)}",
             start + dt.timedelta(hours=int(draw.integers(2000))), start, ["play", "skip", "repeat"][i % 3], None)
            for i in range(300)]
    events = spark.createDataFrame(rows, LISTENS)
    last = max(row[3] for row in rows if row[1] and row[5] != "skip")
    expected, totals = {}, {}
    for _, uid, song, played, _, action, _ in rows:
        if uid and action != "skip":
            weight = 0.5 ** ((last - played) / dt.timedelta(days=30))
            expected[uid, song] = expected.get((uid, song), 0) + weight
            totals[uid] = totals.get(uid, 0) + weight

    for cut in (0, 100, 299):
        listens.weigh_plays(events.where(F.col("event_id") < cut)).write.parquet(str(tmp_path / f"{cut}a"))
        listens.add_weighed_plays(str(tmp_path / f"{cut}a"), events.where(F.col("event_id") >= cut), str(tmp_path / f"{cut}b"))
        found = listens.recent_play_shares(spark.read.parquet(str(tmp_path / f"{cut}b"))).collect()
        assert {(row["uid"], row["song_id"]) for row in found} == set(expected)
        for row in found:
            total = totals[row["uid"]]
            assert np.isclose(row["rating"], 5 * expected[row["uid"], row["song_id"]] / total)
            assert np.isclose(row["recent_plays"], total)


def test_deliveries_at_one_moment_are_told_apart_in_column_order(spark):
    moment = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    later = moment + dt.timedelta(hours=1)
    ordered = [("a", "s1", later, "play", 5), ("b", "s1", moment, "play", 1), ("b", "s2", moment, "play", 1)]
    for first, second in itertools.combinations(ordered, 2):
        rows = [(1, uid, song, played, later, action, ms) for uid, song, played, action, ms in (second, first)]
        [kept] = listens.deduplicate_events(spark.createDataFrame(rows, LISTENS)).collect()
        assert (kept["uid"], kept["song_id"]) == first[:2]


def test_steps_of_scores_are_not_all_added_up_by_one_task(spark, monkeypatch):
    plans, fit = [], calibration.IsotonicRegression.fit

    def noted(self, points):
        plans.append(points._jdf.queryExecution().logical().toString())
        return fit(self, points)

    monkeypatch.setattr(calibration.IsotonicRegression, "fit", noted)
    scored = spark.range(100).selectExpr("id / 100 AS score", "CAST(id >= 50 AS int) AS label")
    line = calibration.fit_steps(scored, "score", "label")
    assert line[0][1] == 0 and line[-1][1] == 1
    assert "Repartition 1, true" in plans[0]
