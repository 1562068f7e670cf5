"""Laws of the queries whose exact rows are open: error bounds, orderings, exclusions."""

import math

import numpy as np
import pytest
from tasteflow.plans import features, labels, recommend

DEDUP = """WITH dedup AS (SELECT * FROM listens
   QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, played_at,
   uid NULLS FIRST, song_id, action, ms_played NULLS FIRST) = 1)"""


def test_quantiles_within_rank_bounds(spark, sf001):
    df, cols = features.spectral_table(spark, sf001)
    values = {c: np.array([r[c] for r in df.select(c).collect() if r[c] is not None]) for c in cols}
    rows = features.approx_feature_quantiles(spark, sf001).collect()
    assert len(rows) == 80
    for r in rows:
        v = values[r.feature]
        n = len(v)
        assert (v <= r.value).sum() >= (r.q - 0.01) * n
        assert (v < r.value).sum() <= (r.q + 0.01) * n


def test_pca_first_component_carries_largest_variance(spark, sf001):
    out = features.pca_spectral_features(spark, sf001).collect()
    df, cols = features.spectral_table(spark, sf001)
    x = np.array([[r[c] for c in cols] for r in df.distinct().dropna(subset=cols).collect()])
    eig = np.linalg.eigvalsh(np.cov(x, rowvar=False))
    comp1 = np.array([r.components[0] for r in out])
    assert len(out) == len(x) and all(len(r.components) == 5 for r in out)
    assert np.var(comp1, ddof=1) == pytest.approx(eig[-1], rel=1e-6)


def test_dropped_features_leave_no_correlated_pair(spark, sf001):
    kept = {r.feature for r in features.drop_correlated_features(spark, sf001).collect() if r.kept}
    pairs = features.correlated_feature_pairs(spark, sf001).collect()
    assert kept and not any(p.feature_a in kept and p.feature_b in kept for p in pairs)


def test_split_and_undersample_shares(spark, sf001):
    split = labels.split_labeled_tracks(spark, sf001).collect()
    n = len(split)
    share = sum(r.split == "train" for r in split) / n
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / n)
    ratings = recommend.split_ratings(spark, sf001).collect()
    share = sum(r.split == "train" for r in ratings) / len(ratings)
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / len(ratings))


def _toy_ratings(spark):
    rng = np.random.default_rng(7)
    rows = []
    for u in range(40):
        for i in rng.choice(60, size=12, replace=False):
            rows.append((u, int(i), float(rng.integers(1, 6))))
    return spark.createDataFrame(rows, "u int, i int, r double")


def test_recommend_top_songs_laws(spark, sf001):
    out = recommend.recommend_top_songs(spark, sf001).collect()
    played = {(r.uid, r.song_id) for r in recommend._all_ratings(spark, sf001).collect()}
    by_user = {}
    for r in out:
        assert (r.uid, r.song_id) not in played
        by_user.setdefault(r.uid, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5
        assert len({r.song_id for r in rows}) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


def test_similar_tracks_match_brute_force(spark, sf0001):
    out = features.similar_tracks_by_sound(spark, sf0001).collect()
    df, cols = features.spectral_table(spark, sf0001)
    rows = {r["MSD_TRACKID"][1:-1]: [r[c] for c in cols]
            for r in df.distinct().dropna(subset=cols).collect()}
    ids = sorted(rows)
    x = np.array([rows[i] for i in ids])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    unit = z / np.linalg.norm(z, axis=1, keepdims=True)
    sims = unit @ unit.T
    got = {}
    for r in out:
        got.setdefault(r.track_id, []).append((r.rank, r.similar_track_id))
    for a, tid in enumerate(ids):
        order = sorted((-(sims[a, b]), ids[b]) for b in range(len(ids)) if b != a)[:10]
        assert [t for _, t in sorted(got[tid])] == [t for _, t in order]


def test_similar_songs_laws(spark, sf001):
    songs = {r.song_id for r in recommend._all_ratings(spark, sf001).select("song_id").distinct().collect()}
    found = recommend.similar_songs(spark, sf001).collect()
    by_song = {}
    for r in sorted(found, key=lambda r: r.rank):
        by_song.setdefault(r.song_id, []).append(r)
    assert set(by_song) == songs
    pairs = {(r.song_id, r.other_song_id): r.similarity for r in found}
    for song, rows in by_song.items():
        assert [r.rank for r in rows] == list(range(1, min(10, len(songs) - 1) + 1))
        assert len({r.other_song_id for r in rows} - {song}) == len(rows)
        assert all((-a.similarity, a.other_song_id) < (-b.similarity, b.other_song_id) for a, b in zip(rows, rows[1:]))
        assert all(pairs.get((r.other_song_id, song), r.similarity) == pytest.approx(r.similarity) for r in rows)


def test_new_releases_match_brute_force(spark, sf0001):
    def table(name):
        return spark.read.parquet(f"{sf0001}/{name}.parquet").toPandas()

    names = features.SPECTRAL_FEATURES
    bad = {r.MSD_TRACKID for r in features.validate_spectral_features(spark, sf0001).collect()}
    known = table("spectral_features").drop_duplicates("MSD_TRACKID")
    known = known[~known["MSD_TRACKID"].isin(bad)].set_index("MSD_TRACKID")[names]
    mean, deviation = known.mean(), known.std()
    sounds = ((known - mean) / deviation).rename(index=lambda track: track[1:-1])
    links = table("track_metadata").merge(sounds, left_on="track_id", right_index=True)
    plays = recommend.clean_taste(spark, sf0001).where("play_count > 0").toPandas().merge(links, on="song_id")
    tastes = plays[names].mul(plays["play_count"], axis=0).groupby(plays["uid"]).sum()
    releases = table("new_releases").dropna(subset=names).set_index("track_id")[names]
    releases = (releases - mean) / deviation
    unit = [frame.div(np.linalg.norm(frame, axis=1), axis=0) for frame in (tastes, releases)]
    similar = unit[0] @ unit[1].T
    want = {uid: sorted(zip(-row, row.index))[:5] for uid, row in similar.iterrows()}
    got = {}
    for r in sorted(recommend.new_releases_for_users(spark, sf0001).collect(), key=lambda r: r.rank):
        got.setdefault(r.uid, []).append((-r.similarity, r.track_id))
    assert got.keys() == want.keys()
    for uid, rows in want.items():
        assert [track for _, track in got[uid]] == [track for _, track in rows]
        assert [s for s, _ in got[uid]] == pytest.approx([s for s, _ in rows])
