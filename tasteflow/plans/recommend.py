"""Recommender jobs: the rating split and its cold-start repair, a popularity
baseline, explicit ALS with ranking evaluation, top-k recommendations,
similar listeners and songs, an implicit-feedback recommender over the listen
feed, and new releases that suit a user's taste."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasteflow.functions.hashing import hash_percent
from tasteflow.functions.ids import unquote
from tasteflow.models import recommendation as rec
from tasteflow.models.communities import find_communities
from tasteflow.operators import listens, metrics, sampling
from tasteflow.operators.cleaning import validate_feature_rows
from tasteflow.operators.indexing import index_column
from tasteflow.operators.listens import deduplicate_events
from tasteflow.plans.common import CLEAN_RATINGS_CTE, clean_rating_rows, clean_taste
from tasteflow.plans.features import ID_COLUMN, SPECTRAL_FEATURES, spectral_table
from tasteflow.plans.publish import saved_table
from tasteflow.plans.taste import indexed_ratings
from tasteflow.session import materialize, new_work_dir
from tasteflow.sources.tables import read_table, table_path

SPLIT_SEED = 100
TRAIN_PERCENT = 80
DONOR_SEED = 0
DONOR_PERCENT = 10
DONOR_ROWS_ABOVE = 24
ROW_KEY = ["uid", "song_id", "play_count"]
ALS_RANK = 10
ALS_ITERATIONS = 5
ALS_REG = 0.01
IMPLICIT_ITERATIONS = 10
TOP_K_EVAL = 10
TOP_K_RECOMMEND = 5
NEIGHBOURS = 10
SUGGESTED_RELEASES = 5


def with_rating_split(ratings: DataFrame) -> DataFrame:
    """Add split: a (uid, song_id) pair is held out when its hash bucket is 80 or more."""
    bucket = hash_percent("split", SPLIT_SEED, "uid", "song_id")
    return ratings.withColumn(
        "split", F.when(bucket < TRAIN_PERCENT, F.lit("train")).otherwise(F.lit("test")))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings assigned reproducibly to train (about 80%) or test."""
    return with_rating_split(clean_rating_rows(spark, data_dir)) \
        .select("uid", "song_id", "play_count", "rating", "split")


_SPLIT_CTE = CLEAN_RATINGS_CTE + """,
split AS (
  SELECT uid, song_id, play_count, rating,
    CASE WHEN (('0x' || substr(md5(concat_ws('|', 'split', '100', uid, song_id)), 1, 8))::BIGINT
               % 100) < 80
         THEN 'train' ELSE 'test' END AS split
  FROM ratings)
"""

SPLIT_RATINGS_SQL = "WITH " + _SPLIT_CTE + " SELECT uid, song_id, play_count, rating, split FROM split"


def unseen_test_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose rating rows all fall in the held-out set."""
    return sampling.unseen_users(split_ratings(spark, data_dir))


UNSEEN_TEST_USERS_SQL = "WITH " + _SPLIT_CTE + """
SELECT uid, count(*) AS held_out_rows FROM split GROUP BY uid
HAVING count_if(split = 'train') = 0 AND count_if(split = 'test') > 0"""


def _donors(split: DataFrame) -> DataFrame:
    n_unseen = sampling.unseen_users(split).count()
    return sampling.sample_donors(split, n_unseen, rows_above=DONOR_ROWS_ABOVE,
                                  percent=DONOR_PERCENT, seed=DONOR_SEED)


def sample_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """About a tenth of users with more than 24 training rows, at most one per unseen user."""
    return _donors(split_ratings(spark, data_dir))


def repaired_split(split: DataFrame) -> DataFrame:
    """The split after moving unseen users to training and donor rows to test.

    The split is read by three jobs (unseen users, the donor sample and the
    repair itself), so it is materialised once first.
    """
    split = materialize(split)
    return sampling.repair_cold_start(split, _donors(split), ROW_KEY, seed=DONOR_SEED)


def repair_cold_start_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final split where every test user also has training rows."""
    return repaired_split(split_ratings(spark, data_dir)).select(*ROW_KEY, "split")


# ---------------------------------------------------------------- popularity baseline

def popularity_baseline_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision@5, MAP and NDCG@10 of recommending the most played unseen songs.

    The split is read four times (popularity, seen songs, users, held-out
    songs), so it is materialised once.
    """
    split = materialize(with_rating_split(clean_rating_rows(spark, data_dir)))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    ranking = rec.popularity_ranking(train, "song_id", "play_count")
    users = test.select("uid").distinct()
    predicted = rec.recommend_popular_unseen(ranking, users, train, TOP_K_EVAL, "uid", "song_id")
    return metrics.ranking_metrics(predicted, test.select("uid", "song_id"))


POPULARITY_BASELINE_RANKING_METRICS_SQL = "WITH " + _SPLIT_CTE + """,
train_pairs AS (SELECT DISTINCT uid, song_id FROM split WHERE split = 'train'),
test_pairs AS (SELECT DISTINCT uid, song_id FROM split WHERE split = 'test'),
pop AS (SELECT song_id, row_number() OVER (ORDER BY sum(play_count) DESC NULLS LAST, song_id) AS r
        FROM split WHERE split = 'train' GROUP BY song_id),
users AS (SELECT DISTINCT uid FROM test_pairs),
cand AS (SELECT u.uid, p.song_id, p.r FROM users u CROSS JOIN pop p
         WHERE NOT EXISTS (SELECT 1 FROM train_pairs t WHERE t.uid = u.uid AND t.song_id = p.song_id)),
pred AS (SELECT uid, song_id, row_number() OVER (PARTITION BY uid ORDER BY r) AS pos FROM cand
         QUALIFY pos <= 10),
hits AS (SELECT p.uid, p.pos, row_number() OVER (PARTITION BY p.uid ORDER BY p.pos) AS h
         FROM pred p JOIN test_pairs t ON p.uid = t.uid AND p.song_id = t.song_id),
nrel AS (SELECT uid, count(*) AS n FROM test_pairs GROUP BY uid),
per_user AS (
  SELECT n.uid,
         coalesce((SELECT count(*) FROM hits h WHERE h.uid = n.uid AND h.pos <= 5), 0) / 5.0 AS p5,
         coalesce((SELECT sum(h.h / h.pos) FROM hits h WHERE h.uid = n.uid), 0) / n.n AS ap,
         coalesce((SELECT sum(1.0 / log2(h.pos + 1)) FROM hits h WHERE h.uid = n.uid AND h.pos <= 10), 0)
           / (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(10, n.n) + 1) t(i)) AS ndcg
  FROM nrel n)
SELECT count(*) AS users, avg(p5) AS precision_at_5, avg(ap) AS map, avg(ndcg) AS ndcg_at_10
FROM per_user"""


# ---------------------------------------------------------------- explicit ALS

def _indexed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed ratings with non-null rating, split and repaired, materialised once."""
    ratings = saved_table(indexed_ratings(clean_rating_rows(spark, data_dir)), "indexed_ratings")
    return materialize(repaired_split(with_rating_split(ratings.where(F.col("rating").isNotNull()))))


def _fit_explicit(train: DataFrame):
    return rec.fit_als(train, "user_index", "song_index", "rating", ALS_RANK, ALS_ITERATIONS,
                       ALS_REG)


def als_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted held-out ratings from explicit ALS; pairs with unknown ids dropped."""
    split = _indexed_split(spark, data_dir)
    model = _fit_explicit(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    return rec.predict_pairs(model, test).select(
        "uid", "song_id", "user_index", "song_index", "rating", "prediction")


def als_recommender_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality of explicit ALS top-10 lists against held-out songs, plus RMSE."""
    split = _indexed_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = _fit_explicit(train)
    users = test.select("user_index").distinct()
    top = rec.recommend_unseen(model, users, train, TOP_K_EVAL, "user_index", "song_index")
    ranked = metrics.ranking_metrics(top, test.select("user_index", "song_index"),
                                     user="user_index", item="song_index")
    predicted = rec.predict_pairs(model, test)
    rmse = predicted.select(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))).scalar()
    return ranked.select("*", rmse.alias("rmse"))


def _all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = indexed_ratings(clean_rating_rows(spark, data_dir)).where(F.col("rating").isNotNull())
    return materialize(ratings)


def _ranked_songs(best: DataFrame, users: DataFrame, songs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best scored songs per user under their own ids, ties by song_id ascending."""
    w = Window.partitionBy("uid").orderBy(F.col("score").desc(), F.col("song_id").asc())
    named = best.join(users.select("uid", "user_index"), "user_index").join(
        songs.select("song_id", "song_index"), "song_index")
    return (named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("uid", F.col("rank").cast("int"), "song_id", F.col("score").cast("float")))


def recommend_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five highest-predicted songs per user among songs the user has not played."""
    ratings = _all_ratings(spark, data_dir)
    model = _fit_explicit(ratings)
    best = rec.best_unseen(model, ratings.select("user_index"), ratings, TOP_K_RECOMMEND,
                           "user_index", "song_index")
    return _ranked_songs(best, ratings.select("uid", "user_index").distinct(),
                         ratings.select("song_id", "song_index").distinct(), TOP_K_RECOMMEND)


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar other songs per song by cosine of learned song factors."""
    ratings = _all_ratings(spark, data_dir)
    songs = ratings.select("song_id", F.col("song_index").alias("id")).distinct()
    named = _fit_explicit(ratings).itemFactors.join(songs, "id").select(F.col("song_id").alias("id"), "features")
    near = rec.nearest_by_cosine(named, "song_id", NEIGHBOURS, key_type="string", keep_zero=True)
    return near.select("song_id", F.col("rank").cast("int").alias("rank"),
                       F.col("other").alias("other_song_id"), _within_one("similarity"))


def _within_one(similarity: str) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(similarity))).alias(similarity)


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar other users per user by cosine of learned user factors."""
    ratings = _all_ratings(spark, data_dir)
    model = _fit_explicit(ratings)
    users = ratings.select("uid", F.col("user_index").alias("id")).distinct()
    named = model.userFactors.join(users, "id").select(F.col("uid").alias("id"), "features")
    near = rec.nearest_by_cosine(named, "uid", NEIGHBOURS, key_type="string")
    return near.select("uid", F.col("rank").cast("int").alias("rank"), F.col("other").alias("other_uid"),
                        _within_one("similarity"))


def listener_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of like-minded listeners: each user with the smallest uid of their group and its size."""
    links = materialize(similar_listeners(spark, data_dir).select("uid", "other_uid"))
    users = find_communities(links).select(F.col("node").alias("uid"), F.col("group").alias("group_id"))
    return users.join(users.groupBy("group_id").agg(F.count("*").alias("members")), "group_id").select(
        "uid", "group_id", "members")


# ---------------------------------------------------------------- implicit feedback

def implicit_listen_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 unheard songs per listener from implicit ALS on play and repeat counts."""
    events = deduplicate_events(read_table(spark, data_dir, "listens")).where(F.col("uid").isNotNull())
    plays = (events.where(F.col("action").isin("play", "repeat"))
             .groupBy("uid", "song_id").agg(F.count(F.lit(1)).cast("double").alias("plays")))
    users = index_column(plays, "uid", "user_index").select("uid", "user_index")
    songs = index_column(plays, "song_id", "song_index").select("song_id", "song_index")
    data = materialize(plays.join(users, "uid").join(songs, "song_id"))
    model = rec.fit_als(data, "user_index", "song_index", "plays", ALS_RANK, IMPLICIT_ITERATIONS,
                        ALS_REG, implicit=True)
    heard = (events.select("uid", "song_id").distinct()
             .join(users, "uid").join(songs, "song_id").select("user_index", "song_index"))
    best = rec.best_unseen(model, users.select("user_index"), heard, TOP_K_EVAL,
                           "user_index", "song_index")
    return _ranked_songs(best, users, songs, TOP_K_EVAL)


# ---------------------------------------------------------------- recent taste

def recent_taste_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unheard songs per listener by a factorisation of what they have played lately.

    A play loses half its weight in 30 days. Weights of all but the last day's
    deliveries are written first; that day is then added to them, as a daily
    run would do.
    """
    events = materialize(deduplicate_events(read_table(spark, data_dir, "listens")))
    is_new = F.col("received_at") > events.select(F.max("received_at") - F.expr("interval 1 day")).scalar()
    folder = new_work_dir(spark, "recent-taste")
    listens.weigh_plays(events.where(~is_new)).write.parquet(f"{folder}/earlier")
    listens.add_weighed_plays(f"{folder}/earlier", events.where(is_new), f"{folder}/current")

    weights = spark.read.parquet(f"{folder}/current")
    shares = materialize(listens.recent_play_shares(weights))
    users = materialize(index_column(shares, "uid", "user_index").select("uid", "user_index"))
    songs = materialize(index_column(shares, "song_id", "song_index").select("song_id", "song_index"))

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.join(users, "uid").join(songs, "song_id")

    if users.isEmpty():
        return shares.select("uid", F.lit(0).alias("rank"), "song_id", F.col("rating").cast("float").alias("score"),
                             "recent_plays")
    model = _fit_explicit(materialize(numbered(shares)))
    best = rec.best_unseen(model, users.select("user_index"), numbered(weights), TOP_K_RECOMMEND,
                           "user_index", "song_index")
    return _ranked_songs(best, users, songs, TOP_K_RECOMMEND).join(
        shares.select("uid", "recent_plays").distinct(), "uid")


# ---------------------------------------------------------------- new releases

def sound_tastes(plays: DataFrame, links: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per user the play-weighted mean ``features`` of the tracks behind the songs they play.

    ``plays`` has uid, song_id and play_count, ``links`` song_id and track_id,
    and ``tracks`` track_id and ``features``. Tracks are summed up per song
    first, so each play row meets one row at most.
    """
    def total(weight: Column) -> list[Column]:
        return [F.sum(weight * F.get("features", F.lit(i))).alias(f"f{i}") for i in range(len(SPECTRAL_FEATURES))]

    names = [f"f{i}" for i in range(len(SPECTRAL_FEATURES))]
    songs = (links.select("song_id", "track_id").distinct().join(tracks, "track_id").groupBy("song_id")
             .agg(F.count("*").alias("n"), *total(F.lit(1.0)))
             .select("song_id", "n", F.array(*names).alias("features")))
    sums = (plays.where("play_count > 0").join(songs, "song_id").groupBy("uid")
            .agg(F.sum(F.col("play_count") * F.col("n")).alias("n"), *total(F.col("play_count"))))
    return sums.select("uid", F.array(*[F.col(name) / F.col("n") for name in names]).alias("features"))


def new_releases_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five new releases per user that sound most like the songs they play.

    Features are standardised over the known tracks, those whose spectral row
    is valid; a feature that never varies counts as 0.
    """
    spectral, names = spectral_table(spark, data_dir)
    valid = validate_feature_rows(spectral, names, ID_COLUMN).where(F.col("reason").isNull())
    known = valid.dropDuplicates([ID_COLUMN]).select(unquote(ID_COLUMN).alias("track_id"), *names)
    stats = known.agg(*[f(name).alias(f"{f.__name__}_{name}") for name in names
                        for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()

    def standardised(name: str) -> Column:
        if not (stats[f"stddev_pop_{name}"] and stats[f"max_{name}"] > stats[f"min_{name}"]):
            return F.lit(0.0)
        return (F.col(name) - F.lit(stats[f"avg_{name}"])) / F.lit(stats[f"stddev_pop_{name}"])

    features = F.array(*map(standardised, names)).alias("features")
    releases = (spark.read.parquet(table_path(data_dir, "new_releases")).dropna(subset=names)
                .dropDuplicates(["track_id"]).select(F.col("track_id").alias("id"), features))
    tastes = materialize(sound_tastes(clean_taste(spark, data_dir), read_table(spark, data_dir, "track_metadata"),
                                      known.select("track_id", features)))
    near = rec.nearest_by_cosine(tastes.select(F.col("uid").alias("id"), "features"), "uid", SUGGESTED_RELEASES,
                                 key_type="string", among=releases, keep_zero=True)
    return near.select("uid", F.col("rank").cast("int").alias("rank"), F.col("other").alias("track_id"),
                       _within_one("similarity"))
