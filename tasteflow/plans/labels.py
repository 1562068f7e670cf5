"""Genre-label jobs: cleaned labels, the labelled feature table, class encodings,
reproducible splits, naive Bayes in closed form and the evaluation of a fixed
stand-in score (which gives the metric operators exact expected values)."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.functions.labels import apply_threshold, binary_label
from tasteflow.operators import genres, metrics, profiling, sampling
from tasteflow.operators.indexing import dense_index
from tasteflow.operators.information import rank_by_information
from tasteflow.plans.common import CLEAN_GENRES_CTE, clean_genres
from tasteflow.plans.features import SPECTRAL_FEATURES, spectral_table
from tasteflow.plans.publish import saved_text

POSITIVE_GENRE = "Electronic"
SPLIT_SEED = 100
TRAIN_PERCENT = 80
UNDERSAMPLE_PERCENT = 10
NB_SMOOTHING = 1.0
# Stand-in score of the metric jobs: m / (m + 0.15) with m the average root mean square.
STAND_IN_FEATURE = "Root_Mean_Square_Overall_Average_1"
STAND_IN_OFFSET = 0.15
STAND_IN_THRESHOLD = 0.45
# Decision thresholds compared in the threshold sweep.
SWEEP_THRESHOLDS = [0.05, 0.07, 0.1, 0.15, 0.3, 0.4, 0.45, 0.5, 0.6]


# ---------------------------------------------------------------- labels

def clean_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genre labels of tracks that neither mismatch log names."""
    return clean_genres(spark, data_dir)


CLEAN_GENRE_LABELS_SQL = "WITH " + CLEAN_GENRES_CTE + " SELECT track_id, genre FROM clean_genres"


def genre_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled tracks per genre after mismatch removal, as exported to text without a header."""
    return saved_text(genres.genre_counts(clean_genres(spark, data_dir)), "genre_track_counts", header=False)


GENRE_TRACK_COUNTS_SQL = "WITH " + CLEAN_GENRES_CTE + """
SELECT genre, count(track_id) AS tracks FROM clean_genres GROUP BY genre"""


def genre_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks that keep more than one distinct genre after cleaning."""
    return genres.genre_conflicts(clean_genres(spark, data_dir))


GENRE_LABEL_CONFLICTS_SQL = "WITH " + CLEAN_GENRES_CTE + """
SELECT track_id, list(DISTINCT genre ORDER BY genre) AS genres,
       CAST(count(DISTINCT genre) AS INTEGER) AS n_genres
FROM clean_genres WHERE genre IS NOT NULL GROUP BY track_id HAVING count(DISTINCT genre) >= 2"""


def labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labels joined to spectral features by track id."""
    features, cols = spectral_table(spark, data_dir)
    return genres.label_features(clean_genres(spark, data_dir), features, cols)


def build_labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table: track_id, genre and the 16 spectral features.

    The feature-analysis job: counts per genre are written as well, as text
    without a header, and the table as text with one.
    """
    genre_track_counts(spark, data_dir)
    return saved_text(labeled_features(spark, data_dir), "labeled_features", header=True)


_FEATURE_LIST = ", ".join(SPECTRAL_FEATURES)
LABELED_PART = f""",
feat AS (
  SELECT CASE WHEN length(MSD_TRACKID) >= 2
              THEN substring(MSD_TRACKID, 2, length(MSD_TRACKID) - 2) ELSE '' END AS track_id,
         {_FEATURE_LIST}
  FROM spectral_features),
labeled AS (SELECT g.track_id, g.genre, {', '.join('f.' + c for c in SPECTRAL_FEATURES)}
            FROM clean_genres g JOIN feat f ON g.track_id = f.track_id)
"""
LABELED_CTE = CLEAN_GENRES_CTE + LABELED_PART

BUILD_LABELED_FEATURES_SQL = "WITH " + LABELED_CTE + " SELECT * FROM labeled"


def electronic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for tracks labelled exactly 'Electronic', else 0, per distinct (track, genre)."""
    pairs = labeled_features(spark, data_dir).select("track_id", "genre").distinct()
    return pairs.withColumn("label", binary_label("genre", POSITIVE_GENRE))


ELECTRONIC_LABELS_SQL = "WITH " + LABELED_CTE + """
SELECT DISTINCT track_id, genre,
       CAST(CASE WHEN genre = 'Electronic' THEN 1 ELSE 0 END AS INTEGER) AS label FROM labeled"""


def genre_indices(labelled: DataFrame) -> DataFrame:
    """Class number per non-null genre: most frequent first, ties by genre."""
    counts = (labelled.where(F.col("genre").isNotNull()).groupBy("genre")
              .agg(F.count(F.lit(1)).alias("rows")))
    indexed = dense_index(counts, "genre", "rows", "label_index")
    return indexed.select("genre", "rows", F.col("label_index").cast("double").alias("label_index"))


def genre_label_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres encoded 0..K-1 by descending frequency among labelled feature rows."""
    return genre_indices(labeled_features(spark, data_dir))


GENRE_LABEL_INDICES_SQL = "WITH " + LABELED_CTE + """
SELECT genre, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS DOUBLE) AS label_index
FROM labeled WHERE genre IS NOT NULL GROUP BY genre"""


# ---------------------------------------------------------------- examples and splits

def with_binary_label(labelled: DataFrame) -> DataFrame:
    """Distinct labelled rows with every feature present, with the binary label."""
    complete = labelled.distinct().dropna(subset=SPECTRAL_FEATURES)
    return complete.withColumn("label", binary_label("genre", POSITIVE_GENRE))


def complete_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The examples that the classifiers learn from and are measured on."""
    return with_binary_label(labeled_features(spark, data_dir))


def naive_bayes_parameters(examples: DataFrame, features: list[str], smoothing: float,
                           classes: list[int], label: str = "label") -> DataFrame:
    """Multinomial naive Bayes in closed form: one row per (label, feature).

    log_prior = ln((n_c + s) / (N + K s)); log_likelihood = ln((S_cj + s) /
    (sum_j S_cj + d s)), with n_c examples of class c and S_cj their sum of
    feature j.  Classes without examples still get rows.
    """
    spark = examples.sparkSession
    k, d, s = len(classes), len(features), float(smoothing)
    per_class = examples.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"),
                                            *[F.sum(c).alias(f"s{i}") for i, c in enumerate(features)])
    domain = spark.createDataFrame([(c,) for c in classes], f"{label} int")
    full = domain.join(per_class, label, "left").na.fill(0)
    total_n = examples.select(F.count(F.lit(1))).scalar()
    class_sum = sum((F.col(f"s{i}") for i in range(d)), F.lit(0.0))
    prior = F.log((F.col("n_c") + s) / (total_n + k * s))
    rows = [F.struct(F.lit(c).alias("feature"),
                     F.log((F.col(f"s{i}") + s) / (class_sum + d * s)).alias("log_likelihood"))
            for i, c in enumerate(features)]
    return full.select(label, prior.alias("log_prior"), F.inline(F.array(*rows))) \
        .select(label, "feature", "log_prior", "log_likelihood")


def naive_bayes_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form naive Bayes parameters for Electronic against the rest, all examples."""
    return naive_bayes_parameters(complete_examples(spark, data_dir), SPECTRAL_FEATURES,
                                  NB_SMOOTHING, [0, 1])


_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in SPECTRAL_FEATURES)
EXAMPLES_CTE = LABELED_CTE + f""",
examples AS (
  SELECT *, CASE WHEN genre = 'Electronic' THEN 1 ELSE 0 END AS label
  FROM (SELECT DISTINCT * FROM labeled) WHERE {_NOT_NULL})
"""

NAIVE_BAYES_GENRE_MODEL_SQL = "WITH " + EXAMPLES_CTE + f""",
classes AS (SELECT * FROM (VALUES (0), (1)) v(label)),
stats AS (SELECT label, count(*) AS n_c,
          {', '.join(f'sum({c}) AS s{i}' for i, c in enumerate(SPECTRAL_FEATURES))}
          FROM examples GROUP BY label),
full_stats AS (SELECT c.label, coalesce(s.n_c, 0) AS n_c,
          {', '.join(f'coalesce(s.s{i}, 0) AS s{i}' for i in range(len(SPECTRAL_FEATURES)))}
          FROM classes c LEFT JOIN stats s ON c.label = s.label),
tot AS (SELECT count(*) AS n FROM examples)
""" + "\nUNION ALL\n".join(
    f"""SELECT CAST(label AS INTEGER) AS label, '{c}' AS feature,
  ln((n_c + 1.0) / ((SELECT n FROM tot) + 2.0)) AS log_prior,
  ln((s{i} + 1.0) / (({' + '.join(f's{j}' for j in range(len(SPECTRAL_FEATURES)))}) + 16.0))
    AS log_likelihood FROM full_stats"""
    for i, c in enumerate(SPECTRAL_FEATURES))


def split_examples(df: DataFrame) -> DataFrame:
    """Add split 'train' (about 80%) or 'test' by a hash of the track id (seed 100).

    Hashing the track id keeps every row of a track on one side.
    """
    return sampling.hash_split(df, ["track_id"], TRAIN_PERCENT, SPLIT_SEED)


def split_labeled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled rows assigned reproducibly to train or test."""
    rows = labeled_features(spark, data_dir).distinct()
    return split_examples(rows).select("track_id", "genre", "split")


def undersample_examples(train: DataFrame) -> DataFrame:
    """Keep every Electronic training example and about a tenth of the rest."""
    return sampling.undersample(train, ["track_id", "genre"], "label", UNDERSAMPLE_PERCENT,
                                SPLIT_SEED)


def undersample_training_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced training rows: all positives, about 10% of negatives."""
    split = split_labeled_tracks(spark, data_dir)
    train = (split.where(F.col("split") == "train")
             .withColumn("label", binary_label("genre", POSITIVE_GENRE)))
    return undersample_examples(train).select("track_id", "genre", "label").distinct()


# ---------------------------------------------------------------- stand-in score metrics

def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled rows with a score derived from one feature, and its 0.45 prediction."""
    lf = labeled_features(spark, data_dir).distinct()
    m = F.col(STAND_IN_FEATURE)
    scored = lf.where(m.isNotNull()).select(
        "track_id", "genre", binary_label("genre", POSITIVE_GENRE).alias("label"),
        (m / (m + F.lit(STAND_IN_OFFSET))).alias("score"))
    return scored.withColumn("prediction", apply_threshold("score", STAND_IN_THRESHOLD))


def binary_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the stand-in score at threshold 0.45."""
    return metrics.confusion_counts(stand_in_scores(spark, data_dir))


SCORED_CTE = LABELED_CTE + f""",
scored AS (
  SELECT CASE WHEN genre = 'Electronic' THEN 1 ELSE 0 END AS label,
         {STAND_IN_FEATURE} / ({STAND_IN_FEATURE} + 0.15) AS score, genre
  FROM (SELECT DISTINCT * FROM labeled) WHERE {STAND_IN_FEATURE} IS NOT NULL),
pred AS (SELECT *, CASE WHEN score > 0.45 THEN 1 ELSE 0 END AS prediction FROM scored)
"""

BINARY_CONFUSION_COUNTS_SQL = "WITH " + SCORED_CTE + """
SELECT count(*) AS total, CAST(count_if(prediction = 1) AS BIGINT) AS predicted_positive,
       CAST(count_if(prediction = 0) AS BIGINT) AS predicted_negative,
       CAST(count_if(prediction = 1 AND label = 1) AS BIGINT) AS tp, CAST(count_if(prediction = 1 AND label = 0) AS BIGINT) AS fp,
       CAST(count_if(prediction = 0 AND label = 1) AS BIGINT) AS fn, CAST(count_if(prediction = 0 AND label = 0) AS BIGINT) AS tn
FROM pred"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and accuracy of the stand-in score at threshold 0.45."""
    ratios = metrics.binary_metrics(stand_in_scores(spark, data_dir))
    return ratios.select(F.lit(STAND_IN_THRESHOLD).alias("threshold"), "*")


BINARY_METRICS_SQL = "WITH " + SCORED_CTE + """,
c AS (SELECT count_if(prediction = 1 AND label = 1) AS tp, count_if(prediction = 1 AND label = 0) AS fp,
             count_if(prediction = 0 AND label = 1) AS fn, count_if(prediction = 0 AND label = 0) AS tn
      FROM pred)
SELECT 0.45::DOUBLE AS threshold,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy
FROM c"""


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the stand-in score and of its hard 0/1 predictions."""
    scored = stand_in_scores(spark, data_dir)
    by_score = metrics.roc_auc(scored, "label", "score").withColumnRenamed("auc", "auc_score")
    by_pred = metrics.roc_auc(scored, "label", "prediction").withColumnRenamed("auc", "auc_prediction")
    return by_score.select("auc_score", by_pred.select("auc_prediction").scalar().alias("auc_prediction"))


SCORE_ROC_AUC_SQL = "WITH " + SCORED_CTE + """,
pairs_s AS (
  SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
         / (count(*)) AS auc FROM pred p JOIN pred n ON p.label = 1 AND n.label = 0),
pairs_p AS (
  SELECT sum(CASE WHEN p.prediction > n.prediction THEN 1.0
                  WHEN p.prediction = n.prediction THEN 0.5 ELSE 0 END)
         / (count(*)) AS auc FROM pred p JOIN pred n ON p.label = 1 AND n.label = 0)
SELECT (SELECT auc FROM pairs_s) AS auc_score, (SELECT auc FROM pairs_p) AS auc_prediction"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and ratios of the stand-in score at each cut-off."""
    return metrics.threshold_sweep(stand_in_scores(spark, data_dir), SWEEP_THRESHOLDS)


THRESHOLD_SWEEP_SQL = "WITH " + SCORED_CTE + """,
t AS (SELECT unnest([0.05, 0.07, 0.1, 0.15, 0.3, 0.4, 0.45, 0.5, 0.6]::DOUBLE[]) AS threshold),
c AS (SELECT t.threshold,
             CAST(count_if(s.score > t.threshold AND s.label = 1) AS BIGINT) AS tp,
             CAST(count_if(s.score > t.threshold AND s.label = 0) AS BIGINT) AS fp,
             CAST(count_if(NOT (s.score > t.threshold) AND s.label = 1) AS BIGINT) AS fn,
             CAST(count_if(NOT (s.score > t.threshold) AND s.label = 0) AS BIGINT) AS tn
      FROM t, scored s GROUP BY t.threshold)
SELECT threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy
FROM c"""


def multiclass_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of a stand-in genre prediction."""
    scored = stand_in_scores(spark, data_dir)
    examples = scored.where(F.col("genre").isNotNull() & (F.col("genre") != "")).withColumn(
        "predicted_genre",
        F.when(F.col("score") > 0.5, F.lit("Electronic")).otherwise(F.lit("Rock")))
    return metrics.multiclass_metrics(examples, "genre", "predicted_genre")


MULTICLASS_GENRE_METRICS_SQL = "WITH " + SCORED_CTE + """,
ex AS (SELECT genre AS y, CASE WHEN score > 0.5 THEN 'Electronic' ELSE 'Rock' END AS p
       FROM scored WHERE genre IS NOT NULL AND genre <> ''),
n AS (SELECT count(*) AS n FROM ex),
tru AS (SELECT y AS k, count(*) AS support, count_if(y = p) AS correct FROM ex GROUP BY y),
prd AS (SELECT p AS k, count(*) AS predicted FROM ex GROUP BY p),
cls AS (SELECT tru.k, support, correct,
               coalesce(correct / prd.predicted, 0.0) AS pr, correct / support AS rc
        FROM tru LEFT JOIN prd ON tru.k = prd.k),
f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END AS f1 FROM cls)
SELECT (SELECT n FROM n) AS n, sum(correct) / (SELECT n FROM n) AS accuracy,
       sum(support * pr) / (SELECT n FROM n) AS weighted_precision,
       sum(support * rc) / (SELECT n FROM n) AS weighted_recall,
       sum(support * f1) / (SELECT n FROM n) AS weighted_f1
FROM f"""


def genre_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each spectral feature per genre among distinct labelled rows."""
    lf = labeled_features(spark, data_dir).distinct().where(F.col("genre").isNotNull())
    return profiling.group_feature_means(lf, "genre", SPECTRAL_FEATURES)


GENRE_FEATURE_MEANS_SQL = "WITH " + LABELED_CTE + ",\nd AS (SELECT DISTINCT * FROM labeled WHERE genre IS NOT NULL)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT genre, '{c}' AS feature, count({c}) AS n, avg({c}) AS mean FROM d GROUP BY genre"
        for c in SPECTRAL_FEATURES)



def _bucket_sql(purpose: str, seed: int, *keys: str) -> str:
    parts = ", ".join(keys)
    return f"(('0x' || substr(md5(concat_ws('|', '{purpose}', '{seed}', {parts})), 1, 8))::BIGINT % 100)"


SPLIT_LABELED_TRACKS_SQL = "WITH " + LABELED_CTE + f"""
SELECT DISTINCT track_id, genre,
       CASE WHEN {_bucket_sql('split', 100, 'track_id')} < 80 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT * FROM labeled)"""

UNDERSAMPLE_TRAINING_NEGATIVES_SQL = "WITH " + LABELED_CTE + f""",
train AS (SELECT DISTINCT track_id, genre,
                 CAST(CASE WHEN genre = 'Electronic' THEN 1 ELSE 0 END AS INTEGER) AS label
          FROM labeled WHERE {_bucket_sql('split', 100, 'track_id')} < 80)
SELECT track_id, genre, label FROM train
WHERE label = 1 OR {_bucket_sql('undersample', 100, 'track_id', 'genre')} < 10"""


# ---------------------------------------------------------------- choice of features

def informative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spectral features by how much each adds to what the ones before it tell about genre."""
    rows = labeled_features(spark, data_dir).dropna(subset=["genre", *SPECTRAL_FEATURES]).distinct()
    return rank_by_information(rows, SPECTRAL_FEATURES, "genre")
