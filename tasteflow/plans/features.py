"""Audio-feature jobs: sidecar schemas, the feature catalog, validation and profiling."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasteflow.functions.ids import unquote
from tasteflow.models.recommendation import nearest_by_cosine
from tasteflow.operators import profiling
from tasteflow.operators.cleaning import validate_feature_rows
from tasteflow.plans.publish import saved_failures
from tasteflow.sources.attributes import (UnknownTypeToken, family_schema, family_schemas,
                                          read_feature_table, typed_attributes)
from tasteflow.sources.tables import read_table, table_path

SPECTRAL_FAMILY = "spectral"
ID_COLUMN = "MSD_TRACKID"
CORRELATION_THRESHOLD = 0.89
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
PCA_COMPONENTS = 5

# The spectral family's 16 feature columns in sidecar order: eight measures'
# standard deviation over the track, then the same eight measures' average.
SPECTRAL_FEATURES = [
    "Spectral_Centroid_Overall_Standard_Deviation_1",
    "Spectral_Rolloff_Point_Overall_Standard_Deviation_1",
    "Spectral_Flux_Overall_Standard_Deviation_1",
    "Compactness_Overall_Standard_Deviation_1",
    "Spectral_Variability_Overall_Standard_Deviation_1",
    "Root_Mean_Square_Overall_Standard_Deviation_1",
    "Fraction_Of_Low_Energy_Windows_Overall_Standard_Deviation_1",
    "Zero_Crossings_Overall_Standard_Deviation_1",
    "Spectral_Centroid_Overall_Average_1",
    "Spectral_Rolloff_Point_Overall_Average_1",
    "Spectral_Flux_Overall_Average_1",
    "Compactness_Overall_Average_1",
    "Spectral_Variability_Overall_Average_1",
    "Root_Mean_Square_Overall_Average_1",
    "Fraction_Of_Low_Energy_Windows_Overall_Average_1",
    "Zero_Crossings_Overall_Average_1",
]


def feature_table_name(family: str) -> str:
    """Name of a family's data table next to the sidecar."""
    return f"{family}_features"


def spectral_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The spectral feature table read with its sidecar schema, and its feature columns."""
    attrs = read_table(spark, data_dir, "audio_attributes")
    schema = family_schema(attrs, SPECTRAL_FAMILY)
    df = read_feature_table(spark, table_path(data_dir, feature_table_name(SPECTRAL_FAMILY)), schema)
    features = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df, features


# ---------------------------------------------------------------- sidecar and catalog

def feature_schemas_from_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sidecar row with its Spark type and whether its family is valid."""
    return typed_attributes(read_table(spark, data_dir, "audio_attributes"))


FEATURE_SCHEMAS_FROM_ATTRIBUTES_SQL = """
WITH typed AS (
  SELECT feature_set, ordinal, attribute_name, attribute_type,
         CASE WHEN attribute_type IN ('real', 'NUMERIC') THEN 'double'
              WHEN attribute_type IN ('string', 'STRING') THEN 'string' END AS spark_type
  FROM audio_attributes)
SELECT t.*, f.family_valid FROM typed t JOIN (
  SELECT feature_set, bool_and(spark_type IS NOT NULL) AS family_valid FROM typed
  GROUP BY feature_set) f ON t.feature_set = f.feature_set"""


@dataclass
class FeatureCatalog:
    """Loaded feature tables by family, the families rejected (with the reason), and a report."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejected: dict[str, str] = field(default_factory=dict)
    report: DataFrame | None = None


def _schemas_match(actual: T.StructType, declared: T.StructType) -> bool:
    return ([(f.name, f.dataType) for f in actual.fields]
            == [(f.name, f.dataType) for f in declared.fields])


def load_feature_catalog(spark: SparkSession, data_dir: str,
                         register_views: bool = True) -> FeatureCatalog:
    """Build one schema per family from the sidecar and load each valid family's table.

    Families with an unknown type token are rejected with a message naming
    the token and do not stop the others.  Loaded tables are registered as
    temporary views named after their family.  The report has one row per
    family: attributes, valid, loaded and schema_matches.
    """
    attrs = read_table(spark, data_dir, "audio_attributes")
    catalog = FeatureCatalog()
    facts = []
    for family, schema in sorted(family_schemas(attrs).items()):
        if isinstance(schema, UnknownTypeToken):
            catalog.rejected[family] = str(schema)
            facts.append((family, False, None))
            continue
        path = table_path(data_dir, feature_table_name(family))
        try:
            stored = spark.read.parquet(path).schema
        except AnalysisException:
            facts.append((family, False, None))
            continue
        table = read_feature_table(spark, path, schema)
        catalog.tables[family] = table
        if register_views:
            table.createOrReplaceTempView(family)
        facts.append((family, True, _schemas_match(stored, schema)))
    summary = typed_attributes(attrs).groupBy("feature_set").agg(
        F.count(F.lit(1)).alias("attributes"), F.bool_and("family_valid").alias("valid"))
    fact_df = spark.createDataFrame(
        facts, "feature_set string, loaded boolean, schema_matches boolean")
    catalog.report = summary.join(fact_df, "feature_set", "left").select(
        "feature_set", "attributes", "valid",
        F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded"), "schema_matches")
    return catalog


def load_audio_feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the feature catalog: per family, attributes, valid, loaded, schema_matches."""
    return load_feature_catalog(spark, data_dir).report


# ---------------------------------------------------------------- validation and profiling

def validate_spectral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectral rows that fail a rule, with the offending column position and reason.

    Valid and failing rows are written apart first.
    """
    df, features = spectral_table(spark, data_dir)
    checked = validate_feature_rows(df, features, ID_COLUMN)
    return saved_failures(checked, "validated_spectral").select(ID_COLUMN, "feature_position", "reason")


def _first_position(pred: str) -> str:
    terms = " ".join(f"WHEN {c} {pred} THEN {i}" for i, c in enumerate(SPECTRAL_FEATURES, start=1))
    return f"CASE {terms} END"


VALIDATE_SPECTRAL_FEATURES_SQL = f"""
SELECT MSD_TRACKID, feature_position, reason FROM (
  SELECT MSD_TRACKID,
    CASE WHEN NOT coalesce(regexp_full_match(MSD_TRACKID, '''TR[0-9A-Z]{{16}}'''), false) THEN NULL
         WHEN {_first_position('IS NULL')} IS NOT NULL THEN {_first_position('IS NULL')}
         ELSE {_first_position('< 0')} END AS feature_position,
    CASE WHEN NOT coalesce(regexp_full_match(MSD_TRACKID, '''TR[0-9A-Z]{{16}}'''), false)
           THEN 'bad_track_id'
         WHEN {_first_position('IS NULL')} IS NOT NULL THEN 'missing_feature'
         WHEN {_first_position('< 0')} IS NOT NULL THEN 'negative_feature' END AS reason
  FROM spectral_features) WHERE reason IS NOT NULL"""


def spectral_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each spectral feature."""
    df, features = spectral_table(spark, data_dir)
    return profiling.describe_features(df, features)


SPECTRAL_FEATURE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, {i} AS position, count({c}) AS count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev,
  min({c}) AS min, max({c}) AS max FROM spectral_features"""
    for i, c in enumerate(SPECTRAL_FEATURES, start=1))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r over complete pairs for every pair of spectral features (one scan)."""
    df, features = spectral_table(spark, data_dir)
    return profiling.correlation_matrix(df, features)


def _correlation_sql(features: list[str], table: str, extra: str = "") -> str:
    parts = []
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            parts.append(f"""SELECT {extra}'{a}' AS feature_a, '{b}' AS feature_b,
  CAST(regr_count({b}, {a}) AS BIGINT) AS n,
  CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
       THEN greatest(-1.0, least(1.0,
            regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END AS r
FROM {table}""")
    return "\nUNION ALL\n".join(parts)


FEATURE_CORRELATION_MATRIX_SQL = _correlation_sql(SPECTRAL_FEATURES, "spectral_features")


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of spectral features with absolute correlation above 0.89."""
    return profiling.correlated_pairs(feature_correlation_matrix(spark, data_dir),
                                      CORRELATION_THRESHOLD)


CORRELATED_FEATURE_PAIRS_SQL = ("SELECT * FROM (" + FEATURE_CORRELATION_MATRIX_SQL +
                                ") WHERE abs(r) > 0.89")


def drop_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which spectral features to keep so that no two kept ones are strongly correlated."""
    df, features = spectral_table(spark, data_dir)
    pairs = profiling.correlated_pairs(profiling.correlation_matrix(df, features),
                                       CORRELATION_THRESHOLD)
    decisions = profiling.choose_uncorrelated(
        features, [(r["feature_a"], r["feature_b"]) for r in pairs.collect()])
    return spark.createDataFrame(
        decisions, "feature string, position int, kept boolean, correlated_with string")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each spectral feature (rank error well under 1%)."""
    df, features = spectral_table(spark, data_dir)
    return profiling.feature_quantiles(df, features, QUANTILES)


def pca_spectral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete, distinct spectral row projected on the top five principal components."""
    df, features = spectral_table(spark, data_dir)
    complete = df.distinct().dropna(subset=features)
    complete = complete.withColumn("track_id", unquote(ID_COLUMN))
    return profiling.pca_projection(complete, features, PCA_COMPONENTS, ["track_id"])


def feature_family_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of every loaded feature family, with the family name."""
    attrs = read_table(spark, data_dir, "audio_attributes")
    catalog = load_feature_catalog(spark, data_dir, register_views=False)
    schemas = family_schemas(attrs)
    out = None
    for family, table in sorted(catalog.tables.items()):
        schema = schemas[family]
        features = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
        matrix = profiling.correlation_matrix(table, features).select(
            F.lit(family).alias("feature_set"), "*")
        out = matrix if out is None else out.unionByName(matrix)
    if out is None:
        return spark.createDataFrame(
            [], "feature_set string, feature_a string, feature_b string, n bigint, r double")
    return out


FEATURE_FAMILY_CORRELATIONS_SQL = _correlation_sql(SPECTRAL_FEATURES, "spectral_features",
                                                   extra="'spectral' AS feature_set, ")


SIMILAR_TRACKS = 10


def similar_tracks_by_sound(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each track, the ten tracks that sound most alike.

    Tracks are compared by the cosine of their standardised spectral feature
    vectors (each feature centred and scaled by its standard deviation over
    complete, distinct rows), which finds songs close in content even when
    nobody has played them yet.  Ties go to the smaller track id.
    """
    df, cols = spectral_table(spark, data_dir)
    complete = df.distinct().dropna(subset=cols).select(
        unquote(ID_COLUMN).alias("track_id"), *cols)
    stats = complete.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                         *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    scaled = [F.coalesce(F.try_divide(F.col(c) - F.lit(stats[f"m{i}"]), F.lit(stats[f"s{i}"])),
                         F.lit(0.0)) for i, c in enumerate(cols)]
    vectors = complete.select(F.col("track_id").alias("id"), F.array(*scaled).alias("features"))
    near = nearest_by_cosine(vectors, "track_id", SIMILAR_TRACKS, key_type="string")
    w = Window.partitionBy("track_id").orderBy(F.col("similarity").desc(), F.col("other").asc())
    return near.select("track_id", F.row_number().over(w).cast("int").alias("rank"),
                       F.col("other").alias("similar_track_id"),
                       F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("similarity")))
                       .alias("similarity"))
