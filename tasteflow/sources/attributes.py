"""Attribute sidecars: the column list and type tokens of each audio-feature family.

A sidecar row names one column of a family's feature table and its type
token.  Four tokens are known and matched exactly (case and blanks count);
any other token makes the whole family invalid, because its table cannot be
read with a trustworthy schema.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Known type tokens and the Spark type each one declares.
TYPE_TOKENS = {
    "real": "double",
    "NUMERIC": "double",
    "string": "string",
    "STRING": "string",
}

_SPARK_TYPES = {"double": T.DoubleType(), "string": T.StringType()}


class UnknownTypeToken(ValueError):
    """A sidecar names a type token outside ``TYPE_TOKENS``."""


def _token_type(token_col: str) -> F.Column:
    expr = F.lit(None).cast("string")
    for token, spark_type in TYPE_TOKENS.items():
        expr = F.when(F.col(token_col) == F.lit(token), F.lit(spark_type)).otherwise(expr)
    return expr


def typed_attributes(attributes: DataFrame) -> DataFrame:
    """One row per sidecar row with ``spark_type`` and ``family_valid``.

    ``spark_type`` is null for an unknown token; ``family_valid`` is false on
    every row of a family that has at least one unknown token.  The family flag
    is an aggregate joined back (one row per family), not a window, so a very
    wide family is not gathered into one task.
    """
    typed = attributes.withColumn("spark_type", _token_type("attribute_type"))
    families = (typed.groupBy("feature_set")
                .agg(F.bool_and(F.col("spark_type").isNotNull()).alias("family_valid")))
    return (typed.join(families, "feature_set", "inner")
            .select("feature_set", "ordinal", "attribute_name", "attribute_type",
                    "spark_type", "family_valid"))


def _schema_from_rows(family: str, rows) -> T.StructType:
    fields = []
    for row in sorted(rows, key=lambda r: r["ordinal"]):
        spark_type = TYPE_TOKENS.get(row["attribute_type"])
        if spark_type is None:
            raise UnknownTypeToken(
                f"family {family!r}: column {row['attribute_name']!r} has unknown type token "
                f"{row['attribute_type']!r}")
        fields.append(T.StructField(row["attribute_name"], _SPARK_TYPES[spark_type], True))
    return T.StructType(fields)


def family_schema(attributes: DataFrame, family: str) -> T.StructType:
    """The ``StructType`` one family's sidecar declares, columns in ordinal order.

    Collects only that family's column list (metadata, a few hundred rows at
    most).  Raises :class:`UnknownTypeToken` naming the offending token.
    """
    rows = (attributes.where(F.col("feature_set") == family)
            .select("ordinal", "attribute_name", "attribute_type")
            .dropDuplicates(["ordinal"]).collect())
    return _schema_from_rows(family, rows)


def family_schemas(attributes: DataFrame) -> dict[str, T.StructType | UnknownTypeToken]:
    """Every family's schema from one read of the sidecar (column metadata only).

    A family with an unknown token maps to the :class:`UnknownTypeToken` that
    names it instead of a schema.
    """
    rows = (attributes.select("feature_set", "ordinal", "attribute_name", "attribute_type")
            .dropDuplicates(["feature_set", "ordinal"]).collect())
    by_family: dict[str, list] = {}
    for row in rows:
        by_family.setdefault(row["feature_set"], []).append(row)
    out: dict[str, T.StructType | UnknownTypeToken] = {}
    for family, family_rows in by_family.items():
        try:
            out[family] = _schema_from_rows(family, family_rows)
        except UnknownTypeToken as err:
            out[family] = err
    return out


def read_feature_table(spark: SparkSession, path: str, schema: T.StructType,
                       fmt: str = "parquet") -> DataFrame:
    """Scan one family's feature table with the schema its sidecar declares.

    ``fmt='csv'`` reads headerless CSV exports, the format feature tables are
    usually delivered in; Parquet tables are read by column name.
    """
    if fmt == "csv":
        return spark.read.schema(schema).option("header", False).csv(path)
    return spark.read.schema(schema).parquet(path)
