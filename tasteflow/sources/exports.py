"""Lines of delimited text exports, split into typed rows and rejected lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-string patterns of the number types; Spark's casts alone would also take blanks and suffixes.
NUMBER_PATTERNS = {
    T.IntegerType(): r"^-?[0-9]+\z",
    T.DoubleType(): r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
}


def parse_export(lines: DataFrame, schema: T.StructType, sep: str, keys: list[str],
                 header: str | None = None) -> DataFrame:
    """Split each ``line`` at ``sep`` into the columns of ``schema``.

    Returns ``line``, ``row`` (a struct of the schema) and ``rejected``. Quotes
    and blanks are ordinary characters and an empty field is null. A line is
    rejected if it is null or has a wrong number of fields, an empty key or a
    malformed number. Lines equal to ``header`` are left out wherever they stand.
    """
    text = F.coalesce("line", F.lit(""))
    fields = F.split(text, sep, -1)
    columns: list[Column] = []
    valid = F.size(fields) == len(schema.fields)
    for place, field in enumerate(schema.fields):
        value = F.nullif(F.get(fields, F.lit(place)), F.lit(""))
        typed = value.try_cast(field.dataType)
        if field.dataType in NUMBER_PATTERNS:
            valid &= value.isNull() | (value.rlike(NUMBER_PATTERNS[field.dataType]) & typed.isNotNull())
        if field.name in keys:
            valid &= value.isNotNull()
        columns.append(typed.alias(field.name))
    kept = lines if header is None else lines.where(text != header)
    return kept.select("line", F.struct(*columns).alias("row"), (~valid).alias("rejected"))
