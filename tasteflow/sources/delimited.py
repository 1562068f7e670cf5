"""Delimited text: typed scans, raw line scans and directory sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, header: bool,
                   sep: str = "\t") -> DataFrame:
    """Scan delimited text with a fixed schema.

    ``header`` is required: with ``header=True`` Spark skips the first line of
    every file, which silently drops a data row from headerless exports.
    """
    return spark.read.schema(schema).option("header", header).option("sep", sep).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files as one ``line`` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_delimited(df: DataFrame, path: str, header: bool, sep: str = ",",
                    mode: str = "errorifexists") -> None:
    """Write a directory of delimited text files; by default fails if ``path`` exists.

    Blanks around values are kept, so that reading gives back what was written.
    """
    (df.write.mode(mode).option("header", header).option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Write a Parquet table; ``partition_by`` columns become folders."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
