"""Tables that a job hands on: written below the checkpoint folder and read back from there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.session import new_work_dir
from tasteflow.sources.delimited import write_delimited, write_parquet


def _path(table: DataFrame, name: str) -> str:
    return f"{new_work_dir(table.sparkSession, name)}/{name}"


def saved_table(table: DataFrame, name: str) -> DataFrame:
    """``table`` as written to a new Parquet folder."""
    path = _path(table, name)
    write_parquet(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def saved_text(table: DataFrame, name: str, header: bool) -> DataFrame:
    """``table`` as written to a new folder of comma-separated text, with the types it had."""
    path = _path(table, name)
    write_delimited(table, path, header=header)
    # Nothing between two separators is null, quotes with nothing inside are an empty text.
    reader = table.sparkSession.read.schema(table.schema).option("header", header).option("nullValue", "\0")
    return reader.csv(path)


def saved_failures(checked: DataFrame, name: str) -> DataFrame:
    """The rows of ``checked`` with a ``reason``, after writing them and the valid rows apart.

    Both go out in one pass, to the folders ``outcome=valid`` and ``outcome=quarantine``.
    """
    path = _path(checked, name)
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    write_parquet(checked.withColumn("outcome", outcome), path, partition_by=["outcome"])
    schema = checked.withColumn("outcome", F.lit("")).schema
    return checked.sparkSession.read.schema(schema).parquet(path).where("outcome = 'quarantine'").drop("outcome")
