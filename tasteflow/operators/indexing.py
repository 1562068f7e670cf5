"""Global orderings without a single-partition window.

A running total over a global order (dense indices, exact ROC area) is the
classic place where Spark code falls back to an unpartitioned window, which
pulls every row into one task.  Here the rows are range-partitioned on the
order, materialised once so both passes see the same partitions, numbered
inside each partition, and shifted by the totals of the partitions before
it.  The only data that meets in one place is one total per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.session import materialize


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def with_running_totals(df: DataFrame, order: list[Column], values: dict[str, Column],
                        partitions: int | None = None) -> DataFrame:
    """Add, for each ``name: expr`` in ``values``, the sum of ``expr`` over all rows
    strictly before the row in ``order`` (``order`` must be a total order).
    """
    parts = partitions or _partitions(df)
    staged = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in values.items()])
    ranged = (staged.repartitionByRange(parts, *order)
              .withColumn("_part", F.spark_partition_id()))
    ranged = materialize(ranged)

    sizes = ranged.groupBy("_part").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values])

    local = Window.partitionBy("_part").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.select("*", *[
        F.coalesce(F.sum(f"_v_{n}").over(local), F.lit(0)).alias(f"_l_{n}") for n in values])
    # One offset row per partition: a table whose size is bounded by the partition count.
    joined = numbered.join(F.broadcast(offsets), "_part", "inner")
    out = joined.select(*df.columns, *[
        (F.col(f"_o_{n}") + F.col(f"_l_{n}")).alias(n) for n in values])
    return out


def dense_index(counts: DataFrame, key: str, count: str, out: str = "idx") -> DataFrame:
    """Number keys 0..n-1 by ``count`` descending, ties by ``key`` ascending.

    This is the order ``StringIndexer`` uses ('frequencyDesc', ties
    alphabetical), computed without collecting the dictionary to the driver.
    """
    order = [F.col(count).desc(), F.col(key).asc()]
    indexed = with_running_totals(counts, order, {out: F.lit(1).cast("bigint")})
    return indexed.withColumn(out, F.col(out).cast("int"))


def index_column(rows: DataFrame, key: str, out: str = "idx") -> DataFrame:
    """Dictionary of ``key``: one row per distinct value with ``rows`` and dense ``out``."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return dense_index(counts, key, "rows", out)
