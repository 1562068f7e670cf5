"""Portable, partitioning-independent hash buckets for reproducible sampling.

Spark's seeded samplers depend on how rows are partitioned, so a re-run on a
different cluster can select other rows.  Instead a row's fate is decided by
its key alone: ``md5(purpose|seed|key...)``, first eight hex digits read as an
integer in ``[0, 2**32)``.  The same value is easy to compute in any SQL engine,
which makes splits reproducible outside Spark.  A distinct ``purpose`` string
per use keeps splitting, undersampling and sampling independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32


def portable_hash(purpose: str, seed: int, *keys: Column | str) -> Column:
    """Integer hash in ``[0, 2**32)`` of ``purpose|seed|key1|key2...`` (nulls skipped)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws("|", F.lit(purpose), F.lit(str(seed)), *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_percent(purpose: str, seed: int, *keys: Column | str) -> Column:
    """The hash modulo 100: a stable bucket in ``0..99``."""
    return F.pmod(portable_hash(purpose, seed, *keys), F.lit(100))
