"""Play-count aggregates, pruning and play-share ratings.

Play counts are heavily skewed: one song draws a tenth of all plays and one
user owns a large share of the catalog.  Every per-user or per-song figure
is therefore an aggregate (partially combined before the shuffle) that is
joined back where rows need it, never a window partitioned by a hot key.
These joins hash the figures, which are far fewer than the rows, so that the
rows needn't be sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.labels import safe_ratio
from tasteflow.session import materialize


def item_totals(rows: DataFrame, item: str = "song_id", plays: str = "play_count",
                out: str = "total_plays") -> DataFrame:
    """Sum of plays per item (nulls ignored; null when all are null)."""
    return rows.groupBy(item).agg(F.sum(plays).cast("bigint").alias(out))


def item_popularity(rows: DataFrame, plays_above: int = 100, item: str = "song_id",
                    plays: str = "play_count") -> DataFrame:
    """Items whose total plays are strictly above ``plays_above``."""
    totals = item_totals(rows, item, plays)
    return totals.where(F.col("total_plays") > F.lit(plays_above))


def user_activity(rows: DataFrame, user: str = "uid", plays: str = "play_count") -> DataFrame:
    """Total plays per user (nulls ignored; null when all are null)."""
    return rows.groupBy(user).agg(F.sum(plays).cast("bigint").alias("total_plays"))


def user_item_counts(rows: DataFrame, user: str = "uid", item: str = "song_id",
                     out: str = "song_rows") -> DataFrame:
    """Rows with a non-null item per user: a row count, not a distinct count."""
    return rows.groupBy(user).agg(F.count(item).alias(out))


def distinct_counts(rows: DataFrame, item: str = "song_id", user: str = "uid") -> DataFrame:
    """One row: distinct items (``songs``) and distinct users (``users``)."""
    return rows.agg(F.count_distinct(item).alias("songs"), F.count_distinct(user).alias("users"))


def catalog_size(rows: DataFrame, item: str = "song_id"):
    """Number of distinct items as a scalar subquery column."""
    return rows.select(F.count_distinct(item)).scalar()


def user_catalog_share(rows: DataFrame, user: str = "uid", item: str = "song_id",
                       plays: str = "play_count") -> DataFrame:
    """Per user: distinct items, total plays, song rows and share of the whole catalog."""
    per_user = rows.groupBy(user).agg(
        F.count_distinct(item).alias("songs"),
        F.sum(plays).cast("bigint").alias("total_plays"),
        F.count(item).alias("song_rows"),
    )
    return per_user.withColumn("catalog_share", safe_ratio(F.col("songs"), catalog_size(rows, item)))


def top_user(rows: DataFrame, by: str, k: int = 1, user: str = "uid") -> DataFrame:
    """The ``k`` users with the largest ``by`` measure (``total_plays`` or ``song_rows``).

    Ties go to the smaller user id.  Planned as a distributed top-k
    (``TakeOrderedAndProject``): each partition keeps its own best ``k``.
    """
    shares = user_catalog_share(rows, user=user)
    return shares.orderBy(F.col(by).desc_nulls_last(), F.col(user).asc()).limit(k) \
        .select(user, by, "songs", "catalog_share")


def keep_popular_items(rows: DataFrame, plays_above: int = 100, item: str = "song_id",
                       plays: str = "play_count") -> DataFrame:
    """Rows of items whose total plays (over all given rows) exceed the bound."""
    popular = item_popularity(rows, plays_above, item, plays).select(item)
    return rows.join(popular.hint("shuffle_hash"), item, "left_semi").select(*rows.columns)


def keep_active_users(rows: DataFrame, items_above: int = 20, user: str = "uid",
                      item: str = "song_id") -> DataFrame:
    """Rows of users with more than ``items_above`` rows with a non-null item (one pass)."""
    active = user_item_counts(rows, user, item, "n").where(F.col("n") > F.lit(items_above))
    return rows.join(active.select(user).hint("shuffle_hash"), user, "left_semi").select(*rows.columns)


def share_ratings(rows: DataFrame, scale: float = 5.0, user: str = "uid",
                  plays: str = "play_count") -> DataFrame:
    """Add ``user_total`` and ``rating = plays / user_total * scale``.

    A user's ratings sum to ``scale``; a rating is null when plays or the
    total is null or the total is 0.  Totals are an aggregate joined back on
    the user, so a user with millions of rows is split by adaptive skew-join
    handling rather than sorted in one task.
    """
    totals = rows.groupBy(user).agg(F.sum(plays).cast("bigint").alias("user_total"))
    joined = rows.join(totals.hint("shuffle_hash"), user, "inner")
    rating = safe_ratio(F.col(plays), F.col("user_total")) * F.lit(float(scale))
    return joined.select(*rows.columns, "user_total", rating.alias("rating"))


def prune_interactions(rows: DataFrame, plays_above: int = 100, items_above: int = 20,
                       user: str = "uid", item: str = "song_id",
                       plays: str = "play_count") -> DataFrame:
    """Keep popular items, then the users still active among them (one pass each).

    Rows of popular items are written first, as users' figures read them several times.
    """
    popular = materialize(keep_popular_items(rows, plays_above, item, plays))
    return keep_active_users(popular, items_above, user, item)


def ranked_lists(rows: DataFrame, user: str = "uid", item: str = "song_id",
                 plays: str = "play_count") -> DataFrame:
    """Per user, items ordered by summed plays (descending, nulls last, ties by item).

    Pairs are summed first (partial aggregation), then each user's list is
    sorted inside the aggregate; no global sort is needed.
    """
    pairs = rows.groupBy(user, item).agg(F.sum(plays).cast("bigint").alias("plays"))
    ordered = pairs.groupBy(user).agg(F.sort_array(F.collect_list(F.struct(
        F.col("plays").isNull().alias("no_plays"),
        (-F.col("plays")).alias("neg_plays"),
        F.col(item).alias("item"),
        F.col("plays").alias("plays"),
    ))).alias("_entries"))
    return ordered.select(
        user,
        F.transform("_entries", lambda e: e["item"]).alias("songs"),
        F.transform("_entries", lambda e: e["plays"]).alias("plays"),
    )
