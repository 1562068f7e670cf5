"""Listen-feed analytics: redelivery removal, lateness, sessions, daily and per-song
aggregates, sketches and the merge of new plays into a taste profile.

Times are TIMESTAMP values (instants); calendar days and hours are taken in
UTC from the microsecond epoch value, so results do not depend on the
session time zone.  One user can own a third of all events, so nothing is
windowed over a whole user: sessions are built per (user, hour) and stitched
across hours through small per-hour summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
LATE_AFTER_HOURS = 24
PLAY_ACTIONS = ("play", "repeat")

EVENT_COLUMNS = ["event_id", "uid", "song_id", "played_at", "received_at", "action", "ms_played"]


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def delay_micros() -> Column:
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("played_at"))


def is_late(hours: int = LATE_AFTER_HOURS) -> Column:
    """True when an event was received more than ``hours`` after it was played."""
    return delay_micros() > F.lit(hours * MICROS_PER_HOUR)


def deduplicate_events(listens: DataFrame) -> DataFrame:
    """One row per event_id: its earliest delivery.

    The minimum of (received_at, payload...) per event picks the first
    delivery and, should two deliveries of one id arrive at the same instant
    with different payloads, breaks the tie by the payload (nulls first), so
    the result never depends on partitioning.  Few events are delivered twice,
    so rows are shuffled first and sorted once, not before the shuffle as well.
    """
    order = ["received_at", "uid", "song_id", "played_at", "action", "ms_played"]
    first = listens.repartition("event_id").groupBy("event_id").agg(F.min(F.struct(*order)).alias("_e"))
    return first.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in order]) \
        .select(*EVENT_COLUMNS)


def accepted_events(events: DataFrame) -> DataFrame:
    """Deduplicated events that are not late."""
    return events.where(~is_late())


def late_events(events: DataFrame) -> DataFrame:
    """Late deduplicated events with their delay in hours."""
    return events.where(is_late()).select(
        "event_id", "uid", "song_id", "played_at", "received_at",
        (delay_micros() / F.lit(float(MICROS_PER_HOUR))).alias("delay_hours"))


def sessionize(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of signed-in listening separated by more than ``gap_minutes`` of silence.

    Events are ordered within each (uid, hour) only, where every long silence
    starts a new part of the hour. A summary of one row per hour tells whether
    its first part goes on with the user's previous active hour, and how many
    sessions came before, so the only per-user windows run over per-hour rows.
    """
    gap = F.lit(gap_minutes * 60 * 1_000_000)
    ev = (events.where(F.col("uid").isNotNull()).select("uid", "song_id", "played_at", "ms_played")
          .withColumn("_hour", F.floor(F.unix_micros("played_at") / F.lit(MICROS_PER_HOUR))))
    in_hour = Window.partitionBy("uid", "_hour").orderBy("played_at")
    silence = F.unix_micros("played_at") - F.unix_micros(F.lag("played_at").over(in_hour))
    ev = (ev.withColumn("_new", F.coalesce(silence > gap, F.lit(False)).cast("int"))
          .withColumn("_part", F.sum("_new").over(in_hour)))

    by_hour = Window.partitionBy("uid").orderBy("_hour")
    hours = ev.groupBy("uid", "_hour").agg(
        F.unix_micros(F.min("played_at")).alias("_first"), F.unix_micros(F.max("played_at")).alias("_last"),
        F.max("_part").alias("_more"))
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(by_hour) <= gap, F.lit(False))
    hours = (hours.withColumn("_starts", F.col("_more") + F.when(goes_on, 0).otherwise(1))
             .select("uid", "_hour", (F.sum("_starts").over(by_hour) - F.col("_more")).alias("_number")))
    # A set of songs per session needs one shuffle, a distinct count two.
    return (ev.join(hours, ["uid", "_hour"]).groupBy("uid", (F.col("_number") + F.col("_part")).alias("_session")).agg(
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set("song_id")).cast("bigint").alias("songs"),
        F.sum("ms_played").cast("bigint").alias("ms_played"),
    ).select("uid", "session_start", "session_end", "events", "songs", "ms_played"))


def song_skip_rates(events: DataFrame) -> DataFrame:
    """Per song: events, skips and skip_rate."""
    per = events.groupBy("song_id").agg(F.count(F.lit(1)).alias("events"),
                                        F.count_if(F.col("action") == "skip").alias("skips"))
    return per.withColumn("skip_rate", F.col("skips") / F.col("events"))


def trending_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs with most events per UTC day (ties by song id).

    The rank filter is planned with a per-partition group limit before the
    shuffle, so each day's full song list is never gathered.
    """
    per = events.groupBy(utc_day("played_at").alias("day"), "song_id") \
        .agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("song_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "song_id", "events"))


def daily_summary(events: DataFrame) -> DataFrame:
    """Per UTC day: events, listeners, anonymous events, songs, skip share, late events."""
    per = events.groupBy(utc_day("played_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("uid").alias("listeners"),
        F.count_if(F.col("uid").isNull()).alias("anonymous_events"),
        F.count_distinct("song_id").alias("songs"),
        F.count_if(F.col("action") == "skip").alias("_skips"),
        F.count_if(is_late()).alias("late_events"))
    return per.select("day", "events", "listeners", "anonymous_events", "songs",
                      (F.col("_skips") / F.col("events")).alias("skip_share"), "late_events")


def hourly_song_counts(events: DataFrame) -> DataFrame:
    """Per UTC hour of play time and song: listens, distinct listeners and skips."""
    hour = F.window("played_at", "1 hour").getField("start")
    return events.groupBy(hour.alias("window_start"), "song_id").agg(
        F.count(F.lit(1)).alias("listens"),
        F.count_distinct("uid").alias("listeners"),
        F.count_if(F.col("action") == "skip").alias("skips"))


def approx_listeners(listens: DataFrame, by: list[Column], lg_k: int = 14) -> DataFrame:
    """Estimated distinct signed-in listeners per group from mergeable HLL sketches.

    The sketch keeps exact coupon lists while a group is small and switches to
    a 2**lg_k-bucket HLL beyond that (relative standard error about
    1.04 / sqrt(2**lg_k), 0.8% at lg_k=14), so both tiny and huge groups stay
    within a few percent.  Sketches are combined map-side like any aggregate.
    """
    signed_in = listens.where(F.col("uid").isNotNull())
    sketches = signed_in.groupBy(*by).agg(F.hll_sketch_agg("uid", lg_k).alias("_sketch"))
    return sketches.select(*[c for c in sketches.columns if c != "_sketch"],
                           F.hll_sketch_estimate("_sketch").cast("double").alias("listeners"))


def heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs with at least ``share`` of all events, with their event counts.

    Per-song counts are a partially aggregated group-by whose output is one
    row per song, so they are kept exact; only the songs above the share are
    returned.
    """
    per = events.groupBy("song_id").agg(F.count(F.lit(1)).alias("_n"))
    total = events.select(F.count(F.lit(1))).scalar()
    return per.where(F.col("_n") >= F.lit(share) * total) \
        .select("song_id", F.col("_n").cast("double").alias("est_events"))


def play_counts(events: DataFrame) -> DataFrame:
    """Per (uid, song_id) of signed-in events: plays (play, repeat), skips, last played."""
    signed_in = events.where(F.col("uid").isNotNull())
    return signed_in.groupBy("uid", "song_id").agg(
        F.count_if(F.col("action").isin(*PLAY_ACTIONS)).alias("plays"),
        F.count_if(F.col("action") == "skip").alias("skips"),
        F.max("played_at").alias("last_played_at"))


def merge_play_counts(base: DataFrame, new_plays: DataFrame) -> DataFrame:
    """Add new plays to a (uid, song_id, play_count) profile and insert new pairs.

    Both sides are reduced to one row per pair first, so the full outer join
    matches at most one row on each side.
    """
    old = base.groupBy("uid", "song_id").agg(F.sum("play_count").cast("bigint").alias("_old"))
    new = new_plays.groupBy("uid", "song_id").agg(F.count(F.lit(1)).alias("_new"))
    merged = old.join(new, ["uid", "song_id"], "full_outer")
    return merged.select("uid", "song_id",
                         (F.coalesce(F.col("_old"), F.lit(0))
                          + F.coalesce(F.col("_new"), F.lit(0))).cast("bigint").alias("play_count"))


def merge_new_events(current: str, events: DataFrame, target: str) -> DataFrame:
    """Add the play events that the table in folder ``current`` doesn't hold yet; write it to ``target``.

    Each folder holds the ``profile`` and the ids of the ``applied_events``, so
    merging events again leaves the profile as it is. New events are written
    once to ``new_plays``, as both tables are made from them and finding them
    shuffles the whole feed.
    """
    spark = events.sparkSession
    applied = spark.read.parquet(f"{current}/applied_events")
    (events.join(applied, "event_id", "left_anti").select("event_id", "uid", "song_id")
     .write.option("compression", "zstd").parquet(f"{target}/new_plays"))
    new = spark.read.parquet(f"{target}/new_plays")
    merged = merge_play_counts(spark.read.parquet(f"{current}/profile"), new.select("uid", "song_id"))
    merged.write.option("compression", "zstd").parquet(f"{target}/profile")
    applied.unionByName(new.select("event_id")).write.parquet(f"{target}/applied_events")
    return spark.read.parquet(f"{target}/profile")


# ---------------------------------------------------------------- recent plays

HALF_LIFE_DAYS = 30
#: Plays are weighed against this day, so that weights of different batches add up. They stay
#: within the range of doubles for 80 years on either side.
WEIGHED_FROM = "2000-01-01"


def _half_lives_since(moment: Column | str) -> Column:
    start = F.lit(f"{WEIGHED_FROM} 00:00:00+00:00").cast("timestamp")
    moment = F.col(moment) if isinstance(moment, str) else moment
    return (F.unix_micros(moment) - F.unix_micros(start)) / F.lit(HALF_LIFE_DAYS * 86_400_000_000.0)


def weigh_plays(events: DataFrame) -> DataFrame:
    """Per (uid, song_id) the sum of play weights that double every 30 days, and the latest play.

    Instead of fading old plays, newer ones count more. So a sum never has to
    be touched again: sums of two sets of events add up to that of both. A song
    that a user only skipped has weight 0 and no latest play.
    """
    play = F.when(F.col("action").isin(*PLAY_ACTIONS), F.col("played_at"))
    return (events.where(F.col("uid").isNotNull()).groupBy("uid", "song_id")
            .agg(F.coalesce(F.sum(F.pow(F.lit(2.0), _half_lives_since(play))), F.lit(0.0)).alias("weight"),
                 F.max(play).alias("last_play")))


def add_weighed_plays(current: str, events: DataFrame, target: str) -> None:
    """Write to ``target`` the weights at ``current`` with those of new events added.

    Only the sums are read, not the events behind them.
    """
    earlier = events.sparkSession.read.parquet(current)
    (earlier.unionByName(weigh_plays(events)).groupBy("uid", "song_id")
     .agg(F.sum("weight").alias("weight"), F.max("last_play").alias("last_play"))
     .write.parquet(target))


def recent_play_shares(weights: DataFrame, scale: float = 5.0) -> DataFrame:
    """``weights`` of played songs with ``rating``, their share of the user's weight, and ``recent_plays``.

    ``recent_plays`` is the user's weight as of the latest play of all, where a
    play at that moment counts 1.
    """
    latest = weights.select(F.max(_half_lives_since("last_play"))).scalar()
    played = weights.where("weight > 0")
    totals = played.groupBy("uid").agg(F.sum("weight").alias("total"))
    return played.join(totals, "uid").select(
        "uid", "song_id", (F.col("weight") / F.col("total") * scale).alias("rating"),
        (F.col("total") * F.pow(F.lit(2.0), -latest)).alias("recent_plays"))
