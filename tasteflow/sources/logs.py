"""Fixed-width song/track mismatch logs.

Each log line names a song id and a track id at fixed character positions,
followed by a free-text description.  Anything after the first tab is an
appended note and is cut off first.  Lines that do not carry both well-formed
ids at their positions (blank, truncated or foreign lines) yield no row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.ids import is_song_id, is_track_id


@dataclass(frozen=True)
class LogLayout:
    """1-based character positions of one log format."""

    prefix: str
    song_start: int
    track_start: int
    name_start: int
    id_length: int = 18
    name_length: int = 250


# The log of detected mismatches: "ERROR: <SO... TR...> description".
MISMATCH_LAYOUT = LogLayout(prefix="ERROR: <", song_start=9, track_start=28, name_start=48)
# The log of mismatches accepted by hand: the same lines behind "< ".
ACCEPTED_LAYOUT = LogLayout(prefix="< ERROR: <", song_start=11, track_start=30, name_start=50)


def parse_fixed_width(lines: DataFrame, layout: LogLayout, line_col: str = "line") -> DataFrame:
    """Cut ``song_id``, ``track_id`` and ``name`` out of log lines.

    One row per parsable line; repeated lines give repeated rows.
    """
    text = F.substring_index(F.col(line_col), "\t", 1)
    cut = lines.select(text.alias("_text"))
    parsed = cut.select(
        F.col("_text"),
        F.substring("_text", layout.song_start, layout.id_length).alias("song_id"),
        F.substring("_text", layout.track_start, layout.id_length).alias("track_id"),
        F.substring("_text", layout.name_start, layout.name_length).alias("name"),
    )
    return (parsed
            .where(F.col("_text").startswith(layout.prefix)
                   & is_song_id("song_id") & is_track_id("track_id"))
            .select("song_id", "track_id", "name"))


def parse_mismatch_log(lines: DataFrame) -> DataFrame:
    """Parse the mismatch log (``ERROR: <`` lines)."""
    return parse_fixed_width(lines, MISMATCH_LAYOUT)


def parse_accepted_log(lines: DataFrame) -> DataFrame:
    """Parse the log of hand-accepted mismatches (``< ERROR: <`` lines)."""
    return parse_fixed_width(lines, ACCEPTED_LAYOUT)
