"""Identifier formats of the music catalog.

Users are 40 lower-case hexadecimal characters; songs are ``SO`` and tracks
``TR`` followed by 16 characters of ``0-9`` or ``A-Z``.  Checks compare the
stored strings exactly, so case and blanks matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-string patterns of the three id kinds.
USER_ID_PATTERN = r"^[0-9a-f]{40}\z"
SONG_ID_PATTERN = r"^SO[0-9A-Z]{16}\z"
TRACK_ID_PATTERN = r"^TR[0-9A-Z]{16}\z"
QUOTED_TRACK_ID_PATTERN = r"^'TR[0-9A-Z]{16}'\z"


def _matches(col: Column | str, pattern: str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col.rlike(pattern), F.lit(False))


def is_user_id(col: Column | str) -> Column:
    """True when the value is a well-formed user id (never null)."""
    return _matches(col, USER_ID_PATTERN)


def is_song_id(col: Column | str) -> Column:
    """True when the value is a well-formed song id (never null)."""
    return _matches(col, SONG_ID_PATTERN)


def is_track_id(col: Column | str) -> Column:
    """True when the value is a well-formed track id (never null)."""
    return _matches(col, TRACK_ID_PATTERN)


def is_quoted_track_id(col: Column | str) -> Column:
    """True when the value is a track id wrapped in single quotes."""
    return _matches(col, QUOTED_TRACK_ID_PATTERN)


def unquote(col: Column | str) -> Column:
    """Drop the first and last character (the quotes around a feature table's track id)."""
    col = F.col(col) if isinstance(col, str) else col
    return col.substr(F.lit(2), F.length(col) - 2)
