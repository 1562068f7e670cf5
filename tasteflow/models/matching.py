"""Whether two catalogues mean the same recording, judged by artist and title."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasteflow.functions.labels import positive_probability
from tasteflow.models.classification import FOLDS, assemble, with_folds
from tasteflow.session import materialize

NOT_LETTERS = re.compile(r"[\W_]+")
SIDES = ["song_artist", "song_title", "track_artist", "track_title"]
FEATURES = ["artist_spelling", "artist_words", "title_spelling", "title_words", "weaker_match", "names_missing"]


def _plain(name: str | None) -> str:
    # Upper case first: some letters have two forms in lower case.
    letters = unicodedata.normalize("NFKD", (name or "").upper().lower())
    return NOT_LETTERS.sub(" ", "".join(c for c in letters if not unicodedata.combining(c))).strip()


@F.pandas_udf(T.StringType())
def plain_letters(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents and with single blanks for all punctuation."""
    return names.map(_plain)


def _same_spelling(a: str, b: str) -> Column:
    """1 for equal names, less for each letter to change, 0 if one is missing."""
    longer = F.greatest(F.length(a), F.length(b), F.lit(1))
    return F.when((F.col(a) == "") | (F.col(b) == ""), 0.0).otherwise(1 - F.levenshtein(a, b) / longer)


def _same_words(a: str, b: str) -> Column:
    """The share of the shorter name's words that the longer one has, so that an added part costs nothing."""
    left, right = (F.array_distinct(F.split(name, " ")) for name in (a, b))
    shared = F.size(F.array_intersect(left, right)) / F.least(F.size(left), F.size(right))
    return F.when((F.col(a) == "") | (F.col(b) == ""), 0.0).otherwise(shared)


def with_name_features(reports: DataFrame) -> DataFrame:
    """``reports`` with a vector of how well the names of song and track agree.

    The weaker match of artist and title counts on its own, as one of them
    alone often agrees by chance.
    """
    plain = reports.withColumns({name: plain_letters(name) for name in SIDES})
    compared = plain.withColumns({
        "artist_spelling": _same_spelling("song_artist", "track_artist"),
        "artist_words": _same_words("song_artist", "track_artist"),
        "title_spelling": _same_spelling("song_title", "track_title"),
        "title_words": _same_words("song_title", "track_title"),
        "names_missing": sum((F.col(name) == "").cast("double") for name in SIDES)})
    artist, title = F.greatest("artist_spelling", "artist_words"), F.greatest("title_spelling", "title_words")
    return assemble(compared.withColumn("weaker_match", F.least(artist, title)), FEATURES)


def judge_reports(reports: DataFrame) -> DataFrame:
    """The probability that song and track of each report are the same recording.

    ``reports`` has report_id, song_id, the four names and ``verdict``: 'same'
    or 'different' where reviewed. Returns report_id, verdict and probability.
    A reviewed report is scored by a model that has seen no report of its song,
    so its score can be compared with its verdict. The probability is null
    where the training reports lack one of the verdicts.
    """
    label = F.when(F.col("verdict") == "same", 1.0).when(F.col("verdict") == "different", 0.0)
    song = F.coalesce("song_id", F.lit(""))
    rows = with_folds(with_name_features(reports).withColumns({"label": label, "song": song}), ["song"])
    rows = materialize(rows.select("report_id", "verdict", "features", "label", "fold"))
    reviewed = rows.where(F.col("label").isNotNull())
    scored = []
    for fold in (*range(FOLDS), None):
        if fold is None:
            train, judged = reviewed, rows.where(F.col("label").isNull())
        else:
            train, judged = reviewed.where(F.col("fold") != fold), reviewed.where(F.col("fold") == fold)
        if train.select("label").distinct().count() == 2:
            model = LogisticRegression(regParam=0.01).fit(train)
            judged = model.transform(judged).withColumn("p", positive_probability("probability"))
        else:
            judged = judged.withColumn("p", F.lit(None).cast("double"))
        scored.append(judged.select("report_id", "verdict", F.col("p").alias("probability")))
    return reduce(DataFrame.unionByName, scored)
