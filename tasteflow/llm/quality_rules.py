"""Line-first cleaning: judge every line, then every document by what is left.

Lines that read like navigation, boilerplate or symbol noise are removed; a
document that loses too much of its text, or that is too short or too
repetitive to begin with, is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.text import read_corpus, whole_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept cookies"
    r"|enable javascript|click here|sign up|log in|subscribe to|share this|read more", re.IGNORECASE)
SENTENCE_END = tuple(".!?…:;\"')]}»”’")

FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEANED = "struct<text:string,lost_chars:long," + ",".join(f"{name}:long" for name in FIGURES) + ">"


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def line_passes(line: str, words: list[str]) -> bool:
    """Whether a line reads like text. Lines without words pass, as they hold nothing to lose.

    Navigation: at least a quarter of the words are separators. Noise: at least
    half of the words carry a symbol, or shout with doubled exclamation marks.
    Boilerplate: a stock phrase on a line of under 20 words. Punctuation: a line
    of 30 words or more without a sentence end in it is a list of terms.
    """
    if not words:
        return True
    n = len(words)
    if 4 * sum(word in ("|", ">", "<", "»", "•", "/") for word in words) >= n > 1:
        return False
    if 2 * sum(word.endswith("!!") or SYMBOL.search(word) is not None for word in words) >= n > 1:
        return False
    if n < 20 and BOILERPLATE.search(line):
        return False
    return n < 30 or any(word.endswith(SENTENCE_END) for word in words)


def clean_text(text: str) -> tuple:
    """The lines that pass, the word characters lost with the others, and the figures of ``FIGURES``."""
    all_words: list[str] = []
    kept: list[str] = []
    seen: set[str] = set()
    repeated_lines = lost = 0
    for line in text.split("\n"):
        words = WORD.findall(line)
        all_words += words
        if words:
            repeated_lines += line in seen
            seen.add(line)
        if line_passes(line, words):
            kept.append(line)
        else:
            lost += sum(map(len, words))
    return ("\n".join(kept), lost, len(all_words), sum(map(len, all_words)), len(SYMBOL.findall(text)),
            repeated_lines, repeated_words(all_words))


def clean_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    names = ["text", "lost_chars", *FIGURES]
    types = [pa.string()] + [pa.int64()] * (len(names) - 1)
    for texts in batches:
        rows = [clean_text(text) for text in texts.to_pylist()]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.StructArray.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, types)], names)


def clean_by_lines(docs: DataFrame, min_words: int = 50, max_repeat_share: float = 0.5,
                   max_lost_share: float = 0.5) -> DataFrame:
    """Remove failing lines and judge each document by what it loses.

    Returns one row per input row: ``doc_id``, ``text`` (the lines that pass),
    the figures of the whole text, ``lost_chars``, ``base_failed`` (under
    ``min_words`` words, or more than ``max_repeat_share`` of them in repeated
    three-word windows) and ``kept`` (neither that nor more than
    ``max_lost_share`` of the word characters lost). A null text counts as
    empty and fails. Repeated rows are judged one by one.
    """
    clean = F.arrow_udf(clean_batches, CLEANED)
    judged = docs.select(docs["doc_id"], clean(whole_text(docs)).alias("clean")).select("doc_id", "clean.*")
    base_failed = ((F.col("n_words") < min_words)
                   | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words")))
    lost_much = F.col("lost_chars") > max_lost_share * F.col("word_chars")
    return judged.withColumns({"base_failed": base_failed, "kept": ~base_failed & ~lost_much})


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the figures of its text and whether the rules keep it."""
    return clean_by_lines(read_corpus(spark, data_dir)).select(
        "doc_id", *FIGURES, "base_failed", "kept", "lost_chars")
