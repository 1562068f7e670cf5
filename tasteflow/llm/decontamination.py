"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

Every window of consecutive benchmark words is a pattern. A table of word
pairs says how far the search may jump; the pair that ends a window selects a
bucket of patterns, and comparing the words confirms an occurrence.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.text import read_corpus, split_words, whole_text, with_rows_as_ids
from tasteflow.session import materialize

FOUND = "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>"
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])


class WindowSearch:
    """Search for patterns that all have the same number of words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.longest_jump = length - self.block + 1
        self.jumps: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set[str | None]]] = defaultdict(lambda: defaultdict(set))

    def add(self, pattern: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            pair = pattern[end - self.block:end]
            self.jumps[pair] = min(self.jumps.get(pair, self.longest_jump), self.length - end)
        self.buckets[pattern[-self.block:]][pattern].add(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str | None]]]:
        """Start and items of every occurrence, from left to right."""
        jumps, longest, length, block = self.jumps, self.longest_jump, self.length, self.block
        end, n = length, len(words)
        while end <= n:
            pair = tuple(words[end - block:end])
            jump = jumps.get(pair, longest)
            if jump:
                end += jump
                continue
            items = self.buckets[pair].get(tuple(words[end - length:end]))
            if items is not None:
                yield end - length, items
            end += 1


def build_searches(items: list[tuple[str | None, str]], window: int) -> list[WindowSearch]:
    """One search for each window length; an item shorter than ``window`` is one window."""
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        words = split_words(text.encode())
        length = min(window, len(words))
        if length:
            search = searches.setdefault(length, WindowSearch(length))
            for start in range(len(words) - length + 1):
                search.add(tuple(words[start:start + length]), item)
    return list(searches.values())


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def search_words(words: list[bytes], searches: list[WindowSearch], before: dict) -> dict:
    """Add what ``searches`` find in ``words`` to the spans and items found before."""
    spans = [(span["start"], span["end"]) for span in before["spans"]]
    items = set(before["items"])
    for search in searches:
        for start, found in search.occurrences(words):
            spans.append((start, start + search.length))
            items |= found
    return {"n_words": len(words), "items": sorted(items - {None}),
            "spans": [{"start": start, "end": end} for start, end in merge_spans(spans)]}


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of about ``block_bytes`` of text, one block at a time on the driver."""
    items = benchmark.where(benchmark["text"].isNotNull()).select(
        benchmark["item_id"].cast("string").alias("item"), benchmark["text"].alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        yield [(row["item"], row["words"]) for row in rows]


def _search_udf(items: Broadcast, window: int) -> Callable:
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searches = build_searches(items.value, window)
        nothing = {"spans": [], "items": []}
        for texts, before in batches:
            rows = [search_words(split_words(text), searches, known or nothing)
                    for text, known in zip(texts.cast(pa.binary()).to_pylist(), before.to_pylist())]
            yield pa.array(rows, FOUND_ARROW)

    return F.arrow_udf(search, FOUND)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                            block_bytes: int = 16 << 20) -> DataFrame:
    """Find the windows of benchmark texts in every document.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z in lower case. A window is ``window`` consecutive words of an item, or
    all words of a shorter item.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence), ``spans`` (those words as half-open ranges),
    ``items`` (ids of items with an occurring window, sorted as strings) and
    ``contaminated`` (at least a twentieth of the words are hit). Null texts have
    no words; an item without an id marks words but is not listed. A benchmark
    of more than ``block_bytes`` is searched in several passes, so its size is
    bounded neither by the driver's memory nor by an executor's.
    """
    spark = docs.sparkSession
    found = docs.select(docs["doc_id"], whole_text(docs).alias("text"), F.lit(None).cast(FOUND).alias("found"))
    for number, items in enumerate(benchmark_blocks(benchmark, block_bytes)):
        found = materialize(found) if number else found
        search = _search_udf(spark.sparkContext.broadcast(items), window)
        found = found.withColumn("found", search("text", "found"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return (found.select("doc_id", "found.*").withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``find_benchmark_passages`` doesn't find contaminated."""
    clean = find_benchmark_passages(with_rows_as_ids(docs), benchmark).where(~F.col("contaminated"))
    return clean.select("doc_id.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words that repeat benchmark passages, the items they come from, and the verdict."""
    found = find_benchmark_passages(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
