"""Collocations of each language, mined from a weighted de Bruijn graph of its words.

An edge of the graph is a sequence of the most words a phrase may have; it
leads from the node of its first words to the node of its last words, and
weighs as much as it occurs. Shorter sequences are nodes: a node occurs as often
as the edges that leave it, and once more for each piece of text that ends in
it. Nodes that one edge enters and one edge leaves, each with all of the node's
weight, are compacted into paths: wordings that never vary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasteflow.llm.encoding import balanced
from tasteflow.llm.text import read_corpus, whole_text
from tasteflow.session import materialize

#: Pieces of text end at these characters.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Maps A-Z to lower case, tabs to blanks and ends of pieces to line feeds.
PIECE_BYTES = bytes(10 if code in ENDS else 32 if code == 9 else code + 32 if 65 <= code <= 90 else code
                    for code in range(256))

#: Bytes of text whose phrases are counted together before they are sent on.
RUN_BYTES = 2 << 20
#: Bytes of text for each part that counts are added up in.
PART_BYTES = 8 << 20
COUNTS = "lang string, gram string, n long"
#: Factors that tell the places of words in a sequence apart.
PLACES = np.random.default_rng(3).integers(1 << 62, size=16, dtype=np.uint64) | np.uint64(1)
PARTIAL_COUNTS = "lang string, part long, counts binary"

def split_pieces(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts as numbers from 1, with a 0 after each piece, and the words by number."""
    joined = b"\n".join([*texts, b""]).translate(PIECE_BYTES).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([joined], pa.large_binary()), b" ").flatten().dictionary_encode()
    numbers = words.indices.to_numpy().astype(np.int64) + 1
    end, blank = (pc.index(words.dictionary, word).as_py() + 1 for word in (b"\n", b""))
    numbers = numbers[numbers != blank]
    return np.where(numbers == end, 0, numbers), words.dictionary


def sorted_edges(numbers: np.ndarray, longest: int) -> np.ndarray:
    """A column for each word of a text with the numbers of ``longest`` words from there on, in order.

    Numbers after the end of a piece are 0.
    """
    padded = np.append(numbers, np.zeros(longest, np.int64))
    columns = [padded[:len(numbers)]]
    for place in range(1, longest):
        columns.append(np.where(columns[-1] == 0, 0, padded[place:place + len(numbers)]))
    bits = int(numbers.max(initial=0)).bit_length()
    if bits * longest > 63:
        edges = np.stack(columns)[:, numbers > 0]
        return edges[:, np.lexsort(edges[::-1])]
    packed = columns[0]  # one number for all words of an edge sorts much faster
    for column in columns[1:]:
        packed = packed << bits | column
    packed = np.sort(packed[numbers > 0])
    return np.stack([packed >> bits * place & (1 << bits) - 1 for place in reversed(range(longest))])


def count_run(texts: list[bytes], longest: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Sequences of ``longest`` words, then of one word less, and so on to none, with their counts and hashes.

    Only the longest are counted in the text, each cut short where its piece
    ends. A shorter one is the node that they leave, cut-short ones included.
    The sequence of no words counts all words.
    """
    numbers, words = split_pieces(texts)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))
    edges = sorted_edges(numbers, longest)
    counts = np.ones(edges.shape[1], np.int64)
    if not len(counts):
        return
    for size in range(longest, 0, -1):
        firsts = np.flatnonzero(np.append(True, (edges[:, 1:] != edges[:, :-1]).any(axis=0)))
        edges, counts = edges[:, firsts], np.add.reduceat(counts, firsts)
        whole = edges[-1] > 0
        own = edges[:, whole] - 1
        hashes = sum(word_hashes[column] * place for column, place in zip(own, PLACES))
        blank = pa.scalar(b" ", pa.large_binary())
        yield pc.binary_join_element_wise(*(words.take(pa.array(column)) for column in own), blank), counts[whole], hashes
        edges = edges[:size - 1]
    yield pa.array([b""], pa.large_binary()), counts.sum(keepdims=True), np.zeros(1, np.uint64)


def _count_udf(longest: int, parts: int):
    """Partial counts of a run of texts: for each part that counts are added up in, an Arrow table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                own = batch.filter(pc.equal(batch["lang"], lang))
                for texts in balanced(own["text"].cast(pa.large_binary()).to_pylist(), RUN_BYTES):
                    found = list(count_run(texts, longest))
                    if not found:
                        continue
                    grams, counts, hashes = zip(*found)
                    part = (np.concatenate(hashes) >> np.uint64(32)) % np.uint64(parts)
                    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
                    rows = pa.record_batch({"gram": pa.concat_arrays(grams).take(pa.array(order)),
                                            "n": np.concatenate(counts)[order]})
                    numbers, firsts = np.unique(part[order], return_index=True)
                    slices = [rows.slice(a, b - a) for a, b in zip(firsts, np.append(firsts[1:], len(part)))]
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.repeat(lang, len(numbers)), "part": pa.array(numbers.astype(np.int64)),
                        "counts": pa.array(map(_to_bytes, slices), pa.binary())})
    return count


def _to_bytes(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _add_udf(min_count: int):
    def add(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        counts = pa.concat_tables(pa.ipc.open_stream(one.as_buffer()).read_all() for one in rows["counts"])
        total = counts.group_by("gram").aggregate([("n", "sum")])
        total = total.filter((pc.field("n_sum") >= min_count) | (pc.field("gram") == b""))
        return pa.table({"lang": pa.repeat(key[0], len(total)), "gram": total["gram"].cast(pa.string()),
                         "n": total["n_sum"]})
    return add


def _frequent_sequences(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """Sequences of up to ``longest`` words that occur often enough, as ``lang``, ``gram``, ``n`` and ``size``."""
    texts = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), whole_text(docs).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return materialize(
        texts.mapInArrow(_count_udf(longest, 1 + size // PART_BYTES), PARTIAL_COUNTS)
        .groupBy("lang", "part").applyInArrow(_add_udf(min_count), COUNTS)
        .withColumn("size", F.when(F.col("gram") == "", 0).otherwise(F.size(F.split("gram", " ")))))


def _first(words: Column) -> Column:
    return F.call_function("substring_index", F.col("gram"), F.lit(" "), words)


def _last(words: Column) -> Column:
    return _first(-words)


def _compact_paths(grams: DataFrame, longest: int) -> DataFrame:
    """The path that each edge lies on, as ``lang``, ``gram`` and ``path``, for paths of two edges or more.

    Edges on one path occur in the same pieces of text, so a path is never
    longer than a piece. Each edge points to the one before it; in each round
    it takes over that one's pointer, so that rounds grow with the logarithm of
    the longest path.
    """
    edges = grams.where(F.col("size") == longest)
    nodes = grams.where(F.col("size") == longest - 1).select("lang", F.col("gram").alias("node"), "n")
    enters = edges.select("lang", "n", F.col("gram").alias("first"), _last(F.lit(longest - 1)).alias("node"))
    leaves = edges.select("lang", "n", "gram", _first(F.lit(longest - 1)).alias("node"))
    links = nodes.join(enters, ["lang", "node", "n"]).join(leaves, ["lang", "node", "n"])
    links = materialize(links.select("lang", "gram", "first", F.lit(1).alias("steps")))
    total = None
    while total != (total := links.agg(F.sum("steps")).first()[0]):
        before = links.select("lang", F.col("gram").alias("first"), F.col("first").alias("further"),
                              F.col("steps").alias("more"))
        links = materialize(links.join(before, ["lang", "first"], "left").select(
            "lang", "gram", F.coalesce("further", "first").alias("first"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")))
    words = F.array_sort(F.collect_list(F.struct("steps", _last(F.lit(1)).alias("word"))))
    paths = links.groupBy("lang", "first").agg(
        F.concat_ws(" ", "first", F.transform(words, lambda item: item["word"])).alias("path"))
    starts = links.select("lang", F.col("first").alias("gram"), "first").distinct()
    return links.select("lang", "gram", "first").unionByName(starts).join(paths, ["lang", "first"]).drop("first")


def mine_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10, top: int = 2000,
                 min_share: float = 0.5) -> DataFrame:
    """The word sequences of each language that occur together more often than their parts explain.

    Texts are cut into pieces at punctuation and line ends, and pieces into
    words at blanks and tabs, with A-Z in lower case. Phrases have 2 to
    ``longest`` words and occur at least ``min_count`` times. A phrase that
    occurs ``a`` times scores a² / (l * r) in millionths, rounded down, where
    ``l`` and ``r`` count its two parts at the cut that gives the lowest score.
    A phrase is left out if a longer one makes up ``min_share`` of it.

    Needs the columns ``lang`` and ``text``. Returns the ``top`` phrases of each
    language: ``lang`` (null counts as ``und``), ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language), ``score`` and ``path``, the
    fixed wording that the phrase is always part of, or else the phrase itself.
    Null and empty texts have no words; repeated rows count each time.
    """
    grams = _frequent_sequences(docs, longest, min_count)
    phrases = grams.where("size > 1")
    # The longest share comes from a phrase with one word more, as longer ones are rarer still.
    inside = (phrases.where("size > 2")
              .select("lang", "n", F.explode(F.array(_first(F.col("size") - 1), _last(F.col("size") - 1))).alias("gram"))
              .groupBy("lang", "gram").agg(F.max("n").alias("longer")))
    apart = (phrases.join(inside, ["lang", "gram"], "left")
             .where(F.coalesce("longer", F.lit(0)) < min_share * F.col("n")))

    cuts = apart.select("lang", "gram", F.col("n").cast("decimal(19,0)").alias("a"), "size",
                        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = cuts.select("*", _first(F.col("k")).alias("left"), _last(F.col("size") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(grams.select("lang", F.col("gram").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("1000000 * a * a div (cast(l as decimal(19,0)) * r)")
    lowest = (parts.groupBy("lang", "gram", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", F.col("gram").alias("phrase"), F.col("a").cast("long").alias("a"), "cut.*"))

    # The best of a language are among the best of each of its shares, which are ranked apart first.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for shares in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*shares).orderBy(*order))
        lowest = lowest.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    totals = grams.where("size = 0").select("lang", "n")
    paths = _compact_paths(grams, longest).withColumnRenamed("gram", "phrase")
    return lowest.join(totals, "lang").join(paths, ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("path", "phrase").alias("path"))


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the corpus."""
    return mine_phrases(read_corpus(spark, data_dir))
