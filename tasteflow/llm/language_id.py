"""Language of a text, told by how well known text of each language compresses it.

Each language has a zstandard dictionary of plain text. A text is compressed
with every dictionary; the one that leaves the fewest bytes names its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasteflow.llm.text import read_corpus, whole_text

#: Texts are compressed in pieces, so that all of a long text meets the dictionary.
PIECE_BYTES = 4096
LEVEL = 12
SAMPLED_LINES = 1000


def fit_languages(labelled: DataFrame, max_rows: int = 500, dictionary_bytes: int = 32_000) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, the most frequent language first.

    Learns from about ``max_rows`` rows of each language, or all if it has
    fewer, chosen by a hash of their text. Lines of these rows fill a dictionary
    up to ``dictionary_bytes``. Rows with a null ``lang`` or text are left out.
    """
    known = labelled.select("lang", "text").dropna()
    counts = {row["lang"]: row["rows"] for row in known.groupBy("lang").agg(F.count("*").alias("rows")).collect()}
    if not counts:
        return {}
    chance = F.create_map(*(F.lit(item) for lang, rows in counts.items() for item in (lang, max_rows / rows)))
    bucket = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    lines = (known.where(bucket < chance[F.col("lang")])
             .select("lang", F.explode(F.split("text", "\n")).alias("line"))
             .select("lang", F.lower(F.left("line", F.lit(dictionary_bytes))).alias("line")).distinct())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("line"), "line")
    chosen = (lines.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLED_LINES)
              .orderBy("place"))
    texts = dict.fromkeys(sorted(counts, key=lambda lang: (-counts[lang], lang)), b"")
    for row in chosen.toLocalIterator():
        text = texts[row["lang"]]
        if len(text) < dictionary_bytes:
            texts[row["lang"]] = (text + row["line"].encode() + b"\n")[:dictionary_bytes]
    return texts


def compressors(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    made = []
    for text in dictionaries.values():
        plain = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        plain.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=plain, write_content_size=False))
    return made


def compressed_sizes(text: str, coders: list[zstandard.ZstdCompressor]) -> list[int]:
    data = text.lower().encode()
    pieces = [data[start:start + PIECE_BYTES] for start in range(0, len(data), PIECE_BYTES)]
    return [sum(len(coder.compress(piece)) for piece in pieces) for coder in coders]


def detect_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """The language of every whole text, by dictionaries as ``fit_languages`` gives them.

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score`` and
    ``accepted``. The score is the share of bytes that the best language saves
    against the next one, from 0 to 1; under ``min_margin`` the guess is not
    accepted. Equal sizes, as very short texts have, go to the more frequent
    language. A null text, one without a letter, and every text when no language
    is known are ``und`` with score 0 and not accepted.
    """
    names = list(dictionaries)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coders = compressors(dictionaries)
        for texts in batches:
            found, scores = [], []
            for text in texts.to_pylist():
                sizes = compressed_sizes(text, coders)
                best, *others = sorted(range(len(names)), key=sizes.__getitem__)
                found.append(names[best])
                scores.append(1 - sizes[best] / sizes[others[0]] if others and sizes[best] else 1.0)
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "score"])

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    readable = whole_text(docs).rlike(r"\p{L}")
    guessed = F.when(readable, guess(whole_text(docs))).otherwise(unknown) if names else unknown
    return docs.select(docs["doc_id"], guessed.alias("guess")).select("doc_id", "guess.*").withColumn(
        "accepted", (F.col("lang_pred") != "und") & (F.col("score") >= min_margin))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its predicted language, learnt from three quarters of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = detect_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
