"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learnt from all vectors in rounds of assigning parts to entries
and moving entries to the mean of their parts. The nearest entry is found by
equal-average search: entries are sorted by the sum of their components, and
those near a part's own sum are tried first. As the squared gap between two
sums over the dimension never exceeds the squared distance, the search ends
where it passes the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.text import read_corpus
from tasteflow.session import materialize

#: Components are multiplied by this and rounded down, as whole numbers add up exactly.
SCALE = 1024
#: Entries with neighbouring sums that are tried together.
BLOCK = 16


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the lowest index of its nearest entries, and the squared distance.

    Both hold whole numbers. Parts whose sums fall into the same block of
    entries move outward from there together, one block at a time on each side.
    """
    dimension = parts.shape[1]
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Floating-point numbers are exact, and fast to multiply, as long as all results have 53 bits.
    kind = np.float64 if 2 * largest * dimension < 1 << 26 else object
    parts, entries = parts.astype(kind), entries.astype(kind)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, squares = entries.sum(axis=1)[order], (entries * entries).sum(axis=1)
    own, own_squares = parts.sum(axis=1), (parts * parts).sum(axis=1)
    best, chosen = np.full(len(parts), np.inf, kind), np.full(len(parts), len(entries))
    homes = np.minimum(np.searchsorted(sums, own), len(entries) - 1) // BLOCK
    n_blocks = -(-len(entries) // BLOCK)

    def visit(rows: np.ndarray, block: int) -> None:
        tried = order[block * BLOCK:(block + 1) * BLOCK]
        distances = own_squares[rows, None] + squares[tried] - 2 * (parts[rows] @ entries[tried].T)
        least = distances.min(axis=1)
        index = np.where(distances == least[:, None], tried, len(entries)).min(axis=1)
        better = (least < best[rows]) | ((least == best[rows]) & (index < chosen[rows]))
        best[rows[better]], chosen[rows[better]] = least[better], index[better]

    for home in np.unique(homes):
        rows = np.flatnonzero(homes == home)
        visit(rows, home)
        going = {1: rows, -1: rows}
        for away in range(1, n_blocks):
            for side, rows in going.items():
                block = home + side * away
                if not len(rows) or not 0 <= block < n_blocks:
                    continue
                gap = sums[block * BLOCK if side > 0 else (block + 1) * BLOCK - 1] - own[rows]
                going[side] = rows = rows[gap * gap <= dimension * best[rows]]
                if len(rows):
                    visit(rows, block)
    return chosen, best.astype(np.int64)


def to_whole_numbers(vectors: pa.Array, n_parts: int) -> np.ndarray:
    """The vectors as an array by part, vector and component."""
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    return flat.reshape(len(vectors), n_parts, -1).swapaxes(0, 1)


def _sum_udf(codebooks: np.ndarray):
    """For each entry of each part, how many parts of a partition are nearest to it, and their sums."""
    n_parts, n_entries, dimension = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts * n_entries, 1 + dimension), np.int64)
        for batch in batches:
            for number, parts in enumerate(to_whole_numbers(batch["vector"], n_parts)):
                slots = number * n_entries + nearest_entries(parts, codebooks[number])[0]
                order = np.argsort(slots, kind="stable")
                found, firsts = np.unique(slots[order], return_index=True)
                if len(found):
                    rows = np.column_stack([np.ones(len(parts), np.int64), parts])[order]
                    totals[found] += np.add.reduceat(rows, firsts)
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_pydict({"slot": pa.array(used), "totals": pa.array(totals[used].tolist(),
                                                                                    pa.list_(pa.int64()))})
    return add_up


def fit_codebooks(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks by part, entry and component, learnt from the columns ``vec_id`` and ``vector``.

    They start as the vectors with the smallest ids. Each round reads all
    vectors and sends one sum for each entry and partition. Entries that no
    part is nearest to stay as they are.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(n_entries).select("vector").toArrow()
    if not len(first):
        return np.zeros((n_parts, 0, 0), np.int64)
    codebooks = to_whole_numbers(first["vector"].combine_chunks(), n_parts)
    dimension = codebooks.shape[2]
    for _ in range(rounds):
        partial = vectors.select("vector").mapInArrow(_sum_udf(codebooks), "slot long, totals array<long>")
        rows = partial.groupBy("slot").agg(
            *(F.sum(F.get("totals", F.lit(i))).alias(str(i)) for i in range(1 + dimension))).toArrow()
        slot, count, *sums = (rows[i].to_numpy() for i in range(2 + dimension))
        codebooks = codebooks.copy()
        codebooks.reshape(-1, dimension)[slot] = np.column_stack(sums) // count[:, None]
    return codebooks


def compress_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, two hex digits for each part, and ``error``, the squared distance in all."""
    n_parts = len(codebooks)

    @F.arrow_udf("struct<code:string,error:long>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [nearest_entries(*pair) for pair in zip(to_whole_numbers(batch, n_parts), codebooks)]
            digits = np.column_stack([index for index, _ in found]).astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * n_parts] for i in range(0, len(digits), 2 * n_parts)]
            yield pa.StructArray.from_arrays([pa.array(codes, pa.string()), sum(error for _, error in found)],
                                             ["code", "error"])

    return vectors.withColumn("coded", encode("vector")).select("*", "coded.*").drop("coded")


def usable_vectors(vectors: DataFrame, n_parts: int = 4) -> DataFrame:
    """The rows whose ``vector`` has finite components only.

    A vector must have as many components as the longest, and that number must
    be a multiple of ``n_parts``; other rows are left out, too.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(finite)
    length = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    return kept.where((F.size("vector") == length) & F.lit(length > 0 and length % n_parts == 0))


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the errors of all rows with the same ``label``; nulls are one label."""
    coded = materialize(coded)
    totals = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(totals, coded["label"].eqNullSafe(totals["of"])).drop("of")


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its code of four bytes and error, the error of its label, and a digest of the codebooks."""
    table = read_corpus(spark, data_dir, "embeddings")
    vectors = usable_vectors(table.select("vec_id", F.col("embedding").alias("vector"), "label"))
    codebooks = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = with_label_errors(compress_vectors(vectors, codebooks).select("vec_id", "label", "code", "error"))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
