"""Token sequences of fixed length, packed from documents by best-fit decreasing.

Documents longer than a sequence are split into consecutive segments without
loss. Segments are placed from the longest to the shortest, each into the open
sequence with the least room that still holds it; a segment tree over the
amounts of room finds that sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tasteflow.llm.encoding import encode_plain, load_ranks, tokenizer_path
from tasteflow.llm.text import read_corpus, whole_text

PACKED = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())), ("cu_seqlens", pa.list_(pa.int32())),
    ("n_tokens", pa.int32()), ("ids", pa.binary()), ("positions", pa.binary()),
])
PACKED_DDL = ("doc_ids array<long>, starts array<int>, cu_seqlens array<int>, n_tokens int, "
              "ids binary, positions binary")

#: Sequences sent to Spark at a time.
ROWS = 512

#: A document's number in its batch, and a range of its tokens.
Segment = tuple[int, int, int]


class RoomTree:
    """Open sequences by their room: a segment tree over the amounts 0 to ``most``."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove a sequence with the smallest room of at least ``least``; give its room and number."""
        node = self.leaves + least
        while not self.counts[node]:
            while node & 1:  # a right child, or the root: go up until there is a right neighbour
                node >>= 1
                if not node:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.sequences[room].pop()


def pack(lengths: list[int], size: int) -> list[list[Segment]]:
    """Pack documents of these token counts into sequences of ``size`` tokens."""
    segments = [(doc, start, min(start + size, length))
                for doc, length in enumerate(lengths) for start in range(0, length, size)]
    segments.sort(key=lambda segment: segment[1] - segment[2])
    tree, packed = RoomTree(size), []
    for segment in segments:
        length = segment[2] - segment[1]
        room, sequence = tree.take(length) or (size, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(segment)
        if room > length:
            tree.add(room - length, sequence)
    return packed


def pack_documents(docs: DataFrame, ranks: str, size: int = 2048, padding: int = 50256) -> DataFrame:
    """Encode whole texts with a rank file and pack them into rows of ``size`` token ids.

    Special strings in a text are ordinary text.
    Documents that Spark hands over in one Arrow batch are packed together.
    Returns one row per sequence: ``doc_ids`` and ``starts`` (per segment, its
    document and its first token there), ``cu_seqlens`` (where segments begin,
    and the end of the last), ``n_tokens``, and two rows of a matrix as
    little-endian 32-bit integers: ``ids``, filled up with ``padding``, and
    ``positions``, which restart at 0 with each segment and in the padding.

    Null and empty texts have no tokens and so no segment. Repeated rows are
    packed as often as they occur.
    """
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_ranks(ranks)
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            tokens = [np.array(encode_plain(encoding, text), "<i4") for text in batch["text"].to_pylist()]
            packed = pack([len(ids) for ids in tokens], size)
            for first in range(0, len(packed), ROWS):
                rows = []
                for segments in packed[first:first + ROWS]:
                    bounds = np.cumsum([0] + [end - start for _, start, end in segments])
                    gap = size - bounds[-1]
                    parts = [tokens[doc][start:end] for doc, start, end in segments]
                    resets = np.repeat(bounds, np.diff(np.append(bounds, size)))
                    rows.append({
                        "doc_ids": [doc_ids[doc] for doc, _, _ in segments],
                        "starts": [start for _, start, _ in segments],
                        "cu_seqlens": bounds.tolist(), "n_tokens": int(bounds[-1]),
                        "ids": np.concatenate([*parts, np.full(gap, padding)]).astype("<i4").tobytes(),
                        "positions": (np.arange(size) - resets).astype("<i4").tobytes()})
                yield pa.RecordBatch.from_pylist(rows, PACKED)

    return docs.select(docs["doc_id"].cast("long"), whole_text(docs).alias("text")).mapInArrow(
        pack_batches, PACKED_DDL)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as packed sequences of 2,048 tokens."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_path("byte_bpe_50k.tiktoken"))
