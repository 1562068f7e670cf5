"""Byte-pair encoding and decoding, with tree concatenation for long unsplit text.

Byte-pair encoding treats a run of letters as one word, however long. Such a
run is cut into leaves that are encoded in parallel and joined in pairs, as a
tree. At each join a window of tokens around the cut is encoded again, and
grows until its outer tokens equal those of both sides. A sequence of tokens
is the encoding of its text exactly if each pair of neighbours encodes to
itself, so what lies outside an agreeing window is final.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasteflow.llm.encoding import PieceEncoder, load_tokenizer, tokenizer_path
from tasteflow.llm.text import read_corpus, whole_text

#: Characters of a leaf; only runs of more than two leaves are treated as trees.
LEAF = 4096

#: A token's id and the characters of the run that it covers.
Token = tuple[int, int, int]

ENCODED_ARROW = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def _word_tokenizer(path: str, whole_words: bool) -> Tokenizer:
    """The merges alone: texts are single words, which end with the text only if ``whole_words``."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    spec |= {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": [],
             "truncation": None, "padding": None}
    if not whole_words:
        spec["model"]["end_of_word_suffix"] = None
    return Tokenizer.from_str(json.dumps(spec))


class TreeEncoder:
    """Encodes one long word at a time."""

    def __init__(self, path: str, leaf: int = LEAF):
        self.leaf = leaf
        self.ending = _word_tokenizer(path, whole_words=True)
        self.inner = _word_tokenizer(path, whole_words=False)

    def _tokens(self, word: str, start: int, end: int) -> list[Token]:
        tokenizer = self.ending if end == len(word) else self.inner
        [found] = tokenizer.encode_batch([word[start:end]], add_special_tokens=False)
        return [(token, start + a, start + b) for token, (a, b) in zip(found.ids, found.offsets)]

    def join(self, word: str, left: list[Token], right: list[Token]) -> list[Token]:
        """The tokens of two neighbouring stretches together."""
        width = 2
        while True:
            head, tail = max(0, len(left) - width), min(len(right), width)
            window = self._tokens(word, left[head][1], right[tail - 1][2])
            if ((head == 0 or window[0] == left[head])
                    and (tail == len(right) or window[-1] == right[tail - 1])):
                return left[:head] + window + right[tail:]
            width *= 2

    def encode(self, word: str) -> list[int]:
        cuts = [*range(0, len(word), self.leaf), len(word)]
        with ThreadPoolExecutor(4) as pool:
            parts = list(pool.map(lambda span: self._tokens(word, *span), zip(cuts, cuts[1:])))
            while len(parts) > 1:
                pairs = zip_longest(parts[::2], parts[1::2])
                parts = list(pool.map(lambda pair: self.join(word, *pair) if pair[1] else pair[0], pairs))
        return [token for token, _, _ in chain.from_iterable(parts)]


class LongPieceEncoder:
    """Encodes text without blanks as the library does, long words as trees."""

    def __init__(self, path: str, leaf: int = LEAF):
        self.tokenizer = load_tokenizer(path)
        self.trees = TreeEncoder(path, leaf)
        self.special = {token.content: key for key, token in self.tokenizer.get_added_tokens_decoder().items()}

    def _segments(self, text: str) -> Iterator[str]:
        """The text cut around special strings, found from left to right."""
        start = 0
        while found := [(at, name) for name in self.special if (at := text.find(name, start)) >= 0]:
            at, name = min(found)
            yield from (text[start:at], name)
            start = at + len(name)
        yield text[start:]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for segment in self._segments(text):
            if segment in self.special:
                ids.append(self.special[segment])
                continue
            if self.tokenizer.normalizer:
                segment = self.tokenizer.normalizer.normalize_str(segment)
            for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(segment):
                ids += self.trees.encode(word)
        return ids


@cache
def blank_dropping_encoder(path: str) -> PieceEncoder:
    """Encoder for tokenizers that drop white space, so that a text is its words."""
    tokenizer, long_pieces = load_tokenizer(path), LongPieceEncoder(path)

    def encode(pieces: list[str]) -> list[bytes]:
        short = [piece for piece in pieces if len(piece) <= 2 * LEAF]
        ids = {piece: found.ids for piece, found in
               zip(short, tokenizer.encode_batch_fast(short, add_special_tokens=False))}
        return [np.array(ids[piece] if piece in ids else long_pieces.encode(piece), "<i4").tobytes()
                for piece in pieces]

    return PieceEncoder(encode, lambda text: text.split(" "))


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text with a word-level BPE file and decode the ids again.

    The tokenizer must drop white space. Returns one row per input row:
    ``doc_id``, ``ids`` (array of int) and ``decoded``. A null or empty text has
    no ids and decodes to an empty text. The file must exist on every executor.
    """
    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = blank_dropping_encoder(tokenizer), load_tokenizer(tokenizer)
        for texts in batches:
            ids = encoder.ids(texts.to_pylist())
            decoded = [decoder.decode(np.frombuffer(one, "<i4").tolist(), skip_special_tokens=False)
                       for one in ids]
            ends = np.cumsum([0] + [len(one) // 4 for one in ids], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], fields=list(ENCODED_ARROW))

    return docs.select(docs["doc_id"], encode(whole_text(docs)).alias("encoded")).select("doc_id", "encoded.*")


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens and digests of the ids and of the decoded text."""
    encoded = encode_and_decode(read_corpus(spark, data_dir), tokenizer_path("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
