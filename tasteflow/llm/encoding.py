"""Token ids of whole texts, with each distinct piece of text encoded once.

Tokenizers that split at white space encode a text as its pieces: a cut
between a character and the blank after it changes no token. Texts are cut
there, and the ids of pieces seen before come from a table of bounded size.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: White space before a blank, where a cut is not safe without a closer look.
BLANK_RUN = re.compile(r"\s |\x00")
SAFE_CUT = re.compile(r"(?<=\S)(?= )")

#: Memory for known pieces and their ids, and what each takes besides its characters and ids.
KNOWN_BYTES, PIECE_BYTES = 64 << 20, 150
BATCH_BYTES = 1 << 20


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the cores are busy with other tasks
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cut_before_blanks(text: str) -> list[str]:
    """Cut a text before each blank that follows another character; the pieces joined are the text."""
    if BLANK_RUN.search(text):
        return SAFE_CUT.split(text)
    return text.replace(" ", "\x00 ").split("\x00")


def balanced(texts: list[str], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Runs of texts with about ``most`` characters each; a longer text is a run of its own."""
    batch: list[str] = []
    size = 0
    for text in texts:
        if batch and size + len(text) > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


class PieceEncoder:
    """Ids of texts as little-endian 32-bit integers.

    ``encode`` gives the ids of a list of pieces. About ``KNOWN_BYTES`` of pieces
    and those of the current batch are held.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], cut: Callable[[str], list[str]]):
        self.encode = encode
        self.cut = cut
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _pieces(self, texts: list[str]) -> list[list[str]]:
        pieces = [self.cut(text) for text in texts]
        distinct = set().union(*pieces)
        if self.held > KNOWN_BYTES:
            self.known, self.held = {}, 0
        for batch in balanced([piece for piece in distinct if piece not in self.known]):
            ids = self.encode(batch)
            self.known.update(zip(batch, ids))
            self.held += PIECE_BYTES * len(batch) + sum(map(len, batch)) + sum(map(len, ids))
        return pieces

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        return [sum(map(len, map(self.known.__getitem__, pieces))) // 4
                for batch in balanced(texts) for pieces in self._pieces(batch)]

    def ids(self, texts: list[str]) -> list[bytes]:
        return [b"".join(map(self.known.__getitem__, pieces))
                for batch in balanced(texts) for pieces in self._pieces(batch)]


@cache
def byte_level_encoder(path: str) -> PieceEncoder:
    """Encoder for byte-level tokenizers, which keep white space and put a blank before its word."""
    tokenizer = load_tokenizer(path)

    def encode(pieces: list[str]) -> list[bytes]:
        return [np.array(piece.ids, "<i4").tobytes()
                for piece in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceEncoder(encode, cut_before_blanks)


#: How byte-level tokenizers of this family split text before merging bytes.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


#: White space as the pattern reads it, in runs too long for the library's pattern search.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def encode_plain(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text without special tokens.

    A run of white space is one piece for the pattern, apart from its last
    character if text follows. Long runs are cut out here and encoded whole.
    """
    ids: list[int] = []
    start = 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[start:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])


@cache
def load_ranks(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, without special tokens; about twice as fast as the other library."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
