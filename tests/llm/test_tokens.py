import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tasteflow.llm.bpe import LongPieceEncoder, encode_and_decode
from tasteflow.llm.encoding import LONG_BLANKS, encode_plain, load_ranks, tokenizer_path
from tasteflow.llm.packing import pack, pack_documents
from tasteflow.llm.token_counts import count_tokens
from tests.llm.conftest import ODD_TEXTS

#: Made-up texts with white space, special strings and letters in unusual places.
TEXTS = ODD_TEXTS + [
    " lead", "trail ", "a \n b\n\n  c", "don't  stop<|endoftext|> now <|startoftext|>x", " wide　space \x1c!",
    "ΟΔΥΣΣΕΥΣ İstanbul ŉ", "a" * 9000 + "<|endoftext|>" + "!?" * 9000, "été " * 50]


def test_counts_equal_the_library(make_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = count_tokens(make_docs(TEXTS), path).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [
        len(library.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]
    assert [row.n_bytes for row in rows] == [len((text or "").encode()) for text in TEXTS]
    assert count_tokens(make_docs([]), path).count() == 0


def test_round_trip_equals_the_library(make_docs):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = encode_and_decode(make_docs(TEXTS), path).orderBy("doc_id").collect()
    for text, row in zip(TEXTS, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("alphabet", ["ab", "the", "aeinorst", "é漢a!", "!?."])
def test_tree_of_short_leaves_equals_the_library(alphabet):
    path, draw = tokenizer_path("word_bpe_49k.json"), random.Random(1)
    library, trees = Tokenizer.from_file(path), LongPieceEncoder(path, leaf=5)
    for _ in range(150):
        text = "".join(draw.choices(alphabet, k=draw.randint(0, 70)))
        assert trees.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_packing_is_best_fit_decreasing():
    draw = random.Random(2)
    for _ in range(200):
        size, lengths = draw.choice([1, 5, 16, 37]), [draw.randint(0, 90) for _ in range(draw.randint(0, 40))]
        packed = pack(lengths, size)
        segments = [(doc, at, min(at + size, n)) for doc, n in enumerate(lengths) for at in range(0, n, size)]
        assert sorted(segment for row in packed for segment in row) == segments
        rooms = []
        for length in sorted((end - start for _, start, end in segments), reverse=True):
            best = min((room for room in rooms if room >= length), default=None)
            if best is not None:
                rooms.remove(best)
            rooms.append((size if best is None else best) - length)
        assert sorted(size - sum(end - start for _, start, end in row) for row in packed) == sorted(rooms)


def test_packed_rows_hold_every_token(make_docs, odd_docs):
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    found = {}
    for row in pack_documents(make_docs(TEXTS), ranks, size=64).collect():
        ids, positions = np.frombuffer(row.ids, "<i4"), np.frombuffer(row.positions, "<i4")
        bounds = row.cu_seqlens
        assert len(ids) == 64 and bounds[-1] == row.n_tokens and set(ids[row.n_tokens:]) <= {50256}
        for doc, at, start, end in zip(row.doc_ids, row.starts, bounds, bounds[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
            found[doc, at] = ids[start:end].tolist()
    for doc, text in enumerate(TEXTS):
        own = [token for (owner, _), ids in sorted(found.items()) if owner == doc for token in ids]
        assert load_ranks(ranks).decode(own) == (text or "")
    assert pack_documents(odd_docs.limit(0), ranks).count() == 0


def test_long_runs_of_white_space_are_encoded_whole(monkeypatch):
    encoding = load_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    assert len(encode_plain(encoding, "a" + " " * 1_000_000 + "b" + "\n" * 1_000_000)) > 1
    monkeypatch.setattr("tasteflow.llm.encoding.LONG_BLANKS", re.compile(LONG_BLANKS.pattern.replace("10000", "2")))
    for text in ["a    b", "  \n\n\nx", "a \t\n  ", "   !", "x　　　y", "\x1c\x1c\x1c a", "  \x85  7"]:
        assert encode_plain(encoding, text) == encoding.encode_ordinary(text)
