import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tasteflow.llm import phrases

SCHEMA = "doc_id long, text string, lang string, gram long"
#: Made-up texts: repeated wordings, pieces of one and two words, odd blanks, non-ASCII words.
TEXTS = [("the quick brown fox jumps. The quick\tbrown  fox sleeps, a b a b a b a b", "en")] * 12 + [
    ("le chat noir; le chat\nle chat noir dort!", "fr")] * 11 + [
    ("  ", "en"), ("", "fr"), (None, None), ("Été Été eté", None)] + [("x y", None)] * 10


def expected(rows, longest, least=10):
    """Counts of all sequences in plain Python, scored as the docstring says."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(zip(*(words[i:] for i in range(size))))
    found = set()
    for lang, own in counts.items():
        frequent = {gram: a for gram, a in own.items() if a >= least}
        for gram, a in frequent.items():
            inside = [n for other, n in frequent.items() if len(other) > len(gram)
                      and any(other[i:i + len(gram)] == gram for i in range(len(other)))]
            if len(gram) > 1 and not any(2 * n >= a for n in inside):
                score, k = min((1_000_000 * a * a // (own[gram[:k]] * own[gram[k:]]), k) for k in range(1, len(gram)))
                found.add((lang, " ".join(gram), a, own[gram[:k]], own[gram[k:]], totals[lang], score))
    return found


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_a_plain_count(spark, longest):
    docs = spark.createDataFrame([(i, text, lang, 0) for i, (text, lang) in enumerate(TEXTS)], SCHEMA)
    rows = phrases.mine_phrases(docs, longest).collect()
    assert {(r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in rows} == expected(TEXTS, longest)
    for lang in {r.lang for r in rows}:
        own = sorted((r for r in rows if r.lang == lang), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r.score, -r.a, r.phrase.encode()))


def test_fixed_wordings_are_compacted(spark):
    docs = spark.createDataFrame([(0, "one two three four five six", "en", 0)] * 10, SCHEMA)
    rows = phrases.mine_phrases(docs).collect()
    assert {r.phrase for r in rows} == {"one two three", "two three four", "three four five", "four five six"}
    assert {r.path for r in rows} == {"one two three four five six"}


def test_no_documents_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_edges_are_sorted_alike_with_and_without_packing():
    small = np.array([1, 2, 3, 0, 2, 1, 2, 3, 0, 3, 0])
    large = np.where(small > 0, small + (1 << 30), 0)
    packed, unpacked = phrases.sorted_edges(small, 3), phrases.sorted_edges(large, 3)
    assert (np.where(packed > 0, packed + (1 << 30), 0) == unpacked).all()
