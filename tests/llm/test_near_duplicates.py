import random

import numpy as np
from pyspark.sql import functions as F

from tasteflow.llm import near_duplicates
from tasteflow.operators.components import connected_components
from tasteflow.llm.near_duplicates import find_near_duplicates, keep_one_of_each


def _classes(docs):
    return {row.doc_id: row.class_id for row in find_near_duplicates(docs).collect()}


def test_components_match_a_plain_search(spark):
    draw = random.Random(4)
    links = [(draw.randint(0, 120), draw.randint(0, 120)) for _ in range(90)] + [(500, i) for i in range(300, 340)]
    links += [(i, i + 1) for i in range(1000, 1040)]
    label = {node: node for link in links for node in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {node: low for node, low in label.items() if any(a != b for a, b in links if node in (a, b))}


def test_groups_match_all_pairs(make_docs):
    """Copies with a few words changed, against the similarity of all pairs."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for size in (1, 2, 40):
        base = draw.choices(words, k=300)
        for copy in range(size):
            texts.append(" ".join(draw.choice(words) if copy and draw.random() < 0.01 else word for word in base))
    texts += [" ".join(draw.choices(words, k=300)) for _ in range(20)] + [texts[5]]
    sets = [{tuple(text.split()[i:i + 5]) for i in range(296)} for text in texts]
    label = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if len(a & b) >= 0.8 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    assert _classes(make_docs(texts)) == dict(enumerate(label))


def test_every_pair_of_a_crowded_band_counts(make_docs, monkeypatch):
    """Thirty pairs of copies that all share one band."""
    one_band = F.struct(F.array(F.lit(1).cast("long")).alias("bands"), F.array([F.lit(0).cast("long")] * near_duplicates.SAMPLE_BITS).alias("bits"))
    monkeypatch.setattr(near_duplicates, "_sketch_udf", lambda idf: lambda text: one_band)
    texts = [" ".join(f"w{i // 2}n{n}" for n in range(60)) + f" end{i}" for i in range(60)]
    assert _classes(make_docs(texts)) == {i: i - i % 2 for i in range(60)}


def test_samples_of_very_long_texts_agree_as_often_as_their_shingles():
    hashes = np.random.default_rng(9).integers(1 << 48, size=500_000, dtype=np.uint64)
    texts = [np.sort(part) for part in (hashes[:200_000], hashes[20_000:220_000], hashes[300_000:])]
    sampler = near_duplicates.WeightedSampler(np.zeros(near_duplicates.COUNT_BUCKETS, np.int16))
    owners, everything = np.repeat(np.arange(3), 200_000), np.concatenate(texts)
    first, copy, other = sampler(owners, everything, np.ones(600_000, np.int64))
    assert (first == copy).mean() > 0.6
    assert (first == other).mean() < 0.1


def test_a_repeated_phrase_does_not_link_texts(make_docs):
    draw = random.Random(6)
    texts = [" ".join(str(draw.random()) for _ in range(60)) + " say it again" * 400 for _ in range(6)]
    assert _classes(make_docs(texts)) == {i: i for i in range(6)}


def test_odd_rows(odd_docs):
    classes = _classes(odd_docs)
    assert classes == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2, 3, 4, 5, 7, 8]
    assert find_near_duplicates(odd_docs.limit(0)).count() == 0


def test_rows_without_an_id_or_with_a_shared_one(make_docs):
    base = [" ".join(f"t{text}w{n}" for n in range(80)) for text in range(5)]
    texts = [base[0], base[0] + " end", base[1], base[2], base[3], base[3], base[4]]
    docs = make_docs(texts, [None, None, 3, 3, None, 5, None])
    kept = [(row.doc_id, row.text) for row in keep_one_of_each(docs).collect()]
    assert len(kept) == 5
    assert {(3, base[1]), (3, base[2]), (5, base[3]), (None, base[4])} < set(kept)
    assert set(kept) & {(None, texts[0]), (None, texts[1])}
    assert sorted(map(str, ((row.doc_id, row.class_id) for row in find_near_duplicates(docs).collect()))) == sorted(
        map(str, [(None, None), (None, None), (3, 3), (3, 3), (None, 5), (5, 5), (None, None)]))
