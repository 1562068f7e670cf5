import random

from tasteflow.llm.quality_classifier import drop_low_quality, fit_quality_model, is_held_out, score_quality
from tasteflow.llm.text import read_corpus


def test_held_out_accuracy(spark, make_docs):
    draw = random.Random(7)
    letters = "abcdefghijklmnop"

    def word():
        return "".join(draw.choices(letters, k=draw.randint(2, 8)))

    good = [" ".join(word() for _ in range(60)).capitalize() + "." for _ in range(150)]
    bad = [" ".join(word().upper() + "!!" for _ in range(60)) for _ in range(75)]
    bad += [" ".join([word()] * 20 + [word()] * 20) for _ in range(75)]
    docs = make_docs(good + bad)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels.where(~is_held_out(labels["doc_id"])))
    held = docs.where(is_held_out(docs["doc_id"])).select("doc_id", score_quality(docs, model).alias("score")).collect()
    assert len(held) > 30 and sum((row.score >= 0.3) == (row.doc_id < 150) for row in held) >= 0.97 * len(held)
    kept = drop_low_quality(docs, docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id < 150").count() >= 147


def test_labels_of_the_sample_tables(spark, sf001):
    docs, labels = read_corpus(spark, sf001), read_corpus(spark, sf001, "labels")
    model = fit_quality_model(docs, labels.where(~is_held_out(labels["doc_id"])))
    held = labels.where(is_held_out(labels["doc_id"])).join(docs, "doc_id")
    rows = held.select("quality", score_quality(held, model).alias("score")).collect()
    assert sum((row.score >= 0.3) == (row.quality == 1) for row in rows) >= 0.95 * len(rows)


def test_odd_rows_and_missing_labels(spark, odd_docs):
    schema = "doc_id long, quality int"
    for labels in ([], [(3, 1), (4, 1)], [(3, None), (None, 1)], [(3, 1), (4, 0), (4, 0), (99, 1)]):
        model = fit_quality_model(odd_docs, spark.createDataFrame(labels, schema))
        scores = [row.score for row in odd_docs.select(score_quality(odd_docs, model).alias("score")).collect()]
        assert len(scores) == 10 and all(0 <= score <= 1 for score in scores)
