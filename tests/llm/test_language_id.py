import os

from pyspark.sql import functions as F

from tasteflow.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score long"


def test_held_out_documents_are_recognised(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_id.language_report(spark, folder).join(truth, "doc_id").where("held_out")
    right = rows.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97
    assert 0 <= right[1] <= right[2] <= 1


def test_odd_texts(spark):
    known = spark.createDataFrame([(0, "the cat sat on the mat with the hat", "en", 1)] * 3
                                  + [(1, "le chat est sur le tapis avec le chapeau", "fr", 1), (2, None, "de", 1),
                                     (3, "keine Sprache", None, 1)], SCHEMA)
    dictionaries = language_id.fit_languages(known)
    assert list(dictionaries) == ["en", "fr"]
    texts = [None, "", "12 + 3!", "the cat sat on the mat", "LE CHAT EST SUR LE TAPIS " * 5000, "é"]
    docs = spark.createDataFrame([(i, text, "xx", 5) for i, text in enumerate(texts)] * 2, SCHEMA)
    found = language_id.detect_languages(docs, dictionaries).collect()
    assert len(found) == 12
    rows = {row["doc_id"]: row for row in found}
    assert [rows[i]["lang_pred"] for i in range(6)] == ["und", "und", "und", "en", "fr", "en"]
    assert [rows[i]["accepted"] for i in range(6)] == [False, False, False, True, True, False]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language_id.fit_languages(empty) == {}
    docs = spark.createDataFrame([(1, "some words", None, None)], SCHEMA)
    assert [tuple(row) for row in language_id.detect_languages(docs, {}).collect()] == [(1, "und", 0.0, False)]
    assert language_id.detect_languages(empty, {"en": b"the cat"}).isEmpty()
