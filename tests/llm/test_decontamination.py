import random

from tasteflow.llm.decontamination import build_searches, drop_contaminated, find_benchmark_passages, search_words


def test_search_finds_what_a_plain_scan_finds():
    draw = random.Random(3)
    for _ in range(200):
        items = [(str(i), " ".join(draw.choices("abcd", k=draw.randint(0, 9)))) for i in range(4)]
        words = [letter.encode() for letter in draw.choices("abcd", k=40)]
        hit, found = set(), set()
        for item, text in items:
            own = text.encode().split()
            length = min(4, len(own))
            for start in range(len(own) - length + 1 if own else 0):
                for at in range(len(words) - length + 1):
                    if words[at:at + length] == own[start:start + length]:
                        hit.update(range(at, at + length))
                        found.add(item)
        result = search_words(words, build_searches(items, 4), {"spans": [], "items": []})
        assert result["items"] == sorted(found)
        assert {i for span in result["spans"] for i in range(span["start"], span["end"])} == hit


def test_passages_in_documents(spark, make_docs, odd_docs):
    passage = " ".join(f"Term{i}" for i in range(20))
    benchmark = spark.createDataFrame(
        [(10, passage), (9, passage), (3, "only, three WORDS"), (4, None), (None, "")], "item_id long, text string")
    docs = make_docs([passage.upper().replace(" ", "--"), "filler " * 400 + passage, "an only three words text", "none"])
    for block_bytes in (1 << 20, 100):  # in one pass, and in several
        rows = find_benchmark_passages(docs, benchmark, block_bytes=block_bytes).orderBy("doc_id").collect()
        assert [(row.n_words, row.n_hit, row["items"], row.contaminated) for row in rows] == [
            (20, 20, ["10", "9"], True), (420, 20, ["10", "9"], False), (5, 3, ["3"], True), (1, 0, [], False)]
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {1, 3}
    assert find_benchmark_passages(odd_docs, benchmark).where("n_hit = 0").count() == 10
    assert find_benchmark_passages(odd_docs, benchmark.limit(0)).count() == 10
    assert find_benchmark_passages(odd_docs.limit(0), benchmark).count() == 0
