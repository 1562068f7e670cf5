from tasteflow.llm.line_dedup import drop_shared_lines, replace_shared_lines
from tasteflow.llm.quality_rules import clean_by_lines, clean_text, repeated_words

SHARED = "This line of more than forty characters is shared."


def test_shared_lines_stay_in_the_last_document_only(make_docs):
    texts = [f"own {i}\n{' ' * i}{SHARED.upper() if i % 2 else SHARED}\nend" for i in range(5)] + ["other"]
    rows = {row.doc_id: row for row in drop_shared_lines(make_docs(texts)).collect()}
    assert [rows[i].text for i in range(4)] == [f"own {i}\nend" for i in range(4)]
    assert rows[4].text == texts[4] and rows[5].text == "other"
    assert [(rows[i].n_lines, rows[i].n_dropped) for i in (0, 4, 5)] == [(3, 1), (3, 0), (1, 0)]


def test_short_rare_and_repeated_lines_stay(make_docs):
    few = [SHARED] * 4 + ["short line"] * 6
    assert {row.n_dropped for row in drop_shared_lines(make_docs(few)).collect()} == {0}
    one_id = drop_shared_lines(make_docs([SHARED] * 6, ids=[1] * 6)).collect()
    assert [row.text for row in one_id] == [SHARED] * 6


def test_every_copy_within_a_document_goes(make_docs):
    rows = drop_shared_lines(make_docs([f"{SHARED}\n\n{SHARED}"] * 5)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [""] * 4 + [f"{SHARED}\n\n{SHARED}"]


def test_line_dedup_takes_odd_rows(odd_docs):
    rows = drop_shared_lines(odd_docs).collect()
    assert len(rows) == 10 and all(row.text == "" and row.n_lines == 1 for row in rows if row.doc_id < 2)
    same = replace_shared_lines(odd_docs)
    assert same.columns == odd_docs.columns and same.where("n_lines = 'x' and own0 = 'y'").count() == 10
    assert drop_shared_lines(odd_docs.limit(0)).count() == 0


def test_repeated_words_match_a_plain_count():
    for words in ("a b c a b c d", "a a a a", "a b", "a b c d e", "x a b c y a b c a b c z"):
        words = words.split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        marked = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        assert repeated_words(words) == len(marked)


def test_failing_lines_are_removed():
    prose = "The river bends north here and then runs on to the sea, as it always has."
    text = "\n".join([prose, "Home | News | Sport | Help", "Privacy policy", "BUY!! NOW!! HERE!!", prose])
    cleaned, lost, n_words, *_, repeated_lines, _ = clean_text(text)
    assert cleaned == f"{prose}\n{prose}" and lost == 20 + 13 + 16
    assert n_words == len(text.split()) and repeated_lines == 1


def test_documents_that_lose_too_much_are_rejected(make_docs):
    words = [f"word{i}" for i in range(80)]
    prose, menu = " ".join(words) + ".", " | ".join(words)
    rows = clean_by_lines(make_docs([prose, menu, "too short.", " ".join(["same words again"] * 30)])).orderBy("doc_id")
    assert [(row.base_failed, row.kept) for row in rows.collect()] == [
        (False, True), (False, False), (True, False), (True, False)]


def test_rules_take_odd_rows(odd_docs):
    rows = clean_by_lines(odd_docs).collect()
    assert len(rows) == 10 and all(row.base_failed and not row.kept for row in rows if row.doc_id < 4)
    assert clean_by_lines(odd_docs.limit(0)).count() == 0
