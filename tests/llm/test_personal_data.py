import re
import time

from tasteflow.llm.personal_data import find_personal_data

# Personal data made up for these tests; the card numbers only pass the checksum.
CARD = "4539578763621486"
TEXTS = [
    "Mail a.b@c.example_d@e.example, é a@b@c.example. or +1 (555) 010-2345.",
    f"Card {CARD[:4]}-{CARD[4:8]} {CARD[8:]}, not 4539578763621487; host 10.0.0.300 or 192.0.2.7.1.2.3.4",
    f"{CARD} {CARD}", "+++12345678 +1-2-3 1.2.3.4 0000.1.1.1", "x" * 50_000 + "@", "@a.b 1 2 3",
] + [f"visa card {CARD}, mail me{i}@host.example" for i in range(20)]


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _base(text):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value, digits: all(int(p) < 256 for p in value.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda value, digits: 16 <= len(digits) <= 19 and _luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
    }
    return [(kind, match.start(), match.end()) for kind, (pattern, holds) in patterns.items()
            for match in re.finditer(pattern, text) if holds(match[0], re.sub("[^0-9]", "", match[0]))]


def test_strict_spans_equal_the_plain_patterns(make_docs):
    texts = [text for text in TEXTS if len(text) < 1000]
    for row in find_personal_data(make_docs(texts)).collect():
        assert [tuple(span) for span in row.base] == _base(texts[row.doc_id])
        assert set(map(tuple, row.base)) <= set(map(tuple, row.spans))


def test_neighbouring_card_numbers_are_added(make_docs):
    rows = {row.doc_id: row for row in find_personal_data(make_docs(TEXTS)).collect()}
    assert rows[2].base == [] and [tuple(span) for span in rows[2].spans] == [("card", 0, 16), ("card", 17, 33)]


def test_odd_rows(odd_docs):
    assert all(row.spans == [] for row in find_personal_data(odd_docs).collect())
    assert find_personal_data(odd_docs).count() == 10
    assert find_personal_data(odd_docs.limit(0)).count() == 0


def test_a_text_full_of_numbers_ends_soon(make_docs):
    numbers = ", ".join(str(10 + i % 90) for i in range(100_000))  # a made-up table of numbers
    began = time.monotonic()
    [row] = find_personal_data(make_docs([numbers + " mail me@example.org"])).collect()
    assert time.monotonic() - began < 60
    assert [tuple(span) for span in row.spans] == [("email", len(numbers) + 6, len(numbers) + 20)]
