"""All personal data here is made up for the tests."""
import random
import re
import time
from hashlib import sha256

import pytest

from chirpline.llm.personal_data import (BASE_KINDS, anchors, find_personal_data, find_spans, luhn, redact,
                                         with_redacted_text, written)

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def accepted(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def by_patterns(text):
    spans = [(m.start(), m.end(), kind) for kind, pattern in PATTERNS.items()
             for m in re.finditer(pattern, text) if accepted(kind, m[0])]
    return sorted(spans, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


@pytest.fixture(scope="module")
def automaton():
    return anchors()


PARTS = ["a.b", "@", "x.org", ".", "..", "1", "12", "255", "256", "0", "+", "+49", " ", "-", "(", ")", "é", "漢", "\n",
         "4111111111111111", "4111 1111 1111 1111", "10.0.0.1", "me@mail.example.com", "+1 (202) 555-0143", "007", "%"]


def test_base_spans_are_those_of_the_patterns(automaton):
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        base = [s for s in find_spans(text, automaton) if s[2] in BASE_KINDS]
        assert base == by_patterns(text), repr(text)


@pytest.mark.parametrize("text, spans", [
    ("My IBAN: GB82 WEST 1234 5698 7654 32.", ["iban:9:36"]),
    ("IBAN GB83WEST12345698765432", []),
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF", ["iban:5:32"]),
    ("IBAN DE89370400440532013000 EUR 50", ["iban:5:27"]),
    ("IBAN: GB82 WEST 1234 5698 7654 32, IBAN DE89 3704 0044 0532 0130 00", ["iban:6:33", "iban:40:67"]),
    ("IBAN BE68 5390 0754 7034 EUR 50", ["iban:5:24"]),
    ("Konto Nr. 1234-5678 90, danke", ["account:10:22"]),
    ("write to mailto:me or tel:555-0100", ["address:16:18", "address:26:34"]),
    ("accounting 123456789 and hotel:room", []),
])
def test_further_kinds(automaton, text, spans):
    assert written(find_spans(text, automaton)) == ",".join(spans)


def test_time_grows_in_line_with_a_text(automaton):
    times = []
    for n in (2000, 16_000):
        text = "account 12345678, a@b.example; tel:555-0100 " * n
        start = time.process_time()
        assert len(find_spans(text, automaton)) == 3 * n
        times.append(time.process_time() - start)
    assert times[1] < 24 * times[0]


def test_redaction(automaton):
    text = "Mail me@mail.example.com from 10.0.0.1 now"
    assert redact(text, find_spans(text, automaton)) == "Mail <email> from <ip> now"


def test_documents_and_odd_rows(documents):
    texts = [None, "", "nothing here", "1" * 200_000, "a@b.example " * 30_000, "x@y.example", "x@y.example"]
    docs = documents(texts).withColumnRenamed("lang", "spans")
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = [] if row["doc_id"] == 3 else by_patterns(texts[row["doc_id"]] or "")
        assert row["n_email"] == sum(s[2] == "email" for s in expected)
        assert row["base_sha256"] == sha256(written(expected).encode()).hexdigest()
    assert find_personal_data(documents([])).collect() == []
    clean = {r["doc_id"]: r["text"] for r in with_redacted_text(docs).collect()}
    assert clean[0] is None and clean[5] == "<email>"
