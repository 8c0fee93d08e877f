"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds the characters and words that personal
data can't do without: at-signs, digits, plus signs, schemes and words such as
"account". A small parser per kind then expands each anchor to its boundaries and
validates it, so most of a text is read once and never matched against anything.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chirpline.session import ship_package
from chirpline.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "account", "address")
SPANS_SCHEMA = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                "base_sha256 string, spans string, n_extra long")
# Words before an account or identity number, in the languages of the corpus.
CUES = ("account", "iban", "konto", "cuenta", "compte", "passport", "reisepass", "pasaporte",
        "passeport", "ssn")
# Schemes whose address names a person's inbox or line.
SCHEMES = ("mailto:", "sip:", "sips:", "xmpp:", "tel:")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9.]+")
_GROUPED = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_DIALLED = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?i:[\x20]?(?:no|nr|num|number|nummer|número|numéro)?\.?)[\x20]?[:=#]?[\x20]?"
                     r"([A-Z]{0,3}[0-9](?:[\x20-]?[0-9]){5,17})(?![0-9A-Za-z])")
_IBAN = re.compile(r"[:\x20]{0,2}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,40})(?![0-9A-Za-z])")
_ADDRESS = re.compile(r"[^\s<>\"']+")

Span = tuple[int, int, str]


def anchors():
    """The automaton of all anchors; each leads to the parser's name and the anchor's length."""
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for sign, parser in [("@", "email"), ("+", "phone"), *((digit, "digits") for digit in "0123456789")]:
        automaton.add_word(sign, (parser, 1))
    for words, parser in ((CUES, "cue"), (SCHEMES, "scheme")):
        for word in words:
            for form in {word, word.capitalize(), word.upper()}:
                automaton.add_word(form, (parser, len(form)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on bank cards."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def iban_checks(number: str) -> bool:
    """Whether an international account number leaves 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def iban_end(text: str, start: int, end: int) -> int | None:
    """Where an account number that begins at ``start`` ends, at ``end`` or before; None if it isn't one.

    It is written in one piece or in groups, of which only the last is shorter than four.
    What follows may look like a further group, so each end is tried until the check digits fit.
    """
    groups = text[start:end].split(" ")
    short = next((i for i, group in enumerate(groups) if len(group) < 4), len(groups))
    for last in range(min(short + 1, len(groups)), 0, -1):
        number = "".join(groups[:last])
        if 15 <= len(number) <= 34 and iban_checks(number):
            return start + len(" ".join(groups[:last]))
    return None


def fill_in(spans: list[Span], further: list[Span]) -> list[Span]:
    """``spans`` and those of the ``further`` ones that overlap no other, from the left."""
    base = sorted(spans)
    starts, reach = [s[0] for s in base], list(accumulate((s[1] for s in base), max))
    out, last = list(spans), 0
    for start, end, kind in sorted(further):
        before = bisect_left(starts, end)
        if start >= last and not (before and reach[before - 1] > start):
            out.append((start, end, kind))
            last = end
    return out


def _ips(text: str, start: int, end: int) -> Iterator[Span]:
    """Addresses in a run of digits and dots: each four numbers in a row."""
    parts, at = [], start
    for part in text[start:end].split("."):
        parts = [*parts, (at, part)] if part else []
        at += len(part) + 1
        if len(parts) == 4:
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for _, p in parts):
                yield parts[0][0], at - 1, "ip"
            parts = []


def find_spans(text: str, automaton) -> list[Span]:
    """All ``(start, end, kind)`` of ``text`` in code points, by start, then kind.

    Spans of one kind don't overlap. Those of the first four kinds are what a
    leftmost search for their pattern finds and their check accepts. The further
    kinds are numbers after a cue and addresses after a scheme; they fill in
    where no other span lies.
    """
    spans: list[Span] = []
    further: list[Span] = []
    done = dict.fromkeys(("email", "ip", "card", "phone"), 0)
    for last, (parser, size) in automaton.iter(text):
        at = last - size + 1
        if parser == "digits":
            if at >= done["ip"]:
                done["ip"] = _DOTTED.match(text, at).end()
                spans += _ips(text, at, done["ip"])
            if at >= done["card"] and (run := _GROUPED.match(text, at)):
                done["card"] = run.end()
                if len(run[0]) >= 14:
                    digits = run[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn(digits):
                        spans.append((at, run.end(), "card"))
        elif parser == "phone":
            if at >= done["phone"] and (run := _DIALLED.match(text, at)):
                done["phone"] = run.end()
                if 10 <= sum(c in "0123456789" for c in run[0]) <= 15:
                    spans.append((at, run.end(), "phone"))
        elif parser == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                done["email"] = domain.end()
                spans.append((start, domain.end(), "email"))
        elif at and text[at - 1].isalnum():
            continue  # a cue or scheme inside another word
        elif parser == "scheme":
            if run := _ADDRESS.match(text, last + 1):
                further.append((last + 1, run.end(), "address"))
        elif (run := _IBAN.match(text, last + 1)) and (end := iban_end(text, *run.span(1))):
            further.append((run.start(1), end, "iban"))
        elif run := _NUMBER.match(text, last + 1):
            further.append((*run.span(1), "account"))
    return sorted(fill_in(spans, further), key=lambda s: (s[0], KINDS.index(s[2])))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with what personal data its whole text holds.

    ``n_email, n_ip, n_card, n_phone`` count the base kinds; ``base_sha256`` is
    the digest of their spans, written ``kind:start:end`` and joined by commas;
    ``spans`` has all spans written likewise, and ``n_extra`` counts those of the
    further kinds. Offsets are code points, ends exclusive.

    A null text counts as empty and has no spans. Repeated rows each give a row;
    other columns are not read. An empty table gives an empty result.
    """
    def search(batches):
        automaton = anchors()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find_spans(text.as_py() or "", automaton)
                base = [s for s in spans if s[2] in BASE_KINDS]
                kinds = [s[2] for s in base]
                rows.append((*map(kinds.count, BASE_KINDS), sha256(written(base).encode()).hexdigest(),
                             written(spans), len(spans) - len(base)))
            columns = list(zip(*rows)) or [[]] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=[f.split()[0] for f in SPANS_SCHEMA.split(", ")])

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(search, SPANS_SCHEMA)


def with_redacted_text(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind; null texts stay null."""
    @F.pandas_udf(StringType())
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = anchors()
        for series in texts:
            yield series.map(lambda t: t if t is None else redact(t, find_spans(t, automaton)))

    ship_package(docs.sparkSession)
    return docs.withColumn(text_col, clean(F.col(text_col)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
