"""Document fingerprints: Merkle trees over the paragraphs and sections of a text.

A fingerprint is a string that holds the whole tree::

    root:section/section/...      section = paragraph,paragraph,...
                                  paragraph = digest and the codes of its phrases

Lines are paragraphs; an empty line ends a section. The root is a digest of the
sections' digests, these of their paragraphs' digests, so equal roots mean equal
texts, and following the branches that differ leads to the edited paragraphs.
Phrases are a few words long and end at words chosen by their hash, so an edit
changes the phrases around it and no others; what two trees share of them tells
how alike the texts are.
"""

from __future__ import annotations

import base64
from collections import Counter
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from chirpline.llm.words import hash_words, mixed
from chirpline.session import ship_package

ROOT_CHARS, DIGEST_CHARS, CODE_CHARS = 22, 6, 5
PHRASE_WORDS = 3  # on average
TEXTS_AT_ONCE = 512
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", np.uint8)


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def _written(digest: bytes) -> str:
    return base64.urlsafe_b64encode(digest).decode()


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """The fingerprints of ``texts``; null counts as empty."""
    texts = [text or "" for text in texts]
    words = hash_words(pa.array(texts, pa.large_string()))
    # A line starts with its text or after a newline.
    lines = np.union1d(words.offsets[:-1], np.flatnonzero(words.data == 10) + 1)
    line = np.searchsorted(lines, words.starts, "right")
    codes, phrase_lines = b"", np.zeros(0, np.int64)
    if len(line):
        last = words.hashes % np.uint64(PHRASE_WORDS) == 0
        last[:-1] |= line[1:] != line[:-1]
        first = np.concatenate([[0], np.flatnonzero(last[:-1]) + 1])
        place = np.arange(len(line)) - np.repeat(first, np.diff(np.append(first, len(line))))
        phrases = mixed(np.add.reduceat(mixed(words.hashes + place.astype(np.uint64)), first))
        shifts = np.arange(CODE_CHARS, dtype=np.uint64) * np.uint64(6)
        codes = _LETTERS[(phrases[:, None] >> shifts) & np.uint64(63)].tobytes()
        phrase_lines = line[first]
    bounds = (np.searchsorted(phrase_lines, np.arange(1, len(lines) + 2)) * CODE_CHARS).tolist()
    written, at, out = codes.decode(), 0, []
    for text in texts:
        sections, digests = [[]], [[]]
        for paragraph in text.split("\n"):
            if paragraph:
                digest = _digest(paragraph.encode())
                digests[-1].append(digest)
                sections[-1].append(_written(digest)[:DIGEST_CHARS] + written[bounds[at]:bounds[at + 1]])
            else:
                sections.append([])
                digests.append([])
            at += 1
        root = _digest(b"".join(_digest(b"".join(section)) for section in digests))
        out.append(_written(root)[:ROOT_CHARS] + ":" + "/".join(map(",".join, sections)))
    return out


def _phrases(paragraph: str) -> list[str]:
    return [paragraph[at:at + CODE_CHARS] for at in range(DIGEST_CHARS, len(paragraph), CODE_CHARS)]


def _size(branches: Counter) -> int:
    """How many phrases some paragraphs or sections hold."""
    return sum(n * sum(max(0, len(p) - DIGEST_CHARS) // CODE_CHARS for p in branch.split(","))
               for branch, n in branches.items())


def likeness_of(one: str, other: str) -> float:
    """Share of phrases that two texts have in common (0 to 1); 1 for equal texts.

    The trees are compared from the root: equal sections and equal paragraphs count
    whole, and only paragraphs that differ are taken apart. Different texts without any
    words have nothing in common.
    """
    if one[:ROOT_CHARS] == other[:ROOT_CHARS]:
        return 1.0
    a, b = (Counter(tree[ROOT_CHARS + 1:].split("/")) for tree in (one, other))
    total, same = _size(a) + _size(b), 0
    for parts in (lambda section: section.split(","), _phrases):
        equal = a & b
        same += _size(equal)
        a, b = (Counter(part for branch in (side - equal).elements() for part in parts(branch)) for side in (a, b))
    same += (a & b).total()
    return 2 * same / total if total else 0.0


def changed_paragraphs(old: str, new: str) -> list[tuple[int, int]]:
    """``(section, paragraph)`` of all paragraphs of the new text that the old text lacks."""
    if old[:ROOT_CHARS] == new[:ROOT_CHARS]:
        return []
    before = old[ROOT_CHARS + 1:].split("/")
    known = {paragraph for section in before for paragraph in section.split(",")}
    sections = set(before)
    return [(i, j) for i, section in enumerate(new[ROOT_CHARS + 1:].split("/"))
            if section and section not in sections
            for j, paragraph in enumerate(section.split(",")) if paragraph not in known]


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of a text column; a null text counts as empty."""
    values = texts.tolist()
    return pd.Series([made for at in range(0, len(values), TEXTS_AT_ONCE)
                      for made in fingerprint_texts(values[at:at + TEXTS_AT_ONCE])], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(ones: pd.Series, others: pd.Series) -> pd.Series:
    """How alike the texts behind two fingerprint columns are (see :func:`likeness_of`)."""
    return pd.Series([likeness_of(a, b) for a, b in zip(ones, others)], dtype=float)


def with_fingerprints(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text.

    Null texts get that of the empty text, equal texts equal fingerprints. All
    rows and columns stay; a column already named ``out_col`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(out_col, fingerprint(F.col(text_col)))
