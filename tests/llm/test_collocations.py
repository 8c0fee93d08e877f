import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from chirpline.llm import collocations as C


def by_hand(rows, least, top):
    """All phrases counted one by one."""
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                for at in range(len(words) - n + 1):
                    counts[lang, tuple(words[at:at + n])] += 1
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    hidden = {(lang, phrase[i:j]) for (lang, phrase), a in frequent.items() for i in range(len(phrase))
              for j in range(i + 2, len(phrase) + 1) if j - i < len(phrase)
              and 100 * a >= 80 * counts[lang, phrase[i:j]]}
    out = {}
    for (lang, phrase), a in frequent.items():
        if (lang, phrase) in hidden:
            continue
        sides = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        l, r = min(sides, key=lambda s: 2_000_000 * a // (s[0] + s[1]))
        out.setdefault(lang, []).append((2_000_000 * a // (l + r), a, " ".join(phrase), l, r))
    return [(lang, rank, phrase, a, l, r, sizes[lang], score) for lang, found in out.items()
            for rank, (score, a, phrase, l, r) in enumerate(
                sorted(found, key=lambda f: (-f[0], -f[1], f[2].encode()))[:top], 1)]


def texts(rng, n):
    words = ["the", "of", "in", "New", "York", "city", "ä", "été", "x-1", "漢"] + [f"w{i}" for i in range(40)]
    weights = [60, 50, 40] + [10] * 7 + [2] * 40
    for _ in range(n):
        parts = rng.choices(words, weights, k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(parts))
            parts[at:at] = rng.choice([["as", "soon", "as", "possible"], ["New", "york"], ["of", "the", "the", "the"]])
        yield "".join(w + rng.choice([" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]) for w in parts)


@pytest.mark.parametrize("hot, top", [(False, 2000), (True, 2000), (True, 7)])
def test_matches_plain_counting(spark, monkeypatch, hot, top):
    rng = random.Random(top)
    rows = [(t, rng.choice(["en", "en", "fr", None, "und"])) for t in texts(rng, 400)]
    rows += [(None, "en"), ("", None), ("only", "de"), ("big apple pie " * 20_000, "en"), *rows[:5]]
    monkeypatch.setattr(C, "TEXTS_AT_ONCE", 64)
    if hot:  # treat every frequent pair as too hot for one task
        count = C._count
        monkeypatch.setattr(C, "_count", lambda bits, least, hot_from: count(bits, least, least))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, word int")
    found = [tuple(r) for r in C.collocations(docs, least=10, top=top).collect()]
    assert sorted(found) == sorted(by_hand(rows, 10, top))
    assert len(found) > 15


def test_quicksort_counts_all_phrases():
    rng = np.random.default_rng(3)
    words = [rng.integers(1, 6, 3000).astype(np.uint64) for _ in range(4)]
    words[3][rng.random(3000) < 0.5] = 0
    counts = rng.integers(1, 4, 3000)
    plain = Counter()
    for row, n in zip(zip(*(w.tolist() for w in words)), counts.tolist()):
        for length in range(2, 5):
            if 0 not in row[:length]:
                plain[row[:length]] += n
    for least in (1, 40):
        found = {tuple(int(w[at]) for w in words[:length]): n for at, length, n in
                 C.sort_suffixes(words, counts, (least,) * 4)}
        assert found == {phrase: n for phrase, n in plain.items() if n >= least}


def test_empty_table_and_documents(spark, data_root):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
    sf = os.path.join(data_root, "sf0.01")
    rows = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    assert sorted(map(tuple, C.document_collocations(spark, sf).collect())) == sorted(by_hand(rows, 30, 2000))
