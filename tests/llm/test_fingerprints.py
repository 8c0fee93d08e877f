import random

from collections import Counter

from chirpline.llm.fingerprints import (CODE_CHARS, DIGEST_CHARS, ROOT_CHARS, changed_paragraphs, fingerprint_texts,
                                        likeness_of, with_fingerprints)


def prose(rng, lines):
    return "\n".join(" ".join("".join(rng.choices("abcde", k=4)) for _ in range(12)) for _ in range(lines))


def test_equal_fingerprints_mean_equal_texts():
    rng = random.Random(1)
    texts = [None, "", " ", "\n", "\n\n", "a", "a ", "a\n", "a\n\n", "a\n\nb", "a\nb", "a b", "b a"]
    texts += [prose(rng, 3) for _ in range(20)] + [prose(random.Random(2), 4)] * 2
    prints = fingerprint_texts(texts)
    for a, x in zip(texts, prints):
        for b, y in zip(texts, prints):
            assert (x == y) == ((a or "") == (b or ""))
    assert [fingerprint_texts([t])[0] for t in texts] == prints


def test_branches_lead_to_the_edit():
    rng = random.Random(3)
    lines = [prose(rng, 1) for _ in range(6)]
    old = "\n".join(lines[:3]) + "\n\n" + "\n".join(lines[3:])
    new = old.replace(lines[4], lines[4].replace(lines[4].split()[5], "changed"))
    a, b = fingerprint_texts([old, new])
    assert changed_paragraphs(a, b) == [(1, 1)]
    assert changed_paragraphs(a, a) == []
    assert likeness_of(a, b) > 0.8


def test_half_an_edit_leaves_half_the_likeness():
    rng = random.Random(4)
    text, other = prose(rng, 20), prose(rng, 20)
    a, b, c = fingerprint_texts([text, text[:len(text) // 2] + other[:len(text) // 2], other])
    assert 0.4 < likeness_of(a, b) < 0.6
    assert likeness_of(a, c) < 0.05


def test_likeness_is_the_share_of_common_phrases():
    rng = random.Random(7)
    lines = [prose(rng, 1) for _ in range(30)] + ["", ""]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(60)]
    texts += [t.replace("a", "b", rng.randint(0, 3)) for t in texts]

    def phrases(tree):
        """All phrases of a text, whatever paragraph they are in."""
        paragraphs = tree[ROOT_CHARS + 1:].replace("/", ",").split(",")
        return Counter(p[i:i + CODE_CHARS] for p in paragraphs for i in range(DIGEST_CHARS, len(p), CODE_CHARS))

    prints = fingerprint_texts(texts)
    for _ in range(2000):
        one, other = rng.choices(prints, k=2)
        a, b = phrases(one), phrases(other)
        plain = 2 * (a & b).total() / (a.total() + b.total()) if a or b else float(one == other)
        assert abs(likeness_of(one, other) - plain) < 1e-12


def test_texts_without_words_are_alike_only_if_equal():
    empty, blank, newline, word = fingerprint_texts(["", "  ", "\n", "word"])
    assert likeness_of(empty, empty) == 1.0
    assert likeness_of(empty, blank) == likeness_of(blank, newline) == likeness_of(empty, word) == 0.0


def test_columns_and_odd_rows(documents):
    docs = documents([None, "", "long " * 300_000, "same", "same"]).withColumnRenamed("lang", "fingerprint")
    rows = with_fingerprints(docs).orderBy("doc_id").collect()
    assert len(rows) == 5 and set(docs.columns) == set(rows[0].asDict())
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] != rows[2]["fingerprint"]
    assert rows[3]["fingerprint"] == rows[4]["fingerprint"]
    assert with_fingerprints(documents([])).collect() == []


def test_long_unrelated_texts_are_not_alike():
    rng = random.Random(6)
    # No word is in both texts.
    one, other = fingerprint_texts([" ".join(f"{x}{rng.randrange(10**6)}" for _ in range(100_000)) for x in "ab"])
    assert likeness_of(one, other) < 0.01
