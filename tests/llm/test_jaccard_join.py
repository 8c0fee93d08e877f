import random
import re

import numpy as np
import pytest

from chirpline.llm import jaccard_join
from chirpline.llm.components import connected_components
from chirpline.llm.jaccard_join import join_region, near_copies, one_of_each


def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b) and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def corpus(rng, groups):
    """Random texts, each with copies that differ in a few words, and a passage that many share."""
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(60)]
    texts = []
    for group in range(groups):
        base = [word() for _ in range(rng.choice([3, 12, 60, 200]))] + passage * rng.randint(0, 1)
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block, share, region", [(2_000_000, 1 / 64, 500), (3000, 1 / 64, 3), (2_000_000, 2, 5)])
def test_matches_brute_force(documents, monkeypatch, block, share, region):
    monkeypatch.setattr(jaccard_join, "REGION_SETS", region)
    monkeypatch.setattr(jaccard_join, "PIVOTS", min(region, 16) - 2)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(jaccard_join, "COMMON_SHARE", share)
    texts = corpus(random.Random(block), 90)
    texts += [None, "", " \n", "one", "One", "a b c d", "a b c d e", "a b c d\te", "x y " * 30_000, texts[0], texts[0].upper()]
    docs = documents(texts).withColumnRenamed("lang", "key")
    sets = [plain_shingles(t) for t in texts]
    expected = components(list(range(len(texts))), lambda a, b: similar(sets[a], sets[b]))
    found = near_copies(docs).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert len(set(expected.values())) < len(expected)


def test_no_task_joins_a_large_group(spark, documents, monkeypatch):
    """A third of all texts are different near copies of one page."""
    rng, word = random.Random(3), lambda: "".join(rng.choices("abcdefgh", k=5))
    page, joined = [word() for _ in range(300)], spark.sparkContext.accumulator(0)
    # Two copies have about half of their words' shingles in common, and far more with the page.
    texts = [" ".join(page)] + [" ".join(word() if rng.random() < 0.03 else w for w in page) for _ in range(399)]
    texts += [" ".join(word() for _ in range(40)) for _ in range(800)]
    monkeypatch.setattr(jaccard_join, "REGION_SETS", 50)
    join = jaccard_join._join

    def counted(table):
        joined.add(int(table.num_rows > 150))  # two blocks, and some more by chance
        return join(table)

    monkeypatch.setattr(jaccard_join, "_join", counted)
    found = {r["doc_id"]: r["component_id"] for r in near_copies(documents(texts)).collect()}
    sets = [plain_shingles(t) for t in texts[:400]]
    expected = components(list(range(400)), lambda a, b: similar(sets[a], sets[b]))
    assert {i: found[i] for i in range(400)} == expected and len(set(expected.values())) < 250
    assert all(found[i] == i for i in range(400, 1200))
    assert joined.value == 0


def test_regions_join_exactly():
    rng = np.random.default_rng(4)
    for _ in range(60):
        base = np.unique(rng.integers(0, 1000, 60))
        sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(30, len(base))),
                                          rng.integers(0, 1000, rng.integers(0, 9))])) for _ in range(40)]
        expected = components(list(range(40)), lambda a, b: similar(set(sets[a].tolist()), set(sets[b].tolist())))
        links = join_region(sets, np.array([len(s) for s in sets]))
        assert components(list(range(40)), lambda a, b: (a, b) in links or (b, a) in links) == expected


def test_components_of_long_chains(spark):
    rng = random.Random(7)
    names = rng.sample(range(10_000), 300)
    pairs = [(names[i], names[i + 1]) for i in range(299) if i % 75 != 74] + [(5, 5)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    chains = [names[i:i + 75] for i in range(0, 300, 75)]
    assert {r["node"]: r["component"] for r in found} == {n: min(chain) for chain in chains for n in chain}


def test_one_document_of_each_group_stays(documents):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(0, text, "a"), (1, text + " more", "a"), (2, "other words", "a"), (3, None, "a"), (4, text, None),
            (5, None, "a"), (2, "other words", "a"), (None, "other words", "a"), (None, "alone", "a"), (None, None, "a")]
    docs = documents(rows).withColumnRenamed("lang", "component_id")
    left = one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"] or "") for r in left.collect()) == sorted(
        [("0", text), ("2", "other words"), ("3", ""), ("5", ""), ("None", "alone"), ("None", "")])
    assert near_copies(documents([])).collect() == []
    same = near_copies(documents([(None, text, "a"), (7, text, "a"), (7, text, "b"), (None, "alone", "a")])).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in same) == [
        ("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
