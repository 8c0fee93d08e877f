import random
from collections import defaultdict
from hashlib import sha256

import pytest

from chirpline.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def by_hand(rows, members=()):
    """The trie, node by node, from the whole conversations."""
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*turns, *members}}
    inside = defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            inside[convs[conv][:depth]].append(conv)
    children, below = defaultdict(int), defaultdict(lambda: [0, 0])
    for node in inside:
        children[node[:-1]] += bool(node)
    for node, own in inside.items():
        for depth in range(len(node) + 1):
            below[node[:depth]][0] += not children[node]
            below[node[:depth]][1] += (len(own) - 1) * len(node[-1][1]) if node else 0
    ends = {node: ",".join(str(c) for c in own if convs[c] == node) for node, own in inside.items()}
    return {(own[0], len(node), inside[node[:-1]][0] if node else None, len(own), children[node], *below[node],
             sha256(ends[node].encode()).hexdigest()) for node, own in inside.items()}


def made_up_conversations(seed, n, longest):
    """Chat turns made up for the test: many conversations that begin like an earlier one."""
    rng, convs = random.Random(seed), [[]]
    for _ in range(n):
        old = rng.choice(convs)
        convs.append(old[:rng.randint(0, len(old))] + [
            (rng.choice(["user", "assistant", None]), rng.choice(["hi", "bye", "é漢", None, "more"]))
            for _ in range(rng.randint(0, longest))])
    return [(3 * i, turn, *t, "x") for i, conv in enumerate(convs) for turn, t in enumerate(conv)]


@pytest.mark.parametrize("most", [1, 40, 20_000])
def test_matches_the_plain_trie(spark, monkeypatch, most):
    monkeypatch.setattr(P, "PART_TURNS", most if most > 1 else 200)
    rows = made_up_conversations(most, 40 if most == 40 else 150, 4)
    rows += [(1, t, "user", f"turn {t % 7}", "x") for t in range(300)] + [(1, 2, "user", "again", "x")]
    rows += [(2, None, None, "last", "x"), (2, 1, "user", None, "x"), (2, 1, "user", None, "x"), (None, 1, "user", "?", "x")]
    found = P.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(10_000,), (1,)], "conv_id long"))
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(rows, [10_000, 1])


def test_centroids_sum_every_subtree_once():
    rng = random.Random(9)
    for shape in (1, 3, 1000):
        parent = [-1, -1] + [rng.randint(max(0, i - shape), i - 1) for i in range(2, 500)]
        own = [(rng.randint(0, 3), rng.randint(0, 9)) for _ in parent]
        plain, turns = [list(o) for o in own], [1] * len(parent)
        for node in range(len(parent) - 1, 1, -1):
            turns[parent[node]] += turns[node]
            for i in (0, 1):
                plain[parent[node]][i] += plain[node][i]
        assert [list(t) for t in P.roll_up(parent, turns, own)] == plain


def test_digests_do_not_depend_on_batches():
    import pyarrow as pa
    rows = [(1, 0, 5), (1, 0, 12), (1, 1, 7), (4, 1, 8), (4, 1, 9)]
    batch = lambda part: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)] or [
        pa.array([], pa.int64())] * 3, names=["a", "b", "c"])
    whole = [b.to_pylist() for b in P._digests([batch(rows)])]
    assert whole == [b.to_pylist() for b in P._digests([batch(rows[:1]), batch([]), batch(rows[1:4]), batch(rows[4:])])]
    assert whole[0][0]["ends_sha256"] == sha256(b"5,12").hexdigest()


def test_empty_table(spark):
    assert P.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
