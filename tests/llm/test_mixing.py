import re

import pytest

from chirpline.llm.mixing import document_key, mix_sources, source_targets, training_order


def filled_in_rounds(sizes, weights, share, most=2.0):
    """Targets by the plain rule: cap what exceeds, share it anew, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in open_}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 1000, "c": 5, None: 40, "d": 0},
    {"a": 1}, {f"s{i:02}": (i * 37) % 23 for i in range(20)}, {"a": 0, "b": 0}])
def test_targets_follow_the_plain_rule(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(frame).collect()}
    assert found == pytest.approx(filled_in_rounds(sizes, (3, 1, 2), 1.5))


def test_sources_come_near_their_targets(documents):
    rows = [(i, " ".join(["word"] * (i % 17)), ["hot", "b", None, "c"][min(i % 6, 3)]) for i in range(3000)]
    rows += [(3000, None, "b"), (3001, "a b \t c", "b"), (7, "word " * 7, "hot"), (7, "word " * 7, "hot")]
    first, again = (mix_sources(documents(rows)).collect() for _ in range(2))
    assert sorted(first, key=str) == sorted(again, key=str)
    assert len(first) == len(rows)
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    for source in {r["source"] for r in first}:
        own = [r for r in first if r["source"] == source]
        assert all(r["size"] == sizes[r["doc_id"]] and r["taken"] <= 2 * r["size"] for r in own)
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 17


def by_hand(rows, targets, sizes, key):
    """How often a source's queue, passed again and again, gives each document, and how far along."""
    taken = {}
    for source, target in targets.items():
        queue = sorted((i for i, row in enumerate(rows) if row[2] == source and sizes[i]), key=lambda i: key[i])
        done, at = 0, 0
        while queue and done + sizes[queue[at % len(queue)]] / 2 < target:
            i = queue[at % len(queue)]
            taken.setdefault(i, []).append((done + sizes[i] / 2) / target)
            done, at = done + sizes[i], at + 1
    return taken


def test_each_document_is_taken_as_its_queue_says(spark, documents):
    rows = [(i, " ".join(["word"] * (1 + i % 17)), ["hot", "b", None, "c"][min(i % 6, 3)]) for i in range(500)]
    docs = documents(rows)
    key = {r["doc_id"]: r["key"] % 2**64 for r in docs.select("doc_id", document_key("doc_id", "text").alias("key")).collect()}
    found = mix_sources(docs, tilts=(0,)).collect()
    expected = by_hand(rows, {r["source"]: r["target"] for r in found}, [1 + i % 17 for i in range(500)], key)
    assert {r["doc_id"]: len(r["positions"]) for r in found if r["positions"]} == {i: len(p) for i, p in expected.items()}
    assert all(r["positions"] == pytest.approx(expected.get(r["doc_id"], [])) for r in found)
    first = [r["positions"][0] if r["positions"] else 2 for r in found]
    assert first == sorted(first)


def test_schedules_move_sources_along_the_run(documents):
    rows = [(i, "one two three", "abc"[i % 3]) for i in range(3000)]
    mixed = mix_sources(documents(rows), weights=(1, 1, 1), tilts=(-1, 0, 1)).collect()
    early = {s: sum(t < 0.5 for r in mixed if r["source"] == s for t in r["positions"]) for s in "abc"}
    share = {s: sum(len(r["positions"]) for r in mixed if r["source"] == s) for s in "abc"}
    # The weight runs from 2 to 0, stays at 1, or runs from 0 to 2 times its mean.
    assert [round(early[s] / share[s], 2) for s in "abc"] == [0.75, 0.5, 0.25]


def test_order_keeps_all_columns_and_repeats(documents):
    rows = [(i, "w " * (1 + i % 5), "ab"[i % 2]) for i in range(200)] + [(5, None, None), (6, "w", "a"), (6, "w", "a")]
    docs = documents(rows).withColumnRenamed("lang", "positions")
    ordered = training_order(docs)
    assert ordered.columns == docs.columns
    taken = sum(len(r["positions"]) for r in mix_sources(docs).collect())
    assert ordered.count() == taken > 0
    assert mix_sources(documents([])).collect() == training_order(documents([])).collect() == []
