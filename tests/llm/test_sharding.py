from collections import defaultdict

from chirpline.llm.sharding import assign_shards, write_shards


def test_every_shard_fits(documents):
    rows = [(i, "x" * (i * 7919 % 500), "a") for i in range(2000)]
    rows += [(1, "same", "a")] * 3000 + [(5000, "y" * 9000, "b"), (5001, None, None), (None, "z", "a")]
    docs = documents(rows).withColumnRenamed("lang", "shard")
    found = assign_shards(docs, limit=4000).collect()
    assert len(found) == len(rows)
    assert sorted((r["doc_id"] or -1, r["n_bytes"]) for r in found) == sorted((i or -1, len(t or "")) for i, t, _ in rows)
    shards = defaultdict(list)
    for r in found:
        assert len(r["shard"]) == r["depth"]
        shards[r["shard"]].append(r)
    for bits, own in shards.items():
        size = sum(r["n_bytes"] for r in own)
        assert all(r["shard_bytes"] == size and r["shard_docs"] == len(own) for r in own)
        assert size <= 4000 or len(own) == 1
        # A bucket splits only if it was too large: this one and its sibling don't fit together.
        if bits:
            assert sum(r["n_bytes"] for r in found if r["shard"].startswith(bits[:-1])) > 4000
        assert not any(other != bits and other.startswith(bits) for other in shards)


def test_one_shard_and_empty_table(documents):
    assert {r["shard"] for r in assign_shards(documents(["a", "b", None])).collect()} == {""}
    assert assign_shards(documents([])).collect() == []


def test_files_hold_all_rows(spark, documents, tmp_path):
    rows = [(i, "x" * 100, "a") for i in range(100)] + [(7, "x" * 100, "b")] * 30 + [(7, "y" * 100, "b"), (None, "z", "a")]
    write_shards(documents(rows), f"{tmp_path}/shards", limit=1000)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(str, ((r["doc_id"], r["text"], r["source"]) for r in back.collect()))) == sorted(map(str, rows))
    assert all(sum(len(p["text"]) for p in own) <= 1000 for own in
               [back.where(back["shard"] == s["shard"]).collect() for s in back.select("shard").distinct().collect()])
