"""Hashed term counts against a plain-Python MurmurHash3 (x86, 32-bit, seed 42)."""

from collections import Counter

from chirpline.plans import feeds, models, posts

MASK = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & MASK


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Signed 32-bit MurmurHash3 of ``data`` (the public x86 algorithm)."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & MASK
    whole = len(data) - len(data) % 4
    for i in range(0, whole, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (_rotl((k * c1) & MASK, 15) * c2) & MASK
        h = (_rotl(h ^ k, 13) * 5 + 0xE6546B64) & MASK
    tail, k = data[whole:], 0
    for i, b in enumerate(tail):
        k ^= b << (8 * i)
    if tail:
        h ^= (_rotl((k * c1) & MASK, 15) * c2) & MASK
    h ^= len(data)
    h = ((h ^ (h >> 16)) * 0x85EBCA6B) & MASK
    h = ((h ^ (h >> 13)) * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_known_bucket():
    assert murmur3_32("happy".encode("utf-8")) % 5000 == 347


def test_hashed_counts_match_python_hash(spark, sf001):
    want = Counter()
    for r in posts.tokenize_text(spark, sf001).collect():
        for token in r["tokens"]:
            want[(r["item_id"], murmur3_32(token.encode("utf-8")) % 5000)] += 1
    got = Counter()
    for r in posts.hashed_term_counts(spark, sf001).collect():
        got[(r["item_id"], r["bucket"])] += r["count"]
    assert got == want


def test_feed_scores_follow_the_text(spark, sf001):
    scored = feeds.score_feed_entries(spark, sf001).collect()
    by_text = {}
    for r in scored:
        by_text.setdefault(r["text"], set()).add(r["prediction"])
    assert all(len(v) == 1 for v in by_text.values())
    posts_scored = {r["text"]: r["prediction"] for r in
                    models.score_with_saved_model(spark, sf001).collect()}
    shared = [t for t in by_text if t in posts_scored]
    assert all(by_text[t] == {posts_scored[t]} for t in shared)
