import random
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from chirpline.llm import line_dedup
from chirpline.llm.jaccard_join import near_copies
from chirpline.llm.line_dedup import dedup_lines, documents_without_spread_lines


def by_hand(rows, min_sites, copies=()):
    """The texts without lines on ``min_sites`` sites, but for the first document that has each.

    Documents in ``copies`` count for no site.
    """
    sites, first = defaultdict(set), {}
    for i, text, site in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        for line in (text or "").split("\n"):
            if line.strip(" "):
                sites[line.strip(" ")] |= set() if i in copies else {site}
                first.setdefault(line.strip(" "), i)
    gone = lambda i, line: len(sites[line.strip(" ")]) >= min_sites and first[line.strip(" ")] != i
    return {i: text if text is None else "\n".join(x for x in text.split("\n") if not x.strip(" ") or not gone(i, x))
            for i, text, _ in rows}


@pytest.mark.parametrize("min_sites", [3, 40])
def test_matches_plain_counting(documents, min_sites):
    rng = random.Random(min_sites)
    lines = [f"line {i}" for i in range(60)] + ["", " ", " line 3 ", "line 3"]
    rows = [(i, "\n".join(rng.choices(lines, weights=[1 / (1 + k) for k in range(64)], k=rng.randint(1, 6))),
             f"site{rng.randint(0, 50)}") for i in range(600)]
    rows += [(600, None, "site1"), (601, "", None), (602, "\n\n", "site2"), (603, "line 1\n" * 20_000, None),
             (None, "line 0\nown words", "site3")]
    docs = documents(rows).withColumnRenamed("lang", "lines_removed")
    found = dedup_lines(docs, min_sites).collect()
    assert set(found[0].asDict()) == set(docs.columns)
    expected = by_hand(rows, min_sites)
    assert {r["doc_id"]: r["text"] for r in found} == expected
    assert any(r["lines_removed"] for r in found)


def test_copies_of_pages_count_as_one(documents, monkeypatch):
    # The texts are made up: pages with edited copies on many sites, and notices on some of all.
    monkeypatch.setattr(line_dedup, "MARGIN", 0.3)  # so that some lines get an exact count and others don't
    rng = random.Random(8)
    line = lambda n: " ".join(f"w{rng.randint(0, 9000)}" for _ in range(n))
    notices, rows, copies = [f"notice {i} here" for i in range(12)], [], set()
    for page in range(60):
        body = [line(12) for _ in range(10)]
        for copy in range(rng.choice([1, 1, 8, 30])):
            copies |= {len(rows)} if copy else set()
            words = [[w if rng.random() > 0.01 or not copy else "new" for w in x.split()] for x in body]
            own = [n for k, n in enumerate(notices) if rng.random() < (k + 1) / 30]
            rows.append((len(rows), "\n".join([" ".join(x) for x in words] + own), f"s{rng.randint(0, 11)}"))
    found = dedup_lines(documents(rows), 8, keep_copied_pages=True).collect()
    assert {r["doc_id"]: r["text"] for r in found} == by_hand(rows, 8, copies)
    assert 0 < len({r["lines_removed"] for r in found}) and copies


def test_nearly_all_copies_are_recognised(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    later = near_copies(docs).where("doc_id <> component_id").select("doc_id")
    found = line_dedup.later_copies(docs.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("doc"), "text"))
    missed = later.join(found, F.col("doc_id") == F.col("doc"), "left_anti").count()
    assert later.count() > 500 and missed <= 0.005 * later.count()


def test_copied_page_stays_once(documents):
    page = "a long first line\nand a second one"
    found = dedup_lines(documents([(i, page, f"s{i % 15}") for i in range(30)] + [(0, page, "s0")])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == [(0, page)] * 2 + [(i, "") for i in range(1, 30)]


def test_empty_table(documents):
    assert dedup_lines(documents([])).collect() == []


def test_licence_lines_of_a_small_table_stay_once(spark, sf001):
    texts = [r["text"] or "" for r in documents_without_spread_lines(spark, sf001).collect()]
    for line in ("Released under the MIT License.", "All rights reserved.",
                 "This work is licensed under the GNU General Public License, version 3."):
        assert sum(line in map(str.strip, text.split("\n")) for text in texts) == 1
