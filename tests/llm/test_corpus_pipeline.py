import os
import random

import corpus_pipeline
from chirpline.llm.jaccard_join import near_copies


def test_each_stage_takes_effect(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    kept, labels = {}, {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf}/labels.parquet").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, sf).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == columns or number == 4
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        if name == "near copies":
            assert near_copies(docs).where("doc_id <> component_id").isEmpty()
        if number == 1:
            assert docs.where("n_chars <> length(text)").isEmpty()
    good = [i for i in kept["quality classifier"] if i in labels]
    assert sum(labels[i] for i in good) > 0.95 * len(good)
    assert sum(labels.values()) - sum(labels[i] for i in good) <= 0.05 * sum(labels.values())
    names = [name for name, _ in corpus_pipeline.STAGES]
    for before, after in zip(names, names[1:]):
        assert set(kept[after]) <= set(kept[before])
    assert len(set(kept["near copies"])) == len(kept["near copies"]) < len(kept["line dedup"])
    assert len(set(kept["source mix"])) < len(kept["source mix"]) == len(kept["token ids"])


def test_training_order_survives_writing(spark, documents, tmp_path):
    docs = documents([(i, "some words " * (1 + i % 7), "abc"[i % 3]) for i in range(900)])
    mixed = corpus_pipeline.mix(spark, docs, "")
    wanted = [r["doc_id"] for r in mixed.collect()]
    # Files of very different sizes, which Spark reads back in another order.
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 70)
    try:
        mixed.write.parquet(f"{tmp_path}/mix")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mix"), "").write.parquet(f"{tmp_path}/ids")
    back = spark.read.parquet(f"{tmp_path}/ids").orderBy("position").collect()
    assert [r["doc_id"] for r in back] == wanted and len({r["position"] for r in back}) == len(wanted)


def test_extra_columns_stay_as_they_are(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{sf}/documents.parquet").selectExpr("*", "'own' AS score", "'own' AS lines_removed")
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_spread_lines, corpus_pipeline.keep_one_of_each,
                  corpus_pipeline.mix):
        rows = stage(spark, docs, sf)
        assert rows.columns == docs.columns
        assert {tuple(r) for r in rows.select("score", "lines_removed").distinct().collect()} == {("own", "own")}


def test_odd_rows_pass_through(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    assert "token_ids" in corpus_pipeline.run(spark, sf).columns
    nothing = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, sf).isEmpty()


def test_edited_copies_on_many_sources_end_as_one(spark, documents):
    # The texts are made up: a page of 40 lines with 30 edited copies, and a notice on it and on other pages.
    rng = random.Random(5)
    line = lambda n: " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    page, notice = [line(rng.choice([4, 8, 40])) for _ in range(40)], ["All rights reserved here", "Terms of use"]
    edited = lambda: "\n".join([" ".join("new" if rng.random() < 0.01 else w for w in x.split()) for x in page] + notice)
    rows = [(0, "\n".join(page + notice), "s0")] + [(i, edited(), f"s{i % 15}") for i in range(1, 31)]
    rows += [(i, "\n".join([line(30), line(12), *notice]), f"s{i % 15}") for i in range(31, 61)]
    left = corpus_pipeline.drop_spread_lines(spark, documents(rows), "")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.keep_one_of_each(spark, left, "").collect()}
    assert set(kept) == {0, *range(31, 61)}
    assert kept[0] == rows[0][1]
    assert all(kept[i] == "\n".join(rows[i][1].split("\n")[:2]) for i in range(31, 61))
