"""Laws the jobs promise, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from chirpline.plans import feeds, models, polls, posts, training
from chirpline.streaming import jobs


def test_dedup_clean_text_laws(spark, sf001):
    out = posts.dedup_clean_text(spark, sf001)
    labeled = spark.read.parquet(f"{sf001}/labeled_posts.parquet")
    assert out.count() == labeled.count()
    kept = [r["text"] for r in out.where("text <> ''").collect()]
    assert len(kept) == len(set(kept))
    cleaned = {r["text"] for r in posts.clean_post_text(spark, sf001).collect() if r["text"]}
    assert set(kept) == cleaned
    drop = {(r["text"], r["item_id"]) for r in posts.dedup_clean_text_drop(spark, sf001).collect()}
    assert drop == {(r["text"], r["item_id"]) for r in out.where("text <> ''").collect()}


def test_keyed_split_share_on_posts(spark, sf001):
    sides = posts.keyed_holdout_split(spark, sf001).select("item_id", "side").distinct().collect()
    n = len(sides)
    share = sum(1 for r in sides if r["side"] == "test") / n
    assert abs(share - 0.3) <= 3 * (0.21 / n) ** 0.5


def test_failures_complement_parsed_polls(spark, sf001):
    all_polls = {r[0] for r in spark.read.parquet(f"{sf001}/feed_polls.parquet")
                 .select("poll_id").distinct().collect()}
    failed = {r["poll_id"] for r in polls.feed_poll_failures(spark, sf001).collect()}
    parsed = {r["poll_id"] for r in polls.feed_entry_rows(spark, sf001).collect()}
    assert not failed & parsed
    assert parsed <= all_polls - failed


def test_saved_model_scores_consistently(spark, sf001):
    scored = models.score_with_saved_model(spark, sf001).collect()
    by_text = {}
    for r in scored:
        assert (r["prediction"] == 1.0) == (r["margin"] > 0)
        by_text.setdefault(r["text"], set()).add(r["prediction"])
    assert all(len(v) == 1 for v in by_text.values())


def test_approx_distinct_within_five_percent(spark, sf001):
    texts = feeds.entry_title_text(spark, sf001)
    exact = {r[0]: r[1] for r in texts.groupBy("feed_url")
             .agg(F.countDistinct("text")).collect()}
    for r in feeds.approx_distinct_clean_titles(spark, sf001).collect():
        assert abs(r["approx_distinct"] - exact[r["feed_url"]]) <= 0.05 * exact[r["feed_url"]]


def test_stream_dedup_keeps_each_text_once(spark, sf001):
    out = jobs.dedup_text_stream(spark, sf001).collect()
    texts = [r["text"] for r in out]
    assert len(texts) == len(set(texts))
    assert set(texts) == {r[0] for r in feeds.entry_title_text(spark, sf001)
                          .select("text").distinct().collect()}


def test_classify_feed_stream_laws(spark, sf001):
    out = jobs.classify_feed_stream(spark, sf001).persist()
    words = posts.stop_words_of(spark, sf001)
    new = feeds.title_text(feeds.new_entries(spark, sf001), words,
                           ("tag", "feed_url", "uri", "title"))
    texts = [r["text"] for r in out.collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) == {r[0] for r in new.select("text").distinct().collect()}
    carried = {tuple(r) for r in new.select("text", "tag", "feed_url", "title").collect()}
    assert all((r["text"], r["tag"], r["feed_url"], r["title"]) in carried for r in out.collect())
    model = training.load_model(training.model_path(spark, posts.labeled_path(sf001)))
    again = training.predict(model, out.select("text", F.col("prediction").alias("seen")))
    assert again.where(F.col("seen") != F.col("prediction")).count() == 0
    totals = jobs.sentiment_by_tag(spark, sf001).agg(F.sum("n_posts")).first()[0]
    assert totals == len(texts)


def test_title_text_reads_only_needed_columns(spark, sf001):
    plan = feeds.entry_title_text(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<feed_url:string,poll_id:bigint,uri:string,title:string>" in plan
    assert "PushedFilters: [IsNotNull(title)]" in plan
    # The cleaning expression is evaluated once (not copied into a filter).
    assert plan.count("array_join(") == 1


def test_production_model_on_held_out_posts(spark, sf001):
    scored = models.train_and_score_holdout(spark, sf001).collect()
    accuracy = sum(r["prediction"] == r["label"] for r in scored) / len(scored)
    assert accuracy >= 0.70 and {r["prediction"] for r in scored} == {0.0, 1.0}
    report = models.holdout_metrics(spark, sf001).first()
    assert report["n"] == len(scored) and abs(report["accuracy"] - accuracy) < 1e-9
    trained = models.train_sentiment_model(spark, sf001).first()
    assert trained["n_rows"] > len(scored) and trained["num_features"] == 5000


def test_margin_curve_falls_to_full_recall(spark, sf001):
    curve = models.margin_threshold_curve(spark, sf001).orderBy(F.desc("threshold")).collect()
    recalls = [r["recall"] for r in curve]
    assert recalls == sorted(recalls) and recalls[-1] == 1.0
    assert len({r["auc"] for r in curve}) == 1 and curve[0]["auc"] > 0.7


def test_flagged_documents_by_source(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = docs.join(labels, "doc_id").where("doc_id % 10 >= 7").count()
    assert models.flagged_by_source_documents(spark, sf001).agg(F.sum("n_docs")).first()[0] == held_out


def test_random_split_keeps_all_rows(spark, sf001):
    rows = posts.seeded_random_split(spark, sf001)
    shares = {r["side"]: r["count"] for r in rows.groupBy("side").count().collect()}
    assert set(shares) == {"train", "test"}
    assert abs(shares["test"] / sum(shares.values()) - 0.3) < 0.05


def test_streams_give_what_batches_do(spark, sf001):
    archived = jobs.archive_new_entries(spark, sf001)
    assert archived.count() == feeds.new_entries(spark, sf001).count()
    scored = [r["text"] for r in jobs.score_stream(spark, sf001).collect()]
    assert len(scored) == len(set(scored)) == jobs.dedup_text_stream(spark, sf001).count()
    windowed = jobs.dedup_text_within_window(spark, sf001).collect()
    assert {r["text"] for r in windowed} == set(scored)


def test_parsed_polls_have_the_full_schema(spark, sf001):
    parsed = polls.parse_feed_polls(spark, sf001)
    assert {"source", "links", "content", "authors", "published_ms"} <= set(parsed.columns)
    assert parsed.count() == polls.feed_entry_rows(spark, sf001).count() > 0


def test_interrupted_save_is_trained_again(spark, sf0001):
    path, words = posts.labeled_path(sf0001), posts.stop_words_of(spark, sf0001)
    saved = training.saved_model(spark, path, words)
    marker, fs = training.hadoop_path(spark, f"{saved}/{training.FINISHED}")
    written = fs.getFileStatus(marker).getModificationTime()
    assert training.saved_model(spark, path, words) == saved
    assert fs.getFileStatus(marker).getModificationTime() == written
    fs.delete(marker, False)
    training.load_model(training.saved_model(spark, path, words))
    assert fs.exists(marker)
    training.saved_model(spark, path, [*words, "another"])
    assert fs.getFileStatus(marker).getModificationTime() > written
