"""Posts and hashtags over feeds, on small rows made up for the tests."""

import pytest

from chirpline.plans import reach

ENTRY = "feed_url string, poll_id long, fetched_ms long, uri string, title string, published_ms long"


@pytest.fixture
def tables(spark, tmp_path):
    def write(entries, tag_args=()):
        spark.createDataFrame(entries, ENTRY).write.parquet(f"{tmp_path}/feed_entries.parquet")
        spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
        requests = [(i, arg, None) for i, arg in enumerate(tag_args)]
        spark.createDataFrame(requests, "request_id long, tag_arg string, search_prefix string").write.parquet(
            f"{tmp_path}/tag_requests.parquet")
        return str(tmp_path)
    return write


def test_spread_counts_feeds_from_their_earliest_time(spark, tables):
    folder = tables([
        ("b", 1, 900, "1", "Green door opens #x", 100), ("b", 2, 950, "1", "Green door opens #x", 100),
        ("a", 1, 100, "2", "RT @me: green DOOR opens", None), ("c", 1, 999, "3", "the green door opens", 700),
        ("c", 2, 999, "4", "green door opens", 400), ("a", 1, 5, "5", "only here", 5), ("a", 2, 6, "5", "only here", 5),
        ("a", 1, 5, None, None, 5), ("b", 1, 5, None, " #x ", 5)])
    assert [tuple(r) for r in reach.repost_spread(spark, folder).collect()] == [("green door opens", 3, "a", 100, 300)]


def test_hashtags_that_no_request_follows(spark, tables):
    folder = tables([
        ("a", 1, 1, "1", "warm rain #Café #café #rain", 1), ("b", 1, 1, "2", "RT @me: warm rain #CAFÉ #rain", 1),
        ("b", 2, 1, "3", "cold snow#a_1-b ##twice # none", 1), ("b", 2, 1, "4", "#lonely", 1), ("b", 2, 1, "5", None, 1)],
        ["##RAIN , other", None, ""])
    got = {tuple(r) for r in reach.unfollowed_hashtags(spark, folder).collect()}
    assert got == {("café", 1, 2), ("a_1", 1, 1), ("twice", 1, 1)}


def test_no_entries(spark, tables):
    folder = tables([])
    assert reach.repost_spread(spark, folder).count() == reach.unfollowed_hashtags(spark, folder).count() == 0
