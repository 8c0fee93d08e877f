"""Jobs against their reference SQL, run by DuckDB over the same tables at sf0.01."""

import math
import os

import duckdb
import pytest

from chirpline.plans import feeds, judged, posts, reach
from chirpline.streaming import jobs

TABLES = ["labeled_posts", "stop_words", "judged_posts", "feed_entries", "tag_requests"]

CASES = [
    (posts.load_labeled_posts, posts.LABELED_POSTS_WITH_LABEL_SQL),
    (posts.stop_word_set, posts.DISTINCT_STOP_WORDS_SQL),
    (posts.clean_post_text, posts.CLEANED_POST_TEXT_SQL),
    (posts.clean_post_text_light, posts.LIGHT_CLEANED_POST_TEXT_SQL),
    (posts.clean_tokens, posts.CLEAN_TOKEN_LISTS_SQL),
    (posts.dedup_clean_text, posts.FIRST_TEXT_BLANKED_SQL),
    (posts.dedup_clean_text_drop, posts.FIRST_ROW_PER_TEXT_SQL),
    (posts.prepare_training_set, posts.PREPARED_POSTS_SQL),
    (posts.preview_rows, posts.PREVIEW_OF_PREPARED_SQL),
    (posts.keyed_holdout_split, posts.KEYED_SIDES_SQL),
    (feeds.entry_title_text, feeds.TITLE_TEXTS_SQL),
    (feeds.feed_urls_from_tags, feeds.FEED_URLS_SQL),
    (posts.tokenize_text, posts.TOKENS_OF_PREPARED_SQL),
    (jobs.new_entries_stream, feeds.NEW_ENTRIES_SQL),
    (judged.prediction_pairs, judged.JUDGED_PAIRS_SQL),
    (judged.pair_accuracy, judged.PAIR_ACCURACY_SQL),
    (judged.precision_by_threshold, judged.PRECISION_AT_EACH_SCORE_SQL),
    (judged.recall_by_threshold, judged.RECALL_AT_EACH_SCORE_SQL),
    (judged.area_under_roc, judged.ROC_AREA_SQL),
    (judged.judged_confusion, judged.CONFUSION_COUNTS_SQL),
    (judged.judged_sample_agreement_by_judge, judged.AGREEMENT_BY_JUDGE_SQL),
    (feeds.new_entries, feeds.NEW_ENTRIES_SQL),
    (feeds.new_entries_published_fallback, feeds.NEW_ENTRIES_PUBLISHED_FALLBACK_SQL),
    (reach.repost_spread, reach.REPOST_SPREAD_SQL),
    (reach.unfollowed_hashtags, reach.UNFOLLOWED_HASHTAGS_SQL),
]


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, list):
            out.append(tuple(v))
        elif isinstance(v, float):
            out.append(None if math.isnan(v) else round(v, 9))
        else:
            out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """A data folder and a DuckDB connection with its tables as views.

    ``odd`` (nulls, repeated rows and keys) is used when the data folder has it.
    """
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    folder, duck = tables
    df = job(spark, folder)
    rel = duck.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got = sorted((_norm(r) for r in df.collect()), key=repr)
    want = sorted((_norm(r) for r in rel.fetchall()), key=repr)
    assert got == want
