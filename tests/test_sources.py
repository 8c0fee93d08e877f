"""Readers: the labeled CSV by position, stop words as exact lines."""

import os
import tempfile

from chirpline.plans import training
from chirpline.sources.tables import load_labeled, read_stop_words, stop_word_list

# A made-up labeled file in the original CSV layout.
CSV = """ItemID,Sentiment,SentimentText
1,0,   so sad today
2,1,"happy, happy day"
3,1,great, really
4,x,bad label
5,0,
6,0,So sad today!
"""


def _csv():
    folder = tempfile.mkdtemp(prefix="labeled-")
    path = os.path.join(folder, "train.csv")
    with open(path, "w") as fh:
        fh.write(CSV)
    return path


def test_labels_by_position(spark):
    rows = {r["item_id"]: (r["label"], r["text"]) for r in load_labeled(spark, _csv()).collect()}
    assert rows["2"] == (1, "happy, happy day")
    assert rows["3"] == (1, "great")
    assert rows["4"] == (None, "bad label")
    assert rows["5"] == (0, None)


def test_prepared_fixture(spark):
    out = tempfile.mkdtemp(prefix="prepared-") + "/t"
    prepared = training.prepare_training_set(spark, _csv(), ["so", "the"], out_path=out)
    got = {r["item_id"]: (r["sentiment"], r["text"]) for r in prepared.collect()}
    assert got == {"1": ("0", "sad today"), "2": ("1", "happy happy day"), "3": ("1", "great"),
                   "4": ("x", "bad label"), "5": ("0", ""), "6": ("0", "")}


def test_stop_words_are_exact_lines(spark):
    folder = tempfile.mkdtemp(prefix="words-")
    path = os.path.join(folder, "stop-words.txt")
    with open(path, "w") as fh:
        fh.write("the\nThe\nand \nthe\n\nnot\n")
    words = read_stop_words(spark, path)
    assert sorted(r["word"] for r in words.collect()) == ["", "The", "and ", "not", "the"]
    assert stop_word_list(words) == ["", "The", "and ", "not", "the"]
