"""Global text dedup and train/test splits."""

from pyspark.sql import functions as F

from chirpline.operators.dedup import dedup_text
from chirpline.operators.split import keyed_split, seeded_split

ROWS = [
    ("10", "a", "x"), ("2", "a", "x"), ("3", "b", ""), ("4", "b", None),
    ("5", "a", "y"), ("5", "a", "y"), ("7", "a", "x"), ("1", "a", "z"),
]


def _df(spark):
    return spark.createDataFrame(ROWS, "item_id string, label string, text string")


def test_blank_mode_keeps_rows_and_first_numeric_id(spark):
    out = dedup_text(_df(spark), "text", "item_id").collect()
    assert len(out) == len(ROWS)
    kept = sorted((r["item_id"], r["text"]) for r in out if r["text"])
    # "2" precedes "10" as a number; exactly one of the two copies of id 5 keeps "y".
    assert kept == [("1", "z"), ("2", "x"), ("5", "y")]
    assert sum(1 for r in out if r["text"] == "") == len(ROWS) - 3


def test_drop_mode_one_row_per_text(spark):
    out = dedup_text(_df(spark), "text", "item_id", mode="drop").collect()
    assert sorted((r["text"], r["item_id"]) for r in out) == [("x", "2"), ("y", "5"), ("z", "1")]


def test_dedup_does_not_depend_on_partitioning(spark):
    base = _df(spark)
    a = sorted(map(tuple, dedup_text(base.repartition(1), "text", "item_id").collect()))
    b = sorted(map(tuple, dedup_text(base.repartition(7, "item_id"), "text", "item_id").collect()))
    # The kept copy of id 5 may differ, but the multiset of rows may not.
    assert a == b


def test_keyed_split_is_a_function_of_the_id(spark):
    df = spark.range(0, 20000).select(F.col("id").cast("string").alias("item_id"))
    one = keyed_split(df.repartition(3), "item_id").collect()
    two = keyed_split(df.repartition(11), "item_id").collect()
    assert dict((r[0], r[1]) for r in one) == dict((r[0], r[1]) for r in two)
    share = sum(1 for r in one if r[1] == "test") / len(one)
    assert abs(share - 0.3) < 3 * (0.21 / len(one)) ** 0.5


def test_seeded_split_share(spark):
    df = spark.range(0, 20000)
    rows = seeded_split(df, 0.7, 28).collect()
    share = sum(1 for r in rows if r["side"] == "test") / len(rows)
    assert abs(share - 0.3) < 3 * (0.21 / len(rows)) ** 0.5


def test_hot_text_is_spread_and_resolved(spark):
    # A third of the rows carry one text; the plan must never cluster rows by text alone.
    rows = [(str(i), "hot" if i % 3 == 0 else f"t{i}") for i in range(3000)]
    rows += [("0", "hot")]  # an exact copy of the winning row
    df = spark.createDataFrame(rows, "item_id string, text string").repartition(6)
    out = dedup_text(df, "text", "item_id")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(text#" in plan and "_dedup_num" in plan
    for line in plan.splitlines():
        if "Window" in line:
            assert "_dedup_num" in line and "_dedup_raw" in line
    kept = [r for r in out.collect() if r["text"] == "hot"]
    assert [r["item_id"] for r in kept] == ["0"]
    assert out.count() == len(rows)
