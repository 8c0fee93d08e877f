import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("n_chars", T.IntegerType())])


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, or from (doc_id, text, source) rows."""
    def build(rows):
        full = [(i, r, "en", f"s{i % 3}", len(r or "")) if r is None or isinstance(r, str)
                else (r[0], r[1], "en", r[2], len(r[1] or "")) for i, r in enumerate(rows)]
        return spark.createDataFrame(full, DOCUMENTS)
    return build
