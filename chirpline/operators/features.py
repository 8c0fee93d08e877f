"""Model features: tokens and hashed term counts, as the model computes them."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenize(df: DataFrame, input_col: str = "text", output_col: str = "tokens") -> DataFrame:
    """Lower-case and split at single white-space characters (MLlib ``Tokenizer``)."""
    return Tokenizer(inputCol=input_col, outputCol=output_col).transform(df)


def hashed_features(df: DataFrame, tokens_col: str = "tokens", output_col: str = "features",
                    num_features: int = 5000) -> DataFrame:
    """Raw hashed term counts (MLlib ``HashingTF``: MurmurHash3, seed 42)."""
    return HashingTF(inputCol=tokens_col, outputCol=output_col,
                     numFeatures=num_features).transform(df)


def vector_entries(df: DataFrame, vector_col: str, index_col: str = "bucket",
                   value_col: str = "count") -> DataFrame:
    """One row per stored entry of a vector column (its sparse form).

    Reads the vector's stored fields, so the dense array is never built.
    """
    parsed = F.unwrap_udt(vector_col)
    others = [c for c in df.columns if c != vector_col]
    sparse = F.arrays_zip(parsed["indices"].alias("i"), parsed["values"].alias("x"))
    dense = F.transform(parsed["values"], lambda x, i: F.struct(i.alias("i"), x.alias("x")))
    entries = F.when(parsed["type"] == 0, sparse).otherwise(dense)
    return (df.select(*others, F.explode(entries).alias("_e"))
              .where(F.col("_e.x") != 0)
              .select(*others, F.col("_e.i").cast("int").alias(index_col),
                      F.col("_e.x").alias(value_col)))


def hashed_term_counts(df: DataFrame, text_col: str, num_features: int = 5000,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep..., bucket, count``: non-zero hashed counts of each row's tokens."""
    tokens = tokenize(df.select(*keep, text_col), text_col, "_tokens")
    feats = hashed_features(tokens, "_tokens", "_features", num_features)
    return vector_entries(feats.select(*keep, "_features"), "_features")
