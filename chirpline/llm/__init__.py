"""Operators that prepare text corpora for training language models.

Every module holds one operator on a table of documents or vectors and one job
that applies it to a whole table, ``(spark, data_dir) -> DataFrame``.
"""
