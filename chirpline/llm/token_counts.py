"""Token counts of whole texts, as a SentencePiece model gives them.

Texts reach the tokenizer in Arrow batches and only their lengths come back.
Within a task the texts are dealt into calls of about equal size in bytes, and
a long text is cut where no piece of the model can span the cut, so that memory
stays bounded and the count is that of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.session import ship_package
from chirpline.sources.tables import read_table

COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
CALL_CHARS = 1 << 20
PIECE_CHARS = 1 << 16
# One space between two words. Pieces hold white space only at their start or
# throughout, so none spans the place before such a space; U+2581 is how the
# model writes a space.
SAFE_CUT = re.compile("(?<=[^ ▁]) (?=[^ ])")


def model_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` into parts whose token counts add up to that of the text.

    Parts have at least ``size`` characters, but for the last, and end at the
    next safe place. The space at a cut is left out: the tokenizer puts one in
    front of whatever it encodes.
    """
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def balanced_calls(texts: Iterable[str], size: int = CALL_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Lists of about ``size`` characters of text parts, with the number of each part's text."""
    owners, parts, held = [], [], 0
    for number, text in enumerate(texts):
        for part in safe_pieces(text):
            owners.append(number)
            parts.append(part)
            held += len(part)
            if held >= size:
                yield owners, parts
                owners, parts, held = [], [], 0
    if parts:
        yield owners, parts


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``n_tokens`` has no begin, end or other added tokens. ``over_limit`` tells
    whether it exceeds ``limit``. A null text counts as empty: no bytes, no
    tokens. Repeated rows each give a row; other columns are not read, so their
    names don't matter. An empty table gives an empty result.
    """
    with open(model_path, "rb") as file:
        model = file.read()  # a tokenizer has a fixed vocabulary: well under 10 MB

    def count(batches):
        import sentencepiece
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            totals = [0] * len(texts)
            for owners, parts in balanced_calls(value.as_py() for value in texts):
                for owner, ids in zip(owners, encoder.encode(parts, num_threads=1)):
                    totals[owner] += len(ids)
            tokens = pa.array(totals, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.cast(pc.binary_length(texts), pa.int64()), tokens,
                 pc.greater(tokens, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        count, COUNTS_SCHEMA)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the 32k-piece model; over 4,096 exceed a context window."""
    return count_tokens(read_table(spark, data_dir, "documents"), model_file("piece_bpe_32k.model"))
