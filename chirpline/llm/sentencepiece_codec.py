"""SentencePiece encoding and decoding by shortest paths through a transducer.

The transducer of a byte-pair model is composed of three parts:

* the normaliser writes spaces as U+2581 and puts one in front;
* the lexicon has an arc for every piece, and for a character without a piece one
  that writes its bytes;
* the grammar weighs each arc by the piece before it: nothing if the merges of the
  model leave the two as they are, infinity if they would merge across the border.

Composed with a text, this leaves a single path of finite weight, which is the
model's encoding: pieces that are stable next to each other are stable together.
So the best path to each character has one last piece, and the search in the
(min, +) semiring keeps one state per character.

No piece holds a space after another character, so every word is a text of its
own; workers keep the paths of the words that they have seen.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.llm.token_counts import SAFE_CUT, model_file
from chirpline.session import ship_package
from chirpline.sources.tables import read_table

SPACE = "▁"
KEPT_WORDS, KEPT_PAIRS, KEPT_LENGTH = 400_000, 1_000_000, 40
TEXTS_AT_ONCE = 512
LONG_LISTS = pa.large_list(pa.int32())
NORMAL, UNKNOWN, CONTROL, BYTE, BYTE_PAIR_MODEL = 1, 2, 3, 6, 2


class Transducer:
    """The compiled transducer of a SentencePiece model (``model``: the file's bytes)."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        normaliser, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        if (proto.trainer_spec.model_type != BYTE_PAIR_MODEL or not proto.trainer_spec.byte_fallback
                or normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
                or not normaliser.add_dummy_prefix or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("needs a byte-pair model with byte fallback and plain white space, "
                             "without character maps or user-defined pieces")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        # Reading back from a character, no piece can be found beyond what is none's ending.
        self.endings = {piece[i:] for piece in self.ids for i in range(len(piece))}
        # What each id writes when decoded.
        self.written = pa.array([p.piece.replace(SPACE, " ").encode() if p.type == NORMAL
                                 else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                                 else " ⁇ ".encode() if p.type == UNKNOWN else b"" for p in proto.pieces],
                                pa.large_binary())
        self.halves: dict[str, tuple[str, str]] = {}
        self.paths: dict[str, bytes] = {}
        self.stable_pairs: dict[tuple[str, str], bool] = {}

    def merges(self, text: str) -> list[str]:
        """Merge the characters of a short text: the best pair first, the leftmost of equals.

        The pieces that the last merge joined are noted in ``halves``.
        """
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            self.halves[text] = parts[-at], parts[1 - at]
            parts[-at:2 - at] = ["".join(parts[-at:2 - at])]
        return parts

    def stable(self, left: str, right: str) -> bool:
        """Whether the merges of the model leave two neighbouring pieces as they are."""
        known = self.stable_pairs.get((left, right))
        if known is None:
            if len(self.stable_pairs) >= KEPT_PAIRS:
                self.stable_pairs.clear()
            # Runs of spaces all have one score, so there the merges themselves must tell.
            known = self.stable_pairs[left, right] = (
                self.merges(left + right) == [left, right] if SPACE * 2 in left + right
                else self._never_joined(left, right))
        return known

    def _never_joined(self, left: str, right: str) -> bool:
        """Go back through the merges that made two pieces, the latest first.

        The pieces would have joined if at any time what stood at the border made a
        better pair than the merge that came next.
        """
        scores, next_score, leftmost = self.scores, -np.inf, False
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > next_score or leftmost and joined == next_score):
                return False
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and scores[left] < scores[right]:
                piece, leftmost = left, False
            else:
                piece, leftmost = right, True
            next_score = scores[piece]
            if piece not in self.halves:
                self.merges(piece)
            if leftmost:
                right = self.halves[piece][0]
            else:
                left = self.halves[piece][1]

    def path(self, text: str) -> bytes:
        """The ids on the shortest path for a normalised text, as packed 32-bit numbers."""
        ids, endings, stable = self.ids, self.endings, self.stable
        best: list[str] = [""]  # the last piece on the best path to each character
        for end in range(1, len(text) + 1):
            start, piece = end - 1, text[end - 1]
            while start and not ((piece in ids or start == end - 1) and stable(best[start], piece)):
                start -= 1
                piece = text[start:end]
                if piece not in endings:
                    raise AssertionError("every text has a path")
            best.append(piece)
        path, end = array("i"), len(text)
        while end:
            piece = best[end]
            if piece in ids:
                path.append(ids[piece])
            else:
                path.extend(self.bytes[b] for b in reversed(piece.encode()))
            end -= len(piece)
        path.reverse()
        return path.tobytes()

    def word(self, word: str) -> bytes:
        """The path of a word after a space, kept for the next time."""
        found = self.paths.get(word)
        if found is None:
            found = self.path(SPACE + word.replace(" ", SPACE))
            if len(word) <= KEPT_LENGTH:
                if len(self.paths) >= KEPT_WORDS:
                    self.paths.clear()
                self.paths[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text, as packed 32-bit numbers."""
        if not text:
            return b""
        plain = text[0] != " " != text[-1] and "  " not in text and SPACE not in text
        return b"".join(map(self.word, text.split(" ") if plain else SAFE_CUT.split(text)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of some lists of ids; bytes that aren't UTF-8 become U+FFFD, null the empty text."""
        ids = pc.fill_null(ids.cast(LONG_LISTS), pa.scalar([], LONG_LISTS))
        parts = pa.LargeListArray.from_arrays(ids.offsets, self.written.take(ids.values))
        joined = pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))
        try:
            texts = joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.large_string())
        return pc.replace_substring_regex(texts, r"\A ", "").cast(pa.string())


@lru_cache(maxsize=2)
def transducer(model: bytes) -> Transducer:
    """The compiled model, kept by a worker for its next tasks."""
    return Transducer(model)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                     keep: tuple[str, ...] = (), decoded: bool = False) -> DataFrame:
    """``doc_id, n_tokens, token_ids``: the encoding of each whole text.

    Without begin or end tokens. Null texts count as empty and have no tokens.
    Repeated rows each give a row; other columns are not read. An empty table
    gives an empty result.

    The columns named in ``keep`` follow as they are. With ``decoded``, a last column
    ``decoded`` holds the text that the ids give again, so a lossy encoding would show.
    """
    with open(model_path, "rb") as file:
        model = file.read()  # a tokenizer has a fixed vocabulary: well under 10 MB
    names = ["doc_id", "n_tokens", "token_ids", *keep, *["decoded"] * decoded]

    def encode(batches):
        machine = transducer(model)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                ids = [machine.encode(text or "") for text in batch.column(1).to_pylist()]
                counts = np.array([len(i) // 4 for i in ids])
                tokens = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), np.frombuffer(b"".join(ids), np.int32))
                texts = [machine.decode(tokens)] if decoded else []
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()), tokens, *batch.columns[2:], *texts], names=names)

    ship_package(docs.sparkSession)
    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string").alias("_text"), *keep).mapInArrow(
        encode, "doc_id long, n_tokens long, token_ids array<int>" + kept + ", decoded string" * decoded)


def decode_documents(encoded: DataFrame, model_path: str, id_col: str = "doc_id",
                     ids_col: str = "token_ids") -> DataFrame:
    """``doc_id, text``: the text behind each array of ids; null gives the empty text."""
    with open(model_path, "rb") as file:
        model = file.read()

    def decode(batches):
        machine = transducer(model)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([batch.column(0), machine.decode(batch.column(1))],
                                                 names=["doc_id", "text"])

    ship_package(encoded.sparkSession)
    return encoded.select(F.col(id_col).cast("long"), F.col(ids_col).cast("array<int>")).mapInArrow(
        decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as ids of the 32k-piece model, with a digest of the text that they decode to."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), model_file("piece_bpe_32k.model"),
                               decoded=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))
