"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search finds the most likely sequence of pieces.  It keeps only a window of
positions: no piece is longer than the longest of the vocabulary, so all surviving
paths soon run through one common boundary, and the ids before it are final.
Characters outside the vocabulary are written as their UTF-8 bytes, so decoding
restores every text exactly.

A unigram model gives each piece its logarithmic probability, and the ids are those that
SentencePiece itself finds for texts that it does not normalise.  A merge list has ranks only; its
pieces are priced by Zipf's law from their rank, so their ids differ from those of merging.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import sys
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.storage import documents

SPACE = "▁"
# Stands for a literal U+2581 of a text; a lone surrogate cannot occur in one.
LITERAL = "\udc81"
NEVER = -math.inf
# Words whose pieces a task remembers before it starts over.
REMEMBERED = 1_000_000


def read_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model file; by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class KnownWords(dict):
    """Ids of words, without their leading space, as bytes; new short words are searched once."""

    def __init__(self, codec: PieceCodec):
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        ids = self.codec.search(SPACE + word.replace(SPACE, LITERAL).replace(" ", SPACE)).tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids


class PieceCodec:
    """Encodes and decodes with the pieces of one model."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        scores = [sp.get_score(i) for i in plain]
        if all(s == int(s) for s in scores):
            # Ranks count down from 0.
            scores = [-math.log(2 - s) for s in scores]
        self.score = {names[i]: (s, i) for i, s in zip(plain, scores)}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(sp.is_unknown(i) for i in self.byte_ids):
            raise ValueError("the model has no byte pieces, so texts could not be restored")
        # The price of a character that no piece has, however many bytes it takes.
        self.byte_score = min(scores) - 10.0
        self.bytes = [b""] * n
        for i in plain:
            self.bytes[i] = names[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.longest = max(map(len, self.score))
        # Beginnings of pieces, so that a search stops where no longer piece can follow.
        self.table = {p[:i]: None for p in self.score for i in range(1, len(p))} | self.score
        # If no piece runs from a word into the next space, texts can be searched word by word.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.score)
        self.known = KnownWords(self)

    def search(self, text: str) -> array:
        """Ids of the best path, committed whenever all open paths share a boundary."""
        out = array("i")
        find, longest, n = self.table.get, self.longest, len(text)
        done, open_until, look_at = 0, 0, 8 * longest
        # Per boundary from ``done`` on: best score, and where its last piece begins with that piece's ids.
        best, back = [0.0] + [NEVER] * longest, [None] * (longest + 1)
        for i in range(n):
            at = i - done
            if i == open_until and at:
                # No piece crosses this boundary.
                self._commit(out, back, at)
                done, at = i, 0
                best, back = [0.0] + [NEVER] * longest, [None] * (longest + 1)
            elif at >= look_at:
                shared = self._shared(back, at)
                if shared:
                    self._commit(out, back, shared)
                    done, at = done + shared, at - shared
                    best = best[shared:]
                    back = [None] + [b and (b[0] - shared, b[1]) for b in back[shared + 1 :]]
                look_at = max(8 * longest, 2 * at)
            best.append(NEVER)
            back.append(None)
            here, to = best[at], at
            for end in range(i + 1, n + 1):
                found = find(text[i:end], NEVER)
                to += 1
                if found:
                    if found is NEVER:
                        break
                    value = here + found[0]
                    if value > best[to]:
                        best[to] = value
                        back[to] = (at, found[1])
                        if end > open_until:
                            open_until = end
            if back[at + 1] is None:
                c = text[i]
                raw = SPACE.encode() if c == LITERAL else c.encode()
                best[at + 1] = here + self.byte_score
                back[at + 1] = (at, tuple(self.byte_ids[b] for b in raw))
                open_until = max(open_until, i + 1)
        if n > done:
            self._commit(out, back, n - done)
        return out

    @staticmethod
    def _commit(out: array, back: list, at: int) -> None:
        ids = []
        while at:
            at, piece = back[at]
            ids.append(piece)
        for piece in reversed(ids):
            if isinstance(piece, tuple):
                out.extend(piece)
            else:
                out.append(piece)

    def _shared(self, back: list, at: int) -> int:
        """The last boundary that the paths to all open boundaries run through."""
        ends = {i for i in range(at, len(back)) if i == at or back[i]}
        ends |= {i for i in range(max(1, at - self.longest), at) if back[i]}
        while len(ends) > 1:
            last = max(ends)
            ends.discard(last)
            ends.add(back[last][0] if last else 0)
        return ends.pop()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, which is given a leading space; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        if not self.by_word:
            words = [text]
        elif "  " in text or text[0] == " " or text[-1] == " ":
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids) -> str:
        """The text of a sequence of ids, without the leading space that encoding adds."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist() if isinstance(ids, np.ndarray) else ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _lists(values: list[np.ndarray | None]) -> pa.Array:
    lengths = [0 if v is None else len(v) for v in values]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.int32), *(v for v in values if v is not None)])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat), mask=pa.array([v is None for v in values]))


def _codec(model: bytes) -> PieceCodec:
    """This process's codec for ``model``: a worker's later tasks find the words that its earlier ones have met."""
    kept = sys.__dict__.setdefault("_airledger_codecs", {})
    name = hashlib.sha256(model).digest()
    if name not in kept:
        kept.clear()
        kept[name] = PieceCodec(model)
    return kept[name]


def encoder(model: bytes):
    """A column function from texts to their ids, and whether the ids give the text back; null for null texts."""

    @F.arrow_udf("struct<ids:array<int>,restored:boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        codec, ids, restored = _codec(model), [], []
        for text in texts:
            text = text.as_py()
            ids.append(None if text is None else codec.encode(text))
            restored.append(None if text is None else codec.decode(ids[-1]) == text)
        return pa.StructArray.from_arrays([_lists(ids), pa.array(restored, pa.bool_())], ["ids", "restored"])

    return encode


def decoder(model: bytes):
    """A column function from ids to their text; null for null ids."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([None if x.as_py() is None else codec.decode(x.as_py()) for x in ids], pa.string())

    return decode


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids``, ``n_ids`` and ``restored`` of every row, repeated ones included; other columns are left out.

    A null text has null ids, an empty one none; a text of any length is encoded whole.
    """
    encoded = docs.select(F.col(id_col), encoder(model)(text_col).alias("encoded"))
    return encoded.select(
        id_col, "encoded.ids", F.when(F.col("encoded.ids").isNotNull(), F.size("encoded.ids")).alias("n_ids"), "encoded.restored"
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, checked to give its text back."""
    return encode_documents(documents(spark, root), read_model())
