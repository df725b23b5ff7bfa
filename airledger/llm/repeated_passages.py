"""Removing passages that occur earlier, found with an FM-index per shard.

A shard holds the stretches of text whose windows may be equal.  Its words are indexed by a
Burrows-Wheeler transform in a wavelet tree of packed bits; documents are streamed against it by backward
search, which narrows an interval of matching places by one word at a time.  Windows whose
search ends with an interval of several places occur several times, and all but the
earliest are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.arrays import word_bounds
from airledger.llm.storage import documents, stored
from airledger.llm.windows import (
    MULTIPLIER,
    covered,
    find_stretches,
    judged_stretches,
    keyed,
    removed_ranges,
    runs_of,
    shared_stretches,
    whole_runs,
)

ROWS_AT_ONCE = 50_000


def _words_of(off: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word hashes, where each document's begin, and the bytes of every word."""
    starts, ends, row = word_bounds(off, data)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(off), np.int64), starts, ends
    lengths = ends - starts
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.full(int(lengths.max()), MULTIPLIER, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    letters = (data[np.repeat(starts, lengths) + at].astype(np.uint64) + np.uint64(1)) * powers[at]
    hashes = np.add.reduceat(letters, np.cumsum(lengths) - lengths)
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(MULTIPLIER), np.searchsorted(row, np.arange(len(off))), starts, ends


class WaveletTree:
    """Ranks of symbols in a sequence: one level per bit, each stably sorted by the bits above.

    A level takes a bit and a half per symbol: its bits, and how many are set before every 64.
    """

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels = []
        for b in range(self.bits - 1, -1, -1):
            bit = (symbols >> b & 1).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            words = np.zeros(len(bit) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.zeros(len(words), np.int32)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self.levels.append((b, words, before, len(bit) - int(bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where ``at`` leads to in the last level on the symbol's path: its start there plus its rank."""
        for b, words, before, zeros in self.levels:
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & mask)
            at = np.where(symbol >> b & 1, zeros + ones, at - ones)
        return at


class FmIndex:
    """Backward search over sequences of symbols from 1 on, each closed by a 0.

    Suffixes are sorted by their first ``depth`` symbols, which is all that patterns up to
    that length can tell apart.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        rank, size = symbols.astype(np.int64), 1
        while True:
            following = np.concatenate([rank[size:] + 1, np.zeros(min(size, len(rank)), np.int64)])
            key = rank * (int(rank.max()) + 2) + following
            self.places = np.argsort(key, kind="stable")
            ordered = key[self.places]
            rank = np.empty(len(key), np.int64)
            rank[self.places] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            size *= 2
            if size >= depth:
                break
        self.tree = WaveletTree(symbols[self.places - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.first = self.tree.place(np.arange(len(self.smaller) - 1), np.zeros(len(self.smaller) - 1, np.int64))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more symbol in front."""
        shift = self.smaller[symbol] - self.first[symbol]
        return self.tree.place(symbol, low) + shift, self.tree.place(symbol, high) + shift


def later_windows(texts: list[list[bytes]], windows: np.ndarray, order: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text, which of its first ``windows`` windows occur at an earlier place.

    ``order`` (text, 3) gives document and start; windows of one text follow each other.
    """
    numbers: dict[bytes, int] = {}
    symbols = []
    for words in texts:
        symbols += [numbers.setdefault(w, len(numbers) + 1) for w in words]
        symbols.append(0)
    symbols = np.array(symbols, np.int64)
    begin = np.cumsum([len(t) + 1 for t in texts]) - np.array([len(t) + 1 for t in texts])
    text = np.repeat(np.arange(len(texts)), windows)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = begin[text] + inside
    index = FmIndex(symbols, width)
    later = np.zeros(len(start), bool)
    # A window whose search is down to one place occurs nowhere else.
    left = np.arange(len(start))
    low, high = np.zeros(len(start), np.int64), np.full(len(start), len(symbols), np.int64)
    for i in range(width - 1, -1, -1):
        low, high = index.extend(symbols[start[left] + i], low, high)
        several = high - low > 1
        left, low, high = left[several], low[several], high[several]
    if not len(left):
        return np.split(later, np.cumsum(windows)[:-1])
    # Windows with the same interval are equal: the earliest of each stays.
    place = np.stack([order[text[left], 0], order[text[left], 1], order[text[left], 2] + inside[left]], 1)
    sequence = np.lexsort((place[:, 2], place[:, 1], place[:, 0], low))
    leads = np.concatenate([[True], low[sequence][1:] != low[sequence][:-1]])
    lead = sequence[np.maximum.accumulate(np.where(leads, np.arange(len(sequence)), 0))]
    later[left[sequence]] = (place[sequence] != place[lead]).any(1)
    return np.split(later, np.cumsum(windows)[:-1])


def without_earlier_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """What stays of every text once words inside windows that occur earlier are removed.

    Earlier is a smaller id, or the same document and an earlier start; null ids come first.
    Returns ``id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one space.
    Null texts have no words.  Rows repeated with id and text are one document and keep the same
    words; rows that share only their id are ordered by a hash of their texts.
    """
    docs = keyed(docs, id_col, text_col)
    found = shared_stretches(stored(find_stretches(docs, width, 4, _words_of), "passages-stretches"), "passages")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ROWS_AT_ONCE):
            run, content = table["run"].to_numpy(), table["content"].to_numpy()
            once = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (content[1:] != content[:-1])]))
            table = table.take(pa.array(once))
            lowest = np.iinfo(np.int64).min
            order = np.stack([table[c].cast("int64").fill_null(lowest).to_numpy() for c in ("id", "text_key", "start")], 1)
            texts = [t.as_py().split() for t in table["bytes"]]
            later = later_windows(texts, table["windows"].to_numpy().astype(np.int64), order, width)
            cuts = [[{"from": a, "to": b} for a, b in runs_of(f)] for f in later]
            kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(run[once]), pa.array(content[once]), pa.array(cuts, kind)], ["run", "content", "cuts"]
            )

    ranges = removed_ranges(found, judged_stretches(docs, found, judge, "passages"), all_copies=False)

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, r in zip(texts, ranges):
            words = text.as_py().encode().split()
            n = len(words)
            if r.is_valid:
                gone = covered([tuple(x.values()) for x in r.as_py()], n, width)
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            rows.append((n, n - len(words), b" ".join(words).decode()))
        columns = zip(*rows) if rows else [[]] * 3
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_words", "n_removed", "kept"])

    same = docs["id"].eqNullSafe(ranges["id"]) & (docs["text_key"] == ranges["text_key"])
    return docs.join(ranges, same, "left").select(docs["id"], cut("text", "ranges").alias("r")).select("id", "r.*")


def earlier_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 20-word passages that occur earlier."""
    return without_earlier_passages(documents(spark, root)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
