"""Removing long repeated byte strings with a column-wise Burrows-Wheeler construction.

Stretches of text that may share a string are laid out in rows, aligned at the run of
bytes they have in common, and sorted from the last column to the first: every round puts
one more byte in front of each row's suffix.  The bytes of a column in the order of the
suffixes behind it are that column's part of the collection's Burrows-Wheeler transform;
sorting by it stably gives the next order, and common prefixes grow by one or break off.
Equal strings stand in equal columns, so suffixes of different columns need no order.  The
columns lie in a file that is read once from its end, so memory holds a few numbers a row.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.storage import documents, stored
from airledger.llm.windows import covered, find_stretches, judged_stretches, keyed, removed_ranges, runs_of, shared_stretches, whole_runs

# Stands beside the texts; no byte of UTF-8 has this value.
OUTSIDE = 0xFF
ROWS_AT_ONCE = 50_000


def _bytes_of(off: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    at = np.arange(len(data))
    return data, off, at, at + 1


class Columns:
    """Aligned texts, one column after the other in a scratch file."""

    def __init__(self, texts: list, lead: np.ndarray):
        self.before = int(lead.max())
        self.width = int(max(len(t) + self.before - a for t, a in zip(texts, lead.tolist())))
        self.file = tempfile.TemporaryFile()
        self.cells = np.memmap(self.file, np.uint8, "w+", shape=(self.width, len(texts)))
        block = 4096
        for i in range(0, len(texts), block):
            part = np.full((min(block, len(texts) - i), self.width), OUTSIDE, np.uint8)
            for r, text in enumerate(texts[i : i + block]):
                start = self.before - int(lead[i + r])
                part[r, start : start + len(text)] = np.frombuffer(text, np.uint8)
            self.cells[:, i : i + block] = part.T

    def common(self, column: int, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Bytes that the rows a[i] and b[i] share from a column on, up to ``most``."""
        out = np.zeros(len(a), np.int32)
        left = np.arange(len(a))
        for c in range(column, min(column + most, self.width)):
            cells = self.cells[c]
            left = left[cells[a[left]] == cells[b[left]]]
            if not len(left):
                break
            out[left] += 1
        return out


def repeated_windows(groups: np.ndarray, texts: list, lead: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Which of each row's first ``windows`` strings of ``width`` bytes another row of its group also has.

    Returns one row of flags per text, for windows 0, 1, ...
    """
    columns = Columns(texts, lead)
    order = np.argsort(groups, kind="stable")
    _, group = np.unique(groups, return_inverse=True)
    shared = np.zeros(len(texts), np.int32)
    flags = np.zeros((len(texts), int(windows.max())), bool)
    begin = columns.before - lead
    for c in range(columns.width - 1, -1, -1):
        inserted = columns.cells[c][order]
        key = group[order] * 256 + inserted
        if np.all(key[1:] >= key[:-1]):
            broken = np.zeros(len(order), bool)
        else:
            moved = np.argsort(key, kind="stable")
            key, order = key[moved], order[moved]
            broken = np.concatenate([[False], np.diff(moved) != 1])
            shared = shared[moved]
        same = np.concatenate([[False], key[1:] == key[:-1]])
        shared = np.where(same, np.minimum(shared + 1, width), 0).astype(np.int32)
        again = np.flatnonzero(same & broken)
        if len(again):
            shared[again] = columns.common(c, order[again - 1], order[again], width)
        long = shared >= width
        if long.any():
            long[:-1] |= long[1:]
            rows = order[long]
            window = c - begin[rows]
            inside = (window >= 0) & (window < windows[rows])
            flags[rows[inside], window[inside]] = True
    return flags


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 400) -> DataFrame:
    """What stays of every text once bytes inside repeated strings of ``width`` bytes are removed.

    Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes.  A string counts as repeated if it starts anywhere else, in the same text too.
    Null texts are empty; repeated rows are documents of their own, so each repeats the other.
    """
    docs = keyed(docs, id_col, text_col)
    found = shared_stretches(stored(find_stretches(docs, width, 64, _bytes_of), "repeats-stretches"), "repeats")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ROWS_AT_ONCE):
            run, content = table["run"].to_numpy(), table["content"].to_numpy()
            # Repeated rows of a document bring the same stretch several times.
            once = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (content[1:] != content[:-1])]))
            table = table.take(pa.array(once))
            texts = [memoryview(t.as_buffer()) for t in table["bytes"]]
            lead, windows = table["low"].to_numpy().astype(np.int64), table["windows"].to_numpy()
            flags = repeated_windows(run[once], texts, lead, windows, width)
            cuts = [[{"from": a, "to": b} for a, b in runs_of(f)] for f in flags]
            kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(run[once]), pa.array(content[once]), pa.array(cuts, kind)], ["run", "content", "cuts"]
            )

    ranges = removed_ranges(found, judged_stretches(docs, found, judge, "repeats"), all_copies=True)

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, r in zip(texts, ranges):
            data = text.as_py().encode()
            gone = covered([tuple(x.values()) for x in r.as_py() or []], len(data), width)
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data
            rows.append((len(data), len(data) - len(kept), len(runs_of(gone)), kept))
        columns = zip(*rows) if rows else [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept"])

    same = docs["id"].eqNullSafe(ranges["id"]) & (docs["text_key"] == ranges["text_key"])
    return docs.join(ranges, same, "left").select(docs["id"], cut("text", "ranges").alias("r")).select("id", "r.*")


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once."""
    return without_repeats(documents(spark, root)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
