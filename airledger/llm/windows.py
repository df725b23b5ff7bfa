"""Bringing equal windows of different documents together without comparing all pairs.

Every window of ``width`` symbols contains a run of ``k`` symbols whose hash is the lowest
in the window.  Equal windows have equal lowest runs at equal places, so it is enough to
compare windows under the same run.  Consecutive windows mostly share theirs: they form one
*stretch*, and equal stretches are counted before anything is shuffled further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import byte_chunks
from airledger.llm.storage import stored

MULTIPLIER = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 28) - 1)

STRETCH = "start int, windows int, low int, first_byte int, bytes int, run long, content long"


def run_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` symbols from each position on, for ``k`` a power of two, by doubling."""
    hashes, size = symbols.astype(np.uint64) + np.uint64(1), 1
    while size < k:
        hashes = hashes[:-size] * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + hashes[size:]
        size *= 2
    return hashes


def sliding_lowest(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(symbols: np.ndarray, off: np.ndarray, width: int, k: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, place of the lowest run and its hash, for every stretch.

    ``off`` says where the symbols of each document begin; no window crosses documents.
    """
    if len(symbols) < width:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    runs = run_hashes(symbols, k)
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(MULTIPLIER)
    places = np.arange(len(runs), dtype=np.uint64)
    # Equal runs in one window: the first one counts.
    lowest = sliding_lowest(runs & ~PLACE | places & PLACE, width - k + 1) & PLACE
    lengths = np.diff(off)
    begins, ends = off[:-1][lengths >= width], off[1:][lengths >= width] - width + 1
    change = np.zeros(len(lowest) + 2, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, ends, -1)
    valid = np.cumsum(change)[: len(lowest)] > 0
    new = np.concatenate([[True], (lowest[1:] != lowest[:-1])])
    new[begins] = True
    first = np.flatnonzero(new & valid)
    last = np.flatnonzero(valid & np.concatenate([new[1:] | ~valid[1:], [True]]))
    low = lowest[first].astype(np.int64)
    return first, last - first + 1, low, runs[low]


def find_stretches(
    docs: DataFrame, width: int, k: int, symbols_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
) -> DataFrame:
    """The stretches of every document: ``id``, ``text_key`` and the columns of ``STRETCH``.

    ``symbols_of(offsets, bytes)`` gives the symbols of a run of texts, where each document's
    begin, and the first and end byte of every symbol.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, off, data in byte_chunks(batch["text"]):
                symbols, begins, from_byte, to_byte = symbols_of(off, data)
                first, windows, low, run = stretches(symbols, begins, width, k)
                if not len(first):
                    continue
                row = np.searchsorted(begins, first, "right") - 1
                end = first + windows + width - 2
                raw = memoryview(np.ascontiguousarray(symbols)).cast("B")
                size = symbols.itemsize
                content = np.fromiter(
                    (xxhash.xxh3_64_intdigest(raw[a * size : (b + 1) * size]) for a, b in zip(first.tolist(), end.tolist())),
                    np.uint64,
                    len(first),
                )
                columns = [
                    first - begins[row],
                    windows,
                    low - first,
                    from_byte[first] - off[row],
                    to_byte[end] - from_byte[first],
                ]
                take = pa.array(row + i)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(take),
                        batch["text_key"].take(take),
                        *[pa.array(c.astype(np.int32)) for c in columns],
                        pa.array(run.view(np.int64)),
                        pa.array(content.view(np.int64)),
                    ],
                    ["id", "text_key", *[c.split()[0] for c in STRETCH.split(", ")]],
                )

    return docs.select("id", "text_key", "text").mapInArrow(find, f"id long, text_key long, {STRETCH}")


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_key`` and ``text``; a null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def shared_stretches(found: DataFrame, name: str) -> DataFrame:
    """The stretches whose run occurs more than once; no other stretch has an equal window.

    Later steps shuffle these few only.  The runs are stored and joined by sorting, so that the join
    reads plain shuffles, whose heavy keys Spark can split.
    """
    often = stored(found.groupBy("run").count().where("count > 1").select("run"), f"{name}-runs")
    return stored(found.join(often.hint("merge"), "run", "left_semi"), f"{name}-shared")


def met_stretches(shared: DataFrame) -> DataFrame:
    """Distinct stretches: ``copies``, and the place of the ``first`` one."""
    return shared.groupBy("run", "content").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("id", "text_key", "start", "windows", "low", "first_byte", "bytes")).alias("first"),
    )


def with_bytes(met: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds the ``bytes`` of each first stretch, cut out of its document where the two are joined."""
    wanted = met.select("run", "content", "copies", "first.*").withColumnRenamed("bytes", "n_bytes")
    same = docs["id"].eqNullSafe(wanted["id"]) & (docs["text_key"] == wanted["text_key"])
    piece = F.expr("substring(cast(text as binary), first_byte + 1, n_bytes)")
    return docs.join(wanted, same).select(wanted["*"], piece.alias("bytes"))


def whole_runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches sorted by ``run``; no run is split between two."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.table(batch))
        if sum(t.num_rows for t in held) >= rows:
            table = pa.concat_tables(held)
            run = table["run"].to_numpy()
            cut = int(np.searchsorted(run, run[-1], "left"))
            if cut:
                yield table.slice(0, cut)
            held = [table.slice(cut)]
    if held:
        yield pa.concat_tables(held)


def removed_ranges(found: DataFrame, judged: DataFrame, all_copies: bool) -> DataFrame:
    """Symbol ranges to remove per document: ``id``, ``text_key``, ``ranges`` (from, to).

    ``judged`` has the ``windows`` (from, to) to remove of each first stretch, counted from its start.
    All windows of a later copy go, and with ``all_copies`` those of the first one too.
    """
    place = F.struct("id", "text_key", "start")
    later = F.lit(all_copies) & (F.col("copies") > 1) | (place != F.col("place"))
    whole = F.array(F.struct(F.lit(0).alias("from"), F.col("windows").alias("to")))
    joined = found.join(judged, ["run", "content"]).withColumn("cut", F.when(later, whole).otherwise(F.col("cuts")))
    return (
        joined.where(F.size("cut") > 0)
        .select("id", "text_key", F.transform("cut", lambda c: F.struct(c["from"] + F.col("start"), c["to"] + F.col("start"))).alias("r"))
        .groupBy("id", "text_key")
        .agg(F.flatten(F.collect_set("r")).alias("ranges"))
    )


def runs_of(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def covered(ranges: list, n: int, width: int) -> np.ndarray:
    """Which of ``n`` symbols the windows that start in the given ranges cover."""
    change = np.zeros(n + 1, np.int64)
    for a, b in ranges:
        change[a] += 1
        change[b + width - 1] -= 1
    return np.cumsum(change[:n]) > 0


def judged_stretches(docs: DataFrame, found: DataFrame, judge, name: str) -> DataFrame:
    """Runs ``judge`` over the met stretches, whole runs together in one task."""
    met = stored(met_stretches(found), f"{name}-met")
    text = with_bytes(met, docs).repartition("run").sortWithinPartitions("run", "content")
    cuts = text.mapInArrow(judge, "run long, content long, cuts array<struct<from:int,to:int>>")
    place = F.struct("first.id", "first.text_key", "first.start").alias("place")
    judged = stored(cuts, f"{name}-cuts").join(met.select("run", "content", "copies", place), ["run", "content"])
    # Stored, so that the join with all stretches reads plain shuffles, whose heavy keys Spark can split.
    return stored(judged, f"{name}-judged")
