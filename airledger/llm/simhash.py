"""Near-duplicate texts by SimHash fingerprints, joined through a binary trie.

Fingerprints are the leaves of a trie over their bits.  The self-join walks pairs of
trie nodes of equal depth together, adds up the bits in which their paths differ and
drops a pair as soon as the sum exceeds the budget.  Two fingerprints that differ in
at most ``k`` of 64 bits agree in at least one of ``k + 1`` blocks of bits, so the trie
is built once per block with that block on top: its subtrees are independent, and
Spark spreads them over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.components import components
from airledger.llm.storage import documents, stored, text_key, whole_rows

BITS = 64
# Node pairs walked at once; more wait on a stack.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """Bit i is set if it is set in over half the XXH64 values of the word shingles, as a signed 64-bit number."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    n = max(1, len(parts) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), ">u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    @F.arrow_udf("long")
    def of_text(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), of_text(text_col).alias("fp"))


def _rotated(fp: np.ndarray, block: int, width: int) -> np.ndarray:
    k = np.uint64(block * width)
    return fp if not k else (fp << k) | (fp >> np.uint64(BITS - int(k)))


def _settle(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining a[i] with b[i]: the smallest position of each group."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def trie_groups(keys: np.ndarray, top: int, budget: int) -> np.ndarray:
    """For sorted distinct keys, the first position of each one's group of linked keys.

    Only keys that share their first ``top`` bits are compared.  Smaller budgets go first:
    a pair of nodes whose leaves already form one group has nothing left to link, so dense
    clusters are not walked pair by pair.
    """
    n = len(keys)
    label = np.arange(n)
    if n < 2:
        return label
    ones = [np.concatenate([[0], np.cumsum((keys >> np.uint64(BITS - 1 - d)) & np.uint64(1), dtype=np.int64)]) for d in range(top, BITS)]
    head = keys >> np.uint64(BITS - top) if top else np.zeros(n, np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1]]))
    ends = np.append(starts[1:], n)
    shared = ends - starts > 1
    for allowed in range(1, budget + 1):
        change = np.flatnonzero(label[1:] != label[:-1]) + 1
        same_until = np.append(change, n)[np.searchsorted(change, np.arange(n), "right")]
        found_a, found_b = [], []
        stack = [(top, starts[shared], ends[shared], starts[shared], ends[shared], np.zeros(shared.sum(), np.int8))]
        while stack:
            depth, a0, a1, b0, b1, diff = stack.pop()
            if len(a0) > PAIRS_AT_ONCE:
                half = len(a0) // 2
                stack += [(depth, *(x[s] for x in (a0, a1, b0, b1, diff))) for s in (slice(half), slice(half, None))]
                continue
            if depth == BITS:
                found_a.append(a0)
                found_b.append(b0)
                continue
            c = ones[depth - top]
            a, b = a1 - (c[a1] - c[a0]), b1 - (c[b1] - c[b0])
            own = a0 == b0
            crossed = ~own
            pairs = [
                (a0, a, b0, b, diff, slice(None)),
                (a, a1, b, b1, diff, slice(None)),
                (a0, a, b, b1, diff + 1, slice(None)),
                (a[crossed], a1[crossed], b0[crossed], b[crossed], diff[crossed] + 1, None),
            ]
            a0, a1, b0, b1, diff = (np.concatenate([p[i] for p in pairs]) for i in range(5))
            keep = (a1 > a0) & (b1 > b0) & (diff <= allowed) & ~((a0 == b0) & (a1 - a0 == 1))
            a0, a1, b0, b1, diff = a0[keep], a1[keep], b0[keep], b1[keep], diff[keep]
            keep = ~((label[a0] == label[b0]) & (same_until[a0] >= a1) & (same_until[b0] >= b1))
            if keep.any():
                stack.append((depth + 1, a0[keep], a1[keep], b0[keep], b1[keep], diff[keep]))
        if found_a:
            label = _settle(label, np.concatenate(found_a), np.concatenate(found_b))
    return label


def fingerprint_links(distinct: DataFrame, budget: int) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``) that connect all within ``budget`` bits, at most one per block and fingerprint."""
    blocks = budget + 1
    width = BITS // blocks
    spread = distinct.select("fp", F.explode(F.array(*[F.lit(i) for i in range(blocks)])).alias("block")).withColumn(
        "part", F.shiftrightunsigned(F.expr(f"shiftleft(fp, block * {width})"), BITS - width)
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [(b["fp"].to_numpy(), b["block"].to_numpy()) for b in batches]
        if not pairs:
            return
        fp, block = (np.concatenate(column) for column in zip(*pairs))
        fp = fp.view(np.uint64)
        for i in range(blocks):
            keys = np.sort(_rotated(fp[block == i], i, width))
            label = trie_groups(keys, width, budget)
            linked = label != np.arange(len(keys))
            a, b = keys[linked], keys[label[linked]]
            if i:
                a, b = (x >> np.uint64(i * width) | x << np.uint64(BITS - i * width) for x in (a, b))
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return spread.repartition("block", "part").select("fp", "block").mapInArrow(join, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, budget: int = 3
) -> DataFrame:
    """Every row with its fingerprint and the smallest id reachable over links of at most ``budget`` differing bits.

    Returns ``id``, ``text_key``, ``fp``, ``root`` (the lowest fingerprint of the component) and ``component``.  Texts without words (null ones too)
    have fingerprint 0 and are linked like any other.  Null ids keep their rows; a component of
    null ids only has a null ``component``.  Repeated rows stay.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "simhash-fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("id").alias("id")), "simhash-nodes")
    roots = components(fingerprint_links(nodes.select("fp"), budget))
    placed = nodes.join(roots, nodes["fp"] == roots["node"], "left").select(
        nodes["fp"], "id", F.coalesce("root", nodes["fp"]).alias("root")
    )
    lowest = placed.groupBy("root").agg(F.min("id").alias("component"))
    of_print = placed.join(lowest, "root").select("fp", "root", "component")
    return prints.join(of_print, "fp").select("id", "text_key", "fp", "root", "component")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One whole row of each group of near-duplicates: that of the smallest id, then of the smallest text key."""
    marked = near_duplicates(docs, id_col, text_col, **options)
    chosen = (
        marked.groupBy("root")
        .agg(F.min(F.struct("id", "text_key")).alias("first"))
        .select(F.col("first.id").alias("id"), F.col("first.text_key").alias("text_key"))
    )
    rows = whole_rows(docs, id_col, text_col)
    return rows.join(chosen, rows["_id"].eqNullSafe(chosen["id"]) & (rows["_text_key"] == chosen["text_key"])).select("_row.*")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its 3-word SimHash fingerprint and the component of fingerprints within 3 bits."""
    return near_duplicates(documents(spark, root)).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
