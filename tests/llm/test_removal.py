"""Repeated strings and passages against brute force, on small texts made up here."""

from collections import Counter

import numpy as np
import pytest

from airledger.llm.repeated_bytes import without_repeats
from airledger.llm.repeated_passages import without_earlier_passages

SCHEMA = "doc_id long, text string, run string, content long"


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    letters = list("abcdé \n")

    def text(n):
        return "".join(random.choice(letters, n))

    shared, other = text(300), text(200)
    texts = [text(90) + shared + text(50), shared + text(40), text(20) + shared[40:], shared, shared, None, "", "a", "ab " * 200]
    texts += [text(int(random.integers(0, 120))) + other[int(i) :] + text(9) for i in random.integers(0, 150, 12)]
    out = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return out + [(3, shared, "again", 0), (3, shared, "again", 0), (None, shared, None, None), (None, other, None, None)]


def bytes_left(rows, width):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(b[j : j + width] for _, b in texts for j in range(len(b) - width + 1))
    out = []
    for i, b in texts:
        gone = [False] * len(b)
        for j in range(len(b) - width + 1):
            if seen[b[j : j + width]] > 1:
                gone[j : j + width] = [True] * width
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return sorted(out, key=repr)


def words_left(rows, width):
    lowest = -(1 << 63)
    texts = [(lowest if i is None else i, t or "") for i, t, *_ in rows]
    first = {}
    for i, t in sorted(set(texts)):
        w = t.encode().split()
        for j in range(len(w) - width + 1):
            first.setdefault(tuple(w[j : j + width]), (i, t, j))
    out = []
    for i, t in texts:
        w = t.encode().split()
        gone = [False] * len(w)
        for j in range(len(w) - width + 1):
            if first[tuple(w[j : j + width])] != (i, t, j):
                gone[j : j + width] = [True] * width
        out.append((None if i == lowest else i, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    return sorted(out, key=repr)


def test_repeated_strings_match_brute_force(spark, rows):
    got = without_repeats(spark.createDataFrame(rows, SCHEMA), width=80).collect()
    got = [(r["id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got]
    assert sorted(got, key=repr) == bytes_left(rows, 80)


def test_earlier_passages_match_brute_force(spark, rows):
    # Rows that share an id but not a text are ordered by a hash, so each null id keeps one text here.
    rows = [r for r in rows if r[0] is not None]
    got = [tuple(r) for r in without_earlier_passages(spark.createDataFrame(rows, SCHEMA), width=8).collect()]
    assert sorted(got, key=repr) == words_left(rows, 8)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert without_repeats(none).count() == 0
    assert without_earlier_passages(none).count() == 0
