"""The manifest against a plain construction in Python; all rows are made up here."""

import hashlib
import random

import pytest

from airledger.llm import merkle


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """Root, and per leaf its siblings with their side, level by level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for path, i in zip(paths, at):
            j = i ^ 1
            path.append((level[j] if j < len(level) else None, j < i))
        at = [i // 2 for i in at]
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    inner = {}
    for lang in langs:
        some = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, h(*map(field, r))))
        inner[lang] = (some, *tree([h(*map(field, r)) for r in some]))
    root, tops = tree([inner[x][1] for x in langs])
    out = []
    for lang, top in zip(langs, tops):
        some, subroot, paths = inner[lang]
        for r, path in zip(some, paths):
            path = path + top
            changed = r[0] is not None and r[3] is not None and __import__("zlib").crc32(str(r[0]).encode()) % 7 == 0
            node = h(*map(field, (*r[:3], r[3] + 1, r[4]) if changed else r))
            for other, before in path:
                node = h(other or "", node) if before else h(node, other or "")
            out.append((r[0], h(*map(field, r)), subroot, root, h(*(s or "" for s, _ in path)), node, node == root))
            assert changed != (node == root)
    return out


def rows_of(sizes):
    draw = random.Random(3)
    rows = []
    for lang, n in sizes.items():
        rows += [(len(rows) * 3 + i, draw.choice(["a", None, "bé"]), lang, draw.choice([None, 1, 20]), draw.choice([None, "", "текст\n" * 9, "x"])) for i in range(n)]
    return rows


@pytest.mark.parametrize(
    "sizes", [{"en": 1}, {"en": 600, None: 1, "de": 2, "": 3, "é": 257}, {None: 256}, {f"l{i:03}": 1 + i % 3 for i in range(300)}], ids=range(4)
)
def test_manifest_equals_plain_trees(spark, scratch, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.selectExpr("*", "1 AS root", "'x' AS path").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(map(tuple, merkle.manifest_proofs(spark, scratch).collect()), key=repr)
    assert got == sorted(expected(rows), key=repr)


def test_repeated_records_and_no_records(spark):
    rows = [(7, "a", "en", 1, "x")] * 3 + [(None, None, "en", None, None), (7, "a", "en", 1, "y"), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    records = docs.select("doc_id", "lang", merkle.record_digest(*[docs[c] for c in docs.columns]).alias("leaf"))
    got = merkle.manifest(records, "lang", "doc_id", "leaf")
    checked = got.select("root", merkle.folded(got["leaf"], got["path"]).alias("f")).collect()
    assert len(checked) == len(rows) and {r["f"] for r in checked} == {expected(rows)[0][3]}
    assert merkle.manifest(records.limit(0), "lang", "doc_id", "leaf").count() == 0
