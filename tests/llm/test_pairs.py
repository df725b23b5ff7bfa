"""SimHash components and nearest neighbours against brute force, on small rows made up here."""

import numpy as np
import xxhash

from airledger.llm.components import components
from airledger.llm.neighbours import nearest
from airledger.llm.simhash import fingerprint, near_duplicates, trie_groups, without_near_duplicates


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def groups_of(prints, budget):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if bin((int(a) ^ int(b)) & (2**64 - 1)).count("1") <= budget:
                x, y = sorted((label[i], label[j]))
                label = [x if v == y else v for v in label]
    return label


def test_fingerprints_follow_the_majority_of_hash_bits():
    for text in (None, "", " \n", "One", "one TWO", "a b c", "É a b a b a b", "x y z " * 50):
        assert fingerprint(text) == slow_fingerprint(text)


def test_trie_join_finds_all_groups():
    random = np.random.default_rng(1)
    centres = random.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = [np.uint64(1) << np.uint64(b) for b in range(64)]
    keys = np.unique([c ^ np.bitwise_xor.reduce(random.choice(flips, int(random.integers(1, 5)))) for c in centres for _ in range(12)])
    assert trie_groups(keys, 0, 3).tolist() == groups_of(keys, 3)


def test_near_duplicates(spark):
    base = " ".join(f"w{i}" for i in range(200))
    texts = [base, base.upper(), base + " end", None, "", "something else entirely here", base]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(None, "all alone with no id", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp long, component string")
    prints = [slow_fingerprint(t) for _, t, *_ in rows]
    label = groups_of(prints, 3)
    got = {(r["id"], r["fp"]): r["component"] for r in near_duplicates(docs).collect()}
    assert got == {(rows[i][0], prints[i]): rows[label[i]][0] for i in range(len(rows))}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=repr) == sorted({rows[x][0] for x in label}, key=repr)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "x long, y long")
    got = {r["node"]: r["root"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_nearest_vectors(spark):
    random = np.random.default_rng(3)
    v = random.standard_normal((300, 8))
    v[50:90] = v[7]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    got = {}
    for r in nearest(frame, frame.where("id % 7 = 0 OR id > 899"), success=0.95).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["id"], r["distance"])
    assert set(got) == set(range(0, 300, 7))
    hits = total = 0
    for q, found in got.items():
        d = np.sqrt(((v - v[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(300), d)) if i != q][:10]
        hits += len(set(want) & {i for i, _ in found.values()})
        total += 10
        assert all(abs(d[i] - x) < 1e-12 for i, x in found.values())
    assert hits / total >= 0.9
    assert [got[7][k][0] for k in range(1, 11)] == list(range(50, 60))
    assert nearest(frame.limit(0), frame).count() == 0


def test_lone_vectors_among_near_copies_get_all_neighbours(spark):
    random = np.random.default_rng(5)
    v = np.repeat(random.standard_normal((290, 12)), 2, 0) + 1e-4 * random.standard_normal((580, 12))
    v = np.vstack([v, 30 * random.standard_normal((20, 12))])
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id long, vector array<double>")
    rows = nearest(frame, frame.where("id % 20 = 0 OR id >= 580")).collect()
    got = {}
    for r in rows:
        got.setdefault(r["query_id"], {})[r["rank"]] = r["id"]
    assert len(got) == 49 and all(sorted(found) == list(range(1, 11)) for found in got.values())
    hits = 0
    for q, found in got.items():
        d = np.sqrt(((v - v[q]) ** 2).sum(1))
        d[q] = np.inf
        hits += len(set(np.argsort(d)[:10]) & set(found.values()))
    assert hits >= 0.9 * 10 * len(got)
    few = frame.where("id < 4")
    assert sorted((r["query_id"], r["rank"]) for r in nearest(few, few).collect()) == [(q, k) for q in range(4) for k in (1, 2, 3)]
