"""Personal data against Python's ``re``, in looser forms and in long texts; all of it is invented for these tests."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from airledger.llm import personal_data
from airledger.llm.personal_data import candidates, fit_selector, listed, mask_personal_data


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, fits) in kinds.items() for m in re.finditer(p, text or "") if fits(m[0])]


def test_base_spans_equal_re(spark, scratch):
    draw = random.Random(3)
    bits = ["a@b.c", "x.y@d-e.f.g", "@", ".", "+", "4111 1111 1111 1111", "1.2.3.4", "300.1.1.1", "+1 (312) 555-3490", "12", "é", "😀", " ", "-", "(at)", "\n", "007", "word"]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randint(0, 40))) for _ in range(400)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = personal_data.personal_data_spans(spark, scratch).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain_spans(texts[r["doc_id"]])
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r["base_sha256"] == hashlib.sha256(text.encode()).hexdigest(), (texts[r["doc_id"]], r["spans"], text)
        assert set(text.split(",")) - {""} <= set(r["spans"].split(","))
        assert [r[f"n_{k}"] for k in personal_data.KINDS] == [sum(w[0] == k for w in want) for k in personal_data.KINDS]


def test_looser_forms_are_added(spark):
    draw = random.Random(4)
    name = lambda: "".join(draw.choice("abcdefgh") for _ in range(7))
    rows = [(i, f"write to {name()}@{name()}.org or call +1 ({200 + i}) 555-{1000 + i} now") for i in range(300)]
    rows += [(1000 + i, f"write to {name()} (at) {name()} (dot) org or call ({300 + i}) 555-{2000 + i} now") for i in range(5)]
    # A table of numbers, of which there are many, is no list of phone numbers.
    rows += [(2000 + i, " | ".join(f"{draw.randint(100, 999)}.{draw.randint(100, 999)}.{draw.randint(100, 999)}" for _ in range(40))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", candidates("text").alias("spans"))
    spans = {r["doc_id"]: r["s"] for r in found.select("doc_id", listed(fit_selector(found).select(F.col("spans"))).alias("s")).collect()}
    assert all(spans[1000 + i].startswith("email:9:") and "phone:" in spans[1000 + i] for i in range(5)), spans[1000]
    assert not any(spans[2000 + i] for i in range(40))
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked[1002] == masked[2] == "write to <email> or call <phone> now"
    assert masked[2003] == dict(rows)[2003]


def test_time_grows_with_the_length_of_the_text(spark):
    numbers = " ".join(f"x{i} {i}," for i in range(100_000))
    cards = "é 4111 1111 1111 1111, " * 20_000
    docs = spark.createDataFrame([(1, numbers), (2, cards)], "doc_id long, text string").repartition(2)
    began = time.monotonic()
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked == {1: numbers, 2: "é <card>, " * 20_000}
    assert time.monotonic() - began < 60
