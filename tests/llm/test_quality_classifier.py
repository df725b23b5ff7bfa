"""The line classifier against brute force and on held-out texts; all texts are made up here."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.llm.quality_classifier import Chain, chances, fit_quality_classifier, quality_score


def test_chances_equal_all_labellings():
    draw = np.random.default_rng(0)
    chain = Chain(draw.standard_normal(4), draw.standard_normal((2, 2)))
    counts = np.array([0, 3, 1, 0, 7, 2, 0])
    features = draw.standard_normal((13, 4))
    chance, joint = chances(chain, features, counts)
    at = 0
    for n in counts:
        score = features[at : at + n] @ chain.weights
        total, good, pairs = 0.0, np.zeros(n), np.zeros((n, 2, 2))
        for y in itertools.product((0, 1), repeat=int(n)):
            p = np.exp(sum(s for s, v in zip(score, y) if v) + sum(chain.pairs[a, b] for a, b in zip(y, y[1:])))
            total += p
            good += p * np.array(y)
            for i in range(1, n):
                pairs[i, y[i - 1], y[i]] += p
        assert chance[at : at + n] == pytest.approx(good / total)
        assert np.allclose(joint[..., at : at + n].transpose(2, 0, 1), pairs / total)
        at += n


def text(draw, good):
    words = lambda: ["".join(draw.choice("aeiourtn") for _ in range(6)) for _ in range(draw.randint(8, 30))]
    lines = [" ".join(words()) + "." if good else " ".join(w + "%%%" for w in words()) for _ in range(draw.randint(1, 9))]
    # One line of the other sort stands in most texts.
    return "\n".join(lines + [" ".join(words()[:8]) + ("." if not good else " ###")] * (len(lines) > 3))


def test_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, text(draw, i % 3 > 0), i % 3 > 0) for i in range(300)]
    odd = [(900, None, None), (901, "", None), (902, " \n\t\n", None), (3, "repeated id", None), (None, "x y", None), (904, "plain words. " * 200_000, None), (905, "a b\n" * 50_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score boolean")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in rows[:200]] + [(None, 1), (7, None), (8, 1), (8, 1)], "doc_id long, quality int")
    chain = fit_quality_classifier(docs, labels)
    got = docs.select("doc_id", F.col("score").alias("good"), quality_score(chain)("text").alias("s")).collect()
    assert len(got) == len(docs.collect()) and all(0 <= r["s"] <= 1 for r in got)
    held = [r for r in got if r["good"] is not None and r["doc_id"] >= 200]
    assert all((r["s"] >= 0.5) == r["good"] for r in held)
    blank = {r["s"] for r in got if r["doc_id"] in (900, 901, 902)}
    assert len(blank) == 1 and blank.pop() < 0.5


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for some, verdict in ((labels, {True}), (labels.withColumn("quality", F.lit(0)), {False}), (labels.limit(0), {True})):
        score = quality_score(fit_quality_classifier(docs, some))
        assert {r[0] for r in docs.select(score("text") >= 0.5).collect()} == verdict
    assert docs.limit(0).select(score("text")).count() == 0
