"""Whitening against a direct eigendecomposition; all vectors are made up here."""

import numpy as np
import pytest

from airledger.llm.whitening import fit_components, whiten

SCHEMA = "id long, vector array<double>, n string"


def plain(vectors, count=4):
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    deviation = [sum(int(len(fit) * a - s) ** 2 for a, s in zip(row, fit.sum(0))) for row in x]
    return len(fit), deviation, (x - fit.mean(0)) @ directions / np.sqrt(values), values / np.trace(centred.T @ centred / len(fit))


def check(got, ids, vectors, count=4, tolerance=1e-8):
    n, deviation, whitened, share = plain(vectors, count)
    table = got.toPandas().sort_values(["component", "id"])
    assert len(table) == len(ids) * count and set(table["n"]) == {n} and (table["identity_error"] < 1e-9).all()
    for k in range(count):
        part = table[table["component"] == k + 1]
        order = np.argsort(ids)
        assert list(part["id"]) == list(np.array(ids)[order])
        assert list(part["deviation"]) == [deviation[i] for i in order]
        want, values = whitened[order, k], part["whitened"].to_numpy()
        assert min(abs(values - want).max(), abs(values + want).max()) < tolerance
        assert part["explained"].iloc[0] == pytest.approx(share[k], rel=1e-9)


@pytest.mark.parametrize("shape", ["flat", "steep", "two"])
def test_components_equal_eigenvectors(spark, shape):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((700, 48))
    if shape == "steep":
        vectors *= 10.0 ** -np.linspace(0, 3, 48) * 50
    if shape == "two":
        vectors[:, 2:] = 0.25
    count = 2 if shape == "two" else 4
    ids = list(range(700)) + [900, 901]
    vectors = np.vstack([vectors, vectors[:2]])  # repeated vectors count once in the fit
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in zip(ids, vectors)], SCHEMA)
    check(whiten(df), ids, vectors, count)


def test_unusable_vectors_and_none(spark):
    good = np.random.default_rng(2).standard_normal((9, 3)).tolist() + [[0.0, 0.0, 0.0]]
    bad = [None, [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [1.0, float("inf"), 1.0], [], [1.0]]
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(good + bad)], SCHEMA)
    check(whiten(df), list(range(10)), good, 3)
    assert whiten(df.where("id > 9 AND id < 15")).count() == 0
    assert whiten(df.limit(0)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], None) for i in range(5)], SCHEMA)
    assert whiten(same).count() == 0
    assert fit_components(df.selectExpr("array(1L) AS x").limit(0)) is None
