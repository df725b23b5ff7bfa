"""Statistics checked against brute force on small made-up readings."""

import numpy as np
import pytest


from airledger.operators import  outliers

COLUMNS = (
    "name string, time_nano bigint, time_date string, measurement_pm100Atmo double, object_key string"
)


def readings(spark, values):
    rows = [(n, i, "2022-04-01 10:00:00", v, f"pollution/1 (A, Kyiv, UA)/01-04-2022/{n}") for i, (n, v) in enumerate(values)]
    return spark.createDataFrame(rows, COLUMNS)


def clip_by_hand(xs, k=3.0):
    kept = np.array(xs, dtype=float)
    passes = 0
    while True:
        passes += 1
        m, s = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= k * s
        if keep.all():
            return len(kept), m, s, passes
        kept = kept[keep]


def test_iterative_clipping_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    a = list(np.round(rng.normal(20, 2, 200), 1)) + [500.0, 80.0, 45.0]
    b = [5.0] * 10
    c = [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 9.0]
    vals = [("a", float(x)) for x in a] + [("b", x) for x in b] + [("c", x) for x in c] + [("d", None), (None, 3.0)]
    got = {r.name: r for r in outliers.clip_iteratively(readings(spark, vals)).collect()}
    assert set(got) == {"a", "b", "c"}
    for name, xs in (("a", a), ("b", b), ("c", c)):
        kept, m, s, passes = clip_by_hand(xs)
        r = got[name]
        assert (r.kept, r.dropped, r.iterations) == (kept, len(xs) - kept, passes)
        assert r.mean == pytest.approx(m) and r.std == pytest.approx(s, abs=1e-9)


def test_clipping_takes_many_passes(spark):
    # Every pass drops only the largest value that is left.
    xs = [1.0] * 12 + [100.0**i for i in range(1, 14)]
    (r,) = outliers.clip_iteratively(readings(spark, [("a", x) for x in xs])).collect()
    assert (r.kept, r.dropped, r.mean, r.std, r.iterations) == (12, 13, 1.0, 0.0, 14)


def test_mad_flags_match_brute_force(spark):
    xs = [10.0, 11.0, 12.0, 12.0, 13.0, 40.0, 10.0, 11.0]
    got = outliers.mad_flags(readings(spark, [("a", x) for x in xs] + [("flat", 1.0)] * 4 + [("flat", 100.0)]))
    med = float(np.median(xs))
    mad = float(np.median(np.abs(np.array(xs) - med)))
    want = sorted(x for x in xs if abs(x - med) > 5 * mad)
    rows = got.collect()
    assert sorted(r.pm100 for r in rows) == want
    assert all(r.median == med and r.mad == mad for r in rows)


def test_clipping_settles_on_equal_values(spark):
    from airledger.operators.outliers import PM100, clip_iteratively

    rows = [("d", 2.5)] * 9 + [("d", 35.75)] * 1 + [("e", 0.1)] * 7
    got = {r["name"]: r for r in clip_iteratively(spark.createDataFrame(rows, f"name string, {PM100} double"), k=2.5).collect()}
    assert (got["d"]["kept"], got["d"]["dropped"], got["d"]["std"]) == (9, 1, 0.0)
    assert (got["e"]["kept"], got["e"]["dropped"]) == (7, 0)
