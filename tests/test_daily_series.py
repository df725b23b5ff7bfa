"""The daily series readings on the worked example of seven days."""

import datetime as dt

import pytest

from airledger.operators import daily

PM = [10, 12, 30, 4, 4, 5, 6]
EST = [100, 110, 110, 40, 80, 80, 80]


@pytest.fixture()
def series(spark):
    rows = [(dt.date(2022, 3, 29) + dt.timedelta(days=i), float(p), e) for i, (p, e) in enumerate(zip(PM, EST))]
    return spark.createDataFrame(rows, "date date, avg_pm100 double, tourist_estimation bigint")


def test_correlation(series):
    r = daily.correlation(series, "Kyiv").first()
    assert r.n == 7
    assert r.r == pytest.approx(0.658218, abs=1e-6)
    assert r.slope == pytest.approx(0.2504, abs=1e-4)
    assert r.r2 == pytest.approx(0.433252, abs=1e-6)


def test_correlation_of_a_constant_series_is_null(spark):
    rows = [(dt.date(2022, 1, d), 5.0, 100) for d in range(1, 5)]
    r = daily.correlation(spark.createDataFrame(rows, "date date, avg_pm100 double, tourist_estimation bigint"), "K").first()
    assert r.n == 4 and r.r is None and r.slope is None and r.r2 is None


@pytest.mark.parametrize("after,mean,trend", [([160, 320, 480, 480], 360.0, 112.0), ([160, 320, 400, 480], 340.0, 104.0)])
def test_before_after(spark, after, mean, trend):
    vals = [1000, 1320, 3300] + after
    rows = [(dt.date(2022, 3, 29) + dt.timedelta(days=i), float(v)) for i, v in enumerate(vals)]
    rows.append((dt.date(2022, 4, 5), None))
    df = spark.createDataFrame(rows, "date date, pollution_total_visitor double")
    r = daily.before_after(df, "2022-04-01", "Kyiv").first()
    assert r.mean_before == pytest.approx(1873.333333, abs=1e-5)
    assert r.peak_before == 3300 and r.peak_after == 480
    assert r.mean_after == pytest.approx(mean)
    assert r.trend_after == pytest.approx(trend)
    assert r.ratio_after_to_before == pytest.approx(mean / 1873.333333, rel=1e-6)


def test_before_after_with_one_side_empty(spark):
    df = spark.createDataFrame([(dt.date(2022, 4, 2), 5.0)], "date date, pollution_total_visitor double")
    r = daily.before_after(df, "2022-04-01", "Kyiv").first()
    assert (r.mean_before, r.peak_before, r.mean_after, r.trend_after, r.ratio_after_to_before) == (None, None, 5.0, None, None)


def test_unmatched_spikes(series):
    got = {(r.date, r.series) for r in daily.unmatched_spikes(series, 1.5).collect()}
    assert got == {(dt.date(2022, 3, 31), "pm100"), (dt.date(2022, 4, 2), "estimate")}


def test_spikes_skip_null_days_for_the_previous_value(spark):
    rows = [(dt.date(2022, 1, 1), 10.0, 5), (dt.date(2022, 1, 2), None, 5), (dt.date(2022, 1, 3), 20.0, None)]
    df = spark.createDataFrame(rows, "date date, avg_pm100 double, tourist_estimation bigint")
    got = [(r.date.day, r.series, r.previous, r.other_change) for r in daily.unmatched_spikes(df).collect()]
    assert got == [(3, "pm100", 10.0, None)]


def test_flat_runs(series):
    got = [(r.series, r.start_date.day, r.end_date.day, r.value, r.n_days) for r in daily.flat_runs(series, 3).collect()]
    assert got == [("estimate", 2, 4, 80.0, 3)]
