"""Estimate answers, enrichment and file outcomes on hand-written keys and answers (all made up for the test)."""

import datetime as dt
import json


from airledger.operators import estimates as E
from airledger.operators import landing
from airledger.operators.enrich import enrich_with_city
from airledger.plans.common import REPORT_CITY

APR1 = dt.date(2022, 4, 1)


def answers(spark, rows):
    return spark.createDataFrame(rows, "request_date date, status bigint, body string")


def body(*entries):
    return json.dumps({"date": "x", "info": [{"name": n, "estimated_no_people": v} for n, v in entries]})


def kyiv_value(spark, b, status=200):
    est = E.estimate_table(answers(spark, [(APR1, status, b)]))
    rows = E.city_estimates(est, REPORT_CITY).collect()
    return rows[0].tourist_estimation if rows else "none"


def test_first_match_wins_ignoring_case(spark):
    assert kyiv_value(spark, body(("KYIV", 120), ("Kyiv", 999))) == 120


def test_zero_is_an_estimate(spark):
    assert kyiv_value(spark, body(("Kyiv", 0))) == 0


def test_null_first_entry_hides_later_values(spark):
    assert kyiv_value(spark, body(("Kyiv", None), ("Kyiv", 5))) == "none"


def test_oblast_is_another_city_and_unusable_answers_give_nothing(spark):
    assert kyiv_value(spark, body(("Kyiv Oblast", 7))) == "none"
    assert kyiv_value(spark, json.dumps({"info": []})) == "none"
    assert kyiv_value(spark, json.dumps({"data": [{"name": "Kyiv", "estimated_no_people": 1}]})) == "none"
    assert kyiv_value(spark, body(("Kyiv", 3)), status=500) == "none"
    assert kyiv_value(spark, '{"info": [{"name": "Kyiv", "estimated') == "none"
    assert kyiv_value(spark, None) == "none"


def test_null_names_are_skipped_and_leading_space_differs(spark):
    assert kyiv_value(spark, body((None, 1), (" Kyiv", 2), ("kyiv", 3))) == 3


def test_outcomes_of_hand_written_keys(spark):
    keys = {
        "weather/Kyiv/01-04-2022/a": "enriched",
        "weather/Kyiv/1-4-2022/a": "enriched",
        "weather/01-04-2022/a": "enriched",
        "weather/8, Kyiv+x/01-04-2022/a": "enriched",
        "sensor/Zrenjanin/01-04-2022/a": "out_of_scope",
        "weather/Kyiv/": "out_of_scope",
        "Weather/Kyiv/01-04-2022/a": "out_of_scope",
        "weather/Kyiv/01-04-2022/a_enriched": "already_enriched",
        "weather/a": "invalid_key",
        "weather/Kyiv/31-02-2022/a": "invalid_date",
        "weather/Kyiv/2022-04-01/a": "invalid_date",
        "pollution/Kyiv/file1.csv": "invalid_date",
        "weather/Kyiv/01-04-2022/empty": "unreadable",
        "weather/Kyiv/02-04-2022/a": "no_estimate",
    }
    listing = spark.createDataFrame([(k,) for k in keys], "object_key string")
    lined = spark.createDataFrame(
        [("weather", k) for k, o in keys.items() if o in ("enriched", "no_estimate")], "dataset string, object_key string"
    )
    dates = spark.createDataFrame([(APR1,)], "folder_date date")
    got = {r.object_key: (r.outcome, r.folder_date) for r in landing.enrichment_outcomes(listing, lined, dates).collect()}
    assert {k: v[0] for k, v in got.items()} == keys
    assert got["weather/Kyiv/1-4-2022/a"][1] == APR1
    assert got["weather/a"][1] is None


def test_enrichment_keeps_repeats_and_drops_files_without_estimates(spark):
    lines = spark.createDataFrame(
        [
            ("n1", "pollution/X, Kyiv, UA/01-04-2022/f", 1.0),
            ("n1", "pollution/X, Kyiv, UA/01-04-2022/f", 1.0),
            ("n2", "pollution/X, Kyiv, UA/02-04-2022/g", 2.0),
            ("n3", "pollution/X, Kyiv, UA/01-04-2022/f_enriched", 3.0),
        ],
        "name string, object_key string, measurement_pm100Atmo double",
    )
    est = spark.createDataFrame([(APR1, "kyiv", 0)], "estimate_date date, city_key string, estimated_no_people bigint")
    out = enrich_with_city(lines, est, "Kyiv")
    assert out.columns == ["name", "object_key", "measurement_pm100Atmo", "tourist_estimation"]
    assert sorted((r.name, r.tourist_estimation) for r in out.collect()) == [("n1", 0), ("n1", 0)]


def test_enrichment_broadcasts_the_checked_estimate_side(spark):
    lines = spark.createDataFrame([("a/b/01-04-2022/f", 1.0)], "object_key string, v double")
    est = spark.createDataFrame([(APR1, "kyiv", 5)], "estimate_date date, city_key string, estimated_no_people bigint")
    plan = enrich_with_city(lines, est, "Kyiv")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_missing_estimate_reasons(spark):
    skipped = spark.createDataFrame(
        [("weather/K/01-04-2022/a", APR1), ("weather/K/02-04-2022/a", dt.date(2022, 4, 2)),
         ("pollution/K/03-04-2022/a", dt.date(2022, 4, 3))],
        "object_key string, folder_date date",
    )
    resp = answers(spark, [(APR1, 200, body(("Lviv", 1))), (dt.date(2022, 4, 2), 429, None)])
    got = {r.object_key: (r.dataset, r.reason) for r in landing.missing_estimate_reasons(skipped, resp).collect()}
    assert got == {
        "weather/K/01-04-2022/a": ("weather", "no_match"),
        "weather/K/02-04-2022/a": ("weather", "error_status"),
        "pollution/K/03-04-2022/a": ("pollution", "no_response"),
    }


def test_name_conflicts(spark):
    resp = answers(spark, [(APR1, 200, body(("Kyiv", None), ("KYIV", 4), ("kyiv", 4), ("Lviv", 1)))])
    rows = [(r.city_key, r.entries, r.first_estimate, r.distinct_values) for r in E.name_conflicts(resp).collect()]
    assert rows == [("kyiv", 3, None, 1)]


def test_coverage_counts_gaps_and_zeros(spark):
    est = spark.createDataFrame(
        [(dt.date(2022, 1, 1), "a", 0), (dt.date(2022, 1, 4), "a", 5)],
        "estimate_date date, city_key string, estimated_no_people bigint",
    )
    r = E.coverage_by_city(est).first()
    assert (r.days, r.missing_days, r.zero_days) == (2, 2, 1)
