"""The estimate fetcher with an in-process transport (made-up answers; no network)."""

import datetime as dt
import json
import os

from airledger.operators.estimates import estimate_table
from airledger.sources.estimates import fetch_estimates


def fake_transport(log_dir):
    def get(day):
        with open(os.path.join(log_dir, f"{day.isoformat()}-{os.getpid()}-{id(day)}"), "w"):
            pass
        if day.day == 2:
            return 500, None
        return 200, json.dumps({"date": day.isoformat(), "info": [{"name": "Kyiv", "estimated_no_people": day.day}]})

    return get


def test_each_date_is_requested_once_and_stored(spark, scratch):
    log = os.path.join(scratch, "calls")
    os.makedirs(log)
    days = [dt.date(2022, 4, d) for d in (1, 1, 2, 3)]
    dates = spark.createDataFrame([(d,) for d in days], "date date")
    store = os.path.join(scratch, "store")
    fetch_estimates(spark, dates, fake_transport(log), store)
    more = spark.createDataFrame([(dt.date(2022, 4, 3),), (dt.date(2022, 4, 4),)], "date date")
    answers = fetch_estimates(spark, more, fake_transport(log), store)
    called = sorted(name[:10] for name in os.listdir(log))
    assert called == ["2022-04-01", "2022-04-02", "2022-04-03", "2022-04-04"]
    assert answers.count() == 4
    got = {r.estimate_date.day: r.estimated_no_people for r in estimate_table(answers).collect()}
    assert got == {1: 1, 3: 3, 4: 4}


def test_http_transport_gives_up_after_bounded_retries():
    import time

    from airledger.sources.estimates import http_transport

    # Nothing listens on this port: every attempt is refused at once.
    get = http_transport("http://127.0.0.1:9/estimates", token="made-up-token", timeout=1.0, retries=2)
    start = time.monotonic()
    assert get(dt.date(2022, 4, 1)) == (0, None)
    assert time.monotonic() - start < 10
