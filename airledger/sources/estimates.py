"""Requests to the visitor-estimate service, one per distinct date, stored once.

The service answers ``GET <url>?date=YYYY-MM-DD`` with JSON.  Dates already
in the answer store are never requested again; new dates go to a caller-supplied
service, and its answers are appended to the store as one run folder.  Over HTTP,
dates are requested on executors, in parallel across tasks.  Estimate tables are
always rebuilt from the store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.sources.storage import path_exists

ANSWER_SCHEMA = "request_date date, status bigint, body string, fetched_at timestamp"

# (date) -> (HTTP status, body text or None)
Transport = Callable[[dt.date], tuple[int, str | None]]

# Dates to ask for (``request_date``) -> answers (``ANSWER_SCHEMA``)
Service = Callable[[DataFrame], DataFrame]


def http_transport(url: str, token: str, timeout: float = 10.0, retries: int = 3) -> Transport:
    """A transport over HTTP with a bearer token, a timeout and bounded retries on errors and 429/5xx."""

    def get(day: dt.date) -> tuple[int, str | None]:
        import time
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode({"date": day.isoformat()})
        req = urllib.request.Request(f"{url}?{query}", headers={"Authorization": f"Bearer {token}"})
        status, body = 0, None
        for attempt in range(retries):
            try:
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as e:
                status, body = e.code, None
                if e.code != 429 and e.code < 500:
                    return status, body
            except OSError:
                status, body = 0, None
            time.sleep(min(2**attempt, 10))
        return status, body

    return get


def stored_answers(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, store):
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.parquet(store).select("request_date", "status", "body", "fetched_at")


def http_service(transport: Transport, tasks: int = 8) -> Service:
    """A service that sends each date through ``transport`` on executors; status 0 is no answer."""

    def call(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for day in pdf["request_date"]:
                status, body = transport(day)
                out.append((day, int(status), body, pd.Timestamp.now(tz="UTC").tz_localize(None)))
            yield pd.DataFrame(out, columns=["request_date", "status", "body", "fetched_at"])

    return lambda dates: dates.repartition(tasks, "request_date").mapInPandas(call, ANSWER_SCHEMA).where("status <> 0")


def archive_service(responses: DataFrame) -> Service:
    """A service that answers from a table of earlier responses, and with status 404 for other dates."""
    known = responses.select("request_date", "status", "body", "fetched_at")
    return lambda dates: dates.join(known, "request_date", "left").select(
        "request_date",
        F.coalesce("status", F.lit(404)).cast("bigint").alias("status"),
        "body",
        F.coalesce("fetched_at", F.current_timestamp()).alias("fetched_at"),
    )


def request_estimates(spark: SparkSession, dates: DataFrame, service: Service, store: str) -> DataFrame:
    """Ask for every distinct date of ``dates`` (column ``date``) not yet stored; return the whole store.

    Only real answers are stored: a date the service did not answer for is asked again next time.
    """
    wanted = dates.select(F.col("date").alias("request_date")).where(F.col("request_date").isNotNull()).distinct()
    new = wanted.join(stored_answers(spark, store).select("request_date"), "request_date", "left_anti")
    service(new).write.mode("overwrite").parquet(f"{store.rstrip('/')}/run={uuid.uuid4().hex}")
    return stored_answers(spark, store)


def fetch_estimates(spark: SparkSession, dates: DataFrame, transport: Transport, store: str, tasks: int = 8) -> DataFrame:
    """``request_estimates`` through ``transport``."""
    return request_estimates(spark, dates, http_service(transport, tasks), store)
