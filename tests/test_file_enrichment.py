"""Enriching stored files from end to end; the small files are made up here."""

import csv
import datetime as dt
import io
import json
import os
import re

import pandas as pd
import pytest

from airledger.operators.file_enrichment import enrich_files, enriched_file_lines
from airledger.plans.estimates import build_estimate_table
from airledger.sources.estimates import ANSWER_SCHEMA, archive_service

FOLDER = "pollution/1 (A, Kyiv, UA)/01-04-2022"
FILES = {
    f"{FOLDER}/a.csv": 'name,tourist_estimation,place\r\nn1,7,"A ""b"",\r\nc"\r\nn2\r\n'.encode(),
    f"{FOLDER}/header.csv": b"name,place",
    f"{FOLDER}/wide.csv": b"x,y\n1,2\n1,2,3\n",
    f"{FOLDER}/latin.csv": "name\nNiš".encode("cp1250"),
    f"{FOLDER}/empty.csv": b"",
    f"{FOLDER}/": b"",
    f"{FOLDER}/old.csv_enriched": b"x\n1\n",
    "weather/1/2-4-2022/zero.csv": b"x\n1\n",
    "weather/1/3-4-2022/none.csv": b"x\n1\n",
    "weather/1/2022-04-01/date.csv": b"x\n1\n",
    "weather/short.csv": b"x\n1\n",
    "sensor/1/01-04-2022/s.csv": b"x\n1\n",
}


def answers(spark, values):
    body = lambda n: json.dumps({"info": [{"name": "kyiv", "estimated_no_people": n}]})
    return spark.createDataFrame([(d, 200, body(n), dt.datetime(2022, 5, 1)) for d, n in values.items()], ANSWER_SCHEMA)


def table(spark, files):
    return spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "object_key string, body binary")


def outcomes(spark, target):
    return {r["object_key"]: r["outcome"] for r in spark.read.parquet(f"{target}/outcomes").collect()}


def test_every_file_gets_an_outcome_and_bad_ones_stop_nothing(spark, scratch):
    service = archive_service(answers(spark, {dt.date(2022, 4, 1): 5, dt.date(2022, 4, 2): 0}))
    asked = []

    def counting(dates):
        asked.extend(r["request_date"] for r in dates.collect())
        return service(dates)

    enrich_files(table(spark, FILES), counting, "Kyiv", scratch)
    a, header, wide, latin, empty, folder, old, zero, none, date, short, sensor = FILES
    want = {
        a: "enriched", header: "enriched", wide: "unreadable", latin: "unreadable", empty: "unreadable", folder: "out_of_scope",
        old: "already_enriched", zero: "enriched", none: "no_estimate", date: "invalid_date", short: "invalid_key", sensor: "out_of_scope",
    }
    assert outcomes(spark, scratch) == want
    rows = {(r[0], r[1]): (r[2], r[3]) for r in enriched_file_lines(spark, scratch).collect()}
    assert rows == {(a, 1): (["n1", 'A "b",\r\nc'], 5), (a, 2): (["n2", ""], 5), (zero, 1): (["1"], 0)}
    read = lambda k: list(csv.reader(io.StringIO(open(f"{scratch}/files/{k}_enriched", newline="").read(), newline="")))
    assert read(a) == [["name", "place", "tourist_estimation"], ["n1", 'A "b",\r\nc', "5"], ["n2", "", "5"]]
    assert read(header) == [["name", "place", "tourist_estimation"]]
    written = {f for _, _, names in os.walk(f"{scratch}/files") for f in names if not f.startswith(".")}
    assert written == {"a.csv_enriched", "header.csv_enriched", "zero.csv_enriched"}
    # A rerun over more files asks only for the new date, and writes the same files again.
    assert sorted(asked) == [dt.date(2022, 4, d) for d in (1, 2, 3)]
    more = FILES | {"weather/1/4-4-2022/new.csv": b"x\n1\n"}
    enrich_files(table(spark, more), counting, "Kyiv", scratch)
    assert asked[3:] == [dt.date(2022, 4, 4)]
    assert outcomes(spark, scratch) == want | {"weather/1/4-4-2022/new.csv": "no_estimate"}
    assert {(r[0], r[1]): (r[2], r[3]) for r in enriched_file_lines(spark, scratch).collect()} == rows
