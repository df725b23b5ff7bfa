"""Properties on the odd tables (nulls, repeats, hot keys) and generated time texts."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.functions.time import reading_time
from airledger.operators import arrivals, landing
from airledger.operators.enrich import enrich_with_city
from airledger.operators.estimates import estimate_table
from airledger.sources.tables import read_table


def test_every_message_is_accepted_or_rejected_once(spark, odd):
    msgs = read_table(spark, odd, "arrival_messages")
    judged = arrivals.judge(arrivals.distinct_messages(msgs))
    ids = msgs.select("message_id").distinct().count()
    accepted = judged.where(F.col("reason").isNull()).select("message_id").distinct().count()
    rejected = arrivals.dead_letters(judged).select("message_id").distinct().count()
    assert accepted + rejected == ids


def test_enrichment_never_adds_lines(spark, odd):
    lines = read_table(spark, odd, "pollution_readings")
    est = estimate_table(read_table(spark, odd, "estimate_responses"))
    enriched = enrich_with_city(lines, est, "Kyiv")
    per_file = enriched.groupBy("object_key").count().join(
        lines.groupBy("object_key").count().withColumnRenamed("count", "n"), "object_key"
    )
    assert per_file.where(F.col("count") != F.col("n")).count() == 0
    assert enriched.count() <= lines.count()
    assert enriched.groupBy("object_key").agg(F.count_distinct("tourist_estimation").alias("v")).where("v > 1").count() == 0


def test_one_outcome_per_listed_object(spark, odd):
    listing = read_table(spark, odd, "landing_objects")
    lined = read_table(spark, odd, "pollution_readings").select("object_key").distinct().withColumn(
        "dataset", F.lit("pollution")
    )
    dates = spark.createDataFrame([(dt.date(2022, 4, 1),)], "folder_date date")
    out = landing.enrichment_outcomes(listing, lined, dates)
    assert out.count() == listing.count() == out.select("object_key").distinct().count()


def python_strict(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
times = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s, sep: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}",
              st.sampled_from(["2022", "1999", "22", "20221"]), digits, digits, digits, digits, digits,
              st.sampled_from([" ", "T", "  "])),
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.text(max_size=22),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(times, min_size=1, max_size=25))
def test_strict_reading_time_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(reading_time("t")).collect()]
    assert got == [python_strict(t) for t in texts]
