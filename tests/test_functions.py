"""Column rules on hand-written values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from airledger.functions import keys as K
from airledger.functions import time as T


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_reading_time_is_strict(spark):
    got = one_col(
        spark,
        ["2022-04-01 10:00:00", "2022-04-01T10:00:00Z", "2022-04-01 10:00", "bad", "", None, "2022-02-30 10:00:00",
         " 2022-04-01 10:00:00", "2022-4-1 10:00:00"],
        T.reading_time,
    )
    assert got[0] == dt.datetime(2022, 4, 1, 10, 0, 0)
    assert got[1:] == [None] * 8


def test_nanos_to_date_uses_integer_arithmetic(spark):
    got = one_col(spark, [1648857599999999999, 1648857600000000000, 1648857599999999, -1, None], T.nanos_to_date, "bigint")
    assert got == [dt.date(2022, 4, 1), dt.date(2022, 4, 2), dt.date(1970, 1, 20), dt.date(1969, 12, 31), None]


def test_folder_dates(spark):
    got = one_col(spark, ["1-4-2022", "01-04-2022", "2022-04-01", "31-02-2022", "001-04-2022", None], T.folder_date)
    assert got == [dt.date(2022, 4, 1), dt.date(2022, 4, 1), None, None, None, None]


def test_key_folder_date_needs_three_segments(spark):
    got = one_col(
        spark, ["weather/Kyiv/01-04-2022/a", "weather/01-04-2022/a", "weather/a", "pollution/Kyiv/file1.csv"],
        K.key_folder_date,
    )
    assert got == [dt.date(2022, 4, 1), dt.date(2022, 4, 1), None, None]


def test_folder_city_and_country(spark):
    keys = ["pollution/17 (Old Town, Kyiv, Ukraine)/01-04-2022/a", "pollution/Kyiv/01-04-2022/a",
            "weather/3 (A, b, Niš , Serbia )/1-1-2022/x"]
    assert one_col(spark, keys, K.key_city) == ["Kyiv", None, "Niš"]
    assert one_col(spark, keys, lambda c: K.folder_country(K.location_of(c))) == ["Ukraine", None, "Serbia"]


def test_event_times(spark):
    values = ["2022-04-01T10:00:00.123Z", "2022-04-01T10:00:00.000Z", "2022-04-01T10:00:00Z",
              "2022-04-01T10:00:00.1234567Z", "2022-02-30T10:00:00.1Z", "2022-04-01T10:00:00.5Z"]
    assert one_col(spark, values, T.event_time_valid) == [True, True, False, False, False, True]
    texts = one_col(spark, [values[0], values[1], values[5]], T.event_time_text)
    assert texts == ["2022-04-01T10:00:00.123000", "2022-04-01T10:00:00", "2022-04-01T10:00:00.500000"]


def test_form_decode_and_file_name(spark):
    assert one_col(spark, ["a+b%2Cc%28x%29", "bad%zz", "weather/x/"], K.form_decode) == ["a b,c(x)", None, "weather/x/"]
    assert one_col(spark, ["pollution/a+b%2Cc", "weather/x/", "sensor/b"], K.file_name) == ["a+b%2Cc", "", "b"]


def test_json_object_takes_whole_objects_only(spark):
    from pyspark.sql.types import StructType

    from airledger.functions.json import json_object

    # Bodies made up for this test.
    bodies = ['{"a": 1}', ' {"a": 1} ', "{'a': 1}", '{"a": 1} tail', '{"a": 1}, {"a": 2}', '{"a": 1', "[1]", "", None]
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = frame.select(json_object("body", StructType.fromDDL("a int")).alias("o")).collect()
    assert [r["o"] and r["o"]["a"] for r in got] == [1, 1] + [None] * 7
