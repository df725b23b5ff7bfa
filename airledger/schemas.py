"""Fixed column lists of the three readings datasets and the derived shapes.

The order matters: landing CSV files are bound to these columns by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Weather observations: name, two time columns, location, nine measures.
WEATHER = _schema(
    ("name", StringType()),
    ("time_nano", LongType()),
    ("time_date", StringType()),
    ("location_latitude", DoubleType()),
    ("location_longitude", DoubleType()),
    ("location_name", StringType()),
    ("weather_temperature", DoubleType()),
    ("weather_feelsLike", DoubleType()),
    ("weather_pressure", LongType()),
    ("weather_humidity", LongType()),
    ("weather_dewPoint", DoubleType()),
    ("weather_clouds", LongType()),
    ("weather_windSpeed", DoubleType()),
    ("weather_windDeg", LongType()),
    ("weather_windGust", DoubleType()),
)

# Particulate monitors: the same first six columns, then three particulate measures.
POLLUTION = _schema(
    ("name", StringType()),
    ("time_nano", LongType()),
    ("time_date", StringType()),
    ("location_latitude", DoubleType()),
    ("location_longitude", DoubleType()),
    ("location_name", StringType()),
    ("measurement_pm10Atmo", DoubleType()),
    ("measurement_pm25Atmo", DoubleType()),
    ("measurement_pm100Atmo", DoubleType()),
)

# Low-cost sensors: a different order, no time_date, integer particulates.
SENSOR = _schema(
    ("time_nano", LongType()),
    ("location_latitude", DoubleType()),
    ("location_longitude", DoubleType()),
    ("location_name", StringType()),
    ("name", StringType()),
    ("pms7003Measurement_pm10Atmo", LongType()),
    ("pms7003Measurement_pm25Atmo", LongType()),
    ("pms7003Measurement_pm100Atmo", LongType()),
    ("bmp280Measurement_temperature", DoubleType()),
    ("bmp280Measurement_pressure", DoubleType()),
    ("dht11Measurement_humidity", LongType()),
)

READINGS = {"weather": WEATHER, "pollution": POLLUTION, "sensor": SENSOR}

# Datasets whose files are enriched with visitor estimates; sensors never are.
ENRICHED_DATASETS = ("weather", "pollution")

# Datasets whose arrivals the ledger accepts.
LEDGER_DATASETS = ("pollution", "sensor", "weather")

# Body of one stored answer of the visitor-estimate service.
ESTIMATE_BODY = StructType(
    [
        StructField(
            "info",
            ArrayType(
                StructType(
                    [
                        StructField("name", StringType()),
                        StructField("estimated_no_people", LongType()),
                    ]
                )
            ),
        )
    ]
)

# Body of an object-created notification; only the first record's key and time are read.
NOTIFICATION_BODY = StructType(
    [
        StructField(
            "Records",
            ArrayType(
                StructType(
                    [
                        StructField("eventTime", StringType()),
                        StructField(
                            "s3",
                            StructType(
                                [StructField("object", StructType([StructField("key", StringType())]))]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

ARRIVAL_MESSAGE = _schema(("message_id", StringType()), ("body", StringType()), ("sent_at", TimestampType()))

LEDGER = _schema(("FileName", StringType()), ("Timestamp", StringType()), ("Status", LongType()))
