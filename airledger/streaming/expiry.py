"""Reporting items as they expire, while their puts arrive.

The stream keeps the current item of every key and a timer for its time-to-live.  Time is that of the
puts: when it has passed an item's ``ttl``, the item is reported, once, also if the job was stopped
in between.  A later put of the same key replaces the item and its timer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from airledger.operators.keyed import ITEM_COLUMNS, KEYS
from airledger.session import use_disk_state

ITEM = "ttl bigint, label string, put_at bigint, put_id bigint, reported boolean"
EXPIRED = "ID bigint, Height string, ttl bigint, label string, put_at bigint, put_id bigint"


def expires_at(item: tuple) -> float:
    """The first millisecond at which an item (``ITEM``) is past its time-to-live."""
    return float("inf") if item[0] is None else (item[0] + 1) * 1000


class ItemExpiry(StatefulProcessor):
    """Per key: the current item as the only state, and a timer while it can still expire."""

    def init(self, handle):
        self.handle = handle
        self.current = handle.getValueState("item", ITEM)

    def handleInputRows(self, key, rows, timerValues):
        import pandas as pd

        item = self.current.get() if self.current.exists() else None
        if item is not None and not item[4] and item[0] is not None:
            self.handle.deleteTimer(expires_at(item))
        expired = []
        puts = pd.concat(list(rows)).astype(object)
        puts = puts.where(puts.notna(), None)
        for put in sorted(zip(puts["put_at"], puts["put_id"], puts["ttl"], puts["label"]), key=lambda p: p[:2]):
            at, number, ttl, label = put
            if item is not None and (at, number) <= (item[2], item[3]):
                continue
            if item is not None and not item[4] and expires_at(item) * 1000 <= at:
                expired.append(item)
            item = (None if ttl is None else int(ttl), label, int(at), int(number), False)
        if not item[4] and expires_at(item) <= timerValues.getCurrentWatermarkInMs():
            expired.append(item)
            item = (*item[:4], True)
        elif not item[4] and item[0] is not None:
            self.handle.registerTimer(expires_at(item))
        self.current.update(item)
        yield self.report(key, expired)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        item = tuple(self.current.get())
        self.current.update((*item[:4], True))
        yield self.report(key, [] if item[4] else [item])

    def report(self, key, items):
        import pandas as pd

        rows = pd.DataFrame([(*key, *item[:4]) for item in items], columns=["ID", "Height", "ttl", "label", "put_at", "put_id"])
        return rows.astype({"ID": "int64", "ttl": "int64", "put_at": "int64", "put_id": "int64"})

    def close(self):
        pass


def run_expiry(puts: DataFrame, sink: str, checkpoint: str, delay: str = "1 hour", available_now: bool = True):
    """Start the stream that appends expired items to ``sink``; puts may come ``delay`` late.  Returns the query."""
    use_disk_state(puts.sparkSession)
    timed = puts.withWatermark("put_at", delay).select(*[c for c in ITEM_COLUMNS if c != "put_at"], "put_at")
    expired = (
        timed.withColumn("at", F.unix_micros("put_at"))
        .select(*KEYS, "ttl", "label", F.col("at").alias("put_at"), "put_id", F.col("put_at").alias("time"))
        .groupBy(*KEYS)
        .transformWithStateInPandas(ItemExpiry(), EXPIRED, "Append", "EventTime")
    )
    written = expired.withColumn("put_at", F.timestamp_micros("put_at"))
    writer = written.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_expired(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(EXPIRED.replace("put_at bigint", "put_at timestamp")).parquet(sink).select(*ITEM_COLUMNS)
