"""The arrival ledger: file-arrival notifications consumed as a stream.

Each delivery is judged and either upserted into the ledger keyed by (FileName, Timestamp) or written
to dead letters with its reason, which are told apart by message id on read.
Repeated deliveries so need no streaming state.  Both outputs are micro-batch folders, so
restarts and replays change nothing; late messages are kept however late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import keys as K
from airledger.functions import time as T
from airledger.operators import arrivals
from airledger.session import use_disk_state
from airledger.streaming.sinks import read_batches, read_upserts, snapshot, write_batch

LEDGER_KEYS = ["FileName", "Timestamp"]
LEDGER_SCHEMA = "FileName string, Timestamp string, Status bigint"
DEAD_LETTER_SCHEMA = "message_id string, reason string, body string, sent_at timestamp"


@dataclass(frozen=True)
class LedgerPaths:
    ledger: str
    dead_letters: str
    checkpoint: str
    keys: tuple[str, ...] = tuple(LEDGER_KEYS)

    @classmethod
    def under(cls, base: str, keys: tuple[str, ...] = tuple(LEDGER_KEYS)) -> "LedgerPaths":
        """Folders below ``base``.  ``keys`` are the ledger's key columns; with ``("FileName",)`` alone the
        latest event time wins."""
        return cls(f"{base}/ledger", f"{base}/dead_letters", f"{base}/checkpoint", tuple(keys))

    @property
    def version(self) -> str | None:
        return None if "Timestamp" in self.keys else "Timestamp"


def run_ledger(
    messages: DataFrame,
    paths: LedgerPaths,
    available_now: bool = True,
    snapshot_every: int = 100,
    all_records: bool = False,
):
    """Start the ledger stream over ``messages`` (message_id, body, sent_at).

    With ``available_now`` the query processes what is there and stops;
    otherwise it runs until stopped.  Every ``snapshot_every`` batches the
    ledger is snapshotted so that reads stay short.  ``all_records`` judges
    every inner record of a body instead of the first.  Returns the streaming
    query.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        judged = arrivals.judge(batch.dropDuplicates(["message_id"]), all_records=all_records).persist()
        try:
            write_batch(arrivals.ledger_rows(judged).dropDuplicates(LEDGER_KEYS), batch_id, paths.ledger)
            write_batch(arrivals.dead_letters(judged), batch_id, paths.dead_letters)
        finally:
            judged.unpersist()
        if snapshot_every and batch_id % snapshot_every == snapshot_every - 1:
            snapshot(batch.sparkSession, paths.ledger, LEDGER_SCHEMA, list(paths.keys), paths.version)

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ledger(spark: SparkSession, paths: LedgerPaths) -> DataFrame:
    """The ledger as of the last completed batch: one row per (FileName, Timestamp)."""
    return read_upserts(spark, paths.ledger, LEDGER_SCHEMA, list(paths.keys), paths.version).select(
        "FileName", "Timestamp", "Status"
    )


def read_dead_letters(spark: SparkSession, paths: LedgerPaths) -> DataFrame:
    letters = read_batches(spark, paths.dead_letters, DEAD_LETTER_SCHEMA)
    return letters.dropDuplicates(["message_id", "reason"]).select("message_id", "reason", "body", "sent_at")


def accepted_events(messages: DataFrame) -> DataFrame:
    """Accepted, de-duplicated messages with their dataset and event time (stream or batch)."""
    use_disk_state(messages.sparkSession)
    judged = arrivals.judge(messages.dropDuplicates(["message_id"]))
    return judged.where(F.col("reason").isNull()).select(
        "message_id",
        K.dataset_of("raw_key").alias("dataset"),
        T.event_timestamp("event_time_text").alias("event_time"),
    )


def run_hourly_arrivals(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Count accepted arrivals per dataset and event-time hour; updated windows go to an upsert sink.

    No watermark: a message counts in its hour however late it arrives.
    """
    counts = (
        accepted_events(messages)
        .groupBy("dataset", F.date_trunc("hour", "event_time").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, bid, sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_arrivals(spark: SparkSession, sink: str) -> DataFrame:
    return read_upserts(
        spark, sink, "dataset string, window_start timestamp, arrivals bigint", ["dataset", "window_start"]
    ).select("dataset", "window_start", "arrivals")


def run_message_dedup(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Pass each message id downstream once, across micro-batches and restarts, to a Parquet sink."""
    use_disk_state(messages.sparkSession)
    writer = (
        messages.dropDuplicates(["message_id"])
        .select("message_id", "body", "sent_at")
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
