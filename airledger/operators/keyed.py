"""A keyed item table (partition key ``ID``, sort key ``Height``) kept as plain Parquet.

Puts are merged by key, the latest ``put_at`` winning and ties going to the
larger ``put_id``.  The merge is a hash aggregate of ``max(struct(...))`` per
key, which combines map-side, so a key with a large share of all puts never
lands whole in one task, and replaying or reordering puts gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.ranks import with_position

KEYS = ("ID", "Height")
ITEM_COLUMNS = ("ID", "Height", "ttl", "label", "put_at", "put_id")


def apply_puts(puts: DataFrame, items: DataFrame | None = None, keys=KEYS) -> DataFrame:
    """The current item per key after applying ``puts`` on top of ``items``."""
    rows = puts.select(*ITEM_COLUMNS)
    if items is not None:
        rows = items.select(*ITEM_COLUMNS).unionByName(rows)
    payload = [c for c in ITEM_COLUMNS if c not in keys]
    best = F.max(F.struct(F.col("put_at"), F.col("put_id"), *[F.col(c).alias(f"v_{c}") for c in payload]))
    # Keys are the grouping columns themselves, so that a filter on them reaches the scan.
    return rows.groupBy(*keys).agg(best.alias("w")).select(
        *[F.col(c) if c in keys else F.col(f"w.v_{c}").alias(c) for c in ITEM_COLUMNS]
    )


def lookup(items: DataFrame, id_value: int, height: str) -> DataFrame:
    """The item with both keys equal (exact text for the sort key)."""
    return items.where((F.col("ID") == F.lit(id_value)) & (F.col("Height") == F.lit(height)))


def scan_filter(items: DataFrame, height: str) -> DataFrame:
    """All items whose sort key equals ``height`` exactly."""
    return items.where(F.col("Height") == F.lit(height))


def sorted_partition(items: DataFrame, id_value: int) -> DataFrame:
    """Items of one partition key with their 1-based rank in binary sort-key order, in that order."""
    return with_position(items.where(F.col("ID") == F.lit(id_value)), ["ID"], ["Height"]).orderBy("position")


def expire(items: DataFrame, as_of: int) -> DataFrame:
    """Items still alive at epoch second ``as_of``: no ttl, or ttl at or after it."""
    return items.where(F.col("ttl").isNull() | (F.col("ttl") >= F.lit(as_of)))


def history(puts: DataFrame) -> DataFrame:
    """Every put that was in force, with its period: from its own ``put_at`` to that of the key's next put.

    Puts of one key are ranked by several tasks and meet the next one in a join, so a key may have most
    of all puts.  A put repeated with its ``put_id`` counts once.
    """
    ranked = with_position(puts.select(*ITEM_COLUMNS).dropDuplicates(["put_id"]), list(KEYS), ["put_at", "put_id"])
    following = ranked.select(*KEYS, (F.col("position") - 1).alias("position"), F.col("put_at").alias("valid_to"))
    periods = ranked.join(following, [*KEYS, "position"], "left").withColumnRenamed("put_at", "valid_from")
    in_force = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return periods.where(in_force).select("put_id", "ID", "Height", "ttl", "label", "valid_from", "valid_to")


def items_as_of(versions: DataFrame, instant) -> DataFrame:
    """The item table as it was at ``instant``, from ``history``."""
    valid = (F.col("valid_from") <= F.lit(instant)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(instant)))
    return versions.where(valid).withColumnRenamed("valid_from", "put_at").select(*ITEM_COLUMNS)


class ItemStore:
    """The item table as append-only batches of puts below ``root``, resolved on read.

    A merge appends its puts as one batch folder, so writing costs the size
    of the batch, not of the table, and the folder being read is never
    rewritten.  Reading keeps, per key, the put with the latest ``put_at``,
    then the larger ``put_id``, whatever batch it came in, so replays and
    reordering change nothing.  Every ``snapshot_every`` merges the resolved
    table is written as a snapshot and reads start from the latest one.
    Replacing the table (as expiry does) writes a snapshot of the new items.
    Batches and snapshots are divided into ``BUCKETS`` folders by a hash of both keys, so that a
    lookup reads one of them.
    """

    SCHEMA = "ID bigint, Height string, ttl bigint, label string, put_at timestamp, put_id bigint, bucket int"
    BUCKETS = 32

    def __init__(self, spark, root: str, snapshot_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot_every = snapshot_every

    def version(self) -> int:
        """Number of the last batch written, 0 for an empty table."""
        from airledger.streaming.sinks import last_batch

        top = last_batch(self.spark, self.root)
        return 0 if top is None else top

    @classmethod
    def bucket(cls, id_value, height):
        """The folder of the item with these keys (columns)."""
        return F.pmod(F.xxhash64(id_value.cast("bigint"), height), F.lit(cls.BUCKETS)).cast("int")

    def _rows(self) -> DataFrame:
        from airledger.streaming.sinks import read_upserts

        return read_upserts(self.spark, self.root, self.SCHEMA, [*KEYS, "bucket"], ["put_at", "put_id"])

    def current(self) -> DataFrame:
        return self._rows().select(*ITEM_COLUMNS)

    def lookup(self, id_value: int, height: str) -> DataFrame:
        """The current item with both keys equal, from its bucket alone."""
        here = self._rows().where(F.col("bucket") == self.bucket(F.lit(id_value), F.lit(height)))
        return lookup(here, id_value, height).select(*ITEM_COLUMNS)

    def versions(self) -> DataFrame:
        """The ``history`` of all puts merged so far, in whatever order and however often they came."""
        from airledger.streaming.sinks import read_batches

        return history(read_batches(self.spark, self.root, self.SCHEMA))

    def _placed(self, items: DataFrame) -> DataFrame:
        return items.select(*ITEM_COLUMNS, self.bucket(F.col("ID"), F.col("Height")).alias("bucket"))

    def merge(self, puts: DataFrame) -> int:
        """Append ``puts`` as a new batch; returns its number."""
        from airledger.streaming.sinks import snapshot, write_batch

        n = self.version() + 1
        write_batch(self._placed(puts), n, self.root, "bucket")
        if self.snapshot_every and n % self.snapshot_every == 0:
            snapshot(self.spark, self.root, self.SCHEMA, [*KEYS, "bucket"], ["put_at", "put_id"], "bucket")
        return n

    def replace(self, items: DataFrame) -> int:
        """Make ``items`` the whole table: a snapshot as of a new, empty batch."""
        from airledger.session import ensure_checkpoint_dir
        from airledger.streaming.sinks import write_batch, write_snapshot

        n = self.version() + 1
        ensure_checkpoint_dir(self.spark)
        kept = self._placed(items).checkpoint(eager=True)
        write_batch(kept.limit(0), n, self.root, "bucket")
        write_snapshot(kept, self.root, n, "bucket")
        return n
