"""Jobs over the keyed item table built from ``key_puts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import keyed
from airledger.plans.common import tables
from airledger.session import use_utc, work_path
from airledger.sources.tables import read_table, stream_table, table_path
from airledger.streaming import expiry


_ITEMS = """
WITH items AS (
  SELECT ID, Height, ttl, label, put_at, put_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ID, Height ORDER BY put_at DESC, put_id DESC) AS rn FROM key_puts
  ) WHERE rn = 1
)
"""

# DuckDB over the same tables: the current items.
APPLY_ITEM_PUTS_SQL = _ITEMS + "SELECT * FROM items"

# DuckDB over the same tables: item (1, '1.91m').
KEYED_ITEM_LOOKUP_SQL = _ITEMS + "SELECT * FROM items WHERE ID = 1 AND Height = '1.91m'"

# DuckDB over the same tables: items with Height '1.91m'.
KEYED_ITEM_SCAN_FILTER_SQL = _ITEMS + "SELECT * FROM items WHERE Height = '1.91m'"

# DuckDB over the same tables: items of ID 1 ranked by Height in code-point order.
KEYED_SORTED_QUERY_SQL = _ITEMS + """
SELECT *, row_number() OVER (ORDER BY Height COLLATE "C") AS position FROM items WHERE ID = 1
"""

# DuckDB over the same tables: items alive at 2022-07-01T00:00:00Z.
EXPIRE_ITEMS_TTL_SQL = _ITEMS + "SELECT * FROM items WHERE ttl IS NULL OR ttl >= 1656633600"

# DuckDB over the same tables: every put with the period in which it was in force.
ITEM_HISTORY_SQL = """
SELECT put_id, ID, Height, ttl, label, put_at AS valid_from, valid_to FROM (
  SELECT *, lead(put_at) OVER (PARTITION BY ID, Height ORDER BY put_at, put_id) AS valid_to FROM key_puts
) WHERE valid_to IS NULL OR valid_to > put_at
"""

# DuckDB over the same tables: items whose time-to-live passed before their next put, or before the last hour of puts.
EXPIRED_ITEMS_STREAM_SQL = """
SELECT ID, Height, ttl, label, put_at, put_id FROM (
  SELECT *, coalesce(lead(put_at) OVER (PARTITION BY ID, Height ORDER BY put_at, put_id),
                     max(put_at) OVER () - INTERVAL 1 HOUR) AS until
  FROM key_puts
) WHERE (ttl + 1) * 1000000 <= epoch_us(until)
"""


def _items(spark: SparkSession, root: str) -> DataFrame:
    (puts,) = tables(spark, root, "key_puts")
    return keyed.apply_puts(puts)


def keyed_item_lookup(
    spark: SparkSession, root: str, id_value: int = 1, height: str = "1.91m", target: str | None = None
) -> DataFrame:
    """The current item with both keys given, from the item table at ``target`` or else straight from the puts."""
    if target:
        return keyed.ItemStore(spark, target).lookup(id_value, height)
    return keyed.lookup(_items(spark, root), id_value, height)


def keyed_item_scan_filter(spark: SparkSession, root: str, height: str = "1.91m") -> DataFrame:
    """Current items whose sort key equals ``height``."""
    return keyed.scan_filter(_items(spark, root), height)


def keyed_sorted_query(spark: SparkSession, root: str, id_value: int = 1) -> DataFrame:
    """Current items of one partition key in ascending sort-key order."""
    return keyed.sorted_partition(_items(spark, root), id_value)


def apply_item_puts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge all puts into a versioned item table and return its current items."""
    (puts,) = tables(spark, root, "key_puts")
    store = keyed.ItemStore(spark, target or work_path(spark, "items"))
    store.merge(puts)
    return store.current()


def expire_items_ttl(spark: SparkSession, root: str, as_of: int = 1656633600, target: str | None = None) -> DataFrame:
    """Drop items whose time-to-live has passed at ``as_of`` and keep the rest as the new item table."""
    (puts,) = tables(spark, root, "key_puts")
    store = keyed.ItemStore(spark, target or work_path(spark, "items"))
    store.merge(puts)
    store.replace(keyed.expire(store.current(), as_of))
    return store.current()


def expired_items_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every item that outlived its time-to-live, reported as the puts arrive."""
    use_utc(spark)
    base = target or work_path(spark, "expired-items")
    puts = stream_table(spark, table_path(root, "key_puts"), read_table(spark, root, "key_puts").schema)
    expiry.run_expiry(puts, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return expiry.read_expired(spark, f"{base}/out")


def item_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Add all puts to the item table and return every version of its items with its period of validity."""
    (puts,) = tables(spark, root, "key_puts")
    store = keyed.ItemStore(spark, target or work_path(spark, "items"))
    store.merge(puts)
    return store.versions()
