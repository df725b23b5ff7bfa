"""Object-key expressions: segments, location folders, folder cities and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.time import folder_date


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_parts(key) -> Column:
    """The ``/`` segments of a key; a trailing ``/`` gives a last empty segment."""
    return F.split(_col(key), "/", -1)


def segment_count(key) -> Column:
    return F.size(key_parts(key))


def dataset_of(key) -> Column:
    """First segment: the dataset folder."""
    return F.substring_index(_col(key), "/", 1)


def location_of(key) -> Column:
    """Second segment: the location folder; null for a key without ``/``."""
    return F.get(key_parts(key), 1)


def parent_folder(key) -> Column:
    """Next-to-last segment: the folder holding the file."""
    return F.try_element_at(key_parts(key), F.lit(-2))


def key_folder_date(key) -> Column:
    """The parent folder read as a ``d-M-yyyy`` date; null for short keys and other text."""
    parts = key_parts(key)
    return F.when(F.size(parts) >= 3, folder_date(F.try_element_at(parts, F.lit(-2))))


def file_name(key) -> Column:
    """Text after the last ``/``; empty for a folder marker."""
    return F.substring_index(_col(key), "/", -1)


def folder_city(location) -> Column:
    """City of a location folder such as ``17 (Old Town, Kyiv, Ukraine)``.

    The trimmed text between the last two commas; null with fewer than two commas.
    """
    parts = F.split(_col(location), ",", -1)
    return F.when(F.size(parts) >= 3, F.trim(F.try_element_at(parts, F.lit(-2))))


def folder_country(location) -> Column:
    """Country of a location folder: text after the last comma, without ``)``, trimmed."""
    parts = F.split(_col(location), ",", -1)
    return F.when(
        F.size(parts) >= 3,
        F.trim(F.regexp_replace(F.try_element_at(parts, F.lit(-1)), r"\)", "")),
    )


def key_city(key) -> Column:
    """Folder city of an object key."""
    return folder_city(location_of(key))


def form_decode(c) -> Column:
    """Form-decoded text: ``+`` is a space and ``%XX`` a UTF-8 byte; null when malformed."""
    return F.try_url_decode(_col(c))


_PARTS, _LOC = "_key_parts", "_key_location_parts"


def with_key_fields(df: DataFrame, key: str = "object_key", **fields: str) -> DataFrame:
    """Adds columns derived from one split of ``key``: ``fields`` maps a new column name to one of
    ``folder_date``, ``location``, ``city``, ``country``, ``dataset``, ``file_name`` or ``segments``.

    Each key is split once (and its location once), however many fields are
    taken from it, instead of once per field.
    """
    parts = F.col(_PARTS)
    out = df.withColumn(_PARTS, F.split(F.col(key), "/", -1))
    if any(f in ("city", "country") for f in fields.values()):
        out = out.withColumn(_LOC, F.split(F.get(parts, 1), ",", -1))
    loc = F.col(_LOC)
    derived = {
        "segments": lambda: F.size(parts),
        "dataset": lambda: F.get(parts, 0),
        "location": lambda: F.get(parts, 1),
        "file_name": lambda: F.try_element_at(parts, F.lit(-1)),
        "folder_date": lambda: F.when(F.size(parts) >= 3, folder_date(F.try_element_at(parts, F.lit(-2)))),
        "city": lambda: F.when(F.size(loc) >= 3, F.trim(F.try_element_at(loc, F.lit(-2)))),
        "country": lambda: F.when(
            F.size(loc) >= 3, F.trim(F.regexp_replace(F.try_element_at(loc, F.lit(-1)), r"\)", ""))
        ),
    }
    for name, field in fields.items():
        out = out.withColumn(name, derived[field]())
    return out.drop(_PARTS, _LOC)
