"""Questions to the storage system that must not mistake an error for an empty folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def file_system(root: str):
    """The store that holds ``root``, for tasks that read and write files themselves, and the path of ``root`` in it."""
    import pyarrow.fs as pafs

    # Hadoop's name for the same store.
    root = root.replace("s3a://", "s3://", 1)
    return pafs.FileSystem.from_uri(root if "://" in root or root.startswith("file:") else "file://" + os.path.abspath(root))


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; a storage that does not answer raises its error."""
    fs, where = _at(spark, path)
    return fs.exists(where)


def numbered_folders(spark: SparkSession, path: str, name: str, complete: bool = False) -> list[int]:
    """The numbers ``n`` of folders ``<name>=<n>`` directly below ``path``, ascending.

    With ``complete``, only those whose write has succeeded.
    """
    fs, where = _at(spark, path)
    if not fs.exists(where):
        return []
    found = []
    for status in fs.listStatus(where):
        key, _, number = status.getPath().getName().partition("=")
        done = not complete or fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if key == name and number.isdigit() and done:
            found.append(int(number))
    return sorted(found)
