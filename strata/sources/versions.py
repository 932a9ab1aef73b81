"""Folders that one session replaces while others read or replace them.

What replaces a folder is written to a new place, then a small pointer file is
added under the folder's name. Readers look up the newest pointer once and read
the place it names, so neither a reader nor another writer ever meets half a
result. Nothing is deleted: let the storage's retention rules drop old places.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

POINTERS = "_current"


def _files(spark: SparkSession, path: str):
    """A path and its file system, as the cluster's storage settings define it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def new_place(folder: str) -> str:
    """A place for the next content of a folder that no other writer uses."""
    return f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def point_to(spark: SparkSession, folder: str, place: str) -> None:
    """Make a place, written in full, the current content of a folder."""
    name = new_place("").removeprefix("/")
    draft, files = _files(spark, f"{folder}/{POINTERS}/.{name}")
    out = files.create(draft)
    out.write(bytearray(place.encode()))
    out.close()
    if not files.rename(draft, _files(spark, f"{folder}/{POINTERS}/{name}")[0]):
        raise OSError(f"cannot point {folder} to {place}")


def current_place(spark: SparkSession, folder: str) -> str | None:
    """Where the newest content of a folder lies; None if nothing was written there."""
    pattern, files = _files(spark, f"{folder}/{POINTERS}/[0-9]*")
    found = files.globStatus(pattern)
    if not found:
        return None
    stream = files.open(max((status.getPath() for status in found), key=lambda path: path.getName()))
    place = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return place
