"""Folder listing through the cluster's Hadoop file system.

Only folder names are listed (one entry per arrival day), never the files of
a whole table, so opening a few days of a long history stays cheap.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import SparkSession

from fleetlake.session import as_date


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the folder above ``target`` is made if missing."""
    fs, p = _fs(spark, source)
    goal = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(goal.getParent())
    if not fs.rename(p, goal):
        raise OSError(f"cannot move {source} to {target}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders directly under ``folder``."""
    fs, p = _fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def day_folders(
    spark: SparkSession, base: str, first: date | None = None, last: date | None = None
) -> list[tuple[date, str]]:
    """The ``dt=YYYY-MM-DD`` folders directly under ``base`` within the bounds.

    Returns ``(day, path)`` pairs in day order.  Folders whose name is not a
    valid day are skipped.  A missing ``base`` raises ``FileNotFoundError``.
    """
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        raise FileNotFoundError(base)
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("dt=")):
            continue
        try:
            day = as_date(name[3:])
        except ValueError:
            continue
        if (first is None or day >= first) and (last is None or day <= last):
            found.append((day, f"{base.rstrip('/')}/{name}"))
    return sorted(found)


def empty_files(spark: SparkSession, folder: str, suffix: str) -> list[tuple[str, int]]:
    """``(name, modification time in ms)`` of the zero-length files in ``folder``.

    Spark's file scans split files by length and so skip empty ones; callers
    that must see every file add these back.  Only lengths are checked here,
    no file is opened.  A folder on a local or mounted disk is listed by Python itself:
    asking the JVM for each file's length takes many times longer.
    """
    fs, p = _fs(spark, folder)
    where = fs.makeQualified(p).toUri()
    if where.getScheme() == "file":
        with os.scandir(where.getPath()) as entries:
            found = [(e.name, e.stat()) for e in entries if e.name.endswith(suffix) and e.stat().st_size == 0 and e.is_file()]
        return [(name, info.st_mtime_ns // 1_000_000) for name, info in found]
    found = []
    for status in fs.listStatus(p):
        if status.getLen() == 0 and status.isFile():
            name = status.getPath().getName()
            if name.endswith(suffix):
                found.append((name, status.getModificationTime()))
    return found
