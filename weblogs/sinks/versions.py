"""Which folders hold the days of a stored table.

A change writes its days into a new folder of their own.  One small file, the
commit, then lists the folders of every day, so readers see all changed days at
once or none: a run that stops before its commit leaves the table as it was.

Folders that a later commit no longer lists stay for readers that have begun,
until :func:`weblogs.sinks.orc.clear_replaced` empties them.
"""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import SparkSession

#: Names of days (``date=2024-03-04``) with the folders that hold them, relative to the table.
Days = dict[str, list[str]]
COMMITS = "_commits"


class ChangedMeanwhile(RuntimeError):
    """Another run committed a change to the table since this one began."""


def _files(spark: SparkSession, path: str):
    """The file system of a path and the class of its paths."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path_of(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path_of


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names in a folder that begin with ``prefix``, in order; none if there is no such folder."""
    fs, path_of = _files(spark, path)
    if not fs.exists(path_of(path)):
        return []
    return sorted(name for f in fs.listStatus(path_of(path)) if (name := f.getPath().getName()).startswith(prefix))


def current(spark: SparkSession, path: str, partition_by: str = "date") -> tuple[int, Days]:
    """The number of the last commit and the days it lists; 0 and the folders found, for a table without commits."""
    commits = [int(name) for name in folders(spark, f"{path}/{COMMITS}", "") if name.isdigit()]
    if not commits:
        return 0, {day: [day] for day in folders(spark, path, f"{partition_by}=")}
    fs, path_of = _files(spark, path)
    stream = fs.open(path_of(f"{path}/{COMMITS}/{max(commits):09d}"))
    try:
        return max(commits), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def commit(spark: SparkSession, path: str, after: int, days: Days) -> None:
    """Make ``days`` the table's content, if commit number ``after`` is still the last one.

    The list is written under another name first, so it appears whole or not at all.
    """
    fs, path_of = _files(spark, path)
    written, final = (path_of(f"{path}/{COMMITS}/{name}") for name in (f"new-{uuid4().hex}", f"{after + 1:09d}"))
    stream = fs.create(written, False)
    stream.write(json.dumps(days, indent=1).encode())
    stream.close()
    if fs.exists(final) or not fs.rename(written, final):
        raise ChangedMeanwhile(f"{path} has changed since commit {after}")
