"""Date-partitioned ORC tables.

Rows are written one folder per day.  ``append_days`` adds to what is there;
``replace_days`` swaps out exactly the days present in the new rows, so a
reload of a day is idempotent and other days are never touched.  Days that have
to change together do so ``at_once``; from then on the table lists which folders
are current (see :mod:`weblogs.sinks.versions`), and ``read_days`` follows the list.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblogs.sinks import versions

MAX_ROWS_PER_FILE = 150_000


def _writer(df: DataFrame, partition_by: str, max_rows: int, rebalance: bool):
    if rebalance:
        # Let adaptive execution cut each day into evenly sized files instead of
        # one small file per task and day.
        df = df.hint("rebalance", partition_by)
    return df.write.partitionBy(partition_by).option("maxRecordsPerFile", max_rows).format("orc")


def append_days(
    df: DataFrame, path: str, max_rows: int = MAX_ROWS_PER_FILE, partition_by: str = "date", rebalance: bool = True
) -> None:
    """Append rows to a date-partitioned ORC table; existing rows stay."""
    number, days = versions.current(df.sparkSession, path, partition_by)
    if not number:
        _writer(df, partition_by, max_rows, rebalance).mode("append").save(path)
        return
    new = _new_version(df, path, max_rows, partition_by, rebalance)
    versions.commit(df.sparkSession, path, number, days | {day: days.get(day, []) + found for day, found in new.items()})


def _new_version(df: DataFrame, path: str, max_rows: int, partition_by: str, rebalance: bool) -> versions.Days:
    """Write rows into a folder of their own, which no reader sees yet."""
    folder = f"version={uuid4().hex}"
    _writer(df, partition_by, max_rows, rebalance).save(f"{path}/{folder}")
    found = versions.folders(df.sparkSession, f"{path}/{folder}", f"{partition_by}=")
    return {day: [f"{folder}/{day}"] for day in found}


def replace_days(
    df: DataFrame, path: str, max_rows: int = MAX_ROWS_PER_FILE, partition_by: str = "date", rebalance: bool = True,
    at_once: bool = False, emptied: Iterable[date] = (),
) -> None:
    """Replace the days present in ``df``; days without rows keep their files.

    A row without a date has no day to replace, so it fails the write before
    anything is swapped.  Spark swaps days one by one.  With ``at_once``, and in
    a table once changed that way, all days change together, and the ``emptied``
    ones are left without rows; if the run stops before that, or another one
    changes the table meanwhile, the table stays as it was.
    """
    dated = F.assert_true(F.col(partition_by).isNotNull(), F.lit(f"row without {partition_by}: no day to replace"))
    number, days = versions.current(df.sparkSession, path, partition_by)
    df = df.where(dated.isNull())
    if not (number or at_once):
        writer = _writer(df, partition_by, max_rows, rebalance).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save(path)
        return
    new = _new_version(df, path, max_rows, partition_by, rebalance)
    gone = {f"{partition_by}={day}" for day in emptied}
    versions.commit(df.sparkSession, path, number, {day: found for day, found in days.items() if day not in gone} | new)


def clear_replaced(spark: SparkSession, path: str, schema: T.StructType, partition_by: str = "date") -> None:
    """Overwrite the day folders that are no longer current by nothing, so that their rows are gone for good.

    Call it when no reader of an earlier state is left.
    """
    _, days = versions.current(spark, path, partition_by)
    kept = {folder for found in days.values() for folder in found}
    written = [f"{v}/{day}" for v in versions.folders(spark, path, "version=") for day in versions.folders(spark, f"{path}/{v}", f"{partition_by}=")]
    nothing = spark.createDataFrame([], schema).drop(partition_by)
    for folder in [*versions.folders(spark, path, f"{partition_by}="), *written]:
        if folder not in kept and not spark.read.schema(nothing.schema).orc(f"{path}/{folder}").isEmpty():
            nothing.write.mode("overwrite").orc(f"{path}/{folder}")


def overwrite_days(
    df: DataFrame, path: str, max_rows: int = MAX_ROWS_PER_FILE, partition_by: str = "date", rebalance: bool = True
) -> None:
    """Write a fresh date-partitioned table, replacing any earlier one at ``path``."""
    _writer(df, partition_by, max_rows, rebalance).mode("overwrite").save(path)


def read_days(spark: SparkSession, path: str, schema: T.StructType, partition_by: str = "date") -> DataFrame:
    """Read a date-partitioned ORC table back with its declared schema and column order."""
    number, days = versions.current(spark, path, partition_by)
    if not number and not versions.folders(spark, path, "version="):
        return spark.read.schema(schema).orc(path).select(*schema.fieldNames())
    found = [folder for folders in days.values() for folder in folders]
    # Spark wants all folders of one read at the same depth; days from before the first commit lie higher.
    parts = [[f"{path}/{f}" for f in found if f.startswith("version=") == deep] for deep in (False, True)]
    rows = [spark.read.schema(schema).option("basePath", path).orc(part).select(*schema.fieldNames()) for part in parts if part]
    return reduce(DataFrame.union, rows) if rows else spark.createDataFrame([], schema)
