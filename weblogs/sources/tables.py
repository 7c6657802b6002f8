"""Readers for the delivered line tables and the export request tables.

The export deliveries arrive as four tables: ``hit_lines`` and
``visit_lines`` (one row per text line of a delivered part),
``log_requests`` (one row per status poll of an export request) and
``part_manifest`` (one row per part the service lists for a request).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_TABLES = {"hits": "hit_lines", "visits": "visit_lines"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, folder: str, log: str) -> DataFrame:
    """Delivered lines of one log: ``counter_id, request_id, part_number, line_no, line``."""
    return read_table(spark, folder, LINE_TABLES[log])


def read_all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines of both logs with a ``source`` column (``hits`` or ``visits``)."""
    parts = [read_lines(spark, folder, log).withColumn("source", F.lit(log)) for log in LINE_TABLES]
    return parts[0].unionByName(parts[1])


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_requests")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "part_manifest")
