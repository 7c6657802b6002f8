"""Loading daily tables straight from download folders that hold parts and their manifest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.catalog import LOGS
from weblogs.operators.assemble import stage_tagged
from weblogs.operators.requests import check_parts
from weblogs.plans.loads import HeaderMismatch, load_days
from weblogs.plans.reloads import tag_by_header
from weblogs.session import materialize
from weblogs.sources import parts


def ingest_folders(
    spark: SparkSession,
    folder: str,
    log: str,
    table: str,
    skipped_table: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Load the days ``start`` to ``end`` of a log from folders of parts into a date-partitioned table.

    Nothing but the folders is read: each one's manifest lists its parts with
    their sizes, and the header of a part names its column group.  Folders with a
    part that is missing or too short are left out and listed in ``skipped_table``
    with the number of such parts.  A part of another folder whose header names no group
    of the log stops the load before anything is written to ``table``.  Days
    without new rows keep their files, and a rerun changes nothing.  Returns the loaded rows.
    """
    kind = LOGS[log]
    checked = check_parts(parts.read_manifests(spark, folder), None, parts.part_bytes(spark, folder, partless=True))
    bad = checked.where("status != 'ok'").groupBy("request_id").agg(F.count(F.lit(1)).alias("bad_parts"))
    bad.write.mode("overwrite").parquet(skipped_table)
    skipped = spark.read.schema(bad.schema).parquet(skipped_table)

    lines = parts.read_parts(spark, folder, headers=True, partless=True).join(skipped, "request_id", "left_anti")
    lines = materialize(lines, "part-lines")
    tagged = tag_by_header(lines, kind)
    found = ["request_id", "part_number"]
    unknown = lines.where("line_no = 0").select(found).join(tagged.where("line_no = 0").select(found), found, "left_anti")
    first = unknown.orderBy(found).first()
    if first:
        raise HeaderMismatch(f"part {first.request_id}_{first.part_number} names no column group of {log}")
    return load_days(stage_tagged(tagged, kind), kind, table, start, end)
