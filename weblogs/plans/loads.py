"""Load jobs: typed group staging, reassembly and the daily tables.

Each job takes the Spark session and the folder holding the delivered
tables.  Jobs that write keep their tables under the session's shared
checkpoint folder (see :mod:`weblogs.session`) and return what they wrote,
read back from storage, so the returned frame never recomputes the load.
"""

from __future__ import annotations

import datetime as dt
from os.path import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblogs.catalog import ATTRIBUTES, HITS, LOGS, SPARK_TYPES, VISITS, Log
from weblogs.operators.assemble import assemble_anchored, assemble_merged, stage_lines
from weblogs.operators.groups import load_attribution, load_group
from weblogs.operators.requests import header_mismatches, latest_requests, usable_requests
from weblogs.plans.common import SUMMARY, Inputs
from weblogs.session import job_folder, materialize
from weblogs.sinks.orc import append_days, overwrite_days, read_days, replace_days

# ---------------------------------------------------------------------------
# Typed group loads


def stage_group(spark: SparkSession, folder: str, log: str, number: int, job: str) -> DataFrame:
    """Type one column group from delivered lines and write it as a staged table by date."""
    group = LOGS[log].group(number)
    inputs = Inputs(spark, folder)
    rows = load_group(inputs.lines(log), inputs.requests, group)
    path = job_folder(spark, folder, job)
    overwrite_days(rows, path)
    return read_days(spark, path, group.schema())


def load_hits_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Hits group 1: time, client, page and goals."""
    return stage_group(spark, folder, "hits", 1, "staged_hits_basic")


def load_hits_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Hits group 2: referrer, UTM tags, last traffic source and browser."""
    return stage_group(spark, folder, "hits", 2, "staged_hits_traffic")


def load_hits_events(spark: SparkSession, folder: str) -> DataFrame:
    """Hits group 3: event flags, e-commerce and parameter text, parsed parameter lists, shares."""
    return stage_group(spark, folder, "hits", 3, "staged_hits_events")


def load_hits_device(spark: SparkSession, folder: str) -> DataFrame:
    """Hits group 4: operating system, browser, screen, region and page flags."""
    return stage_group(spark, folder, "hits", 4, "staged_hits_device")


def load_visits_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Visits group 1: session facts, goals, parsed parameters and listed hit ids."""
    return stage_group(spark, folder, "visits", 1, "staged_visits_basic")


def load_visits_ecommerce(spark: SparkSession, folder: str) -> DataFrame:
    """Visits group 2: products, promotions, purchases and two impression lists."""
    return stage_group(spark, folder, "visits", 2, "staged_visits_ecommerce")


def load_visits_device(spark: SparkSession, folder: str) -> DataFrame:
    """Visits group 4: referrer, browser, operating system and screen."""
    return stage_group(spark, folder, "visits", 4, "staged_visits_device")


def load_visits_product_events(spark: SparkSession, folder: str) -> DataFrame:
    """Visits group 13: product events and product impressions."""
    return stage_group(spark, folder, "visits", 13, "staged_visits_product_events")


ATTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("visitID", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("model", T.StringType()),
        *[T.StructField(a, SPARK_TYPES[t]) for a, t in ATTRIBUTES],
    ]
)


def load_visits_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The nine attribution groups as one staged table, one row per line and model."""
    inputs = Inputs(spark, folder)
    rows = load_attribution(inputs.lines("visits"), inputs.requests)
    path = job_folder(spark, folder, "staged_visits_attribution")
    overwrite_days(rows, path)
    return read_days(spark, path, ATTRIBUTION_SCHEMA)


# ---------------------------------------------------------------------------
# Reassembly


def _assemble(spark: SparkSession, folder: str, log: Log, mode: str, job: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    staged = stage_lines(inputs.lines(log.name), inputs.requests, log)
    wide = assemble_anchored(staged, log) if mode == "anchored" else assemble_merged(staged, log)
    path = job_folder(spark, folder, job)
    overwrite_days(wide.select(*log.wide_order), path)
    return read_days(spark, path, log.wide_schema()).select(*SUMMARY[log.name])


def assemble_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Wide hits rows anchored on group 1, orphans kept apart, exact duplicates removed."""
    return _assemble(spark, folder, HITS, "anchored", "assembled_hits")


def assemble_hits_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Wide hits rows matched on the key across all groups, exact duplicates removed."""
    return _assemble(spark, folder, HITS, "merged", "assembled_hits_merged")


def assemble_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Wide visits rows anchored on group 1, orphans kept apart, exact duplicates removed."""
    return _assemble(spark, folder, VISITS, "anchored", "assembled_visits")


def assemble_visits_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Wide visits rows matched on the key across all groups, exact duplicates removed."""
    return _assemble(spark, folder, VISITS, "merged", "assembled_visits_merged")


# ---------------------------------------------------------------------------
# Daily tables


class HeaderMismatch(RuntimeError):
    """A delivered part's header does not name its request's fields."""


def checked_polls(inputs: Inputs, log: Log, skipped_table: str | None = None) -> DataFrame:
    """Poll rows of the requests that may be loaded.

    The other requests are written to ``skipped_table`` with the reason.  A part
    whose header does not match its request's field list raises
    :class:`HeaderMismatch`.
    """
    lines = inputs.lines(log.name)
    # The request list is small; checkpointing it keeps the byte counts over
    # all lines from being computed again by every step that filters on it.
    status = usable_requests(inputs.requests, inputs.manifest, lines, inputs.delivered(log.name)).where(
        F.col("source") == log.name
    ).checkpoint()
    requests = status.where(F.col("usable"))
    if skipped_table is not None:
        status.where(~F.col("usable")).drop("usable").write.mode("overwrite").parquet(skipped_table)

    usable_lines = lines.join(requests.select("request_id"), "request_id", "left_semi")
    bad = header_mismatches(
        usable_lines.withColumn("source", F.lit(log.name)), latest_requests(inputs.requests)
    ).where(F.col("reason") == "mismatch")
    bad = materialize(bad, "header-mismatches")
    count = bad.count()
    if count:
        raise HeaderMismatch(f"{count} {log.name} parts with unexpected headers, listed in {dirname(bad.inputFiles()[0])}")
    return inputs.requests.join(requests.select("request_id"), "request_id", "left_semi")


def ingest(
    spark: SparkSession,
    inputs: Inputs,
    log: Log | str,
    table: str,
    start: dt.date | str | None,
    end: dt.date | str | None,
    skipped_table: str | None = None,
) -> DataFrame:
    """Load the days ``start`` to ``end`` of a log into a date-partitioned table.

    Only usable requests are read: latest status ready and every listed part
    delivered in full.  The others are written to ``skipped_table`` with the
    reason.  A part whose header does not match its request's field list stops
    the load before anything is written.  Groups are matched on the key, each
    day that has rows replaces that day of ``table``, and other days keep
    their files, so a rerun changes nothing.  Without ``start`` or ``end`` the
    range is open on that side.  Returns the loaded rows.
    """
    log = LOGS[log] if isinstance(log, str) else log
    return load_days(stage_lines(inputs.lines(log.name), checked_polls(inputs, log, skipped_table), log), log, table, start, end)


def load_days(staged: DataFrame, log: Log, table: str, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Reassemble the days ``start`` to ``end`` from staged lines, and replace them in ``table``.  Returns their rows."""
    first, last = (F.lit(str(day)).cast("date") for day in (start or "0001-01-01", end or "9999-12-31"))
    # Only keys with some group row dated inside the range can produce a row
    # inside it, so the reassembly keeps those keys alone.
    in_range = F.expr("CASE WHEN substring_index(substring_index(line, '\t', 2), '\t', -1) "
                      "RLIKE r'^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_cast(substring_index("
                      "substring_index(line, '\t', 2), '\t', -1) AS DATE) END")

    def stored_by_day(rows: DataFrame) -> DataFrame:
        # Stored once: days of the range that this load has no rows for may hold rows of earlier loads.
        rows = rows.where(F.col("date").between(first, last)).hint("rebalance", "date").sortWithinPartitions("date")
        return materialize(rows, f"loaded-{log.name}").sortWithinPartitions("date")

    wide = assemble_merged(staged, log, within=in_range.between(first, last), arrange=stored_by_day)
    loaded = wide.select(*log.wide_order)
    replace_days(loaded, table, rebalance=False)
    return loaded


def _ingest_job(spark: SparkSession, folder: str, log: Log, start, end) -> DataFrame:
    inputs = Inputs(spark, folder)
    table = job_folder(spark, folder, f"{log.name}_table")
    skipped = job_folder(spark, folder, f"{log.name}_skipped_requests")
    return ingest(spark, inputs, log, table, start, end, skipped).select(*SUMMARY[log.name])


# The day a scheduled run settles.
DEFAULT_AS_OF = dt.date(2024, 3, 20)
DEFAULT_LAG_DAYS = 4


def settled_day(as_of: dt.date | str, lag_days: int = DEFAULT_LAG_DAYS) -> dt.date:
    """The day a scheduled run loads: ``as_of`` minus the lag for sessions to settle."""
    return dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=lag_days)


def ingest_hits_date_range(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """One-off load of the hits days ``start`` to ``end``, or all there are, into the daily hits table."""
    return _ingest_job(spark, folder, HITS, start, end)


def ingest_visits_date_range(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """One-off load of the visits days ``start`` to ``end``, or all there are, into the daily visits table."""
    return _ingest_job(spark, folder, VISITS, start, end)


def ingest_hits_settled_day(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lag_days: int = DEFAULT_LAG_DAYS
) -> DataFrame:
    """Scheduled load of the settled hits day (``as_of`` minus ``lag_days``)."""
    day = settled_day(as_of, lag_days)
    return _ingest_job(spark, folder, HITS, day, day)


def ingest_visits_settled_day(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lag_days: int = DEFAULT_LAG_DAYS
) -> DataFrame:
    """Scheduled load of the settled visits day (``as_of`` minus ``lag_days``)."""
    day = settled_day(as_of, lag_days)
    return _ingest_job(spark, folder, VISITS, day, day)


def append_day(spark: SparkSession, inputs: Inputs, log: Log | str, table: str, day: dt.date | str) -> DataFrame:
    """Append one day's exports to a table, without replacing any rows.

    Every request whose window contains ``day`` is read, whatever its status
    or part sizes; groups are anchored on group 1 and exact duplicate rows are
    removed before the append.  Rows keep their own dates.  Nothing is
    removed, so a second run appends the rows again.  Returns the appended rows.
    """
    log = LOGS[log] if isinstance(log, str) else log
    day = dt.date.fromisoformat(str(day))
    wanted = latest_requests(inputs.requests).where(F.lit(day).between(F.col("date1"), F.col("date2")))
    polls = inputs.requests.join(wanted.select("request_id"), "request_id", "left_semi")
    staged = stage_lines(inputs.lines(log.name), polls, log)
    wide = assemble_anchored(staged, log).select(*log.wide_order).checkpoint()
    append_days(wide, table)
    return wide


def _append_job(spark: SparkSession, folder: str, log: Log, day) -> DataFrame:
    table = job_folder(spark, folder, f"{log.name}_appended_table")
    return append_day(spark, Inputs(spark, folder), log, table, day).select(*SUMMARY[log.name])


def load_hits_day_append(spark: SparkSession, folder: str, day=settled_day(DEFAULT_AS_OF)) -> DataFrame:
    """Append-only daily hits load: anchored reassembly of the day's exports, appended."""
    return _append_job(spark, folder, HITS, day)


def load_visits_day_append(spark: SparkSession, folder: str, day=settled_day(DEFAULT_AS_OF)) -> DataFrame:
    """Append-only daily visits load: anchored reassembly of the day's exports, appended."""
    return _append_job(spark, folder, VISITS, day)

