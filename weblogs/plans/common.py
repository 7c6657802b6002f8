"""Shared building blocks of the jobs: inputs, usable requests and base tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.catalog import LOGS, Log
from weblogs.operators.assemble import assemble_merged, stage_lines
from weblogs.operators.requests import usable_requests
from weblogs.session import materialize, shared_folder
from weblogs.sinks.orc import read_days
from weblogs.sources import parts, tables

# Columns the load jobs hand back for inspection; the tables they write hold
# every wide column.
HITS_SUMMARY = """watchID, pageViewID, counterID, clientID, date, dateTime, goalsID, URL, referer, UTMSource,
operatingSystem, hasGCLID, lastTrafficSource, browser, deviceCategory, screenFormat, regionCity, regionCountryID,
isPageView, link, notBounce, params, parsedParamsKey1, httpError"""
VISITS_SUMMARY = """visitID, date, clientID, counterID, dateTime, isNewUser, pageViews, startURL, visitDuration,
watchIDs, goalsID, productsID, purchaseRevenue, automaticTrafficSource, browser, deviceCategory, screenFormat,
cross_device_firstTrafficSource, cross_device_lastTrafficSource, cross_device_last_significantTrafficSource,
cross_device_last_yandex_direct_clickTrafficSource, firstTrafficSource, lastTrafficSource,
last_yandex_direct_clickTrafficSource, lastsignTrafficSource, eventsProductID, impressionsProductID"""
SUMMARY = {
    "hits": [c.strip() for c in HITS_SUMMARY.replace("\n", " ").split(",")],
    "visits": [c.strip() for c in VISITS_SUMMARY.replace("\n", " ").split(",")],
}


def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a missing site is a value of its own).

    Spark plans null-safe equality as ordinary join keys, so this is still a
    hash-partitioned equi-join.  The key columns come from the left side.
    """
    cond = None
    for k in keys:
        c = F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}"))
        cond = c if cond is None else cond & c
    out = left.alias("__l").join(right.alias("__r"), cond, how)
    rest = [c for c in right.columns if c not in keys]
    return out.select(
        *[F.col(f"__l.{k}").alias(k) for k in keys],
        *[F.col(f"__l.`{c}`") for c in left.columns if c not in keys],
        *[F.col(f"__r.`{c}`") for c in rest],
    )


class Inputs:
    """The delivered tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def lines(self, log: str) -> DataFrame:
        return tables.read_lines(self.spark, self.folder, log)

    def all_lines(self) -> DataFrame:
        return tables.read_all_lines(self.spark, self.folder)

    @property
    def requests(self) -> DataFrame:
        return tables.read_requests(self.spark, self.folder)

    @property
    def manifest(self) -> DataFrame:
        return tables.read_manifest(self.spark, self.folder)

    def delivered(self, log: str) -> DataFrame | None:
        """Bytes delivered per part, where they are known without reading the lines."""
        return None

    def stored(self, log: str) -> DataFrame | None:
        """The daily table of a log, where it is stored already."""
        return None

    def usable(self, log: str) -> DataFrame:
        """Usable requests of one log (latest status ready, every listed part complete)."""
        u = usable_requests(self.requests, self.manifest, self.lines(log), self.delivered(log))
        return u.where(F.col("usable") & (F.col("source") == log))

    def usable_polls(self, log: str) -> DataFrame:
        """Poll rows of the usable requests of a log, for the group readers."""
        ids = self.usable(log).select("request_id")
        return self.requests.join(ids, "request_id", "left_semi")


class PartFiles(Inputs):
    """Part files of one log, and the export service's status documents, in place of the delivered tables.

    Lines and manifest are stored once; the load then reads them like tables.
    """

    def __init__(self, spark: SparkSession, folder: str, statuses: str):
        super().__init__(spark, folder)
        self._lines = materialize(parts.read_parts(spark, folder, headers=True), "part-lines")
        polls, manifest = parts.read_statuses(spark, statuses)
        self._polls, self._manifest = materialize(polls, "polls"), materialize(manifest, "manifest")

    def lines(self, log: str) -> DataFrame:
        return self._lines

    def delivered(self, log: str) -> DataFrame:
        return parts.part_bytes(self.spark, self.folder, partless=True)  # checked when the lines were read

    @property
    def requests(self) -> DataFrame:
        return self._polls

    @property
    def manifest(self) -> DataFrame:
        return self._manifest


class StoredTables(Inputs):
    """The daily tables that the loads keep, by log, for reports that need nothing else.

    Pass it to a report in place of the folder.  The loads must have covered the
    deliveries to report on.
    """

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        super().__init__(spark, "")
        self.paths = paths

    def stored(self, log: str) -> DataFrame:
        return read_days(self.spark, self.paths[log], LOGS[log].wide_schema())


def inputs_of(spark: SparkSession, source: str | Inputs) -> Inputs:
    """The inputs of a report: those of a folder, or ``source`` itself."""
    return source if isinstance(source, Inputs) else Inputs(spark, source)


def base_table(
    inputs: Inputs,
    log: Log | str,
    columns: Iterable[str],
    list_modes: dict | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """The loaded table of a log over all dates, reduced to key, date and ``columns``.

    Equal to projecting the daily load (usable requests, merged reassembly,
    rows with a date) on these columns and removing duplicates.  Only the
    groups that deliver the columns are typed; the others take part with key
    and date, so keys and dates are exactly those of the full table.

    Reports read the result several times, so by default it is checkpointed
    to the shared folder once instead of being rebuilt by every branch.  A
    stored table is read as it is.  Its lists were split at every comma, so
    reports that ask for the quote-aware rule need the delivered lines.
    """
    log = LOGS[log] if isinstance(log, str) else log
    stored = inputs.stored(log.name)
    if stored is not None:
        if list_modes:
            raise ValueError(f"{', '.join(list_modes)}: read from delivered lines, not from the stored {log.name} table")
        wanted = [log.key, "date", *[c for c in columns if c not in (log.key, "date")]]
        return stored.where(F.col("date").isNotNull()).select(*wanted).distinct()
    staged = stage_lines(inputs.lines(log.name), inputs.usable_polls(log.name), log)
    rows = assemble_merged(staged, log, list(columns), list_modes=list_modes)
    rows = rows.where(F.col("date").isNotNull())
    if checkpoint:
        shared_folder(inputs.spark)
        rows = rows.checkpoint()
    return rows
