"""Keeping the stored daily tables right: erasing clients, and one current row per visit.

Both jobs rewrite only the days they change, and all of a table's days change
at once: a run that stops on the way leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.catalog import HITS, LOGS, VISITS, Log
from weblogs.operators.assemble import assemble_merged
from weblogs.operators.groups import group_requests, line_key
from weblogs.plans.common import SUMMARY, Inputs
from weblogs.plans.loads import checked_polls
from weblogs.session import materialize, step_folder
from weblogs.sinks.orc import append_days, clear_replaced, read_days, replace_days


def erase(spark: SparkSession, tables: dict[str, str], clients: DataFrame) -> DataFrame:
    """Erase what the daily ``tables`` of hits and visits hold about ``clients`` (``clientID``).

    A visit goes with all its rows if one of them has a listed client.  A hit
    goes if one of its rows has a listed client or an erased visit names it,
    since hits can lack their client.  Days without such rows keep their
    files, and a second run finds nothing to erase.  What the rewritten days held
    before is cleared from storage, also after an earlier run that stopped before
    it came to that.  Returns ``log, date,
    rows_before, rows_erased`` for every day of both tables.
    """
    rows = {log: read_days(spark, path, LOGS[log].wide_schema()) for log, path in tables.items()}
    clients = clients.select("clientID").where("clientID IS NOT NULL").distinct()

    def listed(log: Log) -> DataFrame:
        return rows[log.name].select(log.key, "clientID").join(clients, "clientID", "left_semi").select(log.key)

    visits = materialize(listed(VISITS).distinct(), "erased-visits")
    named = rows["visits"].select(VISITS.key, "watchIDs").join(visits, VISITS.key, "left_semi")
    named = named.select(F.explode("watchIDs").alias(HITS.key))
    hits = materialize(listed(HITS).union(named).distinct(), "erased-hits")

    # Hits go first: should the run stop in between, the visits that name them are still there for the next one.
    reports = [_erase_keys(spark, tables[log.name], rows[log.name], log, keys) for log, keys in ((HITS, hits), (VISITS, visits))]
    for log, path in tables.items():
        clear_replaced(spark, path, LOGS[log].wide_schema())
    return reports[0].unionByName(reports[1])


def _erase_keys(spark: SparkSession, table: str, rows: DataFrame, log: Log, keys: DataFrame) -> DataFrame:
    marked = rows.select(log.key, "date").join(keys.withColumn("erased", F.lit(1)), log.key, "left")
    report = materialize(marked.groupBy(F.lit(log.name).alias("log"), "date").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count("erased").alias("rows_erased")
    ), f"erased-{log.name}-days")
    days = report.where("rows_erased > 0").collect()
    if days:
        left = rows.where(F.col("date").isin([d.date for d in days])).join(keys, log.key, "left_anti")
        replace_days(left, table, at_once=True, emptied=[d.date for d in days if d.rows_erased == d.rows_before])
    return report


def latest_lines(versions: DataFrame, log: Log) -> DataFrame:
    """The winning line of every key and group: of the request polled first at the latest time, then its last line."""
    return versions.groupBy(log.key, "group_no").agg(F.max("version").alias("version"))


def line_versions(inputs: Inputs, polls: DataFrame, log: Log) -> DataFrame:
    """Data lines with key and group; ``version`` holds the line and orders it among the key's lines."""
    first = inputs.requests.groupBy("request_id").agg(F.min("polled_at").alias("first_poll"))
    lines = inputs.lines(log.name).where("line_no > 0").join(group_requests(polls, log).join(first, "request_id"), "request_id")
    version = F.struct("first_poll", "request_id", "part_number", "line_no", "line")
    return lines.select(line_key().alias(log.key), "group_no", version.alias("version")).where(F.col(log.key).isNotNull())


def upsert_latest(
    spark: SparkSession, inputs: Inputs, log: Log, table: str, versions_table: str, skipped_table: str | None = None
) -> DataFrame:
    """Bring the daily ``table``, which holds one row per key, up to date with newly delivered requests.

    A key's row joins the latest line of each of its groups.  All lines that
    were once the latest of a run stay in ``versions_table``, so requests may
    come in any order, in any number of runs, or twice.  A key whose date
    changed moves to its new day; one without any date is left out.  Unusable
    requests are skipped and listed in ``skipped_table``.  Returns the table.
    """
    schema = log.wide_schema()
    new = materialize(latest_lines(line_versions(inputs, checked_polls(inputs, log, skipped_table), log), log), "new-versions")
    keys = new.select(log.key).distinct()

    new.limit(0).write.mode("append").parquet(versions_table)
    known = spark.read.schema(new.schema).parquet(versions_table).join(keys, log.key, "left_semi")
    latest = materialize(latest_lines(known.unionByName(new), log), "latest-versions")
    unknown = materialize(new.join(known, [log.key, "group_no", "version"], "left_anti"), "unknown-versions")
    unknown.write.mode("append").parquet(versions_table)

    staged = latest.select(log.key, "group_no", F.col("version.line").alias("line"))
    current = assemble_merged(staged, log, distinct=False).where("date IS NOT NULL")
    current = materialize(current.select(*log.wide_order), f"current-{log.name}")

    append_days(spark.createDataFrame([], schema), table)
    stored = read_days(spark, table, schema)
    marked = stored.select(log.key, "date").join(keys.withColumn("replaced", F.lit(True)), log.key, "left")
    days = marked.groupBy("date").agg(F.max("replaced").alias("changes"), F.max(F.col("replaced").isNull()).alias("stays"))
    days = {d.date: d.stays for d in days.where("changes").collect()}
    filled = {d.date for d in current.select("date").distinct().collect()}
    others = stored.where(F.col("date").isin([*(filled | days.keys())])).join(keys, log.key, "left_anti")
    emptied = [day for day, stays in days.items() if not stays and day not in filled]
    replace_days(current.unionByName(others), table, at_once=True, emptied=emptied)
    return read_days(spark, table, schema)


def upsert_visits_latest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """One current row per visit, from its latest exports.

    ``table`` is the stored table to update, with its versions and skipped
    requests beside it; without it a new one is made.
    """
    table = table or step_folder(spark, "current-visits")
    rows = upsert_latest(spark, Inputs(spark, folder), VISITS, table, f"{table}-versions", f"{table}-skipped")
    return rows.select(*SUMMARY["visits"])
