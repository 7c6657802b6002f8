"""Structured Streaming jobs over delivered lines.

Each job treats a line table as a stream of files.  Progress lives in a
checkpoint folder, so a run only processes files not seen before, and a job
survives stops and restarts.  Runs use ``availableNow`` triggers: they process
what has arrived and stop, which suits a scheduled load; the same queries can
run continuously with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.catalog import LOGS, Group
from weblogs.operators.groups import group_requests, line_key, typed_columns, with_fields
from weblogs.sources.tables import LINE_TABLES


def read_line_stream(spark: SparkSession, folder: str, log: str) -> DataFrame:
    """The delivered lines of a log as a stream of new files."""
    name = LINE_TABLES[log]
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    # A glob with a base path lets the stream follow a table stored as one
    # file as well as one stored as a folder of files.
    return (
        spark.readStream.schema(schema).option("basePath", folder)
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def _typed_group_stream(lines: DataFrame, requests: DataFrame, group: Group) -> DataFrame:
    log = LOGS[group.log]
    req = group_requests(requests, log, [group.number])
    data = lines.where(F.col("line_no") > 0).join(req, "request_id").where(line_key().isNotNull())
    return with_fields(data).select(*typed_columns(group))


def stage_incremental(
    spark: SparkSession, lines: DataFrame, requests: DataFrame, group: Group, table: str, checkpoint: str
) -> DataFrame:
    """Type the group's lines that arrived since the last run and append them to ``table``.

    The file sink commits each batch with its own log, so a line is staged
    exactly once across runs, stops and restarts.  Returns the staged table.
    """
    typed = _typed_group_stream(lines, requests, group)
    query = (
        typed.writeStream.format("orc").partitionBy("date")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    return spark.read.schema(group.schema()).orc(table).select(*group.names)


def distinct_hits_per_day(
    spark: SparkSession, lines: DataFrame, requests: DataFrame, results: str, checkpoint: str
) -> DataFrame:
    """Keep a table of distinct hits per site and day up to date as lines stream in.

    Distinct ``(counterID, date, watchID)`` triples are kept in the stream's
    state, so late rows for days already counted update those days and
    nothing is dropped for lateness.  Every batch rewrites the small results
    table (one row per site and day) from the updated counts.
    """
    group = LOGS["hits"].group(1)
    typed = _typed_group_stream(lines, requests, group).select("counterID", "date", "watchID")
    counts = (
        typed.where(F.col("counterID").isNotNull() & F.col("date").isNotNull())
        .dropDuplicates(["counterID", "date", "watchID"])
        .groupBy("counterID", "date")
        .agg(F.count(F.lit(1)).alias("hits"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(results)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(results).select("counterID", "date", "hits")


def dedupe_lines(
    spark: SparkSession, streams: dict[str, DataFrame], table: str, checkpoint: str
) -> DataFrame:
    """Emit each delivered line once, however often its part was delivered.

    A line is identified by log, counter, request, part, position and the
    digest of its text; the first arrival is appended to ``table`` and later
    copies are dropped by the stream's de-duplication state, which never holds
    the texts themselves.
    """
    tagged = [s.withColumn("source", F.lit(name)) for name, s in streams.items()]
    lines = tagged[0]
    for s in tagged[1:]:
        lines = lines.unionByName(s)
    ident = ["source", "counter_id", "request_id", "part_number", "line_no", "line"]
    query = (
        lines.select(*ident, F.sha2("line", 256).alias("digest")).dropDuplicates([*ident[:-1], "digest"]).drop("digest")
        .writeStream.format("parquet").partitionBy("source")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    return spark.read.parquet(table).select(*ident)


def _paths(spark: SparkSession, folder: str, job: str) -> tuple[str, str]:
    from weblogs.session import job_folder

    base = job_folder(spark, folder, job)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def _stage_job(spark: SparkSession, folder: str, log: str, job: str) -> DataFrame:
    from weblogs.sources.tables import read_requests

    table, checkpoint = _paths(spark, folder, job)
    return stage_incremental(
        spark, read_line_stream(spark, folder, log), read_requests(spark, folder), LOGS[log].group(1),
        table, checkpoint,
    )


def stage_hits_basic_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stage hits group 1 from lines that arrived since the last run."""
    return _stage_job(spark, folder, "hits", "incremental_hits_basic")


def stage_visits_basic_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stage visits group 1 from lines that arrived since the last run."""
    return _stage_job(spark, folder, "visits", "incremental_visits_basic")


def stream_hits_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hits per site and day, maintained as hits lines stream in."""
    from weblogs.sources.tables import read_requests

    results, checkpoint = _paths(spark, folder, "stream_hits_daily_counts")
    return distinct_hits_per_day(
        spark, read_line_stream(spark, folder, "hits"), read_requests(spark, folder), results, checkpoint
    )


def stream_dedupe_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines of both logs, each emitted once across repeated deliveries."""
    table, checkpoint = _paths(spark, folder, "stream_dedupe_export_lines")
    streams = {log: read_line_stream(spark, folder, log) for log in LINE_TABLES}
    return dedupe_lines(spark, streams, table, checkpoint)
