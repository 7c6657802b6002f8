"""Delivery checks: request status, part completeness, headers, late and broken lines.

These jobs read the poll log, the part manifest and the delivered lines and
answer operational questions: which requests are ready, which parts are short
or delivered twice, which days have a usable export, which lines cannot be
loaded.  They are grouped aggregates and joins on request and part keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblogs.functions import fields as FX
from weblogs.operators.requests import FAILED, READY, check_parts, header_mismatches, latest_requests
from weblogs.plans.common import Inputs
from weblogs.session import job_folder


def _date_field() -> F.Column:
    """The second field of a delivered line parsed as a date."""
    second = F.substring_index(F.substring_index("line", "\t", 2), "\t", -1)
    has_two = F.col("line").contains("\t")
    return F.when(has_two, FX.to_date(second))


def check_part_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed part labelled ``ok``, ``short`` or ``missing`` by delivered bytes."""
    inputs = Inputs(spark, folder)
    lines = inputs.all_lines().select("request_id", "part_number", "line_no", "line")
    return check_parts(inputs.manifest, lines)


def export_manifest_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The download manifest: one row per listed part of every ready request."""
    inputs = Inputs(spark, folder)
    ready = latest_requests(inputs.requests).where(F.col("status").isin(READY))
    return inputs.manifest.join(ready, "request_id").select(
        "request_id", "part_number", "counter_id", "source", "date1", "date2", "status", "size"
    )


def request_status_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per export request: window, fields, latest status, polls and parts."""
    inputs = Inputs(spark, folder)
    parts = inputs.manifest.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_parts"))
    latest = latest_requests(inputs.requests)
    return latest.join(parts, "request_id", "left").select(
        "request_id", "counter_id", "source", "date1", "date2", "fields",
        F.size(F.split("fields", ",", -1)).alias("n_fields"),
        "status", "polls", "first_polled_at", "last_polled_at",
        F.coalesce("n_parts", F.lit(0)).cast("long").alias("n_parts"),
    )


WINDOW = ["counter_id", "source", "fields", "date1", "date2"]


def failed_request_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Export windows with failed or canceled requests, and the ready retry if any."""
    latest = latest_requests(Inputs(spark, folder).requests)
    per_window = latest.groupBy(*WINDOW).agg(
        F.count(F.when(F.col("status").isin(FAILED), 1)).alias("failed"),
        F.min(F.when(F.col("status").isin(READY), F.col("request_id"))).alias("retry_request_id"),
    )
    return per_window.where(F.col("failed") > 0).select(
        *WINDOW, "failed", F.col("retry_request_id").isNotNull().alias("retried"), "retry_request_id"
    )


def overlapping_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Days covered by two or more ready requests for the same site, log and field list."""
    latest = latest_requests(Inputs(spark, folder).requests).where(F.col("status").isin(READY))
    days = latest.select(
        "counter_id", "source", "fields", "request_id",
        F.explode(F.sequence("date1", "date2")).alias("day"),
    )
    return (
        days.groupBy("counter_id", "source", "fields", "day")
        .agg(F.count(F.lit(1)).alias("requests"), F.sort_array(F.collect_list("request_id")).alias("request_ids"))
        .where(F.col("requests") >= 2)
    )


def duplicate_part_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Parts with some line delivered more than once, and whether the copies agree."""
    lines = Inputs(spark, folder).all_lines()
    per_line = lines.groupBy("source", "request_id", "part_number", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("line").alias("texts"),
        F.min("counter_id").alias("counter_id"),
    )
    per_part = per_line.groupBy("source", "request_id", "part_number").agg(
        F.min("counter_id").alias("counter_id"),
        F.max("copies").alias("copies"),
        F.count(F.lit(1)).alias("lines"),
        F.max("texts").alias("texts"),
    )
    return per_part.where(F.col("copies") > 1).select(
        "source", "request_id", "part_number", "counter_id", "copies", "lines",
        (F.col("texts") <= 1).alias("identical"),
    )


def header_mismatch_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered parts with no header, an unknown request, or a header that differs from the request."""
    inputs = Inputs(spark, folder)
    return header_mismatches(inputs.all_lines(), latest_requests(inputs.requests))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows dated outside the window of the request that delivered them."""
    inputs = Inputs(spark, folder)
    windows = latest_requests(inputs.requests).select("request_id", "date1", "date2")
    rows = (
        inputs.all_lines().where(F.col("line_no") > 0)
        .select("source", "request_id", "counter_id", _date_field().alias("date"))
        .where(F.col("date").isNotNull())
        .join(windows, "request_id")
        .where((F.col("date") < F.col("date1")) | (F.col("date") > F.col("date2")))
    )
    days_off = F.when(F.col("date") < F.col("date1"), F.datediff("date", "date1")).otherwise(
        F.datediff("date", "date2")
    )
    return rows.groupBy("source", "request_id", "date").agg(
        F.min("counter_id").alias("counter_id"),
        F.min("date1").alias("date1"),
        F.min("date2").alias("date2"),
        F.min(days_off).cast("int").alias("days_off"),
        F.count(F.lit(1)).alias("rows"),
    ).select("source", "request_id", "counter_id", "date", "date1", "date2", "days_off", "rows")


def malformed_lines(inputs: Inputs) -> DataFrame:
    """Data lines that cannot be loaded cleanly, with sorted reasons."""
    lines = inputs.all_lines().where(F.col("line_no") > 0)
    longest = lines.groupBy("source", "request_id", "part_number", "line_no").agg(
        F.max_by("line", F.struct(F.octet_length("line"), F.col("line"))).alias("line")
    )
    fields = latest_requests(inputs.requests).select(
        "request_id", F.size(F.split("fields", ",", -1)).alias("n_names"), F.lit(True).alias("known")
    )
    joined = longest.join(fields, "request_id", "left")
    n_fields = F.size(F.split("line", "\t", -1))
    reasons = F.array_compact(
        F.array(
            F.when(F.substring_index("line", "\t", 1) == "", F.lit("empty_key")),
            F.when(F.col("known") & (n_fields != F.col("n_names")), F.lit("field_count")),
            F.when(_date_field().isNull(), F.lit("bad_date")),
            F.when(F.col("known").isNull(), F.lit("unknown_request")),
        )
    )
    out = joined.select(
        "source", "request_id", "part_number", "line_no", F.sort_array(reasons).alias("reasons"), "line"
    )
    return out.where(F.size("reasons") > 0)


def malformed_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of lines that cannot be loaded cleanly, with the reasons."""
    path = job_folder(spark, folder, "quarantined_lines")
    malformed_lines(Inputs(spark, folder)).write.mode("overwrite").partitionBy("source").parquet(path)
    return spark.read.parquet(path).select(
        "source", "request_id", "part_number", "line_no", "reasons", "line"
    )


def strip_field_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Header field names of every delivered part, with the log prefix removed."""
    lines = Inputs(spark, folder).all_lines().where(F.col("line_no") == 0)
    headers = lines.select("request_id", "part_number", FX.strip_bom("line").alias("line")).distinct()
    names = headers.select(
        "request_id", "part_number", F.posexplode(F.split("line", "\t", -1)).alias("pos", "raw_name")
    )
    return names.select(
        "request_id", "part_number", (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name", FX.strip_namespace("raw_name").alias("name"),
    )


def export_coverage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """For every site, log, field list and day: how the best covering export stands."""
    inputs = Inputs(spark, folder)
    latest = latest_requests(inputs.requests)
    lines = inputs.all_lines().select("request_id", "part_number", "line_no", "line")
    bad = check_parts(inputs.manifest, lines).where(F.col("status") != "ok").select("request_id").distinct()
    req = latest.join(bad.withColumn("incomplete", F.lit(True)), "request_id", "left")
    ready = F.col("status").isin(READY)
    state = (
        F.when(ready & F.col("incomplete").isNull(), F.lit(4))
        .when(ready, F.lit(3))
        .when(F.col("status").isin(FAILED), F.lit(1))
        .otherwise(F.lit(2))
    )
    covered = req.select(
        "counter_id", "source", "fields", state.alias("state"),
        F.explode(F.sequence("date1", "date2")).alias("day"),
    ).groupBy("counter_id", "source", "fields", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max("state").alias("best"),
        F.min("state").alias("worst"),
    )
    # The span is two dates; every site, log and field list gets one row per day of it.
    lo, hi = latest.agg(F.min("date1"), F.max("date2")).first()
    combos = latest.select("counter_id", "source", "fields").distinct()
    grid = combos.select("*", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    joined = grid.join(covered, ["counter_id", "source", "fields", "day"], "left")
    coverage = (
        F.when(F.col("requests").isNull(), F.lit("absent"))
        .when(F.col("best") == 4, F.lit("loaded"))
        .when(F.col("best") == 3, F.lit("incomplete"))
        .when(F.col("best") == 1, F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    return joined.select(
        "counter_id", "source", "fields", "day",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), coverage.alias("coverage"),
    )


def delivered_volume(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Parts, data lines and bytes per site, log and day on which the export was ready.

    Copies of one line of a part count once, with the bytes of the longest.
    """
    copies = lines.groupBy("counter_id", "source", "request_id", "part_number", "line_no").agg(
        (F.coalesce(F.max(F.octet_length("line")), F.lit(0)) + 1).alias("bytes")
    )
    parts = copies.groupBy("counter_id", "source", "request_id", "part_number").agg(
        F.count_if(F.col("line_no") > 0).alias("lines"), F.sum("bytes").alias("bytes")
    )
    ready = requests.where(F.col("status") == "processed").groupBy("request_id").agg(
        F.to_date(F.min("polled_at")).alias("day")
    )
    return parts.join(ready, "request_id", "left").groupBy("counter_id", F.col("source").alias("log"), "day").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes")
    )


def export_volume_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """What the export service delivered per site, log and day, to plan its storage quota."""
    inputs = Inputs(spark, folder)
    return delivered_volume(inputs.all_lines(), inputs.requests)


#: Bits for what the text of a value can be, with the patterns that the casts alone would not insist on.
_KINDS = {
    "bigint": (1, r"^-?[0-9]+\z", "bigint"),
    "decimal": (2, r"^-?[0-9]+\.[0-9]+\z", "string"),
    "date": (4, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date"),
    "timestamp": (8, r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "timestamp_ntz"),
}
_TEXT = 16


def _kind(value: F.Column) -> F.Column:
    """The bit of a value's type; 0 for an empty one."""
    found = F.when(value == "", 0)
    for bit, pattern, cast in _KINDS.values():
        found = found.when(value.rlike(pattern) & value.try_cast(cast).isNotNull(), bit)
    return found.otherwise(_TEXT)


def _type_of(bits: F.Column) -> F.Column:
    """The one type that holds all values whose bits were put together; null if there are none."""
    found = F.when(bits == 0, F.lit(None).cast("string")).when(bits == 3, "decimal")
    for name, (bit, _, _) in _KINDS.items():
        found = found.when(bits == bit, name)
    return found.otherwise("string")


def field_types(lines: DataFrame) -> DataFrame:
    """One type for every field of each ``source``, whatever parts name it and in whatever order.

    ``lines`` has source, request_id, part_number, line_no and line; of copies of a
    line the longest counts.  Line 0 names the fields, and parts without it are left
    out.  Every value sets a bit for its type, and bits merge by OR, so the result
    does not depend on how lines are spread over parts.  Returns source, field,
    type, part_types (what single parts would give) and parts (how many name it).
    """
    part = ["source", "request_id", "part_number"]
    lines = lines.groupBy(*part, "line_no").agg(F.max(F.struct(F.length("line"), "line")).alias("longest")).select(
        *part, "line_no", F.col("longest.line").alias("line"))
    fields = lines.where("line_no = 0").select(*part, F.posexplode(F.split(FX.strip_bom("line"), "\t")).alias("place", "name"))
    values = lines.where("line_no > 0").select(*part, F.posexplode(F.split("line", "\t")).alias("place", "value"))
    bits = values.groupBy(*part, "place").agg(F.bit_or(_kind(F.col("value"))).alias("bits"))
    by_part = fields.join(bits, [*part, "place"], "left").groupBy(
        *part, FX.strip_namespace("name").alias("field")).agg(F.bit_or(F.coalesce("bits", F.lit(0))).alias("bits"))
    return by_part.groupBy("source", "field").agg(
        _type_of(F.bit_or("bits")).alias("type"), F.sort_array(F.collect_set(_type_of(F.col("bits")))).alias("part_types"),
        F.count("*").alias("parts"))


def infer_export_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One type per exported field from the text of all complete parts, and what single parts would give."""
    inputs = Inputs(spark, folder)
    lines = inputs.all_lines()
    complete = check_parts(inputs.manifest, lines).where("status = 'ok'").select("request_id", "part_number")
    return field_types(lines.join(complete, ["request_id", "part_number"], "left_semi")).withColumnRenamed("source", "log")
