"""Export request bookkeeping: latest status, delivered bytes, usable requests.

The export service is polled many times per request; these operators reduce
the poll log to one row per request and decide which deliveries are complete
enough to load.  Everything is a grouped aggregate or a join on small keys, so
it stays distributed and partial aggregation keeps shuffles small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblogs.catalog import LOGS

# Request states in the order the service moves through them; when two polls
# share a time, the state later in this list is the newer one.
STATUS_ORDER = ["created", "processed", "processing_failed", "canceled", "cleaned_by_user"]
READY = ["processed", "cleaned_by_user"]
FAILED = ["processing_failed", "canceled"]


def status_rank(status: Column | str) -> Column:
    status = F.col(status) if isinstance(status, str) else status
    expr = F.lit(-1)
    for i, s in enumerate(STATUS_ORDER):
        expr = F.when(status == s, F.lit(i)).otherwise(expr)
    return expr


def group_of(source: Column | str, fields: Column | str) -> Column:
    """Column group number of a request, from its log and field list (NULL if none matches)."""
    source = F.col(source) if isinstance(source, str) else source
    fields = F.col(fields) if isinstance(fields, str) else fields
    expr = F.lit(None).cast("int")
    for log in LOGS.values():
        for g in log.groups:
            expr = F.when((source == log.name) & (fields == g.request_fields), F.lit(g.number)).otherwise(expr)
    return expr


def latest_requests(requests: DataFrame) -> DataFrame:
    """One row per request with the attributes and status of its latest poll.

    Latest means the greatest ``polled_at``; ties go to the state later in
    :data:`STATUS_ORDER`.  Also returns poll count and first and last poll time.
    """
    last = F.max(
        F.struct(
            F.col("polled_at"),
            status_rank("status").alias("rank"),
            "status",
            "counter_id",
            "source",
            "date1",
            "date2",
            "fields",
        )
    ).alias("last")
    agg = requests.groupBy("request_id").agg(
        last,
        F.count(F.lit(1)).alias("polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )
    return agg.select(
        "request_id",
        F.col("last.counter_id").alias("counter_id"),
        F.col("last.source").alias("source"),
        F.col("last.date1").alias("date1"),
        F.col("last.date2").alias("date2"),
        F.col("last.fields").alias("fields"),
        F.col("last.status").alias("status"),
        "polls",
        "first_polled_at",
        "last_polled_at",
    )


def delivered_parts(lines: DataFrame) -> DataFrame:
    """Bytes delivered per part: one copy of each line (the longest) plus a newline.

    ``lines`` holds ``request_id, part_number, line_no, line``.
    """
    per_line = lines.groupBy("request_id", "part_number", "line_no").agg(
        (F.max(F.octet_length("line")) + 1).alias("bytes")
    )
    return per_line.groupBy("request_id", "part_number").agg(F.sum("bytes").cast("long").alias("delivered_bytes"))


def check_parts(manifest: DataFrame, lines: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Label every manifest part ``ok``, ``short`` or ``missing`` by delivered bytes.

    A part passes when at least the declared number of bytes arrived.
    ``delivered`` has the bytes of each part where they are known; otherwise
    the lines are added up.
    """
    delivered = delivered_parts(lines) if delivered is None else delivered
    joined = manifest.select("request_id", "part_number", "size").join(
        delivered, ["request_id", "part_number"], "left"
    )
    status = (
        F.when(F.col("delivered_bytes").isNull(), "missing")
        .when(F.col("delivered_bytes") >= F.col("size"), "ok")
        .otherwise("short")
    )
    return joined.select("request_id", "part_number", "size", "delivered_bytes", status.alias("status"))


def usable_requests(
    requests: DataFrame, manifest: DataFrame, lines: DataFrame, delivered: DataFrame | None = None
) -> DataFrame:
    """Requests that may be loaded, with a ``usable`` flag and the reason when not.

    A request is usable when its latest status is ready and every part the
    manifest lists arrived complete.
    """
    latest = latest_requests(requests)
    bad_parts = (
        check_parts(manifest, lines, delivered)
        .where(F.col("status") != "ok")
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("bad_parts"))
    )
    out = latest.join(bad_parts, "request_id", "left")
    ready = F.col("status").isin(READY)
    reason = (
        F.when(~ready, F.concat(F.lit("status "), F.col("status")))
        .when(F.col("bad_parts") > 0, F.lit("incomplete parts"))
    )
    return out.select(
        "request_id", "counter_id", "source", "date1", "date2", "fields", "status",
        reason.isNull().alias("usable"), reason.alias("reason"),
    )


def header_mismatches(lines: DataFrame, requests: DataFrame, source: str | None = None) -> DataFrame:
    """Delivered parts whose header does not name their request's fields.

    ``lines`` must carry ``source, request_id, part_number, line_no, line``;
    ``requests`` is :func:`latest_requests` output.  Reasons: ``no_header``,
    ``unknown_request``, ``mismatch``.
    """
    from weblogs.functions.fields import strip_bom

    if source is not None:
        lines = lines.where(F.col("source") == source)
    expected = requests.select(
        "request_id", F.regexp_replace("fields", ",", "\t").alias("expected"), F.lit(True).alias("known")
    )
    part = ["source", "request_id", "part_number"]
    # Field lists are long, so only header lines meet them; the other lines just show which parts there are.
    headers = lines.where(F.col("line_no") == 0).select(*part, strip_bom("line").alias("header"))
    headers = headers.join(expected, "request_id", "left").select(
        *part, F.col("header").isNotNull().alias("found"), "known", (F.col("header") != F.col("expected")).alias("differs")
    )
    parts = headers.unionByName(lines.select(*part), allowMissingColumns=True).groupBy(*part).agg(
        F.count_if("found").alias("headers"), F.max("known").alias("known"), F.max("differs").alias("differs")
    )
    reason = (
        F.when(F.col("headers") == 0, F.lit("no_header"))
        .when(F.col("known").isNull(), F.lit("unknown_request"))
        .when(F.col("differs"), F.lit("mismatch"))
    )
    return parts.select("source", "request_id", "part_number", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
