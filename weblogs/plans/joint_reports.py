"""Reports that join the hits and visits logs, or rebuild sessions from hits.

Visits list their hits in ``watchIDs``; exploding that list and joining on
``watchID`` relates the two logs.  Both sides are hash-partitioned on the hit
key by the join itself, so a popular site does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblogs.functions import fields as FX
from weblogs.plans.common import Inputs, base_table, inputs_of, join_keys

SESSION_GAP_SECONDS = 1800


def _hits(inputs: Inputs, columns: list[str]) -> DataFrame:
    return base_table(inputs, "hits", columns)


def _visits(inputs: Inputs, columns: list[str]) -> DataFrame:
    return base_table(inputs, "visits", columns)


def _listed_hits(visits: DataFrame, *keep: str) -> DataFrame:
    """(visitID, watchID, ...) for every non-empty element of a visit's ``watchIDs``."""
    return visits.select("visitID", *keep, F.explode("watchIDs").alias("watchID")).where(
        F.col("watchID") != ""
    )


def _viewed_hits(hits: DataFrame) -> DataFrame:
    """Hits that are a page view in some version: watchID with least dateTime and URL."""
    return hits.groupBy("watchID").agg(
        F.max((F.col("isPageView") == 1).cast("int")).alias("pv"),
        F.min("dateTime").alias("dateTime"),
        F.min("URL").alias("URL"),
    ).where(F.col("pv") == 1)


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves from one page to the next within sessions, per site and path pair."""
    inputs = inputs_of(spark, folder)
    hits = _viewed_hits(_hits(inputs, ["isPageView", "dateTime", "URL"])).where(
        F.col("dateTime").isNotNull() & F.col("URL").isNotNull()
    )
    listed = _listed_hits(_visits(inputs, ["counterID", "watchIDs"]), "counterID").distinct()
    steps = listed.join(hits, "watchID").select(
        "counterID", "visitID", "watchID", "dateTime", FX.url_path("URL").alias("path")
    )
    w = Window.partitionBy("counterID", "visitID").orderBy("dateTime", "watchID")
    moves = steps.select(
        "counterID", "visitID", F.col("path").alias("from_path"), F.lead("path").over(w).alias("to_path")
    ).where(F.col("to_path").isNotNull())
    return moves.groupBy("counterID", "from_path", "to_path").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("visitID").alias("visits")
    )


def visit_hit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit checked against the hits log: listed ids found and page views found."""
    inputs = inputs_of(spark, folder)
    hits = _hits(inputs, ["isPageView"]).groupBy("watchID").agg(
        F.coalesce(F.max((F.col("isPageView") == 1).cast("int")), F.lit(0)).alias("pv")
    )
    visits = _visits(inputs, ["counterID", "watchIDs", "pageViews"])
    facts = visits.groupBy("visitID").agg(
        F.min("counterID").alias("counterID"), F.min("date").alias("date"),
        F.max("pageViews").alias("page_views"),
    )
    listed = _listed_hits(visits).select("visitID", "watchID").distinct()
    matched = listed.join(hits, "watchID", "left").groupBy("visitID").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count("pv").alias("found"),
        F.count(F.when(F.col("pv") == 1, 1)).alias("found_page_views"),
    )
    out = facts.join(matched, "visitID", "left")
    listed_n = F.coalesce("listed", F.lit(0)).cast("long")
    found = F.coalesce("found", F.lit(0)).cast("long")
    found_pv = F.coalesce("found_page_views", F.lit(0)).cast("long")
    complete = F.coalesce((found == listed_n) & (found_pv == F.col("page_views")), F.lit(False))
    return out.select(
        "visitID", "counterID", "date", listed_n.alias("listed"), found.alias("found"),
        found_pv.alias("found_page_views"), "page_views", complete.alias("complete"),
    )


def enrich_hits_with_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit with the sessions that list it and their last-click traffic source."""
    inputs = inputs_of(spark, folder)
    hits = _hits(inputs, []).groupBy("watchID").agg(F.min("date").alias("date"))
    pairs = _listed_hits(_visits(inputs, ["watchIDs", "lastTrafficSource"]), "lastTrafficSource").select(
        "watchID", "visitID", "lastTrafficSource"
    ).distinct()
    return hits.join(pairs, "watchID", "left").select("watchID", "date", "visitID", "lastTrafficSource")


def daily_pageview_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per site and day from the hits log against those the visits log reports."""
    inputs = inputs_of(spark, folder)
    hits = _hits(inputs, ["counterID", "isPageView"])
    viewed = hits.where(F.col("isPageView") == 1).select("watchID").distinct()
    hit_pv = hits.join(viewed, "watchID", "left_semi").groupBy("counterID", "date").agg(
        F.count_distinct("watchID").alias("hit_page_views")
    )
    hit_days = hits.select("counterID", "date").distinct()
    visits = _visits(inputs, ["counterID", "pageViews"])
    depth = visits.groupBy("visitID").agg(F.max("pageViews").alias("pv"))
    visit_pv = visits.select("visitID", "counterID", "date").distinct().join(depth, "visitID").groupBy(
        "counterID", "date"
    ).agg(F.sum(F.coalesce("pv", F.lit(0))).alias("visit_page_views"))
    days = hit_days.unionByName(visits.select("counterID", "date")).distinct()
    # Join on equality that treats NULL sites as one value.
    out = days.alias("d").join(
        hit_pv.alias("h"),
        F.col("d.counterID").eqNullSafe(F.col("h.counterID")) & (F.col("d.date") == F.col("h.date")),
        "left",
    ).join(
        visit_pv.alias("v"),
        F.col("d.counterID").eqNullSafe(F.col("v.counterID")) & (F.col("d.date") == F.col("v.date")),
        "left",
    )
    hpv = F.coalesce(F.col("h.hit_page_views"), F.lit(0)).cast("long")
    vpv = F.coalesce(F.col("v.visit_page_views"), F.lit(0)).cast("long")
    return out.select(
        F.col("d.counterID").alias("counterID"), F.col("d.date").alias("date"),
        hpv.alias("hit_page_views"), vpv.alias("visit_page_views"), (vpv - hpv).alias("difference"),
    )


def sessions(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of ``(counterID, clientID, watchID, ts, pv)`` hits by an inactivity gap.

    Skew-safe: hits are first sessionised inside hourly buckets per client
    (a very active client spreads over many tasks), then bucket edges are
    stitched with a window over one summary row per client and active hour,
    which is bounded by the hours in the data rather than by the hits.
    """
    client = ["counterID", "clientID"]
    t = F.unix_timestamp("ts")
    hits = hits.withColumn("bucket", F.floor(t / 3600))
    w = Window.partitionBy(*client, "bucket").orderBy("ts", "watchID")
    gap = t - F.unix_timestamp(F.lag("ts").over(w))
    marked = hits.withColumn("brk", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    marked = marked.withColumn("local", F.sum("brk").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    local = marked.groupBy(*client, "bucket", "local").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"),
        F.count(F.lit(1)).alias("hits"), F.sum("pv").alias("page_views"),
    )
    edges = local.groupBy(*client, "bucket").agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end"),
        F.max("local").alias("last_local"),
    )
    wb = Window.partitionBy(*client).orderBy("bucket")
    prev_end = F.lag("last_end").over(wb)
    prev_bucket = F.lag("bucket").over(wb)
    prev_last = F.lag("last_local").over(wb)
    joins = (F.unix_timestamp("first_start") - F.unix_timestamp(prev_end)) <= gap_seconds
    # Session token of the bucket's first local session: a new session starts
    # here, or the previous bucket's last local session continues (and that
    # one is itself a start unless it was the previous bucket's only session).
    token = (
        F.when(prev_end.isNull() | ~joins, F.struct(F.col("bucket").alias("b"), F.lit(0).alias("l")))
        .when(prev_last > 0, F.struct(prev_bucket.alias("b"), prev_last.cast("long").alias("l")))
    )
    edges = edges.withColumn("token", token)
    edges = edges.withColumn(
        "token", F.last("token", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, 0))
    ).select(*client, "bucket", "token")
    tagged = join_keys(local, edges, [*client, "bucket"]).withColumn(
        "session",
        F.when(F.col("local") == 0, F.col("token")).otherwise(
            F.struct(F.col("bucket").alias("b"), F.col("local").cast("long").alias("l"))
        ),
    )
    return tagged.groupBy(*client, "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("hits").alias("hits"), F.sum("page_views").alias("page_views"),
    ).select(*client, "session_start", "session_end", F.col("hits").cast("long"), F.col("page_views").cast("long"))


def sessionize_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions rebuilt from hits by a 30-minute inactivity rule."""
    base = _hits(inputs_of(spark, folder), ["counterID", "clientID", "dateTime", "isPageView"])
    per_hit = base.groupBy("counterID", "clientID", "watchID").agg(
        F.min("dateTime").alias("ts"),
        F.coalesce(F.max((F.col("isPageView") == 1).cast("int")), F.lit(0)).alias("pv"),
    )
    per_hit = per_hit.where(
        F.col("ts").isNotNull() & F.col("clientID").isNotNull() & F.col("counterID").isNotNull()
    )
    return sessions(per_hit)


def bot_traffic_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose hits look automated, with the rules they trip.

    Rules: a burst of more than 30 hits in one minute; most hits marked
    artificial by the counter; JavaScript and cookies both off on every hit;
    more than 1,000 hits on one day.
    """
    cols = ["counterID", "clientID", "dateTime", "artificial", "javascriptEnabled", "cookieEnabled"]
    base = _hits(inputs_of(spark, folder), cols).where(F.col("clientID").isNotNull())
    per_hit = base.groupBy("counterID", "clientID", "watchID").agg(
        F.min("dateTime").alias("ts"), F.min("date").alias("date"),
        F.max((F.col("artificial") == 1).cast("int")).alias("artificial"),
        F.min(((F.col("javascriptEnabled") == 0) & (F.col("cookieEnabled") == 0)).cast("int")).alias("headless"),
    )
    minute = per_hit.groupBy("counterID", "clientID", F.date_trunc("minute", "ts").alias("m")).agg(
        F.count(F.lit(1)).alias("n")
    ).groupBy("counterID", "clientID").agg(F.max("n").alias("max_hits_per_minute"))
    daily = per_hit.groupBy("counterID", "clientID", "date").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "counterID", "clientID"
    ).agg(F.max("n").alias("max_hits_per_day"))
    totals = per_hit.groupBy("counterID", "clientID").agg(
        F.count(F.lit(1)).alias("hits"),
        F.avg("artificial").alias("artificial_share"),
        F.min("headless").alias("always_headless"),
    )
    out = join_keys(join_keys(totals, minute, ["counterID", "clientID"], "left"), daily, ["counterID", "clientID"], "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("max_hits_per_minute") > 30, F.lit("burst")),
        F.when(F.col("artificial_share") > 0.5, F.lit("artificial")),
        F.when(F.col("always_headless") == 1, F.lit("headless")),
        F.when(F.col("max_hits_per_day") > 1000, F.lit("volume")),
    ))
    return out.select(
        "counterID", "clientID", "hits", "max_hits_per_minute", "max_hits_per_day", "artificial_share",
        reasons.alias("reasons"), (F.size(reasons) > 0).alias("flagged"),
    )
