"""Reports over the loaded visits table.

Each report reads the visits table as the daily load builds it over all
dates, reduced to the columns it needs.  A visit is a distinct ``visitID``;
per-visit facts (bounce, duration, depth) take the greatest value over the
visit's rows.  Purchase and product lists are read with the quote-aware list
rule so that quoted commas survive, and lists of one row align by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.catalog import ATTRIBUTION_MODELS
from weblogs.plans.common import base_table, inputs_of, join_keys

MONEY = "decimal(18,2)"


def visits_base(spark: SparkSession, folder: str, columns: list[str], quoted: list[str] = ()) -> DataFrame:
    return base_table(inputs_of(spark, folder), "visits", columns, {c: "quoted" for c in quoted})


def _per_visit(base: DataFrame, *facts: str) -> DataFrame:
    """One row per visit with the greatest value of each fact over its rows."""
    return base.groupBy("visitID").agg(*[F.max(f).alias(f) for f in facts])


def daily_visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, visitors, bounce rate, average duration and page views per site and day."""
    base = visits_base(spark, folder, ["counterID", "clientID", "bounce", "visitDuration", "pageViews"])
    facts = _per_visit(base, "bounce", "visitDuration", "pageViews")
    rows = base.select("visitID", "counterID", "date", "clientID").join(facts, "visitID")
    # A visit counts once per site and day even when other columns of its rows differ.
    per_visit = rows.groupBy("counterID", "date", "visitID").agg(
        F.max("bounce").alias("bounce"), F.max("visitDuration").alias("duration"),
        F.max("pageViews").alias("pageViews"),
    )
    stats = per_visit.groupBy("counterID", "date").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("bounce") == 1, 1)).alias("bounces"),
        F.avg("duration").alias("avg_duration"),
        F.sum("pageViews").alias("page_views"),
        F.avg("pageViews").alias("avg_page_views"),
    )
    clients = rows.groupBy("counterID", "date").agg(F.count_distinct("clientID").alias("clients"))
    out = join_keys(stats, clients, ["counterID", "date"])
    return out.select(
        "counterID", "date", "visits", "clients", "bounces",
        (F.col("bounces") / F.col("visits")).alias("bounce_rate"),
        "avg_duration", F.col("page_views").cast("long"), "avg_page_views",
    )


def region_traffic_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and visitors per day, country and city."""
    base = visits_base(spark, folder, ["clientID", "regionCountry", "regionCity"])
    return base.groupBy("date", "regionCountry", "regionCity").agg(
        F.count_distinct("visitID").alias("visits"), F.count_distinct("clientID").alias("clients")
    )


def new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and visitors per site and day, split into new and returning users."""
    base = visits_base(spark, folder, ["counterID", "clientID", "isNewUser"])
    return base.groupBy("counterID", "date", "isNewUser").agg(
        F.count_distinct("visitID").alias("visits"), F.count_distinct("clientID").alias("clients")
    )


def visit_depth_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per site, day and depth in page views."""
    base = visits_base(spark, folder, ["counterID", "pageViews"])
    depth = _per_visit(base, "pageViews").withColumnRenamed("pageViews", "depth")
    rows = base.select("visitID", "counterID", "date").distinct().join(depth, "visitID")
    return rows.groupBy("counterID", "date", "depth").agg(F.count(F.lit(1)).alias("visits"))


def landing_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Entry pages per site: visits, bounces, bounce rate and depth per landing URL."""
    base = visits_base(spark, folder, ["counterID", "startURL", "bounce", "pageViews"])
    facts = _per_visit(base, "bounce", "pageViews")
    rows = base.select("visitID", "counterID", "startURL").distinct().join(facts, "visitID")
    out = rows.groupBy("counterID", "startURL").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("bounce") == 1, 1)).alias("bounces"),
        F.avg("pageViews").alias("avg_page_views"),
    )
    return out.select(
        "counterID", "startURL", "visits", "bounces",
        (F.col("bounces") / F.col("visits")).alias("bounce_rate"), "avg_page_views",
    )


def goal_conversions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Goal completions and converting visits per site, day and goal."""
    base = visits_base(spark, folder, ["counterID", "goalsID"])
    goals = base.select(
        "counterID", "date", "visitID", "goalsID", F.explode(F.array_distinct("goalsID")).alias("goal")
    ).where(F.col("goal") != "")
    # Occurrences of the goal in one row; a visit reaches it as often as its best row says.
    n = F.size(F.filter("goalsID", lambda x: x == F.col("goal")))
    per_visit = goals.groupBy("counterID", "date", "visitID", "goal").agg(F.max(n).alias("reaches"))
    per_goal = per_visit.groupBy("counterID", "date", "goal").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("reaches").alias("reaches")
    )
    day_visits = base.groupBy("counterID", "date").agg(F.count_distinct("visitID").alias("day_visits"))
    return join_keys(per_goal, day_visits, ["counterID", "date"]).select(
        "counterID", "date", "goal", "visits", F.col("reaches").cast("long"),
        (F.col("visits") / F.col("day_visits")).alias("conversion_rate"),
    )


def missing_as_empty(base: DataFrame, *lists: str) -> DataFrame:
    """A missing list as an empty one, so that zipping it keeps the lists beside it."""
    return base.withColumns({c: F.coalesce(c, F.array().cast("array<string>")) for c in lists})


def purchases(base: DataFrame, *keys: str) -> DataFrame:
    """Purchases of visit rows: (purchaseID, revenue, currency) triples at one list position.

    Revenue text is a decimal; empty or invalid counts as 0.
    """
    triples = missing_as_empty(base, "purchaseRevenue", "purchaseCurrency").select(
        "visitID", *keys,
        F.posexplode(F.arrays_zip("purchaseID", "purchaseRevenue", "purchaseCurrency")).alias("pos", "p"),
    )
    revenue = F.coalesce(F.col("p.purchaseRevenue").try_cast(MONEY), F.lit(0).cast(MONEY))
    return triples.select(
        "visitID", *keys,
        F.col("p.purchaseID").alias("purchase_id"),
        F.col("p.purchaseCurrency").alias("currency"),
        revenue.alias("revenue"),
    ).where(F.col("purchase_id").isNotNull() & (F.col("purchase_id") != ""))


def ecommerce_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per site, day and currency from the purchase lists."""
    base = visits_base(spark, folder, ["counterID", "purchaseID", "purchaseRevenue", "purchaseCurrency"],
                       quoted=["purchaseID", "purchaseRevenue", "purchaseCurrency"])
    p = purchases(base, "counterID", "date")
    per_id = p.groupBy("counterID", "date", "currency", "purchase_id").agg(F.max("revenue").alias("revenue"))
    return per_id.groupBy("counterID", "date", "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue")
    )


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product from the aligned product lists of purchasing visits."""
    cols = ["counterID", "purchaseID", "productsID", "productsName", "productsPrice", "productsQuantity"]
    base = visits_base(spark, folder, cols, quoted=cols[1:])
    buying = missing_as_empty(base.where(F.exists("purchaseID", lambda x: x != "")), *cols[2:])
    lines = buying.select(
        "visitID", "counterID",
        F.posexplode(F.arrays_zip("productsID", "productsName", "productsPrice", "productsQuantity")).alias("pos", "p"),
    ).where(F.col("p.productsID").isNotNull() & (F.col("p.productsID") != ""))
    price = F.coalesce(F.col("p.productsPrice").try_cast(MONEY), F.lit(0).cast(MONEY))
    qty = F.coalesce(F.expr("CASE WHEN p.productsQuantity RLIKE r'^ *-?[0-9]+ *$' "
                            "THEN try_cast(trim(p.productsQuantity) AS BIGINT) END"), F.lit(0).cast("long"))
    sold = lines.select(
        "visitID", "counterID", "pos", F.col("p.productsID").alias("product_id"),
        F.col("p.productsName").alias("name"), price.alias("price"), qty.alias("qty"),
    )
    once = sold.groupBy("visitID", "counterID", "pos", "product_id", "price", "qty").agg(F.min("name").alias("name"))
    return once.groupBy("counterID", "product_id").agg(
        F.min("name").alias("name"),
        F.sum("qty").cast("long").alias("units"),
        F.sum(F.col("price") * F.col("qty")).cast(MONEY).alias("revenue"),
        F.count_distinct("visitID").alias("visits"),
    )


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Visits that viewed, added and bought each product, per site."""
    cols = ["counterID", "eventsProductID", "eventsProductType", "productsID", "purchaseID"]
    base = visits_base(spark, folder, cols, quoted=cols[1:])
    events = missing_as_empty(base, "eventsProductID", "eventsProductType").select(
        "counterID", "visitID",
        F.explode(F.arrays_zip("eventsProductID", "eventsProductType")).alias("e"),
    ).select("counterID", "visitID", F.col("e.eventsProductID").alias("product_id"),
             F.col("e.eventsProductType").alias("type"))
    events = events.where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    buyers = base.where(F.exists("purchaseID", lambda x: x != "")).select("visitID").distinct()
    bought = base.join(buyers, "visitID", "left_semi").select(
        "counterID", "visitID", F.explode("productsID").alias("product_id"), F.lit("buy").alias("type")
    ).where(F.col("product_id") != "")
    allrows = events.unionByName(bought)
    return allrows.groupBy("counterID", "product_id").agg(
        F.count_distinct(F.when(F.col("type") == "detail", F.col("visitID"))).alias("detail_visits"),
        F.count_distinct(F.when(F.col("type") == "add", F.col("visitID"))).alias("add_visits"),
        F.count_distinct(F.when(F.col("type") == "buy", F.col("visitID"))).alias("buy_visits"),
    )


def attribution_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, buying visits and revenue credited to each traffic source under each model."""
    models = list(ATTRIBUTION_MODELS.values())
    sources = [m + "TrafficSource" for m in models]
    pcols = ["purchaseID", "purchaseRevenue", "purchaseCurrency"]
    base = visits_base(spark, folder, [*sources, *pcols], quoted=pcols)
    credited = base.select(
        "visitID", "date",
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(s).alias("source")) for m, s in zip(models, sources)])).alias("c"),
    ).select("visitID", "date", "c.model", "c.source").distinct()
    # Revenue of a buying visit: its distinct purchases, each at its greatest revenue.
    p = purchases(base, "date").groupBy("visitID", "date", "currency", "purchase_id").agg(
        F.max("revenue").alias("revenue")
    )
    per_visit = p.groupBy("visitID", "date").agg(F.sum("revenue").alias("revenue"))
    joined = credited.join(per_visit, ["visitID", "date"], "left")
    return joined.groupBy("model", "date", "source").agg(
        F.count_distinct("visitID").alias("visits"),
        F.count_distinct(F.when(F.col("revenue").isNotNull(), F.col("visitID"))).alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def utm_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, bounces and buying visits per UTM source, medium and campaign (last-click model)."""
    cols = ["lastUTMSource", "lastUTMMedium", "lastUTMCampaign", "bounce", "purchaseID"]
    base = visits_base(spark, folder, cols, quoted=["purchaseID"])
    facts = base.groupBy("visitID").agg(
        F.max("bounce").alias("bounce"),
        F.max(F.exists("purchaseID", lambda x: x != "")).alias("buyer"),
    )
    rows = base.where(F.col("lastUTMCampaign").isNotNull()).select(
        "visitID", "lastUTMSource", "lastUTMMedium", "lastUTMCampaign"
    ).distinct().join(facts, "visitID")
    out = rows.groupBy("lastUTMSource", "lastUTMMedium", "lastUTMCampaign").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("bounce") == 1, 1)).alias("bounces"),
        F.count(F.when(F.col("buyer"), 1)).alias("buyers"),
    )
    return out.select("*", (F.col("bounces") / F.col("visits")).alias("bounce_rate"))


def client_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per site visitor: visits, page views, purchases and revenue."""
    pcols = ["purchaseID", "purchaseRevenue", "purchaseCurrency"]
    base = visits_base(spark, folder, ["counterID", "clientID", "dateTime", "pageViews", *pcols], quoted=pcols)
    clients = base.where(F.col("clientID").isNotNull())
    visits = clients.groupBy("counterID", "clientID", "visitID").agg(
        F.min("dateTime").alias("first"), F.max("dateTime").alias("last"), F.max("pageViews").alias("pv")
    )
    profile = visits.groupBy("counterID", "clientID").agg(
        F.min("first").alias("first_visit"), F.max("last").alias("last_visit"),
        F.count(F.lit(1)).alias("visits"), F.sum(F.coalesce("pv", F.lit(0))).cast("long").alias("page_views"),
    )
    # Purchases counted as in the daily revenue report: per site, day and currency, distinct IDs.
    p = purchases(clients, "counterID", "clientID", "date").groupBy(
        "counterID", "clientID", "date", "currency", "purchase_id"
    ).agg(F.max("revenue").alias("revenue"))
    money = p.groupBy("counterID", "clientID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    out = join_keys(profile, money, ["counterID", "clientID"], "left")
    return out.select(
        "counterID", "clientID", "first_visit", "last_visit", "visits", "page_views",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
    )


def cohort_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Of clients first seen in a week, how many come back in each later week."""
    base = visits_base(spark, folder, ["counterID", "clientID"])
    weeks = base.where(F.col("clientID").isNotNull()).select(
        "counterID", "clientID", F.date_trunc("week", "date").cast("date").alias("week")
    ).distinct()
    first = weeks.groupBy("counterID", "clientID").agg(F.min("week").alias("cohort_week"))
    active = join_keys(weeks, first, ["counterID", "clientID"])
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return active.groupBy("counterID", "cohort_week", offset.alias("week_offset")).agg(
        F.count(F.lit(1)).alias("clients")
    )


def approx_visit_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length per site."""
    base = visits_base(spark, folder, ["counterID", "visitDuration"])
    duration = _per_visit(base, "visitDuration").where(F.col("visitDuration").isNotNull())
    rows = base.select("visitID", "counterID").distinct().join(duration, "visitID")
    q = F.percentile_approx("visitDuration", [0.5, 0.9, 0.99], 20000)
    out = rows.groupBy("counterID").agg(F.count(F.lit(1)).alias("visits"), q.alias("q"))
    return out.select(
        "counterID", "visits",
        F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def sample_visits(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of visits, each included with probability ``fraction``.

    Inclusion depends only on a seeded hash of the visit ID, so the sample is
    the same for the same input, fraction and seed however the data is
    partitioned.
    """
    base = visits_base(spark, folder, ["counterID"])
    u = (F.abs(F.xxhash64(F.lit(seed), "visitID")) % F.lit(1 << 52)) / F.lit(float(1 << 52))
    picked = base.where(u < F.lit(fraction))
    return picked.groupBy("visitID").agg(F.min("counterID").alias("counterID"), F.min("date").alias("date"))
