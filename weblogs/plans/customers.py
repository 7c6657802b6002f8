"""What visitors do over time: activity, paths to a purchase, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblogs.catalog import VISITS
from weblogs.plans.common import Inputs, join_keys
from weblogs.plans.loads import ingest
from weblogs.plans.visits_reports import missing_as_empty, visits_base
from weblogs.session import step_folder
from weblogs.sinks.orc import read_days

ACTIVITY_DAYS = (1, 7, 30)


def rolling_clients(visits: DataFrame) -> DataFrame:
    """Distinct clients per site in the 1, 7 and 30 days ending with each day.

    ``visits``: ``counterID, clientID, date``.  A client joins a window on a
    day with a visit and leaves it when the window has passed, unless it came
    back before; adding up joins and leaves gives exact counts without
    repeating each visit for every day that it stays in a window.
    """
    days = visits.dropna(subset=["counterID", "clientID", "date"]).select("counterID", "clientID", "date").distinct()
    following = F.lead("date").over(Window.partitionBy("counterID", "clientID").orderBy("date"))
    moves = [F.struct("date", *[F.lit(1).alias(f"active_{n}") for n in ACTIVITY_DAYS])]
    for n in ACTIVITY_DAYS:
        leaves = F.least(F.date_add("date", n), "following").alias("date")
        moves.append(F.struct(leaves, *[F.lit(-1 if m == n else 0).alias(f"active_{m}") for m in ACTIVITY_DAYS]))
    changes = days.withColumn("following", following).select("counterID", F.inline(F.array(*moves)))
    names = [f"active_{n}" for n in ACTIVITY_DAYS]
    changes = changes.groupBy("counterID", "date").agg(*[F.sum(c).alias(c) for c in names])

    last = days.agg(F.max("date")).first()[0]
    calendar = days.groupBy("counterID").agg(F.min("date").alias("first")).select(
        "counterID", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("date")
    )
    so_far = Window.partitionBy("counterID").orderBy("date")
    return calendar.join(changes, ["counterID", "date"], "left").select(
        "counterID", "date", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in names]
    )


def active_clients_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Clients active per site and day, week and month, from the visits table stored by day."""
    table = step_folder(spark, "visits-by-day")
    ingest(spark, Inputs(spark, folder), VISITS, table, None, None)
    return rolling_clients(read_days(spark, table, VISITS.wide_schema()))


def ordered_visits(visits: DataFrame) -> DataFrame:
    """``visits`` with their path's number at the client and site in ``purchase``; a missing source reads ``(none)``.

    A path starts after the client's previous purchase.
    """
    before = Window.partitionBy("counterID", "clientID").orderBy("dateTime", "visitID").rowsBetween(
        Window.unboundedPreceding, -1)
    return visits.withColumns({
        "purchase": F.coalesce(F.sum(F.col("converts").cast("int")).over(before), F.lit(0)),
        "source": F.coalesce("source", F.lit("(none)"))})


def source_paths(visits: DataFrame) -> DataFrame:
    """Sequences of traffic sources that end in a purchase, per site.

    ``visits``: one row per visit with ``counterID, clientID, dateTime,
    visitID, source, converts``.  Visits after a client's last purchase belong to no path.
    """
    steps = F.array_sort(F.collect_list(F.struct("dateTime", "visitID", "source")))
    paths = ordered_visits(visits).groupBy("counterID", "clientID", "purchase").agg(
        steps.alias("steps"), F.max("converts").alias("converts")
    ).where("converts")
    return paths.groupBy("counterID", F.array_join("steps.source", " > ").alias("path")).agg(
        F.count(F.lit(1)).alias("conversions"), F.count_distinct("clientID").alias("clients")
    )


def visits_on_paths(spark: SparkSession, folder: str) -> DataFrame:
    """One row per visit of a known client at a known time, with its source and whether it bought."""
    base = visits_base(spark, folder, ["counterID", "clientID", "dateTime", "lastTrafficSource", "purchaseID"],
                       quoted=["purchaseID"])
    buys = F.coalesce(F.exists("purchaseID", lambda x: F.coalesce(x != "", F.lit(False))), F.lit(False))
    visits = base.groupBy("visitID").agg(
        F.min("counterID").alias("counterID"), F.min("clientID").alias("clientID"), F.min("dateTime").alias("dateTime"),
        F.min("lastTrafficSource").alias("source"), F.max(buys).alias("converts"),
    )
    return visits.dropna(subset=["counterID", "clientID", "dateTime"])


def conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Which sequences of traffic sources lead visitors to a purchase, per site."""
    return source_paths(visits_on_paths(spark, folder))


def product_pairs(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the orders of the pair and of each product.

    ``items``: ``counterID, order_id, product``; a missing site is a site of its own.
    """
    items = items.distinct()
    orders = items.groupBy("counterID", "product").agg(F.count(F.lit(1)).alias("orders"))
    a, b = (items.withColumnRenamed("product", name) for name in ("product_a", "product_b"))
    pairs = join_keys(a, b, ["counterID", "order_id"]).where("product_a < product_b")
    pairs = pairs.groupBy("counterID", "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        total = orders.select("counterID", F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = join_keys(pairs, total, ["counterID", f"product_{side}"])
    return pairs.select("counterID", "product_a", "product_b", "orders", "orders_a", "orders_b")


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products found in the same order, per site, for recommendations and bundles."""
    lists = ["productsPurchaseID", "productsID"]
    base = missing_as_empty(visits_base(spark, folder, ["counterID", *lists], quoted=lists), *lists)
    items = base.select("counterID", F.explode(F.arrays_zip(*lists)).alias("p")).select(
        "counterID", F.col("p.productsPurchaseID").alias("order_id"), F.col("p.productsID").alias("product")
    )
    return product_pairs(items.where("order_id != '' AND product != ''"))
