"""Traffic by any mix of dimensions, and how much each traffic source adds to conversions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblogs.plans.customers import ordered_visits, visits_on_paths
from weblogs.plans.visits_reports import visits_base

#: Dimensions of the cube; the last one adds 1 to ``totalled``, the one before it 2, and so on.
DIMENSIONS = ("date", "lastTrafficSource", "deviceCategory", "regionCountry")
NEGLIGIBLE = 1e-9


def _cells(places: str) -> Column:
    """The distinct cells of the cube that any of the ``places`` belongs to."""
    def cells(totalled: int) -> Column:
        kept = [name for i, name in enumerate(reversed(DIMENSIONS)) if not totalled >> i & 1]
        value = lambda place, name: place[name] if name in kept else F.nullif(place[name], place[name])
        return F.transform(places, lambda place: F.struct(
            place["counterID"].alias("counterID"), F.lit(totalled).alias("totalled"),
            *(value(place, name).alias(name) for name in DIMENSIONS)))

    levels = map(cells, range(1 << len(DIMENSIONS)))
    return F.array_distinct(F.concat(*levels))


def cube(visits: DataFrame) -> DataFrame:
    """Visits, visitors and buying visits for every choice of dimensions to total, per site.

    ``visits``: ``visitID, clientID, counterID, buys`` and the dimensions; a
    visit may have several rows.  Each visit and each client first gathers its
    distinct places, so it is shuffled once instead of once for every choice, and
    cells are then counted without looking for duplicates again.
    """
    place = F.collect_set(F.struct("counterID", *DIMENSIONS)).alias("places")
    of_visits = visits.groupBy("visitID").agg(place, F.max("buys").cast("int").alias("buyers")).select(
        F.inline(_cells("places")), F.lit(1).alias("visits"), F.lit(0).alias("clients"), "buyers")
    of_clients = visits.where("clientID IS NOT NULL").groupBy("clientID").agg(place).select(
        F.inline(_cells("places")), F.lit(0).alias("visits"), F.lit(1).alias("clients"), F.lit(0).alias("buyers"))
    return of_visits.unionByName(of_clients).groupBy("counterID", "totalled", *DIMENSIONS).agg(
        *(F.sum(c).alias(c) for c in ("visits", "clients", "buyers")))


def traffic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, visitors and buyers for every mix of day, source, device and country, totals included."""
    base = visits_base(spark, folder, ["counterID", "clientID", *DIMENSIONS[1:], "purchaseID"], quoted=["purchaseID"])
    buys = F.coalesce(F.exists("purchaseID", lambda x: F.coalesce(x != "", F.lit(False))), F.lit(False))
    return cube(base.withColumn("buys", buys))


def _credits(moves: pd.DataFrame) -> pd.DataFrame:
    """Effect and credit of each source of one site, from the numbers of its moves."""
    sources = sorted(set(moves["source"].dropna()))
    at = {name: i for i, name in enumerate(sources)}
    n = len(sources)
    # Row n is the start; column n the conversion, column n + 1 an end without one.
    counts = np.zeros((n + 1, n + 2))
    for source, following, converts, number in moves[["source", "following", "converts", "moves"]].itertuples(index=False):
        counts[at.get(source, n), at.get(following, n + (not converts))] += number
    shares = counts / counts.sum(axis=1, keepdims=True)

    def chance(without: int | None = None) -> float:
        steps, ends = shares[:n, :n].copy(), shares[:n, n].copy()
        if without is not None:
            steps[without], ends[without] = 0, 0
        return float(shares[n, :n] @ np.linalg.solve(np.eye(n) - steps, ends))

    converting = counts[:, n].sum()
    if not converting:
        return pd.DataFrame({"counterID": [], "source": [], "effect": [], "credit": []}, dtype=object)
    whole = chance()
    effects = np.array([1 - chance(i) / whole for i in range(n)])
    effects[effects < NEGLIGIBLE] = 0
    return pd.DataFrame({"counterID": moves["counterID"].iloc[0], "source": np.array(sources, dtype=object), "effect": effects,
                         "credit": converting * effects / effects.sum()})


def source_credits(visits: DataFrame) -> DataFrame:
    """How much each traffic source matters for conversions, per site.

    ``visits``: as for :func:`weblogs.plans.customers.source_paths`.  The paths of
    a site's clients are summed up as moves from source to source.  A source's
    effect is the share of conversions that a walk along these moves loses when
    it ends at that source; the site's conversions are credited in proportion.
    Only the counted moves of a site meet in one task, at most one per pair of its sources.
    """
    client = Window.partitionBy("counterID", "clientID").orderBy("dateTime", "visitID")
    steps = ordered_visits(visits).withColumns({
        "starts": F.coalesce(F.lag("converts").over(client), F.lit(True)), "next": F.lead("source").over(client)})
    start = F.struct(F.lit(None).cast("string").alias("source"), F.col("source").alias("following"), F.lit(False).alias("converts"))
    step = F.struct("source", F.when(~F.col("converts"), F.col("next")).alias("following"), "converts")
    moves = steps.select("counterID", F.inline(F.when(F.col("starts"), F.array(start, step)).otherwise(F.array(step))))
    moves = moves.groupBy("counterID", "source", "following", "converts").agg(F.count(F.lit(1)).alias("moves"))
    effects = moves.groupBy("counterID").applyInPandas(_credits, "counterID long, source string, effect double, credit double")

    whole = Window.partitionBy("counterID", "clientID", "purchase")
    found = steps.withColumn("converts", F.max("converts").over(whole)).groupBy(
        "counterID", "clientID", "purchase", "source").agg(F.max("converts").alias("converts"))
    paths = found.groupBy("counterID", "source").agg(
        F.count(F.lit(1)).alias("paths"), F.count_if("converts").alias("conversions"))
    return paths.join(effects, ["counterID", "source"]).select(
        "counterID", "source", "paths", "conversions", "effect", "credit")


def data_driven_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions credited to traffic sources by how much each matters in the observed visitor paths."""
    return source_credits(visits_on_paths(spark, folder))
