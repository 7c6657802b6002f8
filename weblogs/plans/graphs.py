"""Graph jobs: client identity components and page rank within sites.

Both iterate DataFrame joins and aggregations until a fixed point.  Every
round's result is checkpointed to the shared folder, which cuts the lineage
and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.operators.components import connected_components
from weblogs.plans.common import base_table, inputs_of, join_keys
from weblogs.plans.joint_reports import page_transitions
from weblogs.session import shared_folder


def _id_order(c: str) -> F.Column:
    """Sort key comparing IDs as unsigned integers (text breaks ties of non-numbers)."""
    return F.struct(F.col(c).try_cast("decimal(20,0)").alias("n"), F.col(c).alias("id"))


def connected_clients(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components of clients linked through shared user hashes.

    ``nodes``: ``counterID, clientID``; ``links``: ``counterID, clientID, hash``.
    Clients and hashes are the two kinds of nodes of one graph, so a hash that
    many clients share costs one edge per client.  Returns ``counterID,
    clientID, component`` where component is the least member.
    """
    client = F.struct("counterID", F.lit(False).alias("is_hash"), _id_order("clientID").alias("id"))
    user = F.struct("counterID", F.lit(True).alias("is_hash"), _id_order("hash").alias("id"))
    found = connected_components(links.select(client.alias("a"), user.alias("b"))).where("NOT node.is_hash")
    named = found.select(F.col("node.counterID").alias("counterID"), F.col("node.id.id").alias("clientID"),
                         F.col("component.id.id").alias("component"))
    return join_keys(nodes.select("counterID", "clientID"), named, ["counterID", "clientID"], "left").select(
        "counterID", "clientID", F.coalesce("component", "clientID").alias("component"))


def client_identity_graph(spark: SparkSession, folder: str) -> DataFrame:
    """People per site: client IDs linked through a shared logged-in user hash, transitively."""
    shared_folder(spark)
    base = base_table(inputs_of(spark, folder), "visits", ["counterID", "clientID", "counterUserIDHash"])
    rows = base.where(F.col("clientID").isNotNull())
    nodes = rows.select("counterID", "clientID").distinct()
    links = rows.where(F.col("counterUserIDHash").isNotNull()).select(
        "counterID", "clientID", F.col("counterUserIDHash").alias("hash")
    )
    comp = connected_clients(nodes, links)
    sizes = comp.groupBy("counterID", "component").agg(F.count(F.lit(1)).alias("size"))
    return join_keys(comp, sizes, ["counterID", "component"]).select("counterID", "clientID", "component", "size")


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank per site over weighted directed edges ``counterID, src, dst, weight``.

    r(v) = (1-d)/N + d (sum over u->v of r(u) w(u,v)/W(u) + D/N), where D is
    the rank held by nodes without out-edges.  Iterates from the uniform
    vector until every site's total absolute change is below ``tol``.
    """
    edges = edges.where("counterID IS NOT NULL AND src IS NOT NULL")
    edges = edges.groupBy("counterID", "src", "dst").agg(F.sum("weight").alias("weight")).checkpoint()
    out_w = edges.groupBy("counterID", "src").agg(F.sum("weight").alias("out"))
    nodes = edges.select("counterID", F.col("src").alias("path")).unionByName(
        edges.select("counterID", F.col("dst").alias("path"))
    ).distinct()
    sources = out_w.select("counterID", F.col("src").alias("path"), "out")
    # Rounds know pages by number: paths are long, and every round writes and shuffles all pages and moves.
    nodes = nodes.join(sources, ["counterID", "path"], "left").select(
        F.monotonically_increasing_id().alias("id"), "counterID", "path", "out"
    ).checkpoint()
    sizes = nodes.groupBy("counterID").agg(F.count(F.lit(1)).alias("n"))
    source = nodes.select("counterID", F.col("path").alias("src"), F.col("id").alias("src_id"), "out")
    target = nodes.select("counterID", F.col("path").alias("dst"), F.col("id").alias("dst_id"))
    moves = edges.join(source, ["counterID", "src"]).join(target, ["counterID", "dst"]).select(
        "src_id", "dst_id", (F.col("weight") / F.col("out")).alias("share")
    ).checkpoint()
    ranks = nodes.join(sizes, "counterID").select(
        "id", "counterID", "n", F.col("out").isNotNull().alias("has_out"), (F.lit(1.0) / F.col("n")).alias("rank")
    ).checkpoint()
    while True:
        contrib = moves.join(ranks.select(F.col("id").alias("src_id"), "rank"), "src_id")
        contrib = contrib.groupBy(F.col("dst_id").alias("id")).agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        dangling = ranks.where(~F.col("has_out")).groupBy("counterID").agg(F.sum("rank").alias("dangling"))
        new = ranks.join(contrib, "id", "left").join(dangling, "counterID", "left").select(
            "id", "counterID", "n", "has_out", F.col("rank").alias("old"),
            (
                F.lit(1 - damping) / F.col("n")
                + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.coalesce("dangling", F.lit(0.0)) / F.col("n"))
            ).alias("rank"),
        ).checkpoint()
        worst = new.groupBy("counterID").agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("d")).agg(
            F.max("d")
        ).first()[0]
        ranks = new.drop("old")
        if worst is None or worst < tol:
            break
    return nodes.select("id", "counterID", "path").join(ranks.select("id", "rank"), "id").select("counterID", "path", "rank")


def page_rank_site_graph(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of each site's pages over the observed page-to-page moves."""
    shared_folder(spark)
    moves = page_transitions(spark, folder).where(F.col("counterID").isNotNull()).select(
        "counterID", F.col("from_path").alias("src"), F.col("to_path").alias("dst"),
        F.col("moves").cast("double").alias("weight"),
    )
    return page_rank(moves)
