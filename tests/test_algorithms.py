"""Sessions, components and PageRank against brute-force answers on small made-up inputs."""

import datetime as dt
import random

import numpy as np
import pytest

from weblogs.plans.graphs import connected_clients, page_rank
from weblogs.plans.joint_reports import sessions


def brute_sessions(hits, gap):
    out = {}
    for (c, cl), rows in hits.items():
        rows = sorted(rows)
        cur = None
        for ts, wid, pv in rows:
            if cur is None or (ts - cur[1]).total_seconds() > gap:
                cur = [ts, ts, 0, 0]
                out[(c, cl, ts)] = cur
            cur[1] = ts
            cur[2] += 1
            cur[3] += pv
    return sorted((k[0], k[1], v[0], v[1], v[2], v[3]) for k, v in out.items())


def test_sessions_match_brute_force_across_hour_buckets(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 3, 4, 22, 0, 0)
    rows, hits = [], {}
    for client in ["1", "2", "3"]:
        t = start
        for i in range(60):
            # Gaps straddle the 30-minute rule and the hourly buckets.
            t = t + dt.timedelta(seconds=rng.choice([5, 600, 1700, 1800, 1801, 4000]))
            pv = rng.choice([0, 1])
            rows.append((1, client, f"{client}-{i}", t, pv))
            hits.setdefault((1, client), []).append((t, f"{client}-{i}", pv))
    df = spark.createDataFrame(rows, "counterID long, clientID string, watchID string, ts timestamp, pv int")
    got = sorted(tuple(r) for r in sessions(df, 1800).collect())
    assert got == brute_sessions(hits, 1800)


def test_components_follow_links_transitively(spark):
    nodes = spark.createDataFrame(
        [(1, c) for c in ["10", "9", "200", "31", "5"]] + [(2, "9")], "counterID long, clientID string"
    )
    links = spark.createDataFrame(
        [(1, "10", "h1"), (1, "9", "h1"), (1, "200", "h2"), (1, "9", "h2"), (2, "9", "h1")],
        "counterID long, clientID string, hash string",
    )
    got = sorted(tuple(r) for r in connected_clients(nodes, links).collect())
    assert got == [(1, "10", "9"), (1, "200", "9"), (1, "31", "31"), (1, "5", "5"), (1, "9", "9"), (2, "9", "9")]


def test_page_rank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "c", 1.0), ("a", "d", 1.0)]
    df = spark.createDataFrame([(1, *e) for e in edges], "counterID long, src string, dst string, weight double")
    got = {r.path: r.rank for r in page_rank(df).collect()}
    names = sorted({e[0] for e in edges} | {e[1] for e in edges})
    n = len(names)
    ix = {p: i for i, p in enumerate(names)}
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[ix[s], ix[d]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        inflow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (inflow + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for p in names:
        assert abs(got[p] - r[ix[p]]) < 1e-9


def test_page_rank_rounds_carry_no_paths(spark, monkeypatch):
    """Every round writes all pages, so a page's path must be written before the rounds only."""
    edges = spark.createDataFrame(
        [(1, "/a", "/b", 1.0), (1, "/b", "/a", 1.0), (2, "/a", "/b", 3.0), (1, None, "/c", 1.0)],
        "counterID long, src string, dst string, weight double")
    stored, checkpoint = [], type(edges).checkpoint

    def noted(df, *args):
        stored.append([f.name for f in df.schema if f.dataType.typeName() == "string"])
        return checkpoint(df, *args)

    monkeypatch.setattr(type(edges), "checkpoint", noted)
    ranks = {(r.counterID, r.path): r.rank for r in page_rank(edges).collect()}
    assert ranks == pytest.approx({(1, "/a"): 0.5, (1, "/b"): 0.5, (2, "/a"): 1 / 2.85, (2, "/b"): 1.85 / 2.85})
    assert len(stored) > 4 and not any(stored[2:])
