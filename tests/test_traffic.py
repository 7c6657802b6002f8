"""The traffic cube and credits of sources on small hand-made rows (all values made up for the test)."""

import datetime as dt
import random
from itertools import product

import pytest

from weblogs.plans.traffic import cube, source_credits


def test_cube_equals_counting_every_choice(spark):
    pick = random.Random(3)
    rows = [(f"v{pick.randrange(25)}", pick.choice(["a", "b", "c", None]), pick.choice([1, 2, None]), pick.random() < 0.3,
             dt.date(2024, 3, pick.randrange(1, 4)), pick.choice(["ad", "AD", None]), pick.choice(["pc", None]),
             pick.choice(["x", "y"])) for _ in range(60)]
    df = spark.createDataFrame(rows, "visitID string, clientID string, counterID long, buys boolean, date date, "
                               "lastTrafficSource string, deviceCategory string, regionCountry string")
    buying = {r[0] for r in rows if r[3]}
    cells = {}
    for r, keep in product(rows, product((True, False), repeat=4)):
        totalled = sum(w for w, kept in zip((8, 4, 2, 1), keep) if not kept)
        key = (r[2], totalled, *(v if kept else None for v, kept in zip(r[4:], keep)))
        visits, clients = cells.setdefault(key, (set(), set()))
        visits.add(r[0])
        clients.update({r[1]} - {None})
    assert {tuple(r) for r in cube(df).collect()} == {
        (*key, len(visits), len(clients), len(visits & buying)) for key, (visits, clients) in cells.items()}


VISITS = "counterID long, clientID string, dateTime int, visitID string, source string, converts boolean"


def test_credits_equal_following_the_walk(spark):
    pick = random.Random(5)
    rows = [(pick.choice([1, 2]), f"c{pick.randrange(12)}", pick.randrange(20), f"v{i}", pick.choice(["ad", "mail", "seo", None]),
             pick.random() < 0.3) for i in range(120)]
    rows += [(3, "c", 1, "w1", "ad", False)]
    got = {(r.counterID, r.source): r for r in source_credits(spark.createDataFrame(rows, VISITS)).collect()}

    paths = {}
    for site, client, _, _, source, converts in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        of_client = paths.setdefault((site, client), [[]])
        of_client[-1].append(source or "(none)")
        if converts:
            of_client[-1].append("!")
            of_client.append([])
    sites = {n: [p for (site, _), found in paths.items() if site == n for p in found if p] for n in (1, 2)}

    def chance(found, without=None):
        moves = {}
        for p in found:
            for a, b in zip(["start", *p], p if p[-1] == "!" else [*p, "end"]):
                moves.setdefault(a, []).append(b)
        at, converted = {"start": 1.0}, 0.0
        for _ in range(3000):
            following = {}
            for state, share in at.items():
                for b in moves[state]:
                    if b == "!":
                        converted += share / len(moves[state])
                    elif b not in ("end", without):
                        following[b] = following.get(b, 0) + share / len(moves[state])
            at = following
        return converted

    assert {site for site, _ in got} == {1, 2}
    for site, found in sites.items():
        names = {s for p in found for s in p} - {"!"}
        effects = {s: 1 - chance(found, s) / chance(found) for s in names}
        conversions = sum(p[-1] == "!" for p in found)
        for s in names:
            r = got.pop((site, s))
            assert (r.paths, r.conversions) == (sum(s in p for p in found), sum(s in p and p[-1] == "!" for p in found))
            assert r.effect == pytest.approx(effects[s])
            assert r.credit == pytest.approx(conversions * effects[s] / sum(effects.values()))
    assert not got
