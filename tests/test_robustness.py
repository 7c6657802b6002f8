"""Odd deliveries: changed field lists, very long lists, missing lists, rows without a date.  All values are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from weblogs.catalog import HITS
from weblogs.functions import fields as FX
from weblogs.operators.components import connected_components
from weblogs.operators.groups import group_requests
from weblogs.plans.graphs import connected_clients
from weblogs.plans.visits_reports import purchases
from weblogs.sinks.orc import replace_days
from weblogs.sources.parts import read_parts

POLL = "request_id long, counter_id long, source string, date1 date, date2 date, fields string, status string, polled_at timestamp"


def test_latest_poll_names_the_group(spark):
    day, at = dt.date(2024, 3, 4), lambda h: dt.datetime(2024, 3, 5, h)
    first, second = (HITS.group(n).request_fields for n in (1, 2))
    polls = spark.createDataFrame([(7, 1, "hits", day, day, first, "created", at(1)),
                                   (7, 1, "hits", day, day, second, "processed", at(2))], POLL)
    assert [tuple(r) for r in group_requests(polls, HITS).collect()] == [(7, 2)]
    assert group_requests(polls, HITS, [1]).count() == 0


def test_quoted_lists_of_any_length(spark):
    texts = ["['" + "x" * 1_000_000 + "']", "[" + ",".join(["'a\\'b'"] * 100_000) + "]", "[1,2]\n", "['open]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(FX.quoted_list("t").alias("v")).collect()
    assert [r.v and len(r.v) for r in rows] == [1, 100_000, None, None]
    assert len(rows[0].v[0]) == 1_000_000 and set(rows[1].v) == {"a'b"}


def test_line_breaks_do_not_pass_for_the_end_of_a_value(spark):
    row = spark.createDataFrame([("7\r", "2024-03-04\n", "2024-03-04 10:00:00\r")], "a string, b string, c string")
    assert row.select(FX.to_long("a"), FX.to_date("b"), FX.to_timestamp("c")).first()[:] == (None, None, None)


def test_orders_without_revenue_count(spark):
    base = spark.createDataFrame([("v1", ["p1", "p2"], None, ["RUB"]), ("v2", None, ["5"], None)],
                                 "visitID string, purchaseID array<string>, purchaseRevenue array<string>, "
                                 "purchaseCurrency array<string>")
    found = {(r.purchase_id, r.currency, r.revenue) for r in purchases(base).collect()}
    assert found == {("p1", "RUB", Decimal(0)), ("p2", None, Decimal(0))}


def test_replacing_days_fails_on_rows_without_a_date(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.date(2024, 3, 4)), (2, None)], "a int, date date")
    replace_days(rows.where("a = 1"), str(tmp_path / "t"))
    with pytest.raises(Exception, match="row without date"):
        replace_days(rows, str(tmp_path / "t"))
    assert spark.read.orc(str(tmp_path / "t")).count() == 1


def test_components_of_long_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(50)] + [(5000, 5000)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(50)}


def test_clients_are_linked_through_hashes_within_a_site(spark):
    links = [(1, "9", "h"), (1, "10", "h"), (1, "10", "i"), (1, "11", "i"), (2, "9", "h"), (None, "3", "h"), (None, "4", "h")]
    nodes = [(s, c) for s, c, _ in links] + [(1, "12")]
    got = connected_clients(spark.createDataFrame(nodes, "counterID long, clientID string").distinct(),
                            spark.createDataFrame(links, "counterID long, clientID string, hash string"))
    assert {tuple(r) for r in got.collect()} == {
        (1, "9", "9"), (1, "10", "9"), (1, "11", "9"), (1, "12", "12"), (2, "9", "9"), (None, "3", "3"), (None, "4", "3")}


def test_part_files_keep_headers_and_carriage_returns(spark, tmp_path):
    (tmp_path / "12").mkdir()
    (tmp_path / "12" / "12_0.txt").write_bytes(b"ym:pv:watchID\tym:pv:date\n1\ta\rb\n")
    lines = {(r.line_no, r.line) for r in read_parts(spark, str(tmp_path), headers=True).collect()}
    assert lines == {(0, "ym:pv:watchID\tym:pv:date"), (1, "1\ta\rb")}
    assert read_parts(spark, str(tmp_path)).count() == 1
