"""Customer, volume and reload reports on small hand-made rows (all values made up for the test)."""

import datetime as dt

from weblogs.plans.customers import product_pairs, rolling_clients, source_paths
from weblogs.plans.exports import delivered_volume
from weblogs.plans.reloads import compare_days


def day(n):
    return dt.date(2024, 3, 1) + dt.timedelta(days=n)


def found(df):
    return {tuple(r) for r in df.collect()}


def test_rolling_clients_equal_a_count_per_window(spark):
    visits = [(1, "a", 0), (1, "a", 0), (1, "a", 3), (1, "b", 6), (1, "a", 20), (2, "a", 40), (1, None, 41), (None, "a", 42)]
    rows = [(site, client, day(n)) for site, client, n in visits]
    got = found(rolling_clients(spark.createDataFrame(rows, "counterID long, clientID string, date date")))
    expected = set()
    for site, first in ((1, 0), (2, 40)):
        for n in range(first, 41):
            expected.add((site, day(n), *[
                len({c for s, c, d in visits if s == site and c and n - w < d <= n}) for w in (1, 7, 30)
            ]))
    assert got == expected


def test_rolling_clients_of_nothing(spark):
    assert found(rolling_clients(spark.createDataFrame([], "counterID long, clientID string, date date"))) == set()


def test_paths_end_with_each_purchase(spark):
    rows = [
        (1, "a", 1, "v1", "ad", False), (1, "a", 2, "v2", None, True), (1, "a", 3, "v3", "ad", True),
        (1, "a", 4, "v4", "mail", False), (1, "b", 1, "v6", "ad", True), (1, "b", 1, "v5", "ad", False),
        (2, "a", 1, "v7", "mail", False),
    ]
    df = spark.createDataFrame(rows, "counterID long, clientID string, dateTime int, visitID string, source string, converts boolean")
    assert found(source_paths(df)) == {(1, "ad > (none)", 1, 1), (1, "ad", 1, 1), (1, "ad > ad", 1, 1)}


def test_pairs_count_orders_once(spark):
    rows = [(1, "o1", "x"), (1, "o1", "y"), (1, "o1", "y"), (1, "o2", "x"), (None, "o1", "x"), (None, "o1", "z"), (2, "o1", "y")]
    got = found(product_pairs(spark.createDataFrame(rows, "counterID long, order_id string, product string")))
    assert got == {(1, "x", "y", 1, 2, 1), (None, "x", "z", 1, 1, 1)}


def test_volume_counts_the_longest_copy_of_a_line(spark):
    lines = spark.createDataFrame(
        [(1, "hits", 7, 0, 0, "head"), (1, "hits", 7, 0, 1, "é"), (1, "hits", 7, 0, 1, "abc"), (1, "hits", 8, 0, 1, None)],
        "counter_id long, source string, request_id long, part_number int, line_no int, line string")
    polls = spark.createDataFrame(
        [(7, "created", dt.datetime(2024, 3, 1)), (7, "processed", dt.datetime(2024, 3, 3)), (7, "processed", dt.datetime(2024, 3, 2))],
        "request_id long, status string, polled_at timestamp")
    assert found(delivered_volume(lines, polls)) == {(1, "hits", day(1), 1, 1, 9), (1, "hits", None, 1, 1, 1)}


def test_compare_days_by_sets_of_values(spark):
    schema = "k string, date date, text string, items array<string>"
    before = [("same", day(0), None, ["a"]), ("gone", day(0), "x", None), ("new value", day(0), None, ["a"]),
              ("undated", None, "x", None), ("same", day(0), None, ["a"])]
    after = [("same", day(0), None, ["a"]), ("new value", day(0), "x", ["a"]), ("new value", day(0), None, ["a"]),
             ("added", day(0), "x", None), ("other day", day(1), "x", None)]
    got = found(compare_days(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), "k"))
    assert got == {(day(0), "text", 1, 1, 1), (day(0), "items", 1, 1, 0)}
