"""Shop actions and orders on small hand-made rows (all values made up for the test)."""

import datetime as dt
from decimal import Decimal

from weblogs.plans.orders import compare_orders, load_items

DAY = dt.date(2024, 3, 1)
HITS = "watchID string, date date, counterID long, ecommerce string"


def test_items_of_all_forms_of_text(spark, tmp_path):
    texts = {
        "list": '[{"purchase":{"actionField":{"id":"o,1","revenue":"10.005"},"products":'
                '[{"id":7,"name":"a \\"b\\"","price":1.5,"quantity":"2"},{"id":"x","price":"free","quantity":2.5}]}}]',
        "object": '{"detail":{"products":[]},"currency":"EUR","add":{"actionField":null,"products":{"id":1}}}',
        "none": "[]", "number": "5", "broken": '{"a":', "mixed": '[{"add":{}},1]', "text": '"add"',
    }
    rows = [(name, DAY, 1, text) for name, text in texts.items()]
    rows += [("list", dt.date(2024, 2, 29), None, texts["list"]), ("empty", DAY, 1, None)]
    table, rest = str(tmp_path / "items"), str(tmp_path / "rest")
    got = {tuple(r) for r in load_items(spark.createDataFrame(rows, HITS), table, rest).collect()}
    first, order = dt.date(2024, 2, 29), ("purchase", "o,1", Decimal("10.01"))
    assert got == {
        ("list", first, 1, *order, 1, "7", 'a "b"', Decimal("1.50"), 2),
        ("list", first, 1, *order, 2, "x", None, None, None),
        ("object", DAY, 1, "detail", *[None] * 7), ("object", DAY, 1, "add", *[None] * 7),
    }
    assert {r.watchID for r in spark.read.parquet(rest).collect()} == {"number", "broken", "mixed", "text"}


def test_orders_of_both_logs(spark):
    items = [(1, "purchase", "a", "5"), (1, "purchase", "a", "7"), (1, "purchase", "b", None), (None, "purchase", "c", "1"),
             (1, "add", "d", "1"), (1, "purchase", "", "1"), (1, "purchase", "e", "2")]
    bought = [(1, "a", "7"), (1, "a", "7"), (1, "b", "0"), (None, "c", "2"), (2, "e", "2")]
    columns = "decimal(18,2)"
    items = spark.createDataFrame(items, "counterID long, action string, order_id string, revenue string")
    bought = spark.createDataFrame(bought, "counterID long, purchase_id string, revenue string")
    got = compare_orders(*(df.withColumn("revenue", df.revenue.cast(columns)) for df in (items, bought)))
    assert {(r.counterID, r.order_id, r.status) for r in got.collect()} == {
        (1, "a", "match"), (1, "b", "match"), (None, "c", "differs"), (1, "e", "hits_only"), (2, "e", "visits_only")}
