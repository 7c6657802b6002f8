"""Erasing clients and keeping the latest version of every visit."""

import datetime as dt

from pyspark.sql import functions as F

from weblogs.catalog import HITS, VISITS
from weblogs.plans.common import Inputs
from weblogs.plans.upkeep import erase, upsert_latest
from weblogs.sinks.orc import append_days, read_days

DAYS = [dt.date(2024, 3, n) for n in range(1, 5)]


def store(spark, log, rows, schema, path):
    """A daily table of made-up rows that fill only the columns of ``schema``."""
    df = spark.createDataFrame(rows, schema)
    missing = [f for f in log.wide_schema() if f.name not in df.columns]
    df = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    append_days(df.select(*log.wide_order), path)


def test_erase_follows_visits_to_hits_without_a_client(spark, tmp_path):
    tables = {"hits": str(tmp_path / "hits"), "visits": str(tmp_path / "visits")}
    store(spark, VISITS, [
        ("v1", DAYS[0], "gone", ["h1"]), ("v1", DAYS[1], "other", ["h2"]), ("v2", DAYS[1], "stays", ["h4"]),
        ("v3", DAYS[2], None, None),
    ], "visitID string, date date, clientID string, watchIDs array<string>", tables["visits"])
    store(spark, HITS, [
        ("h1", DAYS[0], None), ("h2", DAYS[1], "other"), ("h3", DAYS[1], "gone"), ("h3", DAYS[2], None),
        ("h4", DAYS[2], "stays"), ("h5", DAYS[3], None),
    ], "watchID string, date date, clientID string", tables["hits"])
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "hits" / f"date={DAYS[3]}").iterdir()}
    clients = spark.createDataFrame([("gone",), ("gone",), (None,), ("unknown",)], "clientID string")

    report = {tuple(r) for r in erase(spark, tables, clients).collect()}
    assert report == {
        ("visits", DAYS[0], 1, 1), ("visits", DAYS[1], 2, 1), ("visits", DAYS[2], 1, 0),
        ("hits", DAYS[0], 1, 1), ("hits", DAYS[1], 2, 2), ("hits", DAYS[2], 2, 1), ("hits", DAYS[3], 1, 0),
    }

    def keys(log):
        return sorted(r[0] for r in read_days(spark, tables[log.name], log.wide_schema()).select(log.key).collect())

    assert (keys(VISITS), keys(HITS)) == (["v2", "v3"], ["h4", "h5"])
    assert untouched == {p: p.stat().st_mtime_ns for p in (tmp_path / "hits" / f"date={DAYS[3]}").iterdir()}
    assert erase(spark, tables, clients).where("rows_erased > 0").isEmpty()


class Made(Inputs):
    """Made-up deliveries: per request its number, first poll, and lines of visits group 1 (key, date, client)."""

    def __init__(self, spark, *requests):
        super().__init__(spark, "")
        group = VISITS.group(1)
        place = group.names.index("clientID")
        polls, lines, sizes = [], [], []
        for number, polled, rows in requests:
            for status, hour in (("created", 0), ("processed", 1)):
                polls.append((number, 1, "visits", DAYS[0], DAYS[0], group.request_fields, status, polled + dt.timedelta(hours=hour)))
            text = [group.request_fields.replace(",", "\t")]
            for key, day, client in rows:
                fields = [key, str(day or "")] + [""] * (place - 2) + [client]
                text.append("\t".join(fields))
            lines += [(1, number, 0, i, line) for i, line in enumerate(text)]
            sizes.append((number, 0, sum(len(line) + 1 for line in text)))
        self._requests = spark.createDataFrame(
            polls, "request_id long, counter_id long, source string, date1 date, date2 date, fields string, status string, polled_at timestamp")
        self._lines = spark.createDataFrame(lines, "counter_id long, request_id long, part_number int, line_no int, line string")
        self._manifest = spark.createDataFrame(sizes, "request_id long, part_number int, size long")

    def lines(self, log):
        return self._lines

    requests = property(lambda self: self._requests)
    manifest = property(lambda self: self._manifest)


def test_latest_version_wins_in_any_order_of_runs(spark, tmp_path):
    early, late = dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 6)
    first = (9, early, [("moves", DAYS[0], "a"), ("stays", DAYS[1], "a"), ("undated later", DAYS[1], "a")])
    second = (3, late, [("moves", DAYS[2], "b"), ("moves", DAYS[2], "c"), ("undated later", None, "b")])
    tie = (4, late, [("new", DAYS[3], "d"), ("moves", DAYS[2], "d")])
    expected = {("moves", DAYS[2], "d"), ("stays", DAYS[1], "a"), ("new", DAYS[3], "d")}
    for i, runs in enumerate([[(first, second, tie)], [(first,), (second,), (tie,), (first,)], [(tie,), (second, first)]]):
        table = str(tmp_path / f"table{i}")
        for requests in runs:
            rows = upsert_latest(spark, Made(spark, *requests), VISITS, table, f"{table}-versions", f"{table}-skipped")
        assert sorted(map(tuple, rows.select("visitID", "date", "clientID").collect())) == sorted(expected)
        assert tuple(rows.columns) == VISITS.wide_order
