"""Stored daily tables change all at once, or not at all."""

import datetime as dt

import pytest

from weblogs.sinks import versions
from weblogs.sinks.orc import append_days, clear_replaced, read_days, replace_days

SCHEMA = "k string, date date"
DAYS = [dt.date(2024, 3, n) for n in range(1, 5)]


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    append_days(spark.createDataFrame([("a", DAYS[0]), ("b", DAYS[1]), ("c", DAYS[2])], SCHEMA), path)
    return path


def rows(spark, path):
    return sorted((r.k, r.date) for r in read_days(spark, path, spark.createDataFrame([], SCHEMA).schema).collect())


def test_a_stopped_run_leaves_the_old_table(spark, table, monkeypatch):
    before = rows(spark, table)
    new = spark.createDataFrame([("x", DAYS[0]), ("y", DAYS[1])], SCHEMA)

    def stop(*_):
        raise KeyboardInterrupt

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(versions, "commit", stop)
            replace_days(new, table, at_once=True, emptied=[DAYS[2]])
        assert rows(spark, table) == before
        replace_days(new, table, at_once=True, emptied=[DAYS[2]])
        assert rows(spark, table) == (before := [("x", DAYS[0]), ("y", DAYS[1])])


def test_a_run_fails_if_another_changed_the_table_meanwhile(spark, table, monkeypatch):
    seen = versions.current(spark, table)
    replace_days(spark.createDataFrame([("x", DAYS[0])], SCHEMA), table, at_once=True)
    monkeypatch.setattr(versions, "current", lambda *_: seen)
    with pytest.raises(versions.ChangedMeanwhile):
        replace_days(spark.createDataFrame([("y", DAYS[1])], SCHEMA), table, at_once=True)
    monkeypatch.undo()
    assert rows(spark, table) == [("b", DAYS[1]), ("c", DAYS[2]), ("x", DAYS[0])]


def test_append_after_a_replacement_and_clearing(spark, table, tmp_path):
    replace_days(spark.createDataFrame([("x", DAYS[0])], SCHEMA), table, at_once=True)
    replace_days(spark.createDataFrame([("z", DAYS[0])], SCHEMA), table)
    append_days(spark.createDataFrame([("y", DAYS[0]), ("n", DAYS[3])], SCHEMA), table)
    expected = [("b", DAYS[1]), ("c", DAYS[2]), ("n", DAYS[3]), ("y", DAYS[0]), ("z", DAYS[0])]
    assert rows(spark, table) == expected
    stored = lambda: {r.k for p in (tmp_path / "table").glob("**/date=*") for r in spark.read.schema("k string").orc(str(p)).collect()}
    assert {"a", "x"} < stored()
    clear_replaced(spark, table, spark.createDataFrame([], SCHEMA).schema)
    assert rows(spark, table) == expected and stored() == {k for k, _ in expected}


def test_days_are_pruned_in_a_changed_table(spark, table):
    replace_days(spark.createDataFrame([("x", DAYS[0]), ("y", DAYS[3])], SCHEMA), table, at_once=True)
    found = read_days(spark, table, spark.createDataFrame([], SCHEMA).schema).where(f"date = '{DAYS[3]}'")
    assert [r.k for r in found.collect()] == ["y"]
    assert "PartitionFilters: [isnotnull(date" in found._jdf.queryExecution().executedPlan().toString()
