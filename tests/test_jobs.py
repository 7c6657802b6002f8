"""Loads, streaming and sinks on the small tables: idempotence and exactly-once behaviour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weblogs.catalog import HITS
from weblogs.plans import loads
from weblogs.plans.common import Inputs
from weblogs.sinks.orc import append_days, read_days, replace_days
from weblogs.streaming import staging


def bag(df):
    return sorted(map(str, df.collect()))


def test_ingest_rerun_changes_nothing(spark, small_dir, tmp_path):
    inputs = Inputs(spark, small_dir)
    table = str(tmp_path / "hits")
    first = bag(loads.ingest(spark, inputs, "hits", table, "2024-03-04", "2024-03-24"))
    second = bag(loads.ingest(spark, inputs, "hits", table, "2024-03-04", "2024-03-24"))
    assert first == second and first


def test_ingest_stops_on_header_mismatch(spark, small_dir, tmp_path):
    class Swapped(Inputs):
        def lines(self, log):
            df = super().lines(log)
            # A made-up broken header: the first two names swapped in every part.
            swapped = F.regexp_replace("line", r"^(ym:pv:watchID)\t(ym:pv:date)", "$2\t$1")
            return df.withColumn("line", F.when(F.col("line_no") == 0, swapped).otherwise(F.col("line")))

    with pytest.raises(loads.HeaderMismatch):
        loads.ingest(spark, Swapped(spark, small_dir), "hits", str(tmp_path / "t"), "2024-03-04", "2024-03-24")


def test_replace_days_touches_only_present_days(spark, tmp_path):
    schema = "k string, date date"
    path = str(tmp_path / "t")
    d1, d2 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    append_days(spark.createDataFrame([("a", d1), ("b", d2)], schema), path)
    append_days(spark.createDataFrame([("c", d2)], schema), path)
    assert read_days(spark, path, spark.createDataFrame([], schema).schema).count() == 3
    replace_days(spark.createDataFrame([("z", d2)], schema), path)
    got = sorted((r.k, r.date) for r in read_days(spark, path, spark.createDataFrame([], schema).schema).collect())
    assert got == [("a", d1), ("z", d2)]


def test_incremental_staging_is_exactly_once(spark, small_dir, tmp_path):
    lines = staging.read_line_stream(spark, small_dir, "hits")
    requests = Inputs(spark, small_dir).requests
    group = HITS.group(1)
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    first = bag(staging.stage_incremental(spark, lines, requests, group, table, ck))
    again = bag(staging.stage_incremental(spark, staging.read_line_stream(spark, small_dir, "hits"), requests,
                                          group, table, ck))
    assert first == again
    batch = Inputs(spark, small_dir)
    from weblogs.operators.groups import load_group

    assert first == bag(load_group(batch.lines("hits"), batch.requests, group))


def test_stream_counts_equal_batch_distinct_counts(spark, small_dir, tmp_path):
    got = staging.distinct_hits_per_day(
        spark, staging.read_line_stream(spark, small_dir, "hits"), Inputs(spark, small_dir).requests,
        str(tmp_path / "r"), str(tmp_path / "ck"),
    )
    from weblogs.operators.groups import load_group

    batch = Inputs(spark, small_dir)
    rows = load_group(batch.lines("hits"), batch.requests, HITS.group(1))
    expected = rows.where("counterID IS NOT NULL AND date IS NOT NULL").groupBy("counterID", "date").agg(
        F.count_distinct("watchID").alias("hits")
    )
    assert bag(got) == bag(expected.select("counterID", "date", "hits"))


def test_reload_returns_only_its_own_days(spark, small_dir, tmp_path):
    """Days of the range that hold rows of earlier loads, but none of this one, are neither returned nor touched."""
    from weblogs.plans.common import Inputs
    from weblogs.plans.loads import ingest

    inputs, table = Inputs(spark, small_dir), str(tmp_path / "hits")
    everything = ingest(spark, inputs, "hits", table, None, None)
    days = sorted(r.date for r in everything.select("date").distinct().collect())
    assert ingest(spark, inputs, "hits", table, days[-1] + (days[-1] - days[0]), None).count() == 0
    again = ingest(spark, inputs, "hits", table, days[0], days[0])
    assert {r.date for r in again.select("date").distinct().collect()} == {days[0]}
    assert spark.read.orc(table).count() == everything.count()


def test_models_rank_held_out_visits(spark, data_dir):
    from weblogs.plans import models

    rows = [r for r in models.bounce_model(spark, data_dir).collect() if r.held_out]
    good, bad = ([r.score for r in rows if r.label == label] for label in (1, 0))
    auc = sum((a > b) + 0.5 * (a == b) for a in good for b in bad) / (len(good) * len(bad))
    assert auc > 0.7
