"""Reassembly semantics on small hand-made deliveries (all values made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weblogs.catalog import HITS, LOGS
from weblogs.operators import assemble
from weblogs.operators.assemble import assemble_anchored, assemble_merged, stage_lines
from weblogs.plans.common import Inputs
from weblogs.session import materialize

DAY = "2024-03-10"
# Which payload column carries the test value in each group.
VALUE_COLUMN = {1: "title", 2: "referer", 3: "params"}


def line(group_no, key, value, date=DAY):
    g = HITS.group(group_no)
    fields = [key, date] + [""] * len(g.payload)
    if value is not None:
        fields[g.names.index(VALUE_COLUMN[group_no])] = value
    return "\t".join(fields)


def deliver(spark, rows):
    """rows: (group_no, key, value[, date]); one request per group."""
    lines, requests = [], []
    for g in HITS.groups:
        requests.append((100 + g.number, 1, "hits", dt.date(2024, 3, 4), dt.date(2024, 3, 10), g.request_fields,
                         "processed", dt.datetime(2024, 3, 11)))
    for i, r in enumerate(rows):
        lines.append((1, 100 + r[0], 0, i + 1, line(*r)))
    lines_df = spark.createDataFrame(lines, "counter_id long, request_id long, part_number int, line_no int, line string")
    req_df = spark.createDataFrame(
        requests,
        "request_id long, counter_id long, source string, date1 date, date2 date, fields string, "
        "status string, polled_at timestamp",
    )
    return stage_lines(lines_df, req_df, HITS)


FIXTURE = [
    (1, "1", "a1"), (1, "2", "a2"), (1, "3", "a3"), (1, "3", "a3"),
    (2, "1", "b1"), (2, "3", "b3"), (2, "3", "bx"), (2, "8", "bo"), (2, "9", "bo"),
    (3, "1", "c1"), (3, "9", "c9"),
]
BOTH = {("1", "a1", "b1", "c1"), ("2", "a2", None, None), ("3", "a3", "b3", None), ("3", "a3", "bx", None)}


def rows(df):
    picked = df.select("watchID", "title", "referer", "params").collect()
    return sorted(((r.watchID, r.title, r.referer, r.params) for r in picked), key=str)


def test_anchored_keeps_orphans_apart(spark):
    got = rows(assemble_anchored(deliver(spark, FIXTURE), HITS))
    assert sorted(got, key=str) == sorted(BOTH | {(None, None, "bo", None), (None, None, None, "c9")}, key=str)
    assert len(got) == 6


def test_merged_keeps_orphan_keys(spark):
    got = rows(assemble_merged(deliver(spark, FIXTURE), HITS))
    assert sorted(got, key=str) == sorted(BOTH | {("8", None, "bo", None), ("9", None, "bo", "c9")}, key=str)


def test_merged_date_is_first_non_null_in_group_order(spark):
    staged = deliver(spark, [(1, "5", "a", "bad-date"), (2, "5", "b", "2024-03-09"), (3, "5", "c", "2024-03-08")])
    out = assemble_merged(staged, HITS).select("watchID", "date").collect()
    assert [(r.watchID, r.date) for r in out] == [("5", dt.date(2024, 3, 9))]


def test_wide_order_and_width(spark):
    out = assemble_anchored(deliver(spark, FIXTURE), HITS)
    assert out.columns == list(HITS.wide_order)
    assert len(out.columns) == 83


def test_empty_key_lines_never_become_rows(spark):
    staged = deliver(spark, [(1, "", "ghost"), (1, "7", "real")])
    assert [r.watchID for r in assemble_merged(staged, HITS).collect()] == ["7"]


def test_one_scan_and_one_exchange_for_all_groups(spark):
    out = assemble_merged(deliver(spark, FIXTURE), HITS)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning(watchID") == plan.count("Exchange") == 1


def test_lines_are_collected_only_after_the_exchange(spark):
    plan = assemble_merged(deliver(spark, FIXTURE), HITS)._jdf.queryExecution().executedPlan().toString()
    # A plan lists its last step first.
    assert 0 < plan.rindex("partial_collect_set") < plan.index("Exchange hashpartitioning(watchID")


def test_a_few_columns_keep_every_key(spark):
    out = assemble_merged(deliver(spark, FIXTURE), HITS, ["title"])
    assert {(r.watchID, r.title) for r in out.collect()} == {
        ("1", "a1"), ("2", "a2"), ("3", "a3"), ("8", None), ("9", None)
    }


@pytest.mark.parametrize("many", [0, 2])
def test_keys_of_many_lines_give_the_same_rows(spark, monkeypatch, many):
    staged = deliver(spark, FIXTURE)
    merged, anchored = rows(assemble_merged(staged, HITS)), rows(assemble_anchored(staged, HITS))
    monkeypatch.setattr(assemble, "MANY_LINES", many)
    assert rows(assemble_merged(staged, HITS)) == merged
    assert rows(assemble_anchored(staged, HITS)) == anchored


@pytest.mark.parametrize("log", LOGS.values(), ids=LOGS)
def test_joins_and_collected_versions_agree_on_delivered_lines(spark, small_dir, monkeypatch, log):
    inputs = Inputs(spark, small_dir)
    staged = assemble.stage_lines(inputs.lines(log.name), inputs.requests, log)
    for mode in (assemble_merged, assemble_anchored):
        monkeypatch.setattr(assemble, "MANY_LINES", 10_000)
        collected = materialize(mode(staged, log), "collected")
        monkeypatch.setattr(assemble, "MANY_LINES", 0)
        joined = materialize(mode(staged, log), "joined")
        assert collected.count() == joined.count() > 0
        assert collected.exceptAll(joined).isEmpty()


def test_rows_are_dealt_out_as_texts_and_equal_values_give_one_row(spark):
    # Dates of later groups, and texts that stand for the same value, make no rows of their own.
    staged = deliver(spark, [(1, "1", "a"), (2, "1", "b"), (2, "1", "b", "2024-03-09"), (2, "1", "b", "no date")])
    number = HITS.group(1).names.index("pageViewID")
    texts = spark.createDataFrame([("\t".join(["2", DAY, *[""] * (number - 2), text]),) for text in ("7", " 7", "07", "x", "y")], "line string")
    staged = staged.unionByName(texts.selectExpr("'2' AS watchID", "1 AS group_no", "line"))
    seen = []
    out = assemble_merged(staged, HITS, arrange=lambda rows: seen.append(rows.dtypes) or rows)
    assert seen == [[("watchID", "string"), ("date", "date"), *[(f"__{n}", "string") for n in HITS.numbers]]]
    assert sorted(((r.watchID, r.pageViewID) for r in out.collect()), key=str) == [("1", None), ("2", 7), ("2", None)]


def test_short_and_long_lines_are_one_version(spark):
    """Missing last fields are empty ones, and fields beyond the last are ignored."""
    full = line(1, "k", "a")
    lines = [full, full.rstrip("\t"), full + "\textra", "only", "dated\t" + DAY]
    staged = spark.createDataFrame([(x.split("\t")[0], 1, x) for x in lines], "watchID string, group_no int, line string")
    for columns in (None, ["title"]):
        rows = assemble_merged(staged, HITS, columns).select("watchID", F.col("date").cast("string"), "title").collect()
        assert sorted(map(tuple, rows)) == [("dated", DAY, None), ("k", DAY, "a"), ("only", None, None)]
    assert assemble_anchored(staged, HITS).count() == 3


def test_wide_rows_are_not_typed_in_one_long_method(spark):
    """Steps that Spark fuses have a star in its plan; the JVM would only interpret so long a method."""
    rows = assemble_merged(deliver(spark, [(1, "k", "a")]), HITS)
    assert len(rows.collect()) == 1
    plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    typing = [step for step in plan.splitlines() if "Project [" in step and "transform(" in step and "more fields]" in step]
    assert typing and not any("*(" in step.split("Project [")[0] for step in typing)
