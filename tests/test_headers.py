"""Checking the headers of delivered parts (all values made up for the test)."""

import re

from weblogs.operators.requests import header_mismatches


def test_only_header_lines_meet_the_field_lists(spark):
    lines = [(1, 1, 0, "a\tb"), (1, 1, 1, "x\ty"), (1, 2, 0, "﻿a\tb"), (1, 3, 0, "a\tc"), (1, 3, 0, "a\tb"), (1, 4, 1, "x"), (2, 1, 0, "a")]
    lines = spark.createDataFrame(lines, "request_id long, part_number int, line_no int, line string").selectExpr("'hits' AS source", "*")
    found = header_mismatches(lines, spark.createDataFrame([(1, "a,b")], "request_id long, fields string"))
    assert sorted((r.request_id, r.part_number, r.reason) for r in found.collect()) == [
        (1, 3, "mismatch"), (1, 4, "no_header"), (2, 1, "unknown_request")]
    assert re.search(r"Filter .*\(line_no#\d+ = 0\)", found._jdf.queryExecution().optimizedPlan().toString())
