"""Loading from part files and status documents (all rows made up for the test)."""

import json

import pytest
from pyspark.sql.functions import spark_partition_id

from weblogs.catalog import HITS
from weblogs.plans.common import PartFiles
from weblogs.plans.folders import ingest_folders
from weblogs.plans.loads import HeaderMismatch, ingest
from weblogs.sources.parts import read_parts, tsv_to_parquet


def test_load_skips_requests_with_short_parts(spark, tmp_path):
    group, statuses = HITS.group(1), []
    header = "\ufeff" + group.request_fields.replace(",", "\t")
    for request, missing in ((7, 0), (8, 1)):
        text = "\n".join([header, f"{request}\t2024-03-04\r\textra", f"{request}0\t2024-03-05"]) + "\n"
        folder = tmp_path / "parts" / str(request)
        folder.mkdir(parents=True)
        (folder / f"{request}_0.txt").write_bytes(text.encode()[: -missing or None])
        statuses.append({"log_request": {
            "request_id": request, "counter_id": 1, "source": "hits", "date1": "2024-03-04", "date2": "2024-03-05",
            "fields": group.request_fields, "status": "processed", "polled_at": "2024-03-06T00:00:00Z",
            "parts": [{"part_number": 0, "size": len(text.encode())}],
        }})
    (tmp_path / "statuses").mkdir()
    (tmp_path / "statuses" / "polls.json").write_text("\n".join(map(json.dumps, statuses)))
    inputs = PartFiles(spark, str(tmp_path / "parts"), str(tmp_path / "statuses"))
    skipped = str(tmp_path / "skipped")
    rows = ingest(spark, inputs, "hits", str(tmp_path / "hits"), None, None, skipped).collect()
    # A date followed by a carriage return is no date, so its row has no day to go to.
    assert [(r.watchID, str(r.date)) for r in rows] == [("70", "2024-03-05")]
    assert [r.request_id for r in spark.read.parquet(skipped).collect()] == [8]


def test_conversion_compares_the_headers_of_all_files(spark, tmp_path):
    folder = tmp_path / "parts"
    folder.mkdir()
    (folder / "1.txt").write_text("ym:pv:watchID\tym:pv:title\n1\ta\n", encoding="utf-8-sig")
    (folder / "2.txt").write_text("ym:pv:watchID\tym:pv:title\n2\t\"b\n")
    rows = tsv_to_parquet(spark, str(folder), str(tmp_path / "right"))
    assert sorted(map(tuple, rows.select("watchID", "title").collect())) == [(1, "a"), (2, "\"b")]
    (folder / "3.txt").write_text("ym:pv:title\tym:pv:watchID\nc\t3\n")
    with pytest.raises(Exception, match="header"):
        tsv_to_parquet(spark, str(folder), str(tmp_path / "wrong"))


def test_lines_of_one_file_are_numbered_by_several_tasks(spark, tmp_path):
    texts = {part: [f"{part} line {i} {'x' * (i % 40)}" for i in range(300)] for part in (0, 1)}
    (tmp_path / "7").mkdir()
    for part, lines in texts.items():
        (tmp_path / "7" / f"7_{part}.txt").write_text("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_parts(spark, str(tmp_path), headers=True)
        got = rows.select("part_number", "line_no", "line", spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {(r.part_number, r.line_no): r.line for r in got} == {
        (part, i): line for part, lines in texts.items() for i, line in enumerate(lines)}
    assert len(got) == 600 and len({r.task for r in got}) > 2


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    for request in (7, 8):
        (tmp_path / str(request)).mkdir()
        (tmp_path / str(request) / f"{request}_0.txt").write_text(f"header\n{request}\n")
    rows = read_parts(spark, str(tmp_path))
    assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.line for r in rows.collect()) == ["7", "8"]
    (tmp_path / "9_0.txt").write_text("header\nin no request's folder\n")
    (tmp_path / "7" / "older").mkdir()
    (tmp_path / "7" / "older" / "7_1.txt").write_text("header\nbelow a request's folder\n")
    assert sorted(r.line for r in read_parts(spark, str(tmp_path)).collect()) == ["7", "8"]
    (tmp_path / "9_0.txt").rename(tmp_path / "8" / "8_1.txt")
    assert sorted(r.line for r in read_parts(spark, str(tmp_path)).collect()) == ["7", "8", "in no request's folder"]


def test_folders_load_by_their_manifest(spark, tmp_path):
    group = HITS.group(1)
    header = "\ufeff" + group.request_fields.replace(",", "\t")

    def folder(request, listed, texts):
        (tmp_path / "in" / str(request)).mkdir(parents=True)
        (tmp_path / "in" / str(request) / "manifest.txt").write_bytes("".join(f"{n}|{size}\r\n" for n, size in listed).encode())
        for n, text in texts.items():
            (tmp_path / "in" / str(request) / f"{request}_{n}.txt").write_bytes(text.encode())

    text = f"{header}\n7\t2024-03-04\n"
    size = len(text.encode())
    folder(1, [(0, f" {size} "), (1, size)], {0: text, 1: text.replace("\n7", "\n8")})
    folder(2, [(0, size + 1)], {0: text.replace("\n7", "\n9")})
    folder(3, [(0, size)], {})
    folder(4, [(0, "many")], {0: text.replace("\n7", "\n6")})
    load = lambda: ingest_folders(spark, str(tmp_path / "in"), "hits", str(tmp_path / "hits"), str(tmp_path / "skipped"))
    assert {r.watchID for r in load().collect()} == {"7", "8"}
    assert {(r.request_id, r.bad_parts) for r in spark.read.parquet(str(tmp_path / "skipped")).collect()} == {(2, 1), (3, 1), (4, 1)}
    folder(5, [], {0: "ym:pv:other\n1\n"})
    with pytest.raises(HeaderMismatch, match="5_0"):
        load()
