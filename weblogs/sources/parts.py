"""Delivered part files: reading folders of parts and fetching them from the service.

A part is a UTF-8 tab-separated text file that starts with a header line and
is named ``<request_id>_<part_number>.txt``; the parts of one export request
sit in one folder.  A text manifest beside them may list the parts' sizes.
"""

from __future__ import annotations

import os
import re
import sys
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_NAME = r"(?:^|/)(\d+)_(\d+)\.txt$"
PART_FILES = "[0-9]*_[0-9]*.txt"
#: Lists the parts of a request's folder, one line ``part_number|size`` each.
MANIFEST = "manifest.txt"

# The download function runs in Python workers; shipping this module by value
# means executors need nothing installed beyond PySpark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EmptyExport(RuntimeError):
    """An export request folder holds no part file."""


def _part_folders(spark: SparkSession, folder: str, partless: bool = False) -> list[str]:
    """Where Spark finds the parts under ``folder``, looked up through Hadoop so any file system works.

    That is one pattern for all request folders, whose files Spark then lists in
    parallel.  A folder without parts is an error, unless there may be ``partless`` ones.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Parts beside the request folders belong to none, so the pattern must not find them.
    alone = not fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, PART_FILES))
    out = []
    for status in fs.listStatus(path):
        if status.isDirectory():
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                if any(re.search(PART_NAME, s.getPath().getName()) for s in fs.listStatus(status.getPath())):
                    out.append(status.getPath().toString())
                    if alone and partless:
                        break
                elif not partless:
                    raise EmptyExport(f"export folder {status.getPath()} holds no part file")
    if not out:
        raise EmptyExport(f"no part files under {folder}")
    return [f"{folder.rstrip('/')}/[!_.]*"] if alone else out


def read_parts(spark: SparkSession, folder: str, headers: bool = False, partless: bool = False) -> DataFrame:
    """All data lines of every part file under ``folder``, one folder per request.

    Returns ``request_id, part_number, line_no, line`` with ``line_no`` the
    position of the line in its file; the first line of every file is its
    header, returned as line 0 only with ``headers``.  Lines end at newlines alone,
    so a carriage return stays in its field.  Duplicates across parts stay.  A
    request folder without parts is an error unless there may be ``partless`` ones.

    Large files are read in several splits.  Lines are numbered within their
    split and moved on by the lines of the splits before it, so no task needs a
    whole file.
    """
    raw = spark.read.text(_part_folders(spark, folder, partless), lineSep="\n", pathGlobFilter=PART_FILES).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
    )
    splits = raw.groupBy("file", "block").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file", "block", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    # One row per split goes to the lines, which stay where they are.
    numbered = raw.join(F.broadcast(splits), ["file", "block"]).select(
        F.regexp_extract("file", PART_NAME, 1).cast("long").alias("request_id"),
        F.regexp_extract("file", PART_NAME, 2).cast("int").alias("part_number"),
        (F.col("seq") + F.col("shift")).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )
    return numbered if headers else numbered.where(F.col("line_no") > 0)


def read_manifests(spark: SparkSession, folder: str, name: str = MANIFEST) -> DataFrame:
    """``request_id, part_number, size`` from the text manifests in the request folders.

    Only letters and digits of a size count, so stray spaces and carriage returns
    don't matter.  What is no number then gives a NULL size, which no part can meet.
    """
    lines = spark.read.option("pathGlobFilter", name).option("recursiveFileLookup", True).text(folder).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/(\d+)/[^/]*$", 1).cast("long").alias("request_id"),
        F.split("value", r"\|").alias("fields"))
    digits = lambda at: F.regexp_replace(F.get("fields", F.lit(at)), "[^a-zA-Z0-9]", "")
    return lines.where("size(fields) > 1").select(
        "request_id", digits(0).try_cast("int").alias("part_number"), digits(1).try_cast("long").alias("size")).distinct()


def part_bytes(spark: SparkSession, folder: str, partless: bool = False) -> DataFrame:
    """``request_id, part_number, delivered_bytes`` from the sizes of the part files; no content is read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", PART_FILES).load(_part_folders(spark, folder, partless))
    return files.select(
        F.regexp_extract("path", PART_NAME, 1).cast("long").alias("request_id"),
        F.regexp_extract("path", PART_NAME, 2).cast("int").alias("part_number"),
        F.col("length").alias("delivered_bytes"),
    )


STATUS_DOCUMENT = """log_request struct<request_id: bigint, counter_id: bigint, source: string, date1: date, date2: date,
fields: string, status: string, polled_at: timestamp, parts: array<struct<part_number: int, size: bigint>>>"""


def read_statuses(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The polls and the part manifest from the service's status documents, one JSON document per line."""
    polls = spark.read.schema(STATUS_DOCUMENT).json(folder).select("log_request.*")
    return polls.drop("parts"), polls.select("request_id", F.inline("parts")).distinct()


def part_url(base_url: str, counter_id: int, request_id: int, part_number: int) -> str:
    """Download address of one part of an export request."""
    return f"{base_url.rstrip('/')}/counter/{counter_id}/logrequest/{request_id}/part/{part_number}/download"


FETCHED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("part_number", T.IntegerType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


#: A download fails if the service sends nothing for this long; Spark then tries the task again.
SILENCE_SECONDS = 120


class FetchError(RuntimeError):
    """A part could not be downloaded in full."""


def _fetcher(base_url: str, token_variable: str | None, batch_rows: int):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token = os.environ.get(token_variable) if token_variable else None
        for parts in batches:
            for part in parts.itertuples(index=False):
                url = part_url(base_url, part.counter_id, part.request_id, part.part_number)
                req = urllib.request.Request(url)
                if token:
                    req.add_header("Authorization", f"OAuth {token}")
                got = 0
                rows: list[tuple] = []
                with urllib.request.urlopen(req, timeout=SILENCE_SECONDS) as reply:
                    status = getattr(reply, "status", None)
                    if status not in (None, 200):
                        raise FetchError(f"request {part.request_id} part {part.part_number}: reply {status}")
                    for line_no, raw in enumerate(reply):
                        got += len(raw)
                        text = raw.decode("utf-8")
                        rows.append((part.request_id, part.part_number, line_no, text.rstrip("\n")))
                        if len(rows) >= batch_rows:
                            yield pd.DataFrame(rows, columns=FETCHED.fieldNames())
                            rows = []
                if got < part.size:
                    raise FetchError(
                        f"request {part.request_id} part {part.part_number}: {got} of {part.size} bytes"
                    )
                if rows:
                    yield pd.DataFrame(rows, columns=FETCHED.fieldNames())

    return fetch


def fetch_parts(
    manifest: DataFrame, base_url: str, token_variable: str | None = None, batch_rows: int = 10_000
) -> DataFrame:
    """Download every part listed in ``manifest`` in parallel, one part per task slot.

    ``manifest`` needs ``counter_id, request_id, part_number, size``.  A reply
    other than 200, or a body shorter than the declared size, fails the job.
    The token, if any, is read from the executors' environment variable
    ``token_variable`` so it never appears in plans or logs.  Lines stream
    out in batches, so no part is held in memory whole.
    """
    parts = manifest.select("counter_id", "request_id", "part_number", "size")
    parts = parts.repartition(parts.sparkSession.sparkContext.defaultParallelism, "request_id", "part_number")
    return parts.mapInPandas(_fetcher(base_url, token_variable, batch_rows), FETCHED)


def tsv_to_parquet(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Convert a folder of delivered TSV parts to Parquet with types inferred from the text.

    Quote marks are ordinary characters; the header of every file is
    skipped; field names lose their log prefix and any byte order mark.
    Types are inferred once for the whole folder.  A file whose header names other
    fields, or the same in another order, fails the job.
    """
    options = {"sep": "\t", "header": True, "quote": "\u0000", "pathGlobFilter": "*.txt", "recursiveFileLookup": True}
    inferred = spark.read.csv(src, inferSchema=True, **options).schema
    df = spark.read.csv(src, schema=inferred, enforceSchema=False, **options)
    names = [c.lstrip("\ufeff") for c in df.columns]
    names = [n.split(":", 2)[-1] if n.startswith("ym:") else n for n in names]
    df.toDF(*names).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write UTF-8 tab-separated parts, each with a header line.

    Lists are written in brackets and timestamps as ``YYYY-MM-DD HH:MM:SS``;
    values are written as they are, without quoting or trimming.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            c = F.concat(F.lit("["), F.array_join(c, ","), F.lit("]"))
        elif isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        cols.append(c.cast("string").alias(f.name))
    (
        df.select(*cols).write.mode("overwrite")
        .option("sep", "\t").option("header", True).option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "").option("emptyValue", "")
        .csv(path)
    )
