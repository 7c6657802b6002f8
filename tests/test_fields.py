"""Field conversions: integers, dates, timestamps and both list rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weblogs.functions import fields as FX


def one(spark, expr, text):
    return spark.createDataFrame([(text,)], "x string").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "text, expected",
    [("7", 7), (" 7 ", 7), ("-180", -180), ("16:9", None), ("1.5", None), ("18446744073709551615", None),
     ("9223372036854775807", 9223372036854775807), (None, None), ("+3", None), ("", None)],
)
def test_to_long(spark, text, expected):
    assert one(spark, FX.to_long, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2024-03-04", dt.date(2024, 3, 4)), ("2024-02-30", None), ("2024-3-4", None), ("0000-00-00", None),
     ("2024-03-04 10:00:00", None), (None, None)],
)
def test_to_date(spark, text, expected):
    assert one(spark, FX.to_date, text) == expected


def test_to_timestamp_keeps_wall_clock(spark):
    assert one(spark, FX.to_timestamp, "2024-01-01 10:00:00") == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert one(spark, FX.to_timestamp, "0000-00-00 00:00:00") is None
    assert one(spark, FX.to_timestamp, "nope") is None


@pytest.mark.parametrize(
    "text, split, quoted",
    [
        (None, None, None),
        ("[]", [""], []),
        ("[1,2]", ["1", "2"], ["1", "2"]),
        ("['']", ["''"], [""]),
        ("['a,b','c[1]']", ["'a", "b'", "'c1'"], ["a,b", "c[1]"]),
        ("[18446744073709551615]", ["18446744073709551615"], ["18446744073709551615"]),
        ("[1,", ["1", ""], None),
        ("[1.10]", ["1.10"], ["1.10"]),
        (r"['it\'s','back\\slash']", ["'it\\'s'", "'back\\\\slash'"], ["it's", "back\\slash"]),
        ("['open]", ["'open"], None),
        ("plain", ["plain"], None),
        ("['тип','размер']", ["'тип'", "'размер'"], ["тип", "размер"]),
    ],
)
def test_list_rules(spark, text, split, quoted):
    assert one(spark, FX.split_list, text) == split
    assert one(spark, FX.quoted_list, text) == quoted


@pytest.mark.parametrize(
    "url, host, path",
    [
        ("https://www.Example.com/a/b?x=1#f", "example.com", "/a/b"),
        ("http://shop.example.org", "shop.example.org", "/"),
        ("https://example.com?q=1", "example.com", "/"),
        ("no-scheme", None, "no-scheme"),
        (None, None, None),
    ],
)
def test_url_parts(spark, url, host, path):
    assert one(spark, FX.url_host, url) == host
    assert one(spark, FX.url_path, url) == path


def test_strip_namespace_only_leading(spark):
    assert one(spark, FX.strip_namespace, "ym:pv:watchID") == "watchID"
    assert one(spark, FX.strip_namespace, "ym:s:visitID") == "visitID"
    assert one(spark, FX.strip_namespace, "x ym:pv:y") == "x ym:pv:y"
    assert one(spark, FX.strip_bom, "﻿ym:pv:watchID") == "ym:pv:watchID"
