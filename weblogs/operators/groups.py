"""Typing delivered lines into column-group rows.

A delivered line is tab-separated text whose fields follow the request's
field list.  A line is split on every tab (quote marks are ordinary
characters); missing trailing fields are NULL, extra fields are ignored and an
empty field is NULL.  Each field is then converted to its catalog type.  Lines
without a key never become rows, and header lines (``line_no`` 0) are never
data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblogs.catalog import ATTRIBUTES, ATTRIBUTION_MODELS, LOGS, Group, Log
from weblogs.functions import fields as FX
from weblogs.operators.requests import group_of, latest_requests

FIELDS = "__fields"
#: SQL for the text of a line's date, its second field, without cutting the rest into fields.
LINE_DATE = "substring_index(substr(line, length(substring_index(line, '\t', 1)) + 2), '\t', 1)"


def convert(raw: Column, typ: str, list_mode: str = "split") -> Column:
    """Convert one field's text (NULL when empty) to its catalog type."""
    if typ == "long":
        return FX.to_long(raw)
    if typ == "date":
        return FX.to_date(raw)
    if typ == "timestamp":
        return FX.to_timestamp(raw)
    if typ == "list":
        if list_mode == "split":
            return FX.split_list(raw)
        if list_mode == "quoted":
            return FX.quoted_list(raw)
        if list_mode == "raw":
            return raw
        raise ValueError(f"unknown list mode {list_mode!r}")
    return raw


def field_sql(position: int, fields: str = FIELDS) -> str:
    """SQL for the text at ``position`` (0-based) of the array ``fields``, NULL if empty or absent."""
    return f"nullif(get({fields}, {position}), '')"


def field_text(position: int, fields: str = FIELDS) -> Column:
    """Text of the field at ``position`` (0-based) of the split line, NULL if empty or absent."""
    return F.expr(field_sql(position, fields))


def typed_field(position: int, typ: str, list_mode: str = "split", fields: str = FIELDS) -> Column:
    """One field converted to its type; list fields follow ``list_mode``."""
    if typ == "list" and list_mode != "split":
        return convert(field_text(position, fields), typ, list_mode)
    return F.expr(FX.sql_convert(field_sql(position, fields), typ))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the split line as an array column."""
    return lines.withColumn(FIELDS, F.split(F.col("line"), "\t", -1))


def line_key(line: Column | str = "line") -> Column:
    """The key of a delivered line: its first field, NULL when empty."""
    line = F.col(line) if isinstance(line, str) else line
    return FX.empty_to_null(F.substring_index(line, "\t", 1))


def typed_columns(
    group: Group, names: Iterable[str] | None = None, list_mode: str = "split", list_modes: dict | None = None
) -> list[Column]:
    """Typed columns of a group, in file order, from a frame made by :func:`with_fields`.

    ``names`` limits the columns; ``list_modes`` overrides the list rule per column.
    """
    wanted = None if names is None else set(names)
    cols = []
    for pos, (name, typ) in enumerate(group.columns):
        if wanted is not None and name not in wanted:
            continue
        mode = (list_modes or {}).get(name, list_mode)
        cols.append(typed_field(pos, typ, mode).alias(name))
    return cols


def group_requests(requests: DataFrame, log: Log, numbers: Iterable[int] | None = None) -> DataFrame:
    """``request_id, group_no`` of the requests of a log whose field list is one of its groups.

    ``requests`` is the poll log; a request's latest poll names its field list.
    """
    numbers = list(numbers) if numbers is not None else log.numbers
    return (
        latest_requests(requests).where(F.col("source") == log.name)
        .select("request_id", group_of("source", "fields").alias("group_no"))
        .where(F.col("group_no").isin(numbers))
    )


def group_lines(
    lines: DataFrame, requests: DataFrame, log: Log, numbers: Iterable[int] | None = None
) -> DataFrame:
    """Data lines of a log's group requests, tagged with ``group_no``.

    The request table is tiny next to the lines, so adaptive execution turns
    this join into a broadcast once it has measured the request side.
    """
    req = group_requests(requests, log, numbers)
    return lines.where(F.col("line_no") > 0).join(req, "request_id")


def load_group(
    lines: DataFrame, requests: DataFrame, group: Group, list_mode: str = "split"
) -> DataFrame:
    """Typed rows of one column group, one per data line with a key, in file order.

    Repeated lines and repeated keys stay; every request whose field list is
    the group's is read, whatever its status.
    """
    log = LOGS[group.log]
    data = group_lines(lines, requests, log, [group.number])
    data = data.where(line_key().isNotNull())
    return with_fields(data).select(*typed_columns(group, list_mode=list_mode))


def load_attribution(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """The nine visits attribution groups as one table with a ``model`` column.

    All nine groups deliver the same 27 attributes in the same positions, so a
    single pass types them all; the model comes from the request's group.
    """
    log = LOGS["visits"]
    data = group_lines(lines, requests, log, ATTRIBUTION_MODELS)
    data = with_fields(data.where(line_key().isNotNull()))
    model = F.lit(None).cast("string")
    for number, name in ATTRIBUTION_MODELS.items():
        model = F.when(F.col("group_no") == number, F.lit(name)).otherwise(model)
    cols = [field_text(0).alias("visitID"), typed_field(1, "date").alias("date"), model.alias("model")]
    for pos, (name, typ) in enumerate(ATTRIBUTES, start=2):
        cols.append(typed_field(pos, typ).alias(name))
    return data.select(*cols)
