"""Reassembling wide rows from column groups.

The export service delivers each log as vertical column groups that share the
key.  Reassembly gives, for every key, one wide row per combination of the
key's distinct versions across groups, and removes exact duplicate rows.

Plan shape.  The line table is read once: its data lines, tagged with their
group, are stored (:func:`stage_lines`).  Reassembly reads them once more, cuts
every line down to the fields asked for, and shuffles them once, by key.  One
aggregate collects each key's distinct versions, which are then combined, freed
of duplicates and typed without any further exchange.  Until they are typed, the
fields of a group stay one text, since rows of hundreds of columns are costly to
compare, sort and move.

Collecting is safe because a key has few versions.  Keys with more than
``MANY_LINES`` lines, if there are any, are reassembled by sort-merge joins of
their groups instead, which spill to disk and hold no key in memory.

Two modes:

``merged``
    The key universe is every key of any group; a group lacking a key
    contributes NULLs; ``date`` is the first non-NULL group date in group
    order.  Used by the daily loads.
``anchored``
    Group 1 is the anchor.  Other groups attach on group 1's key; their
    rows whose key is absent from group 1 (orphans) get NULL key and date and
    never share a row with orphans of another group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblogs.catalog import Log
from weblogs.functions.fields import sql_convert, sql_normal
from weblogs.operators.groups import (
    FIELDS, LINE_DATE, field_sql, group_requests, line_key, typed_columns, typed_field, with_fields,
)
from weblogs.session import materialize

MANY_LINES = 10_000
#: Keys are counted in so many buckets first.
KEY_BUCKETS = 1 << 16


def stage_lines(lines: DataFrame, requests: DataFrame, log: Log, numbers: Iterable[int] | None = None) -> DataFrame:
    """Data lines with a key, tagged with their group; stored, so that the line table is read once."""
    return stage_tagged(lines.join(group_requests(requests, log, numbers), "request_id"), log)


def stage_tagged(lines: DataFrame, log: Log) -> DataFrame:
    """As :func:`stage_lines`, for lines that have their ``group_no`` already."""
    data = lines.where(F.col("line_no") > 0).select(line_key().alias(log.key), "group_no", "line")
    return materialize(data.where(F.col(log.key).isNotNull()), f"staged-{log.name}")


def group_versions(
    staged: DataFrame,
    log: Log,
    number: int,
    payload: Iterable[str] | None = None,
    with_date: bool = True,
    list_mode: str = "split",
    list_modes: dict | None = None,
) -> DataFrame:
    """Distinct versions of one group: key, optionally date, and the chosen payload."""
    group = log.group(number)
    names = list(group.payload_names if payload is None else payload)
    wanted = [log.key, *(["date"] if with_date else []), *names]
    rows = with_fields(staged.where(F.col("group_no") == number))
    typed = rows.select(F.col(log.key), *typed_columns(group, [n for n in wanted if n != log.key], list_mode, list_modes))
    return typed.select(*wanted).distinct()


def _joined(fields: Iterable[str]) -> str:
    """SQL for one text of several fields, in which missing fields are empty ones."""
    return f"array_join(array({', '.join(fields)}), '\t', '')"


def _versions_by_key(
    staged: DataFrame, log: Log, names: dict[int, list[str]], dated: Iterable[int], within: Column | None = None
) -> DataFrame:
    """One row per key: ``versions``, its distinct ``(group_no, date, text)``.

    The text holds the fields ``names`` of the group; only the ``dated`` groups
    have dates.  ``within`` keeps the keys for which it holds on some line.  Lines
    are only split for groups of which some fields are asked for, but not all.
    """
    texts, dates, split = [], ", ".join(map(str, dated)), ["NULL"]
    for number, wanted in names.items():
        places = [log.group(number).names.index(name) for name in wanted]
        if places == list(range(2, len(log.group(number).names))):
            text = "substr(line, length(substring_index(line, '\t', 2)) + 2)"
        elif places:
            text = _joined(f"get({FIELDS}, {i})" for i in places)
            split.append(str(number))
        else:
            text = "''"
        texts.append(f"WHEN {number} THEN {text}")
    lines = staged.withColumns({
        FIELDS: F.expr(f"CASE WHEN group_no IN ({', '.join(split)}) THEN split(line, '\t', -1) END"),
        "__date": F.expr(LINE_DATE),
    })
    rows = lines.select(
        log.key, "group_no", F.expr(f"CASE WHEN group_no IN ({dates}) THEN {sql_convert('__date', 'date')} END").alias("date"),
        F.expr(f"CASE group_no {' '.join(texts)} END").alias("text"),
        (F.lit(True) if within is None else within).alias("__within"),
    )
    # Dealt out first: collecting before the exchange would sort and spill all lines, and hardly make them fewer.
    found = rows.repartition(log.key).groupBy(log.key).agg(
        F.collect_set(F.struct("group_no", "date", "text")).alias("versions"), F.max("__within").alias("__within")
    )
    return (found if within is None else found.where("__within")).drop("__within")


def _normal(log: Log, number: int, wanted: list[str], list_mode: str, list_modes: dict | None) -> str:
    """SQL for a version's text, written so that versions with equal typed values have equal texts."""
    types = dict(log.group(number).columns)
    fields = [
        field_sql(i, "v.f") if types[name] == "list" and (list_modes or {}).get(name, list_mode) != "split"
        else sql_normal(field_sql(i, "v.f"), types[name])
        for i, name in enumerate(wanted)
    ]
    return _joined(fields) if fields else "''"


def _combined(
    by_key: DataFrame, log: Log, names: dict[int, list[str]], list_mode: str = "split", list_modes: dict | None = None
) -> DataFrame:
    """One row per key and combination of its versions: key, ``date``, and the text of group N in ``__N``, or NULL.

    ``date`` is the first that a version has, in group order.
    """
    out = by_key.select(log.key, *[F.expr(f"filter(versions, v -> v.group_no = {n})").alias(f"__{n}") for n in names])
    # Only versions of one group can turn out equal, so single ones stay as they are.
    out = out.select(log.key, *[
        F.expr(f"""CASE WHEN size(__{n}) > 1 THEN array_distinct(transform(
            transform(__{n}, v -> struct(v.group_no, v.date, split(v.text, '\t', -1) AS f)),
            v -> struct(v.group_no, v.date, {_normal(log, n, wanted, list_mode, list_modes)} AS text)
        )) ELSE __{n} END""").alias(f"__{n}") for n, wanted in names.items()
    ])
    for n in names:
        rest = [c for c in out.columns if c != f"__{n}"]
        out = out.select(*rest, F.explode_outer(f"__{n}").alias(f"__{n}"))
    date = F.coalesce(*[F.col(f"__{n}.date") for n in names], F.lit(None).cast("date"))
    return out.select(log.key, date.alias("date"), *[F.col(f"__{n}.text").alias(f"__{n}") for n in names])


def _split(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cut joined texts into their fields again."""
    return rows.withColumns({c: F.split(c, "\t", -1) for c in columns})


def _typed(
    log: Log, number: int, wanted: list[str], texts: str, list_mode: str = "split", list_modes: dict | None = None
) -> dict[str, Column]:
    """The ``wanted`` columns of a group, typed, from the array column ``texts`` that holds them in this order."""
    types = dict(log.group(number).columns)
    typed = {name: typed_field(i, types[name], (list_modes or {}).get(name, list_mode), texts) for i, name in enumerate(wanted)}
    if wanted:
        # Spark fuses the columns of a projection into one method, which the JVM only interprets when it is long.
        # With a higher-order function among them, it makes many short methods, which are compiled.
        typed[wanted[0]] = F.transform(F.array(typed[wanted[0]]), lambda value: value)[0]
    return {name: col.alias(name) for name, col in typed.items()}


def _keys_of_many_lines(staged: DataFrame, log: Log) -> DataFrame | None:
    """Keys with more than ``MANY_LINES`` lines; None if there are none.

    Only keys whose bucket has that many lines are counted one by one.
    """
    staged = staged.withColumn("bucket", F.pmod(F.hash(log.key), F.lit(KEY_BUCKETS)))
    full = staged.groupBy("bucket").count().where(F.col("count") > MANY_LINES).select("bucket")
    full = [row.bucket for row in full.collect()]
    if not full:
        return None
    many = staged.where(F.col("bucket").isin(full)) if len(full) < 1000 else staged
    many = many.groupBy(log.key).count().where(F.col("count") > MANY_LINES).select(log.key)
    return None if many.isEmpty() else many


def assemble_merged(
    staged: DataFrame,
    log: Log,
    columns: Iterable[str] | None = None,
    list_mode: str = "split",
    list_modes: dict | None = None,
    distinct: bool = True,
    within: Column | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Merged reassembly; returns key, date and ``columns`` (default: the whole wide row).

    Every group still takes part with its key and date, so the key universe
    and the date rule are exact even when ``columns`` needs only some groups.
    ``within``, a condition on the staged lines, restricts the result to keys
    with a line that meets it.  ``arrange`` may filter, deal out and sort the rows
    by key and date; it gets them before they are typed, when they are small.
    """
    columns = [c for c in (log.wide_order if columns is None else columns) if c not in (log.key, "date")]
    many = _keys_of_many_lines(staged, log)
    joined = None
    if many is not None:
        joined = _merged_by_joins(staged.join(many, log.key, "left_semi"), log, columns, list_mode, list_modes, within)
        joined = arrange(joined.distinct() if distinct else joined)
        staged = staged.join(many, log.key, "left_anti")

    names = {g.number: [c for c in g.payload_names if c in columns] for g in log.groups}
    by_key = _versions_by_key(staged, log, names, names, within)
    rows = _combined(by_key, log, names, list_mode, list_modes)
    rows = _split(arrange(rows.distinct() if distinct else rows), [f"__{n}" for n in names])
    payload = {
        name: col for n, wanted in names.items()
        for name, col in _typed(log, n, wanted, f"__{n}", list_mode, list_modes).items()
    }
    out = rows.select(log.key, "date", *[payload[c] for c in columns])
    if distinct and "quoted" in (list_mode, *(list_modes or {}).values()):
        out = out.distinct()  # differently quoted lists can be equal
    return out if joined is None else out.unionByName(joined)


def _merged_by_joins(
    staged: DataFrame, log: Log, columns: list[str], list_mode: str, list_modes: dict | None, within: Column | None
) -> DataFrame:
    """Merged reassembly without collecting a key's versions."""
    out = (staged if within is None else staged.where(within)).select(log.key).distinct()
    dates = []
    for g in log.groups:
        payload = [c for c in g.payload_names if c in columns]
        v = group_versions(staged, log, g.number, payload, True, list_mode, list_modes)
        v = v.withColumnRenamed("date", f"__date{g.number}")
        dates.append(F.col(f"__date{g.number}"))
        out = out.join(v, log.key, "left")
    return out.select(F.col(log.key), F.coalesce(*dates).alias("date"), *[F.col(c) for c in columns])


def assemble_anchored(staged: DataFrame, log: Log, list_mode: str = "split") -> DataFrame:
    """Anchored reassembly of the whole wide row, in wide column order, without duplicates.

    Orphans (keys a group has but the anchor lacks) are filled from their
    group alone and de-duplicated after the key is dropped, so orphans of one
    group with equal payloads collapse while orphans of different groups never
    share a row.
    """
    many = _keys_of_many_lines(staged, log)
    joined = None
    if many is not None:
        joined = _anchored_by_joins(staged.join(many, log.key, "left_semi"), log, list_mode)
        staged = staged.join(many, log.key, "left_anti")

    first = log.groups[0].number
    names = {g.number: list(g.payload_names) for g in log.groups}
    by_key = _versions_by_key(staged, log, names, [first])
    has_anchor = F.expr(f"exists(versions, v -> v.group_no = {first})")
    typed = {name: col for n, wanted in names.items() for name, col in _typed(log, n, wanted, f"__{n}", list_mode).items()}
    rows = _split(_combined(by_key.where(has_anchor), log, names, list_mode).distinct(), [f"__{n}" for n in names])
    anchored = rows.select(*[typed.get(c, F.col(c)) for c in log.wide_order])

    alone = by_key.where(~has_anchor).select(F.explode("versions").alias("v")).select("v.group_no", F.col("v.text").alias("texts"))
    filled = {
        name: F.when(F.col("group_no") == n, col).alias(name)
        for n, wanted in names.items() for name, col in _typed(log, n, wanted, "texts", list_mode).items()
    }
    types = {log.key: "string", "date": "date"}
    orphans = _split(alone, ["texts"]).select(*[
        filled[c] if c in filled else F.lit(None).cast(types[c]).alias(c) for c in log.wide_order
    ])
    if joined is not None:
        anchored, orphans = anchored.unionByName(joined[0].distinct()), orphans.unionByName(joined[1])
    if list_mode == "quoted":
        anchored = anchored.distinct()
    return anchored.unionByName(orphans.distinct())


def _anchored_by_joins(staged: DataFrame, log: Log, list_mode: str) -> tuple[DataFrame, DataFrame]:
    """Anchored rows and orphans, both with possible duplicates, without collecting a key's versions."""
    anchor = group_versions(staged, log, log.groups[0].number, list_mode=list_mode)
    anchored, schema = anchor, log.wide_schema()
    orphans = anchor.limit(0).select(*[F.lit(None).cast(schema[c].dataType).alias(c) for c in log.wide_order])
    for g in log.groups[1:]:
        v = group_versions(staged, log, g.number, with_date=False, list_mode=list_mode)
        anchored = anchored.join(v, log.key, "left")
        alone = v.join(anchor.select(log.key), log.key, "left_anti").drop(log.key)
        orphans = orphans.unionByName(alone, allowMissingColumns=True)
    return anchored.select(*log.wide_order), orphans
