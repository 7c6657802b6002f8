"""Data quality of the typed groups: orphans, conflicting versions, failed casts, row counts.

Most of these start from the same staged lines as the reassembly.  Most keys have
equal lines only in a group, so versions are told apart by hashes of the lines
first, and only the lines of keys that have different ones are typed and compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.catalog import LOGS, Log
from weblogs.functions import fields as FX
from weblogs.operators.assemble import assemble_merged, group_versions, stage_lines
from weblogs.operators.groups import LINE_DATE, field_sql, group_lines, line_key
from weblogs.plans.common import Inputs
from weblogs.session import materialize


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _staged(inputs: Inputs, log: Log) -> DataFrame:
    return stage_lines(inputs.lines(log.name), inputs.requests, log)


def orphans(staged: DataFrame, log: Log) -> DataFrame:
    """Per group and date: keys the group has but the anchor lacks, and the reverse."""
    anchor_no = log.groups[0].number
    anchor = group_versions(staged, log, anchor_no, payload=[])
    anchor_keys = anchor.select(log.key)
    frames = []
    for g in log.groups[1:]:
        pairs = group_versions(staged, log, g.number, payload=[])
        orphan = (
            pairs.join(anchor_keys, log.key, "left_anti").groupBy("date")
            .agg(F.count(F.lit(1)).alias("orphan_keys")).withColumn("missing_keys", F.lit(0).cast("long"))
        )
        missing = (
            anchor.join(pairs.select(log.key), log.key, "left_anti").groupBy("date")
            .agg(F.count(F.lit(1)).alias("missing_keys")).withColumn("orphan_keys", F.lit(0).cast("long"))
        )
        frames.append(orphan.unionByName(missing).withColumn("group_no", F.lit(g.number)))
    out = _union(frames).groupBy("group_no", "date").agg(
        F.sum("orphan_keys").alias("orphan_keys"), F.sum("missing_keys").alias("missing_keys")
    )
    return out.select(F.lit(log.name).alias("log"), "group_no", "date", "orphan_keys", "missing_keys")


def orphan_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan and missing keys per log, group and date."""
    inputs = Inputs(spark, folder)
    out = _union([orphans(_staged(inputs, log), log) for log in LOGS.values()])
    return out.where((F.col("orphan_keys") > 0) | (F.col("missing_keys") > 0))


def line_kinds(staged: DataFrame, log: Log) -> DataFrame:
    """Per key and group: ``differ``, whether it has different lines, and the ``date`` of one of them.

    Lines are compared by two hashes of 64 bits each, so that no text is moved.
    """
    hashes = {"a": F.xxhash64("line"), "b": F.xxhash64(F.lit(1), "line")}
    lines = staged.select(log.key, "group_no", F.expr(FX.sql_convert(LINE_DATE, "date")).alias("date"),
                          *[h.alias(name) for name, h in hashes.items()])
    differ = reduce(lambda x, y: x | y, [F.min(name) != F.max(name) for name in hashes])
    return lines.groupBy(log.key, "group_no").agg(differ.alias("differ"), F.min("date").alias("date"))


def differing_lines(staged: DataFrame, log: Log) -> DataFrame:
    """The staged lines of the keys and groups that have different lines; stored."""
    keys = materialize(line_kinds(staged, log).where("differ").select(log.key, "group_no"), f"differing-keys-{log.name}")
    return materialize(staged.join(keys, [log.key, "group_no"], "left_semi"), f"differing-lines-{log.name}")


def conflicts(staged: DataFrame, log: Log) -> DataFrame:
    """Keys with two or more distinct versions within a group, and the differing columns.

    A column differs when its values are not all equal across the versions,
    NULL counting as a value; min/max and null counts decide it in one pass.
    """
    frames, staged = [], differing_lines(staged, log)
    for g in log.groups:
        versions = group_versions(staged, log, g.number)
        cols = ["date", *g.payload_names]
        aggs = [F.count(F.lit(1)).alias("versions")]
        for c in cols:
            differs = (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
            aggs.append(F.when(differs, F.lit(c)).alias(f"__d_{c}"))
        per_key = versions.groupBy(log.key).agg(*aggs).where(F.col("versions") >= 2)
        differing = F.sort_array(F.array_compact(F.array(*[F.col(f"__d_{c}") for c in cols])))
        frames.append(
            per_key.select(
                F.lit(log.name).alias("log"), F.lit(g.number).alias("group_no"),
                F.col(log.key).alias("key"), "versions", differing.alias("differing"),
            )
        )
    return _union(frames)


def key_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carrying several distinct versions within one column group."""
    inputs = Inputs(spark, folder)
    return _union([conflicts(_staged(inputs, log), log) for log in LOGS.values()])


def cast_failures(lines: DataFrame, requests: DataFrame, log: Log) -> DataFrame:
    """Non-empty field values that fail conversion, per column and row date, with the smallest example."""
    data = group_lines(lines, requests, log).where(line_key().isNotNull())
    data = data.withColumn("__fields", F.split("line", "\t", -1))
    per_group = []
    for g in log.groups:
        checks = []
        for pos, (name, typ) in enumerate(g.columns):
            raw = field_sql(pos)
            if typ in ("long", "date", "timestamp"):
                fails = f"({raw}) IS NOT NULL AND ({FX.sql_convert(raw, typ)}) IS NULL"
            elif typ == "list":
                fails = f"({raw}) IS NOT NULL AND NOT (({raw}) RLIKE r'^\\[.*\\]$')"
            else:
                continue
            checks.append(f"CASE WHEN {fails} THEN named_struct('column', '{name}', 'text', {raw}) END")
        per_group.append(f"WHEN group_no = {g.number} THEN array_compact(array({', '.join(checks)}))")
    failures = F.expr("CASE " + " ".join(per_group) + " END")
    date = F.expr(FX.sql_convert(field_sql(1), "date"))
    exploded = data.select(date.alias("date"), F.explode(failures).alias("f"))
    return exploded.groupBy(F.col("f.column").alias("column"), "date").agg(
        F.count(F.lit(1)).alias("failures"), F.min("f.text").alias("example")
    ).select(F.lit(log.name).alias("log"), "column", "date", "failures", "example")


def field_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed conversions per log, column and date, with one example each."""
    inputs = Inputs(spark, folder)
    return _union([cast_failures(inputs.lines(log.name), inputs.requests, log) for log in LOGS.values()])


def row_counts(lines: DataFrame, requests: DataFrame, log: Log) -> DataFrame:
    """Rows per stage (delivered, typed, distinct, assembled), group and date of one log."""
    tagged = group_lines(lines, requests, log)
    date = F.expr(FX.sql_convert(LINE_DATE, "date"))
    early = tagged.groupBy("group_no", date.alias("date")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count(line_key()).alias("typed")
    )
    early = early.select(
        "group_no", "date",
        F.explode(F.array(
            F.struct(F.lit("delivered").alias("stage"), F.col("delivered").alias("rows")),
            F.struct(F.lit("typed").alias("stage"), F.col("typed").alias("rows")),
        )).alias("s"),
    ).select(F.col("s.stage").alias("stage"), "group_no", "date", F.col("s.rows").alias("rows"))
    staged = stage_lines(lines, requests, log)
    differing = differing_lines(staged, log)
    versions = line_kinds(staged, log).where("NOT differ").select("group_no", "date")
    for g in log.groups:
        versions = versions.unionByName(group_versions(differing, log, g.number).select(F.lit(g.number).alias("group_no"), "date"))
    distinct = versions.groupBy("group_no", "date").agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("distinct"))
    assembled = assemble_merged(staged, log).groupBy("date").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("assembled").alias("stage"), F.lit(None).cast("int").alias("group_no"), "date", "rows"
    )
    out = early.unionByName(distinct).unionByName(assembled)
    return out.select(F.lit(log.name).alias("log"), "stage", F.col("group_no").cast("int"), "date",
                      F.col("rows").cast("long")).where(F.col("rows") > 0)


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each load stage side by side per log, group and date."""
    inputs = Inputs(spark, folder)
    return _union([row_counts(inputs.lines(log.name), inputs.requests, log) for log in LOGS.values()])
