"""What a reload changed: the loaded hits table against the deliveries it was loaded from before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.catalog import HITS, Log
from weblogs.functions.fields import strip_bom
from weblogs.operators.assemble import assemble_merged, stage_tagged
from weblogs.plans.common import Inputs, base_table
from weblogs.sources.tables import read_table


def tag_by_header(lines: DataFrame, log: Log) -> DataFrame:
    """Lines with the column group that their part's header names.

    Parts whose header names no group, or whose copies name several, are left out.
    """
    header, number = strip_bom("line"), F.lit(None).cast("int")
    for g in log.groups:
        number = F.when(header == g.request_fields.replace(",", "\t"), F.lit(g.number)).otherwise(number)
    parts = lines.where("line_no = 0").groupBy("request_id", "part_number").agg(
        F.min(number).alias("group_no"), F.max(number).alias("other")
    ).where("group_no = other").drop("other")
    return lines.join(parts, ["request_id", "part_number"])


def compare_days(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys added, removed and changed per column, for every ``date`` of ``before``.

    A key has changed in a column when its sets of values differ; NULL is a value.
    """
    columns = [c for c in before.columns if c not in (key, "date")]
    before = before.where("date IS NOT NULL")

    def values(rows: DataFrame, name: str) -> DataFrame:
        sets = [F.sort_array(F.collect_set(F.struct(F.col(c).alias("value")))).alias(c) for c in columns]
        return rows.groupBy("date", key).agg(*sets).select("date", key, F.struct(*columns).alias(name))

    after = after.join(before.select("date").distinct(), "date", "left_semi")
    both = values(before, "old").join(values(after, "new"), ["date", key], "full")
    days = both.groupBy("date").agg(
        F.count_if(F.col("old").isNull()).alias("__added"), F.count_if(F.col("new").isNull()).alias("__removed"),
        *[F.count_if(F.col(f"old.{c}") != F.col(f"new.{c}")).alias(c) for c in columns],
    )
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("changed")) for c in columns])
    return days.select("date", "__added", "__removed", F.inline(per_column)).select(
        "date", "column_name", F.col("__added").alias("added"), F.col("__removed").alias("removed"), "changed"
    )


def hits_table_day_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Rows added, removed and changed per column on each day that the hits table was loaded before."""
    columns = [c for c in HITS.wide_order if c not in (HITS.key, "date")]
    staged = stage_tagged(tag_by_header(read_table(spark, folder, "hit_lines_before"), HITS), HITS)
    before = assemble_merged(staged, HITS, columns, distinct=False)
    return compare_days(before, base_table(Inputs(spark, folder), HITS, columns), HITS.key)
