"""Jobs that cut, parse or write back the loaded tables as text and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.catalog import HITS
from weblogs.operators.assemble import assemble_anchored, assemble_merged, stage_lines
from weblogs.operators.groups import group_lines, line_key, typed_field, with_fields
from weblogs.plans.common import Inputs
from weblogs.session import job_folder
from weblogs.sources.parts import write_tsv


def split_group(wide: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """Cut a wide table back into one column group: key, date and the group's fields.

    Combinations whose fields are all NULL are left out, since a row of the
    group would never have produced them.
    """
    some = F.lit(False)
    for c in payload:
        some = some | F.col(c).isNotNull()
    return wide.select(key, "date", *payload).where(some).distinct()


def split_hits_traffic_group(spark: SparkSession, folder: str) -> DataFrame:
    """Hits group 2 (traffic) cut back out of the merged wide hits rows."""
    inputs = Inputs(spark, folder)
    payload = HITS.group(2).payload_names
    staged = stage_lines(inputs.lines("hits"), inputs.requests, HITS)
    wide = assemble_merged(staged, HITS, payload, distinct=False)
    return split_group(wide, HITS.key, payload)


def parse_list_columns_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Hits parameter lists of group 3 parsed with the quote-aware list rule."""
    inputs = Inputs(spark, folder)
    group = HITS.group(3)
    lines = group_lines(inputs.lines("hits"), inputs.requests, HITS, [3]).where(line_key().isNotNull())
    cols = [F.expr("nullif(get(__fields, 0), '')").alias("watchID"), typed_field(1, "date").alias("date")]
    for pos, (name, typ) in enumerate(group.columns):
        if name.startswith("parsedParamsKey"):
            cols.append(typed_field(pos, typ, "quoted").alias(name))
    return with_fields(lines).select(*cols)


def write_hits_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The anchored wide hits table written back as tab-separated parts with headers."""
    inputs = Inputs(spark, folder)
    staged = stage_lines(inputs.lines("hits"), inputs.requests, HITS)
    wide = assemble_anchored(staged, HITS).select(*HITS.wide_order)
    path = job_folder(spark, folder, "hits_tsv")
    write_tsv(wide, path)
    return spark.read.csv(path, sep="\t", header=True, quote="\u0000")
