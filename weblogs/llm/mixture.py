"""Mixing sources to target weights by repeating or thinning their documents.

Words are summed per source, the sources' weights turn the total into a target
for each, and target over size is the source's repetition rate.  A document is
emitted as often as the whole part of its rate, and once more with a
probability equal to the fraction, decided by a hash of the document and a
seed.  The table of sources has one row each; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblogs.llm.words import word_count
from weblogs.session import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 20240304


def source_targets(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source: source, source_size, target and rate, all sizes in words.

    Sources ordered by code point (null last) take the weights in turn.  Targets
    share the size of the whole corpus by weight; none exceeds ``most_repeats``
    times its source, and what is cut off goes to the others by weight.
    """
    sources = docs.select("source", word_count("text").alias("size")).groupBy("source").agg(
        F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.select("*", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               (turn % len(weights) + 1).cast("int")).alias("weight"))
    # A source is full when its limit per weight is below the level that the others would share.
    limit = F.col("source_size") * F.lit(float(most_repeats))
    sources = sources.withColumn("limit", limit).withColumn("level", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy()
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    shared = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight").over(onward)
    # The first source that is not full, and with it every later one, gets the level shared from there on.
    sources = sources.withColumns({"shared": shared, "place": F.row_number().over(order)})
    open_level = F.min(F.when(F.col("level") > F.col("shared"), F.struct("place", "shared"))).over(everything)
    target = F.least("limit", F.coalesce(F.col("weight") * open_level["shared"], F.col("limit")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return sources.withColumn("target", target).select(
        "source", "source_size", "target", F.least(rate, F.lit(float(most_repeats))).alias("rate"))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS,
          seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns a struct column ``row`` with the document as it was, size (words),
    source_size, target (its source's) and copies.  Null and blank texts have size 0; a source
    without words has target 0 and takes nothing.  Equal rows get equal copies,
    reruns agree, and no row gets more than ``most_repeats`` copies.
    """
    targets = materialize(source_targets(docs, weights, most_repeats), "source-targets")
    seeded = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", word_count("text").alias("size"),
                       seeded.alias("draw")).alias("rows")
    joined = rows.join(targets.alias("targets"), F.col("rows.source").eqNullSafe(F.col("targets.source")))
    whole = F.floor("rate")
    copies = (whole + (F.col("draw") < F.col("rate") - whole).cast("int")).cast("int")
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS,
             seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its columns as they were."""
    taken = mixed(docs, weights, most_repeats, seed)
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
