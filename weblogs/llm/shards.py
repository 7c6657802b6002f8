"""Sharding a corpus by extendible hashing, so that every shard fits a byte limit.

A shard is a prefix of the bits of a row's hash.  The directory starts with as
many bits as the corpus needs on average; only buckets over the limit are
split on another bit, again and again, until each fits.  Everything is decided
on sums per directory cell, so the texts themselves are only read, not moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblogs.session import materialize

LIMIT_BYTES = 64 << 20
SPARE_BITS = 6


def _prefix(value: Column, bits: int) -> Column:
    """The first bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(value, 64 - bits) if bits else F.lit(0).cast("long")


def _name(value: Column, bits: Column) -> Column:
    """A shard's name: ``b`` and the bits that its rows' hashes begin with."""
    return F.concat(F.lit("b"), F.substring(F.lpad(F.bin(value), 64, "0"), F.lit(1), bits))


def assign_shards(docs: DataFrame, limit_bytes: int = LIMIT_BYTES) -> DataFrame:
    """``docs`` with two more columns: ``shard`` (its name) and ``shard_bytes`` (UTF-8 bytes of its texts).

    Rows are placed by a hash of doc_id and text, so a repeated doc_id or a
    null one does not crowd a shard, and reruns agree.  Null texts count 0
    bytes.  What no hash can split, a single text over the limit or repeats of
    one row, gets a shard of its own, the only kind whose ``shard_bytes`` exceeds
    the limit.  Columns of these two names in the input are replaced.
    """
    key, size = F.xxhash64("doc_id", "text"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(key.alias("hash"), size.alias("bytes"))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    start = max(0, math.ceil(math.log2(max(1, total / limit_bytes))))
    deepest = start + SPARE_BITS
    cells = rows.groupBy(_prefix(F.col("hash"), deepest).alias("cell")).agg(F.sum("bytes").alias("bytes"))

    # One pass per extra bit over the cells; all sums keep the partitioning by the first bits.
    first = F.shiftright("cell", SPARE_BITS)
    sums, place = {}, F.lit(None)
    for bits in range(start, deepest + 1):
        sums[f"sum_{bits}"] = F.sum("bytes").over(Window.partitionBy(first, F.shiftright("cell", deepest - bits)))
    for bits in reversed(range(start, deepest + 1)):
        place = F.when(F.col(f"sum_{bits}") <= limit_bytes,
                       F.struct(F.lit(bits).alias("bits"), F.col(f"sum_{bits}").alias("bytes"))).otherwise(place)
    directory = materialize(cells.select("cell", *(c.alias(n) for n, c in sums.items())).select(
        "cell", place.alias("place")), "shard-directory")

    names = [c for c in docs.columns if c not in ("shard", "shard_bytes")]
    placed = docs.select(F.struct(*names).alias("row"), key.alias("hash")).withColumn(
        "cell", _prefix(F.col("hash"), deepest)).join(directory, "cell")
    full = directory.where("place is null").select("cell")
    if full.limit(1).count():
        rest = materialize(_split_further(rows.withColumn("cell", _prefix(F.col("hash"), deepest)).join(
            full, "cell", "left_semi"), limit_bytes, deepest), "shard-directory-rest")
        placed = placed.join(rest, "hash", "left").withColumn("place", F.coalesce("place", "deeper"))
    return placed.select("row.*", _name(F.col("hash"), F.col("place.bits")).alias("shard"),
                         F.col("place.bytes").alias("shard_bytes"))


def _split_further(rows: DataFrame, limit_bytes: int, bits: int) -> DataFrame:
    """For cells that are still over the limit: each hash's place among all deeper prefixes."""
    hashes = rows.groupBy("hash").agg(F.sum("bytes").alias("bytes"))
    levels = hashes.select("hash", "bytes", F.explode(F.sequence(F.lit(bits + 1), F.lit(64))).alias("bits"))
    prefix = F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), F.col("bits"))
    levels = levels.withColumn("prefix", prefix)
    sums = levels.groupBy("bits", "prefix").agg(F.sum("bytes").alias("bytes"))
    fits = (F.col("bytes") <= limit_bytes) | (F.col("bits") == 64)
    return levels.drop("bytes").join(sums.where(fits), ["bits", "prefix"]).groupBy("hash").agg(
        F.min(F.struct("bits", "bytes")).alias("deeper"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as one folder per shard."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
