"""Jobs over the tables of a folder: documents, labels and benchmark.

Each is a function ``(spark, folder) -> DataFrame`` that applies one operator,
with production parameters, to the whole table.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.llm import (
    alignment, decontaminate, licenses, mixture, outliers, quality, shards, simhash, suffixes, surrogates, templates,
)

SURROGATE_KEY = "spark.weblogs.surrogateKey"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, held: int) -> Column:
    """Whether a document is kept out of training, by the checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model trained on two thirds of the labelled ones."""
    docs, held = _table(spark, folder, "documents"), _held_out(3, 1)
    labels = _table(spark, folder, "labels").where(~held).select("doc_id", F.col("quality").alias("label"))
    scores = quality.scored(docs, quality.train(docs, labels, ["n_chars"]), ["n_chars"])
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def private_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced.

    The session sets the secret key in ``spark.weblogs.surrogateKey``; without it
    a fresh one is drawn, and surrogates differ from run to run.
    """
    secret = spark.conf.get(SURROGATE_KEY, None) or token_hex(32)
    return surrogates.with_surrogates(_table(spark, folder, "documents"), secret).select("doc_id", "text", "n_replaced")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what is removed as a repeat of 100 bytes or more, and a digest of what is left."""
    kept = suffixes.without_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with the shard's size."""
    return shards.assign_shards(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), "shard", "shard_bytes")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    taken = mixture.mixed(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the number of differing characters."""
    return decontaminate.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, distance=4)


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return templates.without_recurring_lines(_table(spark, folder, "documents")).select("doc_id", "text", "n_dropped")


def statistical_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return outliers.judged(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document; the variable ``TOKENIZER_DIR`` names their folder."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.aligned(_table(spark, folder, "documents").select("doc_id", "text"), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes, with the places of the naming phrases."""
    found = licenses.license_notices(_table(spark, folder, "documents").select("doc_id", "text"))
    named = F.array_sort(F.array_distinct("places.label"))
    quoted = F.transform(F.filter("blocks", lambda b: b["best"]), lambda b: b["label"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))
