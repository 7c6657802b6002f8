"""Text quality scored by a factorisation machine.

A text becomes one vector: its words, hashed into buckets; statistics of its
structure (kinds of characters, length, repetition); and metadata columns.  The
machine adds a bias, a weight per feature and, for every pair of features, the
product of two short latent vectors.  The sum over all pairs is computed in
time linear in the features: half of the squared sum less the sum of squares.

The model is trained on the driver from a bounded sample of labelled texts and
sent to the executors, a few hundred kilobytes; scoring reads every text once
and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblogs.llm.training import fit, labelled_sample, sigmoid

BUCKETS = 4096
FACTORS = 8
TRAINING_ROWS = 6000
SLICE = 128
#: Kinds of ASCII characters whose shares describe a text's structure.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n", b".,;:'\"-()",
         b"!?", b"#*$%&|<>", b"@/\\=_+~^`[]{}")
KIND_OF_BYTE = np.array([[value in kind for kind in KINDS] for value in range(256)], np.float32)


def structure(text: bytes, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """Statistics of a text's structure, each roughly between 0 and 1."""
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ KIND_OF_BYTE / max(1, len(text))
    lines = [line for line in text.split(b"\n") if line.strip()]
    pairs = hashes[1:] * np.uint64(2654435761) + hashes[:-1]
    distinct = lambda found, total: found / total if total else 1.0
    return np.array([*np.sqrt(shares), np.log1p(len(words)) / 10, len(text) / max(1, len(words)) / 20 if words else 0,
                     distinct(len(np.unique(hashes)), len(hashes)), distinct(len(np.unique(pairs)), len(pairs)),
                     distinct(len(set(lines)), len(lines))], np.float32).clip(0, 2)


STRUCTURE = len(KINDS) + 5


def features(texts: Sequence[bytes | None], metadata: np.ndarray) -> np.ndarray:
    """One row per text: hashed words (a unit vector), structure, metadata."""
    out = np.zeros((len(texts), BUCKETS + STRUCTURE + metadata.shape[1]), np.float32)
    for row, text in zip(out, texts):
        words = (text or b"").lower().split()
        hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
        if words:
            row[:BUCKETS] = np.sqrt(np.bincount(hashes.astype(np.int64) % BUCKETS, minlength=BUCKETS) / len(words))
        row[BUCKETS:BUCKETS + STRUCTURE] = structure(text or b"", words, hashes)
    out[:, BUCKETS + STRUCTURE:] = metadata
    return out


@dataclass
class FactorisationMachine:
    """``bias + x.w`` and the products of all pairs of features, weighed by their latent vectors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        together = x @ self.factors
        pairs = (together ** 2).sum(axis=1) - (x * x) @ (self.factors ** 2).sum(axis=1)
        return self.bias + x @ self.weights + pairs / 2

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, decay: float = 1e-4) -> None:
        def gradients(at: np.ndarray) -> list[np.ndarray]:
            part = x[at]
            error = (sigmoid(self.logits(part)) - y[at]).astype(np.float32) / len(at)
            latent = part.T @ (error[:, None] * (part @ self.factors)) - self.factors * (
                (part * part).T @ error)[:, None]
            return [error.sum(keepdims=True), part.T @ error + decay * self.weights, latent + decay * self.factors]

        fit([self.bias, self.weights, self.factors], len(x), gradients, epochs, batch=32, rate=0.02)


def _inputs(metadata: Sequence[str]) -> tuple[Column, Column]:
    numbers = (F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) / 10 for c in metadata)
    return F.col("text").cast("binary").alias("text"), F.array(*numbers).cast("array<double>").alias("metadata")


def _rows(docs: DataFrame, metadata: Sequence[str], *more: str) -> DataFrame:
    return docs.select("doc_id", *_inputs(metadata), *more)


def _metadata(column: Sequence[Sequence[float | None]], width: int) -> np.ndarray:
    """Numbers as they are; a missing one as 0."""
    return np.array([[value or 0.0 for value in row] for row in column], np.float32).reshape(len(column), width)


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), most_rows: int = TRAINING_ROWS
          ) -> FactorisationMachine:
    """Fit a model on at most ``most_rows`` labelled texts; label 1 means good.

    Without labels of both kinds, the model gives every text the share of good
    labels, or 0.5 where there are none.
    """
    width = BUCKETS + STRUCTURE + len(metadata)
    model = FactorisationMachine(np.zeros(1, np.float32), np.zeros(width, np.float32),
                                 np.random.default_rng(1).normal(0, 0.02, (width, FACTORS)).astype(np.float32))
    rows = _rows(labelled_sample(docs, labels, most_rows), metadata, "label")
    sample = encoded(rows, len(metadata)).toPandas().sort_values(["doc_id", "label"])
    y = sample["label"].to_numpy(np.float32)
    if len(set(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        model.bias[:], model.factors[:] = np.log(share / (1 - share)), 0
        return model
    x = np.zeros((len(y), width), np.float32)
    for row, at, value in zip(x, sample["at"], sample["value"]):
        row[np.frombuffer(at, np.int32)] = np.frombuffer(value, np.float32)
    model.train(x, y)
    return model


def encoded(rows: DataFrame, width: int) -> DataFrame:
    """The non-zero features of labelled rows, packed, so that no text leaves the executors."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                ids, texts, metadata, labels = (c.to_pylist() for c in batch.slice(start, SLICE).columns)
                found = [(np.flatnonzero(row).astype(np.int32), row) for row in features(texts, _metadata(metadata, width))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(labels, pa.int32()),
                     pa.array([at.tobytes() for at, _ in found], pa.binary()),
                     pa.array([row[at].tobytes() for at, row in found], pa.binary())], ["doc_id", "label", "at", "value"])

    return rows.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        work, "doc_id long, label int, at binary, value binary")


def scored(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of ``docs``.

    Null and empty texts are scored like any other, missing metadata count as 0,
    and repeated rows return once each.
    """
    shared, width = docs.sparkSession.sparkContext.broadcast(model), len(metadata)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                x = features(part.column(1).to_pylist(), _metadata(part.column(2).to_pylist(), width))
                score = sigmoid(shared.value.logits(x).astype(np.float64))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)], ["doc_id", "score"])

    rows = _rows(docs, metadata).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(work, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that a model trained on ``labels`` scores at ``threshold`` or more, with their columns as they were.

    Every row is judged by its own text, so it does not matter whether doc_ids are
    missing or repeated.  Rows are filtered where they are read and never shuffled.
    """
    shared, width = docs.sparkSession.sparkContext.broadcast(train(docs, labels, metadata)), len(metadata)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                x = features(part.column(1).to_pylist(), _metadata(part.column(2).to_pylist(), width))
                good = sigmoid(shared.value.logits(x).astype(np.float64)) >= threshold
                yield pa.RecordBatch.from_arrays([part.column(0).filter(pa.array(good))], ["row"])

    rows = docs.select(F.struct(*docs.columns).alias("row"), *_inputs(metadata))
    return rows.mapInArrow(work, f"row {rows.schema['row'].dataType.simpleString()}").select("row.*")
