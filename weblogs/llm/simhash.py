"""Near-duplicate groups by SimHash fingerprints and a byte-position index.

Each text gets a 64-bit fingerprint: every shingle of consecutive words is
hashed, and a bit of the fingerprint is set where over half of the hashes
have it set.  Two fingerprints that differ in at most ``distance`` bits agree
in at least ``8 - distance`` of their eight byte positions.  The index
therefore posts every distinct fingerprint under small combinations of
positional bytes, chosen so that any two fingerprints with enough equal bytes
meet under at least one of them.  Fingerprints that meet have their shared
positional bytes tallied; pairs that reach the guaranteed minimum are verified
by their bit distance.  Connected components of the links are the groups.

Scale: only distinct fingerprints are indexed, so a text copied a million
times costs one posting per key.  A key shared by many fingerprints is split
into blocks, and every pair of blocks is its own unit of work.  A unit emits a
spanning forest of its links, never all pairs, which leaves the components
unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.operators.components import connected_components
from weblogs.session import materialize

BLOCK = 20_000
SMALL_GROUP = 16
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned integer; 0 for a text without words.

    A-Z count as a-z; words are runs of anything but ASCII white space.  A text
    shorter than one shingle is hashed as a whole.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.dtype(">u8"))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start:start + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """One row (doc_id, fingerprint) per row of ``docs``; the fingerprint's 64 bits as a long."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(work, "doc_id long, fingerprint long")


def index_positions(least_shared: int, width: int = 3) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``least_shared`` of the eight positions contain one of them."""
    width = min(width, least_shared)
    missing = set(combinations(range(8), least_shared))
    chosen = []
    while missing:
        best = max(combinations(range(8), width), key=lambda c: sum(set(c) <= set(m) for m in missing))
        chosen.append(best)
        missing = {m for m in missing if not set(best) <= set(m)}
    return chosen


def linked(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """For pairs of fingerprints: whether they share enough positional bytes and, if so, differ in few enough bits."""
    differing = np.atleast_1d(a ^ b)
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    found = shared >= 8 - distance
    found[found] = np.bitwise_count(differing[found]) <= distance
    return found


def forest(values: np.ndarray, distance: int) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the values exactly as all links among them would, found breadth first."""
    left = values
    while len(left) > 1:
        waiting, left = [left[:1]], left[1:]
        while waiting and len(left):
            batch = waiting.pop()
            for value in batch:
                near = linked(left, value, distance)
                if near.any():
                    found = left[near]
                    yield np.full(len(found), value), found
                    waiting.append(found)
                    left = left[~near]


def _group_links(keys: np.ndarray, values: np.ndarray, distance: int) -> np.ndarray:
    """Links among the values of each key; both arrays are sorted by key."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    found = [(values[:0], values[:0])]
    for step in range(1, min(SMALL_GROUP, int(sizes.max(initial=0)))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if len(at):
            at = at[linked(values[at], values[at + step], distance)]
            found.append((values[at], values[at + step]))
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        found.extend(forest(values[start:start + size], distance))
    pairs = np.stack([np.concatenate(side) for side in zip(*found)], axis=1)
    return np.unique(pairs, axis=0) if len(pairs) else pairs


def links(values: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``values`` as all links within ``distance`` would."""
    if not 0 <= distance <= 7:
        raise ValueError("a byte-position index needs a distance of 0 to 7 bits")
    byte = lambda i: F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(255)
    keys = []
    for number, positions in enumerate(index_positions(8 - distance)):
        key = F.lit(number).cast("long")
        for i in positions:
            key = F.shiftleft(key, 8).bitwiseOR(byte(i))
        keys.append(key)
    postings = values.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    # Keys with more fingerprints than one block holds; few, as each stands for that many postings.
    crowded = postings.groupBy("key").count().where(F.col("count") > block).select(
        "key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    units = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)))
    dealt = postings.join(crowded, "key", "left").select("key", F.explode(units).alias("unit"), "fingerprint")
    dealt = dealt.select(F.when(F.col("unit") == 0, F.col("key")).otherwise(F.xxhash64("key", "unit")).alias("key"),
                         "fingerprint")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def result(keys, values):
            pairs = _group_links(keys, values, distance).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            values = batch.column(1).to_numpy().view(np.uint64)
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held and held[-1][0][-1] != keys[0]):
                held.append((keys[:cut], values[:cut]))
                yield result(*map(np.concatenate, zip(*held)))
                held = []
            held.append((keys[cut:], values[cut:]))
        if held:
            yield result(*map(np.concatenate, zip(*held)))

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(work, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4,
                          block: int = BLOCK) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``distance`` bits.  Texts without words (null, empty, blank) have
    fingerprint zero and are linked like any other.  Repeated rows return once
    each; an empty table returns no rows.  A row without doc_id still links
    others; where no row of a group has a doc_id, its component_id is null.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(links(distinct, distance, block))
    members = roots.join(distinct.withColumnRenamed("fingerprint", "node"), "node")
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = roots.join(smallest, "component").select(F.col("node").alias("fingerprint"), "component_id")
    known = materialize(distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")), "fingerprint-groups")
    return prints.join(known, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group, with their columns as they were.

    Rows without a doc_id cannot be told apart and are all kept, and so are
    repeated rows of a kept document.
    """
    groups = near_duplicate_groups(docs, shingle_words, distance)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
