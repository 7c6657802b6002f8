"""Removing every passage of 100 bytes or more that occurs earlier in the corpus.

A byte goes if a string of ``LENGTH`` bytes over it also starts earlier: in a
document with a smaller doc_id, or earlier in the same one.  Strings are
compared by suffix arrays, built shard by shard:

1. Every string has an anchor, the 32 bytes in it whose hash is smallest.  Equal
   strings have equal anchors, so strings are sharded by their anchor, and
   anchors that occur only once need no further work.  Shorter anchors would be
   common phrases, around which a large corpus has millions of different strings.
2. A shard's text is the stretches around its anchors.  Its suffix array is
   refined in the manner of Larsson and Sadakane: sorted by eight bytes, then
   by 16, 32 and so on, touching only suffixes that are still tied.  Neighbours in
   the array that are not tied are then compared, all together, for their common prefixes.
3. A shard has a bounded size.  An anchor with more text than that fills several
   in turn, and each is merged with those before it by binary search.
4. An anchor with too many different strings to remember, as at the edge of a
   passage that very many documents quote, passes them on.  They are sharded
   again, by a longer part of the string, in as many tasks as they need.

Copies of a whole text are found by digest first and take no part in this.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.session import materialize

LENGTH = 100
GRAM = 32
SHARD_BYTES = 1 << 20
#: Different strings that one task remembers of an anchor, at 101 bytes each.
MOST_STRINGS = 1_000_000
#: Places in a text fit in this many bits; longer texts are anchored piece by piece.
PLACE_BITS = 22
PLACE = np.uint64((1 << PLACE_BITS) - 1)
#: Stretches whose earliest place a task remembers while it cuts them out of texts.
MOST_PLACES = 200_000
LAST = (2,)  # comes after every place
STRETCH = "anchor long, doc_id long, text_key long, start int, strings int, stretch binary"
#: Repeated strings; with a stretch, strings that are still to be compared, and without a text_key, earlier ones.
SPAN = "text_key long, start int, strings int, doc_id long, stretch binary"


def _eight_bytes(data: np.ndarray, big_endian: bool = False) -> np.ndarray:
    """The eight bytes from every place on as one number."""
    return np.ndarray(len(data) - 7, ">u8" if big_endian else "<u8", data, strides=(1,)).astype(np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every place on."""
    hashes, width = _eight_bytes(data), 8
    while width < GRAM:
        hashes = (hashes[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[width:] * np.uint64(0xC2B2AE3D27D4EB4F))
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def anchored(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same anchor: the anchor's hash, the first start, the number of strings."""
    data, piece = np.frombuffer(text, np.uint8), 1 << PLACE_BITS - 1
    found = []
    for offset in range(0, len(data) - LENGTH + 1, piece):
        hashes = _gram_hashes(np.ascontiguousarray(data[offset:offset + piece + LENGTH - 1]))
        least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width, window = 1, LENGTH - GRAM + 1
        while 2 * width <= window:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < window:
            least = np.minimum(least[:width - window], least[window - width:])
        at = (least & PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        found.append((hashes[at[first]].view(np.int64), first + offset, np.diff(np.r_[first, len(at)])))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``data`` in the order of the text from there on, as far as ``depth`` bytes or more decide it.

    Also returns which entries are undecided: the same as the one before, as far as compared.
    """
    size = len(data)
    keys = _eight_bytes(np.r_[data, np.zeros(7, np.uint8)], big_endian=True)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    del keys
    rank = np.zeros(size + 2 * depth, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, size + 1), 0))
    reach = 8
    while reach < depth:
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            break
        places = order[tied]
        keys = rank[places] << 32 | rank[places + reach]
        within = np.argsort(keys)
        places, keys = places[within], keys[within]
        order[tied] = places
        new[tied] = np.r_[True, keys[1:] != keys[:-1]]
        rank[places] = np.maximum.accumulate(np.where(new[tied], tied + 1, 0))
        reach *= 2
    return order, ~new


def common_prefixes(data: np.ndarray, order: np.ndarray, tied: np.ndarray, most: int) -> np.ndarray:
    """For each entry of a suffix array, the bytes it shares with the one before, up to ``most``.

    Undecided entries share ``most`` bytes.  The others are compared eight bytes at
    a time, all together; few neighbours that differ at all have much in common.
    """
    size = len(data)
    words = _eight_bytes(np.r_[data, np.zeros(most + 15, np.uint8)])
    shared = np.where(tied, most, 0)
    going = np.flatnonzero(~tied)[1:]
    here, there = order[going], order[going - 1]
    for depth in range(0, most, 8):
        differ = words[here + depth] ^ words[there + depth]
        ends = np.flatnonzero(differ)
        lowest = differ[ends] & (~differ[ends] + np.uint64(1))
        shared[going[ends]] = depth + np.log2(lowest).astype(np.int64) // 8
        same = differ == 0
        going, here, there = going[same], here[same], there[same]
        # Behind the end of the data are only zeros, so these cannot differ any more.
        over = np.maximum(here, there) + depth + 8 >= size
        shared[going[over]] = most
        going, here, there = going[~over], here[~over], there[~over]
    shared[going] = most
    ends = size - np.maximum(order[1:], order[:-1])
    shared[1:] = np.where(tied[1:], most, np.minimum(np.minimum(shared[1:], ends), most))
    return shared


def repeats(data: np.ndarray, starts: np.ndarray, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Which of the ascending ``starts`` begin a string that an earlier one, or a ``known`` string, equals.

    Also returns the sorted strings known after this shard, if ``known`` is given.
    """
    order, tied = suffix_array(data, LENGTH)
    same = common_prefixes(data, order, tied, LENGTH) >= LENGTH
    group = np.zeros(len(data), np.int64)
    group[order] = np.cumsum(~same)
    _, first, member = np.unique(group[starts], return_index=True, return_inverse=True)
    repeated = first[member] != np.arange(len(starts))
    if known is None:
        return repeated, None
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts[first]]
    strings = np.ascontiguousarray(np.c_[strings, np.ones(len(strings), np.uint8)]).view(f"S{LENGTH + 1}").ravel()
    sort = np.argsort(strings)
    at = np.searchsorted(known, strings[sort])
    seen = np.zeros(len(strings), bool)
    if len(known):
        seen[sort] = known[np.minimum(at, len(known) - 1)] == strings[sort]
    fresh = ~seen[sort]
    return repeated | seen[member], np.insert(known, at[fresh], strings[sort][fresh])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct anchors of every text, each text once per task, and how often they occur in it."""
    done: set[int] = set()
    for batch in batches:
        found = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if key not in done:
                done.add(key)
                anchors, times = np.unique(anchored(text.as_py())[0], return_counts=True)
                found.append((anchors, np.full(len(anchors), key), times > 1))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "text_key", "twice"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around every shared anchor; a stretch that the task has sent from an earlier place is only named, without its bytes."""
    done: set[int] = set()
    sent: dict[bytes, tuple] = {}
    for batch in batches:
        for doc, key, text, shared in zip(*(batch.column(i) for i in range(4))):
            key = key.as_py()
            if key in done:
                continue
            done.add(key)
            text, rows, doc = text.as_py(), [], doc.as_py()
            anchors, starts, strings = anchored(text)
            wanted = np.isin(anchors, shared.values.to_numpy())
            for anchor, start, count in zip(*(x[wanted].tolist() for x in (anchors, starts, strings))):
                stretch = text[start:start + count + LENGTH - 1]
                digest, place = blake2b(stretch, digest_size=16).digest(), (doc is not None, doc or 0, key, start)
                if place < sent.get(digest, LAST):
                    if len(sent) == MOST_PLACES:
                        sent.clear()
                    sent[digest] = place
                    rows.append((anchor, start, count, stretch))
                elif rows and rows[-1][3] is None and sum(rows[-1][1:3]) == start:
                    rows[-1] = (*rows[-1][:2], rows[-1][2] + count, None)
                else:  # needs no comparison, so any task may have it
                    rows.append((key ^ start, start, count, None))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array([doc] * len(rows), pa.int64()),
                 pa.array([key] * len(rows), pa.int64()), pa.array(columns[1], pa.int32()),
                 pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.binary())],
                ["anchor", "doc_id", "text_key", "start", "strings", "stretch"])


class _Shards:
    """Fills shards with stretches that come sorted by anchor and place, and names the repeated strings of each."""

    def __init__(self, most_bytes: int, most_strings: int):
        self.most_bytes, self.most_strings, self.rows, self.size = most_bytes, most_strings, [], 0
        #: Stretches of the shard's last anchor, and those that were the same as one of them.
        self.seen: set[bytes] = set()
        self.same: list[tuple[int, int, int]] = []
        self.anchor: int | None = None
        #: The strings of earlier shards, while an anchor goes on from one shard to the next.
        self.known: np.ndarray | None = None
        #: Whether the anchor has too many strings, so that the rest of its stretches pass through.
        self.passing = False
        #: Anchor, text and start of the last stretch.  Repeated rows of a document send each stretch again.
        self.place: tuple | None = None

    def add(self, row: tuple) -> Iterator[pa.RecordBatch]:
        if row[1] is not None and row[:3] == self.place:
            return
        self.place = row[:3]
        goes_on, self.anchor = self.anchor == row[0], row[0]
        if self.passing and (not goes_on or self.size >= self.most_bytes):
            yield from self.close()
            self.passing = goes_on
        if self.size >= self.most_bytes or self.known is not None and not goes_on:
            if goes_on and self.known is None:
                self.known = np.zeros(0, f"S{LENGTH + 1}")
            yield from self.close()
            if not goes_on:
                self.known = None
            elif len(self.known) > self.most_strings:
                for at in range(0, len(self.known), 10_000):
                    yield _spans([(None, 0, 1, None, string[:LENGTH]) for string in self.known[at:at + 10_000].tolist()])
                self.known, self.passing = None, True
        if not goes_on:
            self.seen.clear()
        if not self.passing and row[5] in self.seen:
            self.same.append((*row[1:4], None, None))
            self.size += 32
        else:
            if not self.passing:
                self.seen.add(row[5])
            self.rows.append(row)
            self.size += len(row[5])

    def close(self) -> Iterator[pa.RecordBatch]:
        if self.same:
            yield _spans(self.same)
        self.seen, self.same, self.size = set(), [], 0
        if self.passing and self.rows:
            yield _spans([row[1:] for row in self.rows])
            self.rows = []
        if not self.rows:
            return
        _, keys, starts, counts, _, texts = zip(*self.rows)
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes, counts = np.fromiter(map(len, texts), np.int64), np.array(counts)
        offsets = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        found, self.known = repeats(data, offsets[row] + nth, self.known)
        row, nth = row[found], nth[found]
        begin = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (nth[1:] != nth[:-1] + 1)]) if len(row) else row
        yield _columns(
            pa.array(keys, pa.int64()).take(pa.array(row[begin])),
            pa.array((np.array(starts)[row[begin]] + nth[begin]).astype(np.int32)),
            pa.array(np.diff(np.r_[begin, len(row)]).astype(np.int32)))
        self.rows = []


def _columns(keys: pa.Array, starts: pa.Array, strings: pa.Array) -> pa.RecordBatch:
    """Repeated strings as a batch of ``SPAN``."""
    return pa.RecordBatch.from_arrays(
        [keys, starts, strings, pa.nulls(len(keys), pa.int64()), pa.nulls(len(keys), pa.binary())],
        ["text_key", "start", "strings", "doc_id", "stretch"])


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of ``SPAN`` as a batch."""
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["text_key", "start", "strings", "doc_id", "stretch"])


def _repeated_spans(most_bytes: int, most_strings: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _Shards(most_bytes, most_strings)
        for batch in batches:
            anchors, docs, keys, starts, strings, texts = batch.columns
            own = texts.is_null()
            yield _columns(*(c.filter(own) for c in (keys, starts, strings)))
            for row in zip(*(c.filter(texts.is_valid()).to_pylist() for c in (anchors, keys, starts, strings, docs, texts))):
                yield from shards.add(row)
        yield from shards.close()

    return work


def narrower(stretch: bytes, strings: int, width: int) -> Iterator[tuple[int, int, int]]:
    """Cut a stretch into runs of strings with a longer part in common: its hash, the first start, the number of strings.

    Strings whose anchor lies equally deep in them, give or take ``width``, share all
    but ``width - 1`` bytes.  Both follow from the string alone, so equal strings get equal hashes.
    """
    depth = int(np.argmin(_gram_hashes(np.frombuffer(stretch[:LENGTH], np.uint8)) & ~PLACE))
    start = 0
    while start < strings:
        last = depth - (depth - start) // width * width
        end = min(strings, last + 1)
        common = stretch[last:last - width + 1 + LENGTH]
        yield int.from_bytes(blake2b(common, digest_size=8).digest(), "little", signed=True), start, end - start
        start = end


def _narrower(width: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (anchor, doc, key, start + first, count, stretch[first:first + count + LENGTH - 1])
                for key, start, strings, doc, stretch in zip(*(c.to_pylist() for c in batch.columns))
                for anchor, first, count in narrower(stretch, strings, width)
            ]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)],
                                             ["anchor", "doc_id", "text_key", "start", "strings", "stretch"])

    return work


def repeated_strings(stretches: DataFrame, shard_bytes: int, most_strings: int) -> DataFrame:
    """Where strings start that occur earlier: text_key, start, and the number of strings from there on.

    Each pass halves the width of what its anchors passed on.  At width one an
    anchor stands for a single string, so nothing is left to pass on.
    """
    found, width = [], LENGTH - GRAM + 1
    while True:
        ordered = stretches.repartition("anchor").sortWithinPartitions(
            "anchor", F.col("text_key").isNotNull(), "doc_id", "text_key", "start")
        spans = materialize(ordered.mapInArrow(_repeated_spans(shard_bytes, most_strings), SPAN), "repeated-strings")
        found.append(spans.where("stretch IS NULL").select("text_key", "start", "strings"))
        rest = spans.where("stretch IS NOT NULL")
        if rest.isEmpty():
            return reduce(DataFrame.union, found)
        width = (width + 1) // 2
        stretches = rest.mapInArrow(_narrower(width), STRETCH)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, copy, starts, strings in zip(*(c.to_pylist() for c in batch.columns)):
            runs: list[list[int]] = [[0, len(text)]] if copy and len(text) >= LENGTH else []
            for start, count in sorted(zip(starts or (), strings or ())) if not runs else ():
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], start + count + LENGTH - 1)
                else:
                    runs.append([start, start + count + LENGTH - 1])
            cuts = [0, *(x for run in runs for x in run), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
            out.append((doc, len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in runs], kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, kinds)],
                                         ["doc_id", "n_bytes", "n_removed", "removed", "kept"])


def without_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES, most_strings: int = MOST_STRINGS) -> DataFrame:
    """One row per row of ``docs``: what is left of its text without repeated strings of ``LENGTH`` bytes.

    Returns doc_id, n_bytes, n_removed, removed (the maximal runs of removed
    bytes as start and end) and kept (the other bytes joined, which need not be
    valid UTF-8).  A null text counts as empty.  Rows that repeat both doc_id and
    text are the same document; a null doc_id comes before all others; different
    texts under one doc_id come in the order of a hash.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    long = rows.where(F.octet_length("text") >= LENGTH)
    firsts = materialize(long.groupBy("text_key").agg(F.min(F.struct("doc_id")).alias("first")), "first-copies")

    anchors = long.select("text_key", "text").mapInArrow(_anchors, "anchor long, text_key long, twice boolean")
    of_anchor = "OVER (PARTITION BY anchor)"
    shared = anchors.select("anchor", "text_key", F.expr(
        f"min(text_key) {of_anchor} < max(text_key) {of_anchor} OR max(twice) {of_anchor}").alias("shared"))
    wanted = shared.where("shared").groupBy("text_key").agg(F.collect_set("anchor").alias("anchors"))
    wanted = materialize(wanted.join(firsts, "text_key"), "shared-anchors")

    stretches = long.join(wanted, "text_key").where(F.col("doc_id").eqNullSafe(F.col("first.doc_id"))).select(
        "doc_id", "text_key", "text", "anchors").mapInArrow(_stretches, STRETCH)
    spans = repeated_strings(stretches, shard_bytes, most_strings)
    spans = spans.distinct().groupBy("text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("strings").alias("strings"))
    known = materialize(firsts.join(spans, "text_key", "left"), "repeated-spans")

    return rows.join(known, "text_key", "left").select(
        "doc_id", "text", (~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col("first").isNotNull()).alias("copy"),
        "starts", "strings").mapInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary")
