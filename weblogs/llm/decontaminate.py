"""Finding test-set passages in a corpus, with a budget of edits per passage.

An item of a test set counts as leaked into a document when some stretch of
the document is within the item's error budget of it (insertions, deletions
and substitutions of characters).  The budget is a fixed share of the item's
length.  By the pigeonhole principle, an item cut into one piece more than its
budget has at least one piece left intact in any such stretch.  So all pieces
of all items are looked up in one pass over each text (Aho-Corasick), and only
around exact piece hits is the edit distance computed, with Myers' bit-parallel
algorithm on integers as wide as the item.

Scale: documents are read once per block of test items and are never shuffled.
A block holds at most ``BLOCK_CHARS`` characters of items, which bounds what is
sent to the executors; larger test sets take more passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.05
BLOCK_CHARS = 2_000_000


def normalized(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item cut into ``budget + 1`` pieces of almost equal length, each with its offset."""
    cuts = [i * len(item) // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between the item and any substring of the text, and where that substring ends."""
    size, masks = len(item), {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    every, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = every, 0, size, (size, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        more = down | (every & ~(horizontal | up))
        less = up & horizontal
        score += bool(more & last) - bool(less & last)
        more, less = more << 1 & every, less << 1 & every
        up = less | (every & ~(vertical | more))
        down = more & vertical
        if score < best[0]:
            best = (score, end)
    return best


class Matcher:
    """Looks for a block of items in one text after another."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(key, text, int(len(text) * error_rate)) for key, text in items]
        self.automaton = ahocorasick.Automaton()
        posted: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            for offset, piece in pieces(text, budget):
                posted.setdefault(piece, []).append((number, offset))
        for piece, places in posted.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item key, edit distance, end of the match) for every item within its budget."""
        starts: dict[int, set[int]] = {}
        for end, (length, places) in self.automaton.iter(text) if self.items else ():
            for number, offset in places:
                starts.setdefault(number, set()).add(end + 1 - length - offset)
        for number, found in starts.items():
            key, item, budget = self.items[number]
            windows: list[list[int]] = []
            for start in sorted(found):
                low, high = max(0, start - budget), start + len(item) + budget
                if windows and low <= windows[-1][1]:
                    windows[-1][1] = high
                else:
                    windows.append([low, high])
            best = (budget + 1, 0)
            for low, high in windows:
                distance, end = closest(item, text[low:high])
                best = min(best, (distance, low + end))
            if best[0] <= budget:
                yield key, *best


@lru_cache(maxsize=2)
def _matcher(items: tuple[tuple[int, str], ...], error_rate: float) -> Matcher:
    return Matcher(list(items), error_rate)


def _search_block(docs: DataFrame, items: tuple[tuple[int, str], ...], error_rate: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(shared.value, error_rate)
        for batch in batches:
            rows = [(doc.as_py(), *found) for doc, text in zip(*batch.columns)
                    for found in matcher.search(normalized(text.as_py()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                ["doc_id", "item_id", "distance", "match_end"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, item_id long, distance int, match_end int")


def leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
          block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs`` and distinct test item found in it.

    Returns doc_id, item_id, distance (edits of the closest match) and
    match_end (its end in the normalised text).  Case and the kind of white
    space don't count.  Null and blank items match nothing; null and empty
    texts contain nothing; an item too short to have a budget must occur as it
    is.  Repeated documents return once each, repeated items once per document.
    """
    return reduce(DataFrame.union, [_search_block(docs, items, error_rate) for items in _blocks(benchmark, block_chars)])


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[tuple[int, str], ...]]:
    """The distinct, normalised items in blocks of about ``block_chars`` characters; one empty block if there are none."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.trim("text") != "").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        yield tuple(sorted({(r.item_id, normalized(r.text)) for r in rows if normalized(r.text)},
                           key=lambda item: (item[0] is None, item)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` in which no test item was found, with their columns as they were.

    Every row is judged by its own text, so it does not matter whether doc_ids are
    missing or repeated.  Rows are filtered where they are read and never shuffled.
    """
    for items in _blocks(benchmark, block_chars):
        docs = _clean_rows(docs, items, error_rate)
    return docs


def _clean_rows(docs: DataFrame, items: tuple[tuple[int, str], ...], error_rate: float) -> DataFrame:
    shared, at = docs.sparkSession.sparkContext.broadcast(items), docs.columns.index("text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(shared.value, error_rate)
        for batch in batches:
            clean = [next(matcher.search(normalized(text.as_py())), None) is None for text in batch.column(at)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(work, docs.schema)
