"""Finding licence notices by an exact set-similarity join of text blocks with templates.

A template is found in a block if the block holds at least the share ``LEAST``
of the template's different words.  Blocks are runs of words, twice as long as
their templates at least and overlapping by half, so every place where a notice
may stand lies within one block.

Words are ordered by how many documents hold them, rarest first.  A template
that shares ``need`` of its ``n`` words with a block shares one of its first
``n - need + 1``, so only blocks around those words are looked at (prefix
filter).  Blocks with too few words are passed over (length filter), and so are
those where too few of the template's words can follow the first shared one
(positional filter).  What remains is verified by counting.

Templates are a stated list with a checked size, which every task gets whole.
Documents are read twice, once to count words and once to find notices; none of
their rows is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.llm.license_notices import NOTICES

#: Words of lower-cased UTF-8: ASCII letters and digits, and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
LEAST = 0.8
SHORTEST_BLOCK = 16
#: All templates together, so that their index stays small in every task.
MOST_TEMPLATE_WORDS = 1_000_000
PLACE = "label string, word long"
BLOCK = "label string, template int, first long, last long, shared int, containment double, best boolean"
FOUND = f"n_words long, places array<struct<{PLACE}>>, blocks array<struct<{BLOCK}>>"


def words_of(text: bytes | None) -> list[bytes]:
    return WORD.findall((text or b"").lower())


def document_counts(docs: DataFrame, words: set[bytes]) -> Counter[bytes]:
    """How many rows of ``docs`` hold each of the given words; at most one number a word reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                         ["word", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return Counter({bytes(word): n for word, n in counts.groupBy("word").agg(F.sum("n")).collect()})


class TemplateIndex:
    """Templates by the words of their prefixes, for finding them in the words of a text."""

    def __init__(self, templates: list[tuple[str, str]], counts: Counter[bytes], least: float):
        self.templates = []
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        for number, (label, text) in enumerate(templates):
            words = words_of(text.encode())
            ordered = sorted(set(words), key=lambda w: (counts[w], w))
            need, size = max(1, ceil(least * len(ordered) - 1e-9)), SHORTEST_BLOCK
            while size < 2 * len(words):
                size *= 2
            self.templates.append((label, frozenset(ordered), need, size))
            for at, word in enumerate(ordered[:len(ordered) - need + 1]):
                self.prefixes.setdefault(word, []).append((number, at))

    def blocks(self, words: list[bytes]) -> list[dict]:
        """Every block of ``words`` that holds enough of a template, by template and place."""
        candidates: dict[tuple[int, int], int] = {}
        for place in [i for i, word in enumerate(words) if word in self.prefixes]:
            for number, at in self.prefixes[words[place]]:
                half = self.templates[number][3] // 2
                for start in {max(0, place // half - 1) * half, place // half * half}:
                    candidates[number, start] = min(at, candidates.get((number, start), at))
        found = []
        for (number, start), at in sorted(candidates.items()):
            label, template, need, size = self.templates[number]
            block = words[start:start + size]
            if len(block) < need or len(template) - at < need:
                continue
            shared = len(template.intersection(block))
            if shared >= need:
                found.append({"label": label, "template": number, "first": start, "last": start + len(block) - 1,
                              "shared": shared, "containment": shared / len(template), "best": False})
        taken = bytearray(len(words))
        for block in sorted(found, key=lambda b: (-b["shared"], -b["containment"])):
            if taken.find(1, block["first"], block["last"] + 1) < 0:
                taken[block["first"]:block["last"] + 1] = b"\1" * (block["last"] + 1 - block["first"])
                block["best"] = True
        return found


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[dict]:
    """Where the words of a phrase stand in a row, by place."""
    by_last: dict[bytes, list[tuple[list[bytes], str]]] = {}
    for phrase, label in phrases.items():
        parts = phrase.encode().split()
        by_last.setdefault(parts[-1], []).append((parts, label))
    return [{"label": label, "word": i - len(parts) + 1}
            for i in [i for i, word in enumerate(words) if word in by_last]
            for parts, label in by_last[words[i]] if i + 1 >= len(parts) and words[i - len(parts) + 1:i + 1] == parts]


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                    least: float = LEAST) -> DataFrame:
    """``docs`` with what their texts say about licences; columns of the same names are replaced.

    Adds n_words; places, where a phrase stands, with its label and first word
    (counted from 0); and blocks, the runs of words that hold at least the share
    ``least`` of a template, with its label and number, the first and last word,
    and the number and share of its words.  Where blocks overlap, as those of
    similar notices do, the one with most of a template's words is the ``best``.
    ``templates`` are pairs of label and text.  A null text counts as empty; every row is judged by itself, so repeated
    rows and missing doc_ids make no difference.
    """
    vocabulary = {word for _, text in templates for word in words_of(text.encode())}
    if sum(len(text.split()) for _, text in templates) > MOST_TEMPLATE_WORDS or not all(words_of(t.encode()) for _, t in templates):
        raise ValueError(f"templates need words, {MOST_TEMPLATE_WORDS} at most in all")
    index = TemplateIndex(templates, document_counts(docs, vocabulary), least)
    kept = [c for c in docs.columns if c not in ("n_words", "places", "blocks")]
    rows = docs.select(F.struct(*kept).alias("row"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).field("text").cast(pa.binary()):
                words = words_of(text.as_py())
                found.append((len(words), phrase_places(words, phrases), index.blocks(words)))
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, KINDS))],
                ["row", "n_words", "places", "blocks"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, {FOUND}"
    return rows.mapInArrow(find, schema).select("row.*", "n_words", "places", "blocks")


KINDS = (
    pa.int64(),
    pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])),
    pa.list_(pa.struct([("label", pa.string()), ("template", pa.int32()), ("first", pa.int64()), ("last", pa.int64()),
                        ("shared", pa.int32()), ("containment", pa.float64()), ("best", pa.bool_())])),
)
