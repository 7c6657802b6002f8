"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers encode a whole text, led by a space.  Wherever a token of either
ends at the same byte, the tokens before form a group, and the two last ones are
linked.  How often a pair of ids is linked in the whole corpus tells which token
stands for which, as needed to carry over embeddings or to compare models.

1. Ends that both tokenizers share right before tokens that begin with a space
   cut a text into windows of a word or so.  The same windows come again and
   again, so the alignment written out for one is remembered under its token ids.
2. Two linked tokens end at the same byte of a text, so the bytes of one end with
   those of the other.  All such pairs are listed from the vocabularies, and
   links are stored and counted by their number in that list.
3. The counts, one number a listed pair, go to every task, which adds them up over
   the stored links.  No text is read or encoded twice.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.session import materialize

#: How byte-level BPE splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Windows that a task remembers, and the longest alignment of one.
MOST_WINDOWS, LONGEST = 200_000, 200
#: Texts encoded at once.
SLICE = 64
FOUND = "n_a long, n_b long, n_groups long, groups string, groups_sha256 string, links array<int>"


def byte_level() -> dict[str, int]:
    """The byte behind every character of a byte-level vocabulary: printable ones stand for themselves, others follow from 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """The bytes of every token id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def ids(self) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for number, token in enumerate(self.tokens):
            found.setdefault(token, []).append(number)
        return found


class Aligner:
    """A byte-level BPE (a), a piece model (b), and the windows aligned so far."""

    def __init__(self, byte_bpe: bytes, pieces: bytes):
        of_char = byte_level()
        vocabulary = json.loads(byte_bpe)["model"]["vocab"]
        ranks = {bytes(of_char[c] for c in token): rank for token, rank in vocabulary.items() if set(token) <= of_char.keys()}
        # Ids of byte-level BPE follow the order of its merges, so they serve as ranks.
        self.encode_a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.encode_b = model.encode
        by_rank = {rank: token for token, rank in ranks.items()}
        self.a = Vocabulary([by_rank.get(i, b"") for i in range(max(by_rank) + 1)])
        self.b = Vocabulary([bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                             for i, piece in enumerate(map(model.id_to_piece, range(model.vocab_size())))])
        self.pairs = self._pairs()
        self.windows: dict[tuple[bytes, bytes], str] = {}
        self.digits = list(map(str, range(max(len(self.a.tokens), len(self.b.tokens)))))

    def _pairs(self) -> np.ndarray:
        """All pairs of ids of which one token ends with the other, as sorted numbers ``a * size of b + b``."""
        many, found, ids_a, ids_b = len(self.b.tokens), set(), self.a.ids(), self.b.ids()
        for b, token in enumerate(self.b.tokens):
            found.update(a * many + b for at in range(len(token)) for a in ids_a.get(token[at:], ()))
        for a, token in enumerate(self.a.tokens):
            found.update(a * many + b for at in range(len(token)) for b in ids_b.get(token[at:], ()))
        return np.array(sorted(found))

    def align(self, texts: list[bytes]) -> list[tuple[int, int, str, np.ndarray] | None]:
        """Tokens of either kind, groups and links of every text; None where the tokens don't spell it."""
        plain = [text.decode(errors="replace") for text in texts]
        return [self._aligned(text, p, self.encode_a(" " + p), b)
                for text, p, b in zip(texts, plain, self.encode_b(plain, num_threads=1))]

    def _aligned(self, text: bytes, plain: str, ids_a: list[int], ids_b: list[int]) -> tuple[int, int, str, np.ndarray] | None:
        many = len(self.b.tokens)
        # Byte-level tokens spell any valid text; pieces are made from a normalised one.
        if not text or b"".join(map(self.b.tokens.__getitem__, ids_b)) != b" " + text or "\ufffd" in plain and plain.encode() != text:
            return None
        a, b = np.array(ids_a, np.uint32), np.array(ids_b, np.uint32)
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        ending = np.zeros(len(text) + 2, np.int8)
        ending[ends_a] = 1
        ending[ends_b] += 1
        last_a, last_b = np.flatnonzero(ending[ends_a] == 2), np.flatnonzero(ending[ends_b] == 2)
        links = np.searchsorted(self.pairs, a[last_a].astype(np.int64) * many + b[last_b]).astype(np.int32)

        anchors = self.a.spaced[a[last_a[:-1] + 1]] & self.b.spaced[b[last_b[:-1] + 1]]
        cuts = np.r_[0, np.flatnonzero(anchors) + 1, len(links)]
        from_a, from_b = np.r_[0, last_a + 1], np.r_[0, last_b + 1]
        bytes_a, bytes_b, cuts_a, cuts_b = a.tobytes(), b.tobytes(), (4 * from_a[cuts]).tolist(), (4 * from_b[cuts]).tolist()
        windows = [(bytes_a[i:j], bytes_b[k:m]) for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        found = list(map(self.windows.get, windows))
        from_a, from_b, cuts = from_a.tolist(), from_b.tolist(), cuts.tolist()
        digits_a, digits_b = (list(map(self.digits.__getitem__, ids)) for ids in (ids_a, ids_b))
        for n in [n for n, known in enumerate(found) if known is None]:
            groups = slice(cuts[n], cuts[n + 1] + 1)
            found[n] = written(digits_a, from_a[groups], digits_b, from_b[groups])
            if len(self.windows) >= MOST_WINDOWS:
                self.windows.clear()
            if len(found[n]) <= LONGEST:
                self.windows[windows[n]] = found[n]
        return len(a), len(b), ";".join(found), links


def written(a: list[str], from_a: list[int], b: list[str], from_b: list[int]) -> str:
    """The groups that begin at the given places, up to the last one, as in ``1,2|3;4|5,6``."""
    return ";".join([
        f"{a[i]}|{b[k]}" if j - i == m - k == 1 else f"{','.join(a[i:j])}|{','.join(b[k:m])}"
        for i, j, k, m in zip(from_a, from_a[1:], from_b, from_b[1:])])


def without_collector(function, *values):
    """Call a function that makes many small objects but no cycles, and so has nothing for the garbage collector to find."""
    gc.disable()
    try:
        return function(*values)
    finally:
        gc.enable()


@lru_cache(maxsize=1)
def _aligner(byte_bpe: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_bpe, pieces)


def aligned(docs: DataFrame, byte_bpe: str, pieces: str, with_groups: bool = False) -> DataFrame:
    """The token alignment of every row of ``docs``, with its columns but the text.

    ``byte_bpe`` is the path of a byte-level BPE tokenizer (JSON), ``pieces`` that of
    a piece model; the files are read on the driver.  Adds n_a and n_b (tokens),
    n_groups, n_links, n_best (links whose pair has the most links that its b token
    has with any token in all ``docs``), count_sum (of every link, how often its pair
    is linked in all ``docs``), links (numbers of pairs), groups_sha256, and groups:
    the ids as in ``1,2|3;4|5,6``, null unless ``with_groups``.

    Strings of special tokens are plain text.  A text that is null or empty, or that
    its tokens don't spell byte by byte, has no tokens: its numbers are 0 and its
    digest is empty.  Rows are aligned one by one, repeated ones too.  Columns of
    the same names are replaced.
    """
    files = docs.sparkSession.sparkContext.broadcast((Path(byte_bpe).read_bytes(), Path(pieces).read_bytes()))
    added = [field.split()[0] for field in FOUND.split(", ")]
    kept = [c for c in docs.columns if c not in ("text", "n_links", "n_best", "count_sum", *added)]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("text").cast("binary").alias("text"))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            found = []
            for one in chain.from_iterable(without_collector(aligner.align, [text.as_py() or b"" for text in batch.column(1).slice(start, SLICE)])
                                           for start in range(0, batch.num_rows, SLICE)):
                found.append((*one[:2], len(one[3]), one[2] if with_groups else None, sha256(one[2].encode()).hexdigest(), one[3])
                             if one else (0, 0, 0, "" if with_groups else None, "", []))
            columns = zip(*found) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["row", *added])

    links = materialize(rows.mapInArrow(align, f"row {rows.schema['row'].dataType.simpleString()}, {FOUND}"), "token-links")
    pairs, many = _aligner(*files.value).pairs, len(_aligner(*files.value).b.tokens)
    counts = _counts(links, len(pairs))
    highest = np.zeros(many, np.int64)
    np.maximum.at(highest, pairs % many, counts)
    weights = docs.sparkSession.sparkContext.broadcast((counts, counts == highest[pairs % many]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = weights.value
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            links, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            ends = np.r_[0, np.cumsum(sizes)]
            sums = [np.diff(np.r_[0, np.cumsum(values[links])][ends]) for values in (counts, best.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (sizes.astype(np.int64), *sums[::-1]))],
                                             [*batch.schema.names, "n_links", "n_best", "count_sum"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, {FOUND}, n_links long, n_best long, count_sum long"
    return links.mapInArrow(weigh, schema).select("row.*", *added, "n_links", "n_best", "count_sum")


def _counts(links: DataFrame, many: int) -> np.ndarray:
    """How often each listed pair is linked; every task adds up its own links first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(many, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=many)
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts[pairs])], ["pair", "n"])

    found = links.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(many, np.int64)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts
