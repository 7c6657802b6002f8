"""Token alignments against encoding with each tokenizer's own library and comparing all ends."""

import json
import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from weblogs.llm import alignment

NAMES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
ODD = ["", None, "a", " a  b\n\n c\t", "x" * 3000, "▁mark", "<|endoftext|> <s> </s> <unk>", "Ünï 😀 日本語 текст\r\n",
       "it's 1,234.50 we'll", "the cat and the dog", "the cat and the dog", "\x00\x85  ᠎ ﻿", "١٢٣ ²³ ⅷ"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in NAMES]


def by_ends(texts, files):
    """Counts, groups and linked ids of every text."""
    model, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    model.encode_special_tokens = True
    of_char = alignment.byte_level()
    tokens = {i: bytes(of_char.get(c, 0) for c in t) for t, i in json.load(open(files[0]))["model"]["vocab"].items()}
    spelled = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        a, b, want = model.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or ""), f" {text}".encode()
        if not text or b"".join(map(tokens.get, a)) != want or b"".join(map(spelled, b)) != want:
            yield 0, 0, [], []
            continue
        ends_a = {len(b"".join(map(tokens.get, a[:i]))): i for i in range(len(a) + 1)}
        ends_b = {len(b"".join(map(spelled, b[:i]))): i for i in range(len(b) + 1)}
        both = sorted(ends_a.keys() & ends_b.keys())
        groups = [(a[ends_a[i]:ends_a[j]], b[ends_b[i]:ends_b[j]]) for i, j in zip(both, both[1:])]
        yield len(a), len(b), groups, [(x[-1], y[-1]) for x, y in groups]


def test_alignment_equals_comparing_all_ends(spark, files, odd_rows):
    texts = ODD + [row[1] for row in odd_rows if len(row[1] or "") < 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS links", "2 AS row")
    result = {r.doc_id: r for r in alignment.aligned(docs, *files, with_groups=True).collect()}
    want = list(by_ends(texts, files))
    pairs = Counter(link for *_, links in want for link in links)
    highest = Counter()
    for (_, b), n in pairs.items():
        highest[b] = max(highest[b], n)
    for doc, (n_a, n_b, groups, links) in enumerate(want):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        row = result[doc]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == (n_a, n_b, len(groups), len(links), text), texts[doc]
        assert row.groups_sha256 == (sha256(text.encode()).hexdigest() if n_a else "")
        assert row.n_best == sum(pairs[x] == highest[x[1]] for x in links) and row.count_sum == sum(pairs[x] for x in links)


def test_every_character_is_encoded_as_by_the_tokenizer_itself(files):
    """Both libraries must agree on which characters are letters, digits and white space."""
    aligner = alignment.Aligner(*(open(name, "rb").read() for name in files))
    model = Tokenizer.from_file(files[0])
    characters = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(characters), 64):
        text = "".join(f" a{c}1 {c}{c} b" for c in characters[at:at + 64])
        assert aligner.encode_a(text) == model.encode(text, add_special_tokens=False).ids, hex(at)


def test_empty_table(spark, empty, files):
    assert alignment.aligned(empty, *files).count() == 0
