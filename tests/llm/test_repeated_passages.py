"""Removal of repeated passages against a plain search for every string."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from weblogs.llm import suffixes
from weblogs.llm.suffixes import LENGTH


def plain(rows):
    """Kept bytes of each (doc_id, text), with every string of LENGTH bytes looked up among all earlier ones."""
    texts = sorted({(i, (t or "").encode()) for i, t in rows}, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, kept = set(), {}
    for doc, data in texts:
        covered = np.zeros(len(data), bool)
        for start in range(len(data) - LENGTH + 1):
            string = data[start:start + LENGTH]
            if string in seen:
                covered[start:start + LENGTH] = True
            seen.add(string)
        runs = int(np.diff(np.r_[0, covered.astype(int)]).clip(0).sum())
        kept[doc, data] = (len(data), int(covered.sum()), runs, np.frombuffer(data, np.uint8)[~covered].tobytes())
    return Counter((i, *kept[i, (t or "").encode()]) for i, t in rows)


def removed(df):
    return Counter((r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in df.collect())


@pytest.mark.parametrize("limits", [(), (700,), (700, 20)])
def test_removed_bytes_match_plain_search(spark, odd_rows, limits):
    """Shared passages in many contexts, near copies, periodic texts.

    Small shards make anchors span several; few strings in memory make them pass most on.
    """
    rng = random.Random(11)
    text = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage, start = text(260), text(99)
    rows = [(r[0], r[1]) for r in odd_rows if r[0] != 12]
    rows += [(100 + i, text(rng.randint(0, 150)) + passage[rng.randint(0, 90):] + text(80)) for i in range(40)]
    rows += [(200, start + "x"), (201, start + "y"), (202, start + "x"), (203, "ab" * 400), (204, "b" * 99), (205, "b" * 101)]
    rows += [(206, rows[10][1][:150] + "#" + rows[10][1][150:]), (207, passage + passage)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert removed(suffixes.without_repeats(docs, *limits)) == plain(rows)


@pytest.mark.parametrize("limits", [(), (200, 20)])
def test_a_repeated_row_keeps_its_passages(spark, limits):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage, own = text(300), text(150)
    rows = [(1, own + passage), (1, own + passage), (2, text(150) + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = removed(suffixes.without_repeats(docs, *limits))
    assert got == plain(rows)
    assert sorted(r[2] for r in got.elements()) == [0, 0, 300]


def test_a_stretch_that_comes_again_is_no_repeat():
    shards, row = suffixes._Shards(1000, 1000), (5, 1, 0, 1, 1, b"x" * LENGTH)
    spans = [batch for again in (row, row, (5, 2, 7, 1, 2, row[5])) for batch in shards.add(again)] + list(shards.close())
    assert [r["text_key"] for batch in spans for r in batch.to_pylist()] == [2]


def test_no_rows(empty):
    assert suffixes.without_repeats(empty).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    data = np.r_[rng.integers(97, 100, 1500), np.full(200, 97), rng.integers(97, 99, 300)].astype(np.uint8)
    text = data.tobytes()
    order, tied = suffixes.suffix_array(data, 128)
    assert [text[i:i + 128] for i in order] == sorted(text[i:i + 128] for i in range(len(text)))

    def shared(a, b):
        return next((k for k in range(LENGTH) if text[a + k:a + k + 1] != text[b + k:b + k + 1] or a + k >= len(text)), LENGTH)

    assert suffixes.common_prefixes(data, order, tied, LENGTH).tolist()[1:] == [shared(a, b) for a, b in zip(order[1:], order)]


def test_equal_strings_meet_at_every_width():
    rng = random.Random(5)
    passage = bytes(rng.choice(b"abcd") for _ in range(150))
    texts = [bytes(rng.choice(b"abcd") for _ in range(n)) + passage + bytes(rng.choice(b"abcd") for _ in range(60)) for n in (70, 93)]
    for width in (43, 22, 11, 6, 3, 2, 1):
        hashes = {}
        for text in texts:
            for _, start, strings in zip(*(x.tolist() for x in suffixes.anchored(text))):
                stretch, covered = text[start:start + strings + LENGTH - 1], 0
                for key, first, count in suffixes.narrower(stretch, strings, width):
                    assert first == covered and 0 < count <= width
                    covered += count
                    for at in range(first, first + count):
                        hashes.setdefault(stretch[at:at + LENGTH], set()).add(key)
                assert covered == strings
        assert all(len(keys) == 1 for keys in hashes.values())


def test_a_task_sends_a_common_passage_once():
    """Many documents quote one passage; the task that holds its anchors must not get all of them."""
    rng = random.Random(7)
    text = lambda n: bytes(rng.choice(b"abcdefgh") for _ in range(n))
    passage = text(400)
    texts = [text(120) + passage + text(120) for _ in range(50)]
    anchors = suffixes.anchored(passage)[0].tolist()

    def sent(docs):
        batch = pa.RecordBatch.from_arrays(
            [pa.array(docs), pa.array(range(50)), pa.array(texts), pa.array([anchors] * 50)], ["doc_id", "text_key", "text", "anchors"])
        rows = [r["stretch"] for b in suffixes._stretches(iter([batch])) for r in b.to_pylist()]
        return Counter(s for s in rows if s and s in passage)

    once = sent(range(50))
    assert once and set(once.values()) == {1}
    # In descending order each text holds the earliest place so far, so all of them are needed.
    assert max(sent(range(50, 0, -1)).values()) == 50
