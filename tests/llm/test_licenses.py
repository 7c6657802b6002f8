"""Licence notices against comparing every block with every template."""

import random
import re
from math import ceil

from weblogs.llm import licenses
from weblogs.llm.license_notices import NOTICES

MIT = next(text for label, text in NOTICES if label == "mit")
SCHEMA = "doc_id long, text string, blocks string"


def every_block(text, least):
    """Template and first word of every block that holds enough of a template."""
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = set()
    for number, (_, template) in enumerate(NOTICES):
        wanted = re.findall("[a-z0-9]+", template.lower())
        size = licenses.SHORTEST_BLOCK
        while size < 2 * len(wanted):
            size *= 2
        found |= {(number, start) for start in range(0, len(words), size // 2)
                  if len(set(wanted) & set(words[start:start + size])) >= ceil(least * len(set(wanted)) - 1e-9)}
    return found


def test_blocks_equal_comparing_all(spark):
    """Made-up texts around notices with words left out."""
    rng, rows = random.Random(5), []
    filler = [w for _, text in NOTICES for w in text.split()] + ["été", "zu", "17"] * 40
    for doc in range(120):
        notice = rng.choice(NOTICES)[1].split()
        kept = [w for w in notice if rng.random() > rng.choice([0, 0.1, 0.25])]
        words = [rng.choice(filler) for _ in range(rng.randint(0, 90))]
        at = rng.randint(0, len(words))
        rows.append((doc, " ".join(words[:at] + kept + words[at:]), "x"))
    for least in (0.8, 0.5):
        result = licenses.license_notices(spark.createDataFrame(rows, SCHEMA), least=least).collect()
        want = {doc: every_block(text, least) for doc, text, _ in rows}
        assert any(want.values())
        assert {r.doc_id: {(b.template, b.first) for b in r.blocks} for r in result} == want


def test_labels_of_notices_and_phrases(spark):
    texts = {
        1: "x\n" * 300 + MIT.replace(" ", "\n  ").upper(),
        2: "Licensed under CC BY-NC 4.0.",
        3: "Released under the MIT License, and under the  mit-license",
        4: "Free of charge, to any person: a copy of the notice.",
        5: "Licensed under CC BY 4.0",
    }
    result = licenses.license_notices(spark.createDataFrame([(*row, "") for row in texts.items()], SCHEMA))
    best = {r.doc_id: {b.label for b in r.blocks if b.best} for r in result.collect()}
    assert best == {1: {"mit"}, 2: {"cc-by-nc"}, 3: set(), 4: set(), 5: {"cc-by"}}
    assert [p.word for r in result.collect() if r.doc_id == 3 for p in r.places] == [3, 8]


def test_odd_rows(spark, odd, empty):
    rows = licenses.license_notices(odd).collect()
    assert len(rows) == odd.count() and {r.n_words for r in rows if not r.text} == {0}
    assert all(not r.places and not r.blocks for r in rows) and {"row", "lang"} <= set(rows[0].asDict())
    assert licenses.license_notices(empty).count() == 0
