"""Small made-up documents with the odd rows that every operator has to take."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank, very long, repeated, one without a doc_id; an extra column named ``row``."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = [text(rng.randint(60, 200)) for _ in range(60)]
    texts = [None, "", " \t\n ", "word", text(30_000), *base, base[0], base[1] + " end", "x" * 5000, "\n".join(base[:3]),
             "a b c " * 100, "Ünï © 😀 текст\n\nline\r\nline\r\n"]
    rows = [(i, t, (None, "en", "de")[i % 3], ("a", "a", "b", None)[i % 4], len(t) if t else None, f"extra {i}")
            for i, t in enumerate(texts)]
    return [*rows, rows[10], rows[0], (None, base[5], "en", "a", None, None), (12, base[9], None, None, 3, "same id")]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
