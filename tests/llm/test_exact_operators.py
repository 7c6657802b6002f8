"""Operators with one right answer, against plain versions of the same rules."""

import itertools
import math
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from weblogs.llm import decontaminate, mixture, outliers, shards, simhash

SCHEMA = "doc_id long, text string"
ids = lambda df: Counter(r.doc_id for r in df.select("doc_id").collect())


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [20_000, 3])
def test_near_duplicates_match_all_pairs(odd, odd_rows, block):
    prints = [plain_fingerprint(r[1]) for r in odd_rows]
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            group = [group[a] if g == group[b] else g for g in group]
    least = defaultdict(lambda: math.inf)
    for g, r in zip(group, odd_rows):
        least[g] = min(least[g], math.inf if r[0] is None else r[0])
    expected = Counter((r[0], f"{p:016x}", least[g]) for r, p, g in zip(odd_rows, prints, group))
    got = simhash.near_duplicate_groups(odd, 4, 4, block=block).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == expected


def test_chains_of_close_fingerprints_are_one_group(spark):
    values = [0b1111 << 4 * i for i in range(12)]
    chain = [sum(values[:i]) for i in range(13)]
    far = [v ^ ((1 << 64) - (1 << 50)) for v in chain[:5]]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = spark.createDataFrame([(signed(v),) for v in chain + far], "fingerprint long")
    for block in (20_000, 4):
        found = simhash.links(rows, 4, block).collect()
        roots = {signed(v): signed(v) for v in chain + far}
        for a, b in found:
            roots = {k: roots[a] if v == roots[b] else v for k, v in roots.items()}
        assert len({roots[signed(v)] for v in chain}) == 1
        assert len(set(roots.values())) == 2


def test_index_meets_every_pair_with_enough_shared_bytes():
    for shared in range(1, 9):
        chosen = simhash.index_positions(shared)
        assert all(any(set(c) <= set(s) for c in chosen) for s in itertools.combinations(range(8), shared))


def test_keep_first_keeps_one_of_each_group(odd, odd_rows, empty):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(odd).collect()}
    kept = simhash.keep_first(odd)
    assert kept.columns == odd.columns
    assert set(ids(kept)) == {None} | {k for k, v in groups.items() if k == v}
    assert simhash.keep_first(empty).count() == 0


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row, before = [i], row
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_matches_the_table_of_distances():
    texts = ["", "a", "kitten sitting", "the cat sat on the mat", "xxabcdexx", "aaaaaaa", "mississippi river"]
    for item, text in itertools.product(texts[1:], texts):
        assert decontaminate.closest(item, text)[0] == plain_distance(item, text)


def test_leaks_match_plain_search(spark, odd, odd_rows, empty):
    """Made-up test items: taken from texts as they are, with edits within the budget, and beyond it."""
    source = odd_rows[7][1]
    item = source[20:220]
    items = [(1, item), (2, item[:50] + "#" + item[51:120] + item[122:]), (3, re.sub("[aeiou]", "#", item)),
             (4, None), (5, "  "), (1, item), (6, odd_rows[4][1][-150:].upper().replace(" ", "\n"))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    norm = decontaminate.normalized
    expected = Counter()
    for doc, text, *_ in odd_rows:
        for key, passage in set(items):
            if norm(passage) and len(text or "") < 2000:
                distance = plain_distance(norm(passage), norm(text))
                if distance <= int(len(norm(passage)) * decontaminate.ERROR_RATE):
                    expected[doc, key, distance] += 1
    expected[4, 6, 0] += 1
    for size in (decontaminate.BLOCK_CHARS, 200):
        found = decontaminate.leaks(odd, benchmark, block_chars=size).collect()
        assert Counter((r.doc_id, r.item_id, r.distance) for r in found) == expected
    assert {1, 2, 6} == {key for _, key, _ in expected}
    clean = decontaminate.without_leaks(odd, benchmark)
    assert clean.columns == odd.columns
    assert set(ids(clean)) == {r[0] for r in odd_rows} - {doc for doc, *_ in expected}
    assert decontaminate.leaks(odd, benchmark.limit(0)).count() == decontaminate.leaks(empty, benchmark).count() == 0


def plain_targets(sizes, weights, most):
    """Share by weight, cut what is over the limit, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, full = float(sum(sizes.values())), {}
    while True:
        open_ = [s for s in order if s not in full]
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not over:
            return full | {s: left * weight[s] / total for s in open_}
        full |= {s: most * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(full.values())


@pytest.mark.parametrize("sizes", [
    {"a": 1000, "b": 10, "c": 500, "d": 20, None: 7}, {"a": 5}, {"a": 0, "b": 4}, {"b": 1, "a": 1, "c": 1000},
    {f"s{i:02}": i * i + 1 for i in range(30)}])
def test_targets_match_repeated_sharing(spark, sizes):
    docs = spark.createDataFrame([(s, "w " * n) for s, n in sizes.items()], "source string, text string")
    got = {r.source: r.target for r in mixture.source_targets(docs).collect()}
    assert got == pytest.approx(plain_targets(sizes, (5, 2, 1), 3))


def test_mix_comes_near_its_targets(spark, odd, empty):
    docs = spark.createDataFrame([(i, "w " * (50 + i % 90), f"s{i % 3}") for i in range(6000)],
                                 "doc_id long, text string, source string")
    taken = defaultdict(int)
    rows = mixture.mixed(docs).collect()
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.row.source] += r.size * r.copies
    for source, target in {(r.row.source, r.target) for r in rows}:
        assert taken[source] == pytest.approx(target, rel=0.05)
    mix = mixture.take_mix(odd)
    assert mix.columns == odd.columns
    assert ids(mix) == ids(mixture.take_mix(odd))
    assert mixture.mixed(odd).count() == odd.count()
    assert mixture.take_mix(empty).count() == 0


def test_shards_hold_every_row_within_the_limit(spark, odd, empty):
    """Also with a text over the limit, one doc_id on a third of all rows, and hashes that need many more bits."""
    rows = [(i if i % 3 else 0, "t" * (i % 50)) for i in range(3000)] + [(-1, "x" * 9000)] + [(-2, "same" * 20)] * 200
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes, told, texts = defaultdict(int), {}, defaultdict(set)
    got = shards.assign_shards(docs, limit_bytes=1000).collect()
    for r in got:
        sizes[r.shard] += len(r.text)
        told[r.shard] = r.shard_bytes
        texts[r.shard].add((r.doc_id, r.text))
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    assert told == sizes
    assert all(size <= 1000 or len(texts[s]) == 1 for s, size in sizes.items())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert shards.assign_shards(odd).columns == [*odd.columns, "shard", "shard_bytes"]
    assert ids(shards.assign_shards(odd, 5000)) == ids(odd)
    assert shards.assign_shards(empty).count() == 0


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_match_plain_counts(spark, odd_rows):
    """Repeating, overlapping and symbol-ridden made-up texts as well."""
    more = ["a b c a b c a b", "a a a a", "a a a", "a b c x a b c y b c x", "# a\n# a\n\n \n# a $%", "a b c\nd a b c", "x y"]
    rows = [(r[0], r[1]) for r in odd_rows] + [(1000 + i, t) for i, t in enumerate(more)]
    got = outliers.text_statistics(spark.createDataFrame(rows, SCHEMA), "doc_id").collect()
    assert Counter(tuple(r) for r in got) == Counter((i, *plain_statistics(t)) for i, t in rows)


def test_leaks_are_dropped_row_by_row(spark):
    """A leaked text without doc_id goes; a clean one that shares its doc_id with a leaked one stays."""
    item = "what is the name of the longest river that runs through three countries"
    rows = [(None, "so " + item), (1, item), (1, "a clean text"), (None, None), (2, item.replace("river", "rover"))]
    benchmark = spark.createDataFrame([(5, item), (6, "another question nobody answered yet")], "item_id long, text string")
    for size in (100_000, 20):
        kept = decontaminate.without_leaks(spark.createDataFrame(rows, SCHEMA), benchmark, block_chars=size)
        assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a clean text"), (None, None)]
        assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
