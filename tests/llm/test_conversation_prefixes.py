"""Prefix trees against counting every prefix in plain Python."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from weblogs.llm import tries

SCHEMA = "conv_id long, turn int, role string, text string, row string"


def by_counting(conversations):
    """Every prefix of the conversations, given as conv_id and turns of role and text."""
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    return sorted(
        (min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else -1, len(convs), children[prefix], leaves[prefix],
         saved[prefix], sha256(",".join(str(c) for c in sorted(convs) if conversations[c] == prefix).encode()).hexdigest())
        for prefix, convs in members.items())


def found(nodes):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in nodes.collect())


@pytest.fixture(scope="module")
def chats():
    """Made-up chats that branch, stop early, repeat each other and go on for long."""
    rng, chats = random.Random(3), {}
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no", "ünï", "a longer answer", "\n"]))
    for conv in range(300):
        earlier = chats[rng.randrange(conv)] if conv and rng.random() < 0.8 else ()
        chats[conv] = earlier[:rng.randint(0, 6)] + tuple(turn() for _ in range(rng.randint(0, 3))) or (turn(),)
    return chats | {300 + i: chats[7] for i in range(200)} | {900: tuple(turn() for _ in range(700))}


@pytest.mark.parametrize("shard_turns", [1_000_000, 900, 40])
def test_nodes_equal_counting_in_any_number_of_shards(spark, chats, shard_turns):
    rows = [(conv, at, role or None, text or None, "x") for conv, turns in chats.items() for at, (role, text) in enumerate(turns)]
    sequences = tries.turn_sequences(spark.createDataFrame(rows, SCHEMA))
    assert found(tries.prefix_nodes(sequences, shard_turns)) == by_counting(chats)


def test_numbers_of_many_equal_conversations_are_listed_in_order(spark):
    rows = spark.range(0, 30_000, 3).selectExpr("id AS conv_id", "0 AS turn", "'user' AS role", "'hello' AS text")
    root, leaf = sorted(tries.prefix_nodes(tries.turn_sequences(rows)).collect(), key=lambda r: r.depth)
    assert leaf.ends_sha256 == sha256(",".join(map(str, range(0, 30_000, 3))).encode()).hexdigest()
    assert (leaf.n_convs, leaf.saved_bytes, root.saved_bytes) == (10_000, 5 * 9_999, 5 * 9_999)


def test_odd_rows(spark):
    rows = [(1, None, "user", "b", ""), (1, 0, None, "a", ""), (1, 0, None, "a", ""), (2, 5, "user", "b", ""), (None, 0, "user", "b", "")]
    nodes = tries.prefix_nodes(tries.turn_sequences(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_children) for r in nodes) == [(0, 1, 3, 1), (1, 1, 3, 1), (2, 1, 1, 1), (3, 1, 1, 0)]
    assert {r.ends_sha256 for r in nodes if r.depth == 1} == {sha256(b"2").hexdigest()}
    assert {r.conv_id for r in tries.prefix_nodes(tries.turn_sequences(spark.createDataFrame(rows[3:], SCHEMA))).collect()} == {2}
    alone = tries.prefix_nodes(tries.turn_sequences(spark.createDataFrame(rows[-1:], SCHEMA))).collect()
    assert {(r.conv_id, r.parent_conv_id, r.n_convs) for r in alone} == {(None, None, 1)}
    assert tries.prefix_nodes(tries.turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0


def test_double_array_holds_its_sequences_and_no_others():
    rng = np.random.default_rng(1)
    sequences = sorted({tuple(rng.integers(0, 30, rng.integers(1, 5)).tolist()) for _ in range(2000)})
    lengths = np.array(list(map(len, sequences)))
    trie = tries.DoubleArray(np.concatenate(sequences), np.cumsum(lengths) - lengths, lengths)
    prefixes = {s[:depth] for s in sequences for depth in range(1, len(s) + 1)}
    states = {(): 0}
    for prefix in sorted(prefixes, key=len):
        states[prefix] = int(trie.step(np.array([states[prefix[:-1]]]), np.array([prefix[-1]]))[0])
    assert len(set(states.values())) == len(prefixes) + 1 and min(states.values()) == 0
    for prefix, state in states.items():
        children = trie.step(np.full(30, state), np.arange(30))
        assert {int(t) for t in np.flatnonzero(children >= 0)} == {p[-1] for p in prefixes if p[:-1] == prefix}
