"""The tree of turns that conversations begin with, and what sharing their prefixes saves.

Every distinct run of first turns is a node.  Conversations of a prefix share its
node, so a cache or a packed training batch has to hold its turns once.

1. Turns are replaced by digests where they are read; texts are never shuffled.
   Equal conversations are then merged, however many there are.
2. Distinct conversations are dealt out by ranges of their order, so a shard
   holds neighbouring branches and no prefix can overfill one.  In a shard, turns
   get dense ids, and the branches are packed into a double array: the child of
   state ``s`` by turn ``t`` is ``BASE[s] + t``, if ``CHECK`` there says ``s``.  Walking
   the conversations through it counts what every node has.
3. Only the first and the last branch of a shard can go on in another one.  Their
   nodes are merged over all shards, less what neighbouring shards both counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblogs.session import materialize

#: Turns of distinct conversations in one shard.
SHARD_TURNS = 1_000_000
#: Conversations of a group whose numbers are listed in one piece.
NUMBERS = 4096
DIGEST = 16
#: Stands for a missing conv_id while the smallest is sought.
NONE = (1 << 63) - 1
GROUP = "path binary, sizes array<long>, n_convs long, conv_id long, ends string"
#: Nodes; those that other shards may share have a ``key``.  With ``first``, a shard's outermost branches.
NODE = ("shard int, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long,"
        " n_children long, n_leaves long, total long, once long, ends string,"
        " first array<binary>, last array<binary>, sizes array<long>")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and turns, the digest (``turn``) and the UTF-8 ``bytes`` of every text in order.

    ``conversations`` has conv_id, turn, role and text, one row per turn.  Turns
    are ordered by number, null first; those of the same number by role, then by
    digest.  A null role or text counts as empty.  Repeated rows are repeated turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    return conversations.select("conv_id", turn.alias("row")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("row")).alias("rows")).select("conv_id", F.transform(
            "rows", lambda r: F.struct(r["digest"].alias("turn"), r["bytes"].alias("bytes"))).alias("turns"))


class DoubleArray:
    """A trie of sequences of dense ids, packed into the arrays ``base`` and ``check``; the root is state 0."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        parents, codes = self._nodes(ids, starts, lengths)
        children = np.bincount(parents, minlength=len(parents) + 1)
        first = np.cumsum(children) - children
        place = np.zeros(len(parents) + 1, np.int64)
        base = np.zeros(len(place), np.int64)
        used, low, top = np.zeros(1 << 12, bool), 1, 1
        used[0] = True
        crowded = np.flatnonzero(children > 1)
        for node in crowded[np.argsort(-children[crowded], kind="stable")]:
            own = codes[first[node]:first[node] + children[node]]
            offsets = own - own[0]
            while len(used) <= top + 64 + offsets[-1]:
                used = np.r_[used, np.zeros(len(used), bool)]
            while used[low]:
                low += 1
            free = low + np.flatnonzero(~used[low:low + 64])[:max(1, 4096 // len(own))]
            fits = free[~used[free[:, None] + offsets].any(axis=1)]
            at = fits[0] if len(fits) else top
            used[at + offsets] = True
            top = max(top, at + offsets[-1] + 1)
            base[node] = at - own[0]
            place[1 + first[node]:1 + first[node] + len(own)] = at + offsets
        single = np.flatnonzero(children == 1)
        free = np.flatnonzero(~used[:top])[:len(single)]
        free = np.r_[free, np.arange(top, top + len(single) - len(free))]
        place[1 + first[single]] = free
        base[single] = free - codes[first[single]]
        self.base, self.check = np.zeros((2, max(top, place.max() + 1)), np.int64)
        self.check -= 1
        self.base[place] = base
        self.check[place[1:]] = place[parents]

    @staticmethod
    def _nodes(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parent and id of every node but the root, level by level, siblings side by side in the order of their ids."""
        node, many, count = np.zeros(len(starts), np.int64), int(ids.max(initial=0)) + 1, 1
        parents, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        going = np.flatnonzero(lengths > 0)
        depth = 0
        while len(going):
            pairs, member = np.unique(node[going] * many + ids[starts[going] + depth], return_inverse=True)
            node[going] = count + member
            count += len(pairs)
            parents.append(pairs // many)
            codes.append(pairs % many)
            depth += 1
            going = going[lengths[going] > depth]
        return np.concatenate(parents), np.concatenate(codes)

    def step(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The children of ``states`` by ``ids``; -1 where there is none."""
        found = self.base[states] + ids
        inside = (found > 0) & (found < len(self.check))
        return np.where(inside & (self.check[np.where(inside, found, 0)] == states), found, -1)


def _keys(path: bytes) -> list[bytes]:
    """A digest of every prefix of a path, from the empty one on."""
    digest = blake2b(digest_size=DIGEST)
    keys = [digest.digest()]
    for at in range(0, len(path), DIGEST):
        digest.update(path[at:at + DIGEST])
        keys.append(digest.digest())
    return keys


def _nodes_of_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of the sorted, distinct conversations of one shard, and its outermost branches."""
    table = [batch for batch in batches if batch.num_rows]
    if not table:
        return
    table = pa.Table.from_batches(table)
    paths = table["path"].to_pylist()
    sizes = table["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    convs, numbers = table["n_convs"].to_numpy(), table["conv_id"].fill_null(NONE).to_numpy()
    lengths = np.fromiter((len(p) // DIGEST for p in paths), np.int64, len(paths))
    starts = np.cumsum(lengths) - lengths
    _, ids = np.unique(np.frombuffer(b"".join(paths), f"S{DIGEST}"), return_inverse=True)
    trie = DoubleArray(ids, starts, lengths)

    many = len(trie.check)
    n_convs, n_children, n_leaves, total, once, depths = np.zeros((6, many), np.int64)
    least, ends = np.full(many, NONE), np.full(many, -1)
    state, levels, outer = np.zeros(len(paths), np.int64), [], ([0], [0])
    going, depth = np.arange(len(paths)), 0
    while len(going):
        at = state[going]
        np.add.at(n_convs, at, convs[going])
        np.minimum.at(least, at, numbers[going])
        levels.append(np.unique(at))
        depths[levels[-1]] = depth
        if depth:
            once[at] = sizes[starts[going] + depth - 1]
        ending = lengths[going] == depth
        ends[at[ending]] = going[ending]
        going = going[~ending]
        state[going] = trie.step(state[going], ids[starts[going] + depth])
        depth += 1
        for branch, row in zip(outer, (0, len(paths) - 1)):
            if lengths[row] >= depth:
                branch.append(int(state[row]))
    total[:] = n_convs * once
    for level in reversed(levels):
        n_leaves[level] += n_children[level] == 0
        if level[0]:
            for values, gained in ((n_children, 1), (n_leaves, n_leaves[level]), (total, total[level]), (once, once[level])):
                np.add.at(values, trie.check[level], gained)

    keys = {state: key for branch, row in zip(outer, (0, -1)) for state, key in zip(branch, _keys(paths[row]))}
    nodes = np.concatenate(levels)
    parents = trie.check[nodes]
    above = np.where(parents >= 0, parents, 0)
    shared = np.isin(parents, list(keys))
    of_parent = [keys.get(p) for p in parents.tolist()]
    digests = table["ends"].combine_chunks()
    columns = [
        pa.nulls(len(nodes), pa.int32()), pa.array([keys.get(n) for n in nodes.tolist()], pa.binary()),
        pa.array(of_parent, pa.binary()), pa.array(depths[nodes]), pa.array(least[nodes], mask=least[nodes] == NONE),
        pa.array(least[above], mask=shared | (parents < 0) | (least[above] == NONE)),
        *(pa.array(values[nodes]) for values in (n_convs, n_children, n_leaves, total, once)),
        digests.take(pa.array(ends[nodes], mask=ends[nodes] < 0)),
    ]
    lists = (pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64()))
    names = [field.split()[0] for field in NODE.split(", ")]
    table_of_nodes = pa.Table.from_arrays([*columns, *(pa.nulls(len(nodes), kind) for kind in lists)], names)
    yield from table_of_nodes.to_batches(max_chunksize=50_000)
    branches = (_keys(paths[0]), _keys(paths[-1]), [0, *sizes[starts[-1]:].tolist()])
    kinds = [c.type for c in columns]
    yield pa.RecordBatch.from_arrays(
        [pa.array([_task()], pa.int32()), *(pa.nulls(1, kind) for kind in kinds[1:]),
         *(pa.array([branch], kind) for branch, kind in zip(branches, lists))], names)


def _task() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the pieces of equal conversations, which come one after the other, with a digest of their numbers."""
    path = digest = comma = None
    rows: list[list] = []

    def done() -> pa.RecordBatch:
        kinds = (pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string())
        batch = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
        rows.clear()
        return pa.RecordBatch.from_arrays(batch, [field.split()[0] for field in GROUP.split(", ")])

    for batch in batches:
        for piece in batch.to_pylist():
            if piece["path"] == path:
                rows[-1][2] += piece["n_convs"]
                if rows[-1][3] is None:  # conversations without a conv_id come first
                    rows[-1][3] = piece["conv_id"]
            else:
                if rows:
                    rows[-1][4] = digest.hexdigest()
                    if len(rows) >= 10_000:
                        yield done()
                path, digest, comma = piece["path"], sha256(), b""
                rows.append([path, piece["sizes"], piece["n_convs"], piece["conv_id"], None])
            if piece["numbers"]:
                digest.update(comma + piece["numbers"].encode())
                comma = b","
    if rows:
        rows[-1][4] = digest.hexdigest()
        yield done()


def _distinct(sequences: DataFrame) -> DataFrame:
    """Conversations with the same turns as one row, with their number, smallest conv_id and a digest of all of them."""
    pieces = sequences.select(
        F.unhex(F.array_join("turns.turn", "")).alias("path"), F.col("turns.bytes").alias("sizes"),
        F.col("conv_id").cast("long").alias("conv_id"), F.expr(f"conv_id div {NUMBERS}").alias("piece"))
    pieces = pieces.groupBy("path", "piece").agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("numbers"))
    return pieces.repartition("path").sortWithinPartitions("path", "piece").mapInArrow(_groups, GROUP)


def _counted_twice(branches: DataFrame) -> DataFrame:
    """What neighbouring shards both counted of the nodes they share, as negative counts.

    There is one row per shard, so putting them in order takes a single small task.
    """
    follows = F.lead("first").over(Window.orderBy("shard"))
    both = branches.select("last", "sizes", F.array_intersect("last", follows).alias("both")).where("both IS NOT NULL")
    reach = F.size("both")
    node = both.select("*", F.posexplode("both").alias("depth", "key"))
    below: Column = F.aggregate(F.slice("sizes", F.col("depth") + 1, reach - F.col("depth")), F.lit(0).cast("long"), lambda a, b: a + b)
    return node.select(
        "key", (-(F.col("depth") < reach - 1).cast("long")).alias("n_children"),
        (-(F.size("last") == reach).cast("long")).alias("n_leaves"), (-below).alias("once"))


def prefix_nodes(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct run of first turns, the empty one included.

    ``sequences`` has a row per conversation, as ``turn_sequences`` makes them; a
    conversation may have no turns.  Returns depth (turns of the prefix), conv_id
    (the smallest that begins with it), parent_conv_id (that of the prefix without
    its last turn), n_convs, n_children, n_leaves (ends of branches from here on),
    saved_bytes (text that need not be held again, for this node and all below) and
    ends_sha256 (a digest of the conversations that end here: their numbers in
    ascending order, joined by commas).  Conversations without a conv_id count, but
    are in no digest.  No conversations, no nodes.  A task holds a whole
    conversation, at about 100 bytes a turn.
    """
    distinct = materialize(_distinct(sequences), "distinct-conversations")
    turns = distinct.agg(F.sum(F.size("sizes"))).first()[0] or 0
    ordered = distinct.repartitionByRange(turns // shard_turns + 1, "path").sortWithinPartitions("path")
    found = materialize(ordered.mapInArrow(_nodes_of_shard, NODE), "conversation-prefixes")

    counts = ["n_children", "n_leaves", "once"]
    twice = _counted_twice(found.where("first IS NOT NULL"))
    shared = found.where("key IS NOT NULL").unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        *(F.max(c).alias(c) for c in ("parent_key", "depth", "parent_conv_id", "ends")), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "total", *counts)))
    shared = materialize(shared, "shared-prefixes")
    own = found.where("key IS NULL AND first IS NULL").select(*shared.columns)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    return own.union(shared).join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", (F.col("total") - F.col("once")).alias("saved_bytes"),
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
