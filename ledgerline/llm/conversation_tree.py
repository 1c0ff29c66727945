"""What conversations share: the tree of their common openings, with the text that storing it once would save.

A conversation is a path of turn digests.  Distinct paths are sorted and cut into shards by sampled splitters, and
each shard writes its tree as balanced parentheses: a node's subtree lies between its parenthesis and the closing one,
so counts and sums of a subtree are differences of running totals.  Only the paths at a shard's two borders can
go on in other shards.  Their nodes come out in parts, which are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import materialized

_TURN = 16  # bytes of a turn's digest
_NONE = 2**63 - 1
_MEASURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTS = (
    "shard int, key binary, parent_key binary, conv_id long, parent_conv_id long, depth long, "
    + ", ".join(f"{m} long" for m in _MEASURES) + ", ends_sha256 string"
)


class Parentheses:
    """Balanced parentheses, 1 for an open and -1 for a closed one, with the least excess of ever larger blocks."""

    def __init__(self, signs: np.ndarray):
        self.opens = np.flatnonzero(signs > 0)
        self.excess = np.cumsum(signs, dtype=np.int64)
        self.is_leaf = signs[self.opens + 1] < 0
        self._least = [self.excess]
        while len(self._least[-1]) > 1:
            below = self._least[-1]
            if len(below) % 2:
                below = self._least[-1] = np.append(below, _NONE)
            self._least.append(np.minimum(below[::2], below[1::2]))

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses opened at ``at`` close: the next places with a smaller excess."""
        wanted = self.excess[at] - 1
        node, found = at + 1, np.full(len(at), -1)
        for level, least in enumerate(self._least):
            # A block on the right of its pair is looked at here; one on the left is part of the larger block above.
            here = np.flatnonzero((found < 0) & ((node % 2 == 1) | (len(least) == 1)))
            hit = least[node[here]] <= wanted[here]
            found[here[hit]] = level
            node[here[~hit]] += 1
            node[found < 0] >>= 1
        for level in range(len(self._least) - 1, 0, -1):
            down = np.flatnonzero(found >= level)
            left = node[down] * 2
            node[down] = left + (self._least[level - 1][left] > wanted[down])
        return node


def _range_least(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Minimum of ``values[first : first + size]`` for every range, from windows of doubling width."""
    out, width = np.empty(len(first), values.dtype), 1
    while len(values):
        now = np.flatnonzero((size >= width) & (size < 2 * width))
        out[now] = np.minimum(values[first[now]], values[first[now] + size[now] - width])
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return out


def _shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * _TURN] == b[: middle * _TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``depth`` turns of a path."""
    seen, keys = hashlib.blake2b(digest_size=16), []
    for k in range(depth + 1):
        keys.append(seen.copy().digest())
        seen.update(path[k * _TURN : (k + 1) * _TURN])
    return keys


def shard_nodes(paths: list[tuple[bytes, np.ndarray, int, int, str]], before: bytes | None, after: bytes | None) -> dict[str, np.ndarray | list]:
    """The nodes of one shard's tree, from sorted distinct (path, code points of each turn, ends, smallest id, digest of ids).

    ``before`` and ``after`` are the paths next to the shard.  Nodes that those share have a ``key``, and hold this
    shard's part of their measures.
    """
    lengths = np.array([len(p[0]) // _TURN for p in paths])
    common = np.array([0, *(_shared_turns(a[0], b[0]) for a, b in zip(paths, paths[1:]))])
    opened = lengths - common
    runs = np.concatenate([[0, 1, 0, opened[0]], np.ravel(np.column_stack([lengths[:-1] - common[1:], opened[1:]])), [lengths[-1] + 1, 0]])
    tree = Parentheses(np.repeat(np.tile(np.array([-1, 1], np.int8), len(runs) // 2), runs))
    n = len(tree.opens)
    node = np.arange(n)
    depth = tree.excess[tree.opens] - 1
    size = (tree.find_close(tree.opens) - tree.opens + 1) // 2
    total = lambda v: (c := np.concatenate([[0], np.cumsum(v, dtype=np.int64)]))[node + size] - c[node]

    left = -1 if before is None else _shared_turns(before, paths[0][0])
    right = -1 if after is None else _shared_turns(paths[-1][0], after)
    is_new = node > left
    shared = ~is_new | ((node + size == n) & (depth <= right))

    ends, least = np.zeros(n, np.int64), np.full(n, _NONE)
    last = np.cumsum(opened)
    ends[last], least[last] = [p[2] for p in paths], [p[3] for p in paths]
    digests = np.full(n, None, object)
    digests[last] = [p[4] for p in paths]
    chars = np.concatenate([[0], *(p[1][c:] for p, c in zip(paths, common))]).astype(np.int64)
    leaf = tree.is_leaf.copy()
    leaf[-1] &= right < lengths[-1]  # the next shard goes on from the last path

    by_depth = np.argsort(depth, kind="stable")
    parent = by_depth[np.searchsorted((depth * n + node)[by_depth], (depth - 1) * n + node) - 1]
    members = total(ends)
    smallest = _range_least(least, node, size)
    keys = _prefix_keys(paths[0][0], left), _prefix_keys(paths[-1][0], right)
    key = np.full(n, None, object)
    for k in np.flatnonzero(shared):
        key[k] = keys[0][k] if k <= left else keys[1][depth[k]]
    above = np.where(node > 0, key[parent], None)
    return {
        "key": key,
        "parent_key": above,
        "conv_id": smallest,
        "parent_conv_id": np.where((node > 0) & np.equal(above, None), smallest[parent], None),
        "depth": depth,
        "n_convs": members,
        "n_children": np.bincount(parent[1:][is_new[1:]], minlength=n),
        "n_leaves": total(leaf),
        # Summed over all shards, a node counts its members' text once each, and once less where it is new.
        "saved_tokens": total((members - is_new) * chars),
        "ends_sha256": digests,
    }


def _shards(batches) -> Iterator[tuple[int, list, bytes | None, bytes | None]]:
    """(shard, paths, path before, path after) from rows in order of shard, path and block of ids."""
    shard, paths, beside, ids = None, [], {}, None
    for batch in batches:
        for now, side, path, chars, n, least, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now != shard:
                if paths:
                    yield shard, paths, beside.get(-1), beside.get(1)
                shard, paths, beside = now, [], {}
            if side:
                beside[side] = path
            elif paths and paths[-1][0] == path:
                ids.update(b"," + text.encode())
                paths[-1] = (path, paths[-1][1], paths[-1][2] + n, min(paths[-1][3], least), ids.hexdigest())
            else:
                ids = hashlib.sha256(text.encode())
                paths.append((path, np.array(chars, np.int64), n, least, ids.hexdigest()))
    if paths:
        yield shard, paths, beside.get(-1), beside.get(1)


def _node_parts(batches):
    schema = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[t]) for n, t in (c.split() for c in _PARTS.split(", "))])
    for shard, paths, before, after in _shards(batches):
        nodes = shard_nodes(paths, before, after)
        columns = [np.full(len(nodes["depth"]), shard), *(nodes[name] for name in schema.names[1:])]
        yield from pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema).to_batches(10_000)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(path, chars, block, n, least, ids): distinct paths, with the ids of the conversations that end there, some thousand at a time."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8"))
    steps = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("step"))
    ids = conversations.select("conv_id", F.lit(None).cast(steps.schema["step"].dataType).alias("step"))
    whole = steps.unionByName(ids).where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    found = whole.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join("steps.digest", "")).alias("path"),
        F.col("steps.chars").alias("chars"),
    )
    return found.groupBy("path", F.floor(F.col("conv_id") / 4096).alias("block")).agg(
        F.first("chars").alias("chars"),
        F.count(F.lit(1)).alias("n"),
        F.min("conv_id").alias("least"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening (the first d turns) of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name more conversations (conv_id), which then count even without turns.  Turns go by ``turn``,
    null first; those with the same one have some fixed order.  A null role or text is empty, rows without a conv_id
    are left out, and ids are whole numbers.

    Columns: ``conv_id`` (smallest conversation with the opening), ``depth`` (its turns), ``parent_conv_id`` (that of the
    opening one turn shorter), ``n_convs``, ``n_children`` (openings one turn longer), ``n_leaves`` (openings
    at or below it that nothing goes on from), ``saved_tokens`` (code points saved at or below it if every opening's last text
    is stored once) and ``ends_sha256`` (digest of the ids, joined by commas, of the conversations that end there).

    A conversation is one row of 20 bytes a turn on its way.  The ids that end at one opening pass through one task, some
    thousand at a time, because their digest needs them in order.
    """
    placed = materialized(
        _paths(turns, turns.select("conv_id").limit(0) if conversations is None else conversations)
        .repartitionByRange("path").sortWithinPartitions("path").withColumn("shard", F.spark_partition_id()),
        "conversation-paths",
    )
    # One row a shard, so that a window over all of them is small.
    in_order = Window.orderBy("shard")
    borders = placed.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after")
    )
    sides = F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("path")), F.struct(F.lit(1).alias("side"), F.col("after").alias("path")))
    beside = borders.select("shard", F.inline(sides)).where(F.col("path").isNotNull())
    rows = placed.withColumn("side", F.lit(0)).unionByName(beside, allowMissingColumns=True)
    parts = materialized(
        rows.repartition("shard").sortWithinPartitions("shard", "path", "side", "block")
        .select("shard", "side", "path", "chars", "n", "least", "ids").mapInArrow(_node_parts, _PARTS),
        "conversation-nodes",
    )
    partial = parts.where(F.col("key").isNotNull())
    whole = partial.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(m).alias(m) for m in _MEASURES], F.max("ends_sha256").alias("ends_sha256"),
    )
    least = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    # Openings below a shared one look it up by shard, so that no task gets all that follow a common opening.
    least_in_shard = partial.select("shard", F.col("key").alias("parent_key")).distinct().join(least, "parent_key")
    columns = ("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *_MEASURES, F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
    inner = parts.where(F.col("key").isNull()).join(least_in_shard, ["shard", "parent_key"], "left").select(*columns)
    border = whole.withColumn("parent_conv_id", F.lit(None).cast("long")).join(least, "parent_key", "left").select(*columns)
    return inner.unionByName(border)
