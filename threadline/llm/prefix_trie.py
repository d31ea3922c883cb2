"""How conversations share their first turns, as the nodes of a prefix trie.

Conversations are sorted by their turns and cut into shards, also within a
large group of equal ones.  A shard writes its part of the trie as balanced
parentheses: one opens where a node's first conversation begins and closes
after its last.  The matching parenthesis delimits a node's subtree, so every
sum over a subtree is a difference of two running sums.

A node with conversations in several shards lies on the path (the spine)
that leads into the next shard.  Each shard reports such nodes in part, and
the parts are added up.  They are few: at most one path per cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.llm.near_duplicates import runs_of
from threadline.llm.stored import stored

#: Turns of a shard, about.
SHARD_TURNS = 300_000
ID = 16  # bytes of a turn in a path

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, node binary, parent binary, shard int, ends array<long>")
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def gathered(turns: DataFrame) -> DataFrame:
    """conv_id and turns (an array of role and text) of every conversation.

    Turns go by number, those without one first, and ties by role and text.
    Null roles and texts count as empty; rows without a conv_id are left out.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("t"))
    return whole.select("conv_id", F.transform("t", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
                        .alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """conv_id, path (the turns' digests end to end) and the texts' lengths."""
    digest = lambda t: F.unhex(F.md5(F.concat(F.length(t.role).cast("string"), F.lit(":"), t.role, t.text)))
    return conversations.select(
        F.col("conv_id").cast("long"), F.concat(F.unhex(F.lit("")), F.aggregate(
            F.transform("turns", digest), F.unhex(F.lit("")), lambda path, t: F.concat(path, t))).alias("path"),
        F.transform("turns", lambda t: F.length(t.text).cast("long")).alias("chars"))


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parentheses opened at ``opens`` close.

    ``excess`` is the number of open ones after each position.  The first
    later position with a smaller excess is found through the least excess of
    blocks of 2, 4, 8, ... positions: up until a block holds it, then down.
    """
    levels = [excess]
    while len(levels[-1]) > 1:
        levels.append(np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2)))
    at, level = opens + 1, np.full(len(opens), -1)
    for k, least in enumerate(levels):
        climb = np.flatnonzero(level < 0)
        odd = climb[(at[climb] % 2 == 1) | (k == len(levels) - 1)]
        found = least[at[odd]] < excess[opens[odd]]
        level[odd[found]] = k
        at[odd[~found]] += 1
        climb = np.flatnonzero(level < 0)
        at[climb] //= 2
    for k in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(level == k)
        at[down] *= 2
        at[down] += levels[k - 1][at[down]] >= excess[opens[down]]
        level[down] -= 1
    return at


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Turns that two paths begin with."""
    n = min(len(a), len(b))
    differ = np.flatnonzero((a[:n] != b[:n]).any(axis=1))
    return int(differ[0]) if len(differ) else n


def _turns(path: bytes) -> np.ndarray:
    return np.frombuffer(path, np.uint64).reshape(-1, 2)


def _digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def shard_nodes(rows: pa.Table, before: bytes | None, after: bytes | None) -> pa.Table:
    """The nodes of a shard's conversations.

    ``before`` and ``after`` are the paths next to the shard.  A node that
    one of them shares gets its key in ``node`` and its partial counts; a
    node whose parent is such a one gets the parent's key.
    """
    order = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    ids, paths = order.column("conv_id").to_numpy(), order.column("path").to_pylist()
    n, flat = len(ids), _turns(b"".join(paths))
    size = np.array([len(p) // ID for p in paths])
    start = np.cumsum(size) - size
    chars = np.concatenate([np.zeros(1, np.int64), *(np.array(c, np.int64) for c in order.column("chars").to_pylist())])
    sums = np.cumsum(chars)  # of all turns up to each

    # Levels (the root is the first) that each conversation shares with the one before.
    shared = np.ones(n, np.int64)
    shared[0] = 0 if before is None else 1 + _common(_turns(before), _turns(paths[0]))
    on, depth = np.arange(1, n), 0
    while len(on):
        on = on[(size[on] > depth) & (size[on - 1] > depth)]
        on = on[(flat[start[on] + depth] == flat[start[on - 1] + depth]).all(axis=1)]
        shared[on] += 1
        depth += 1
    tail = 0 if after is None else 1 + _common(_turns(after), _turns(paths[-1]))
    carried, levels = int(shared[0]), size + 1
    begin = np.append(0, shared[1:])  # the first conversation opens its whole path

    # The parentheses: before each conversation some close, then some open.
    closing, opening = np.append(0, levels[:-1] - begin[1:]), levels - begin
    runs = np.stack([closing, opening], axis=1).ravel()
    sign = np.append(np.repeat(np.tile([-1, 1], n), runs), np.full(levels[-1], -1))
    conv = np.append(np.repeat(np.repeat(np.arange(n), 2), runs), np.full(levels[-1], n))
    excess = np.cumsum(sign)
    opens = np.flatnonzero(sign > 0)
    close = find_close(excess, opens)

    node = np.arange(len(opens))
    level, first, end = excess[opens] - 1, conv[opens], conv[close]
    new = node >= carried
    still_open = (end == n) & (level < tail)
    leaf = (close == opens + 1) & ~still_open
    within = (close - opens + 1) // 2  # nodes of the subtree
    total = lambda values: np.append(0, np.cumsum(values))
    below = lambda values: total(values)[node + within] - total(values)[node]
    n_convs = end - first
    upto = sums[start[first] + level] - sums[start[first]]  # text on the path to the node
    own = np.where(level > 0, chars[start[first] + level], 0)
    whole = total(sums[start + size] - sums[start])
    # A node's text occurs once in each of its conversations and is needed once.
    saved = whole[end] - whole[first] - n_convs * (upto - own) - below(np.where(new, own, 0))

    keys = np.sort(level * (len(node) + 1) + node)
    place = np.searchsorted(keys, (level - 1) * (len(node) + 1) + node) - 1
    parent = np.where(level > 0, keys[place] % (len(node) + 1), -1)
    children = np.bincount(parent[new & (level > 0)], minlength=len(node))
    least = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([first, end], axis=1).ravel())[::2]

    # Equal conversations follow each other and end at the last node of the first.
    copy = np.append(False, (shared[1:] == levels[1:]) & (shared[1:] == levels[:-1]))
    heads = np.flatnonzero(~copy)
    stop = np.append(heads[1:], n)[np.searchsorted(heads, first)]
    ends_here = np.where(level == size[first], stop, first)

    spine = ~new | still_open
    name: dict[int, bytes] = {}
    for conv_at, deepest in ((0, carried), (n - 1, tail)):
        running = hashlib.md5()
        for k in range(deepest):
            name[conv_at, k] = running.copy().digest()
            running.update(paths[conv_at][ID * k:ID * (k + 1)])
    key = [None] * len(node)
    for k in np.flatnonzero(spine):
        key[k] = name[(0 if k < carried else n - 1), int(level[k])]
    empty = _digest(ids[:0])
    in_part = spine.tolist()
    members = [ids[a:b] if a < b else ids[:0] for a, b in zip(first.tolist(), ends_here.tolist())]
    alone = (level == 0) | np.append(spine, False)[parent]
    return pa.table({
        "conv_id": least, "depth": level, "parent_conv_id": pa.array(least[parent], pa.int64(), mask=alone),
        "n_convs": n_convs, "n_children": children, "n_leaves": below(leaf), "saved_tokens": saved,
        "ends_sha256": pa.array([None if part else _digest(m) if len(m) else empty
                                 for part, m in zip(in_part, members)], pa.string()),
        "node": pa.array(key, pa.binary()),
        "parent": pa.array([key[p] if p >= 0 else None for p in parent.tolist()], pa.binary()),
        "shard": pa.array(np.full(len(node), order.column("shard")[0].as_py()), pa.int32()),
        "ends": pa.array([m if part else None for part, m in zip(in_part, members)], pa.list_(pa.int64()))})


def _merged(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spine nodes, from their parts sorted by node and shard.

    Only running totals and one part are held, however many there are.
    """
    node, row, ends, any_end = None, {}, None, False

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([row | {"ends_sha256": ends.hexdigest()}], schema=schema)

    for batch in parts:
        schema = pa.schema([f for f in batch.schema if f.name != "ends"])
        for part in batch.to_pylist():
            more = part.pop("ends")
            if part["node"] != node:
                if node is not None:
                    yield finished()
                node, row, ends, any_end = part["node"], part, hashlib.sha256(), False
            else:
                row["conv_id"] = min(row["conv_id"], part["conv_id"])
                row |= {c: row[c] + part[c] for c in _COUNTS}
            if more:
                ends.update(("," * any_end + ",".join(map(str, more))).encode())
                any_end = True
    if node is not None:
        yield finished()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``conversations`` has an integer conv_id and turns, an array of role and
    text without nulls, as ``gathered`` gives.  A conversation without turns
    belongs to the root only.  Rows that share a conv_id are conversations of
    their own.  An empty table gives no rows, not even a root.

    conv_id is the smallest of a node's conversations; n_leaves and
    saved_tokens (characters that need not be processed again) are sums over
    its subtree; ends_sha256 is a digest of the conversations that end there.
    """
    paths = stored(_paths(conversations), "trie-paths")
    shards = 1 + (paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // SHARD_TURNS
    ordered = stored(paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()),
                     "trie-shards")
    in_order = Window.orderBy("shard")  # one row a shard
    edges = (ordered.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
             .select("shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after")))

    def build(rows: pa.Table, edge: pa.Table) -> pa.Table:
        return shard_nodes(rows, edge.column("before")[0].as_py(), edge.column("after")[0].as_py())

    nodes = stored(ordered.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(build, NODES), "trie-nodes")
    parts = nodes.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
    slim = nodes.drop("ends")
    spine = stored(parts.mapInArrow(_merged, slim.schema), "trie-spines")
    parents = spine.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    return (slim.where("node IS NULL").union(spine).join(parents, "parent", "left")
            .withColumn("parent_conv_id", F.coalesce("found", "parent_conv_id"))
            .select("conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"))
