"""A trie of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns, so every shard of the sorted table holds a
contiguous part of the trie. A shard's part is stored as balanced parentheses:
a node opens, its subtree follows, and it closes. The closing parenthesis, found
with blocks of smallest and pyramids of smaller excess, delimits the subtree.
Everything asked of a subtree is then a difference of two running totals.

Only the paths at a shard's two ends can go on in its neighbours. Their nodes are
counted so that the shards' figures add up, and merged by a digest of their turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotwise.llm.storage import stored

#: Turns of a shard on average, at most; a shard is the work of one task.
SHARD_TURNS = 1 << 20
#: Parentheses of a block, and ids of a row in which the ends of a shared node are passed on.
BLOCK, LISTED_IDS = 64, 1024
#: Bytes that stand for a turn.
UNIT = 16

SEQUENCE = "array<struct<code:binary, chars:int>>"
NODES = (
    "shard long, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, listed string, part long"
)


class Parentheses:
    """A tree as balanced parentheses, given the depths of its nodes in preorder."""

    def __init__(self, depth: np.ndarray):
        self.open = 2 * np.arange(len(depth)) - depth
        steps = np.full(2 * len(depth), -1)
        steps[self.open] = 1
        high = np.iinfo(np.int64).max
        self.excess = np.concatenate([np.cumsum(steps), np.full(-len(steps) % BLOCK, high)])
        #: The smallest excess of each block, of each two blocks, of each four and so on.
        self.lowest = [self.excess.reshape(-1, BLOCK).min(axis=1)]
        while len(self.lowest[-1]) > 1:
            low = self.lowest[-1]
            self.lowest.append(np.concatenate([low, np.full(len(low) % 2, high)]).reshape(-1, 2).min(axis=1))
        self.lowest = [np.concatenate([low, np.full(3, high)]) for low in self.lowest]

    def _scan(self, at: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """The first place from ``at`` on, within its block, that has the given excess; -1 if none has."""
        found, active = np.full(len(at), -1), np.arange(len(at))
        while len(active):
            hit = self.excess[at] == excess[active]
            found[active[hit]] = at[hit]
            at = at + 1
            on = ~hit & (at % BLOCK != 0)
            active, at = active[on], at[on]
        return found

    def close(self) -> np.ndarray:
        """The closing parenthesis of every node: the first later place where the excess is one less."""
        excess = self.excess[self.open] - 1
        found = self._scan(self.open + 1, excess)
        open_still = np.flatnonzero(found < 0)
        block = (self.open[open_still] + 1) // BLOCK + 1
        at_level = []
        for low in self.lowest:
            here = low[block] <= excess[open_still]
            after = ~here & (block % 2 == 0) & (low[block + 1] <= excess[open_still])
            hit = here | after
            at_level.append((open_still[hit], block[hit] + after[hit]))
            open_still, block = open_still[~hit], (block[~hit] + 2) // 2
        nodes = block = np.zeros(0, np.int64)
        for low, (more, blocks) in zip(reversed(self.lowest), reversed(at_level)):
            block = 2 * block + (low[2 * block] > excess[nodes])
            nodes, block = np.concatenate([nodes, more]), np.concatenate([block, blocks])
        found[nodes] = self._scan(block * BLOCK, excess[nodes])
        return found


def _shared_turns(a: bytes | None, b: bytes) -> int:
    """How many first turns two paths share; -1 if there is no first path."""
    if a is None:
        return -1
    k = 0
    while k < min(len(a), len(b)) and a[k : k + UNIT] == b[k : k + UNIT]:
        k += UNIT
    return k // UNIT


def _keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns of a path."""
    keys = [b"\0" * UNIT]
    for k in range(depth):
        keys.append(blake2b(keys[-1] + path[k * UNIT : (k + 1) * UNIT], digest_size=UNIT).digest())
    return keys


def _listed(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def shard_nodes(shard: int, paths: list[bytes], chars: np.ndarray, ids: np.ndarray, before: bytes | None, after: bytes | None) -> pa.Table:
    """The trie nodes of sorted conversations, whose neighbours in other shards have the paths ``before`` and ``after``."""
    code = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, UNIT // 8)
    sizes = np.array([len(path) // UNIT for path in paths])
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(paths)), sizes)
    at = np.arange(len(row)) - starts[row]
    known = (row > 0) & (at < sizes[row - 1])
    known[known] = (code[known] == code[starts[row[known] - 1] + at[known]]).all(axis=1)
    common = sizes.copy()
    np.minimum.at(common, row[~known], at[~known])
    new = at >= common[row]

    depth, length = np.append(0, at[new] + 1), np.append(0, chars[new])
    count = len(depth)
    order = np.arange(count)
    by_depth = np.sort(depth * count + order)
    parent = np.append(-1, by_depth[np.searchsorted(by_depth, (depth[1:] - 1) * count + order[1:]) - 1] % count)
    end = np.cumsum(np.bincount(row[new], minlength=len(paths)))

    tree = Parentheses(depth)
    close = tree.close()
    stop = order + (close - tree.open + 1) // 2

    def within(values: np.ndarray) -> np.ndarray:
        totals = np.append(0, np.cumsum(values))
        return totals[stop] - totals[order]

    goes_on = (stop == count) & (depth <= _shared_turns(after, paths[-1]))
    began = order <= _shared_turns(before, paths[0])
    shared = goes_on | began
    ends = np.bincount(end, minlength=count)
    convs = within(ends)
    # A node in several shards has its text in the first of them, and is a leaf if the last of them has nothing below it.
    pairs = np.zeros(len(tree.excess) + 1, np.int64)
    pairs[tree.open + 1] = (close == tree.open + 1) & ~goes_on
    leaves_until = np.cumsum(pairs)
    smallest = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(smallest, end, ids)
    levels = np.searchsorted(by_depth, np.arange(depth.max() + 2) * count)
    for low, high in zip(levels[-2:0:-1], levels[:1:-1]):
        nodes = by_depth[low:high] % count
        np.minimum.at(smallest, parent[nodes], smallest[nodes])

    keys: list[bytes | None] = [None] * count
    for path, nodes in ((paths[0], np.flatnonzero(began)), (paths[-1], np.flatnonzero(goes_on))):
        for node, key in zip(nodes.tolist(), _keys(path, len(nodes) - 1)):
            keys[node] = key
    digests = [sha256(b"").hexdigest()] * count
    listed, groups = [], np.flatnonzero(ends)
    for node, first, last in zip(groups.tolist(), np.searchsorted(end, groups).tolist(), np.searchsorted(end, groups, side="right").tolist()):
        if shared[node]:
            listed += [(node, part, _listed(ids[k : min(k + LISTED_IDS, last)])) for part, k in enumerate(range(first, last, LISTED_IDS))]
        else:
            digests[node] = sha256(_listed(ids[first:last]).encode()).hexdigest()

    above = parent.tolist()
    inner = (parent >= 0) & ~shared[parent]
    columns = {
        "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array([keys[k] if k >= 0 else None for k in above], pa.binary()),
        "depth": pa.array(depth),
        "conv_id": pa.array(smallest),
        "parent_conv_id": pa.array(smallest[parent], mask=~inner),
        "n_convs": pa.array(convs),
        "n_children": pa.array(np.bincount(parent[1:][~began[1:]], minlength=count)),
        "n_leaves": pa.array(leaves_until[close] - leaves_until[tree.open]),
        "saved_tokens": pa.array(within((convs - ~began) * length)),
        "ends_sha256": pa.array(digests),
        "listed": pa.nulls(count, pa.string()),
        "part": pa.nulls(count, pa.int64()),
    }
    table = pa.table(columns)
    if listed:
        more = {name: pa.nulls(len(listed), column.type) for name, column in columns.items()}
        more |= {"key": pa.array([keys[node] for node, _, _ in listed], pa.binary()), "part": pa.array([part for _, part, _ in listed], pa.int64())}
        table = pa.concat_tables([table, pa.table(more | {"listed": pa.array([text for _, _, text in listed])})])
    return table.add_column(0, "shard", pa.array(np.full(len(table), shard)))


def _shard(key, sequences: pa.Table, ends: pa.Table) -> pa.Table:
    sequences = sequences.sort_by("place").combine_chunks()
    chars = pa.concat_arrays(sequences["chars"].chunks).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    before, after = ends["before"][0].as_py(), ends["after"][0].as_py()
    return shard_nodes(key[0].as_py(), sequences["path"].to_pylist(), chars, sequences["conv_id"].to_numpy(), before, after)


def _hash_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same key, of their texts joined by commas."""

    def result(key: bytes, digest) -> pa.RecordBatch:
        return pa.record_batch([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    current, digest = None, None
    for batch in batches:
        for key, text in zip(batch["key"].to_pylist(), batch["listed"].to_pylist()):
            if key != current:
                if digest:
                    yield result(current, digest)
                current, digest = key, sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if digest:
        yield result(current, digest)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as codes with the length of their texts.

    A null turn number comes first; turns with the same number are ordered by
    role and the beginning of their text. A null role or text is an empty one.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    code = F.substring(F.unhex(F.sha2(named, 256)), 1, UNIT)
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, UNIT).alias("start"), code.alias("code"), F.length(text).alias("chars"))
    gathered = conversations.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["code"].alias("code"), t["chars"].alias("chars"))).alias("turns"))


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations in ``sequences`` (``conv_id``, ``turns``), down from the empty one.

    ``conv_id`` is the smallest id among the ``n_convs`` conversations that begin
    this way, and ``parent_conv_id`` the same for the opening without its last turn;
    ``depth`` is its number of turns. ``n_children`` counts the next turns that
    follow, ``n_leaves`` the openings below (or at) this one that nothing follows.
    ``saved_tokens`` is the text that needn't be processed again if all openings
    from here on are processed once. ``ends_sha256`` is the digest of the ids that end here.

    A conversation is one row and is held whole, at 20 bytes a turn. Alike
    conversations may be in any number: they spread over shards. A conversation
    without turns belongs to the empty opening; an empty table gives no rows.
    """
    code = lambda field: F.transform("turns", lambda t: t[field])
    flat = sequences.select("conv_id", F.coalesce(F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["code"])), "")), F.lit(b"")).alias("path"), code("chars").alias("chars"))
    flat = stored(flat, "trie-paths")
    turns = flat.agg(F.sum(F.size("chars").cast("long"))).first()[0] or 0
    shards = max(int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-turns // SHARD_TURNS))
    dealt = flat.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    dealt = stored(dealt.withColumn("place", F.monotonically_increasing_id()).withColumn("shard", F.shiftright("place", 33)), "trie-shards")
    ends = dealt.groupBy("shard").agg(F.min_by("path", "place").alias("first"), F.max_by("path", "place").alias("last"))
    in_order = Window.orderBy("shard")
    ends = ends.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    nodes = stored(dealt.groupBy("shard").cogroup(ends.groupBy("shard")).applyInArrow(_shard, NODES), "trie-nodes")

    spines = nodes.filter("key is not null and part is null")
    digests = (
        nodes.filter("part is not null").select("key", "shard", "part", "listed").repartition("key").sortWithinPartitions("key", "shard", "part")
        .select("key", "listed").mapInArrow(_hash_listed, "key binary, ends_sha256 string")
    )
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = spines.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums).join(digests, "key", "left")
    merged = stored(merged, "trie-spines")
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

    none = F.lit(sha256(b"").hexdigest())
    spine = merged.join(names, "parent_key", "left").withColumn("parent_conv_id", F.col("above"))
    spine = spine.withColumn("ends_sha256", F.coalesce("ends_sha256", none)).select(columns)
    # Each shard gets the names of its own spines, so the children of a very common opening are not one join key.
    local = spines.select("shard", F.col("key").alias("parent_key")).join(names, "parent_key")
    inner = nodes.filter("key is null").join(local, ["shard", "parent_key"], "left")
    return spine.unionByName(inner.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(columns))
