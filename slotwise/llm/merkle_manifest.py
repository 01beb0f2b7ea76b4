"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Each group of rows (a language, say) is a hash tree over its leaves in key
order, and the groups' roots are the leaves of a last tree. Its nodes are kept as
records from a node's digest to its children's, in pages of a few tree levels.
To prove a leaf, its request starts at the root and follows the digits of its
rank from record to record. The children it passes by are the proof, which is
read from the leaf upwards and so reversed in the end.

Pages are built level by level, so no task holds more than a page of a tree at a
time, however many rows a group has.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotwise.llm.storage import stored

#: Children of a node, and tree levels of a page.
FANOUT, PAGE_LEVELS = 2, 6
PAGE_NODES = FANOUT**PAGE_LEVELS

RECORDS = "struct<root:string, levels:int, records:array<struct<node:string, children:array<string>>>>"
STEPS = "array<struct<position:int, siblings:array<string>>>"


def joined_digest(digests: list[str]) -> str:
    """The digest of a node: SHA-256 of its children's hexadecimal digests in a row."""
    return sha256("".join(digests).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: '-' for a null, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def page_records(nodes: list[str], total: int) -> tuple[str, int, dict[str, list[str]]]:
    """The top node over ``nodes``, the levels below it, and the children of each node between.

    ``total`` is the number of nodes that the whole tree has at this height; a
    tree that ends within the page has fewer levels than the page could hold.
    """
    records: dict[str, list[str]] = {}
    levels = 0
    while total > 1 and levels < PAGE_LEVELS:
        runs = [nodes[k : k + FANOUT] for k in range(0, len(nodes), FANOUT)]
        nodes = [joined_digest(run) for run in runs]
        records.update(zip(nodes, runs))
        total = -(-total // FANOUT)
        levels += 1
    return nodes[0], levels, records


def descend(root: str, levels: int, records: dict[str, list[str]], rank: int) -> list[tuple[int, list[str]]]:
    """The steps from leaf to root for the leaf at ``rank``: its position among the children, and the others."""
    node, path = root, []
    for level in reversed(range(levels)):
        position = rank // FANOUT**level % FANOUT
        children = records[node]
        path.append((position, children[:position] + children[position + 1 :]))
        node = children[position]
    return path[::-1]


def _page(nodes: pa.Array, totals: pa.Array) -> pa.Array:
    rows = []
    for page, total in zip(nodes.to_pylist(), totals.to_pylist()):
        root, levels, records = page_records(page, total)
        rows.append({"root": root, "levels": levels, "records": [{"node": node, "children": children} for node, children in records.items()]})
    return pa.array(rows, pa.struct([
        ("root", pa.string()), ("levels", pa.int32()), ("records", pa.list_(pa.struct([("node", pa.string()), ("children", pa.list_(pa.string()))]))),
    ]))


def _paths(pages: pa.Array, sizes: pa.Array) -> pa.Array:
    positions, siblings, step_ends, path_ends, page_ends, sibling_ends = [], [], 0, [0], [0], [0]
    for page, size in zip(pages.to_pylist(), sizes.to_pylist()):
        records = {record["node"]: record["children"] for record in page["records"]}
        for rank in range(size):
            for position, others in descend(page["root"], page["levels"], records, rank):
                positions.append(position)
                siblings.extend(others)
                sibling_ends.append(len(siblings))
                step_ends += 1
            path_ends.append(step_ends)
        page_ends.append(len(path_ends) - 1)
    others = pa.ListArray.from_arrays(pa.array(sibling_ends, pa.int32()), pa.array(siblings, pa.string()))
    steps = pa.StructArray.from_arrays([pa.array(positions, pa.int32()), others], ["position", "siblings"])
    return pa.ListArray.from_arrays(pa.array(page_ends, pa.int32()), pa.ListArray.from_arrays(pa.array(path_ends, pa.int32()), steps))


def _ranked(leaves: DataFrame, key: str) -> DataFrame:
    """``leaves`` with ``rank`` (by ``key`` within its ``tree``, from 0) and ``total`` (leaves of the tree).

    Leaves are sorted over all tasks. Ranks then only need the counts of each
    task and tree, so a tree may span any number of tasks.
    """
    place = F.monotonically_increasing_id()
    dealt = leaves.repartitionByRange("tree", key, "digest").sortWithinPartitions("tree", key, "digest")
    dealt = stored(dealt.withColumn("place", place).withColumn("task", F.shiftright(place, 33)), "manifest-leaves")
    counts = dealt.groupBy("tree", "task").agg(F.count("*").alias("own"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("own").over(tree.orderBy("task")) - F.col("own")
    starts = counts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("own").over(tree).alias("total"))
    return dealt.join(starts, ["tree", "task"]).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def _pages(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The pages of all trees from the leaves up, and each tree's ``root``.

    ``leaves`` has ``tree``, ``rank``, ``total``, ``digest`` and ``row``, which
    the lowest pages keep beside each digest.
    """
    levels: list[DataFrame] = []
    nodes = leaves
    while True:
        member = F.struct("rank", "digest", *(["row"] if not levels else []))
        page = F.floor(F.col("rank") / PAGE_NODES).cast("long")
        grouped = nodes.groupBy("tree", page.alias("page"), "total").agg(F.array_sort(F.collect_list(member)).alias("members"))
        pages = stored(grouped.withColumn("top", F.arrow_udf(_page, RECORDS)("members.digest", "total")), f"manifest-pages-{len(levels)}")
        levels.append(pages)
        total = F.ceil(F.col("total") / PAGE_NODES).cast("long")
        nodes = pages.select("tree", F.col("page").alias("rank"), total.alias("total"), F.col("top.root").alias("digest"))
        if nodes.filter("total > 1").isEmpty():
            return levels, nodes.select("tree", F.col("digest").alias("root"))


def _proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``tree, row, digest, proof`` and the columns of ``roots`` for every leaf.

    ``roots`` has ``tree``, ``above`` (the steps from the tree's root onwards) and
    any further columns. Requests go from the top pages to the lowest ones.
    """
    requests = roots.withColumn("page", F.lit(0).cast("long"))
    further = [name for name in roots.columns if name not in ("tree", "above")]
    for pages in reversed(levels):
        paths = F.arrow_udf(_paths, f"array<{STEPS}>")("top", F.size("members"))
        asked = pages.withColumn("paths", paths).join(requests, ["tree", "page"])
        each = asked.select("tree", *further, "above", F.explode(F.arrays_zip("members", "paths")).alias("leaf"))
        found = each.select("tree", *further, F.col("leaf.members").alias("member"), F.concat("leaf.paths", "above").alias("above"))
        requests = found.select("tree", *further, F.col("member.rank").alias("page"), "above") if pages is not levels[0] else found
    return requests.select("tree", *further, "member.row", "member.digest", F.col("above").alias("proof"))


def prove_rows(leaves: DataFrame, key: str = "doc_id", group: str = "lang", digest: str = "leaf") -> DataFrame:
    """Every row of ``leaves`` with ``subroot``, ``root`` and ``proof``.

    Rows of a ``group`` form a tree by ascending ``key``; groups are ordered
    bytewise, null first. ``proof`` is a list of steps from the leaf to the root:
    the node's ``position`` among its siblings and the ``siblings``' digests.
    Repeated rows are leaves of their own. Null keys come first. An empty table
    gives no rows. All columns of ``leaves`` are kept, but for those with the new
    columns' names.
    """
    names = [name for name in leaves.columns if name not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*names).alias("row"))
    levels, subroots = _pages(_ranked(stored(rows, "manifest-rows"), "key"))
    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"), F.struct("tree").alias("row"))
    top_levels, root = _pages(_ranked(tops, "key"))
    start = root.withColumn("above", F.array().cast(STEPS))
    groups = _proofs(top_levels, start).select("row.tree", "root", F.col("digest").alias("subroot"), F.col("proof").alias("above"))
    return _proofs(levels, groups).select("row.*", "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""

    def up(node: Column, step: Column) -> Column:
        count = F.size(step["siblings"])
        left = F.slice(step["siblings"], F.lit(1), step["position"])
        right = F.slice(step["siblings"], step["position"] + 1, count)
        return F.sha2(F.concat(F.array_join(left, ""), node, F.array_join(right, "")).cast("binary"), 256)

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda step: step["siblings"])), "").cast("binary"), 256)
