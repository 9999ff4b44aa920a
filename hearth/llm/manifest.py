"""A manifest of a corpus: one Merkle tree over all documents, with a proof for each of them.

Every document is a leaf, the digest of its fields. The leaves of a source stand in the order of
their ids, every three neighbours become their digest, and so on until one node is left. The
nodes that sources end in are joined the same way to the root of the corpus. Whoever has the
root can check a copy of one document by its siblings on the way up, without the others.

Leaves are dealt to aligned blocks of ``BLOCK``, so a source of any size spreads over many
tasks. A block keeps each of its levels as one string of hex digests: parents are digests of
substrings of fixed width, and the siblings of a node are the parts on either side of it. The
top nodes of the blocks are dealt to blocks in turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.storage import settle

#: Neighbours that become one node.
RUN = 3
#: Levels of a block above its leaves.
HEIGHT = 5
BLOCK = RUN ** HEIGHT
#: Characters of a digest.
HEX = 64
#: Leaves below one node, for each level of a block.
WIDTHS = [RUN ** h for h in range(HEIGHT)]

FIELDS = ("doc_id", "source", "lang", "n_chars")
PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _parents(level: Column) -> Column:
    last = ((F.length(level) - 1) / (RUN * HEX)).cast("int")
    return F.array_join(F.transform(
        F.sequence(F.lit(0), last),
        lambda k: F.sha2(F.substring(level, k * (RUN * HEX) + 1, F.lit(RUN * HEX)), 256)), "")


def _levels(leaves: Column, size: Column) -> Column:
    """All levels of a block in a tree of ``size`` nodes, the leaves first."""
    above = F.filter(F.lit(WIDTHS), lambda width: width < size)
    return F.aggregate(above, F.array(leaves),
                       lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))))


def _siblings(levels: Column, k: Column) -> Column:
    """What stands left and right of node ``k`` and of the nodes above it, level by level."""
    def step(width: Column, h: Column) -> Column:
        at = (k / width).cast("int")
        left = at % RUN
        level = F.get(levels, h)
        return F.struct(F.substring(level, (at - left) * HEX + 1, left * HEX).alias("left"),
                        F.substring(level, (at + 1) * HEX + 1, (RUN - 1 - left) * HEX).alias("right"))
    return F.transform(F.slice(F.lit(WIDTHS), F.lit(1), F.size(levels) - 1), step)


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, the position in the node's tree from 0, and ``size``, the tree's nodes."""
    ranged = settle(nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()),
                    "ordered-nodes")
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("own"))
    before = Window.partitionBy("tree").orderBy("range")
    starts = counts.select("tree", "range", (F.sum("own").over(before) - F.col("own")).alias("start"),
                           F.sum("own").over(Window.partitionBy("tree")).alias("size"))
    within = Window.partitionBy("tree", "range").orderBy(*order)
    return (ranged.withColumn("number", F.row_number().over(within) - 1).join(starts, ["tree", "range"])
            .withColumn("place", F.col("start") + F.col("number")).drop("range", "start", "number"))


def _rise(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks from the leaves up: (tree, size, block, members, levels, top).

    ``nodes`` has (tree, size, place, node, row); a member is the (place, node, row) of one.
    """
    tables = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("place", "node", "row")))
        blocks = (nodes.groupBy("tree", "size", F.expr(f"place div {BLOCK}").alias("block"))
                  .agg(members.alias("members"))
                  .withColumn("levels", _levels(F.array_join("members.node", ""), F.col("size"))))
        tables.append(settle(blocks.withColumn("top", F.element_at("levels", -1)), "manifest-blocks"))
        nodes = tables[-1].where(F.col("size") > BLOCK).select(
            "tree", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), F.col("block").alias("place"),
            F.col("top").alias("node"), F.struct(F.col("block")).alias("row"))
        if nodes.isEmpty():
            return tables


def _tops(tables: list[DataFrame]) -> DataFrame:
    """(tree, top): the node that each tree ends in."""
    found = [t.where(F.col("size") <= BLOCK).select("tree", "top") for t in tables]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _descend(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, place, node, row, path, *) for each leaf: its path and the other columns of ``tops``.

    ``tops`` has each tree's name, the path from its top node to the root, and more columns.
    """
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    rows = None
    for blocks in reversed(tables):
        ended = blocks.where(F.col("size") <= BLOCK).join(tops, "tree")
        if rows is not None:
            upper = rows.select("tree", F.col("place").alias("block"), "path", *carried)
            ended = ended.unionByName(blocks.where(F.col("size") > BLOCK).join(upper, ["tree", "block"])
                                      .select(*ended.columns))
        leaves = F.transform("members", lambda member, k: F.struct(
            member["place"].alias("place"), member["node"].alias("node"), member["row"].alias("row"),
            F.concat(_siblings(F.col("levels"), k), F.col("path")).alias("path")))
        rows = ended.select("tree", *carried, F.inline(leaves))
    return rows


def manifest(docs: DataFrame, copy: str = "text") -> DataFrame:
    """Leaf, proof and root of each document, and whether a copy of it passes.

    Returns (doc_id, leaf, subroot, root, path, folded_root, verified) for each row. ``copy``
    names the column with the text of a copy to check: ``folded_root`` is what the copy and
    the siblings in ``path`` lead to, and ``verified`` says whether that is the root.

    A NULL field differs from an empty one. Documents without an id come first in their source,
    and those without a source are a source that comes first. Rows that repeat an id stand in
    the order of their digests, so the root doesn't depend on how rows are stored. An empty
    table gives an empty result; other columns are ignored.
    """
    fields = [F.col(c) for c in FIELDS]
    leaves = settle(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("bigint").alias("id"),
        leaf_digest(*fields, F.col("text")).alias("node"), leaf_digest(*fields, F.col(copy)).alias("copy")),
        "manifest-leaves")
    documents = _rise(_placed(leaves, ["id", "node"]).select(
        "tree", "size", "place", "node", F.struct("id", "copy").alias("row")))
    # Sources are the leaves of one more tree.
    sources = _rise(_placed(_tops(documents).select(F.lit("").alias("tree"), F.col("tree").alias("source"),
                                                    F.col("top").alias("node")), ["source"])
                    .withColumn("row", F.struct("source")))
    root = _tops(sources).select("tree", F.col("top").alias("root"), F.array().cast(PATH).alias("path"))
    tops = _descend(sources, root).select(F.col("row.source").alias("tree"), "path", "root",
                                          F.col("node").alias("subroot"))
    found = _descend(documents, tops).withColumn("folded_root", fold(F.col("row.copy"), F.col("path")))
    return found.select(F.col("row.id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "path",
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
