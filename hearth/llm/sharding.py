"""Placement of documents on a tree of regions, racks and shards.

A document descends the tree. At each level it draws a number for every child from a hash of
its id and the child's name, scaled by the child's weight, and follows the smallest. A child's
draws don't depend on its siblings, so a change of one weight moves documents only into or out
of that child; the other subtrees keep theirs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.storage import settle
from hearth.sources.tables import read_table

#: Parts of a shard that are numbered on their own, so that no task holds a whole shard.
PARTS = 512
#: Bytes that a stored row takes besides its text.
ROW_BYTES = 8


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; an inner node weighs as much as the shards below it."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0
    weight: float = field(init=False)

    def __post_init__(self):
        total = sum(c.weight for c in self.children) if self.children else self.own_weight
        object.__setattr__(self, "weight", total)


def cluster(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal shards, numbered from 0 in the order of regions and racks."""
    return Node("root", tuple(
        Node(f"region-{g}", tuple(
            Node(f"rack-{g}-{r}", tuple(
                Node(f"shard-{n}", shard=n)
                for n in range((g * racks + r) * shards, (g * racks + r + 1) * shards)))
            for r in range(racks)))
        for g in range(regions)))


def with_shard(root: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own.

    The root gets one more child and no other weight changes, so documents move only into the
    new shard.
    """
    leaf = Node(f"shard-{shard}", shard=shard, own_weight=weight)
    region = Node(f"region-of-{shard}", (Node(f"rack-of-{shard}", (leaf,)),))
    return Node(root.name, (*root.children, region))


def _draw(key: Column, child: Node) -> Column:
    """Exponentially distributed draw with the child's weight as its rate."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(child.weight)


def with_shard_of(rows: DataFrame, key: Column, root: Node, name: str) -> DataFrame:
    """Add the column ``name``: the shard that ``key`` reaches when it descends from ``root``.

    Nodes without a weight get nothing.
    """
    node, level = f"_{name}_node", [root]
    rows = rows.withColumn(node, F.lit(0))
    while any(n.children for n in level):
        below: list[Node] = []
        chosen = F.lit(None)
        for k, parent in enumerate(level):
            children = [c for c in parent.children if c.weight > 0] or [parent]
            draws = F.array(*[F.struct(_draw(key, c).alias("draw"), F.lit(len(below) + j).alias("to"))
                              for j, c in enumerate(children)])
            to = F.array_min(draws)["to"] if len(children) > 1 else F.lit(len(below))
            chosen = F.when(F.col(node) == k, to).otherwise(chosen)
            below += children
        if below == level:
            raise ValueError("a node without shards of a weight can't take documents")
        rows, level = rows.withColumn(node, chosen), below
    shards = F.lit([n.shard for n in level])
    return rows.withColumn(name, F.get(shards, F.col(node)).cast("int")).drop(node)


def assign_shards(docs: DataFrame, root: Node, grown: Node | None = None,
                  parts: int = PARTS) -> DataFrame:
    """Shard and slot of each row: (doc_id, size, text_crc32, shard, slot, grown_shard).

    The id alone decides the shard: rows without one share a shard, as do rows that repeat
    one. Slots number the rows of a shard from 0 without gaps. ``grown_shard`` is the shard in
    the tree ``grown``, NULL without such a tree. A NULL text has no bytes and checksum 0. An
    empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    rows = with_shard_of(rows, F.col("doc_id"), root, "shard")
    rows = (with_shard_of(rows, F.col("doc_id"), grown, "grown_shard") if grown else
            rows.withColumn("grown_shard", F.lit(None).cast("int")))
    placed = settle(rows.withColumn("part", F.pmod(
        F.xxhash64("doc_id", "text_crc32", "size"), F.lit(parts))), "placed-documents")
    before = Window.partitionBy("shard").orderBy("part")
    # At most one row for each part of each shard.
    starts = (placed.groupBy("shard", "part").count()
              .select("shard", "part", (F.sum("count").over(before) - F.col("count")).alias("start")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("number", F.row_number().over(within))
            .join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("number") - 1).alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place all documents on 24 shards in 3 regions, and on 25 for comparison."""
    root = cluster(regions=3, racks=2, shards=4)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, root, with_shard(root, 24)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
