"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles, and equal sets are one from the start. Each tree
sends the sets down paths chosen by their minwise shingles: sets that agree on one share a
node. Small nodes are compared in full. Larger ones branch again, by several further minwise
shingles each, so that similar sets stay together in some branch while sets that merely share
a common passage part. Independent trees are repeated until a pair at the similarity bound is
missed with a chance below one in ten thousand.

A node that doesn't part holds sets that are mostly alike. Branching would only repeat it, so
it is compared in full at once, and so is what is still large at the last level. Such a node is
dealt to cells in which any two of its sets meet, and each cell returns only the links that hold
its groups together. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.storage import Shelf, settle
from hearth.llm.words import U64, by_bytes, mix, shingles, words
from hearth.sources.tables import read_table

TREES = 6
#: Branches of a large node; a similar pair stays together in at least one of them.
BRANCHES = 3
DEPTH = 3
#: A large node is too alike to part if each of its branches has one child with this share of it.
ALIKE = 0.65
#: Nodes of up to this many sets are compared as they are.
LEAF = 200
#: Sets of a node that is too alike to part, in each row and column of its cells.
BLOCK = 1000
#: Minwise shingles kept for each set.
SKETCH = 32
#: Sets that agree on fewer of them aren't compared in full: at a similarity of 0.8 a pair
#: agrees on 26 of 32 on average, and on fewer than 14 with a chance of one in a million.
AGREE = 14
#: Bytes of text hashed at once.
STEP = 4 << 20

_SEEDS = mix(np.arange(1, SKETCH + 1, dtype=U64))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, one after the other, and where each begins.

    A text with fewer than ``size`` words has one shingle, its whole sequence of words.
    """
    w = words(texts)
    n_words = np.diff(w.bounds)
    found = shingles(w.hashes, size)
    text = np.repeat(np.arange(len(texts)), np.maximum(0, n_words - size + 1))
    firsts = np.cumsum(np.r_[0, np.maximum(0, n_words - size + 1)])[:-1]
    own = found[np.arange(len(text)) - np.repeat(firsts - w.bounds[:-1], np.maximum(0, n_words - size + 1))]
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    whole = [mix(shingles(w.hashes[w.bounds[k]:w.bounds[k + 1]], int(n_words[k])) + U64(n_words[k]))[0]
             for k in short]
    text, own = np.r_[text, short].astype(np.int64), np.r_[own, np.array(whole, U64)]
    order = np.lexsort((own, text))
    text, own = text[order], own[order]
    keep = np.r_[True, (own[1:] != own[:-1]) | (text[1:] != text[:-1])] if len(own) else []
    text, own = text[keep], own[keep]
    return own, np.searchsorted(text, np.arange(len(texts) + 1))


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text", STEP):
        own, bounds = shingle_sets(batch["text"], size)
        n = np.diff(bounds)
        full = np.flatnonzero(n)
        mins = np.zeros((len(n), SKETCH), np.uint32)
        names = np.zeros((len(n), 2), U64)
        if len(full):
            at = bounds[:-1][full]
            for k, seed in enumerate(_SEEDS):
                mins[full, k] = np.minimum.reduceat(mix(own ^ seed), at) >> U64(32)
            names[full, 0] = np.add.reduceat(mix(own + U64(1)), at)
            names[full, 1] = np.add.reduceat(mix(own + U64(2)), at)
        yield batch.drop_columns(["text"]).append_column(
            "n_shingles", pa.array(n, pa.int64())).append_column(
            "set_id", pa.array([r.tobytes() if k else None for r, k in zip(names, n)], pa.binary())
        ).append_column("sketch", pa.array(mins.view(np.int32).tolist(), pa.list_(pa.int32())))


def _groups(alike) -> Iterator[tuple[list[int], list[tuple[int, int]]]]:
    """Connected groups of 0..n-1 with links that hold them; alike(x, rest) finds x's links."""
    rest = np.arange(alike.n)
    while len(rest):
        group, links, rest = [int(rest[0])], [], rest[1:]
        for x in group:
            if not len(rest):
                break
            linked = alike(x, rest)
            group += rest[linked].tolist()
            links += [(x, int(y)) for y in rest[linked]]
            rest = rest[~linked]
        yield group, links


class _AlikeSketches:
    def __init__(self, sketches: np.ndarray):
        self.sketches, self.n = sketches, len(sketches)

    def __call__(self, x: int, rest: np.ndarray) -> np.ndarray:
        return (self.sketches[rest] == self.sketches[x]).sum(1) >= AGREE


class _AlikeSets:
    def __init__(self, own: np.ndarray, bounds: np.ndarray, percent: int):
        values, self.own = np.unique(own, return_inverse=True)
        self.bounds, self.n, self.percent = bounds, len(bounds) - 1, percent
        self.sizes, self.mark = np.diff(bounds), np.zeros(len(values), bool)
        self.flat, self.starts, self.held = self.own, bounds[:-1], np.arange(self.n)

    def __call__(self, x: int, rest: np.ndarray) -> np.ndarray:
        if len(rest) < len(self.held) // 2:
            sizes = self.sizes[rest]
            self.starts = np.cumsum(np.r_[0, sizes])[:-1]
            self.flat = self.own[np.arange(sizes.sum()) + np.repeat(self.bounds[:-1][rest] - self.starts, sizes)]
            self.held = rest
        own = self.own[self.bounds[x]:self.bounds[x + 1]]
        self.mark[own] = True
        shared = np.add.reduceat(self.mark[self.flat].astype(np.int64), self.starts)
        self.mark[own] = False
        shared = shared[np.searchsorted(self.held, rest)]
        return 100 * shared >= self.percent * (self.sizes[x] + self.sizes[rest] - shared)


def _candidates(key: tuple, table: pa.Table) -> pa.Table:
    """Sets of one cell that may be similar, by groups."""
    sketches = np.stack(table["sketch"].to_numpy())
    ids = table["set_id"].to_pylist()
    order = np.array(sorted(range(len(ids)), key=ids.__getitem__))
    groups = [order[g] for g, _ in _groups(_AlikeSketches(sketches[order])) if len(g) > 1]
    at = np.concatenate(groups) if groups else np.zeros(0, np.int64)
    names = [f"{key[0].as_py()}:{k}" for k, g in enumerate(groups) for _ in g]
    return pa.table({"cluster": pa.array(names, pa.string()), "set_id": table["set_id"].take(at),
                     "row_key": table["row_key"].take(at)})


def _links(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links that hold the groups of similar sets in one cluster together."""
    table = table.combine_chunks()
    own, bounds = shingle_sets(table["text"].combine_chunks(), size)
    links = [x for _, found in _groups(_AlikeSets(own, bounds, percent)) for x in found]
    a, b = (np.array([x[k] for x in links], np.int64) for k in (0, 1))
    return pa.table({"a": table["set_id"].take(a), "b": table["set_id"].take(b)})


def _met(rows: DataFrame) -> DataFrame:
    """``rows`` whose node has others, with the node's size."""
    return rows.join(rows.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node")


def _leaves(sets: DataFrame, shelf: Shelf) -> DataFrame:
    """(cell, set_id, row_key, sketch): cells in which every pair of similar sets meets."""
    node = lambda at, *path: F.xxhash64(*path, at, F.get("sketch", at))
    first = sets.select("set_id", F.explode(F.array(*[node(F.lit(t), F.lit(t)) for t in range(TREES)])).alias("node"))
    # Most sets are alone in their nodes; only the others' sketches are moved.
    rows = _met(first).join(sets, "set_id")
    leaves = None
    for depth in range(DEPTH + 1):
        rows = shelf.settle(rows, "path-nodes")
        large = rows.where(F.col("size") > LEAF)
        last = depth == DEPTH or large.isEmpty()
        if last:
            done = rows
        else:
            # Each branch goes by another shingle, and by none that a tree began with.
            free = SKETCH - TREES
            at = [(F.pmod(F.xxhash64("node") + F.lit(b * (free // BRANCHES)), F.lit(free)) + TREES).cast("int")
                  for b in range(BRANCHES)]
            branches = shelf.settle(large.withColumn(
                "branch", F.explode(F.array(*[node(a, F.col("node")) for a in at]))), "branches")
            heavy = (branches.groupBy("node", "branch").agg(F.count("*").alias("n"), F.first("size").alias("size"))
                     .where(F.col("n") >= ALIKE * F.col("size")))
            alike = shelf.settle(heavy.groupBy("node").agg(F.count("*").alias("n"))
                                 .where(F.col("n") == BRANCHES).select("node"), "alike-nodes")
            done = rows.where(F.col("size") <= LEAF).unionByName(large.join(alike, "node", "left_semi"))
            rows = _met(branches.join(alike, "node", "left_anti").drop("size", "node")
                        .withColumnRenamed("branch", "node"))
        leaves = done if leaves is None else leaves.unionByName(done)
        if last:
            break
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (leaves.withColumn("blocks", F.when(F.col("size") <= LEAF, 1).otherwise(blocks))
            .withColumn("own", F.when(F.col("blocks") > 1, own).otherwise(0)).withColumn("other", other)
            .select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                    "set_id", "row_key", "sketch"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents with links between similar ones.

    Two rows are linked when their sets of ``size``-word shingles have at least ``percent``
    per cent of their union in common. Returns (doc_id, body, n_shingles, group, component_id)
    for each row: ``body`` is a hash of its text, ``group`` names what it is linked with and
    ``component_id`` is the smallest id there. NULL and blank texts are linked with nothing. NULL ids count as larger than
    others; a group of such rows has no id. Repeated rows are in one group. An empty table
    gives an empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("body"),
                       text.alias("text"))
    sketched = settle(rows.mapInArrow(
        lambda batches: _sketches(batches, size),
        "doc_id bigint, body bigint, n_shingles bigint, set_id binary, sketch array<int>"), "sketches")
    # A set is read again from one of its rows, so that a text in many rows isn't moved for each.
    row_key = F.xxhash64("doc_id", "body").alias("row_key")
    sets = (sketched.where("set_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("least"), F.min(F.struct(row_key, "sketch")).alias("one"))
            .select("set_id", "least", "one.*"))
    shelf = Shelf()
    clusters = settle(_leaves(sets.drop("least"), shelf).groupBy("cell").applyInArrow(
        _candidates, "cluster string, set_id binary, row_key bigint"), "clusters")
    shelf.clear()
    # Trees find the same cluster again and again; one of those with equal members is enough.
    unlike = (clusters.groupBy("cluster")
              .agg(F.count("*").alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members"))
              .groupBy("n", "members").agg(F.min("cluster").alias("cluster")).select("cluster"))
    members = clusters.join(unlike, "cluster", "left_semi")
    # The members grow with the corpus, so they are never sent to every task.
    wanted = members.select("row_key").distinct().hint("shuffle_hash")
    texts = (rows.select(row_key, "text").join(wanted, "row_key", "left_semi")
             .groupBy("row_key").agg(F.any_value("text").alias("text")))
    links = members.join(texts, "row_key").select("cluster", "set_id", "text").groupBy("cluster").applyInArrow(
        lambda table: _links(table, size, percent), "a binary, b binary")
    found = components(links).withColumnRenamed("node", "set_id")
    named = sets.select("set_id", "least").join(found, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = named.join(least, "component").select(
        "set_id", F.col("component").alias("group"), "component_id")
    return (sketched.drop("sketch").join(of_set, "set_id", "left")
            .select("doc_id", "body", "n_shingles", "group",
                    F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id")))


def keep_representatives(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest id.

    Columns keep their names and values, whatever they are. See ``near_duplicate_groups`` for
    what counts as similar; of rows with one id and text, one stays.
    """
    groups = near_duplicate_groups(docs, size, percent)
    # Of a group without ids, and of texts that share the smallest id, the smallest hash stays.
    first = (groups.where("n_shingles > 0 and doc_id <=> component_id").groupBy("component_id", "group")
             .agg(F.min("body").alias("body")))
    stay = first.select(F.col("component_id").alias("_id"), F.col("body").alias("_body")).unionByName(
        groups.where("n_shingles = 0").select(F.col("doc_id").alias("_id"), F.col("body").alias("_body")).distinct())
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("_id"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_body"))
    same = keyed["_id"].eqNullSafe(stay["_id"]) & (keyed["_body"] == stay["_body"])
    return (keyed.join(stay.hint("shuffle_hash"), same, "left_semi").groupBy("_id", "_body")
            .agg(F.first("row").alias("row")).select("row.*"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs, size=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
