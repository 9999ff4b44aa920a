"""The best documents for each item of a benchmark, by the terms that they share.

One pass over the texts counts the terms that items ask for. Then each task ranks its own
documents for every item. It sets a bitmap for each term of the item, with a bit for every
document that holds it. Read across, these bitmaps give each document a mask of the terms it
matches, and documents of one mask form a group. No document can score more than the terms of
its mask allow, so groups are scored from the highest such limit down until the next one can't
reach the list. Only the best of each task are compared with those of others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.slices import word_slices, word_table
from hearth.llm.storage import settle
from hearth.sources.tables import read_table

#: Documents listed for each item.
MOST = 10
#: Bytes of item text that one pass over the documents searches for.
PASS_BYTES = 16 << 20
#: Bits of an item's bitmaps held at once.
CELLS = 1 << 26
#: Stands for a missing id, which comes last.
NO_ID = (1 << 63) - 1

# Terms are runs of digits, ASCII letters and all that isn't ASCII.
_TABLE = word_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def _terms(text: str | None, wanted: dict[bytes, int] | None = None) -> tuple[int, dict]:
    """How many terms a text has, and how often it has each (or each of ``wanted``, by number)."""
    n, found = 0, Counter()
    for words in word_slices(text, _TABLE):
        counts = Counter(words)
        n += len(words)
        if wanted is None:
            found.update(counts)
        else:
            found.update({wanted[t]: counts[t] for t in wanted.keys() & counts.keys()})
    return n, found


def _postings(batches: Iterator[pa.RecordBatch], wanted: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_terms(text.as_py(), wanted) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([n for n, _ in rows], pa.int64()),
             pa.array([list(f) for _, f in rows], pa.list_(pa.int32())),
             pa.array([list(f.values()) for _, f in rows], pa.list_(pa.int64()))],
            ["doc_id", "n", "terms", "counts"])


@dataclass
class Item:
    """An item's distinct terms by number, and what each adds to a score for a unit of impact."""

    terms: np.ndarray
    weights: np.ndarray


class Postings:
    """Terms of some documents with their impact, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_docs: int, n_terms: int):
        terms, counts = batch["terms"], batch["counts"]
        self.ids = batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
        length = 25 + 75 * batch["n"].to_numpy() * n_docs // max(1, n_terms)
        self.sizes = np.diff(terms.offsets.to_numpy())
        self.starts = np.cumsum(self.sizes) - self.sizes
        docs = np.repeat(np.arange(len(self.ids)), self.sizes)
        self.terms, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        self.impact = 1_000_000_000 * tf // (1000 * tf + 8 * length[docs])
        order = np.argsort(self.terms, kind="stable")
        self.by_term, self.holders, self.by_impact = self.terms[order], docs[order], self.impact[order]

    def bitmaps(self, item: Item) -> tuple[np.ndarray, np.ndarray]:
        """For each term of the item: which documents hold it, and its greatest impact."""
        held, most = np.zeros((len(item.terms), len(self.ids)), bool), np.zeros(len(item.terms), np.int64)
        low, high = (np.searchsorted(self.by_term, item.terms, side) for side in ("left", "right"))
        for k in np.flatnonzero(high > low):
            held[k, self.holders[low[k]:high[k]]] = True
            most[k] = self.by_impact[low[k]:high[k]].max()
        return held, most

    def scores(self, docs: np.ndarray, item: Item) -> np.ndarray:
        """Scores of ``docs``, each of which holds some term."""
        sizes = self.sizes[docs]
        firsts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[docs] - firsts, sizes)
        near = np.minimum(np.searchsorted(item.terms, self.terms[at]), len(item.terms) - 1)
        own = np.where(item.terms[near] == self.terms[at], item.weights[near], 0) * self.impact[at]
        return np.add.reduceat(own, firsts)


def mask_groups(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each column of ``held``, and one column of each group: equal columns share one."""
    packed = np.packbits(held, axis=0)
    packed = np.pad(packed, ((0, -len(packed) % 8), (0, 0)))
    group = np.zeros(held.shape[1], np.int64)
    for part in np.ascontiguousarray(packed.T).view(np.uint64).T:
        part = np.unique(part, return_inverse=True)[1]
        group = np.unique(group * (part.max(initial=0) + 1) + part, return_inverse=True)[1]
    return group, np.unique(group, return_index=True)[1]


def best_of(postings: Postings, item: Item, best: np.ndarray, most: int) -> np.ndarray:
    """``best``, rows (score, id) from the highest down, with these documents ranked as well."""
    held, peak = postings.bitmaps(item)
    group, one = mask_groups(held)
    limits = (item.weights * peak) @ held[:, one]
    order = np.argsort(-limits, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    docs = np.argsort(place[group], kind="stable")
    ends = np.cumsum(np.bincount(place[group], minlength=len(order)))
    done, step, last = 0, 4, int((limits > 0).sum())
    while done < last and (len(best) < most or limits[order[done]] >= best[-1, 0]):
        until = min(last, done + step)
        chosen = docs[ends[done - 1] if done else 0:ends[until - 1]]
        found = np.stack([postings.scores(chosen, item), postings.ids[chosen]], 1)
        best = np.concatenate([best, found[found[:, 0] > 0]])
        best = best[np.lexsort((best[:, 1], -best[:, 0]))][:most]
        done, step = until, 2 * step
    return best


def _ranked(batches: Iterator[pa.RecordBatch], items: list[Item], n_docs: int, n_terms: int,
            most: int) -> Iterator[pa.RecordBatch]:
    best = [np.zeros((0, 2), np.int64) for _ in items]
    rows = max(1, CELLS // max((len(i.terms) for i in items), default=1))
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            postings = Postings(batch.slice(low, rows), n_docs, n_terms)
            best = [best_of(postings, item, own, most) for item, own in zip(items, best)]
    number = np.repeat(np.arange(len(items)), [len(b) for b in best])
    found = np.concatenate([*best, np.zeros((0, 2), np.int64)])
    yield pa.RecordBatch.from_arrays(
        [pa.array(number), pa.array(found[:, 1], mask=found[:, 1] == NO_ID), pa.array(found[:, 0])],
        ["item", "doc_id", "score"])


def _search(rows: DataFrame, asked: list[tuple[int, str]], most: int) -> DataFrame:
    """Best documents for the items ``asked``, pairs of id and text."""
    terms = [_terms(text)[1] for _, text in asked]
    wanted = {t: k for k, t in enumerate(sorted(set().union(*terms)))}
    postings = settle(rows.mapInArrow(lambda batches: _postings(batches, wanted),
                                      "doc_id bigint, n bigint, terms array<int>, counts array<bigint>"), "postings")
    n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # As many rows as the items have terms.
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(k, 0) + 1))) for t, k in wanted.items()}
    items = []
    for own in terms:
        own = sorted((wanted[t], weight[t] * n) for t, n in own.items())
        items.append(Item(np.array([t for t, _ in own], np.int32), np.array([w for _, w in own], np.int64)))
    found = postings.mapInArrow(lambda batches: _ranked(batches, items, n_docs, n_terms, most),
                                "item bigint, doc_id bigint, score bigint")
    # At most ``most`` rows from each task for each item.
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.get(F.lit([i for i, _ in asked]).cast("array<bigint>"), F.col("item").cast("int"))
                         .alias("item_id"), "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = MOST) -> DataFrame:
    """The ``most`` best documents for each item: (item_id, rank, doc_id, score).

    Rare terms weigh more, repeated ones in a document less and less, and long documents need
    more of them. Documents that score 0 aren't listed; equal scores stand by ascending id, rows
    without an id last. Every row of ``docs`` is a document, and one without terms isn't counted.
    Repeated items are searched once; different texts with one item id have a list each. NULL
    items find nothing. Empty tables give an empty result; other columns are ignored.
    """
    clean = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null").distinct()
    passes = max(1, -(-(clean.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    out = None
    for k in range(passes):
        part = clean.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        asked = sorted((tuple(r) for r in part.collect()), key=str)
        found = _search(rows, asked, most)
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
