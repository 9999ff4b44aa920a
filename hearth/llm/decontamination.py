"""Documents that hold benchmark items, found even where words were edited.

A random walk embeds a run of words such that few edits change few coordinates: at every step
it writes the current word and moves on or stays, as a random function of step and word says.
Runs that start in the same place of an item and of its edited copy therefore agree on most
coordinates. Each repetition compares them on a few random coordinates only, for runs all
along the items and the documents, so that some run of a copy meets its item. An alignment of
words then confirms the item and finds where it lies.

Short items, which a walk would soon leave, are cut into one piece more than they may have edits. One piece of
each copy is then unedited, so that equal pieces find them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.words import U64, by_bytes, mix, shingles, words
from hearth.sources.tables import read_table

#: Items that tasks hold at once; a longer list takes several passes over the documents.
ITEMS_PER_PASS = 5000
#: Share of an item's words that may be inserted, dropped or replaced, in per cent.
EDITS_PERCENT = 20
REPETITIONS = 4
#: Items with fewer words are found by pieces. Walks find longer ones, with EDITS_PERCENT of their
#: words replaced, with a chance above 99 per cent.
SHORT = 24
#: Steps of the walk, and how many of them a repetition compares.
WALK, SAMPLED = 20, 6
#: Bytes of text searched at once.
STEP = 4 << 20


def walk_keys(hashes: np.ndarray, starts: np.ndarray, repetition: int) -> np.ndarray:
    """What the runs of words from ``starts`` show of their embedding in one repetition."""
    rng = np.random.default_rng(repetition)
    sampled = set(rng.choice(WALK, SAMPLED, replace=False).tolist())
    moves = mix(hashes ^ mix(np.array([repetition + 1], U64)))
    at, key = starts.copy(), np.zeros(len(starts), U64)
    for step in range(max(sampled) + 1):
        if step in sampled:
            key = (key + hashes[at]) * U64(0x9E3779B97F4A7C15)
        at += (moves[at] >> U64(step) & U64(1)).astype(np.int64)
    return mix(key)


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and a part of ``text``, and where that part ends."""
    column = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for n, word in enumerate(item, 1):
        best = np.empty_like(row)
        best[0] = n
        best[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(best - column) + column
    return int(row.min()), int(row.argmin())


class Runs:
    """Runs of words of items, found by their keys."""

    def __init__(self, keys: np.ndarray, item: np.ndarray, offset: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.item, self.offset = keys[order], item[order], offset[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys >> U64(44)] = True

    def meet(self, keys: np.ndarray) -> np.ndarray:
        """Rows (item, first word of its supposed place, word whose run meets it)."""
        some = np.flatnonzero(self.seen[keys >> U64(44)])
        low = np.searchsorted(self.keys, keys[some])
        n = np.searchsorted(self.keys, keys[some], "right") - low
        run = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)
        start = np.repeat(some, n)
        return np.stack([self.item[run], start - self.offset[run], start], 1)


class Index:
    """Runs of words of a list of items: pieces of short items, walks along the others."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        w = words(pa.array([text for _, text in items], pa.string()))
        self.ids = [i for i, _ in items]
        self.items = [w.hashes[a:b] for a, b in zip(w.bounds, w.bounds[1:])]
        sizes = np.diff(w.bounds)
        item = np.repeat(np.arange(len(items)), sizes)
        offset = np.arange(len(w.hashes)) - w.bounds[item]
        padded = np.r_[w.hashes, np.zeros(WALK, U64)]
        long = np.flatnonzero(sizes[item] >= SHORT)
        self.walks = [Runs(walk_keys(padded, long, r), item[long], offset[long])
                      for r in range(REPETITIONS if len(long) else 0)]
        # An item that may be edited throughout has pieces of one word.
        piece = np.maximum(1, sizes // (sizes * percent // 100 + 1))[item]
        first = (sizes[item] < SHORT) & (offset % piece == 0) & (offset + piece <= sizes[item])
        self.pieces = {}
        for size in np.unique(piece[first]).tolist():
            own = np.flatnonzero(first & (piece == size))
            self.pieces[size] = Runs(shingles(padded, size)[own], item[own], offset[own])

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Distinct rows (item, first word of its supposed place, a word in its document)."""
        padded = np.r_[hashes, np.zeros(WALK, U64)]
        starts = np.arange(len(hashes))
        found = [runs.meet(walk_keys(padded, starts, r)) for r, runs in enumerate(self.walks)]
        found += [runs.meet(shingles(padded, size)[:len(hashes)]) for size, runs in self.pieces.items()]
        return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def _matches(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]],
             percent: int) -> Iterator[pa.RecordBatch]:
    index = Index(items, percent)
    for batch in by_bytes(batches, "text", STEP):
        w = words(batch["text"])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        found = index.candidates(w.hashes)
        found[:, 2] = np.searchsorted(w.bounds, found[:, 2], "right") - 1
        for k, first, own in np.unique(found, axis=0).tolist():
            item = index.items[k]
            allowed = len(item) * percent // 100
            begin, stop = int(w.bounds[own]), int(w.bounds[own + 1])
            known = best.get((own, k))
            if known and (not known[0] or known[1] <= first - begin <= known[2]):
                continue
            low = max(begin, first - allowed)
            text = w.hashes[low:min(stop, first + len(item) + allowed)]
            if np.isin(item, text).sum() < len(item) - allowed:
                continue
            edits, end = align(item, text)
            if edits <= allowed and (not known or edits < known[0]):
                size = align(item[::-1], text[:end][::-1])[1]
                best[own, k] = edits, low - begin + end - size, low - begin + end
        rows = [(d, index.ids[k], *v) for (d, k), v in sorted(best.items())]
        d, *columns = (pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 5))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c].take(d) for c in ("doc_id", "body")), *columns],
            ["doc_id", "body", "item_id", "edits", "first_word", "end_word"])


def find_items(docs: DataFrame, items: DataFrame, percent: int = EDITS_PERCENT) -> DataFrame:
    """Items held by documents: (doc_id, body, item_id, edits, first_word, end_word).

    A document holds an item if some run of its words turns into the item with at most
    ``percent`` edits for each hundred of the item's words; case and white space don't count.
    Each row of ``docs`` and item that meet give one row, for the place with the fewest edits;
    ``body`` is a hash of the text. NULL and blank texts hold and are nothing. Items of
    few words must occur word for word. Repeated items count once. Empty tables give an empty
    result; other columns are ignored.
    """
    clean = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where(
        F.col("text").rlike(r"[^ \t\n\x0b\f\r]")).distinct()
    passes = max(1, -(-clean.count() // ITEMS_PER_PASS))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("body"),
                       text.alias("text"))
    out = None
    for k in range(passes):
        part = clean.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        own = sorted(((r.item_id, r.text) for r in part.collect()), key=str)
        found = rows.mapInArrow(
            lambda batches, own=own: _matches(batches, own, percent),
            "doc_id bigint, body bigint, item_id bigint, edits bigint, first_word bigint, end_word bigint")
        out = found if out is None else out.unionByName(found)
    return out


def drop_holders(docs: DataFrame, items: DataFrame, percent: int = EDITS_PERCENT) -> DataFrame:
    """``docs`` without the rows that hold an item; columns keep their names and values."""
    held = find_items(docs, items, percent).select(F.col("body").alias("_body")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_body"))
    return keyed.join(held.hint("shuffle_hash"), "_body", "left_anti").select("row.*")


def document_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or with edits."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return find_items(docs, read_table(spark, base_dir, "benchmark")).drop("body")
