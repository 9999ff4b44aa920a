"""Passages that several documents share, word for word or nearly so.

For one hash function, all spans around a word run that holds the smallest hash share a
signature. A Cartesian tree over the hashes lists them as compact windows: the span in which
that hash is the smallest. Two passages that share eight tenths of their runs have ``SPAN``
runs in a row in common, and in these every hash function picks the same run. So the windows
of all hash functions are joined span by span, and what they pick together makes a key.

Spark joins documents by key, always with one document that stands for all that have it, so
that a passage in a third of all documents adds one pair for each of them. The texts around
the key are then compared run by run. Texts that share the key but no passage with the one
that stands for it may still share one with each other. In that case both go on alike where
the common words with that one end, so these words, and the next, are their key for another
round. Rounds end when no text is left that shares its key with others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.storage import Shelf
from hearth.llm.words import U64, by_bytes, mix, shingles, words
from hearth.sources.tables import read_table

#: Words in a run; runs are what is hashed and compared.
RUN = 5
#: The shortest passage, in words.
PASSAGE_WORDS = 50
#: Runs in a row that must be equal for two texts to be compared. A passage of 50 words with one
#: word changed in the middle still has 20.
SPAN = 20
#: Hash functions that together make a key.
HASHES = 2
#: Common runs in per cent of all runs of both passages.
PERCENT = 80
#: Words by which a passage may shift against its copy before it counts as another passage.
DRIFT = 12
#: Texts are compared from this many words before their common keys to as many after them.
AROUND = 64
#: Bytes of text hashed at once.
STEP = 4 << 20


def compact_windows(values: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Rows (first, place, end): where the value at ``place`` is the smallest of the span.

    ``bounds`` part the values of different texts. Each span of ``width`` values or more lies
    in one window, that of its smallest value; of equal values the middle one parts the window,
    so that texts which repeat a few words have flat trees too. The trees of all texts are built
    together, level by level.
    """
    low, high = bounds[:-1], bounds[1:]
    out = []
    while True:
        wide = high - low >= width
        low, high = low[wide], high[wide]
        if not len(low):
            return np.concatenate(out) if out else np.zeros((0, 3), np.int64)
        sizes = high - low
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(low - starts, sizes)
        own = values[at]
        hit = np.flatnonzero(own == np.repeat(np.minimum.reduceat(own, starts), sizes))
        place = at[hit[(np.searchsorted(hit, starts) + np.searchsorted(hit, starts + sizes)) // 2]]
        out.append(np.stack([low, place, high], 1))
        low, high = np.concatenate([low, place + 1]), np.concatenate([place, high])


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the run of words from each word on, and the words of each text."""
    w = words(texts)
    return np.r_[shingles(w.hashes, RUN), np.zeros(min(RUN - 1, len(w.hashes)), U64)], w.bounds


def span_keys(runs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all spans of ``SPAN`` runs, and the place where each is found.

    ``bounds`` are the first and last run of each text. Neighbouring spans in which all hash
    functions pick the same runs have one key.
    """
    begins, places = [], []
    for k in range(HASHES):
        found = compact_windows(mix(runs ^ mix(np.array([k + 1], U64))), bounds, SPAN)
        # The spans that hold the smallest run of a window and lie in it; each span has one window.
        begin = np.maximum(found[:, 0], found[:, 1] - SPAN + 1)
        order = np.argsort(begin)
        begins.append(begin[order])
        places.append(found[order, 1])
    spans = np.unique(np.concatenate(begins))
    picked = [place[np.searchsorted(begin, spans, "right") - 1] for begin, place in zip(begins, places)]
    key = np.zeros(len(spans), U64)
    for place in picked:
        key = mix(key + runs[place])
    return key, picked[0]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each text; one that a text repeats counts at its first and its last place."""
    for batch in by_bytes(batches, "text", STEP):
        runs, bounds = _runs(batch["text"])
        # Every other span lies between texts and is too short to count.
        edges = np.stack([bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - RUN + 1)], 1)
        long = np.diff(bounds) >= PASSAGE_WORDS
        edges[~long, 1] = edges[~long, 0]
        key, place = span_keys(runs, edges.ravel())
        text = np.searchsorted(bounds, place, "right") - 1
        order = np.lexsort((place, key, text))
        new = np.r_[True, (np.diff(text[order]) != 0) | (key[order][1:] != key[order][:-1])][:len(order)]
        kept = np.sort(order[new | np.r_[new[1:], True][:len(order)]])
        begins = np.zeros(len(key), bool)
        begins[order[new]] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[kept].view(np.int64)), batch["body"].take(pa.array(text[kept])),
             pa.array((place - bounds[text])[kept].astype(np.int32)), pa.array(begins[kept])],
            ["key", "body", "place", "begins"])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each wanted span, as far as the text goes."""
    for batch in by_bytes(batches, "text", STEP):
        runs, bounds = _runs(batch["text"])
        rows = [(body, s["first"], s["end"], runs[low + s["first"]:min(low + s["end"], high - RUN + 1)].tobytes())
                for body, low, high, spans in zip(batch["body"].to_pylist(), bounds[:-1], bounds[1:],
                                                  batch["spans"].to_pylist())
                for s in spans]
        kinds = pa.int64(), pa.int32(), pa.int32(), pa.binary()
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, kinds)],
            ["body", "first", "end", "runs"])


def _bands(own: np.ndarray, other: np.ndarray, least: int) -> list[int]:
    """Where bands of ``2 * DRIFT`` diagonals begin that hold at least ``least`` equal runs.

    Equal runs at ``i`` and ``j`` lie on diagonal ``j - i``; every place of a run counts. Bands
    overlap by half, so that a passage which drifts by up to ``DRIFT`` words lies in one.
    """
    order = np.argsort(other, kind="stable")
    low = np.searchsorted(other[order], own)
    n = np.searchsorted(other[order], own, "right") - low
    counts = np.zeros((len(own) + len(other)) // DRIFT + 2, np.int64)
    upto, k = np.cumsum(n), 0
    while k < len(own):
        # Texts that repeat a few words have very many equal runs; they are counted in parts.
        end = max(k + 1, int(np.searchsorted(upto, upto[k] - n[k] + (1 << 20), "right")))
        size = n[k:end]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low[k:end], size)
        diagonal = order[place] - np.repeat(np.arange(k, end), size) + len(own)
        counts += np.bincount(diagonal // DRIFT, minlength=len(counts))
        k = end
    both = counts + np.r_[counts[1:], 0]
    # Bands whose runs all lie in a neighbour as well are left out.
    chosen = (both >= least) & (counts > 0) & ((np.r_[counts[1:], 0] > 0) | (np.r_[0, counts[:-1]] == 0))
    return (np.flatnonzero(chosen) * DRIFT - len(own)).tolist()


def _places(own: np.ndarray, other: np.ndarray, band: int) -> np.ndarray:
    """Where each run of ``own`` stands in ``other`` within a band, or -1; full diagonals first."""
    padded = np.arange(len(own))[:, None] + np.arange(band, band + 2 * DRIFT)
    equal = (other[np.clip(padded, 0, len(other) - 1)] == own[:, None]) & (padded >= 0) & (padded < len(other))
    order = np.argsort(-equal.sum(0), kind="stable")
    best = order[equal[:, order].argmax(1)]
    return np.where(equal.any(1), np.arange(len(own)) + band + best, -1)


def shared_stretches(own: np.ndarray, other: np.ndarray, width: int,
                     percent: int = PERCENT) -> list[tuple[int, int, int, int]]:
    """Stretches (first, end, other first, other end) of runs that both spans share.

    They are the longest that share ``percent`` per cent of their runs and have ``width`` runs.
    Each follows its own diagonals, so passages may stand in any order and far apart.
    """
    out = []
    for band in _bands(own, other, width * percent // 100):
        # The part of the span that the band crosses.
        begin = max(0, -band - 2 * DRIFT)
        part = own[begin:max(begin, min(len(own), len(other) - band))]
        place = _places(part, other, band + begin)
        equal = np.zeros(len(part) + 1, np.int64)
        np.cumsum(place >= 0, out=equal[1:])
        steps = np.arange(len(equal))
        todo = [(0, len(part), percent)]
        while todo:
            low, high, share = todo.pop()
            if high - low < width or 100 * (equal[high] - equal[low]) < share * width:
                continue
            # The longest stretch in which at least this share of the runs is equal.
            total = 100 * equal[low:high + 1] - share * steps[low:high + 1]
            least, most = np.minimum.accumulate(total), np.maximum.accumulate(total[::-1])[::-1]
            ends = np.searchsorted(-most, -least, "right") - 1
            first = int(np.argmax(ends - steps[:len(ends)]))
            end = int(ends[first])
            if end - first < width:
                continue  # and none with a larger share is longer
            within = np.flatnonzero(place[low + first:low + end] >= 0)
            first, end = low + first + int(within[0]), low + first + int(within[-1]) + 1
            if end - first >= width:
                met = place[first:end][place[first:end] >= 0]
                a, b = int(met.min()), int(met.max()) + 1
                mine, theirs = set(part[first:end].tolist()), set(other[a:b].tolist())
                shared = len(mine & theirs)
                if 100 * shared >= percent * (len(mine) + len(theirs) - shared):
                    out.append((begin + first, begin + end, a, b))
                    todo += [(low, first, percent), (end, high, percent)]
                    continue
            if share < 100:
                todo.append((low, high, min(100, share + 5)))
    kept: list[tuple[int, int, int, int]] = []
    for s in sorted(set(out), key=lambda s: (s[0] - s[1], s)):
        if not any(k[0] <= s[0] and s[1] <= k[1] for k in kept):
            kept.append(s)
    return sorted(kept)


def _ends(own: np.ndarray, other: np.ndarray, shifts: list[int]) -> Iterator[tuple[int, int, int]]:
    """Equal runs in a row (first, end), with the place of ``SPAN`` runs that cross either end.

    ``shifts`` tell how far places of ``other`` lie behind those of ``own``.
    """
    for shift in shifts:
        low, high = max(0, -shift), min(len(own), len(other) - shift)
        if high - low < SPAN:
            continue
        equal = own[low:high] == other[low + shift:high + shift]
        turns = np.flatnonzero(np.diff(np.r_[False, equal, False].astype(np.int8))) + low
        for first, end in turns.reshape(-1, 2).tolist():
            if end - first >= SPAN:
                yield from ((first, end, place) for place in (first - 1, end - SPAN + 1)
                            if place >= 0 and place + SPAN <= len(own))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages that pairs of texts share, and keys for the next round."""
    width = PASSAGE_WORDS - RUN + 1
    weights = mix(np.arange(1, SPAN + 1).astype(U64))
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            own, other = np.frombuffer(r["runs"], U64), np.frombuffer(r["other_runs"], U64)
            body, first, other_first = r["body"], r["first"], r["other_first"]
            found = shared_stretches(own, other, width)
            rows += [(body, first + a, first + b + RUN - 1, r["other_body"], other_first + c,
                      other_first + d + RUN - 1, None) for a, b, c, d in found]
            shifts = [s + first - other_first for s in r["shifts"]]
            for a, b, place in _ends(own, other, shifts):
                # Words of a passage just found need no other partner.
                if not any(f[0] < b and a < f[1] for f in found):
                    key = int(mix((own[place:place + SPAN] * weights).sum(keepdims=True)).view(np.int64)[0])
                    rows.append((body, first + place, None, None, None, None, key))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, [pa.int64()] * 7)],
            ["body", "first_word", "end_word", "other_body", "other_first_word", "other_end_word",
             "key"])


_FOUND = ("body bigint, first_word bigint, end_word bigint, other_body bigint, other_first_word bigint, "
          "other_end_word bigint, key bigint")


def _round(texts: DataFrame, keys: DataFrame, shelf: Shelf) -> DataFrame | None:
    """Compare the texts of each key with one of them; None if no key has several texts.

    ``keys`` has (key, body, place, begins), where ``begins`` marks a text's first place of a key.
    """
    # Numbers of fixed width alone, so that Spark adds keys up by hash instead of sorting them.
    sources = (keys.groupBy("key")
               .agg(F.min("body").alias("other_body"), F.max("body").alias("most"),
                    F.expr("min_by(place, body) FILTER (WHERE begins)").alias("other_place"))
               .where("other_body != most").drop("most"))
    # Ends are rounded, so that a text needs few different spans for all its partners.
    low = lambda c: F.greatest(F.lit(0), F.floor(F.min(c) / AROUND) - 1).cast("int") * AROUND
    high = lambda c: (F.floor(F.max(c) / AROUND) + 2).cast("int") * AROUND
    pairs = shelf.settle(
        keys.join(sources, "key").where("body != other_body").groupBy("body", "other_body")
        .agg(low("place").alias("first"), high("place").alias("end"),
             low("other_place").alias("other_first"), high("other_place").alias("other_end"),
             F.collect_set(F.col("other_place") - F.col("place")).alias("shifts")), "passage-pairs")
    if pairs.isEmpty():
        return None
    others = pairs.select(*[F.col(f"other_{c}").alias(c) for c in ("body", "first", "end")])
    wanted = (pairs.select("body", "first", "end").unionByName(others).distinct()
              .groupBy("body").agg(F.collect_list(F.struct("first", "end")).alias("spans")))
    spans = shelf.settle(texts.join(wanted, "body").mapInArrow(
        _spans, "body bigint, first int, end int, runs binary").dropDuplicates(["body", "first", "end"]), "spans")
    theirs = spans.select(*[F.col(c).alias(f"other_{c}") for c in ("body", "first", "end", "runs")])
    # The second join deals the partners of one text over all tasks, which compare them.
    return (pairs.join(theirs, ["other_body", "other_first", "other_end"])
            .join(spans.hint("merge"), ["body", "first", "end"]).mapInArrow(_compare, _FOUND))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``PASSAGE_WORDS`` words or more that another document has as well.

    Returns (doc_id, first_word, end_word, other_id, other_first_word, other_end_word), with
    places counted in words. Of the documents that share a passage one stands for all, and the
    others name it. Documents with equal texts are one, named by the smallest id; each of the
    rest has a row that says so, over the whole text. NULL ids count as larger than others.
    NULL, blank and short texts share nothing. An empty table gives an empty result; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("body"),
                       text.alias("text"))
    texts = rows.select("body", "text")
    shelf, results = Shelf(), Shelf()
    keys = shelf.settle(texts.mapInArrow(_keys, "key bigint, body bigint, place int, begins boolean"),
                        "passage-keys")
    rounds = []
    while (found := _round(texts, keys, shelf)) is not None:
        rounds.append(results.settle(found, "passages"))
        shelf.clear()
        # A text has each key in one round only, so rounds come to an end.
        keys = (reduce(DataFrame.unionByName, [r.withColumn("since", F.lit(k)) for k, r in enumerate(rounds)])
                .where("key is not null").groupBy("key", "body")
                .agg(F.min("first_word").cast("int").alias("place"), F.min("since").alias("since"))
                .where(F.col("since") == len(rounds) - 1).drop("since").withColumn("begins", F.lit(True)))
    places = ["doc_id", "first_word", "end_word", "other_id", "other_first_word", "other_end_word"]
    ids = rows.groupBy("body").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    copies = _copies(rows, ids)
    if not rounds:
        return copies.select(*places)
    named = ids.select("body", F.col("least").alias("doc_id"))
    shared = (reduce(DataFrame.unionByName, rounds).where("key is null").drop("key").distinct()
              .join(named, "body")
              .join(named.select(F.col("body").alias("other_body"), F.col("doc_id").alias("other_id")), "other_body"))
    return shared.select(*places).unionByName(copies.select(*places))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text", STEP):
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["least"], pa.array(np.diff(words(batch["text"]).bounds), pa.int64())],
            ["doc_id", "least", "size"])


def _copies(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """A passage over the whole text for each document that repeats another one's text."""
    nought = F.lit(0).cast("bigint")
    return (rows.join(ids.where("copies > 1"), "body").where(~F.col("doc_id").eqNullSafe(F.col("least")))
            .select("doc_id", "least", "text").mapInArrow(_sizes, "doc_id bigint, least bigint, size bigint")
            .where(F.col("size") >= PASSAGE_WORDS)
            .select("doc_id", nought.alias("first_word"), F.col("size").alias("end_word"),
                    F.col("least").alias("other_id"), nought.alias("other_first_word"),
                    F.col("size").alias("other_end_word")))


def document_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
