"""Removal of lines that other documents already hold.

Hashes of all lines are range-partitioned and sorted by document and position, so the first
holder of a line comes first in its run. A task streams over its range and marks what comes
later. The range borders also count document and position, so a line that a third of all
documents hold is spread over many tasks; each task is told the first holder of the run that
reaches into its range. Only marks travel back to the documents: one compressed bitmap for
each document, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import ensure_checkpoint_dir
from hearth.sources.tables import read_table

#: Lines with shorter keys are never dropped.
LEAST_CHARS = 10
#: Documents without an id come last, as one document.
NO_ID = (1 << 63) - 1

_TRIMMED = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space around it, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_TRIMMED)), _UPPER, _LOWER)


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _own_key() -> tuple[Column, Column]:
    """What tells the texts of a corpus apart: the document and a hash of the text."""
    return (F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"),
            F.xxhash64(_text()).alias("body"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """For each batch of sorted lines: its keys as (high, low) rows, and its documents."""
    for batch in batches:
        if batch.num_rows:
            yield (np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()], 1),
                   batch["doc"].to_numpy(), batch)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last key of this range, its first holder here, and whether it fills the range."""
    key, holder, whole = None, 0, True
    for keys, docs, _ in _runs(batches):
        new = np.flatnonzero((keys[1:] != keys[:-1]).any(1))
        if key is None or (keys[0] != key).any():
            whole = key is None
            holder = int(docs[0])
        if len(new):
            whole, holder = False, int(docs[new[-1] + 1])
        key = keys[-1]
    if key is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([v]) for v in (TaskContext.get().partitionId(), int(key[0]), int(key[1]),
                                     holder, whole)],
            ["range", "high", "low", "holder", "whole"])


def _later(batches: Iterator[pa.RecordBatch],
           carried: dict[int, tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    """Lines of this range whose first holder is another document."""
    *key, holder = carried.get(TaskContext.get().partitionId(), (0, 0, None))
    for keys, docs, batch in _runs(batches):
        new = np.r_[True, (keys[1:] != keys[:-1]).any(1)]
        first = docs[np.maximum.accumulate(np.where(new, np.arange(len(docs)), 0))]
        if holder is not None and (keys[0] == key).all():
            first[:int(np.argmax(new[1:])) + 1 if new[1:].any() else len(first)] = holder
        key, holder = keys[-1], int(first[-1])
        found = pa.array(docs != first)
        yield batch.select(["doc", "body", "n_lines", "place"]).filter(found)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [row.values.to_numpy() for row in batch["places"]]
        keep = [pack(n, at) for n, at in zip(batch["n_lines"].to_pylist(), places)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], batch["body"], batch["n_lines"],
             pa.array([len(at) for at in places], pa.int32()), pa.array(keep, pa.binary())],
            ["doc", "body", "n_lines", "n_dropped", "keep"])


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: (doc, body, n_lines, n_dropped, keep).

    A line goes when its key has ``least_chars`` code points or more and a document with a
    smaller id holds the same key; all lines of the first holder stay. ``doc`` is the
    document's id, or ``NO_ID``; ``body`` is the hash of the text that the bitmap belongs to,
    for ids that occur with several texts. See ``pack`` for the bitmap, ``keep``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    lines = (docs.select(*_own_key(), F.split(_text(), "\n", -1).alias("lines"))
             .select("doc", "body", F.size("lines").alias("n_lines"),
                     F.posexplode("lines").alias("place", "line"))
             .withColumn("key", line_key(F.col("line")))
             .where(F.char_length("key") >= least_chars)
             .select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"),
                     "doc", "body", "n_lines", "place"))
    order = ["high", "low", "doc", "place", "body"]
    # The checkpoint fixes which lines each range holds; both passes below rely on it.
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    # One row for each range, so their number is that of the shuffle partitions.
    ends = ranged.mapInArrow(
        _ends, "range bigint, high bigint, low bigint, holder bigint, whole boolean").collect()
    carried, last = {}, None
    for end in sorted(ends):
        if last:
            carried[end.range] = last
        same = last and end.whole and last[:2] == (end.high, end.low)
        last = (end.high, end.low, last[2] if same else end.holder)
    dropped = ranged.mapInArrow(lambda batches: _later(batches, carried),
                                "doc bigint, body bigint, n_lines int, place int")
    return (dropped.groupBy("doc", "body", "n_lines")
            .agg(F.collect_set("place").alias("places"))
            .mapInArrow(_bitmaps, "doc bigint, body bigint, n_lines int, n_dropped int, keep binary"))


def pack(n_lines: int, dropped: np.ndarray) -> bytes:
    """A compressed bitmap with a bit for each line, 0 for the dropped ones."""
    keep = np.ones(n_lines, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def unpack(bitmap: bytes, n_lines: int) -> np.ndarray:
    """The places of the lines that ``pack`` keeps."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8),
                                        count=n_lines))


def _kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = [text.as_py() if keep is None else
                 "\n".join(map((lines := text.as_py().split("\n")).__getitem__,
                               unpack(keep, len(lines)).tolist()))
                 for text, keep in zip(batch["text"], batch["keep"].to_pylist())]
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["keep"])


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` without the lines that documents with smaller ids hold.

    Returns (row, text, n_lines, n_dropped) for each row of ``docs``: ``row`` has all its
    columns as they were, whatever their names, and ``text`` the lines that stay. A NULL or
    empty text is one empty line. Rows without an id count as one document that comes last;
    rows that repeat an id belong to one document, so they lose nothing to each other. An
    empty table gives an empty result.
    """
    bitmaps = repeated_lines(docs, least_chars).select("doc", "body", "n_dropped", "keep")
    marked = (docs.select(F.struct("*").alias("row"), *_own_key(), _text().alias("text"))
              .join(bitmaps.hint("shuffle_hash"), ["doc", "body"], "left")
              .select("row", "text", "keep",
                      (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n")))
                       + 1).cast("bigint").alias("n_lines"),
                      F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped")))
    return marked.mapInArrow(_kept_text, marked.drop("keep").schema)


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped from each document and a digest of the text that stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
