"""Token counts of documents without encoding them.

A corpus repeats its words, so the pieces of each distinct pre-token are counted once and
joined to the pre-token frequencies of the documents. Token ids are never kept.

Frequencies are held by blocks of documents. A block lists each of its pre-tokens once, so
the join moves a row for each block and pre-token rather than for each document and
pre-token, and no pre-token, however common, has more rows than there are blocks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.pretokens import splitter, vocabulary_text
from hearth.llm.storage import settle
from hearth.sources.tables import read_table

#: A block takes documents until it holds this many code points.
BLOCK_CHARS = 32 << 20

BLOCKS = ("block string, doc_ids array<bigint>, n_bytes array<bigint>, sizes array<int>, "
          "places binary, times binary, pretokens array<string>")


def _pack(values: list[np.ndarray]) -> bytes:
    """Numbers as compressed bytes: all their lowest bytes first, then the higher ones."""
    whole = np.concatenate(values or [[]]).astype("<u4")
    return zlib.compress(np.ascontiguousarray(whole.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    parts = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(parts.T).view("<u4").ravel().astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], vocabulary: str,
            block_chars: int) -> Iterator[pa.RecordBatch]:
    split, part, made = splitter(vocabulary), TaskContext.get().partitionId(), 0
    ids, n_bytes, sizes, places, times, seen, chars = [], [], [], [], [], {}, 0

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([f"{part}-{made}"]), pa.array([ids], pa.list_(pa.int64())),
             pa.array([n_bytes], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int32())),
             pa.array([_pack(places)]), pa.array([_pack(times)]),
             pa.array([list(seen)], pa.list_(pa.string()))],
            ["block", "doc_ids", "n_bytes", "sizes", "places", "times", "pretokens"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py() or ""
            count: Counter = Counter()
            for found in split.slices(text):
                count.update(found)
            ids.append(doc_id)
            n_bytes.append(len(text.encode()))
            sizes.append(len(count))
            own = np.fromiter((seen.setdefault(t, len(seen)) for t in count), np.int32, len(count))
            order = np.argsort(own)
            places.append(np.diff(own[order], prepend=0))
            times.append(np.fromiter(count.values(), np.int32, len(count))[order])
            chars += len(text)
            if chars >= block_chars:
                yield block()
                made += 1
                ids, n_bytes, sizes, places, times, seen, chars = [], [], [], [], [], {}, 0
    if ids:
        yield block()


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Pieces of sorted pre-tokens, for each block that has them; each is counted once."""
    library = splitter(vocabulary).library
    for batch in batches:
        names = batch["pretoken"].dictionary_encode()
        found = library.encode_batch_fast(names.dictionary.to_pylist(), add_special_tokens=False)
        pieces = np.array([len(e) for e in found], np.int64)[names.indices.to_numpy()]
        blocks = batch["block"].dictionary_encode()
        order = np.argsort(blocks.indices.to_numpy(), kind="stable")
        ends = np.cumsum(np.bincount(blocks.indices.to_numpy(), minlength=len(blocks.dictionary)))
        parts = np.split(order, ends[:-1]) if len(order) else []
        place = batch["place"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [blocks.dictionary.cast(pa.string()), pa.array([_pack([place[p]]) for p in parts], pa.binary()),
             pa.array([_pack([pieces[p]]) for p in parts], pa.binary())], ["block", "place", "pieces"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            parts = [(_unpack(c["place"]), _unpack(c["pieces"])) for c in row["counted"]]
            pieces = np.zeros(sum(len(p) for p, _ in parts), np.int64)
            for place, n in parts:
                pieces[place] = n
            ends = np.cumsum(np.array(row["sizes"], np.int64))
            steps, times = _unpack(row["places"]), _unpack(row["times"])
            # Places are kept as steps from one to the next within a document.
            total = np.cumsum(steps)
            before = np.r_[0, total][ends - row["sizes"]]
            places = total - np.repeat(before, row["sizes"])
            sums = np.r_[0, np.cumsum(pieces[places] * times)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["n_bytes"], pa.int64()),
                 pa.array(sums[ends] - sums[ends - row["sizes"]])], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Bytes and tokens of each row's text: (doc_id, n_bytes, n_tokens).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``vocabulary`` is the
    content of a byte-level BPE file. Each row is counted by itself, so repeated or NULL ids
    keep their rows. A NULL or empty text has no bytes and no tokens; special strings in a
    text count as one token each. An empty table gives an empty result.
    """
    blocks = settle(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _blocks(batches, vocabulary, block_chars), BLOCKS), "pretoken-blocks")
    places = blocks.select("block", F.posexplode("pretokens").alias("place", "pretoken"))
    counted = (places.repartition("pretoken").sortWithinPartitions("pretoken")
               .mapInArrow(lambda batches: _pieces(batches, vocabulary),
                           "block string, place binary, pieces binary")
               .groupBy("block").agg(F.collect_list(F.struct("place", "pieces")).alias("counted")))
    return (blocks.drop("pretokens").join(counted, "block", "left")
            .withColumn("counted", F.coalesce("counted", F.array().cast(counted.schema["counted"].dataType)))
            .drop("block").mapInArrow(_sums, "doc_id bigint, n_bytes bigint, n_tokens bigint"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    counts = count_tokens(read_table(spark, base_dir, "documents"), vocabulary_text())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
