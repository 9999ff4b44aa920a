"""Near-duplicates by the bits of their SimHash fingerprints.

A fingerprint is eight bytes, and two of them that differ in few bits share most bytes in place.
The inverted index therefore lists fingerprints by the bytes at given positions, as many as a
similar pair shares at least: with two differing bits, any six of the eight. A pair that reaches
this minimum meets in a list, and no other pair does. Lists by single bytes would hold every
256th fingerprint of the corpus. Here a list holds fingerprints that differ in two bytes only,
so even a large group of near copies has short lists. Pairs are then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.slices import word_slices, word_table
from hearth.llm.storage import settle
from hearth.sources.tables import read_table

#: Words of a shingle.
WORDS = 3
#: Seed of the shingles' hashes.
SEED = 42
BYTES = 8

_TABLE = word_table(b" \t\n\x0b\x0c\r")


def _hashes(words: list[bytes], size: int) -> list[int]:
    """Hash of each run of ``size`` words, joined by spaces."""
    text = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    digest = xxhash.xxh64_intdigest
    return [digest(text[a:b - 1], SEED) for a, b in zip(starts, starts[size:])]


def fingerprint(text: str | None) -> int:
    """The bits that are set in over half of the hashes of the text's shingles.

    A text of fewer words than a shingle is one shingle; without words all bits are 0.
    """
    ones, total, held = np.zeros(64, np.int64), 0, []
    for words in word_slices(text, _TABLE):
        words = held + words
        found = _hashes(words, WORDS)
        held = words[-(WORDS - 1):]
        if found:
            total += len(found)
            ones += np.unpackbits(np.array(found, ">u8").view(np.uint8).reshape(-1, BYTES), axis=1).sum(0, np.int64)
    if not total and held:
        return xxhash.xxh64_intdigest(b" ".join(held), SEED)
    return int(np.packbits(2 * ones > total).view(">u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))],
                                         ["doc_id", "fingerprint"])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def similar_fingerprints(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in ``fingerprint`` that differ in at most ``bits`` bits.

    A pair that shares more bytes than it must comes several times.
    """
    masks = [_signed(sum(0xFF << 8 * k for k in places)) for places in combinations(range(BYTES), BYTES - bits)]
    value = F.col("fingerprint")
    lists = prints.select(value, F.posexplode(F.array(*[value.bitwiseAND(F.lit(m)) for m in masks]))
                          .alias("places", "shared"))
    a, b = (lists.withColumnRenamed("fingerprint", name) for name in "ab")
    verified = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits)
    # The lists are many times the table they come from, by whose size Spark would broadcast them.
    return a.join(b.hint("merge"), ["places", "shared"]).where(verified).select("a", "b")


def simhash_groups(docs: DataFrame, bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked: (doc_id, fingerprint, component_id).

    Fingerprints are linked when at most ``bits`` of their 64 bits differ. ``component_id`` is
    the smallest id that a document reaches over links. NULL and blank texts have fingerprint 0
    and are linked like any other. A group without ids has no ``component_id``. Repeated rows
    are in one group. An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    printed = settle(rows.mapInArrow(_fingerprints, "doc_id bigint, fingerprint bigint"), "fingerprints")
    # Equal fingerprints are one from here on, however many documents have them.
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    linked = components(similar_fingerprints(distinct.select("fingerprint"), bits))
    named = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return (printed.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def document_simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document in hexadecimal digits, and its group."""
    groups = simhash_groups(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
