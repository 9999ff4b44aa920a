"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur. Each sample draws two gamma
variables and an offset for every word, rounds the word's weight down to a level that these
draws fix, and picks the word with the smallest value. Two documents pick the same word and
level with a chance equal to their generalised Jaccard similarity: the sum of smaller weights
over the sum of larger ones. The share of equal samples in two fingerprints estimates it.

All work is done by built-in expressions. The words of a document are counted and sampled in
the task that holds its text, so only texts are shuffled, once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.sources.tables import read_table

SAMPLES = 24
#: Samples that are drawn together.
TOGETHER = 2
#: Documents that are handled together; neighbours in id order share a group.
GROUP_ROWS = 1000
#: Groups at most, as the job that deals rows to them knows their borders. Beyond it they grow.
MOST_GROUPS = 50_000
#: The value of a text without words.
_NO_WORD = (1 << 63) - 1


def _uniform(bits: Column, part: int) -> Column:
    """A number between 0 and 1 from 21 of the 64 bits of a hash; part is 0, 1 or 2."""
    own = F.shiftright(bits, 21 * part) if part else bits
    return (own.bitwiseAND(0x1FFFFF) + 0.5) / float(1 << 21)


def _samples(weights: Sequence[str], number: Column) -> list[Column]:
    """The word's value in one sample for each weight; the smallest of a text is its sample.

    ``weights`` names columns with logarithms, NULL for words that a text doesn't have. The
    upper half of a value orders it, the lower half names the word and its level.
    """
    one, two = F.xxhash64("word", number), F.xxhash64("word", number, F.lit(1))
    r = -F.log(_uniform(one, 0) * _uniform(one, 1))
    log_c = F.log(-F.log(_uniform(two, 0) * _uniform(two, 1)))
    beta = _uniform(one, 2)
    out = []
    for weight in weights:
        level = F.floor(F.col(weight) / r + beta)
        # With draws of 21 bits and weights below 2 ** 63, values lie between -90 and 10.
        order = F.floor((log_c - r * (level - beta + 1) + 100) * 10_000_000)
        name = F.hash("word", level).cast("bigint").bitwiseAND(0xFFFFFFFF)
        out.append(F.shiftleft(order, 32).bitwiseOR(name))
    return out


def fingerprints(rows: DataFrame, keys: Sequence[str], texts: Sequence[str],
                 samples: int = SAMPLES) -> DataFrame:
    """One fingerprint for each text column of each row: ``keys`` and arrays named as ``texts``.

    ``keys`` must identify a row. Where ``rows`` are already partitioned by some of them,
    nothing is shuffled. NULL and empty texts, and those of white space alone, have equal
    fingerprints; columns other than those named are ignored. ``samples`` is a multiple of
    ``TOGETHER``.
    """
    if samples % TOGETHER:
        raise ValueError(f"samples must be a multiple of {TOGETHER}")
    blank = lambda c: F.translate(F.lower(F.coalesce(F.col(c), F.lit(""))), "\t\n\x0b\f\r", " " * 5)
    split = rows.select(*keys, *[F.split(blank(c), " ").alias(f"words_{k}") for k, c in enumerate(texts)])
    ends = [sum((F.size(f"words_{j}") for j in range(k)), F.size(f"words_{k}")) for k in range(len(texts))]
    words = split.select(*keys, *[e.alias(f"end_{k}") for k, e in enumerate(ends)], F.posexplode(
        F.concat(*[F.col(f"words_{k}") for k in range(len(texts))])).alias("place", "word"))
    weights = [f"weight_{k}" for k in range(len(texts))]
    within = lambda k: (F.col("place") < F.col(f"end_{k}")) & (F.col("place") >= F.col(f"end_{k - 1}") if k else F.lit(True))
    counted = (words.select(*keys, F.xxhash64("word").alias("word"), *[
        (within(k) & (F.col("word") != "")).cast("int").alias(w) for k, w in enumerate(weights)])
        .groupBy(*keys, "word").agg(*[F.log(F.nullif(F.sum(w), F.lit(0))).alias(w) for w in weights]))
    # A few samples at a time keep the compiled code small enough to run fast.
    dealt = counted.select("*", F.explode(F.sequence(F.lit(0), F.lit(samples // TOGETHER - 1))).alias("part"))
    least = dealt.groupBy(*keys, "part").agg(*[
        F.coalesce(F.min(v), F.lit(_NO_WORD)).alias(f"s{k}_{s}")
        for s in range(TOGETHER)
        for k, v in enumerate(_samples(weights, F.col("part") * TOGETHER + s))])
    parts = least.select(*keys, F.struct("part", *[
        F.array(*[F.col(f"s{k}_{s}").bitwiseAND(0xFFFFFFFF) for s in range(TOGETHER)]).alias(c)
        for k, c in enumerate(texts)]).alias("one"))
    every = parts.groupBy(*keys).agg(F.sort_array(F.collect_list("one")).alias("every"))
    return every.select(*keys, *[F.flatten(F.col(f"every.{c}")).alias(c) for c in texts])


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples, an estimate of generalised Jaccard similarity."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal)
    return F.array_size(same) / float(samples)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each sample."""
    return F.array_join(F.transform(fingerprint, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def with_next_text(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Each row with the text of the row that follows it by descending id, the first at the end.

    Returns (group, number, guest, doc_id, text, next_text), partitioned by group. Groups are
    ranges of ids. The first row of a group is also a guest in the group before, where it
    follows the last row; guests carry no next text of their own. NULL ids come last, and
    rows with one id follow each other by the hash of their text.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(lowest)))
    total = rows.count()
    groups = min(MOST_GROUPS, max(1, math.ceil(total / group_rows)))
    borders = [] if groups == 1 else sorted(set(rows.agg(F.percentile_approx(
        "place", [k / groups for k in range(1, groups)], max(10_000, 4 * groups))).first()[0]))
    # Binary search for the number of borders below the id.
    rows = rows.withColumn("group", F.lit(0))
    step = 1 << len(borders).bit_length() >> 1
    table = F.lit(borders) if borders else None
    while step:
        at = F.col("group") + step
        rows = rows.withColumn("group", F.when(F.get(table, at - 1) < F.col("place"), at)
                               .otherwise(F.col("group")))
        step >>= 1
    rows = rows.withColumn("tie", F.xxhash64("text"))
    # One row for each group.
    firsts = sorted(rows.groupBy("group").agg(F.max(F.struct("place", "tie")).alias("first"))
                    .collect())
    after = {own["group"]: firsts[(k + 1) % len(firsts)]["group"] for k, own in enumerate(firsts)}
    hosts = docs.sparkSession.createDataFrame(
        [(r["group"], r["first"]["place"], r["first"]["tie"], after[r["group"]]) for r in firsts],
        "group int, place bigint, tie bigint, host int")
    placed = (rows.join(F.broadcast(hosts), ["group", "place", "tie"], "left")
              .select("doc_id", "text", "place", "tie", F.inline(F.filter(F.array(
                  F.struct(F.col("group"), F.lit(False).alias("guest")),
                  F.struct(F.col("host").alias("group"), F.lit(True).alias("guest"))),
                  lambda x: x["group"].isNotNull()))))
    order = Window.partitionBy("group").orderBy("guest", F.desc("place"), F.desc("tie"))
    return placed.select("group", F.row_number().over(order).alias("number"), "guest", "doc_id",
                         "text", F.lead("text").over(order).alias("next_text"))


def compare_edited(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of each row's text and of the text with its last third replaced.

    The last third gives way to as much of the next row's text (see ``with_next_text``).
    Returns doc_id, n_chars, edited_sha256, both fingerprints as text, and the likeness of the
    first to the edited text's (near_edited) and to the next row's (near_next). Repeated rows
    keep their results; an empty table gives an empty result.
    """
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    rows = with_next_text(docs).withColumn("edited", F.concat(
        F.left("text", n - third), F.left(F.coalesce("next_text", F.lit("")), third)))
    # What else is told of a row goes along with its key, so that its text is moved once.
    rows = rows.select("group", "number", "guest", "doc_id", n.cast("bigint").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), "text", "edited")
    prints = fingerprints(rows, [c for c in rows.columns if c not in ("text", "edited")], ["text", "edited"], samples)
    own, other = F.col("text"), F.col("edited")
    order = Window.partitionBy("group").orderBy("number")
    return (prints.withColumn("next", F.lead("text").over(order)).where(~F.col("guest"))
            .select("doc_id", "n_chars", "edited_sha256", written(own).alias("fingerprint"),
                    written(other).alias("edited_fingerprint"),
                    likeness(own, other, samples).alias("near_edited"),
                    likeness(own, F.col("next"), samples).alias("near_next")))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and see how an edit of its last third shows."""
    return compare_edited(read_table(spark, base_dir, "documents").select("doc_id", "text"))
