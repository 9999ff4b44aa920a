"""The corpus pipeline: from raw documents to token digests of what is worth training on.

Stages take ``(spark, docs, base_dir)`` and return a DataFrame. Each result is written as
Parquet and read again as the next stage's documents, so a stage that fails can be repeated by
itself. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import bpe_codec, decontamination, line_dedup, near_duplicates, quality
from hearth.llm.pretokens import vocabulary_text
from hearth.llm.storage import settle
from hearth.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labels of ``base_dir``, accepts."""
    model = quality.learn(docs, read_table(spark, base_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.where(F.col("score") >= quality.THRESHOLD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents hold; emptied ones stay, empty."""
    kept = line_dedup.drop_repeated_lines(docs)
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("text")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(
            F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return near_duplicates.keep_representatives(docs)


def drop_benchmark_holders(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark in ``base_dir``."""
    return decontamination.drop_holders(docs, read_table(spark, base_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token counts and digests of the documents that are left."""
    return bpe_codec.token_digests(docs, vocabulary_text())


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark items", drop_benchmark_holders),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
