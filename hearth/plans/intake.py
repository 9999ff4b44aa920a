"""Jobs over the raw CSV export lines: typed ingestion, type inference, outcome counts."""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.curation import labelled, normalise_exams
from hearth.operators.prepare import fit_preparation
from hearth.session import job_dir
from hearth.sources.intake import (accepted_records, infer_types, classify_lines, outcome_counts,
                                   rejected_lines)
from hearth.sources.sinks import stored, write_table
from hearth.sources.tables import read_table
from hearth.spec import EXAMS


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return classify_lines(read_table(spark, base, "intake_lines"))


def ingest_intake_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed exam records from every accepted export line; rejected lines go to a
    quarantine table with file, line number, text and reason. Returns the accepted
    table as written."""
    out = job_dir(spark, "ingest_intake_csv")
    # Persisted so the line split runs once and each output filters parsed rows.
    classified = _classified(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    write_table(rejected_lines(classified), f"{out}/quarantine")
    write_table(accepted_records(classified), f"{out}/accepted")
    classified.unpersist()
    return spark.read.parquet(f"{out}/accepted")


def infer_intake_schema(spark: SparkSession, base: str) -> DataFrame:
    """The type a headed CSV read with inference would give each export column."""
    return infer_types(_classified(spark, base))


def intake_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Lines per export file and parse outcome."""
    return outcome_counts(_classified(spark, base))


def exports_to_model_table(spark: SparkSession, base: str) -> DataFrame:
    """The model-ready table straight from raw CSV exports; rejected lines are quarantined.

    Of lines that repeat an id the first one of the first file counts. Any column may be too
    sparse to keep and is then NULL throughout. The table is written and returned as written."""
    spec = replace(EXAMS, key="id")
    columns = [*spec.candidates, spec.label]
    lines = ingest_intake_csv(spark, base).where("id is not null")
    records = (lines.groupBy("id").agg(F.min_by(F.struct(*columns), F.struct("file_name", "line_no")).alias("r"))
               .select("id", "r.*"))
    exams = stored(labelled(normalise_exams(records, spec), spec), "exported_exams")
    state = fit_preparation(exams, spec, needed=())
    table = state.apply(exams, sparse=True)
    layout = {c: "double" for c in (*spec.features, *spec.sparse_measures, *spec.sparse_categories)} | {
        "num": "int", "target": "int", "age_group": "string"}
    out = job_dir(spark, "exports_to_model_table")
    write_table(table.select("id", *[(F.col(c) if c in table.columns else F.lit(None)).cast(t).alias(c)
                                     for c, t in layout.items()]), out)
    return spark.read.parquet(out)
