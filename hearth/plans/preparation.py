"""Preparation jobs: the model-ready table, its fitted state and each preparation step.

All of them start from the curated labelled exams (one row per exam with a grade 0..4).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.bands import band
from hearth.functions.numeric import exact_percent
from hearth.operators import profile
from hearth.operators.prepare import PreparationError, PreparationState, fit_preparation
from hearth.operators.splits import keyed_split
from hearth.operators.typed_preparation import prepare_by_type
from hearth.plans.loading import curated, curated_labelled
from hearth.session import job_dir
from hearth.sources.sinks import stored, write_table
from hearth.sources.tables import read_table
from hearth.spec import AGE_BAND_LABELS, AGE_Z_CUTS, CHOL_BAND_LABELS, CHOL_Z_CUTS, EXAMS

LABELLED_INPUT = ["exam_id", *EXAMS.candidates, "num"]


def labelled_input(spark: SparkSession, base: str) -> DataFrame:
    return curated_labelled(spark, base, LABELLED_INPUT)


def fitted_state(spark: SparkSession, base: str) -> tuple[DataFrame, PreparationState]:
    """Curated labelled exams and the preparation state fitted on all of them."""
    data = stored(labelled_input(spark, base), "labelled_exams")
    return data, fit_preparation(data, EXAMS)


def prepare_exam_features(spark: SparkSession, base: str) -> DataFrame:
    """The model-ready table: sparse columns dropped, gaps filled, categories coded,
    measures standardised, target and z-age band added. The prepared table and the
    fitted state are written and the table is returned as written."""
    return write_prepared(spark, *fitted_state(spark, base))


def write_prepared(spark: SparkSession, data: DataFrame, state: PreparationState) -> DataFrame:
    """Write the prepared ``data`` with its state and return the written table."""
    out = job_dir(spark, "prepare_exam_features")
    write_table(state.to_frame(spark), f"{out}/state")
    write_table(state.apply(data, sparse=True), f"{out}/prepared")
    return spark.read.parquet(f"{out}/prepared")


def prepared(spark: SparkSession, base: str) -> DataFrame:
    """Prepared labelled exams (lazy, not written)."""
    data, state = fitted_state(spark, base)
    return state.apply(data)


def preparation_state(spark: SparkSession, base: str) -> DataFrame:
    """The fitted state as one long table: null shares, drops, fills, codes, moments."""
    _, state = fitted_state(spark, base)
    return state.to_frame(spark)


def sparse_column_decision(spark: SparkSession, base: str) -> DataFrame:
    """Per feature column: NULL count, exact half-up NULL percentage, kept or dropped by
    the more-than-half-missing rule (exactly half is kept)."""
    data = labelled_input(spark, base)
    counts = profile.null_counts(data, list(EXAMS.candidates))
    rows = counts.agg(F.max("rows")).collect()[0][0]
    if not rows:
        raise PreparationError("cannot decide sparse columns on an empty table")
    pct = EXAMS.max_null_pct
    return counts.select(
        "column_name", F.col("nulls").alias("null_count"),
        exact_percent("nulls", "rows").alias("null_percent"),
        (F.lit(100) * F.col("nulls") <= F.lit(pct) * F.col("rows")).alias("kept"))


def filled_columns(spark: SparkSession, base: str, columns: Sequence[str]
                   ) -> tuple[DataFrame, PreparationState]:
    """Labelled exams with their grade and ``columns``, and the state that fills those.

    Only these columns are read; how many values others miss makes no difference."""
    data = stored(curated_labelled(spark, base, ["exam_id", *columns, "num"]), "labelled_exams")
    return data, fit_preparation(data, EXAMS, columns=columns)


def impute_measures_median(spark: SparkSession, base: str) -> DataFrame:
    """Measures with NULLs filled by the column's lower median, types kept."""
    data, state = filled_columns(spark, base, EXAMS.measures)
    return state.filled(data).select("exam_id", *EXAMS.measures)


def impute_categories_mode(spark: SparkSession, base: str) -> DataFrame:
    """Categories and yes/no columns with NULLs filled by the column's mode."""
    data, state = filled_columns(spark, base, EXAMS.categories)
    return state.filled(data).select("exam_id", *EXAMS.categories)


def index_categories_by_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Each filled category value with its exam count and frequency-rank code."""
    data, state = filled_columns(spark, base, EXAMS.categories)
    return profile.frequency_codes(state.filled(data), list(EXAMS.categories))


def measure_moments(spark: SparkSession, base: str) -> DataFrame:
    """Mean and sample standard deviation of each filled measure, in raw units."""
    data, state = filled_columns(spark, base, EXAMS.measures)
    return profile.moments(state.filled(data), list(EXAMS.measures))


def standardize_measures(spark: SparkSession, base: str) -> DataFrame:
    """Each filled measure as a z-score over the labelled exams."""
    data, state = filled_columns(spark, base, EXAMS.measures)
    return data.select("exam_id", *[z.alias(c) for c, z in state.z_scores(data).items()])


def prepare_table_by_type(spark: SparkSession, base: str, table: str = "orders", key: str = "o_orderkey",
                          leave_out: Sequence[str] = ("o_custkey",)) -> DataFrame:
    """Any flat table prepared for modelling, its columns chosen by type; here the orders."""
    return prepare_by_type(read_table(spark, base, table), key, leave_out)


def band_age_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Age band cut on the age z-score (labels as the reports use them)."""
    data, state = filled_columns(spark, base, ["age"])
    scores = data.select("exam_id", state.z_scores(data)["age"].alias("age_z"))
    return scores.withColumn("age_group", band("age_z", AGE_Z_CUTS, AGE_BAND_LABELS))


def band_cholesterol_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Cholesterol band cut on the cholesterol z-score."""
    data, state = filled_columns(spark, base, ["chol"])
    scores = data.select("exam_id", state.z_scores(data)["chol"].alias("chol_z"))
    return scores.withColumn("chol_group", band("chol_z", CHOL_Z_CUTS, CHOL_BAND_LABELS))


def prepare_unseen_exams(spark: SparkSession, base: str) -> DataFrame:
    """Test and unlabelled exams prepared with state fitted on training exams only."""
    cur = stored(curated(spark, base, LABELLED_INPUT), "exams")
    split = keyed_split(cur.where(F.col("num").isNotNull()), "exam_id")
    train = split.where(F.col("split") == "train").drop("bucket", "split")
    state = fit_preparation(train, EXAMS)
    test = split.where(F.col("split") == "test").drop("bucket")
    unlabelled = cur.where(F.col("num").isNull()).withColumn("split", F.lit("unlabelled"))
    rows = test.unionByName(unlabelled)
    out = state.apply(rows, keep=("split",))
    return out


__all__ = [
    "prepare_exam_features", "preparation_state", "sparse_column_decision",
    "impute_measures_median", "impute_categories_mode", "index_categories_by_frequency",
    "measure_moments", "standardize_measures", "band_age_zscore", "band_cholesterol_zscore",
    "prepare_unseen_exams", "prepare_table_by_type", "AGE_BAND_LABELS", "AGE_Z_CUTS",
]
