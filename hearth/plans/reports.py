"""Cohort reports: disease rates and means per band, sex, chest pain type, site and
region, over prepared or curated labelled exams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.bands import band, map_values
from hearth.functions.numeric import exact_percent, round2
from hearth.operators.cohorts import attach_labels, group_rate, top_k
from hearth.plans.loading import code_labels, curated, curated_labelled, sites
from hearth.plans.preparation import filled_columns, fitted_state
from hearth.session import job_dir
from hearth.sources.sinks import write_table
from hearth.sources.tables import register_view, run_sql
from hearth.spec import (AGE_BAND_LABELS, AGE_YEAR_CUTS, CHOL_BAND_LABELS, CHOL_Z_CUTS,
                         EXAMS)

AGE_ORDER = {label: i + 1 for i, label in enumerate(AGE_BAND_LABELS)}


def _cp_label_table(spark, base):
    labels = code_labels(spark, base).where(F.lower(F.trim("field")) == "cp")
    return labels.select(F.lower(F.trim("code")).alias("code"), "label")


def report_frame(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Prepared labelled exams, with ``columns`` only if given, plus the filled category values
    that the reports group by: ``sex_text``, ``cp_text``, ``fbs_value`` and ``exang_value``."""
    data, state = filled_columns(spark, base, columns) if columns else fitted_state(spark, base)
    fills = state.fill_columns(data)
    shown = {"sex": "sex_text", "cp": "cp_text", "fbs": "fbs_value", "exang": "exang_value"}
    shown = {name: fills[c] for c, name in shown.items() if c in data.columns}
    return state.apply(data.withColumns(shown), keep=tuple(shown))


def filled_view(prep: DataFrame) -> DataFrame:
    """The filled category values of a report frame under their own names."""
    return prep.select("exam_id", F.col("sex_text").alias("sex"), F.col("cp_text").alias("cp"),
                       F.col("fbs_value").alias("fbs"), F.col("exang_value").alias("exang"),
                       "num")


# Reports over the prepared table -------------------------------------------------------

def age_band_report(prep: DataFrame) -> DataFrame:
    rates = group_rate(prep.where(F.col("age_group").isNotNull()), ["age_group"],
                       F.col("target") == 1,
                       ("total_patients", "heart_disease_cases", "disease_ratio_percent"),
                       {"avg_cholesterol_scaled": F.col("chol"),
                        "avg_resting_bp_scaled": F.col("trestbps")})
    return (rates.withColumn("age_group_order",
                             map_values("age_group", AGE_ORDER).cast("int"))
            .select("age_group", "age_group_order", "total_patients", "heart_disease_cases",
                    "disease_ratio_percent", "avg_cholesterol_scaled", "avg_resting_bp_scaled")
            .orderBy("age_group_order"))


def cholesterol_band_report(prep: DataFrame) -> DataFrame:
    banded = prep.withColumn("chol_group", band("chol", CHOL_Z_CUTS, CHOL_BAND_LABELS))
    rates = group_rate(banded.where(F.col("chol_group").isNotNull()), ["chol_group"],
                       F.col("target") == 1,
                       ("total_patients", "heart_disease_cases", "disease_ratio_percent"),
                       {"avg_scaled_age": F.col("age"),
                        "avg_resting_bp_scaled": F.col("trestbps"),
                        "avg_max_hr_scaled": F.col("thalch")})
    return rates.orderBy(F.desc("disease_ratio_percent"), F.asc("chol_group"))


TOP_CHOLESTEROL = """
SELECT exam_id, sex_text AS gender, chol FROM {exams} ORDER BY chol DESC, exam_id LIMIT :k
"""


def top_cholesterol_report(prep: DataFrame, k: int = 10) -> DataFrame:
    return run_sql(prep.sparkSession, TOP_CHOLESTEROL, {"exams": prep}, k=k)


def mean_pressure_report(prep: DataFrame, cp_labels: DataFrame) -> DataFrame:
    """Labels are attached row by row before grouping, so a value without a label lands
    under NULL and never under another type."""
    with_label = attach_labels(prep, F.col("cp_text"), cp_labels, "chest_pain_type")
    return with_label.groupBy("chest_pain_type").agg(
        round2(F.avg("trestbps")).alias("avg_resting_bp"))


# Reports over curated labelled exams with modes filled --------------------------------

def risk_combination_report(prep: DataFrame, k: int = 10) -> DataFrame:
    rates = group_rate(prep, ["sex", "cp", "fbs", "exang"], F.col("num") > 0,
                       ("patients", "disease_cases", "likelihood"))
    return top_k(rates, [F.desc("likelihood"), F.asc("sex"), F.asc("cp"), F.asc("fbs"),
                         F.asc("exang")], k)


def sex_report(filled: DataFrame) -> DataFrame:
    return group_rate(filled.withColumnRenamed("sex", "gender"), ["gender"], F.col("num") > 0,
                      ("total", "with_disease", "percentage"))


def pain_type_report(filled: DataFrame, cp_labels: DataFrame) -> DataFrame:
    with_label = attach_labels(filled, F.col("cp"), cp_labels, "chest_pain_type")
    rates = group_rate(with_label, ["chest_pain_type"], F.col("num") > 0,
                       ("total", "with_disease", "percent_with_disease"))
    return rates.orderBy(F.desc("percent_with_disease"), F.asc("chest_pain_type"))


def pain_type_by_sex_report(filled: DataFrame, cp_labels: DataFrame) -> DataFrame:
    with_label = attach_labels(filled, F.col("cp"), cp_labels, "chest_pain_type")
    return (with_label.groupBy(F.col("sex").alias("gender"), "chest_pain_type")
            .agg(F.count(F.lit(1)).alias("total"))
            .orderBy("gender", "chest_pain_type"))


def _filled_categories(spark, base, columns) -> DataFrame:
    data, state = filled_columns(spark, base, columns)
    return state.filled(data)


# Jobs ----------------------------------------------------------------------------------

def rate_by_age_band(spark: SparkSession, base: str) -> DataFrame:
    """Disease rate and mean scaled cholesterol and pressure per z-age band, in band
    order."""
    return age_band_report(report_frame(spark, base, ["age", "trestbps", "chol"]))


def rate_by_cholesterol_band(spark: SparkSession, base: str) -> DataFrame:
    """Disease rate and mean scaled age, pressure and heart rate per z-cholesterol band,
    highest rate first."""
    return cholesterol_band_report(report_frame(spark, base, ["age", "trestbps", "chol", "thalch"]))


def top_risk_combinations(spark: SparkSession, base: str) -> DataFrame:
    """The ten (sex, chest pain, blood sugar, exercise angina) combinations with the
    highest disease rate."""
    return risk_combination_report(_filled_categories(spark, base, ["sex", "cp", "fbs", "exang"]))


def rate_by_sex(spark: SparkSession, base: str) -> DataFrame:
    """Disease prevalence by sex."""
    return sex_report(_filled_categories(spark, base, ["sex"]))


def rate_by_pain_type(spark: SparkSession, base: str) -> DataFrame:
    """Disease rate per chest pain type (display label), highest first."""
    return pain_type_report(_filled_categories(spark, base, ["cp"]), _cp_label_table(spark, base))


def pain_type_by_sex(spark: SparkSession, base: str) -> DataFrame:
    """Exams per sex and chest pain type, in long form."""
    return pain_type_by_sex_report(_filled_categories(spark, base, ["sex", "cp"]),
                                   _cp_label_table(spark, base))


def top_cholesterol_exams(spark: SparkSession, base: str) -> DataFrame:
    """The ten exams with the highest scaled cholesterol, with the filled sex."""
    return top_cholesterol_report(report_frame(spark, base, ["chol", "sex"]))


def mean_pressure_by_pain_type(spark: SparkSession, base: str) -> DataFrame:
    """Mean scaled resting pressure per chest pain type."""
    return mean_pressure_report(report_frame(spark, base, ["trestbps", "cp"]), _cp_label_table(spark, base))


def rate_by_age_band_years(spark: SparkSession, base: str) -> DataFrame:
    """Disease rate and mean raw cholesterol and pressure per age band cut on years."""
    data = curated_labelled(spark, base, ["exam_id", "age", "chol", "trestbps", "num"])
    banded = data.where(F.col("age").isNotNull()).withColumn(
        "age_group", band("age", AGE_YEAR_CUTS, AGE_BAND_LABELS))
    rates = group_rate(banded, ["age_group"], F.col("num") > 0,
                       ("total_patients", "heart_disease_cases", "disease_ratio_percent"),
                       {"avg_chol_mg_dl": F.col("chol"), "avg_trestbps_mm_hg": F.col("trestbps")})
    return (rates.withColumn("age_group_order", map_values("age_group", AGE_ORDER).cast("int"))
            .select("age_group", "age_group_order", "total_patients", "heart_disease_cases",
                    "disease_ratio_percent", "avg_chol_mg_dl", "avg_trestbps_mm_hg")
            .orderBy("age_group_order"))


def mean_measures_by_severity(spark: SparkSession, base: str) -> DataFrame:
    """Exams and mean raw readings per severity grade."""
    data = curated_labelled(spark, base, ["num", *EXAMS.measures])
    return data.groupBy("num").agg(
        F.count(F.lit(1)).alias("exams"),
        *[round2(F.avg(c)).alias(f"avg_{c}") for c in EXAMS.measures])


def severity_distribution_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Share of each severity grade (and of unlabelled exams) within each site."""
    counts = (curated(spark, base, ["exam_id", "site_code", "num"]).groupBy("site_code", "num")
              .agg(F.count(F.lit(1)).alias("exams")))
    totals = counts.groupBy("site_code").agg(F.sum("exams").alias("_site_total"))
    return (counts.join(totals, "site_code")
            .select("site_code", "num", "exams",
                    exact_percent("exams", "_site_total").alias("site_percent")))


def disease_rate_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Disease rate per reporting site."""
    data = curated_labelled(spark, base, ["site_code", "num"])
    return group_rate(data, ["site_code"], F.col("num") > 0,
                      ("total", "with_disease", "percentage"))


def disease_rate_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Disease rate per region; exams from sites missing in the site list fall under a
    NULL region. Exams are summed per site first, so the join sees one row per site."""
    data = curated_labelled(spark, base, ["site_code", "num"])
    per_site = data.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("num") > 0).alias("with_disease"))
    site_list = sites(spark, base).select("site_code", "region")
    joined = per_site.join(site_list, "site_code", "left")
    by_region = joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("total").alias("total"),
        F.sum("with_disease").alias("with_disease"))
    return by_region.select("region", "sites", "total", "with_disease",
                            exact_percent("with_disease", "total").alias("percentage"))


def decode_category_labels(spark: SparkSession, base: str) -> DataFrame:
    """Display labels for each curated exam's category values from the label table."""
    columns = ["sex", "cp", "fbs", "restecg", "exang", "slope", "thal"]
    labels = code_labels(spark, base).select(
        F.lower(F.trim("field")).alias("field"), F.lower(F.trim("code")).alias("code"),
        "label")
    out = curated(spark, base, ["exam_id", *columns])
    for c in columns:
        field_labels = labels.where(F.col("field") == c)
        out = attach_labels(out, F.lower(F.col(c).cast("string")), field_labels, f"{c}_label")
    return out.select("exam_id", *[f"{c}_label" for c in columns])


REPORT_VIEW = "prepared_exams"


def cohort_report_run(spark: SparkSession, base: str) -> DataFrame:
    """The whole report stage in one job: prepare the labelled exams once, write and
    publish them as the SQL view ``prepared_exams``, write all eight cohort reports,
    and return one row per report with its row count and location."""
    out = job_dir(spark, "cohort_report_run")
    write_table(report_frame(spark, base), f"{out}/prepared")
    register_view(spark.read.parquet(f"{out}/prepared"), REPORT_VIEW)
    view = spark.table(REPORT_VIEW)
    filled = filled_view(view)
    cp = _cp_label_table(spark, base)
    reports = {
        "rate_by_age_band": age_band_report(view),
        "rate_by_cholesterol_band": cholesterol_band_report(view),
        "top_risk_combinations": risk_combination_report(filled),
        "rate_by_sex": sex_report(filled),
        "rate_by_pain_type": pain_type_report(filled, cp),
        "pain_type_by_sex": pain_type_by_sex_report(filled, cp),
        "top_cholesterol_exams": top_cholesterol_report(view),
        "mean_pressure_by_pain_type": mean_pressure_report(view, cp),
    }
    rows = []
    for name, df in reports.items():
        path = write_table(df, f"{out}/{name}")
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "report string, rows long, path string")
