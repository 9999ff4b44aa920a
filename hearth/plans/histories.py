"""Jobs that follow exams over time: restated rates, severity from exam to exam, corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.numeric import exact_percent
from hearth.functions.timeparts import MICROS_PER_DAY, quarter_end_micros, quarter_name, utc_date
from hearth.operators.amendments import amendment_history, label_as_of, normalised_amendments
from hearth.operators.profile import grouped_quantiles
from hearth.operators.survival import event_free_share
from hearth.plans.loading import curated, curated_labelled
from hearth.sources.sinks import stored
from hearth.sources.tables import read_table
from hearth.spec import EXAMS

#: Days after its end when a quarter's figures are first published.
PUBLISH_DAYS = 30


def restated_site_rates(spark: SparkSession, base: str) -> DataFrame:
    """Each site's quarterly disease rate as first published and as known today.

    First figures know only exams that had arrived, and corrections that had been made, before
    the quarter was published."""
    exams = curated(spark, base, ["exam_id", "site_code", "exam_time", "received_at", "num"])
    day = utc_date("exam_time")
    exams = exams.select("exam_id", "site_code", "num", quarter_name(day).alias("exam_quarter"),
                         F.unix_micros("received_at").alias("received"),
                         (quarter_end_micros(day) + PUBLISH_DAYS * MICROS_PER_DAY).alias("published"))
    known = label_as_of(exams, normalised_amendments(read_table(spark, base, "exam_amendments")), "published")
    first = F.when(F.col("received") < F.col("published"), F.col("first_num"))
    rates = known.groupBy("site_code", "exam_quarter").agg(
        F.count(first).alias("first_labelled"), F.count_if(first > 0).alias("first_cases"),
        F.count("current_num").alias("current_labelled"), F.count_if(F.col("current_num") > 0).alias("current_cases"))
    return rates.select(
        "site_code", "exam_quarter", "first_labelled", "first_cases",
        exact_percent("first_cases", "first_labelled").alias("first_rate_percent"),
        "current_labelled", "current_cases",
        exact_percent("current_cases", "current_labelled").alias("current_rate_percent"))


def severity_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often each severity follows each other one at a patient's next labelled exam, and the
    median time between the two exams."""
    exams = curated_labelled(spark, base, ["exam_id", "patient_id", "exam_time", "num"])
    after = Window.partitionBy("patient_id").orderBy("exam_time", "exam_id")
    pairs = exams.select(F.col("num").alias("from_num"), F.lead("num").over(after).alias("to_num"),
                         (F.unix_micros(F.lead("exam_time").over(after)) - F.unix_micros("exam_time")).alias("value"))
    hist = stored(pairs.where("to_num is not null").groupBy("from_num", "to_num", "value").agg(
        F.count("*").alias("count")), "exam_gaps")
    halves = grouped_quantiles(hist, ["from_num", "to_num"], 2)
    total = F.sum("n").over(Window.partitionBy("from_num"))  # at most one row for each two severities
    return halves.select("from_num", "to_num", F.col("n").alias("pairs"), exact_percent("n", total).alias("share_percent"),
                         (F.col("value") / F.lit(float(MICROS_PER_DAY))).alias("median_days"))


def disease_free_survival(spark: SparkSession, base: str) -> DataFrame:
    """How long patients first found healthy stay free of disease, by sex.

    Patients are followed from their first labelled exam to the first one that shows disease, or
    else to their last one, and count as at risk until then."""
    exams = curated_labelled(spark, base, ["exam_id", "patient_id", "exam_time", "sex", "num"])
    at = F.unix_micros("exam_time")
    patients = exams.groupBy("patient_id").agg(
        F.min(F.struct(at.alias("at"), "exam_id", "num", "sex")).alias("first"),
        F.min(F.when(F.col("num") > 0, at)).alias("ill"), F.max(at).alias("last")).where("first.num = 0")
    days = F.floor((F.coalesce("ill", "last") - F.col("first.at")) / MICROS_PER_DAY).cast("int")
    followed = patients.select(F.col("first.sex").alias("sex"), days.alias("day"), F.col("ill").isNotNull().alias("event"))
    return event_free_share(followed, "sex").withColumnRenamed("event_free", "disease_free")


def site_measurement_drift(spark: SparkSession, base: str) -> DataFrame:
    """Deciles of each reading per site and quarter, beside those of the whole registry."""
    exams = curated(spark, base, ["exam_id", "site_code", "exam_time", *EXAMS.measures])
    readings = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                         for c in EXAMS.measures])
    groups = ["site_code", "exam_quarter", "column_name"]
    values = exams.select("site_code", quarter_name(utc_date("exam_time")).alias("exam_quarter"), F.inline(readings))
    # Adding zero makes -0.0 the same value as 0.0.
    hist = stored(values.where("value is not null").groupBy(*groups, (F.col("value") + 0.0).alias("value")).agg(
        F.count("*").alias("count")), "reading_counts")
    own = grouped_quantiles(hist, groups, 10).withColumnRenamed("value", "site_value")
    everywhere = hist.groupBy("column_name", "value").agg(F.sum("count").alias("count"))
    registry = grouped_quantiles(everywhere, ["column_name"], 10).select(
        "column_name", "part", F.col("value").alias("registry_value"))
    return own.join(registry, ["column_name", "part"]).select(
        "site_code", "exam_quarter", "column_name", F.col("part").alias("decile"), "n", "site_value",
        "registry_value", (F.col("site_value") - F.col("registry_value")).alias("shift"))


def exam_amendment_history(spark: SparkSession, base: str) -> DataFrame:
    """Every correction of a known exam with the value before and after it."""
    exams = curated(spark, base, ["exam_id", *EXAMS.candidates, "num"])
    return amendment_history(exams, read_table(spark, base, "exam_amendments"))
