"""Jobs on what goes with heart disease: adjusted odds and combinations of findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.bands import band
from hearth.functions.numeric import exact_percent
from hearth.operators.models import adjusted_odds
from hearth.operators.patterns import rising_patterns
from hearth.plans.preparation import filled_columns, fitted_state
from hearth.sources.sinks import stored
from hearth.spec import AGE_BAND_LABELS, AGE_Z_CUTS, CHOL_BAND_LABELS, CHOL_Z_CUTS, EXAMS


def adjusted_risk_factors(spark: SparkSession, base: str) -> DataFrame:
    """How strongly each finding goes with disease when all others are held equal.

    Measures count per standard deviation, categories against the commonest one. A measure that
    is equal in all exams has no row. The job fails if there is no unique finite estimate."""
    data, state = fitted_state(spark, base)
    exams = stored(state.apply(data), "prepared_exams")
    names, terms = [], {}
    for c in EXAMS.measures:
        if state.moments[c][1]:
            names.append((c, None))
            terms[c] = F.col(c)
    for c in EXAMS.categories:
        for code, text in enumerate(state.codes[c][1:], 1):
            names.append((c, text))
            terms[f"{c} = {text}"] = F.col(c) == code
    odds = adjusted_odds(exams, terms, F.col("target"))
    return spark.createDataFrame(
        [(*name, *odds[term]) for name, term in zip(names, terms)],
        "column_name string, category string, odds_ratio double, odds_low double, odds_high double")


def risk_pattern_search(spark: SparkSession, base: str, min_percent: float = 1.0) -> DataFrame:
    """Every common combination of findings that goes with more disease than each of its parts.

    Findings that a combination leaves open are NULL."""
    data, state = filled_columns(spark, base, ["age", "chol", *EXAMS.categories])
    scores, filled = state.z_scores(data), state.fill_columns(data)
    findings = {c: filled[c] for c in EXAMS.categories} | {
        "age_group": band(scores["age"], AGE_Z_CUTS, AGE_BAND_LABELS),
        "chol_group": band(scores["chol"], CHOL_Z_CUTS, CHOL_BAND_LABELS)}
    exams = data.select(*[v.alias(c) for c, v in findings.items()], "num")
    return rising_patterns(exams, list(findings), F.col("num") > 0, min_percent).withColumn(
        "rate_percent", exact_percent("cases", "exams"))
