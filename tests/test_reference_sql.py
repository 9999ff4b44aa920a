"""Each job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from hearth.plans import (modeling, preparation, profiling, quality, records, reference_sql,
                          reports)
from tests.compare import same_rows

JOBS = {
    "COUNT_EXAMS": records.count_exams,
    "DEDUPE_REDELIVERED_EXAMS": records.dedupe_redelivered_exams,
    "CURATE_EXAM_RECORDS": records.curate_exam_records,
    "SENTINEL_ZERO_TO_NULL": records.sentinel_zero_to_null,
    "BINARIZE_SEVERITY": records.binarize_severity,
    "NULL_COUNTS_BY_COLUMN": profiling.null_counts_by_column,
    "CATEGORY_VALUE_COUNTS": profiling.category_value_counts,
    "CATEGORY_MODES": profiling.category_modes,
    "MEASURE_MEDIANS_EXACT": profiling.measure_medians_exact,
    "KEYED_TRAIN_TEST_SPLIT": modeling.keyed_train_test_split,
    "RATE_BY_AGE_BAND_YEARS": reports.rate_by_age_band_years,
    "MEAN_MEASURES_BY_SEVERITY": reports.mean_measures_by_severity,
    "SEVERITY_DISTRIBUTION_BY_SITE": reports.severity_distribution_by_site,
    "DISEASE_RATE_BY_SITE": reports.disease_rate_by_site,
    "DISEASE_RATE_BY_REGION": reports.disease_rate_by_region,
    "LATE_ARRIVAL_REPORT": quality.late_arrival_report,
    "DUPLICATE_DELIVERY_REPORT": quality.duplicate_delivery_report,
    "MONTHLY_EXAM_VOLUME": quality.monthly_exam_volume,
    "PATIENT_EXAM_HISTORY": quality.patient_exam_history,
    "RATE_BY_SEX": reports.rate_by_sex,
    "MAJORITY_CLASS_ACCURACY": modeling.majority_class_accuracy,
}

TABLES = ["heart_exams", "sites", "code_labels", "exam_amendments", "intake_lines"]


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(row) for row in con.execute(sql).fetchall()]


def _folders():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    names = ["sf0.01", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


def test_every_reference_query_has_a_job():
    assert set(JOBS) == set(reference_sql.ALL)


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, name):
    expected = _duck(folder, reference_sql.ALL[name])
    got = [tuple(r) for r in JOBS[name](spark, folder).collect()]
    ok, why = same_rows(got, expected)
    assert ok, f"{name} at {os.path.basename(folder)}: {why}"
