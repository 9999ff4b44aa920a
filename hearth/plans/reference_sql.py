"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes the same table as the job of the same name, over views named
after the input tables (heart_exams, sites, ...). The test suite runs them in DuckDB and
compares the results with the Spark jobs. Rates use exact integer half-up rounding;
means are rounded half-up from their shortest decimal text, as Spark's ``round`` does.
"""

# One row per exam with the curation rules applied.
_CURATED = """
raw AS (
  SELECT * FROM heart_exams
  QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY exam_id) = 1
), curated AS (
  SELECT exam_id, patient_id, upper(trim(site_code)) AS site_code, exam_time, received_at,
    CASE WHEN age BETWEEN 18 AND 110 THEN age END AS age,
    CASE lower(trim(sex)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS sex,
    CASE WHEN lower(trim(cp)) IN ('asymptomatic', 'non-anginal', 'atypical angina',
         'typical angina') THEN lower(trim(cp)) END AS cp,
    CASE WHEN trestbps <> 0 AND trestbps BETWEEN 50 AND 250 THEN trestbps END AS trestbps,
    CASE WHEN chol <> 0 AND chol BETWEEN 50 AND 700 THEN chol END AS chol,
    fbs,
    CASE WHEN lower(trim(restecg)) IN ('normal', 'lv hypertrophy', 'st-t abnormality')
         THEN lower(trim(restecg)) END AS restecg,
    CASE WHEN thalch BETWEEN 40 AND 250 THEN thalch END AS thalch,
    exang,
    CASE WHEN NOT isnan(oldpeak) AND oldpeak BETWEEN -5 AND 10 THEN oldpeak END AS oldpeak,
    CASE WHEN lower(trim(slope)) IN ('flat', 'upsloping', 'downsloping')
         THEN lower(trim(slope)) END AS slope,
    CASE WHEN ca BETWEEN 0 AND 3 THEN ca END AS ca,
    CASE WHEN lower(trim(thal)) IN ('normal', 'reversible defect', 'fixed defect')
         THEN lower(trim(thal)) END AS thal,
    CASE WHEN num BETWEEN 0 AND 4 THEN num END AS num,
    remarks
  FROM raw
), labelled AS (
  SELECT * FROM curated WHERE num IS NOT NULL
)"""


def _pct(part: str, whole: str) -> str:
    """Exact half-up percentage to 2 places."""
    return (f"CASE WHEN {whole} > 0 THEN CAST((20000 * CAST({part} AS BIGINT) + {whole}) "
            f"// (2 * CAST({whole} AS BIGINT)) AS DOUBLE) / 100 END")


def _r2(x: str) -> str:
    """Half-up rounding to 2 places of a double's shortest decimal text."""
    return f"(CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) + 0.0)"


COUNT_EXAMS = """
SELECT (SELECT count(*) FROM heart_exams) AS deliveries,
       count(*) AS exams,
       count(*) FILTER (WHERE num BETWEEN 0 AND 4) AS labelled_exams,
       count(*) FILTER (WHERE num IS NULL OR num NOT BETWEEN 0 AND 4) AS unlabelled_exams
FROM (SELECT DISTINCT exam_id, num FROM heart_exams)
"""

DEDUPE_REDELIVERED_EXAMS = """
SELECT * FROM heart_exams
QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY exam_id) = 1
"""

CURATE_EXAM_RECORDS = f"WITH {_CURATED} SELECT * FROM curated"

SENTINEL_ZERO_TO_NULL = """
SELECT DISTINCT exam_id, NULLIF(trestbps, 0) AS trestbps, NULLIF(chol, 0) AS chol
FROM heart_exams
"""

BINARIZE_SEVERITY = """
SELECT DISTINCT exam_id, num, CAST(num > 0 AS INTEGER) AS target
FROM heart_exams WHERE num BETWEEN 0 AND 4
"""

_EXAM_COLUMNS = ["exam_id", "patient_id", "site_code", "exam_time", "received_at", "age",
                 "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalch", "exang",
                 "oldpeak", "slope", "ca", "thal", "num", "remarks"]
_PLACEHOLDER = {"trestbps": "trestbps = 0", "chol": "chol = 0", "oldpeak": "isnan(oldpeak)"}

NULL_COUNTS_BY_COLUMN = "WITH raw AS (SELECT * FROM heart_exams QUALIFY row_number() OVER " \
    "(PARTITION BY exam_id ORDER BY exam_id) = 1)\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE {_PLACEHOLDER.get(c, 'false')}) AS placeholders, "
        f"count(*) FILTER (WHERE {c} IS NULL) + count(*) FILTER "
        f"(WHERE {_PLACEHOLDER.get(c, 'false')}) AS missing FROM raw"
        for c in _EXAM_COLUMNS)

_CATEGORY_COLUMNS = ["site_code", "sex", "cp", "fbs", "restecg", "exang", "slope", "thal"]

CATEGORY_VALUE_COUNTS = "WITH raw AS (SELECT * FROM heart_exams QUALIFY row_number() OVER " \
    "(PARTITION BY exam_id ORDER BY exam_id) = 1)\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS exams "
        f"FROM raw GROUP BY 2" for c in _CATEGORY_COLUMNS)

_MODE_COLUMNS = ["sex", "cp", "fbs", "restecg", "exang", "slope"]

CATEGORY_MODES = f"WITH {_CURATED}, counts AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS frequency "
    f"FROM labelled WHERE {c} IS NOT NULL GROUP BY 2" for c in _MODE_COLUMNS) + """
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) AS rn
  FROM counts
)
SELECT column_name, value AS mode_value, frequency FROM ranked WHERE rn = 1
"""

_MEASURES = ["age", "trestbps", "chol", "thalch", "oldpeak"]

MEASURE_MEDIANS_EXACT = f"WITH {_CURATED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, "
    f"CAST(quantile_disc({c}, 0.5) AS DOUBLE) AS median FROM labelled" for c in _MEASURES)

KEYED_TRAIN_TEST_SPLIT = f"""
WITH {_CURATED}, b AS (
  SELECT exam_id, CAST(CAST(concat('0x', substr(md5(concat('42:', exam_id)), 1, 8))
         AS BIGINT) % 10000 AS INTEGER) AS bucket
  FROM labelled
)
SELECT exam_id, bucket, CASE WHEN bucket >= 8000 THEN 'test' ELSE 'train' END AS split FROM b
"""

RATE_BY_AGE_BAND_YEARS = f"""
WITH {_CURATED}, banded AS (
  SELECT *, CASE WHEN age <= 44 THEN '<45' WHEN age <= 50 THEN '45-50'
                 WHEN age <= 55 THEN '51-55' WHEN age <= 60 THEN '56-60' ELSE '60+' END AS age_group
  FROM labelled WHERE age IS NOT NULL
), g AS (
  SELECT age_group, count(*) AS total_patients, count(*) FILTER (WHERE num > 0) AS heart_disease_cases,
         avg(chol) AS c, avg(trestbps) AS t
  FROM banded GROUP BY age_group
)
SELECT age_group,
       CAST(CASE age_group WHEN '<45' THEN 1 WHEN '45-50' THEN 2 WHEN '51-55' THEN 3
            WHEN '56-60' THEN 4 ELSE 5 END AS INTEGER) AS age_group_order,
       total_patients, heart_disease_cases,
       {_pct('heart_disease_cases', 'total_patients')} AS disease_ratio_percent,
       {_r2('c')} AS avg_chol_mg_dl, {_r2('t')} AS avg_trestbps_mm_hg
FROM g ORDER BY age_group_order
"""

MEAN_MEASURES_BY_SEVERITY = f"""
WITH {_CURATED}
SELECT num, count(*) AS exams, {', '.join(f"{_r2(f'avg({c})')} AS avg_{c}" for c in _MEASURES)}
FROM labelled GROUP BY num
"""

SEVERITY_DISTRIBUTION_BY_SITE = f"""
WITH {_CURATED}, g AS (
  SELECT site_code, num, count(*) AS exams FROM curated GROUP BY site_code, num
)
SELECT site_code, num, exams,
       {_pct('exams', 'sum(exams) OVER (PARTITION BY site_code)')} AS site_percent
FROM g
"""

DISEASE_RATE_BY_SITE = f"""
WITH {_CURATED}, g AS (
  SELECT site_code, count(*) AS total, count(*) FILTER (WHERE num > 0) AS with_disease
  FROM labelled GROUP BY site_code
)
SELECT site_code, total, with_disease, {_pct('with_disease', 'total')} AS percentage FROM g
"""

DISEASE_RATE_BY_REGION = f"""
WITH {_CURATED}, g AS (
  SELECT s.region, count(DISTINCT l.site_code) AS sites, count(*) AS total,
         count(*) FILTER (WHERE l.num > 0) AS with_disease
  FROM labelled l LEFT JOIN sites s ON l.site_code = s.site_code
  GROUP BY s.region
)
SELECT region, sites, total, with_disease, {_pct('with_disease', 'total')} AS percentage FROM g
"""

LATE_ARRIVAL_REPORT = f"""
WITH {_CURATED}, r AS (
  SELECT site_code, strftime(exam_time AT TIME ZONE 'UTC', '%Y-%m') AS exam_month,
         epoch_us(received_at) - epoch_us(exam_time) AS delay
  FROM curated
), g AS (
  SELECT site_code, exam_month, count(*) AS exams,
         count(*) FILTER (WHERE delay > 2592000000000) AS late_exams,
         max(delay) AS max_delay
  FROM r GROUP BY site_code, exam_month
)
SELECT site_code, exam_month, exams, late_exams, {_pct('late_exams', 'exams')} AS late_percent,
       max_delay / 86400000000.0 AS max_delay_days
FROM g
"""

DUPLICATE_DELIVERY_REPORT = """
WITH per_exam AS (
  SELECT upper(trim(site_code)) AS site_code, exam_id, count(*) AS copies
  FROM heart_exams GROUP BY 1, 2
)
SELECT site_code, sum(copies)::BIGINT AS deliveries, count(*) AS exams,
       count(*) FILTER (WHERE copies >= 2) AS repeated_exams,
       (sum(copies) - count(*))::BIGINT AS extra_copies
FROM per_exam GROUP BY site_code
"""

MONTHLY_EXAM_VOLUME = """
WITH per_exam AS (
  SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS received_month, exam_id,
         count(*) AS copies,
         bool_or(epoch_us(received_at) - epoch_us(exam_time) > 2592000000000) AS late
  FROM heart_exams GROUP BY 1, 2
)
SELECT received_month, sum(copies)::BIGINT AS deliveries, count(*) AS exams,
       count(*) FILTER (WHERE late) AS late_exams
FROM per_exam GROUP BY received_month
"""

PATIENT_EXAM_HISTORY = f"""
WITH {_CURATED}, latest AS (
  SELECT patient_id, num AS latest_num FROM curated WHERE num IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY exam_time DESC, exam_id DESC) = 1
), g AS (
  SELECT patient_id, count(*) AS exams, min(exam_time) AS first_exam, max(exam_time) AS last_exam,
         count(DISTINCT site_code) AS sites, count(num) AS labelled_exams, max(num) AS max_num,
         bool_or(num > 0) AS ever_diseased
  FROM curated GROUP BY patient_id
)
SELECT g.patient_id, exams, first_exam, last_exam, sites, labelled_exams, max_num,
       latest.latest_num, ever_diseased
FROM g LEFT JOIN latest USING (patient_id)
"""

RATE_BY_SEX = f"""
WITH {_CURATED}, m AS (
  SELECT sex FROM labelled WHERE sex IS NOT NULL GROUP BY sex
  ORDER BY count(*) DESC, sex LIMIT 1
), g AS (
  SELECT coalesce(l.sex, (SELECT sex FROM m)) AS gender, count(*) AS total,
         count(*) FILTER (WHERE num > 0) AS with_disease
  FROM labelled l GROUP BY 1
)
SELECT gender, total, with_disease, {_pct('with_disease', 'total')} AS percentage FROM g
"""

MAJORITY_CLASS_ACCURACY = f"""
WITH {_CURATED}, s AS (
  SELECT num, CAST(concat('0x', substr(md5(concat('42:', exam_id)), 1, 8)) AS BIGINT) % 10000
         >= 8000 AS is_test
  FROM labelled
), m AS (
  SELECT num FROM s WHERE NOT is_test GROUP BY num ORDER BY count(*) DESC, num LIMIT 1
)
SELECT CAST((SELECT num FROM m) AS INTEGER) AS majority_num,
       count(*) FILTER (WHERE NOT is_test) AS train_rows,
       count(*) FILTER (WHERE is_test) AS test_rows,
       avg(CASE WHEN num = (SELECT num FROM m) THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_test)
         AS accuracy
FROM s
"""

ALL = {name: value for name, value in globals().items()
       if name.isupper() and isinstance(value, str) and not name.startswith("_")}
