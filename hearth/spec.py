"""The exam registry's column roles, curation rules, cuts and display labels.

Operators take column names as arguments; only this module and the ``plans`` package
know the cardiac exam layout. Everything here is plain data so a registry with other
columns can pass its own ``ExamSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Allowed category values after trimming and lower-casing (sex is matched case-blind and
# written 'Male' / 'Female').
SEX_VALUES = ("Male", "Female")
CP_VALUES = ("asymptomatic", "non-anginal", "atypical angina", "typical angina")
RESTECG_VALUES = ("normal", "lv hypertrophy", "st-t abnormality")
SLOPE_VALUES = ("flat", "upsloping", "downsloping")
THAL_VALUES = ("normal", "reversible defect", "fixed defect")

# Plausible ranges, inclusive; readings outside are impossible and become NULL.
READING_RANGES = {
    "age": (18, 110),
    "trestbps": (50, 250),
    "chol": (50, 700),
    "thalch": (40, 250),
    "oldpeak": (-5, 10),
    "ca": (0, 3),
}
# Severity grades that count as a label.
LABEL_RANGE = (0, 4)

# Age bands cut on the age z-score (right-closed), labels low to high.
AGE_Z_CUTS = (-1.2, -0.6, 0.0, 0.6)
AGE_BAND_LABELS = ("<45", "45-50", "51-55", "56-60", "60+")
# Cholesterol bands cut on the cholesterol z-score (right-closed).
CHOL_Z_CUTS = (-1.0, -0.3, 0.3, 1.0)
CHOL_BAND_LABELS = ("Very Low", "Low", "Medium", "High", "Very High")
# Age bands cut on years: upper bounds of the first four bands (right-closed).
AGE_YEAR_CUTS = (44, 50, 55, 60)


@dataclass(frozen=True)
class ExamSpec:
    key: str = "exam_id"
    patient: str = "patient_id"
    site: str = "site_code"
    exam_time: str = "exam_time"
    received_at: str = "received_at"
    label: str = "num"
    target: str = "target"
    # Readings that are standardised, in feature order.
    measures: tuple = ("age", "trestbps", "chol", "thalch", "oldpeak")
    # Categories coded by frequency, in feature order.
    categories: tuple = ("sex", "cp", "fbs", "restecg", "exang", "slope")
    # Columns that are often too sparse to keep; where kept, they are prepared beside the features.
    sparse_measures: tuple = ("ca",)
    sparse_categories: tuple = ("thal",)
    # Candidate feature columns in table order; the sparse rule may drop any of them.
    candidates: tuple = ("age", "sex", "cp", "trestbps", "chol", "fbs", "restecg",
                         "thalch", "exang", "oldpeak", "slope", "ca", "thal")
    booleans: tuple = ("fbs", "exang")
    sentinel_zero: tuple = ("trestbps", "chol")
    nan_placeholder: tuple = ("oldpeak",)
    ranges: dict = field(default_factory=lambda: dict(READING_RANGES))
    label_range: tuple = LABEL_RANGE
    allowed: dict = field(default_factory=lambda: {
        "cp": CP_VALUES, "restecg": RESTECG_VALUES, "slope": SLOPE_VALUES,
        "thal": THAL_VALUES})
    sex_values: tuple = SEX_VALUES
    max_null_pct: float = 50.0

    @property
    def features(self) -> tuple:
        """Model features in vector order: the measures, then the coded categories."""
        return tuple(self.measures) + tuple(self.categories)


EXAMS = ExamSpec()
