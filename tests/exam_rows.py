"""The exam feed and its cleaning rules in plain Python, to work results out again."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

RANGES = {"age": (18, 110), "trestbps": (50, 250), "chol": (50, 700), "thalch": (40, 250), "oldpeak": (-5, 10)}
CHOICES = {"sex": {"male", "female"},
           "cp": {"asymptomatic", "non-anginal", "atypical angina", "typical angina"},
           "restecg": {"normal", "lv hypertrophy", "st-t abnormality"},
           "slope": {"flat", "upsloping", "downsloping"},
           "thal": {"normal", "reversible defect", "fixed defect"}}


def clean(row: dict) -> dict:
    """A delivered exam as curation should leave it."""
    row = dict(row)
    for c, (low, high) in {**RANGES, "ca": (0, 3), "num": (0, 4)}.items():
        row[c] = row[c] if row[c] is not None and low <= row[c] <= high else None
    for c, allowed in CHOICES.items():
        text = (row[c] or "").strip().lower()
        row[c] = None if text not in allowed else text.capitalize() if c == "sex" else text
    row["site_code"] = row["site_code"].strip().upper()
    return row


def table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
