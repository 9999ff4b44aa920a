"""Model-ready preparation: sparse-column drop, median and mode fills, frequency codes,
z-scores, the binary label and the age band.

Preparation is split into a fit step that learns a small state from one table and an
apply step that turns any table with the same columns into the prepared layout. Fitting
on training rows and applying to held-out rows keeps test information out of models.
The fit reads its input twice: one pass counts every (column, value) pair, from which
NULL shares, lower medians, modes and codes all follow; a second pass takes the moments
of the filled measures. Only per-column state reaches the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.bands import band
from hearth.operators.profile import medians_from_histogram, value_counts
from hearth.spec import AGE_BAND_LABELS, AGE_Z_CUTS, EXAMS, ExamSpec


class PreparationError(ValueError):
    """Preparation cannot run on this input (no rows, or a needed column dropped)."""


@dataclass
class PreparationState:
    rows: int
    null_counts: dict
    dropped: list
    fills: dict
    codes: dict          # column -> category texts in code order (0, 1, ...)
    moments: dict        # column -> (mean, stddev or None)
    dtypes: dict = field(default_factory=dict)
    spec: ExamSpec = EXAMS

    def to_frame(self, spark) -> DataFrame:
        """The fitted state as one long table (column_name, kind, category, value)."""
        rows = []
        for c in self.spec.candidates:
            rows.append((c, "null_percent", None,
                         100.0 * self.null_counts[c] / self.rows if self.rows else None))
        for c in self.dropped:
            rows.append((c, "dropped", None, None))
        for c in self.spec.candidates:
            if c not in self.fills:
                continue
            v = self.fills[c]
            if isinstance(v, bool):
                rows.append((c, "fill", str(v).lower(), None))
            elif isinstance(v, str):
                rows.append((c, "fill", v, None))
            else:
                rows.append((c, "fill", None, None if v is None else float(v)))
        for c, labels in self.codes.items():
            for i, text in enumerate(labels):
                rows.append((c, "code", text, float(i)))
        for c, (mean, std) in self.moments.items():
            rows.append((c, "mean", None, mean))
            rows.append((c, "stddev", None, std))
        return spark.createDataFrame(
            rows, "column_name string, kind string, category string, value double")

    def apply(self, df: DataFrame, keep: tuple = (), sparse: bool = False) -> DataFrame:
        """Prepare ``df``: fill, code and standardise the fitted columns, add target and band.

        A category value not seen in fitting gets code k, the number of fitted values.
        ``keep`` names extra input columns to carry through after the key. With ``sparse`` the
        columns that are often dropped follow the features, NULL where they were.
        """
        spec = self.spec
        filled = self.fill_columns(df)
        out = [F.col(spec.key)] + [F.col(c) for c in keep]
        zcols = self.z_scores(df)
        out += [z.alias(c) for c, z in zcols.items()]
        out += [self._code(filled, c) for c in spec.categories if c in self.codes]
        if sparse:
            none = F.lit(None).cast("double")
            out += [filled.get(c, none).cast("double").alias(c) for c in spec.sparse_measures]
            out += [self._code(filled, c) if c in self.codes else none.alias(c)
                    for c in spec.sparse_categories]
        label = F.col(spec.label)
        out.append(label)
        out.append(F.when(label.isNotNull(), (label > 0).cast("int")).alias(spec.target))
        if "age" in zcols:
            out.append(band(zcols["age"], AGE_Z_CUTS, AGE_BAND_LABELS).alias("age_group"))
        return df.select(*out)

    def _code(self, filled: dict, c: str) -> Column:
        labels = self.codes[c]
        text = filled[c].cast("string")
        lookup = F.create_map(*[x for i, t in enumerate(labels) for x in (F.lit(t), F.lit(float(i)))])
        code = F.when(text.isNotNull(), F.coalesce(F.element_at(lookup, text), F.lit(float(len(labels)))))
        return code.alias(c, metadata={"ml_attr": {"type": "nominal", "name": c, "vals": list(labels)}})

    def z_scores(self, df: DataFrame) -> dict:
        """The filled measures that were fitted, as z-scores, by name."""
        filled, out = self.fill_columns(df), {}
        for c, (mean, std) in self.moments.items():
            x = filled[c].cast("double")
            z = (x - F.lit(mean)) / F.lit(std) if std else F.lit(0.0)
            out[c] = F.when(x.isNotNull(), z)
        return out

    def to_json(self) -> str:
        """The state as JSON text, so a saved model can be applied with the state it was
        trained with."""
        return json.dumps({"rows": self.rows, "null_counts": self.null_counts,
                           "dropped": self.dropped, "fills": self.fills, "codes": self.codes,
                           "moments": {c: list(m) for c, m in self.moments.items()},
                           "dtypes": self.dtypes})

    @classmethod
    def from_json(cls, text: str, spec: ExamSpec = EXAMS) -> "PreparationState":
        d = json.loads(text)
        return cls(rows=d["rows"], null_counts=d["null_counts"], dropped=d["dropped"],
                   fills=d["fills"], codes=d["codes"],
                   moments={c: tuple(m) for c, m in d["moments"].items()},
                   dtypes=d["dtypes"], spec=spec)

    def fill_columns(self, df: DataFrame) -> dict:
        """Filled expressions for every kept candidate column, by name."""
        cols = {}
        for c in self.spec.candidates:
            if c in self.dropped or c not in df.columns:
                continue
            fill = self.fills.get(c)
            col = F.col(c)
            cols[c] = col if fill is None else F.coalesce(col, F.lit(fill).cast(self.dtypes[c]))
        return cols

    def filled(self, df: DataFrame) -> DataFrame:
        """``df`` with NULLs of kept columns replaced by their fill values, types kept."""
        cols = self.fill_columns(df)
        return df.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in df.columns])


def _python_value(text: str | None, dtype: str):
    if text is None:
        return None
    if dtype == "boolean":
        return text == "true"
    if dtype in ("int", "bigint", "smallint", "tinyint"):
        return int(float(text))
    if dtype in ("double", "float") or dtype.startswith("decimal"):
        return float(text)
    return text


def fit_preparation(df: DataFrame, spec: ExamSpec = EXAMS,
                    max_null_pct: float | None = None,
                    columns: Sequence[str] | None = None,
                    needed: Sequence[str] | None = None) -> PreparationState:
    """Learn preparation state from ``df`` (curated labelled exams, one per key).

    ``df`` is read twice; give a stored table where it is costly to compute.

    With ``columns`` only these are read and fitted, however many of their values are
    missing; a column without any value is an error. Without it, all candidates are fitted
    under the rules for a model-ready table:

    Drops candidate columns with 100 x NULLs > max_null_pct x rows, fills numbers with
    the lower median and text or booleans with the mode (ties to the lowest), codes the
    categories by frequency after filling and takes mean and sample deviation of the
    filled measures. Raises PreparationError on an empty input or when one of the ``needed``
    columns was dropped: by default all features, as models need them.
    """
    pct = spec.max_null_pct if max_null_pct is None else max_null_pct
    dtypes = dict(df.dtypes)
    cands = [c for c in columns or spec.candidates if c in dtypes]
    numeric = [c for c in cands if dtypes[c] not in ("string", "boolean")]
    data = df.select(*cands)
    hist = value_counts(data, cands).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = hist.groupBy("column_name").agg(
            F.sum("count").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("nulls")
        ).collect()
        by_col = {r["column_name"]: r for r in counts}
        rows = max((r["rows"] for r in counts), default=0)
        if rows == 0:
            raise PreparationError("cannot fit preparation on an empty table")
        nulls = {c: int(by_col[c]["nulls"]) for c in cands}
        dropped = [] if columns else [c for c in cands if 100 * nulls[c] > pct * rows]
        for c in columns or ():
            if nulls[c] == rows:
                raise PreparationError(f"column '{c}' has no value to fill gaps with")
        for c in () if columns else spec.features if needed is None else needed:
            if c in dropped:
                raise PreparationError(
                    f"column '{c}' is needed as a feature but is more than {pct:g}% NULL")
            if c not in dtypes:
                raise PreparationError(f"column '{c}' is needed as a feature but is missing")
        kept = [c for c in cands if c not in dropped]
        fills: dict = {}
        kept_numeric = [c for c in kept if c in numeric]
        if kept_numeric:
            num_hist = (hist.where(F.col("column_name").isin(kept_numeric)
                                   & F.col("value").isNotNull())
                        .select("column_name", F.col("value").cast("double").alias("value"),
                                "count"))
            for r in medians_from_histogram(num_hist, kept_numeric).collect():
                fills[r["column_name"]] = _python_value(
                    None if r["median"] is None else repr(r["median"]), dtypes[r["column_name"]])
        kept_text = [c for c in kept if c not in numeric]
        codes: dict = {}
        if kept_text:
            cat_rows = (hist.where(F.col("column_name").isin(kept_text)
                                   & F.col("value").isNotNull()).collect())
            freq: dict = {c: {} for c in kept_text}
            for r in cat_rows:
                freq[r["column_name"]][r["value"]] = int(r["count"])
            for c in kept_text:
                ranked = sorted(freq[c].items(), key=lambda kv: (-kv[1], kv[0]))
                mode = ranked[0][0] if ranked else None
                fills[c] = _python_value(mode, dtypes[c])
                if mode is not None and nulls[c]:
                    freq[c][mode] += nulls[c]
                codes[c] = [v for v, _ in sorted(freq[c].items(), key=lambda kv: (-kv[1], kv[0]))]
        state = PreparationState(rows=rows, null_counts=nulls, dropped=dropped, fills=fills,
                                 codes={c: codes[c] for c in (*spec.categories, *spec.sparse_categories)
                                        if c in codes},
                                 moments={}, dtypes=dtypes, spec=spec)
        filled = state.filled(data)
        aggs = []
        measures = [c for c in spec.measures if c in kept]
        for c in measures:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"{c}_mean"), F.stddev_samp(x).alias(f"{c}_std")]
        if measures:
            m = filled.agg(*aggs).collect()[0]
            state.moments = {c: (m[f"{c}_mean"], m[f"{c}_std"]) for c in measures}
        return state
    finally:
        hist.unpersist()
