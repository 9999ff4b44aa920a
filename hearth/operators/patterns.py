"""Combinations of findings that go with more cases than each of their parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.sources.sinks import stored


def _opened(findings: Sequence[str], chosen: Column) -> list[Column]:
    """The findings whose bit is set in ``chosen``; the others are open, which NULL stands for."""
    return [F.when(chosen.bitwiseAND(F.lit(1 << k)) != 0, F.col(c)) for k, c in enumerate(findings)]


def rising_patterns(df: DataFrame, findings: Sequence[str], case: Column, min_percent: float = 1.0) -> DataFrame:
    """Patterns with a higher share of cases than every pattern that leaves some of their findings open.

    A pattern sets one or more ``findings`` to a value. It must match ``min_percent`` of all rows.
    Returns the findings, NULL where open, with ``exams`` and ``cases``. Findings must not be NULL.

    Rows are counted once per combination of all findings; patterns are added up from these counts,
    so that the search costs the same however many rows there are. Each choice of findings has at
    most 100 / ``min_percent`` patterns that are common enough.
    """
    sets = F.sequence(F.lit(0), F.lit((1 << len(findings)) - 1))
    cells = df.groupBy(*findings).agg(F.count("*").alias("exams"), F.count_if(case).alias("cases"))
    sums = (cells.select("*", F.explode(sets).alias("chosen"))
            .select("chosen", *[v.alias(c) for c, v in zip(findings, _opened(findings, F.col("chosen")))],
                    "exams", "cases")
            .groupBy("chosen", *findings).agg(F.sum("exams").alias("exams"), F.sum("cases").alias("cases")))
    sums = stored(sums, "pattern_counts")
    rows = sums.where("chosen = 0").select(F.col("exams").alias("all_exams"))  # one row, or none
    common = (sums.join(F.broadcast(rows), F.lit(100.0) * F.col("exams") >= F.lit(float(min_percent)) * F.col("all_exams"))
              .drop("all_exams"))
    # A part of a common pattern is common too.
    parts = common.select(F.col("chosen").alias("part"), *[F.col(c).alias(f"part_{c}") for c in findings],
                          F.col("exams").alias("part_exams"), F.col("cases").alias("part_cases"))
    wanted = (common.where("chosen != 0").select("*", F.explode(sets).alias("opened"))
              .where((F.col("opened") != F.col("chosen"))
                     & (F.col("opened").bitwiseAND(F.col("chosen")) == F.col("opened"))))
    same = F.col("opened") == F.col("part")
    for c, value in zip(findings, _opened(findings, F.col("opened"))):
        same = same & value.eqNullSafe(F.col(f"part_{c}"))
    # Shares are compared as products of counts, which are exact.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    higher = whole("cases") * whole("part_exams") > whole("part_cases") * whole("exams")
    return (wanted.join(parts, same).groupBy("chosen", *findings, "exams", "cases")
            .agg(F.bool_and(higher).alias("higher")).where("higher").select(*findings, "exams", "cases"))
