"""Questions in SQL over the prepared exams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators.profile import frequency_codes
from hearth.plans.preparation import fitted_state, write_prepared
from hearth.sources.sinks import stored
from hearth.sources.tables import register_view, run_sql
from hearth.spec import EXAMS

PREPARED_VIEW, CODES_VIEW = "prepared_exams", "category_codes"

#: How strongly each category goes with disease, against all other exams.
RISK_FACTOR_ODDS = """
WITH coded AS (
  SELECT target, stack(6, 'sex', sex, 'cp', cp, 'fbs', fbs, 'restecg', restecg, 'exang', exang,
                       'slope', slope) AS (column_name, code)
  FROM prepared_exams
), found AS (
  SELECT column_name, code, count(*) AS exams, count_if(target = 1) AS cases
  FROM coded GROUP BY column_name, code
), everyone AS (
  SELECT count(*) AS exams, count_if(target = 1) AS cases FROM prepared_exams
)
SELECT column_name, category, found.exams, found.cases,
  try_divide(
    CAST(found.cases AS DOUBLE) * (everyone.exams - everyone.cases - found.exams + found.cases),
    CAST(found.exams - found.cases AS DOUBLE) * (everyone.cases - found.cases)) AS odds_ratio
FROM found JOIN category_codes USING (column_name, code) CROSS JOIN everyone
"""


def publish_prepared_exams(spark: SparkSession, base: str) -> None:
    """Publish the prepared exams and the codes of their categories as SQL views.

    Both come from one fit, so the codes are those of the exams."""
    data, state = fitted_state(spark, base)
    register_view(write_prepared(spark, data, state), PREPARED_VIEW)
    codes = frequency_codes(state.filled(data), list(EXAMS.categories))
    register_view(stored(codes, "category_codes"), CODES_VIEW)


def sql_risk_factor_odds(spark: SparkSession, base: str, text: str = RISK_FACTOR_ODDS) -> DataFrame:
    """The rows that ``text`` selects from ``prepared_exams`` and ``category_codes``; by default
    the odds ratio of each category: (cases x other healthy) / (healthy x other cases)."""
    publish_prepared_exams(spark, base)
    return run_sql(spark, text)
