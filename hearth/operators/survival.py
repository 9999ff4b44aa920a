"""Time until an event, for groups in which some are followed for a shorter time than others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_free_share(df: DataFrame, group: str) -> DataFrame:
    """Share of each group still without the event after each day on which one happens.

    ``df`` has one row per person: ``group``, ``day`` (the last one followed) and ``event``, whether
    it ended with the event. Who leaves without one counts as at risk up to that day. Returns
    (group, day, at_risk, cases, event_free). Rows are counted per day first, so that what is put
    in order grows with the length of the follow-up and not with the number of people.
    """
    days = df.groupBy(group, "day").agg(F.count("*").alias("ended"), F.count_if("event").alias("cases"))
    later = Window.partitionBy(group).orderBy(F.desc("day"))
    at_risk = days.withColumn("at_risk", F.sum("ended").over(later)).where("cases > 0")
    so_far = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = (F.col("at_risk") - F.col("cases")).cast("double") / F.col("at_risk")
    return at_risk.select(group, "day", "at_risk", "cases", F.product(left).over(so_far).alias("event_free"))
