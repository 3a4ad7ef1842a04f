"""Quantiles over any range of days, from one stored summary per day.

A summary is a quantile sketch of bounded size. Summaries merge without losing
accuracy, so a range of days is answered from its summaries alone and the rows
are read once, when their day is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch. The rank of its quantiles is off by about 0.002, far less than the 0.01 promised.
SKETCH_SIZE = 2000


def summarise_days(rows: DataFrame, time: str, value: str) -> DataFrame:
    """``day``, ``transactions`` and ``summary`` of the values of each calendar day; NULL and NaN are left out."""
    amount = F.col(value).cast("double")
    return (rows.where(amount.isNotNull() & ~F.isnan(amount) & F.col(time).isNotNull())
            .groupBy(F.to_date(time).alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.kll_sketch_agg_double(amount, SKETCH_SIZE).alias("summary")))


def _merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("day").agg(
        F.sum("transactions").alias("transactions"), F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"))


def add_rows(summaries: DataFrame, more: DataFrame) -> DataFrame:
    """Summaries that also cover those of ``more`` rows, which may fall on days already summarised."""
    return _merged(summaries.unionByName(more))


def rolling_quantiles(summaries: DataFrame, days: int, probabilities: list[float]) -> DataFrame:
    """``day``, ``probability``, ``transactions`` and ``amount`` for each summarised day and the ``days`` - 1 before it."""
    reach = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    windows = _merged(reach.join(summaries.select("day"), "day", "left_semi"))
    ranks = F.array(*map(F.lit, probabilities))
    answers = F.arrays_zip(ranks.alias("probability"), F.kll_sketch_get_quantile_double("summary", ranks).alias("amount"))
    return windows.select("day", "transactions", F.inline(answers).alias("probability", "amount")).select(
        "day", "probability", "transactions", "amount")
