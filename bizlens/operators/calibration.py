"""Fraud rates that rise with the score (isotonic calibration).

Neighbouring scores are pooled as long as a lower one has the higher rate. Pools
formed within a range of scores stay together in the whole, so every range is
pooled by a task of its own, and wider ranges then pool what is left. What is
left are rising fractions of whole numbers: far fewer than there are scores.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import stored

COUNTS = ["calibration_rows", "frauds", "test_rows", "test_frauds"]
#: Ranges of scores that one task pools in the next step.
RANGES = 16


def _pool(batches, whole: bool):
    """Pools of rising rates from counts in the order of their scores.

    Scores with test rows only belong to the pool below them. Those below the
    lowest calibration score wait at the front until the ranges are one ``whole``.
    """
    pools = []
    add = lambda lower, upper: [lower[0], *(a + b for a, b in zip(lower[1:], upper[1:]))]
    for batch in batches:
        for pool in map(list, batch.itertuples(index=False)):
            if not pool[1] and pools:
                pools[-1] = add(pools[-1], pool)
                continue
            while pools and pools[-1][1] and pools[-1][2] * pool[1] >= pool[2] * pools[-1][1]:
                pool = add(pools.pop(), pool)
            pools.append(pool)
    if whole and pools and not pools[0][1]:
        early = pools.pop(0)
        if pools:
            pools[0][3:] = [a + b for a, b in zip(pools[0][3:], early[3:])]
    yield pd.DataFrame(pools, columns=["score_from", *COUNTS])


def calibrated_rates(calibration: DataFrame, test: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per step of the calibrated rate: its lowest score, its rate, and the rows of both tables in it.

    The rate never falls as the score rises and has the least squared distance
    from the 0/1 labels of ``calibration``. Rows of ``test`` belong to the step
    with the largest ``score_from`` that their score reaches, or to the lowest.
    Rows without a score are left out; without calibration rows there are no steps.
    """
    part = lambda rows, kind: rows.select(F.col(score).cast("double").alias("score_from"), F.col(label).alias("label"), F.lit(kind).alias("held_out"))
    rows = part(calibration, False).union(part(test, True)).where("score_from IS NOT NULL")
    fraud = F.coalesce(F.col("label") == 1, F.lit(False))
    pools = stored(rows.groupBy("score_from").agg(
        F.count_if(~F.col("held_out")).alias(COUNTS[0]), F.count_if(~F.col("held_out") & fraud).alias(COUNTS[1]),
        F.count_if("held_out").alias(COUNTS[2]), F.count_if(F.col("held_out") & fraud).alias(COUNTS[3])), "calibration")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        ranges = pools.repartitionByRange(tasks, "score_from").sortWithinPartitions("score_from")
        pools = stored(ranges.mapInPandas(lambda batches, whole=tasks == 1: _pool(batches, whole), pools.schema), "calibration")
        if tasks == 1:
            return pools.select("score_from", (F.col("frauds") / F.col("calibration_rows")).alias("calibrated_rate"),
                                "calibration_rows", "test_rows", "test_frauds")
        tasks = -(-tasks // RANGES)
