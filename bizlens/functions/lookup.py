"""Marking the rows of a large table whose key is in a set that is usually small.

Load checks look for keys that repeat or reference nothing; on sound data
there are none or a few. The key set is computed from distinct keys and written
as a table of its own, so that Spark knows its real size when it plans the join
with the rows: a small set is broadcast and the rows stay where they are, a
large one is joined by a shuffle in which adaptive execution splits a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import new_run_path


def mark_keys(big: DataFrame, keys: DataFrame, big_cols, flag: str) -> DataFrame:
    """``big`` with boolean ``flag``: whether its ``big_cols`` equal a row of ``keys``.

    ``keys`` has one column per entry of ``big_cols``, in the same order. NULL
    never matches.
    """
    big_cols = list(big_cols)
    spark = big.sparkSession
    names = [f"_key{i}" for i in range(len(big_cols))]
    path = new_run_path(spark, "keys")
    keys.toDF(*names).distinct().write.parquet(path)
    marked = spark.read.parquet(path).withColumn(flag, F.lit(True))
    cond = reduce(lambda a, b: a & b, [big[c] == marked[k] for c, k in zip(big_cols, names)])
    return (big.join(marked, cond, "left").drop(*names)
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
