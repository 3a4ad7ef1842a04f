"""Distributed running totals over a global order.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Here the rows are range-partitioned on the order, each partition is summed on
its own, the per-partition totals (one row per partition) become offsets, and
every row adds its partition's offset to its in-partition running sum. The
range-partitioned rows are checkpointed so that a recomputation after a lost
executor sees the same partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, order, value_cols, partitions: int | None = None) -> DataFrame:
    """Adds ``cum_<c>``: the sum of ``c`` over all rows up to this one in ``order``.

    ``order`` must be a total order on the rows (unique keys), as ties would
    make "up to this one" ambiguous.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order)
               .withColumn("_part", F.spark_partition_id())
               .checkpoint())
    totals = ordered.groupBy("_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                   for c in value_cols])
    upto = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ordered.join(F.broadcast(offsets), "_part")
            .select(*df.columns,
                    *[(F.col(f"_off_{c}") + F.sum(c).over(upto)).alias(f"cum_{c}") for c in value_cols]))
