"""Connected components of a table of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import ensure_checkpoint_dir

#: Links that one task handles. Most link tables are small; more tasks than they need only write more files.
TASK_LINKS = 1 << 20


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("root", "id")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("id"), "root")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("id").agg(F.min("root").alias("least"))
    lower = links.join(least, "id").where("root > least").select(F.col("root").alias("id"), F.col("least").alias("root"))
    return least.toDF("id", "root").union(lower)


def smallest_members(links: DataFrame) -> DataFrame:
    """``id`` and ``root``: each linked node but the smallest of its component, and that one.

    ``links`` has two columns of node ids. Links are re-hung on smaller nodes
    until nothing changes; each step is a checkpoint, so lost executors cost one
    step at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root"))
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before, tasks = state, 1 + state[0] // TASK_LINKS
        links = _large_star(links.coalesce(tasks)).coalesce(tasks).distinct().coalesce(tasks)
        links = _small_star(links).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
