"""Levels, tops and sizes in a hierarchy of any depth, loops included.

Each member starts with a pointer to its parent. In every round all pointers
jump to where their targets point, so they reach 1, 2, 4, 8... steps up, and a
chain of a million members takes twenty rounds. A member's count grows by the
counts of those whose pointer names it; no pair of ancestor and descendant is
ever listed. Pointers that never run out lead into loops, and the members they
come to rest on are the loops themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import stored


def _climb(parents: DataFrame) -> tuple[DataFrame, bool]:
    """``id``, ``up``, ``top``, ``level`` and ``members`` once all pointers ran out or only lead around loops.

    ``parents`` has ``id`` and ``up``, the parent or NULL. Where ``up`` ends as
    NULL, ``top`` is the highest ancestor, ``level`` the steps to it, and
    ``members`` counts all descendants and the member itself.
    """
    state = parents.select("id", "up", F.col("id").alias("top"), F.lit(0).alias("level"), F.lit(1).cast("bigint").alias("members"))
    state, step, before = stored(state, "hierarchy"), 1, None
    while True:
        targets = state.select("up").distinct().agg(F.count("up")).first()[0]
        # As many targets as a round ago: the pointers only permute them, so all lie on loops.
        if targets in (0, before):
            return state, targets > 0
        gains = state.where("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(F.sum("members").alias("gain"))
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("top").alias("next_top"), F.col("level").alias("next_level"))
        state = stored(
            state.join(above, "up", "left").join(gains, "id", "left").select(
                "id", F.col("next").alias("up"), F.coalesce("next_top", "top").alias("top"),
                F.coalesce(F.col("next_level") + step, "level").alias("level"),
                (F.col("members") + F.coalesce("gain", F.lit(0))).alias("members")), "hierarchy")
        step, before = 2 * step, targets


def _smallest_of_loops(loops: DataFrame) -> DataFrame:
    """``id`` and ``least`` for members of loops, given by ``id`` and ``up``: the smallest id of each one's loop."""
    state, before = stored(loops.select("id", "up", F.col("id").alias("least")), "hierarchy"), None
    while True:
        total = state.agg(F.sum(F.col("least").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return state.select("id", "least")
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("least").alias("next_least"))
        state = stored(state.join(ahead, "up").select("id", F.col("next").alias("up"), F.least("least", "next_least").alias("least")), "hierarchy")
        before = total


def hierarchy(members: DataFrame, member: str, parent: str) -> DataFrame:
    """``id``, ``level``, ``top``, ``in_loop`` and ``below`` of every member.

    A parent that is NULL, 0 or not a member is none. ``level`` counts the steps
    up to the first member without a parent or in a loop; ``top`` is that member,
    or the smallest of its loop. ``below`` counts all others whose chain of parents
    contains the member, so members of one loop are below each other. Rows that
    repeat a member count once, with its smallest parent.
    """
    known = members.where(F.col(member).isNotNull()).groupBy(F.col(member).alias("id")).agg(F.min(parent).alias("up"))
    ids = known.select(F.col("id").alias("up"), F.lit(True).alias("found"))
    parents = stored(known.join(ids, "up", "left").select("id", F.when(F.col("found") & (F.col("up") != 0), F.col("up")).alias("up")), "hierarchy")
    state, looped = _climb(parents)
    rows = ("id", "level", "top", "in_loop", "below")
    trees = state.where("up IS NULL").select("id", "level", "top", F.lit(False), F.col("members") - 1).toDF(*rows)
    if not looped:
        return trees
    led = state.where("up IS NOT NULL")
    on_loop = led.select(F.col("up").alias("id")).distinct().withColumn("in_loop", F.lit(True))
    links = parents.join(led.select("id"), "id", "left_semi").join(on_loop, "id", "left")
    # With loops cut open, every one of their members tops the people who lead to it.
    cut, _ = _climb(links.select("id", F.when(F.col("in_loop").isNull(), F.col("up")).alias("up")))
    least = _smallest_of_loops(links.where("in_loop").select("id", "up")).withColumnRenamed("id", "top")
    placed = cut.join(least, "top")
    whole = placed.groupBy("least").agg(F.count(F.lit(1)).alias("all"))
    in_loop = F.col("id") == F.col("top")
    below = F.when(in_loop, F.col("all")).otherwise(F.col("members")) - 1
    return trees.union(placed.join(whole, "least").select("id", "level", F.col("least"), in_loop, below))
