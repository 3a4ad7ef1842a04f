"""Histories with validity periods: kept up to date from snapshots, and counted over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def take_in(history: DataFrame, snapshot: DataFrame, on: dt.date, key: str, tracked: list[str]) -> DataFrame:
    """``history`` after a snapshot dated ``on``: one row per key and period of unchanged ``tracked`` values.

    Periods run from ``start_date`` up to, but not including, ``end_date``, which
    is NULL while they last. NULL equals NULL. A snapshot of the newest date in the
    history replaces what that date brought, so taking it in twice changes nothing;
    an older one is already superseded and changes nothing either. Repeated rows of
    a key count once.
    """
    columns = [key, "start_date", "end_date", *tracked]
    newest = history.agg(F.max(F.greatest("start_date", "end_date"))).first()[0]
    if newest is not None and on < newest:
        return history.select(*columns)
    day = F.lit(on)
    before = history.where(F.col("start_date") != day).withColumn("end_date", F.when(F.col("end_date") != day, F.col("end_date")))
    values = F.struct(*tracked)
    current = before.where("end_date IS NULL").select(F.col(key), "start_date", values.alias("old"))
    shown = snapshot.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("shown")).agg(F.min(values).alias("new"))
    both = current.join(shown, F.col(key) == F.col("shown"), "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    period = lambda who, start, end, held: F.struct(who.alias(key), start.alias("start_date"), end.cast("date").alias("end_date"), held.alias("held"))
    kept = F.when(F.col("old").isNotNull(), period(F.col(key), F.col("start_date"), F.when(~same, day), F.col("old")))
    opened = F.when(F.col("new").isNotNull() & ~same, period(F.col("shown"), day, F.lit(None), F.col("new")))
    moved = both.select(F.explode(F.array_compact(F.array(kept, opened))).alias("row")).select("row.*")
    return before.where("end_date IS NOT NULL").select(*columns).union(moved.select(key, "start_date", "end_date", "held.*"))


def headcount_changes(periods: DataFrame, group: str, person: str) -> DataFrame:
    """``group``, ``change_date`` and ``headcount`` for every day on which a group's headcount changes.

    ``periods`` has ``first_day`` and ``last_day`` (both included; NULL without end).
    Overlapping periods of a person count once. Days are counted before they are
    accumulated, so the window of a group holds one row a day, however many people
    it has.
    """
    own = Window.partitionBy(group, person).orderBy("first_day", F.col("last_day").asc_nulls_last())
    end = F.coalesce("last_day", F.lit(dt.date(9999, 12, 30)))
    known = periods.where(F.col(group).isNotNull() & F.col(person).isNotNull() & F.col("first_day").isNotNull() & (end >= F.col("first_day")))
    reach = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    # Each period adds only the days after all that the person's earlier ones cover.
    fresh = (known.withColumn("last", end).withColumn("reach", reach)
             .withColumn("first", F.greatest("first_day", F.date_add("reach", 1))).where("first <= last"))
    step = lambda day, change: F.struct(day.alias("change_date"), F.lit(change).alias("change"))
    days = (fresh.select(group, F.inline(F.array(step(F.col("first"), 1), step(F.date_add("last", 1), -1))))
            .where(F.col("change_date") < F.lit(dt.date(9999, 12, 31)))
            .groupBy(group, "change_date").agg(F.sum("change").alias("change")).where("change <> 0"))
    return days.select(group, "change_date", F.sum("change").over(Window.partitionBy(group).orderBy("change_date")).alias("headcount"))
