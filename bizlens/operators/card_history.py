"""What the same card did before each transaction.

A window over all transactions of a card would put a card with a large share of
them into one task. Here a card's history is cut into weeks, and each week starts
with the time of the card's latest transaction before it. Transactions of a week's
last day also go to the next week, where they are within reach of its first day.
Every week then has all it needs.

Within a week, sums are made day by day. Each transaction also appears on the
following day, 24 hours later, where it stands for the part of the last day that is
still within reach. Sums only ever grow along a day, so a busy day takes time in
proportion to its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def card_history(cards: DataFrame) -> DataFrame:
    """Earlier transactions of the same card: number and amount in 24 hours, time since the last, new merchant.

    One row per ``row_id``; redelivered copies count once. Transactions at the same
    instant are not earlier than each other, one exactly 24 hours before is within
    reach, and a merchant is new if the card never paid there before.
    """
    at = F.unix_micros(F.col("trans_date_trans_time").cast("timestamp"))
    rows = cards.select("row_id", "cc_num", "merchant", "amt", at.alias("at"))
    time = F.col("at")
    day = F.floor(time / DAY)
    week = lambda day: F.floor(day / 7)
    # Neither of these needs the copies removed first.
    first = rows.dropna(subset=["cc_num", "merchant", "at"]).groupBy("cc_num", "merchant").agg(F.min("at").alias("at"))
    weeks = rows.groupBy("cc_num", week(day).alias("week")).agg(F.max("at").alias("last"))
    before = F.lag("last").over(Window.partitionBy("cc_num").orderBy("week"))

    # With a stated number, small parts are not merged into ones that take more memory to sort twice.
    parts = int(cards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own_and_next = F.explode(F.array_distinct(F.array(week(day), week(day + 1))))
    own = rows.dropDuplicates(["row_id"]).select("cc_num", own_and_next.alias("week"), "at", "merchant", "amt", "row_id", F.lit(False).alias("first"))
    entries = (
        own.unionByName(first.select("*", week(day).alias("week"), F.lit(True).alias("first")), allowMissingColumns=True)
        .unionByName(weeks.select("cc_num", "week", before.alias("at")), allowMissingColumns=True)
        .repartition(parts, "cc_num", "week").withColumn("day", day)
        # This order serves the next three windows; without it each would sort anew.
        .sortWithinPartitions("cc_num", "week", "day", "at", "merchant")
    )
    card_day = Window.partitionBy("cc_num", "week", "day")
    earlier = card_day.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("cc_num", "week").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    same_purchase = Window.partitionBy("cc_num", "week", "day", "at", "merchant")
    in_reach = card_day.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda part, window: F.coalesce(F.sum(part).over(window), F.lit(0.0))
    so_far = entries.select(
        "*", F.max("first").over(same_purchase).alias("new_merchant"),
        F.count("amt").over(earlier).alias("number"), total("amt", earlier).alias("amount"),
        F.coalesce(F.max("at").over(earlier), F.max("at").over(earlier_days)).alias("previous"),
    ).where("NOT first")

    def entry(day, at, yesterday, new_merchant):
        return F.struct(day.alias("day"), at.alias("at"), yesterday.cast("double").alias("yesterday"), new_merchant.cast("boolean").alias("new_merchant"))

    today = entry(F.col("day"), time, F.lit(None), F.col("new_merchant"))
    tomorrow = entry(F.col("day") + 1, time + DAY, F.col("amt"), F.lit(None))
    return (
        so_far.select("cc_num", "week", "row_id", "number", "amount",
                      F.expr("(at - previous) div 1000000").alias("seconds_since_previous"), F.inline(F.array(today, tomorrow)))
        .where(week(F.col("day")).eqNullSafe(F.col("week")))
        .select("row_id", (F.col("number") + F.count("yesterday").over(in_reach)).alias("prior_24h_count"),
                (F.col("amount") + total("yesterday", in_reach)).alias("prior_24h_amount"),
                "seconds_since_previous", "new_merchant")
        .where("new_merchant IS NOT NULL")
    )
