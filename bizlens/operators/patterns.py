"""Patterns over many orders or purchases: baskets, retention and common points of purchase.

Each starts from the distinct facts it needs (a product in an order, a customer
in a month, a card at a merchant in a period), so repeated rows and hot
accounts are reduced in every task before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def basket_pairs(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with confidence both ways and lift."""
    baskets = lines.select("order_id", "product_id").distinct()
    holding = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    together = (baskets.toDF("order_id", "product_a").join(baskets.toDF("order_id", "product_b"), "order_id")
                .where("product_a < product_b")
                .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    all_orders = lines.agg(F.count_distinct("order_id")).scalar()
    shared = F.col("orders_together").cast("double")
    return (together.join(holding.toDF("product_a", "a"), "product_a").join(holding.toDF("product_b", "b"), "product_b")
            .select("product_a", "product_b", "orders_together",
                    (shared / F.col("a")).alias("confidence_ab"), (shared / F.col("b")).alias("confidence_ba"),
                    (shared * all_orders / (F.col("a").cast("double") * F.col("b"))).alias("lift")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """For each month of first order, the customers who order in every month since.

    Orders without a customer or a date are left out. Months without orders
    are shown with 0, up to the month of the latest order.
    """
    months = (orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    # One row per customer and month: a window over a customer is as long as the calendar.
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    active = months.select("month", first).groupBy("cohort_month", "month").agg(F.count("*").alias("active"))
    until = F.expr("sequence(cohort_month, until, INTERVAL 1 MONTH)")
    grid = (active.where("month = cohort_month")
            .select("cohort_month", F.col("active").alias("cohort_customers"),
                    months.agg(F.max("month")).scalar().alias("until"))
            .select("cohort_month", "cohort_customers", F.explode(until).alias("month")))
    present = F.coalesce("active", F.lit(0))
    return (grid.join(active, ["cohort_month", "month"], "left")
            .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_number"),
                    "cohort_customers", present.alias("active_customers"),
                    (present / F.col("cohort_customers")).alias("retention")))


def common_purchase_points(cards: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant, the cards used there and those with a fraud at most ``days`` after a purchase.

    Time is cut into periods of ``days``. A fraud that close to a purchase lies
    in the same period or the next. In the same one, the first purchase and the
    last fraud decide whether any fraud follows a purchase; for the next one,
    the last purchase and the first fraud are the closest. So a card needs one
    row per merchant and period, however often it was used.
    """
    span = days * 86_400_000_000
    at = F.unix_micros(F.col("trans_date_trans_time").cast("timestamp"))
    used = cards.select("merchant", "cc_num", "is_fraud", at.alias("at"), (at - F.pmod(at, F.lit(span))).alias("period"))
    bought = (used.where("is_fraud = 0").groupBy("cc_num", "period", "merchant")
              .agg(F.min("at").alias("first_purchase"), F.max("at").alias("last_purchase")))
    frauds = (used.where("is_fraud = 1").groupBy("cc_num", "period")
              .agg(F.min("at").alias("first_fraud"), F.max("at").alias("last_fraud")))
    same = frauds.select("cc_num", "period", "last_fraud")
    following = frauds.select("cc_num", (F.col("period") - span).alias("period"), "first_fraud")
    hit = (F.coalesce(F.col("first_purchase") < F.col("last_fraud"), F.lit(False))
           | F.coalesce(F.col("first_fraud") - F.col("last_purchase") <= span, F.lit(False)))
    return (bought.join(same, ["cc_num", "period"], "left").join(following, ["cc_num", "period"], "left")
            .groupBy("merchant", "cc_num").agg(F.bool_or(hit).alias("hit"))
            .groupBy("merchant").agg(F.count("*").alias("cards"), F.count_if("hit").alias("later_defrauded"))
            .withColumn("share", F.col("later_defrauded") / F.col("cards")))
