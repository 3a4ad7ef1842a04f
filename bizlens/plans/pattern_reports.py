"""Pattern reports: products bought together, customer retention and stolen card data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import patterns
from bizlens.sources.tables import CARD_TABLE, read_table


def sales_basket_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought together: shared orders, confidence and lift of every pair."""
    return patterns.basket_pairs(read_table(spark, base_dir, "order_lines"))


BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
h AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, orders_together / a.orders AS confidence_ab,
       orders_together / b.orders AS confidence_ba,
       orders_together * (SELECT count(DISTINCT order_id) FROM order_lines) / (a.orders * b.orders) AS lift
FROM t JOIN h a ON a.product_id = product_a JOIN h b ON b.product_id = product_b
"""


def sales_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in every later month."""
    return patterns.cohort_retention(read_table(spark, base_dir, "shop_orders"))


COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
a AS (SELECT cohort_month, month, count(*) AS active FROM c GROUP BY cohort_month, month),
g AS (SELECT s.cohort_month, s.active AS cohort_customers, n.n AS month_number,
             CAST(s.cohort_month + to_months(CAST(n.n AS INTEGER)) AS DATE) AS month
      FROM a s JOIN range(0, 12000) n(n)
        ON n.n <= datediff('month', s.cohort_month, (SELECT max(month) FROM m))
      WHERE s.month = s.cohort_month)
SELECT g.cohort_month, CAST(month_number AS INTEGER) AS month_number, cohort_customers,
       coalesce(active, 0) AS active_customers, coalesce(active, 0) / cohort_customers AS retention
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.month = g.month
"""


def fraud_common_purchase_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants whose cards saw fraud within 30 days of a genuine purchase there."""
    return patterns.common_purchase_points(read_table(spark, base_dir, CARD_TABLE), days=30)


COMMON_PURCHASE_POINT_SQL = """
WITH g AS (SELECT DISTINCT merchant, cc_num, trans_date_trans_time AS t FROM card_txns WHERE is_fraud = 0),
f AS (SELECT DISTINCT cc_num, trans_date_trans_time AS t FROM card_txns WHERE is_fraud = 1),
h AS (SELECT DISTINCT g.merchant, g.cc_num AS hit FROM g JOIN f
      ON f.cc_num = g.cc_num AND f.t > g.t AND f.t <= g.t + INTERVAL 720 HOUR)
SELECT g.merchant, count(DISTINCT g.cc_num) AS cards, count(DISTINCT h.hit) AS later_defrauded,
       count(DISTINCT h.hit) / count(DISTINCT g.cc_num) AS share
FROM g LEFT JOIN h ON h.merchant = g.merchant AND h.hit = g.cc_num GROUP BY g.merchant
"""
