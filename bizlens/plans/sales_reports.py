"""Sales report jobs over a shop data folder.

Each job takes ``(spark, base_dir)``, reads the raw shop tables and returns the
report as a lazy DataFrame. The ``*_SQL`` constants state the same reports in
plain SQL over tables of the same names; the test suite runs them on DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import sales
from bizlens.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def sales_orders_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per shipping country, largest first."""
    return sales.orders_by_country(_t(spark, base_dir, "shop_orders"))


ORDERS_BY_COUNTRY_SQL = """
SELECT ship_country, count(*) AS total_orders
FROM shop_orders GROUP BY ship_country ORDER BY total_orders DESC, ship_country
"""


def sales_orders_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per calendar year of the order date, oldest first."""
    return sales.orders_by_year(_t(spark, base_dir, "shop_orders"))


ORDERS_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, count(*) AS total_orders
FROM shop_orders GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def sales_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded total amount of every order id that has lines."""
    return sales.order_totals(_t(spark, base_dir, "order_lines"))


ORDER_TOTALS_SQL = """
SELECT order_id,
       CAST(round_even(sum(CAST(CAST(unit_price AS DOUBLE) AS DECIMAL(12,2)) * quantity
                           - CAST(CAST(discount AS DOUBLE) AS DECIMAL(12,2))), 0) AS BIGINT)
         AS total_amount
FROM order_lines GROUP BY order_id ORDER BY order_id
"""


def sales_shipping_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days from order to shipment over shipped orders."""
    return sales.shipping_delay(_t(spark, base_dir, "shop_orders"))


SHIPPING_DELAY_SQL = """
WITH d AS (
  SELECT sum(shipped_date - order_date) AS s, count(*) AS c
  FROM shop_orders WHERE shipped_date IS NOT NULL AND order_date IS NOT NULL)
SELECT CASE WHEN c > 0 THEN CAST(sign(s) * ((200 * abs(s) + c) // (2 * c)) AS DOUBLE) / 100 END
         AS average_shipping_delay
FROM d
"""


def sales_late_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders shipped strictly after their required date."""
    return sales.late_orders(_t(spark, base_dir, "shop_orders"))


LATE_ORDERS_SQL = """
SELECT count(*) AS total_late_orders FROM shop_orders WHERE shipped_date > required_date
"""


def sales_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products per category name; empty categories do not appear."""
    return sales.products_per_category(_t(spark, base_dir, "categories"),
                                       _t(spark, base_dir, "products"))


PRODUCTS_PER_CATEGORY_SQL = """
SELECT c.category_name, count(*) AS total_products
FROM categories c JOIN products p ON p.category_id = c.category_id
GROUP BY c.category_name ORDER BY c.category_name
"""


def sales_low_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products at or below their reorder level."""
    return sales.low_stock(_t(spark, base_dir, "products"))


LOW_STOCK_SQL = """
SELECT product_id, product_name, units_in_stock, reorder_level
FROM products WHERE units_in_stock <= reorder_level
"""


def sales_discontinued(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products flagged as discontinued."""
    return sales.discontinued(_t(spark, base_dir, "products"))


DISCONTINUED_SQL = "SELECT product_id, product_name FROM products WHERE discontinued = 1"


def sales_top_freight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five shipping countries with the highest rounded mean freight."""
    return sales.top_freight(_t(spark, base_dir, "shop_orders"))


TOP_FREIGHT_SQL = """
SELECT ship_country, CAST(round_even(avg(CAST(freight AS DOUBLE)), 0) AS BIGINT) AS freight_charges
FROM shop_orders GROUP BY ship_country
ORDER BY freight_charges DESC NULLS FIRST, ship_country ASC NULLS LAST LIMIT 5
"""


def sales_customers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers that never placed an order."""
    return sales.customers_without_orders(_t(spark, base_dir, "shop_customers"),
                                          _t(spark, base_dir, "shop_orders"))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, company_name, country FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def sales_top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten company names with the most order lines, with rounded spend."""
    return sales.top_customers(_t(spark, base_dir, "shop_customers"),
                               _t(spark, base_dir, "shop_orders"),
                               _t(spark, base_dir, "order_lines"))


TOP_CUSTOMERS_SQL = """
SELECT c.company_name, count(*) AS total_orders,
       CAST(round_even(sum(CAST(CAST(l.unit_price AS DOUBLE) AS DECIMAL(12,2)) * l.quantity
                           - CAST(CAST(l.discount AS DOUBLE) AS DECIMAL(12,2))), 0) AS BIGINT)
         AS total_amount_spent
FROM shop_customers c
JOIN shop_orders o ON o.customer_id = c.customer_id
JOIN order_lines l ON l.order_id = o.order_id
GROUP BY c.company_name
ORDER BY total_orders DESC, c.company_name ASC LIMIT 10
"""


def sales_repeat_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders followed by the same customer's next order within four days."""
    return sales.repeat_orders(_t(spark, base_dir, "shop_orders"))


REPEAT_ORDERS_SQL = """
WITH n AS (
  SELECT customer_id, order_date,
         lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_order_date
  FROM shop_orders WHERE order_date IS NOT NULL)
SELECT customer_id, order_date, next_order_date FROM n
WHERE next_order_date - order_date <= 4
"""


def sales_first_order_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest order date per shipping country."""
    return sales.first_order_by_country(_t(spark, base_dir, "shop_orders"))


FIRST_ORDER_BY_COUNTRY_SQL = """
SELECT ship_country, min(order_date) AS first_order_date FROM shop_orders GROUP BY ship_country
"""


def sales_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products with the most units sold."""
    return sales.top_products(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products"))


TOP_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, CAST(sum(l.quantity) AS BIGINT) AS total_sold
FROM order_lines l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.product_name
ORDER BY total_sold DESC, p.product_id ASC LIMIT 10
"""


def sales_people_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop employees and customers per city."""
    return sales.people_by_city(_t(spark, base_dir, "shop_employees"),
                                _t(spark, base_dir, "shop_customers"))


PEOPLE_BY_CITY_SQL = """
WITH e AS (SELECT city, count(*) AS n FROM shop_employees GROUP BY city),
     c AS (SELECT city, count(*) AS n FROM shop_customers GROUP BY city),
     cities AS (SELECT city FROM e UNION SELECT city FROM c)
SELECT k.city, e.n AS number_of_employees, c.n AS number_of_customers
FROM cities k
LEFT JOIN e ON e.city IS NOT DISTINCT FROM k.city
LEFT JOIN c ON c.city IS NOT DISTINCT FROM k.city
"""


def sales_country_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per shipping country with volume, first order, freight, lateness and delay."""
    return sales.country_report(_t(spark, base_dir, "shop_orders"))


COUNTRY_REPORT_SQL = """
WITH g AS (
  SELECT ship_country, count(*) AS total_orders, min(order_date) AS first_order_date,
         CAST(round_even(avg(CAST(freight AS DOUBLE)), 0) AS BIGINT) AS freight_charges,
         count(*) FILTER (WHERE shipped_date > required_date) AS late_orders,
         sum(shipped_date - order_date) AS s,
         count(*) FILTER (WHERE shipped_date IS NOT NULL AND order_date IS NOT NULL) AS c
  FROM shop_orders GROUP BY ship_country)
SELECT ship_country, total_orders, first_order_date, freight_charges, late_orders,
       CASE WHEN c > 0 THEN CAST(sign(s) * ((200 * abs(s) + c) // (2 * c)) AS DOUBLE) / 100 END
         AS average_shipping_delay
FROM g
"""


def sales_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, order lines and exact revenue per calendar month, for trend reporting."""
    return sales.monthly_revenue(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"))


_LINE_AMOUNT_SQL = ("CAST(CAST(unit_price AS DOUBLE) AS DECIMAL(12,2)) * quantity"
                    " - CAST(CAST(discount AS DOUBLE) AS DECIMAL(12,2))")

MONTHLY_REVENUE_SQL = f"""
WITH per_order AS (
  SELECT order_id, count(*) AS lines, sum({_LINE_AMOUNT_SQL}) AS amount
  FROM order_lines GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       count(*) AS orders,
       CAST(coalesce(sum(p.lines), 0) AS BIGINT) AS order_lines,
       coalesce(sum(p.amount), 0) AS revenue
FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def sales_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines, units and exact revenue per category name; unknown categories apart."""
    return sales.category_revenue(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products"),
                                  _t(spark, base_dir, "categories"))


CATEGORY_REVENUE_SQL = f"""
WITH per_product AS (
  SELECT product_id, count(*) AS lines, sum(quantity) AS units, sum({_LINE_AMOUNT_SQL}) AS amount
  FROM order_lines GROUP BY product_id)
SELECT c.category_name,
       CAST(sum(pp.lines) AS BIGINT) AS order_lines,
       CAST(sum(pp.units) AS BIGINT) AS units,
       sum(pp.amount) AS revenue
FROM per_product pp
LEFT JOIN products p ON p.product_id = pp.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def sales_employee_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, order lines and exact revenue per shop employee who took them."""
    return sales.employee_sales(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"),
                                _t(spark, base_dir, "shop_employees"))


EMPLOYEE_SALES_SQL = f"""
WITH per_order AS (
  SELECT order_id, count(*) AS lines, sum({_LINE_AMOUNT_SQL}) AS amount
  FROM order_lines GROUP BY order_id),
per_employee AS (
  SELECT o.employee_id, count(*) AS orders, CAST(coalesce(sum(p.lines), 0) AS BIGINT) AS order_lines,
         coalesce(sum(p.amount), 0) AS revenue
  FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
  GROUP BY o.employee_id)
SELECT pe.employee_id, e.first_name, e.last_name, pe.orders, pe.order_lines, pe.revenue
FROM per_employee pe LEFT JOIN shop_employees e ON e.employee_id = pe.employee_id
"""


def sales_shipper_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, shipped and late orders, mean freight and mean delay per shipper."""
    return sales.shipper_summary(_t(spark, base_dir, "shop_orders"))


SHIPPER_SUMMARY_SQL = """
WITH g AS (
  SELECT ship_via, count(*) AS total_orders, count(shipped_date) AS shipped_orders,
         count(*) FILTER (WHERE shipped_date > required_date) AS late_orders,
         sum(CAST(CAST(CAST(freight AS DOUBLE) AS DECIMAL(12,2)) * 100 AS HUGEINT)) AS fs,
         count(freight) AS fc,
         sum(shipped_date - order_date) AS s,
         count(*) FILTER (WHERE shipped_date IS NOT NULL AND order_date IS NOT NULL) AS c
  FROM shop_orders GROUP BY ship_via)
SELECT ship_via, total_orders, shipped_orders, late_orders,
       CASE WHEN fc > 0 THEN CAST(sign(fs) * ((2 * abs(fs) + fc) // (2 * fc)) AS DOUBLE) / 100 END
         AS average_freight,
       CASE WHEN c > 0 THEN CAST(sign(s) * ((200 * abs(s) + c) // (2 * c)) AS DOUBLE) / 100 END
         AS average_shipping_delay
FROM g
"""


def sales_customer_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last order date, orders and exact spend per customer on file."""
    return sales.customer_recency(_t(spark, base_dir, "shop_customers"), _t(spark, base_dir, "shop_orders"),
                                  _t(spark, base_dir, "order_lines"))


CUSTOMER_RECENCY_SQL = f"""
WITH per_order AS (
  SELECT order_id, sum({_LINE_AMOUNT_SQL}) AS amount FROM order_lines GROUP BY order_id),
per_customer AS (
  SELECT o.customer_id, min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
         count(*) AS orders, sum(p.amount) AS spend
  FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id)
SELECT c.customer_id, c.company_name, pc.first_order_date, pc.last_order_date,
       CAST(coalesce(pc.orders, 0) AS BIGINT) AS orders, coalesce(pc.spend, 0) AS spend
FROM shop_customers c LEFT JOIN per_customer pc ON pc.customer_id = c.customer_id
"""
