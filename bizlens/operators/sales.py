"""Sales reporting over shop orders, order lines, products and customers.

Design notes for large inputs:

* Reports that join order lines to orders, products or customers aggregate the
  fact table by the join key first. Partial aggregation then collapses a hot
  product or a hot account inside each task before the shuffle, and the join
  that follows is one-to-one.
* Semi and anti joins deduplicate the probing side's keys first for the same
  reason.
* Countries, cities and names are grouped exactly as stored: case and trailing
  blanks make different groups and NULL is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bizlens.functions.rounding import half_even_long, mean_half_even, mean_half_up, money
from bizlens.functions.topk import top_k

def rows():
    """COUNT(*): every row, NULLs included."""
    return F.count(F.lit(1))


def line_amount(discount_mode: str = "amount"):
    """Amount of one order line from exact two-decimal price and discount.

    By default the discount is subtracted as an amount, which is how the shop's
    revenue reports have always been stated; ``discount_mode='rate'`` applies it
    as a rate instead.
    """
    price = money("unit_price")
    discount = money("discount")
    qty = F.col("quantity").cast("decimal(10,0)")
    if discount_mode == "rate":
        return price * qty * (F.lit(1) - discount)
    return price * qty - discount


def orders_by_country(orders: DataFrame) -> DataFrame:
    """Orders per shipping country as stored (case and blanks matter, NULL is a group), largest first."""
    return (orders.groupBy("ship_country").agg(rows().alias("total_orders"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_last("ship_country")))


def orders_by_year(orders: DataFrame) -> DataFrame:
    """Orders per calendar year of the order date, oldest first, the NULL year last."""
    return (orders.groupBy(F.year("order_date").alias("year")).agg(rows().alias("total_orders"))
            .orderBy(F.asc_nulls_last("year")))


def order_totals(lines: DataFrame, discount_mode: str = "amount") -> DataFrame:
    """Total per order id found in the lines, rounded once, halves to even."""
    return (lines.groupBy("order_id")
            .agg(half_even_long(F.sum(line_amount(discount_mode))).alias("total_amount"))
            .orderBy("order_id"))


def _shipped_days():
    return F.when(F.col("shipped_date").isNotNull() & F.col("order_date").isNotNull(),
                  F.datediff("shipped_date", "order_date"))


def _mean_delay(days):
    return mean_half_up(F.sum(days), F.count(days), 2).cast("double")


def shipping_delay(orders: DataFrame) -> DataFrame:
    """Mean days from order to shipment over shipped orders, two decimals, halves away from zero."""
    return orders.agg(_mean_delay(_shipped_days()).alias("average_shipping_delay"))


def late_orders(orders: DataFrame) -> DataFrame:
    """Orders shipped strictly after their required date; an unshipped order is not late."""
    return orders.agg(
        F.count_if(F.col("shipped_date") > F.col("required_date")).alias("total_late_orders"))


def products_per_category(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Products per category name (ids sharing a name merge), name order; empty categories and unknown ids drop out."""
    per_id = (products.where(F.col("category_id").isNotNull())
              .groupBy("category_id").agg(rows().alias("n")))
    return (per_id.join(categories.select("category_id", "category_name"), "category_id")
            .groupBy("category_name").agg(F.sum("n").cast("long").alias("total_products"))
            .orderBy(F.asc_nulls_last("category_name")))


def low_stock(products: DataFrame) -> DataFrame:
    """Products whose stock is at or below the reorder level, discontinued ones included."""
    return (products.where(F.col("units_in_stock") <= F.col("reorder_level"))
            .select("product_id", "product_name", "units_in_stock", "reorder_level"))


def discontinued(products: DataFrame) -> DataFrame:
    """Products whose discontinued flag is 1."""
    return products.where(F.col("discontinued") == 1).select("product_id", "product_name")


def top_freight(orders: DataFrame, k: int = 5) -> DataFrame:
    """Countries by mean freight, rounded (halves to even) before ranking."""
    means = orders.groupBy("ship_country").agg(
        half_even_long(F.avg(F.col("freight").cast("double"))).alias("freight_charges"))
    return top_k(means, [F.desc_nulls_first("freight_charges"), F.asc_nulls_last("ship_country")], k)


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose id appears on no order; NULL customer ids on orders match nobody."""
    ordering = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (customers.join(ordering, "customer_id", "left_anti")
            .select("customer_id", "company_name", "country"))


def top_customers(customers: DataFrame, orders: DataFrame, lines: DataFrame, k: int = 10,
                  count_mode: str = "lines", discount_mode: str = "amount") -> DataFrame:
    """Company names with the most order lines (or orders), with rounded spend.

    Lines are summed per order, orders per customer and customers per company
    name; each step shrinks the data before the next join.
    """
    per_order = lines.groupBy("order_id").agg(
        rows().alias("lines"), F.sum(line_amount(discount_mode)).alias("amount"))
    per_customer = (per_order.join(orders.select("order_id", "customer_id"), "order_id")
                    .groupBy("customer_id")
                    .agg(F.sum("lines").alias("lines"), rows().alias("orders"),
                         F.sum("amount").alias("amount")))
    counted = "lines" if count_mode == "lines" else "orders"
    per_company = (per_customer.join(customers.select("customer_id", "company_name"), "customer_id")
                   .groupBy("company_name")
                   .agg(F.sum(counted).cast("long").alias("total_orders"),
                        half_even_long(F.sum("amount")).alias("total_amount_spent")))
    return top_k(per_company, [F.desc("total_orders"), F.asc_nulls_last("company_name")], k)


def repeat_orders(orders: DataFrame, days: int = 4, chunk: int = 10_000) -> DataFrame:
    """Each order paired with the same customer's next order at most ``days`` later.

    Only dates matter, so orders are first counted per (customer, date). A date
    with n orders yields n - 1 pairs of that date with itself; consecutive
    distinct dates yield one pair when close enough. The window therefore runs
    over distinct dates per customer, which stays small for a hot account,
    and the repeated same-day pairs are generated in chunks spread over tasks.
    """
    per_day = (orders.where(F.col("order_date").isNotNull())
               .groupBy("customer_id", "order_date").agg(rows().alias("n")))
    nxt = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    next_pairs = (per_day.select("customer_id", "order_date", nxt.alias("next_order_date"))
                  .where(F.datediff("next_order_date", "order_date") <= days))
    if days < 0:
        return next_pairs
    repeats = per_day.where(F.col("n") > 1).withColumn("extra", F.col("n") - 1)
    chunks = (repeats
              .withColumn("c", F.explode(F.sequence(F.lit(0), F.floor((F.col("extra") - 1) / chunk).cast("int"))))
              .withColumn("size", F.least(F.lit(chunk), F.col("extra") - F.col("c") * chunk))
              .repartition("customer_id", "order_date", "c"))
    same_day = chunks.select(
        "customer_id", "order_date", F.col("order_date").alias("next_order_date"),
        F.explode(F.sequence(F.lit(1), F.col("size").cast("int"))).alias("_i")).drop("_i")
    return next_pairs.unionByName(same_day)


def first_order_by_country(orders: DataFrame) -> DataFrame:
    """Earliest order date per shipping country as stored."""
    return orders.groupBy("ship_country").agg(F.min("order_date").alias("first_order_date"))


def top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products (by id and name) with the most units sold; ties go to the lower id."""
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    sold = (per_product.join(products.select("product_id", "product_name"), "product_id")
            .groupBy("product_id", "product_name")
            .agg(F.sum("sold").cast("long").alias("total_sold")))
    return top_k(sold, [F.desc("total_sold"), F.asc("product_id")], k)


def people_by_city(employees: DataFrame, customers: DataFrame) -> DataFrame:
    """Employees and customers per city; a side with nobody there is NULL."""
    emp = employees.groupBy("city").agg(rows().alias("n")).withColumn("side", F.lit("e"))
    cus = customers.groupBy("city").agg(rows().alias("n")).withColumn("side", F.lit("c"))
    return (emp.unionByName(cus).groupBy("city").agg(
        F.sum(F.when(F.col("side") == "e", F.col("n"))).cast("long").alias("number_of_employees"),
        F.sum(F.when(F.col("side") == "c", F.col("n"))).cast("long").alias("number_of_customers")))


def country_report(orders: DataFrame, exact_freight: bool = False) -> DataFrame:
    """One row per shipping country: volume, first order, freight, lateness, delay.

    With ``exact_freight`` the mean freight comes from an exact sum, so that it does
    not depend on the order in which rows are added up.
    """
    mean_freight = half_even_long(F.avg(F.col("freight").cast("double")))
    if exact_freight:
        mean_freight = mean_half_even(F.sum(money("freight")), F.count("freight"))
    return orders.groupBy("ship_country").agg(
        rows().alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        mean_freight.alias("freight_charges"),
        F.count_if(F.col("shipped_date") > F.col("required_date")).alias("late_orders"),
        _mean_delay(_shipped_days()).alias("average_shipping_delay"),
    )


def monthly_revenue(orders: DataFrame, lines: DataFrame, discount_mode: str = "amount") -> DataFrame:
    """Orders, order lines and exact revenue per calendar month of the order date.

    Lines are summed per order first, so a hot product collapses inside each
    task, and the join with orders that carries the month is one-to-one. Orders
    without lines count with no revenue; lines naming no order on file are left
    out. A NULL order date forms its own month, placed last.
    """
    per_order = lines.groupBy("order_id").agg(
        rows().alias("lines"), F.sum(line_amount(discount_mode)).alias("amount"))
    dated = orders.select("order_id", F.trunc("order_date", "month").alias("month"))
    return (dated.join(per_order, "order_id", "left")
            .groupBy("month")
            .agg(rows().alias("orders"),
                 F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("order_lines"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
            .orderBy(F.asc_nulls_last("month")))


def category_revenue(lines: DataFrame, products: DataFrame, categories: DataFrame,
                     discount_mode: str = "amount") -> DataFrame:
    """Order lines, units and exact revenue per product category name.

    Lines are summed per product before the product lookup, so the hot product
    is one row by the time it is joined. Lines whose product is not on file,
    has no category or names a category not on file are reported together
    under a NULL category name rather than dropped.
    """
    per_product = lines.groupBy("product_id").agg(
        rows().alias("lines"), F.sum("quantity").alias("units"),
        F.sum(line_amount(discount_mode)).alias("amount"))
    named = (per_product
             .join(products.select("product_id", "category_id"), "product_id", "left")
             .join(categories.select("category_id", "category_name"), "category_id", "left"))
    return (named.groupBy("category_name")
            .agg(F.sum("lines").cast("long").alias("order_lines"),
                 F.sum("units").cast("long").alias("units"),
                 F.sum("amount").cast("decimal(38,2)").alias("revenue"))
            .orderBy(F.asc_nulls_last("category_name")))


def employee_sales(orders: DataFrame, lines: DataFrame, employees: DataFrame,
                   discount_mode: str = "amount") -> DataFrame:
    """Orders, order lines and exact revenue per shop employee who took the orders.

    Lines are summed per order, orders per employee id (a few dozen groups,
    combined inside each task), and only then are names looked up. Orders
    without an employee, or with one not on file, form rows with NULL names
    instead of vanishing; orders without lines count with no revenue.
    """
    per_order = lines.groupBy("order_id").agg(
        rows().alias("lines"), F.sum(line_amount(discount_mode)).alias("amount"))
    per_employee = (orders.select("order_id", "employee_id")
                    .join(per_order, "order_id", "left")
                    .groupBy("employee_id")
                    .agg(rows().alias("orders"),
                         F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("order_lines"),
                         F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    names = employees.select("employee_id", "first_name", "last_name")
    return (per_employee.join(names, "employee_id", "left")
            .select("employee_id", "first_name", "last_name", "orders", "order_lines", "revenue"))


def shipper_summary(orders: DataFrame) -> DataFrame:
    """Per shipper: orders, shipped and late orders, mean freight and mean delay.

    Means have two decimals, halves away from zero, computed from exact sums
    (freight taken to the cent) and counts. Unshipped orders are neither late
    nor part of the delay.
    """
    return orders.groupBy("ship_via").agg(
        rows().alias("total_orders"),
        F.count("shipped_date").alias("shipped_orders"),
        F.count_if(F.col("shipped_date") > F.col("required_date")).alias("late_orders"),
        mean_half_up(F.sum(money("freight")), F.count("freight"), 2).cast("double").alias("average_freight"),
        _mean_delay(_shipped_days()).alias("average_shipping_delay"),
    )


def customer_recency(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                     discount_mode: str = "amount") -> DataFrame:
    """Per customer on file: first and last order date, orders and exact spend.

    Lines are summed per order and orders per customer before the customers
    are joined, so a hot account is reduced inside each task. Customers who
    never ordered keep their row with NULL dates, 0 orders and 0 spend; orders
    of customers not on file are left out.
    """
    per_order = lines.groupBy("order_id").agg(F.sum(line_amount(discount_mode)).alias("amount"))
    per_customer = (orders.select("order_id", "customer_id", "order_date")
                    .where(F.col("customer_id").isNotNull())
                    .join(per_order, "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date"),
                         rows().alias("orders"),
                         F.sum("amount").alias("spend")))
    return (customers.select("customer_id", "company_name")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "company_name", "first_order_date", "last_order_date",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend")))
