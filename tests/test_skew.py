"""Reports stay exact and combine before shuffling when one key holds a third of the rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from bizlens.operators import sales

LINE = "order_id long, product_id long, unit_price float, quantity short, discount float"
ORDER = "order_id long, customer_id string, employee_id long, order_date date"


@pytest.fixture(scope="module")
def hot_shop(spark):
    rng = random.Random(7)
    n_orders = 3000
    orders = []
    for oid in range(1, n_orders + 1):
        cust = "HOT" if oid % 3 == 0 else f"C{rng.randint(1, 200)}"
        orders.append((oid, cust, rng.choice([1, 2, None]), dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 700))))
    lines = []
    for oid in range(1, n_orders + 50):  # a few lines name orders that do not exist
        for _ in range(rng.randint(1, 3)):
            pid = 1 if rng.random() < 1 / 3 else rng.randint(2, 40)
            lines.append((oid, pid, rng.choice([1.5, 2.25, 18.0]), rng.randint(1, 9), rng.choice([0.0, 0.05])))
    customers = [(f"C{i}", f"Company {i % 150}") for i in range(1, 201)] + [("HOT", "Hot Account")]
    products = [(p, f"P{p}", (p % 5) + 1) for p in range(1, 41)]
    categories = [(c, f"Cat{c}") for c in range(1, 5)]
    return {
        "orders": (orders, spark.createDataFrame(orders, ORDER)),
        "lines": (lines, spark.createDataFrame(lines, LINE)),
        "customers": (customers, spark.createDataFrame(customers, "customer_id string, company_name string")),
        "products": (products, spark.createDataFrame(products, "product_id long, product_name string, category_id long")),
        "categories": (categories, spark.createDataFrame(categories, "category_id long, category_name string")),
    }


def _amount(line):
    _, _, price, qty, disc = line
    return Decimal(repr(float(price))).quantize(Decimal("0.01")) * qty - Decimal(repr(float(disc))).quantize(Decimal("0.01"))


def test_hot_keys_hold_a_third(hot_shop):
    orders, lines = hot_shop["orders"][0], hot_shop["lines"][0]
    assert sum(o[1] == "HOT" for o in orders) == len(orders) // 3
    assert 0.28 < sum(line[1] == 1 for line in lines) / len(lines) < 0.39


def test_top_customers_exact_under_skew(hot_shop):
    orders, lines, customers = (hot_shop[k][0] for k in ("orders", "lines", "customers"))
    cust_of = {o[0]: o[1] for o in orders}
    name_of = dict(customers)
    count, spend = defaultdict(int), defaultdict(Decimal)
    for line in lines:
        if line[0] in cust_of and cust_of[line[0]] in name_of:
            name = name_of[cust_of[line[0]]]
            count[name] += 1
            spend[name] += _amount(line)
    want = sorted(count, key=lambda n: (-count[n], n))[:10]
    want = [(n, count[n], int(spend[n].quantize(Decimal("1"), rounding="ROUND_HALF_EVEN"))) for n in want]
    got = sales.top_customers(hot_shop["customers"][1], hot_shop["orders"][1], hot_shop["lines"][1])
    assert [tuple(r) for r in got.collect()] == want


def test_category_and_product_reports_exact_under_skew(hot_shop):
    lines, products, categories = (hot_shop[k][0] for k in ("lines", "products", "categories"))
    cat_of = {p[0]: p[2] for p in products}
    cat_name = dict(categories)
    units = defaultdict(int)
    for line in lines:
        units[cat_name.get(cat_of.get(line[1]))] += line[3]
    got = sales.category_revenue(hot_shop["lines"][1], hot_shop["products"][1], hot_shop["categories"][1])
    assert {r.category_name: r.units for r in got.collect()} == dict(units)
    sold = defaultdict(int)
    for line in lines:
        sold[line[1]] += line[3]
    top = sales.top_products(hot_shop["lines"][1], hot_shop["products"][1])
    assert [(r.product_id, r.total_sold) for r in top.collect()] == sorted(sold.items(), key=lambda kv: (-kv[1], kv[0]))[:10]


def _ancestors_of_scan(plan: str, table_marker: str):
    """Node names on the path from each scan of ``table_marker`` up to the root."""
    rows = []
    for line in plan.splitlines():
        stripped = line.lstrip(" :+-")
        rows.append((len(line) - len(stripped), stripped))
    paths = []
    for i, (depth, text) in enumerate(rows):
        if text.startswith("FileScan") and table_marker in text:
            path, d = [], depth
            for j in range(i - 1, -1, -1):
                if rows[j][0] < d:
                    path.append(rows[j][1].split(" ")[0].split("(")[0])
                    d = rows[j][0]
            paths.append(path)
    return paths


def _large_table_plan(spark, df) -> str:
    """The physical plan with broadcasts off, as when every table is large, and paths in full."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.maxMetadataStringLength": "10000"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_plan_check_detects_a_raw_shuffle(spark, tmp_path):
    spark.range(50).selectExpr("id AS order_id", "id % 3 AS product_id").write.parquet(str(tmp_path / "lines"))
    spark.range(50).selectExpr("id AS order_id", "id % 7 AS customer_id").write.parquet(str(tmp_path / "orders"))
    lines, orders = spark.read.parquet(str(tmp_path / "lines")), spark.read.parquet(str(tmp_path / "orders"))
    naive = lines.join(orders, "order_id").groupBy("customer_id").count()
    (path,) = _ancestors_of_scan(_large_table_plan(spark, naive), str(tmp_path / "lines"))
    assert next(n for n in path if n in ("HashAggregate", "Exchange")) == "Exchange"


@pytest.mark.parametrize("report", ["top_customers", "top_products", "monthly_revenue",
                                    "category_revenue", "employee_sales", "order_totals"])
def test_line_scans_combine_before_the_first_shuffle(spark, hot_shop, report):
    frames = {k: v[1] for k, v in hot_shop.items()}
    # Written to Parquet so the plan shows file scans of the line table.
    import tempfile
    folder = tempfile.mkdtemp(prefix="skew-")
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}")
    t = {name: spark.read.parquet(f"{folder}/{name}") for name in frames}
    calls = {
        "top_customers": lambda: sales.top_customers(t["customers"], t["orders"], t["lines"]),
        "top_products": lambda: sales.top_products(t["lines"], t["products"]),
        "monthly_revenue": lambda: sales.monthly_revenue(t["orders"], t["lines"]),
        "category_revenue": lambda: sales.category_revenue(t["lines"], t["products"], t["categories"]),
        "employee_sales": lambda: sales.employee_sales(t["orders"], t["lines"], t["customers"].selectExpr(
            "1L AS employee_id", "company_name AS first_name", "company_name AS last_name")),
        "order_totals": lambda: sales.order_totals(t["lines"]),
    }
    plan = _large_table_plan(spark, calls[report]())
    paths = _ancestors_of_scan(plan, f"{folder}/lines")
    assert paths
    for path in paths:
        first = next(node for node in path if node in ("HashAggregate", "Exchange", "ShuffleExchange"))
        assert first == "HashAggregate", (report, path)
