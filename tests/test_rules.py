"""Edge cases of the reporting rules, on small rows built here."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizlens.functions.ages import age_group
from bizlens.functions.cumulative import running_totals
from bizlens.functions.regions import region_of
from bizlens.functions.rounding import half_even_long, mean_half_up, rounded_ratio
from bizlens.operators import evaluation, features, models, profiling, sales, workforce

D = dt.date
LINE = "order_id long, product_id long, unit_price float, quantity short, discount float"
ORDER = ("order_id long, customer_id string, order_date date, required_date date, "
         "shipped_date date, freight float, ship_country string")


def test_discount_subtracted_as_amount_or_rate(spark):
    lines = spark.createDataFrame([(1, 1, 10.0, 10, 0.25)], LINE)
    assert sales.order_totals(lines).first().total_amount == 100
    assert sales.order_totals(lines, discount_mode="rate").first().total_amount == 75


def test_integer_rounding_halves_to_even(spark):
    df = spark.createDataFrame([(Decimal("2.5"),), (Decimal("2.7"),), (Decimal("3.5"),), (Decimal("-2.5"),)],
                               "v decimal(10,2)")
    assert [r[0] for r in df.select(half_even_long(F.col("v"))).collect()] == [2, 3, 4, -2]


@pytest.mark.parametrize("num,den,want", [(3, 2, 2), (5, 2, 3), (-3, 2, -2), (1, 3, 0), (2, 3, 1),
                                          (10**17 + 1, 2 * 10**17, 1), (10**17 - 1, 2 * 10**17, 0)])
def test_rounded_ratio_is_exact(spark, num, den, want):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(rounded_ratio(F.col("n"), F.col("d"))).first()[0] == want


def test_mean_half_up_two_decimals(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("12.35"), 10), (Decimal("1"), 0)],
                               "s decimal(10,2), c long")
    got = [r[0] for r in df.select(mean_half_up(F.col("s"), F.col("c"), 2)).collect()]
    assert got == [Decimal("0.03"), Decimal("1.24"), None]


def test_rounding_helpers_match_decimal_arithmetic_on_random_values(spark):
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP
    rng = random.Random(11)
    cases = []
    for _ in range(3000):
        total = Decimal(rng.randint(-10**9, 10**9)) / 100
        count = rng.choice([1, 2, 3, 4, 7, 8, 40, rng.randint(1, 10**6)])
        cases.append((total, count))
    cases += [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("0.00"), 5), (Decimal("2.50"), 1)]
    df = spark.createDataFrame(cases, "s decimal(12,2), c long")
    got = df.select("s", "c", mean_half_up(F.col("s"), F.col("c"), 2).alias("mean"),
                    half_even_long(F.col("s")).alias("even")).collect()
    for r in got:
        exact = r.s / Decimal(r.c)
        assert r.mean == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (r.s, r.c)
        assert r.even == int(r.s.quantize(Decimal("1"), rounding=ROUND_HALF_EVEN)), r.s


def test_shipping_delay_skips_unshipped_and_late_needs_a_date(spark):
    orders = spark.createDataFrame([
        (1, "A", D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 2), 1.0, "X"),
        (2, "A", D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3), 1.0, "X"),
        (3, "A", D(2024, 1, 1), D(2024, 1, 2), None, 1.0, "X"),
    ], ORDER)
    assert sales.shipping_delay(orders).first()[0] == 1.5
    assert sales.late_orders(orders).first()[0] == 1


def test_top_customers_counts_lines_or_orders_and_merges_names(spark):
    customers = spark.createDataFrame([("C1", "Same Co", "X"), ("C2", "Same Co", "X"), ("C3", "Other", "X")],
                                      "customer_id string, company_name string, country string")
    orders = spark.createDataFrame([(1, "C1", None, None, None, 1.0, "X"), (2, "C2", None, None, None, 1.0, "X"),
                                    (3, None, None, None, None, 1.0, "X")], ORDER)
    lines = spark.createDataFrame([(1, 1, 1.0, 1, 0.0), (1, 2, 1.0, 1, 0.0), (1, 3, 1.0, 1, 0.0),
                                   (2, 1, 2.5, 1, 0.0), (3, 1, 9.0, 1, 0.0)], LINE)
    rows = sales.top_customers(customers, orders, lines).collect()
    assert [(r.company_name, r.total_orders, r.total_amount_spent) for r in rows] == [("Same Co", 4, 6)]
    rows = sales.top_customers(customers, orders, lines, count_mode="orders").collect()
    assert rows[0].total_orders == 2


def test_customer_without_orders_despite_null_customer_orders(spark):
    customers = spark.createDataFrame([("C1", "A", "X"), ("C2", "B", "Y")],
                                      "customer_id string, company_name string, country string")
    orders = spark.createDataFrame([(1, "C1", None, None, None, 1.0, "X"), (2, None, None, None, None, 1.0, "X"),
                                    (3, "ZZ", None, None, None, 1.0, "X")], ORDER)
    assert [r.customer_id for r in sales.customers_without_orders(customers, orders).collect()] == ["C2"]


def _brute_repeat_pairs(rows, days):
    by_customer = {}
    for cust, day in rows:
        if day is not None:
            by_customer.setdefault(cust, []).append(day)
    out = []
    for cust, dates in by_customer.items():
        dates.sort()
        for a, b in zip(dates, dates[1:]):
            if (b - a).days <= days:
                out.append((cust, a, b))
    return sorted(out, key=str)


def test_repeat_orders_pairs_adjacent_dates(spark):
    rows = [("A", D(2024, 1, 1)), ("A", D(2024, 1, 1)), ("A", D(2024, 1, 5)), ("A", D(2024, 1, 10))]
    orders = spark.createDataFrame([(i, c, d, None, None, 1.0, "X") for i, (c, d) in enumerate(rows)], ORDER)
    got = sorted((r.customer_id, r.order_date, r.next_order_date) for r in sales.repeat_orders(orders).collect())
    assert got == [("A", D(2024, 1, 1), D(2024, 1, 1)), ("A", D(2024, 1, 1), D(2024, 1, 5))]


def test_repeat_orders_matches_brute_force_with_hot_customer(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["A", "B", None]) if rnd.random() < 0.5 else "HOT",
             None if rnd.random() < 0.02 else D(2024, 1, 1) + dt.timedelta(days=rnd.randrange(40)))
            for _ in range(3000)]
    orders = spark.createDataFrame([(i, c, d, None, None, 1.0, "X") for i, (c, d) in enumerate(rows)], ORDER)
    got = sorted(((r.customer_id, r.order_date, r.next_order_date)
                  for r in sales.repeat_orders(orders, chunk=7).collect()), key=str)
    assert got == _brute_repeat_pairs(rows, 4)


def test_top_freight_ranks_rounded_means_with_tie_break(spark):
    orders = spark.createDataFrame([(1, "A", None, None, None, 2.5, "B"), (2, "A", None, None, None, 3.4, "A"),
                                    (3, "A", None, None, None, 3.5, "C"), (4, "A", None, None, None, None, "N")], ORDER)
    got = [(r.ship_country, r.freight_charges) for r in sales.top_freight(orders, k=3).collect()]
    assert got == [("N", None), ("C", 4), ("A", 3)]


def test_people_by_city_missing_side_is_null(spark):
    emp = spark.createDataFrame([("X",), (None,)], "city string")
    cus = spark.createDataFrame([("X",), ("Y",), ("Y",)], "city string")
    got = {r.city: (r.number_of_employees, r.number_of_customers) for r in sales.people_by_city(emp, cus).collect()}
    assert got == {"X": (1, 1), "Y": (None, 2), None: (1, None)}


STAFF = ("employee_id long, first_name string, last_name string, phone_number string, hire_date date, "
         "job_id string, salary decimal(8,2), commission_pct decimal(2,2), department_id long")


def _staff(spark, rows):
    return spark.createDataFrame(rows, STAFF)


def test_top_earners_null_salary_first_and_lower_id_wins_ties(spark):
    staff = _staff(spark, [(3, "a", "x", None, None, "J", Decimal("100"), None, 1),
                           (2, "b", "y", None, None, "J", Decimal("100"), None, 1),
                           (1, "c", "z", None, None, "J", None, None, 1),
                           (4, "d", "w", None, None, "UNKNOWN", Decimal("999"), None, 1)])
    jobs = spark.createDataFrame([("J", "Job")], "job_id string, job_title string")
    got = [r.first_name for r in workforce.top_earners(staff, jobs, k=2).collect()]
    assert got == ["c", "b"]


def test_name_filters_and_phone_rewrite(spark):
    staff = _staff(spark, [(1, "Ada", "Lucas", "555.123.1230", None, "J", None, None, 1),
                           (2, "ada", "McCormack", "1231234", None, "J", None, None, 1),
                           (3, " Cleo", "Carter", None, None, "J", None, None, 1),
                           (4, None, "Bracco", "123123", None, "J", None, None, 1)])
    assert [r.first_name for r in workforce.names_by_initial(staff).collect()] == ["Ada"]
    assert sorted(r.last_name for r in workforce.names_by_letter_position(staff).collect()) == ["Bracco", "Lucas"]
    once = workforce.rewrite_phone_numbers(staff)
    assert [r.phone_number for r in once.orderBy("employee_id").collect()] == \
        ["555.888.8880", "8888884", None, "888888"]
    twice = workforce.rewrite_phone_numbers(once)
    assert once.orderBy("employee_id").collect() == twice.orderBy("employee_id").collect()


def test_large_departments_strictly_more_than_ten(spark):
    rows = [(i, "n", "l", None, None, "J", Decimal("10.005") if i == 0 else Decimal("10"), None, 10 if i < 10 else 20)
            for i in range(21)]
    staff = _staff(spark, rows)
    depts = spark.createDataFrame([(10, "Ten"), (20, "Eleven")], "department_id long, department_name string")
    got = [(r.department_name, r.number_of_employees) for r in workforce.large_departments(staff, depts).collect()]
    assert got == [("Eleven", 11)]


def test_total_compensation_null_rate_gives_nulls(spark):
    staff = _staff(spark, [(1, "a", "b", None, None, "J", Decimal("1000.00"), Decimal("0.15"), 1),
                           (2, "c", "d", None, None, "J", Decimal("1000.00"), None, 1)])
    got = [(r.commission, r.total_salary) for r in workforce.total_compensation(staff).orderBy("first_name").collect()]
    assert got == [(Decimal("150.0000"), Decimal("1150.0000")), (None, None)]


def test_department_stats_merge_shared_names_and_drop_unknown(spark):
    staff = _staff(spark, [(1, "a", "b", None, None, "J", Decimal("1.00"), None, 10),
                           (2, "a", "b", None, None, "J", Decimal("2.00"), None, 20),
                           (3, "a", "b", None, None, "J", Decimal("4.00"), None, 0)])
    depts = spark.createDataFrame([(10, "Sales"), (20, "Sales")], "department_id long, department_name string")
    r = workforce.department_salary_stats(staff, depts).first()
    assert (r.department_name, r.highest_salary, r.lowest_salary, r.total_salary, r.average_salary) == \
        ("Sales", Decimal("2.00"), Decimal("1.00"), Decimal("3.00"), Decimal("1.50"))


def test_age_bands_are_right_closed(spark):
    df = spark.createDataFrame([(a,) for a in (10, 11, 18, 19, 35, 60, 100, 101, None)], "age int")
    got = [r[0] for r in df.select(age_group(F.col("age"))).collect()]
    assert got == [None, "14-18", "14-18", "18-35", "18-35", "35-60", "60+", None, None]


def test_age_ignores_birthday(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 1, 0, 0, 1), D(2000, 12, 31))],
                               "trans_date_trans_time timestamp_ntz, dob date")
    assert features.with_age(df).first().age == 19


def test_regions_exact_match_only(spark):
    df = spark.createDataFrame([("AZ",), ("NV",), ("DC",), ("ny",), ("NY ",), (None,), ("CA",)], "state string")
    got = [r[0] for r in df.select(region_of(F.col("state"))).collect()]
    assert got == [None, None, "South", None, None, None, "Far West"]


def test_one_hot_levels_learned_on_train_only(spark):
    schema = "trans_date_trans_time timestamp_ntz, category string, gender string, state string, dob date, amt double, row_id long, is_fraud int"
    t0, t1 = dt.datetime(2025, 6, 1), dt.datetime(2026, 6, 1)
    rows = [(t0, "a", "F", "CA", D(1990, 1, 1), 1.0, 1, 0), (t0, "b", "M", "NY", D(1990, 1, 1), 2.0, 2, 1),
            (t0, "c", "F", "TX", D(1950, 1, 1), 3.0, 3, 0),
            (t1, "b", "F", "CA", D(1990, 1, 1), 4.0, 4, 0), (t1, "d", "F", "CA", D(1990, 1, 1), 5.0, 5, 0),
            (t1, None, "F", "CA", D(1990, 1, 1), 6.0, 6, 1)]
    df = spark.createDataFrame(rows, schema)
    levels = features.fit_levels(features.train_rows(df))
    names = levels.names()
    assert names[:3] == ["amt", "category_b", "category_c"]
    assert "region_Northeast" in names and "age_group_60+" in names
    m = {r.row_id: r for r in features.matrix(df, levels).collect()}
    assert m[4].split == "test" and m[4].features[1:3] == [1.0, 0.0]
    assert m[5].features[1:3] == [0.0, 0.0] and m[6].features[1:3] == [0.0, 0.0]


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "label int")
    got = {r.label: (r.class_rows, r.weight) for r in models.class_weights(df).collect()}
    assert got == {0: (8, 0.625), 1: (2, 2.5)}


def _scored(spark, tp, fn, fp, tn):
    rows = [(1, 1)] * tp + [(1, 0)] * fn + [(0, 1)] * fp + [(0, 0)] * tn
    return spark.createDataFrame(rows, "label int, prediction int")


def test_roc_auc_accuracy_on_known_counts(spark):
    scored = _scored(spark, 3, 1, 2, 4)
    pts = sorted((r.fpr, r.tpr) for r in evaluation.roc_curve(scored).collect())
    assert pts == [(0.0, 0.0), (pytest.approx(1 / 3), 0.75), (1.0, 1.0)]
    assert evaluation.auc(scored).first().auc == pytest.approx(17 / 24)
    assert evaluation.accuracy(scored).first().accuracy == pytest.approx(0.7)
    cells = {(r.actual, r.predicted): r.counts for r in evaluation.confusion_matrix(scored).collect()}
    assert cells == {(1, 1): 3, (1, 0): 1, (0, 1): 2, (0, 0): 4}
    assert tuple(evaluation.frauds_caught(scored).first()) == (4, 3)


def test_evaluation_with_nothing_caught_or_no_class(spark):
    none_caught = _scored(spark, 0, 2, 0, 5)
    assert tuple(evaluation.frauds_caught(none_caught).first()) == (2, 0)
    no_fraud = _scored(spark, 0, 0, 1, 5)
    assert evaluation.auc(no_fraud).first().auc is None
    cells = {(r.actual, r.predicted): r.counts for r in evaluation.confusion_matrix(no_fraud).collect()}
    assert cells[(1, 1)] == 0 and sum(cells.values()) == 6


def test_auc_of_continuous_scores_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(int(rnd.random() < 0.3), round(rnd.random(), 2)) for _ in range(400)]
    scored = spark.createDataFrame(rows, "label int, score double")
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    # Mann-Whitney form of the area: P(pos > neg) + 0.5 P(pos == neg)
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert evaluation.auc(scored, score="score").first().auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randrange(10)) for i in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.cum_v for r in running_totals(df, [F.desc("k")], ["v"], partitions=7).collect()}
    total = 0
    for k, v in sorted(rows, reverse=True):
        total += v
        assert got[k] == total


def test_correlation_constant_and_missing_values(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, None), (3.0, 5.0, 6.0), (float("nan"), 5.0, 8.0)],
                               "x double, c double, y double")
    got = {(r.column_x, r.column_y): r.correlation for r in profiling.correlation(df).collect()}
    assert got[("x", "c")] is None and got[("c", "c")] is None
    assert got[("x", "x")] == 1.0
    assert got[("x", "y")] == pytest.approx(1.0) and got[("y", "x")] == got[("x", "y")]


def test_missing_counts_treat_nan_as_missing_but_not_empty_text(spark):
    df = spark.createDataFrame([(float("nan"), ""), (None, None), (1.0, "a")], "x double, s string")
    got = {r.column_name: r.null_count for r in profiling.missing_counts(df).collect()}
    assert got == {"x": 2, "s": 1}


def test_results_do_not_depend_on_partition_count(spark):
    rnd = random.Random(11)
    lines = spark.createDataFrame([(rnd.randrange(50), rnd.randrange(5), float(rnd.randrange(1, 100)),
                                    rnd.randrange(1, 9), 0.05) for _ in range(2000)], LINE)
    results = []
    for parts in (1, 13):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        results.append(sorted(sales.order_totals(lines.repartition(parts)).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_monthly_revenue_counts_orders_without_lines_and_skips_unknown_orders(spark):
    orders = spark.createDataFrame([
        (1, "C", D(2024, 1, 5), None, None, 1.0, "X"),
        (2, "C", D(2024, 1, 31), None, None, 1.0, "X"),
        (3, "C", D(2024, 2, 1), None, None, 1.0, "X"),
        (4, "C", None, None, None, 1.0, "X"),
    ], ORDER)
    lines = spark.createDataFrame([
        (1, 10, 10.0, 2, 0.5), (1, 11, 1.25, 4, 0.0), (3, 10, 10.0, 1, 0.0),
        (4, 10, 3.0, 1, 0.0), (99, 10, 1000.0, 1, 0.0),
    ], LINE)
    got = [tuple(r) for r in sales.monthly_revenue(orders, lines).collect()]
    assert got == [(D(2024, 1, 1), 2, 2, Decimal("24.50")),
                   (D(2024, 2, 1), 1, 1, Decimal("10.00")),
                   (None, 1, 1, Decimal("3.00"))]


def test_category_revenue_reports_unknown_categories_together(spark):
    lines = spark.createDataFrame([
        (1, 1, 2.0, 3, 0.0), (2, 1, 2.0, 1, 0.0), (1, 2, 5.0, 1, 0.0),
        (1, 3, 1.0, 1, 0.0), (1, 4, 1.0, 1, 0.0), (1, 99, 1.0, 1, 0.0),
    ], LINE)
    products = spark.createDataFrame(
        [(1, 1), (2, 2), (3, None), (4, 77)], "product_id long, category_id long")
    categories = spark.createDataFrame(
        [(1, "Tea"), (2, "Tea"), (3, "Empty")], "category_id long, category_name string")
    got = {r.category_name: (r.order_lines, r.units, r.revenue)
           for r in sales.category_revenue(lines, products, categories).collect()}
    assert got == {"Tea": (3, 5, Decimal("13.00")), None: (3, 3, Decimal("3.00"))}


def test_salary_outside_band_sides_and_untestable_rows(spark):
    staff = _staff(spark, [
        (1, "a", "x", None, None, "LOW", Decimal("99"), None, 1),
        (2, "b", "y", None, None, "LOW", Decimal("100"), None, 1),
        (3, "c", "z", None, None, "LOW", Decimal("200.01"), None, 1),
        (4, "d", "w", None, None, "LOW", None, None, 1),
        (5, "e", "v", None, None, "NOMIN", Decimal("1"), None, 1),
        (6, "f", "u", None, None, "NOMAX", Decimal("999999.99"), None, 1),
        (7, "g", "t", None, None, "XX_TEMP", Decimal("1"), None, 1),
    ])
    jobs = spark.createDataFrame(
        [("LOW", "Low", Decimal("100"), Decimal("200")), ("NOMIN", "No min", None, Decimal("50")),
         ("NOMAX", "No max", Decimal("10"), None)],
        "job_id string, job_title string, min_salary decimal(6,0), max_salary decimal(6,0)")
    got = {r.employee_id: r.side for r in workforce.salary_outside_band(staff, jobs).collect()}
    assert got == {1: "below", 3: "above"}


def test_fraud_rate_by_hour_shows_every_hour(spark):
    rows = [(dt.datetime(2025, 3, 1, 2, 59), 1), (dt.datetime(2025, 3, 2, 2, 0), 0),
            (dt.datetime(2025, 3, 2, 2, 0), 0), (dt.datetime(2025, 3, 2, 23, 30), 1), (None, 1)]
    df = spark.createDataFrame(rows, "trans_date_trans_time timestamp_ntz, is_fraud int")
    got = [tuple(r) for r in profiling.fraud_rate_by_hour(df).collect()]
    assert len(got) == 24 and [r[0] for r in got] == list(range(24))
    assert got[2] == (2, 3, 1, pytest.approx(100 / 3))
    assert got[23] == (23, 1, 1, 100.0)
    assert got[0] == (0, 0, 0, None)


def test_employee_sales_keeps_unknown_and_missing_employees(spark):
    orders = spark.createDataFrame(
        [(1, 1), (2, 1), (3, None), (4, 77)], "order_id long, employee_id long")
    lines = spark.createDataFrame([(1, 1, 2.0, 1, 0.0), (3, 1, 5.0, 2, 0.5), (9, 1, 100.0, 1, 0.0)], LINE)
    employees = spark.createDataFrame(
        [(1, "F", "L"), (2, "G", "M")], "employee_id long, first_name string, last_name string")
    got = {r.employee_id: tuple(r)[1:] for r in sales.employee_sales(orders, lines, employees).collect()}
    assert got == {1: ("F", "L", 2, 1, Decimal("2.00")),
                   None: (None, None, 1, 1, Decimal("9.50")),
                   77: (None, None, 1, 0, Decimal("0.00"))}


def test_shipper_summary_means_from_cents(spark):
    rows = [(1, "C", D(2024, 1, 1), D(2024, 1, 5), D(2024, 1, 3), 1.25, "X"),
            (2, "C", D(2024, 1, 1), D(2024, 1, 5), D(2024, 1, 9), 2.0, "X"),
            (3, "C", D(2024, 1, 1), D(2024, 1, 5), None, None, "X")]
    orders = spark.createDataFrame(rows, ORDER).withColumn("ship_via", F.lit(1).cast("long"))
    (r,) = sales.shipper_summary(orders).collect()
    # freight (1.25 + 2.00) / 2 = 1.625 -> 1.63 (half away from zero); delay (2 + 8) / 2 = 5.0
    assert tuple(r) == (1, 3, 2, 1, 1.63, 5.0)


def test_manager_reports_skip_none_and_keep_unknown_managers(spark):
    staff = _staff(spark, [
        (1, "Boss", "One", None, None, "J", Decimal("300"), None, 1),
        (2, "a", "x", None, None, "J", Decimal("100"), None, 1),
        (3, "b", "y", None, None, "J", Decimal("100.01"), None, 1),
        (4, "c", "z", None, None, "J", None, None, 1),
        (5, "d", "w", None, None, "J", Decimal("50"), None, 1),
    ]).withColumn("manager_id", F.when(F.col("employee_id").isin(2, 3, 4), 1)
                  .when(F.col("employee_id") == 5, 99).otherwise(0).cast("long"))
    got = {r.manager_id: tuple(r)[1:] for r in workforce.manager_reports(staff).collect()}
    assert got == {1: ("Boss", "One", 3, Decimal("100.01")), 99: (None, None, 1, Decimal("50.00"))}


def test_amount_by_label_ignores_nan_and_null_labels(spark):
    df = spark.createDataFrame([(1.0, 0), (3.0, 0), (float("nan"), 0), (10.0, 1), (5.0, None)],
                               "amt double, is_fraud int")
    got = [tuple(r) for r in profiling.amount_by_label(df).collect()]
    assert got[0][:6] == (0, 3, 4.0, 2.0, 1.0, 3.0) and got[0][6] == pytest.approx(2 ** 0.5)
    assert got[1] == (1, 1, 10.0, 10.0, 10.0, 10.0, None)


def test_summary_counts_distinct_values_exactly(spark):
    df = spark.createDataFrame(
        [(1, 0.0, "a", None), (2, -0.0, "a", None), (3, float("nan"), None, None), (3, None, "b", None),
         (4, 1.5, "", None)],
        "k long, x double, s string, e int")
    got = {r.column_name: (r.position, r.is_numeric, r.null_count, r.distinct_count)
           for r in profiling.summary(df).collect()}
    assert got == {"k": (1, True, 0, 4), "x": (2, True, 2, 2), "s": (3, False, 1, 3), "e": (4, True, 5, 0)}


def test_model_summary_matches_brute_force_with_nulls(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(2000):
        label = rng.choice([0, 0, 0, 1, None])
        s = round(rng.random(), 2) if rng.random() > 0.05 else None
        pred = (None if s is None else int(s > 0.6)) if rng.random() > 0.02 else None
        rows.append((label, pred, s))
    df = spark.createDataFrame(rows, "label int, prediction int, s double")
    (got,) = evaluation.model_summary(df, "m", score="s").collect()
    both = [(l, p) for l, p, _ in rows if l is not None and p is not None]
    assert got.accuracy == pytest.approx(sum(l == p for l, p in both) / len(both))
    assert got.false_positives == sum(1 for l, p, _ in rows if l == 0 and p == 1)
    assert got.false_negatives == sum(1 for l, p, _ in rows if l == 1 and p == 0)
    scored = [(l, s) for l, _, s in rows if s is not None and l in (0, 1)]
    pos = [s for l, s in scored if l == 1]
    neg = [s for l, s in scored if l == 0]
    # AUC as the probability that a positive outscores a negative, ties counting half.
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert got.auc == pytest.approx(want, rel=1e-9)


def test_one_pass_comparison_equals_per_model_comparison(spark):
    rng = random.Random(9)
    rows = [(rng.choice([0, 1, 1, None]), rng.choice([0, 1, None]), rng.choice([0, 1]), rng.choice([0, 1]))
            for _ in range(1500)]
    df = spark.createDataFrame(rows, "label int, a int, b int, c int")
    one_pass = {r.model: tuple(r)[1:] for r in
                evaluation.compare_predictions(df, {"a": "a", "b": "b", "c": "c"}).collect()}
    separate = {r.model: tuple(r)[1:] for r in evaluation.compare_models(
        {m: df.select("label", F.col(m).alias("prediction")) for m in "abc"}).collect()}
    assert one_pass.keys() == separate.keys()
    for m in one_pass:
        assert one_pass[m][1:3] == separate[m][1:3]
        assert one_pass[m][0] == pytest.approx(separate[m][0])
        assert one_pass[m][3] == pytest.approx(separate[m][3])


def test_confusion_cells_sum_to_the_scored_rows(spark):
    rng = random.Random(3)
    rows = [(rng.choice([0, 1]), rng.choice([0, 1])) for _ in range(777)] + [(None, 1), (1, None)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    cells = evaluation.confusion_matrix(df).collect()
    assert len(cells) == 4
    assert sum(r.counts for r in cells) == 777


def test_repeat_orders_property_against_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    day = st.one_of(st.none(), st.integers(0, 12).map(lambda k: D(2024, 2, 25) + dt.timedelta(days=k)))
    order = st.tuples(st.sampled_from(["A", "B", None]), day)

    @settings(max_examples=15, deadline=None, derandomize=True)
    @given(st.lists(order, max_size=40), st.integers(0, 5), st.integers(1, 4))
    def check(rows, days, chunk):
        orders = spark.createDataFrame([(i, c, d, None, None, 1.0, "X") for i, (c, d) in enumerate(rows)], ORDER)
        got = sorted(((r.customer_id, r.order_date, r.next_order_date)
                      for r in sales.repeat_orders(orders, days=days, chunk=chunk).collect()), key=str)
        assert got == _brute_repeat_pairs(rows, days)

    check()


def test_customer_recency_keeps_customers_without_orders(spark):
    customers = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "customer_id string, company_name string")
    orders = spark.createDataFrame([
        (1, "A", D(2024, 3, 1), None, None, 1.0, "X"), (2, "A", D(2024, 1, 9), None, None, 1.0, "X"),
        (3, "Z", D(2024, 2, 2), None, None, 1.0, "X"), (4, None, D(2024, 2, 2), None, None, 1.0, "X"),
    ], ORDER)
    lines = spark.createDataFrame([(1, 1, 2.5, 2, 0.0), (3, 1, 9.0, 1, 0.0)], LINE)
    got = {r.customer_id: tuple(r)[1:] for r in sales.customer_recency(customers, orders, lines).collect()}
    assert got == {"A": ("Alpha", D(2024, 1, 9), D(2024, 3, 1), 2, Decimal("5.00")),
                   "B": ("Beta", None, None, 0, Decimal("0.00"))}


def test_fraud_rate_by_amount_band_edges_and_empty_bands(spark):
    df = spark.createDataFrame([(0.0, 0), (9.99, 1), (10.0, 0), (1000.0, 1), (5e6, 1), (-1.0, 1),
                                (float("nan"), 1), (None, 1)], "amt double, is_fraud int")
    got = [tuple(r) for r in profiling.fraud_rate_by_amount_band(df).collect()]
    assert [r[0] for r in got] == profiling.band_labels()
    assert got[0] == ("0-10", 2, 1, 50.0)
    assert got[1] == ("10-50", 1, 0, 0.0)
    assert got[2] == ("50-100", 0, 0, None)
    assert got[-1] == ("1000+", 2, 2, 100.0)


def test_hires_by_year_mean_skips_null_salaries(spark):
    staff = _staff(spark, [
        (1, "a", "x", None, D(2020, 1, 5), "J", Decimal("100.00"), None, 1),
        (2, "b", "y", None, D(2020, 12, 31), "J", Decimal("100.01"), None, 1),
        (3, "c", "z", None, D(2020, 6, 1), "J", None, None, 1),
        (4, "d", "w", None, D(2021, 3, 3), "J", None, None, 1),
        (5, "e", "v", None, None, "J", Decimal("50"), None, 1),
    ])
    got = [tuple(r) for r in workforce.hires_by_year(staff).collect()]
    assert got == [(2020, 3, Decimal("100.01")), (2021, 1, None), (None, 1, Decimal("50.00"))]


def test_correlation_does_not_depend_on_row_order(spark):
    from bizlens.operators import profiling

    blank = spark.range(11_000).selectExpr("CAST(NULL AS BIGINT) AS card", "CAST(id AS DOUBLE) AS amt")
    cards = spark.range(500).selectExpr("4000000000000000 + id * id AS card", "CAST(id % 7 AS DOUBLE) AS amt")
    first, last = (
        {(r.column_x, r.column_y): r.correlation for r in profiling.correlation(df.coalesce(1)).collect()}
        for df in (blank.union(cards), cards.union(blank))
    )
    assert first == pytest.approx(last, abs=1e-12)
