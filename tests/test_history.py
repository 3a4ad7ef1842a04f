"""Histories from snapshots and headcounts over time; all people are made up."""

import datetime as dt
import random

from bizlens.operators.history import headcount_changes, take_in
from bizlens.plans.snapshots import HISTORY_COLUMNS, update_staff_history

DAYS = [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
STAFF = "employee_id long, job_id string, department_id long, salary decimal(8,2), email string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def test_history_follows_changes_gaps_and_repeats(spark):
    first = spark.createDataFrame([(1, "A", 10, None, "a"), (2, None, 10, None, "b"), (3, "C", 10, None, "c"), (3, "C", 10, None, "c")], STAFF)
    second = spark.createDataFrame([(1, "A", 20, None, "a"), (2, None, 10, None, "other"), (4, "D", 0, None, None), (None, "E", 0, None, None)], STAFF)
    third = spark.createDataFrame([(1, "A", 20, None, "a"), (3, "C", 10, None, "c")], STAFF)
    one, two, three = DAYS
    table = "staff_history_test"
    update_staff_history(spark, first, one, table)
    after_two = [(1, one, two, "A", 10, None), (1, two, None, "A", 20, None), (2, one, None, None, 10, None), (3, one, two, "C", 10, None), (4, two, None, "D", 0, None)]
    for _ in range(2):
        assert _rows(update_staff_history(spark, second, two, table)) == after_two
    assert _rows(update_staff_history(spark, first, one, table)) == after_two
    assert _rows(update_staff_history(spark, third, three, table)) == [
        *after_two[:2], (2, one, three, None, 10, None), (3, one, two, "C", 10, None), (3, three, None, "C", 10, None), (4, two, three, "D", 0, None)]
    # A corrected snapshot of the newest date replaces the first one.
    assert _rows(update_staff_history(spark, second, three, table)) == after_two


def test_history_without_people(spark):
    empty = spark.createDataFrame([], HISTORY_COLUMNS)
    assert take_in(empty, spark.createDataFrame([], STAFF), DAYS[0], "employee_id", ["job_id", "department_id", "salary"]).count() == 0


def test_headcounts_equal_brute_force(spark):
    draw, start = random.Random(4), dt.date(2024, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    periods = []
    for _ in range(150):
        first = draw.randint(0, 40)
        periods.append((draw.randint(1, 3), draw.randint(1, 25), day(first), draw.choice([None, day(first + draw.randint(-1, 12)), day(first)])))
    periods += [(None, 1, start, None), (1, None, start, None), (1, 1, None, None)]
    df = spark.createDataFrame(periods, "team long, person long, first_day date, last_day date")
    want = []
    for team in (1, 2, 3):
        before = 0
        for n in range(60):
            now = len({p for t, p, a, b in periods if t == team and p and a and a <= day(n) and (b is None or b >= day(n))})
            if now != before:
                want.append((team, day(n), now))
            before = now
    assert _rows(headcount_changes(df, "team", "person")) == want
