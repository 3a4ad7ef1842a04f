"""Workforce pay and headcount reports over staff, departments, jobs and places.

Staff is the only table that grows. Every report that joins staff to a
dimension aggregates staff by the join key first, so a large department (one
eighth of all staff sits in one) is reduced inside each task, and the join is
against a handful of rows. Pay is exact decimal; means are rounded to two
decimals, halves away from zero, from the exact sum and count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.rounding import mean_half_up
from bizlens.functions.topk import top_k

def rows():
    """COUNT(*): every row, NULLs included."""
    return F.count(F.lit(1))


def _pay_by(staff: DataFrame, key: str) -> DataFrame:
    return staff.groupBy(key).agg(
        rows().alias("staff_rows"),
        F.count("salary").alias("paid_rows"),
        F.sum("salary").alias("salary_sum"),
        F.max("salary").alias("salary_max"),
        F.min("salary").alias("salary_min"),
    )


def _merge_pay(df: DataFrame, group: str) -> DataFrame:
    return df.groupBy(group).agg(
        F.sum("staff_rows").cast("long").alias("staff_rows"),
        F.sum("paid_rows").cast("long").alias("paid_rows"),
        F.sum("salary_sum").alias("salary_sum"),
        F.max("salary_max").alias("salary_max"),
        F.min("salary_min").alias("salary_min"),
    )


def _mean_salary():
    return mean_half_up(F.col("salary_sum"), F.col("paid_rows"), 2).cast("decimal(12,2)")


def department_salary_stats(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Highest, lowest, total and mean salary per department name; staff of unknown departments drop out."""
    per_dept = _pay_by(staff, "department_id").join(
        departments.select("department_id", "department_name"), "department_id")
    return _merge_pay(per_dept, "department_name").select(
        "department_name",
        F.col("salary_max").cast("decimal(8,2)").alias("highest_salary"),
        F.col("salary_min").cast("decimal(8,2)").alias("lowest_salary"),
        F.col("salary_sum").cast("decimal(18,2)").alias("total_salary"),
        _mean_salary().alias("average_salary"),
    )


def job_salary_gap(jobs: DataFrame) -> DataFrame:
    """Width of each job's declared pay band (max minus min); NULL when a bound is NULL."""
    return jobs.select(
        "job_title",
        (F.col("max_salary") - F.col("min_salary")).cast("decimal(7,0)").alias("gap_in_salaries"))


def large_departments(staff: DataFrame, departments: DataFrame, more_than: int = 10) -> DataFrame:
    """Mean salary and headcount of department names with strictly more than ``more_than`` staff."""
    per_dept = _pay_by(staff, "department_id").join(
        departments.select("department_id", "department_name"), "department_id")
    return (_merge_pay(per_dept, "department_name")
            .where(F.col("staff_rows") > more_than)
            .select("department_name", _mean_salary().alias("average_salary"),
                    F.col("staff_rows").alias("number_of_employees")))


def job_average_salary(jobs: DataFrame, staff: DataFrame, exclude: str = "IT_PROG") -> DataFrame:
    """Mean salary per job title, leaving out the job id ``exclude``."""
    kept = staff.where(F.col("job_id") != exclude)
    per_job = _pay_by(kept, "job_id").join(
        jobs.where(F.col("job_id") != exclude).select("job_id", "job_title"), "job_id")
    return _merge_pay(per_job, "job_title").select("job_title", _mean_salary().alias("average_salary"))


def top_earners(staff: DataFrame, jobs: DataFrame, k: int = 10) -> DataFrame:
    """Highest salaries first; a NULL salary ranks first, as NULL sorts above every value."""
    joined = staff.select("employee_id", "first_name", "last_name", "job_id", "salary").join(
        jobs.select("job_id", "job_title"), "job_id")
    ranked = top_k(joined, [F.desc_nulls_first("salary"), F.asc("employee_id")], k)
    return ranked.select("first_name", "last_name", "job_title", "salary")


def names_by_initial(staff: DataFrame, initials=("A", "C", "M")) -> DataFrame:
    """First names starting with one of ``initials``; case-sensitive, repeats kept."""
    return staff.where(F.substring("first_name", 1, 1).isin(list(initials))).select("first_name")


def names_by_letter_position(staff: DataFrame, letter: str = "c", min_pos: int = 3) -> DataFrame:
    """Last names whose first ``letter`` (case-sensitive) is at 1-based position ``min_pos`` or later."""
    return staff.where(F.instr("last_name", letter) >= min_pos).select("last_name")


def rewrite_phone_numbers(staff: DataFrame, old: str = "123", new: str = "888") -> DataFrame:
    """Every non-overlapping occurrence of ``old`` replaced, left to right; no patterns."""
    return staff.withColumn("phone_number", F.replace("phone_number", F.lit(old), F.lit(new)))


def longest_serving(staff: DataFrame, k: int = 10) -> DataFrame:
    """The k earliest hires; a NULL hire date ranks last, ties go to the lower employee id."""
    ranked = top_k(staff.select("employee_id", "first_name", "last_name", "hire_date"),
                   [F.asc_nulls_last("hire_date"), F.asc("employee_id")], k)
    return ranked.select("first_name", "last_name", "hire_date")


def headcount_by_country(countries: DataFrame, locations: DataFrame, departments: DataFrame,
                         staff: DataFrame) -> DataFrame:
    """Staff per country name through department, location and country; broken links drop out."""
    per_dept = staff.groupBy("department_id").agg(rows().alias("n"))
    place = (departments.select("department_id", "location_id")
             .join(locations.select("location_id", "country_id"), "location_id")
             .join(countries.select("country_id", "country_name"), "country_id"))
    return (per_dept.join(place, "department_id").groupBy("country_name")
            .agg(F.sum("n").cast("long").alias("number_of_employees")))


def total_compensation(staff: DataFrame) -> DataFrame:
    """Commission (rate x salary) and salary plus commission, exact; a NULL rate gives NULL for both."""
    commission = (F.col("commission_pct") * F.col("salary")).cast("decimal(11,4)")
    return staff.select(
        "first_name", "last_name", "salary",
        commission.alias("commission"),
        (F.col("salary") + commission).cast("decimal(12,4)").alias("total_salary"),
    )


def salary_outside_band(staff: DataFrame, jobs: DataFrame) -> DataFrame:
    """Staff paid below their job's minimum or above its maximum.

    A NULL salary or a NULL bound cannot be tested and is not reported on that
    side; staff whose job is not on file are left out. The jobs table is a
    small dimension, so the join leaves staff where it is.
    """
    bands = jobs.select("job_id", "min_salary", "max_salary")
    side = (F.when(F.col("salary") < F.col("min_salary"), F.lit("below"))
            .when(F.col("salary") > F.col("max_salary"), F.lit("above")))
    return (staff.where(F.col("salary").isNotNull())
            .select("employee_id", "first_name", "last_name", "job_id", "salary")
            .join(bands, "job_id")
            .select("employee_id", "first_name", "last_name", "job_id", "salary",
                    "min_salary", "max_salary", side.alias("side"))
            .where(F.col("side").isNotNull()))


def manager_reports(staff: DataFrame, none_values=(0,)) -> DataFrame:
    """Direct reports per manager id, with their mean salary and the manager's name.

    Staff are counted per manager id first, so one manager with a great many
    reports is reduced inside each task; the name lookup is then one row per
    manager. A manager id not on file keeps its row with NULL names; 0 (none)
    and NULL are not managers.
    """
    per_manager = (staff.where(F.col("manager_id").isNotNull()
                               & ~F.col("manager_id").isin(list(none_values)))
                   .groupBy("manager_id").agg(
                       rows().alias("direct_reports"),
                       F.count("salary").alias("paid_rows"),
                       F.sum("salary").alias("salary_sum")))
    names = staff.select(F.col("employee_id").alias("manager_id"), "first_name", "last_name")
    return (per_manager.join(names, "manager_id", "left")
            .select("manager_id", "first_name", "last_name",
                    F.col("direct_reports").cast("long").alias("direct_reports"),
                    mean_half_up(F.col("salary_sum"), F.col("paid_rows"), 2)
                    .cast("decimal(12,2)").alias("average_report_salary")))


def hires_by_year(staff: DataFrame) -> DataFrame:
    """Staff hired per calendar year of the hire date, with their exact mean salary.

    One group per year (a few dozen), combined inside each task; NULL salaries
    are left out of the mean, a NULL hire date forms its own year, placed last.
    """
    return (staff.groupBy(F.year("hire_date").alias("hire_year"))
            .agg(rows().alias("hires"), F.count("salary").alias("paid_rows"),
                 F.sum("salary").alias("salary_sum"))
            .select("hire_year", F.col("hires").cast("long").alias("hires"),
                    _mean_salary().alias("average_salary"))
            .orderBy(F.asc_nulls_last("hire_year")))
