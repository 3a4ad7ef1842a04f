"""Workforce report jobs over a workforce data folder.

Each job takes ``(spark, base_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same reports in plain SQL; the test suite runs
them on DuckDB and compares. Means in SQL are derived from integer cents so
that halves round away from zero exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import workforce
from bizlens.operators.hierarchy import hierarchy
from bizlens.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


# Mean of non-NULL salary from integer cents, two decimals, halves away from zero.
_MEAN_CENTS = """CASE WHEN count(s.salary) > 0 THEN CAST(
      sign(sum(s.salary)) * ((2 * abs(CAST(sum(s.salary) * 100 AS HUGEINT)) + count(s.salary))
                             // (2 * count(s.salary))) * 0.01 AS DECIMAL(12,2)) END"""


def hr_department_salary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest, lowest, total and mean salary per department name."""
    return workforce.department_salary_stats(_t(spark, base_dir, "staff"),
                                             _t(spark, base_dir, "departments"))


DEPARTMENT_SALARY_STATS_SQL = f"""
SELECT d.department_name, max(s.salary) AS highest_salary, min(s.salary) AS lowest_salary,
       CAST(sum(s.salary) AS DECIMAL(18,2)) AS total_salary, {_MEAN_CENTS} AS average_salary
FROM staff s JOIN departments d ON d.department_id = s.department_id
GROUP BY d.department_name
"""


def hr_job_salary_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Width of each job's declared pay band."""
    return workforce.job_salary_gap(_t(spark, base_dir, "jobs"))


JOB_SALARY_GAP_SQL = """
SELECT job_title, CAST(max_salary - min_salary AS DECIMAL(7,0)) AS gap_in_salaries FROM jobs
"""


def hr_large_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean salary and headcount for department names with more than ten staff."""
    return workforce.large_departments(_t(spark, base_dir, "staff"),
                                       _t(spark, base_dir, "departments"))


LARGE_DEPARTMENTS_SQL = f"""
SELECT d.department_name, {_MEAN_CENTS} AS average_salary, count(*) AS number_of_employees
FROM staff s JOIN departments d ON d.department_id = s.department_id
GROUP BY d.department_name HAVING count(*) > 10
"""


def hr_job_average_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean salary per job title, the programmer job left out."""
    return workforce.job_average_salary(_t(spark, base_dir, "jobs"), _t(spark, base_dir, "staff"))


JOB_AVERAGE_SALARY_SQL = f"""
SELECT j.job_title, {_MEAN_CENTS} AS average_salary
FROM jobs j JOIN staff s ON s.job_id = j.job_id
WHERE s.job_id <> 'IT_PROG'
GROUP BY j.job_title
"""


def hr_top_earners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten highest-paid staff with their job titles."""
    return workforce.top_earners(_t(spark, base_dir, "staff"), _t(spark, base_dir, "jobs"))


TOP_EARNERS_SQL = """
SELECT s.first_name, s.last_name, j.job_title, s.salary
FROM staff s JOIN jobs j ON j.job_id = s.job_id
ORDER BY s.salary DESC NULLS FIRST, s.employee_id ASC LIMIT 10
"""


def hr_names_by_initial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff first names starting with A, C or M."""
    return workforce.names_by_initial(_t(spark, base_dir, "staff"))


NAMES_BY_INITIAL_SQL = """
SELECT first_name FROM staff WHERE substring(first_name, 1, 1) IN ('A', 'C', 'M')
"""


def hr_names_by_letter_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff last names whose first lower-case c is at the third character or later."""
    return workforce.names_by_letter_position(_t(spark, base_dir, "staff"))


NAMES_BY_LETTER_POSITION_SQL = "SELECT last_name FROM staff WHERE position('c' IN last_name) >= 3"


def hr_longest_serving(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten earliest-hired staff."""
    return workforce.longest_serving(_t(spark, base_dir, "staff"))


LONGEST_SERVING_SQL = """
SELECT first_name, last_name, hire_date FROM staff
ORDER BY hire_date ASC NULLS LAST, employee_id ASC LIMIT 10
"""


def hr_headcount_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff per country name through department and location."""
    return workforce.headcount_by_country(
        _t(spark, base_dir, "countries"), _t(spark, base_dir, "locations"),
        _t(spark, base_dir, "departments"), _t(spark, base_dir, "staff"))


HEADCOUNT_BY_COUNTRY_SQL = """
SELECT c.country_name, count(*) AS number_of_employees
FROM countries c
JOIN locations l ON l.country_id = c.country_id
JOIN departments d ON d.location_id = l.location_id
JOIN staff s ON s.department_id = d.department_id
GROUP BY c.country_name
"""


def hr_total_compensation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commission and salary plus commission for every staff member."""
    return workforce.total_compensation(_t(spark, base_dir, "staff"))


TOTAL_COMPENSATION_SQL = """
SELECT first_name, last_name, salary,
       CAST(commission_pct * salary AS DECIMAL(11,4)) AS commission,
       CAST(salary + commission_pct * salary AS DECIMAL(12,4)) AS total_salary
FROM staff
"""


def hr_salary_outside_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff whose salary lies below or above their job's declared pay band."""
    return workforce.salary_outside_band(_t(spark, base_dir, "staff"), _t(spark, base_dir, "jobs"))


SALARY_OUTSIDE_BAND_SQL = """
SELECT s.employee_id, s.first_name, s.last_name, s.job_id, s.salary, j.min_salary, j.max_salary,
       CASE WHEN s.salary < j.min_salary THEN 'below' ELSE 'above' END AS side
FROM staff s JOIN jobs j ON j.job_id = s.job_id
WHERE s.salary < j.min_salary OR s.salary > j.max_salary
"""


def hr_manager_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct reports per manager, their mean salary and the manager's name."""
    return workforce.manager_reports(_t(spark, base_dir, "staff"))


MANAGER_REPORTS_SQL = f"""
SELECT s.manager_id, m.first_name, m.last_name, count(*) AS direct_reports,
       {_MEAN_CENTS} AS average_report_salary
FROM staff s LEFT JOIN staff m ON m.employee_id = s.manager_id
WHERE s.manager_id IS NOT NULL AND s.manager_id <> 0
GROUP BY s.manager_id, m.first_name, m.last_name
"""


def hr_hires_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff hired per calendar year, with the mean salary of those hires."""
    return workforce.hires_by_year(_t(spark, base_dir, "staff"))


HIRES_BY_YEAR_SQL = f"""
SELECT CAST(year(s.hire_date) AS INTEGER) AS hire_year, count(*) AS hires, {_MEAN_CENTS} AS average_salary
FROM staff s GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def hr_org_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level, top manager and all direct and indirect reports of every person; reporting loops are exposed."""
    people = hierarchy(_t(spark, base_dir, "staff"), "employee_id", "manager_id")
    return people.toDF("employee_id", "level", "top_manager_id", "in_loop", "total_reports")


# Lists every pair of a person and someone above them, which only suits small tables.
ORG_STRUCTURE_SQL = """
WITH RECURSIVE boss AS (
  SELECT s.employee_id AS id, m.employee_id AS up
  FROM (SELECT employee_id, min(manager_id) AS manager_id FROM staff GROUP BY employee_id) s
  LEFT JOIN (SELECT DISTINCT employee_id FROM staff) m ON m.employee_id = s.manager_id AND s.manager_id <> 0),
above AS (
  SELECT id, up FROM boss WHERE up IS NOT NULL
  UNION
  SELECT a.id, b.up FROM above a JOIN boss b ON b.id = a.up WHERE b.up IS NOT NULL),
looped AS (SELECT id FROM above WHERE id = up),
chain AS (
  SELECT b.id, count(a.up) FILTER (WHERE l.id IS NULL) AS steps, min(l.id) AS loop_id,
         min(a.up) FILTER (WHERE t.up IS NULL AND t.id IS NOT NULL) AS top_id
  FROM boss b LEFT JOIN above a ON a.id = b.id LEFT JOIN looped l ON l.id = a.up
  LEFT JOIN boss t ON t.id = a.up
  GROUP BY b.id),
reports AS (SELECT up AS id, count(*) FILTER (WHERE id <> up) AS n FROM above GROUP BY up)
SELECT c.id AS employee_id,
       CAST(CASE WHEN l.id IS NOT NULL THEN 0 WHEN c.loop_id IS NOT NULL THEN c.steps + 1 ELSE c.steps END AS INTEGER) AS level,
       coalesce(c.loop_id, c.top_id, c.id) AS top_manager_id, l.id IS NOT NULL AS in_loop, coalesce(r.n, 0) AS total_reports
FROM chain c LEFT JOIN looped l ON l.id = c.id LEFT JOIN reports r ON r.id = c.id
"""
