"""Employee and department queries: statistics, rosters, listings, changes
published as new versions, mean filling, loan rules and name cleaning.

Joins with the departments are left to the planner, which broadcasts a side
only when it knows that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import title_letter_runs
from ledgerline.operators.changes import delete_where, update_where

EMPLOYEE_COLUMNS = ["employee_id", "first_name", "last_name", "gender", "age", "department_id", "city",
                    "salary"]


def department_stats(employees: DataFrame, departments: DataFrame, min_headcount: int = 0) -> DataFrame:
    per = (employees.where(F.col("department_id").isNotNull())
           .groupBy("department_id")
           .agg(F.count(F.lit(1)).cast("long").alias("headcount"), F.avg("salary").alias("avg_salary"),
                F.max("salary").cast("long").alias("max_salary")))
    d = departments.select("department_id", "department_name")
    return (per.join(d, "department_id").where(F.col("headcount") > min_headcount)
            .select(F.col("department_id").cast("int"), "department_name", "headcount", "avg_salary",
                    "max_salary"))


def department_roster(employees: DataFrame, departments: DataFrame, department_name: str | None = None,
                      location: str | None = None) -> DataFrame:
    d = departments.select("department_id", "department_name", "location")
    if department_name is not None:
        d = d.where(F.col("department_name") == F.lit(department_name))
    if location is not None:
        d = d.where(F.col("location") == F.lit(location))
    return employees.join(d, "department_id").select(*EMPLOYEE_COLUMNS, "department_name", "location")


def department_staff_listing(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments with their staff; a department without staff appears once
    with empty employee fields.

    Staffed and unstaffed departments are found apart, so a large department's
    staff need not meet in one task as in an outer join."""
    e = employees.where(F.col("department_id").isNotNull()).select(
        "department_id", "employee_id", "first_name", "last_name", "salary")
    columns = ["department_id", "department_name", "location", "employee_id", "first_name", "last_name", "salary"]
    staffed = departments.join(e, "department_id").select(columns)
    unstaffed = departments.join(e.select("department_id").distinct(), "department_id", "left_anti")
    return (staffed.unionByName(unstaffed, allowMissingColumns=True).select(columns)
            .withColumn("department_id", F.col("department_id").cast("int")))


def salary_raise(employees: DataFrame, department_id: int = 3, pct: float = 5) -> DataFrame:
    """Salary x (1 + pct/100), half up to a whole number, for one department."""
    raised = F.round(F.col("salary").cast("decimal(38,6)") * F.lit(1 + pct / 100).cast("decimal(38,6)"), 0)
    return update_where(employees, F.col("department_id") == F.lit(department_id),
                        {"salary": raised.cast("long")}).select(*EMPLOYEE_COLUMNS)


def delete_low_paid(employees: DataFrame, below: float = 48000) -> DataFrame:
    """Remove rows with salary strictly below ``below``; NULL salaries stay."""
    return delete_where(employees, F.col("salary") < F.lit(below)).select(*EMPLOYEE_COLUMNS)


def fill_mean_salary(employees: DataFrame) -> DataFrame:
    """NULL salaries replaced by the mean of all non-NULL salaries (a one-row
    aggregate joined by broadcast)."""
    m = employees.agg(F.avg("salary").alias("_m"))
    return employees.crossJoin(F.broadcast(m)).select(
        "employee_id", F.coalesce(F.col("salary").cast("double"), F.col("_m")).alias("salary_filled"),
        F.col("salary").isNull().alias("was_filled"))


UNDERAGE = "Not eligible: underage"
NO_INCOME = "Not eligible: No income"
ELIGIBLE = "Eligible for loan"


def eligibility_rules(employees: DataFrame, min_age: int = 21) -> DataFrame:
    has_income = F.col("salary").isNotNull() & (F.col("salary") > 0)
    verdict = (F.when(F.col("age").isNull(), F.lit(None).cast("string"))
               .when(F.col("age") < min_age, F.lit(UNDERAGE))
               .when(~has_income, F.lit(NO_INCOME))
               .otherwise(F.lit(ELIGIBLE)))
    return employees.select("employee_id", F.col("age").cast("int"), has_income.alias("has_income"),
                            verdict.alias("verdict"))


def person_name_title(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", title_letter_runs("first_name").alias("first_name_clean"),
                            title_letter_runs("last_name").alias("last_name_clean"))


# DuckDB statements of the same queries, used to check the Spark results.
DEPARTMENT_STATS_SQL = """
SELECT e.department_id, d.department_name, CAST(count(*) AS BIGINT) AS headcount, avg(e.salary) AS avg_salary,
       CAST(max(e.salary) AS BIGINT) AS max_salary
FROM employees e JOIN departments d USING (department_id) GROUP BY e.department_id, d.department_name
"""

DEPARTMENT_ROSTER_SQL = """
SELECT e.*, d.department_name, d.location FROM employees e JOIN departments d USING (department_id)
"""

DEPARTMENT_STAFF_LISTING_SQL = """
SELECT d.department_id, d.department_name, d.location, e.employee_id, e.first_name, e.last_name, e.salary
FROM employees e RIGHT JOIN departments d ON e.department_id = d.department_id
"""

SALARY_RAISE_UPDATE_SQL = """
SELECT employee_id, first_name, last_name, gender, age, department_id, city,
       CASE WHEN department_id = 3 THEN CAST(round(CAST(salary AS DECIMAL(38, 6)) * 1.05, 0) AS BIGINT)
            ELSE salary END AS salary
FROM employees
"""

EMPLOYEE_DELETE_SQL = "SELECT * FROM employees WHERE NOT coalesce(salary < 48000, false)"

FILL_MEAN_SALARY_SQL = """
SELECT employee_id, coalesce(CAST(salary AS DOUBLE), (SELECT avg(salary) FROM employees)) AS salary_filled,
       salary IS NULL AS was_filled
FROM employees
"""

ELIGIBILITY_RULES_SQL = """
SELECT employee_id, age, salary IS NOT NULL AND salary > 0 AS has_income,
       CASE WHEN age IS NULL THEN NULL WHEN age < 21 THEN 'Not eligible: underage'
            WHEN NOT (salary IS NOT NULL AND salary > 0) THEN 'Not eligible: No income'
            ELSE 'Eligible for loan' END AS verdict
FROM employees
"""
