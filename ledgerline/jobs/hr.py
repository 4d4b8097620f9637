"""Employee queries over ``employees`` and ``departments``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.changes import publish_version
from ledgerline.plans import hr
from ledgerline.plans.staff_report import staff_report
from ledgerline.sources.tables import Tables


def _t(spark, tables_dir):
    return Tables(spark, tables_dir)


def department_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return hr.department_stats(t.employees, t.departments)


def department_roster(spark: SparkSession, tables_dir: str, department_name: str | None = None,
                      location: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return hr.department_roster(t.employees, t.departments, department_name, location)


def department_staff_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return hr.department_staff_listing(t.employees, t.departments)


def salary_raise_update(spark: SparkSession, tables_dir: str, department_id: int = 3, pct: float = 5) -> DataFrame:
    return publish_version(hr.salary_raise(_t(spark, tables_dir).employees, department_id, pct), "employees")


def employee_delete(spark: SparkSession, tables_dir: str, below: float = 48000) -> DataFrame:
    return publish_version(hr.delete_low_paid(_t(spark, tables_dir).employees, below), "employees")


def fill_mean_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.fill_mean_salary(_t(spark, tables_dir).employees)


def eligibility_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.eligibility_rules(_t(spark, tables_dir).employees)


def person_name_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.person_name_title(_t(spark, tables_dir).employees)


def staff_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, pay and age of the company and of each department, city and age band."""
    t = _t(spark, tables_dir)
    return staff_report(t.employees, t.departments)
