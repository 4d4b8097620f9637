"""Headcount and pay of the staff by department, city and age band.

One pass over the employees answers all groupings at once (grouping sets), and
each row says which grouping it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPINGS = ("department", "city", "age_band")


def staff_report(employees: DataFrame, departments: DataFrame, band_years: int = 10) -> DataFrame:
    """One row for the whole staff and for each department, city and age band.

    Columns: grouping (company, department, city or age_band), value (NULL for
    the company and for staff without one), headcount, average, lowest and
    highest salary, average age and the share of the whole staff in percent.
    Employees of unknown departments count under a NULL department.
    """
    names = departments.select("department_id", F.col("department_name").alias("department"))
    decade = (F.floor(F.col("age") / band_years) * band_years).cast("int")
    staff = employees.join(names, "department_id", "left").select(
        "department", "city", F.concat_ws("-", decade, decade + band_years - 1).alias("age_band"), "age", "salary")
    staff = staff.withColumn("age_band", F.when(F.col("age").isNotNull(), F.col("age_band")))
    sets = [[], *[[F.col(g)] for g in GROUPINGS]]
    figures = staff.groupingSets(sets, *GROUPINGS).agg(
        F.grouping_id().alias("absent"), F.count(F.lit(1)).alias("headcount"), F.avg("salary").alias("average_salary"),
        F.min("salary").alias("lowest_salary"), F.max("salary").alias("highest_salary"), F.avg("age").alias("average_age"))
    # grouping_id has one bit per grouping column, the first one highest; the bit is 0 for the grouping a row is of.
    everything = (1 << len(GROUPINGS)) - 1
    kind = F.lit("company")
    for i, g in enumerate(GROUPINGS):
        kind = F.when(F.col("absent") == everything - (1 << (len(GROUPINGS) - 1 - i)), F.lit(g)).otherwise(kind)
    whole = staff.agg(F.count(F.lit(1)).alias("staff"))
    return figures.crossJoin(F.broadcast(whole)).select(
        kind.alias("grouping"), F.coalesce(*GROUPINGS).alias("value"), "headcount", "average_salary", "lowest_salary",
        "highest_salary", "average_age", (100 * F.col("headcount") / F.col("staff")).alias("percent_of_staff"))
