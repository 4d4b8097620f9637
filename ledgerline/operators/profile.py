"""Table profile: counts, mean, deviation, exact quartiles and extremes.

Exact quantiles come from counts of value ranges: each pass over the table
looks closer only at the ranges that hold a wanted place, until such a range is
a single value.  Nothing is sorted, and only counts leave the tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def melt_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, v double) for every row and listed column."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                      for c in columns])
    return df.select(F.explode(cells).alias("c")).select("c.*")


def exact_quantiles(melted: DataFrame, qs=QUARTILES, parts: int = 1000) -> DataFrame:
    """Per column_name, quantiles with linear interpolation at q * (n - 1)
    over the non-NULL values; columns ``p<100q>``.  NaN counts as the largest value.

    Each pass cuts the open ranges into ``parts``, so ordinary figures take two
    to four passes; at most ``parts`` + 2 counts per open range reach the driver.
    """
    spark, values = melted.sparkSession, melted.where("v IS NOT NULL")
    counts = [F.count(F.lit(1)).alias("rows"), F.min("v").alias("least"), F.max("v").alias("most")]
    infinite = F.when(F.isnan("v"), 3).when(F.col("v") == math.inf, 2).when(F.col("v") == -math.inf, 0)
    ranges: dict = {}
    for r in values.groupBy("column_name", F.coalesce(infinite, F.lit(1)).alias("part")).agg(*counts).orderBy("part").collect():
        ranges.setdefault(r.column_name, []).append(r)
    total = {column: sum(r.rows for r in found) for column, found in ranges.items()}
    places = {(column, place) for column, n in total.items() for q in qs
              for place in (math.floor(q * (n - 1)), min(math.floor(q * (n - 1)) + 1, n - 1))}
    # Where each wanted place lies: the place within its range, and the range's smallest and largest value.
    at = {(column, place): _range_of(place, ranges[column]) for column, place in places}

    part = F.least(F.floor(F.try_divide(F.col("v") / 2 - F.col("low") / 2, F.col("high") / 2 - F.col("low") / 2) * parts), F.lit(parts - 1))
    # The ends are parts of their own, so that every pass makes the range smaller.
    part = F.when(F.col("v") == F.col("low"), -1).when(F.col("v") == F.col("high"), parts).otherwise(F.coalesce(part, F.lit(0)))
    while wide := {(column, low, high) for (column, _), (_, low, high) in at.items() if low < high}:
        closer = F.broadcast(spark.createDataFrame(sorted(wide), "column_name string, low double, high double"))
        inside = values.join(closer, "column_name").where("v BETWEEN low AND high")
        ranges = {}
        for r in inside.groupBy("column_name", "low", part.alias("part")).agg(*counts).orderBy("part").collect():
            ranges.setdefault((r.column_name, r.low), []).append(r)
        at = {(column, place): _range_of(within, ranges[column, low]) if low < high else (within, low, high)
              for (column, place), (within, low, high) in at.items()}

    rows = []
    for column, n in total.items():
        found = []
        for q in qs:
            place = q * (n - 1)
            low, high = at[column, math.floor(place)][1], at[column, min(math.floor(place) + 1, n - 1)][1]
            found.append(low + (place - math.floor(place)) * (high - low))
        rows.append((column, *found))
    return spark.createDataFrame(rows, ", ".join(["column_name string", *[f"p{int(round(q * 100))} double" for q in qs]]))


def _range_of(place: int, ranges: list) -> tuple[int, float, float]:
    """The range, of several in ascending order, that holds a place counted from 0."""
    for r in ranges:
        if place < r.rows:
            return place, r.least, r.most
        place -= r.rows
    raise ValueError("the table changed while it was read")


def table_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: rows, non_null, mean, stddev (sample), min, p25,
    p50, p75 (exact, interpolated), max."""
    melted = melt_numeric(df, columns)
    stats = melted.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count("v").cast("long").alias("non_null"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"),
        F.max("v").alias("max"))
    q = exact_quantiles(melted)
    return (stats.join(q, "column_name", "left")
            .select("column_name", "rows", "non_null", "mean", "stddev", "min", "p25", "p50", "p75", "max"))
