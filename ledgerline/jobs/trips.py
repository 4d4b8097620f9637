"""Taxi trip queries over ``trips``."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.archive import search_archive, write_archive
from ledgerline.operators.profile import table_profile
from ledgerline.plans import trips as tp
from ledgerline.session import workspace
from ledgerline.sources.tables import Tables


def _trips(spark, tables_dir):
    return Tables(spark, tables_dir).trips


def trip_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.trip_averages(_trips(spark, tables_dir))


def trips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.trips_per_day(_trips(spark, tables_dir))


def top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.top_pickup_zones(_trips(spark, tables_dir))


def trip_distance_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.trip_distance_extremes(_trips(spark, tables_dir))


def fare_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.fare_by_hour(_trips(spark, tables_dir))


def duration_fare_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.duration_fare_correlation(_trips(spark, tables_dir))


def busiest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.busiest_routes(_trips(spark, tables_dir))


def fare_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.fare_anomalies(_trips(spark, tables_dir))


def weekday_vs_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.weekday_vs_weekend(_trips(spark, tables_dir))


def daily_top_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.daily_top_zone(_trips(spark, tables_dir))


def hourly_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.hourly_heatmap(_trips(spark, tables_dir))


def rolling_fare_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.rolling_fare_revenue(_trips(spark, tables_dir))


def fare_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.fare_zscore_outliers(_trips(spark, tables_dir))


def table_profile_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_profile(_trips(spark, tables_dir), tp.PROFILE_COLUMNS)


def approx_fare_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.approx_fare_quartiles(_trips(spark, tables_dir))


def fleet_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.fleet_peak(_trips(spark, tables_dir))


def trip_archive(spark: SparkSession, tables_dir: str, zone: int = 10001, start: dt.datetime = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc),
                 end: dt.datetime = dt.datetime(2025, 3, 8, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Publishes all trips as an archive by pick-up zone and time, and looks up one zone, one period and both."""
    path = workspace(spark, "archives", uuid.uuid4().hex)
    write_archive(_trips(spark, tables_dir), path, ("pickup_zip", "tpep_pickup_datetime"))
    blocks = spark.read.parquet(f"{path}/blocks").agg(F.count(F.lit(1)).alias("blocks"))
    in_zone, in_period = {"pickup_zip": (zone, zone + 1)}, {"tpep_pickup_datetime": (start, end)}
    found = []
    for lookup, ranges in (("zone", in_zone), ("period", in_period), ("both", in_zone | in_period)):
        rows, read = search_archive(spark, path, ranges)
        found.append(rows.agg(F.count(F.lit(1)).alias("trips")).crossJoin(blocks)
                     .select(F.lit(lookup).alias("lookup"), "trips", "blocks", F.lit(read).cast("long").alias("blocks_read")))
    return reduce(DataFrame.unionByName, found)
