"""Taxi trip analytics.  Days, hours and weekdays come from the pick-up time
in UTC; "paid" trips have ``fare_amount > 0``.  Windows only ever run over
per-day aggregates, and the z-score statistics are a one-row aggregate
attached by broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import half_up
from ledgerline.operators.ranking import top_k

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TRIP_COLUMNS = [PICKUP, DROPOFF, "trip_distance", "fare_amount", "pickup_zip", "dropoff_zip"]
ZERO_DISTANCE = "Zero distance with positive fare"
HIGH_PER_MILE = "Very high fare-per-mile (>$50)"
HIGH_OUTLIER = "High outlier (>3σ)"
LOW_OUTLIER = "Low outlier (<-3σ)"
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def paid(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("fare_amount") > 0)


def trip_averages(trips: DataFrame) -> DataFrame:
    return trips.agg(F.avg("trip_distance").alias("avg_distance"), F.avg("fare_amount").alias("avg_fare"))


def trips_per_day(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col(PICKUP).isNotNull())
            .groupBy(F.to_date(PICKUP).alias("day")).agg(F.count(F.lit(1)).cast("long").alias("trips")))


def top_pickup_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    per = trips.groupBy("pickup_zip").agg(F.count(F.lit(1)).cast("long").alias("trips"))
    return top_k(per, [F.col("trips").desc(), F.col("pickup_zip").asc_nulls_last()], k)


def trip_distance_extremes(trips: DataFrame) -> DataFrame:
    return trips.agg(F.max("trip_distance").alias("longest_trip"),
                     F.min("trip_distance").alias("shortest_trip"))


def fare_by_hour(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col(PICKUP).isNotNull())
            .groupBy(F.hour(PICKUP).cast("int").alias("hour"))
            .agg(F.avg("fare_amount").alias("avg_fare")))


def duration_fare_correlation(trips: DataFrame) -> DataFrame:
    """Pearson correlation of duration (whole seconds / 60) and fare over paid
    trips that end after they start, from one pass of stable central moments;
    NULL for fewer than two rows or a constant input (no division error)."""
    secs = F.unix_timestamp(DROPOFF) - F.unix_timestamp(PICKUP)
    used = (paid(trips).where(F.col(DROPOFF).isNotNull() & (F.col(DROPOFF) > F.col(PICKUP)))
            .select((secs / 60.0).alias("x"), F.col("fare_amount").alias("y")))
    m = used.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                 F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
                 F.var_pop("y").alias("vy"))
    corr = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
                  F.try_divide(F.col("cxy"), F.sqrt(F.col("vx") * F.col("vy"))))
    return m.select(corr.alias("correlation_duration_fare"), F.col("n").cast("long").alias("total_trips"),
                    F.col("mx").alias("avg_duration_minutes"), F.col("my").alias("avg_fare"))


def busiest_routes(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("pickup_zip").isNotNull() & F.col("dropoff_zip").isNotNull())
            .groupBy("pickup_zip", "dropoff_zip").agg(F.count(F.lit(1)).cast("long").alias("trip_count")))


def fare_anomalies(trips: DataFrame, k: int = 100) -> DataFrame:
    """Paid trips with zero distance, or more than 50 per mile; zero distance
    first, then fare per mile descending; the first k."""
    fpm = F.when(F.col("trip_distance") > 0, F.col("fare_amount") / F.col("trip_distance"))
    t = paid(trips).withColumn("fare_per_mile", fpm)
    kind = (F.when(F.col("trip_distance") == 0, F.lit(ZERO_DISTANCE))
            .when(F.col("fare_per_mile") > 50, F.lit(HIGH_PER_MILE)))
    t = t.withColumn("anomaly_type", kind).where(F.col("anomaly_type").isNotNull())
    order = [F.when(F.col("anomaly_type") == ZERO_DISTANCE, 0).otherwise(1).asc(),
             F.col("fare_per_mile").desc_nulls_last(), F.col(PICKUP).asc_nulls_last(),
             F.col(DROPOFF).asc_nulls_last(), F.col("fare_amount").desc_nulls_last(),
             F.col("pickup_zip").asc_nulls_last(), F.col("dropoff_zip").asc_nulls_last()]
    return top_k(t.select(*TRIP_COLUMNS, "fare_per_mile", "anomaly_type"), order, k)


def weekday_vs_weekend(trips: DataFrame) -> DataFrame:
    day_type = F.when(F.dayofweek(PICKUP).isin(1, 7), "Weekend").otherwise("Weekday")
    return (paid(trips).where(F.col(PICKUP).isNotNull())
            .groupBy(day_type.alias("day_type"))
            .agg(F.count(F.lit(1)).cast("long").alias("total_trips"), F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_distance").alias("avg_distance"), F.sum("fare_amount").alias("total_revenue"),
                 F.min("fare_amount").alias("min_fare"), F.max("fare_amount").alias("max_fare")))


def daily_top_zone(trips: DataFrame) -> DataFrame:
    """Busiest zone(s) per day, ties kept; the rank window runs over the
    per-(day, zone) aggregate, at most one row per zone per day."""
    per = (trips.where(F.col("pickup_zip").isNotNull() & F.col(PICKUP).isNotNull())
           .groupBy(F.to_date(PICKUP).alias("pickup_date"), F.col("pickup_zip").alias("top_pickup_zip"))
           .agg(F.count(F.lit(1)).cast("long").alias("daily_trip_count"),
                F.avg("fare_amount").alias("avg_fare"), F.avg("trip_distance").alias("avg_distance")))
    w = Window.partitionBy("pickup_date")
    return (per.withColumn("_max", F.max("daily_trip_count").over(w))
            .where(F.col("daily_trip_count") == F.col("_max")).drop("_max"))


def hourly_heatmap(trips: DataFrame) -> DataFrame:
    names = F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(PICKUP))
    return (trips.where(F.col(PICKUP).isNotNull())
            .groupBy(F.dayofweek(PICKUP).cast("int").alias("day_of_week"), names.alias("day_name"),
                     F.hour(PICKUP).cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).cast("long").alias("trip_count"), F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_distance").alias("avg_distance")))


def rolling_fare_revenue(trips: DataFrame, days: int = 7) -> DataFrame:
    daily = (paid(trips).where(F.col(PICKUP).isNotNull())
             .groupBy(F.to_date(PICKUP).alias("trip_date"))
             .agg(F.sum("fare_amount").alias("daily_fare_revenue"),
                  F.count(F.lit(1)).cast("long").alias("daily_trip_count"),
                  F.avg("fare_amount").alias("avg_fare")))
    w = Window.orderBy("trip_date").rowsBetween(-(days - 1), 0)
    return daily.select("trip_date", "daily_fare_revenue", "daily_trip_count", "avg_fare",
                        F.avg("daily_fare_revenue").over(w).alias("rolling_7day_avg_revenue"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"))


def fare_zscore_outliers(trips: DataFrame, k: int = 50, z: float = 3.0) -> DataFrame:
    """Paid fares beyond ``z`` sample deviations from the paid mean, the k
    furthest.  The statistics are one row joined by broadcast."""
    p = paid(trips)
    stats = p.agg(F.avg("fare_amount").alias("_mean"), F.stddev_samp("fare_amount").alias("_sd"))
    zs = F.try_divide(F.col("fare_amount") - F.col("_mean"), F.col("_sd"))
    t = (p.crossJoin(F.broadcast(stats)).withColumn("_z", F.when(F.col("_sd") > 0, zs))
         .where(F.abs(F.col("_z")) > z))
    order = [F.abs(F.col("_z")).desc(), F.col(PICKUP).asc_nulls_last(), F.col(DROPOFF).asc_nulls_last(),
             F.col("pickup_zip").asc_nulls_last(), F.col("dropoff_zip").asc_nulls_last()]
    top = top_k(t, order, k)
    kind = F.when(F.col("_z") > z, F.lit(HIGH_OUTLIER)).otherwise(F.lit(LOW_OUTLIER))
    return top.select(*TRIP_COLUMNS, half_up("_mean", 2).alias("mean_fare"),
                      half_up("_sd", 2).alias("stddev_fare"), half_up("_z", 2).alias("z_score"),
                      kind.alias("outlier_type"))


PROFILE_COLUMNS = ["trip_distance", "fare_amount", "pickup_zip", "dropoff_zip"]


def approx_fare_quartiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of fare and distance over paid trips from mergeable quantile
    summaries (rank error about 1/accuracy of the count), one pass."""
    qs = [0.25, 0.5, 0.75]
    p = paid(trips)
    agg = p.agg(*[F.percentile_approx(c, qs, accuracy).alias(c) for c in ("fare_amount", "trip_distance")])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"),
                     F.col(c)[i].cast("double").alias("value"))
            for c in ("fare_amount", "trip_distance") for i, q in enumerate(qs)]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# DuckDB statements of the same queries, used to check the Spark results.
_PAID = "(SELECT * FROM trips WHERE fare_amount > 0)"

TRIP_AVERAGES_SQL = "SELECT avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare FROM trips"

TRIPS_PER_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, CAST(count(*) AS BIGINT) AS trips FROM trips
WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""

TOP_PICKUP_ZONES_SQL = """
SELECT pickup_zip, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY pickup_zip
ORDER BY trips DESC, pickup_zip NULLS LAST LIMIT 10
"""

TRIP_DISTANCE_EXTREMES_SQL = "SELECT max(trip_distance) AS longest_trip, min(trip_distance) AS shortest_trip FROM trips"

FARE_BY_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, avg(fare_amount) AS avg_fare FROM trips
WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""

DURATION_FARE_CORRELATION_SQL = f"""
WITH u AS (SELECT (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime)))
                  / 60.0 AS x, fare_amount AS y
           FROM {_PAID} p WHERE tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime)
SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
         AS correlation_duration_fare,
       CAST(count(*) AS BIGINT) AS total_trips, avg(x) AS avg_duration_minutes, avg(y) AS avg_fare
FROM u
"""

BUSIEST_ROUTES_SQL = """
SELECT pickup_zip, dropoff_zip, CAST(count(*) AS BIGINT) AS trip_count FROM trips
WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL GROUP BY 1, 2
"""

FARE_ANOMALIES_SQL = f"""
WITH t AS (SELECT *, CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile
           FROM {_PAID} p),
a AS (SELECT *, CASE WHEN trip_distance = 0 THEN 'Zero distance with positive fare'
                     WHEN fare_per_mile > 50 THEN 'Very high fare-per-mile (>$50)' END AS anomaly_type FROM t)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip,
       fare_per_mile, anomaly_type
FROM a WHERE anomaly_type IS NOT NULL
ORDER BY CASE WHEN trip_distance = 0 THEN 0 ELSE 1 END, fare_per_mile DESC NULLS LAST, tpep_pickup_datetime,
         tpep_dropoff_datetime NULLS LAST, fare_amount DESC, pickup_zip NULLS LAST, dropoff_zip NULLS LAST
LIMIT 100
"""

WEEKDAY_VS_WEEKEND_SQL = f"""
SELECT CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(count(*) AS BIGINT) AS total_trips, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       sum(fare_amount) AS total_revenue, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM {_PAID} p WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""

DAILY_TOP_ZONE_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pickup_zip AS top_pickup_zip,
                  CAST(count(*) AS BIGINT) AS daily_trip_count, avg(fare_amount) AS avg_fare,
                  avg(trip_distance) AS avg_distance
           FROM trips WHERE pickup_zip IS NOT NULL AND tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY pickup_date ORDER BY daily_trip_count DESC) AS rk FROM d)
SELECT pickup_date, top_pickup_zip, daily_trip_count, avg_fare, avg_distance FROM r WHERE rk = 1
"""

HOURLY_HEATMAP_SQL = """
SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       dayname(tpep_pickup_datetime) AS day_name, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

ROLLING_FARE_REVENUE_SQL = f"""
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, sum(fare_amount) AS daily_fare_revenue,
                  CAST(count(*) AS BIGINT) AS daily_trip_count, avg(fare_amount) AS avg_fare
           FROM {_PAID} p WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT trip_date, daily_fare_revenue, daily_trip_count, avg_fare,
       avg(daily_fare_revenue) OVER w AS rolling_7day_avg_revenue, CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM d WINDOW w AS (ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

FARE_ZSCORE_OUTLIERS_SQL = f"""
WITH s AS (SELECT avg(fare_amount) AS m, stddev_samp(fare_amount) AS sd FROM {_PAID} p),
z AS (SELECT p.*, s.m, s.sd, CASE WHEN s.sd > 0 THEN (fare_amount - s.m) / s.sd END AS z
      FROM {_PAID} p CROSS JOIN s)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip,
       round(m, 2) AS mean_fare, round(sd, 2) AS stddev_fare, round(z, 2) AS z_score,
       CASE WHEN z > 3 THEN 'High outlier (>3σ)' ELSE 'Low outlier (<-3σ)' END AS outlier_type
FROM z WHERE abs(z) > 3
ORDER BY abs(z) DESC, tpep_pickup_datetime, tpep_dropoff_datetime NULLS LAST, pickup_zip NULLS LAST,
         dropoff_zip NULLS LAST
LIMIT 50
"""

TABLE_PROFILE_TRIPS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count({c}) AS BIGINT) AS non_null,
       avg({c}) AS mean, stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
       CAST(max({c}) AS DOUBLE) AS max
FROM trips""" for c in PROFILE_COLUMNS)


def fleet_peak(trips: DataFrame) -> DataFrame:
    """Per day with a pick-up, the most trips under way at one moment, and the first such moment.

    A trip adds one at its pick-up and takes one off at its drop-off.  The
    running sum is worked out minute by minute; each minute starts with the sum
    of all earlier ones.  A day's first moment is midnight, with the trips still
    under way from the day before.
    """
    ridden = trips.where("tpep_dropoff_datetime > tpep_pickup_datetime")
    step = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("step"), F.lit(change > 0).alias("starts"))
    steps = ridden.select(F.inline(F.array(step("tpep_pickup_datetime", 1), step("tpep_dropoff_datetime", -1))))
    moments = steps.groupBy("at").agg(F.sum("step").alias("step"), F.max("starts").alias("starts"))
    midnights = moments.where("starts").select(F.date_trunc("day", "at").alias("at")).distinct().select("at", F.lit(0).alias("step"), F.lit(False).alias("starts"))
    moments = moments.union(midnights).groupBy("at").agg(F.sum("step").alias("step"), F.max("starts").alias("starts"))
    moments = moments.withColumn("minute", F.date_trunc("minute", "at"))
    minutes = moments.groupBy("minute").agg(F.sum("step").alias("total"))  # bounded by the time span
    before = minutes.select("minute", (F.sum("total").over(Window.orderBy("minute")) - F.col("total")).alias("before"))
    inside = F.sum("step").over(Window.partitionBy("minute").orderBy("at"))
    under_way = moments.withColumn("inside", inside).join(before, "minute").withColumn("trips", F.col("before") + F.col("inside"))
    first_most = F.max(F.struct("trips", (-F.unix_micros("at")).alias("earliest")))
    return (under_way.groupBy(F.to_date("at").alias("day")).agg(first_most.alias("peak"), F.max("starts").alias("starts")).where("starts")
            .select("day", F.col("peak.trips").alias("peak_trips"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at")))
