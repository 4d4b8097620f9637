"""Daily deliveries of web events as a stream: how late events come, and a
daily activity table that stays right while late and repeated events arrive.

A delivery is a folder ``delivery_date=<date>`` of files, and deliveries land in
date order.  A batch may take part of a delivery or several; the results are
the same.  Each batch writes its own partition of a record table, so a batch
repeated after a failure replaces what it wrote and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.streaming.batches import overwrite_batch
from ledgerline.streaming.clickstream import start_batches

DELIVERY_SCHEMA = ("event_id long, customer_id long, event_type string, event_time timestamp, delivery_date date")
LATE_DAYS = (1, 3, 7)


def _deliveries(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


# -- lateness ---------------------------------------------------------------

def start_lateness(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Counts each delivery's events by how far they are behind the newest event of earlier deliveries."""
    counts = f"{root}/lateness"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("delivery_date").agg(F.max("event_time").alias("newest"))
        if batch_id:
            before = spark.read.parquet(counts).where(F.col("batch_id") < batch_id)
            newest = newest.unionByName(before.select("delivery_date", "newest"))
        # One row per delivery, so one task holds them all.
        earlier = Window.orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
        newest = (newest.groupBy("delivery_date").agg(F.max("newest").alias("newest"))
                  .withColumn("newest_before", F.max("newest").over(earlier)))
        behind = F.unix_micros("newest_before") - F.unix_micros("event_time")
        late = [F.count_if(behind > days * 86_400_000_000).alias(f"late_over_{days}d") for days in LATE_DAYS]
        found = (batch.join(newest.drop("newest"), "delivery_date").groupBy("delivery_date", "newest_before")
                 .agg(F.count("event_time").alias("events"), F.max("event_time").alias("newest"), *late))
        overwrite_batch(found.withColumn("batch_id", F.lit(batch_id)), counts, ["batch_id"])

    return start_batches(_deliveries(spark, landing, max_files_per_trigger), write_batch,
                         f"{root}/_checkpoints/lateness", available_now)


def lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery: events, newest_before, and events more than one, three and seven days behind it."""
    return (spark.read.parquet(f"{root}/lateness").groupBy("delivery_date")
            .agg(F.sum("events").alias("events"), F.max("newest_before").alias("newest_before"),
                 *[F.sum(f"late_over_{days}d").alias(f"late_over_{days}d") for days in LATE_DAYS]))


# -- daily activity ---------------------------------------------------------

def start_daily_activity(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Publishes the days that a batch brings events for anew, from all events recorded for them."""
    record, published = f"{root}/recorded_events", f"{root}/daily_activity"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = (batch.where("event_time IS NOT NULL")
                .groupBy(F.to_date("event_time").alias("day"), "event_id", "customer_id")
                .agg(F.min("delivery_date").alias("delivered")).withColumn("batch_id", F.lit(batch_id)))
        overwrite_batch(seen.repartition("day", F.pmod("event_id", F.lit(16))), record, ["batch_id", "day"])
        recorded = spark.read.schema("event_id long, customer_id long, delivered date, batch_id long, day date").parquet(record)
        changed = recorded.where(F.col("batch_id") == batch_id).select("day").distinct()
        rows = recorded.where(F.col("batch_id") <= batch_id).join(changed, "day", "left_semi")
        events = (rows.groupBy("day", "event_id").agg(F.min("delivered").alias("first"))
                  .groupBy("day").agg(F.count("event_id").alias("events"),
                                      F.max(F.when(F.col("event_id").isNotNull(), F.col("first"))).alias("last_changed")))
        visitors = rows.groupBy("day", "customer_id").agg(F.lit(1).alias("one")).groupBy("day").agg(
            F.count("customer_id").alias("visitors"))
        overwrite_batch(events.join(visitors, "day"), published, ["day"])

    return start_batches(_deliveries(spark, landing, max_files_per_trigger), write_batch,
                         f"{root}/_checkpoints/daily_activity", available_now)


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """The published table: day, its distinct events and visitors, and the last delivery that brought a new event."""
    return (spark.read.schema("events long, last_changed date, visitors long, day date").parquet(f"{root}/daily_activity")
            .select("day", "events", "visitors", "last_changed"))
