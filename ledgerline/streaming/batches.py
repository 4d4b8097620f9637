"""Tables that micro-batches write so that a batch repeated after a failure
replaces its own rows, and running totals whose size does not grow with the
number of batches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCHES_PER_TOTAL = 64


def overwrite_batch(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replaces just the partitions that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def add_changes(changes: DataFrame, path: str, key: str, batch_id: int, every: int = BATCHES_PER_TOTAL) -> None:
    """Records a batch's changes per ``key``.

    Every so many batches the totals so far are written, and later batches
    take the place of those summed.  The last two totals stay, so that a
    repeated batch finds what it started from.
    """
    if batch_id and batch_id % every == 0:
        totals = read_totals(changes.sparkSession, path, key, before=batch_id)
        overwrite_batch(totals.withColumn("until", F.lit(batch_id)).withColumn("version", F.lit(batch_id // every % 2)),
                        f"{path}/totals", ["version"])
    overwrite_batch(changes.withColumn("batch_id", F.lit(batch_id)).withColumn("slot", F.lit(batch_id % (2 * every))),
                    f"{path}/changes", ["slot"])


def read_totals(spark: SparkSession, path: str, key: str, before: int | None = None) -> DataFrame:
    """The sums of all changes per ``key``, or of those of batches ``before`` the given one."""
    changes = spark.read.parquet(f"{path}/changes").drop("slot")
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    try:
        totals = spark.read.parquet(f"{path}/totals")
    except AnalysisException:  # none written yet
        until = None
    else:
        if before is not None:
            totals = totals.where(F.col("until") < before)
        until = totals.agg(F.max("until")).first()[0]
    if until is not None:
        changes = (changes.where(F.col("batch_id") >= until).drop("batch_id")
                   .unionByName(totals.where(F.col("until") == until).drop("until", "version")))
    sums = [c for c in changes.columns if c not in (key, "batch_id")]
    return changes.groupBy(key).agg(*[F.sum(c).cast("long").alias(c) for c in sums])
