"""Sales totals per bakery customer that take in one delivery of transactions at a time.

The published table keeps sums and counts that can be added up, so a new
delivery is summed up on its own and merged with them; earlier transactions are
not read again.  A delivery counts from the moment that its version is entered
in the version list, together with its name.  One that is offered again, or was
interrupted before, therefore never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.datetime import utc_month_start
from ledgerline.operators.changes import new_version
from ledgerline.plans.franchise import MONEY, with_amount

TOTALS = f"customer_id long, sales {MONEY}, amounts long, orders long, last_month date"
VERSIONS = "delivery string, version string"


def sum_up(transactions: DataFrame) -> DataFrame:
    amount = F.col("amount").cast(MONEY)
    return with_amount(transactions).groupBy("customer_id").agg(
        F.sum(amount).alias("sales"), F.count(amount).alias("amounts"), F.count(F.lit(1)).alias("orders"),
        F.max(utc_month_start("date_time")).alias("last_month"))


def add_delivery(transactions: DataFrame, delivery: str, root: str) -> bool:
    """Publish the totals with this delivery's transactions added; False if it is part of them already."""
    spark = transactions.sparkSession
    base, version = new_version(spark, "customer_totals", root)
    spark.createDataFrame([], VERSIONS).write.mode("ignore").parquet(f"{base}/deliveries")
    known = spark.read.schema(VERSIONS).parquet(f"{base}/deliveries")
    last = known.agg(F.max("version").alias("version"), F.count_if(F.col("delivery") == delivery).alias("times")).first()
    if last.times:
        return False
    parts = sum_up(transactions)
    if last.version:
        parts = spark.read.schema(TOTALS).parquet(f"{base}/version={last.version}").unionByName(parts)
    merged = parts.groupBy("customer_id").agg(*[F.sum(c).cast(t).alias(c) for c, t in (("sales", MONEY), ("amounts", "long"), ("orders", "long"))],
                                              F.max("last_month").alias("last_month"))
    merged.write.mode("errorifexists").parquet(f"{base}/version={version}")
    spark.createDataFrame([(delivery, version)], VERSIONS).write.mode("append").parquet(f"{base}/deliveries")
    return True


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals as last published: customer_id, total_sales, total_orders, mean_sales and last_month."""
    base, _ = new_version(spark, "customer_totals", root)
    version = spark.read.schema(VERSIONS).parquet(f"{base}/deliveries").agg(F.max("version")).first()[0]
    sales = F.col("sales").cast("double")
    return spark.read.schema(TOTALS).parquet(f"{base}/version={version}").select(
        "customer_id", sales.alias("total_sales"), F.col("orders").alias("total_orders"),
        F.try_divide(sales, "amounts").alias("mean_sales"), "last_month")
