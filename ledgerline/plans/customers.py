"""The shop's view of a customer: one profile row each, and erasure on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import long_from_text, nan_to_null
from ledgerline.operators.changes import delete_where, publish_version, update_where

MONEY = "decimal(38,10)"


def customer_profile(customers: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer: master data, paid orders and web activity (all from clean tables).

    Of several rows of one customer the one with the latest sign-up counts.
    Each input is summed up per customer before the joins, which then find all
    rows of a customer in one place and need no further shuffle.
    """
    master = (customers.groupBy("customer_id").agg(F.max(F.struct("signup_date", "customer_name", "city")).alias("m"))
              .select("customer_id", "m.customer_name", "m.city", "m.signup_date"))
    amount = F.col("quantity") * nan_to_null("unit_price").cast("decimal(20,10)")
    paid = (orders.where(F.lower("payment_status") == "paid").groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("paid_orders"), F.sum(amount.cast(MONEY)).cast("double").alias("revenue"), F.max("order_date").alias("last_order")))
    seen = events.groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"), F.max("event_timestamp").alias("last_seen"))
    none = F.lit(0)
    return (master.join(paid, "customer_id", "left").join(seen, "customer_id", "left")
            .select("customer_id", "customer_name", "city", "signup_date", F.coalesce("paid_orders", none).alias("paid_orders"),
                    F.coalesce("revenue", none.cast("double")).alias("revenue"), "last_order", F.coalesce("events", none).alias("events"), "last_seen"))


def erase_customers(tables: dict[str, DataFrame], customer_ids: list[int], master: str = "shop_customers", root: str | None = None) -> DataFrame:
    """Publish new versions of the tables without the customers, and report the rows of each.

    In the ``master`` table their rows are removed.  In all others the rows stay
    and only lose their ``customer_id``; ids written as text count by their
    number ('7.0' is 7).
    """
    def of_customer(df: DataFrame) -> Column:
        text = df.schema["customer_id"].dataType.typeName() == "string"
        return (long_from_text("customer_id") if text else F.col("customer_id")).isin(customer_ids)

    report = None
    for name, df in tables.items():
        hit, removes = of_customer(df), name == master
        left = delete_where(df, hit) if removes else update_where(df, hit, {"customer_id": F.lit(None)})
        after = publish_version(left, name, root).agg(F.count(F.lit(1)).alias("rows_after"))
        counts = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(hit).alias("hits"))
        row = counts.crossJoin(after).select(
            F.lit(name).alias("table_name"), "rows_before", F.when(F.lit(removes), F.col("hits")).otherwise(0).alias("rows_removed"),
            F.when(F.lit(removes), 0).otherwise(F.col("hits")).alias("rows_anonymised"), "rows_after")
        report = row if report is None else report.unionByName(row)
    return report
