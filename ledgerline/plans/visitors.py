"""Who visits the shop when: reach over days, weeks and months, silent periods, and carts left behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws
from ledgerline.operators.ranking import top_k, windows_over_table


def active_visitors(events: DataFrame) -> DataFrame:
    """Per day the distinct known visitors of that day and of the 7 and 30 days that end with it, all exact.

    A visit makes its customer count from that day on until the period is over
    or the next visit takes its place.  So every visit adds one on its first
    day and takes it off again on a later one, and a running sum over the days
    gives the number of visitors; no customer is looked at once per period.
    """
    counts = ("visitors", "in_7", "in_30")
    visits = events.where("customer_id IS NOT NULL").select("customer_id", F.to_date("event_timestamp").alias("day")).distinct()
    next_visit = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    until = lambda days: F.least(F.date_add("day", days), next_visit)  # a missing next visit is passed over
    steps = visits.select("day", until(7).alias("until_7"), until(30).alias("until_30"))
    step = lambda day, *changes: F.struct(F.col(day).alias("day"), *[F.lit(n).alias(c) for n, c in zip(changes, counts, strict=True)])
    steps = steps.select(F.inline(F.array(step("day", 1, 1, 1), step("until_7", 0, -1, 0), step("until_30", 0, 0, -1))))
    by_day = steps.groupBy("day").agg(*[F.sum(c).alias(c) for c in counts])
    upto = Window.orderBy("day")  # one row per day
    return (by_day.select("day", "visitors", F.sum("in_7").over(upto).alias("visitors_7d"), F.sum("in_30").over(upto).alias("visitors_30d"))
            .where("visitors > 0").withColumn("stickiness_pct", 100 * F.col("visitors") / F.col("visitors_30d")))


def tracking_gaps(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` longest times without any event, the earlier one first of equal ones."""
    times = events.select(F.col("event_timestamp").alias("first_after")).where("first_after IS NOT NULL").distinct()
    gaps = windows_over_table(times, [F.col("first_after")], {"last_before": lambda w: F.lag("first_after").over(w)})
    seconds = F.unix_seconds("first_after") - F.unix_seconds("last_before")
    order = [F.col("gap_seconds").desc(), F.col("last_before")]
    longest = top_k(gaps.where("last_before IS NOT NULL").withColumn("gap_seconds", seconds), order, k)
    return longest.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), "last_before", "first_after", "gap_seconds")


def abandoned_carts(events: DataFrame, customers: DataFrame, products: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Customers with an email address who put something in the cart in the last ``days`` and have bought nothing since.

    Columns: customer_id, email, first_added, last_added and the product_ids
    whose pages the cart was filled from.
    """
    now = F.lit(as_of).cast("timestamp")
    known = events.where(F.col("customer_id").isNotNull() & (F.col("event_timestamp") < now))
    bought = known.where("event_type = 'purchase'").groupBy("customer_id").agg(F.max("event_timestamp").alias("last_purchase"))
    added = known.where((F.col("event_type") == "addtocart") & (F.col("event_timestamp") >= now - F.make_dt_interval(days=F.lit(days))))
    open_carts = (added.join(bought, "customer_id", "left").where("last_purchase IS NULL OR event_timestamp > last_purchase")
                  .withColumn("page", F.substring_index("page_url", "?", 1)))
    pages = products.select(F.concat(F.lit("/product/"), F.col("product_id").cast("string")).alias("page"), "product_id").distinct()
    carts = open_carts.join(pages, "page", "left").groupBy("customer_id").agg(
        F.min("event_timestamp").alias("first_added"), F.max("event_timestamp").alias("last_added"),
        F.array_sort(F.collect_set("product_id")).alias("product_ids"))
    email = strip_ws("email")
    emails = customers.where(email != "").groupBy("customer_id").agg(F.min(email).alias("email"))
    return carts.join(emails, "customer_id").select("customer_id", "email", "first_added", "last_added", "product_ids")
