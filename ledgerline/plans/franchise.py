"""Bakery franchise sales: the warehouse queries and the sales models.

Every transaction row counts, repeated rows included.  The amount of a row is
``total_price`` with NaN read as NULL; NULL adds nothing to sums and means and
refunds (negative) subtract.  Sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.datetime import utc_month_start
from ledgerline.functions.numeric import nan_to_null
from ledgerline.operators.banding import band
from ledgerline.operators.prefix import sliced_running_sum
from ledgerline.operators.ranking import global_ntile, top_k, top_n_per_group

MONEY = "decimal(38,10)"


def with_amount(tx: DataFrame) -> DataFrame:
    return tx.withColumn("amount", nan_to_null("total_price"))


def _sum(c: str = "amount") -> F.Column:
    return F.sum(F.col(c).cast(MONEY)).cast("double")


def _avg(c: str = "amount") -> F.Column:
    return F.avg(F.col(c).cast(MONEY)).cast("double")


def product_quantity_sold(tx: DataFrame) -> DataFrame:
    return tx.groupBy("product").agg(F.sum("quantity").cast("long").alias("total_quantity_sold"))


def top_franchises(tx: DataFrame, franchises: DataFrame, k: int = 5) -> DataFrame:
    """Top k franchises by revenue; ties at the cut go to the smaller id.
    Revenue is aggregated per id first, then joined to the franchise list."""
    rev = with_amount(tx).groupBy("franchise_id").agg(_sum().alias("total_revenue"))
    named = rev.join(franchises.select("franchise_id", F.col("name").alias("franchise")), "franchise_id")
    return top_k(named.select("franchise_id", "franchise", "total_revenue"),
                 [F.col("total_revenue").desc_nulls_last(), F.col("franchise_id").asc()], k)


def customers_per_city(customers: DataFrame) -> DataFrame:
    return customers.groupBy("city").agg(F.count(F.lit(1)).cast("long").alias("total_customers"))


def avg_ticket_per_product(tx: DataFrame) -> DataFrame:
    return with_amount(tx).groupBy("product").agg(F.round(_avg(), 2).alias("avg_price"))


def monthly_sales_trend(tx: DataFrame) -> DataFrame:
    return (with_amount(tx).where(F.col("date_time").isNotNull())
            .groupBy(utc_month_start("date_time").alias("month"))
            .agg(_sum().alias("total_sales")))


def top_products_per_franchise(tx: DataFrame, n: int = 3) -> DataFrame:
    per = (with_amount(tx).groupBy("franchise_id", "product")
           .agg(_sum().alias("total_sales"), F.sum("quantity").cast("long").alias("total_quantity")))
    ranked = top_n_per_group(per, ["franchise_id"], [F.col("total_sales").desc_nulls_last(),
                                                     F.col("product").asc()], n, "sales_rank")
    return ranked.select("franchise_id", "product", "total_sales", "total_quantity",
                         F.col("sales_rank").cast("int"))


def franchise_running_sales(tx: DataFrame) -> DataFrame:
    """Running revenue per franchise on every transaction, in (time, id)
    order.  Computed per (franchise, day) and carried across days, so a
    franchise with a large share of all rows is still spread over tasks.
    Rows equal in transaction id are exact copies, so their order among
    themselves does not change the set of output rows."""
    d = with_amount(tx).where(F.col("date_time").isNotNull() & F.col("franchise_id").isNotNull())
    order = ["date_time", "transaction_id"]
    out = sliced_running_sum(d, ["franchise_id"], order, "amount", F.to_date("date_time"),
                             "running_total_sales")
    return out.select("franchise_id", "transaction_id", "date_time",
                      F.col("amount").alias("total_price"), "running_total_sales")


def lifetime_spend(tx: DataFrame) -> DataFrame:
    return (with_amount(tx).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.coalesce(_sum(), F.lit(0.0)).alias("total_lifetime_spend"),
                 F.count(F.lit(1)).cast("long").alias("transaction_count")))


SPEND_TIERS = {1: "High", 2: "Medium", 3: "Low"}


def customer_spend_tiers(tx: DataFrame) -> DataFrame:
    """Three equal-count tiers by lifetime spend (descending, ties by id),
    the first tiers one larger when the count does not divide; the n-tile is
    taken from exact global positions, not a single-partition window."""
    spend = lifetime_spend(tx)
    tiles = global_ntile(spend, [F.col("total_lifetime_spend").desc(), F.col("customer_id").asc()], 3)
    tier = F.when(F.col("tile") == 1, "High").when(F.col("tile") == 2, "Medium").otherwise("Low")
    return tiles.select("customer_id", "total_lifetime_spend", "transaction_count",
                        tier.alias("spend_tier"))


def franchise_best_month(tx: DataFrame) -> DataFrame:
    per = (with_amount(tx).where(F.col("date_time").isNotNull())
           .groupBy("franchise_id", utc_month_start("date_time").alias("month"))
           .agg(_sum().alias("monthly_sales"), F.count(F.lit(1)).cast("long").alias("transaction_count")))
    best = top_n_per_group(per, ["franchise_id"], [F.col("monthly_sales").desc_nulls_last(),
                                                   F.col("month").asc()], 1)
    return best.select("franchise_id", "month", "monthly_sales", "transaction_count")


def customer_analytics(tx: DataFrame) -> DataFrame:
    """Sales model: per customer (NULL is a group) total, rows and mean."""
    return (with_amount(tx).groupBy("customer_id")
            .agg(_sum().alias("total_sales"), F.count(F.lit(1)).cast("long").alias("total_orders"),
                 _avg().alias("mean_sales")))


def customer_segments(analytics: DataFrame, high_from: float = 300000,
                      medium_from: float = 150000) -> DataFrame:
    """'high' from ``high_from``, 'medium' from ``medium_from``, else 'low'
    (NULL totals too)."""
    seg = band(F.col("total_sales"), [(high_from, "high"), (medium_from, "medium")], "low")
    return analytics.select("customer_id", "total_sales", seg.alias("customer_segment"))


def product_analytics(tx: DataFrame) -> DataFrame:
    return (with_amount(tx).groupBy("product")
            .agg(F.count(F.lit(1)).cast("long").alias("total_orders"), _sum().alias("product_revenue")))


def top_spender(tx: DataFrame) -> DataFrame:
    """The customer with the largest total spend, a tie to the smaller id:
    one grouped pass and a ``max_by`` over the per-customer totals."""
    per = (with_amount(tx).where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(_sum().alias("total_spend")))
    ranked = per.where(F.col("total_spend").isNotNull())
    best = ranked.agg(F.max_by(F.struct("customer_id", "total_spend"),
                               F.struct(F.col("total_spend"), -F.col("customer_id"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select(F.col("b.customer_id").alias("customer_id"),
                                                     F.col("b.total_spend").alias("total_spend"))


# DuckDB statements of the same queries, used to check the Spark results.
_TX = "(SELECT *, CASE WHEN isnan(total_price) THEN NULL ELSE total_price END AS amount FROM franchise_transactions)"

PRODUCT_QUANTITY_SOLD_SQL = """
SELECT product, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold FROM franchise_transactions GROUP BY product
"""

TOP_FRANCHISES_SQL = f"""
SELECT t.franchise_id, f.name AS franchise, sum(amount) AS total_revenue
FROM {_TX} t JOIN franchises f USING (franchise_id)
GROUP BY t.franchise_id, f.name ORDER BY total_revenue DESC NULLS LAST, franchise_id LIMIT 5
"""

CUSTOMERS_PER_CITY_SQL = """
SELECT city, CAST(count(*) AS BIGINT) AS total_customers FROM franchise_customers GROUP BY city
"""

AVG_TICKET_PER_PRODUCT_SQL = f"""
SELECT product, round(avg(CAST(amount AS DECIMAL(38, 10))), 2)::DOUBLE AS avg_price FROM {_TX} t GROUP BY product
"""

MONTHLY_SALES_TREND_SQL = f"""
SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, sum(amount) AS total_sales
FROM {_TX} t WHERE date_time IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_PER_FRANCHISE_SQL = f"""
WITH p AS (SELECT franchise_id, product, sum(amount) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
           FROM {_TX} t GROUP BY franchise_id, product),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY franchise_id ORDER BY total_sales DESC NULLS LAST, product)
                     AS INTEGER) AS sales_rank FROM p)
SELECT franchise_id, product, total_sales, total_quantity, sales_rank FROM r WHERE sales_rank <= 3
"""

FRANCHISE_RUNNING_SALES_SQL = f"""
SELECT franchise_id, transaction_id, date_time, amount AS total_price,
       sum(amount) OVER (PARTITION BY franchise_id ORDER BY date_time, transaction_id ROWS UNBOUNDED PRECEDING)
         AS running_total_sales
FROM {_TX} t WHERE date_time IS NOT NULL
"""

CUSTOMER_SPEND_TIERS_SQL = f"""
WITH s AS (SELECT customer_id, coalesce(sum(amount), 0) AS total_lifetime_spend,
                  CAST(count(*) AS BIGINT) AS transaction_count
           FROM {_TX} t WHERE customer_id IS NOT NULL GROUP BY customer_id),
n AS (SELECT *, ntile(3) OVER (ORDER BY total_lifetime_spend DESC, customer_id) AS tile FROM s)
SELECT customer_id, total_lifetime_spend, transaction_count,
       CASE tile WHEN 1 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS spend_tier FROM n
"""

FRANCHISE_BEST_MONTH_SQL = f"""
WITH m AS (SELECT franchise_id, CAST(date_trunc('month', date_time) AS DATE) AS month, sum(amount) AS monthly_sales,
                  CAST(count(*) AS BIGINT) AS transaction_count
           FROM {_TX} t WHERE date_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY franchise_id ORDER BY monthly_sales DESC NULLS LAST, month) AS rn
      FROM m)
SELECT franchise_id, month, monthly_sales, transaction_count FROM r WHERE rn = 1
"""

CUSTOMER_ANALYTICS_SQL = f"""
SELECT customer_id, sum(amount) AS total_sales, CAST(count(*) AS BIGINT) AS total_orders, avg(amount) AS mean_sales
FROM {_TX} t GROUP BY customer_id
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT customer_id, total_sales,
       CASE WHEN total_sales >= 300000 THEN 'high' WHEN total_sales >= 150000 THEN 'medium' ELSE 'low' END
         AS customer_segment
FROM ({CUSTOMER_ANALYTICS_SQL}) a
"""

PRODUCT_ANALYTICS_SQL = f"""
SELECT product, CAST(count(*) AS BIGINT) AS total_orders, sum(amount) AS product_revenue FROM {_TX} t GROUP BY product
"""

TOP_SPENDER_SQL = f"""
SELECT customer_id, sum(amount) AS total_spend FROM {_TX} t WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING sum(amount) IS NOT NULL ORDER BY total_spend DESC, customer_id LIMIT 1
"""
