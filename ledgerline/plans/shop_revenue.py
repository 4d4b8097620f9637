"""Paid revenue analytics over the clean shop tables.

Revenue is ``quantity * unit_price`` on order rows whose payment status,
lower-cased but not trimmed, is 'paid'.  Money is summed as exact decimals
and returned as double.  Aggregation always happens before a join with the
(much smaller) customer or product table and before any window, so windows
run over months, days or per-group aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.datetime import month_index
from ledgerline.functions.numeric import ratio_half_up
from ledgerline.operators.ranking import global_rank, top_k, top_n_per_group
from ledgerline.plans.shop_cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_ORDERS_SQL

MONEY = "decimal(38,10)"


def money_sum(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY)).cast("double")


def paid_rows(orders: DataFrame) -> DataFrame:
    """Clean order rows with status 'paid' (any case, padding counts) and
    their revenue."""
    return (orders.where(F.lower(F.col("payment_status")) == "paid")
            .withColumn("revenue", F.col("quantity") * F.col("unit_price")))


def customer_names(customers: DataFrame) -> DataFrame:
    """One name per customer id."""
    return customers.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))


def revenue_per_customer(orders: DataFrame) -> DataFrame:
    return (paid_rows(orders).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(money_sum("revenue").alias("revenue")))


def top_customers(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most paid revenue; ties at the cut go to the
    smaller id.  Unknown customers drop out in the join."""
    named = revenue_per_customer(orders).join(customer_names(customers), "customer_id")
    return top_k(named.select("customer_id", "customer_name", "revenue"),
                 [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()], k)


def monthly_revenue(orders: DataFrame) -> DataFrame:
    return (paid_rows(orders).where(F.col("order_date").isNotNull())
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(money_sum("revenue").alias("revenue")))


def mom_growth(orders: DataFrame) -> DataFrame:
    """Monthly revenue against the previous month present (gaps not filled).

    Change and growth are worked out on decimals, so that 200.00 to 200.01 is
    a growth of 0.01 per cent and not a little less.  The window runs over one
    row per month.
    """
    exact = F.col("revenue").cast("decimal(20,6)")  # leaves a quotient 13 digits after the point
    months = monthly_revenue(orders).select("month", "revenue", exact.alias("now"), F.lag(exact).over(Window.orderBy("month")).alias("before"))
    growth = F.round(F.try_divide((F.col("now") - F.col("before")) * 100, F.col("before")), 2)
    return months.select("month", "revenue", F.col("before").cast("double").alias("prev_month_revenue"),
                         (F.col("now") - F.col("before")).cast("double").alias("abs_change"), growth.cast("double").alias("pct_growth"))


def monthly_running_total(orders: DataFrame) -> DataFrame:
    m = monthly_revenue(orders).withColumnRenamed("revenue", "sales")
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return m.select("month", "sales", F.sum("sales").over(w).alias("running_total_sales"))


def rolling_7d_sales(orders: DataFrame, days: int = 7) -> DataFrame:
    """Daily paid revenue with mean and sum over this and the previous six
    sales days present (rows, not calendar days)."""
    d = (paid_rows(orders).where(F.col("order_date").isNotNull())
         .groupBy(F.col("order_date").alias("day")).agg(money_sum("revenue").alias("sales")))
    w = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    return d.select("day", "sales", F.avg("sales").over(w).alias("rolling_7d_avg"),
                    F.sum("sales").over(w).alias("rolling_7d_total"))


def consecutive_month_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer, active months whose previous month is also active.

    Months are made distinct per customer first, so the per-customer window
    sees at most one row per calendar month, however busy the customer.
    """
    months = (paid_rows(orders).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", month_index("order_date").alias("m")).distinct())
    w = Window.partitionBy("customer_id").orderBy("m")
    follows = (F.col("m") - F.lag("m").over(w)) == 1
    counted = (months.withColumn("_f", follows)
               .groupBy("customer_id").agg(F.count_if(F.col("_f")).cast("long").alias("consecutive_orders"))
               .where(F.col("consecutive_orders") >= 1))
    return counted.join(customer_names(customers), "customer_id").select(
        "customer_id", "customer_name", "consecutive_orders")


def products_never_ordered(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Products no order row names (any status).  The ordered ids are made
    distinct before the anti join, so the right side is at most the catalogue."""
    ordered = orders.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.join(ordered, "product_id", "left_anti").select(
        "product_id", "product_name", "selling_price")


def revenue_per_product(orders: DataFrame) -> DataFrame:
    return (paid_rows(orders).groupBy("product_id").agg(money_sum("revenue").alias("revenue")))


def category_revenue_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Paid revenue per category and percent of all matched revenue."""
    per_cat = (revenue_per_product(orders).join(products.select("product_id", "category"), "product_id")
               .groupBy("category").agg(F.sum(F.col("revenue").cast(MONEY)).alias("_s")))
    total = per_cat.agg(F.sum("_s").alias("_t"))
    pct = F.round(F.try_divide(F.col("_s") * 100, F.col("_t")), 2)
    return (per_cat.crossJoin(F.broadcast(total))
            .select("category", F.col("_s").cast("double").alias("sum_sales"),
                    pct.cast("double").alias("percentage")))


def customer_revenue_rank(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every paying customer ranked by revenue (ties share, gaps follow),
    ranked with a distributed sort rather than a one-partition window."""
    named = (revenue_per_customer(orders).join(customer_names(customers), "customer_id")
             .select("customer_id", "customer_name", F.col("revenue").alias("total_revenue")))
    return global_rank(named, "total_revenue", "customer_id", rank_col="revenue_rank")


def top_product_per_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Best product of each category by paid revenue; ties to the smaller id."""
    per = revenue_per_product(orders).join(
        products.select("product_id", "product_name", "category"), "product_id")
    best = top_n_per_group(per, ["category"], [F.col("revenue").desc_nulls_last(),
                                              F.col("product_id").asc()], 1)
    return best.select("category", "product_id", "product_name", "revenue")


def order_history_page(orders: DataFrame, customer_id: int, n: int = 10, offset: int = 0) -> DataFrame:
    """Positions offset+1 .. offset+n of one customer's orders by date (NULL
    last) then the remaining columns; a top-(offset+n) per the filter."""
    order = [F.col(c).asc_nulls_last() for c in
             ("order_date", "order_id", "product_id", "quantity", "unit_price", "payment_status")]
    mine = orders.where(F.col("customer_id") == F.lit(customer_id))
    head = mine.orderBy(*order).limit(offset + n)
    w = Window.orderBy(*order)
    numbered = head.withColumn("position", F.row_number().over(w).cast("long"))
    return numbered.where(F.col("position") > offset).select(
        "position", "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
        "payment_status")


# DuckDB statements of the same queries, used to check the Spark results.
def _with_clean_orders(body: str) -> str:
    return f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
c AS ({CLEAN_CUSTOMERS_SQL}),
names AS (SELECT customer_id, min(customer_name) AS customer_name FROM c GROUP BY customer_id),
paid AS (SELECT *, quantity * unit_price AS revenue FROM o WHERE lower(payment_status) = 'paid')
{body}
"""


TOP_CUSTOMERS_SQL = _with_clean_orders("""
SELECT p.customer_id, n.customer_name, sum(revenue) AS revenue
FROM paid p JOIN names n USING (customer_id)
GROUP BY p.customer_id, n.customer_name
ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 10
""")

CONSECUTIVE_MONTH_CUSTOMERS_SQL = _with_clean_orders("""
, m AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) AS m FROM paid
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT a.customer_id, n.customer_name, CAST(count(*) AS BIGINT) AS consecutive_orders
FROM m a JOIN m b ON a.customer_id = b.customer_id AND b.m = a.m - 1
JOIN names n ON n.customer_id = a.customer_id
GROUP BY a.customer_id, n.customer_name
""")

PRODUCTS_NEVER_ORDERED_SQL = _with_clean_orders("""
SELECT product_id, product_name, selling_price FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.product_id = p.product_id)
""")

CATEGORY_REVENUE_SHARE_SQL = _with_clean_orders("""
, s AS (SELECT category, sum(revenue) AS sum_sales FROM paid JOIN shop_products USING (product_id)
        GROUP BY category)
SELECT category, sum_sales, round(100 * sum_sales / sum(sum_sales) OVER (), 2) AS percentage FROM s
""")

CUSTOMER_REVENUE_RANK_SQL = _with_clean_orders("""
, t AS (SELECT p.customer_id, n.customer_name, sum(revenue) AS total_revenue
        FROM paid p JOIN names n USING (customer_id) GROUP BY p.customer_id, n.customer_name)
SELECT customer_id, customer_name, total_revenue,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM t
""")

MONTHLY_RUNNING_TOTAL_SQL = _with_clean_orders("""
, m AS (SELECT strftime(order_date, '%Y-%m') AS month, sum(revenue) AS sales
        FROM paid WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month, sales, sum(sales) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS running_total_sales FROM m
""")

TOP_PRODUCT_PER_CATEGORY_SQL = _with_clean_orders("""
, r AS (SELECT product_id, sum(revenue) AS revenue FROM paid GROUP BY product_id),
j AS (SELECT p.category, r.product_id, p.product_name, r.revenue,
             row_number() OVER (PARTITION BY p.category ORDER BY r.revenue DESC NULLS LAST, r.product_id) AS rn
      FROM r JOIN shop_products p USING (product_id))
SELECT category, product_id, product_name, revenue FROM j WHERE rn = 1
""")

ROLLING_7D_SALES_SQL = _with_clean_orders("""
, d AS (SELECT order_date AS day, sum(revenue) AS sales FROM paid WHERE order_date IS NOT NULL GROUP BY 1)
SELECT day, sales, avg(sales) OVER w AS rolling_7d_avg, sum(sales) OVER w AS rolling_7d_total
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
""")

ORDER_HISTORY_PAGE_SQL = _with_clean_orders("""
, mine AS (SELECT * FROM o WHERE customer_id = (SELECT min(customer_id) FROM o)),
numbered AS (SELECT CAST(row_number() OVER (ORDER BY order_date NULLS LAST, order_id NULLS LAST,
                     product_id NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST,
                     payment_status NULLS LAST) AS BIGINT) AS position, * FROM mine)
SELECT position, order_id, customer_id, product_id, order_date, quantity, unit_price, payment_status
FROM numbered WHERE position BETWEEN 1 AND 10
""")


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per month ('yyyy-MM' of the order date) and normalised status
    (trimmed, lower case; NULL is a status of its own), with the status's
    percent of the month's orders.  Orders without a date are left out."""
    per = (orders.where(F.col("order_date").isNotNull())
           .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"),
                    F.lower(F.trim("payment_status")).alias("status"))
           .agg(F.count(F.lit(1)).cast("long").alias("orders")))
    months = per.groupBy("month").agg(F.sum("orders").alias("_month_total"))
    return per.join(months, "month").select("month", "status", "orders",
                                            ratio_half_up("orders", "_month_total").alias("pct"))


ORDER_STATUS_FUNNEL_SQL = _with_clean_orders("""
, per AS (SELECT strftime(order_date, '%Y-%m') AS month, lower(trim(payment_status)) AS status,
                 CAST(count(*) AS BIGINT) AS orders
          FROM o WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, status, orders,
       CAST(floor((20000.0 * orders + sum(orders) OVER (PARTITION BY month))
                  / (2.0 * sum(orders) OVER (PARTITION BY month))) / 100.0 AS DOUBLE) AS pct
FROM per
""")
