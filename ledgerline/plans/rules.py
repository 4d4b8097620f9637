"""Business rules on rows: exam grading, invoices, discounts, amount
cleaning, ordered processing limits, prepaid balances, status summaries and
the taxed city/category report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import nan_to_null
from ledgerline.operators.banding import band
from ledgerline.operators.prefix import sliced_running_sum
from ledgerline.plans.shop_cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_ORDERS_SQL

DEC = "decimal(38,10)"

# Grade bands: lower bound of the percent for each letter, highest first.
GRADE_BANDS = [(90, "A"), (75, "B"), (60, "C"), (40, "D")]


def score_grading(scores: DataFrame, pass_above: float = 40, mean_pass_from: float = 35) -> DataFrame:
    """Percent (1 decimal, NULL when out of 0..max), grade, pass flag and the
    student's mean over valid marks.  The per-student mean is a grouped
    aggregate joined back, not a window, so a student with many marks is
    combined map-side."""
    valid = F.col("score").between(0, F.col("max_score"))
    pct = F.when(valid & (F.col("max_score") != 0),
                 F.round(F.col("score").cast(DEC) * 100 / F.col("max_score").cast(DEC), 1).cast("double"))
    graded = scores.withColumn("percent", pct)
    graded = graded.withColumn("grade", F.when(F.col("percent").isNotNull(),
                                               band(F.col("percent"), GRADE_BANDS, "F")))
    graded = graded.withColumn("passed", F.when(F.col("percent").isNotNull(), F.col("percent") > pass_above))
    total = F.sum(F.col("percent").cast("decimal(28,1)"))
    means = graded.groupBy("student_id").agg(
        (total.cast("double") / F.count("percent")).alias("student_mean"),
        (total >= F.lit(str(mean_pass_from)).cast(DEC) * F.count("percent")).alias("_reached"))
    return (graded.join(means, "student_id")
            .select("student_id", "subject", "percent", "grade", "passed", "student_mean",
                    F.when(F.col("student_mean").isNotNull(), F.col("_reached")).alias("student_passed")))


def invoice_totals(orders: DataFrame, tax_rate: float = 0.05) -> DataFrame:
    """Subtotal (exact), tax and grand total, each half up to cents."""
    sub = F.col("quantity").cast(DEC) * F.col("unit_price").cast(DEC)
    rate = F.lit(str(tax_rate)).cast(DEC)
    return orders.select("order_id", sub.cast("double").alias("subtotal"),
                         F.round(sub * rate, 2).cast("double").alias("tax"),
                         F.round(sub * (F.lit(1).cast(DEC) + rate), 2).cast("double").alias("grand_total"))


def discount_pricing(products: DataFrame, percent: float = 12.5) -> DataFrame:
    """Shown discount floored to cents; final price from the unfloored one."""
    price = F.col("selling_price").cast(DEC)
    disc = price * F.lit(str(percent)).cast(DEC) / 100
    return products.select("product_id", "selling_price",
                           (F.floor(disc * 100) / 100).cast("double").alias("discount"),
                           F.round(price - disc, 2).cast("double").alias("final_price"))


def clean_discount_summary(tx: DataFrame, threshold: float = 200, rate: float = 0.1) -> DataFrame:
    """Drop NULL/NaN/non-positive amounts, take ``rate`` off amounts above
    ``threshold``, then count, total, mean, min and max."""
    a = nan_to_null("total_price")
    kept = tx.select(a.alias("a")).where(F.col("a") > 0)
    adj = F.when(F.col("a") > threshold, F.col("a").cast(DEC) * (1 - F.lit(str(rate)).cast(DEC))) \
        .otherwise(F.col("a").cast(DEC))
    k = kept.select(adj.alias("x"))
    return k.agg(F.count(F.lit(1)).cast("long").alias("count"),
                  F.round(F.sum("x"), 2).cast("double").alias("total"),
                  (F.sum("x").cast("double") / F.count("x")).alias("mean"),
                  F.round(F.min("x"), 2).cast("double").alias("min"),
                  F.round(F.max("x"), 2).cast("double").alias("max"))


def _ordered(tx: DataFrame) -> DataFrame:
    return (tx.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull())
            .withColumn("amount", nan_to_null("total_price")))


def _key() -> F.Column:
    return F.struct(F.col("date_time"), F.col("transaction_id"))


def process_until_breach(tx: DataFrame, limit: float = 10000) -> DataFrame:
    """Per customer in (time, id) order: skip NULL/negative amounts and stop
    before the first amount above ``limit``.

    No ordered window is needed: the stop point is each customer's smallest
    (time, id) key among breaching rows, a grouped minimum combined
    map-side; rows before it are processed.  Exact copies share their key, so
    copies of a breaching row are all stopped and copies before it all pass.
    """
    t = _ordered(tx)
    stops = (t.where(F.col("amount") > limit).groupBy("customer_id")
             .agg(F.min(_key()).alias("_stop")))
    kept = t.where(F.col("amount").isNotNull() & (F.col("amount") >= 0))
    j = kept.join(stops, "customer_id", "left")
    return (j.where(F.col("_stop").isNull() | (_key() < F.col("_stop")))
            .select("customer_id", "transaction_id", "date_time", "amount"))


def balance_until_overdraft(tx: DataFrame, opening: float = 500) -> DataFrame:
    """Prepaid balance per customer: opening minus the running sum of
    non-zero amounts in (time, id) order, up to and including the first row
    whose balance is below zero.

    Exact copies (same customer, time and id) are first collapsed into one
    row with a multiplicity, a grouped count that combines map-side however
    many copies there are.  The running sum over the collapsed rows is
    computed per (customer, day) and carried across days, so one very active
    customer does not serialise on a single task.  Within a group of copies
    the balance falls by the amount per copy, so the first copy that goes
    negative is found arithmetically; the copies are expanded back only up
    to it.
    """
    t = _ordered(tx).where(F.col("amount").isNotNull() & (F.col("amount") != 0))
    groups = (t.groupBy("customer_id", "date_time", "transaction_id", "amount")
              .agg(F.count(F.lit(1)).alias("_m")))
    groups = groups.withColumn("_total", F.col("amount").cast(DEC) * F.col("_m"))
    run = sliced_running_sum(groups, ["customer_id"], ["date_time", "transaction_id", "amount"], "_total",
                             F.to_date("date_time"), "_spent", exact=False)
    a = F.col("amount").cast(DEC)
    start_balance = F.lit(str(opening)).cast(DEC) - (F.col("_spent") - F.col("_total"))
    run = run.withColumn("_b0", start_balance)
    # First copy j (1-based) with b0 - j * a < 0; only debits (a > 0) can go below zero when the
    # balance before the group is not negative.
    first_neg = F.when((a > 0) & (F.col("_b0") - a * F.col("_m") < 0),
                       F.least(F.col("_m"), F.greatest(F.lit(1), F.expr(f"_b0 div CAST(amount AS {DEC})") + 1)))
    run = run.withColumn("_neg", first_neg)
    stop = (run.where(F.col("_neg").isNotNull()).groupBy("customer_id")
            .agg(F.min(F.struct("date_time", "transaction_id", "amount", "_neg")).alias("_stop")))
    j = run.join(stop, "customer_id", "left")
    here = F.struct("date_time", "transaction_id", "amount")
    stop_at = F.struct("_stop.date_time", "_stop.transaction_id", "_stop.amount")
    copies = (F.when(F.col("_stop").isNull() | (here < stop_at), F.col("_m"))
              .when(here == stop_at, F.col("_stop._neg")))
    j = j.withColumn("_copies", copies).where(F.col("_copies").isNotNull())
    out = j.select("customer_id", "transaction_id", "date_time", "amount", "_b0",
                   F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies").cast("long"))).alias("_j"))
    return out.select("customer_id", "transaction_id", "date_time", "amount",
                      (F.col("_b0") - F.col("amount").cast(DEC) * F.col("_j")).cast("double").alias("balance"))


def delivered_orders_summary(orders: DataFrame, status: str = "Paid") -> DataFrame:
    """Orders of one exact status: total per customer (NULL is a customer),
    plus the sorted distinct product ids and the row count over all selected
    rows.  Product ids are made distinct in a shuffle first, so the final
    list is bounded by the product catalogue, not by order volume."""
    sel = orders.where(F.col("payment_status") == F.lit(status))
    per = sel.groupBy("customer_id").agg(
        F.sum((F.col("quantity") * F.col("unit_price")).cast(DEC)).cast("double").alias("total_amount"))
    products = (sel.where(F.col("product_id").isNotNull()).select("product_id").distinct()
                .agg(F.array_sort(F.collect_list("product_id")).alias("delivered_products")))
    count = sel.agg(F.count(F.lit(1)).cast("long").alias("delivered_orders"))
    return (per.crossJoin(F.broadcast(products)).crossJoin(F.broadcast(count))
            .select("customer_id", "total_amount",
                    F.coalesce("delivered_products", F.array().cast("array<bigint>")).alias("delivered_products"),
                    "delivered_orders"))


def city_category_report(orders: DataFrame, customers: DataFrame, products: DataFrame,
                         tax: float = 0.18) -> DataFrame:
    """Taxed sales per (customer city, product category); missing labels are
    'Unknown'.  Each order row is taxed and rounded to cents before summing."""
    cities = customers.groupBy("customer_id").agg(F.min("city").alias("city"))
    cats = products.groupBy("product_id").agg(F.min("category").alias("category"))
    j = orders.join(cities, "customer_id", "left").join(cats, "product_id", "left")
    amt = F.round(F.col("quantity").cast(DEC) * F.col("unit_price").cast(DEC) * F.lit(str(1 + tax)).cast(DEC), 2)
    j = j.select(F.coalesce("city", F.lit("Unknown")).alias("city"),
                 F.coalesce("category", F.lit("Unknown")).alias("category"), amt.alias("x"), "order_id")
    return j.groupBy("city", "category").agg(
        F.sum("x").cast("double").alias("total_sales"), (F.sum("x").cast("double") / F.count("x")).alias("avg_order_value"),
        F.count("order_id").cast("long").alias("order_count"))


# DuckDB statements of the same queries, used to check the Spark results.
SCORE_GRADING_SQL = """
WITH g AS (
  SELECT student_id, subject,
         CASE WHEN score BETWEEN 0 AND max_score AND max_score <> 0
              THEN round(CAST(score AS DECIMAL(38, 10)) * 100 / CAST(max_score AS DECIMAL(38, 10)), 1)::DOUBLE
         END AS percent
  FROM exam_scores)
SELECT student_id, subject, percent,
       CASE WHEN percent IS NULL THEN NULL WHEN percent >= 90 THEN 'A' WHEN percent >= 75 THEN 'B'
            WHEN percent >= 60 THEN 'C' WHEN percent >= 40 THEN 'D' ELSE 'F' END AS grade,
       CASE WHEN percent IS NOT NULL THEN percent > 40 END AS passed,
       avg(percent) OVER (PARTITION BY student_id) AS student_mean,
       CASE WHEN avg(percent) OVER (PARTITION BY student_id) IS NOT NULL
            THEN avg(percent) OVER (PARTITION BY student_id) >= 35 END AS student_passed
FROM g
"""

CLEAN_DISCOUNT_SUMMARY_SQL = """
WITH a AS (SELECT CAST(total_price AS DECIMAL(38, 10)) AS a FROM franchise_transactions
           WHERE NOT isnan(total_price) AND total_price > 0),
x AS (SELECT CASE WHEN a > 200 THEN a * 0.9 ELSE a END AS x FROM a)
SELECT CAST(count(*) AS BIGINT) AS count, round(sum(x), 2)::DOUBLE AS total, avg(x)::DOUBLE AS mean,
       round(min(x), 2)::DOUBLE AS min, round(max(x), 2)::DOUBLE AS max FROM x
"""

PROCESS_UNTIL_BREACH_SQL = """
WITH t AS (SELECT customer_id, transaction_id, date_time,
                  CASE WHEN isnan(total_price) THEN NULL ELSE total_price END AS amount
           FROM franchise_transactions WHERE customer_id IS NOT NULL AND date_time IS NOT NULL),
s AS (SELECT customer_id, min((date_time, transaction_id)) AS stop FROM t WHERE amount > 10000 GROUP BY 1)
SELECT t.customer_id, t.transaction_id, t.date_time, t.amount FROM t LEFT JOIN s USING (customer_id)
WHERE t.amount >= 0 AND (s.stop IS NULL OR (t.date_time, t.transaction_id) < s.stop)
"""

BALANCE_UNTIL_OVERDRAFT_SQL = """
WITH t AS (SELECT customer_id, transaction_id, date_time,
                  CASE WHEN isnan(total_price) THEN NULL ELSE total_price END AS amount
           FROM franchise_transactions WHERE customer_id IS NOT NULL AND date_time IS NOT NULL),
k AS (SELECT * FROM t WHERE amount IS NOT NULL AND amount <> 0),
b AS (SELECT *, row_number() OVER w AS rn,
             (500 - sum(CAST(amount AS DECIMAL(38, 10))) OVER w)::DOUBLE AS balance
      FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY date_time, transaction_id ROWS UNBOUNDED PRECEDING)),
f AS (SELECT customer_id, min(rn) AS stop FROM b WHERE balance < 0 GROUP BY 1)
SELECT b.customer_id, b.transaction_id, b.date_time, b.amount, b.balance FROM b LEFT JOIN f USING (customer_id)
WHERE f.stop IS NULL OR b.rn <= f.stop
"""

INVOICE_TOTALS_SQL = """
WITH o AS ({orders})
SELECT order_id, (CAST(quantity AS DECIMAL(38, 10)) * CAST(unit_price AS DECIMAL(38, 10)))::DOUBLE AS subtotal,
       round(CAST(quantity AS DECIMAL(38, 10)) * CAST(unit_price AS DECIMAL(38, 10)) * 0.05, 2)::DOUBLE AS tax,
       round(CAST(quantity AS DECIMAL(38, 10)) * CAST(unit_price AS DECIMAL(38, 10)) * 1.05, 2)::DOUBLE
         AS grand_total
FROM o
""".format(orders=CLEAN_ORDERS_SQL)

DISCOUNT_PRICING_SQL = """
SELECT product_id, selling_price,
       (floor(CAST(selling_price AS DECIMAL(18, 4)) * CAST(12.5 AS DECIMAL(18, 4)))
         / 100)::DOUBLE AS discount,
       round(CAST(selling_price AS DECIMAL(18, 4))
             - CAST(selling_price AS DECIMAL(18, 4)) * CAST(0.125 AS DECIMAL(18, 4)), 2)::DOUBLE AS final_price
FROM shop_products
"""

CITY_CATEGORY_REPORT_SQL = """
WITH o AS ({orders}), c AS ({customers}),
cities AS (SELECT customer_id, min(city) AS city FROM c GROUP BY 1),
x AS (SELECT coalesce(ci.city, 'Unknown') AS city, coalesce(p.category, 'Unknown') AS category, o.order_id,
             round(CAST(o.quantity AS DECIMAL(38, 10)) * CAST(o.unit_price AS DECIMAL(38, 10)) * 1.18, 2) AS x
      FROM o LEFT JOIN cities ci ON ci.customer_id = o.customer_id
      LEFT JOIN shop_products p ON p.product_id = o.product_id)
SELECT city, category, sum(x)::DOUBLE AS total_sales, avg(x)::DOUBLE AS avg_order_value,
       CAST(count(order_id) AS BIGINT) AS order_count
FROM x GROUP BY city, category
""".format(orders=CLEAN_ORDERS_SQL, customers=CLEAN_CUSTOMERS_SQL)

DELIVERED_ORDERS_SUMMARY_SQL = """
WITH o AS ({orders}), s AS (SELECT * FROM o WHERE payment_status = 'Paid')
SELECT customer_id, sum(CAST(quantity AS DECIMAL(38, 10)) * CAST(unit_price AS DECIMAL(38, 10)))::DOUBLE
         AS total_amount,
       (SELECT list_sort(list(DISTINCT product_id)) FROM s WHERE product_id IS NOT NULL) AS delivered_products,
       (SELECT CAST(count(*) AS BIGINT) FROM s) AS delivered_orders
FROM s GROUP BY customer_id
""".format(orders=CLEAN_ORDERS_SQL)
