"""Concrete queries for the basic operations the shop, HR, trip and text
work is made of: scans and sinks, table changes, projections and filters,
joins, aggregates, windows, sorts, unions, scalar and array functions, and
the Python-function path.  Each runs over whole tables and uses the Spark
operation directly.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.datetime import parse_mixed_timestamp
from ledgerline.functions.text import capitalize_first, normalize_event_type
from ledgerline.operators.changes import update_where
from ledgerline.plans import audit
from ledgerline.plans import shop_cleaning as sc
from ledgerline.plans.hr import DEPARTMENT_STAFF_LISTING_SQL, department_staff_listing
from ledgerline.plans.text import words
from ledgerline.session import workspace
from ledgerline.sources import files
from ledgerline.sources.tables import Tables


def _t(spark, d) -> Tables:
    return Tables(spark, d)


def _raw(spark, d):
    t = _t(spark, d)
    return {role: t.shop_raw(role) for role in ("customers", "products", "orders", "clickstream")}


# -- scans and sinks ----------------------------------------------------------

def csv_scan(spark: SparkSession, d: str) -> DataFrame:
    """Orders written as CSV with a header, read back by header name with
    the typed schema."""
    orders = sc.clean_orders(_t(spark, d).shop_orders)
    path = workspace(spark, "files", "orders_csv")
    files.write_csv(orders, path)
    return files.read_csv(spark, path, orders.schema)


def json_scan(spark: SparkSession, d: str) -> DataFrame:
    """Products written as JSON records, read back with the typed schema."""
    products = sc.clean_products(_t(spark, d).shop_products)
    path = workspace(spark, "files", "products_json")
    files.write_json(products, path)
    return files.read_json_records(spark, path, products.schema)


def parquet_scan(spark: SparkSession, d: str) -> DataFrame:
    return spark.read.parquet(_t(spark, d).path("trips"))


def text_scan(spark: SparkSession, d: str) -> DataFrame:
    """Document texts written as text files, read back one row per line."""
    path = workspace(spark, "files", "documents_text")
    _t(spark, d).documents.select("text").where(F.col("text").isNotNull()).write.mode("overwrite").text(path)
    return files.read_text_lines(spark, path)


def table_scan(spark: SparkSession, d: str) -> DataFrame:
    """A named table read through SQL."""
    _t(spark, d).shop_products.createOrReplaceTempView("shop_products")
    return spark.sql("SELECT product_id, product_name, category, selling_price FROM shop_products")


def inline_table(spark: SparkSession, d: str) -> DataFrame:
    """A small literal lookup (payment status -> counts as revenue) joined to
    the orders' normalised status."""
    lookup = spark.createDataFrame([("paid", True), ("pending", False), ("failed", False), ("refunded", False)],
                                   "status string, counts_as_revenue boolean")
    orders = sc.clean_orders(_t(spark, d).shop_orders)
    per = orders.groupBy(F.lower(F.trim("payment_status")).alias("status")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"))
    return per.join(F.broadcast(lookup), "status", "left")


def csv_sink(spark: SparkSession, d: str) -> DataFrame:
    return files.read_csv(spark, _written(spark, d, "csv"), _sales_schema(spark, d))


def json_sink(spark: SparkSession, d: str) -> DataFrame:
    return files.read_json_records(spark, _written(spark, d, "json"), _sales_schema(spark, d))


def parquet_sink(spark: SparkSession, d: str) -> DataFrame:
    return spark.read.parquet(_written(spark, d, "parquet"))


def _sales_schema(spark, d):
    return _t(spark, d).daily_sales.schema


def _written(spark, d, fmt: str) -> str:
    """Daily sales written (overwrite) in a format; returns the folder."""
    path = workspace(spark, "files", f"daily_sales_{fmt}")
    df = _t(spark, d).daily_sales
    if fmt == "csv":
        files.write_csv(df, path)
    elif fmt == "json":
        files.write_json(df, path)
    else:
        files.write_parquet(df, path)
    return path


# -- table changes ------------------------------------------------------------

def create_insert(spark: SparkSession, d: str) -> DataFrame:
    """Create an empty typed employee table, then append the query result of
    the employee rows into it."""
    e = _t(spark, d).employees
    path = workspace(spark, "tables", "employees_created")
    spark.createDataFrame([], e.schema).write.mode("overwrite").parquet(path)
    e.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def update_city(spark: SparkSession, d: str, employee_id: int | None = None, city: str = "Brussels") -> DataFrame:
    """Move one employee (the smallest id by default) to another city."""
    e = _t(spark, d).employees
    target = F.col("employee_id") == (F.lit(employee_id) if employee_id is not None else
                                      F.lit(e.agg(F.min("employee_id")).first()[0]))
    return update_where(e, target, {"city": F.lit(city)})


# -- projections and filters --------------------------------------------------

def project(spark: SparkSession, d: str) -> DataFrame:
    """The money columns of the trips; the scan reads these alone."""
    return _t(spark, d).trips.select("pickup_zip", "trip_distance", "fare_amount")


def rename_columns(spark: SparkSession, d: str) -> DataFrame:
    c = _t(spark, d).shop_customers
    return c.withColumnsRenamed({"customer_name": "name", "signup_date": "signed_up"})


def derive_column(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d).daily_sales.withColumn("total_sales", F.col("quantity") * F.col("price"))


def filter_compare(spark: SparkSession, d: str) -> DataFrame:
    e = _t(spark, d).employees
    return e.where(((F.col("age") > 30) & (F.col("salary") > 60000)) | ~(F.col("age") >= 25))


def filter_between(spark: SparkSession, d: str) -> DataFrame:
    """Trips of a middling length."""
    return _t(spark, d).trips.where(F.col("trip_distance").between(2, 5))


def filter_like(spark: SparkSession, d: str) -> DataFrame:
    """Events on product pages (a prefix pattern pushed to the scan)."""
    return _t(spark, d).clickstream.where(F.col("page_url").like("/product/%")).select("event_id", "page_url")


def filter_in(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d).trips
    return t.where(F.dayofweek("tpep_pickup_datetime").isin(1, 7))


def filter_nulls(spark: SparkSession, d: str) -> DataFrame:
    """Employees whose salary is missing."""
    return _t(spark, d).employees.where(F.col("salary").isNull())


def fill_constant(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d).employees.na.fill({"city": "Unknown", "salary": 0})


def distinct_rows(spark: SparkSession, d: str) -> DataFrame:
    """The routes that occur."""
    return _t(spark, d).trips.select("pickup_zip", "dropoff_zip").distinct()


def case_when(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d).trips
    dow = F.dayofweek("tpep_pickup_datetime")
    kind = F.when(dow.isin(1, 7), "Weekend").when(dow.isNotNull(), "Weekday")
    return t.select("tpep_pickup_datetime", "fare_amount", kind.alias("day_type"))


def cast_types(spark: SparkSession, d: str) -> DataFrame:
    """Orders as text (as staged), converted back to typed columns; junk
    becomes NULL instead of failing."""
    staged = files.as_plain_text(_t(spark, d).shop_orders)
    return sc.clean_orders(staged)


# -- joins --------------------------------------------------------------------

def join_inner(spark: SparkSession, d: str) -> DataFrame:
    """Pastry sales with the name of the shop that made them."""
    t = _t(spark, d)
    return t.franchise_transactions.join(t.franchises, "franchise_id").select("transaction_id", "name", "product", "quantity")


def join_left(spark: SparkSession, d: str) -> DataFrame:
    """Orders with their customer's city and product's category (chained
    left joins; keys named differently on each side)."""
    t = _t(spark, d)
    o = sc.clean_orders(t.shop_orders)
    c = sc.clean_customers(t.shop_customers).select(F.col("customer_id").alias("cid"), "city").distinct()
    p = t.shop_products.select(F.col("product_id").alias("pid"), "category")
    return (o.join(c, o.customer_id == c.cid, "left").join(p, o.product_id == p.pid, "left")
            .drop("cid", "pid"))


def join_right(spark: SparkSession, d: str) -> DataFrame:
    """Every department with its staff, if any."""
    t = _t(spark, d)
    return department_staff_listing(t.employees, t.departments)


def join_cross_stats(spark: SparkSession, d: str) -> DataFrame:
    """Every paid trip with the paid mean and deviation (a one-row aggregate
    broadcast to every task)."""
    t = _t(spark, d).trips.where(F.col("fare_amount") > 0)
    stats = t.agg(F.avg("fare_amount").alias("mean_fare"), F.stddev_samp("fare_amount").alias("stddev_fare"))
    return t.crossJoin(F.broadcast(stats))


def scalar_subquery(spark: SparkSession, d: str) -> DataFrame:
    """Device share of all clean events, with the total as a scalar subquery."""
    clean = sc.clean_clickstream(_t(spark, d).read("clickstream", positioned=True))
    clean.createOrReplaceTempView("clean_clickstream")
    return spark.sql("""
        SELECT device_type, count(*) AS events,
               round(100.0 * count(*) / (SELECT count(*) FROM clean_clickstream), 2) AS pct
        FROM clean_clickstream GROUP BY device_type""")


def cte_chain(spark: SparkSession, d: str) -> DataFrame:
    """Best month per franchise as named intermediate results."""
    _t(spark, d).franchise_transactions.createOrReplaceTempView("franchise_transactions")
    return spark.sql("""
        WITH amounts AS (
          SELECT franchise_id, date_trunc('month', date_time) AS month,
                 CASE WHEN isnan(total_price) THEN NULL ELSE total_price END AS amount
          FROM franchise_transactions WHERE date_time IS NOT NULL),
        monthly AS (
          SELECT franchise_id, month, sum(amount) AS monthly_sales, count(*) AS transaction_count
          FROM amounts GROUP BY franchise_id, month),
        ranked AS (
          SELECT *, row_number() OVER (PARTITION BY franchise_id
                                       ORDER BY monthly_sales DESC NULLS LAST, month) AS rn
          FROM monthly)
        SELECT franchise_id, CAST(month AS DATE) AS month, monthly_sales, transaction_count
        FROM ranked WHERE rn = 1""")


# -- aggregates ---------------------------------------------------------------

def agg_global(spark: SparkSession, d: str) -> DataFrame:
    e = _t(spark, d).employees
    return e.agg(F.count(F.lit(1)).alias("employees"), F.avg("salary").alias("avg_salary"),
                 F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"),
                 F.avg("age").alias("mean_age"))


def agg_grouped(spark: SparkSession, d: str) -> DataFrame:
    e = _t(spark, d).employees
    return e.groupBy("department_id").agg(F.count("department_id").alias("employees"),
                                          F.avg("salary").alias("mean_salary"), F.max("salary").alias("max_salary"))


def agg_having(spark: SparkSession, d: str) -> DataFrame:
    """Pastries sold in more than a thousand pieces, refunds taken off."""
    sold = _t(spark, d).franchise_transactions.groupBy("product").agg(F.sum("quantity").alias("pieces"))
    return sold.where(F.col("pieces") > 1000)


def count_distinct(spark: SparkSession, d: str) -> DataFrame:
    """Distinct known customers among clean events (two-phase distinct)."""
    clean = sc.clean_clickstream(_t(spark, d).read("clickstream", positioned=True))
    return clean.agg(F.count_distinct("customer_id").alias("customers"))


def count_conditional(spark: SparkSession, d: str) -> DataFrame:
    clean = sc.clean_clickstream(_t(spark, d).read("clickstream", positioned=True))
    return clean.agg(F.count_if(F.col("device_type") == "unknown").alias("unknown_devices"),
                     F.count_if(F.col("customer_id").isNull()).alias("anonymous_events"))


def value_counts(spark: SparkSession, d: str) -> DataFrame:
    """Raw device values without NULL, most frequent first."""
    c = _t(spark, d).clickstream
    return (c.where(F.col("device_type").isNotNull()).groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc(), "device_type"))


def agg_stddev(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d).trips.where(F.col("fare_amount") > 0)
    return t.agg(F.stddev_samp("fare_amount").alias("stddev_fare"))


# -- windows and sorts --------------------------------------------------------

def win_running_range(spark: SparkSession, d: str) -> DataFrame:
    """Each paid order with the revenue of all orders up to its date, peers
    (same date) sharing one value.  Days are totalled first, so the ordered
    window runs over one row per day; the totals join back to the orders."""
    o = sc.clean_orders(_t(spark, d).shop_orders)
    paid = (o.where((F.lower("payment_status") == "paid") & F.col("order_date").isNotNull())
            .withColumn("revenue", F.col("quantity") * F.col("unit_price")))
    days = paid.groupBy("order_date").agg(F.sum(F.col("revenue").cast("decimal(38,10)")).alias("_d"))
    w = Window.orderBy("order_date").rangeBetween(Window.unboundedPreceding, 0)
    days = days.select("order_date", F.sum("_d").over(w).cast("double").alias("running_revenue"))
    return paid.join(days, "order_date").select("order_id", "order_date", "revenue", "running_revenue")


def sort_multi(spark: SparkSession, d: str) -> DataFrame:
    """The price list: by category, dearest first."""
    return _t(spark, d).shop_products.select("category", "selling_price", "product_id", "product_name").orderBy(
        "category", F.col("selling_price").desc_nulls_last(), "product_id")


def head_tail(spark: SparkSession, d: str, n: int = 5, row: int = 10) -> DataFrame:
    """First n, last n and the row at position ``row``, counted from 0, by employee id."""
    e = _t(spark, d).employees
    head = e.orderBy("employee_id").limit(n).withColumn("part", F.lit("head"))
    tail = e.orderBy(F.col("employee_id").desc()).limit(n).withColumn("part", F.lit("tail"))
    at = e.orderBy("employee_id").offset(row).limit(1).withColumn("part", F.lit("row"))
    return head.unionByName(tail).unionByName(at)


def union_all(spark: SparkSession, d: str) -> DataFrame:
    """Cities of shop and bakery customers, stacked (duplicates kept)."""
    t = _t(spark, d)
    shop = t.shop_customers.select(F.lit("shop").alias("source"), "city")
    bakery = t.franchise_customers.select(F.lit("bakery").alias("source"), "city")
    return shop.unionByName(bakery)


# -- scalar and array functions -------------------------------------------------

def str_case_trim(spark: SparkSession, d: str) -> DataFrame:
    c = _t(spark, d).shop_customers
    return c.select("customer_id", "city", F.lower("city").alias("lower"), F.upper("city").alias("upper"),
                    F.trim("city").alias("trimmed"))


def str_replace(spark: SparkSession, d: str) -> DataFrame:
    c = _t(spark, d).clickstream
    return c.select("event_type", normalize_event_type("event_type").alias("normalized"),
                    F.regexp_replace("page_url", r"\?.*$", "").alias("page_path"))


def str_substr_concat(spark: SparkSession, d: str) -> DataFrame:
    c = _t(spark, d).shop_customers
    return c.select("customer_id", "city", capitalize_first("city").alias("city_clean"),
                    F.concat(F.substring("customer_name", 1, 1), F.lit("."), F.col("customer_id").cast("string"))
                    .alias("tag"))


def str_format(spark: SparkSession, d: str) -> DataFrame:
    """Receipt lines; a line with a missing part is missing."""
    s = _t(spark, d).daily_sales
    total = F.col("quantity") * F.col("price")
    known = F.col("product").isNotNull() & total.isNotNull()
    return s.select("order_id", F.when(known, F.format_string("%s x %d at %.2f", "product", "quantity", "price")).alias("line"),
                    F.format_number(total, 2).alias("total_text"))


def date_parse(spark: SparkSession, d: str) -> DataFrame:
    c = _t(spark, d).clickstream
    return c.select("event_timestamp", parse_mixed_timestamp("event_timestamp").alias("parsed"))


def date_bucket(spark: SparkSession, d: str) -> DataFrame:
    p = F.col("tpep_pickup_datetime")
    return _t(spark, d).trips.select(p, F.trunc(F.to_date(p), "month").alias("month_start"),
                                     F.date_trunc("day", p).alias("day_start"), F.to_date(p).alias("day"),
                                     F.date_format(p, "yyyy-MM").alias("year_month"))


def date_parts(spark: SparkSession, d: str) -> DataFrame:
    p = F.col("tpep_pickup_datetime")
    return _t(spark, d).trips.select(p, F.year(p).alias("year"), F.month(p).alias("month"), F.hour(p).alias("hour"),
                                     F.dayofweek(p).alias("weekday"), F.date_format(p, "EEEE").alias("day_name"))


def date_diff(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d).trips
    secs = F.unix_timestamp("tpep_dropoff_datetime") - F.unix_timestamp("tpep_pickup_datetime")
    return t.select("tpep_pickup_datetime", "tpep_dropoff_datetime", (secs / 60.0).alias("minutes"))


def math_ops(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d).trips
    return t.select("fare_amount", "trip_distance", F.round("fare_amount", 1).alias("rounded"),
                    F.abs("fare_amount").alias("absolute"), F.floor("fare_amount").alias("floored"),
                    F.pow("trip_distance", 2).alias("squared"),
                    F.try_divide("fare_amount", "trip_distance").alias("per_mile"))


def array_access(spark: SparkSession, d: str) -> DataFrame:
    a = F.col("embedding")
    replaced = F.transform(a, lambda x, i: F.when(i == 0, F.lit(0.0).cast("float")).otherwise(x))
    return _t(spark, d).embeddings.select(
        "vec_id", F.try_element_at(a, F.lit(1)).alias("first"), F.try_element_at(a, F.lit(-1)).alias("last"),
        F.slice(a, 2, 3).alias("middle"), replaced.alias("first_zeroed"))


def array_compute(spark: SparkSession, d: str, rate: float = 0.18) -> DataFrame:
    a = F.col("embedding")
    return _t(spark, d).embeddings.select(
        "vec_id", F.filter(a, lambda x: x > 0).alias("positives"),
        F.transform(a, lambda x: x * (1 + rate)).alias("scaled"), F.array_distinct(a).alias("distinct"),
        F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))).alias("total"),
        F.array_min(a).alias("min"), F.array_max(a).alias("max"))


def map_struct_access(spark: SparkSession, d: str) -> DataFrame:
    """Per known customer: a map of device -> events and a profile struct;
    a field read, a field replaced and the map iterated as rows."""
    clean = sc.clean_clickstream(_t(spark, d).read("clickstream", positioned=True)).where(
        F.col("customer_id").isNotNull())
    per = clean.groupBy("customer_id", "device_type").agg(F.count(F.lit(1)).alias("n"))
    m = per.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("device_type", "n"))).alias("devices"))
    m = m.withColumn("profile", F.struct(F.col("customer_id").alias("id"),
                                         F.try_element_at("devices", F.lit("mobile")).alias("mobile")))
    m = m.withColumn("profile", F.col("profile").withField("mobile", F.coalesce("profile.mobile", F.lit(0))))
    return m.select("customer_id", F.col("profile.mobile").alias("mobile_events"), F.explode("devices"))


# -- Python functions -----------------------------------------------------------

def apply_scalar(spark: SparkSession, d: str) -> DataFrame:
    """Last names without accents, as search keys: Unicode decomposition has
    no built-in expression, so pandas does it for a whole batch at a time."""
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKD").str.encode("ascii", "ignore").str.decode("ascii").str.lower()

    return _t(spark, d).employees.select("employee_id", "last_name", plain("last_name").alias("search_name"))


def flat_map(spark: SparkSession, d: str) -> DataFrame:
    return words(_t(spark, d).documents.where(F.col("text").isNotNull()))


# -- checks of the raw inputs -----------------------------------------------------

def check_required_columns(spark: SparkSession, d: str) -> DataFrame:
    return audit.check_required_columns(_raw(spark, d))


def check_duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    return audit.check_duplicate_keys(_raw(spark, d))


def check_positive_quantity(spark: SparkSession, d: str) -> DataFrame:
    return audit.check_positive_quantity(_t(spark, d).shop_orders)


def check_order_dates(spark: SparkSession, d: str, run_date: dt.date | None = None) -> DataFrame:
    return audit.check_order_dates(_t(spark, d).shop_orders, run_date or dt.datetime.now(dt.timezone.utc).date())


def check_timestamp_formats(spark: SparkSession, d: str) -> DataFrame:
    return audit.check_timestamp_formats(_t(spark, d).clickstream)


def normalize_event_types(spark: SparkSession, d: str) -> DataFrame:
    """Distinct raw spellings and their normalised event type."""
    return _t(spark, d).clickstream.select("event_type").distinct().select(
        "event_type", normalize_event_type("event_type").alias("normalized"))


def parse_mixed_timestamps(spark: SparkSession, d: str) -> DataFrame:
    return date_parse(spark, d)


def daily_sales_totals(spark: SparkSession, d: str) -> DataFrame:
    return derive_column(spark, d)


# DuckDB statements of the same queries, used to check the Spark results.
PARQUET_SCAN_SQL = "SELECT * FROM trips"
TABLE_SCAN_SQL = "SELECT product_id, product_name, category, selling_price FROM shop_products"
CSV_SCAN_SQL = sc.CLEAN_ORDERS_SQL
JSON_SCAN_SQL = sc.CLEAN_PRODUCTS_SQL
DAILY_SALES_SQL = "SELECT * FROM daily_sales"
TEXT_SCAN_SQL = """
SELECT unnest(string_split_regex(text, '\\r\\n|\\r|\\n')) AS value FROM documents WHERE text IS NOT NULL
"""
INLINE_TABLE_SQL = f"""
WITH o AS ({sc.CLEAN_ORDERS_SQL}),
lookup(status, counts_as_revenue) AS (VALUES ('paid', true), ('pending', false), ('failed', false),
                                             ('refunded', false)),
per AS (SELECT lower(trim(payment_status)) AS status, CAST(count(*) AS BIGINT) AS orders FROM o GROUP BY 1)
SELECT per.status, per.orders, lookup.counts_as_revenue FROM per LEFT JOIN lookup USING (status)
"""
CREATE_INSERT_SQL = "SELECT * FROM employees"
UPDATE_CITY_SQL = """
SELECT employee_id, first_name, last_name, gender, age, department_id,
       CASE WHEN employee_id = (SELECT min(employee_id) FROM employees) THEN 'Brussels' ELSE city END AS city, salary
FROM employees
"""
PROJECT_SQL = "SELECT pickup_zip, trip_distance, fare_amount FROM trips"
RENAME_COLUMNS_SQL = """
SELECT customer_id, customer_name AS name, email, city, signup_date AS signed_up FROM shop_customers
"""
DERIVE_COLUMN_SQL = "SELECT *, quantity * price AS total_sales FROM daily_sales"
FILTER_COMPARE_SQL = "SELECT * FROM employees WHERE (age > 30 AND salary > 60000) OR NOT (age >= 25)"
FILTER_BETWEEN_SQL = "SELECT * FROM trips WHERE trip_distance BETWEEN 2 AND 5"
FILTER_LIKE_SQL = "SELECT event_id, page_url FROM clickstream WHERE starts_with(page_url, '/product/')"
FILTER_IN_SQL = "SELECT * FROM trips WHERE dayofweek(tpep_pickup_datetime) IN (0, 6)"
FILTER_NULLS_SQL = "SELECT * FROM employees WHERE salary IS NULL"
FILL_CONSTANT_SQL = """
SELECT employee_id, first_name, last_name, gender, age, department_id, coalesce(city, 'Unknown') AS city,
       coalesce(salary, 0) AS salary
FROM employees
"""
DISTINCT_ROWS_SQL = "SELECT pickup_zip, dropoff_zip FROM trips GROUP BY ALL"
CASE_WHEN_SQL = """
SELECT tpep_pickup_datetime, fare_amount,
       CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 'Weekend'
            WHEN tpep_pickup_datetime IS NOT NULL THEN 'Weekday' END AS day_type
FROM trips
"""
JOIN_INNER_SQL = """
SELECT transaction_id, name, product, quantity FROM franchise_transactions JOIN franchises USING (franchise_id)
"""
JOIN_LEFT_SQL = f"""
WITH o AS ({sc.CLEAN_ORDERS_SQL}), c AS (SELECT DISTINCT customer_id AS cid, city FROM ({sc.CLEAN_CUSTOMERS_SQL}) x)
SELECT o.*, c.city, p.category FROM o LEFT JOIN c ON o.customer_id = c.cid
LEFT JOIN shop_products p ON o.product_id = p.product_id
"""
JOIN_RIGHT_SQL = DEPARTMENT_STAFF_LISTING_SQL
JOIN_CROSS_STATS_SQL = """
WITH p AS (SELECT * FROM trips WHERE fare_amount > 0)
SELECT p.*, s.mean_fare, s.stddev_fare
FROM p CROSS JOIN (SELECT avg(fare_amount) AS mean_fare, stddev_samp(fare_amount) AS stddev_fare FROM p) s
"""
AGG_GLOBAL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS employees, avg(salary) AS avg_salary, min(salary) AS min_salary,
       max(salary) AS max_salary, avg(age) AS mean_age FROM employees
"""
AGG_GROUPED_SQL = """
SELECT department_id, CAST(count(department_id) AS BIGINT) AS employees, avg(salary) AS mean_salary,
       max(salary) AS max_salary FROM employees GROUP BY department_id
"""
AGG_HAVING_SQL = """
SELECT product, CAST(sum(quantity) AS BIGINT) AS pieces FROM franchise_transactions GROUP BY product HAVING sum(quantity) > 1000
"""
COUNT_DISTINCT_SQL = f"SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM ({sc.CLEAN_CLICKSTREAM_ROWS_SQL}) c"
COUNT_CONDITIONAL_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE device_type = 'unknown') AS BIGINT) AS unknown_devices,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS anonymous_events
FROM ({sc.CLEAN_CLICKSTREAM_ROWS_SQL}) c
"""
VALUE_COUNTS_SQL = """
SELECT device_type, CAST(count(*) AS BIGINT) AS count FROM clickstream WHERE device_type IS NOT NULL
GROUP BY device_type ORDER BY count DESC, device_type
"""
AGG_STDDEV_SQL = "SELECT stddev_samp(fare_amount) AS stddev_fare FROM trips WHERE fare_amount > 0"
WIN_RUNNING_RANGE_SQL = f"""
WITH o AS ({sc.CLEAN_ORDERS_SQL}),
p AS (SELECT order_id, order_date, quantity * unit_price AS revenue FROM o
      WHERE lower(payment_status) = 'paid' AND order_date IS NOT NULL)
SELECT order_id, order_date, revenue, sum(revenue) OVER (ORDER BY order_date) AS running_revenue FROM p
"""
SORT_MULTI_SQL = """
SELECT category, selling_price, product_id, product_name FROM shop_products
ORDER BY category NULLS FIRST, selling_price DESC NULLS LAST, product_id
"""
UNION_ALL_SQL = """
SELECT 'shop' AS source, city FROM shop_customers UNION ALL SELECT 'bakery', city FROM franchise_customers
"""
STR_CASE_TRIM_SQL = """
SELECT customer_id, city, lower(city) AS lower, upper(city) AS upper, trim(city) AS trimmed FROM shop_customers
"""
DATE_PARSE_SQL = f"""
SELECT event_timestamp,
       CASE WHEN regexp_full_match(event_timestamp, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
              THEN try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ')
            WHEN regexp_full_match(event_timestamp, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(event_timestamp, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')
              THEN try_strptime(event_timestamp, '%d/%m/%Y %H:%M') END AS parsed
FROM clickstream
"""
DATE_BUCKET_SQL = """
SELECT tpep_pickup_datetime, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month_start,
       date_trunc('day', tpep_pickup_datetime) AS day_start, CAST(tpep_pickup_datetime AS DATE) AS day,
       strftime(tpep_pickup_datetime, '%Y-%m') AS year_month
FROM trips
"""
DATE_PARTS_SQL = """
SELECT tpep_pickup_datetime, year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month,
       hour(tpep_pickup_datetime) AS hour, dayofweek(tpep_pickup_datetime) + 1 AS weekday,
       dayname(tpep_pickup_datetime) AS day_name
FROM trips
"""
DATE_DIFF_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime)))
         / 60.0 AS minutes
FROM trips
"""
