"""Shop queries over ``shop_customers``, ``shop_products``, ``shop_orders``
and ``clickstream``: cleaning, revenue, checks, audit, exports and the daily
run.  Jobs that publish tables write under the session workspace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.changes import publish_bucketed, publish_version
from ledgerline.operators.checks import orphan_keys, unique_not_null, unique_not_null_sql
from ledgerline.plans import audit, buyers, customers, exports, rules
from ledgerline.plans import shop_cleaning as sc
from ledgerline.plans import shop_revenue as rev
from ledgerline.plans.shop_run import ShopLayout, shop_daily_run as run_shop_day, staging_load as stage
from ledgerline.plans.shop_run import clean_layer_summary as clean_summary
from ledgerline.plans.shop_run import read_classified_clickstream, write_clean_tables
from ledgerline.session import workspace
from ledgerline.sources.records import read_json_array
from ledgerline.sources.tables import Tables

DEFAULT_RUN_ID = "daily"
CATALOGUE_SCHEMA = ("product_id long, product_name string, category string, supplier_id long, cost_price double, "
                    "selling_price double")


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {role: t.shop_raw(role, positioned=(role == "clickstream"))
            for role in ("customers", "products", "orders", "clickstream")}


def _clean_orders(spark, tables_dir):
    return sc.clean_orders(Tables(spark, tables_dir).shop_orders)


def _clean_customers(spark, tables_dir):
    return sc.clean_customers(Tables(spark, tables_dir).shop_customers)


def _products(spark, tables_dir):
    return sc.clean_products(Tables(spark, tables_dir).shop_products)


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean customer table as a new version and returns it."""
    return publish_version(_clean_customers(spark, tables_dir), "clean_customers")


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean product table as a new version and returns it."""
    return publish_version(_products(spark, tables_dir), "clean_products")


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean order table as a new version and returns it."""
    return publish_version(_clean_orders(spark, tables_dir), "clean_orders")


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.top_customers(_clean_orders(spark, tables_dir), _clean_customers(spark, tables_dir))


def mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.mom_growth(_clean_orders(spark, tables_dir))


def consecutive_month_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.consecutive_month_customers(_clean_orders(spark, tables_dir), _clean_customers(spark, tables_dir))


def products_never_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.products_never_ordered(_products(spark, tables_dir), _clean_orders(spark, tables_dir))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.category_revenue_share(_clean_orders(spark, tables_dir), _products(spark, tables_dir))


def customer_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.customer_revenue_rank(_clean_orders(spark, tables_dir), _clean_customers(spark, tables_dir))


def monthly_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.monthly_running_total(_clean_orders(spark, tables_dir))


def top_product_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.top_product_per_category(_clean_orders(spark, tables_dir), _products(spark, tables_dir))


def rolling_7d_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.rolling_7d_sales(_clean_orders(spark, tables_dir))


def order_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.order_status_funnel(_clean_orders(spark, tables_dir))


def order_history_page(spark: SparkSession, tables_dir: str, customer_id: int | None = None, n: int = 10,
                       offset: int = 0) -> DataFrame:
    """A page of one customer's history; without an id, the customer with
    the smallest id that has orders."""
    orders = _clean_orders(spark, tables_dir)
    if customer_id is None:
        customer_id = orders.agg(F.min("customer_id")).first()[0]
    return rev.order_history_page(orders, customer_id, n, offset)


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.invoice_totals(_clean_orders(spark, tables_dir))


def discount_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.discount_pricing(_products(spark, tables_dir))


def city_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.city_category_report(_clean_orders(spark, tables_dir), _clean_customers(spark, tables_dir),
                                      _products(spark, tables_dir))


def delivered_orders_summary(spark: SparkSession, tables_dir: str, status: str = "Paid") -> DataFrame:
    return rules.delivered_orders_summary(_clean_orders(spark, tables_dir), status)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    orders = _clean_orders(spark, tables_dir)
    cust = orphan_keys(orders, t.shop_customers, "customer_id", "customer", "order_id")
    prod = orphan_keys(orders, t.shop_products.select("product_id"), "product_id", "product",
                       "order_id")
    return cust.unionByName(prod)


def check_unique_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = None
    for n, col in UNIQUE_NOT_NULL_TABLES.items():
        r = unique_not_null(t.read(n), n, col)
        out = r if out is None else out.unionByName(r)
    return out


def validate_incoming(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID,
                      run_date: dt.date | None = None) -> DataFrame:
    """Issue rows for the raw inputs, also recorded in the issue log."""
    issues = audit.validate_incoming(_raw(spark, tables_dir), run_date or _today())
    layout = ShopLayout(workspace(spark, "shop"))
    audit.write_issue_log(issues, layout.issue_log, run_id, audit.VALIDATE)
    return audit.read_issue_log(spark, layout.issue_log, run_id).where(F.col("stage") == audit.VALIDATE) \
        .select(*audit.ISSUE_COLUMNS)


def staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(_raw(spark, tables_dir), ShopLayout(workspace(spark, "shop")))


def transform_audit(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Cleaning audit issues (written clean tables are the input), recorded
    in the issue log under ``run_id``."""
    raw = _raw(spark, tables_dir)
    layout = ShopLayout(workspace(spark, "shop"))
    write_clean_tables(raw, layout)
    issues = audit.transform_audit(read_classified_clickstream(spark, layout), raw["customers"])
    audit.write_issue_log(issues, layout.issue_log, run_id, audit.TRANSFORM)
    return audit.read_issue_log(spark, layout.issue_log, run_id).where(F.col("stage") == audit.TRANSFORM) \
        .select(*audit.ISSUE_COLUMNS)


def _log_run(spark, tables_dir, run_id, run_date, detected_at=None) -> ShopLayout:
    raw = _raw(spark, tables_dir)
    layout = ShopLayout(workspace(spark, "shop"))
    detected_at = detected_at or dt.datetime.now(dt.timezone.utc)
    audit.write_issue_log(audit.validate_incoming(raw, run_date or _today()), layout.issue_log, run_id,
                          audit.VALIDATE, detected_at)
    write_clean_tables(raw, layout)
    audit.write_issue_log(audit.transform_audit(read_classified_clickstream(spark, layout),
                                                raw["customers"]), layout.issue_log, run_id, audit.TRANSFORM,
                          detected_at)
    return layout


def issue_log_write(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID,
                    run_date: dt.date | None = None, detected_at: dt.datetime | None = None) -> DataFrame:
    layout = _log_run(spark, tables_dir, run_id, run_date, detected_at)
    return audit.read_issue_log(spark, layout.issue_log, run_id)


def issue_report(spark: SparkSession, tables_dir: str, run_id: str | None = DEFAULT_RUN_ID,
                 run_date: dt.date | None = None) -> DataFrame:
    layout = _log_run(spark, tables_dir, run_id or DEFAULT_RUN_ID, run_date)
    return audit.issue_report(audit.read_issue_log(spark, layout.issue_log), run_id)


def run_alert_summary(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID,
                      run_date: dt.date | None = None) -> DataFrame:
    layout = _log_run(spark, tables_dir, run_id, run_date)
    return audit.run_alert_summary(audit.read_issue_log(spark, layout.issue_log, run_id), run_id)


def shop_daily_run(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID,
                   run_date: dt.date | None = None, detected_at: dt.datetime | None = None) -> DataFrame:
    """The whole run; with the same ``detected_at`` a rerun leaves the same issue log."""
    return run_shop_day(_raw(spark, tables_dir), run_id, run_date or _today(),
                        ShopLayout(workspace(spark, "shop")), detected_at)


def clean_layer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans all four inputs and reports the rows of every table written."""
    layout = ShopLayout(workspace(spark, "shop"))
    write_clean_tables(_raw(spark, tables_dir), layout)
    return clean_summary(spark, layout)


def import_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Products from files that each hold one JSON array of records, read by many tasks; absent fields are NULL."""
    return read_json_array(spark, path, CATALOGUE_SCHEMA)


def category_margin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.category_margin_report(_clean_orders(spark, tables_dir), _products(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.cohort_retention(_clean_orders(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return buyers.bought_together(_clean_orders(spark, tables_dir), _products(spark, tables_dir), k)


def viewed_then_bought(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    events = sc.clean_clickstream(Tables(spark, tables_dir).read("clickstream"))
    return buyers.viewed_then_bought(events, _clean_orders(spark, tables_dir), _products(spark, tables_dir), days)


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the profiles in buckets by customer, so that later joins on the customer need no shuffle of them."""
    events = sc.clean_clickstream(Tables(spark, tables_dir).read("clickstream"))
    profiles = customers.customer_profile(_clean_customers(spark, tables_dir), _clean_orders(spark, tables_dir), events)
    return publish_bucketed(profiles, "customer_profile", "customer_id")


def customer_erasure(spark: SparkSession, tables_dir: str, customer_ids: tuple[int, ...] = (100001, 100002, 100003)) -> DataFrame:
    t = Tables(spark, tables_dir)
    tables = {name: t.read(name) for name in ("shop_customers", "shop_orders", "clickstream", "click_deliveries")}
    return customers.erase_customers(tables, list(customer_ids), root=workspace(spark, "erased"))


def high_return_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.high_return_suppliers(_clean_orders(spark, tables_dir), _products(spark, tables_dir))


def csv_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.csv_json_export(_clean_orders(spark, tables_dir), workspace(spark, "exports", "clean_orders"))


def format_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = sc.clean_clickstream(Tables(spark, tables_dir).read("clickstream", positioned=True))
    return exports.format_footprint(clean, workspace(spark, "exports", "clean_clickstream"))


# DuckDB statements of the check queries, used to check the Spark results.
UNIQUE_NOT_NULL_TABLES = {"shop_customers": "customer_id", "shop_orders": "order_id", "shop_products": "product_id",
                          "franchise_transactions": "transaction_id", "clickstream": "event_id"}
CHECK_UNIQUE_NOT_NULL_SQL = " UNION ALL ".join(unique_not_null_sql(t, c) for t, c in UNIQUE_NOT_NULL_TABLES.items())

CHECK_FOREIGN_KEYS_SQL = f"""
WITH o AS ({sc.CLEAN_ORDERS_SQL})
SELECT 'customer' AS relation, order_id, customer_id AS missing_id FROM o
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers
                                                     WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'product', order_id, product_id FROM o
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products)
"""

STAGING_LOAD_SQL = """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM shop_customers
UNION ALL SELECT 'products', count(*) FROM shop_products
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'clickstream', count(*) FROM clickstream
"""
