"""Bakery queries over ``franchise_transactions``, ``franchises`` and
``franchise_customers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import franchise as fr
from ledgerline.plans import buyers, rules
from ledgerline.plans.sales_models import build_sales_models
from ledgerline.session import workspace
from ledgerline.sources.tables import Tables


def _tx(spark, tables_dir, positioned=False):
    return Tables(spark, tables_dir).read("franchise_transactions", positioned=positioned)


def product_quantity_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.product_quantity_sold(_tx(spark, tables_dir))


def top_franchises(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.top_franchises(_tx(spark, tables_dir), Tables(spark, tables_dir).franchises)


def customers_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.customers_per_city(Tables(spark, tables_dir).franchise_customers)


def avg_ticket_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.avg_ticket_per_product(_tx(spark, tables_dir))


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.monthly_sales_trend(_tx(spark, tables_dir))


def top_products_per_franchise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.top_products_per_franchise(_tx(spark, tables_dir))


def franchise_running_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.franchise_running_sales(_tx(spark, tables_dir))


def customer_spend_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.customer_spend_tiers(_tx(spark, tables_dir))


def franchise_best_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.franchise_best_month(_tx(spark, tables_dir))


def customer_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.customer_analytics(_tx(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.customer_segments(fr.customer_analytics(_tx(spark, tables_dir)))


def product_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.product_analytics(_tx(spark, tables_dir))


def product_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.product_return_rate(_tx(spark, tables_dir))


def sales_models_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_sales_models(_tx(spark, tables_dir), workspace(spark, "models"))


def top_spender_arg_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.top_spender(_tx(spark, tables_dir))


def clean_discount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.clean_discount_summary(_tx(spark, tables_dir))


def process_until_breach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.process_until_breach(_tx(spark, tables_dir))


def balance_until_overdraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.balance_until_overdraft(_tx(spark, tables_dir))
