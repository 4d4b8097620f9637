"""Clickstream queries over the raw ``clickstream`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.changes import publish_version
from ledgerline.plans import clickstream as cs
from ledgerline.plans import shop_cleaning as sc
from ledgerline.plans import visitors
from ledgerline.sources.tables import Tables


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events for aggregates: the row key is not needed, so file
    positions stay out of the plan (identical scans can then be reused)."""
    return sc.clean_clickstream(Tables(spark, tables_dir).read("clickstream"))


def _rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.quarantine_clickstream(Tables(spark, tables_dir).read("clickstream"))


def clean_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean events as a new version and returns them."""
    raw = Tables(spark, tables_dir).read("clickstream", positioned=True)
    return publish_version(sc.clean_clickstream(raw), "clean_clickstream")


def quarantine_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the rejected events with their reasons as a new version and returns them."""
    return publish_version(_rejected(spark, tables_dir), "rejected_clickstream")


def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.top_pages(_clean(spark, tables_dir))


def device_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.device_split(_clean(spark, tables_dir))


def event_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.event_mix(_clean(spark, tables_dir))


def events_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.events_per_customer(_clean(spark, tables_dir))


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.customer_sessions(_clean(spark, tables_dir))


def session_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.clickstream_session_kpis(_clean(spark, tables_dir))


def gold_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).read("clickstream")
    return cs.gold_kpis(sc.classify_clickstream(raw))


def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.approx_daily_visitors(_clean(spark, tables_dir))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.conversion_funnel(_clean(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.page_transitions(_clean(spark, tables_dir))


def session_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.session_length_distribution(cs.customer_sessions(_clean(spark, tables_dir)))


def active_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.active_visitors(_clean(spark, tables_dir))


def tracking_gaps(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return visitors.tracking_gaps(_clean(spark, tables_dir), k)


def abandoned_carts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
                    days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    return visitors.abandoned_carts(_clean(spark, tables_dir), t.shop_customers, t.shop_products, as_of, days)
