"""Clickstream cleaning and analytics against DuckDB statements of the same
rules, plus properties: clean + rejected = input, keys unique, sessions
independent of the slice width."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_event_type
from ledgerline.jobs import clickstream as jobs
from ledgerline.operators.sessions import sessionize
from ledgerline.plans import clickstream as cs
from tests.compare import assert_same


def test_event_type_spellings(spark):
    # Made-up spellings of the delivered kinds.
    rows = [(" Page_View ", "pageview"), ("ADD-TO cart", "addtocart"), ("serach", "search"), ("Clik", "click"), (None, None)]
    df = spark.createDataFrame(rows, "event_type string, wanted string")
    assert df.where(~normalize_event_type("event_type").eqNullSafe(F.col("wanted"))).count() == 0


def test_event_mix_counts_normalised_types(spark):
    clean = spark.createDataFrame([("click",), ("click",), ("click",), ("search",)], "event_type string")
    got = {r.event_type: (r.events, r.pct) for r in cs.event_mix(clean).collect()}
    assert got == {"click": (3, 75.0), "search": (1, 25.0)}


def test_clean_and_rejected_account_for_every_row(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/clickstream.parquet").count()
    clean = jobs.clean_clickstream(spark, small_dir)
    assert clean.count() + jobs.quarantine_clickstream(spark, small_dir).count() == raw
    assert clean.select("event_key").distinct().count() == clean.count()


def test_event_key_is_stable(spark, small_dir):
    a = jobs.clean_clickstream(spark, small_dir).select("event_key", "event_id")
    b = jobs.clean_clickstream(spark, small_dir).select("event_key", "event_id")
    assert a.exceptAll(b).count() == 0


@pytest.mark.parametrize("name,sql", [
    ("top_pages", cs.TOP_PAGES_SQL), ("device_split", cs.DEVICE_SPLIT_SQL),
    ("events_per_customer", cs.EVENTS_PER_CUSTOMER_SQL), ("sessionize", cs.SESSIONS_SQL),
    ("session_kpis", cs.SESSION_KPIS_SQL), ("gold_kpis", cs.GOLD_KPIS_SQL),
    ("session_length_distribution", cs.SESSION_LENGTH_DISTRIBUTION_SQL),
])
def test_query_matches_sql(spark, small_dir, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, small_dir), duck.sql(sql).df())


def test_approx_visitors_close_to_exact(spark, small_dir):
    got = jobs.approx_daily_visitors(spark, small_dir)
    clean = jobs.clean_clickstream(spark, small_dir).where(F.col("customer_id").isNotNull())
    exact = clean.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.countDistinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("events"))
    rows = got.join(exact, "day").collect()
    assert len(rows) == exact.count() == got.count()
    for r in rows:
        assert r.exact_events == r.events
        if r.exact <= 100:
            assert r.approx_visitors == r.exact
        else:
            assert abs(r.approx_visitors - r.exact) <= 0.05 * r.exact


def _events(spark, rows):
    # Made-up events for the session rules: gaps of 29:59, 30:00 and 30:01,
    # equal times, a single event, midnight crossings and anonymous rows.
    return spark.createDataFrame(rows, "customer_id long, event_timestamp string") \
        .select("customer_id", F.to_timestamp("event_timestamp").alias("event_timestamp"))


def test_session_gap_edges(spark):
    rows = [(1, "2024-01-01 10:00:00"), (1, "2024-01-01 10:29:59"), (1, "2024-01-01 10:59:59"),
            (1, "2024-01-01 11:30:00"), (1, "2024-01-01 11:30:00"), (2, "2024-01-01 23:50:00"),
            (2, "2024-01-02 00:10:00"), (3, "2024-01-05 08:00:00"), (None, "2024-01-01 10:00:00")]
    got = sorted((r.customer_id, r.session_no, r.events) for r in
                 sessionize(_events(spark, rows), slice_seconds=600).collect())
    assert got == [(1, 1, 3), (1, 2, 2), (2, 1, 2), (3, 1, 1)]


def test_sessions_do_not_depend_on_slice_width(spark, small_dir):
    clean = jobs.clean_clickstream(spark, small_dir)
    a = cs.customer_sessions(clean, slice_seconds=3600)
    b = cs.customer_sessions(clean, slice_seconds=7 * 86400)
    c = cs.customer_sessions(clean, slice_seconds=60)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() == 0 and a.count() == c.count()
