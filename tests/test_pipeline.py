"""The daily shop run and the issue log: reruns change nothing, a rewritten
stage replaces the earlier one (also when empty), reports are ordered."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.operators.checks import ISSUE_SCHEMA, empty_issues
from ledgerline.plans import audit
from ledgerline.plans.clickstream import gold_kpis
from ledgerline.plans.shop_run import ShopLayout, clean_layer_summary, shop_daily_run
from ledgerline.sources.tables import Tables

RUN_DATE = dt.date(2025, 6, 30)
AT = dt.datetime(2025, 6, 30, 6, 0, tzinfo=dt.timezone.utc)


def _raw(spark, d):
    t = Tables(spark, d)
    return {r: t.shop_raw(r, positioned=(r == "clickstream")) for r in ("customers", "products", "orders",
                                                                         "clickstream")}


def _snapshot(spark, layout):
    parts = {}
    for name, path in [("log", layout.issue_log), ("gold", layout.gold), ("clean", layout.clean_clickstream),
                       ("orders", layout.clean("orders")), ("staged", layout.staging("clickstream"))]:
        df = spark.read.parquet(path)
        if "detected_at" in df.columns:
            df = df.drop("detected_at")
        parts[name] = df
    return parts


def test_issue_log_replaces_stage_even_when_empty(spark):
    log = os.path.join(tempfile.mkdtemp(prefix="log-"), "issue_log")
    # Made-up issue rows for two runs.
    rows = spark.createDataFrame([("validate", "ERROR", "orders", "quantity", "3 bad", 3),
                                  ("validate", "WARNING", "orders", "duplicate_key", "1 repeat", 1)],
                                 audit.ISSUE_COLUMNS)
    audit.write_issue_log(rows, log, "a", audit.VALIDATE, AT)
    audit.write_issue_log(rows, log, "b", audit.VALIDATE, AT)
    audit.write_issue_log(rows.limit(1), log, "a", audit.TRANSFORM, AT)
    assert audit.read_issue_log(spark, log, "a").count() == 3
    audit.write_issue_log(empty_issues(spark), log, "a", audit.VALIDATE, AT)
    a = audit.read_issue_log(spark, log, "a")
    assert a.count() == 1 and a.first().stage == audit.TRANSFORM
    assert audit.read_issue_log(spark, log, "b").count() == 2


def test_issue_report_and_alert(spark):
    rows = spark.createDataFrame(
        [("r", AT.replace(tzinfo=None), "transform", "INFO", "clickstream", "anonymous", "x", 4),
         ("r", AT.replace(tzinfo=None), "validate", "WARNING", "orders", "order_date_future", "x", 2),
         ("r", AT.replace(tzinfo=None), "transform", "WARNING", "clickstream", "missing page_url", "x", 7),
         ("r", AT.replace(tzinfo=None), "validate", "ERROR", "orders", "quantity", "x", 1)],
        "run_id string, detected_at timestamp, stage string, severity string, target string, check string, "
        "issue string, row_count long")
    rep = [(r.position, r.severity, r.stage) for r in audit.issue_report(rows, "r").orderBy("position").collect()]
    assert rep == [(1, "ERROR", "validate"), (2, "WARNING", "transform"), (3, "WARNING", "validate"),
                   (4, "INFO", "transform")]
    s = audit.run_alert_summary(rows, "r").first()
    assert (s.errors, s.warnings, s.status, s.alert) == (1, 2, "attention", True)
    clean = audit.run_alert_summary(rows.where(F.col("severity") == "INFO"), "r").first()
    assert (clean.status, clean.alert) == ("clean", False)


def test_missing_column_is_reported(spark, small_dir):
    raw = _raw(spark, small_dir)
    raw["orders"] = raw["orders"].drop("quantity", "order_date")
    issues = audit.validate_incoming(raw, RUN_DATE)
    got = {(r.target, r.check): r for r in issues.collect()}
    assert got[("orders", "missing_columns")].issue.endswith("order_date, quantity")
    assert ("orders", "quantity") not in got and ("orders", "duplicate_key") in got


def test_run_ids_are_text(spark):
    log = tempfile.mkdtemp(prefix="log-") + "/issues"
    for run in ("2025-06-30", "007", "7"):
        issues = spark.createDataFrame([("validate", "ERROR", "orders", "made_up", run, 1)], ISSUE_SCHEMA)
        audit.write_issue_log(issues, log, run, audit.VALIDATE)
    for run in ("2025-06-30", "007", "7"):
        assert [(r.run_id, r.issue) for r in audit.read_issue_log(spark, log, run).collect()] == [(run, run)]


def _unreadable(table, column):
    return table.withColumn(column, F.raise_error(F.lit("unreadable file " * 40)).cast(table.schema[column].dataType))


def test_failed_cleaning_publishes_no_old_figures(spark, small_dir):
    layout = ShopLayout(tempfile.mkdtemp(prefix="run-"))
    raw = _raw(spark, small_dir)
    assert shop_daily_run(raw, "first", RUN_DATE, layout, AT).first().total_events > 0
    broken = raw | {"clickstream": _unreadable(raw["clickstream"], "event_timestamp")}
    row = shop_daily_run(broken, "second", RUN_DATE, layout, AT).first()
    assert row.run_id == "second" and row.total_events is None
    errors = audit.read_issue_log(spark, layout.issue_log, "second").where("check = 'step_failed'").collect()
    assert {(r.stage, r.target) for r in errors} == {("validate", "clickstream"), ("transform", "clickstream")}
    assert all(len(r.issue) <= 300 for r in errors)


def test_an_unreadable_input_costs_only_its_own_issues(spark, small_dir):
    raw = _raw(spark, small_dir)
    good, bad = (ShopLayout(tempfile.mkdtemp(prefix="run-")) for _ in range(2))
    want = shop_daily_run(raw, "r", RUN_DATE, good, AT).first()
    assert shop_daily_run(raw | {"orders": _unreadable(raw["orders"], "quantity")}, "r", RUN_DATE, bad, AT).first() == want
    issues = [{(r.stage, r.target, r.check, r.row_count) for r in audit.read_issue_log(spark, x.issue_log, "r").collect()} for x in (good, bad)]
    assert issues[1] == {i for i in issues[0] if i[1] != "orders"} | {(s, "orders", "step_failed", 0) for s in ("validate", "transform")}


def test_a_day_without_events(spark, small_dir):
    """Zeros in the figures, an empty list of event types, and no issues about events."""
    layout = ShopLayout(tempfile.mkdtemp(prefix="run-"))
    raw = _raw(spark, small_dir)
    raw["clickstream"] = raw["clickstream"].limit(0)
    row = shop_daily_run(raw, "quiet", RUN_DATE, layout, AT).first()
    assert (row.total_events, row.sessions, row.mobile_pct, row.desktop_pct, row.rows_quarantined) == (0, 0, 0.0, 0.0, 0)
    summary = {r.table_name: r for r in clean_layer_summary(spark, layout).collect()}
    assert (summary["clickstream_clean"].rows, summary["clickstream_clean"].event_types) == (0, [])
    assert summary["clickstream_rejected"].rows == 0 and summary["orders_clean"].rows > 0
    log = audit.read_issue_log(spark, layout.issue_log, "quiet")
    assert log.where("stage = 'transform'").select("check").collect() == [("city_changed",)]
    assert audit.run_alert_summary(log, "quiet").first().status == "attention"
