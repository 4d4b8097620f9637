"""Validation of the raw shop inputs, the cleaning audit, and the issue log.

The issue log is a Parquet dataset partitioned by ``run_id`` and ``stage``.
Writing a stage of a run replaces exactly that partition (dynamic partition
overwrite); every write carries one marker row, so an empty issue set also
replaces what an earlier attempt stored.  Readers drop the marker rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.datetime import parse_iso_date
from ledgerline.functions.numeric import long_from_text
from ledgerline.functions.text import capitalize_first
from ledgerline.operators.checks import (
    ISSUE_COLUMNS, empty_issues, issue, issues_from_row, missing_columns_issue, union_issues,
)
from ledgerline.plans.shop_cleaning import REASON_BAD_TIME, REASON_NO_PAGE
from ledgerline.sources.tables import SHOP_COLUMNS

VALIDATE = "validate"
TRANSFORM = "transform"
PUBLISH = "publish"
SEVERITY_ORDER = {"ERROR": 0, "WARNING": 1}
TARGETS = ("customers", "products", "orders", "clickstream")
_MARKER = "__stage_written__"
# Stated in full, so that a run id such as 007 or 2025-06-30 in a folder name is read as the text it is.
LOG_SCHEMA = ("detected_at timestamp, severity string, target string, check string, issue string, row_count long, "
              "run_id string, stage string")


def check_required_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """ERROR per input missing required columns (names sorted, row count 0)."""
    spark = next(iter(raw.values())).sparkSession
    return union_issues(spark, [missing_columns_issue(spark, VALIDATE, t, raw[t], SHOP_COLUMNS[t])
                                for t in TARGETS if t in raw])


def _input_checks(df: DataFrame, target: str, run_date=None,
                  kinds=("duplicate_key", "quantity", "order_dates", "slash_timestamps")) -> DataFrame:
    """The row-level checks of one raw input, all from ONE aggregate pass.

    Repeated first-column values are counted as rows minus distinct values
    (NULL counting as one value), so the check needs no separate group-by.
    """
    aggs, cands = [F.count(F.lit(1)).alias("_rows")], []
    key = SHOP_COLUMNS[target][0]
    if "duplicate_key" in kinds and key in df.columns:
        aggs += [F.count_distinct(key).alias("_distinct"), F.max(F.col(key).isNull().cast("int")).alias("_null")]
        dup = F.col("_rows") - F.col("_distinct") - F.coalesce(F.col("_null"), F.lit(0))
        cands.append(issue("WARNING", "duplicate_key", F.format_string(f"%d rows repeat an earlier {key}", dup), dup))
    if target == "orders" and "quantity" in kinds and "quantity" in df.columns:
        aggs.append(F.count_if(long_from_text("quantity") <= 0).alias("bad_qty"))
        cands.append(issue("ERROR", "quantity", F.format_string("%d rows with quantity <= 0", F.col("bad_qty")),
                           F.col("bad_qty")))
    if target == "orders" and "order_dates" in kinds and "order_date" in df.columns:
        rd = F.lit(run_date).cast("date")
        d = parse_iso_date(F.col("order_date").cast("string"))
        aggs += [F.count_if(d.isNull()).alias("bad_date"), F.count_if(d > rd).alias("future"),
                 F.max(F.when(d > rd, d)).alias("latest")]
        cands += [issue("ERROR", "order_date_invalid",
                        F.format_string("%d rows with a missing or invalid order_date", F.col("bad_date")),
                        F.col("bad_date")),
                  issue("WARNING", "order_date_future",
                        F.format_string("%d orders dated after the run date; latest %s", F.col("future"),
                                        F.col("latest").cast("string")), F.col("future"))]
    if target == "clickstream" and "slash_timestamps" in kinds and "event_timestamp" in df.columns:
        aggs.append(F.count_if(F.col("event_timestamp").contains("/")).alias("slash"))
        cands.append(issue("WARNING", "slash_timestamps",
                           F.format_string("%d event_timestamp values written with '/'", F.col("slash")),
                           F.col("slash")))
    if not cands:
        return empty_issues(df.sparkSession)
    return issues_from_row(df.agg(*aggs), VALIDATE, target, cands)


def check_duplicate_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """WARNING per input counting rows whose first column repeats an earlier
    row's value (NULLs equal each other)."""
    spark = next(iter(raw.values())).sparkSession
    return union_issues(spark, [_input_checks(raw[t], t, kinds=("duplicate_key",)) for t in TARGETS if t in raw])


def check_positive_quantity(orders: DataFrame) -> DataFrame:
    """ERROR counting order quantities <= 0 (NULL passes)."""
    return _input_checks(orders, "orders", kinds=("quantity",))


def check_order_dates(orders: DataFrame, run_date) -> DataFrame:
    """ERROR for missing or invalid order dates; WARNING for dates after the
    run date, naming the latest."""
    return _input_checks(orders, "orders", run_date, kinds=("order_dates",))


def check_timestamp_formats(clickstream: DataFrame) -> DataFrame:
    """WARNING counting event times written with '/' (day-first layout)."""
    return _input_checks(clickstream, "clickstream", kinds=("slash_timestamps",))


def validate_input(df: DataFrame, target: str, run_date) -> DataFrame:
    """Issue rows for one raw input: missing columns, repeated first-column values, and the order and timestamp checks."""
    return check_required_columns({target: df}).unionByName(_input_checks(df, target, run_date))


def validate_incoming(raw: dict[str, DataFrame], run_date) -> DataFrame:
    """Issue rows for the four raw inputs, from one aggregate pass per input."""
    spark = next(iter(raw.values())).sparkSession
    return union_issues(spark, [validate_input(raw[t], t, run_date) for t in TARGETS])


def transform_audit(classified: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """What the cleaning step changed: events (see ``audit_clickstream``) and customers' cities."""
    return audit_clickstream(classified).unionByName(audit_customers(raw_customers))


def audit_clickstream(classified: DataFrame) -> DataFrame:
    """Quarantine counts per reason, filled devices and anonymous events among
    clean rows.  ``classified`` is the clickstream with its ``reject_reason``
    (see ``classify_clickstream``), counted in one pass."""
    c = classified
    clean = F.col("reject_reason").isNull()
    one = c.agg(F.count_if(F.col("reject_reason") == REASON_BAD_TIME).alias("bad_time"),
                F.count_if(F.col("reject_reason") == REASON_NO_PAGE).alias("no_page"),
                F.count_if(clean & (F.col("device_type") == "unknown")).alias("unknown_device"),
                F.count_if(clean & F.col("customer_id").isNull()).alias("anonymous"))
    return issues_from_row(one, TRANSFORM, "clickstream", [
        issue("WARNING", REASON_BAD_TIME, F.format_string("%d rows quarantined: " + REASON_BAD_TIME,
                                                          F.col("bad_time")), F.col("bad_time")),
        issue("WARNING", REASON_NO_PAGE, F.format_string("%d rows quarantined: " + REASON_NO_PAGE,
                                                         F.col("no_page")), F.col("no_page")),
        issue("INFO", "device_filled", F.format_string("%d clean rows had no device; set to 'unknown'",
                                                       F.col("unknown_device")), F.col("unknown_device")),
        issue("INFO", "anonymous", F.format_string("%d clean rows have no customer", F.col("anonymous")),
              F.col("anonymous")),
    ])


def audit_customers(raw_customers: DataFrame) -> DataFrame:
    """How many customers' cities the cleaning changed; reported even if none."""
    distinct_customers = raw_customers.distinct()
    changed = distinct_customers.agg(
        F.count_if(F.col("city").isNotNull() & (capitalize_first("city") != F.col("city"))).alias("changed"))
    return issues_from_row(changed, TRANSFORM, "customers", [
        issue("INFO", "city_changed", F.format_string("%d customer cities standardised", F.col("changed")),
              F.col("changed"), F.lit(True))])


def write_issue_log(issues: DataFrame, log_path: str, run_id: str, stage: str,
                    detected_at: dt.datetime | None = None) -> None:
    """Replace the (run_id, stage) partition of the issue log with ``issues``."""
    detected_at = detected_at or dt.datetime.now(dt.timezone.utc)
    stamped = issues.select(F.lit(run_id).alias("run_id"),
                            F.lit(detected_at).cast("timestamp").alias("detected_at"),
                            F.lit(stage).alias("stage"), "severity", "target", "check", "issue", "row_count")
    marker = (stamped.sparkSession.range(1)
              .select(F.lit(run_id).alias("run_id"), F.lit(detected_at).cast("timestamp").alias("detected_at"),
                      F.lit(stage).alias("stage"), F.lit(None).cast("string").alias("severity"),
                      F.lit(None).cast("string").alias("target"), F.lit(_MARKER).alias("check"),
                      F.lit(None).cast("string").alias("issue"), F.lit(0).cast("long").alias("row_count")))
    (stamped.unionByName(marker).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "stage").parquet(log_path))


def read_issue_log(spark: SparkSession, log_path: str, run_id: str | None = None) -> DataFrame:
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("check") != _MARKER)
    if run_id is not None:
        log = log.where(F.col("run_id") == F.lit(run_id))
    return log.select("run_id", "detected_at", "stage", "severity", "target", "check", "issue", "row_count")


def issue_report(log: DataFrame, run_id: str | None = None, newest: int = 50) -> DataFrame:
    """One run's issues, ERROR then WARNING then the rest, then by stage; or
    without a run id the ``newest`` issues by detection time.  Both windows
    run over a bounded set (one run's issues, or the top ``newest``)."""
    sev = F.coalesce(F.create_map(*[x for k, v in SEVERITY_ORDER.items() for x in (F.lit(k), F.lit(v))])
                     [F.col("severity")], F.lit(2))
    if run_id is not None:
        rows = log.where(F.col("run_id") == F.lit(run_id))
        order = [sev.asc(), F.col("stage").asc(), F.col("target").asc(), F.col("check").asc()]
    else:
        order = [F.col("detected_at").desc(), F.col("run_id").asc(), F.col("stage").asc(),
                 F.col("target").asc(), F.col("check").asc()]
        rows = log.orderBy(*order).limit(newest)
    w = Window.orderBy(*order)
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "run_id", "stage", "severity",
                       "target", "check", "issue", "row_count")


def run_alert_summary(issues: DataFrame, run_id: str) -> DataFrame:
    """ERROR and WARNING issue counts of a run (issues, not rows) and whether
    the run is clean."""
    one = issues.agg(F.count_if(F.col("severity") == "ERROR").cast("long").alias("errors"),
                     F.count_if(F.col("severity") == "WARNING").cast("long").alias("warnings"))
    clean = (F.col("errors") == 0) & (F.col("warnings") == 0)
    return one.select(F.lit(run_id).alias("run_id"), "errors", "warnings",
                      F.when(clean, "clean").otherwise("attention").alias("status"), (~clean).alias("alert"))


__all__ = ["ISSUE_COLUMNS", "validate_incoming", "transform_audit", "write_issue_log", "read_issue_log",
           "issue_report", "run_alert_summary"]
