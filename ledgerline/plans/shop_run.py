"""The daily shop run as one Spark application.

Steps: validate the four raw inputs (issues logged), write string-typed
staging copies, write the clean customer, product and order tables, classify
the clickstream once and write clean and quarantined rows in the same pass
(one dataset partitioned by outcome), audit the cleaning (issues logged),
and write the gold KPI row.  Issues never stop the run; a failing step is
logged as an ERROR with the first 300 characters of its error.  Each input is
validated, staged and cleaned on its own, so one that cannot be read costs
only its own issues and tables.  Every write
replaces its target (tables by overwrite, the log and gold row by run), so
running again with the same run id and inputs leaves the same state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.checks import ISSUE_SCHEMA, union_issues
from ledgerline.plans import audit
from ledgerline.plans.clickstream import gold_kpis
from ledgerline.plans.shop_cleaning import (
    CLEAN_CLICKSTREAM_COLUMNS, REJECTED_CLICKSTREAM_COLUMNS, classify_clickstream, clean_customers, clean_orders,
    clean_products,
)
from ledgerline.session import checkpoint_dir
from ledgerline.sources.files import as_plain_text
from ledgerline.sources.tables import CLICKSTREAM_SCHEMA, SHOP_COLUMNS

ERROR_TEXT_LIMIT = 300
CLEANING = {"customers": clean_customers, "products": clean_products, "orders": clean_orders}
GOLD_COLUMNS = {"total_events": "bigint", "sessions": "bigint", "bounce_rate_pct": "double", "mobile_pct": "double",
                "desktop_pct": "double", "rows_quarantined": "bigint"}


@dataclass
class ShopLayout:
    """Where the run writes; all under one root folder."""
    root: str

    def staging(self, role: str) -> str:
        return f"{self.root}/staging/{role}"

    def clean(self, role: str) -> str:
        return f"{self.root}/clean/{role}"

    @property
    def clickstream_classified(self) -> str:
        return f"{self.root}/clean/clickstream_classified"

    @property
    def clean_clickstream(self) -> str:
        return f"{self.clickstream_classified}/outcome=clean"

    @property
    def rejected_clickstream(self) -> str:
        return f"{self.clickstream_classified}/outcome=rejected"

    @property
    def issue_log(self) -> str:
        return f"{self.root}/issue_log"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/kpis"


def stage_table(role: str, raw: DataFrame, layout: ShopLayout) -> DataFrame:
    """Replace a staging table with a text copy of the raw input (missing
    required columns staged as NULL) and report its rows."""
    cols = [F.col(f"`{c}`") if c in raw.columns else F.lit(None).cast("string").alias(c) for c in SHOP_COLUMNS[role]]
    extra = [c for c in raw.columns if c not in SHOP_COLUMNS[role] and not c.startswith("_")
             and c not in ("source_file", "source_row")]
    staged = as_plain_text(raw.select(*cols, *extra))
    staged.write.mode("overwrite").parquet(layout.staging(role))
    return (raw.sparkSession.read.schema(staged.schema).parquet(layout.staging(role))
            .agg(F.lit(role).alias("table_name"), F.count(F.lit(1)).cast("long").alias("rows")))


def staging_load(raw: dict[str, DataFrame], layout: ShopLayout) -> DataFrame:
    """Replace the four staging tables and report rows per table."""
    return reduce(DataFrame.unionByName, [stage_table(role, raw[role], layout) for role in SHOP_COLUMNS])


def write_clean_table(role: str, raw: DataFrame, layout: ShopLayout) -> None:
    """Clean one raw input and replace its table; clean and rejected events go to one table, split by outcome."""
    if role == "clickstream":
        outcome = F.when(F.col("reject_reason").isNull(), "clean").otherwise("rejected")
        events = classify_clickstream(raw).withColumn("outcome", outcome)
        events.write.mode("overwrite").partitionBy("outcome").parquet(layout.clickstream_classified)
    else:
        CLEANING[role](raw).write.mode("overwrite").parquet(layout.clean(role))


def write_clean_tables(raw: dict[str, DataFrame], layout: ShopLayout) -> None:
    for role in SHOP_COLUMNS:
        write_clean_table(role, raw[role], layout)


def read_classified_clickstream(spark: SparkSession, layout: ShopLayout) -> DataFrame:
    """All events as cleaned, with their reject reason.  The columns are stated, since a day without events leaves no file."""
    columns = classify_clickstream(spark.createDataFrame([], CLICKSTREAM_SCHEMA)).schema
    return spark.read.schema(columns.add("outcome", "string")).parquet(layout.clickstream_classified)


def clean_layer_summary(spark: SparkSession, layout: ShopLayout) -> DataFrame:
    """Rows of each clean table as written, and the event types left after cleaning (a missing type first)."""
    def counted(name: str, table: DataFrame, types=None) -> DataFrame:
        types = F.lit(None) if types is None else types
        return table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                         types.cast("array<string>").alias("event_types"))

    events = read_classified_clickstream(spark, layout)
    clean, rejected = events.where("reject_reason IS NULL"), events.where("reject_reason IS NOT NULL")
    known = F.array_sort(F.collect_set("event_type"))
    types = F.when(F.count_if(F.col("event_type").isNull()) > 0, F.concat(F.array(F.lit(None).cast("string")), known)).otherwise(known)
    tables = [counted(f"{role}_clean", spark.read.parquet(layout.clean(role))) for role in ("customers", "products", "orders")]
    return reduce(DataFrame.unionByName, [*tables, counted("clickstream_clean", clean, types),
                                          counted("clickstream_rejected", rejected)])


def read_clean_clickstream(spark: SparkSession, layout: ShopLayout) -> DataFrame:
    return read_classified_clickstream(spark, layout).where("outcome = 'clean'").select(*CLEAN_CLICKSTREAM_COLUMNS)


def read_rejected_clickstream(spark: SparkSession, layout: ShopLayout) -> DataFrame:
    return read_classified_clickstream(spark, layout).where("outcome = 'rejected'").select(*REJECTED_CLICKSTREAM_COLUMNS)


def _error_issues(spark, stage: str, target: str, err: Exception) -> DataFrame:
    text = f"{type(err).__name__}: {err}"[:ERROR_TEXT_LIMIT]
    return spark.createDataFrame([(stage, "ERROR", target, "step_failed", text, 0)], ISSUE_SCHEMA)


def issues_of_steps(spark: SparkSession, stage: str, steps: dict[str, Callable[[], DataFrame | None]]) -> tuple[DataFrame, set[str]]:
    """The issues that the steps return, by target, and the targets that failed.

    A failed step leaves an ERROR for its target, and the others go on.  Each
    step's issues, a handful of rows, are written before the next one starts.
    """
    checkpoint_dir(spark)
    found, failed = [], set()
    for target, step in steps.items():
        try:
            issues = step()
            if issues is not None:
                found.append(issues.checkpoint())
        except Exception as err:  # recorded, and the run goes on
            found.append(_error_issues(spark, stage, target, err))
            failed.add(target)
    return union_issues(spark, found), failed


def shop_daily_run(raw: dict[str, DataFrame], run_id: str, run_date, layout: ShopLayout,
                   detected_at: dt.datetime | None = None) -> DataFrame:
    """Run every step for ``run_id`` and return the gold row."""
    spark = next(iter(raw.values())).sparkSession
    detected_at = detected_at or dt.datetime.now(dt.timezone.utc)

    def logged(stage: str, steps: dict[str, Callable[[], DataFrame | None]]) -> set[str]:
        issues, failed = issues_of_steps(spark, stage, steps)
        audit.write_issue_log(issues, layout.issue_log, run_id, stage, detected_at)
        return failed

    def transform(role: str) -> DataFrame | None:
        stage_table(role, raw[role], layout)
        write_clean_table(role, raw[role], layout)
        if role == "clickstream":
            return audit.audit_clickstream(read_classified_clickstream(spark, layout))
        return audit.audit_customers(raw[role]) if role == "customers" else None

    def publish(kpis: DataFrame) -> None:
        (kpis.select(F.lit(run_id).alias("run_id"), *[F.col(c).cast(t).alias(c) for c, t in GOLD_COLUMNS.items()])
         .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(layout.gold))

    logged(audit.VALIDATE, {role: lambda role=role: audit.validate_input(raw[role], role, run_date) for role in SHOP_COLUMNS})
    failed = logged(audit.TRANSFORM, {role: lambda role=role: transform(role) for role in SHOP_COLUMNS})
    # Without this run's clean events there are no figures: the row then holds NULLs, never those of an earlier run.
    no_kpis = spark.range(1).select(*[F.lit(None).alias(c) for c in GOLD_COLUMNS])
    kpis = {} if "clickstream" in failed else {"kpis": lambda: publish(gold_kpis(read_classified_clickstream(spark, layout)))}
    if logged(audit.PUBLISH, kpis) or not kpis:
        publish(no_kpis)
    gold_schema = ", ".join(f"{c} {t}" for c, t in (GOLD_COLUMNS | {"run_id": "string"}).items())
    return (spark.read.schema(gold_schema).parquet(layout.gold).where(F.col("run_id") == F.lit(run_id))
            .select("run_id", *GOLD_COLUMNS))
