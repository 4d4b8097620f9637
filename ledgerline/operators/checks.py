"""Data-quality checks that return issue rows.

An issue row is (stage, severity, target, check, issue, row_count).  A check
that finds nothing returns no row.  Every check is one aggregate pass; the
issue rows are built from that single result row with ``explode``, so nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISSUE_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("target", T.StringType()), T.StructField("check", T.StringType()),
    T.StructField("issue", T.StringType()), T.StructField("row_count", T.LongType()),
])
ISSUE_COLUMNS = [f.name for f in ISSUE_SCHEMA.fields]


def empty_issues(spark) -> DataFrame:
    return spark.createDataFrame([], ISSUE_SCHEMA)


def issue(severity: str, check: str, issue_text: Column, row_count: Column, keep: Column | None = None) -> Column:
    """One candidate issue as a struct; ``keep`` (default row_count > 0)
    decides whether it is reported."""
    return F.struct(F.lit(severity).alias("severity"), F.lit(check).alias("check"),
                    issue_text.cast("string").alias("issue"), row_count.cast("long").alias("row_count"),
                    (keep if keep is not None else row_count > 0).alias("_keep"))


def issues_from_row(one_row: DataFrame, stage: str, target: str, candidates: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into issue rows, keeping the flagged ones."""
    if not candidates:
        return empty_issues(one_row.sparkSession)
    return (one_row.select(F.explode(F.array(*candidates)).alias("i"))
            .where(F.col("i._keep"))
            .select(F.lit(stage).alias("stage"), F.col("i.severity").alias("severity"),
                    F.lit(target).alias("target"), F.col("i.check").alias("check"),
                    F.col("i.issue").alias("issue"), F.col("i.row_count").alias("row_count")))


def union_issues(spark, parts: list[DataFrame]) -> DataFrame:
    out = empty_issues(spark)
    for p in parts:
        out = out.unionByName(p.select(*ISSUE_COLUMNS))
    return out


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required column names absent from the frame, sorted (schema only)."""
    have = set(df.columns)
    return sorted(c for c in required if c not in have)


def missing_columns_issue(spark, stage: str, target: str, df: DataFrame, required: list[str]) -> DataFrame:
    gone = missing_columns(df, required)
    if not gone:
        return empty_issues(spark)
    row = [(stage, "ERROR", target, "missing_columns", "missing columns: " + ", ".join(gone), 0)]
    return spark.createDataFrame(row, ISSUE_SCHEMA)


def unique_not_null(df: DataFrame, table_name: str, column: str | None = None) -> DataFrame:
    """Column tests on the first (or given) column: 'unique' failures are
    distinct non-NULL values seen more than once, 'not_null' failures are
    NULL rows."""
    col = column or df.columns[0]
    g = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    one = g.agg(F.count_if(F.col(col).isNotNull() & (F.col("_n") > 1)).cast("long").alias("u"),
                F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nn"))
    tests = F.array(F.struct(F.lit("unique").alias("test"), F.col("u").alias("failures")),
                    F.struct(F.lit("not_null").alias("test"), F.col("nn").alias("failures")))
    return (one.select(F.explode(tests).alias("t"))
            .select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                    F.col("t.test").alias("test"), F.col("t.failures").alias("failures"),
                    (F.col("t.failures") == 0).alias("passed")))


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, relation: str, id_col: str,
                parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no parent key; the parent
    keys are made distinct before the anti join."""
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull()).distinct()
    return (child.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
            .select(F.lit(relation).alias("relation"), F.col(id_col).alias(id_col),
                    F.col(key).cast("long").alias("missing_id")))


def unique_not_null_sql(table: str, column: str) -> str:
    """DuckDB statement of ``unique_not_null`` for one table, to check it."""
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, t.test, t.failures, t.failures = 0 AS passed
FROM (SELECT 'unique' AS test,
             (SELECT CAST(count(*) AS BIGINT) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL
                                                   GROUP BY 1 HAVING count(*) > 1) d) AS failures
      UNION ALL
      SELECT 'not_null', (SELECT CAST(count(*) AS BIGINT) FROM {table} WHERE {column} IS NULL)) t
"""
