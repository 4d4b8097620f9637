"""Element access and reductions on array columns (one vector per row),
with higher-order functions that run inside the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def embedding_array_stats(vectors: DataFrame, array_col: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """Per vector: dims, first and last element, positives, total, min, max,
    distinct values and elements 2..4; NULL elements are skipped by counts
    and reductions, a NULL array gives NULL everywhere."""
    a = F.col(array_col)
    nn = F.filter(a, lambda x: x.isNotNull())
    has = a.isNotNull()
    nonempty = has & (F.size(nn) > 0)
    total = F.aggregate(nn, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return vectors.select(
        F.col(id_col),
        F.when(has, F.size(a)).cast("int").alias("dims"),
        F.try_element_at(a, F.lit(1)).alias("first_value"),
        F.try_element_at(a, F.lit(-1)).alias("last_value"),
        F.when(has, F.size(F.filter(a, lambda x: x > 0))).cast("int").alias("positive_count"),
        F.when(nonempty, total).alias("total"),
        F.when(nonempty, F.array_min(nn)).alias("min_value"),
        F.when(nonempty, F.array_max(nn)).alias("max_value"),
        F.when(has, F.size(F.array_distinct(nn))).cast("int").alias("distinct_values"),
        F.when(F.size(a) > 0, F.slice(a, 2, 3)).alias("top_slice"))


# DuckDB statement of the same statistics, used to check the Spark result.
EMBEDDING_ARRAY_STATS_SQL = """
WITH v AS (SELECT vec_id, embedding AS a, list_filter(embedding, lambda x: x IS NOT NULL) AS nn FROM embeddings)
SELECT vec_id, CAST(len(a) AS INTEGER) AS dims, a[1] AS first_value, a[-1] AS last_value,
       CAST(CASE WHEN a IS NOT NULL THEN len(list_filter(a, lambda x: x > 0)) END AS INTEGER) AS positive_count,
       CASE WHEN len(nn) > 0 THEN list_sum(list_transform(nn, lambda x: CAST(x AS DOUBLE))) END AS total,
       CASE WHEN len(nn) > 0 THEN list_min(nn) END AS min_value,
       CASE WHEN len(nn) > 0 THEN list_max(nn) END AS max_value,
       CAST(CASE WHEN a IS NOT NULL THEN len(list_distinct(nn)) END AS INTEGER) AS distinct_values,
       CASE WHEN len(a) > 0 THEN a[2:4] END AS top_slice
FROM v
"""
