"""Share of total: rows per group and the group's percent of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import ratio_half_up


def share_of_total(df: DataFrame, group_cols: list[str], count_name: str = "rows",
                   pct_name: str = "pct", scale: int = 2) -> DataFrame:
    """Rows per group with ``100 * group rows / all rows`` rounded half up.

    The grand total is a one-row aggregate of the grouped counts (not a second
    scan, not an unpartitioned window), attached with a broadcast of that one
    row, so the groups stay spread over the cluster however many there are.
    """
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias("_all_rows"))
    return (counts.crossJoin(F.broadcast(total))
            .select(*group_cols, F.col(count_name),
                    ratio_half_up(F.col(count_name), F.col("_all_rows"), scale).alias(pct_name)))
