"""Running (prefix) sums per key that stay parallel when one key is huge.

A window ``partitionBy(key).orderBy(time)`` sends all of a key's rows to one
task.  Here each key's timeline is cut into slices (for example calendar
days); running sums are computed inside ``(key, slice)`` windows, and each
slice adds the total of all earlier slices of its key, taken from a
per-(key, slice) table whose size is bounded by the time span, not by row
volume.  Sums are exact decimals, so the split does not change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"


def sliced_running_sum(df: DataFrame, keys: list[str], order: list[str], value: Column | str,
                       slice_expr: Column, out: str, exact: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including
    this row, in ``order`` (make it total).  ``slice_expr`` must not decrease
    along ``order`` and, like the keys, must not be NULL (callers filter such
    rows first).  NULL values add nothing; the sum is NULL until a key's first
    non-NULL value."""
    v = F.col(value) if isinstance(value, str) else value
    if exact:
        v = v.cast(MONEY)
    # Stated NOT NULL keys keep both uses of the row-level stage identical, so
    # its shuffle is computed once and reused by the per-slice totals.
    present = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        present = present & F.col(k).isNotNull()
    d = df.withColumn("_slice", slice_expr).withColumn("_v", v).where(present & F.col("_slice").isNotNull())
    w = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = (d.withColumn("_in_sum", F.sum("_v").over(w))
         .withColumn("_in_cnt", F.count("_v").over(w)))
    totals = d.groupBy(*keys, "_slice").agg(F.sum("_v").alias("_st"), F.count("_v").alias("_sc"))
    wk = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (totals.withColumn("_carry", F.sum("_st").over(wk))
              .withColumn("_carry_cnt", F.sum("_sc").over(wk))
              .select(*keys, "_slice", "_carry", "_carry_cnt"))
    joined = d.join(totals, [*keys, "_slice"])
    has = F.coalesce(F.col("_carry_cnt"), F.lit(0)) + F.col("_in_cnt") > 0
    total = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_in_sum"), F.lit(0))
    res = F.when(has, total)
    if exact:
        res = res.cast("double")
    return joined.withColumn(out, res).drop("_slice", "_v", "_in_sum", "_in_cnt", "_carry",
                                            "_carry_cnt")
