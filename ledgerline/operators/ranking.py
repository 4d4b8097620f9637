"""Ordering operators that avoid one-task windows.

``rank()``/``ntile()`` over a whole table (no PARTITION BY) make Spark move
every row into a single partition.  ``global_positions`` instead uses a
distributed sort:

1. ``orderBy`` range-partitions and sorts the rows (sampled bounds split even
   heavily tied values, because the order is made total with a key);
2. ``monotonically_increasing_id`` numbers rows inside each sorted partition
   (partition index in the upper bits);
3. the numbered rows are checkpointed to the shared checkpoint folder so that
   every later use sees the same numbering, even after lost executors;
4. per-partition counts (one row per partition: a bounded, broadcastable
   table) give each partition's offset.

Rank and n-tile follow from the exact 1-based position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

_LOW_BITS = 33


def global_positions(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Add ``position`` (1..N, long) following ``order``, which must be total
    (end it with a unique key)."""
    checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("_part", "_offset")), part == F.col("_part"))
            .withColumn(position, (F.col("_offset") + local + 1).cast("long"))
            .drop("_mid", "_part", "_offset"))


def global_rank(df: DataFrame, value: str, key: str, descending: bool = True,
                rank_col: str = "rank") -> DataFrame:
    """SQL ``RANK()`` over the whole table by ``value``: 1 + number of rows
    strictly ahead; ties share a rank and gaps follow.  NULL values rank last.

    The rank of a tie group is the smallest position in it (a grouped minimum,
    combined map-side); the join back on the value is a shuffle join that AQE
    splits when one value is very common.
    """
    vcol = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    pos = global_positions(df, [vcol, F.col(key).asc_nulls_last()], "_pos")
    firsts = pos.groupBy(F.col(value).alias("_v")).agg(F.min("_pos").alias("_first"))
    return (pos.join(firsts, pos[value].eqNullSafe(firsts["_v"]))
            .withColumn(rank_col, F.col("_first").cast("int"))
            .drop("_v", "_first", "_pos"))


def global_ntile(df: DataFrame, order: list[Column], n: int, tile_col: str = "tile") -> DataFrame:
    """SQL ``NTILE(n)`` over the whole table: consecutive buckets whose sizes
    differ by at most one, the first ``N mod n`` buckets one row larger."""
    pos = global_positions(df, order, "_pos")
    total = pos.agg(F.count(F.lit(1)).alias("_total"))
    q = F.floor(F.col("_total") / n)
    r = F.col("_total") - q * n
    big = r * (q + 1)
    tile = F.when(F.col("_pos") <= big, F.floor((F.col("_pos") - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((F.col("_pos") - big - 1) / F.greatest(q, F.lit(1))) + 1)
    return (pos.crossJoin(F.broadcast(total))
            .withColumn(tile_col, tile.cast("int"))
            .drop("_pos", "_total"))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First k rows of a total order; planned as a per-partition top-k and a
    final merge (TakeOrderedAndProject), never a full sort."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
                    number_col: str = "_rn") -> DataFrame:
    """Rows numbered 1..n within each group by ``order``; Spark inserts a
    group limit before the shuffle so each task forwards at most n rows per
    group."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(number_col, F.row_number().over(w)).where(F.col(number_col) <= n)


def windows_over_table(df: DataFrame, order: list[Column], columns: dict[str, Callable[[WindowSpec], Column]],
                       rows_before: int = 1, slice_rows: int = 1_000_000) -> DataFrame:
    """Add columns that look back up to ``rows_before`` rows in the ``order`` of the whole table.

    Each column is a function of the ordered window, such as
    ``lambda w: F.lag("t").over(w)`` or a mean over ``w.rowsBetween(-6, 0)``.
    The ordered rows are cut into slices; the last ``rows_before`` rows of each
    also go ahead of the next one, so every slice is worked on alone.  The order
    must be total for a result that is always the same.
    """
    if not 0 < rows_before <= slice_rows:
        raise ValueError("a window must fit in the slice before")
    own = F.floor((F.col("_pos") - 1) / slice_rows)
    handed_on = F.col("_pos") - own * slice_rows > slice_rows - rows_before
    dealt = (global_positions(df, order, "_pos").withColumn("_own", own)
             .withColumn("_slice", F.explode(F.when(handed_on, F.array(own, own + 1)).otherwise(F.array(own)))))
    window = Window.partitionBy("_slice").orderBy("_pos")
    return (dealt.withColumns({name: column(window) for name, column in columns.items()})
            .where(F.col("_slice") == F.col("_own")).drop("_pos", "_own", "_slice"))
