"""Archives that can be searched by either of two columns.

Rows are ordered along a space-filling curve: both columns are cut into ranges
with about equal numbers of rows, and the bits of the two range numbers take
turns in one key.  Rows near each other in both columns get near keys, and each
range of keys becomes one file.  A list of the files with the smallest and
largest value of both columns tells which ones a search can skip.
"""

from __future__ import annotations

import math
from bisect import bisect_left

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 8  # 256 ranges for each column


def as_number(df: DataFrame, column: str) -> Column:
    """The column as a double that keeps its order; times as seconds."""
    return F.unix_micros(column) / 1e6 if df.schema[column].dataType.typeName() == "timestamp" else F.col(column).cast("double")


def curve_key(df: DataFrame, columns: tuple[str, str]) -> DataFrame:
    """Add ``curve_key``; rows with a missing value take the last range of that column."""
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    numbers = [f"number_{i}" for i in range(2)]
    df = df.withColumns({n: as_number(df, c) for n, c in zip(numbers, columns, strict=True)})
    key = F.lit(0)
    for turn, (number, limits) in enumerate(zip(numbers, df.approxQuantile(numbers, shares, 0.5 / 2**BITS), strict=True)):
        ranges = [-math.inf, *sorted(set(limits)), math.inf]
        cut = Bucketizer(splits=ranges, inputCol=number, outputCol=f"range_{turn}", handleInvalid="keep")
        df = cut.transform(df)
        # A very common value fills many ranges at once and is numbered like the first of them, so both columns use all bits.
        numbers_of_ranges = [bisect_left(limits, low) for low in ranges[:-1]] + [2**BITS - 1]
        place = F.element_at(F.lit(numbers_of_ranges), F.coalesce(F.col(f"range_{turn}"), F.lit(len(ranges) - 1)).cast("int") + 1)
        for bit in range(BITS):
            key = key + F.shiftleft(F.shiftright(place, bit).bitwiseAND(F.lit(1)), 2 * bit + turn)
    return df.withColumn("curve_key", key).drop(*numbers, "range_0", "range_1")


def write_archive(df: DataFrame, path: str, columns: tuple[str, str], block_rows: int = 1_000_000, least_blocks: int = 64) -> None:
    """Write all rows as blocks, one file each, and the list of blocks.

    There are about ``rows / block_rows`` blocks, ``least_blocks`` at least.
    """
    blocks = max(least_blocks, math.ceil(df.count() / block_rows))
    keyed = curve_key(df, columns)
    keyed.repartitionByRange(blocks, "curve_key", *columns).drop("curve_key").write.mode("errorifexists").parquet(f"{path}/rows")
    limits = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("greatest", F.max))]
    files = df.sparkSession.read.parquet(f"{path}/rows").groupBy(F.col("_metadata.file_path").alias("file")).agg(*limits)
    files.write.mode("errorifexists").parquet(f"{path}/blocks")


def search_archive(spark: SparkSession, path: str, ranges: dict[str, tuple]) -> tuple[DataFrame, int]:
    """The rows with every column from its first value up to, but without, its second, and the number of blocks they are read from."""
    blocks, inside = spark.read.parquet(f"{path}/blocks"), F.lit(True)
    for c, (low, high) in ranges.items():
        blocks = blocks.where((F.col(f"greatest_{c}") >= F.lit(low)) & (F.col(f"least_{c}") < F.lit(high)))
        inside = inside & (F.col(c) >= F.lit(low)) & (F.col(c) < F.lit(high))
    files = [r.file for r in blocks.collect()]  # names of those blocks alone
    rows = spark.read.parquet(f"{path}/rows")
    return (spark.read.schema(rows.schema).parquet(*files) if files else rows.limit(0)).where(inside), len(files)
