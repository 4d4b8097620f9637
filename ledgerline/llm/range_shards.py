"""Sharding by sampled splitters: records are ordered by a key and cut into
ranges of near-equal bytes.

A size-weighted sample of the keys gives many more range boundaries than
shards.  The bytes of every range are then counted over all records, ranges
that came out too full are divided again from a sample of their own records,
and neighbouring ranges are joined into shards.  Equal contents share the upper
half of the key, so they stay side by side, and shards are cut between them
where that keeps the sizes near each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import driver_table
from ledgerline.session import checkpoint_dir

TIE_BITS = 31


def content_key(text="text", tie="doc_id") -> F.Column:
    """A 63-bit key: 32 bits of the content's hash, then 31 bits of the id's."""
    content = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 32)
    return F.shiftleft(content, TIE_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(tie), 64 - TIE_BITS))


def range_of(key: str, boundaries: np.ndarray) -> F.Column:
    """The number of boundaries at or below the key."""
    @F.pandas_udf("long")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(boundaries, keys.to_numpy(), side="right"))

    return find(F.col(key))


def sample_boundaries(records: DataFrame, expected: float, bytes_per_boundary: float) -> np.ndarray:
    """Keys drawn with a chance in proportion to size, thinned to one per ``bytes_per_boundary``.

    A record is drawn if a hash of its key falls below ``expected`` times its
    share of the bytes, so every run draws the same ones.
    """
    step = bytes_per_boundary / expected
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("draw"), "key"), 11) / float(1 << 53)
    drawn = records.where(chance < F.col("size") / step).select("key", "size").toPandas().sort_values("key")
    reached = np.floor(np.maximum(drawn["size"], step).cumsum() / bytes_per_boundary)
    return drawn["key"].to_numpy()[np.flatnonzero(np.diff(reached, prepend=0) > 0)].astype(np.int64)


def count_ranges(records: DataFrame, boundaries: np.ndarray) -> pd.DataFrame:
    found = (records.groupBy(range_of("key", boundaries).alias("range"))
             .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.countDistinct("key").alias("keys")).toPandas())
    return found.set_index("range").reindex(range(len(boundaries) + 1), fill_value=0)


def cut_points(ends: np.ndarray, aligned: np.ndarray, shards: int, slack: float) -> np.ndarray:
    """For each cut between shards, the range it follows: the nearest end that keeps equal contents together
    if that is within ``slack`` of a shard's bytes, else the nearest end of all."""
    total, cuts = float(ends[-1]), []
    for wanted in total * np.arange(1, shards) / shards:
        off = np.abs(ends - wanted)
        whole = np.where(aligned, off, np.inf)
        cuts.append(int(whole.argmin() if whole.min() <= slack * total / shards else off.argmin()))
    return np.maximum.accumulate(np.array(cuts, dtype=np.int64))


def range_shards(records: DataFrame, shards: int, ranges_per_shard: int = 128, rows_per_range: int = 100_000,
                 draws_per_range: int = 8, slack: float = 0.01) -> DataFrame:
    """``records`` (with columns key, a non-negative long, and size, a positive long) with shard and slot.

    Shards hold near-equal bytes; slots are gapless from 0 in a shard, in key
    order.  The number of ranges grows with the records, so that no task ever
    orders more than about ``rows_per_range`` of them; the driver holds
    ``draws_per_range`` keys per range.  Records that repeat a key lie in one
    range.  With fewer records than shards, some shards stay empty.
    """
    checkpoint_dir(records.sparkSession)
    records = records.checkpoint()
    total = records.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    if not total["rows"]:
        return records.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    wanted = max(shards * ranges_per_shard, total["rows"] // rows_per_range)
    most = total["bytes"] / wanted
    boundaries = np.unique(sample_boundaries(records, draws_per_range, most) >> TIE_BITS << TIE_BITS)
    ranges = count_ranges(records, boundaries)
    while len(full := np.flatnonzero((ranges["bytes"] > 2 * most) & (ranges["keys"] > 1))):
        inside = records.where(range_of("key", boundaries).isin(full.tolist()) if len(full) < 1000 else F.lit(True))
        finer = np.union1d(boundaries, sample_boundaries(inside, 4 * draws_per_range, most))
        if len(finer) == len(boundaries):
            break
        boundaries = finer
        ranges = count_ranges(records, boundaries)
    aligned = np.append(boundaries & ((1 << TIE_BITS) - 1) == 0, True)
    shard = np.searchsorted(cut_points(ranges["bytes"].cumsum().to_numpy(), aligned, shards, slack), np.arange(len(ranges)))
    before = ranges["rows"].cumsum() - ranges["rows"]
    first = before - before.groupby(shard).transform("min")
    placed = driver_table(records.sparkSession, list(zip(range(len(ranges)), shard.tolist(), first.tolist(), strict=True)),
                          "range long, shard int, first long")
    in_range = Window.partitionBy("range").orderBy("key")
    return (records.withColumn("range", range_of("key", boundaries))
            .withColumn("place", F.row_number().over(in_range) - 1).join(placed, "range")
            .withColumn("slot", F.col("first") + F.col("place")).drop("range", "first", "place"))
