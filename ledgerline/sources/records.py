"""Records of one large text file, read by many tasks.

A CSV field may hold line breaks, and a JSON array may stand on a single line,
so Spark's own readers give such a file to one task.  Here the file is cut into
pieces at every line break (CSV) or closing brace (JSON array), which Spark can
do from any block on.  A piece ends a record unless a quoted text or an object
is still open.  Whether one is open where a block begins is found first:

1. Each block is summed up for both cases, that it begins inside a quoted text
   or outside.  A running sum over the blocks, one small row each, tells which
   case holds and how many objects are open.
2. Each task then joins the pieces of its records.
3. Records that cross a border are joined from the pieces of both sides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import checkpoint_dir


@dataclass(frozen=True)
class RecordFormat:
    """``ends``: the text that ends a piece; ``measure``: for every piece whether it
    has an odd number of quotes, and by how many open objects it changes the depth
    if it begins outside and inside a quoted text."""
    ends: str
    measure: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
    has_header: bool


def odd_quotes(pieces: pa.Array) -> np.ndarray:
    return pc.count_substring(pieces, '"').to_numpy(zero_copy_only=False) % 2 == 1


def measure_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    none = np.zeros(len(lines), np.int64)
    return odd_quotes(lines), none, none


def measure_objects(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    plain = pc.replace_substring_regex(pieces, r"(?s)\\.", "")
    odd = odd_quotes(plain)

    def change(outside: pa.Array, ends_inside: np.ndarray) -> np.ndarray:
        left = pc.replace_substring_regex(outside, r'"[^"]*("|$)', "")
        return pc.count_substring(left, "{").to_numpy(zero_copy_only=False).astype(np.int64) - ~ends_inside

    return odd, change(plain, odd), change(pc.replace_substring_regex(plain, r'^[^"]*("|$)', ""), ~odd)


CSV_LINES = RecordFormat("\n", measure_lines, has_header=True)
JSON_ARRAY = RecordFormat("}", measure_objects, has_header=False)


def same_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut where a new block begins."""
    blocks = batch["block"].to_numpy()
    cuts = [*np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]), len(blocks)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def sum_up(batches: Iterator[pa.RecordBatch], form: RecordFormat) -> Iterator[pa.RecordBatch]:
    """One row per block: whether its number of quotes is odd, and its change of depth in both cases."""
    block, row = None, {}
    for batch in batches:
        for part in same_block(batch):
            if part["block"][0].as_py() != block:
                if row:
                    yield pa.RecordBatch.from_pylist([row])
                block = part["block"][0].as_py()
                row = {c: part[c][0].as_py() for c in ("block", "file", "start")} | {"odd": False, "outside": 0, "inside": 0}
            odd, *changes = form.measure(part["piece"])
            inside = np.logical_xor.accumulate(odd) ^ odd
            for case, name in enumerate(("outside", "inside")):
                row[name] += int(np.where(inside ^ row["odd"] ^ bool(case), changes[1], changes[0]).sum())
            row["odd"] ^= bool(odd.sum() % 2)
    if row:
        yield pa.RecordBatch.from_pylist([row])


def join_pieces(batches: Iterator[pa.RecordBatch], form: RecordFormat) -> Iterator[pa.RecordBatch]:
    """Whole records, and the parts of those that cross a border.

    ``place`` is null for whole records, 0 for a part that goes on from an
    earlier block, 1 for the beginning of a record and 2 for that of a header.
    Whole headers are left out.
    """
    block, pieces, place, quoted, depth, header = None, [], None, False, 0, False

    def rows(records: list[str], place: int | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(records, pa.string()), pa.array([block] * len(records), pa.int64()),
                                           pa.array([place] * len(records), pa.int32())], names=["record", "block", "place"])

    for batch in batches:
        for part in same_block(batch):
            if part["block"][0].as_py() != block:
                if pieces:
                    yield rows([form.ends.join(pieces)], place)
                block, quoted, depth = (part[c][0].as_py() for c in ("block", "quoted", "depth"))
                header = form.has_header and part["first"][0].as_py()
                pieces, place = [], 0
            odd, outside, inside = form.measure(part["piece"])
            quoted_after = np.logical_xor.accumulate(odd) ^ quoted
            depth_after = depth + np.cumsum(np.where(quoted_after ^ odd, inside, outside))
            open_after = quoted_after | (depth_after > 0)
            open_before = np.r_[quoted or depth > 0, open_after[:-1]]
            quoted, depth = bool(quoted_after[-1]), int(depth_after[-1])
            alone = ~open_before & ~open_after
            if header and alone[0]:
                alone[0] = header = False
            yield rows(part["piece"].filter(pa.array(alone)).to_pylist(), None)
            whole = []
            for i in np.flatnonzero(open_before | open_after):
                if not open_before[i]:
                    pieces, place, header = [], 2 if header else 1, False
                pieces.append(part["piece"][i].as_py())
                if not open_after[i]:
                    if place == 0:
                        yield rows([form.ends.join(pieces)], place)
                    elif place == 1:
                        whole.append(form.ends.join(pieces))
                    pieces = []
            yield rows(whole, None)
    if pieces:
        yield rows([form.ends.join(pieces)], place)


def read_records(spark: SparkSession, path: str, form: RecordFormat) -> DataFrame:
    """One row per record of the text files under ``path``, column ``record``, headers left out, without the last ``form.ends``."""
    checkpoint_dir(spark)
    pieces = (spark.read.option("lineSep", form.ends).text(path)
              .select(F.col("value").alias("piece"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
              .withColumn("block", F.xxhash64("file", "start")))
    blocks = pieces.mapInArrow(lambda b: sum_up(b, form), "block long, file long, start long, odd boolean, outside long, inside long")
    in_order = Window.partitionBy("file").orderBy("start")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    quoted = F.coalesce(F.sum(F.col("odd").cast("int")).over(before), F.lit(0)) % 2 == 1
    change = F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside"))
    states = (blocks.withColumn("quoted", quoted).withColumn("depth", F.coalesce(F.sum(change).over(before), F.lit(0)))
              .withColumn("first", F.col("start") == 0))
    opened = F.col("quoted") | (F.col("depth") > 0)
    next_open = F.coalesce(F.lead(opened).over(in_order), F.lit(False))
    states = states.withColumn("crossed", opened | next_open).checkpoint()

    def joined(blocks: DataFrame) -> DataFrame:
        # One small row per block of a file; a shuffle would lose the order of the pieces.
        known = F.broadcast(blocks.select("block", "quoted", "depth", "first"))
        return pieces.select("piece", "block").join(known, "block").mapInArrow(lambda b: join_pieces(b, form), "record string, block long, place int")

    crossing = joined(states.where("crossed")).where("place IS NOT NULL").join(states.select("block", "file", "start"), "block")
    number = F.sum((F.col("place") > 0).cast("int")).over(Window.partitionBy("file").orderBy("start", "place"))
    parts_in_order = F.array_sort(F.collect_list(F.struct("start", "place", "record")))
    mended = (crossing.withColumn("number", number).groupBy("file", "number").agg(parts_in_order.alias("parts")).where("parts[0].place = 1")
              .select(F.array_join("parts.record", form.ends).alias("record")))
    return joined(states).where("place IS NULL").select("record").union(mended)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The objects of files that each hold one JSON array, in any layout; absent fields are NULL.

    A file of any size is read by many tasks.  Elements that are no objects are left out.
    """
    record = F.regexp_replace(F.concat("record", F.lit("}")), r"^[^{]+", "")
    return read_records(spark, path, JSON_ARRAY).select(record.alias("record")).where("record != ''").select(F.from_json("record", schema).alias("r")).select("r.*")
