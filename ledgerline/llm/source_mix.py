"""Mixing sources to target weights by hash thresholds, without sorting.

Every document gets a stable pseudo-random position.  A source's documents are
taken in the order of that position until its budget is spent, so a mix with a
smaller budget is part of every mix with a larger one.  The position where the
budget ends is found from sums per (source, position bucket); only the bucket
in which it ends is looked at more closely.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import driver_table, word_count
from ledgerline.session import checkpoint_dir

POSITION_BITS = 60
STEP_BITS = 12


def fill_targets(sizes: dict, weights: dict, most_repeats: float = 3.0) -> dict:
    """Each source's share of the whole size by weight, none above ``most_repeats`` times its own size.

    What a source cannot take goes to the others by weight, again and again
    until none is above its limit.
    """
    open_sources = {s for s, size in sizes.items() if size > 0}
    targets, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > most_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = most_repeats * sizes[s] if full else share * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def weights_in_turn(sources, turn: tuple = (1, 2, 3)) -> dict:
    """Weights by a source's place in code-point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: turn[i % len(turn)] for i, s in enumerate(ordered)}


def position(docs: DataFrame) -> F.Column:
    """The documents' stable places, 0 to 2^60 - 1, from id and text; equal rows share a place."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 64 - POSITION_BITS)


def plan_mix(docs: DataFrame, weights=weights_in_turn, most_repeats: float = 3.0) -> DataFrame:
    """One row per source: source, source_size, target, whole_copies and end_position.

    A document is taken ``whole_copies`` times, and once more if its position
    is below ``end_position``.  The driver sees one row per source.  The mix
    ends with the document that brings it nearest to the target.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = docs.select("source", word_count("text").alias("size"), position(docs).alias("place")).checkpoint()
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = fill_targets(sizes, weights(sizes), most_repeats)
    plan = {}
    for s, size in sizes.items():
        whole = min(math.floor(targets[s] / size), int(most_repeats)) if size else 0
        plan[s] = {"whole": whole, "budget": targets[s] - whole * size, "start": 0}
    schema = "source string, start long, budget double"
    open_sources = [s for s, p in plan.items() if p["budget"] > 0]
    for bits in range(POSITION_BITS - STEP_BITS, -1, -STEP_BITS):
        if not open_sources:
            break
        # ``start`` is where the bucket that holds the end of the budget begins.
        ends = driver_table(spark, [(s, plan[s]["start"], float(plan[s]["budget"])) for s in open_sources], schema)
        inside = F.shiftright(F.col("place") - F.col("start"), bits)
        buckets = (sized.join(ends.withColumnRenamed("source", "end_source"), F.col("source").eqNullSafe(F.col("end_source")))
                   .where((F.col("place") >= F.col("start")) & (inside < 1 << STEP_BITS))
                   .groupBy("source", "start", "budget", inside.alias("bucket"))
                   .agg(F.sum("size").alias("size"), F.countDistinct("place").alias("places")))
        upto = Window.partitionBy("source").orderBy("bucket")
        last = (buckets.withColumn("before", F.sum("size").over(upto) - F.col("size"))
                .where(F.col("before") < F.col("budget"))
                .groupBy("source").agg(F.max_by(F.struct("bucket", "before", "size", "places"), "bucket").alias("b")))
        still_open = []
        for r in last.collect():
            p, b = plan[r["source"]], r["b"]
            p["start"] += b["bucket"] << bits
            p["budget"] -= b["before"]
            if b["places"] > 1 and bits:
                still_open.append(r["source"])
            elif b["size"] - p["budget"] < p["budget"]:
                p["start"] += 1 << bits
        open_sources = still_open
    rows = [(s, sizes[s], float(targets[s]), p["whole"], p["start"]) for s, p in plan.items()]
    return driver_table(spark, rows, "source string, source_size long, target double, whole_copies int, end_position long")


def mix_sources(docs: DataFrame, weights=weights_in_turn, most_repeats: float = 3.0) -> DataFrame:
    """The documents with source_size, target and copies, the number of times the mix takes each.

    A null text has size 0 and is taken like any other of its source.  Rows
    equal in id and text are taken alike.  An empty table gives an empty mix.
    Columns of the input named like the new ones are replaced.
    """
    added = ["source_size", "target", "copies"]
    plan = plan_mix(docs, weights, most_repeats)
    plan = plan.select(F.struct("source_size", "target", "whole_copies", "end_position").alias("plan_of_source"),
                       F.col("source").alias("planned_source"))
    copies = F.col("plan_of_source.whole_copies") + (position(docs) < F.col("plan_of_source.end_position")).cast("int")
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("planned_source")))
            .select(*[f"`{c}`" for c in docs.columns if c not in added], "plan_of_source.source_size",
                    "plan_of_source.target", copies.alias("copies")))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    copies = F.sequence(F.lit(1), F.col("copies"))
    return (mixed.where("copies > 0").withColumn("copy_of_row", F.explode(copies))
            .drop("copy_of_row", "copies", "source_size", "target"))
