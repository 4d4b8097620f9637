"""Near-duplicate documents by HyperMinHash.

A document's distinct word shingles are hashed and dealt into buckets.  A
bucket's register holds its smallest hash in short: the number of leading zeros
and the next few bits.  Registers agree between two documents about as often as
their sets overlap (Jaccard similarity).

1. Documents with the same set of shingles become one node.
2. Nodes that agree in a whole band of registers are candidates.  In a small
   group all pairs are; in a large one everybody is paired with one member.
3. The similarity estimated from all registers, corrected for registers that
   agree by chance, drops hopeless pairs; the full sets confirm the others.
4. Large groups may hold nodes that are not linked yet.  Two similar sets always
   share one of their rarest shingles, so each group is cut into families that do;
   pages with nothing but boilerplate in common part here.
5. Nodes of a family that are not linked with its main component are compared
   with everyone else in it, block by block, so no link is lost.
6. Linked nodes form components; the smallest doc_id names each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.texts import in_parts, lower_words, measure_texts
from ledgerline.session import checkpoint_dir

BUCKET_BITS = 7
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_REGISTERS = 4  # 16-bit registers, so a band is one long
CHANCE = 2.0 ** -MANTISSA_BITS / 3  # that two unrelated registers agree
SMALL_GROUP = 8
BLOCK_SHINGLES = 1_000_000
SLOTS = 1 << 18  # counters that tell common shingles from rare ones
STEP = np.uint64(0x9E3779B97F4A7C15)
# For each bucket, the order in which an empty one asks the others for a value.
ASK = np.stack([np.random.default_rng(i).permutation(REGISTERS) for i in range(REGISTERS)])


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words; of the whole text if it has fewer."""
    found = lower_words(text)
    if not found:
        return np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    runs = max(1, len(codes) - width + 1)
    mixed = np.full(runs, min(width, len(codes)), dtype=np.uint64)
    for i in range(min(width, len(codes))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * STEP + codes[i:i + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * STEP
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 128 registers of a non-empty sorted set; empty buckets repeat the register of another, the same for all sets."""
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = (hashes[first] << np.uint64(BUCKET_BITS)) | np.uint64(1 << (BUCKET_BITS - 1))
    zeros = 64 - np.frexp(rest.astype(np.float64))[1].clip(1, 64)
    mantissa = (rest << zeros.astype(np.uint64) << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    found = np.zeros(REGISTERS, dtype=np.uint16)
    found[bucket[first]] = ((zeros + 1) << MANTISSA_BITS) | mantissa.astype(np.int64)
    empty = np.flatnonzero(found == 0)
    if len(empty):
        asked = ASK[empty]
        found[empty] = found[asked[np.arange(len(empty)), (found[asked] > 0).argmax(axis=1)]]
    return found


def sketch(text: str | None) -> tuple:
    """Set size, 128-bit digest of the set, and the registers as one long per band."""
    hashes = shingle_hashes(text)
    if not len(hashes):
        return 0, None, []
    return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), registers(hashes).view(np.int64).tolist()


def hopeful(same: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs with that share of agreeing registers can reach the similarity.

    The estimate may err by five standard deviations; small sets count with
    fewer independent registers.
    """
    estimate = (same - CHANCE) / (1 - CHANCE)
    least = percent / 100
    small, large = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    error = np.sqrt(least * (1 - least) / np.minimum(REGISTERS, small / 2))
    return (small >= least * large) & (estimate >= least - 5 * error)


def estimate_filter(pairs: DataFrame, percent: int) -> DataFrame:
    @F.pandas_udf("boolean")
    def possible(bands_a: pd.Series, bands_b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if bands_a.empty:
            return pd.Series(dtype=bool)
        same = np.stack(bands_a).view(np.uint16) == np.stack(bands_b).view(np.uint16)
        return pd.Series(hopeful(same.mean(axis=1), size_a.to_numpy(), size_b.to_numpy(), percent))

    return pairs.where(possible("bands_a", "bands_b", "size_a", "size_b"))


def with_side(nodes: DataFrame, side: str, *columns: str) -> DataFrame:
    return nodes.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])


def first_candidates(groups: DataFrame) -> DataFrame:
    """All pairs of small groups, and each member of a large group with the one of the smallest rank."""
    small = groups.where(F.col("members") <= SMALL_GROUP).select("band", "node")
    pairs = small.select("band", F.col("node").alias("a")).join(small.select("band", F.col("node").alias("b")), "band").where("a < b")
    large = groups.where(F.col("members") > SMALL_GROUP)
    leaders = large.where("rank = first_rank").select("band", F.col("node").alias("leader"))
    led = large.join(leaders, "band").where("node != leader")
    return pairs.select("a", "b").union(led.select(F.least("node", "leader"), F.greatest("node", "leader"))).distinct()


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    both = pairs.join(with_side(sets, "a", "shingles"), "a").join(with_side(sets, "b", "shingles"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    united = F.size("shingles_a") + F.size("shingles_b") - F.col("shared")
    return both.select("a", "b", "shingles_a", "shingles_b", shared.alias("shared")).where(100 * F.col("shared") >= percent * united).select("a", "b")


def compare_block(rows: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """For each stray of a block, one link to each component among the others that its full set confirms."""
    others = rows.filter(pa.compute.invert(rows["stray_side"])).sort_by("node")
    strays = rows.filter(rows["stray_side"]).sort_by("node")
    if not len(others) or not len(strays):
        return
    nodes, roots = others["node"].to_numpy(), others["root"].to_numpy()
    sets = [np.array(s.as_py(), dtype=np.int64) for s in others["shingles"]]
    sizes = np.array([len(s) for s in sets])
    known = np.array(others["bands"].to_pylist(), dtype=np.int64).view(np.uint16)
    for node, root, shingles, bands in zip(*[strays[c] for c in ("node", "root", "shingles", "bands")], strict=True):
        own = np.sort(np.array(shingles.as_py(), dtype=np.int64))
        agree = known == np.array([bands.as_py()], dtype=np.int64).view(np.uint16)
        same = np.bitwise_count(agree.view(np.uint64)).sum(axis=1) / REGISTERS
        near = np.flatnonzero(hopeful(same, sizes, np.full(len(sizes), len(own)), percent) & (roots != root.as_py()))
        if not len(near):
            continue
        joined = np.concatenate([sets[i] for i in near])
        found = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
        shared = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        linked = near[100 * shared >= percent * (sizes[near] + len(own) - shared)]
        for i in linked[np.unique(roots[linked], return_index=True)[1]]:
            yield node.as_py(), int(nodes[i])


def shingle_frequencies(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each of ``SLOTS`` slots by their last bits."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            found += np.bincount(batch.column(0).flatten().to_numpy() & (SLOTS - 1), minlength=SLOTS)
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found[slots])], names=["slot", "shingles"])

    counted = sets.select("shingles").mapInArrow(count, "slot long, shingles long").groupBy("slot").agg(F.sum("shingles").alias("shingles")).toArrow()
    frequencies = np.zeros(SLOTS, dtype=np.int64)
    frequencies[counted["slot"].to_numpy()] = counted["shingles"].to_numpy()
    return frequencies


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """node and shingle: so many of each set's rarest shingles that two similar sets share at least one.

    A set of n shingles shares at least ``percent`` of them with a similar one,
    so one of the shared is among its first n - ``percent`` of n + 1 in any
    order that is the same for all sets.  Rare ones first keeps chance meetings few.
    """
    frequencies = sets.sparkSession.sparkContext.broadcast(shingle_frequencies(sets))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sizes = batch.column(1).value_lengths().to_numpy()
            shingles = batch.column(1).flatten().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((shingles, frequencies.value[shingles & (SLOTS - 1)], row))
            place = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = place < (sizes + (-percent * sizes.astype(np.int64)) // 100 + 1)[row]
            nodes = batch.column(0).to_numpy()[row[first]]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(shingles[order[first]])], names=["node", "shingle"])

    return sets.select("node", "shingles").mapInArrow(choose, "node long, shingle long")


def families(sets: DataFrame, percent: int) -> DataFrame:
    """node and family for the sets that rare shingles connect with others; similar sets are in one family."""
    rare = rarest_shingles(sets, percent)
    shared = rare.groupBy("shingle").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    links = rare.join(shared.select("shingle", "first"), "shingle").where("node > first")
    return connected_components(links.select(F.col("first").alias("a"), F.col("node").alias("b"))).withColumnRenamed("root", "family")


def stray_links(groups: DataFrame, nodes: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links of large groups between nodes that are in different components so far.

    Groups with the same main component are searched together, family by
    family.  Both sides are cut into blocks of about ``BLOCK_SHINGLES``
    shingles and registers, and each pair of blocks is one piece of work, so a
    family of any size needs bounded memory.
    """
    placed = (groups.where(F.col("members") > SMALL_GROUP).join(roots, "node", "left")
              .select("band", "node", F.coalesce("root", "node").alias("root")))
    main = lambda rows, *key: (rows.groupBy(*key).agg(F.mode("root", deterministic=True).alias("main"), F.min("root").alias("low"),
                                                      F.max("root").alias("high")).where("low < high").drop("low", "high"))
    gathered = placed.join(main(placed, "band"), "band").select(F.col("main").alias("gathering"), "node", "root").distinct().checkpoint()
    related = gathered.join(families(sets.join(gathered.select("node").distinct(), "node", "left_semi"), percent), "node")
    rows = related.join(main(related, "gathering", "family"), ["gathering", "family"]).join(nodes.select("node", "size", "bands"), "node")
    stray = F.col("root") != F.col("main")
    weight = F.col("size") + REGISTERS
    blocks = rows.groupBy("gathering", "family").agg(*[F.ceil((F.sum(s) + 1) / BLOCK_SHINGLES).cast("int").alias(c) for s, c in
                                                       ((weight, "blocks"), (F.when(stray, weight).otherwise(0), "stray_blocks"))])
    dealt = rows.join(blocks, ["gathering", "family"])
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    columns = ["gathering", "family", "node", "root", "bands"]
    sides = (dealt.select(*columns, F.lit(False).alias("stray_side"), own("blocks").alias("block"), every("stray_blocks").alias("stray_block"))
             .union(dealt.where(stray).select(*columns, F.lit(True), every("blocks"), own("stray_blocks"))))

    def compare(rows: pa.Table) -> pa.Table:
        links = list(compare_block(rows, percent))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return sides.join(sets, "node").groupBy("gathering", "family", "block", "stray_block").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, keep: tuple[str, ...] = ()) -> DataFrame:
    """n_shingles, component_id and kept (doc_id is component_id) for every document, after its ``keep`` columns.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of ``percent`` or more; component_id is the smallest doc_id that
    links lead to.  Texts without words are linked with nothing.  Rows without
    an id take part but name no component, unless all its ids are null.
    """
    checkpoint_dir(docs.sparkSession)
    sketches = measure_texts(docs, sketch, "size long, digest binary, bands array<long>", keep=("doc_id", *keep)).checkpoint()
    same_set = sketches.where("size > 0").groupBy("digest")
    nodes = same_set.agg(F.min("doc_id").alias("least_id"), F.first("size").alias("size"), F.first("bands").alias("bands")).checkpoint()
    nodes = nodes.withColumn("node", F.monotonically_increasing_id())  # stable: the written rows keep their places

    banded = nodes.select("node", F.posexplode("bands")).select("node", F.xxhash64("pos", "col").alias("band"))
    banded = banded.withColumn("rank", F.xxhash64("band", "node"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members"), F.min("rank").alias("first_rank")).where("members > 1")
    groups = banded.join(shared, "band").checkpoint()

    needed = groups.select("node").distinct().join(nodes, "node").select("node", "digest", F.col("least_id").alias("doc_id"))
    texts = docs.select("doc_id", "text").join(needed.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    full_sets = lambda rows: measure_texts(rows, lambda text: (xxhash.xxh3_128_digest((s := shingle_hashes(text)).tobytes()), s.view(np.int64)),
                                           "digest binary, shingles array<long>")
    by_id = full_sets(texts).join(needed.select("digest", "node", "doc_id"), ["digest", "doc_id"])
    # Texts that no row with an id has are found by their digest alone, one row of each.
    without_id = (full_sets(docs.where("doc_id IS NULL")).dropDuplicates(["digest"])
                  .join(needed.where("doc_id IS NULL").select("digest", "node"), "digest"))
    sets = by_id.select("node", "shingles").union(without_id.select("node", "shingles")).dropDuplicates(["node"]).checkpoint()

    pairs = (first_candidates(groups).join(with_side(nodes, "a", "bands", "size"), "a")
             .join(with_side(nodes, "b", "bands", "size"), "b"))
    links = confirm(estimate_filter(pairs, percent).select("a", "b"), sets, percent).checkpoint()
    roots = connected_components(links)
    more = stray_links(groups, nodes, sets, roots, percent)
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    placed = nodes.join(roots, "node", "left").select("digest", "least_id", F.coalesce("root", "node").alias("root"))
    names = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = placed.join(names, "root").select("digest", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (sketches.select("doc_id", *keep, F.col("size").alias("n_shingles"), "digest").join(named, "digest", "left")
            .select("doc_id", *keep, "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents that name their component, with all their columns; documents without an id stay.

    Of different texts with the same id, only those in the component it names stay.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash_of_text"))
    kept = (near_duplicates(texts, percent, keep=("hash_of_text",)).where("kept AND doc_id IS NOT NULL")
            .select(F.col("doc_id").alias("id_that_stays"), F.col("hash_of_text").alias("hash_that_stays")).distinct())
    same_text = (F.col("doc_id") == F.col("id_that_stays")) & (F.xxhash64("text") == F.col("hash_that_stays"))
    named = docs.join(kept.hint("shuffle_hash"), same_text, "left_semi")
    return named.union(docs.where("doc_id IS NULL"))
