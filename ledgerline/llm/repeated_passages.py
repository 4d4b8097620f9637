"""Repeated passages inside and across documents, found with suffix arrays.

Every stretch of ``length`` bytes that also starts earlier is a repeat.  A
suffix array of a whole corpus fits no machine, so its suffixes are dealt by
content such that equal ones always meet:

1. Among the short byte runs (anchors) inside each window of ``length`` bytes,
   the one with the smallest hash stands for the window.  Equal windows choose
   the same anchor.  Neighbouring windows mostly share theirs, so each anchor
   with all its windows is one *stretch* of text.
2. Stretches with the same anchor are brought together by hash.  Copies of a
   stretch count as one suffix-array entry with many occurrences; all but the
   first are repeats from end to end.  An anchor seen once needs no more work.
3. Different stretches around one anchor may share a part.  Their suffixes are
   sorted, and one scan with a stack walks the tree of common-prefix intervals.
   An interval whose suffixes have different bytes to their left is a maximal
   repeat; all its occurrences but the earliest are repeats.

Anchors with very many different stretches would need too large an array.
Their windows are then compared one by one: each is its own anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline.llm.texts import in_parts
from ledgerline.session import checkpoint_dir

MIX = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
CHUNK_BYTES = 1 << 21  # text hashed at a time; bounds memory whatever a text's length
PLACE_BITS = np.uint64(23)  # enough for a place in a chunk and the window after it
CROWD = 10_000  # different stretches around one anchor that one suffix array takes
ARRAY_ROWS = 10_000  # stretches in one suffix array, about
NO_ID = 1 << 30  # a ``twin`` from here on belongs to a document without an id

STRETCH = "anchor long, stretch long, doc long, twin int, start long, end long"
SPAN = "doc long, twin int, start long, end long"
PLACE = ("doc", "twin", "start", "end")


def with_order(docs: DataFrame) -> DataFrame:
    """The texts, null ones empty, with their order: ``doc`` is the id, ``twin`` tells texts with the same id apart.

    Texts without an id are ordered by a hash.
    """
    text, no_id = F.coalesce("text", F.lit("")), F.col("doc_id").isNull()
    doc = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62))
    return docs.select(text.alias("text"), doc.alias("doc"),
                       (F.pmod(F.hash(text), F.lit(NO_ID)) + F.when(no_id, F.lit(NO_ID)).otherwise(0)).alias("twin"))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of neighbouring byte runs."""
    return (left ^ (left >> np.uint64(31))) * MIX + right


def run_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, the hashes of all byte runs that long, by doubling."""
    by_length, size = {1: BYTE_CODES[data]}, 1
    while size * 2 <= max(lengths):
        by_length[size * 2] = joined(by_length[size][:-size], by_length[size][size:])
        size *= 2
    found = []
    for length in lengths:
        size = 1 << (length.bit_length() - 1)
        whole = by_length[size]
        found.append(whole if size == length else joined(whole[:len(whole) - (length - size)], whole[length - size:]))
    return found


def smallest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the place of its smallest; the first of equal ones."""
    places = np.arange(len(values), dtype=np.uint64)
    least, size = (values >> PLACE_BITS << PLACE_BITS) | places, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
    return (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)


def stretches(data: np.ndarray, left: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, text hash, first and last window of each stretch in ``data``.

    ``left`` is how many bytes of its document each window has from its start
    on; windows that do not fit are left out.
    """
    anchors, windows = run_hashes(data, anchor, length)
    anchors = (anchors ^ (anchors >> np.uint64(29))) * MIX
    place = smallest_places(anchors, length - anchor + 1)[:len(left)]
    fits = left[:len(place)] >= length
    turn = np.flatnonzero(place[1:] != place[:-1]) + 1
    opens, closes = np.zeros(len(place) + 1, bool), np.zeros(len(place) + 1, bool)
    opens[turn] = closes[turn] = opens[0] = closes[-1] = True
    edge = np.flatnonzero(fits[1:] != fits[:-1]) + 1
    opens[edge] = closes[edge] = True
    first, last = np.flatnonzero(opens[:-1] & fits), np.flatnonzero(closes[1:] & fits)
    texts = joined(joined(windows[first], windows[last]), (last - first).astype(np.uint64))
    return anchors[place[first]], texts, first, last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins, with the end of the last."""
    flat = texts.cast(pa.large_string()).cast(pa.large_binary())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def as_long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def cut_stretches(batches: Iterator[pa.RecordBatch], length: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """The different stretches of each batch of documents, with their earliest place.

    Later copies within the batch are repeats already: they become rows without
    a ``stretch``, joined to long spans.  So text that very many documents
    share leaves a task once per batch, not once per document.
    """
    names = [c.split()[0] for c in STRETCH.split(", ")]
    for batch in batches:
        data, begins = text_bytes(batch["text"])
        found = []
        for at in range(0, len(data), CHUNK_BYTES):
            part = data[at:at + CHUNK_BYTES + length - 1]
            if len(part) >= length:
                rows = np.repeat(np.arange(batch.num_rows), np.diff(begins.clip(at, min(len(data), at + CHUNK_BYTES))))
                left = begins[rows + 1] - np.arange(at, at + len(rows))
                keys, texts, first, last = stretches(part, left, length, anchor)
                found.append((keys, texts, rows[first], first + at, last + at + length))
        if not found:
            continue
        keys, texts, rows, start, end = map(np.concatenate, zip(*found, strict=True))
        start, end = start - begins[rows], end - begins[rows]
        doc, twin = batch["doc"].to_numpy()[rows], batch["twin"].to_numpy()[rows]
        order = np.lexsort((start, twin, doc, texts, keys))
        keys, texts, doc, twin, start, end = (c[order] for c in (keys, texts, doc, twin, start, end))
        new = np.r_[True, (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])][:len(keys)]
        leader = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (doc != doc[leader]) | (twin != twin[leader]) | (start != start[leader])
        yield pa.RecordBatch.from_arrays([as_long(keys[new]), as_long(texts[new]), *(pa.array(c[new]) for c in (doc, twin, start, end))], names=names)

        by_place = np.flatnonzero(later)[np.lexsort((start[later], twin[later], doc[later]))]
        doc, twin, start, end = (c[by_place] for c in (doc, twin, start, end))
        gap = np.r_[True, (doc[1:] != doc[:-1]) | (twin[1:] != twin[:-1]) | (start[1:] > end[:-1])][:len(doc)]
        heads = np.flatnonzero(gap)
        ends = np.maximum.reduceat(end, heads) if len(heads) else end
        yield pa.RecordBatch.from_arrays([pa.nulls(len(heads), pa.int64())] * 2 + [pa.array(c) for c in (doc[heads], twin[heads], start[heads], ends)],
                                         names=names)


def compare_copies(found: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Stretches that are repeats (no ``anchor``), and the first of each text among different ones with the same anchor."""
    # Rows known to be repeats get a key of their own, so they spread over all tasks.
    key = F.coalesce("anchor", F.xxhash64("doc", "twin", "start"))
    same_text = Window.partitionBy("key", "stretch").orderBy("doc", "twin", "start")
    ranked = found.withColumn("key", key).withColumns({"copy": F.row_number().over(same_text), "place": F.dense_rank().over(same_text)})
    texts = F.sum((F.col("copy") == 1).cast("int")).over(Window.partitionBy("key"))
    repeat = F.col("stretch").isNull() | (F.col("place") > 1)
    return (ranked.select("*", texts.alias("texts"), repeat.alias("repeat")).where("repeat OR (copy = 1 AND texts > 1)")
            .select(*PLACE, F.when(~F.col("repeat"), F.col("key")).alias("anchor"), (F.col("texts") > crowd).alias("crowded")))


def interval_repeats(shared: list[int], entries: list[int], left: list[int]) -> Iterator[tuple[int, int]]:
    """(entry, length) of the occurrences of maximal repeats, without the earliest one of each.

    The suffixes come in sorted order: ``shared`` is how much each has in common
    with the one before (0: too little), ``entries`` their numbers in the order of
    the corpus, and ``left`` the byte before each (-1: unknown).  The stack holds
    the open intervals of the common-prefix tree.  A closed interval hands on only
    its earliest entry, so each entry is reported at most once, with the longest
    prefix that also starts earlier.  Intervals with one and the same byte to the
    left of all entries are part of a longer repeat and are not reported.
    """
    stack: list[tuple[int, list[int], set[int]]] = [(0, [], set())]
    for i, entry in enumerate(entries):
        earliest, before = entry, {left[i]}
        depth = shared[i + 1] if i + 1 < len(shared) else 0
        while stack[-1][0] > depth:
            size, members, bytes_before = stack.pop()
            members.append(earliest)
            before |= bytes_before
            earliest = min(members)
            if len(before) > 1 or -1 in before:
                yield from ((m, size) for m in members if m != earliest)
        if stack[-1][0] < depth:
            stack.append((depth, [], set()))
        if depth:
            stack[-1][1].append(earliest)
            stack[-1][2].update(before)


def array_repeats(rows: pa.Table, length: int) -> pa.Table:
    """Spans of ``length`` bytes or more that also start earlier, from a suffix array of the pieces of text in ``rows``."""
    rows = rows.sort_by([(c, "ascending") for c in ("doc", "twin", "start")])
    doc, twin, start = (rows[c].to_numpy() for c in ("doc", "twin", "start"))
    new = np.r_[True, (doc[1:] != doc[:-1]) | (twin[1:] != twin[:-1]) | (start[1:] != start[:-1])]
    texts = rows["text"].filter(pa.array(new)).to_pylist()
    doc, twin, start = doc[new], twin[new], start[new]
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(sizes.max()), np.uint8)
    # One suffix per place with ``length`` bytes left, numbered in the order of the corpus.
    windows = sizes - length + 1
    piece = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    at, left = (np.cumsum(sizes) - sizes)[piece] + offset, sizes[piece] - offset
    suffixes = np.lib.stride_tricks.sliding_window_view(data, sizes.max())[at]
    suffixes[np.arange(suffixes.shape[1]) >= left[:, None]] = 0
    shorter_first = np.argsort(left, kind="stable")
    order = shorter_first[np.argsort(suffixes[shorter_first].view(f"S{suffixes.shape[1]}").ravel(), kind="stable")]

    shared = np.zeros(len(order) + 1, np.int64)
    for a in range(0, len(order) - 1, 1 << 16):
        one, next_one = order[a:a + (1 << 16)][:len(order) - 1 - a], order[a + 1:a + 1 + (1 << 16)]
        differs = suffixes[one] != suffixes[next_one]
        first = np.where(differs.any(axis=1), differs.argmax(axis=1), suffixes.shape[1])
        shared[a + 1:a + 1 + len(one)] = np.minimum(first, np.minimum(left[one], left[next_one]))
    shared[shared < length] = 0
    repeated = np.flatnonzero((shared[:-1] > 0) | (shared[1:] > 0))
    byte_before = np.where(offset > 0, data[at - 1].astype(np.int64), -1)[order[repeated]].tolist()
    found = list(interval_repeats(shared[repeated].tolist(), order[repeated].tolist(), byte_before))
    entry, size = np.array(found, np.int64).reshape(-1, 2).T
    begin = start[piece[entry]] + offset[entry]
    return pa.table({"doc": doc[piece[entry]], "twin": twin[piece[entry]], "start": begin, "end": begin + size})


def pieces_of_text(texts: DataFrame, places: DataFrame) -> DataFrame:
    """doc, twin, start, anchor and the ``text`` (as bytes) of each of ``places`` (doc, twin, start, end, anchor)."""
    wanted = places.groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "end", "anchor")).alias("wanted"))
    data = F.encode("text", "UTF-8")
    cut = lambda w: F.struct(w["start"].alias("start"), w["anchor"].alias("anchor"),
                             F.substring(data, (w["start"] + 1).cast("int"), (w["end"] - w["start"]).cast("int")).alias("text"))
    return texts.join(wanted, ["doc", "twin"]).select("doc", "twin", F.inline(F.transform("wanted", cut)))


def find_repeats(texts: DataFrame, length: int, crowd: int = CROWD, array_rows: int = ARRAY_ROWS) -> DataFrame:
    """doc, twin, start and end of spans that cover all repeats in ``texts`` (see ``with_order``); spans may overlap."""
    checkpoint_dir(texts.sparkSession)
    anchor = length // 3
    found = texts.mapInArrow(lambda batches: cut_stretches(batches, length, anchor), STRETCH)
    claims = compare_copies(found, crowd).checkpoint()
    repeats, rivals = claims.where("anchor IS NULL").select(*PLACE), claims.where("anchor IS NOT NULL")
    arrays = max(1, round(rivals.count() / array_rows))
    by_array = pieces_of_text(texts, rivals.where("NOT crowded")).groupBy(F.pmod("anchor", F.lit(arrays)).alias("array"))
    shared = by_array.applyInArrow(lambda rows: array_repeats(rows, length), SPAN)

    window_starts = F.explode(F.sequence("start", F.col("end") - length))
    windows = rivals.where("crowded").select("doc", "twin", window_starts.alias("start")).select("*", (F.col("start") + length).alias("end"), F.lit(0).alias("anchor"))
    alone = pieces_of_text(texts, windows).select(F.xxhash64("text").alias("anchor"), F.xxhash64(F.md5("text")).alias("stretch"), "doc", "twin", "start",
                                                  (F.col("start") + length).alias("end"))
    return repeats.union(shared).union(compare_copies(alone).where("anchor IS NULL").select(*PLACE))


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """The spans in order, overlapping and touching ones made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    ends = [0, *(end for _, end in spans)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)], strict=True))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """What is left of every document without its repeats.

    A byte goes if it lies in a string of ``length`` bytes (of the UTF-8 text)
    that also starts earlier: in a document with a smaller doc_id, or further
    up in the same one.  Columns: doc_id (a whole number), n_bytes, n_removed,
    n_spans, kept_sha256 (of the bytes that stay) and ``spans``, the removed
    runs as byte offsets with the end left out.

    Null texts are empty.  Texts without an id come last.  Different texts with
    the same id come in the order of a hash; rows equal in id and text are one
    document and get the same result.
    """
    texts = with_order(docs)
    spans = find_repeats(texts, length).groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                data, merged = text.as_py().encode(), merge_spans(spans.as_py() or [])
                rows.append((len(data), sum(b - a for a, b in merged), len(merged), hashlib.sha256(without_spans(data, merged)).hexdigest(),
                             [{"start": a, "end": b} for a, b in merged]))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=names)

    result = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:long,end:long>>")
    names, types = result.names, [f.type for f in to_arrow_schema(result)][1:]
    doc_id = F.when(F.col("twin") < NO_ID, F.col("doc")).alias("doc_id")
    return texts.join(spans, ["doc", "twin"], "left").select(doc_id, "text", "spans").mapInArrow(measure, result)
