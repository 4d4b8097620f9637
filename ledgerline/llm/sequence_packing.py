"""Best-fit packing of documents into training sequences, improved by swaps.

Documents become token pieces no longer than a sequence.  Pieces are spread
over groups of bounded size, and every group is packed on its own: each piece,
longest first, goes where it leaves the least room.  A local search then trades
pieces between sequences that still have room (one for one, two for one, or a
plain move) so that full ones get fuller and the emptiest one runs dry.
"""

from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_right
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import measure_texts
from ledgerline.llm.word_tokens import token_ids
from ledgerline.session import checkpoint_dir

END_OF_DOCUMENT = 1
PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the CRC-32 of its ids as little-endian 32-bit numbers.

    Null texts are empty: they hold the end-of-document id alone.
    """
    def cut(text: str | None) -> tuple:
        ids = np.array([*token_ids(text or "", vocabulary), END_OF_DOCUMENT], dtype="<u4")
        parts = [ids[a:a + capacity] for a in range(0, len(ids), capacity)]
        return ([{"piece": i, "start": i * capacity, "length": len(p), "ids_crc32": zlib.crc32(p.tobytes())}
                 for i, p in enumerate(parts)],)

    return measure_texts(docs, cut, f"pieces {PIECES}").select("doc_id", F.inline("pieces"))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items by falling length, each into the bin with the least room that still takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fitting = rooms >> lengths[item]
        if fitting:
            room = lengths[item] + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        room -= lengths[item]
        by_room[room].append(chosen)
        rooms |= 1 << room
    return bins


def choices(items: list[int], lengths: list[int], most: int) -> dict[int, tuple[int, ...]]:
    """One way to take up to ``most`` items for each total length; equal lengths count once."""
    by_length: dict[int, list[int]] = {}
    for i in items:
        by_length.setdefault(lengths[i], []).append(i)
    found = {size: (same[0],) for size, same in by_length.items()}
    if most == 2:
        for a, b in combinations_with_replacement(by_length, 2):
            if a != b or len(by_length[a]) > 1:
                found.setdefault(a + b, (by_length[a][0], by_length[b][-1]))
    return found


def best_trade(fuller: list[int], other: list[int], lengths: list[int], room: int) -> tuple[tuple, tuple] | None:
    """Items to take out of ``fuller`` and out of ``other`` so that ``fuller`` gains most within ``room``."""
    best, trade = 0, None
    for out_most, in_most in ((1, 2), (2, 1)):
        incoming = choices(other, lengths, in_most)
        sizes = sorted(incoming)
        for size, out in ({0: ()} | choices(fuller, lengths, out_most)).items():
            at = bisect_right(sizes, size + room) - 1
            if at >= 0 and sizes[at] - size > best and (out or len(incoming[sizes[at]]) == 1):
                best, trade = sizes[at] - size, (out, incoming[sizes[at]])
    return trade


def search_swaps(bins: list[list[int]], lengths: list[int], capacity: int, window: int = 32) -> list[list[int]]:
    """Trades pieces from emptier into fuller bins, which raises the sum of squared fills every time, until bins run dry.

    A pass moves a ``window`` over all bins that have room, from the emptiest
    to the fullest, by half its width; trades are made between the bins in it.
    The search ends when no trade helps, or no fewer bins are possible.
    """
    bins = [list(b) for b in bins if b]
    fewest = math.ceil(sum(lengths) / capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    traded = True
    while traded and sum(map(bool, bins)) > fewest:
        traded = False
        order = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: (fill[b], b))
        for at in range(0, len(order), window // 2):
            near = order[at:at + window]
            for n, source in enumerate(near):
                for target in reversed(near[n + 1:]):
                    if not bins[source] or not fill[source] <= fill[target] < capacity:
                        continue
                    trade = best_trade(bins[target], bins[source], lengths, capacity - fill[target])
                    if trade:
                        out, into = trade
                        bins[target] = [i for i in bins[target] if i not in out] + list(into)
                        bins[source] = [i for i in bins[source] if i not in into] + list(out)
                        fill[target], fill[source] = (sum(lengths[i] for i in bins[b]) for b in (target, source))
                        traded = True
    return [b for b in bins if b]


def pack_sequences(docs: DataFrame, vocabulary: str | None = None, capacity: int = 4096, group_rows: int = 40_000) -> DataFrame:
    """The pieces of all documents with their sequence_id and offset in it.

    Offsets are gapless from 0.  A group holds about ``group_rows`` pieces
    whatever the size of the corpus, so memory per task is bounded and at most
    about one sequence per group stays partly empty.  Repeated rows are packed
    as often as they stand there.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, vocabulary, capacity).checkpoint()
    groups = max(1, round(pieces.count() / group_rows))
    # The written rows keep their places, so a row's number and group are the same when a task runs again.
    numbered = pieces.withColumn("row_number", F.monotonically_increasing_id())
    grouped = numbered.withColumn("packing_group", F.pmod(F.xxhash64("row_number"), F.lit(groups)))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row_number")
        lengths = rows["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(search_swaps(best_fit(lengths, capacity), lengths, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        sequence += rows["packing_group"][0].as_py() << 32
        return (rows.drop_columns(["row_number", "packing_group"])
                .append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)))

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return grouped.groupBy("packing_group").applyInArrow(pack, schema)
