"""Sessions: split each entity's events where the gap exceeds a limit.

Skew-safe layout.  A plain ``lag`` window over ``partitionBy(entity)`` puts a
very active entity (one customer may own a third of all events) on a single
task.  Here the timeline is first cut into fixed time slices:

1. a window over ``(entity, slice)`` flags in-slice gaps and numbers the
   local sessions of each slice (``local_no`` from 0);
2. events collapse to local sessions (start, end, events) in the same
   partitioning, so no further event-level shuffle happens;
3. per ``(entity, slice)`` the first and last times and the local-session
   count are kept; a window over ``entity`` on this slice table (bounded by
   time span / slice width per entity, not by event volume) decides whether a
   slice opens a new session and how many sessions started before it;
4. local sessions get their global number and fragments of a session that
   crosses slices are merged by a final grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import ratio_half_up

MICROS = 1_000_000


def session_fragments(events: DataFrame, entity: str = "customer_id", time: str = "event_timestamp",
                      gap_seconds: int = 1800, slice_seconds: int = 3600,
                      mark: Column | None = None) -> DataFrame:
    """The part of each session in each time slice: _k (the entity),
    session_no, _start, _end (microseconds) and _n events.

    With ``mark``, a small value per event, ``_marks`` holds the fragment's
    distinct (_t, _mark) pairs in that order, without NULL marks.
    """
    gap = gap_seconds * MICROS
    width = slice_seconds * MICROS
    marks = [] if mark is None else [mark.alias("_mark")]
    e = (events.where(F.col(entity).isNotNull() & F.col(time).isNotNull())
         .select(F.col(entity).alias("_k"), F.unix_micros(F.col(time)).alias("_t"), *marks))
    # Stated NOT NULL keys make the join's inferred filters redundant, so both
    # uses of the event-level stage stay identical and it runs once (the
    # shuffle is reused) instead of scanning and shuffling the events twice.
    e = e.withColumn("_s", F.floor(F.col("_t") / F.lit(width))).where(
        F.col("_k").isNotNull() & F.col("_s").isNotNull())
    w = Window.partitionBy("_k", "_s").orderBy("_t")
    prev = F.lag("_t").over(w)
    e = e.withColumn("_brk", F.when(prev.isNotNull() & (F.col("_t") - prev > gap), 1).otherwise(0))
    e = e.withColumn("_local", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    marked = F.when(F.col("_mark").isNotNull(), F.struct("_t", "_mark")) if marks else None
    local = e.groupBy("_k", "_s", "_local").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_n"),
        *([F.array_sort(F.collect_set(marked)).alias("_marks")] if marks else []))

    slices = local.groupBy("_k", "_s").agg(
        F.min("_start").alias("_first"), F.max("_end").alias("_last"),
        F.max("_local").alias("_inner"))
    ws = Window.partitionBy("_k").orderBy("_s")
    prev_last = F.lag("_last").over(ws)
    slices = slices.withColumn(
        "_opens", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), 1).otherwise(0))
    slices = slices.withColumn(
        "_before",
        F.coalesce(F.sum(F.col("_opens") + F.col("_inner")).over(
            ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    numbered = local.join(slices.select("_k", "_s", "_opens", "_before"), ["_k", "_s"])
    return numbered.withColumn(
        "session_no", (F.col("_before") + F.col("_opens") + F.col("_local")).cast("long"))


def sessionize(events: DataFrame, entity: str = "customer_id", time: str = "event_timestamp",
               gap_seconds: int = 1800, slice_seconds: int = 3600) -> DataFrame:
    """One row per session: ``entity``, session_no (1 = earliest), session_start,
    session_end and events.

    A new session starts at an entity's first event or when an event comes
    strictly more than ``gap_seconds`` after the previous one; equal times and
    a gap of exactly ``gap_seconds`` stay together.  Rows with a NULL entity or
    time are skipped; repeated rows each count.
    """
    return (session_fragments(events, entity, time, gap_seconds, slice_seconds)
            .groupBy("_k", "session_no")
            .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"),
                 F.sum("_n").alias("events"))
            .select(F.col("_k").alias(entity), "session_no",
                    F.timestamp_micros("_start").alias("session_start"),
                    F.timestamp_micros("_end").alias("session_end"),
                    F.col("events").cast("long").alias("events")))


def session_kpis(sessions: DataFrame, entity: str = "customer_id") -> DataFrame:
    """One row: sessions, customers, bounced (one-event sessions), bounce rate
    and mean events per session, both ratios half up to 2 decimals.

    Every entity has exactly one session numbered 1, so the customer count is
    a conditional count rather than a distinct aggregate.
    """
    agg = sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("session_no") == 1).alias("customers"),
        F.count_if(F.col("events") == 1).alias("bounced"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("_events"))
    return agg.select(
        F.col("sessions").cast("long"), F.col("customers").cast("long"),
        F.col("bounced").cast("long"),
        ratio_half_up("bounced", "sessions").alias("bounce_rate_pct"),
        ratio_half_up("_events", "sessions", factor=1).alias("avg_events_per_session"))
